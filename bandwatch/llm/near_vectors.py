"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its few nearest reference points (pivots), in order. It is listed under
each of them, so similar vectors meet in the lists of the pivots that they share, where all are
compared exactly. Pivots lie apart from each other: among pivots inside one tight cluster, its
members would choose by chance and miss each other. Equal vectors are one until the end,
and a long list is cut into blocks whose pairs are compared in tasks of their own; a task
reports sums and, for each vector, the lowest one that its links lead to, never all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.components import connected_components
from bandwatch.llm.tables import stored

#: Reference points at most, vectors that they are chosen from, and nearest ones that describe a
#: vector.
PIVOTS, DRAWN, NEAREST = 256, 2048, 12
#: Two pivots differ in cosine by at least so many times what linked vectors may differ by.
APART = 10
#: Vectors of one pivot's list that are compared in one task with those of another block.
BLOCK = 2048


def _units(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(units: np.ndarray, most: float) -> np.ndarray:
    """Up to PIVOTS of the rows, each the farthest from those before it, while one is left whose
    cosine with all of them is at most `most`."""
    chosen, closest = [0], units @ units[0]
    while len(chosen) < PIVOTS and closest.min() <= most:
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` (each member's lowest fellow member) once the groups of a[i] and b[i] are one."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]


def _compare(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, rows: np.ndarray,
             nearest: np.ndarray, pivot: int, within: bool, least: float) -> pa.RecordBatch:
    """Links of one list: for each vector the linked others (with their copies) whose first
    shared pivot is this list's, and the lowest vector that these links lead to."""
    order = np.argsort(ids)
    ids, copies, side, rows, nearest = (x[order] for x in (ids, copies, side, rows, nearest))
    counts, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(ids), 256):
        cosine = rows[start:start + 256] @ rows.T
        i, j = np.nonzero(cosine >= least)
        i += start
        keep = (i != j) & (within | (side[i] != side[j]))
        i, j = i[keep], j[keep]
        for part in range(0, len(i), 1 << 16):
            a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            equal = nearest[a][:, :, None] == nearest[b][:, None, :]
            first = np.where(equal.any(axis=2), nearest[a], 1 << 30).min(axis=1)
            own = first == pivot
            np.add.at(counts, a[own], copies[b[own]])
            root = _merge(root, a[own], b[own])
    linked = counts > 0
    return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, ids[root], counts)],
                                      ["a", "b", "n"])


def near_duplicate_vectors(vectors: DataFrame, *, least: float = 0.98) -> DataFrame:
    """Links between embeddings of one label: vec_id, n_links, component_id, kept.

    Vectors (vec_id, embedding, label) are linked when their labels are equal and their cosine,
    in double precision, is at least `least`. n_links counts the vectors linked directly; a
    component is named by its smallest vec_id, which alone is kept. Vectors that are null,
    empty, all zero or hold null or non-finite components, vectors without a label and vectors
    of different lengths link with nothing. Other columns are ignored.

    Pivots are chosen from at most DRAWN vectors (those with the lowest hashes, whatever the
    table's size); all vectors are indexed."""
    found = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = found.where("label IS NOT NULL AND size(v) > 0 AND exists(v, x -> x <> 0) AND "
                         "forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    single = usable.groupBy("label", "v").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).transform(stored)
    drawn = (single.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(DRAWN)
             .collect())
    pivots: dict[int, list] = {}
    for row in drawn:
        pivots.setdefault(len(row.v), []).append(row.v)
    points = {n: _spread(_units(pa.array(rows)), 1 - APART * (1 - least))
              for n, rows in pivots.items()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                # one list for all: a length too rare to be drawn, or so few pivots that their
                # long lists would hold more pairs
                if length not in points or len(points[length]) < NEAREST ** 2:
                    nearest = np.zeros((len(part), 1), np.int32)
                else:
                    away = -(_units(part.column("v")) @ points[length].T)
                    nearest = np.argsort(away, axis=1, kind="stable")[:, :NEAREST]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("label", "id", "copies", "v")),
                     pa.array(np.full(len(part), length, np.int32)),
                     pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32()))],
                    ["label", "id", "copies", "v", "length", "nearest"])

    label = single.schema["label"].dataType.simpleString()
    described = single.select("label", "id", "copies", "v").mapInArrow(
        describe, f"label {label}, id long, copies long, v array<double>, length int, "
                  "nearest array<int>").transform(stored)
    listed = described.withColumn("pivot", F.explode("nearest"))
    lists = listed.groupBy("label", "length", "pivot").agg(
        F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"), F.count("*").alias("n"))
    blocks = (listed.join(lists.where("n > 1"), ["label", "length", "pivot"])
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("pair", F.explode(F.expr(
                  "transform(sequence(0, blocks - 1), "
                  "x -> struct(least(x, own) AS low, greatest(x, own) AS high))"))))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        pivot, low, high = (key[i].as_py() for i in (2, 3, 4))
        group = group.combine_chunks()
        vectors, nearest = (group.column(c).combine_chunks() for c in ("v", "nearest"))
        ids, copies, side = (group.column(c).to_numpy() for c in ("id", "copies", "own"))
        return pa.Table.from_batches([_compare(
            ids, copies, side, _units(vectors),
            nearest.flatten().to_numpy().reshape(len(nearest), -1), pivot, low == high, least)])

    links = (blocks.select("label", "length", "pivot", "pair.*", "id", "copies", "v", "own",
                           "nearest")
             .groupBy("label", "length", "pivot", "low", "high")
             .applyInArrow(compare, "a long, b long, n long").transform(stored))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = (single.join(counts, "id", "left")
             .join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
             .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("component_id")))
    return (found.join(named, ["label", "v"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
