"""Exact links between similar texts inside candidate groups.

Candidate generation gives pairs of texts that may be similar. Their connected groups are small
as a rule, but one may hold a large part of all texts, so a group is cut into blocks and every
two blocks meet in a task of their own. A task walks from text to text, comparing each one only
with those not reached yet: it reports one link per text it reaches, never all pairs, and
misses no connection."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.components import connected_components
from bandwatch.llm.tables import shuffled, stored
from bandwatch.llm.text_arrays import slices

#: Bytes of text that one block of a group holds.
BLOCK_BYTES = 4 << 20

#: Sets of a text column's rows: sorted distinct 64-bit hashes.
SetsOf = Callable[[pa.Array], list[np.ndarray]]


def estimated_similar(own: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """Rows of `sketches` (bottom-k sketches of equal length k) whose union sketch with `own`
    holds at least the share `least` of common values."""
    k = len(own)
    at = np.searchsorted(own, sketches)
    common = own[np.minimum(at, k - 1)] == sketches
    # place of each value in the union of the two sketches
    place = np.arange(1, k + 1) + at - (np.cumsum(common, axis=1) - common)
    return (common & (place <= k)).sum(axis=1) >= least * k


def spanning_links(sets: list[np.ndarray], percent: int, sketch: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect exactly what all pairs with 100 * |A & B| >= percent * |A | B|
    connect. `sketch` lowest values estimate a pair first; the estimate may fall five standard
    errors below the threshold before a pair is passed over."""
    sizes = np.array([len(s) for s in sets])
    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / sketch)
    large = sizes >= sketch
    sketches = np.zeros((len(sets), sketch), np.uint64)
    for i in np.flatnonzero(large):
        sketches[i] = sets[i][:sketch]
    reached = np.zeros(len(sets), bool)
    links, rest = [], np.flatnonzero(sizes > 0)
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue.append(int(rest[0]))
            rest = rest[1:]
        i = queue.pop()
        near = rest[(100 * np.minimum(sizes[rest], sizes[i])
                     >= percent * np.maximum(sizes[rest], sizes[i]))]
        if large[i] and len(near):
            known = large[near]
            keep = ~known
            keep[known] = estimated_similar(sketches[i], sketches[near[known]], least)
            near = near[keep]
        if not len(near):
            continue
        values = np.concatenate([sets[j] for j in near])
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        both = np.add.reduceat((sets[i][at] == values).astype(np.int64), starts)
        found = near[100 * both >= percent * (sizes[near] + sizes[i] - both)]
        links += [(i, int(j)) for j in found]
        queue += found.tolist()
        reached[found] = True
        rest = rest[~reached[rest]]
    return links


def candidate_groups(candidates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Groups that the candidate pairs (a, b) connect, cut into blocks: rows (id, tasks), tasks
    being the (group_id, low, high) in which the text `id` is compared. `sizes` has (id, bytes)."""
    members = (connected_components(candidates)
               .select(F.col("node").alias("id"), F.col("component").alias("group_id"))
               .join(shuffled(sizes), "id").transform(stored))
    blocks = members.groupBy("group_id").agg(
        F.ceil(F.sum("bytes") / F.lit(BLOCK_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))).cast("int")
    return members.join(shuffled(blocks), "group_id").withColumn("own", own).select("id", F.expr("""
        CASE WHEN blocks <= 1 THEN array(struct(group_id, 0 AS low, 0 AS high))
        ELSE transform(filter(sequence(0, blocks - 1), x -> x <> own),
                       x -> struct(group_id, least(x, own) AS low, greatest(x, own) AS high))
        END""").alias("tasks"))


def exact_links(texts: DataFrame, sets_of: SetsOf, percent: int, sketch: int) -> DataFrame:
    """Links (a, b) between the `texts` (id, text, tasks) of each task, by their whole sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets, links = None, [], [], []

        def finish() -> None:
            links.extend((ids[i], ids[j]) for i, j in spanning_links(sets, percent, sketch))
            ids.clear()
            sets.clear()

        def found() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)],
                ["a", "b"])
            links.clear()
            return batch

        for batch in batches:
            for part in slices(batch):
                tasks = part.column("task").to_numpy()
                own_ids, own_sets = part.column("id").to_pylist(), sets_of(part.column("text"))
                cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
                for start, stop in pairwise(cuts):
                    if tasks[start] != current:
                        finish()
                        current = tasks[start]
                    ids += own_ids[start:stop]
                    sets += own_sets[start:stop]
            yield found()
        finish()
        yield found()

    # most tasks are tiny, so a partition's tasks come as one sorted stream; if two of them
    # should share a hash, they are merely compared together
    return (texts.select("id", "text", F.explode("tasks").alias("task"))
            .select("id", "text", F.xxhash64("task").alias("task"))
            .repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long"))
