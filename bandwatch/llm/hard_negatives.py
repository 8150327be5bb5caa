"""Hard negatives: for an anchor and its positives, the most similar vectors of other labels.

Every vector is described by a few one-bit codes. The first is the signs of its components after a
random rotation; each further one does the same, after a rotation of its own, with what the codes
before it leave over. With each code goes the vector's alignment with it. Counting common bits then
estimates the inner product with an anchor, and by the Cauchy-Schwarz inequality the error is at most
the anchor's length times the length of what is left over. Only vectors whose interval can still
matter are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored

#: Codes of a vector, bits of an anchor's rotated components, and rows and anchors compared at once.
CODES = 6
ANCHOR_BITS = 10
ROW_BLOCK = 1 << 13
ANCHOR_BLOCK = 1 << 11

_ENCODED = ("vec_id long, label int, is_anchor boolean, size int, v array<double>, codes binary, "
            "alignments array<double>, rest double")
_LONG = 1 << 63


@lru_cache(64)
def rotation(size: int, code: int) -> np.ndarray:
    """The random rotation of `size` dimensions that goes with a code, always the same."""
    return np.linalg.qr(np.random.default_rng((size, code)).standard_normal((size, size)))[0]


def sign_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of vectors (packed bits, one row of codes each), the alignments with them, and the
    lengths of what is left over."""
    rest, bits, alignments = vectors, [], []
    for code in range(CODES):
        turned = rest @ rotation(vectors.shape[1], code)
        aligned = np.abs(turned).mean(axis=1)
        coded = np.where(turned >= 0, aligned[:, None], -aligned[:, None])
        rest = rest - coded @ rotation(vectors.shape[1], code).T
        bits.append(np.packbits(turned >= 0, axis=1))
        alignments.append(aligned)
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def estimates(anchors: np.ndarray, codes: np.ndarray, alignments: np.ndarray,
              rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of anchors with coded vectors, and how far they may be off, by anchor and vector.
    Rotated anchors are rounded to whole steps, whose bits are counted against the codes."""
    size, middle = anchors.shape[1], 1 << (ANCHOR_BITS - 1)
    lengths = np.linalg.norm(anchors, axis=1)
    pad = ((0, 0), (0, 0), (0, -codes.shape[2] % 8))
    words = np.pad(codes, pad).view(np.uint64)
    found = np.zeros((len(anchors), len(codes)))
    off = lengths[:, None] * rest[None, :]
    for code in range(CODES):
        turned = anchors @ rotation(size, code)
        step = np.maximum(np.abs(turned).max(axis=1), 1e-300) / (middle - 1)
        steps = np.rint(turned / step[:, None]).astype(np.int64)
        rounding = np.linalg.norm(turned - steps * step[:, None], axis=1)
        steps += middle
        planes = np.pad(np.packbits((steps[:, None, :] >> np.arange(ANCHOR_BITS)[:, None]) & 1, axis=2),
                        pad).view(np.uint64)
        common = np.zeros(found.shape, np.int64)
        for bit in range(ANCHOR_BITS):
            for word in range(words.shape[2]):
                common += np.bitwise_count(planes[:, bit, None, word] & words[None, :, code, word]).astype(
                    np.int64) << bit
        # the sum of the steps under the code's signs is twice that of its set bits less that of all
        ones = np.bitwise_count(words[:, code]).sum(axis=1, dtype=np.int64)
        signed = 2 * common - steps.sum(axis=1)[:, None] - (middle * (2 * ones - size))[None, :]
        found += signed * step[:, None] * alignments[None, :, code]
        # the coded part is as long as its alignment times the root of the dimensions
        off += (rounding + 1e-9 * lengths)[:, None] * (np.sqrt(size) * alignments[:, code])[None, :]
    return found, off * (1 + 1e-9) + 1e-6


def exact_scores(anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors. Doubles are exact while all sums stay below 2**53;
    beyond that Python's integers are used, cut to the range of a long."""
    largest = np.abs(anchor).max(initial=0) * np.abs(rows).max(initial=0) * max(len(anchor), 1)
    if largest < 1 << 53:
        return (rows @ anchor).astype(np.int64)
    own = [int(x) for x in anchor]
    sums = (sum(a * int(x) for a, x in zip(own, row, strict=True)) for row in rows)
    return np.array([min(max(s, -_LONG), _LONG - 1) for s in sums], np.int64)


def _matrix(table: pa.Table, column: str, rows: int) -> np.ndarray:
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1)


def _at_least(values: np.ndarray, count: int) -> float:
    """A value that `count` of the values reach, minus infinity if there are fewer."""
    return np.partition(values, len(values) - count)[len(values) - count] if len(values) >= count else -np.inf


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first `count` by falling score, then rising id."""
    return np.lexsort((ids, ~scores))[:count]


def _blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Per anchor: its number in the table, the rows' estimates and how far they may be off."""
    vectors, coded = _matrix(anchors, "v", len(anchors)), len(rows)
    codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint8).reshape(coded, CODES, -1)
    alignments, rest = _matrix(rows, "alignments", coded), rows.column("rest").to_numpy()
    for start in range(0, len(anchors), 32):
        found, off = estimates(vectors[start:start + 32], codes, alignments, rest)
        for i in range(len(found)):
            yield start + i, found[i] - off[i], found[i] + off[i]


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(table, "v", len(table)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among `vectors` (vec_id, embedding, label), those rows for which
    `is_anchor`, a condition on the input's columns, is true.

    Components are multiplied by `scale` and rounded down, and a score is the whole-numbered inner
    product with the anchor. An anchor's positives are the first `positives` other rows of its label;
    the negatives of each are the first `negatives` rows of other labels whose score lies within
    `percent` per cent of the positive's, both ends included. Higher scores come first, then
    smaller ids. Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.

    Rows with a null label, a null or empty vector or a null or non-finite component take no part.
    Vectors of different lengths don't meet, nor do rows that repeat an anchor's own id. Scores beyond
    a long count as its largest or smallest value. Other columns are ignored."""
    usable = vectors.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                            F.col("embedding").cast("array<double>").alias("v")).where(
        "label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity'))")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                whole = np.floor(scale * part.column("v").flatten().to_numpy()).reshape(-1, size)
                codes, alignments, rest = sign_codes(whole)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").cast(pa.int64()), part.column("label").cast(pa.int32()),
                    part.column("is_anchor"), pa.array(np.full(len(part), size, np.int32)),
                    pa.array(list(whole), pa.list_(pa.float64())), pa.array([c.tobytes() for c in codes]),
                    pa.array(list(alignments), pa.list_(pa.float64())), pa.array(rest)],
                    [field.split()[0] for field in _ENCODED.split(", ")])

    encoded = usable.mapInArrow(encode, _ENCODED).transform(stored)
    n_rows, n_anchors = encoded.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = 1 + n_rows // ROW_BLOCK, 1 + n_anchors // ANCHOR_BLOCK

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    keys = ["size", "anchor_block", "row_block"]
    rows = encoded.select("*", own(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))

    def against_all_rows(anchors: DataFrame, compare, schema: str) -> DataFrame:
        """`compare` for every block of anchors and every block of rows."""
        asked = anchors.select("*", own(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
        return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(compare, schema)

    def nearest(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            anchor_ids, anchor_labels, anchor_vectors = _columns(anchors)
            ids, labels, whole = _columns(others)
            for i, low, high in _blocks(anchors, others):
                own_label = (labels == anchor_labels[i]) & (ids != anchor_ids[i])
                at = np.flatnonzero(own_label & (high >= _at_least(low[own_label], positives)))
                scores = exact_scores(anchor_vectors[i], whole[at])
                for k in _first(ids[at], scores, positives):
                    found.append((anchor_ids[i], ids[at[k]], scores[k]))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns, strict=True)))

    anchors = encoded.where("is_anchor").select("vec_id", "label", "size", "v")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = against_all_rows(anchors, nearest, "anchor_id long, positive_id long, positive_score long").withColumn(
        "rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    asked = anchors.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"),
        F.collect_list("positive_score").alias("positive_scores")), "vec_id").transform(stored)
    least, most = percent

    def within(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(others):
            anchor_ids, anchor_labels, anchor_vectors = _columns(anchors)
            own_ids, own_scores = (anchors.column(c).to_pylist() for c in ("positive_ids", "positive_scores"))
            ids, labels, whole = _columns(others)
            for i, low, high in _blocks(anchors, others):
                other_label = (labels != anchor_labels[i]) & (ids != anchor_ids[i])
                for positive, score in zip(own_ids[i], own_scores[i], strict=True):
                    # whole numbers n with least * score <= 100 * n <= most * score
                    bottom, top = -(-least * score // 100), most * score // 100
                    inside = other_label & (low >= bottom) & (high <= top)
                    at = np.flatnonzero(other_label & (high >= bottom) & (low <= top)
                                        & (high >= _at_least(low[inside], negatives)))
                    scores = exact_scores(anchor_vectors[i], whole[at])
                    fits = (scores >= bottom) & (scores <= top)
                    at, scores = at[fits], scores[fits]
                    for k in _first(ids[at], scores, negatives):
                        found.append((anchor_ids[i], positive, ids[at[k]], score, scores[k]))
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
                                 columns, strict=True)))

    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return against_all_rows(asked, within, "anchor_id long, positive_id long, negative_id long, "
                            "positive_score long, negative_score long").withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
