"""Quality filter by importance resampling.

Two generative models of hashed n-grams are counted, one over texts known to be good (the
target) and one over texts as they come (raw). The log of their ratio weighs a document; the
documents with the highest weights after adding Gumbel noise are a sample drawn without
replacement in proportion to the weights. Words are counted as they are, and in runs of three
by their shape: which kinds of characters they begin and end with and whether a word repeats
the one before."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored
from bandwatch.llm.text_arrays import SPACE, mix, slices, text_bytes, word_hashes

#: Good documents that the target model is fitted on at most, and n-gram buckets (a power of 2).
MOST_LABELLED, BUCKET_BITS = 20_000, 18
#: Counts added to both models, so that rare n-grams say little.
PRIOR = 4.0
#: Words in a row that are weighed together; a document is as good as its worst passage.
PASSAGE = 24
#: Log weight below which a document is not counted among those to draw. It was chosen on labelled
#: texts that the models were not fitted on, weighing toxic texts caught against clean ones lost.
LEAST_WEIGHT = -3.0

_KIND = np.full(256, 4, np.uint64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 5
_KIND[[ord(c) for c in ".,"]] = 6
for _i, _c in enumerate("|#$%&*!"):
    _KIND[ord(_c)] = 7 + _i


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of the shapes of it and the two words before, and the offsets of
    each text's words."""
    data, offsets = text_bytes(texts)
    words, first = word_hashes(data, offsets)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), first
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~SPACE[data]
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.append(inside[1:], False) & ~edge[1:]
    starts, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    shape = (_KIND[data[starts]] | _KIND[data[np.minimum(starts + 1, last)]] << np.uint64(4)
             | _KIND[data[last]] << np.uint64(8))
    shape[1:] |= (words[1:] == words[:-1]).astype(np.uint64) << np.uint64(12)
    run = shape.copy()
    run[1:] += shape[:-1] << np.uint64(13)
    run[2:] += shape[:-2] << np.uint64(26)
    shift = np.uint64(64 - BUCKET_BITS)
    return ((mix(words + np.uint64(1)) >> shift).astype(np.int64),
            (mix(run + np.uint64(1)) >> shift).astype(np.int64), first)


def fit_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of the target to the raw model for each bucket, of words and of shapes."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, size), np.int64)  # raw or target; words or shapes
        for batch in batches:
            for part in slices(batch):
                *grams, first = hashed_ngrams(part.column("text"))
                good = np.repeat(part.column("good").to_numpy(zero_copy_only=False),
                                 np.diff(first))
                for kind, buckets in enumerate(grams):
                    counts[0, kind] += np.bincount(buckets, minlength=size)
                    if good.any():
                        counts[1, kind] += np.bincount(buckets[good], minlength=size)
        flat = counts.ravel()
        seen = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(flat[seen])],
                                         ["bucket", "n"])

    known = (labels.where("quality = 1 AND coalesce(toxic, 0) = 0")
             .select(F.col("doc_id").alias("labelled")).distinct()
             .orderBy(F.xxhash64("labelled"), "labelled").limit(MOST_LABELLED))
    sums = (docs.select("doc_id", "text")
            .join(F.broadcast(known), F.col("doc_id") == F.col("labelled"), "left")
            .select("text", F.col("labelled").isNotNull().alias("good"))
            .mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(4 * size, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    raw, target = counts.reshape(2, 2, size)
    share = target.sum(axis=1, keepdims=True) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    return np.log((target + PRIOR) / (raw * share + PRIOR)).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Rows (doc_id, log_weight): the lowest sum of log ratios over a passage of the text, null
    for a text without words."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, shapes, first = hashed_ngrams(part.column("text"))
                sums = np.concatenate([[0.0], np.cumsum(ratios[0][words] + ratios[1][shapes],
                                                        dtype=np.float64)])
                ends = np.repeat(first[1:], np.diff(first))
                at = np.arange(len(words))
                passages = np.append(sums[np.minimum(at + PASSAGE, ends)] - sums[at], 0.0)
                lowest = np.minimum.reduceat(passages, first[:-1]) if len(part) else passages[:0]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lowest, mask=np.diff(first) == 0)],
                    ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def resample(docs: DataFrame, labels: DataFrame, *, seed: int = 0) -> DataFrame:
    """Documents drawn by importance resampling, as rows (doc_id, log_weight).

    `labels` (doc_id, quality, toxic) names good texts (quality 1, not toxic) and others; the
    target model is fitted on at most MOST_LABELLED good ones, the raw model on all `docs`
    (doc_id, text), and all are weighed.
    As many documents are drawn as weigh LEAST_WEIGHT or more; clean texts lie well above it and
    junk far below, so chance decides only between those near it. Null texts and texts without
    words are never drawn. Without labels all weights are 0. The same input and seed give the
    same sample."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = (log_weights(docs, fit_ratios(docs, labels)).where("log_weight IS NOT NULL")
               .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))).transform(stored))
    total, drawn = weighed.agg(F.count("*"), F.count_if(F.col("log_weight") >= LEAST_WEIGHT)).first()
    if not drawn:
        return weighed.where("false").select("doc_id", "log_weight")
    lowest = weighed.agg(F.percentile_approx("key", (total - drawn + 0.5) / total, 1_000_000)).first()[0]
    return weighed.where(F.col("key") >= lowest).select("doc_id", "log_weight")
