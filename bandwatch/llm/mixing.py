"""Mixing text sources to target weights.

The words of each source are packed into fixed-length blocks. Every output shard draws its
number of blocks of each source (a multinomial draw given the totals); the slots that a source
gets are numbered through all shards and mapped to its blocks by a pseudorandom permutation,
one for each pass over the source. Slots then meet blocks in a join on the block's number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored, with_found, with_text
from bandwatch.llm.text_arrays import mix

#: Words in a block, and blocks in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 128, 4096
#: Documents whose word counts are summed in one go.
DOCS_PER_BUCKET = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: list[int], weights: list[float], share: float,
                 most: float) -> list[float]:
    """Words to take of each source: `share` of all words dealt by weight, at most `most` times
    a source's own; what is over is dealt again among the others."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """`index` under a pseudorandom permutation of range(size) that `seed` picks: four Feistel
    rounds on the next even power of two, repeated until the value falls inside."""
    half = (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) >> np.uint64(1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for r in range(4):
            key = mix(seed[todo].astype(np.uint64) * np.uint64(8) + np.uint64(r))
            left, right = right, left ^ (mix(right ^ key) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def _split(rng: np.random.Generator, counts: np.ndarray, slots: int) -> np.ndarray:
    """Random numbers of each source among the first `slots` of sum(counts) shuffled slots."""
    total, out = int(counts.sum()), np.zeros_like(counts)
    for i, own in enumerate(counts):
        rest = total - own
        if total < 10**9:
            out[i] = rng.hypergeometric(own, rest, slots) if slots and own else 0
        else:  # beyond the generator's range chance changes nothing that can be seen
            out[i] = min(own, max(slots - rest, round(slots * own / total)))
        slots, total = slots - out[i], rest
    return out


def shard_counts(quotas: np.ndarray, shard: int, shards: int, slots: int,
                 seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each source in one shard, and in all shards before it. Any task can work them
    out by itself: it walks down a tree of seeded draws that halve the range of shards."""
    counts, before, low, high = quotas.copy(), np.zeros_like(quotas), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = _split(np.random.default_rng([seed, low, high]), counts,
                      min(int(counts.sum()), (middle - low) * slots))
        if shard < middle:
            counts, high = left, middle
        else:
            counts, before, low = counts - left, before + left, middle
    return counts, before


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix the words of `docs` (doc_id, source, text) to target weights.

    Sources in code point order, null last, weigh `weights`, repeating, and together give `share`
    times all words; none gives more than `most` times its own. Returns the documents, as rows
    (doc_id, size, source_size, target), and the mix: rows (doc_id, first, words, pass, shard,
    slot) for the `words` words from word `first` that a document gives to a slot. Null and
    empty texts have no words and give nothing. The same input gives the same mix. The driver
    holds one row per source."""
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).transform(stored)
    buckets = max(1, -(-sized.count() // DOCS_PER_BUCKET))
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int"))
    totals = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size"))
              .collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(names))],
                           share, most)
    blocks = np.array([-(-s // BLOCK_WORDS) for s in sizes], np.int64)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    quotas = np.array([p * b + min(b, round((t - p * s) / BLOCK_WORDS)) for p, b, t, s in
                       zip(passes, blocks, targets, sizes, strict=True)], np.int64)
    sources = spark.createDataFrame(
        [(n, i, s, float(t)) for i, (n, s, t) in enumerate(zip(names, sizes, targets, strict=True))],
        "source string, number int, source_size long, target double")
    named = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop("source")

    # where each document begins among its source's words: buckets first, then inside a bucket
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (named.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
              .select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0))
                      .alias("bucket_start")))
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (named.where("size > 0").withColumn("end", F.sum("size").over(inside))
              .join(starts, ["number", "bucket"])
              .select("doc_id", "number", "size",
                      (F.col("bucket_start") + F.col("end") - F.col("size")).alias("start")))
    pieces = placed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))).select(
        "doc_id", "number", "block",
        F.expr(f"greatest(start, block * {BLOCK_WORDS}) - start").alias("first"),
        F.expr(f"least(start + size, (block + 1) * {BLOCK_WORDS}) "
               f"- greatest(start, block * {BLOCK_WORDS})").alias("words"))

    shards = max(1, -(-int(quotas.sum()) // SHARD_SLOTS))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts, first = shard_counts(quotas, shard, shards, SHARD_SLOTS, seed)
                number = np.repeat(np.arange(len(counts)), counts)
                slot = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts, counts)
                turn, index = np.divmod(first[number] + slot, blocks[number])
                order = np.random.default_rng([seed, shard]).permutation(len(number))
                yield pa.RecordBatch.from_arrays([
                    pa.array(number, pa.int32()),
                    pa.array(permuted(index, blocks[number], number * 1000 + turn + seed)),
                    pa.array(turn, pa.int32()), pa.array(np.full(len(number), shard)),
                    pa.array(order, pa.int32())], ["number", "block", "pass", "shard", "slot"])

    drawn = spark.range(shards).mapInArrow(
        slots, "number int, block long, pass int, shard long, slot int")
    # the slots are many more than the rows they are made from, so they must not be broadcast
    mixed = pieces.join(drawn.hint("merge"), ["number", "block"]).drop("number", "block")
    return named.select("doc_id", "size", "source_size", "target"), mixed


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document of `docs`: size, source_size and target of its source in words, and the
    words that the mix takes of it, repeats counted."""
    sized, mixed = mix_sources(docs)
    taken = mixed.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "doc_id", "left").fillna(0, ["taken"])


def mixed_documents(docs: DataFrame) -> DataFrame:
    """`docs` as the mix takes them, all columns kept: a row for each pass in which blocks of a
    document are taken, its text being the words taken, with the white space after them. A
    document that is taken whole keeps its text as it is; one that is not taken is left out."""
    sized, mixed = mix_sources(docs)
    runs = (mixed.groupBy("doc_id", "pass").agg(
        F.sum("words").alias("words"), F.sort_array(F.collect_list(F.struct("first", "words")))
        .alias("runs")).join(sized.select("doc_id", "size"), "doc_id")
        .select(F.col("doc_id").alias("found_id"), F.expr(
            "CASE WHEN words < size THEN runs END").alias("runs")))
    cut = F.expr(r"""CASE WHEN runs IS NULL THEN doc.text ELSE array_join(flatten(transform(
        array(regexp_extract_all(doc.text, '[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*', 0)),
        words -> flatten(transform(runs, r -> slice(words, int(r.first) + 1, int(r.words)))))), '')
        END""")
    return with_found(docs, runs).select(*with_text(docs, cut))
