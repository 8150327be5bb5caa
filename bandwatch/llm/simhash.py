"""Document fingerprints by SimHash, with DataFrame functions only.

The hash of every term votes, with the term's weight, on each of 64 bits; the signs are the
fingerprint. Permuted block tables find all fingerprints within a Hamming radius."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored

#: Terms whose votes are summed in packed counters before they are added up in full.
TERMS_PER_PART = 1 << 20
#: Longest word length that adds weight. Short words are mostly those that all texts share.
LONGEST = 12


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """SimHash of each row's `text`: rows (keys, fingerprint), a long. `keys` name each row.

    Terms are the text's words; a word weighs the square of its length, up to LONGEST letters.
    Null texts and texts without words have the fingerprint 0."""
    words = texts.select(*keys, F.posexplode_outer(F.split("text", r"[\x20\x09-\x0D]+"))
                         .alias("at", "word"))
    terms = words.select(
        *keys, (F.coalesce("at", F.lit(0)) / F.lit(TERMS_PER_PART)).cast("int").alias("part"),
        F.xxhash64("word").alias("hash"),
        F.pow(F.least(F.coalesce(F.length("word"), F.lit(0)), F.lit(LONGEST)), 2)
        .cast("long").alias("weight"))
    # each 64-bit sum counts the votes on two bits, i and i + 32
    votes = terms.groupBy(*keys, "part").agg(F.sum("weight").alias("total"), *[
        F.sum(F.expr(f"(shiftrightunsigned(hash, {i}) & 4294967297L) * weight")).alias(f"v{i}")
        for i in range(32)])
    whole = votes.groupBy(*keys).agg(F.sum("total").alias("total"), *[
        F.sum(F.expr(f"v{i} & 4294967295L" if i < 32 else f"shiftrightunsigned(v{i - 32}, 32)"))
        .alias(f"b{i}") for i in range(64)])
    bits = " | ".join(f"IF(2 * b{i} > total, shiftleft(1L, {i}), 0L)" for i in range(64))
    return whole.select(*keys, F.expr(bits).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity that two fingerprints suggest, from 0 to 1. Equal ones give 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    angle = F.bit_count(a.bitwiseXOR(b)) * (3.141592653589793 / 64)
    return F.greatest(F.cos(angle), F.lit(0.0))


def within_radius(found: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b, distance) of different fingerprints at most `radius` bits apart.

    `found` has a column fingerprint, repeats allowed. The 64 bits are cut into radius + 2
    blocks; fingerprints that near agree on two blocks at least, so they meet in the table that
    is keyed by those two. A pair is reported by the first table that finds it."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    same = [f"((a ^ b) & {m}L) = 0" for m in signed]
    pairs = list(combinations(range(blocks), 2))
    first = "CASE " + " ".join(f"WHEN {same[i]} AND {same[j]} THEN {k}"
                               for k, (i, j) in enumerate(pairs)) + " END"
    keys = F.array(*[F.struct(F.lit(k).alias("table"),
                              F.col("fingerprint").bitwiseAND(F.lit(signed[i] | signed[j]))
                              .alias("key")) for k, (i, j) in enumerate(pairs)])
    tables = found.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("k"))
    left = tables.select("k.table", "k.key", F.col("fingerprint").alias("a"))
    right = tables.select("k.table", "k.key", F.col("fingerprint").alias("b"))
    return (left.join(right, ["table", "key"])
            .where(F.expr(f"a < b AND bit_count(a ^ b) <= {radius} AND `table` = {first}"))
            .select("a", "b", F.expr("bit_count(a ^ b)").alias("distance")))


def next_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, next_id, n_chars, previous_id, needed): each document's neighbours in
    descending order of doc_id, the last being followed by the first, and the third of the
    previous document's length."""
    sized = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long")
                        .alias("n_chars"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (sized.repartitionByRange(parts, "doc_id")
              .withColumn("part", F.spark_partition_id()).transform(stored))
    # neighbours inside a range; the ends of the ranges, a row or two each, are joined to them
    ends = ranged.groupBy("part").agg(F.min_by(F.struct("doc_id", "n_chars"), "doc_id").alias("low"),
                                      F.max_by(F.struct("doc_id", "n_chars"), "doc_id").alias("high"))
    order, every = Window.partitionBy("part").orderBy("doc_id"), Window.orderBy("part")
    around = ends.select(
        "part", F.coalesce(F.lag("high").over(every), F.max_by("high", "part").over(
            Window.partitionBy(F.lit(0)))).alias("below"),
        F.coalesce(F.lead("low").over(every), F.min_by("low", "part").over(
            Window.partitionBy(F.lit(0)))).alias("above"))
    own = F.struct("doc_id", "n_chars")
    return (ranged.select("part", "doc_id", "n_chars", F.lag(own).over(order).alias("lower"),
                          F.lead(own).over(order).alias("higher"))
            .join(around, "part")
            .select("doc_id", "n_chars",
                    F.coalesce("lower", "below").getField("doc_id").alias("next_id"),
                    F.coalesce("higher", "above").getField("doc_id").alias("previous_id"),
                    F.expr("coalesce(higher, above).n_chars div 3").alias("needed")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of `docs` (doc_id, text) and of an edited text, to see how likeness follows
    an edit: the last third of a text's characters gives way to as many first characters of the
    next document in descending doc_id order (all of them if it has fewer).

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal),
    near_edited and near_next (likeness to the edited text and to the next document), and
    n_near: how many other fingerprints lie within 3 bits. Null texts are empty."""
    order = next_documents(docs).transform(stored)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    starts = (texts.join(order.select("doc_id", "previous_id", "needed"), "doc_id")
              .select(F.col("previous_id").alias("doc_id"),
                      F.expr("substring(text, 1, int(needed))").alias("start")))
    both = texts.join(starts, "doc_id").select("doc_id", F.expr("""stack(2, false, text, true,
        concat(substring(text, 1, length(text) - length(text) div 3), start))
        AS (edited, text)""")).withColumn(
        "sha256", F.when(F.col("edited"), F.sha2(F.col("text").cast("binary"), 256)))
    found = fingerprints(both, "doc_id", "edited", "sha256").groupBy("doc_id").agg(
        F.max("sha256").alias("edited_sha256"),
        F.max(F.expr("IF(edited, null, fingerprint)")).alias("own"),
        F.max(F.expr("IF(edited, fingerprint, null)")).alias("changed")).transform(stored)
    near = within_radius(found.select(F.col("own").alias("fingerprint")))
    counts = near.select(F.explode(F.array("a", "b")).alias("own")).groupBy("own").agg(
        F.count("*").alias("n_near"))
    following = found.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return (order.join(found, "doc_id").join(following, "next_id").join(counts, "own", "left")
            .select("doc_id", "n_chars", "edited_sha256",
                    *[F.lower(F.lpad(F.hex(c), 16, "0")).alias(n) for c, n in
                      (("own", "fingerprint"), ("changed", "edited_fingerprint"))],
                    likeness("own", "changed").alias("near_edited"),
                    likeness("own", "following").alias("near_next"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near")))
