"""Near-duplicate documents by bottom-k MinHash sketches.

One hash function orders the word shingles of a document; its k lowest values are its sketch.
Inverted lists of the retained values give candidates: two similar documents share well over
half of their sketches, so they must meet in the list of one of the rarer half of either
sketch, and a passage that very many documents repeat makes no candidates by itself. Union
sketches then filter the pairs of a candidate group, and whole shingle sets confirm links.
Documents with equal sets are one until the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.components import connected_components
from bandwatch.llm.similar_sets import candidate_groups, exact_links
from bandwatch.llm.tables import shuffled, stored
from bandwatch.llm.text_arrays import slices, text_bytes, word_hashes, word_shingles

#: Values that a sketch retains.
SKETCH = 32


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles."""
    words, offsets = word_hashes(*text_bytes(texts))
    return [word_shingles(words[a:b], size)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def sketch_documents(docs: DataFrame, shingle: int, sketch: int = SKETCH) -> DataFrame:
    """Rows (doc_id, bytes, n_shingles, digest, sketch): the size of the document's shingle set,
    a digest of the whole set and its lowest values."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), shingle)
                sizes = np.diff(text_bytes(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets]),
                    pa.array([s[:sketch].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "bytes", "n_shingles", "digest", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketches, "doc_id long, bytes long, n_shingles long, digest binary, sketch array<long>")


def overlap_candidates(sketches: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of the documents `sketches` (id, sketch): each member of an
    inverted list with the list's first. Documents are listed under the shared ones among the
    rarer half (and one) of their values."""
    values = sketches.select("id", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    listed = (values.join(shuffled(shared), "value").groupBy("id").agg(
        F.first("k").alias("k"), F.sort_array(F.collect_list(F.struct("n", "value"))).alias("own"))
        # the values that no other document has are the rarest
        .select("id", F.explode(F.expr(
            "slice(own, 1, greatest(0, k div 2 + 1 - (k - size(own))))")).alias("own"))
        .select("id", "own.value").transform(stored))
    first = listed.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("n"))
    return (listed.join(shuffled(first.where("n > 1")), "value").where("a <> id")
            .select("a", F.col("id").alias("b")).distinct())


def near_duplicate_documents(docs: DataFrame, *, shingle: int = 5,
                             percent: int = 80) -> DataFrame:
    """Components of near-duplicate documents: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of `shingle`-word shingles have a Jaccard similarity of
    `percent` per cent or more. A component is named by its smallest doc_id, which alone is
    kept. Texts with fewer words are one shingle; null texts and texts without words have none
    and link with nothing. Columns other than doc_id (an integer) and text are ignored."""
    found = sketch_documents(docs, shingle).transform(stored)
    # one document for each set: the smallest id of its copies
    single = (found.where("n_shingles > 0").groupBy("digest")
              .agg(F.min(F.struct("doc_id", "bytes", "sketch")).alias("one"))
              .select("digest", F.col("one.doc_id").alias("id"), "one.bytes", "one.sketch")
              .transform(stored))
    groups = candidate_groups(overlap_candidates(single), single.select("id", "bytes"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(shuffled(groups), "id")
    links = exact_links(texts, lambda column: shingle_sets(column, shingle), percent, SKETCH)
    components = connected_components(links)
    named = (single.join(shuffled(components), single.id == components.node, "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (found.join(shuffled(named), "digest", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
