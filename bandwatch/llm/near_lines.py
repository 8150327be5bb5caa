"""Removal of repeated and nearly repeated lines across documents.

A line's character shingles give a MinHash signature. Bands of signature values bring similar
lines together with high recall, whole shingle sets confirm them, and distributed union-find
joins the confirmed links. Of each component one line stays: its earliest, by document and
place. Equal lines are one until the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.components import connected_components
from bandwatch.llm.similar_sets import candidate_groups, exact_links
from bandwatch.llm.tables import stored, with_found, with_text
from bandwatch.llm.text_arrays import BASE, SPACE, distinct, mix, slices, text_bytes

#: Characters in a shingle, few enough that a short line with one changed letter is still similar,
#: and the similarity in per cent that links two lines.
SHINGLE, PERCENT = 5, 80
#: Signature values: BANDS bands of ROWS values. Lines just at the similarity share a band with
#: a chance of 1 - (1 - 0.8**6)**23 = 99.9 per cent; fewer rows would chain unlike lines together.
BANDS, ROWS = 23, 6
SKETCH = 64
#: Lines whose band keys a task combines before it passes them on, and the leading bits of a key
#: that name its bucket. Buckets are many, so that each stays small in a large corpus.
BLOCK_LINES, BUCKET_BITS = 1 << 15, 12


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and each text's offset in them."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    return starts, ends, first


def _characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 characters of texts that begin at `starts`, each as the number that its bytes
    make, and how many begin before each byte and the end."""
    first = (data & 0xC0) != 0x80
    first[starts[starts < len(data)]] = True
    if first.all():
        return data.astype(np.uint64), np.arange(len(data) + 1)
    at = np.flatnonzero(first)
    sizes = np.diff(np.append(at, len(data)))
    characters = data[at].astype(np.uint64)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        characters[longer] |= data[at[longer] + i].astype(np.uint64) << np.uint64(8 * i)
    return characters, np.concatenate([[0], np.cumsum(first)])


def _shingle_hashes(characters: np.ndarray) -> np.ndarray:
    """Hash of the SHINGLE characters from every place; zeros follow the last one."""
    padded = np.append(characters, np.zeros(SHINGLE, np.uint64))
    hashes = padded[:len(characters)].copy()
    for i in range(1, SHINGLE):
        hashes *= np.uint64(BASE)
        hashes += padded[i:i + len(characters)]
    return mix(hashes)


def line_sets(lines: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each line's character shingles; a shorter line is one."""
    data, offsets = text_bytes(lines)
    characters, place = _characters(data, offsets[:-1])
    hashes, places = _shingle_hashes(characters), place[offsets]
    out = []
    for i, (a, b) in enumerate(zip(places[:-1], places[1:], strict=True)):
        if b - a >= SHINGLE:
            out.append(distinct(hashes[a:b - SHINGLE + 1]))
        else:
            whole = hashlib.blake2b(data[offsets[i]:offsets[i + 1]].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64)[:b > a])
    return out


def _bands(characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Band keys of the lines (starts, ends) of at least SHINGLE characters each."""
    sizes = ends - starts - SHINGLE + 1
    firsts = np.cumsum(sizes) - sizes
    # only the places where a whole shingle begins, line after line
    places = np.arange(firsts[-1] + sizes[-1]) + np.repeat(starts - firsts, sizes)
    short = (_shingle_hashes(characters) >> np.uint64(32)).astype(np.uint32)[places]
    factors = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    values = np.empty_like(short)
    least = np.empty((BANDS, ROWS, len(starts)), np.uint64)
    for k, factor in enumerate(factors):
        least[k // ROWS, k % ROWS] = np.minimum.reduceat(np.multiply(short, factor, out=values), firsts)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + least[:, row])
    return keys


def _inked_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of the lines that are not blank, their digests, and the text and the place
    in it of each."""
    starts, ends, first = line_spans(data, offsets)
    inked = np.concatenate([[0], np.cumsum(~SPACE[data], dtype=np.int32)])
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    number = np.arange(len(starts)) - first[owner]
    keep = inked[ends] > inked[starts]
    starts, ends, owner, number = (x[keep] for x in (starts, ends, owner, number))
    raw = data.tobytes()
    digests = b"".join([hashlib.blake2b(raw[a:b], digest_size=8).digest()
                        for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return starts, ends, np.frombuffer(digests, np.int64), owner, number


def describe_lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: doc_id, line_no, line (a 64-bit digest of its bytes)
    and bytes."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                starts, ends, lines, owner, number = _inked_lines(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([
                    pc.take(part.column("doc_id").cast(pa.int64()), pa.array(owner)),
                    pa.array(number, pa.int32()), pa.array(lines), pa.array(ends - starts, pa.int32()),
                ], ["doc_id", "line_no", "line", "bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, line_no int, line long, bytes int")


def _by_key(keys: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The different keys in order, one line that has each, and links (a, b) from it to the other
    lines that have the key."""
    order = np.argsort(keys)
    keys, lines = keys[order], lines[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    again = np.flatnonzero(~new)
    a, b = lines[new][np.cumsum(new)[again] - 1], lines[again]
    return keys[new], lines[new], pa.table({"a": a[a != b], "b": b[a != b]})


def _band_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys of the texts' lines, each with a line that has it, in blocks of one bucket each.
    Lines that share a key here are linked at once and one of them stands for all, so a key that
    very many lines share is no single task's work."""
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def blocks() -> Iterator[pa.RecordBatch]:
        lines, at = np.unique(np.concatenate([lines for lines, _ in found]), return_index=True)
        keys = np.concatenate([keys for _, keys in found], axis=1)[:, at]
        found.clear()
        keys, lines, links = _by_key(keys.ravel(), np.tile(lines, BANDS))
        buckets = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
        yield _blocks(buckets[cuts[:-1]], False, keys, lines, cuts)
        if links.num_rows:
            links = links.group_by(["a", "b"]).aggregate([])
            a, b = links["a"].to_numpy(), links["b"].to_numpy()
            yield _blocks(buckets[:1], True, a, b, np.array([0, len(a)]))

    for batch in batches:
        for part in slices(batch, limit=1 << 16):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, lines, _, _ = _inked_lines(data, offsets)
            characters, place = _characters(data, starts)
            begin, end = place[starts], place[ends]
            long = end - begin >= SHINGLE
            if long.any():
                found.append((lines[long], _bands(characters, begin[long], end[long])))
            if sum(len(lines) for lines, _ in found) >= BLOCK_LINES:
                yield from blocks()
    if found:
        yield from blocks()


def _blocks(buckets: np.ndarray, linked: bool, one: np.ndarray, other: np.ndarray,
            cuts: np.ndarray) -> pa.RecordBatch:
    """Two arrays of 64-bit numbers, cut into one row per bucket."""
    offsets = pa.py_buffer((cuts * 8).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(buckets), pa.array(np.full(len(buckets), linked)),
        *[pa.BinaryArray.from_buffers(pa.binary(), len(buckets), [None, offsets, pa.py_buffer(side.tobytes())])
          for side in (one, other)],
    ], ["bucket", "linked", "one", "other"])


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between lines that share a key, given the blocks of each bucket one after another."""
    current, keys, lines = None, [], []

    def links() -> list[pa.RecordBatch]:
        found = _by_key(np.concatenate(keys), np.concatenate(lines))[2]
        keys.clear()
        lines.clear()
        return found.to_batches()

    for batch in batches:
        for bucket, linked, one, other in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if linked:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(side, np.int64)) for side in (one, other)], ["a", "b"])
                continue
            if keys and bucket != current:
                yield from links()
            current = bucket
            keys.append(np.frombuffer(one, np.uint64))
            lines.append(np.frombuffer(other, np.int64))
    if keys:
        yield from links()


def similar_lines(docs: DataFrame) -> DataFrame:
    """Links (a, b) between the digests of lines that share a band key, directly or through others."""
    return (docs.select("text")
            .mapInArrow(_band_blocks, "bucket int, linked boolean, one binary, other binary")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_block_links, "a long, b long"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines to remove, as rows (doc_id, line_no): those that equal or nearly equal an earlier
    line, directly or through other lines."""
    described = describe_lines(docs).transform(stored)
    single = (described.groupBy("line").agg(
        F.min(F.struct("doc_id", "line_no")).alias("at"), F.first("bytes").alias("bytes"),
        F.count("*").alias("copies")).transform(stored))
    candidates = similar_lines(docs).transform(stored)
    groups = candidate_groups(candidates, single.select(F.col("line").alias("id"), "bytes"))
    wanted = (single.select(F.col("line").alias("id"), "at.*").join(groups, "id")
              .groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "id", "tasks"))
                                     .alias("wanted")))
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(wanted, "doc_id")
             # each text is split once, and no row carries more than its own line
             .select(F.expr("""inline(transform(array(split(text, '\n')), lines -> transform(
                 wanted, w -> struct(w.id AS id, lines[w.line_no] AS text, w.tasks AS tasks)))[0])""")))
    links = exact_links(texts, line_sets, PERCENT, SKETCH)
    components = connected_components(links).transform(stored)
    linked = single.select(F.col("line").alias("node"), "at").join(components, "node")
    earliest = linked.groupBy("component").agg(F.min("at").alias("keeper"))
    linked = components.join(earliest, "component").select(F.col("node").alias("line"), "keeper")
    keepers = (single.select("line", "at", "copies").join(linked, "line", "left")
               .where("copies > 1 OR keeper IS NOT NULL")
               .select("line", F.coalesce("keeper", "at").alias("keeper")))
    return (described.join(keepers, "line")
            .where(F.struct("doc_id", "line_no") != F.col("keeper")).select("doc_id", "line_no"))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text, ...) with repeated lines taken out of the texts.

    Lines end at U+000A. Of equal lines and of lines whose sets of 5-character shingles are
    similar by 80 per cent or more, the earliest (by doc_id, then place) stays; blank lines
    always do.
    A text of which no line is left is empty; null texts stay null. All columns are returned,
    with `lines_removed` (replacing a column of that name) at the end. Rows are expected to have
    different doc_ids."""
    removed = repeated_lines(docs).groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_set("line_no").alias("removed"))
    text = F.expr("""CASE WHEN removed IS NULL THEN doc.text ELSE array_join(transform(
        array(split(doc.text, '\n')), lines -> transform(
            array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]))[0], '\n') END""")
    docs = docs.drop("lines_removed")
    return with_found(docs, removed, "left").select(
        *with_text(docs, text), F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("lines_removed"))
