"""Corpus operators against brute force on small rows that are made up for the tests, with null,
empty, repeated and long texts, an empty table and a column whose name the operators use."""

import base64
import hashlib
import io
import math
import random
import re
import zipfile
import zlib

import numpy as np
import pytest

from bandwatch.llm.mixing import mixed_documents, words_taken
from bandwatch.llm.near_documents import near_duplicate_documents
from bandwatch.llm.near_lines import deduplicate_lines
from bandwatch.llm.near_vectors import near_duplicate_vectors
from bandwatch.llm.packing import default_tokenizer, pack_documents
from bandwatch.llm.personal_data import exact_spans, find_personal_data
from bandwatch.llm.quality import resample
from bandwatch.llm.repeated_passages import remove_repeated_passages
from bandwatch.llm.simhash import edited_fingerprints, within_radius
from bandwatch.llm.web_archives import read_archives, stored_members, write_archives

SCHEMA = "doc_id long, text string, source string, bytes int"


def _texts():
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 9))) for _ in range(400)]
    long = " ".join(draw.choices(words, k=3000))
    base = [" ".join(draw.choices(words, k=80)) for _ in range(12)]
    edited = [t.replace(t.split()[40], "changed", 1) for t in base[:4]]
    lines = ["\n".join([base[5], f"own line {i} " + base[6 + i][:90]]) for i in range(3)]
    return [None, "", " \n\t", "one", "ONE", "Two words", long, long + " end", *base, *edited,
            *base[:2], *lines, "write to ann.b@mail.example.com or +1 (555) 010-2345 now"]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [(i * 3, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)], SCHEMA)


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_near_documents(docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i * 3: shingles(t) for i, t in enumerate(TEXTS)}
    expected = _components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b])
                           >= 85 * len(sets[a] | sets[b]))
    rows = near_duplicate_documents(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    near = draw.normal(size=(3, 16))
    vectors = [v + 0.05 * draw.normal(size=16) for v in near for _ in range(15)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*vectors, vectors[0], vectors[0] * 2])]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:47]}
    label = {i: n for i, _, n in rows}

    def linked(a, b):
        return a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.98

    expected = _components(list(label), linked)
    found = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (sum(linked(i, j) for j in label if j != i), expected[i]) for i in label}


def test_near_vectors_of_a_large_cluster(spark):
    draw = np.random.default_rng(1)
    center = draw.normal(size=64)
    center /= np.linalg.norm(center)
    vectors = np.concatenate([center + 0.018 * draw.normal(size=(1000, 64)),
                              draw.normal(size=(2000, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), 0) for i, v in enumerate(vectors)],
        "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(linked.tolist()))


def test_near_documents_are_joined_without_broadcasts(docs):
    found = near_duplicate_documents(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_vectors_linked_in_a_chain(spark):
    # neighbours are 10 degrees apart; the middle ones each have a lower neighbour on the other side
    chain = [1, 3, 4, 2]
    rows = [(i, [math.cos(math.radians(10 * k)), math.sin(math.radians(10 * k))], 0)
            for k, i in enumerate(chain)]
    found = near_duplicate_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 3: (2, 1), 4: (2, 1), 2: (1, 1)}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = pack_documents(docs, default_tokenizer(), with_ids=True).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
        assert p.ids_crc32 == zlib.crc32(p.ids)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        total = sum(p.length for p in own)
        assert total <= 1024 and total & (total - 1) == 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == i * 3), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()


def test_lines(docs):
    kept = {r.doc_id: r for r in deduplicate_lines(docs).collect()}
    assert kept[0].text is None and kept[3].text == "" and kept[6].text == " \n\t"
    first = TEXTS.index(TEXTS[13])
    assert kept[3 * first].text == TEXTS[13]
    shared = [i for i, t in enumerate(TEXTS) if t and "own line" in t]
    assert all(kept[3 * i].text == TEXTS[i].split("\n")[1] and kept[3 * i].lines_removed == 1
               for i in shared)
    assert kept[7 * 3].text == ""  # the long text with one more word


@pytest.mark.parametrize("line", [
    "the quick brown fox jumps over the lazy dog near a mill pond",
    "быстрая бурая лиса прыгает через ленивую собаку у пруда села"])
def test_short_line_with_one_changed_letter(spark, line):
    assert len(line) == 60
    edited = line[:33] + "x" + line[34:]
    rows = [(1, line), (2, f"another line\n{edited}")]
    kept = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: line, 2: "another line"}


def test_mixing(docs):
    rows = words_taken(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert rows == words_taken(docs).collect() or sorted(rows) == sorted(words_taken(docs).collect())
    words = sum(len(r.text.split()) for r in mixed_documents(docs).collect())
    assert words == sum(r.taken for r in rows)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_repeated_passages(spark, docs, coalesce):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            window = raw[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        expected[i * 3] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)  # texts in one block, or in one of each partition
    try:
        found = remove_repeated_passages(docs).collect()
    finally:
        spark.conf.unset(setting)
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_quality(spark):
    good, junk = "The plain words of a text go on here.", "BUY!! NOW!! BUY!! ONLY!! NOW!!"
    rows = [(i, " ".join([junk if i % 4 == 0 else good] * 9) + f" {i}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 200, 3)],
                                   "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in resample(docs, labels).collect()} == {i for i in range(200) if i % 4}


def test_quality_of_words_without_labels(spark):
    good, bad = "plain words of a text go on here", "cheap pills and lucky coins sold now"
    docs = spark.createDataFrame([(i, " ".join([bad if i % 2 else good] * 9)) for i in range(200)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 4)],
                                   "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in resample(docs, labels).collect()} == set(range(0, 200, 2))


def test_quality_of_single_bad_words(spark):
    # "grobnik" is made up for the test and stands for an insult
    rows = [(i, "plain words of a text " + ("go" if i % 3 == 0 else "grobnik")) for i in range(1200)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 1200, 3)],
                                   "doc_id long, quality int, toxic int")
    drawn = [r.doc_id for r in resample(
        spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()]
    assert len(drawn) == 400 and sum(i % 3 == 0 for i in drawn) > 320


def test_fingerprints(spark, docs):
    rows = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[i - 1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[3 * i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[3 * i].near_edited == 1 or edited != text
    values = [n * 0x100401 % (1 << 20) for n in range(300)]
    found = within_radius(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(
        (a, b) for a in set(values) for b in set(values) if a < b and (a ^ b).bit_count() <= 3)


def test_web_archives(spark, tmp_path):
    pages = [(1, "http://a/ b", "same é"), (2, None, "same é"), (3, "x", None), (4, "y", "own")]
    folder = f"file://{tmp_path}/archives"
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    digest = {i: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
              for i, _, h in pages}
    assert sorted(map(tuple, read_archives(spark, folder).collect())) == [
        (1, 7, digest[1], "revisit", 2), (2, 7, digest[2], "response", None),
        (3, 0, digest[3], "response", None), (4, 3, digest[4], "response", None)]


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(66_000):  # more entries than a plain directory can count
            archive.writestr(zipfile.ZipInfo(str(i)), b"%d" % i)
    start, length = stored_members(out, len(out.getvalue()))["65999"]
    assert out.getvalue()[start:start + length] == b"65999"


def test_personal_data(docs):
    row = next(r for r in find_personal_data(docs).collect() if r.n_email)
    text = TEXTS[-1]
    assert (row.n_email, row.n_phone, row.n_ip, row.n_card) == (1, 1, 0, 0)
    assert [text[a:b] for _, a, b in exact_spans(text)] == ["ann.b@mail.example.com", "+1 (555) 010-2345"]
    assert exact_spans("1.2.3.4 999.1.1.1 4111 1111 1111 1111 a@b") == [("ip", 0, 7)] + [
        s for s in exact_spans("1.2.3.4 999.1.1.1 4111 1111 1111 1111 a@b") if s[0] == "card"]


@pytest.mark.parametrize("operator", [
    near_duplicate_documents, deduplicate_lines, words_taken, mixed_documents, edited_fingerprints,
    remove_repeated_passages, find_personal_data, lambda d: pack_documents(d, default_tokenizer())])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
