"""Personal data in texts: fixed patterns, extended by weakly supervised spans.

E-mail addresses, IP addresses, card and phone numbers are found by exact patterns. Looser
patterns give further candidates (a phone number without its country code, an address written
with "at"). Labelers vote on every candidate: a strict pattern, gazetteers and the words around
it. Expectation-maximisation estimates how reliable each labeler is from how often the votes
agree over the whole corpus, and the resulting probabilities train the classifier that decides
which further candidates are added."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
#: Features of candidates are hashed into this many counts.
FEATURES = 4096

_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Possessive runs: each stretch of digits is passed over once.
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser patterns of further candidates.
_WIDER = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}"
                        r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
                        r"(?![0-9.-])"),
}
#: Gazetteers: common top-level domains, and area codes that are never given out.
_DOMAINS = frozenset("com org net edu gov io de fr es it uk eu info".split())
_NO_AREA = frozenset(("000", "123", "911", "999"))
#: Words near personal data of each kind, and words near other numbers.
_CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server", "address"),
         "card": ("card", "visa", "credit"), "phone": ("phone", "tel", "call", "fax", "mobile")}
_OTHER_CUES = ("isbn", "order", "version", "invoice", "serial", "part no")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def exact_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in characters by the fixed patterns, by start, then kind. Matches
    of a kind don't overlap; one that fails its test is dropped."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = m.group().split(".")
            if len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255
                                       for p in (x.lstrip("0") for x in parts)):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                    found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def further_candidates(text: str, exact: list[Span]) -> list[Span]:
    """Matches of the looser patterns that overlap no exact span."""
    return [(kind, *m.span()) for kind, pattern in _WIDER.items()
            if kind == "phone" or "at" in text for m in pattern.finditer(text)
            if all(m.end() <= start or m.start() >= end for _, start, end in exact)]


def labeler_votes(text: str, span: Span, exact: bool) -> tuple[int, ...]:
    """Votes of the strict pattern, the gazetteer, the cue words and the counter-cue words on a
    candidate: 1 for personal data, -1 against, 0 for no opinion."""
    kind, start, end = span
    value, around = text[start:end].lower(), text[max(0, start - 40):end + 20].lower()
    known = 0
    if kind == "email":
        known = 1 if re.split(r"[^a-z]+", value)[-1] in _DOMAINS else -1
    elif kind == "phone":
        digits = "".join(c for c in value if c.isdigit())
        known = -1 if digits[-10:-7] in _NO_AREA else 1
    return (1 if exact else 0, known, 1 if any(c in around for c in _CUES[kind]) else 0,
            -1 if any(c in around for c in _OTHER_CUES) else 0)


def span_features(text: str, span: Span) -> list[int]:
    """Hashed features: the kind with the value's shape, its length and the words beside it."""
    kind, start, end = span
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[A-Za-z]+", "a", text[start:end]))[:24]
    left, right = text[max(0, start - 24):start].split(), text[end:end + 24].split()
    names = (f"shape {shape}", f"length {(end - start) // 4}",
             f"left {left[-1].lower() if left else ''}", f"right {right[0].lower() if right else ''}")
    return [int.from_bytes(hashlib.blake2b(f"{kind} {n}".encode("utf-8", "replace"),
                                           digest_size=4).digest()) % FEATURES for n in names]


def estimate_labelers(patterns: dict[tuple[int, ...], int],
                      rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with each pattern of votes is personal data, by
    expectation-maximisation over how often the patterns occur."""
    truth = {p: min(0.95, max(0.05, 0.5 + 0.2 * sum(p))) for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values()) + 2
        prior = (sum(n * truth[p] for p, n in patterns.items()) + 1) / total
        votes: dict[tuple[int, int, bool], float] = defaultdict(lambda: 1.0)
        for p, n in patterns.items():
            for i, v in enumerate(p):
                votes[i, v, True] += n * truth[p]
                votes[i, v, False] += n * (1 - truth[p])
        for p in patterns:
            odds = math.log(prior / (1 - prior))
            for i, v in enumerate(p):
                of = [sum(votes[i, x, side] for x in (-1, 0, 1)) for side in (True, False)]
                odds += math.log(votes[i, v, True] / of[0]) - math.log(votes[i, v, False] / of[1])
            truth[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def joined(spans: Iterable[Span]) -> str:
    """Spans as kind:start:end, by start, then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of `docs` (doc_id, text), one row per document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone and base_sha256, the counts and the SHA-256 of
    the spans found by the exact patterns; spans, all spans with those that the classifier adds.
    Spans are written kind:start:end in characters. Null texts are empty. The driver holds the
    counts of vote patterns and of hashed features, whose number is fixed."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact_column, candidates = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                exact = exact_spans(text)
                more = further_candidates(text, exact) if _DIGIT.search(text) or "at" in text else []
                exact_column.append(joined(exact))
                candidates.append([
                    {"span": joined([s]), "exact": own, "votes": list(labeler_votes(text, s, own)),
                     "features": span_features(text, s)}
                    for own, group in ((True, exact), (False, more)) for s in group])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(exact_column, pa.string()),
                 pa.array(candidates, candidate_type)], ["doc_id", "exact", "candidates"])

    candidate_type = pa.list_(pa.struct([
        ("span", pa.string()), ("exact", pa.bool_()), ("votes", pa.list_(pa.int32())),
        ("features", pa.list_(pa.int32()))]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, exact string, candidates array<struct<span: string, exact: boolean, "
              "votes: array<int>, features: array<int>>>").transform(stored)
    every = scanned.select(F.explode("candidates").alias("c")).select("c.*")
    truth = estimate_labelers({tuple(r.votes): r["count"]
                               for r in every.groupBy("votes").count().collect()})
    # naive Bayes on the features, each candidate counting by its probability
    counts = {(tuple(r.votes), r.feature): r["count"] for r in every.select(
        "votes", F.explode("features").alias("feature")).groupBy("votes", "feature").count()
        .collect()}
    sides = [[1.0] * FEATURES, [1.0] * FEATURES]
    for (votes, feature), n in counts.items():
        sides[1][feature] += n * truth[votes]
        sides[0][feature] += n * (1 - truth[votes])
    totals = [sum(s) for s in sides]
    odds = [math.log(b / totals[1]) - math.log(a / totals[0])
            for a, b in zip(*sides, strict=True)]
    prior = math.log(totals[1] / totals[0])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for exact, candidates in zip(batch.column("exact").to_pylist(),
                                         batch.column("candidates").to_pylist(), strict=True):
                own = exact.split(",") if exact else []
                added = [c["span"] for c in candidates if not c["exact"]
                         and prior + sum(odds[f] for f in c["features"]) > 0]
                spans = joined((k, int(a), int(b)) for k, a, b in
                               (s.split(":") for s in own + added))
                rows.append((*(sum(s.startswith(k + ":") for s in own) for k in KINDS),
                             hashlib.sha256(exact.encode()).hexdigest(), spans))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return scanned.mapInArrow(decide, f"doc_id {kind}, n_email long, n_ip long, n_card long, "
                                      "n_phone long, base_sha256 string, spans string")
