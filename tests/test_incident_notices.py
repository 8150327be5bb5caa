"""Incident notices of a stream, landed file by file with a stop and restart in between."""

from bandwatch.operators.rules import clean_rules
from bandwatch.sources.tables import stream_record_folder
from bandwatch.streaming.incidents import NOTICE_SCHEMA, start_incident_notices
from bandwatch.streaming.triggers import AVAILABLE_NOW
from records import BASE, at, reading_pairs, records, rules

# (second, temperature): hot from 0 to 200, with a gap of cold windows, then hot again for good
FILES = [
    [(0, 50), (40, 52), (70, 54)],
    [(100, 50), (130, 50), (160, 58), (200, 50)],
    [(230, 0), (260, 0), (290, 0), (320, 51), (350, None), (380, 53)],
    [(410, 50), (440, 50)],
]


def hot_windows(until):
    """Averages of the closed windows in which the rule fires, by start in seconds."""
    found = {}
    for start in range(-30, until, 30):
        values = [v for part in FILES for t, v in part if start <= t < start + 60 and v is not None]
        if start + 60 <= until - 10 and values and 40 < round(sum(values) / len(values), 2) < 100:
            found[start] = round(sum(values) / len(values), 2)
    return found


def test_notices_over_batches_and_a_restart(spark, tmp_path):
    table = clean_rules(rules(spark, [(4, None, None, 40, 100, 104, "hot"), (5, None, None, 90, 99, 1, "never")]))
    notices = []
    for number, part in enumerate(FILES):
        pairs = reading_pairs([(t, 1, v, None) for t, v in part])
        records(spark, pairs, start_offset=100 * number).coalesce(1).write.parquet(
            str(tmp_path / f"source/file={number}"))
        if number in (1, 3):  # two files a run, each a micro-batch of its own
            start_incident_notices(
                stream_record_folder(spark, str(tmp_path / "source/*"), max_files_per_trigger=1), table,
                str(tmp_path / "notices"), str(tmp_path / "checkpoint"), trigger=AVAILABLE_NOW,
                state_partitions=2).awaitTermination()
            notices.append(spark.read.schema(NOTICE_SCHEMA).parquet(str(tmp_path / "notices")).collect())
    first, both = notices
    assert [(r.notice, r.started) for r in first] == [("opened", at(-30))]
    hot = hot_windows(440)
    run = [t for t in hot if t < 230]
    assert run == list(range(-30, run[-1] + 30, 30))
    closed = [r for r in both if r.notice == "closed"]
    assert [(r.rule_id, r.started, r.ended, r.windows, r.min_temp, r.max_temp, r.min_hum, r.code, r.message)
            for r in closed] == [(4, at(-30), at(run[-1] + 60), len(run), min(hot[t] for t in run),
                                  max(hot[t] for t in run), None, 104, "hot")]
    # the second incident is still going on when the input ends
    again = min(t for t in hot if t > run[-1])
    assert sorted((r.notice, r.started, r.ended) for r in both if r.notice == "opened") == [
        ("opened", at(-30), None), ("opened", at(again), None)]
    assert BASE % 30 == 0
