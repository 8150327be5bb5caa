"""Decoding of sensor and alert records, including malformed input."""

import datetime as dt

from bandwatch.operators.decode import decode_alerts, decode_readings
from records import BASE, at, records


def _decode(spark, pairs):
    rows = decode_readings(records(spark, pairs)).orderBy("offset").collect()
    return [(r.id, r.temperature, r.humidity, r.event_time) for r in rows]


def test_reading_fields_and_bad_input(spark):
    # Made-up wire records covering good, partial and broken payloads.
    pairs = [
        (b'"123456"', b'{"id":"123456","temperature":21,"humidity":55,"event_time":1704067229.9}'),
        (b"7", b'{"id":"8","temperature":-5,"humidity":20,"event_time":"1704067230"}'),
        (b'"roof"', b'{"temperature":1,"humidity":2,"event_time":1704067231}'),
        (None, b'{"temperature":1,"event_time":1704067232}'),
        (b'"7"', b'{"temperature":21.5,"humidity":40,"event_time":1704067233}'),
        (b'"7"', b'{"temperature":"21","humidity":40,"event_time":1704067234}'),
        (b'"7"', b'{"temperature":1,"humidity":2,"event_time":"noon"}'),
        (b'"7"', b"not json"),
        (b'"7"', None),
        (b'" 900417"', b'{"temperature":21.0,"humidity":null,"event_time":"NaN"}'),
        (b'"900417900417"', b'{"temperature":99999999999,"event_time":""}'),
        (b"", b'[{"temperature":1,"event_time":1704067240}]'),
        (b'"12"', b'{"temperature":3,"humidity":4,"event_time":1704067241'),
        (b'"13"', b'{"temperature":3,"humidity":4,"event_time":1e20}'),
        (b'"14"', b'{"event_time":"2024-01-01T00:00:00Z","temperature":2e1}'),
        ('\u00a0"15"\u2003'.encode(), b'{"event_time":"1704067242.' + b"9" * 25 + b'"}'),
    ]
    assert _decode(spark, pairs) == [
        (123456, 21, 55, at(29)),
        (7, -5, 20, at(30)),
        (None, 1, 2, at(31)),
        (None, 1, None, at(32)),
        (7, None, 40, at(33)),
        (7, None, 40, at(34)),
        (7, 1, 2, None),
        (7, None, None, None),
        (7, None, None, None),
        (900417, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (12, None, None, None),
        (13, 3, 4, None),
        (14, None, None, None),
        (15, None, None, at(42)),
    ]


def test_copies_count_once_and_resends_stay(spark):
    pair = (b'"1"', b'{"temperature":1,"humidity":2,"event_time":%d}' % BASE)
    df = records(spark, [pair, pair])
    landed_twice = df.union(df.limit(1))
    assert decode_readings(landed_twice).count() == 2


def test_alert_decoding(spark):
    # Made-up alert records in the forms landed by past runs.
    pairs = [
        (None, b'{"win_start":"2024-01-01T00:00:00.000Z","win_end":"2024-01-01T00:01:00.000Z",'
               b'"avg_temp":46.5,"avg_hum":51.67,"code":104,"message":"It\'s too hot"}'),
        (b"", b'{"win_start":"2024-01-01 00:00:30","win_end":"2024-01-01T00:01:30",'
              b'"avg_temp":"46.5","code":104.5,"route":"x"}'),
        (b"k", b'{"win_start":"2024-01-01T00:00:00'),
        (None, None),
        (None, b'{"win_start":1704067200,"message":12,"note":"{\\"message\\":\\"x\\"}"}'),
    ]
    rows = decode_alerts(records(spark, pairs, topic="output_alerts")).orderBy("offset").collect()
    got = [tuple(r)[3:] for r in rows]
    assert got == [
        (None, at(0), at(60), 46.5, 51.67, 104, "It's too hot"),
        (None, at(30), at(90), None, None, None, None),
        ("k", None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    assert isinstance(rows[0].win_start, dt.datetime)
