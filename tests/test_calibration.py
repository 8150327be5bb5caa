"""Sensor offsets against a dense least-squares solution, on made-up readings and on landed ones."""

import random
from collections import defaultdict

import numpy as np
import pytest

from bandwatch.operators.calibration import sensor_offsets
from bandwatch.plans.backfill import readings_of
from bandwatch.plans.history import sensor_calibration
from records import at

READINGS = "id int, temperature int, humidity int, event_time timestamp"


def _dense_offsets(values):
    """Offsets from (sensor, minute, value) rows, group by group of linked sensors."""
    of_minute = defaultdict(set)
    for sensor, minute, _ in values:
        of_minute[minute].add(sensor)
    group = {sensor: {sensor} for sensor, _, _ in values}
    for together in of_minute.values():
        merged = set().union(*[group[s] for s in together])
        for s in merged:
            group[s] = merged
    sensors, minutes = sorted(group), sorted(of_minute)
    design = np.zeros((len(values), len(sensors) + len(minutes)))
    for row, (sensor, minute, _) in enumerate(values):
        design[row, sensors.index(sensor)] = design[row, len(sensors) + minutes.index(minute)] = 1
    solved = np.linalg.lstsq(design, np.array([v for _, _, v in values], float), rcond=None)[0]
    x = dict(zip(sensors, solved, strict=False))
    return {s: x[s] - np.mean([x[t] for t in group[s]]) for s in sensors}


def _expected(rows):
    timed = [r for r in rows if r[0] is not None and r[3] is not None]
    metrics = [_dense_offsets([(r[0], int(r[3].timestamp() // 60), r[i]) for r in timed if r[i] is not None])
               for i in (1, 2)]
    return {s: (sum(r[0] == s for r in timed), *[m.get(s) for m in metrics]) for s in {r[0] for r in timed}}


def _check(found, expected):
    found = {r.id: (r.readings, r.temp_offset, r.hum_offset) for r in found.collect()}
    assert found.keys() == expected.keys()
    for sensor, row in expected.items():
        assert found[sensor] == pytest.approx(row, abs=1e-6), sensor


def test_offsets_equal_a_dense_solution(spark):
    rnd = random.Random(5)
    rows = []
    for minute in range(60):
        # sensors 1 to 8 and 11 to 14 never meet; 21 to 40 form a chain in which only neighbours do
        for sensor in rnd.sample(range(1, 9), 3) + rnd.sample(range(11, 15), 2) * (minute % 2):
            shared = minute + 1000 * (sensor > 10)
            rows += [(sensor, rnd.randint(-50, 50), rnd.choice([None, 30, 70]), at(60 * shared + rnd.randrange(60)))
                     for _ in range(rnd.choice([1, 1, 5]))]
    for i in range(21, 40):
        rows += [(i, 3 * i, None, at(60 * (2000 + i))), (i + 1, 50 - i, None, at(60 * (2000 + i)))]
    rows += [(50, 7, None, at(60 * 5000)), (51, None, None, at(0)), (None, 90, 90, at(0)), (1, 90, 90, None)]
    found = sensor_offsets(spark.createDataFrame(rows, READINGS))
    _check(found, _expected(rows))
    alone = {r.id: tuple(r) for r in found.where("id >= 50").collect()}
    assert alone == {50: (50, 1, 0.0, None), 51: (51, 1, None, None)}


def test_landed_readings(spark, odd_dir):
    rows = [tuple(r) for r in readings_of(spark, odd_dir).select("id", "temperature", "humidity", "event_time").collect()]
    _check(sensor_calibration(spark, odd_dir), _expected(rows))


def test_no_readings(spark):
    assert sensor_offsets(spark.createDataFrame([], READINGS)).collect() == []
