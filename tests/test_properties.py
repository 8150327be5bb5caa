"""Properties of routing over generated readings and rules, against a plain-Python brute force."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bandwatch.operators.decode import decode_readings
from bandwatch.operators.rules import clean_rules, match_rules, route_alerts
from bandwatch.operators.windows import window_averages
from records import reading_pairs, records, rules

# Made-up readings: (t seconds, sensor, temperature, humidity) with occasional NULLs.
readings_strategy = st.lists(
    st.tuples(st.integers(0, 400), st.integers(1, 5),
              st.one_of(st.none(), st.integers(-100, 100)),
              st.one_of(st.none(), st.integers(20, 100))),
    min_size=1, max_size=40)

bound = st.one_of(st.none(), st.just(-999), st.integers(-110, 110), st.just("7.5"), st.just(""))
rules_strategy = st.lists(
    st.tuples(bound, bound, bound, bound, st.integers(1, 4)), min_size=1, max_size=8)


def _clean(v):
    if v is None or v == "" or v == "7.5" or v == -999:
        return None
    return v


def _inside(value, low, high):
    return value is not None and low is not None and high is not None and low < value < high


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings=readings_strategy, rule_rows=rules_strategy)
def test_routes_are_the_matching_bands(spark, readings, rule_rows):
    recs = records(spark, reading_pairs(readings))
    src = rules(spark, [(i, *r[:4], r[4], f"m{r[4]}") for i, r in enumerate(rule_rows)])
    windows = window_averages(decode_readings(recs))
    routed = Counter((r.route, r.win_start, r.code) for r in route_alerts(
        match_rules(windows, clean_rules(src))).collect())
    expected = Counter()
    for w in windows.collect():
        for hmin, hmax, tmin, tmax, code in rule_rows:
            t = _inside(w.avg_temp, _clean(tmin), _clean(tmax))
            h = _inside(w.avg_hum, _clean(hmin), _clean(hmax))
            if t or h:
                expected[("output_alerts", w.win_start, code)] += 1
            if t:
                expected[("temperature_alerts", w.win_start, code)] += 1
            if h:
                expected[("humidity_alerts", w.win_start, code)] += 1
    assert routed == expected
    combined = Counter({k[1:]: v for k, v in routed.items() if k[0] == "output_alerts"})
    for route in ("temperature_alerts", "humidity_alerts"):
        metric = Counter({k[1:]: v for k, v in routed.items() if k[0] == route})
        assert not metric - combined
