"""Rule cleaning, band matching and alert routing.

A rule fires for a window when the window's rounded average lies strictly inside one of the
rule's bands (temperature or humidity), each band needing both bounds. Every firing rule gives
an alert, with no priority between rules.

Matching is a band (theta) join of windows with rules. The rule table is hand-edited and
small, so it is broadcast once its row count has been checked against a limit; the window side
is never shuffled. Beyond the limit an interval index over the rules answers each distinct
average once, and windows find their rules by average (see `_indexed_band_join`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.bands import in_band
from bandwatch.functions.wire import strict_int
from bandwatch.schemas import (
    ALERT_COLUMNS,
    AVERAGE_SCALE,
    BOUND_COLUMNS,
    COMBINED_ROUTE,
    METRICS,
    UNSET_BOUND,
)

# Most rules, and most bytes of them, that are broadcast and tested against every window.
BROADCAST_RULE_LIMIT = 5_000
BROADCAST_RULE_BYTES = 8 << 20

RULE_OUTPUT_COLUMNS = ["id", "humidity_min", "humidity_max", "temperature_min",
                       "temperature_max", "code", "message"]


def clean_rules(rules: DataFrame, sentinel: int = UNSET_BOUND) -> DataFrame:
    """Integer bounds from the typed bound text: an optional sign and digits that fit INT
    become that integer, and the sentinel then becomes NULL; empty, fractional or other text
    becomes NULL. Id, code and message are kept exactly. Rules are neither deduplicated nor
    repaired, so inverted and one-sided bands stay as read."""
    bounds = {c: F.nullif(strict_int(c), F.lit(sentinel)).alias(c) for c in BOUND_COLUMNS}
    return rules.select(
        F.col("id").cast("int").alias("id"),
        *[bounds[c] for c in BOUND_COLUMNS],
        F.col("code").cast("int").alias("code"),
        F.col("message").cast("string").alias("message"),
    ).select(*RULE_OUTPUT_COLUMNS)


def usable_band(low: Column | str, high: Column | str) -> Column:
    """A band can match some value when both bounds are set and low < high."""
    lo = F.col(low) if isinstance(low, str) else low
    hi = F.col(high) if isinstance(high, str) else high
    return F.coalesce(lo < hi, F.lit(False))


def validate_rules(rules: DataFrame) -> DataFrame:
    """Per cleaned rule: whether each band is usable and whether the rule can ever fire.

    Columns: id, code, message, temperature_band, humidity_band, can_fire.
    """
    temp = usable_band("temperature_min", "temperature_max")
    hum = usable_band("humidity_min", "humidity_max")
    return rules.select(
        "id", "code", "message",
        temp.alias("temperature_band"),
        hum.alias("humidity_band"),
        (temp | hum).alias("can_fire"),
    )


def band_flags() -> list[Column]:
    """temp_match and hum_match of a (window, rule) row; never NULL."""
    return [in_band(m.average, m.low, m.high).alias(m.match) for m in METRICS]


def fires() -> Column:
    """A rule fires for a window when either band matches."""
    cond = None
    for m in METRICS:
        band = in_band(m.average, m.low, m.high)
        cond = band if cond is None else cond | band
    return cond


def can_broadcast(rules: DataFrame, limit: int = BROADCAST_RULE_LIMIT) -> bool:
    """Whether a rule table is small enough to be tested against every row: at most `limit` rules
    and BROADCAST_RULE_BYTES."""
    number, text = rules.agg(F.count("*"), F.sum(F.coalesce(F.octet_length("message"), F.lit(0)))).first()
    return number <= limit and 64 * number + (text or 0) <= BROADCAST_RULE_BYTES


def match_rules(windows: DataFrame, rules: DataFrame, *,
                broadcast_limit: int = BROADCAST_RULE_LIMIT,
                scale: int = AVERAGE_SCALE) -> DataFrame:
    """Every (window, rule) pair where the rule fires, with the window's columns, the rule's
    columns (id as rule_id) and the flags temp_match and hum_match.

    `rules` must be a bounded (batch) DataFrame. Its size is checked: up to `broadcast_limit`
    rows and BROADCAST_RULE_BYTES it is broadcast and joined by a nested loop on the band condition; above it the
    exact join through the interval index is used. `scale` is the number of decimals of the
    averages, which the index relies on.
    """
    rules = rules.withColumnRenamed("id", "rule_id")
    if can_broadcast(rules, broadcast_limit):
        matched = windows.join(F.broadcast(rules), fires(), "inner")
    else:
        matched = _indexed_band_join(windows, rules, scale)
    return matched.select(*windows.columns, *rules.columns, *band_flags())


# Interval index ---------------------------------------------------------------------------
#
# Averages are multiples of 10^-scale, so in integer units u = average * 10^scale a strict
# band (low, high) is the closed integer range [low * 10^scale + 1, high * 10^scale - 1].
# A closed range splits into at most two aligned blocks per level (a block at level L holds
# the 2^L integers sharing u >> L), and every value lies in exactly one block per level, so
# joining (level, u >> L) of each value with the blocks of each band finds every pair whose
# value is in the band exactly once. INT bounds times 10^scale stay below 2^41 in magnitude
# for scale <= 2; values are shifted by 2^42 to make them non-negative.

_SHIFT = 1 << 42
_LEVELS = 44

# Wide bands share a few blocks, and many windows share an average. Rules are therefore dealt to
# this many shares, and a value meets each share under a key of its own.
_SHARES = 32


def _band_blocks(low: str, high: str, unit: int) -> Column:
    """Array of (level, block) structs covering the integer range of a strict band; empty when
    the band is unusable."""
    a = f"(cast(`{low}` AS BIGINT) * {unit} + {1 + _SHIFT})"
    b = f"(cast(`{high}` AS BIGINT) * {unit} - 1 + {_SHIFT})"
    # Whole blocks of level L inside [a, b] are lo..hi; those of level L + 1 are plo..phi.
    # A block is kept when its parent block is not wholly inside the range.
    lo = f"shiftright({a} + shiftleft(1L, L) - 1, L)"
    hi = f"(shiftright({b} + 1, L) - 1)"
    plo = f"shiftright({a} + shiftleft(1L, L + 1) - 1, L + 1)"
    phi = f"(shiftright({b} + 1, L + 1) - 1)"
    no_parent = f"({plo} > {phi})"
    left = f"CASE WHEN {lo} <= {hi} AND ({no_parent} OR {lo} < {plo} * 2) THEN {lo} END"
    right = f"CASE WHEN {lo} < {hi} AND ({no_parent} OR {hi} > {phi} * 2 + 1) THEN {hi} END"
    blocks = (
        f"filter(flatten(transform(sequence(0, {_LEVELS - 1}), L -> array("
        f"named_struct('level', L, 'block', {left}), "
        f"named_struct('level', L, 'block', {right})))), s -> s.block IS NOT NULL)"
    )
    return F.expr(
        f"CASE WHEN `{low}` IS NOT NULL AND `{high}` IS NOT NULL AND {a} <= {b} THEN {blocks} "
        f"ELSE cast(array() AS ARRAY<STRUCT<level: INT, block: BIGINT>>) END"
    )


def _by_metric(of_metric) -> Column:
    """One row per metric and element of the array `of_metric(metric)`: a struct of metric, item."""
    def tagged(index: int, items: Column) -> Column:
        return F.transform(items, lambda item: F.struct(F.lit(index).alias("metric"), item.alias("item")))

    return F.explode(F.concat(*[tagged(i, of_metric(m)) for i, m in enumerate(METRICS)])).alias("_in")


def _indexed_band_join(windows: DataFrame, rules: DataFrame, scale: int) -> DataFrame:
    """Band join through equi-joins only. The distinct averages are matched with the rules' blocks
    once; windows then find their rules by average. (A stream, whose micro-batches close few
    windows, looks its averages up directly.) Each firing pair is kept once, from the first
    metric whose band matches, so identical rules each keep their own row."""
    unit = 10**scale
    share = F.pmod(F.xxhash64(*rules.columns), F.lit(_SHARES)).cast("int").alias("_share")
    bands = rules.select(F.struct(*rules.columns).alias("_rule"), share, _by_metric(
        lambda m: _band_blocks(m.low, m.high, unit))).select(
        "_rule", "_share", F.col("_in.metric").alias("_metric"), F.col("_in.item.level").alias("_level"),
        F.col("_in.item.block").alias("_block"))
    levels = [r[0] for r in bands.select("_level").distinct().collect()]
    averages = windows.select(F.struct(*windows.columns).alias("_window"), _by_metric(
        lambda m: F.array(F.round(F.col(m.average) * unit).cast("long")))).select(
        "_window", F.col("_in.metric").alias("_metric"), F.col("_in.item").alias("_value")
    ).where(F.col("_value").isNotNull())
    shares = F.explode(F.array(*map(F.lit, range(_SHARES)))).alias("_share")

    def with_rules(values: DataFrame) -> DataFrame:
        # dealt by share, so that an average is spread also where Spark broadcasts the rules
        dealt = values.select("*", shares).repartition("_metric", "_value", "_share")
        at_levels = F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("_level")
        return dealt.select("*", at_levels).withColumn(
            "_block", F.expr(f"shiftright(_value + {_SHIFT}, _level)")).join(
            bands, ["_metric", "_level", "_block", "_share"])

    if windows.isStreaming:
        found = with_rules(averages)
    else:
        known = with_rules(averages.select("_metric", "_value").distinct()).select(
            "_metric", "_value", "_share", "_rule")
        found = averages.select("*", shares).join(known, ["_metric", "_value", "_share"])
    # A pair matching on several metrics is kept only where it matched its first metric.
    first_match = F.lit(False)
    earlier = F.lit(False)
    for i, m in enumerate(METRICS):
        first_match = first_match | ((F.col("_metric") == i) & ~earlier)
        earlier = earlier | in_band(m.average, m.low, m.high)
    return found.select("_metric", "_window.*", "_rule.*").where(first_match)


def to_alerts(matches: DataFrame) -> DataFrame:
    """Alert columns of matched pairs: window bounds and averages from the window, code and
    message from the rule."""
    return matches.select(*ALERT_COLUMNS)


def route_alerts(matches: DataFrame) -> DataFrame:
    """Route each matched pair: always to the combined route, and also to each metric route
    whose band matched. Columns: route, then the alert columns."""
    routes = F.array(F.lit(COMBINED_ROUTE), *[F.when(F.col(m.match), F.lit(m.route)) for m in METRICS])
    return matches.select(F.explode(F.array_compact(routes)).alias("route"), *ALERT_COLUMNS)


def metric_alerts(matches: DataFrame, metric) -> DataFrame:
    """Alerts of a single metric route: pairs whose band of that metric matched."""
    return matches.where(F.col(metric.match)).select(*ALERT_COLUMNS)
