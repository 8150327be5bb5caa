"""Incident notices: one when a rule starts firing and one when it is over.

The alert job's closed windows are matched with the rules as usual. Each rule then keeps its open
incident as keyed state in the checkpoint, with an event-time timer for the moment when the window
that would have continued it can no longer come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from bandwatch.operators.incidents import LENGTH, SLIDE
from bandwatch.streaming.alerts import alert_matches, fixed_rules
from bandwatch.streaming.triggers import start, with_trigger

_EXTREMES = {"min_temp": np.fmin, "max_temp": np.fmax, "min_hum": np.fmin, "max_hum": np.fmax}
_RUN = ["first", "last", *_EXTREMES, "code", "message"]
_RUN_TYPES = ("first long, last long, min_temp double, max_temp double, min_hum double, "
              "max_hum double, code int, message string")

NOTICE_SCHEMA = ("rule_id int, started timestamp, notice string, ended timestamp, windows long, "
                 "min_temp double, max_temp double, min_hum double, max_hum double, code int, message string")


def _runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Longest runs of consecutive slides, in order, given windows or shorter runs in any order."""
    rows = rows.sort_values("first", ignore_index=True)
    starts = np.flatnonzero(np.r_[True, rows["first"].to_numpy()[1:] != rows["last"].to_numpy()[:-1] + 1])
    ends = np.r_[starts[1:], len(rows)] - 1
    runs = rows.iloc[starts].reset_index(drop=True)
    runs["last"] = rows["last"].to_numpy()[ends]
    for name, merge in _EXTREMES.items():
        runs[name] = merge.reduceat(rows[name].to_numpy("float64", na_value=np.nan), starts)
    return runs


class IncidentTracker(StatefulProcessor):
    """Per rule: the open incident, and the notices that each batch of closed windows gives."""

    def init(self, handle) -> None:
        self._handle = handle
        self._open = handle.getValueState("open", _RUN_TYPES)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # each chunk is reduced to its runs, so a rule that always fires holds a few rows
        runs = pd.concat([_runs(chunk[_RUN]) for chunk in rows], ignore_index=True)
        known = self._open.get() if self._open.exists() else None
        if known is not None:
            self._handle.deleteTimer(_over(known[1]))
            runs = pd.concat([pd.DataFrame([tuple(known)], columns=_RUN), runs], ignore_index=True)
        runs = _runs(runs)
        opened = runs if known is None else runs[runs["first"] != known[0]]
        # a later run shows that those before it are over; the last one may go on
        last = [None if pd.isna(v) else v for v in runs.iloc[-1].astype(object)]
        self._open.update((int(last[0]), int(last[1]), *last[2:6],
                           None if last[6] is None else int(last[6]), last[7]))
        self._handle.registerTimer(_over(int(last[1])))
        yield _notices(key, opened, "opened")
        yield _notices(key, runs.iloc[:-1], "closed")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame([tuple(self._open.get())], columns=_RUN)
        self._open.clear()
        yield _notices(key, known, "closed")

    def close(self) -> None:
        pass


def _over(last: int) -> int:
    """When an incident whose last window began with slide `last` is over, in milliseconds: at the
    end of the window that would have continued it."""
    return ((last + 1) * SLIDE + LENGTH) * 1000


def _notices(key: tuple, runs: pd.DataFrame, notice: str) -> pd.DataFrame:
    out = pd.DataFrame({"rule_id": np.full(len(runs), key[0], "int32"), "first": runs["first"].astype("int64"),
                        "notice": notice})
    for name in ["last", *_EXTREMES]:
        out[name] = runs[name].astype("float64") if notice == "closed" else np.nan
    out["code"], out["message"] = runs["code"].astype("Int32"), runs["message"].astype(object)
    return out


def incident_notices(matches: DataFrame) -> DataFrame:
    """Notices of a stream of firing (window, rule) pairs whose windows are final: 'opened' with the
    first window of an incident, 'closed' once the watermark shows that it is over, then with its
    end, number of windows and extreme averages. Columns as in NOTICE_SCHEMA."""
    fired = matches.select(
        "rule_id", F.expr(f"unix_seconds(win_start) div {SLIDE}").alias("first"),
        F.expr(f"unix_seconds(win_start) div {SLIDE}").alias("last"),
        F.col("avg_temp").alias("min_temp"), F.col("avg_temp").alias("max_temp"),
        F.col("avg_hum").alias("min_hum"), F.col("avg_hum").alias("max_hum"), "code", "message")
    notices = fired.groupBy("rule_id").transformWithStateInPandas(
        IncidentTracker(), "rule_id int, first long, notice string, last double, min_temp double, "
        "max_temp double, min_hum double, max_hum double, code int, message string", "append", "eventTime")
    last = F.nanvl("last", F.lit(None)).cast("long")
    return notices.select(
        "rule_id", F.timestamp_seconds(F.col("first") * SLIDE).alias("started"), "notice",
        F.timestamp_seconds(last * SLIDE + LENGTH).alias("ended"),
        (last - F.col("first") + 1).alias("windows"),
        *[F.nanvl(name, F.lit(None)).alias(name) for name in _EXTREMES], "code", "message")


def start_incident_notices(records: DataFrame, rules: DataFrame, path: str, checkpoint: str, *,
                           trigger: str | None = None, state_partitions: int | None = None,
                           **window_options) -> StreamingQuery:
    """Deliver incident notices to a Parquet folder. Offsets, open windows and open incidents are kept
    at `checkpoint`, so an incident that is open when the job stops goes on after a restart, and no
    notice is sent twice."""
    notices = incident_notices(alert_matches(records, fixed_rules(rules, checkpoint), **window_options))
    writer = (notices.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(with_trigger(writer, trigger), records.sparkSession, state_partitions)
