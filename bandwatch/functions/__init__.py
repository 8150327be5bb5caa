"""Column expressions: decoding of wire fields, exact rounding and band tests."""

from bandwatch.functions.bands import in_band
from bandwatch.functions.stats import rounded_mean
from bandwatch.functions.wire import (
    epoch_seconds_to_timestamp,
    iso_timestamp,
    key_text,
    sensor_id,
    strict_int,
)

__all__ = [
    "epoch_seconds_to_timestamp",
    "in_band",
    "iso_timestamp",
    "key_text",
    "rounded_mean",
    "sensor_id",
    "strict_int",
]
