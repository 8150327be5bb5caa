"""Column expressions that turn wire text into typed values.

All of them are built-in Spark expressions (regular expressions, try_cast), so they stay
inside whole-stage code generation and never fail a job on bad input: anything that cannot
be read becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sensor key: optional surrounding white space of any kind, at most one double quote on each side,
# then a signed decimal integer.
_KEY_PATTERN = r'(?U)^\s*"?\s*([+-]?[0-9]+)\s*"?\s*$'

# A finite decimal number, optionally with an exponent (the form JSON numbers are written in).
_NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer written as an optional sign and decimal digits, with white space of any kind around.
_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"

# An ISO-8601 date-time: date, 'T' or a space, time with optional seconds and fraction,
# optional zone ('Z' or an offset).
_ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_HAS_ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a Spark
# timestamp holds. Values outside it (epoch milliseconds, for one) are not usable times.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """Text with surrounding white space removed, read as an INT if it is an optional sign
    followed by decimal digits and fits; NULL for anything else (fractions included)."""
    digits = F.regexp_extract(_col(text), _INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def sensor_id(key: Column | str) -> Column:
    """Sensor id from a record key: UTF-8 text with one leading and one trailing double quote
    and surrounding white space removed, read as a decimal INT. NULL when the key is NULL,
    empty, not a number or out of INT range."""
    digits = F.regexp_extract(_col(key).cast("string"), _KEY_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def key_text(key: Column | str) -> Column:
    """Key bytes as text; NULL when the key is NULL or empty."""
    return F.nullif(_col(key).cast("string"), F.lit(""))


def epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds written as a finite decimal number, as a DECIMAL, so that nothing is
    rounded up to the next second; NULL for other text (NaN, dates, words)."""
    t = _col(text)
    # the cast would round a fraction of more than 18 digits, perhaps up to the next second
    cut = F.when(F.length(t) > 28, F.regexp_replace(t, r"(\.[0-9]{18})[0-9]+", "$1")).otherwise(t)
    return F.when(t.rlike(_NUMBER_PATTERN), F.trim(cut).try_cast("decimal(38,18)"))


def seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds truncated to whole seconds as a UTC TIMESTAMP; NULL outside years
    1-9999 (epoch milliseconds, for one, are not usable times)."""
    s = _col(seconds)
    usable = s.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(usable, F.timestamp_seconds(s.cast("long")))


def epoch_seconds_to_timestamp(text: Column | str) -> Column:
    """Epoch seconds written as a finite decimal number, truncated to whole seconds, as a UTC
    TIMESTAMP. NULL for other text (NaN, dates, words) and for times outside years 1-9999."""
    return seconds_to_timestamp(epoch_seconds(text))


def iso_timestamp(text: Column | str) -> Column:
    """ISO-8601 date-time text, with or without 'T', fraction or zone, as a TIMESTAMP.
    Text without a zone is read as UTC, whatever the session time zone."""
    t = F.trim(_col(text))
    zoned = F.when(t.rlike(_HAS_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(_ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def utc_timestamp(text: str) -> Column:
    """A literal UTC date-time, 'yyyy-MM-dd HH:mm:ss', as a TIMESTAMP, whatever the session
    time zone."""
    return iso_timestamp(F.lit(text))
