"""Column expressions shared by every job.

All but the IEEE-754 byte codec are built from Spark's own SQL functions and
run inside whole-stage code generation.  Spark has no function exposing a
double's bit pattern, so that codec is an Arrow-batched pandas UDF; it only
touches the few cells written to or read from the latest-value store.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 date-time accepted by the lenient parser: date, 'T', time, an
# optional fraction and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
# The strict form: exactly six fractional digits and no zone.
MICROS_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"
MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- sites ------------------------------------------------------------------

def location_part(location, index: int) -> Column:
    """The index-th comma-separated part of a "lat,lon" text as a double.

    Surrounding white space is trimmed; a missing, empty or non-numeric part is
    null and parts after the second are ignored.
    """
    part = F.get(F.split(_col(location), ","), index)
    return F.trim(part).try_cast("double")


def parse_location(location) -> tuple[Column, Column]:
    """(lat, lon) parsed from a "lat,lon" text."""
    return location_part(location, 0), location_part(location, 1)


# --- times ------------------------------------------------------------------

def parse_ts_lenient(text) -> Column:
    """ISO-8601 date-time with optional fraction and optional zone, as UTC.

    Text without a zone is read in the session zone, which jobs pin to UTC.
    Anything that is not of that shape, or is not a real date, is null.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATETIME), F.try_to_timestamp(t))


def parse_ts_strict(text) -> Column:
    """Only ``yyyy-MM-ddTHH:mm:ss.ffffff`` without a zone; else null."""
    t = _col(text)
    return F.when(t.rlike(MICROS_DATETIME), F.try_to_timestamp(t, F.lit(MICROS_PATTERN)))


def parse_ts_millis(text) -> Column:
    """The text with its fraction cut to three digits, read leniently."""
    cut = F.regexp_replace(_col(text), r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})\d+", "$1")
    return parse_ts_lenient(cut)


PARSERS = {"lenient": parse_ts_lenient, "strict": parse_ts_strict, "millis": parse_ts_millis}


def epoch_seconds(ts) -> Column:
    """Floor of the epoch seconds of a timestamp, as bigint."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def event_date(ts) -> Column:
    return F.to_date(_col(ts))


def event_hour(ts) -> Column:
    return F.hour(_col(ts))


def format_ts_seconds_utc(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``, fraction dropped."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")


def format_ts_micros(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` without zone."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


# --- text forms of numbers ----------------------------------------------------

def decimal_text(x) -> Column:
    """A double in shortest decimal form without exponent (``44.0``, ``0.0004``)."""
    c = _col(x)
    plain = c.cast("string")
    as_decimal = c.try_cast("decimal(38,18)")
    expanded = F.regexp_replace(F.regexp_replace(as_decimal.cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        plain.contains("E") & as_decimal.isNotNull(), expanded
    ).otherwise(plain)


def geo_key(lat, lon, precision: int = 3) -> Column:
    """Rounded site key: each coordinate rounded half-up, joined by '#'."""
    return F.concat_ws(
        "#", decimal_text(F.round(_col(lat), precision)), decimal_text(F.round(_col(lon), precision))
    )


def row_key(lat, lon, prefix: str | None = None) -> Column:
    """Serving-store row key ``prefix#lat#lon`` from unrounded coordinates."""
    parts = [decimal_text(_col(lat)), decimal_text(_col(lon))]
    if prefix:
        parts.insert(0, F.lit(prefix))
    return F.concat_ws("#", *parts)


def location_text(lat, lon) -> Column:
    """``lat,lon`` in shortest decimal form, as the feeds write sites."""
    return F.concat_ws(",", decimal_text(_col(lat)), decimal_text(_col(lon)))


# --- text ---------------------------------------------------------------------

def title_case(text) -> Column:
    """Each run of letters starts upper case and continues lower case."""
    runs = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.when(_col(text).isNull(), None).otherwise(F.array_join(cased, ""))


# --- fixed-width byte encodings of the serving store ----------------------------

def long_to_bytes(x) -> Column:
    """8-byte big-endian two's-complement encoding of a bigint."""
    return F.unhex(F.lpad(F.hex(_col(x).cast("bigint")), 16, "0"))


def bytes_to_long(b) -> Column:
    """Decode 8 big-endian bytes as a signed bigint; other lengths give null."""
    c = _col(b)
    return F.when(F.length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


@F.pandas_udf(T.BinaryType())
def _double_to_bytes(values: pd.Series) -> pd.Series:
    """Big-endian IEEE-754 bytes of each double, vectorised over an Arrow batch."""
    raw = values.to_numpy(dtype="float64", na_value=np.nan).astype(">f8").tobytes()
    out = pd.Series([raw[i * 8:(i + 1) * 8] for i in range(len(values))], dtype=object)
    return out.where(values.notna(), None)


@F.pandas_udf(T.DoubleType())
def _bytes_to_double(values: pd.Series) -> pd.Series:
    """Doubles from 8-byte big-endian IEEE-754 values; other lengths give null."""
    ok = values.map(lambda b: b is not None and len(b) == 8)
    buf = b"".join(b if good else b"\x00" * 8 for b, good in zip(values, ok))
    decoded = pd.Series(np.frombuffer(buf, dtype=">f8").astype("float64"), index=values.index)
    return decoded.where(ok, None)


def double_to_bytes(x) -> Column:
    """8-byte big-endian IEEE-754 encoding of a double."""
    c = _col(x).cast("double")
    # pandas takes NaN for null, so NaN doesn't pass through it.
    return F.when(F.isnan(c), F.unhex(F.lit("7FF8000000000000"))).otherwise(_double_to_bytes(c))


def bytes_to_double(b) -> Column:
    nan = F.hex(_col(b)).rlike("^[7F]FF(?!0{13}$).{13}$")
    return F.when(nan, F.lit(float("nan"))).otherwise(_bytes_to_double(_col(b)))


def bool_to_byte(x) -> Column:
    """One byte: 0xFF for true, 0x00 for false."""
    return F.when(_col(x).isNull(), None).otherwise(F.unhex(F.when(_col(x), F.lit("FF")).otherwise(F.lit("00"))))


def byte_to_bool(b) -> Column:
    c = _col(b)
    return F.when(F.length(c) == 1, F.hex(c) != "00")


def text_to_bytes(x) -> Column:
    return F.encode(_col(x), "UTF-8")


def bytes_to_text(b) -> Column:
    return F.decode(_col(b), "UTF-8")
