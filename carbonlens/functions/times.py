"""Time derivations: sounding ids, TAI93 seconds and local wall-clock time.

All results are TIMESTAMP_NTZ holding UTC (or local) wall time, computed with
field arithmetic so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of the TAI93 clock used by the fluorescence product: 1993-01-01 00:00:00 UTC.
TAI93_EPOCH = "1993-01-01 00:00:00"


def _id_digits(sounding_id: Column) -> Column:
    # Decimal text of a non-negative id; negative ids have no valid time.
    return F.when(sounding_id >= 0, sounding_id.cast("string"))


def _part(digits: Column, start: int, length: int) -> Column:
    return F.substring(digits, start, length).try_cast("int")


def sounding_time(sounding_id: Column) -> Column:
    """UTC second encoded in the first 14 digits (yyyyMMddHHmmss) of a sounding id.

    An id with fewer than 14 digits or an impossible date or time gives null.
    """
    d = _id_digits(sounding_id)
    return F.when(
        (F.length(d) >= 14) & (_part(d, 13, 2) < 60),
        F.try_make_timestamp_ntz(
            _part(d, 1, 4), _part(d, 5, 2), _part(d, 7, 2), _part(d, 9, 2), _part(d, 11, 2), _part(d, 13, 2)
        ),
    )


def sounding_minute(sounding_id: Column) -> Column:
    """UTC minute from digits 1-12 (yyyyMMddHHmm) of a sounding id, seconds zero."""
    d = _id_digits(sounding_id)
    return F.when(
        F.length(d) >= 12,
        F.try_make_timestamp_ntz(
            _part(d, 1, 4), _part(d, 5, 2), _part(d, 7, 2), _part(d, 9, 2), _part(d, 11, 2), F.lit(0)
        ),
    )


def tai93_time(seconds: Column) -> Column:
    """1993-01-01 plus floor(seconds * 1e6) microseconds; leap seconds are ignored."""
    micros = F.floor(seconds * F.lit(1_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit(TAI93_EPOCH).cast("timestamp_ntz"))


def local_wall_time(utc: Column, tz: Column) -> Column:
    """UTC wall time shown on the clock of an IANA zone, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), tz, utc)


def local_time_text(local: Column) -> Column:
    """Short local-time text: two-digit year, 24-hour clock (MM/dd/yy HH:mm)."""
    return F.date_format(local, "MM/dd/yy HH:mm")


def obs_date_token(source_file: Column) -> Column:
    """Third '_'-separated token of a granule name: the observation date as yyMMdd."""
    return F.split_part(source_file, F.lit("_"), F.lit(3))


def obs_year(source_file: Column) -> Column:
    """2000 plus the first two characters of the date token, null if not digits."""
    yy = F.substring(obs_date_token(source_file), 1, 2)
    return F.when(yy.rlike("^[0-9]{2}$"), F.lit(2000) + yy.cast("int"))


def obs_date(source_file: Column) -> Column:
    """Observation date of a granule name, null when the token is not a valid yyMMdd."""
    tok = obs_date_token(source_file)
    return F.when(
        tok.rlike("^[0-9]{6}$"),
        F.try_make_timestamp_ntz(
            F.lit(2000) + F.substring(tok, 1, 2).cast("int"),
            F.substring(tok, 3, 2).cast("int"),
            F.substring(tok, 5, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )
