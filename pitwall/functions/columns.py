"""Scalar column expressions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The source's placeholder for an unknown value; it stays literal in text columns.
UNKNOWN = "\\N"

# A wall-clock start time: two-digit hours 00-23, minutes and seconds 00-59.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_clock_time(col: Column) -> Column:
    """True when the text is exactly ``HH:mm:ss`` with valid ranges, no blanks."""
    return F.coalesce(col.rlike(CLOCK_TIME_PATTERN), F.lit(False))


def start_timestamp(date_col: Column, time_col: Column) -> Column:
    """Combine a date and an ``HH:mm:ss`` text into a timestamp (session time zone).

    NULL when the time is missing, the placeholder, or not an exact clock
    time; a bad value never fails the job (unlike ``to_timestamp`` under ANSI)."""
    text = F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), time_col)
    return F.when(is_clock_time(time_col),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def display_name(name_struct: Column) -> Column:
    """``forename surname`` exactly as stored; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, and no trimming or Unicode
    normalisation is applied, so composed and decomposed spellings differ."""
    return F.concat(name_struct.getField("forename"), F.lit(" "),
                    name_struct.getField("surname"))


def position_score(position: Column, cutoff: int = 10) -> Column:
    """A 10-to-1 score for positions 1..cutoff, independent of awarded points."""
    return (F.lit(cutoff + 1) - position).cast("int")


def truncated_int(col: Column) -> Column:
    """Float to int truncating toward zero (4.5 -> 4); NULL stays NULL."""
    return col.cast("int")


def is_blank_marker(col: Column) -> Column:
    """True for NULL, empty-after-trim or the placeholder text."""
    t = F.trim(col)
    return col.isNull() | (t == F.lit("")) | (t == F.lit(UNKNOWN))


def add_lineage(df: DataFrame, data_source: str, file_date: str) -> DataFrame:
    """Stamp the data source label and drop date on every row."""
    return df.withColumns({"data_source": F.lit(data_source),
                           "file_date": F.lit(file_date)})


def add_audit_time(df: DataFrame, name: str = "ingestion_date", clock=None) -> DataFrame:
    """Stamp one timestamp on every row: the query's start time, or ``clock``
    (a datetime) when a run must be repeatable."""
    value = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return df.withColumn(name, value)


def scale_points(position: Column, scale: list[int]) -> Column:
    """Points for a finishing position under ``scale`` (index 0 is the winner);
    0 for positions beyond the scale and for NULL positions."""
    arr = F.array(*[F.lit(int(p)) for p in scale])
    return F.when((position >= 1) & (position <= len(scale)),
                  F.element_at(arr, position)).otherwise(F.lit(0)).cast("bigint")


# Lap and stop times as text: optional minutes, then seconds with a fraction
# ("1:26.782", "22.507").
DURATION_PATTERN = r"^(?:(\d+):)?(\d{1,2}\.\d{1,3})$"


def duration_ms(col: Column) -> Column:
    """Milliseconds of an ``m:ss.SSS`` or ``ss.SSS`` text; NULL for anything
    else (the placeholder, blanks, empty text)."""
    minutes = F.regexp_extract(col, DURATION_PATTERN, 1)
    seconds = F.regexp_extract(col, DURATION_PATTERN, 2)
    total = (F.when(minutes == "", F.lit(0)).otherwise(minutes.cast("int")) * 60000
             + F.round(seconds.cast("double") * 1000))
    return F.when(F.coalesce(col.rlike(DURATION_PATTERN), F.lit(False)),
                  total.cast("int"))
