"""Time expressions: epoch conversion, text parsing, cursors and formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Formats of the reports, in Spark datetime patterns.
MONTH_KEY = "yyyy-MM"
YEAR_KEY = "yyyy"
MONTH_LABEL = "MMMM-yyyy"
DAY_TEXT = "MM/dd/yyyy"
CURSOR_TEXT = "yyyy-MM-dd'T'HH:mm:ss"
PAGE_TIME = "yyyy-MM-dd HH:mm:ss"


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp floored to the second.

    Floor division keeps times before 1970 right: -1500 ms is 23:59:58.
    The arithmetic stays on TIMESTAMP_NTZ, so the session zone never applies.
    """
    seconds = F.floor(ms / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_NTZ))


def parse_page_time(text: Column) -> Column:
    """Catalog page time text ``yyyy-MM-dd HH:mm:ss`` to a timestamp, else null."""
    return F.try_to_timestamp(text, F.lit(PAGE_TIME)).cast("timestamp_ntz")


def floor_minute(ts: Column) -> Column:
    """Truncate a zone-less timestamp to its minute, staying zone-less."""
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_window(year: int, month: int) -> tuple[str, str]:
    """Half-open [start, end) bounds of one calendar month as literals."""
    start = f"{year:04d}-{month:02d}-01 00:00:00"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"{ny:04d}-{nm:02d}-01 00:00:00"
    return start, end


def year_window(year: int) -> tuple[str, str]:
    return f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


def to_local(ts: Column, zone: str) -> Column:
    """Shift a UTC wall-clock timestamp to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)
