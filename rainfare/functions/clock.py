"""Extract calendar parts from local timestamps.

These functions take ``timestamp_ntz`` columns and never cast to a timezone-aware timestamp, so the results are
unaffected by the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rainfare.functions.expressions import quoted

CALENDAR_PARTS = ("date", "year", "month", "weekday", "hour")


def extract_calendar_part(column: str, part: str) -> Column:
    """Extract one of ``CALENDAR_PARTS`` from a timestamp. Weekdays range from 0 (Monday) to 6 (Sunday)."""
    if part not in CALENDAR_PARTS:
        raise ValueError(
            f"Unknown calendar part {part!r}; choose from {CALENDAR_PARTS}"
        )
    return expr(f"{part}({quoted(column)})")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour.

    ``date_trunc`` would convert through the session time zone and skip an hour at the spring DST transition.
    """
    timestamp = quoted(column)
    return expr(
        f"CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return expr(f"trunc(date({quoted(column)}), 'month')")
