"""Event counts by hour, date and weekday.

All operators build on counts grouped by calendar parts, whose cardinality is bounded regardless of event volume.
"""

from pyspark.sql import DataFrame

from rainfare.functions.clock import extract_calendar_part
from rainfare.functions.expressions import to_sql_literals, aliased_columns, quoted
from rainfare.operators.frequencies import count_values, with_share
from rainfare.operators.quantiles import QUARTILES
from rainfare.operators.reshape import reindex_to_grid

HOURS = range(24)


def count_by_time_parts(df: DataFrame, time_col: str, *parts: str) -> DataFrame:
    """Count rows as ``n`` for each observed combination of calendar parts, excluding null timestamps."""
    non_null_df = df.filter(f"{quoted(time_col)} IS NOT NULL")
    return count_values(
        non_null_df.withColumns(
            {part: extract_calendar_part(time_col, part) for part in parts}
        ),
        *parts,
    )


def rank_hours_by_count(hourly_df: DataFrame) -> DataFrame:
    """Return the count, share and rank of all 24 hours, given counts by ``hour``. Tied hours get the same rank."""
    counts_df = reindex_to_grid(
        hourly_df.groupBy("hour").agg(*aliased_columns(n="sum(n)")),
        {"hour": HOURS},
        zeros=["n"],
    )
    return with_share(counts_df).selectExpr(
        "*", "rank() OVER (ORDER BY n DESC) AS demand_rank"
    )


def compute_daily_counts(hourly_df: DataFrame) -> DataFrame:
    """Roll up counts by ``date`` and ``hour`` to a weekday and count for every date from the first to the last.

    ``peak_hour`` is the day's busiest hour, with ties going to the earliest. It is null for days with no events.
    """
    daily_df = hourly_df.groupBy("date").agg(
        *aliased_columns(n="sum(n)", peak_hour="min_by(hour, struct(-n, hour))")
    )
    # Fill date gaps by expanding each observed date into a range that ends the day before the next observed date.
    ranges_df = daily_df.selectExpr(
        "*", "coalesce(date_sub(lead(date) OVER (ORDER BY date), 1), date) AS last_day"
    )
    return ranges_df.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, date))) AS later"
    ).selectExpr(
        "date_add(date, later) AS date",
        "weekday(date_add(date, later)) AS weekday",
        "if(later = 0, n, 0) AS n",
        "if(later = 0, peak_hour, NULL) AS peak_hour",
    )


def describe_counts_by_weekday(daily_df: DataFrame) -> DataFrame:
    """Summarize daily counts by weekday. With only one row per day, Spark's exact ``percentile`` is safe to use."""
    quartiles_sql = f"percentile(n, array({to_sql_literals(QUARTILES.values())}))"
    return daily_df.groupBy("weekday").agg(
        *aliased_columns(
            n_days="count(*)",
            total="sum(n)",
            mean="avg(n)",
            std="stddev_samp(n)",
            minimum="min(n)",
        ),
        *aliased_columns(
            **{name: f"{quartiles_sql}[{i}]" for i, name in enumerate(QUARTILES)}
        ),
        *aliased_columns(maximum="max(n)"),
    )
