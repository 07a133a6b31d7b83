"""DuckDB SQL fragments shared by the jobs' ``sql`` modules.

Those modules define a reference query for each job, written for clarity rather than scale. They reuse no constants or
expressions from the Spark code, so a test that compares the two can catch a bug in either.
"""

from collections.abc import Mapping, Sequence

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
TAIL_PERCENTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p99_9": 0.999,
    "p99_99": 0.9999,
}


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def not_nan(value: str) -> str:
    """Replace NaN with null. Avoids ``isnan``, which DuckDB evaluates from Parquet statistics that exclude NaN."""
    return f"CASE WHEN isfinite({value}) OR isinf({value}) THEN {value} END"


def subset(key: str) -> str:
    return f"CASE WHEN md5('1:' || {key}) < '33333333' THEN 'test' ELSE 'train' END"


def bin_id(value: str, edges: Sequence[float]) -> str:
    when_clauses = " ".join(
        f"WHEN {value} > '{low}'::DOUBLE AND {value} <= '{high}'::DOUBLE THEN {i}"
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    )
    return f"CASE WHEN NOT isfinite({value}) THEN NULL {when_clauses} END"


def bin_table(edges: Sequence[float]) -> str:
    rows = ", ".join(
        f"({i}, '({low:.1f}, {high:.1f}]')"
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    )
    return f"(FROM (VALUES {rows}) bins(bin_id, bin_label))"


def unpivot_measures(source: str, columns: Sequence[str]) -> str:
    """Unpivot ``columns`` of ``source`` into ``measure`` and ``value`` rows, replacing non-finite values with null."""
    values = ", ".join(finite_or_null(f"{name}::DOUBLE") for name in columns)
    return f"(SELECT *, unnest({list(columns)}) AS measure, unnest([{values}]) AS value FROM {source})"


def summary_aggregates(percentiles: Mapping[str, float]) -> str:
    """Build the aggregate expressions for the summary statistics of ``value``."""
    quantile_exprs = "".join(
        f"quantile_cont(value, {fraction}::DOUBLE) AS {name}, "
        for name, fraction in percentiles.items()
    )
    return f"avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum, {quantile_exprs} max(value) AS maximum"


def describe_measures(
    source: str, columns: Sequence[str], percentiles: Mapping[str, float] = QUARTILES
) -> str:
    return f"""
        SELECT measure, count(value) AS n_present, count(stack.measure) - count(value) AS n_missing,
               {summary_aggregates(percentiles)}
        FROM (SELECT unnest({list(columns)}) AS measure) LEFT JOIN {unpivot_measures(source, columns)} stack USING (measure)
        GROUP BY measure"""


def describe_labels(source: str, columns: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS measure,
                   coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS n_present,
                   coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_missing,
                   count(value) AS n_distinct,
                   first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
                   max(n) FILTER (value IS NOT NULL) AS top_count
            FROM (SELECT {name}::VARCHAR AS value, count(*) AS n FROM {source} GROUP BY 1)"""
        for name in columns
    )


def count_duplicates(source: str) -> str:
    return f"""
        SELECT coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS n_distinct,
               coalesce(sum(copies - 1), 0)::BIGINT AS n_duplicates, count(*) FILTER (copies > 1) AS n_repeated
        FROM (SELECT *, count(*) AS copies FROM {source} GROUP BY ALL)"""


def densities(source: str, columns: Sequence[str], group_col: str) -> str:
    return f"""
        WITH points AS (
            SELECT measure, {group_col}, value FROM {unpivot_measures(source, columns)}
            WHERE value IS NOT NULL AND {group_col} IS NOT NULL
        ), curves AS (
            SELECT measure, {group_col}, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
                   min(value) AS low, max(value) AS high
            FROM points GROUP BY measure, {group_col} HAVING low < high
        ), grid AS (
            SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
            FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM curves)
        )
        SELECT measure, {group_col}, point_no, n, x,
               sum(times * exp(-pow((x - value) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
        FROM grid JOIN (SELECT *, count(*) AS times FROM points GROUP BY ALL) USING (measure, {group_col})
        GROUP BY measure, {group_col}, point_no, n, x, h"""


def box_plots(source: str, columns: Sequence[str]) -> str:
    return f"""
        WITH boxes AS (
            SELECT measure, q1, q2, q3, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
            FROM ({describe_measures(source, columns)})
        )
        SELECT measure, count(value) AS n, q1, q2, q3, fence_low, fence_high,
               min(value) FILTER (value BETWEEN fence_low AND fence_high) AS whisker_low,
               max(value) FILTER (value BETWEEN fence_low AND fence_high) AS whisker_high,
               count(*) FILTER (value < fence_low) AS n_low, count(*) FILTER (value > fence_high) AS n_high
        FROM boxes LEFT JOIN {unpivot_measures(source, columns)} USING (measure)
        GROUP BY measure, q1, q2, q3, fence_low, fence_high"""


def histograms(source: str, columns: Sequence[str]) -> str:
    return f"""
        WITH points AS (
            SELECT measure, value, min(value) OVER whole AS a, max(value) OVER whole AS b
            FROM {unpivot_measures(source, columns)} WHERE value IS NOT NULL WINDOW whole AS (PARTITION BY measure)
        ), binned AS (
            SELECT measure, value, if(a = b, 0, least(floor(50 * (value - a) / (b - a)), 49)) AS bin_id FROM points
        ), bins AS (
            SELECT *, unnest(range(if(a = b, 1, 50)))::INTEGER AS bin_id
            FROM (SELECT DISTINCT measure, a, b FROM points)
        )
        SELECT measure, bin_id, a + bin_id * (b - a) / 50 AS lo, a + (bin_id + 1) * (b - a) / 50 AS hi,
               count(value) AS n
        FROM bins LEFT JOIN binned USING (measure, bin_id) GROUP BY measure, bin_id, a, b"""


def count_by_grid_cell(source: str, x: str, y: str, x_cell: str, y_cell: str) -> str:
    """Count the points in each grid cell. ``x_cell`` and ``y_cell`` are aliased expressions for the cell indices."""
    return f"""
        WITH points AS (FROM {source} WHERE isfinite({x}) AND isfinite({y}))
        SELECT {x_cell}, {y_cell}, count(*) AS n, (SELECT {finite_or_null(f"corr({x}, {y})")} FROM points) AS correlation
        FROM points GROUP BY 1, 2"""
