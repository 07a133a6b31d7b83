"""Descriptive analysis of the trips: summary statistics, outliers and plot data."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rainfare.models.moments import collect_moments
from rainfare.operators.demand import (
    count_by_time_parts,
    compute_daily_counts,
    rank_hours_by_count,
)
from rainfare.operators.density import compute_binned_kde
from rainfare.operators.histograms import (
    histograms,
    count_by_grid_cell,
    compute_value_ranges,
)
from rainfare.operators.outliers import (
    box_plots,
    compute_histograms_and_box_plots,
    find_zscore_outliers,
)
from rainfare.operators.profile import collect_by_measure, describe_measures
from rainfare.operators.reshape import filter_to_categories
from rainfare.plans.trips.rides import (
    FARE_COL,
    KEY_COL,
    MEASURES,
    FEATURE_OFFSETS,
    VALID_PASSENGER_COUNTS,
    PASSENGER_COUNT_COL,
    RAW_MEASURES,
    PICKUP_TIME_COL,
    TIME_FEATURES,
    in_city,
    read_trips,
    filter_valid_trips,
    with_distance,
    with_time_features,
)
from rainfare.sources.folders import OutputDirectory, checkpointed
from rainfare.sources.tables import create_local_df

# Cell size of the 2D histogram of distance and fare.
CELL_KM, CELL_DOLLARS = 1.0, 2.0

QUARTILE_RANK_ERROR = 0.001


def _count_fare_distance_cells(trips: DataFrame) -> DataFrame:
    cell_counts = count_by_grid_cell(trips, "distance", FARE_COL, CELL_KM, CELL_DOLLARS)
    return cell_counts.withColumnsRenamed(
        {"x_cell": "distance_cell", "y_cell": "fare_cell"}
    )


def trip_descriptive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute missing-value counts and summary statistics for each measure of the raw trips.

    Writes the result to ``summary``, along with ``box_plots``, ``histograms``, ``fare_by_distance``, ``trips_by_hour``
    and ``trips_by_day``. The plots reuse the summary's quartiles and ranges to avoid recomputing them.
    """
    output = OutputDirectory(spark, output_dir, "trip_descriptive_report")
    trips = with_distance(read_trips(spark, data_dir))
    count_exprs = (
        "measure",
        "n_present",
        "n_missing",
        "try_divide(n_missing, n_present + n_missing) AS missing_share",
    )
    stat_cols = ("mean", "std", "minimum", "q1", "q2", "q3", "maximum")
    summary = output.save(
        "summary",
        describe_measures(trips, MEASURES).selectExpr(*count_exprs, *stat_cols),
    )
    histogram_bins, box_plot_stats = compute_histograms_and_box_plots(
        trips, collect_by_measure(summary)
    )
    hourly_counts = checkpointed(
        count_by_time_parts(trips, PICKUP_TIME_COL, "date", "hour")
    )
    output.save_all(
        box_plots=lambda: filter_to_categories(
            box_plot_stats, {"measure": RAW_MEASURES}
        ),
        histograms=lambda: histogram_bins,
        fare_by_distance=lambda: _count_fare_distance_cells(trips),
        trips_by_hour=lambda: rank_hours_by_count(hourly_counts),
        trips_by_day=lambda: compute_daily_counts(hourly_counts),
    )
    return summary


def trip_boxplot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plots and outlier counts for the fare, passenger count and coordinates of the raw trips."""
    trips = read_trips(spark, data_dir)
    return box_plots(trips, collect_by_measure(describe_measures(trips, RAW_MEASURES)))


def approx_trip_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences for each trip measure from approximate quartiles, with exact counts of values outside them."""
    trips = with_distance(read_trips(spark, data_dir))
    box_plot_stats = box_plots(
        trips,
        collect_by_measure(
            describe_measures(trips, MEASURES, rank_error=QUARTILE_RANK_ERROR)
        ),
    )
    return box_plot_stats.selectExpr(
        "measure",
        "n",
        "q1",
        "q2",
        "q3",
        "fence_low",
        "fence_high",
        "n_low + n_high AS n_outliers",
    )


def trip_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that are more than three standard deviations from their column mean."""
    return find_zscore_outliers(
        read_trips(spark, data_dir), RAW_MEASURES, keep=[KEY_COL]
    )


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each measure of the trips within the city bounds."""
    trips = with_distance(read_trips(spark, data_dir).filter(in_city()))
    return histograms(trips, compute_value_ranges(trips, MEASURES))


def approx_trip_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned kernel density estimates of fare and distance for valid trips, by passenger count."""
    trips = with_distance(filter_valid_trips(read_trips(spark, data_dir)))
    return compute_binned_kde(
        trips, [FARE_COL, "distance"], PASSENGER_COUNT_COL, VALID_PASSENGER_COUNTS
    )


def fare_distance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of distance and fare with cells of 1 km by 2 dollars, along with their correlation."""
    return _count_fare_distance_cells(
        with_distance(filter_valid_trips(read_trips(spark, data_dir)))
    )


def trip_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of fare, distance, passenger count, coordinates and time features for valid trips."""
    variables = sorted([*MEASURES, *TIME_FEATURES])
    trips = with_time_features(
        with_distance(filter_valid_trips(read_trips(spark, data_dir)))
    )
    moments = collect_moments(trips, variables, FEATURE_OFFSETS)
    rows = []
    for (i, variable_a), (j, variable_b) in combinations(enumerate(variables), 2):
        is_defined = moments is not None and moments.varies[i] and moments.varies[j]
        rows.append(
            (
                variable_a,
                variable_b,
                moments.n if moments else 0,
                moments.correlation[i, j] if is_defined else None,
            )
        )
    return create_local_df(
        spark,
        rows,
        "variable_a string, variable_b string, n bigint, correlation double",
    )
