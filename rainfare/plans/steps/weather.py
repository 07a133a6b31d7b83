"""Single-step jobs on the weather observations."""

import math

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.bins import Bins
from rainfare.functions.categories import encode_ordinal
from rainfare.operators.density import compute_kde
from rainfare.operators.frequencies import (
    compute_category_shares,
    compute_conditional_shares,
    count_target_by_bin,
    count_values,
    count_values_by_group,
    compute_target_rates,
)
from rainfare.operators.histograms import (
    histograms,
    count_by_grid_cell,
    compute_value_ranges,
)
from rainfare.operators.outliers import box_plots
from rainfare.operators.profile import (
    collect_by_measure,
    count_duplicates,
    describe_labels,
    describe_measures,
)
from rainfare.operators.reshape import numeric_columns
from rainfare.plans.weather.observations import (
    CLOUD_MEASURES,
    COMPASS_POINTS,
    RAIN_FLAG_COLS,
    KEY_COL,
    MEASURES,
    TARGET_COL,
    WIND_DIRECTION_COLS,
    encode_flags,
    filter_labelled,
    read_observations,
    read_train,
    filter_rainfall_outliers,
)

HUMIDITY_BINS = Bins((-math.inf, 20, 40, 60, 80, 100))


def labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a null target. Missing values in other columns are preserved."""
    return filter_labelled(read_observations(spark, data_dir))


def encoded_rain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both rain flags of every labelled observation as 1, 0 or null."""
    return encode_flags(labelled_observations(spark, data_dir)).select(
        KEY_COL, *RAIN_FLAG_COLS
    )


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the encoded observations by data type, which excludes the two rain flags."""
    encoded = encode_flags(labelled_observations(spark, data_dir))
    return encoded.select(*numeric_columns(encoded))


def trimmed_train_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training observations with non-missing rainfall below 188 mm."""
    return filter_rainfall_outliers(read_train(spark, data_dir)).select(
        KEY_COL, "station", "rainfall", TARGET_COL
    )


def redelivered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate observations, comparing all columns including the ID."""
    return count_duplicates(read_observations(spark, data_dir))


def train_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure in the training set."""
    return describe_measures(read_train(spark, data_dir), MEASURES)


def train_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the station and wind direction columns of the training set."""
    return describe_labels(
        read_train(spark, data_dir), ["station", *WIND_DIRECTION_COLS]
    )


def target_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct raw target value, including null, to show how many labels are lost in encoding."""
    return count_values(read_observations(spark, data_dir), TARGET_COL)


def gust_direction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of gusts from each of the 16 compass points, for a wind rose plot."""
    return compute_category_shares(
        read_observations(spark, data_dir), "wind_gust_dir", COMPASS_POINTS
    )


def ordered_wind_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the wind directions clockwise from north so that they sort in compass order."""
    ordinals = [
        encode_ordinal(name, COMPASS_POINTS).alias(name) for name in WIND_DIRECTION_COLS
    ]
    return read_observations(spark, data_dir).select(KEY_COL, *ordinals)


def wind_shift_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the morning and afternoon wind directions, with shares conditioned on each in turn."""
    return compute_conditional_shares(
        read_observations(spark, data_dir),
        "wind_dir_9am",
        "wind_dir_3pm",
        COMPASS_POINTS,
    )


def cloud_counts_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cloud cover values in the training set by target class."""
    return count_values_by_group(
        read_train(spark, data_dir), CLOUD_MEASURES, TARGET_COL, (0, 1)
    )


def densities_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each continuous measure in the training set by target class."""
    continuous_measures = [name for name in MEASURES if name not in CLOUD_MEASURES]
    return compute_kde(
        read_train(spark, data_dir), continuous_measures, TARGET_COL, (0, 1)
    )


def humidity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation the ID of its afternoon humidity bin."""
    bin_id = HUMIDITY_BINS.bin_id("humidity_3pm").alias("bin_id")
    return read_observations(spark, data_dir).select(KEY_COL, "humidity_3pm", bin_id)


def rain_rate_by_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day rain rate for each afternoon humidity bin in the training set."""
    counts = count_target_by_bin(
        read_train(spark, data_dir), "humidity_3pm", HUMIDITY_BINS, TARGET_COL
    )
    return compute_target_rates(counts, HUMIDITY_BINS)


def weather_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for each weather measure."""
    observations = read_observations(spark, data_dir)
    return box_plots(
        observations, collect_by_measure(describe_measures(observations, MEASURES))
    )


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each weather measure."""
    observations = read_observations(spark, data_dir)
    return histograms(observations, compute_value_ranges(observations, MEASURES))


def humidity_sunshine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of afternoon humidity and sunshine with cells of 5% by 1 hour."""
    cell_counts = count_by_grid_cell(
        read_observations(spark, data_dir),
        "humidity_3pm",
        "sunshine",
        x_width=5.0,
        y_width=1.0,
    )
    return cell_counts.withColumnsRenamed(
        {"x_cell": "humidity_cell", "y_cell": "sunshine_cell"}
    )
