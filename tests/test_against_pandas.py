"""Check the DataFrame operators against pandas, NumPy or hand-computed results. All rows are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rainfare.functions.bins import Bins
from rainfare.operators import frequencies, outliers, profile
from rainfare.operators.cleaning import impute_by_group, nan_to_null
from rainfare.operators.correlations import fit_simple_regression, pairwise_correlations
from rainfare.operators.demand import compute_daily_counts
from rainfare.operators.density import compute_kde
from rainfare.operators.histograms import (
    histograms,
    count_by_grid_cell,
    compute_value_ranges,
)
from rainfare.operators.ranking import rank_by_count
from rainfare.operators.sketches import find_heavy_hitters
from rainfare.plans.steps.weather import humidity_ranges
from rainfare.plans.trips.description import trip_descriptive_report
from rainfare.sources.tables import create_local_df
from tests.comparison import assert_same_rows
from tests.tables import NAN, write_tables


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(7)
    x = rng.standard_t(3, 600) * 4 + 10
    pdf = pd.DataFrame(
        {"id": range(600), "x": x, "y": 2 * x + rng.standard_t(2, 600) * 3}
    )
    pdf["rain"] = (rng.exponential(6, 600) * (rng.random(600) < 0.4)).round()
    pdf["kind"] = rng.choice(np.array(["a", "a", "b", "c", None]), 600)
    pdf["wet"], pdf["next"] = (pdf.rain > 1).astype(int), (
        rng.random(600) < 0.2 + pdf.rain / 30
    ).astype("Int64")
    pdf["next"] = pdf["next"].mask(rng.random(600) < 0.1)
    pdf[["x", "y"]] = pdf[["x", "y"]].mask(rng.random((600, 2)) < 0.1)
    return pdf


@pytest.fixture(scope="module")
def df(spark, frame):
    return spark.createDataFrame(pa.Table.from_pandas(frame)).repartition(3)


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pa.Table.from_pandas(pdf, preserve_index=False).to_pylist()
    ]


def _boxplot_stats(values: pd.Series) -> tuple:
    q1, q2, q3 = values.quantile([0.25, 0.5, 0.75])
    low = q1 - 1.5 * (q3 - q1)
    high = q3 + 1.5 * (q3 - q1)
    inliers = values[values.between(low, high)]
    outlier_counts = (int((values < low).sum()), int((values > high).sum()))
    return (
        values.name,
        int(values.count()),
        q1,
        q2,
        q3,
        low,
        high,
        float(inliers.min()),
        float(inliers.max()),
        *outlier_counts,
    )


def test_box_plots_and_histograms(df, frame):
    summary = profile.collect_by_measure(profile.describe_measures(df, ["x", "y"]))
    expected_bins = []
    for name in "xy":
        counts, edges = np.histogram(frame[name].dropna(), 50)
        expected_bins += zip([name] * 50, range(50), edges, edges[1:], counts.tolist())
    separate_results = histograms(
        df, compute_value_ranges(df, ["x", "y"])
    ), outliers.box_plots(df, summary)
    for histogram_df, boxplot_df in (
        separate_results,
        outliers.compute_histograms_and_box_plots(df, summary),
    ):
        assert_same_rows(histogram_df, expected_bins)
        assert_same_rows(boxplot_df, [_boxplot_stats(frame.x), _boxplot_stats(frame.y)])


def test_zscore_outliers_and_outlier_imputation(df, frame):
    values = frame[["x", "y"]]
    zscores = ((values - values.mean()) / values.std(ddof=0)).stack()
    outliers_df = outliers.find_zscore_outliers(df, ["x", "y"], keep=["id"]).select(
        "id", "measure", "z"
    )
    assert_same_rows(
        outliers_df, [(*index, z) for index, z in zscores[zscores.abs() > 3].items()]
    )

    is_outlier = values.apply(
        lambda column: (column < _boxplot_stats(column)[5])
        | (column > _boxplot_stats(column)[6])
    )
    expected = values.mask(
        is_outlier & (is_outlier.sum(axis=1) == 1).to_numpy()[:, None],
        values.median(),
        axis=1,
    )
    result = outliers.impute_single_outliers(df, ["x", "y"]).select("id", "x", "y")
    assert_same_rows(result, _rows(expected.reset_index()))


def test_grid_counts_regression_and_correlations(df, frame):
    points = frame.dropna(subset=["x", "y"])
    cell_counts = points.groupby([points.x // 3, points.y // 5]).size()
    correlation = points.x.corr(points.y)
    expected = [(int(x), int(y), n, correlation) for (x, y), n in cell_counts.items()]
    assert_same_rows(count_by_grid_cell(df, "x", "y", 3, 5), expected)

    coefficients = np.polyfit(points.x, points.y, 1)
    rmse = np.sqrt(np.mean((np.polyval(coefficients, points.x) - points.y) ** 2))
    regression_df = fit_simple_regression(df.dropna(subset=["x", "y"]), "x", "y")
    assert_same_rows(
        regression_df, [(len(points), *coefficients, correlation, correlation**2, rmse)]
    )

    columns = ["x", "y", "rain"]
    expected_pairs = [
        (a, b, len(frame[[a, b]].dropna()), frame[a].corr(frame[b]))
        for a, b in combinations(columns, 2)
    ]
    assert_same_rows(pairwise_correlations(df, columns), expected_pairs)


def test_density_curves(df, frame):
    curves = (
        compute_kde(df, ["x"], "kind", ["a", "b"]).toPandas().sort_values("point_no")
    )
    for kind in "ab":
        values = frame.x[frame.kind == kind].dropna().to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(
            curves[curves.kind == kind][["x", "density"]].T, [grid, density], atol=1e-12
        )


def test_category_shares_and_crosstabs(df, frame):
    counts = frame.kind.value_counts().reindex(["a", "b", "z"], fill_value=0)
    shares = frequencies.compute_category_shares(df, "kind", ["a", "b", "z"])
    assert_same_rows(
        shares, [(kind, n, n / counts.sum()) for kind, n in counts.items()]
    )
    expected = [
        (given, *values, share)
        for given, other in (("wet", "next"), ("next", "wet"))
        for values, share in pd.crosstab(frame[given], frame[other], normalize="index")
        .stack()
        .items()
    ]
    expected = [(given, int(a), int(b), share) for given, a, b, share in expected]
    assert_same_rows(
        frequencies.compute_conditional_shares(df, "wet", "next", [0, 1]).drop("n"),
        expected,
    )


def test_target_rates_by_bin_and_by_quantile(df, frame):
    bins = Bins((-np.inf, 0, 1, 5, 100, 200))
    bin_stats = frame.groupby(pd.cut(frame.rain, bins.edges), observed=False)[
        "next"
    ].agg(["size", "mean"])
    bin_stats = (
        bin_stats.assign(share=bin_stats["size"] / len(frame))
        .rename(index=str)
        .reset_index()
    )
    rates = frequencies.compute_target_rates(
        frequencies.count_target_by_bin(df, "rain", bins, "next"), bins
    )
    assert_same_rows(
        rates.select("bin_label", "n", "positive_rate", "bin_share"), _rows(bin_stats)
    )

    non_null = frame.dropna(subset=["x", "next"])
    quartile_groups = non_null.groupby(
        np.searchsorted(
            np.quantile(non_null.x, [0.25, 0.5, 0.75], method="inverted_cdf"),
            non_null.x,
        )
    )
    expected = [
        ("x", i, group.x.min(), group.x.max(), len(group), group["next"].mean())
        for i, group in quartile_groups
    ]
    assert_same_rows(
        frequencies.compute_target_rate_by_quantile(df, ["x"], "next", parts=4),
        expected,
    )


def test_profiles_and_duplicates(df, frame):
    stats = frame.kind.describe()
    expected_row = (
        "kind",
        int(stats["count"]),
        int(frame.kind.isna().sum()),
        int(stats["unique"]),
        stats["top"],
        int(stats["freq"]),
    )
    assert_same_rows(profile.describe_labels(df, ["kind"]), [expected_row])
    schema_df = profile.describe_schema(df).select(
        "column_name", "n_present", "n_missing"
    )
    assert_same_rows(
        schema_df, [(name, n, len(frame) - n) for name, n in frame.count().items()]
    )

    subset = frame[["kind", "rain", "next"]]
    n_duplicate_groups = len(subset[subset.duplicated()].drop_duplicates())
    expected = (
        len(subset),
        len(subset.drop_duplicates()),
        int(subset.duplicated().sum()),
        n_duplicate_groups,
    )
    assert_same_rows(profile.count_duplicates(df.select(*subset.columns)), [expected])


def test_floats_and_decimals_are_profiled_as_numeric(spark):
    numeric_df = create_local_df(
        spark,
        [(1.5, Decimal("2.25")), (NAN, None), (2.5, Decimal("0.75"))],
        "f float, d decimal(5,2)",
    )
    summary_df = profile.describe_table(numeric_df).select(
        "column_name", "n_present", "mean"
    )
    assert_same_rows(summary_df, [("f", 2, 2.0), ("d", 2, 1.5)])
    assert [row.n_missing for row in profile.describe_schema(numeric_df).collect()] == [
        1,
        1,
    ]
    assert (
        nan_to_null(numeric_df).dtypes == numeric_df.dtypes
        and nan_to_null(numeric_df).where("f IS NULL").count() == 1
    )


def test_impute_by_group(df, frame):
    train = frame[frame.id < 400]
    expected = frame.x.fillna(frame.kind.map(train.groupby("kind").x.median())).fillna(
        train.x.median()
    )
    imputed_df = impute_by_group(df, ["x"], "kind", fit_on=df.where("id < 400")).select(
        "id", "x", "n_imputed"
    )
    assert_same_rows(imputed_df, zip(frame.id, expected, frame.x.isna().astype(int)))


def test_heavy_hitters_and_ranks(df, frame):
    counts = frame.rain.value_counts()
    assert_same_rows(
        find_heavy_hitters(df, ["rain"], 0.02),
        [(rain, 600, n) for rain, n in counts[counts >= 12].items()],
    )
    ranked_df = rank_by_count(frequencies.count_values(df, "rain"), "place")
    expected_ranks = counts.rank(method="min", ascending=False).astype(int)
    assert_same_rows(ranked_df.select("rain", "place"), expected_ranks.items())


def test_daily_counts_fill_missing_dates(spark):
    hourly_counts = [
        (date(2024, 2, 28), 9, 2),
        (date(2024, 2, 28), 7, 2),
        (date(2024, 3, 1), 23, 1),
    ]
    expected = [
        (date(2024, 2, 28), 2, 4, 7),
        (date(2024, 2, 29), 3, 0, None),
        (date(2024, 3, 1), 4, 1, 23),
    ]
    assert_same_rows(
        compute_daily_counts(
            create_local_df(spark, hourly_counts, "date date, hour int, n long")
        ),
        expected,
    )


def test_zero_humidity_falls_in_first_bin(spark, tmp_path):
    readings = [
        {"obs_id": i, "humidity_3pm": value}
        for i, value in enumerate([0.0, 20.0, 100.0, None])
    ]
    binned_df = humidity_ranges(spark, write_tables(tmp_path, weather_obs=readings))
    assert_same_rows(
        binned_df.select("obs_id", "bin_id"), [(0, 0), (1, 0), (2, 4), (3, None)]
    )


def test_descriptive_report_writes_plot_data_tables(spark, small_dir, tmp_path):
    trip_descriptive_report(spark, small_dir, str(tmp_path))
    trips = pd.read_parquet(f"{small_dir}/trips.parquet")
    table_names = (
        "box_plots",
        "histograms",
        "fare_by_distance",
        "trips_by_hour",
        "trips_by_day",
    )
    boxplots, bins, cells, hourly, daily = (
        pd.read_parquet(tmp_path / name) for name in table_names
    )
    assert_same_rows(
        _rows(boxplots), [_boxplot_stats(trips[name]) for name in trips.columns[2:]]
    )
    fare_bins = bins[bins.measure == "fare_amount"].sort_values("bin_id")
    assert (
        list(fare_bins.n) == list(np.histogram(trips.fare_amount.dropna(), 50)[0])
        and bins.measure.nunique() == 7
    )
    trips_with_coords = trips.dropna(subset=trips.columns[3:])
    assert (
        cells.groupby("fare_cell").n.sum().to_dict()
        == (trips_with_coords.fare_amount // 2).value_counts().to_dict()
    )
    pickup_times = trips.pickup_datetime.dropna().dt
    assert (
        hourly[hourly.n > 0].set_index("hour").n.to_dict()
        == pickup_times.hour.value_counts().to_dict()
    )
    assert (
        daily[daily.n > 0].set_index("date").n.to_dict()
        == pickup_times.date.value_counts().to_dict()
    )
