from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainfare.operators import quantiles
from rainfare.operators.quantiles import describe_groups

QUANTILES = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "p70": 0.7,
    "p99_9": 0.999,
    "highest": 1.0,
}

_rng = np.random.default_rng(7)
EDGE_CASE_GROUPS = {
    "continuous": _rng.lognormal(size=20_000),
    "mostly zero": np.where(
        _rng.random(5_000) < 0.7, 0.0, np.ceil(_rng.exponential(90, 5_000)) / 10
    ),
    "neighbouring doubles": 1 + _rng.integers(0, 900, 3_000) * np.finfo(float).eps,
    "a cluster within a cluster": np.append(
        -74 + _rng.random(3_000) * 1e-11, [-74.0009, -73.9991, -74 + 1e-8]
    ),
    "all magnitudes": _rng.choice([-1, 1], 2_000)
    * 10.0 ** _rng.uniform(-320, 305, 2_000),
    "both zeros": np.array([0.0, -0.0, -0.0, 5e-324]),
    "single": np.array([3.5]),
    None: np.array([4.0, 1.0, 3.0, 2.0]),
}


def _describe(spark, groups, *args, **kwargs):
    names = [name for name, values in groups.items() for _ in values]
    values = [value for values in groups.values() for value in values]
    df = spark.createDataFrame(
        pa.table(
            {"name": pa.array(names, pa.string()), "value": pa.array(values, "double")}
        )
    )
    return {
        row.name: row
        for row in describe_groups(df, ["name"], *args, **kwargs).collect()
    }


def _assert_exact_quantiles(spark, groups):
    stats = _describe(spark, groups, QUANTILES)
    for name, values in groups.items():
        expected = np.quantile(values, list(QUANTILES.values()))
        assert [stats[name][column] for column in QUANTILES] == pytest.approx(
            expected, rel=1e-15, abs=0
        ), name


def test_quantiles_are_exact_on_edge_case_distributions(spark):
    _assert_exact_quantiles(spark, EDGE_CASE_GROUPS)


def test_quantiles_are_exact_when_buckets_exceed_sort_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "SORTABLE_VALUES", 10)
    monkeypatch.setattr(quantiles, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        quantiles, "checkpointed", checkpoint_spy := Mock(wraps=quantiles.checkpointed)
    )
    _assert_exact_quantiles(spark, EDGE_CASE_GROUPS)
    assert 3 <= checkpoint_spy.call_count <= 6


@given(
    groups=st.lists(
        st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=30),
        min_size=10,
        max_size=20,
    )
)
def test_nearest_rank_returns_value_at_ceiling_rank(spark, groups):
    deciles = {f"d{k}": k / 10 for k in range(1, 11)}
    stats = _describe(
        spark,
        {str(i): values for i, values in enumerate(groups)},
        deciles,
        method="nearest_rank",
    )
    for i, values in enumerate(groups):
        expected = [sorted(values)[-(-k * len(values) // 10) - 1] for k in range(1, 11)]
        assert [stats[str(i)][name] for name in deciles] == expected


def test_mean_and_std_are_numerically_stable_with_large_offset(spark):
    values = 1e9 + _rng.normal(size=2_000)
    stats = _describe(spark, {"far": values, "constant": [0.1] * 37}, {})
    assert stats["far"].mean == pytest.approx(values.mean(), rel=1e-14)
    assert stats["far"].std == pytest.approx(values.std(ddof=1), rel=1e-6)
    assert (stats["constant"].mean, stats["constant"].std) == (0.1, 0.0)


def test_all_null_group_still_reports_counts(spark):
    groups = {"none": [None, None], "some": [None, 2.0, 9.0]}
    stats = _describe(spark, groups, {"median": 0.5}, tallies={"n_large": "value > 5"})
    assert tuple(stats["none"]) == ("none", 0, 2, None, None, None, None, 0, None)
    assert tuple(stats["some"]) == (
        "some",
        2,
        1,
        5.5,
        pytest.approx(24.5**0.5),
        2.0,
        9.0,
        1,
        5.5,
    )


def test_approximate_quantiles_stay_within_rank_error(spark):
    values = -74 + _rng.random(30_000)
    stats = _describe(spark, {"dense": values}, QUANTILES, rank_error=0.01)["dense"]
    for name, probability in QUANTILES.items():
        assert abs(np.mean(values <= stats[name]) - probability) <= 0.01


def test_rejects_probabilities_outside_zero_to_one(spark):
    with pytest.raises(ValueError, match="within 0..1"):
        _describe(spark, {"any": [1.0]}, {"p50": 50})
