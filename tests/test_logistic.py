"""Check that block-wise logistic regression reaches the full-data optimum regardless of how groups are partitioned."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rainfare.models.blocks import TrainingBlocks
from rainfare.models.logistic import fit_logistic
from rainfare.session import session_settings

FEATURES = ["a", "b"]
GROUP_COLUMNS = ["region", "site"]


@pytest.fixture(scope="module")
def rows():
    """Return skewed data: one site has a third of the rows, a sixth are null, and some have a single row or label."""
    rng = np.random.default_rng(7)
    sites = (
        ["large"] * 1_000
        + [None] * 500
        + ["wet"] * 100
        + [""] * 50
        + [f"lone{i}" for i in range(50)]
    )
    sites += [f"site{i % 40}" for i in range(1_300)]
    pdf = pd.DataFrame({"key": range(len(sites)), "site": sites})
    pdf["region"] = rng.choice(["north", "south", None], len(pdf))
    pdf[FEATURES] = rng.normal(0, 1, (len(pdf), 2))
    pdf["label"] = (
        3 * pdf.a - pdf.b + (pdf.site == "large") > rng.logistic(1, 1, len(pdf))
    ).astype(int)
    pdf.loc[pdf.site == "wet", ["a", "label"]] = -8.0, 1
    return pdf


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows)).repartition(5)


@pytest.fixture(scope="module")
def train(spark, table):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    ):
        return TrainingBlocks.pack(
            table, "key", FEATURES, GROUP_COLUMNS, piece_rows=100
        )


def test_packing_splits_only_large_groups_and_preserves_all_rows(rows, train):
    def count_rows_per_group(blocks):
        for block in blocks:
            yield pa.record_batch(
                [block.groups, np.bincount(block.codes)], ["site", "n"]
            )

    group_counts = train.map(
        "site", count_rows_per_group, "site string, n long"
    ).collect()
    assert train.spread == {"region": [None, "north", "south"], "site": [None, "large"]}
    assert Counter(site for site, n in group_counts for _ in range(n)) == Counter(
        pa.array(rows.site).to_pylist()
    )
    assert {
        site
        for site, n_blocks in Counter(row.site for row in group_counts).items()
        if n_blocks > 1
    } == {None, "large"}
    assert max(row.n for row in group_counts) < 250


@pytest.mark.parametrize("grouping", GROUP_COLUMNS)
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_gradient_is_zero_at_fitted_weights(
    spark, table, train, grouping, broadcast_limit
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        model = fit_logistic(train, grouping)
        scored = model.with_log_loss(table).toPandas()
    groups, offsets = zip(*sorted(model.offsets.collect()))
    assert list(groups) == sorted(set(scored[grouping].dropna()))

    x = np.column_stack(
        [
            np.ones(len(scored)),
            scored[FEATURES],
            *(scored[grouping] == group for group in groups),
        ]
    )
    weights = np.append(model.coefficients, offsets)
    y = scored.label.to_numpy()
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + np.append(0, weights[1:])
    np.testing.assert_allclose(gradient, 0, atol=1e-6)
    np.testing.assert_allclose(
        scored.log_loss, np.logaddexp(0, x @ weights) - y * (x @ weights), atol=1e-12
    )
