"""Naive Bayes with missing values. Missing features are left out of the likelihood, which MLlib does not support."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from rainfare.functions.expressions import double, finite, literal, quoted
from rainfare.operators.profile import describe_moments
from rainfare.operators.reshape import filter_to_categories

# Degrees of freedom of each feature's Student's t-distribution. Its heavy tails stop a single outlier from dominating.
STUDENT_T_DOF = 4


def classify_by_naive_bayes(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    classes: Sequence[str],
) -> DataFrame:
    """Add the most likely of ``classes`` to each row of ``df`` as ``predicted``, along with its ``probability``.

    The model is fitted in one aggregation of ``train_df``. Both columns are null if it contains none of the classes.
    """
    stats_df = describe_moments(
        filter_to_categories(train_df, {label_col: classes}), features, by=[label_col]
    )
    stats = {(row[label_col], row.measure): row for row in stats_df.collect()}
    class_counts = {
        label: row.n_present + row.n_missing
        for (label, _), row in sorted(stats.items())
    }
    if not class_counts:
        return df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS probability"
        )

    usable_features = [
        feature
        for feature in features
        if all(stats[label, feature].std for label in class_counts)
    ]

    def log_score_sql(label: str) -> str:
        return " + ".join(
            [
                double(math.log(class_counts[label])),
                *(
                    _log_density_sql(stats[label, feature])
                    for feature in usable_features
                ),
            ]
        )

    score_cols = {label: f"_score_{i}" for i, label in enumerate(class_counts)}
    max_score = f"greatest(double('-inf'), {', '.join(score_cols.values())})"
    return df.selectExpr(
        "*", *(f"{log_score_sql(label)} AS {col}" for label, col in score_cols.items())
    ).selectExpr(
        *map(quoted, df.columns),
        f"CASE {max_score} {' '.join(f'WHEN {col} THEN {literal(label)}' for label, col in score_cols.items())} END predicted",
        f"1 / ({' + '.join(f'exp({col} - {max_score})' for col in score_cols.values())}) AS probability",
    )


def _log_density_sql(stats: Row) -> str:
    """Build SQL for a feature's Student's t log density, up to a constant. Missing values evaluate to 0."""
    z = f"({finite(quoted(stats.measure))} - {double(stats.mean)}) / {double(stats.std)}"
    log_term = f"ln(hypot(1, {z} / sqrt({STUDENT_T_DOF})))"
    return f"coalesce(-{STUDENT_T_DOF + 1} * {log_term} - ln({double(stats.std)}), 0D)"
