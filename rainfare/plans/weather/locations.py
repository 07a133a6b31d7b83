"""Ablation study of the rain model's location features."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import finite, to_sql_literals
from rainfare.functions.hashing import TEST, TRAIN
from rainfare.models.blocks import TrainingBlocks
from rainfare.models.logistic import fit_logistic
from rainfare.operators.scaling import Scaler
from rainfare.plans.weather.observations import (
    CLIMATES,
    KEY_COL,
    MEASURES,
    TARGET_COL,
    prepare_examples,
    read_climates,
    read_observations,
    filter_train,
    with_climate,
)
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

# SQL expression for the category to one-hot encode, per location encoding. The highest-cardinality one comes last.
LOCATION_ENCODINGS = {
    "none": "string(NULL)",
    "climate": f"if(climate IN ({to_sql_literals(CLIMATES)}), climate, NULL)",
    "station": "station",
}


def rain_location_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test log loss with no location, climate indicators and station indicators to detect overfitting.

    Uses deduplicated rows whose target is Yes or No. The losses are null unless the training set has both classes.
    """
    labelled_df = prepare_examples(read_observations(spark, data_dir)).filter(
        f"{TARGET_COL} IS NOT NULL"
    )
    labelled_df = labelled_df.selectExpr(
        KEY_COL, "station", "subset", f"{TARGET_COL} AS label", *MEASURES
    )
    labelled_df = checkpointed(
        with_climate(labelled_df, read_climates(spark, data_dir)).distinct()
    )
    scaled_df = Scaler.fit(filter_train(labelled_df), MEASURES).apply(labelled_df)
    feature_exprs = [f"coalesce({finite(name)}, 0D) AS {name}" for name in MEASURES]
    n_train, n_test, n_positive, n_stations = labelled_df.selectExpr(
        f"count_if(subset = '{TRAIN}')",
        f"count_if(subset = '{TEST}')",
        f"count_if(subset = '{TRAIN}' AND label = 1)",
        f"count(DISTINCT if(subset = '{TRAIN}', station, NULL))",
    ).first()

    location_exprs = [
        f"{expr} AS {encoding}" for encoding, expr in LOCATION_ENCODINGS.items()
    ]
    features_df = scaled_df.selectExpr(
        KEY_COL, "subset", "label", *location_exprs, *feature_exprs
    )
    train_blocks = (
        TrainingBlocks.pack(
            filter_train(features_df), KEY_COL, MEASURES, list(LOCATION_ENCODINGS)
        )
        if 0 < n_positive < n_train
        else None
    )

    results = []
    for encoding, n_indicators in zip(
        LOCATION_ENCODINGS, (0, len(CLIMATES), n_stations)
    ):
        losses = {}
        if train_blocks:
            scored_df = fit_logistic(train_blocks, encoding).with_log_loss(features_df)
            losses = dict(scored_df.groupBy("subset").avg("log_loss").collect())
        results.append(
            (
                encoding,
                n_indicators,
                n_train,
                n_test,
                losses.get(TRAIN),
                losses.get(TEST),
            )
        )
    base_schema = "encoding string, n_indicators bigint, n_train bigint, n_test bigint"
    return create_local_df(
        spark, results, f"{base_schema}, train_log_loss double, test_log_loss double"
    )
