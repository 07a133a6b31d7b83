"""PII detection and redaction using gradient-boosted trees, trained with MLlib and compiled to a SQL expression."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rainfare.functions.expressions import (
    double,
    literal,
    to_sql_literals,
    aliased_columns,
    quoted,
)
from rainfare.llm.privacy.candidates import (
    PREFILTER_PATTERN,
    PII_KINDS,
    candidate_spans_sql,
    high_confidence_spans_sql,
    feature_array_sql,
)
from rainfare.llm.privacy.spans import let, mask_spans_sql, outermost_spans_sql
from rainfare.sources.folders import checkpointed


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: the log-odds of PII as SQL over ``features``, and a decision threshold for each kind."""

    margin: str
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.98,
        n_trees: int = 12,
        max_depth: int = 5,
    ) -> "SpanModel":
        """Train on ``examples`` with ``text`` and ground-truth ``spans``, each a ``kind``, ``start`` and ``end``.

        A third of the texts is held out for calibration. Each kind gets the lowest threshold, down to a probability of
        0.5, that achieves ``min_precision``. If no threshold does, the model predicts no spans of that kind.
        """
        matches_ground_truth = "exists(spans, truth -> (truth.kind, truth.start, truth.end) = (span.kind, span.start, span.end))"
        candidates = checkpointed(
            examples.selectExpr(
                "text", "spans", f"explode({candidate_spans_sql('text')}) AS span"
            ).selectExpr(
                "span.kind",
                f"{feature_array_sql()} AS features",
                f"double(coalesce({matches_ground_truth}, false)) AS label",
                "pmod(xxhash64(text), 3) = 0 AS held_out",
            )
        )
        train = candidates.filter("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        if train.isEmpty():
            return cls("0D", {})
        margin = _margin_sql(
            GBTClassifier(
                maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=1
            ).fit(train)
        )
        scored = candidates.filter("held_out").selectExpr(
            "kind", "label", f"{margin} AS margin"
        )
        return cls(margin, _calibrate_thresholds(scored, min_precision))

    def selects(self) -> str:
        """Return a SQL predicate that is true if the candidate named ``span`` should be redacted."""
        threshold_cases = " ".join(
            f"WHEN '{kind}' THEN {double(self.thresholds.get(kind, math.inf))}"
            for kind in PII_KINDS
        )
        return f"{let('features', feature_array_sql(), self.margin)} >= CASE span.kind {threshold_cases} END"


def _margin_sql(model: GBTClassificationModel) -> str:
    """Compile the model's margin to SQL by parsing the debug string of each tree.

    MLlib exposes trees to Python only as text: ``If (feature 3 <= 0.5)``, ``Else (...)`` and ``Predict: 1.0``.
    """

    def parse_node(lines: Iterator[str]) -> str:
        keyword, *tokens = next(lines).strip().rstrip(")").split()
        if keyword == "Predict:":
            return f"{float(tokens[0])!r}D"
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return f"if(features[{tokens[1]}] <= {float(tokens[3])!r}D, {left}, {right})"

    trees = (
        parse_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return f"({' + '.join(f'{2 * weight!r}D * {tree}' for weight, tree in zip(model.treeWeights, trees))})"


def _calibrate_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Return the lowest threshold for each kind that achieves ``min_precision``.

    Each threshold is midway between the lowest accepted margin and the next one down, to leave room on both sides.
    """
    by_margin = scored.filter("margin > 0").groupBy(
        "kind", *aliased_columns(margin="round(margin, 3)")
    )
    window = "OVER (PARTITION BY kind ORDER BY margin DESC)"
    precision_curve = by_margin.agg(
        *aliased_columns(right="sum(label)", taken="count(*)")
    ).selectExpr(
        "kind",
        f"(margin + lead(margin, 1, 0D) {window}) / 2 AS cut",
        f"sum(right) {window} / sum(taken) {window} AS precision",
    )
    return dict(
        precision_curve.filter(col("precision") >= min_precision)
        .groupBy("kind")
        .min("cut")
        .collect()
    )


def _spans_sql(text: str, model: SpanModel) -> str:
    def with_certain_flag(spans: str, certain: str) -> str:
        return f"transform({spans}, span -> struct(span.kind, span.start, span.end, {certain} AS certain))"

    predicted_spans = with_certain_flag(
        f"filter({candidate_spans_sql('searched')}, span -> {model.selects()})", "false"
    )
    additional_spans = f"filter({outermost_spans_sql(f'concat(sure, {predicted_spans})')}, span -> NOT span.certain)"
    sort_key = f"span -> struct(array_position(array({to_sql_literals(PII_KINDS)}), span.kind), span AS span)"
    sorted_spans = (
        f"sort_array(transform(concat(sure, {additional_spans}), {sort_key})).span"
    )
    body = let(
        "sure",
        with_certain_flag(high_confidence_spans_sql("searched"), "true"),
        sorted_spans,
    )
    return let(
        "searched",
        text,
        f"if(searched RLIKE {literal(PREFILTER_PATTERN)}, {body}, array())",
    )


def with_pii_spans(
    docs: DataFrame,
    model: SpanModel,
    text_column: str = "text",
    spans_column: str = "spans",
) -> DataFrame:
    """Add a column of email, IP address, card number and phone number spans, sorted by kind in that order, then start.

    Each span has a ``kind`` and ``start`` and ``end`` offsets in code points. High-confidence matches are flagged
    ``certain`` and always included; candidates accepted by the model are added unless another span contains them. Null
    and empty texts have no spans, and long texts are never truncated. All rows, including duplicates, and all columns
    are preserved, except that an existing ``spans_column`` is overwritten.
    """
    return docs.withColumn(spans_column, expr(_spans_sql(quoted(text_column), model)))


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """Replace the spans found by ``with_pii_spans`` with placeholders such as ``[EMAIL]``.

    All other data, including nulls, is unchanged.
    """
    redacted = let(
        "original",
        quoted(text_column),
        mask_spans_sql("original", _spans_sql("original", model)),
    )
    return docs.withColumn(text_column, expr(redacted))
