"""Fit sampling rates that give a corpus a target data mixture under probabilistic domain assignments.

A classifier gives each document a *membership* vector with one probability per domain. With rates ``r``, a domain's
expected token count is the sum of ``r * tokens * membership`` over all documents. Projected gradient descent finds the
rates in ``[0, max_rate]`` that bring those sums closest to the targets. Known groups, such as sources, act as additional
domains. Their cardinality is unbounded: each document has exactly one source, so every source is eliminated from a
step's linear system independently, and its aggregates and updates stay in a DataFrame.
"""

import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    zip_with,
)

from rainfare.functions.expressions import array, double, aliased_columns, quoted
from rainfare.llm.core.arrays import (
    release_memory,
    iter_row_slices,
    unpack_binary_column,
)
from rainfare.llm.core.groups import select_id_and_text
from rainfare.llm.core.sampling import collect_labelled_sample
from rainfare.llm.core.words import CHUNK_BYTES, Words, map_texts
from rainfare.models.moments import sum_outer_products
from rainfare.operators.joins import lookup_join
from rainfare.sources.folders import checkpointed
from rainfare.sources.tables import create_local_df

# Size limits for the classifier's labelled training sample.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 8 * 1024**2

_N_FEATURES = 2**16
_SOURCES_PER_TASK = 50_000
_SHARPNESS_GRID = 2.0 ** np.arange(-6, 3)


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature index of every word and the word count of each text."""
    words = Words.normalized(texts)
    return (words.hashes() & np.uint64(_N_FEATURES - 1)).view(np.int64), words.counts


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes on hashed words with uniform priors. Logits scale with the square root of the text length."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domain_column: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> "DomainClassifier":
        """Train on the documents that have a domain in ``labels``, tuning ``sharpness`` on a 20% holdout set."""
        labels_df = labels.selectExpr(
            f"bigint({quoted(id_column)}) AS id",
            f"string({quoted(domain_column)}) AS label",
        )
        sample = collect_labelled_sample(
            select_id_and_text(docs, id_column, text_column),
            labels_df,
            sample_documents,
            sample_bytes,
        )
        domains, classes = np.unique(
            np.array(sample["label"].to_pylist(), object), return_inverse=True
        )
        texts = sample["text"].combine_chunks()
        is_holdout = np.arange(len(classes)) % 5 == 4

        def fit_subset(mask: np.ndarray) -> "DomainClassifier":
            feature_counts = np.zeros((len(domains), _N_FEATURES), np.int64)
            for chunk in iter_row_slices(unpack_binary_column(texts)[1], CHUNK_BYTES):
                features, counts = _extract_hashed_features(
                    texts[chunk].filter(mask[chunk])
                )
                np.add.at(
                    feature_counts,
                    (np.repeat(classes[chunk][mask[chunk]], counts), features),
                    1,
                )
            frequencies = feature_counts / np.maximum(
                feature_counts.sum(axis=1, keepdims=True), 1
            )
            return cls(
                tuple(domains),
                np.log(0.9 * frequencies + 0.1 / _N_FEATURES).astype(np.float32),
            )

        tuning_model = fit_subset(~is_holdout)
        holdout_features = _extract_hashed_features(texts.filter(is_holdout))

        def holdout_loss(sharpness: float) -> float:
            posteriors = replace(tuning_model, sharpness=sharpness).posteriors(
                *holdout_features
            )
            return -np.log(
                posteriors[np.arange(len(posteriors)), classes[is_holdout]] + 1e-12
            ).sum()

        sharpness = min(_SHARPNESS_GRID, key=holdout_loss) if is_holdout.any() else 1.0
        model = replace(fit_subset(np.ones(len(classes), bool)), sharpness=sharpness)
        release_memory()
        return model

    def posteriors(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        text_indices = np.repeat(np.arange(len(counts)), counts)
        logits = np.zeros((len(counts), len(self.domains)))
        for domain, log_likelihoods in enumerate(self.log_likelihoods):
            logits[:, domain] = np.bincount(
                text_indices, log_likelihoods[features], len(counts)
            )
        logits *= self.sharpness / np.sqrt(np.maximum(counts, 1))[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return odds / odds.sum(axis=1, keepdims=True)

    def classify(self, text_column: str = "text") -> Column:
        """Return a struct of ``n_tokens`` (word count) and the ``posterior`` per domain, uniform if there are no words."""

        def classify_batch(texts: pa.Array) -> pa.Array:
            features, counts = _extract_hashed_features(texts)
            offsets = len(self.domains) * np.arange(len(texts) + 1, dtype=np.int32)
            posteriors = pa.ListArray.from_arrays(
                offsets, self.posteriors(features, counts).ravel()
            )
            return pa.StructArray.from_arrays(
                [counts, posteriors], ["n_tokens", "posterior"]
            )

        return map_texts(
            classify_batch,
            text_column,
            "struct<n_tokens: long, posterior: array<double>>",
        )


@dataclass(frozen=True, eq=False)
class SamplingRateModel:
    """Recorded descent steps. Each adds ``membership @ step`` and a shift to a document's rate, then clips the result.

    ``sources`` holds each ``source`` with its ``shifts``, one per step. Any task can therefore recompute a document's
    rate from its membership and its source's row, so per-document rates are never materialized between steps.
    """

    max_rate: float
    sources: DataFrame
    steps: tuple[np.ndarray, ...] = ()

    def of(
        self, memberships: np.ndarray, shifts: np.ndarray | float = 0.0
    ) -> np.ndarray:
        return _replay_descent(self.max_rate, self.steps, memberships, shifts)

    def with_shifts(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.sources.select("source", "shifts"), "source")

    def column(self, membership: Column, shifts: Column) -> Column:
        """Compute the rate as a native Spark expression, so classification tasks need no second Python worker."""

        def compute_delta(step: Column, shift: Column) -> Column:
            return aggregate(
                zip_with(membership, step, lambda a, b: a * b),
                shift,
                lambda acc, x: acc + x,
            )

        def apply_delta(rate: Column, delta: Column) -> Column:
            return least(greatest(rate + delta, lit(0.0)), lit(float(self.max_rate)))

        steps = F.expr(array(array(map(double, step)) for step in self.steps)).cast(
            "array<array<double>>"
        )
        return aggregate(
            zip_with(steps, shifts, compute_delta),
            lit(min(1.0, float(self.max_rate))),
            apply_delta,
        )


def _replay_descent(
    max_rate: float, steps: tuple, memberships: np.ndarray, shifts: np.ndarray | float
) -> np.ndarray:
    rates = np.full(len(memberships), min(1.0, max_rate))
    for step, shift in zip(
        steps, np.broadcast_to(shifts, (len(memberships), len(steps))).T
    ):
        rates = np.clip(rates + memberships @ step + shift, 0, max_rate)
    return rates


def _to_membership_matrix(memberships: pa.Array) -> np.ndarray:
    values = memberships.flatten().to_numpy()
    return values.reshape(len(memberships), len(values) // max(1, len(memberships)))


def _with_expected_tokens(
    membership_df: DataFrame,
    rate_model: SamplingRateModel,
    n_domains: int,
    n_partitions: int,
) -> DataFrame:
    """Return the model's sources with their ``expected`` token count, split by domain into ``part0``, ``part1``, ..."""
    sum_columns = ["expected", *(f"part{i}" for i in range(n_domains))]
    max_rate = rate_model.max_rate
    steps = rate_model.steps

    def sum_by_source(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            memberships, sources = (
                _to_membership_matrix(batch["membership"]),
                batch["source"].dictionary_encode(),
            )
            tokens = (
                _replay_descent(
                    max_rate, steps, memberships, _to_membership_matrix(batch["shifts"])
                )
                * batch["n_tokens"].to_numpy()
            )
            totals = (
                np.bincount(sources.indices.to_numpy(), tokens * shares)
                for shares in (1, *memberships.T)
            )
            yield pa.record_batch(
                [sources.dictionary, *totals], ["source", *sum_columns]
            )

    schema = ", ".join(["source string", *(f"{name} double" for name in sum_columns)])
    partial_sums_df = rate_model.with_shifts(
        membership_df.select("source", "n_tokens", "membership")
    ).mapInArrow(sum_by_source, schema)
    passthrough_exprs = {
        name: f"first({name}, true)"
        for name in rate_model.sources.columns
        if name != "source"
    }
    agg_exprs = aliased_columns(
        **passthrough_exprs,
        **{name: f"coalesce(sum({name}), 0D)" for name in sum_columns},
    )
    sources_df = (
        partial_sums_df.unionByName(rate_model.sources, allowMissingColumns=True)
        .groupBy("source")
        .agg(*agg_exprs)
    )
    return checkpointed(sources_df.coalesce(n_partitions))


def _compute_second_moments(
    df: DataFrame, value_exprs: list[str], weight_expr: str
) -> np.ndarray:
    scaled_df = df.selectExpr(
        "1D AS one",
        *(
            f"{expr} * sqrt({weight_expr}) AS x{i}"
            for i, expr in enumerate(value_exprs)
        ),
    )
    return sum_outer_products(scaled_df, len(value_exprs) + 1)[1:, 1:]


def fit_sampling_rates(
    membership_df: DataFrame,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    source_targets: DataFrame | None = None,
) -> SamplingRateModel:
    """Fit rates that minimise the squared error between the expected token counts and ``targets``.

    ``membership_df`` has the columns ``n_tokens`` and ``membership``. If ``source_targets`` (``source``, ``target``) is
    given, every row must also have a non-null ``source`` that appears in that table.

    Each step scans ``membership_df`` once. Residuals are preconditioned with the inverse of the memberships' second
    moments, so a step size of 1 works however much the domains overlap. The descent starts from a rate of 1. It stops
    once the residual or the last change is within ``tolerance``, relative to the largest target for domains and to
    each source's own size or target for sources. Warns if it has not converged after ``max_steps``.
    """
    if source_targets is None:
        membership_df = membership_df.withColumn("source", lit(""))
        source_targets = create_local_df(
            membership_df.sparkSession, [("", None)], "source string, target double"
        )
    n_domains = len(targets)
    initial_rate = double(min(1.0, max_rate))
    part_columns, mean_columns = (
        [f"{prefix}{i}" for i in range(n_domains)] for prefix in ("part", "mean")
    )
    unshifted_df = checkpointed(
        source_targets.selectExpr(
            "source", "target", "CAST(array() AS array<double>) AS shifts"
        )
    )
    n_partitions = 1 + unshifted_df.count() // _SOURCES_PER_TASK
    rate_model = SamplingRateModel(max_rate, unshifted_df.coalesce(n_partitions))
    # A source with no tokens or no target adds no constraint. Its ``tokens`` is null, so it is never shifted.
    sources_df = (
        _with_expected_tokens(membership_df, rate_model, n_domains, n_partitions)
        .selectExpr(
            "*",
            f"if(expected > 0 AND target IS NOT NULL, expected / {initial_rate}, NULL) AS tokens",
        )
        .selectExpr(
            "*",
            *(
                f"{part} / {initial_rate} / tokens AS {mean}"
                for part, mean in zip(part_columns, mean_columns)
            ),
        )
        .withColumn("earlier", col("expected"))
    )

    def collect_step_stats(sources_df: DataFrame) -> list[np.ndarray]:
        """Return tokens per domain, their change if all sources met their targets, and the max source residual and change."""
        sum_exprs = [
            *part_columns,
            *(f"{mean} * (target - expected)" for mean in mean_columns),
        ]
        error_exprs = (
            f"abs(expected - {reference}) / tokens / greatest(1D, target / tokens)"
            for reference in ("target", "earlier")
        )
        row = sources_df.selectExpr(
            *(f"sum({expr})" for expr in sum_exprs),
            *(f"max({expr})" for expr in error_exprs),
        ).first()
        return np.split(
            np.array([value or 0.0 for value in row]), [n_domains, 2 * n_domains]
        )

    moments = _compute_second_moments(
        membership_df, [f"membership[{i}]" for i in range(n_domains)], "n_tokens"
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments
        - _compute_second_moments(
            sources_df.filter("tokens > 0"), mean_columns, "tokens"
        )
    )
    is_nonzero = eigenvalues > 1e-10 * moments.trace()
    pseudoinverse = (
        eigenvectors[:, is_nonzero]
        / eigenvalues[is_nonzero]
        @ eigenvectors[:, is_nonzero].T
    )
    null_space = eigenvectors[:, ~is_nonzero]

    # When the source determines the domain, source and domain targets can conflict. Adjust both by least squares.
    expected, source_correction, _ = collect_step_stats(sources_df)
    normal_matrix = (
        null_space.T
        @ (
            np.eye(n_domains)
            + _compute_second_moments(
                sources_df.filter("tokens > 0"), mean_columns, "1D"
            )
        )
        @ null_space
    )
    adjustment = null_space @ np.linalg.solve(
        normal_matrix, null_space.T @ (targets - expected - source_correction)
    )
    targets, sources_df = targets - adjustment, sources_df.withColumn(
        "target", F.expr(f"target + {_dot_product_sql(mean_columns, adjustment)}")
    )

    for _ in range(max_steps):
        step = pseudoinverse @ (targets - expected - source_correction)
        shifts_expr = f"array_append(shifts, coalesce((target - expected) / tokens - {_dot_product_sql(mean_columns, step)}, 0D)) AS shifts"
        shifted_df = sources_df.selectExpr(
            "source",
            "target",
            "tokens",
            *mean_columns,
            "expected AS earlier",
            shifts_expr,
        )
        rate_model = SamplingRateModel(max_rate, shifted_df, (*rate_model.steps, step))
        previous_expected, sources_df = expected, _with_expected_tokens(
            membership_df, rate_model, n_domains, n_partitions
        )
        expected, source_correction, source_errors = collect_step_stats(sources_df)
        domain_errors = np.abs(expected - [targets, previous_expected]).max(
            axis=1, initial=0
        )
        if np.any(
            (domain_errors <= tolerance * targets.max(initial=0))
            & (source_errors <= tolerance)
        ):
            return rate_model
    warnings.warn(
        f"The mix was still moving after {max_steps} steps",
        RuntimeWarning,
        stacklevel=2,
    )
    return rate_model


def _dot_product_sql(columns: list[str], values: np.ndarray) -> str:
    return f"({' + '.join(['0D', *(f'{name} * {double(value)}' for name, value in zip(columns, values))])})"


@dataclass(frozen=True)
class MixConfig:
    """Configuration of the target data mixture.

    Attributes:
        domain_weights: Weight of each classifier domain. Omitted domains have weight 0.
        source_weights: Optional source weights, as a mapping or a DataFrame (``source``, ``weight``) of any size.
            The source None covers all null and unlisted sources.
        size: Output token count as a multiple of the input token count.
        max_rate: Maximum expected number of copies of a document.

    Weights are normalized over the domains and sources that are actually present in the documents.
    """

    domain_weights: Mapping[str, float]
    source_weights: Mapping[str | None, float] | DataFrame = field(default_factory=dict)
    size: float = 1.0
    max_rate: float = 4.0


def with_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 1,
) -> DataFrame:
    """Add ``n_tokens``, the ``posterior`` per domain, the most likely ``domain``, the fitted ``rate`` and ``n_copies``.

    ``n_copies`` is the rate stochastically rounded using a hash of the row's id and text, so it is unbiased and
    deterministic. Infeasible targets are approximated as closely as the rate bounds allow. Null and empty texts have
    zero tokens and uniform posteriors, and long texts are not truncated. All rows are preserved, including duplicates.
    Existing columns with these five names are overwritten. An empty input returns no rows.
    """
    weights = _build_source_weights(docs.sparkSession, config)
    prediction = classifier.classify(text_column)
    draw_expr = f"pmod(xxhash64({seed}, {quoted(id_column)}, {quoted(text_column)}), {2**40}) / {2**40}D"
    classified_df = docs.select(
        *aliased_columns(
            row="struct(*)",
            draw=draw_expr,
            source=_source_join_key(
                "NULL" if weights is None else quoted(source_column)
            ),
        ),
        prediction["n_tokens"].alias("n_tokens"),
        prediction["posterior"].alias("membership"),
    )
    membership_df = checkpointed(
        classified_df.select("source", "n_tokens", "membership")
    )
    source_targets = None
    if weights is not None:
        weighted_df = lookup_join(membership_df, weights, "source")
        membership_df = checkpointed(
            weighted_df.withColumn("source", F.expr("if(weight IS NULL, '', source)"))
        )
        source_targets = _compute_source_targets(membership_df, config.size)
    targets = _compute_domain_targets(
        membership_df,
        np.array([config.domain_weights.get(name, 0) for name in classifier.domains]),
        config.size,
    )
    rate_model = fit_sampling_rates(
        membership_df, targets, config.max_rate, source_targets=source_targets
    )

    default_source = rate_model.sources.filter("source = ''").first()
    shifts = F.expr(
        array(
            map(
                double,
                (
                    default_source.shifts
                    if default_source
                    else np.zeros(len(rate_model.steps))
                ),
            )
        )
    )
    if weights is not None:
        classified_df = rate_model.with_shifts(classified_df)
        shifts = coalesce("shifts", shifts)
    rate = rate_model.column(col("membership"), shifts)
    domain_names = F.array(*map(lit, classifier.domains)).cast("array<string>")
    columns = {name: col("row")[name] for name in docs.columns} | {
        "n_tokens": col("n_tokens"),
        "posterior": map_from_arrays(domain_names, "membership"),
        "domain": get(
            domain_names,
            F.expr("int(array_position(membership, array_max(membership))) - 1"),
        ),
        "rate": rate,
        "n_copies": floor(rate + col("draw")).cast("int"),
    }
    return classified_df.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _source_join_key(source_expr: str) -> str:
    """Return SQL for a source's non-null join key. The empty string is reserved for the null source."""
    return f"coalesce(concat('=', string({source_expr})), '')"


def _build_source_weights(spark: SparkSession, config: MixConfig) -> DataFrame | None:
    """Return the ``weight`` per ``source`` join key, or None if the config does not constrain sources."""
    weights = config.source_weights
    if isinstance(weights, Mapping):
        if not weights:
            return None
        weights = create_local_df(
            spark,
            zip(weights, map(float, weights.values())),
            "source string, weight double",
        )
    keyed_df = weights.select(
        *aliased_columns(source=_source_join_key("source"), weight="double(weight)")
    )
    return checkpointed(
        keyed_df.groupBy("source").agg(*aliased_columns(weight="sum(weight)"))
    )


def _compute_source_targets(membership_df: DataFrame, size_factor: float) -> DataFrame:
    """Allocate the token budget across non-empty sources by ``weight``, or by token count if all weights are zero."""
    agg_exprs = aliased_columns(
        tokens="sum(n_tokens)",
        weight="coalesce(max(if(n_tokens > 0, weight, NULL)), 0D)",
    )
    sources_df = membership_df.groupBy("source").agg(*agg_exprs)
    total_tokens, total_weight = sources_df.selectExpr(
        "sum(tokens)", "sum(weight)"
    ).first()
    share_expr = (
        f"weight * {double(total_tokens / total_weight)}" if total_weight else "tokens"
    )
    return sources_df.selectExpr(
        "source", f"{double(size_factor)} * {share_expr} AS target"
    )


def _compute_domain_targets(
    membership_df: DataFrame, weights: np.ndarray, size_factor: float
) -> np.ndarray:
    """Allocate the token budget across the domains that are the top prediction for at least one text."""
    exploded_df = membership_df.filter("n_tokens > 0").selectExpr(
        "n_tokens",
        "array_max(membership) AS best",
        "posexplode(membership) AS (place, share)",
    )
    agg_exprs = aliased_columns(
        tokens="sum(n_tokens * share)", found="any(share >= best)"
    )
    tokens = np.zeros(len(weights))
    effective_weights = np.zeros(len(weights))
    for domain_index, total, is_present in (
        exploded_df.groupBy("place").agg(*agg_exprs).collect()
    ):
        tokens[domain_index], effective_weights[domain_index] = (
            total,
            weights[domain_index] * is_present,
        )
    shares = effective_weights if effective_weights.any() else tokens
    return size_factor * tokens.sum() * shares / (shares.sum() or 1)


def resample(rates_df: DataFrame) -> DataFrame:
    """Repeat each row from ``with_sampling_rates`` ``n_copies`` times, adding a zero-based ``copy`` index."""
    # Avoid filtering on ``n_copies``: predicate pushdown would run the classifier twice, in two Python workers.
    return rates_df.withColumn(
        "copy", F.expr("explode(slice(sequence(0, n_copies), 1, n_copies))")
    )
