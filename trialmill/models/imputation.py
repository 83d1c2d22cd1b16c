"""Impute missing start years and phases. Results are written to separate tables and never overwrite known values."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.studies import title_words
from trialmill.models.features import (
    NUM_FEATURES,
    TEST,
    TRAIN,
    UNLABELLED,
    assign_train_test_split,
    value_token,
    build_vectorizer,
)
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

START_YEARS = "imputed_start_years"
PHASES = "imputed_phases"

# Placeholder values that indicate a missing phase.
UNKNOWN_PHASES = ("NOT_SPECIFIED", "Unknown")

_FEATURE_COLUMNS = (
    "org_class",
    "responsible_party",
    "overall_status",
    "study_type",
    "standard_age",
    "primary_purpose",
)

# Regularization strength: a token's effect is shrunk as if it appeared in this many extra studies with no effect.
_SHRINKAGE_STUDIES = 20


def impute_start_years(studies: DataFrame, target: str) -> Snapshot:
    """Publish each study's ``known_year``, ``estimated_year``, coalesced ``start_year`` and ``is_imputed``.

    The model is a ridge regression on title words and categorical features. Training years are winsorized
    at the 1st and 99th percentiles so that typos with the wrong century do not skew the fit. The ``quality``
    metadata compares the mean absolute error on the test split with a baseline that always predicts the median.
    """
    known_year = F.col("known_year")
    examples = _build_examples(
        studies.withColumn("known_year", F.year("start_date")),
        "known_year",
        [*_FEATURE_COLUMNS, "phase"],
    )
    train_df = examples.filter(F.col("split") == TRAIN)
    percentiles, train_count = train_df.agg(
        F.percentile(known_year, [0.01, 0.5, 0.99]), F.count("*")
    ).first()
    estimate = F.lit(None)
    median = None
    vectorizer = build_vectorizer()
    if percentiles:
        lower_bound, median, upper_bound = map(round, percentiles)
        clipped_df = vectorizer.transform(train_df).withColumn(
            "label", _clip(known_year, lower_bound, upper_bound) - median
        )
        ridge = LinearRegression(
            regParam=_SHRINKAGE_STUDIES / train_count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        model = ridge.fit(clipped_df)
        examples = model.transform(vectorizer.transform(examples))
        estimate = _clip(F.round("prediction") + median, lower_bound, upper_bound)
    estimates = examples.select(
        "study_key", "split", known_year, estimate.cast("int").alias("estimated_year")
    )
    return _publish_estimates(
        estimates.withColumn("start_year", F.coalesce(known_year, "estimated_year")),
        target,
        START_YEARS,
        mean_absolute_error=F.avg(F.abs(known_year - F.col("estimated_year"))),
        baseline_error=F.avg(F.abs(known_year - F.lit(median))),
    )


def impute_phases(studies: DataFrame, target: str) -> Snapshot:
    """Publish each interventional study's ``known_phase``, ``suggested_phase``, ``phase`` and ``is_imputed``.

    The model is naive Bayes on title words and categorical features, fitted in one pass. The ``quality`` metadata
    compares its accuracy on the test split with a baseline that always predicts the most frequent phase.
    """
    known_phase = F.col("known_phase")
    interventional = studies.filter(F.col("study_type") == "INTERVENTIONAL")
    label = F.when(~F.col("phase").isin(*UNKNOWN_PHASES), F.col("phase"))
    examples = _build_examples(
        interventional.withColumn("known_phase", label), "known_phase", _FEATURE_COLUMNS
    )
    train_df = examples.filter(F.col("split") == TRAIN)
    phase_counts = train_df.groupBy(known_phase).count().collect()
    phases = [
        phase for phase, _ in sorted(phase_counts, key=lambda row: (-row[1], row[0]))
    ] or [None]
    estimate = F.lit(phases[0])
    vectorizer = build_vectorizer()
    if len(phases) > 1:
        indexed_df = train_df.withColumn(
            "label", F.array_position(F.lit(phases), known_phase) - 1
        )
        model = NaiveBayes(smoothing=0, weightCol="weight").fit(
            _add_smoothing_examples(vectorizer.transform(indexed_df))
        )
        examples = model.transform(vectorizer.transform(examples))
        estimate = F.get(F.lit(phases), F.col("prediction").cast("int"))
    estimates = examples.select(
        "study_key",
        "split",
        known_phase,
        estimate.cast("string").alias("suggested_phase"),
    )
    return _publish_estimates(
        estimates.withColumn("phase", F.coalesce(known_phase, "suggested_phase")),
        target,
        PHASES,
        accuracy=F.avg((known_phase == F.col("suggested_phase")).cast("int")),
        baseline_accuracy=F.avg((known_phase == F.lit(phases[0])).cast("int")),
    )


def _build_examples(
    studies: DataFrame, label_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    """Return each study's key, label, split and tokens, materialized because training and scoring both read them."""
    tokens = F.concat(title_words(), F.array(*map(value_token, feature_columns))).alias(
        "tokens"
    )
    return materialize(
        studies.select(
            "study_key",
            label_column,
            assign_train_test_split(label_column).alias("split"),
            tokens,
        ),
        "examples",
    )


def _add_smoothing_examples(train_df: DataFrame) -> DataFrame:
    """Add one pseudo-observation per label with every feature set, weighted by the label's share of training tokens.

    Uniform additive smoothing would instead bias rare words towards the rarest phases.
    """
    token_counts = train_df.groupBy("label").agg(
        F.sum(F.array_size("tokens")).alias("size")
    )
    token_share = F.col("size") / token_counts.agg(F.sum("size")).scalar()
    pseudo_observations = token_counts.select(
        "label",
        array_to_vector(F.array_repeat(F.lit(1.0), NUM_FEATURES)),
        _SHRINKAGE_STUDIES * token_share,
    )
    return train_df.select("label", "features", F.lit(1.0).alias("weight")).union(
        pseudo_observations
    )


def _clip(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _publish_estimates(
    estimates: DataFrame, target: str, table_name: str, **metric_exprs: Column
) -> Snapshot:
    txn = open_store(estimates.sparkSession, target).edit()
    written_df = txn.write(
        table_name, estimates.withColumn("is_imputed", F.col("split") == UNLABELLED)
    )
    metric_columns = [
        expr.alias(metric_name) for metric_name, expr in metric_exprs.items()
    ]
    metrics = (
        written_df.filter(F.col("split") == TEST)
        .agg(F.count("*").alias("test_rows"), *metric_columns)
        .first()
        .asDict()
    )
    log.info("%s on the test rows: %s", table_name, metrics)
    return txn.commit(quality=metrics)
