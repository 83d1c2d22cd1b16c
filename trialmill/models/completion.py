"""Predict the probability that a study is completed rather than terminated or withdrawn."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmill.models.features import (
    TEST,
    TRAIN,
    assign_train_test_split,
    value_token,
    build_vectorizer,
)
from trialmill.session import small_table
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

MODEL = "completion_model"
SCORES = "completion_scores"

_INTERCEPT_INDEX = -1

# Exclude status (the label) and enrollment (which reveals withdrawals) to avoid target leakage.
_FEATURE_COLUMNS = (
    "org_class",
    "responsible_party",
    "study_type",
    "phase",
    "standard_age",
    "primary_purpose",
)


def build_labelled_examples(studies: DataFrame) -> DataFrame:
    """Return ``study_key``, ``split``, ``label`` (1 completed, 0 stopped, null otherwise) and feature ``tokens``."""
    status = F.col("overall_status")
    label = F.when(status == "COMPLETED", 1).when(
        status.isin("TERMINATED", "WITHDRAWN"), 0
    )
    tokens = F.array(*map(value_token, _FEATURE_COLUMNS))
    return studies.select(
        "study_key",
        assign_train_test_split(label).alias("split"),
        label.alias("label"),
        tokens.alias("tokens"),
    )


def train(studies: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training split and return a table of ``slot`` (feature index) and ``weight``.

    Identical examples are aggregated into one weighted row, so the solver iterates over a small table regardless of
    the number of studies. One pseudo-observation per class keeps the fit defined if either class is absent.
    """
    spark = studies.sparkSession
    train_df = (
        build_labelled_examples(studies)
        .filter(F.col("split") == TRAIN)
        .groupBy("tokens", "label")
        .count()
    )
    pseudo_observations = small_table(
        spark, [([], 0, 1), ([], 1, 1)], "tokens array<string>, label int, count bigint"
    )
    train_df = materialize(train_df.union(pseudo_observations), "completion-cases")
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        build_vectorizer().transform(train_df)
    )
    weights = [
        (index, weight)
        for index, weight in enumerate(model.coefficients.toArray().tolist())
        if weight
    ]
    return small_table(
        spark,
        [(_INTERCEPT_INDEX, model.intercept), *weights],
        "slot int, weight double",
    )


def score(model: DataFrame, studies: DataFrame) -> DataFrame:
    """Predict each study's completion ``probability``. Feature values not seen in training have zero weight."""
    weights = model.agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "weight")))
    ).scalar()
    indices = [
        F.lit(_INTERCEPT_INDEX),
        *[
            F.get(F.unwrap_udt("features")["indices"], i)
            for i in range(len(_FEATURE_COLUMNS))
        ],
    ]
    log_odds = sum(
        F.coalesce(F.try_element_at("weights", index), F.lit(0.0)) for index in indices
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    examples = build_vectorizer().transform(build_labelled_examples(studies))
    return examples.withColumn("weights", weights).select(
        "study_key", "split", "label", probability
    )


def evaluate(scores: DataFrame) -> dict[str, float | None]:
    """Return the row count, ROC AUC, mean probability and mean label for the test split.

    Probabilities are binned by rounding to four decimal places, so the ROC curve has at most 10,001 points.
    """
    bins = (
        scores.filter(F.col("split") == TEST)
        .groupBy(F.round("probability", 4).alias("step"))
        .agg(
            F.count("*").alias("rows"),
            F.sum("label").alias("completed"),
            F.sum("probability").alias("expected"),
        )
    )
    num_negatives = F.col("rows") - F.col("completed")
    ranked_bins = bins.withColumn(
        "outranked",
        F.sum(num_negatives).over(Window.orderBy("step")) - num_negatives / 2,
    )
    num_pairs = F.sum("completed").cast("double") * F.sum(num_negatives)
    metrics = ranked_bins.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("test_rows"),
        F.try_divide(F.sum(F.col("completed") * F.col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        (F.sum("expected") / F.sum("rows")).alias("mean_probability"),
        (F.sum("completed") / F.sum("rows")).alias("mean_label"),
    )
    return metrics.first().asDict()


def train_and_score(studies: DataFrame, target: str) -> Snapshot:
    """Publish a new ``completion_model`` and its ``completion_scores``, with test metrics in the ``quality`` metadata."""
    txn = open_store(studies.sparkSession, target).edit()
    model = txn.write(MODEL, train(studies))
    metrics = evaluate(txn.write(SCORES, score(model, studies)))
    log.info("completion model on the test rows: %s", metrics)
    return txn.commit(quality=metrics)


def load_model(spark: SparkSession, target: str) -> DataFrame:
    """Load the latest model published to ``target``, to score later loads without retraining."""
    return open_store(spark, target).table(MODEL)
