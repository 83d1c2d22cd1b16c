"""Tests for data leakage, model persistence and handling of insufficient training data."""

from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from trialmill.model import STUDIES_SCHEMA
from trialmill.models import completion, imputation
from trialmill.operators.columns import conform_to_schema
from trialmill.sources.tables import read_table


@pytest.fixture
def studies(spark, folder):
    return read_table(spark, folder("sf0.01"), "studies")


def overwrite_test_split(studies, column, value):
    """Return the studies with ``column`` set to ``value`` for every row in the test split."""
    return studies.withColumn(
        column, F.when(F.col("study_key") < "4", value).otherwise(F.col(column))
    )


def test_saved_model_scores_unseen_categories_and_reports_correct_auc(
    spark, studies, target
):
    snapshot = completion.train_and_score(studies, target)
    scores = rows_of(snapshot.table(completion.SCORES))
    model = completion.load_model(spark, target)
    assert_rows(completion.score(model, studies), scores)
    unseen_df = studies.withColumns(
        {"phase": F.lit("PHASE9"), "org_class": F.lit(None).cast("string")}
    )
    assert all(0 < row[3] < 1 for row in rows_of(completion.score(model, unseen_df)))

    positive_scores, negative_scores = (
        [row[3] for row in scores if row[1:3] == ("test", label)] for label in (1, 0)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert snapshot.notes["quality"]["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_completion_ignores_test_labels_and_enrollment(studies):
    modified_df = overwrite_test_split(
        studies, "overall_status", "WITHDRAWN"
    ).withColumn("enrollment", F.lit(0))
    assert dict(rows_of(completion.train(modified_df))) == pytest.approx(
        dict(rows_of(completion.train(studies)))
    )


@pytest.mark.parametrize(
    "impute, name, column, value",
    [
        (
            imputation.impute_start_years,
            imputation.START_YEARS,
            "start_date",
            "1900-01-01",
        ),
        (imputation.impute_phases, imputation.PHASES, "phase", "PHASE9"),
    ],
)
def test_imputation_ignores_test_labels_and_keeps_known_values(
    studies, target, impute, name, column, value
):
    snapshot = impute(studies, target)
    rows = rows_of(snapshot.table(name))
    for _, _, observed, estimate, final_value, is_imputed in rows:
        assert (final_value, is_imputed) == (
            (estimate, True) if observed is None else (observed, False)
        )
    assert snapshot.notes["quality"]["test_rows"] == sum(
        row[1] == "test" for row in rows
    )

    constant = F.lit(value).cast(studies.schema[column].dataType)
    modified_df = impute(overwrite_test_split(studies, column, constant), target).table(
        name
    )
    assert {(row[0], row[3]) for row in rows_of(modified_df)} == {
        (row[0], row[3]) for row in rows
    }
    single_label_rows = rows_of(
        impute(studies.withColumn(column, constant), target).table(name)
    )
    assert all(row[2] == row[3] for row in single_label_rows)
    holdout_only_rows = rows_of(
        impute(studies.filter("study_key < '4'"), target).table(name)
    )
    assert holdout_only_rows and all(row[3] is None for row in holdout_only_rows)


@pytest.mark.parametrize("status", ["COMPLETED", "RECRUITING"])
def test_completion_handles_single_class_or_unlabelled_data(studies, status):
    single_status_df = studies.withColumn("overall_status", F.lit(status))
    probabilities = [
        row[3]
        for row in rows_of(
            completion.score(completion.train(single_status_df), single_status_df)
        )
    ]
    assert 0.5 <= min(probabilities) <= max(probabilities) <= 1


def test_imputation_learns_all_labels_and_rare_tokens(table, target):
    common_tokens = " ".join(f"common{i}" for i in range(600))
    rows = [
        (
            f"{key_prefix}-{class_id}",
            f"{common_tokens} telling{class_id}",
            f"PHASE{class_id}",
            f"{2000 + class_id % 2 * 20}-01-01",
            "INTERVENTIONAL",
        )
        for class_id in range(110)
        for key_prefix in "0456789abcdef"
    ]
    schema = "study_key string, brief_title string, phase string, start_date string, study_type string"
    studies_df = conform_to_schema(table(rows, schema), STUDIES_SCHEMA)
    assert (
        imputation.impute_phases(studies_df, target).notes["quality"]["accuracy"] == 1
    )
    years_df = imputation.impute_start_years(studies_df, target).table(
        imputation.START_YEARS
    )
    assert all(
        (observed < 2010) == (estimate < 2010) != (estimate > 2010)
        for _, _, observed, estimate, *_ in rows_of(years_df)
    )
