"""Named modelling jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.models import completion, imputation
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.tables import read_table


def predict_completion(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save the completion model, then score every study."""
    studies = read_table(spark, data_dir, "studies")
    return completion.train_and_score(
        studies, target or new_scratch_path(spark, "completion")
    ).table(completion.SCORES)


def impute_start_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate every study's start year, so trend reports can include studies with no start date."""
    snapshot = imputation.impute_start_years(
        read_table(spark, data_dir, "studies"),
        target or new_scratch_path(spark, "years"),
    )
    return snapshot.table(imputation.START_YEARS).select(
        "study_key", "split", "known_year", "estimated_year"
    )


def impute_phase(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a phase for every interventional study, for use when the recorded phase is missing or unknown."""
    snapshot = imputation.impute_phases(
        read_table(spark, data_dir, "studies"),
        target or new_scratch_path(spark, "phases"),
    )
    return snapshot.table(imputation.PHASES).select(
        "study_key", "split", "known_phase", "suggested_phase"
    )
