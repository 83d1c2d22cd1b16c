"""Train/test splitting and bag-of-tokens features shared by the models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName, as_column

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

NUM_FEATURES = 1 << 16


def assign_train_test_split(label: ColumnOrName) -> Column:
    """Assign a deterministic split, holding out the labelled studies whose key starts with 0 to 3 (about 25%)."""
    is_test = F.substring("study_key", 1, 1).isin("0", "1", "2", "3")
    return (
        F.when(as_column(label).isNull(), UNLABELLED)
        .when(is_test, TEST)
        .otherwise(TRAIN)
    )


def value_token(*columns: str) -> Column:
    """Encode the combined values of ``columns`` as a single token, treating null as its own category."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("?")) for name in columns]
    return F.concat_ws("=", F.lit("+".join(columns)), *values)


def build_vectorizer() -> HashingTF:
    """Build a vectorizer from ``tokens`` to binary ``features``. Hashing bounds model size without dropping tokens."""
    return HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
