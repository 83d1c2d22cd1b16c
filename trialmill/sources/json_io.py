"""Read JSON documents whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.operators.columns import flatten_structs


def read_json_records(spark: SparkSession, path: str, record_path: str) -> DataFrame:
    """Read one JSON document per file and return a flattened row for each object in the array at ``record_path``."""
    documents_df = spark.read.json(path, multiLine=True, mode="FAILFAST")
    return flatten_structs(documents_df.select(F.inline(record_path)))
