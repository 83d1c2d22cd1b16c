"""Join small per-row results to large stored rows without shuffling the large rows.

Each task numbers its rows in blocks (the ``lot`` column) as it writes them, so bucketing by block needs no shuffle.
The join then shuffles only keys and results. Each block receives one array with a result for each of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.tasks import sparing_disk
from trialmill.sources.file_layout import FileLayout
from trialmill.sources.scratch import new_scratch_path

_BLOCK_BITS = 16
_MAX_BUCKETS = 100_000


class BlockedRows:
    """A bucketed copy of ``rows`` with a block id (``lot``) and a zero-based index within the block (``place``)."""

    def __init__(self, rows: DataFrame, label: str) -> None:
        spark, row_id = rows.sparkSession, F.col("place")
        block_cols = {
            "lot": F.shiftright(row_id, _BLOCK_BITS),
            "place": (row_id % (1 << _BLOCK_BITS)).cast("int"),
        }
        numbered_df = rows.withColumn(
            "place", F.monotonically_increasing_id()
        ).withColumns(block_cols)
        # Use more buckets than tasks so that few blocks share a bucket.
        self._buckets = min(2 * rows.rdd.getNumPartitions() + 1, _MAX_BUCKETS)
        layout = FileLayout(["lot"], bucket_by="lot", buckets=self._buckets)
        path = new_scratch_path(spark, label)
        with sparing_disk(spark):
            layout.write(numbered_df, path)
        self.rows = layout.read(spark, [path], numbered_df.schema.toNullable())

    def with_verdicts(self, results_df: DataFrame, key: str) -> DataFrame:
        """Left join the stored rows with ``results_df``, which must have at most one row per ``key``."""
        result = F.struct("place", *results_df.drop(key).columns)
        row_results = self.rows.select("lot", "place", key).join(
            results_df.hint("shuffle_hash"), key, "left"
        )
        block_results = (
            row_results.repartition(self._buckets, "lot")
            .groupBy("lot")
            .agg(F.sort_array(F.collect_list(result)))
        )
        joined_df = self.rows.join(
            block_results.toDF("lot", "verdicts").hint("shuffle_hash"), "lot"
        )
        enriched_df = joined_df.withColumn("verdict", F.col("verdicts")[F.col("place")])
        return enriched_df.select(
            *self.rows.drop("place", "lot").columns, "verdict.*"
        ).drop("place")
