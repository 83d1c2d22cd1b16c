"""Optimize the live warehouse's file layout for key joins, selective searches and incremental updates.

Studies and links are bucketed identically by ``study_key``, so they join without a shuffle. Within a bucket both are
sorted by the study's ``zone``: its Z-order value over the columns that searches filter on. A filter therefore
reads only a few Parquet pages of studies, and their zones limit the link scan to a few pages too. Bloom filters
cover the lookups that the sort order cannot: by study key, by a link's condition id, and by condition name.

A study and its links always share a zone. Updates preserve it, and new studies have a null zone until the next
reorganization, so searches stay correct, although data skipping becomes less effective as changes accumulate.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics.views import register_views
from trialmill.model import ZONE, ZONES_AGREE, Warehouse
from trialmill.operators.columns import row_count
from trialmill.operators.skew import salted_join
from trialmill.operators.z_order import Dimension, with_z_value
from trialmill.session import run_concurrently
from trialmill.sources.file_layout import FileLayout, bloom_filter_options
from trialmill.sources.store import Transaction, Snapshot, open_store

STATISTICS = "statistics"

# Join keys and search filter columns for each table.
KEY_COLUMNS = {
    "studies": ("study_key", "overall_status", "phase", "study_type", "start_date"),
    "conditions": ("id", "condition_name"),
    "study_conditions": ("study_key", "condition_id"),
}

BUCKET_ROWS = 4_000_000

# Metadata key for the target rows per bucket. Its presence tells later loads to preserve the layout.
BUCKET_ROWS_KEY = "bucket_rows"

_MIN_BUCKETS = 4

# Write option -> (number of splits, minimum rows), for files per bucket, row groups per file and pages per row group.
_SIZE_OPTION_RULES = {
    "maxRecordsPerFile": (4, 1000),
    "parquet.block.row.count.limit": (16, 200),
    "parquet.page.row.count.limit": (16, 20),
}


def reorganize(
    spark: SparkSession, target: str, bucket_rows: int = BUCKET_ROWS
) -> Snapshot:
    """Rewrite the warehouse at ``target``, store its statistics and register its SQL views. The data is unchanged.

    Each bucket holds about ``bucket_rows`` studies or links, and is read by a single join task.
    """
    draft = open_store(spark, target).edit()
    write_bucketed_tables(draft, Warehouse.read(draft.table), bucket_rows)
    snapshot = draft.commit()
    register_views(Warehouse.read(snapshot.table))
    return snapshot


def write_bucketed_tables(
    draft: Transaction, source: Warehouse, bucket_rows: int
) -> None:
    """Write the three materialized ``source`` tables to ``draft``, bucketed and sorted, along with their statistics."""
    spark = draft.spark
    n_studies, n_conditions, n_links = run_concurrently(
        spark, *[table.count for table in source.tables().values()]
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(
        max(math.ceil(max(n_studies, n_links) / bucket_rows), _MIN_BUCKETS), max_buckets
    )

    def write_studies_and_links() -> None:
        bucketed_layout = partial(
            FileLayout, bucket_by="study_key", buckets=n_buckets, hidden=[ZONE]
        )
        layout = bucketed_layout(
            [ZONE, "study_key"],
            _build_write_options(n_studies / n_buckets, "study_key"),
        )
        _write(draft, "studies", _with_zones(source.studies), layout)
        zones = draft.stored("studies").select("study_key", ZONE)
        links = salted_join(
            source.links, zones, ["study_key"], ["condition_id"], "left"
        )
        layout = bucketed_layout(
            [ZONE, "study_key", "condition_id"],
            _build_write_options(n_links / n_buckets, "study_key", "condition_id"),
        )
        _write(draft, "study_conditions", links, layout)

    conditions_layout = FileLayout(
        ["id"], _build_write_options(min(n_conditions, bucket_rows), "condition_name")
    )
    run_concurrently(
        spark,
        write_studies_and_links,
        partial(_write, draft, "conditions", source.conditions, conditions_layout),
    )
    stats = draft.write(STATISTICS, compute_statistics(Warehouse.read(draft.table)))
    row_counts = dict(stats.select("table_name", "row_count").collect())
    if row_counts != dict(zip(source.tables(), (n_studies, n_conditions, n_links))):
        raise ValueError(
            f"reorganising would change the numbers of rows to {row_counts}; is a study key repeated?"
        )
    draft.notes.update({ZONES_AGREE: True, BUCKET_ROWS_KEY: bucket_rows})


def compute_statistics(warehouse: Warehouse) -> DataFrame:
    """Return one row of exact statistics per column in ``KEY_COLUMNS``, even if its table is empty.

    ``joined_rows`` counts the links whose study and condition both exist, or the rows that those links reference.
    ``top_count`` is the frequency of the most common value, which reveals key skew. Min and max values are strings.
    """
    condition_ids = warehouse.conditions.select(F.col("id").alias("condition_id"))
    links_with_study = warehouse.links.join(warehouse.studies, "study_key", "left_semi")
    valid_links = links_with_study.join(condition_ids, "condition_id", "left_semi")
    joined = Warehouse(
        warehouse.studies.join(
            valid_links.select("study_key").distinct(), "study_key", "left_semi"
        ),
        condition_ids.join(
            valid_links.select("condition_id").distinct(), "condition_id", "left_semi"
        ),
        valid_links,
    )
    profiles = [
        _profile_table(name, table, joined.tables()[name])
        for name, table in warehouse.tables().items()
    ]
    return reduce(DataFrame.union, profiles)


def _with_zones(studies: DataFrame) -> DataFrame:
    """Add the Z-order zone. Dates get the most bits, as a date range can be far more selective than a category."""
    category_bits = {"overall_status": 4, "phase": 3, "study_type": 2}
    dimensions = [
        Dimension(F.unix_date("start_date"), 8),
        *[Dimension(F.col(name), bits) for name, bits in category_bits.items()],
    ]
    return with_z_value(studies, ZONE, dimensions, "study_key")


def _build_write_options(rows_per_bucket: float, *bloom_columns: str) -> dict[str, str]:
    size_options, row_limit = {}, rows_per_bucket
    for option, (n_splits, min_rows) in _SIZE_OPTION_RULES.items():
        row_limit = size_options[option] = max(
            math.ceil(row_limit / n_splits), min_rows
        )
    bloom_options = [
        bloom_filter_options(column, size_options["parquet.block.row.count.limit"])
        for column in bloom_columns
    ]
    return {
        option: str(value)
        for options in (size_options, *bloom_options)
        for option, value in options.items()
    }


def _write(draft: Transaction, name: str, rows: DataFrame, layout: FileLayout) -> None:
    draft.write(name, layout.clustered(rows), layout=layout)


def _profile_table(name: str, table: DataFrame, joined: DataFrame) -> DataFrame:
    """Profile the table's key columns in one pass. A zero-weight placeholder row ensures empty tables get stats too."""
    dtypes = dict(table.dtypes)

    def build_value_struct(column: str) -> Column:
        sort_key = {"string": F.lit(0), "date": F.unix_date(column)}.get(
            dtypes[column], F.col(column)
        )
        value = F.struct(
            sort_key.cast("bigint").alias("number"),
            F.col(column).cast("string").alias("text"),
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.when(F.isnotnull(column), value).alias("value"),
        )

    placeholder_row = table.sparkSession.range(0, 1, 1, 1).toDF("weight")
    weighted_rows = table.withColumn("weight", F.lit(1)).unionByName(
        placeholder_row, allowMissingColumns=True
    )
    unpivoted = weighted_rows.select(
        "weight", F.inline(F.array(*map(build_value_struct, KEY_COLUMNS[name])))
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        F.sum("weight").alias("rows")
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("rows")).otherwise(0)
    stats = value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - non_null_count).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(non_null_count).alias("top_count"),
        F.min("value")["text"].alias("lowest"),
        F.max("value")["text"].alias("highest"),
    )
    joined_rows = row_count(joined).alias("joined_rows")
    return stats.select(
        F.lit(name).alias("table_name"),
        *stats.columns[:2],
        joined_rows,
        *stats.columns[2:],
    )
