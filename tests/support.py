"""Shared test helpers for locating datasets, checking small tables and comparing results with DuckDB."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from math import comb
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trialmill.model import SCHEMAS
from trialmill.statements import expand_includes

# Trigger shuffle joins and AQE skew splitting on small tables so that they behave like large ones.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(rows_of(result))
    expected_counts = Counter(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"


def assert_matches_sql(actual: pa.Table, statement: str, dataset_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB statement's result, ignoring row order."""
    expected = connect_duckdb(dataset_dir).sql(statement).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, rows_of(expected))


def fetch_sql_rows(dataset_dir: str, statement: str) -> list[tuple]:
    """Expand any included library SQL fragments, run the statement in DuckDB and return its rows."""
    return connect_duckdb(dataset_dir).sql(expand_includes(statement)).fetchall()


def splits_skewed_partition(result: DataFrame, n_rows: int) -> bool:
    """Execute ``result``, assert that it has ``n_rows`` rows and return whether AQE split a skewed join partition."""
    assert result.toArrow().num_rows == n_rows
    return "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def precision_and_recall(labels: Iterable[tuple]) -> tuple[float, float]:
    """Compute pairwise precision and recall from (predicted group, true group) labels, skipping null true groups."""
    labeled = [label for label in labels if label[1] is not None]
    correct_pairs, predicted_pairs, true_pairs = (
        sum(comb(n, 2) for n in Counter(groups).values())
        for groups in (labeled, *zip(*labeled))
    )
    return correct_pairs / predicted_pairs, correct_pairs / true_pairs


def prefetch_queries(
    request, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the query for each selected test in the module that is parametrized by ``name`` and ``data``.

    Intended for use in a fixture. Scheduling overhead dominates Spark's runtime on small tables, so concurrent
    queries cost little more than one. Runs of the same query are serialized because some refresh a table with a
    fixed name. No query plan may contain a cross join or a Python UDF.
    """
    spark = request.getfixturevalue("spark")
    get_dataset_dir = request.getfixturevalue("folder")
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    cases = [
        (p["name"], p["data"])
        for p in (test.callspec.params for test in tests)
        if {"name", "data"} <= set(p)
    ]
    locks = {name: Lock() for name in queries}

    def run_query(name: str, path: str) -> pa.Table:
        with locks[name]:
            result = queries[name](spark, path)
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert not re.findall("CartesianProduct|NestedLoopJoin|EvalPython", plan)
            return result.toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(run_query, name, get_dataset_dir(dataset))
        for name, dataset in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)
