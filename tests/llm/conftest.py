"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA

# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = "block text_hash words count kept score start ids page row bag size key held_out a.b".split()


@pytest.fixture
def docs(table):
    """Return a factory for three-partition DataFrames with extra columns that collide with internal column names."""

    def build_docs(rows, schema=DOCS_SCHEMA):
        return (
            table(rows, schema)
            .repartition(3)
            .select("*", *[F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS])
        )

    return build_docs
