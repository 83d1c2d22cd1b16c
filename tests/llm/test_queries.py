"""Tests for the named queries and the corpus pipeline on the supplied datasets."""

from __future__ import annotations

import html
import re
import zlib
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, data_dir, rows_of
from trialmill.llm import queries, statements
from trialmill.llm.__main__ import main


@pytest.fixture(scope="module")
def supplied():
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "pages", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir('sf0.01')}/{name}.parquet").create_view(
            name
        )
    return connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_labels, statements.LICENSE_PHRASES_SQL),
        (queries.lattice_scores, statements.WORD_UNIGRAM_SCORES_SQL),
        (queries.warc_records, statements.RECORD_TYPES_SQL),
        (queries.quality_verdicts, statements.BASIC_QUALITY_METRICS_SQL),
        (queries.infilling_examples, statements.INFILLING_DIGESTS_SQL),
        (queries.importance_sample, statements.IMPORTANCE_RANKS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "statement"),
)
def test_query_matches_reference_sql(spark, supplied, query, statement):
    expected = supplied.sql(statement).to_arrow_table()
    actual = query(spark, data_dir("sf0.01")).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    for row, expected_row in zip(
        sorted(rows_of(actual)), sorted(rows_of(expected)), strict=True
    ):
        assert row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def test_detects_all_verbatim_benchmark_leaks(spark, supplied):
    exact_matches = supplied.sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    detected = rows_of(
        queries.benchmark_leaks(spark, data_dir("sf0.01")).select("doc_id", "item_id")
    )
    assert set(exact_matches.fetchall()) <= set(detected) and 0 < len(
        detected
    ) < 1.1 * len(exact_matches)


def test_quality_verdicts_match_unseen_labels(spark, supplied):
    retained_by_id = dict(
        rows_of(
            queries.quality_verdicts(spark, data_dir("sf0.01")).select("doc_id", "kept")
        )
    )
    labels = supplied.sql("SELECT doc_id, quality FROM labels").fetchall()
    positives, negatives = (
        [retained_by_id[doc_id] for doc_id, quality in labels if quality == label]
        for label in (1, 0)
    )
    assert (
        sum(positives) / len(positives) > 0.9 and sum(negatives) / len(negatives) < 0.1
    )


def test_main_texts_extracts_article_content(spark, supplied):
    expected = []
    for page_id, url, page in supplied.sql("FROM pages").fetchall():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(
        queries.main_texts(spark, data_dir("sf0.01")).drop("n_removed_chars"), expected
    )


def test_cli_writes_token_files_and_result(spark, supplied, tmp_path):
    main(
        [
            "token_id_files",
            data_dir("sf0.01"),
            str(tmp_path / "result"),
            "--target",
            str(tmp_path / "tokens"),
        ]
    )
    ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("tokens/*.ids"))]
    ).astype("<u4")
    result = sorted(rows_of(spark.read.parquet(str(tmp_path / "result"))))
    assert [row[:1] for row in result] == supplied.sql(
        "SELECT doc_id FROM documents ORDER BY 1"
    ).fetchall()
    assert all(
        checksum == zlib.crc32(ids[start : start + length])
        for _, start, length, checksum in result
    )


def test_pipeline_applies_every_stage(spark, docs, tmp_path):
    rng = Random(16)
    texts = [generate_prose(rng, 20) for _ in range(40)]
    benchmark_text = generate_prose(rng, 3)
    rows = [
        *enumerate(texts, start=100),
        (None, generate_prose(rng, 20)),
        (140, generate_prose(rng, 500)),
        (100, texts[0]),
    ]
    rows += [
        (200, f"{texts[1]} One more sentence."),
        (201, f"{generate_prose(rng, 9)} {benchmark_text}"),
        *EDGE_CASE_ROWS[:-1],
    ]
    docs(rows).withColumn("lang", F.lit("en")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs([(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), [(None,), *zip(range(100, 141))]
    )
    assert packed_df.filter("piece > 0").count() > 0
    assert (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 4096")
        .count()
        == 0
    )


def test_quality_stage_frees_scratch_space(spark, docs, tmp_path, monkeypatch):
    rng = Random(17)
    initial_table_count = spark.sql("SHOW TABLES").count()
    rows = [(doc_id, generate_prose(rng, 100)) for doc_id in range(100)]
    monkeypatch.setattr(
        "trialmill.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert corpus_pipeline.filter_quality(
        spark, docs(rows).withColumn("lang", F.lit("en")), ""
    ).count() == len(rows)
    remaining_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < remaining_bytes < sum(len(text) for _, text in rows) / 5
    assert spark.sql("SHOW TABLES").count() == initial_table_count


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, target, monkeypatch
):
    input_counts = []

    def flaky_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise RuntimeError("stopped")
        return docs.filter(F.col("doc_id") != len(input_counts))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, data_dir("sf0.001"), target)
    assert (
        corpus_pipeline.run(spark, data_dir("sf0.001"), target).count()
        == input_counts[0] - 2
    )
    assert input_counts == [input_counts[0], input_counts[0] - 1, input_counts[0] - 1]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, data_dir("sf0.01"), target)


def test_pipeline_handles_empty_input(spark, docs):
    empty_df = docs([], "doc_id bigint, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, empty_df, data_dir("sf0.001"))
        assert (result_df.dtypes, result_df.count()) == (empty_df.dtypes, 0)
    assert corpus_pipeline.pack(spark, empty_df, data_dir("sf0.001")).count() == 0


def test_classifier_is_accurate_on_held_out_labels(spark):
    # The smaller datasets hold out too few low-quality documents to evaluate that class.
    scores = queries.quality_scores(spark, data_dir("sf0.1")).toArrow().to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in scores
    )
    labels = dict(
        rows_of(
            queries.read_corpus_table(spark, data_dir("sf0.1"), "labels").select(
                "doc_id", "quality"
            )
        )
    )
    for label in 0, 1:
        predicted = [
            row["predicted"]
            for row in scores
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert len(predicted) > 100 and predicted.count(label) >= 0.97 * len(predicted)
