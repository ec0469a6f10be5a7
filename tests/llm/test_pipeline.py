"""Per-stage and end-to-end tests for the corpus pipeline. All texts and addresses are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, raise_error, when

import corpus_pipeline
from tests.builders import arrow_table, sorted_rows, rows_of
from tests.llm.corpus import make_docs_df, apply_random_edits, prose
from tests.llm.test_classifiers import LABELS_SCHEMA, junk
from topupwatch import storage

_rng = random.Random(4)
BENCHMARK_ITEM = prose(_rng, 30)
CLEAN_DOCS = [(doc_id, prose(_rng, _rng.randrange(30, 200))) for doc_id in range(150)]
JUNK_DOCS = list(enumerate(dict.fromkeys(junk(_rng, 60) for _ in range(60)), start=150))
LONG_DOC = (250, prose(_rng, 200_000))
BLANK_DOCS = [(300, None), (301, "")]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, apply_random_edits(_rng, LONG_DOC[1], 50)),
]
CONTAMINATED_DOCS = [
    (500, f"{prose(_rng, 90)} {BENCHMARK_ITEM}"),
    (None, f"{BENCHMARK_ITEM} {prose(_rng, 90)}"),
]
PII_DOC = (600, f"{prose(_rng, 90)} someone@example.com")
NULL_ID_DOC = (None, prose(_rng, 70))
ROWS = [
    *CLEAN_DOCS,
    CLEAN_DOCS[1],
    *JUNK_DOCS,
    LONG_DOC,
    *BLANK_DOCS,
    *DUPLICATE_DOCS,
    *CONTAMINATED_DOCS,
    PII_DOC,
    NULL_ID_DOC,
]


def rows_excluding(*excluded_rows):
    rows = list(ROWS)
    for row in excluded_rows:
        rows.remove(row)
    return rows


def make_pipeline_input_df(spark, rows):
    return make_docs_df(spark, rows).select(
        lit("x").alias("spans"), "*", length("text").cast("long").alias("n_chars")
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row in CLEAN_DOCS), 0)
        for row in CLEAN_DOCS + JUNK_DOCS + BLANK_DOCS
    ]
    pq.write_table(arrow_table(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet")
    pq.write_table(
        arrow_table([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
        corpus_dir / "benchmark.parquet",
    )
    make_pipeline_input_df(spark, ROWS).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", rows_excluding(*JUNK_DOCS, *BLANK_DOCS)),
        ("near_duplicates", rows_excluding(*DUPLICATE_DOCS, CLEAN_DOCS[1])),
        ("decontamination", rows_excluding(*CONTAMINATED_DOCS)),
        (
            "personal_data",
            [
                *rows_excluding(PII_DOC),
                (600, PII_DOC[1].replace("someone@example.com", "[EMAIL]")),
            ],
        ),
    ],
)
def test_stage_affects_only_target_rows_and_preserves_schema(
    spark, folder, name, expected
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_pipeline_input_df(spark, ROWS), folder
    )
    assert result.dtypes == make_pipeline_input_df(spark, []).dtypes
    assert rows_of(result) == rows_of(make_pipeline_input_df(spark, expected))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(
    spark, folder, tokenizer_folder, name, stage
):
    assert stage(spark, make_pipeline_input_df(spark, []), folder).collect() == []


def test_pipeline_tolerates_shuffle_output_loss_before_each_step(
    spark, folder, tokenizer_folder, monkeypatch
):
    spark_env = spark._jsc.sc().env()
    original_scratch_folder = storage.scratch_folder

    def drop_shuffle_outputs(session):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_scratch_folder(session)

    monkeypatch.setattr(storage, "scratch_folder", drop_shuffle_outputs)
    token_count_checks = (
        corpus_pipeline.run(spark, folder)
        .groupBy("doc_id")
        .agg(F.sum("length") == F.max("doc_tokens"))
    )
    assert rows_of(token_count_checks) == sorted_rows(
        (doc_id, True) for doc_id, _ in [*CLEAN_DOCS, LONG_DOC, PII_DOC, NULL_ID_DOC]
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    calls = []

    def filter_clean_docs(spark, docs, sf_dir):
        calls.append("clean")
        return docs.where(col("doc_id") < len(CLEAN_DOCS))

    def fail_once(spark, docs, sf_dir):
        calls.append("unique")
        failing_df = docs.select(
            when(col("doc_id") < 0, "").otherwise(raise_error("text")).alias("text")
        )
        return docs.distinct() if calls.count("unique") > 1 else failing_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("clean", filter_clean_docs), ("unique", fail_once)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_resumable(spark, folder, str(tmp_path))
    for _ in range(2):
        capsys.readouterr()
        corpus_pipeline.main([folder, str(tmp_path)])
        report = [line.split("\t")[:2] for line in capsys.readouterr().out.splitlines()]
        assert report == [
            ["clean", str(len(CLEAN_DOCS) + 1)],
            ["unique", str(len(CLEAN_DOCS))],
        ]
    assert calls == ["clean", "unique", "unique"]
