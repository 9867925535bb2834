"""End-to-end tests of the corpus pipeline on synthetic documents."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from platewise.errors import PlatewiseError
from platewise.session import create_literal_df
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_first, generate_text
from tests.llm.test_jaccard_join import edited
from tests.llm.test_packing import reference_chunks

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 200)]
OFF_TOPIC_ROWS = [
    (doc_id, generate_text(doc_id, 200).replace("el", "zz").replace("ri", "qq"))
    for doc_id in range(200, 220)
]
DUPLICATE_ROWS = [
    (300, generate_text(100, 200)),
    (301, edited(generate_text(101, 200), 1, 2)),
]
UPPERCASE_ROWS = [(400, generate_text(400).upper())]


def snapshot(spark, snapshot_dir, rows):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 0) for doc_id, _ in OFF_TOPIC_ROWS
    ]
    create_literal_df(
        spark, labels, {"doc_id": "bigint", "quality": "int"}
    ).write.parquet(f"{snapshot_dir}/labels.parquet")
    documents(spark, rows).write.parquet(f"{snapshot_dir}/documents.parquet")
    return str(snapshot_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    snapshot_dir = snapshot(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + CLEAN_ROWS + OFF_TOPIC_ROWS + DUPLICATE_ROWS + UPPERCASE_ROWS,
    )
    docs_df, dropped_ids = spark.read.parquet(f"{snapshot_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, snapshot_dir).write.parquet(f"{snapshot_dir}/{name}")
        filtered_df = spark.read.parquet(f"{snapshot_dir}/{name}")
        assert filtered_df.schema == docs_df.schema
        dropped_ids.append(
            [doc_id for (doc_id,) in values(docs_df.exceptAll(filtered_df), "doc_id")]
        )
        docs_df = filtered_df
    assert dropped_ids == [[*range(8), 400], list(range(200, 220)), [50, 100], [301]]

    packed_chunks = []
    for sequence in corpus_pipeline.run(spark, snapshot_dir).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == 2048 and sequence.doc_ids == [
            chunk.doc_id for chunk in sequence.pieces
        ]
        packed_chunks += [
            (doc_id, start, ids[offset : offset + length])
            for offset, doc_id, start, length in sequence.pieces
        ]
    expected = reference_chunks(values(docs_df, "doc_id", "text"), 2048)
    assert sort_nulls_first(packed_chunks) == sort_nulls_first(
        (doc_id, start, ids.tolist()) for doc_id, start, ids, _ in expected
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    snapshot_dir = snapshot(spark, tmp_path / "first", CLEAN_ROWS)
    output_dir = str(tmp_path / "results")
    calls = []

    def keep_even_ids(spark, docs_df, sf_dir):
        calls.append("even")
        return docs_df.filter("doc_id % 2 = 0")

    def fail_once_then_keep_low_ids(spark, docs_df, sf_dir):
        calls.append("low")
        retry_assertion = F.assert_true(
            (F.col("doc_id") < 0) | F.lit(calls.count("low") > 1)
        )
        return docs_df.filter(retry_assertion.isNull() & (F.col("doc_id") < 105))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", keep_even_ids), ("low", fail_once_then_keep_low_ids)],
    )
    with pytest.raises(PySparkException):
        list(corpus_pipeline.run_stages(spark, snapshot_dir, output_dir))
    resumed_paths, rerun_paths = (
        dict(corpus_pipeline.run_stages(spark, snapshot_dir, output_dir))
        for _ in range(2)
    )
    assert calls == ["even", "low", "low"] and resumed_paths == rerun_paths
    assert values(spark.read.parquet(resumed_paths["low"]), "doc_id") == [
        (100,),
        (102,),
        (104,),
    ]

    with pytest.raises(PlatewiseError, match="Choose a new folder"):
        list(
            corpus_pipeline.run_stages(
                spark, snapshot(spark, tmp_path / "second", DUPLICATE_ROWS), output_dir
            )
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_or_blank_input_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, snapshot(spark, tmp_path, rows)).isEmpty()
