"""Test the corpus pipeline on a synthetic corpus with injected duplicates and edge cases."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ebbtide.llm.frames import write_once
from ebbtide.llm.packing import SequenceCapacity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    generate_random_text,
    table,
    with_colliding_columns,
)
from tests.llm.test_line_dedup import reference_line_dedup as plain_line_dedup
from tests.llm.test_packing import validate_sequences, reference_pieces
from tests.llm.test_simhash import reference_connected_components, reference_fingerprint
from tests.llm.test_toxicity import REVIEWS_SCHEMA, generate_corpus


def write_input_tables(spark, input_dir, rows):
    sources = ["big"] * 6 + ["small", None]
    rows_with_source = [(*row, None, sources[i % 9 % 8]) for i, row in enumerate(rows)]
    docs = table(
        spark, "doc_id long, text string, lang string, source string", rows_with_source
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    with_colliding_columns(docs).write.parquet(f"{input_dir}/documents.parquet")
    reviews = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(min(len(rows), 500))]
    table(spark, REVIEWS_SCHEMA, reviews).write.parquet(f"{input_dir}/labels.parquet")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    long_text = generate_random_text(random.Random(16), 20_000)
    near_duplicates = [
        (800, f"{long_text}\nall rights reserved"),
        (801, f"{long_text} too\nAll Rights Reserved"),
    ]
    rows = [*generate_corpus(17, 800), *near_duplicates, *EDGE_CASE_ROWS]
    write_input_tables(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_outputs = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = write_once(spark, str(tmp_path / "out" / name), pytest.fail)
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
        stage_outputs.append(to_sorted_tuples(docs.select("doc_id", "text")))
    non_toxic, line_deduped, near_deduped, mixed = stage_outputs

    assert non_toxic == to_sorted_tuples(
        row for row in rows if row[0] not in range(0, 800, 8)
    )
    assert line_deduped == to_sorted_tuples(
        row[:2] for row in plain_line_dedup(non_toxic)
    )
    components = reference_connected_components(
        [reference_fingerprint(text) for _, text in line_deduped]
    )
    assert len(near_deduped) == len(set(components.values())) and set(
        near_deduped
    ) < set(line_deduped)
    assert [doc_id for doc_id, _ in near_deduped if doc_id in (800, 801, 904)] == [
        800,
        904,
    ]
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 3
    assert to_sorted_tuples(piece[:5] for piece in pieces) == to_sorted_tuples(
        reference_pieces(mixed, 2048)
    )
    validate_sequences(pieces, SequenceCapacity())

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).count() == len(pieces)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    write_input_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("toxicity", 11),
        ("line_dedup", 11),
        ("simhash_near_dedup", 7),
        ("best_fit_packing", 11),
    ],
)
def test_standalone_stage_handles_edge_cases_and_column_collisions(
    spark, tmp_path, name, n_rows
):
    write_input_tables(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect())
        == n_rows
    )


def test_single_source_mix_emits_each_edge_case_row_once(spark, tmp_path):
    write_input_tables(spark, tmp_path, EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn(
        "source", F.col("lang")
    )
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path))
    assert to_sorted_tuples(mixed.select("doc_id", "text")) == to_sorted_tuples(
        EDGE_CASE_ROWS
    )
