"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last return exactly the ``documents`` columns. Every stage processes the full text, treats null text
as empty, ignores extra columns and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.frames import fingerprint_input_files, write_once
from ebbtide.llm.line_dedup import dedup_lines
from ebbtide.llm.mixing import mix_sources
from ebbtide.llm.packing import pack_documents
from ebbtide.llm.queries import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    rotating_weights,
    fit_toxicity_model,
    load_word_encoder,
)
from ebbtide.llm.simhash import drop_near_duplicates
from ebbtide.session import build_session
from ebbtide.storage import join_path, scratch_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    The classifier is trained on the ``labels`` table in ``sf_dir``. Null and empty texts are kept,
    as are nulls in other columns. Duplicate rows are either all kept or all dropped.
    """
    scored = fit_toxicity_model(spark, docs, sf_dir).score(
        docs.select(*DOCUMENT_COLUMNS)
    )
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).drop("score")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars``.

    A shared line is kept only in the first document that contains it. No document is dropped, even
    if all its lines are removed. Null text becomes an empty string. Rows with the same ID count as
    one document, and a row with a null ID keeps all its lines.
    """
    deduplicated = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID (nulls last) per cluster.

    Texts with no words form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources using rotating weights, emitting a row each time a document is sampled.

    The null source sorts last, each row counts as a document regardless of its ID, and ties are
    broken by a seeded ordering.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_sources(docs, rotating_weights).apply(docs).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the chunks with their token IDs.

    Empty text encodes to a single EOS token, duplicate rows are each packed, and ties on length
    are broken by document ID.
    """
    chunks = pack_documents(docs, load_word_encoder(spark, end_id=0))
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes Parquet to its own subdirectory of ``folder``, which defaults to a new
    directory in shared storage. An interrupted run resumes after the last stage completed there,
    unless the document or label files have changed.
    """
    folder = folder or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    fingerprint = fingerprint_input_files(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    for name, stage in STAGES:
        build = partial(stage, spark, docs, sf_dir)
        docs = write_once(spark, join_path(folder, name), build, fingerprint)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="gets a folder for each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_folder, args.output_folder)


if __name__ == "__main__":
    main()
