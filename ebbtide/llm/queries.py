"""Predefined corpus queries, each applying one operator to a full table and reporting the result.

A query takes a Spark session and a directory with ``documents``, ``embeddings``, ``pages`` or
``labels`` Parquet tables. Text and token id outputs are returned as checksums so that runs can be
compared. The ``*_report`` functions do the same for a given DataFrame.
The ``*_SQL`` constants are the equivalent queries in DuckDB SQL.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.literals import nested_literal
from ebbtide.llm.chat import format_conversations, parse_windows
from ebbtide.llm.exact_dedup import exact_duplicates
from ebbtide.llm.frames import stage_table
from ebbtide.llm.html_extraction import extract_articles
from ebbtide.llm.line_dedup import dedup_lines
from ebbtide.llm.mixing import Source, mix_sources
from ebbtide.llm.packing import pack_documents
from ebbtide.llm.periodic_runs import collapse_periodic_runs
from ebbtide.llm.search import quantize, top_k_search
from ebbtide.llm.simhash import simhash_components
from ebbtide.llm.substring_dedup import remove_repeated_passages
from ebbtide.llm.text import iter_chunks, select_id_and_text, collapse_whitespace
from ebbtide.llm.token_store import read_token_store, write_token_store
from ebbtide.llm.tokenizing import TextEncoder
from ebbtide.llm.toxicity import ToxicityModel, fit_from_reviews
from ebbtide.llm.whitening import as_matrix, fit_whitening, identity_error
from ebbtide.storage import join_path, scratch_folder
from ebbtide.tasks import map_batches

VOCABULARY_FILE = "word_bpe_49k.json"

# Documents with a toxicity score at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the word-level encoder from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return TextEncoder.from_file(spark, path, end_id)


def rotating_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [position % 3 + 1 for position in range(len(sources))]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mixture with rotating weights.

    ``copies`` counts the document's occurrences; ``shard`` and ``position`` locate the first one.
    """
    mixture = mix_sources(read_corpus_table(spark, data_dir), rotating_weights)
    placement_stats = mixture.placements.groupBy("stream", "rank").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("shard", "position")).alias("first"),
    )
    copies = F.zeroifnull("copies")
    return mixture.documents.join(placement_stats, ["stream", "rank"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "first.*",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by deduplicating 13-word passages against earlier documents."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), repeats AS (
    SELECT *, place + 12 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_cut
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences (end token 0) and return each piece's placement."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), load_word_encoder(spark, end_id=0)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its connected component."""
    components = simhash_components(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through a Huffman-coded token store (end token 1)."""
    store_dir = scratch_folder(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir),
        load_word_encoder(spark, end_id=1),
        store_dir,
    )
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed from each document because they appear in an earlier document."""
    deduped = dedup_lines(read_corpus_table(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text, with its length in code points."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "template_chars", "markup_chars"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    texts = select_id_and_text(read_corpus_table(spark, data_dir))
    hashed = texts.withColumn(
        "text_sha256", F.sha2(collapse_whitespace(F.col("text")), 256)
    )
    groups = exact_duplicates(hashed)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM spaced
WINDOW same AS (PARTITION BY text)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    scored = fit_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a model on ``docs`` and the ``labels`` in ``data_dir``, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_from_reviews(
        docs.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    """Flag a deterministic 25% of ids for model evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, parse them back, and return checksums per conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. The
    ``loss_`` columns cover all text under the loss mask. Single-window conversations are hashed
    before the shuffle. SHA-256 must be computed sequentially, so the windows of a longer
    conversation stream through a single task, which holds only one batch in memory at a time.
    """

    def hash_if_single_window(text: Column) -> Column:
        return F.when(is_single_window, F.sha2(text, 256)).otherwise(text)

    windows = parse_windows(
        format_conversations(turns, load_word_encoder(turns.sparkSession, end_id=0))
    )
    is_single_window = F.col("is_last") & (F.col("first_turn") == 0)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    digest_inputs = windows.select(
        "conv_id",
        "first_turn",
        is_single_window.alias("is_whole"),
        F.array(F.size("turns"), F.length("learned"), "n_chars", F.lit(1)).alias(
            "counts"
        ),
        hash_if_single_window(F.concat_ws("", lines)).alias("text"),
        hash_if_single_window(F.col("learned")).alias("learned"),
    )
    sorted_inputs = digest_inputs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(
        sorted_inputs, _digest_chats, ", ".join(map(" ".join, _CHAT_TYPES.items()))
    )


_CHAT_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
    "n_windows": "long",
}


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def digest_conversation(conv_id: int | None, windows: Iterator[dict]) -> tuple:
        hashers = {"text": sha256(), "learned": sha256()}
        counts = [0] * 4
        for window in windows:
            counts = list(map(add, counts, window["counts"]))
            for name, hasher in hashers.items():
                hasher.update(window[name].encode())
        turns_hash, loss_hash = (
            window[key] if window["is_whole"] else hashers[key].hexdigest()
            for key in hashers
        )
        return conv_id, counts[0], turns_hash, counts[1], loss_hash, *counts[2:]

    rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
    digests = (
        digest_conversation(*group)
        for group in groupby(rows, lambda row: row["conv_id"])
    )
    for batch in batched(digests, 4096):
        yield dict(zip(_CHAT_TYPES, zip(*batch)))


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, its most repeated run, and checksums of the result.

    Repeat counts are compared as exact fractions, and ties go to the first run listed.
    """

    def pick_most_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = run.length * best.period > best.length * run.period
        return F.when(has_more_repeats, run).otherwise(best)

    serialized_runs = F.transform(
        "runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)
    )
    collapsed = collapse_periodic_runs(docs)
    return collapsed.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), pick_most_repeated)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("\n", serialized_runs, F.lit("")), 256).alias("runs_sha256"),
        F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256).alias(
            "collapsed_sha256"
        ),
        "n_words",
        "n_dropped",
    )


def build_whitening_report(vectors: DataFrame, n_components: int = 8) -> DataFrame:
    """Whiten the vectors and return one row per vector and component.

    The input has ``vec_id`` and an integer ``vector`` without nulls. ``explained`` is the
    component's explained variance ratio, and ``identity_error`` is measured on the whitened
    vectors. ``deviation`` is the exact squared distance between ``n`` times the vector and the sum
    of all ``n`` vectors, or null on 64-bit overflow.
    """
    vectors = stage_table(vectors.select("vec_id", "vector"), "vectors")
    whitening = fit_whitening(vectors, "vector", n_components)
    whitened = whitening.apply(vectors, "vector")
    n_vectors = whitening.n_vectors
    entries = vectors.select(F.posexplode("vector").alias("entry", "value"))
    dim_sums = sorted(entries.groupBy("entry").agg(F.try_sum("value")).collect())
    deviation = _deviation(n_vectors, [total for _, total in dim_sums])
    explained = nested_literal(whitening.explained.tolist(), "array<double>")
    return (
        whitened.withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n_vectors).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("place")].alias("explained"),
            F.lit(identity_error(whitened)).alias("identity_error"),
        )
    )


def _deviation(n_vectors: int, dim_sums: list[int | None]) -> Column:
    """Compute the exact deviation in wrapping int64, using a float estimate to detect overflow."""

    @F.arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors, len(dim_sums), np.int64)
        exact = np.square(n_vectors * matrix - np.array(dim_sums, np.int64)).sum(axis=1)
        estimate = np.square(float(n_vectors) * matrix - dim_sums).sum(axis=1)
        return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))

    return F.lit(None).cast("long") if None in dim_sums else deviation("vector")
