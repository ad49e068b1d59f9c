"""Test that results that depend on row numbers, range boundaries or pools survive executor loss."""

import random

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import toxicity
from ebbtide.llm.chat import format_conversations
from ebbtide.llm.exact_dedup import exact_duplicates
from ebbtide.llm.html_extraction import extract_articles
from ebbtide.llm.line_dedup import dedup_lines
from ebbtide.llm.mixing import mix_sources
from ebbtide.llm.packing import pack_documents
from ebbtide.llm.queries import rotating_weights, load_word_encoder
from ebbtide.llm.search import top_k_search
from ebbtide.llm.simhash import drop_near_duplicates
from ebbtide.llm.substring_dedup import remove_repeated_passages
from ebbtide.llm.token_store import read_token_store, write_token_store
from ebbtide.storage import scratch_folder
from tests.llm.corpora import documents, to_sorted_tuples, generate_random_text, table
from tests.llm.test_toxicity import generate_corpus


def searched(docs):
    vector = F.array(*[F.hash("text", F.lit(n)) % 50 for n in range(4)])
    vectors = docs.select(F.col("doc_id").alias("vec_id"), vector.alias("vector"))
    return top_k_search(vectors, vectors, k=3, tile_shape=(100, 50))


def stored_tokens(docs):
    store_dir = scratch_folder(docs.sparkSession, "tokens")
    write_token_store(docs, load_word_encoder(docs.sparkSession, 1), store_dir)
    return read_token_store(docs.sparkSession, store_dir)


def articles(docs):
    page_exprs = [
        "doc_id AS page_id",
        "'//a.example' AS url",
        "'<div>Menu</div><p>' || text AS html",
    ]
    return extract_articles(docs.selectExpr(*page_exprs))


def chats(docs):
    turn_exprs = ["doc_id % 9 AS conv_id", "doc_id AS turn", "source AS role", "text"]
    return format_conversations(
        docs.selectExpr(*turn_exprs), load_word_encoder(docs.sparkSession, 0)
    )


def drop_shuffle_files_and_caches(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark.conf.get("spark.driver.host")
    )
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        spark_env.blockManager().master().removeRdd(cached_rdd.id(), True)


OPERATORS = {
    "exact copies": exact_duplicates,
    "near copies": drop_near_duplicates,
    "lines": dedup_lines,
    "passages": remove_repeated_passages,
    "mixing": lambda docs: mix_sources(docs, rotating_weights).apply(docs),
    "packing": lambda docs: pack_documents(
        docs, load_word_encoder(docs.sparkSession, 0)
    ),
    "search": searched,
    "token store": stored_tokens,
    "articles": articles,
    "chats": chats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_file_loss(spark, as_if_large, name):
    rows = [
        (n, generate_random_text(random.Random(n % 150), 40), f"source {n % 3}")
        for n in range(200)
    ]
    result = OPERATORS[name](
        table(spark, "doc_id long, text string, source string", rows)
    )
    expected = to_sorted_tuples(result)
    drop_shuffle_files_and_caches(spark)
    assert to_sorted_tuples(result) == expected


def test_toxicity_training_recovers_from_shuffle_file_loss_at_every_step(
    spark, monkeypatch
):
    def sum_after_executor_loss(*args):
        drop_shuffle_files_and_caches(spark)
        return original_sum(*args)

    def fit():
        return toxicity.fit_toxicity(
            docs.filter("doc_id % 16 = 0"), docs, 1 / 8, config
        )

    docs = documents(spark, generate_corpus(1, 240))
    config = toxicity.TrainingConfig(steps=3)
    expected = fit()
    original_sum = toxicity.sum_over_tasks
    monkeypatch.setattr(toxicity, "sum_over_tasks", sum_after_executor_loss)
    assert fit() == expected and expected.features
