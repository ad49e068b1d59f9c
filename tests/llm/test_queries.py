"""Test corpus queries on the sample tables against SQL or Python reference implementations."""

import html
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ebbtide.llm import queries
from ebbtide.llm.html_extraction import extract_articles
from ebbtide.llm.packing import SequenceCapacity
from tests.llm.corpora import token_ids, split_on_whitespace
from tests.llm.test_packing import validate_sequences, reference_pieces
from tests.llm.test_simhash import reference_simhash_clusters
from tests.support import assert_same_rows, run_sql

TEXT_COLUMNS = ("doc_id", "text")


def read_sorted_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*arrow_table.to_pydict().values()))


@pytest.fixture(scope="module")
def texts(shop_dir):
    return read_sorted_rows(shop_dir, "documents", *TEXT_COLUMNS)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, id="vectors"
        ),
        pytest.param(
            queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, id="passages"
        ),
        pytest.param(queries.shared_lines, queries.SHARED_LINES_SQL, id="lines"),
        pytest.param(queries.exact_copies, queries.EXACT_COPIES_SQL, id="copies"),
    ],
)
def test_queries_match_reference_sql(spark, shop_dir, query, statement):
    assert_same_rows(query(spark, shop_dir), run_sql(statement, shop_dir))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_mix_meets_per_source_targets(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = queries.source_mix(spark, data_dir).collect()
    texts = read_sorted_rows(data_dir, "documents", *TEXT_COLUMNS)
    assert sorted(row[:2] for row in rows) == [
        (i, len(split_on_whitespace(text))) for i, text in texts
    ]
    words_by_source = Counter()
    for row in rows:
        assert row.taken <= 3 * row["size"]
        words_by_source[row.source] += row.taken
    assert words_by_source == pytest.approx(
        {row.source: row.target for row in rows}, rel=0.01
    )


def test_packing_preserves_documents_with_near_optimal_sequence_count(
    spark, shop_dir, texts
):
    pieces = queries.packed_pieces(spark, shop_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(texts, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == expected
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_sequences(pieces, SequenceCapacity())) <= 1.005 * min_sequences


def test_near_duplicates_match_all_pairs_reference(spark, shop_dir, texts):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in reference_simhash_clusters(texts)
    ]
    assert sorted(queries.near_duplicates(spark, shop_dir).collect()) == expected


def test_stored_tokens_match_tokenizer_output(spark, shop_dir, texts):
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array(token_ids(text, 1), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, shop_dir).collect()) == expected


def test_extracted_text_matches_article_elements(spark, shop_dir):
    expected = []
    for page_id, url, page in read_sorted_rows(
        shop_dir, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    actual = sorted(queries.page_articles(spark, shop_dir).collect())
    assert [row[:4] for row in actual] == expected

    # For hosts with at least three distinct articles, frequency counts alone remove all
    # boilerplate, so the markup rules remove nothing and can be disabled.
    hosts = [row.url.split("/")[2].lower() for row in actual]
    articles_per_host = Counter(
        host for host, _ in {(host, row.text) for host, row in zip(hosts, actual)}
    )
    eligible_rows = [
        row for host, row in zip(hosts, actual) if articles_per_host[host] >= 3
    ]
    assert len(eligible_rows) > 0.8 * len(actual) and not any(
        row.markup_chars for row in eligible_rows
    )
    frequency_only = extract_articles(
        queries.read_corpus_table(spark, shop_dir, "pages"), markup=False
    )
    assert {row[:3] for row in frequency_only.collect()} >= {
        row[:3] for row in eligible_rows
    }


def test_detects_held_out_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = dict(read_sorted_rows(data_dir, "labels", "doc_id", "toxic"))
    confusion_matrix = Counter()
    for row in queries.toxicity_scores(spark, data_dir).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.3)
        if row.held_out and row.doc_id in labels:
            confusion_matrix[labels[row.doc_id], row.predicted] += 1
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )
