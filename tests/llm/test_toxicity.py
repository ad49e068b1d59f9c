"""Test the toxicity classifier's held-out accuracy. The toxic terms are synthetic nonsense words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm import toxicity
from ebbtide.llm.toxicity import (
    PassageFeatures,
    ToxicityModel,
    TrainingConfig,
    fit_from_reviews,
    fit_toxicity,
    minimize_pu_risk,
)
from ebbtide.llm.word_features import TokenizedTexts
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_random_text, table

REVIEWS_SCHEMA = "doc_id long, toxic int"


def generate_corpus(seed, n_docs):
    """Yield synthetic (doc_id, text) rows in which every eighth document is toxic."""
    rng = random.Random(seed)
    for doc_id in range(n_docs):
        toxic_words = [
            rng.choice(["Grumbol", "snärk"]) + rng.choice("aeiou") for _ in range(3)
        ]
        yield doc_id, " ".join(
            [generate_random_text(rng, 80, 300), *toxic_words * (doc_id % 8 == 0)]
        )


@pytest.fixture(scope="module")
def training_tables(spark):
    reviews = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(0, 2400, 3)]
    reviews += [(None, 1), (1, None), (0, 0), (0, 1)]
    return documents(spark, [*generate_corpus(13, 2400), *EDGE_CASE_ROWS[:5]]), table(
        spark, REVIEWS_SCHEMA, reviews
    )


@pytest.fixture(scope="module")
def model(training_tables):
    return fit_from_reviews(*training_tables)


def scores(spark, model, rows):
    return dict(model.score(documents(spark, rows)).select("doc_id", "score").collect())


def get_rejected_ids(spark, model):
    return {
        i
        for i, score in scores(spark, model, generate_corpus(14, 400)).items()
        if score >= 0.3
    }


def test_rejects_exactly_the_toxic_held_out_documents(spark, model):
    assert get_rejected_ids(spark, model) == set(range(0, 400, 8))


def test_subsampling_positives_preserves_accuracy(spark, training_tables):
    subsampled_model = fit_from_reviews(
        *training_tables, TrainingConfig(max_positives=60)
    )
    assert get_rejected_ids(spark, subsampled_model) == set(range(0, 400, 8))


def test_model_is_independent_of_partitioning_task_size_and_scan_size(
    spark, training_tables, monkeypatch
):
    (docs, reviews), config = training_tables, TrainingConfig(steps=8)
    expected = fit_from_reviews(docs, reviews, config)
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(toxicity, "_FEATURES_PER_SCAN", 250)
    assert fit_from_reviews(docs.repartition(5, "text"), reviews, config) == expected


def reference_passages(text, passage_words):
    """Yield the word and word-prefix feature values for each passage."""
    words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    n_passages = max(math.ceil(len(words) / passage_words), 1)
    for i in range(n_passages):
        passage = words[
            i * len(words) // n_passages : (i + 1) * len(words) // n_passages
        ]
        keys = passage + [
            word[:n] + b"-" for word in passage for n in range(4, min(len(word), 8) + 1)
        ]
        scale = (passage_words + 64) / (len(passage) + 64)
        yield {key: math.log1p(count) * scale for key, count in Counter(keys).items()}


def test_scores_match_dense_reference_model(spark):
    rows = list(generate_corpus(18, 240))
    config = TrainingConfig(steps=10, passage_words=30)
    passages_per_doc = [list(reference_passages(text, 30)) for _, text in rows]
    positive_mask = np.arange(240) % 16 == 0
    base_rate = 1 / 16
    keys_per_doc = [set().union(*passages) for passages in passages_per_doc]
    features = []
    for key, doc_freq in Counter(key for keys in keys_per_doc for key in keys).items():
        rate = np.clip(
            sum(key in keys for keys in keys_per_doc[::16]) / doc_freq, 1e-9, 1 - 1e-9
        )
        kl_divergence = rate * math.log(rate / base_rate) + (1 - rate) * math.log(
            (1 - rate) / (1 - base_rate)
        )
        if (
            rate * doc_freq > 1.5
            and rate / base_rate / 8 >= 0.3
            and doc_freq * kl_divergence >= config.min_evidence
        ):
            features.append(key)
    dense = np.array(
        [
            [[*(p.get(key, 0) for key in features), 1] for p in passages]
            for passages in passages_per_doc
        ]
    )

    def score_top_passages(weights):
        has_features = dense[..., :-1].any(axis=2)
        top_passages = dense[
            np.arange(240), (dense @ weights + has_features).argmax(axis=1)
        ]
        return 1 / (1 + np.exp(-top_passages @ weights)), top_passages

    def sum_gradients_and_scores(weights):
        doc_scores, top_passages = score_top_passages(weights)
        terms = np.column_stack(
            [top_passages * (doc_scores * (1 - doc_scores))[:, None], doc_scores]
        )
        return terms.sum(axis=0), terms[positive_mask].sum(axis=0)

    weights = minimize_pu_risk(
        sum_gradients_and_scores, len(features), (240, 15), 1 / 8, config
    )
    doc_freq = documents(spark, rows)
    actual = scores(
        spark,
        fit_toxicity(doc_freq.filter("doc_id % 16 = 0"), doc_freq, 1 / 8, config),
        rows,
    )
    assert actual == pytest.approx(
        dict(enumerate(score_top_passages(weights)[0])), abs=1e-4
    )


def test_weak_signals_do_not_accumulate_in_long_text(spark, model):
    rng = random.Random(19)
    parts = [f"{generate_random_text(rng, 600, 300)} grumpy" for _ in range(40)]
    doc_scores = scores(spark, model, [(1, parts[0]), (2, " ".join(parts)), (3, "")])
    assert doc_scores[3] < doc_scores[2] <= doc_scores[1] < 0.3


def test_long_word_hashes_depend_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    (_, hashes), *_ = TokenizedTexts(
        pa.array([" ".join([*variants, "a" * 40, "a" * 41] * 2)])
    ).features()
    assert len(set(hashes)) == 42 and (hashes[:42] == hashes[42:]).all()


def test_detects_unseen_inflections_and_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_random_text(random.Random(15), 300_000, 300)
    texts = [
        "“GRUMBOLISH” snärkful—grumboled",
        f"{long_text} grumbola snärku snärki",
        long_text,
    ]
    doc_scores = scores(spark, model, enumerate(texts, 1))
    assert min(doc_scores[1], doc_scores[2]) > 0.5 > 0.3 > doc_scores[3]


def test_scores_all_edge_case_rows(spark, model):
    scored = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and scored[0]["a.b"] == "extra"
    assert all(0 < row.score < 0.3 for row in scored)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


def test_class_prior_corrects_for_unlabelled_positives():
    def fit_logits(prior):
        weights = minimize_pu_risk(
            sum_gradients_and_scores,
            1,
            (10_000, 100),
            prior,
            TrainingConfig(steps=300, rate=0.1),
        )
        return weights[0] * feature_sets[1].value[0] + weights[1], weights[1]

    def sum_gradients_and_scores(weights):
        return (
            np.array([features.totals(weights) for features in feature_sets])
            / toxicity._PARTS
        )

    # 20% of the unlabelled rows are identical to the small set of labelled positives.
    vocabulary = TokenizedTexts(pa.array(["bad"])).vocabulary()
    datasets = [["bad bad"] * 2000 + ["all fine"] * 8000, ["bad bad"] * 100]
    feature_sets = [
        PassageFeatures.of(pa.array(texts), vocabulary, 2) for texts in datasets
    ]
    toxic_score, clean_score = fit_logits(0.2)
    assert toxic_score > 2 and clean_score < -2

    # With an overestimated prior, the uncorrected negative-class risk estimate would reach -0.2.
    toxic_score, clean_score = 1 / (1 + np.exp(-np.array(fit_logits(0.4))))
    assert 0.2 * toxic_score + 0.8 * clean_score - 0.4 * toxic_score > -0.02


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_all_text_as_clean_without_training_examples(spark, rows):
    docs = documents(spark, rows)
    for empty_model in (
        fit_from_reviews(docs, table(spark, REVIEWS_SCHEMA, [])),
        fit_toxicity(docs, docs, 1),
    ):
        assert [row.score < 0.01 for row in empty_model.score(docs).collect()] == [
            True
        ] * len(rows)
