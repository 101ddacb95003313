"""Tests that the quality and toxicity classifiers generalize. Texts and insults are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from postpulse.llm import jobs
from postpulse.llm.documents import read_corpus_table
from postpulse.llm.quality import Ftrl, score_quality, train_quality_model
from postpulse.llm.toxicity import score_toxicity, train_toxicity_model
from postpulse.llm.training import labelled_sample
from postpulse.session import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

INSULTS = ["wxyzzle", "jabberwock", "zzgrumpf", "crumbwich"]
CLASSIFIERS = {
    "quality": (train_quality_model, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}


def make_labelled_data(spark, label_col, examples):
    """Build documents and labels from (text, label) pairs, plus edge cases training must handle."""
    docs = documents(spark, [*enumerate(text for text, _ in examples), *EDGE_CASE_ROWS])
    labels = [
        *enumerate(label for _, label in examples),
        (None, 1),
        (-10, None),
        (-11, 7),
        (-1, 1),
    ]
    labels_df = create_local_df(
        spark, labels + labels[:3], f"doc_id long, {label_col} int"
    )
    return docs, with_conflicting_columns(labels_df)


def make_junk_text(rng, num_words):
    return " ".join(f"{word.upper()}?!" for word in random_text(rng, num_words).split())


def make_toxic_text(rng):
    return " ".join(f"{random_text(rng, 20)} {rng.choice(INSULTS)}" for _ in range(3))


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    examples = [
        (random_text(rng, 30), 1) if n % 5 else (make_junk_text(rng, 30), 0)
        for n in range(3000)
    ]
    return train_quality_model(*make_labelled_data(spark, "quality", examples))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    examples = [
        (random_text(rng, 60), 0) if n % 5 else (make_toxic_text(rng), 1)
        for n in range(500)
    ]
    duplicates = [(f"{make_toxic_text(rng)} bystander onlooker passerby", 1)] * 30
    return train_toxicity_model(
        *make_labelled_data(spark, "toxic", examples + duplicates)
    )


def test_quality_model_is_sparse_and_generalizes_to_unseen_words(quality_model):
    texts = pa.array(["slowly we walk home " * 9, "ПРИВЕТ?! " * 30])
    clean_score, junk_score = quality_model.probabilities(texts)
    assert clean_score > 0.9 and junk_score < 0.1
    assert 0 < np.count_nonzero(quality_model.weights) < 5000


def test_quality_model_does_not_truncate_long_text(quality_model):
    rng = random.Random(3)
    text = f"{random_text(rng, 5000)} {make_junk_text(rng, 20_000)}"
    assert quality_model.probabilities(pa.array([text])) < 0.5


def test_ftrl_without_regularization_matches_adagrad():
    ftrl = Ftrl(alpha=0.3, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(4)
    state = np.zeros((2, 3))
    weights = np.zeros(3)
    squared_grad_sum = np.zeros(3)
    for features, label in zip(rng.normal(size=(50, 3)), rng.integers(2, size=50)):
        state = ftrl.updated(state, features, label, 1)
        gradient = (1 / (1 + math.exp(-weights @ features)) - label) * features
        squared_grad_sum += gradient**2
        weights -= 0.3 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert ftrl.weights(state) == pytest.approx(weights)


def test_detects_toxic_passage_in_long_text(toxicity_model):
    rng = random.Random(5)
    clean = [
        LONG_TEXT,
        "bystander onlooker passerby",
        *(random_text(rng, 60) for _ in range(50)),
    ]
    toxic = [
        f"{LONG_TEXT} {make_toxic_text(rng).upper()}",
        *(make_toxic_text(rng) for _ in range(50)),
    ]
    assert toxicity_model.probabilities(pa.array(clean)).max() < 0.3
    assert toxicity_model.probabilities(pa.array(toxic)).min() > 0.3


def test_compression_detects_variants_of_known_toxic_word(toxicity_model):
    assert sorted(toxicity_model.dictionaries.toxic) == sorted(INSULTS)
    savings = toxicity_model.dictionaries.savings(
        pa.array(["jabberwock", "jabberwocks", "kalomi"])
    )
    assert savings[0] >= 0.9 and savings[1] > 0.6 and savings[2] <= 0


def test_compression_savings_are_lower_for_suffixes_than_full_words(toxicity_model):
    word_savings, suffix_savings = (
        toxicity_model.dictionaries.savings(
            pa.array([word[start:] for word in INSULTS])
        )
        for start in (0, 2)
    )
    assert suffix_savings.max() < word_savings.min()


def test_toxicity_feature_weights_are_non_negative(toxicity_model):
    assert len(toxicity_model.thresholds) and toxicity_model.weights[:-1].min() >= 0


def test_bigram_windows_detect_toxic_phrases_of_benign_words(spark):
    rng = random.Random(6)

    def make_text(is_toxic):
        phrases = (
            ["thoroughly rotten", "baked cabbage"]
            if is_toxic
            else ["thoroughly", "rotten"]
        )
        return " ".join(f"{random_text(rng, 9)} {phrase}" for phrase in phrases * 3)

    examples = make_labelled_data(
        spark, "toxic", [(make_text(n % 2), n % 2) for n in range(200)]
    )
    model = train_toxicity_model(*examples, window_words=2)
    benign, toxic, empty = model.probabilities(
        pa.array([make_text(False), make_text(True), ""])
    )
    assert max(benign, empty) < 0.3 < toxic


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_all_edge_case_rows(spark, request, name):
    model = request.getfixturevalue(f"{name}_model")
    score_fn = score_quality if name == "quality" else score_toxicity
    scores_df = score_fn(documents(spark, EDGE_CASE_ROWS), model)
    assert_rows_equal(scores_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS])
    scores = dict(collect_rows(scores_df))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-10] == scores[-11]
    )
    assert_rows_equal(score_fn(documents(spark, []), model), [])


@pytest.mark.parametrize("column", CLASSIFIERS)
@pytest.mark.parametrize("label", [None, 0, 1])
def test_single_class_or_unlabelled_training_data_yields_constant_score(
    spark, column, label
):
    train_fn, score_fn = CLASSIFIERS[column]
    docs, labels_df = make_labelled_data(
        spark, column, [(" " * n, label) for n in range(30)]
    )
    (score,) = {
        score for _, score in collect_rows(score_fn(docs, train_fn(docs, labels_df)))
    }
    assert score == 0.5 if label is None else round(score) == label


def test_labelled_sample_caps_size_and_keeps_minority_class(spark):
    docs = documents(spark, [(n, "text") for n in range(5000)])
    labels_df = docs.select("doc_id", (col("doc_id") < 20).cast("int").alias("label"))
    sample = labelled_sample(docs, labels_df, 200)
    assert_rows_equal(sample.rows.groupBy("label").count(), [(0, 180), (1, 20)])
    assert sample.weights[1] * 20 / sample.size == pytest.approx(20 / 5000)


@pytest.mark.parametrize(
    ("job", "column", "least"),
    [(jobs.quality_scores, "quality", 0.9), (jobs.toxicity_scores, "toxic", 0.85)],
    ids=["quality", "toxicity"],
)
def test_held_out_recall_exceeds_threshold_for_both_classes(
    spark, sample_dir, job, column, least
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = job(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    is_correct = (col("predicted") == col(column)).cast("int")
    recall = dict(collect_rows(held_out_df.groupBy(column).agg(avg(is_correct))))
    assert recall[0] > least and recall[1] > least
