"""Tests for the segmentation lattice and language identification, using synthetic languages."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from postpulse.llm import jobs
from postpulse.llm.documents import read_corpus_table
from postpulse.llm.language_id import (
    Lattice,
    PieceTrie,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, random_text
from tests.support import assert_rows_equal, collect_rows

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "schw üb ön tz ei ka mi".split(),
    "cc": list("山川水火木金土"),
}
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b"bbab"]
PIECE_PROBABILITIES = np.array([0.05, 0.2, 0.1, 0.15, 0.25, 0.05, 0.12, 0.08])
WORDS = ["a", "", "ababa", "bbabbab"]


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def test_lattice_matches_brute_force_segmentation():
    likelihoods = []
    piece_counts = Counter()
    word_counts = np.array([3, 1, 2, 5])
    for word, count in zip(WORDS, word_counts):
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(math.prod(PIECE_PROBABILITIES[path]) for path in paths))
        for path in paths:
            for piece_id in path:
                piece_counts[piece_id] += (
                    count * math.prod(PIECE_PROBABILITIES[path]) / likelihoods[-1]
                )
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    assert lattice.log_likelihoods(PIECE_PROBABILITIES) == pytest.approx(
        np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(PIECES))]
    assert lattice.expected_counts(PIECE_PROBABILITIES, word_counts) == pytest.approx(
        expected
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 60, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 20)
    ]
    unlabelled = [(*row, None) for row in EDGE_CASE_ROWS]
    return train_language_model(documents(spark, rows * 2 + unlabelled, "lang string"))


def test_prediction_uses_full_text_and_scores_unknown_language_low(model):
    rng = random.Random(2)
    texts = [random_text(rng, 8, syllables) for syllables in LANGUAGES.values()]
    texts += [
        f"{random_text(rng, 2000)} {random_text(rng, 9000, LANGUAGES['bb'])}",
        "山川水" * 5000,
    ]
    languages, scores = model.predict(pa.array([*texts, "совсем другой язык"]))
    assert list(languages[:-1]) == ["aa", "bb", "cc", "bb", "cc"]
    assert scores[:-1].min() > 0.99 and scores[-1] < 0.01


def test_handles_edge_case_rows(spark, model):
    predictions = collect_rows(
        identify_languages(documents(spark, EDGE_CASE_ROWS), model)
    )
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    for doc_id, language, score in predictions:
        if doc_id in (-10, -11, -12, -13):
            assert (language, score) == ("und", 0)
        else:
            assert language in LANGUAGES and 0 <= score <= 1


def test_handles_empty_training_data_and_tied_scores(spark):
    for rows, expected in [([], "und"), ([(1, None, "zz"), (2, "", "yy")], "yy")]:
        model = train_language_model(documents(spark, rows, "lang string"))
        predictions_df = identify_languages(documents(spark, [(1, "some text")]), model)
        assert_rows_equal(predictions_df.select("lang_pred"), [(expected,)])


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    held_out_df = jobs.document_languages(spark, data_dir).filter("held_out")
    joined_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert joined_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98
