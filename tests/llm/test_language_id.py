"""Test language identification on handwritten examples and a held-out set."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest

from viewlake.llm import queries
from viewlake.llm.language_id import drop_unidentified, train_language_model

# Two synthetic languages. "zizi" belongs to the first, but its spelling resembles the second.
TRAINING = [
    ("aa", "Baba abab, BABAB zizi both"),
    ("zz", "zizizi iziz Éziz zizizz both"),
    (None, "baba qq"),
    ("aa", None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(TRAINING, "lang string, text string")


def predict(model, *texts):
    languages, scores = model.predict(pa.array(texts, pa.string()))
    return list(zip(pa.array(languages).to_pylist(), scores.round(2).tolist()))


def test_known_words_take_precedence_and_unknown_words_back_off(labelled):
    model = train_language_model(labelled)
    assert predict(model, "ZIZI", "izizi", "qqaqq", "«ÉZIZ»") == [
        ("aa", 1),
        ("zz", 1),
        ("aa", 1),
        ("zz", 1),
    ]
    assert predict(model, "both", "猫", "baba 猫") == [
        ("aa", 0.5),
        ("aa", 0),
        ("aa", 0.5),
    ]
    assert predict(model, None, "", "12 … 🙂 \u0301") == [("und", 0)] * 3
    assert predict(model, "baba " * 20_000 + "iziz " * 20_001) == [("zz", 1)]


def test_model_respects_max_entries(labelled):
    assert 0 < len(train_language_model(labelled, max_entries=30).gains) <= 30


def test_empty_model_predicts_undetermined_and_keeps_rows_with_words(labelled):
    model = train_language_model(labelled.filter("lang is null"))
    assert (predict(model, "baba"), drop_unidentified(labelled, model).count()) == (
        [("und", 0)],
        3,
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, sample_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
