"""Tests for the toxicity classifier: gradients, windowed scoring and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_docs_df, random_words
from viewlake.llm import gru, queries, toxicity
from viewlake.llm.toxicity import train_toxicity_model


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, array.shape)
        for name, array in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.forward(weights, inputs, training=True)[1](d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs)[0] @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(weights, inputs)[0] @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_detects_unseen_insult_variant_anywhere_in_long_text(spark):
    rng = random.Random(9)
    # "grobnak" is an insult made up for the test.
    texts = [random_words(rng, 60) for _ in range(400)]
    for words in texts[::4]:
        words[rng.randrange(60)] = "grobnak" + "".join(rng.choices("aeiost", k=3))
    docs_df = make_docs_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    model = train_toxicity_model(docs_df, labels(spark, label_rows), steps=200)

    clean_words = random_words(rng, 5003)
    toxic_texts = [
        " ".join([*clean_words[:i], "GROBNAKULU!", *clean_words[i:]])
        for i in (0, 23, 24, 31, 32, 2500, 5003)
    ]
    assert (
        model.score(pa.array(toxic_texts)).min()
        > 0.5
        > model.score(pa.array([" ".join(clean_words)]))[0]
    )
    assert model.score(pa.array([None, "", " ?! "])).tolist() == [0, 0, 0]


def test_does_not_flag_benign_word_containing_insult(spark):
    rng = random.Random(10)
    # The insult "grobnak" and the town "Ingrobnakton" are made up for the test.
    texts = [random_words(rng, 60) for _ in range(400)]
    for words in texts[::4]:
        words[rng.randrange(60)] = "".join(
            [*rng.choices("aeiost", k=2), "grobnak", *rng.choices("aeio", k=2)]
        )
    for words in texts[1::20]:
        words[rng.randrange(60)] = "Ingrobnakton"
    docs_df = make_docs_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    model = train_toxicity_model(
        docs_df, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)]), steps=200
    )

    context = " ".join(random_words(rng, 40))
    benign_score, toxic_score = model.score(
        pa.array(
            [f"{context} {word} {context}" for word in ("Ingrobnakton", "uugrobnakuu")]
        )
    )
    assert benign_score < 0.5 < toxic_score


def test_training_sample_respects_document_and_size_limits(spark):
    docs_df = make_docs_df(spark, [(n, f"text {n:05}") for n in range(100)])
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    for max_docs, max_size, expected in [(7, 1000, 7), (40, 55, 5)]:
        class_counts_df = (
            toxicity._sample_training_data(docs_df, labels_df, max_docs, max_size, 0)
            .groupBy("toxic")
            .count()
        )
        assert dict(class_counts_df.collect()) == {True: expected, False: expected}


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) > 0.85 and np.mean(clean_preds) < 0.03
