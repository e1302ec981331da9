"""Test that models give identical predictions after saving and loading. All text is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from viewlake.llm.language_id import train_language_model
from viewlake.llm.model_files import (
    load_language_model,
    load_toxicity_model,
    save_language_model,
    save_toxicity_model,
)
from viewlake.llm.toxicity_model import ToxicityModel, word_features

TEXTS = pa.array(["the grobnak sleeps", "der Hund schläft", "", None])


@pytest.mark.parametrize(
    "labelled", [[("the dog sleeps", "en"), ("der Hund schläft", "de")], []]
)
def test_language_model_round_trips(spark, tmp_path, labelled):
    model = train_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    save_language_model(spark, model, str(tmp_path / "languages.npz"))
    loaded_model = load_language_model(spark, str(tmp_path / "languages.npz"))
    assert loaded_model.languages == model.languages
    assert list(map(list, loaded_model.predict(TEXTS))) == list(
        map(list, model.predict(TEXTS))
    )


def test_toxicity_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    vocabulary = np.unique(word_features(pa.array(["grobnak"]))[0])
    labels = np.array([True, False, False, False])
    model, other_model = (
        ToxicityModel.fit(TEXTS, labels, vocabulary, steps=5, seed=seed)
        for seed in (0, 1)
    )
    path = str(tmp_path / "toxicity.npz")
    save_toxicity_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_toxicity_model(spark, other_model, path)
    assert (
        load_toxicity_model(spark, path).score(TEXTS).tolist()
        == model.score(TEXTS).tolist()
    )
