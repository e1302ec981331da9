"""Model persistence, so that every batch of a corpus is scored by the same model.

Each model is a single NumPy archive on any file system Spark can access. It contains only arrays, so
loading never executes code from the file. Writes are atomic and never overwrite an existing file.
"""

from __future__ import annotations

import io
import posixpath
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from viewlake.llm.language_id import LanguageModel
from viewlake.llm.toxicity_model import ToxicityModel
from viewlake.sources.files import Location


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    _write_arrays(spark, path, asdict(model))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    arrays = _read_arrays(spark, path)
    languages = arrays.pop("languages").tolist()
    longest_ngram = arrays.pop("longest_ngram").item()
    return LanguageModel(tuple(languages), longest_ngram, **arrays)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    _write_arrays(spark, path, {"vocabulary": model.vocabulary, **model.weights})


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    weights = _read_arrays(spark, path)
    vocabulary = weights.pop("vocabulary")
    return ToxicityModel(vocabulary, weights)


def _write_arrays(spark: SparkSession, path: str, arrays: dict) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with Location(spark, posixpath.dirname(path) or ".").draft() as staging_dir:
        (staging_dir / "model").write_bytes(buffer.getvalue())
        (staging_dir / "model").move_to(Location(spark, path))


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False
    ) as archive:
        return dict(archive)
