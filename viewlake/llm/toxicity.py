"""Toxicity scoring with a bidirectional recurrent network over characters and words.

Spark takes a bounded sample of the labelled documents and builds the vocabulary from it. The network
is trained on that sample, and then scores every overlapping window of every text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm import frames
from viewlake.llm.frames import Batches
from viewlake.llm.text import sorted_distinct, text_slices
from viewlake.llm.toxicity_model import ToxicityModel, split_words, word_features
from viewlake.operators.joins import lookup_join
from viewlake.session import cached

MAX_DOCUMENTS_PER_CLASS = 4000
MAX_BYTES_PER_CLASS = 4 << 20
TRAINING_STEPS = 400
MAX_PREDICTIVE_FEATURES = 2048
MAX_LOOKALIKE_WORDS = 1024
MAX_CONTEXT_WORDS = 256
# Minimum G-test statistic and odds ratio for a feature to count as predictive.
MIN_SIGNIFICANCE = 20.0
MIN_ODDS_RATIO = 8.0
# With fewer toxic examples of a common word, the network overfits to them instead of learning the word's role.
MIN_CONTEXT_EXAMPLES = 300


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ToxicityModel:
    """Train the network on ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1). Text is the only model input.

    Training uses at most ``max_documents`` distinct, untruncated texts and ``max_bytes`` per class.
    Sampling favours short texts, whose labels are most informative about each window. Null labels and
    ids are ignored, and a text with conflicting labels is treated as toxic. Without any labels, every
    score is below 0.5.
    """
    sample = frames.settle(
        _sample_training_data(docs, labels, max_documents, max_bytes, seed)
    )
    rows = sample.toArrow().sort_by("text_hash")
    is_toxic = rows["toxic"].to_numpy().astype(bool)
    return ToxicityModel.fit(
        rows["text"].combine_chunks(), is_toxic, _build_vocabulary(sample), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1: the maximum over all overlapping windows of the full ``text``.

    Texts that are null, empty or have no words score 0. Duplicate rows are scored independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return frames.annotate(
        docs, lambda texts: [broadcast_model.value.score(texts)], "score double"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample ``text_hash``, ``toxic`` and ``text``. Sampling uses text lengths, so only selected texts are shuffled."""
    texts = docs.select(*frames.document_key(), frames.sanitize_text().alias("text"))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    text_sizes = texts.select(
        "doc_id", "text_hash", F.octet_length("text").alias("bytes")
    )
    candidates = lookup_join(text_sizes, doc_labels, ["doc_id"], "inner").groupBy(
        "text_hash"
    )
    candidates = candidates.agg(
        F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes")
    )
    candidates = candidates.filter(F.col("bytes").between(1, max_bytes))

    priority = [
        F.pmod(F.xxhash64("text_hash", F.lit(seed)), F.lit(1 << 30)) * F.col("bytes"),
        F.col("text_hash"),
    ]
    toxic, clean = (
        candidates.filter(F.col("toxic") == label).orderBy(*priority)
        for label in (True, False)
    )
    sample = toxic.limit(max_documents).unionByName(clean.limit(max_documents))
    sample = sample.withColumn(
        "total", F.sum("bytes").over(Window.partitionBy("toxic").orderBy(*priority))
    )
    sample = sample.filter(F.col("total") <= max_bytes).select("text_hash", "toxic")
    return (
        texts.join(F.broadcast(sample), "text_hash")
        .drop("doc_id")
        .dropDuplicates(["text_hash"])
    )


def _build_vocabulary(sample: DataFrame) -> np.ndarray:
    """Build the vocabulary from predictive features, lookalike words and the most frequent context words.

    A lookalike is a word from clean text that contains a predictive n-gram. It needs its own embedding
    to avoid false positives.
    """
    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism, "text_hash"
    )
    counts = frames.map_batches(
        repartitioned, _count_document_frequencies, "word string, n long, n_toxic long"
    )
    with cached(_sum_counts(counts, "word")) as counts:
        predictive_features = _select_predictive_features(counts)
        schema = "feature long, looks_toxic boolean, n long, n_toxic long"
        words = frames.map_batches(
            counts, partial(_flag_words, predictive_features), schema
        )
        n_clean = F.col("n") - F.col("n_toxic")
        lookalikes = _select_top_features(
            words.filter(F.col("looks_toxic") & (n_clean > 0)),
            n_clean,
            MAX_LOOKALIKE_WORDS,
        )
        context_words = _select_top_features(
            words.filter(F.col("n_toxic") >= MIN_CONTEXT_EXAMPLES),
            F.col("n"),
            MAX_CONTEXT_WORDS,
        )
    return np.unique(np.concatenate([predictive_features, lookalikes, context_words]))


def _select_predictive_features(word_counts: DataFrame) -> np.ndarray:
    """Select the features that predict toxicity, by G-test statistic and odds ratio.

    A feature is counted once per document and distinct word, which boosts stems with many forms.
    """
    toxic_rate = (
        word_counts.agg((F.sum("n_toxic") + 1) / (F.sum("n") + 2)).first()[0] or 0.5
    )
    counts = _sum_counts(
        frames.map_batches(
            word_counts, _count_features, "feature long, n long, n_toxic long"
        ),
        "feature",
    )
    n, n_toxic = F.col("n"), F.col("n_toxic")
    cells = [(n_toxic, n * toxic_rate), (n - n_toxic, n * (1 - toxic_rate))]
    g_statistic = 2 * sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / expected)
        for observed, expected in cells
    )
    odds_ratio = (n_toxic / toxic_rate + 1) / ((n - n_toxic) / (1 - toxic_rate) + 1)
    predictive_features = counts.filter(
        (g_statistic >= MIN_SIGNIFICANCE) & (odds_ratio >= MIN_ODDS_RATIO)
    )
    return _select_top_features(
        predictive_features, g_statistic, MAX_PREDICTIVE_FEATURES
    )


def _sum_counts(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )


def _select_top_features(features: DataFrame, score: Column, limit: int) -> np.ndarray:
    top_features = (
        features.orderBy(score.desc(), "feature")
        .limit(limit)
        .select("feature")
        .toArrow()
    )
    return top_features["feature"].to_numpy().view(np.uint64)


def _count_document_frequencies(batches: Batches) -> Iterator[list]:
    for docs in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        words, codes, distinct_words = split_words(docs["text"])
        codes, doc_indices = np.divmod(
            sorted_distinct(codes.astype(np.int64) * len(docs) + words.owners),
            len(docs),
        )
        is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        yield [
            distinct_words,
            *(
                np.bincount(subset, minlength=len(distinct_words))
                for subset in (codes, codes[is_toxic])
            ),
        ]


def _count_features(batches: Batches) -> Iterator[list]:
    for batch in batches:
        features, slots = word_features(batch["word"])
        features, inverse = np.unique(features, return_inverse=True)
        sums = (
            np.bincount(inverse, batch[name].to_numpy()[slots // 2])
            for name in ("n", "n_toxic")
        )
        yield [features.view(np.int64), *(counts.astype(np.int64) for counts in sums)]


def _flag_words(telling: np.ndarray, batches: Batches) -> Iterator[list]:
    for batch in batches:
        features, slots = word_features(batch["word"])
        looks_toxic = (
            np.bincount(slots[np.isin(features, telling)] // 2, minlength=len(batch))
            > 0
        )
        yield [
            features[: len(batch)].view(np.int64),
            looks_toxic,
            batch["n"],
            batch["n_toxic"],
        ]
