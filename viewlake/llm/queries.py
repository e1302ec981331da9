"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm.decontamination import find_contamination
from viewlake.llm.exact_dedup import mark_exact_duplicates
from viewlake.llm.fragments import read_tokenizer_file
from viewlake.llm.frames import sanitize_text
from viewlake.llm.jaccard_join import mark_near_duplicates
from viewlake.llm.language_id import identify_languages, train_language_model
from viewlake.llm.line_dedup import remove_repeated_lines
from viewlake.llm.packing import explode_pieces, pack_sequences
from viewlake.llm.substring_dedup import remove_repeated_substrings
from viewlake.llm.token_counts import count_tokens
from viewlake.llm.toxicity import score_toxicity, train_toxicity_model
from viewlake.llm.url_filter import RULE_SCHEMA, classify_urls

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    return explode_pieces(
        pack_sequences(
            _read_texts(spark, data_dir), read_tokenizer_file(PACKING_TOKENIZER)
        )
    ).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy verdict and matching rule for each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return mark_near_duplicates(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained with 20% of the labels held out."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return mark_exact_duplicates(_read_texts(spark, data_dir), keep="largest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return each document's word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_substrings(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a count and digest of the matching items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    held_out = _in_fold(2, 4)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram tokenization with the 32,000-piece vocabulary."""
    return count_tokens(
        _read_texts(spark, data_dir), read_tokenizer_file(COUNTING_VOCABULARY)
    ).drop("text")
