"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables. All stages
except the last filter rows without modifying them. The operators in `viewlake.llm` define how nulls,
duplicate rows and other edge cases are handled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlake.llm.decontamination import drop_contaminated
from viewlake.llm.exact_dedup import drop_exact_duplicates
from viewlake.llm.fragments import read_tokenizer_file
from viewlake.llm.jaccard_join import drop_near_duplicates
from viewlake.llm.language_id import drop_unidentified, train_language_model
from viewlake.llm.packing import explode_pieces, pack_sequences
from viewlake.llm.queries import PACKING_TOKENIZER, read_table
from viewlake.session import create_scratch_folder
from viewlake.sources.files import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on rows with a ``lang`` label and drop documents that clearly match no language."""
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its position and token IDs."""
    return explode_pieces(pack_sequences(docs, read_tokenizer_file(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("jaccard_join", deduplicate_fuzzy),
    ("decontamination", decontaminate),
    ("packing", pack_documents),
]


def write_stages(
    spark: SparkSession,
    sf_dir: str,
    output_path: str,
    stages: Sequence[tuple[str, Stage]] = STAGES,
) -> DataFrame:
    """Run ``stages`` on ``documents``, write each result as Parquet to ``output_path/<name>``, and return the last.

    A stage's directory is published only once it is complete, so a rerun resumes after the last
    completed stage. Different input therefore requires a different ``output_path``.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = Location(spark, output_path)
    for name, stage in stages:
        if not (output_dir / name).exists():
            with output_dir.draft() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(str(staging_dir / name))
                (staging_dir / name).move_to(output_dir / name)
        docs = spark.read.parquet(str(output_dir / name))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the shared scratch directory."""
    *filter_stages, (_, last_stage) = STAGES
    return last_stage(
        spark,
        write_stages(
            spark, sf_dir, create_scratch_folder(spark, "corpus"), filter_stages
        ),
        sf_dir,
    )
