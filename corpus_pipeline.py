"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last returns only the
columns of the documents table. Null text is treated as empty, other nulls pass through, text is never truncated,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.corpus import WORD_PATTERN
from foldline.llm.line_templates import drop_recurring_lines
from foldline.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from foldline.llm.near_duplicates import drop_near_duplicates
from foldline.llm.packing import pack_pieces, tokenize_into_pieces
from foldline.llm.quality_rules import apply_quality_rules
from foldline.llm.queries import SOURCE_WEIGHTS, TRAINING_MIX, documents
from foldline.llm.tokens import Encoder
from foldline.session import build_session, create_scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents and lines that fail the quality rules. Duplicate rows get the same result."""
    return _apply_clean_text(apply_quality_rules(docs.select(*COLUMNS)).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring line templates only in their first text, and drop documents that lose all their words."""
    cleaned_df = drop_recurring_lines(docs.select(*COLUMNS), keep_first=True)
    return _apply_clean_text(
        cleaned_df.filter(
            (F.size("dropped_lines") == 0) | F.col("clean_text").rlike(WORD_PATTERN)
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping one row with the lowest ``doc_id`` per group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the training mix, emitting each row zero, one or two times. Null counts as a separate source."""
    mixed_df = mix_sources(
        docs.select(*COLUMNS), assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )
    return explode_copies(mixed_df).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and sequence position. Duplicate rows are each packed."""
    packed_df = pack_pieces(tokenize_into_pieces(docs, Encoder.from_file()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the last stage's output.

    Each stage writes a new Parquet directory, named after it, in ``out_dir`` (default: a shared scratch directory).
    """
    docs = documents(spark, sf_dir)
    out_dir = out_dir or create_scratch_dir(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs


def _apply_clean_text(cleaned_df: DataFrame) -> DataFrame:
    text = F.col("clean_text")
    return cleaned_df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a text corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder in which each stage leaves its result")
    given = parser.parse_args()
    run(build_session(), given.data_dir, given.out_dir)
