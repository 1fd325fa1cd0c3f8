"""Queries that apply the corpus operators, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.llm.corpus import sample_labelled_texts, read_documents, read_labels
from foldline.llm.importance import resample
from foldline.llm.line_templates import drop_recurring_lines
from foldline.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from foldline.llm.near_duplicates import cluster_near_duplicates
from foldline.llm.packing import pack_pieces, tokenize_into_pieces
from foldline.llm.quality_rules import apply_quality_rules
from foldline.llm.token_matrices import unpack_pieces, write_token_matrices
from foldline.llm.tokens import Encoder
from foldline.llm.toxicity import learn_lexicon, score_toxicity
from foldline.session import create_scratch_dir, spread

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TRAINING_MIX = MixConfig(total=1.5, max_epochs=2)
# Maximum number of labelled documents used to fit a model.
MAX_EXAMPLES = 50_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_documents(spark, data_dir), "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(documents(spark, data_dir), Encoder.from_file())
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return cluster_near_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir)
    mixed_docs = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels, holding out 20% of document ids."""
    docs = documents(spark, data_dir)
    train_labels = read_labels(spark, data_dir).filter(~_is_holdout())
    scored_docs = score_toxicity(
        docs,
        learn_lexicon(sample_labelled_texts(docs, train_labels, "toxic", max_examples)),
    )
    return scored_docs.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "matches"
    )


def quality_sample(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample documents similar to those labelled high quality, using the positive label rate as the sample fraction."""
    docs = documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("double")), F.lit(1.0))
    ).first()[0]
    return resample(
        docs,
        sample_labelled_texts(
            docs, labels.filter(is_high_quality), "quality", max_examples
        ),
        fraction,
    )


def token_matrix_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token id matrices to ``out_dir/token_matrices`` and return an index of the stored pieces."""
    path = f"{out_dir or create_scratch_dir(spark)}/token_matrices"
    pieces = unpack_pieces(
        write_token_matrices(documents(spark, data_dir), path, Encoder.from_file())
    )
    return pieces.withColumn("stored_crc32", F.crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and removed lines."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_docs = apply_quality_rules(documents(spark, data_dir))
    return evaluated_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_share", "removed_lines"
    )


def texts_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus, and return the cleaned text and matched templates."""
    cleaned_docs = drop_recurring_lines(documents(spark, data_dir))
    return cleaned_docs.select(
        "doc_id",
        "clean_text",
        F.size("dropped_lines").alias("n_dropped"),
        "dropped_lines",
    )


def _is_holdout() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
