"""Readers for the document tables, and helpers for adding result columns to documents."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.session import materialize
from foldline.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def sanitized_text() -> Column:
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def doc_key() -> Column:
    """Build a document's (id, text hash) key. The struct is never null, so it matches in joins even with a null id."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    )


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from an expensive ``value`` expression, evaluating it once per row.

    The expression goes through a generator, since Spark would otherwise inline it into every filter on the new columns.
    """
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, F.explode(F.array(value)))
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_doc_results(
    docs: DataFrame,
    key: Column,
    results_df: DataFrame,
    derive: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Left join on ``key == results_df.doc`` and add columns derived from the key and the matching row (or null).

    The join key is computed before the join, so text is shuffled only if it is used downstream.
    """
    key_col = unused_column_name(docs)
    keyed_df = docs.withColumn(key_col, key)
    match_col = unused_column_name(keyed_df)
    joined_df = keyed_df.join(
        results_df.select(F.struct("*").alias(match_col)),
        F.col(key_col) == F.col(match_col).doc,
        "left",
    )
    return joined_df.withColumns(derive(F.col(key_col), F.col(match_col))).drop(
        key_col, match_col
    )


def sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``text`` and boolean ``label`` for up to ``max_ids`` labelled ids, sampled by a hash of the id.

    Null ids and labels are ignored, and conflicting labels for an id resolve to 1.
    """
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    resolved_df = valid_df.groupBy("doc_id").agg(
        F.max(F.col(label_col) == 1).alias("label")
    )
    sampled_df = materialize(
        resolved_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_ids)
    )
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    return texts_df.join(F.broadcast(sampled_df), "doc_id").select("text", "label")
