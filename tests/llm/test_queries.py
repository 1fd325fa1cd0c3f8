"""Check that every query handles edge-case and empty tables."""

import pytest

from foldline.llm import queries
from foldline.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from foldline.llm.quality_rules import apply_quality_rules
from foldline.session import run_concurrently
from tests.llm.texts import EDGE_CASE_ROWS
from tests.support import assert_rows_equal, write_rows

EDGE_CASE_LABELS = [
    (4, 1, 1),
    (4, 0, 0),
    (None, 1, 1),
    (1, None, None),
    (2, 1, 0),
    (6, 0, 1),
    (404, 1, 0),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, EDGE_CASE_ROWS),
        ("labels", LABELS_SCHEMA, EDGE_CASE_LABELS),
    ):
        write_rows(edge_case_dir / f"{name}.parquet", schema, rows)
        write_rows(empty_dir / f"{name}.parquet", schema, [])
    return [str(edge_case_dir), str(empty_dir)]


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.duplicate_classes,
        queries.source_mix,
        queries.toxicity_scores,
        queries.quality_sample,
        queries.token_matrix_index,
        queries.quality_verdicts,
        queries.texts_without_templates,
    ],
)
def test_output_includes_every_document(spark, folders, query):
    edge_case_result, empty_result = run_concurrently(
        spark,
        *[lambda folder=folder: query(spark, folder).collect() for folder in folders],
    )
    assert_rows_equal(
        [(row.doc_id,) for row in edge_case_result if not row.asDict().get("start")],
        [row[:1] for row in EDGE_CASE_ROWS],
    )
    assert empty_result == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The malformed text is synthetic test data.
    malformed_df = spark.sql(
        "select 1L as doc_id, cast(x'61ff20622e' as string) as text"
    )
    assert_rows_equal(
        apply_quality_rules(malformed_df).select("clean_text", "word_chars"),
        [("a� b.", 4)],
    )
