from collections import Counter

import pytest

import corpus_pipeline
from foldline.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.texts import (
    corpus,
    apply_random_edits,
    make_edge_case_corpus,
    prose,
    token_ids,
)
from tests.support import assert_rows_equal, write_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [prose(n, 200) for n in range(30)]
    # The boilerplate, low-quality texts and duplicates are synthetic.
    boilerplate_texts = [
        f"Home | News | Sport\n{text}\nSent on day {n} from my phone."
        for n, text in enumerate(clean_texts)
    ]
    low_quality_texts = ["too short.", "la " * 300, prose(90).replace(" ", "### ")]
    texts = [
        *boilerplate_texts,
        *low_quality_texts,
        clean_texts[5],
        apply_random_edits(clean_texts[6], 2, seed=0),
    ]
    write_rows(
        tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, corpus(spark, texts).collect()
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    filtered_df, _, deduplicated_df, mixed_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [(n,) for n in [*range(30), 33, 34]]
    )
    expected = [f"{clean_texts[0]}\nSent on day 0 from my phone.", *clean_texts[1:]]
    assert_rows_equal(
        deduplicated_df,
        [(n, text, "en", f"s{n % 3}", len(text)) for n, text in enumerate(expected)],
    )
    mixed_rows = mixed_df.collect()
    assert Counter(row.source for row in mixed_rows) == {"s0": 20, "s1": 8, "s2": 17}
    sizes = [(row.doc_id, len(token_ids(row.text))) for row in mixed_rows]
    assert_rows_equal(
        [(piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0],
        sizes,
    )
    assert sum(len(piece.ids) for piece in pieces) == 4 * sum(size for _, size in sizes)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_input(spark, name, stage):
    edge_case_result_df, empty_result_df = (
        stage(spark, docs_df, "unused")
        for docs_df in (make_edge_case_corpus(spark), corpus(spark, []))
    )
    assert (
        empty_result_df.collect() == []
        and edge_case_result_df.dtypes == empty_result_df.dtypes
    )
    assert name == "packing" or edge_case_result_df.dtypes == corpus(spark, []).dtypes
    assert {None, 4, -5} <= {row.doc_id for row in edge_case_result_df.collect()}
