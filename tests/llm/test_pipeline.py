"""End-to-end tests for the corpus pipeline, using synthetic texts."""

import pytest

import corpus_pipeline
from starwright.llm.corpus import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    pad_rows,
    generate_prose,
    write_tables,
)
from tests.support import assert_same_rows, collect_column


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = generate_prose(900, 55, line_words=55)
    benchmark_item = generate_prose(901, 20)
    clean_rows = [(seed, generate_prose(seed, 100)) for seed in range(30)]
    clean_rows += [
        (None, generate_prose(30, 60_000)),
        (31, generate_prose(31, 90), None, None),
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (120, generate_prose(120, 100).replace(" ", "$$$ ")),
    ]
    footer_rows = [
        (doc_id, f"{generate_prose(doc_id, 60)}\n{footer}")
        for doc_id in (200, 201, 202)
    ]
    duplicate_rows = [(300, generate_prose(5, 99)), clean_rows[6]]
    contaminated_rows = [(400, f"{generate_prose(400, 80)} {benchmark_item}")]
    rows = make_document_rows(
        clean_rows + low_quality_rows + footer_rows + duplicate_rows + contaminated_rows
    )
    source = write_tables(
        tmp_path, documents=rows, benchmark=pad_rows([(1, benchmark_item)])
    )

    encoded_df = corpus_pipeline.run(spark, source, f"{tmp_path}/stages")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    expected = [
        *clean_rows,
        (200, generate_prose(200, 60)),
        (201, generate_prose(201, 60)),
        footer_rows[-1],
    ]
    assert [df.count() - len(expected) for df in stage_dfs] == [3, 3, 1, 0]
    assert all(
        df.dtypes == read_table(spark, source, "documents").dtypes for df in stage_dfs
    )
    assert_same_rows(stage_dfs[-1], make_document_rows(expected))
    assert_same_rows(encoded_df.select("doc_id"), [row[:1] for row in expected])
    assert min(collect_column(encoded_df, "n_tokens")) > 60


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, documents, tmp_path, name, stage
):
    rows = [
        (1, None, None, None),
        (2, ""),
        (None, " \n"),
        (3, "same id"),
        *[(3, generate_prose(3, 30))] * 2,
    ]
    result_df = stage(
        spark,
        documents(rows),
        write_tables(tmp_path, benchmark=pad_rows([(1, generate_prose(4, 20))])),
    )
    if name == "bpe_encoding":
        assert_same_rows(
            result_df.selectExpr("doc_id", "n_tokens > 0"),
            [(row[0], row[0] == 3) for row in rows],
        )
    else:
        assert_same_rows(
            result_df, make_document_rows(rows[:-1] if name == "jaccard_join" else rows)
        )
