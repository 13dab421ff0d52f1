"""Test text statistics and per-host removal of frequent (boilerplate) lines."""

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    compute_text_statistics,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_query_plan, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.line_frequency import LineLimits, remove_frequent_lines
from tillhouse.llm.text_statistics import with_text_statistics

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
MAX_TWO_DOCS_LIMITS = LineLimits(max_documents=2, max_share=1.0, min_words_left=3)


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\r\nx\n \n ",
        "<#> 😀",
        "go " * 9000,
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    result = with_text_statistics(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert_rows(
        result.select("doc_id", *STATISTIC_COLUMNS),
        [(row[0], *compute_text_statistics(row[1])) for row in rows],
    )


def test_line_frequency_counts_distinct_documents_per_host(spark):
    bodies = [generate_text(seed, 10) for seed in range(9)]
    rows = [
        (0, f"Page 1 of 20\n{bodies[0]}\n---", "a"),
        (1, f"{bodies[1]}\n---\n  PAGE 7 OF 9!", "a"),
        (2, "page 2 of 3\nshort one\npage 2 of 3\n---", "a"),
        (3, f"page 1 of 2\n{bodies[3]}\npage 1 of 2", "b"),
        (3, f"page 1 of 2\n{bodies[3]}\npage 1 of 2", "b"),
        (4, f"page 1 of 2\n{bodies[4]}", "b"),
        *[
            (doc_id, f"menu\n{bodies[n]}", None)
            for n, doc_id in ((5, 5), (6, None), (7, None))
        ],
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    result = remove_frequent_lines(docs, limits=MAX_TWO_DOCS_LIMITS)
    assert_rows(
        result.select(
            "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
        ),
        [
            (0, f"{bodies[0]}\n---", 1, 4, True),
            (1, f"{bodies[1]}\n---", 1, 4, True),
            (2, "short one\n---", 2, 8, False),
            *[(row[0], row[1], 0, 0, True) for row in rows[3:6]],
            (5, bodies[5], 1, 1, True),
            (None, bodies[6], 1, 1, True),
            (None, bodies[7], 1, 1, True),
        ],
    )


def test_max_share_threshold_scales_with_host_size(spark):
    def make_host_rows(host, doc_count):
        texts = [
            generate_text((host, n).__repr__(), 30) + "\nAll ours." * (n < 5)
            for n in range(doc_count)
        ]
        return make_document_rows(texts, source=host)

    docs = make_df(
        spark,
        make_host_rows("small", 10) + make_host_rows("large", 50),
        DOCUMENTS_SCHEMA,
    )
    result = remove_frequent_lines(docs, limits=LineLimits(max_share=0.1))
    assert_rows(
        result.groupBy("source").sum("n_removed_lines"), [("small", 5), ("large", 0)]
    )


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    result = remove_frequent_lines(with_text_statistics(docs))
    assert_input_columns_preserved(result, ["kept", "clean_text", "n_words"])
    assert_rows(
        result.select("clean_text", "kept"),
        [(row[1], True) for row in make_edge_case_rows()],
    )
    assert (
        remove_frequent_lines(with_text_statistics(documents(spark, []))).count() == 0
    )


def test_query_matches_reference_without_python_udfs(spark, data_dir, capsys):
    result = queries.line_quality(spark, data_dir)
    assert not any(
        name in get_query_plan(result, capsys) for name in ("Python", "Arrow", "Pandas")
    )
    rows = result.collect()
    assert_rows(
        [row[:7] for row in rows],
        [
            (doc["doc_id"], *compute_text_statistics(doc["text"]))
            for doc in read_table_rows(data_dir, "documents")
        ],
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert all(
        row.kept for row in rows if not row.base_failed and not row.n_removed_lines
    )
    assert any(row.n_removed_lines for row in rows)
