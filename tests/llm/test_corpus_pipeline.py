"""Test the pipeline stages in sequence on synthetic documents with an injected case per stage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_columns, assert_rows, make_df

CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(40)]
PASSAGE = generate_text("passage", 51)
ITEM = generate_text("item", 25)
OTHER_ITEM = generate_text("other item", 14)
JUNK, COPY, NEAR_COPY, QUOTING, QUOTED, LEAKED, GRAZED = range(40, 47)
INJECTED_TEXTS = [
    # Deliberately corrupted text.
    generate_text("junk", 200).upper().replace(" ", "!! "),
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1] + " and more",
    f"{generate_text(43, 200)}.{PASSAGE}",
    f"{PASSAGE},{generate_text(44, 200)}",
    f"{generate_text(45, 100)} {ITEM}",
    f"{generate_text(46, 400)} {OTHER_ITEM}",
]


def write_documents(output_dir, rows):
    labels = [(row[0], 1, 0) for row in rows[:30]]
    tables = {
        "documents": (rows, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": (
            [(1, ITEM), (2, OTHER_ITEM)] if rows else [],
            "item_id bigint, text string",
        ),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the input rows and each stage's output, adding conflicting columns before each stage."""
    results = [make_document_rows(CLEAN_TEXTS + INJECTED_TEXTS) + make_edge_case_rows()]
    sf_dir = write_documents(tmp_path_factory.mktemp("corpus"), results[0])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(
            spark,
            with_conflicting_columns(make_df(spark, results[-1], DOCUMENTS_SCHEMA)),
            sf_dir,
        )
        if name != "packing":
            assert_columns(result, DOCUMENTS_SCHEMA)
        results.append(result.collect())
    return results


def test_filter_quality_drops_corrupted_and_empty_documents(after):
    assert_rows(
        after[1], [row for row in after[0] if row[0] != JUNK and (row[1] or "").strip()]
    )


def test_deduplicate_keeps_one_document_per_cluster(after):
    assert_rows(
        after[2], {row for row in after[1] if row.doc_id not in (COPY, NEAR_COPY)}
    )


def test_cut_repeats_removes_only_repeated_passages(after):
    cleaned_texts = {
        QUOTING: f"{generate_text(43, 200)}.",
        QUOTED: f",{generate_text(44, 200)}",
    }
    changed_rows = [
        (doc_id, text, "en", "site", len(text))
        for doc_id, text in cleaned_texts.items()
    ]
    assert_rows(
        after[3],
        changed_rows + [row for row in after[2] if row.doc_id not in cleaned_texts],
    )


def test_decontamination_drops_contaminated_documents_and_removes_minor_overlaps(after):
    text = f"{generate_text(46, 400)} "
    unchanged_rows = [row for row in after[3] if row.doc_id not in (LEAKED, GRAZED)]
    assert_rows(after[4], [(GRAZED, text, "en", "site", len(text)), *unchanged_rows])


def test_pack_includes_all_remaining_documents(after):
    first_segments = [segment for segment in after[5] if segment.start == 0]
    assert_rows(
        [segment[:1] for segment in first_segments], [row[:1] for row in after[4]]
    )
    assert sum(segment.length for segment in after[5]) == sum(
        segment.doc_tokens for segment in first_segments
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.cut_repeats, corpus_pipeline.remove_test_items]
)
def test_span_removal_stages_preserve_null_and_empty_texts(spark, tmp_path, stage):
    rows = make_edge_case_rows()[:4] + make_edge_case_rows()[-1:]
    assert_rows(
        stage(
            spark,
            make_df(spark, rows, DOCUMENTS_SCHEMA),
            write_documents(tmp_path, rows),
        ),
        rows,
    )


def test_run_matches_sequential_stages_and_deletes_intermediate_outputs(
    spark, tmp_path, after
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    segments_df = corpus_pipeline.run(spark, write_documents(tmp_path, after[0]))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_rows(segments_df, after[5])


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
