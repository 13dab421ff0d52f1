"""Tests for maximal repeat detection and removal, checked against brute-force substring search."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    find_repeated_ranges,
    sha256,
    with_conflicting_columns,
    remove_ranges,
)
from tests.support import make_arrow_table, assert_rows, make_df, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.repeats import RepeatSearchConfig, maximal_repeats, remove_repeats
from tillhouse.llm.suffix_array import DIVERSE, Fingerprinter, Piece, find_repeats


def find_maximal_repeats(texts, min_length):
    """Return each maximal repeat as its length and its set of (text index, offset) occurrences."""
    positions_by_substring = defaultdict(set)
    for i, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                positions_by_substring[text[start:end]].add((i, start))

    def has_diverse_context(positions, shift):
        adjacent_bytes = [
            texts[i][pos + shift :][:1] if pos + shift >= 0 else b""
            for i, pos in positions
        ]
        return len(positions) > 1 and (
            b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1
        )

    return {
        (len(substring), frozenset(positions))
        for substring, positions in positions_by_substring.items()
        if has_diverse_context(positions, -1)
        and has_diverse_context(positions, len(substring))
    }


def group_occurrences(occurrences):
    groups = defaultdict(set)
    for doc_id, start, length, group_id in occurrences:
        groups[length, group_id].add((doc_id, start))
    return {(length, frozenset(positions)) for (length, _), positions in groups.items()}


def make_repetitive_texts():
    """Build exact and near duplicates, a shared passage, in-document repeats and periodic text."""
    rng = random.Random(1)
    base = generate_text("base", 60)
    passage = generate_text("passage", 15)

    def make_near_duplicate():
        pos = rng.randrange(len(base))
        return base[:pos] + rng.choice("éèX") + base[pos + 1 :]

    return [
        *[base] * 3,
        *(make_near_duplicate() for _ in range(15)),
        *(
            f"{generate_text(n, 9)} {passage} {generate_text(-n, 9)}"
            for n in range(1, 15)
        ),
        f"{generate_text(50, 12)} twice {generate_text(50, 12)}",
        "ab " * 60 + "x" + "ab " * 20,
        "-" * 200,
        "-" * 32,
        "=" * 32,
        "+" * 33,
        *(generate_text(n, 40) for n in range(60, 70)),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=3, max_size=14).map(str.encode), min_size=1, max_size=4
    )
)
def test_interval_scan_matches_brute_force(texts):
    pieces = [Piece(text, len(text) - 2, DIVERSE, 1) for text in texts]
    occurrences = find_repeats(pieces, 3, True, Fingerprinter())
    assert group_occurrences(occurrences) == find_maximal_repeats(texts, 3)


def test_sharded_search_returns_all_groups_and_occurrences(spark):
    texts = make_repetitive_texts()
    repeats_df = maximal_repeats(
        documents(spark, texts), RepeatSearchConfig(min_length=32)
    )
    rows = repeats_df.select("doc_id", "start", "length", "group_id").collect()
    assert len(rows) == len(set(rows))
    assert group_occurrences(rows) == find_maximal_repeats(
        [text.encode() for text in texts], 32
    )


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(32),
        RepeatSearchConfig(32, block_bytes=50, max_runs=4),
        RepeatSearchConfig(21, max_suffix_bytes=1),
    ],
    ids=["whole texts", "small blocks and shards", "every seed too common"],
)
def test_removal_is_exact_regardless_of_partitioning(spark, search):
    long_text_excerpt = make_edge_case_rows()[4][1][120_000:135_000]
    rows = (
        make_document_rows([*make_repetitive_texts(), long_text_excerpt])
        + make_edge_case_rows()
    )
    result_df = remove_repeats(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)), search
    )
    assert_input_columns_preserved(result_df, ["spans", "kept_bytes", "clean_text"])
    expected = find_repeated_ranges([row[1] for row in rows], search.min_length)
    assert_rows(
        [
            (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
            for r in result_df.collect()
        ],
        [
            (r[0], tuple(spans), remove_ranges(r[1], spans))
            for r, spans in zip(rows, expected)
        ],
    )


def test_clean_text_respects_utf8_character_boundaries(spark):
    # In UTF-8, the accented letters before the passage share their last byte,
    # and those after it share their first byte.
    docs_df = documents(
        spark, ["1ä same passage é1", "2Ĥ same passage è2", None, "own"]
    )
    result_df = remove_repeats(docs_df, RepeatSearchConfig(min_length=10))
    assert_rows(
        result_df.select("doc_id", "clean_text"),
        [(0, "1é1"), (1, "2è2"), (2, None), (3, "own")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_spans_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents")
    expected = []
    texts = [doc["text"] for doc in docs]
    for doc, spans, passages in zip(
        docs, find_repeated_ranges(texts, 400), find_repeated_ranges(texts, 200)
    ):
        size = len((doc["text"] or "").encode())
        remaining = remove_ranges(doc["text"], spans)
        shared_bytes = sum(end - start for start, end in passages)
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining),
                shared_bytes,
            )
        )
    assert_rows(queries.repeated_spans(spark, data_dir), expected)


def test_repeated_spans_reports_fifty_word_passage_below_removal_threshold(
    spark, tmp_path
):
    passage = generate_text("passage", 51)
    size = len(passage.encode())
    assert size < 400
    texts = [
        f"{generate_text(1, 80)}<{passage}>",
        f"({passage}){generate_text(2, 80)}",
        generate_text(3, 150),
        None,
    ]
    pq.write_table(
        make_arrow_table(make_document_rows(texts), DOCUMENTS_SCHEMA),
        tmp_path / "documents.parquet",
    )
    assert_rows(
        queries.repeated_spans(spark, str(tmp_path)).drop("n_bytes"),
        [
            (doc_id, 0, 0, sha256(text or ""), size * (doc_id < 2))
            for doc_id, text in enumerate(texts)
        ],
    )
