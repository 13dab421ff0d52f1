"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row document words lines line host count kept score predicted spans clean_text kept_bytes "
    "text_hash doc result shard position virtual_slot rank size origin found n_words n_hit chunk "
    "component_id tokens topic start a.b `"
).split()

_SYLLABLES = "ka lo mi ne su ta ré zo bü ch an el".split()
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def generate_text(seed, n_words):
    """Generate deterministic synthetic text in which shorter words recur more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_document_rows(texts, lang="en", source="site"):
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark, texts, **columns):
    return make_df(spark, make_document_rows(texts, **columns), DOCUMENTS_SCHEMA)


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    return [
        (100, None, "en", "site", None),
        (101, "", "en", "site", 0),
        (102, " \t\n\n", None, None, 4),
        (103, "one", "xx", "site", 3),
        (104, generate_text(104, 60_000), "en", None, None),
        (105, generate_text(105, 120), "en", "site", 1),
        (105, generate_text(105, 120), "en", "site", 1),
        (106, generate_text(106, 90), "en", "site", 1),
        (106, generate_text(107, 90), "en", "site", 1),
        (None, generate_text(108, 80), None, "site", 1),
        (None, generate_text(109, 80) + " \x00 😀\xa0\u2028İ", "en", "site", 1),
        (None, None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(result, overwritten):
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten
    ) & set(CONFLICTING_COLUMNS)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def find_repeated_ranges(texts, length):
    """Yield each text's maximal byte ranges covered by repeated substrings of ``length`` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]

    def hash_windows(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    counts = Counter(
        window_hash for data in encoded_texts for window_hash in hash_windows(data)
    )
    for data in encoded_texts:
        spans = []
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1 and spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            elif counts[window_hash] > 1:
                spans.append((start, start + length))
        yield spans


def remove_ranges(text, spans):
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def shingles(text, width):
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(shingles_by_id):
    """Map each id to the lowest id in its component, linking sets with Jaccard similarity >= 0.8."""
    neighbours = defaultdict(set)
    for (left_id, left), (right_id, right) in combinations(shingles_by_id.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                neighbours[left_id].add(right_id)
                neighbours[right_id].add(left_id)
    component_ids = {}
    for root in sorted(shingles_by_id):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def make_overlap_scorer(items, ngram_size):
    """Build a scorer that returns a text's word count, matched word count and matched item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}

    def score_overlap(text):
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return (
            len(tokens),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )

    return score_overlap
