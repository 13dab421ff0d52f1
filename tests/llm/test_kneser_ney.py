"""Test the sharded Kneser-Ney model against a reference model, and test the perplexity filter."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, make_df, read_table_rows
from tillhouse.llm import kneser_ney, queries
from tillhouse.llm.count_store import (
    NUM_CODES,
    aggregate_counts,
    unpack_ngrams,
    pack,
    pack_hashes,
    unpack,
    unpack_hashes,
)
from tillhouse.llm.kneser_ney import LOOP_WORDS, WORDS_PER_SHAPE, perplexities, train
from tillhouse.llm.perplexity_filter import classify_quality

TRUSTED_ROWS = [
    *make_document_rows([generate_text(seed, 150) for seed in range(40)]),
    *make_document_rows(
        [generate_text(seed, 40).title() + " 7 50%" for seed in range(12)] + [None],
        lang=None,
    ),
]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        ngram_counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.vocabulary = {ngram[-1] for ngram in ngram_counts}
        self.shapes = Counter(map(self.shape, self.vocabulary))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, frequency in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = frequency
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, count) for count in (1, 2, 3)),
            ]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.masses = {
            context: (
                sum(counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)] for n in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }

    @staticmethod
    def discount(n, count):
        if not n[count] or not n[1] + n[2]:
            return count / 2
        estimate = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return estimate if 0 < estimate < count else count / 2

    @staticmethod
    def shape(word):
        predicates = (
            str.islower,
            str.isupper,
            str.isnumeric,
            re.compile(r"[!#$%&*+<=>@\\^|~]").match,
        )
        return tuple(
            word != " end" and any(map(predicate, word)) for predicate in predicates
        )

    def ngrams(self, text):
        tokens = [" start"] * (self.order - 1) + [*words(text), " end"]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def base(self, word):
        vocab_size = len(self.vocabulary)
        weight = (
            1
            if word in self.vocabulary
            else (self.shapes[self.shape(word)] + 1) / (vocab_size + 16)
        )
        return weight / (vocab_size + WORDS_PER_SHAPE)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else self.base(*ngram)
        )
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * lower_order_prob
        ) / total

    def looping(self, text):
        ngrams = self.ngrams(text)
        return sum(
            ngram in ngrams[max(i - LOOP_WORDS, 0) : i]
            for i, ngram in enumerate(ngrams)
        )

    def perplexity(self, text):
        probabilities = [self.probability(ngram) for ngram in self.ngrams(text)]
        return math.exp(-sum(map(math.log, probabilities)) / len(probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return train(make_df(spark, TRUSTED_ROWS, DOCUMENTS_SCHEMA))


def step(row):
    return math.ceil(1000 * math.log(row.perplexity))


def quartile_steps(scores):
    buckets = {row.text_hash: step(row) for row in scores if row.lang == "en"}
    return np.quantile(list(buckets.values()), [0.25, 0.75], method="inverted_cdf")


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_integers_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.int64))).tolist() == [numbers]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_hashes_round_trip(hashes):
    rows = [hashes, hashes[::-1]]
    assert unpack_hashes(pack_hashes(np.array(rows, np.uint64))).tolist() == rows


WORD_CODE_STRATEGY = st.sampled_from([0, 1, NUM_CODES - 1, NUM_CODES, 2**63, 2**64 - 1])


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 62, 63, 30_000]), *[WORD_CODE_STRATEGY] * 3))
)
def test_aggregated_ngrams_round_trip_with_encoded_or_hashed_keys(ngrams):
    columns = np.array(ngrams, np.uint64).reshape(-1, 4).T
    actual = [
        (tuple(ngram), count)
        for block in aggregate_counts(
            columns, np.ones((1, len(ngrams)), np.int64), 3
        ).to_pylist()
        for ngram, count in zip(
            unpack_ngrams(block, 3).T.tolist(), unpack(block["counts"])[0]
        )
    ]
    assert sorted(actual) == sorted(Counter(ngrams).items())


def test_stored_keys_take_under_half_the_space_of_hashes(model):
    blocks = [block for table in model.counts for block in table.collect()]
    key_count = sum(unpack(block["counts"]).shape[1] for block in blocks)
    assert sum(len(block["keys"]) for block in blocks) < 4 * key_count


def test_scores_are_independent_of_ranked_vocabulary_size(spark, model, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_MAX_RANKED_WORDS", 100)
    mostly_hashed_model = train(make_df(spark, TRUSTED_ROWS, DOCUMENTS_SCHEMA))
    assert 2 < len(mostly_hashed_model.encoding.ranked.value.digests) <= 102
    assert_rows(
        perplexities(mostly_hashed_model, model.trusted, passes=3),
        perplexities(model, model.trusted, passes=1).collect(),
    )


def test_rare_word_counts_are_preserved_with_large_vocabulary(spark):
    # Synthetic words that all have the same word shape. The Spanish ones are the least frequent.
    common_text = " ".join(f"a{n}" for n in range(70_000))
    rare_words = [f"z{n}" for n in range(50)]
    rows = make_document_rows([f"{common_text} {common_text} b{n}" for n in range(8)])
    rows += make_document_rows(
        [" ".join([*rare_words, f"b{n}"]) for n in range(8)], lang="es"
    )
    model = train(make_df(spark, rows, DOCUMENTS_SCHEMA))
    texts = [
        " ".join(tokens)
        for tokens in (rare_words, rare_words[::-1], [f"y{n}" for n in range(50)])
    ]
    scores = sorted(
        perplexities(model, documents(spark, texts, lang="es"), passes=1).collect()
    )
    seen, reordered, unseen = (row.perplexity for row in scores)
    assert seen < 2 and 10 * seen < reordered < unseen / 10
    assert model.word_counts[:2].sum(axis=1).min() > 70_000


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_model(spark, model, order):
    if order != model.encoding.order:
        model = train(make_df(spark, TRUSTED_ROWS, DOCUMENTS_SCHEMA), order)
    docs = make_df(spark, TRUSTED_ROWS + make_edge_case_rows(), DOCUMENTS_SCHEMA)
    text_by_hash = dict(docs.select(F.xxhash64("text"), "text").collect())
    fold_by_text = {text: text_hash % 2 for text_hash, text in text_by_hash.items()}
    reference_models = {
        (lang, fold): ReferenceModel(
            [
                row[1]
                for row in TRUSTED_ROWS
                if row[2] == lang and fold_by_text[row[1]] != fold
            ],
            order,
        )
        for lang in ("en", None)
        for fold in (0, 1)
    }
    scores = perplexities(
        model, with_conflicting_columns(docs), passes=order - 1
    ).collect()
    assert len(scores) == len(TRUSTED_ROWS + make_edge_case_rows())
    for row in scores:
        text = text_by_hash[row.text_hash]
        assert row.n_words == len(words(text))
        if row.lang == "xx" or not row.n_words:
            assert row.perplexity is None
        else:
            assert row.perplexity == pytest.approx(
                reference_models[row.lang, fold_by_text[text]].perplexity(text)
            )
            assert row.n_looping == reference_models[
                row.lang, fold_by_text[text]
            ].looping(text)


def test_thresholds_use_per_language_quantiles(spark, model):
    # Deliberately corrupted synthetic text.
    corrupted_texts = [generate_text(seed, 100).replace(" ", "### ") for seed in (1, 2)]
    corrupted_texts.append(
        " ".join(
            "".join(random.Random(seed).choices("qwxy", k=7)) for seed in range(100)
        )
    )
    rows = make_document_rows(
        corrupted_texts + [generate_text(seed, 150) for seed in range(500, 557)]
    )
    rows += [(60, None, "en", "site", 0), (61, "unknown tongue", "xx", "site", 14)]
    results = classify_quality(make_df(spark, rows, DOCUMENTS_SCHEMA), model).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [0, 1, 2, 60]
    q1, q3 = quartile_steps(perplexities(model, model.trusted, passes=1).collect())
    assert sorted(row.doc_id for row in results if row.tier is None) == [60, 61]
    for row in sorted(results)[:60]:
        tier = "head" if step(row) <= q1 else "middle" if step(row) <= q3 else "tail"
        assert row.tier == tier
        assert row.max_perplexity == pytest.approx(
            math.exp((q3 + 4 * (q3 - q1)) / 1000)
        )


def test_classification_is_stable_when_one_third_is_corrupted_or_duplicated(
    spark, model
):
    # Deliberately corrupted synthetic text.
    corrupted_texts = [
        generate_text(seed, 100).replace(" ", "### ") for seed in range(21)
    ]
    texts = corrupted_texts[:1] + [generate_text(seed, 150) for seed in range(20, 59)]
    baseline, with_corrupted, with_duplicates = (
        sorted(classify_quality(documents(spark, texts + extra_texts), model).collect())
        for extra_texts in ([], corrupted_texts[1:], [texts[1]] * 20)
    )
    assert [row.doc_id for row in with_corrupted if not row.kept] == [0, *range(40, 60)]
    assert [row.doc_id for row in with_duplicates if not row.kept] == [0]
    assert with_corrupted[:40] == with_duplicates[:40] == baseline


def test_duplicate_trusted_texts_count_once_in_threshold(spark):
    docs = documents(
        spark,
        [generate_text(seed, 150) for seed in range(40)] + [generate_text(0, 150)] * 20,
    )
    results = classify_quality(docs, train(docs)).collect()
    q1, q3 = quartile_steps(results)
    (threshold,) = {row.max_perplexity for row in results}
    assert threshold == pytest.approx(math.exp((q3 + 4 * (q3 - q1)) / 1000))


def test_rejects_repetitive_text_despite_low_perplexity(spark, model):
    # Deliberately repetitive synthetic text. Exactly half of the third text's words count as repeats.
    repetitive_texts = [
        "ka " * 100,
        "ka lo mi " * 40,
        "ka " * 6,
        f"{generate_text(1, 100)} " + "lo " * 20,
    ]
    docs = documents(
        spark,
        repetitive_texts
        + [generate_text(seed, 150) for seed in range(500, 540)]
        + ["ka lo"] * 3,
    )
    results = sorted(classify_quality(docs, model).collect())
    assert [row.n_looping for row in results[:3] + results[-3:]] == [
        97,
        115,
        3,
        0,
        0,
        0,
    ]
    assert all(row.perplexity < row.max_perplexity for row in results[:4])
    assert [row.doc_id for row in results if not row.kept] == [0, 1]


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [])
    empty_model = train(empty_df)
    assert classify_quality(empty_df, empty_model).count() == 0
    (row,) = classify_quality(documents(spark, ["some words"]), empty_model).collect()
    assert row.kept and row.perplexity is None


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, data_dir):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.perplexity_quality(spark, data_dir).collect()
    }
    labels = read_table_rows(data_dir, "labels")
    assert len(kept_by_id) == len(read_table_rows(data_dir, "documents"))
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.98
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.1
    )
