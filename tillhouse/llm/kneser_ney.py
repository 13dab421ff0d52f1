"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), one per language.

Word and n-gram counts are stored in sharded tables and are never collected. Only bounded data is
sent to the tasks: the language list, a few statistics per language and the most frequent words.

An n-gram is an array column holding a model ID followed by one token ID per word. The token ID is
the frequency rank for a common word and the 64-bit hash otherwise. Ranks only save space: counts do
not depend on which words are ranked. Suffixes and contexts are slices of the column, and counts are
looked up by a key computed from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    WHITESPACE,
    get_lengths,
    lengths_to_offsets,
    split_words,
    count_values,
    iter_text_chunks,
)
from tillhouse.llm.count_store import (
    BLOCKS_SCHEMA,
    NUM_CODES,
    NGRAM_BLOCKS_SCHEMA,
    REQUESTS_SCHEMA,
    aggregate_counts,
    extend,
    compute_ngram_keys,
    unpack_ngrams,
    look_up,
    merge_blocks,
    pack,
    pack_hashes,
    decode_response_counts,
    choose_shard_count,
    to_blocks,
    unpack,
    unpack_hashes,
)
from tillhouse.llm.documents import KEY_COLUMNS, select_with_key
from tillhouse.llm.storage import settle, stored_step

_MAX_ORDER = 3
_MAX_MODELS = 1 << 15
_MAX_RANKED_WORDS = NUM_CODES - 2

# A word's shape is a bitmask of the character classes it contains, stored in its hash's low bits.
_SHAPES = (r"\p{Ll}", r"\p{Lu}", r"\pN", r"[!#$%&*+<=>@\\^|~]")
_SHAPE_COUNT = 1 << len(_SHAPES)
# The start and end markers take the first two ranks, and their hashes have no shape bits set.
_START, _END = 0, 1
_MARK_HASHES = np.array([_SHAPE_COUNT, 2 * _SHAPE_COUNT], np.uint64)
# Assumed number of unseen words per shape. Without it, gibberish would score like common text.
WORDS_PER_SHAPE = 100_000
# An n-gram counts as looping if it repeats within this many words.
LOOP_WORDS = 4

# Each key stores its n-gram count, then four context statistics: the total count of the words that
# follow it, and the number of those words with a count of 1, 2 and 3 or more.
_COUNTS_PER_KEY = 5
_TRUSTED_BYTES_PER_SHARD = 6 << 20

_CHUNKS_SCHEMA = (
    "docs array<struct<doc_id: bigint, text_hash: bigint, lang: string>>, "
    "models binary, lengths binary, tokens binary"
)
_SCORES_SCHEMA = (
    "doc_id bigint, text_hash bigint, lang string, n_words bigint, n_looping bigint, "
    "perplexity double"
)


class RankedWords(NamedTuple):
    """The hash digests and shape bits of the most frequent words, indexed by rank."""

    digests: pd.Index
    shapes: np.ndarray


@dataclass(frozen=True)
class Encoding:
    """The languages, ranked vocabulary, n-gram order and shard count used to encode texts."""

    languages: list[str | None]
    order: int
    shards: int
    ranked: Broadcast[RankedWords]

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all token IDs, with an end marker after each text, and each text's token count."""
        words = split_words(texts, WHITESPACE)
        digests = _hash_words(words.vocabulary)
        ranks = self.ranked.value.digests.get_indexer(digests)
        token_ids = ranks.astype(np.uint64)
        unranked = np.flatnonzero(ranks < 0)
        token_ids[unranked] = digests[unranked] | _compute_word_shapes(
            words.vocabulary.take(unranked)
        )
        return (
            np.insert(token_ids[words.codes], words.bounds[1:], _END),
            words.counts + 1,
        )

    def shapes(self, token_ids: np.ndarray) -> np.ndarray:
        ranked_shapes = self.ranked.value.shapes.take(
            token_ids.view(np.int64), mode="clip"
        )
        return (
            np.where(token_ids < NUM_CODES, ranked_shapes, token_ids) & _SHAPE_COUNT - 1
        ).astype(np.int64)

    def models(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return the ID of the model each text would train: two per language, by text hash."""
        lang_index = pc.index_in(
            docs["lang"], pa.array(self.languages, docs["lang"].type)
        )
        fold = docs["text_hash"].to_numpy() & 1
        return (
            2 * lang_index.fill_null(len(self.languages)).to_numpy().astype(np.int64)
            + fold
        )

    def ngrams(
        self, tokens: np.ndarray, lengths: np.ndarray, models: np.ndarray
    ) -> np.ndarray:
        """Return the highest-order n-gram ending at each token."""
        words = [tokens]
        for _ in range(self.order - 1):
            words.insert(0, np.roll(words[0], 1))
            words[0][lengths_to_offsets(lengths)[:-1]] = _START
        return np.stack([np.repeat(models.astype(np.uint64), lengths), *words])


@dataclass(frozen=True)
class LanguageModel:
    """Trained Kneser-Ney count tables and smoothing parameters.

    ``discounts[model, order, c]`` is subtracted from a count of c, with c capped at 3.
    ``word_counts[model, shape]`` is the number of distinct words of that shape seen by the model.
    ``counts`` holds one table for each of the two folds of the trusted texts.
    """

    encoding: Encoding
    discounts: np.ndarray
    word_counts: np.ndarray
    counts: list[DataFrame]
    trusted: DataFrame


def train(trusted: DataFrame, order: int = 3) -> LanguageModel:
    """Train models for each ``lang`` by counting all n-grams in the ``trusted`` documents.

    Words are split on whitespace and keep their case and punctuation. Rare words are not pruned;
    only out-of-vocabulary words are scored by shape.

    Each language's texts are split into two folds, with one model per fold. A text is later scored
    by the other fold's model, so trusted texts and their duplicates have no advantage. A null
    ``lang`` is its own language, duplicate rows are counted again, and null text is treated as empty.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"n-grams have 1 to {_MAX_ORDER} words")
    trusted = select_with_key(trusted, F.col("lang").cast("string"))
    lang_sizes = trusted.groupBy("lang").agg(
        F.zeroifnull(F.sum(F.octet_length("text")))
    )
    languages = dict(lang_sizes.orderBy("lang").take(_MAX_MODELS // 2))
    if len(languages) == _MAX_MODELS // 2:
        raise ValueError(
            f"lang has {len(languages)} values or more, so it names no languages"
        )
    cores = trusted.sparkSession.sparkContext.defaultParallelism
    shards = choose_shard_count(
        max(cores - 1, sum(languages.values()) // _TRUSTED_BYTES_PER_SHARD) // 2
    )
    encoding = Encoding(list(languages), order, shards, _rank_words(trusted))
    counts = [
        _build_count_table(trusted.where(_assign_fold() == fold), encoding)
        for fold in (0, 1)
    ]
    counts_of_counts, word_counts = _compute_counts_of_counts(
        reduce(DataFrame.union, counts), encoding
    )
    return LanguageModel(
        encoding, _estimate_discounts(counts_of_counts), word_counts, counts, trusted
    )


@stored_step
def perplexities(model: LanguageModel, docs: DataFrame, passes: int = 4) -> DataFrame:
    """Return the key, ``lang``, ``n_words``, ``n_looping`` and ``perplexity`` of each input row.

    Each chunk of texts requests the counts of its distinct n-grams from the shards and is joined
    with the responses. Texts are scored in ``passes`` groups, which reduces peak disk usage without
    changing the result. Groups are aligned with the two folds, so texts only need the opposite
    fold's counts. Perplexity is null if a text has no words or its model had no training data.

    ``n_looping`` counts the words whose n-gram also ended up to ``LOOP_WORDS`` words earlier.
    """
    encoding = model.encoding
    discounts = model.discounts
    word_counts = model.word_counts
    texts = select_with_key(docs, F.col("lang").cast("string"))

    def score(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_chunk(encoding, discounts, word_counts, chunk, responses)

    @stored_step
    def score_pass(pass_index: int) -> DataFrame:
        # Each fold is hashed into one bucket per pass, and each pass processes two buckets.
        buckets = [2 * pass_index, 2 * pass_index + 1]
        pass_texts = texts.where(
            (
                _assign_fold() * passes
                + F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(passes))
            ).isin(buckets)
        )
        count_tables = [
            model.counts[1 - fold] for fold in {bucket // passes for bucket in buckets}
        ]
        counts = reduce(DataFrame.union, count_tables)
        encoded = pass_texts.mapInArrow(
            partial(_encode_chunks, encoding), _CHUNKS_SCHEMA
        )
        chunks = settle(encoded.withColumn("chunk", F.monotonically_increasing_id()))
        responses = _look_up_counts(encoding, counts, chunks, False).union(
            _look_up_counts(encoding, counts, chunks, True)
        )
        cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        return cogrouped.applyInArrow(score, _SCORES_SCHEMA)

    return reduce(DataFrame.union, map(score_pass, range(passes)))


def _look_up_counts(
    encoding: Encoding, counts: DataFrame, chunks: DataFrame, longest: bool
) -> DataFrame:
    """Look up either the highest-order n-grams or the rest, to shuffle half the data at a time."""
    requests = chunks.drop("docs").mapInArrow(
        partial(_emit_count_requests, encoding, longest), REQUESTS_SCHEMA
    )
    store = counts.where(F.col("longest") == longest).drop("longest", "census")
    responses = look_up(
        store, requests, encoding.shards, 1 if longest else _COUNTS_PER_KEY
    )
    return settle(responses.withColumn("longest", F.lit(longest)))


def _assign_fold() -> Column:
    """Return a text's fold (0 or 1), based on its hash."""
    return F.col("text_hash").bitwiseAND(1)


def _hash_words(vocabulary: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(vocabulary)) << len(_SHAPES)


def _compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    shapes = np.zeros(len(vocabulary), np.uint8)
    words = vocabulary.view(pa.large_string())
    for bit, pattern in enumerate(_SHAPES):
        shapes |= np.asarray(pc.match_substring_regex(words, pattern), np.uint8) << bit
    return shapes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_chunks(batches):
        words = split_words(texts, WHITESPACE)
        hashes = _hash_words(words.vocabulary) | _compute_word_shapes(words.vocabulary)
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "uses": np.bincount(words.codes)}
        )


@stored_step
def _select_top_words(trusted: DataFrame) -> DataFrame:
    """Return up to ``_MAX_RANKED_WORDS`` top words by ``uses``, with the cutoff from a histogram."""
    partial_counts = trusted.select("text").mapInArrow(
        _count_words, "word bigint, uses bigint"
    )
    words = settle(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    remaining = _MAX_RANKED_WORDS
    for frequency, num_words in sorted(
        words.groupBy("uses").count().collect(), reverse=True
    ):
        remaining -= num_words
        if remaining < 0:
            return words.where(F.col("uses") > frequency)
    return words


def _rank_words(trusted: DataFrame) -> Broadcast[RankedWords]:
    top_words = _select_top_words(trusted).toArrow().sort_by([("uses", "descending")])
    hashes = np.concatenate(
        [_MARK_HASHES, top_words["word"].to_numpy().view(np.uint64)]
    )
    shapes = (hashes & _SHAPE_COUNT - 1).astype(np.uint8)
    ranked = RankedWords(pd.Index(hashes - shapes), shapes)
    return trusted.sparkSession.sparkContext.broadcast(ranked)


@stored_step
def _build_count_table(trusted: DataFrame, encoding: Encoding) -> DataFrame:
    """Count the highest-order n-grams, then derive each lower order from the one above it."""
    shards = encoding.shards
    highest_order = trusted.mapInArrow(
        partial(_count_ngrams, encoding), NGRAM_BLOCKS_SCHEMA
    )
    levels = [settle(merge_blocks(highest_order, shards))]
    for _ in range(encoding.order):
        lower_order = levels[-1].mapInArrow(
            partial(_count_continuations, shards), NGRAM_BLOCKS_SCHEMA
        )
        levels.append(settle(merge_blocks(lower_order, shards)))
    schema = f"{BLOCKS_SCHEMA}, longest boolean, census array<struct<cell: bigint, ngrams: bigint>>"
    return reduce(DataFrame.union, levels).mapInArrow(
        partial(_to_keyed_blocks, encoding), schema
    )


def _count_ngrams(
    encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs, texts in iter_text_chunks(batches):
        ngrams = encoding.ngrams(*encoding.tokens(texts), encoding.models(docs))
        yield aggregate_counts(
            ngrams, np.ones((1, ngrams.shape[1]), np.int64), encoding.shards
        )


def _iter_stored_ngrams(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's n-grams and counts.

    Highest-order n-grams are never contexts, so they have only one count.
    """
    for batch in batches:
        for block in batch.to_pylist():
            yield unpack_ngrams(block, shards), unpack(block["counts"])


def _count_continuations(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield suffix continuation counts and context statistics for the next lower n-gram order."""
    for ngrams, counts in _iter_stored_ngrams(batches, shards):
        ngrams = ngrams.compress(counts[0] > 0, axis=1)
        freqs = counts[0, counts[0] > 0]
        counts = np.zeros((_COUNTS_PER_KEY, len(freqs)), np.int64)
        counts[0] = 1
        yield aggregate_counts(np.delete(ngrams, 1, axis=0), counts, shards)
        np.stack(
            [np.zeros_like(freqs), freqs, freqs == 1, freqs == 2, freqs > 2], out=counts
        )
        yield aggregate_counts(ngrams[:-1], counts, shards)


def _histogram_shape(encoding: Encoding) -> tuple[int, ...]:
    """Return the histogram dimensions: model, order, count (capped at 5) and unigram shape."""
    return 2 * len(encoding.languages) + 2, encoding.order + 1, 6, _SHAPE_COUNT


def _to_keyed_blocks(
    encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each merged block's n-grams with their keys and add their histogram as ``census``."""
    for ngrams, counts in _iter_stored_ngrams(batches, encoding.shards):
        order = len(ngrams) - 1
        shapes = encoding.shapes(ngrams[1]) if order == 1 else 0
        coords = ngrams[0].astype(np.int64), order, np.minimum(counts[0], 5), shapes
        cells = np.ravel_multi_index(coords, _histogram_shape(encoding))[counts[0] > 0]
        histogram = pa.StructArray.from_arrays(count_values(cells), ["cell", "ngrams"])
        block = to_blocks(compute_ngram_keys(ngrams), encoding.shards, counts)
        block = block.append_column("longest", pa.array([order == encoding.order]))
        yield block.append_column(
            "census", pa.ListArray.from_arrays([0, len(histogram)], histogram)
        )


def _compute_counts_of_counts(
    counts: DataFrame, encoding: Encoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's counts of counts by n-gram order and distinct word counts by shape."""
    dims = _histogram_shape(encoding)
    counts_of_counts = np.zeros(dims[:3])
    word_counts = np.zeros((dims[0], _SHAPE_COUNT))
    for cell, num_ngrams in (
        counts.select(F.inline("census")).groupBy("cell").sum("ngrams").collect()
    ):
        model, order, frequency, shape = np.unravel_index(cell, dims)
        counts_of_counts[model, order, frequency] += num_ngrams
        word_counts[model, shape] += num_ngrams * (order == 1)
    return counts_of_counts, word_counts


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts from the number of n-grams with counts of 1 to 4."""
    count = np.arange(4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = counts_of_counts[..., 1:2] / (
            counts_of_counts[..., 1:2] + 2 * counts_of_counts[..., 2:3]
        )
        estimates = (
            count
            - (count + 1)
            * scale
            * counts_of_counts[..., 1:5]
            / counts_of_counts[..., :4]
        )
    # Fall back to half the count when there is too little data for a valid estimate.
    return np.where((estimates > 0) & (estimates < count), estimates, count / 2)


def _encode_chunks(
    encoding: Encoding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs, texts in iter_text_chunks(batches):
        tokens, lengths = encoding.tokens(texts)
        metadata = docs.select(["doc_id", "text_hash", "lang"]).to_struct_array()
        yield pa.record_batch(
            {
                "docs": pa.ListArray.from_arrays([0, len(metadata)], metadata),
                "models": [pack(encoding.models(docs) ^ 1)],
                "lengths": [pack(lengths)],
                "tokens": [pack_hashes(tokens)],
            }
        )


def _unpack_chunk(chunk: dict) -> list[np.ndarray]:
    lengths, models = (unpack(chunk[name])[0] for name in ("lengths", "models"))
    return [unpack_hashes(chunk["tokens"])[0], lengths, models]


def _previous_token_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each token's predecessor index. Start markers come last and point to themselves."""
    offsets = lengths_to_offsets(lengths)
    marker_indices = offsets[-1] + np.arange(len(lengths))
    prev_indices = np.concatenate([np.arange(offsets[-1]) - 1, marker_indices])
    prev_indices[offsets[:-1]] = marker_indices
    return prev_indices


def _required_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, models: np.ndarray, order: int
) -> np.ndarray:
    """Return lookup keys, with row n for the n-grams ending at each token, then each start marker."""
    token_ids = np.concatenate([tokens, np.full(len(lengths), _START, np.uint64)])
    model_ids = np.concatenate([np.repeat(models, lengths), models]).astype(np.uint64)
    keys_by_order = [compute_ngram_keys(model_ids)]
    prev_indices = _previous_token_indices(lengths)
    for _ in range(order):
        keys_by_order.append(extend(keys_by_order[-1][prev_indices], token_ids))
    return np.stack(keys_by_order)


def _emit_count_requests(
    encoding: Encoding, longest: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch.to_pylist():
            keys_by_order = _required_ngram_keys(*_unpack_chunk(chunk), encoding.order)
            keys, _ = count_values(
                keys_by_order[-1] if longest else keys_by_order[:-1].ravel()
            )
            blocks = to_blocks(keys, encoding.shards)
            yield blocks.append_column("chunk", pa.repeat(chunk["chunk"], len(blocks)))


def _is_repeated_ngram(ngrams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flag tokens whose n-gram also ended up to ``LOOP_WORDS`` tokens earlier in the same text."""
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    is_repeat = np.zeros(len(ngrams), bool)
    for lag in range(1, LOOP_WORDS + 1):
        is_repeat[lag:] |= (ngrams[lag:] == ngrams[:-lag]) & (
            doc_indices[lag:] == doc_indices[:-lag]
        )
    return is_repeat


def _base_probabilities(word_counts: np.ndarray) -> np.ndarray:
    """Return each model's order-0 probabilities: unseen words by shape, then any seen word.

    Seen words are equally likely. Unseen words share the remaining mass according to each shape's
    frequency in the vocabulary, and are never more likely than a seen word.
    """
    vocab_size = word_counts.sum(axis=1, keepdims=True)
    shape_shares = (word_counts + 1) / (vocab_size + _SHAPE_COUNT)
    return np.hstack([shape_shares, np.ones_like(vocab_size)]) / (
        vocab_size + WORDS_PER_SHAPE
    )


def _score_chunk(
    encoding: Encoding,
    discounts: np.ndarray,
    word_counts: np.ndarray,
    chunk: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    tokens, lengths, models = _unpack_chunk(chunk.drop_columns("docs").to_pylist()[0])
    keys_by_order = _required_ngram_keys(tokens, lengths, models, encoding.order)
    # Model and unigram keys have low cardinality, so hashing them is faster than sorting.
    factorized = [pd.factorize(level, sort=True)[::-1] for level in keys_by_order[:2]]
    unique_keys, key_indices = zip(
        *factorized,
        *(np.unique(level, return_inverse=True) for level in keys_by_order[2:]),
    )
    is_longest = np.asarray(responses["longest"])
    lower_order_keys = np.concatenate(unique_keys[:-1])
    counts = decode_response_counts(
        lower_order_keys,
        responses.filter(~is_longest),
        encoding.shards,
        _COUNTS_PER_KEY,
    )
    counts_by_order = np.split(
        counts, lengths_to_offsets(get_lengths(unique_keys))[1:-2], axis=1
    )
    counts_by_order.append(
        decode_response_counts(
            unique_keys[-1], responses.filter(is_longest), encoding.shards, 1
        )
    )

    model_ids = np.repeat(models, lengths)
    prev_indices = _previous_token_indices(lengths)[: len(tokens)]
    ngram_indices = [level[: len(tokens)] for level in key_indices]
    base_probs = _base_probabilities(word_counts)
    probs = base_probs[:, _SHAPE_COUNT][model_ids]
    unseen = np.flatnonzero(counts_by_order[1][0][ngram_indices[1]] == 0)
    probs[unseen] = base_probs[model_ids[unseen], encoding.shapes(tokens[unseen])]
    for order in range(1, encoding.order + 1):
        contexts, discount = key_indices[order - 1][prev_indices], discounts[:, order]
        # Tokens with an unseen context back off to the lower-order probability.
        known = np.flatnonzero(counts_by_order[order - 1][1][contexts] > 0)
        context_models, contexts = model_ids[known], contexts[known]
        ngram_counts = counts_by_order[order][0][ngram_indices[order][known]]
        context_total, *follower_counts = (
            row[contexts] for row in counts_by_order[order - 1][1:]
        )
        discounted_counts = (
            ngram_counts - discount[context_models, np.minimum(ngram_counts, 3)]
        )
        backoff_mass = sum(
            discount[:, c][context_models] * follower_counts[c - 1] for c in (1, 2, 3)
        )
        probs[known] = (discounted_counts + backoff_mass * probs[known]) / context_total

    is_repeat = _is_repeated_ngram(ngram_indices[-1], lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    perplexity = np.exp(-np.add.reduceat(np.log(probs), starts) / lengths)
    is_untrained = counts_by_order[0][1, ngram_indices[0][starts]] == 0
    return (
        pa.Table.from_struct_array(chunk["docs"][0].values)
        .append_column("n_words", pa.array(lengths - 1))
        .append_column(
            "n_looping", pa.array(np.add.reduceat(is_repeat, starts, dtype=np.int64))
        )
        .append_column(
            "perplexity", pa.array(perplexity, mask=is_untrained | (lengths == 1))
        )
    )
