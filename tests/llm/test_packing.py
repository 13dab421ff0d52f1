"""Tests for sequence packing: token ID round trips, window utilization and similarity grouping."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    CorpusStatistics,
    InvertedIndex,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tillhouse.llm.tokenization import TokenEncoder, read_tokenizer

TOPICS = (
    "ferry harbour island sailor anchor tide ocean deck".split(),
    "butter flour oven sugar dough pastry bread cream".split(),
    "violin piano concert melody choir opera rhythm drum".split(),
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(name)
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [" ", "\n", "\u0301", "\xa0", "'s", "ΟΣ", "<|endoftext|>", *"İe.!"]
    )

    @settings(deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join), min_size=1))
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    assert_encodings_match()


def test_index_scores_match_bm25_formula():
    docs = [[1, 1, 2, 3], [1, 4], [2, 2, 2, 3, 5, 5], [6]]
    idf = np.array([math.log(2 + term) for term in range(7)])
    index = InvertedIndex(
        [np.array(doc, np.uint16) for doc in docs], CorpusStatistics(idf, 3.0)
    )

    def bm25(doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 3)
        return sum(
            idf[t] * doc.count(t) * 2.2 / (doc.count(t) + length_norm)
            for t in (1, 2, 3)
        )

    assert index.scores(0, 10) == pytest.approx([bm25(doc) for doc in docs])


def test_fills_windows_with_same_topic_documents(spark, definition):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(TOPICS[n % 3], k=rng.randint(5, 25))) for n in range(300)
    ]
    pieces_df = pack_documents(
        documents(spark, texts), definition, PackingConfig(window=128)
    )
    sequences = assemble_sequences(pieces_df).collect()
    assert (
        sum(len({doc_id % 3 for doc_id in row.doc_ids}) > 1 for row in sequences) <= 3
    )
    assert sum(len(row.token_ids) != 4 * 128 for row in sequences) <= 1


def test_edge_case_rows_round_trip_across_shards(spark, definition, ids_of):
    rows = make_edge_case_rows() + [
        (n, "same old text", "en", "site", 13) for n in range(1000, 1500)
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    pieces = pack_documents(
        docs_df, definition, PackingConfig(window=64, shard_tokens=500)
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    )
    encoded = [(row[0], ids_of(row[1])) for row in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) == 64
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_tokens == 4}) >= 4
    )


def test_empty_input_returns_no_rows(spark, definition):
    assert pack_documents(documents(spark, []), definition).count() == 0


def test_packed_pieces_covers_each_token_once_with_little_padding(
    spark, data_dir, ids_of
):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in read_table_rows(data_dir, "documents"):
        token_ids = np.array(ids_of(doc["text"]), "<u4")
        offset = 0
        for piece in pieces_by_doc.pop(doc["doc_id"]):
            assert (piece.start, piece.doc_tokens) == (offset, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[offset : offset + piece.length]
            )
            offset += piece.length
        assert offset == len(token_ids)
    lengths = sequence_lengths(pieces)
    assert not pieces_by_doc and max(lengths) == 4096 and np.mean(lengths) > 0.99 * 4096
