"""Tests for sequence packing: exact token ID round trips and Hilbert curve ordering."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscreen.llm.hilbert import hilbert_index
from cardscreen.llm.packing import (
    ID_TYPE,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from cardscreen.llm.vocabularies import TextEncoder, read_vocabulary
from tests.building import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [
    *"aZé ß\n\t.,!'9Σİ😀\u0301\u0338\xa0\x01\x1c\x85<=",
    "'s",
    "'LL",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = read_vocabulary(request.param)
    return TextEncoder(tokenizer_json), tokenizers.Tokenizer.from_buffer(tokenizer_json)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=20)
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    positions = hilbert_index(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    pieces = pack_documents(make_edge_case_documents(spark), PackingConfig(length=100))
    position, packed, curve_keys = 0, [], []
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(position, 100)
        assert 0 < piece.length <= 100 - piece.offset
        if piece.start == 0:
            packed.append((piece.doc_id, piece.doc_tokens, ids := []))
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.token_ids, ID_TYPE).tolist()
        position += piece.length
        curve_keys.append(piece.curve_key)

    tokenizer = tokenizers.Tokenizer.from_buffer(
        read_vocabulary(PackingConfig().tokenizer)
    )
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter((doc_id, *ids) for doc_id, _, ids in packed) == Counter(expected)
    assert all(n_tokens == len(ids) for _, n_tokens, ids in packed)
    assert curve_keys == sorted(curve_keys)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    docs = documents(
        spark, [generate_text(i, 400, ["en", "de", "ru"][i % 3]) for i in range(90)]
    )
    columns = ["sequence_id", "offset", "doc_id"]
    packed = collect_tuples(pack_documents(docs), *columns)
    assert sum(a[2] % 3 != b[2] % 3 for a, b in pairwise(packed)) <= 15
    assert collect_tuples(pack_documents(docs.repartition(5)), *columns) == packed


def test_sequences_are_padded_and_record_document_boundaries(spark):
    pieces = pack_documents(documents(spark, ["a a", "a a"]), PackingConfig(length=4))
    sequences = sorted(assemble_sequences(pieces, length=4, pad_id=7).collect())
    decoded = [
        (np.frombuffer(ids, ID_TYPE).tolist(), *rest) for _, ids, *rest in sequences
    ]
    assert decoded == [([320, 320, 2, 320], 4, [0, 3]), ([320, 2, 7, 7], 2, [0])]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
