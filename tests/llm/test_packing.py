import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartcast.llm import queries
from cartcast.llm.packing import (
    solve_subset_sum,
    pack_documents,
    build_padded_sequences,
    plan_sequences,
)
from cartcast.llm.tokenizing import TextEncoder
from cartcast.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_small_sample_dir,
    read_sorted_table,
    with_conflicting_columns,
)
from tests.sessions import to_sorted_pandas


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_ids(
    texts: list[str | None], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous_offsets(pieces, group_col: str, offset_col: str) -> None:
    pieces = pieces.sort_values([group_col, offset_col])
    assert all(
        pieces.groupby(group_col).length.cumsum() - pieces.length == pieces[offset_col]
    )


@given(st.lists(st.integers(1, 40), max_size=14), st.integers(0, 100))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    counts, reachable = Counter(lengths), {0}
    for length in lengths:
        reachable |= {
            total + length for total in reachable if total + length <= capacity
        }
    selected = solve_subset_sum(sorted(counts), counts, capacity)
    assert selected <= counts and sum(selected.elements()) == max(reachable)


def test_minimum_slack_fills_bins_that_greedy_packing_cannot():
    sequences = plan_sequences([5, 4, 4, 3, 2, 2], capacity=10, max_slack=10)
    lengths = [sorted(piece.length for piece in sequence) for sequence in sequences]
    assert lengths == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 70), max_size=30), st.integers(0, 3))
def test_plan_packs_each_token_once_with_bounded_slack(doc_tokens, max_slack):
    sequences = plan_sequences(doc_tokens, 32, max_slack)
    pieces = [piece for sequence in sequences for piece in sequence]
    actual = [
        (doc, start + offset)
        for doc, start, length in pieces
        for offset in range(length)
    ]
    expected = [
        (doc, position)
        for doc, count in enumerate(doc_tokens)
        for position in range(count)
    ]
    assert sorted(actual) == expected
    slacks = [32 - sum(piece.length for piece in sequence) for sequence in sequences]
    assert (
        min(slacks, default=0) >= 0 and sum(slack > max_slack for slack in slacks) <= 1
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(0)
    encoder = TextEncoder(get_tokenizer_path(name), remembered_bytes=30_000)
    fragments = [*"ΣσİaB1'.́  \x85\x1c  \n\x0b", "'s", "<|endoftext|>", "the"]
    for _ in range(6):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=40)) for _ in range(30)),
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids.tolist() for ids in np.split(token_ids, offsets[1:-1])
        ] == compute_expected_token_ids(texts, name)


def test_pieces_and_sequences_preserve_all_rows_with_heavily_duplicated_document(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randrange(90)) for _ in range(400)),
    ]
    doc_ids = [None, None, *range(len(texts) - 2), *[7] * 200]
    texts += [generate_text(rng, 45)] * 200
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "length"
    )
    packed_df = pack_documents(docs, get_tokenizer_path(), 256, 2, pool_bytes=40_000)
    materialized_df = materialize(packed_df, "pieces")
    pieces = to_sorted_pandas(materialized_df, "row_id", "start").fillna({"doc_id": -1})
    assert_contiguous_offsets(pieces, "row_id", "start")
    assert_contiguous_offsets(pieces, "sequence_id", "offset")
    reassembled = pieces.groupby("row_id").agg({"doc_id": "first", "ids": b"".join})
    expected_bytes = [
        np.array([*token_ids, 2], "<u4").tobytes()
        for token_ids in compute_expected_token_ids(texts)
    ]
    assert Counter(zip(reassembled.doc_id, reassembled.ids)) == Counter(
        zip([-1, -1, *doc_ids[2:]], expected_bytes)
    )
    assert len(set(pieces.row_id[pieces.doc_id == 7] // 2**32)) > 4

    sequences = to_sorted_pandas(
        build_padded_sequences(materialized_df, 256, pad_id=1), "sequence_id"
    )
    unpadded = pieces.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    assert sequences.ids.tolist() == [
        (ids + b"\1\0\0\0" * 256)[:1024] for ids in unpadded
    ]
    assert pieces.length.sum() > 0.98 * 256 * len(sequences)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(), 16, 2
        ).collect()
        == []
    )


def test_query_checksums_match_reference_token_ids(spark):
    docs = read_sorted_table(get_small_sample_dir(), "documents")
    token_ids_by_doc = dict(
        zip(
            docs["doc_id"].to_pylist(),
            compute_expected_token_ids(docs["text"].to_pylist()),
        )
    )
    pieces = to_sorted_pandas(queries.packed_pieces(spark, get_small_sample_dir()))
    for piece in pieces.itertuples():
        token_ids = np.array([*token_ids_by_doc[piece.doc_id], 2], "<u4")
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
    assert pieces.length.sum() == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )
    assert pieces.sequence_id.nunique() <= pieces.length.sum() // 4096 + 2
