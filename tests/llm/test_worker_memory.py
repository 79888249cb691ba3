"""Tests for the memory usage of text operators in Python workers."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa

from cartcast.llm.text import iter_chunks
from cartcast.llm.tokenizing import TextEncoder
from tests.llm.test_packing import compute_expected_token_ids, get_tokenizer_path


def test_encoding_peak_traced_memory_stays_below_input_size():
    text = "the quick brown fox " * 100
    encoder = TextEncoder(get_tokenizer_path())
    texts = pa.array([text] * 3000)
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        token_ids, _ = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < texts.nbytes
    assert token_ids.tolist() == compute_expected_token_ids([text])[0] * len(texts)


def test_iter_chunks_releases_unused_arrow_memory_after_last_chunk():
    batches = [pa.record_batch({"text": ["one", "two"]})] * 2
    with patch.object(pa, "default_memory_pool") as mock_memory_pool:
        assert sum(map(len, iter_chunks(batches))) == 4
    mock_memory_pool().release_unused.assert_called_once()
