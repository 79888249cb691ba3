"""Token ids for batches of texts, from a tokenizer file of the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartcast.llm.arrays import lengths_to_bounds
from cartcast.llm.memory import release_freed_memory
from cartcast.llm.text import TextBatch, text_slices

MAX_CACHE_BYTES = 64 << 20

# Words that a tokenizer which looks across white space would encode differently one by one.
_PROBE_TEXT = "The  cat's\tnaïve\n\nplan: 12 345 go\r\nGO , end. "


class TextEncoder:
    """Encodes texts without special tokens. Broadcast it, so that each worker keeps its own.

    If the tokenizer drops white space and no token spans it, a text's ids are those of its words.
    Each distinct word is then tokenized once and remembered, up to ``remembered_bytes``.
    """

    def __init__(self, tokenizer_path: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._remembered_bytes = remembered_bytes
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text's. A null text has none."""
        by_word, whole = (
            self._tokenize(pa.array(probe))
            for probe in (_PROBE_TEXT.split(), [_PROBE_TEXT])
        )
        if by_word.values != whole.values:
            encoded = self._tokenize(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        # Finding words takes many times a text's size in memory, so it is done chunk by chunk.
        by_chunk = [pa.array([], pa.binary()).dictionary_encode()]
        counts = []
        for part in text_slices(texts):
            words = TextBatch.of(texts[part]).words()
            by_chunk.append(words.strings().dictionary_encode())
            counts.extend(np.diff(words.bounds).tolist())
        coded = pa.concat_arrays(by_chunk)
        encoded = self._look_up(coded.dictionary).take(coded.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[lengths_to_bounds(counts)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > self._remembered_bytes:
            self._forget()
        asked_as = pc.index_in(self._words, value_set=distinct_words)
        places = np.full(len(distinct_words), -1)
        places[asked_as.drop_null().to_numpy()] = pc.indices_nonzero(
            asked_as.is_valid()
        ).to_numpy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        new_words = distinct_words.take(new)
        release_freed_memory()
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._tokenize(new_words)]),
        )
        return self._ids.take(places)

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        if self._tokenizer is None:
            # A task has one core. Each further thread would only keep memory of its own.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            release_freed_memory()
        ids, lengths = [np.zeros(0, np.uint32)], []
        for part in text_slices(texts, 1 << 15):
            raw = texts[part].cast(pa.large_binary()).to_pylist()
            strings = [text.decode(errors="replace") for text in raw]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, lists))
            ids.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            lengths_to_bounds(lengths), np.concatenate(ids)
        )
