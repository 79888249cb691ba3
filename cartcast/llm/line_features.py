"""Per-text counts and per-line classifier features for a batch of texts."""

import numpy as np
import pyarrow as pa

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    flag_run_starts,
    count_per_sequence,
    interval_mask,
    sequence_indices,
    concat_ranges,
    mix_bits,
    sum_per_sequence,
    window_hashes,
)
from cartcast.llm.text import TextBatch, binary_array, in_range

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_SHARES = (0.02, 0.1, 0.25, 0.5, 0.75)
_FLAG = (1,)
# Each line metric is bucketed into one categorical feature using these bin edges.
_BIN_EDGES = {
    "words": (2, 4, 8, 16, 32, 64, 128, 256),
    "word_length": (3, 4, 5, 6, 7, 8, 10, 14),
    "symbols_per_word": _SHARES,
    "exclamations_per_word": _SHARES,
    "capital_share": _SHARES,
    "digit_share": _SHARES,
    "repeated_share": _SHARES,
    "stutter_share": _SHARES,
    "ends_a_sentence": _FLAG,
    "is_duplicate": _FLAG,
    "is_stock": _FLAG,
    "is_first": _FLAG,
    "is_last": _FLAG,
}
*_FIRST_FEATURES, FEATURE_COUNT = lengths_to_bounds(
    [len(edges) + 1 for edges in _BIN_EDGES.values()]
).tolist()


class Lines:
    """The non-blank lines in a batch of texts. ``bounds`` delimits each text's lines."""

    def __init__(self, column: pa.Array):
        self.texts = texts = TextBatch.of(column)
        self.words = words = texts.words()
        is_newline = texts.data == ord("\n")
        line_offsets = np.union1d(texts.bounds, np.flatnonzero(is_newline) + 1)
        word_offsets = np.searchsorted(words.starts, line_offsets)
        nonblank = np.flatnonzero(np.diff(word_offsets))
        self.starts = line_offsets[nonblank]
        self.ends = line_offsets[nonblank + 1]
        self.word_bounds = np.append(word_offsets[nonblank], len(words.starts))
        self.bounds = np.searchsorted(self.starts, texts.bounds)

        newlines_before = lengths_to_bounds(
            count_per_sequence(is_newline, line_offsets)
        )
        stripped_lines = binary_array(
            texts.data[~is_newline], line_offsets - newlines_before
        )
        codes = stripped_lines.dictionary_encode().indices.to_numpy()[nonblank]
        _, first_indices = np.unique(
            sequence_indices(self.bounds) * len(line_offsets) + codes, return_index=True
        )
        self.is_duplicate = np.ones(len(nonblank), bool)
        self.is_duplicate[first_indices] = False

        self._word_hashes = words.hashes()
        self.word_is_repeated = self._in_repeated_windows()
        positions = concat_ranges(0, self.word_counts).view(np.uint64)
        positional_hashes = mix_bits(self._word_hashes + positions * GOLDEN_RATIO_64)
        self.hashes = sum_per_sequence(positional_hashes, self.word_bounds, np.uint64)

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    def text_counts(self) -> dict[str, np.ndarray]:
        data, bounds = self.texts
        word_bytes = sum_per_sequence(
            self.words.ends - self.words.starts, self.words.bounds
        )
        return {
            "n_words": np.diff(self.words.bounds),
            "word_chars": word_bytes - count_per_sequence(data & 0xC0 == 0x80, bounds),
            "n_symbols": count_per_sequence(_matches_any_char(data, SYMBOLS), bounds),
            "n_dup_lines": count_per_sequence(self.is_duplicate, self.bounds),
            "n_repeat_words": count_per_sequence(
                self.word_is_repeated, self.words.bounds
            ),
        }

    def features(self, is_frequent: np.ndarray) -> np.ndarray:
        """Return one row of feature indices per line. ``is_frequent`` flags widely used lines."""
        data, n_words = self.texts.data, self.word_counts
        byte_bounds = np.append(self.starts, len(data))
        word_bytes = sum_per_sequence(
            self.words.ends - self.words.starts, self.word_bounds
        )
        is_first = flag_run_starts(sequence_indices(self.bounds))
        metrics = {
            "words": n_words,
            "word_length": word_bytes / n_words,
            "symbols_per_word": count_per_sequence(
                _matches_any_char(data, SYMBOLS), byte_bounds
            )
            / n_words,
            "exclamations_per_word": count_per_sequence(data == ord("!"), byte_bounds)
            / n_words,
            "capital_share": count_per_sequence(in_range(data, "A", "Z"), byte_bounds)
            / word_bytes,
            "digit_share": count_per_sequence(in_range(data, "0", "9"), byte_bounds)
            / word_bytes,
            "repeated_share": count_per_sequence(
                self.word_is_repeated, self.word_bounds
            )
            / n_words,
            "stutter_share": count_per_sequence(
                ~flag_run_starts(self._word_hashes), self.word_bounds
            )
            / n_words,
            "ends_a_sentence": _matches_any_char(
                data[self.words.ends[self.word_bounds[1:] - 1] - 1], b".?!"
            ),
            "is_duplicate": self.is_duplicate,
            "is_stock": is_frequent,
            "is_first": is_first,
            "is_last": np.roll(is_first, -1),
        }
        bin_indices = [
            np.digitize(metrics[name], edges) for name, edges in _BIN_EDGES.items()
        ]
        return np.column_stack(bin_indices) + _FIRST_FEATURES

    def _in_repeated_windows(self) -> np.ndarray:
        counts = np.maximum(np.diff(self.words.bounds) - REPEAT_WINDOW + 1, 0)
        starts = concat_ranges(self.words.bounds[:-1], counts)
        keys = window_hashes(self._word_hashes, REPEAT_WINDOW)[starts]
        keys += (
            sequence_indices(lengths_to_bounds(counts)).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        order = np.argsort(keys)
        is_run_start = flag_run_starts(keys[order])
        repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
        return interval_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(self._word_hashes)
        )


def _matches_any_char(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask
