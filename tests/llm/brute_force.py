"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np

_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeat_masks(
    sequences: Sequence[bytes | tuple], window_size: int
) -> list[np.ndarray]:
    """Return a mask per sequence marking positions in any window that occurs more than once."""

    def iter_windows(sequence):
        return (
            sequence[start : start + window_size]
            for start in range(len(sequence) - window_size + 1)
        )

    counts = Counter(
        window for sequence in sequences for window in iter_windows(sequence)
    )
    masks = [np.zeros(len(sequence), bool) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, window in enumerate(iter_windows(sequence)):
            if counts[window] > 1:
                mask[start : start + window_size] = True
    return masks


def shingles_of(text: str | None, length: int = 5) -> set[tuple]:
    words = words_of((text or "").translate(_LOWERCASE_TABLE))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def find_similar_pairs(
    sets: Sequence[set], threshold_percent: int
) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for set_id, members in enumerate(sets):
        for member in members:
            inverted_index[member].append(set_id)
    overlaps = Counter(
        pair for set_ids in inverted_index.values() for pair in combinations(set_ids, 2)
    )
    return [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def assert_gradients_match(
    loss_fn: Callable[[], float], weights: dict, gradients: dict
) -> None:
    """Check the largest-magnitude entries of each gradient against finite differences."""
    for name, gradient in gradients.items():
        values = weights[name].reshape(-1)
        for index in np.argsort(-np.abs(gradient), axis=None)[:12]:
            values[index] += 1e-5
            loss_plus = loss_fn()
            values[index] -= 2e-5
            loss_minus = loss_fn()
            values[index] += 1e-5
            np.testing.assert_allclose(
                gradient.flat[index], (loss_plus - loss_minus) / 2e-5, 1e-3, 1e-7
            )
