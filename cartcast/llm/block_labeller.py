"""A bidirectional LSTM that classifies blocks as content or boilerplate (Leonhardt et al., 2020).

Each block is represented by the sum of its tag path embeddings, a hashed bag of words and a few
shape features. A forward and a backward pass over the blocks give each prediction the context of
the whole page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa

from cartcast.llm.arrays import lengths_to_bounds, sequence_indices, sum_per_sequence
from cartcast.llm.html_blocks import Block
from cartcast.llm.lstm import LstmPass
from cartcast.llm.page_examples import PageExample
from cartcast.llm.text import TextBatch
from cartcast.llm.training import Adam, Parameters, sigmoid

PATH_BUCKETS = 1 << 15
PATH_DIMENSIONS = 8
WORD_BUCKETS = 32
UNITS = 16

_NUM_SHAPE_FEATURES = 5
_INPUT_DIMENSIONS = PATH_DIMENSIONS + WORD_BUCKETS + _NUM_SHAPE_FEATURES
_EPOCHS, _BATCH_PAGES, _RATE = 6, 48, 0.02


class PageVectors(NamedTuple):
    """Block features for a batch of pages. Blocks with the same tag path share one path entry."""

    bounds: np.ndarray
    path_of_block: np.ndarray
    path_buckets: np.ndarray
    path_bounds: np.ndarray
    contents: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> Self:
        blocks = [block for page in pages for block in page]
        paths = {}
        path_of_block = [
            paths.setdefault((block.tag, block.path), len(paths)) for block in blocks
        ]
        path_tokens = [[f">{tag}", *sorted(path)] for tag, path in paths]
        buckets = [
            crc32(token.encode()) % PATH_BUCKETS
            for path in path_tokens
            for token in path
        ]

        texts = pa.array([block.text for block in blocks], pa.large_string())
        words = TextBatch.of(texts).lower().words()
        word_counts = np.diff(words.bounds)
        bins = sequence_indices(words.bounds) * WORD_BUCKETS + (
            words.hashes() % WORD_BUCKETS
        ).astype(int)
        term_freqs = np.bincount(bins, minlength=len(blocks) * WORD_BUCKETS).reshape(
            -1, WORD_BUCKETS
        )
        shape_features = (
            np.ones(len(blocks)),
            np.tanh(np.log1p(word_counts) / 4),
            [block.link_share for block in blocks],
            [block.text[-1] in ".?!" for block in blocks],
            ["©" in block.text for block in blocks],
        )
        return cls(
            lengths_to_bounds([len(page) for page in pages]),
            np.array(path_of_block, np.int64),
            np.array(buckets, np.int64),
            lengths_to_bounds([len(path) for path in path_tokens]),
            np.column_stack(
                (term_freqs / (word_counts[:, None] + 8), *shape_features)
            ).astype(np.float32),
        )


@dataclass(frozen=True)
class BlockLabeller:
    weights: Parameters

    @classmethod
    def fit(cls, examples: Sequence[PageExample], seed: int = 0) -> Self:
        """Train on labelled pages. With no examples, the model labels every block as content."""
        rng = np.random.default_rng(seed)
        weights = {
            "paths": np.zeros((PATH_BUCKETS, PATH_DIMENSIONS)),
            "input": rng.normal(0, 0.2, (2, _INPUT_DIMENSIONS, 4 * UNITS)),
            "recurrent": rng.normal(0, 0.05, (2, UNITS, 4 * UNITS)),
            "output": np.zeros((2, UNITS)),
        }
        model = cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )
        shuffled = [
            examples[i] for i in rng.permutation(len(examples)) if examples[i].blocks
        ]
        batches = []
        for start in range(0, len(shuffled), _BATCH_PAGES):
            pages, labels = zip(*shuffled[start : start + _BATCH_PAGES])
            batches.append(
                (PageVectors.of(pages), np.concatenate(labels).astype(np.float32))
            )
        optimizer = Adam(model.weights, _RATE)
        for _ in range(_EPOCHS):
            for batch_index in rng.permutation(len(batches)):
                optimizer.step(model.gradients(*batches[batch_index]))
        return model

    def chances(self, pages: PageVectors) -> np.ndarray:
        """Return the probability that each block is content."""
        return self._forward(pages)[0]

    def gradients(self, pages: PageVectors, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the mean log loss over the blocks."""
        probs, inputs, passes = self._forward(pages)
        d_logits = (probs - labels) / len(labels)
        output_weights = self.weights["output"]
        d_gates, d_recurrent = zip(
            *(
                lstm.gradients(np.outer(d_logits, w_out))
                for lstm, w_out in zip(passes, output_weights)
            )
        )
        d_inputs = sum(
            grad @ w_in.T for grad, w_in in zip(d_gates, self.weights["input"])
        )
        d_paths = np.zeros(
            (len(pages.path_bounds) - 1, PATH_DIMENSIONS), d_inputs.dtype
        )
        np.add.at(d_paths, pages.path_of_block, d_inputs[:, :PATH_DIMENSIONS])
        d_embeddings = np.zeros_like(self.weights["paths"])
        np.add.at(
            d_embeddings,
            pages.path_buckets,
            d_paths[sequence_indices(pages.path_bounds)],
        )
        return {
            "paths": d_embeddings,
            "input": np.stack([inputs.T @ grad for grad in d_gates]),
            "recurrent": np.stack(d_recurrent),
            "output": np.stack([d_logits @ lstm.outputs for lstm in passes]),
        }

    def _forward(
        self, pages: PageVectors
    ) -> tuple[np.ndarray, np.ndarray, list[LstmPass]]:
        embeddings = self.weights["paths"]
        paths = sum_per_sequence(
            embeddings[pages.path_buckets], pages.path_bounds, embeddings.dtype
        )
        inputs = np.hstack((paths[pages.path_of_block], pages.contents))
        directions = zip(
            self.weights["input"], self.weights["recurrent"], (False, True)
        )
        passes = [
            LstmPass.run(inputs @ w_in, w_recurrent, pages.bounds, backward)
            for w_in, w_recurrent, backward in directions
        ]
        logits = sum(
            lstm.outputs @ w_out for lstm, w_out in zip(passes, self.weights["output"])
        )
        return sigmoid(logits), inputs, passes
