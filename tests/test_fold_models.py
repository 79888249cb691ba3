"""Tests for cross-validation fold models fitted on large training sets."""

import numpy as np
import pytest
from cartcast.models import boosting
from cartcast.models.reorder_model import TreeParameters
from cartcast.models.splits import user_fold


@pytest.mark.parametrize("depth", [0, 1, 9])
def test_updates_margins_without_per_leaf_row_lookup(monkeypatch, depth):
    bins = np.random.default_rng(0).integers(0, 2, (9, 1001), np.int8)
    paths = [
        tuple((feature, 0, leaf >> feature & 1) for feature in range(depth))
        for leaf in range(2**depth)
    ]
    leaf_outputs = [(path, float(leaf)) for leaf, path in enumerate(paths)]
    monkeypatch.setattr(
        boosting._NodeRowIndex, "of", lambda *_: pytest.fail("A leaf was searched.")
    )
    *_, margins = boosting._update_margins(
        [(0, leaf_outputs)], (bins, bins[0], np.full((1, 1001), 0.5))
    )
    assert margins[0].tolist() == (2 ** np.arange(depth) @ bins[:depth] + 0.5).tolist()
