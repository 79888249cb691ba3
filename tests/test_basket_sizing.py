"""Tests for batched basket size selection."""

from unittest.mock import patch

import numpy as np
import pandas as pd

from cartcast.models import expected_f1


def test_exponentials_are_computed_once_per_batch():
    rng = np.random.default_rng(0)
    batch = pd.Series([np.sort(rng.random(size))[::-1] for size in (1, 40, 3, 200, 7)])
    unbatched_scores = [
        expected_f1.expected_f1_by_size(probabilities) for probabilities in batch
    ]
    with patch.object(np, "exp", wraps=np.exp) as exp_spy:
        actual = expected_f1._find_best_sizes(batch)
    assert exp_spy.call_count == 1
    assert actual.basket_size.tolist() == [
        scores.argmax() for scores in unbatched_scores
    ]
    np.testing.assert_allclose(
        actual.expected_f1, [scores.max() for scores in unbatched_scores], rtol=1e-12
    )
