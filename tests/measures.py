"""NumPy reference implementations of the metrics that the jobs compute on Spark."""

import numpy as np
import pandas as pd


def auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute the area under the ROC curve using the rank-sum identity."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def sample_bootstrap_weights(df: pd.DataFrame, num_resamples: int = 4000) -> np.ndarray:
    """Return the number of times each user is drawn in each bootstrap resample."""
    num_users = df.user_id.nunique()
    return np.random.default_rng(0).multinomial(
        num_users, np.full(num_users, 1 / num_users), num_resamples
    )


def compute_pooled_f1(
    df: pd.DataFrame,
    is_selected: pd.Series,
    reorder_share: float,
    weights: np.ndarray | None = None,
) -> np.ndarray | float:
    """Compute the pooled F1 of the selected train rows, or one F1 per row of user weights if given."""
    counts = {
        "selected": is_selected,
        "hits": is_selected * df.reordered,
        "bought": df.reordered,
    }
    per_user = pd.DataFrame(counts).astype(float).groupby(df.user_id).sum().to_numpy()
    selected, true_positives, positives = (
        per_user.sum(axis=0) if weights is None else (weights @ per_user).T
    )
    return 2 * true_positives / (selected + positives / reorder_share)


def build_baskets_from_scores(
    scores: pd.DataFrame, cutoff: int
) -> dict[int, str | None]:
    """Map each order to its products with probability at or above the cutoff, in prediction file format."""
    selected = scores[scores.probability >= cutoff / 100].sort_values("product_id")
    baskets = selected.groupby("order_id").product_id.agg(
        lambda ids: " ".join(map(str, ids))
    )
    return {order_id: baskets.get(order_id) for order_id in scores.order_id.unique()}
