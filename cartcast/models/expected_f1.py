"""Choose the size of each predicted basket to maximize expected F1.

If candidates are bought independently with probabilities p, predicting the top k gives

    E[F1] = 2 * sum over i <= k of  p_i * E[1 / (k + 1 + number of other candidates bought)].

Writing 1/m as the integral of exp(-m x) over x > 0 turns that expectation into a product over the
candidates. Integrating on a fixed grid of x then evaluates every k in time linear in the number of
candidates, whereas the usual dynamic programme is quadratic. The quadrature error is below 1e-9.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)

from cartcast.features.candidates import materialize_model_rows
from cartcast.functions.eval_sets import is_test
from cartcast.functions.id_lists import id_list
from cartcast.models.baseline import PURCHASE_RATE, baseline_candidates
from cartcast.models.published import PublishedModel
from cartcast.models.reorder_model import fit_final_model
from cartcast.operators.shipping import register_pickle_by_value
from cartcast.settings import task_count
from cartcast.sources.tables import Tables

register_pickle_by_value(__name__)

# Trapezoidal rule grid in log x, wide enough for baskets of a million products.
_GRID_STEP = 0.375
_GRID = np.exp(np.arange(-36.0, 3.5, _GRID_STEP))
_DECAY = np.exp(-_GRID)


def _size_weights(max_size: int) -> np.ndarray:
    """Return quadrature weights shared by all orders, by basket size (from 1) and grid point."""
    return 2 * _GRID_STEP * _GRID * np.exp(-np.outer(np.arange(2, max_size + 2), _GRID))


def expected_f1_by_size(
    probs: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the expected F1 of predicting the first 0, 1, ..., n candidates."""
    weights = _size_weights(len(probs)) if weights is None else weights[: len(probs)]
    miss_probs = 1 - probs
    factors = miss_probs[:, None] + probs[:, None] * _DECAY
    cumulative_hits = (probs[:, None] / factors).cumsum(axis=0)
    return np.append(
        miss_probs.prod(),
        np.einsum("kx,x", cumulative_hits * weights, factors.prod(axis=0)),
    )


def _find_best_sizes(ranked_chances: pd.Series) -> pd.DataFrame:
    weights = _size_weights(max(map(len, ranked_chances), default=0))
    scores = [expected_f1_by_size(probs, weights) for probs in ranked_chances]
    best = [(min(f1_by_size.max(), 1.0), f1_by_size.argmax()) for f1_by_size in scores]
    return pd.DataFrame(best, columns=["expected_f1", "basket_size"])


def select_best_baskets(candidates: DataFrame, probability_col: str) -> DataFrame:
    """Select each order's top k candidates, choosing k to maximize expected F1.

    An order's candidates are distinct products, so the catalogue size bounds the collected array.
    """
    entry = struct(
        (-least(col(probability_col), lit(1.0))).alias("rank_key"), "product_id"
    )
    # The search costs far more per byte than a scan, so Spark must not coalesce partitions by size.
    partitioned_df = candidates.repartition(
        task_count(candidates.sparkSession), "order_id"
    )
    ranked_df = partitioned_df.groupBy("order_id").agg(
        sort_array(collect_list(entry)).alias("ranked")
    )
    best_sizes_udf = pandas_udf(_find_best_sizes, "expected_f1 double, basket_size int")
    probs = transform("ranked.rank_key", lambda key: -key)
    return ranked_df.withColumn("best", best_sizes_udf(probs)).select(
        "order_id",
        size("ranked").cast("long").alias("candidates"),
        "best.*",
        id_list(F.slice("ranked.product_id", 1, "best.basket_size")).alias("products"),
    )


def expected_f1_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the F1-optimal basket for each test order, using purchase rates as probabilities."""
    test_df = baseline_candidates(Tables(spark, data_dir)).where(is_test())
    return select_best_baskets(test_df, PURCHASE_RATE)


def model_expected_f1_baskets(
    spark: SparkSession, data_dir: str, *, run_dir: str | None = None
) -> DataFrame:
    """Select the F1-optimal basket for each test order, using the reorder model's probabilities.

    Loads the model published in ``run_dir`` if given; otherwise fits one with default parameters.
    """
    df = materialize_model_rows(Tables(spark, data_dir))
    model = (
        PublishedModel.load(spark, run_dir).model if run_dir else fit_final_model(df)
    )
    return select_best_baskets(model.score(df.where(is_test())), "probability")
