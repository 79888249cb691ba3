"""Tests comparing product vectors fitted on large rating sets with MLlib's ALS."""

from unittest.mock import patch

import numpy as np
from pyspark.ml.recommendation import ALS

from cartcast.affinity.substitutes import fit_product_vectors
from cartcast.settings import CACHED_FIT_ROWS
from tests.sessions import to_sorted_pandas


def test_large_input_vectors_match_mllib_without_running_mllib_iterations(
    spark, configure
):
    count_exprs = "1 + id % 7 AS weight", "30 AS src_baskets", "30 AS dst_baskets"
    pairs_df = spark.range(0, 1600, 3).selectExpr(
        "id div 40 AS src", "id % 40 AS dst", *count_exprs
    )

    def fit_vectors():
        vectors_df = fit_product_vectors(
            pairs_df.where("src < dst"), 500, dimensions=4, iterations=3, blocks=2
        )
        return np.stack(to_sorted_pandas(vectors_df, "product_id").vector)

    expected = fit_vectors()
    configure({CACHED_FIT_ROWS.key: 0})
    with patch.object(ALS, "fit", autospec=True, side_effect=ALS.fit) as fit_spy:
        np.testing.assert_allclose(fit_vectors(), expected, atol=1e-4)
    assert [call.args[0].getMaxIter() for call in fit_spy.mock_calls] == [0]
