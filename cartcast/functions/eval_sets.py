"""Predicates on ``eval_set``. Matching is exact: ``'PRIOR'`` and ``'prior '`` match nothing."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_prior() -> Column:
    """Match historical orders, which are used to compute features."""
    return col("eval_set") == "prior"


def is_train() -> Column:
    """Match held-out orders whose basket is known."""
    return col("eval_set") == "train"


def is_test() -> Column:
    """Match held-out orders whose basket is to be predicted."""
    return col("eval_set") == "test"


def is_held_out() -> Column:
    return col("eval_set").isin("train", "test")
