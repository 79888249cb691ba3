"""Chronological purchase sequences per user and product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartcast.features.orders import build_prior_timeline
from cartcast.features.purchases import (
    get_distinct_basket_products,
    get_prior_purchases,
)
from cartcast.operators.sequences import (
    SLICE_COL,
    materialize_if_sliced,
    with_group_totals,
    with_running_totals,
)

USER_PRODUCT_KEYS = ("user_id", "product_id")
PURCHASE_SORT_KEYS = ("history_position",)


def build_purchase_timeline(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Return one row per prior order and product, with the order's timeline position and day.

    ``last_position`` is the ``history_position`` of the user's last prior order.
    """
    timeline = with_group_totals(
        build_prior_timeline(orders), ["user_id"], {"last_position": lit(1)}
    )
    purchases = get_prior_purchases(
        timeline, get_distinct_basket_products(prior_lines)
    ).select(
        *USER_PRODUCT_KEYS,
        SLICE_COL,
        "history_position",
        "last_position",
        "days_since_first_order"
    )
    return materialize_if_sliced(purchases, "dated-purchases")


def with_purchase_number(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_no``, the 1-based purchase sequence number within each user-product pair."""
    return with_running_totals(
        purchases, USER_PRODUCT_KEYS, PURCHASE_SORT_KEYS, {"purchase_no": lit(1)}
    )
