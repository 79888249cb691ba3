import numpy as np
import pytest

from cartcast.insights import habits, sql
from tests.made_up import make_order_lines, make_order_row, write_tables
from tests.sessions import to_sorted_pandas, to_sorted_tuples

MILK, TEA, JAM = 1, 2, 3


@pytest.fixture(scope="module")
def one_shopper(tmp_path_factory):
    """Write tables for one user with six orders on days 0, 1, 3, 6, 10 and 15.

    Order numbers are non-consecutive, and the third order has no order lines.
    """
    baskets = [(MILK, TEA, MILK), (MILK, JAM), (), (MILK, TEA), (MILK,), (MILK,)]
    return write_tables(
        tmp_path_factory.mktemp("shopper"),
        user_orders=[make_order_row(i, 1, 2 * i + 1, float(i)) for i in range(6)],
        order_products_prior=[
            line for id_ in range(6) for line in make_order_lines(id_, *baskets[id_])
        ],
        products=[(product_id, None, 1, 1) for product_id in (MILK, TEA, JAM)],
    )


def test_streak_breaks_on_empty_order_but_not_on_order_number_gap(spark, one_shopper):
    streaks_df = habits.purchase_streaks(spark, one_shopper).drop("user_id")
    assert to_sorted_tuples(streaks_df) == [
        (MILK, 2, 3, 3, 0),
        (TEA, 2, 1, 0, 2),
        (JAM, 1, 1, 0, 4),
    ]


def test_interval_percentiles_are_observed_values(spark, one_shopper):
    intervals_df = habits.repurchase_intervals(spark, one_shopper)
    assert to_sorted_tuples(intervals_df) == [
        (MILK, 4, 1, 3.75, 4.0, 5.0),
        (TEA, 1, 1, 6.0, 6.0, 6.0),
    ]


def test_product_without_repurchase_is_censored_at_end_of_history(spark, one_shopper):
    curve = to_sorted_pandas(
        habits.repurchase_survival(spark, one_shopper), "orders_waited"
    )
    counts = curve[["orders_waited", "at_risk", "repurchased"]]
    assert counts.values.tolist() == [[1, 3, 1], [3, 2, 1], [4, 1, 0]]
    assert curve.survival.tolist() == pytest.approx([2 / 3, 1 / 3, 1 / 3])


def test_reminders_include_only_regularly_purchased_products(spark, one_shopper):
    reminders_df = habits.reorder_reminders(spark, one_shopper)
    assert to_sorted_tuples(reminders_df) == [(1, MILK, 5, 3.75, 3.75, "upcoming")]
