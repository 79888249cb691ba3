"""Build the model table as of an earlier order in each user's history.

Each user has one held-out order, and only train users have labels. Holding out an earlier prior
order instead gives labelled candidates for every user with enough history, test users included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from cartcast.features.candidates import build_features, get_held_out_orders
from cartcast.features.orders import HISTORY_SORT_KEYS
from cartcast.functions.eval_sets import is_prior
from cartcast.operators.joins import distinct_join_keys
from cartcast.operators.top_k import top_k
from cartcast.sources.tables import Tables, write_table
from cartcast.workspace import materialize, output_folder, scratch_scope

REWOUND_MODEL_TABLE = "rewound_model_table"


def build_rewound_train_rows(
    orders: DataFrame, prior_lines: DataFrame, products: DataFrame, steps: int = 1
) -> DataFrame:
    """Build training rows by holding out each user's ``steps``-th most recent prior order.

    The last ``steps`` prior orders of all users are excluded from the features to prevent leakage.
    """
    prior_orders = orders.filter(is_prior())
    latest_first = [desc(name) for name in HISTORY_SORT_KEYS]
    excluded_orders = materialize(
        top_k(prior_orders, ["user_id"], latest_first, steps), "undone-orders"
    )
    held_out = excluded_orders.filter(col("rank") == steps).withColumn(
        "eval_set", lit("train")
    )
    held_out_lines = prior_lines.join(
        distinct_join_keys(held_out, ["order_id"]), "order_id", "left_semi"
    )
    history_orders = prior_orders.join(excluded_orders, "order_id", "left_anti")
    labelled_orders = get_held_out_orders(held_out, held_out_lines, products)
    return build_features(
        history_orders, prior_lines, products, labelled_orders
    ).model_rows


def rewound_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a second model table that holds out each user's last prior order."""
    tables = Tables(spark, data_dir)
    with scratch_scope(spark):
        train_rows = build_rewound_train_rows(
            tables.orders, tables.prior_lines, tables.products
        )
        return write_table(
            train_rows, output_folder(spark, output_dir), REWOUND_MODEL_TABLE
        )
