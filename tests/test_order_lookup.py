import pytest

from cartcast.settings import BUCKET_ROWS
from cartcast.sources.literals import literal_df
from cartcast.sources.schemas import ORDERS, PRIOR_LINES, SCHEMAS
from cartcast.sources.tables import Tables, write_table
from cartcast.streaming import counts, sql
from cartcast.streaming.order_lookup import OrderLookup
from cartcast.streaming.runner import Pace
from tests.comparing import assert_matches_sql
from tests.made_up import (
    append_parquet_file,
    generate_dirty_dataset,
    make_order_row,
    write_tables,
)
from tests.sessions import to_sorted_tuples


def test_subsequent_batches_prune_buckets_and_reflect_order_updates(
    spark, configure, tmp_path
):
    configure({BUCKET_ROWS.key: 100})
    input_dir = tmp_path / "100% a+b"
    append_parquet_file(
        input_dir, ORDERS, [make_order_row(i, 7, i) for i in range(1000)]
    )
    lookup = OrderLookup(Tables(spark, str(input_dir)))
    lines_df = literal_df(spark, zip((5, 5, 2000)), "order_id long")

    def get_order_users() -> list[tuple]:
        return to_sorted_tuples(
            lookup.orders_for(lines_df).select("order_id", "user_id")
        )

    assert get_order_users() == get_order_users() == [(5, 7)]
    files = lookup.orders_for(lines_df).inputFiles()
    assert (
        all("bucket=" in file for file in files)
        and spark.read.parquet(*files).count() < 200
    )

    append_parquet_file(
        input_dir, ORDERS, [make_order_row(2000, 8, 1), make_order_row(5, 9, 1)]
    )
    assert get_order_users() == [(5, 7), (5, 9), (2000, 8)]
    write_table(
        literal_df(spark, [make_order_row(5, 3, 1)], SCHEMAS[ORDERS]),
        str(input_dir),
        ORDERS,
    )
    assert get_order_users() == [(5, 3)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (counts.stream_product_counts, sql.PRODUCT_COUNTS),
        (counts.stream_user_product_state, sql.USER_PRODUCT_STATE),
    ],
    ids=["products", "pairs"],
)
def test_counts_from_bucketed_orders_match_reference_sql(
    spark, configure, tmp_path, job, expected
):
    dataset = generate_dirty_dataset()
    configure({BUCKET_ROWS.key: len(dataset[ORDERS]) - 1})
    input_dir = write_tables(
        tmp_path, **{**dataset, PRIOR_LINES: dataset[PRIOR_LINES][0::2]}
    )
    append_parquet_file(input_dir, PRIOR_LINES, dataset[PRIOR_LINES][1::2])
    assert_matches_sql(
        job(spark, input_dir, pace=Pace(files_per_batch=1)), input_dir, expected
    )
