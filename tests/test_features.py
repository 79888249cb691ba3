import json

import pytest
from py4j.protocol import Py4JJavaError

from cartcast.features import (
    candidates,
    exchange,
    history,
    orders,
    purchases,
    rewind,
    sql,
)
from cartcast.features.columns import FEATURES, MODEL_TABLE_SCHEMA
from cartcast.sources.json_export import write_json_export
from cartcast.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import LARGE_ID_BASE, make_order_lines, make_order_row, write_tables

JOBS = {
    orders.user_order_stats: sql.USER_ORDER_STATS,
    orders.order_timeline: sql.ORDER_TIMELINE,
    orders.history_totals: sql.HISTORY_TOTALS,
    purchases.user_product_stats: sql.USER_PRODUCT_STATS,
    history.user_product_features: sql.USER_PRODUCT_FEATURES,
    history.user_features: sql.USER_FEATURES,
    history.product_features: sql.PRODUCT_FEATURES,
    candidates.model_table: sql.MODEL_TABLE,
    rewind.rewound_model_table: sql.REWOUND_MODEL_TABLE,
    exchange.model_table_json_import: sql.TRAINING_INPUT,
}

MILK, TEA, UNLISTED = 9, LARGE_ID_BASE, 404
REGULAR, NEWCOMER, SAME_DAY, WITHOUT_LINES, WITHOUT_HELD_OUT = range(1, 6)

INPUT_TABLES = {
    "products": [(MILK, "Milk", 1, 1), (TEA, "Tea", 2, 1)],
    "user_orders": [
        make_order_row(11, REGULAR, 1),
        make_order_row(12, REGULAR, 2, 7.5),
        make_order_row(13, REGULAR, 3, 2.5),
        make_order_row(0, REGULAR, 4, 4.0, "train"),
        make_order_row(21, NEWCOMER, 1),
        make_order_row(22, NEWCOMER, 2, 3.0, "train"),
        make_order_row(23, NEWCOMER, 3, 3.0, "test"),
        make_order_row(31, SAME_DAY, 1),
        make_order_row(32, SAME_DAY, 2, 0.0),
        make_order_row(33, SAME_DAY, 3, 1.0, "test"),
        make_order_row(41, WITHOUT_LINES, 1),
        make_order_row(42, WITHOUT_LINES, 2, 1.0, "test"),
        make_order_row(51, WITHOUT_HELD_OUT, 1),
    ],
    "order_products_prior": [
        *make_order_lines(11, MILK, UNLISTED),
        *make_order_lines(12, UNLISTED, MILK, reordered=[MILK, UNLISTED]),
        *make_order_lines(13, TEA),
        *make_order_lines(21, MILK),
        *make_order_lines(31, TEA),
        *make_order_lines(51, MILK),
    ],
    "order_products_train": [
        *make_order_lines(0, MILK, MILK, UNLISTED),
        *make_order_lines(22, TEA),
    ],
}


@pytest.fixture(scope="module")
def shop_table(spark, tmp_path_factory):
    return candidates.model_table(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)
    )


@pytest.fixture(scope="module")
def row_of(shop_table):
    return {(row.order_id, row.product_id): row for row in shop_table.collect()}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(result_of, data_dir, job):
    assert_matches_sql(result_of(job, data_dir), data_dir, JOBS[job])


def test_candidate_matches_hand_computed_values(row_of):
    assert row_of[0, MILK].asDict() == pytest.approx(
        {
            "user_id": REGULAR,
            "product_id": MILK,
            "aisle_id": 1,
            "department_id": 1,
            "upf_perc_all_orders": 2 / 3,
            "upf_perc_reorder": 1 / 2,
            "upf_orders_per_day": 2 / 10,
            "upf_reorders_per_day": 1 / 10,
            "upf_first_order_number": 1,
            "upf_first_order_day": 0.0,
            "upf_last_order_number": 2,
            "upf_last_order_day": 7.5,
            "upf_avg_cart_order": 1.5,
            "uf_num_orders": 3,
            "uf_num_products_per_order": 1.0,
            "uf_perc_reorder": 1 / 2,
            "uf_days_bw_first_last_order": 10.0,
            "uf_avg_days_bw_orders": 10 / 3,
            "uf_num_products": 2,
            "uf_num_aisles": 2,
            "uf_num_departments": 1,
            "pf_perc_users": 3 / 5,
            "pf_perc_all_orders": 4 / 8,
            "pf_perc_reorder": 1 / 3,
            "upf_days_since_last_order": 6.5,
            "upf_orders_since_last_order": 2,
            "eval_set": "train",
            "order_id": 0,
            "reordered": 1,
        }
    )


def test_candidates_are_unique_prior_catalog_products_per_held_out_order(
    shop_table, row_of
):
    assert set(row_of) == {(0, MILK), (0, TEA), (22, MILK), (23, MILK), (33, TEA)}
    assert shop_table.count() == len(row_of)


def test_only_train_orders_have_labels(row_of):
    labels = {key: row.reordered for key, row in row_of.items()}
    assert labels == {
        (0, MILK): 1,
        (0, TEA): 0,
        (22, MILK): 0,
        (23, MILK): None,
        (33, TEA): None,
    }


@pytest.mark.parametrize(
    ("candidate", "null_features"),
    [
        pytest.param(
            (0, TEA), {"upf_perc_reorder", "upf_reorders_per_day"}, id="just tried"
        ),
        pytest.param(
            (33, TEA),
            {"upf_orders_per_day", "upf_reorders_per_day", "uf_perc_reorder"},
            id="one day",
        ),
        pytest.param(
            (22, MILK),
            {
                "upf_perc_reorder",
                "upf_orders_per_day",
                "upf_reorders_per_day",
                "upf_days_since_last_order",
                "uf_perc_reorder",
                "uf_days_bw_first_last_order",
                "uf_avg_days_bw_orders",
            },
            id="one order",
        ),
    ],
)
def test_zero_or_null_denominators_produce_null_features(
    row_of, candidate, null_features
):
    assert {
        name for name in FEATURES if row_of[candidate][name] is None
    } == null_features


def test_model_table_has_no_label_leakage_and_overwrites_existing_output(
    spark, shop_table, tmp_path
):
    output_dir = str(tmp_path / "out")
    shop_table.union(shop_table).write.parquet(f"{output_dir}/model_table.parquet")
    unlabelled_dir = write_tables(
        tmp_path / "in", **{**INPUT_TABLES, "order_products_train": []}
    )
    candidates.model_table(spark, unlabelled_dir, output_dir)
    stored_df = candidates.read_model_table(spark, output_dir)
    assert_same_rows(stored_df.drop("reordered"), shop_table.drop("reordered"))


def test_rewind_excludes_held_out_and_later_orders_from_features(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path, **INPUT_TABLES))
    (row,) = rewind.build_rewound_train_rows(
        tables.orders, tables.prior_lines, tables.products, steps=2
    ).collect()
    assert (row.order_id, row.product_id, row.reordered) == (12, MILK, 1)
    assert (row.uf_num_orders, row.uf_num_products, row.pf_perc_all_orders) == (
        1,
        1,
        1.0,
    )


def test_json_export_quotes_integers_and_omits_nulls(shop_table, tmp_path):
    write_json_export(shop_table.filter("order_id = 33"), str(tmp_path))
    (line,) = [
        line
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    record = json.loads(line)
    assert record["product_id"] == str(TEA)
    assert record["pf_perc_users"] == 2 / 5
    assert "reordered" not in record


def test_import_splits_train_and_test_rows(spark, shop_table, tmp_path):
    write_json_export(shop_table, f"{tmp_path}/export")
    exchange.import_model_table(spark, f"{tmp_path}/export", str(tmp_path))
    train_df, test_df = exchange.read_training_input(spark, str(tmp_path))
    assert train_df.columns == [*MODEL_TABLE_SCHEMA.names, "label"]
    assert sorted(row.upf_last_order_day for row in train_df.collect()) == [0, 7, 10]
    assert [row.label for row in test_df.collect()] == [None, None]


def test_import_fails_on_malformed_record(spark, tmp_path):
    # Simulate an export that was truncated mid-record.
    (tmp_path / "export.json").write_text('{"user_id": "1", "product_id"')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        exchange.import_model_table(spark, f"{tmp_path}/export.json", f"{tmp_path}/out")


def test_temporary_export_is_compressed(spark, sample_dir, monkeypatch):
    def measure_export_sizes(spark, path, _):
        compressed_size_df = (
            spark.read.format("binaryFile").load(path).selectExpr("sum(length)")
        )
        uncompressed_size_df = spark.read.text(path).selectExpr("sum(length(value))")
        return compressed_size_df.first()[0], uncompressed_size_df.first()[0]

    monkeypatch.setattr(exchange, "import_model_table", measure_export_sizes)
    compressed_size, uncompressed_size = exchange.model_table_json_import(
        spark, sample_dir
    )
    assert 0 < compressed_size < uncompressed_size / 5
