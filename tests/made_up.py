"""Small synthetic test tables. All rows are generated, including the deliberately malformed CSV lines."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartcast.sources.schemas import SCHEMAS, TYPED_TABLES

LARGE_ID_BASE = 2**40
BAG_PRODUCT_ID = 7
BUSINESS_USER_ID = LARGE_ID_BASE + 1
CATALOGUE_PRODUCT_IDS = [*range(36), -5, LARGE_ID_BASE, LARGE_ID_BASE + 10, 2**62]
UNKNOWN_PRODUCT_IDS = [900, LARGE_ID_BASE + 900]
PRODUCT_NAMES = [
    "Oat milk",
    None,
    "NULL",
    " padded ",
    'The "best", ever',
    "back\\slash",
    "Te\u0301",
    "茶",
]


def append_parquet_file(data_dir: Path | str, table: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table's directory."""
    schema = SCHEMAS[table]
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), file_path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables and return the data directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        append_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_order_row(
    order_id, user_id, order_number, days_since_prior=None, eval_set="prior"
) -> tuple:
    return order_id, user_id, eval_set, order_number, None, None, days_since_prior


def make_order_lines(order_id, *products, reordered=()) -> list[tuple]:
    cart_items = enumerate(products, start=1)
    return [
        (order_id, product, position, int(product in reordered))
        for position, product in cart_items
    ]


def make_march_timestamp(day: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


def make_raw_csv_lines(
    file_name: str, table: str, day: float, *records: str | None
) -> list[tuple]:
    """Build the ``raw_csv_lines`` rows for a file containing a header and the given records."""
    lines = enumerate(("header", *records), start=1)
    return [
        (file_name, line_no, table, make_march_timestamp(day), text)
        for line_no, text in lines
    ]


def format_csv_record(row: tuple, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def write_csv_files(csv_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one CSV file with a header for each typed table and return the directory."""
    csv_dir.mkdir(parents=True)
    for table, schema in TYPED_TABLES.items():
        lines = [
            format_csv_record(row) + "\n" for row in [schema.names, *tables[table]]
        ]
        (csv_dir / f"{table}.csv").write_text("".join(lines), encoding="utf-8")
    return str(csv_dir)


def generate_dirty_dataset(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate tables with every kind of data quality issue, skewed on one user, order and product."""
    rng = random.Random(seed)
    orders = _generate_orders(rng)
    prior_lines, train_lines = _generate_order_lines(rng, orders)
    products = [
        (id_, rng.choice([*PRODUCT_NAMES, ""]), id_ % 7, rng.randrange(4))
        for id_ in CATALOGUE_PRODUCT_IDS
    ]
    tables = {
        "user_orders": orders,
        "order_products_prior": prior_lines,
        "order_products_train": train_lines,
        "products": products,
        "aisles": list(enumerate(["tea", None, "tea", "oils, vinegars", "caf\u00e9"])),
        "departments": list(enumerate(["Dairy", "dairy ", "dry, tinned"])),
    }
    tables["raw_csv_lines"] = _generate_raw_csv_lines(rng, tables)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_orders(rng: random.Random) -> list[tuple]:
    eval_sets_by_user = {BUSINESS_USER_ID: ["prior"] * 170 + ["train", "test"] * 3}
    for user_id in range(-1, 60):
        prior = rng.choices(
            ["prior", "PRIOR", "prior ", "void"], [40, 1, 1, 1], k=rng.randrange(10)
        )
        held_out = rng.choices(
            ["train", "test"], [2, 1], k=rng.choice([0, 1, 1, 1, 1, 1, 2])
        )
        eval_sets_by_user[user_id] = (
            held_out + prior if user_id % 13 == 0 else prior + held_out
        )
    order_ids = iter(
        [
            0,
            *rng.sample(
                [*range(1, 500), *range(LARGE_ID_BASE, LARGE_ID_BASE + 500)], 999
            ),
        ]
    )
    rows = []
    for user_id, eval_sets in eval_sets_by_user.items():
        order_number = 1
        for eval_set in eval_sets:
            intervals = (
                [0.0]
                if user_id % 11 == 0
                else [None, 0.0, 0.5, 3.25, 7.0, 7.0, 14.0, 30.0]
            )
            days_since_prior = None if order_number == 1 else rng.choice(intervals)
            weekday = rng.choice([None, *range(7)])
            hour = rng.choice([None, 8, 12, 23])
            rows.append(
                (
                    next(order_ids),
                    user_id,
                    eval_set,
                    order_number,
                    weekday,
                    hour,
                    days_since_prior,
                )
            )
            order_number += rng.choices([0, 1, 2], [1, 18, 1])[0]
    return rows


def _generate_order_lines(
    rng: random.Random, orders: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    prior, train, preferences = [], [], {}
    unknown_orders = [
        make_order_row(777_777, 1, 1),
        make_order_row(888_888, 1, 2, eval_set="train"),
    ]
    for order_id, user_id, eval_set, *_ in orders + unknown_orders:
        if eval_set == "test" or rng.random() < 0.08:
            continue
        preferred = preferences.setdefault(
            user_id,
            [
                BAG_PRODUCT_ID,
                *rng.sample(CATALOGUE_PRODUCT_IDS + UNKNOWN_PRODUCT_IDS, 14),
            ],
        )
        products = [
            product
            for rank, product in enumerate(preferred)
            if rng.random() < 0.9 * 0.8**rank
        ]
        products += rng.sample(products, min(len(products), rng.choice([0, 0, 0, 1])))
        lines = make_order_lines(
            order_id, *products, reordered=rng.sample(preferred, 9)
        )
        in_train_table = (eval_set == "train") != (rng.random() < 0.02)
        (train if in_train_table else prior).extend(
            lines + lines[: rng.choice([0, 0, 0, 1])]
        )
    skewed_order_id = next(
        row[0] for row in orders if row[1] == 3 and row[2] == "prior"
    )
    return (
        prior
        + make_order_lines(
            skewed_order_id, *CATALOGUE_PRODUCT_IDS, *[BAG_PRODUCT_ID] * 900
        ),
        train,
    )


def _generate_raw_csv_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    stored_orders = rng.sample(tables["user_orders"], 25)
    stored_products = rng.sample(tables["products"], 6)

    def generate_order() -> tuple:
        existing = rng.choice(stored_orders)
        reassigned = (existing[0], rng.randrange(70), *existing[2:])
        corrected = (
            *existing[:2],
            rng.choice(["prior", "void"]),
            *existing[3:6],
            rng.choice([None, 2.5]),
        )
        late_order = make_order_row(
            600 + rng.randrange(20), rng.randrange(55, 70), rng.randrange(1, 5), 4.0
        )
        return rng.choice([existing, reassigned, corrected, late_order])

    def generate_order_line() -> tuple:
        late_line = (
            generate_order()[0],
            rng.choice(CATALOGUE_PRODUCT_IDS[:8]),
            rng.randrange(1, 3),
            1,
        )
        return rng.choice(
            [late_line, late_line, rng.choice(tables["order_products_prior"])]
        )

    def generate_product() -> tuple:
        renamed = (
            rng.choice([BAG_PRODUCT_ID, BAG_PRODUCT_ID, BAG_PRODUCT_ID, 500]),
            rng.choice(PRODUCT_NAMES[:3]),
            1,
            1,
        )
        return rng.choice([renamed, rng.choice(stored_products)])

    row_factories = {
        "user_orders": generate_order,
        "order_products_prior": generate_order_line,
        "order_products_train": generate_order_line,
        "products": generate_product,
        "aisles": lambda: (rng.randrange(9), rng.choice(PRODUCT_NAMES)),
        "departments": lambda: (rng.randrange(4), rng.choice(PRODUCT_NAMES)),
        "Products": generate_product,
    }
    rows = make_raw_csv_lines("header only.csv", "aisles", 1)
    for table, make_row in row_factories.items():
        for batch_index in range(30 if table == "products" else 3):
            records = [
                _format_noisy_record(rng, make_row())
                for _ in range(4 if table == "products" else 30)
            ]
            day = rng.randrange(4, 112) / 4 if batch_index else 9.0
            rows += make_raw_csv_lines(
                f"drop {batch_index}/{table}.csv", table, day, *records
            )
    return rows


def _format_noisy_record(rng: random.Random, row: tuple) -> str | None:
    record = format_csv_record(row)
    without_id = record.partition(",")[2]
    valid = [
        record,
        record + "\r",
        format_csv_record(row, csv.QUOTE_ALL),
        f"000{abs(row[0])},{without_id}",
    ]
    invalid_ids = [
        "",
        '""',
        "n/a",
        "\\N",
        "1.5",
        " 1",
        "+1",
        "9" * 20,
        "\u0663",
        '1"',
        '"1"2',
    ]
    malformed = [
        None,
        "",
        "\r",
        without_id,
        record + ",",
        '"' + record,
        *[f"{id_},{without_id}" for id_ in invalid_ids],
    ]
    return rng.choice(valid if rng.random() < 0.75 else malformed)
