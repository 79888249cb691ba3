"""Small test corpora. All texts are synthetic, including the words treated as toxic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartcast.sources.literals import literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row key id node rank group serial lot pool label spans cut found".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 茶\x00 🙂\x1f",
    "x" * 3000,
    "ab " * 900,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], doc_ids: Iterable = None
) -> DataFrame:
    """Create a three-partition DataFrame. ``position`` is the input index and the default ID."""
    texts = list(texts)
    rows = [
        (
            doc_id,
            text,
            [None, "en"][index % 2],
            [None, "a", "b"][index % 3],
            len(text or ""),
            index,
        )
        for index, (doc_id, text) in enumerate(zip(doc_ids or range(len(texts)), texts))
    ]
    return literal_df(spark, rows, f"{DOCUMENT_SCHEMA}, position long").repartition(
        3, "position"
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, "a.b", *output_columns)
        if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def collect_in_input_order(df: DataFrame) -> dict[str, list]:
    """Collect columns in input row order, asserting that pass-through columns are unchanged."""
    columns = df.toArrow().sort_by("position").to_pydict()
    assert all(
        value == "mine"
        for name in ("row", "key", "a.b")
        for value in columns.get(name, [])
    )
    return columns


def get_small_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def read_sorted_table(data_dir: str, name: str) -> pa.Table:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0])
