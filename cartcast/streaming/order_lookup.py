"""Look up the orders for a micro-batch of lines without a full table scan on every batch."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame

from cartcast.operators.joins import prefilter_by_batch
from cartcast.settings import BUCKET_ROWS
from cartcast.sources.keyed_table import KeyedTable
from cartcast.sources.literals import empty_df
from cartcast.sources.schemas import ORDERS, SCHEMAS
from cartcast.sources.tables import Tables
from cartcast.workspace import scratch_path

_KEY, _SCHEMA = ["order_id"], SCHEMAS[ORDERS]
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


class OrderLookup:
    """Looks up orders, switching to a scratch copy bucketed by ID once scans become too costly.

    A single-batch run scans the source directly. The copy is built when the cumulative rows scanned
    would exceed the table's row count, unless the table fits in one bucket. Files added later are
    scanned alongside the copy until the same rule triggers a rebuild. The copy is invalidated if
    one of its source files is removed. As in a file stream, files are assumed to be immutable.
    """

    def __init__(self, tables: Tables):
        self._spark, self._tables = tables.spark, tables
        self._copy = KeyedTable(
            self._spark, scratch_path(self._spark, "orders"), _SCHEMA, _KEY
        )
        self._copied_files: set[str] = set()
        self._copied_rows = self._scanned_rows = 0

    def orders_for(self, batch_lines: DataFrame) -> DataFrame:
        """Return a superset of the orders referenced by the materialized ``batch_lines``."""
        orders = self._tables.orders
        files = set(orders.inputFiles())
        if not self._copied_files <= files:
            self._copied_files, self._copied_rows, self._scanned_rows = set(), 0, 0
        uncopied_orders = (
            self._read(files - self._copied_files) if self._copied_files else orders
        )
        uncopied_count = uncopied_orders.count()
        total_count = self._copied_rows + uncopied_count
        self._scanned_rows += uncopied_count
        if self._scanned_rows > total_count > BUCKET_ROWS.of(self._spark):
            self._copy.replace(orders)
            self._copied_files, self._copied_rows, self._scanned_rows = (
                files,
                total_count,
                0,
            )
            return self._copy.lookup(batch_lines)
        filtered = prefilter_by_batch(uncopied_orders, batch_lines, _KEY)
        return (
            filtered.unionByName(self._copy.lookup(batch_lines))
            if self._copied_files
            else filtered
        )

    def _read(self, uris: set[str]) -> DataFrame:
        if not uris:
            return empty_df(self._spark, _SCHEMA)
        paths = [_WILDCARD.sub(r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]
        return self._spark.read.schema(_SCHEMA).parquet(*paths).select(*_SCHEMA.names)
