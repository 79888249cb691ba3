"""Warehouse-style jobs that read and publish tables by name."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartcast.features.candidates import MODEL_TABLE, build_model_table
from cartcast.ingest.catalog_history import current_products
from cartcast.ingest.files import table_facts
from cartcast.ingest.order_merge import merge_order_deliveries
from cartcast.sources import schemas
from cartcast.sources.tables import NamedTables, Tables, write_table
from cartcast.workspace import materialize, output_folder, scratch_scope


def publish_model_table(
    spark: SparkSession,
    input_names: Mapping[str, str],
    output_name: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the model table from named tables, write it and register the ``output_name`` view."""
    folder = output_folder(spark, output_dir)
    with scratch_scope(spark):
        model_df = write_table(
            build_model_table(NamedTables(spark, input_names)), folder, MODEL_TABLE
        )
    model_df.createOrReplaceTempView(output_name)
    return model_df


def rebuild_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Publish the model table as a view before and after merging order and product deliveries.

    Returns the size of each table after each run. View names start with ``prefix``, which defaults
    to a unique generated value.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    prefix = f"cartcast_{uuid.uuid4().hex}_" if prefix is None else prefix
    view_names = {
        table: prefix + table for table in (*schemas.TYPED_TABLES, MODEL_TABLE)
    }

    def rebuild(run_no: int, updated_tables: Mapping[str, DataFrame]) -> DataFrame:
        for table, df in updated_tables.items():
            df.createOrReplaceTempView(view_names[table])
        publish_model_table(spark, view_names, view_names[MODEL_TABLE], folder)
        stats = table_facts(
            {table: spark.table(name) for table, name in view_names.items()}
        )
        return materialize(
            stats.select(lit(run_no).alias("run_no"), "*"), "table-facts"
        )

    initial_stats = rebuild(1, {table: tables[table] for table in schemas.TYPED_TABLES})
    merged_tables = {
        schemas.ORDERS: merge_order_deliveries(spark, data_dir, folder).drop("outcome"),
        schemas.PRODUCTS: current_products(tables.products, tables.delivered_lines),
    }
    # Materialize first: a run reads its inputs many times, and a view would rerun the merge on
    # every read.
    materialized_tables = {
        table: materialize(df, table) for table, df in merged_tables.items()
    }
    return initial_stats.union(rebuild(2, materialized_tables))
