"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Handling of nulls, duplicate rows and empty input is
defined by each stage's operator. Extra columns pass through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cartcast.llm import queries
from cartcast.llm.jaccard_join import drop_near_duplicates
from cartcast.llm.mixing import explode_copies
from cartcast.llm.substring_dedup import remove_repeated_passages
from cartcast.sources.tables import write_table
from cartcast.workspace import output_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, fit on ``sf_dir`` labels."""
    scored_df = queries.fit_production_toxicity_filter(spark, sf_dir).apply(
        _alias_extra_columns(docs)
    )
    return _restore_columns(scored_df.filter(~col("rejected")), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, dropping documents that lose all their words."""
    input_df = _alias_extra_columns(docs).withColumn(
        "has_text", col("text").isNotNull()
    )
    deduplicated_df = remove_repeated_passages(input_df, queries.REPEATED_WORDS)
    is_unchanged = col("n_removed") == 0
    column_updates = {
        "text": when(col("has_text"), col("kept_text")),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length("kept_text")),
    }
    filtered_df = deduplicated_df.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return _restore_columns(filtered_df.withColumns(column_updates), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting zero, one or two copies of each document."""
    return _restore_columns(
        explode_copies(queries.build_production_mix(_alias_extra_columns(docs))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its pieces with their token IDs and sequence positions."""
    return queries.build_production_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under its stage name."""
    output_path = output_folder(spark, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs


def _internal_column_names(docs: DataFrame) -> list[str]:
    indexed_names = enumerate(docs.columns)
    return [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in indexed_names
    ]


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_internal_column_names(docs))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_internal_column_names(docs)).toDF(*docs.columns)
