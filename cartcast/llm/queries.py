"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from cartcast.llm.embedding_dedup import find_embedding_duplicates
from cartcast.llm.frames import digest
from cartcast.llm.html_extraction import extract_main_text, fit_block_labeller
from cartcast.llm.jaccard_join import find_jaccard_components
from cartcast.llm.mixing import assign_cyclic_weights, mix_sources
from cartcast.llm.packing import pack_documents
from cartcast.llm.quality import fit_line_labeller, assess_quality
from cartcast.llm.sharding import assign_shards
from cartcast.llm.substring_dedup import remove_repeated_passages
from cartcast.llm.suffix_array_dedup import remove_repeated_bytes
from cartcast.llm.text import text_bytes
from cartcast.llm.toxicity import ToxicityFilter, fit_toxicity_filter
from cartcast.llm.training import is_held_out
from cartcast.sources.tables import table_path

COSINE_THRESHOLD = 0.93
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
REPEATED_BYTES, REPEATED_WORDS = 400, 35
WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHARDS, RECORD_HEADER_BYTES = 24, 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def fit_production_toxicity_filter(
    spark: SparkSession, data_dir: str
) -> ToxicityFilter:
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity_filter(docs, read_training_labels(spark, data_dir))


def build_production_mix(docs: DataFrame) -> DataFrame:
    return mix_sources(
        docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), MIX_BUDGET, MAX_COPIES
    )


def build_production_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with a token id checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings per label at cosine similarity >= 0.93 and flag one per cluster to keep."""
    components = find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed 4,096-token sequences."""
    return build_production_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 400-byte substrings."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, REPEATED_BYTES).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 35-word passages."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, REPEATED_WORDS, single_spaces=True).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have Jaccard similarity >= 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_jaccard_components(docs).select("doc_id", "n_shingles", "component_id")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and have enough content."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labeller = fit_line_labeller(docs, read_training_labels(spark, data_dir))
    return assess_quality(docs, labeller).drop("text", "content_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_labeller(pages)).drop("html")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it at both 0.5 and its language's threshold."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    scored = fit_production_toxicity_filter(spark, data_dir).apply(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with a budget of 150% of the corpus."""
    mixed = build_production_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    text = text_bytes("text")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        digest(text).alias("text_key"),
    )
    assigned = assign_shards(records, col("size"), col("text_key"), shards=SHARDS)
    return assigned.drop("text_key").withColumn("grown_shard", lit(None).cast("int"))
