"""Extract the main text of web pages with an LSTM block labeller."""

from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from cartcast.llm.block_labeller import BlockLabeller, PageVectors
from cartcast.llm.frames import pack_row, unpack_row
from cartcast.llm.html_blocks import Block, extract_leaf_blocks
from cartcast.llm.page_examples import label_by_markup, generate_synthetic_pages
from cartcast.llm.text import chunked_udf
from cartcast.llm.training import SampleLimit, bounded_sample

TRAINING_SAMPLE = SampleLimit(rows=300, bytes=8 << 20)
NUM_SYNTHETIC_PAGES = 1500


def fit_block_labeller(
    pages: DataFrame, sample: SampleLimit = TRAINING_SAMPLE, seed: int = 0
) -> BlockLabeller:
    """Fit a labeller on an unlabelled ``sample`` of the ``html`` column (see ``page_examples``).

    To train on manually labelled pages, call ``BlockLabeller.fit`` instead.
    """
    sampled = _parse_page_blocks(bounded_sample(pages, "html", sample))
    examples = [label_by_markup(blocks) for blocks in sampled]
    return BlockLabeller.fit(
        examples + generate_synthetic_pages(examples, NUM_SYNTHETIC_PAGES, seed), seed
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text``, the main content of each full ``html`` page, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and content blocks are
    joined with newlines in page order. Malformed HTML is parsed on a best-effort basis. Null pages
    and pages without content produce an empty string. Each row is processed independently,
    regardless of its other columns. Existing columns with the same name as an output are replaced.
    """

    def extract_batch(column: pa.Array) -> dict[str, pa.Array]:
        parsed = _parse_page_blocks(column)
        vectors = PageVectors.of(parsed)
        is_content = labeller.chances(vectors) >= 0.5
        texts = [
            "\n".join(block.text for block in compress(blocks, is_content[start:end]))
            for blocks, (start, end) in zip(parsed, pairwise(vectors.bounds))
        ]
        return {"text": pa.array(texts, pa.string())}

    rows = pack_row(
        pages, found=chunked_udf(extract_batch, "text string", 1 << 21)(col("html"))
    )
    return unpack_row(
        rows, text=col("found.text"), n_chars=length("found.text").cast("long")
    )


def _parse_page_blocks(pages: pa.Array) -> list[list[Block]]:
    raw_pages = pages.cast(pa.large_binary()).to_pylist()
    return [extract_leaf_blocks(page.decode(errors="replace")) for page in raw_pages]
