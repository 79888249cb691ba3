"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products.

A unit vector x is quantised to an int8 code representing x', with error e = |x - x'|. By
Cauchy-Schwarz, x.y differs from x'.y' by at most e_x + e_y + e_x * e_y. Each tile multiplies the
codes of two blocks, and only pairs whose upper bound meets the threshold are rechecked with a
double-precision cosine similarity.

Pairs are never shuffled: a tile emits only each vector's link count and one vector in the same
component. The cost is quadratic in the number of distinct vectors per label, split into
fixed-size tiles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartcast.llm.arrays import label_bipartite_components
from cartcast.llm.components import with_component_id
from cartcast.llm.frames import digest, pack_row, unpack_row
from cartcast.operators.joins import group_summary, shuffle_join
from cartcast.settings import task_count
from cartcast.workspace import materialize

BLOCK_ROWS = 2048

# Well above the float32 rounding error of a bound, whose terms are all below 2.
_ROUNDING_MARGIN = 1e-5
# A float32 sum of this many products of int8 codes is still an exact integer.
_MAX_EXACT_TERMS = (1 << 24) // 127**2
_RECHECK_BATCH_VALUES = 1 << 18

_LINKS_SCHEMA = pa.schema(dict.fromkeys(("node", "links", "connected_to"), pa.int64()))


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``codes * scales``, with their L2 quantisation ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(
        unit_vectors - codes * scales[:, None].astype(np.float64), axis=1
    )
    return QuantisedVectors(codes, scales, errors.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each left-right pair."""
    bounds = np.outer(1 + left.errors, 1 + right.errors) - np.float32(
        1 - _ROUNDING_MARGIN
    )
    for start in range(0, left.codes.shape[1], _MAX_EXACT_TERMS):
        dims = slice(start, start + _MAX_EXACT_TERMS)
        products = (
            left.codes[:, dims].astype("f4") @ right.codes[:, dims].astype("f4").T
        )
        products *= left.scales[:, None]
        products *= right.scales
        bounds += products
    return bounds


def compute_link_matrix(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the left-right pairs whose cosine similarity is at least ``threshold``."""
    adjacency = cosine_upper_bounds(quantise(left), quantise(right)) >= threshold
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    candidates = np.flatnonzero(adjacency)
    batch_size = max(_RECHECK_BATCH_VALUES // left.shape[1], 1)
    for start in range(0, len(candidates), batch_size):
        rows, columns = np.divmod(candidates[start : start + batch_size], len(right))
        dots = np.einsum("ij,ij->i", left[rows], right[columns])
        adjacency[rows, columns] = (
            dots / (left_norms[rows] * right_norms[columns]) >= threshold
        )
    return adjacency


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of vec_id, embedding and label.

    Two rows are linked if they have the same non-null label, the same embedding dimension, and a
    cosine similarity of at least ``threshold``. Identical embeddings have similarity 1. Embeddings
    that are null, empty or all zero, or contain a null or non-finite value, are never linked.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true when
    it equals the row's own id. Rows with duplicate or null ids are counted too; a component with
    only null ids gets a null id. Existing columns with the same name as an output are replaced.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold of a cosine must lie between -1 and 1.")
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    key = digest(to_json(struct("label", vector)).cast("binary"))
    valid_vectors = vectors.where(is_valid).select(
        "vec_id", "label", "embedding", key.alias("key")
    )
    distinct = valid_vectors.groupBy("key", "label", "embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    tile_links = materialize(
        _compare_in_tiles(nodes, threshold, block_rows), "tile-links"
    )
    edges = tile_links.select(
        col("node").alias("src"), col("connected_to").alias("dst")
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = with_component_id(nodes.drop("label", "embedding"), edges)
    node_results = shuffle_join(labelled, link_counts, "node", "left")

    joined = shuffle_join(
        pack_row(vectors, id=col("vec_id"), key=key), node_results, "key", "left"
    )
    component_id = coalesce("component_id", "id")
    return unpack_row(
        joined,
        n_links=coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def _compare_in_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Hash each label's vectors into blocks, and compare each block with itself and later ones."""
    vectors = nodes.withColumn("dimensions", size("embedding"))
    group_keys = ["label", "dimensions"]
    block_counts = group_summary(
        vectors, group_keys, ceil(count("*") / block_rows).alias("blocks")
    )
    block = pmod(xxhash64("key"), "blocks")
    other_block = col("other")
    replicated = vectors.join(block_counts, group_keys).withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tiled = replicated.select(
        *group_keys,
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
        (block <= other_block).alias("is_left"),
        (block >= other_block).alias("is_right"),
        "node",
        "copies",
        "embedding",
    )
    tile_keys = [*group_keys, "low", "high"]
    tiles = tiled.repartition(task_count(nodes.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )
    schema = from_arrow_schema(_LINKS_SCHEMA)
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, threshold), schema)


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    left = tile.filter(tile["is_left"])
    right = tile.filter(tile["is_right"])
    if not left.num_rows or not right.num_rows:
        return _LINKS_SCHEMA.empty_table()
    adjacency = compute_link_matrix(
        _to_scaled_matrix(left), _to_scaled_matrix(right), threshold
    )
    nodes = left["node"].to_numpy()
    is_diagonal = left.num_rows == tile.num_rows
    if is_diagonal:
        np.fill_diagonal(adjacency, True)
    roots = label_bipartite_components(adjacency)
    link_counts = np.einsum("ij,j->i", adjacency, right["copies"].to_numpy())
    if is_diagonal:
        link_counts = link_counts - left["copies"].to_numpy()
        roots = roots[0]
    else:
        link_counts = np.concatenate(
            (link_counts, np.einsum("ij,i->j", adjacency, left["copies"].to_numpy()))
        )
        nodes = np.concatenate((nodes, right["node"].to_numpy()))
        roots = np.concatenate(roots)
    has_links = link_counts > 0
    return pa.table(
        [nodes[has_links], link_counts[has_links], nodes[roots[has_links]]],
        schema=_LINKS_SCHEMA,
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return float64 embeddings, each scaled by a power of two so that squaring cannot overflow."""
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    matrix = values.reshape(table.num_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
