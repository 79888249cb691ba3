"""Exact nearest-neighbour search within groups, using cosine similarity."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cartcast.operators.shipping import register_pickle_by_value
from cartcast.operators.tiles import replicate_across_blocks, with_blocks
from cartcast.operators.top_k import top_k

register_pickle_by_value(__name__)


def nearest_in_group(
    points: DataFrame, group_col: str, k: int, block_rows: int = 1024
) -> DataFrame:
    """Return the ``k`` nearest ``other_id`` values per ``id``, with ``similarity`` and ``rank``.

    ``points`` has ``id``, ``vector``, the group column and ``excluded``, the ids that must not be
    returned for that point. Only positive similarities are kept. Each tile of a group is computed
    as one matrix product and emits at most ``k`` rows per point.
    """
    tiled_df = replicate_across_blocks(
        with_blocks(points, [group_col], "id", block_rows)
    )
    tile_keys = [group_col, "block", "other_block"]
    queries = tiled_df.select(*tile_keys, "id", "vector", "excluded")
    transposed_df = tiled_df.select(group_col, "other_block", "block", "id", "vector")
    candidates = transposed_df.toDF(*tile_keys, "id", "vector")
    tile_neighbours = (
        queries.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInPandas(
            partial(_top_k_in_tile, k), "id long, other_id long, similarity double"
        )
    )
    return top_k(tile_neighbours, ["id"], [desc("similarity"), "other_id"], k)


def _normalize_rows(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors).astype(float)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def _top_k_in_tile(k: int, asking: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
    if asking.empty or offered.empty:
        return pd.DataFrame()
    offered = offered.sort_values("id")
    candidate_ids = offered["id"].to_numpy()
    similarities = (
        _normalize_rows(asking["vector"]) @ _normalize_rows(offered["vector"]).T
    )
    for row, query_id, excluded_ids in zip(
        similarities, asking["id"], asking["excluded"]
    ):
        row[(candidate_ids == query_id) | np.isin(candidate_ids, excluded_ids)] = 0.0
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
    neighbours = pd.DataFrame(
        {
            "id": np.repeat(asking["id"].to_numpy(), top_indices.shape[1]),
            "other_id": candidate_ids[top_indices].ravel(),
            "similarity": np.take_along_axis(similarities, top_indices, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )
    return neighbours[neighbours["similarity"] > 0]
