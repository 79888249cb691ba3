"""Exact Jaccard self-join on word shingles, using the pigeonhole principle (see ``signatures``).

1. Prefilter. Skip texts with more unique segments than the number of differences a match allows.
2. Index. Build an inverted index of the remaining distinct texts' segment subsets and their
   one-deletion neighbourhoods.
3. Allocate. For each text, choose the cheapest probes guaranteed to find every smaller match.
4. Verify. Compare each text with one pivot, which connects a group of near duplicates in linear
   time and partitions the texts into cells. When a probe crosses cells, compare the texts involved
   from the smaller cell with the larger cell, in tiles. Candidate pairs stay local to their tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitwise_not,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cartcast.llm.arrays import (
    lengths_to_bounds,
    label_bipartite_components,
    sequence_indices,
    concat_ranges,
    sum_per_sequence,
)
from cartcast.llm.components import with_component_id
from cartcast.llm.frames import digest, pack_row, with_global_rank, unpack_row
from cartcast.llm.signatures import (
    ShingleSets,
    JaccardThreshold,
    intersection_sizes,
    segment_margin,
)
from cartcast.llm.text import (
    WORD_PATTERN,
    TextBatch,
    chunked_udf,
    iter_chunks,
    text_bytes,
)
from cartcast.operators.joins import broadcast_if_small, group_summary, shuffle_join
from cartcast.settings import task_count
from cartcast.workspace import materialize, materialize_with_cleanup

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
# Approximate number of shingles on each side of a tile, and the per-set overhead in shingles.
BLOCK_SHINGLES, _SET_WEIGHT = 1 << 18, 256

_PROFILE_SCHEMA = (
    "key binary, size long, band long, differences long, signatures array<long>"
)
_POSTINGS_SCHEMA = (
    "node long, band int, spare_steps int, segment int, signature long, is_deletion boolean, "
    "is_indexed boolean, is_filled boolean"
)


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``similarity_percent``. Shingles are compared by 64-bit hash. Null texts and texts without words
    have no shingles and no edges. Edges depend only on the text, so ids need not be unique; a null
    id is never used for a component that has a non-null one. Existing columns with the same name
    as an output column are overwritten.
    """
    clusters = _cluster_distinct_texts(
        docs, shingle_words, JaccardThreshold(similarity_percent), block_shingles
    )
    joined = shuffle_join(
        pack_row(docs, id=col("doc_id"), key=_text_key()), clusters, "key", "left"
    )
    return unpack_row(
        joined,
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("component_id", "id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep exactly one row per component, the one with the lowest id, plus all rows without words."""
    clusters = _cluster_distinct_texts(
        docs, shingle_words, JaccardThreshold(similarity_percent), BLOCK_SHINGLES
    )
    representatives = clusters.filter("is_first").select(
        struct("key", "least_id").alias("identity")
    )
    join_key = struct(_text_key().alias("key"), col("doc_id").alias("least_id"))
    matched = shuffle_join(
        pack_row(docs, identity=join_key), representatives, "identity", "left_semi"
    )
    blank_docs = docs.filter(~coalesce(col("text").rlike(WORD_PATTERN), lit(False)))
    return matched.dropDuplicates(["identity"]).select("row.*").union(blank_docs)


def _text_key() -> Column:
    return digest(text_bytes("text"))


def _cluster_distinct_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Return key, size, least_id, component_id and is_first for each distinct non-blank text."""
    if shingle_words < 1 or not 0 < threshold.percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 1 to 100 percent."
        )
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", _text_key().alias("key"), text_bytes("text").alias("text")
    )

    def build_clusters() -> DataFrame:
        prefilter = partial(_prefilter_texts, texts, shingle_words, threshold)
        distinct_texts = materialize_with_cleanup(spark, prefilter, "texts")
        is_singleton = col("node").isNull()
        nodes = distinct_texts.filter(~is_singleton)
        edges = _find_verified_links(
            _materialize_shingle_sets(texts, nodes, shingle_words),
            threshold,
            block_shingles,
        )
        singleton_cols = {"component_id": col("least_id"), "is_first": lit(True)}
        singletons = distinct_texts.filter(is_singleton).withColumns(singleton_cols)
        return with_component_id(nodes, edges).unionByName(singletons)

    return materialize_with_cleanup(spark, build_clusters, "classes")


def _prefilter_texts(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return key, size, least_id and node (null if no match is possible) per distinct non-blank text."""
    profiles = texts.mapInArrow(
        lambda batches: _generate_profiles(batches, shingle_words, threshold),
        f"doc_id {texts.schema[0].dataType.simpleString()}, {_PROFILE_SCHEMA}",
    )
    profiles = materialize(profiles, "profiles")
    distinct_texts = profiles.groupBy("key", "size").agg(
        F.min("doc_id").alias("least_id")
    )
    return shuffle_join(distinct_texts, _find_candidate_nodes(profiles), "key", "left")


def _materialize_shingle_sets(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    node_lookup = broadcast_if_small(nodes.select("key", "node"), nodes.count())
    candidates = texts.join(node_lookup, "key").select("node", "text").distinct()
    shingle_udf = chunked_udf(
        lambda text: _compute_shingles(text, shingle_words), "tokens array<long>"
    )
    tokens = shingle_udf(col("text"))["tokens"].alias("tokens")
    return materialize(candidates.select("node", tokens), "sets")


def _find_verified_links(
    sets: DataFrame, threshold: JaccardThreshold, block_shingles: int
) -> DataFrame:
    """Return enough verified (src, dst) edges to span every connected component."""
    postings = _build_pruned_postings(sets, threshold)
    cells = _assign_cells(sets, postings, threshold)
    pivot_edges = cells.filter(~col("cell.is_stray")).select("node", "cell.pivot")
    tile_edges = _verify(
        _build_cell_members_and_probes(cells, postings), sets, threshold, block_shingles
    )
    return materialize(tile_edges.union(pivot_edges), "links")


def _generate_profiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of a prefix of the non-empty segments, for each text and band.

    The prefix has up to H + 1 segments plus a margin, where H is the number of allowed differences.
    The first segments on which two similar sets agree fall within both prefixes.
    """
    for chunk in iter_chunks(batches):
        sets = ShingleSets.of_shingles(TextBatch.of(chunk["text"]), shingle_words)
        for part in threshold.partitions(sets):
            sizes = np.diff(sets.bounds)[part.rows]
            if part.is_own_band:
                max_differences = threshold.differences_to_any(sizes)
            else:
                max_differences = threshold.differences_to_smaller(sizes, part.band)
            nonempty_counts = sum_per_sequence(part.filled, part.bounds)
            prefix_lengths = np.minimum(
                nonempty_counts,
                max_differences + 1 + segment_margin(np.diff(part.bounds)),
            )
            signatures = part.signatures[part.filled][
                concat_ranges(lengths_to_bounds(nonempty_counts)[:-1], prefix_lengths)
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(part.rows),
                    "key": chunk["key"].take(part.rows),
                    "size": sizes,
                    "band": part.band,
                    "differences": max_differences,
                    "signatures": _to_list_array(
                        signatures, lengths_to_bounds(prefix_lengths)
                    ),
                }
            )


def _find_candidate_nodes(profiles: DataFrame) -> DataFrame:
    """Return the ``key`` and a ``node`` id for each text that passes the prefilter.

    Texts with the lowest share of unique segments get the lowest ids, as they make the best pivots.
    """
    with_owner = profiles.withColumn("owner", xxhash64("key", "band"))
    signatures = with_owner.select("owner", explode("signatures").alias("signature"))
    owner_ranges = signatures.groupBy("signature").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts = (
        owner_ranges.filter(col("owner") == col("last")).groupBy("owner").count()
    )
    texts = with_owner.groupBy("owner").agg(
        collect_set("key").alias("keys"), F.max("differences").alias("differences")
    )
    unique_share = coalesce("count", lit(0)) / (col("differences") + 1)
    with_counts = shuffle_join(texts, unique_counts, "owner", "left")
    candidates = with_counts.filter((unique_share < 1) | (size("keys") > 1))
    shares = candidates.select(
        explode("keys").alias("key"), unique_share.alias("share")
    )
    min_shares = materialize(
        shares.groupBy("key").agg(F.min("share").alias("share")), "screened"
    )
    return with_global_rank(min_shares, "share", "key").select(
        "key", col("rank").alias("node")
    )


def _build_pruned_postings(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build postings for all sets, dropping signatures that occur only once or only as deletions."""
    repartitioned = sets.repartition(task_count(sets.sparkSession), "node")
    postings = repartitioned.mapInArrow(
        lambda batches: _generate_postings(batches, threshold), _POSTINGS_SCHEMA
    )
    can_match = ((count("*") > 1) & ~bool_and("is_deletion")).alias("is_useful")
    shared_signatures = group_summary(postings, ["signature"], can_match).filter(
        "is_useful"
    )
    return materialize(
        shuffle_join(postings, shared_signatures, "signature", "left_semi"), "postings"
    )


def _build_index_and_probes(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the inverted index and the selected probes, both as (list, node).

    Each signature has two posting lists: sets that match it exactly, and sets that match it after
    one deletion. Sets are indexed only in their own band.
    """
    is_deletion = col("is_deletion")
    exact_key = col("signature")
    deletion_key = bitwise_not("signature")
    index_key = when(is_deletion, deletion_key).otherwise(exact_key)
    index = postings.filter("is_indexed").select(index_key.alias("list"), "node")
    list_lengths = group_summary(index, ["list"], count("*").alias("length"))

    def make_probe(step: int, list_key: Column) -> Column:
        return struct(lit(step).alias("step"), list_key.alias("list"))

    # For each segment, step 1 finds equal subsets and step 2 finds those differing by one shingle.
    subset_probes = array(make_probe(1, exact_key), make_probe(2, deletion_key))
    candidate_probes = inline(
        when(is_deletion, array(make_probe(2, exact_key))).otherwise(subset_probes)
    )
    self_matches = ((col("step") == 1) & col("is_indexed")).cast("int")
    probes = shuffle_join(postings.select("*", candidate_probes), list_lengths, "list")
    probes = probes.withColumn("cost", col("length") - self_matches).filter(
        col("cost") > 0
    )
    return index, materialize(allocate_probes(probes).select("list", "node"), "probes")


def allocate_probes(probes: DataFrame) -> DataFrame:
    """Drop the probes in each set's ``spare_steps`` most expensive steps. Missing steps cost zero.

    Allocation is greedy. A segment's second step requires its first, so it is ranked as at least
    as expensive, even if it has no probes of its own.
    """
    cost, set_keys = col("cost"), ("node", "band")
    segment_window = Window.partitionBy(*set_keys, "segment")
    first_cost, second_cost = (
        F.sum(when(col("step") == step, cost)).over(segment_window) for step in (1, 2)
    )
    step_costs = array(first_cost, greatest(first_cost, second_cost))
    with_costs = probes.repartition("node").withColumn("prices", step_costs)
    steps = with_costs.withColumn("counted_step", explode(sequence("step", lit(2))))
    step_cost = element_at("prices", col("counted_step"))
    cost_window = Window.partitionBy(*set_keys).orderBy(
        step_cost.desc(), desc("counted_step"), "segment"
    )
    ranked = steps.withColumn("place", dense_rank().over(cost_window))
    is_selected = (col("place") > col("spare_steps")) & (
        col("counted_step") == col("step")
    )
    return ranked.filter(is_selected).select(*probes.columns)


def _generate_postings(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, column="tokens"):
        sets = _to_shingle_sets(chunk["tokens"])
        nodes = chunk["node"].to_numpy()
        for part in threshold.partitions(sets):
            sizes = np.diff(sets.bounds)[part.rows]
            required_steps = threshold.differences_to_smaller(sizes, part.band) + 1
            segment = np.concatenate((np.arange(len(part.signatures)), part.segment))
            row = sequence_indices(part.bounds)[segment]
            yield pa.record_batch(
                {
                    "node": nodes[part.rows][row],
                    "band": part.band.astype(np.int32)[row],
                    "spare_steps": (2 * np.diff(part.bounds) - required_steps).astype(
                        np.int32
                    )[row],
                    "segment": (segment - part.bounds[row]).astype(np.int32),
                    "signature": np.concatenate(
                        (part.signatures, part.deletions())
                    ).view(np.int64),
                    "is_deletion": np.arange(len(row)) >= len(part.signatures),
                    "is_indexed": np.full(len(row), part.is_own_band),
                    "is_filled": part.filled[segment],
                }
            )


def _assign_cells(
    sets: DataFrame, postings: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each set's ``size`` and ``cell``, grouping the sets by pivot.

    Each of a set's subsets votes for the lowest node that has it; the node with the most votes is
    the pivot. Sets that share a pivot are split into two cells: those similar to it, which are
    therefore connected to each other, and the rest (``is_stray``).
    """
    subsets = postings.filter(col("is_filled") & ~col("is_deletion")).select(
        "signature", "node"
    )
    min_nodes = group_summary(subsets, ["signature"], F.min("node").alias("leader"))
    votes = (
        shuffle_join(subsets, min_nodes, "signature").groupBy("node", "leader").count()
    )
    pivot = F.min(struct(-col("count"), "leader"))["leader"].alias("pivot")
    with_pivot = shuffle_join(sets, votes.groupBy("node").agg(pivot), "node", "left")
    with_pivot = with_pivot.withColumn("pivot", coalesce("pivot", "node"))

    sizes = [size(name).cast("long") for name in ("tokens", "pivot_tokens")]
    overlap = size(array_intersect("tokens", "pivot_tokens")).cast("long")
    is_dissimilar = (col("pivot") != col("node")) & ~threshold.is_reached(
        overlap, *sizes
    )
    cells = shuffle_join(
        with_pivot, sets.toDF("pivot", "pivot_tokens"), "pivot"
    ).select(
        "node",
        struct("pivot", is_dissimilar.alias("is_stray")).alias("cell"),
        sizes[0].alias("size"),
    )
    return materialize(cells, "cells")


def _build_cell_members_and_probes(cells: DataFrame, postings: DataFrame) -> DataFrame:
    """Return, per ``cell``, its members on either side of a probe and the sets to compare them with."""
    index, probes = _build_index_and_probes(postings)
    hits = shuffle_join(
        index, group_summary(probes, ["list"], count("*")), "list", "left_semi"
    )
    endpoints = probes.withColumn("asks", lit(True)).union(
        hits.withColumn("asks", lit(False))
    )
    cell_sizes = group_summary(cells, ["cell"], count("*").alias("crowd"))
    node_cells = shuffle_join(cells, cell_sizes, "cell").select(
        "node", "size", "crowd", "cell.*"
    )
    endpoints = materialize(shuffle_join(endpoints, node_cells, "node"), "look-up-ends")

    cell_order = struct("crowd", "pivot", "is_stray")
    cell = struct("pivot", "is_stray").alias("cell")
    only_node = when(F.min("node") == F.max("node"), F.min("node")).alias("only_node")
    target_cells = endpoints.groupBy("list", "asks", "crowd", "pivot", "is_stray").agg(
        only_node
    )
    opposite_side = (~col("asks")).alias("asks")
    target_cells = target_cells.select(
        "list", opposite_side, cell_order.alias("host"), cell, "only_node"
    )
    needs_self_join = col("is_stray") & ~col("only_node").eqNullSafe(col("node"))
    must_compare = (cell_order < col("host")) | (
        (cell_order == col("host")) & needs_self_join
    )
    candidates = shuffle_join(endpoints, target_cells, ["list", "asks"]).filter(
        must_compare
    )
    members = endpoints.select("node", "size", cell, lit(True).alias("is_member"))
    assignments = members.union(candidates.select("node", "size", "cell", lit(False)))
    return materialize(assignments.distinct(), "seats")


def _verify(
    seats: DataFrame, sets: DataFrame, threshold: JaccardThreshold, block_shingles: int
) -> DataFrame:
    """Compare every block of a cell's members with every block of its candidate matches."""
    is_member = col("is_member")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("size") + _SET_WEIGHT)) / block_shingles)

    grids = group_summary(
        seats,
        ["cell"],
        count_blocks(is_member).alias("rows"),
        count_blocks(~is_member).alias("columns"),
    )
    num_blocks = when(is_member, col("rows")).otherwise(col("columns"))
    block = pmod(xxhash64("node"), num_blocks)
    other_block = col("other")
    other_block_ids = explode(
        sequence(lit(0), col("rows") + col("columns") - num_blocks - 1)
    )
    to_verify = shuffle_join(seats, grids.filter(col("columns") > 0), "cell")
    tiled = shuffle_join(to_verify, sets, "node").withColumn("other", other_block_ids)
    tiled = tiled.select(
        "cell",
        when(is_member, array(block, other_block))
        .otherwise(array(other_block, block))
        .alias("tile"),
        "is_member",
        "node",
        "tokens",
    )
    tiles = tiled.repartition(task_count(sets.sparkSession), "cell", "tile").groupBy(
        "cell", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold), "src long, dst long"
    )


def _verify_tile(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return edges from the matched sets in the tile to the root member of their component."""
    members = tile.filter(tile["is_member"])
    candidates = tile.filter(pc.invert(tile["is_member"]))
    left = _to_shingle_sets(members["tokens"])
    right = _to_shingle_sets(candidates["tokens"])
    sizes = np.diff(left.bounds)[:, None], np.diff(right.bounds)
    roots = np.concatenate(
        label_bipartite_components(
            threshold.is_reached(intersection_sizes(left, right), *sizes)
        )
    )
    nodes = np.concatenate((members["node"].to_numpy(), candidates["node"].to_numpy()))
    linked = np.flatnonzero(
        (roots < members.num_rows) & (roots != np.arange(len(roots)))
    )
    return pa.table({"src": nodes[linked], "dst": nodes[roots[linked]]})


def _compute_shingles(column: pa.Array, shingle_words: int) -> dict[str, pa.Array]:
    return {
        "tokens": _to_list_array(
            *ShingleSets.of_shingles(TextBatch.of(column), shingle_words)
        )
    }


def _to_list_array(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), hashes.view(np.int64))


def _to_shingle_sets(column: pa.Array | pa.ChunkedArray) -> ShingleSets:
    tokens = pc.list_flatten(column).to_numpy().view(np.uint64)
    return ShingleSets(
        tokens, lengths_to_bounds(pc.list_value_length(column).to_numpy())
    )
