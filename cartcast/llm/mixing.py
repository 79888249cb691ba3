"""Resample sources to target weights using only DataFrame functions.

Every document in a source has the same expected number of copies, set by the source's target. The
integer part is always included, and the fractional part is rounded by size-weighted pivotal
sampling (Deville and Tillé, 1998): mass is transferred at random between two undecided documents
until one is selected or rejected. This preserves each document's inclusion probability and the
source's total. The pairwise steps run as a tree aggregation, in which each node resolves all but
one of its documents and passes that one to its parent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartcast.functions.draws import uniform
from cartcast.llm.frames import pack_row, with_global_rank, unpack_row
from cartcast.llm.text import word_count
from cartcast.operators.joins import broadcast_if_small, shuffle_join
from cartcast.workspace import materialize

FAN_IN = 64

# Aggregation state of a tree node: its one undecided document and the documents rounded up so far.
_STATE_SCHEMA = "struct<serial: long, size: double, mass: double, winners: array<long>>"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_global_rank(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    index = (col("rank") % len(weights)).cast("int")
    return sources.select(
        "source", lit(list(map(float, weights)))[index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``size``, ``source_size`` and ``target`` (in words) and the number of sampled ``copies``.

    ``budget`` times the total word count is split across sources in proportion to ``weight``,
    summed over each source's rows in ``weights``. A target is capped at ``max_copies`` times the
    source size, and the excess is redistributed to the other sources. A source's sampled word count
    is within half a document of its target, because the last undecided document, at the root of
    its tree, is rounded to the nearest whole number of copies.

    A null source is treated like any other, and a source without a positive weight has target 0.
    Null texts and texts without words have size 0 and no copies. Duplicate rows are sampled
    individually. The result depends only on the rows and the seed. Existing columns with the same
    name as an output column are overwritten.
    """
    if fan_in < 2 or budget < 0 or max_copies < 1:
        raise ValueError("Needed are fan_in >= 2, budget >= 0 and max_copies >= 1.")
    sized_docs = pack_row(
        docs,
        source=struct("source"),
        size=word_count("text"),
        lot=xxhash64(lit(seed), "doc_id", "text"),
        serial=monotonically_increasing_id(),
    )
    materialized = materialize(sized_docs, "sized-documents")
    leaves = with_global_rank(materialized.drop("row"), "source", "lot", "serial")
    totals = leaves.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min("rank").alias("first_rank"),
        count("*").alias("documents"),
    )
    source_weights = weights.groupBy(struct("source").alias("source")).agg(
        greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight")
    )
    sources = materialize(
        totals.join(source_weights, "source", "left").fillna(0.0), "sources"
    )
    source_count, max_docs, total_words = sources.agg(
        count("*"), F.max("documents"), F.sum("source_size")
    ).first()
    targets = _with_targets(sources, budget * (total_words or 0), max_copies)
    targets = broadcast_if_small(targets, source_count)

    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    candidates = leaves.join(targets, "source").select(
        col("first_rank").alias("tree"),
        (col("rank") - col("first_rank")).alias("place"),
        "serial",
        col("size").cast("double"),
        (expected_copies % 1 * col("size")).alias("mass"),
    )
    rounded_up = _select_pivotal_sample(
        candidates.filter(col("mass") > 0), max_docs or 0, fan_in, seed
    )
    with_extra = shuffle_join(
        materialized, rounded_up.withColumn("extra", lit(1)), "serial", "left"
    )
    return unpack_row(
        with_extra.join(targets, "source"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=floor(expected_copies) + coalesce("extra", lit(0)),
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    once_per_copy = explode(array_repeat("copies", col("copies").cast("int")))
    return mixed_docs.withColumn("copies", once_per_copy)


def _with_targets(sources: DataFrame, word_budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = (word_budget - (capped_words or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def _select_pivotal_sample(
    candidates: DataFrame, num_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``serial`` of each candidate whose ``mass`` is rounded up to its ``size``."""
    selected = []
    while num_leaves > 1:
        draw = uniform(f"pivot {len(selected)}", seed, "tree", "place").alias("draw")
        candidate = struct("place", "serial", "size", "mass", draw)
        parent = expr(f"place div {fan_in}").alias("parent")
        nodes = candidates.groupBy("tree", parent).agg(
            collect_list(candidate).alias("entrants")
        )
        initial_state = struct(lit(-1), lit(0), lit(0), array()).cast(_STATE_SCHEMA)
        outcome = aggregate(sort_array("entrants"), initial_state, _pivotal_step).alias(
            "outcome"
        )
        reduced = materialize(
            nodes.select("tree", col("parent").alias("place"), outcome), "duels"
        )
        selected.append(reduced.select(explode("outcome.winners").alias("serial")))
        candidates = reduced.select("tree", "place", "outcome.*")
        num_leaves = -(-num_leaves // fan_in)
    selected.append(candidates.filter(2 * col("mass") >= col("size")).select("serial"))
    return reduce(DataFrame.union, selected).filter(col("serial") >= 0)


def _pivotal_step(holder: Column, rival: Column) -> Column:
    """Transfer mass between two documents until one reaches its size or 0.

    ``holder`` is the aggregation state and ``rival`` is the next candidate. The document left
    undecided is carried forward in the returned state.
    """
    total_mass = holder["mass"] + rival["mass"]
    max_mass = least(holder["size"], total_mass)
    min_mass = greatest(total_mass - rival["size"], lit(0.0))
    holder_gains = rival["draw"] * (max_mass - min_mass) < holder["mass"] - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected = array_append(holder["winners"], recipient["serial"])
        if_selected = struct(
            donor["serial"], donor["size"], total_mass - recipient["size"], selected
        )
        if_undecided = struct(
            recipient["serial"], recipient["size"], total_mass, holder["winners"]
        )
        return when(
            total_mass >= recipient["size"], if_selected.cast(_STATE_SCHEMA)
        ).otherwise(if_undecided.cast(_STATE_SCHEMA))

    return when(holder_gains, transfer_mass(holder, rival)).otherwise(
        transfer_mass(rival, holder)
    )
