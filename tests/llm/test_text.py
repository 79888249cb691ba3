import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.arrays import interval_mask, label_bipartite_components
from cartcast.llm.frames import with_global_rank
from cartcast.llm.text import TextBatch, binary_array
from tests.llm.brute_force import find_connected_components, words_of
from tests.sessions import to_sorted_tuples

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé茶 \n\t\x00\x1c ", max_size=30), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    batch = TextBatch.of(pa.array(["cut off", *texts], pa.string())[1:])
    words = batch.words()
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().cast(pa.string()).to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )
    normalized = binary_array(*batch.single_spaced()).cast(pa.string()).to_pylist()
    assert normalized == [" ".join(words_of(text)) for text in texts]


def test_word_hash_depends_on_all_bytes_and_their_order():
    words = [
        "a" * 40,
        "a" * 39 + "b",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(TextBatch.of(pa.array(words)).words().hashes())) == len(words)


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 6))))
def test_interval_mask_matches_union_of_intervals(intervals):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    expected = {
        index for start, length in intervals for index in range(start, start + length)
    }
    assert set(np.flatnonzero(interval_mask(starts, starts + lengths, 26))) == expected


@given(st.sets(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=22))
def test_bipartite_component_labels_match_brute_force(edges):
    adjacency = np.zeros((12, 12), bool)
    for edge in edges:
        adjacency[edge] = True
    expected = find_connected_components(
        24, [(row, 12 + column) for row, column in edges]
    )
    assert np.concatenate(label_bipartite_components(adjacency)).tolist() == [
        min(root, 12) for root in expected
    ]


def test_global_rank_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    ranked_df = with_global_rank(
        spark.range(500).selectExpr("id * 7 % 500 AS value"), "value"
    )
    assert len(ranked_df.inputFiles()) > 4
    assert to_sorted_tuples(ranked_df) == [(value, value) for value in range(500)]
