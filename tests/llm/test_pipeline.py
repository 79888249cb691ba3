import random

import pandas as pd
import pytest

import corpus_pipeline
from cartcast.llm.queries import REPEATED_WORDS
from cartcast.workspace import materialize
from tests.llm.brute_force import (
    find_connected_components,
    repeat_masks,
    shingles_of,
    find_similar_pairs,
    words_of,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sorted_table,
    with_conflicting_columns,
)
from tests.sessions import to_sorted_pandas


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tmp_path
):
    pieces = to_sorted_pandas(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    docs = read_sorted_table(sample_dir, "documents").to_pandas()
    non_toxic, deduplicated, trimmed, mixed = results = [
        pd.read_parquet(tmp_path / f"{name}.parquet").sort_values(
            "doc_id", ignore_index=True
        )
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes.equals(docs.dtypes) for result in results)

    labels = read_sorted_table(sample_dir, "labels").to_pandas()
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] >= 0.98 and retention_rates[1] <= 0.1

    pairs = find_similar_pairs(list(map(shingles_of, non_toxic.text)), 80)
    component_roots = sorted(set(find_connected_components(len(non_toxic), pairs)))
    assert deduplicated.equals(non_toxic.iloc[component_roots].reset_index(drop=True))

    doc_words = [tuple(words_of(text)) for text in deduplicated.text]
    expected = {
        doc_id: [word for word, is_removed in zip(words, mask) if not is_removed]
        for doc_id, words, mask in zip(
            deduplicated.doc_id, doc_words, repeat_masks(doc_words, REPEATED_WORDS)
        )
        if not words or not mask.all()
    }
    assert dict(zip(trimmed.doc_id, map(words_of, trimmed.text))) == expected
    assert all(trimmed.n_chars == trimmed.text.str.len())

    assert (
        len(mixed.merge(trimmed)) == len(mixed)
        and mixed.doc_id.value_counts().max() == 2
    )
    word_counts = [
        sum(len(words_of(text)) for text in result.text) for result in (trimmed, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert sorted(pieces.groupby("row_id").doc_id.first()) == mixed.doc_id.tolist()


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 50)] * 2], ids=len
)
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, sample_dir, texts):
    doc_ids = [None, 1, 1, 2] * len(texts)
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, doc_ids), "score", "n_removed", "copies"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        output_df = materialize(stage(spark, docs, sample_dir), "stage")
        assert output_df.dtypes == docs.dtypes
        extra_values = (
            output_df.select("score", "n_removed", "copies", "row").distinct().collect()
        )
        assert list(map(set, extra_values)) == [{"mine"}] * bool(texts)
    assert pack(spark, docs, sample_dir).select("row_id").distinct().count() == len(
        texts
    )
