import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, when

from cartcast.llm import queries
from cartcast.llm.text_cnn import EncodedTexts, TextCnn
from cartcast.llm.toxicity import calibrate_thresholds, fit_toxicity_filter
from cartcast.llm.training import SampleLimit, bounded_sample, is_held_out
from cartcast.sources.literals import literal_df, empty_df
from cartcast.sources.tables import write_table
from tests.llm.brute_force import assert_gradients_match
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)
from tests.measures import auc
from tests.sessions import to_sorted_pandas, to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["zorgle", "quibnax", "vrelmot"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["a b c d", "e f", "b g h"])
    labels = [1, 0, 0]
    initial_model = TextCnn.fit(texts[:0], np.zeros(0, int))
    layers = {
        name: values.astype(float) for name, values in initial_model.layers.items()
    }
    model = TextCnn(rng.normal(size=initial_model.embeddings.shape), layers)
    gradients, buckets, embedding_gradients = model.gradients(
        EncodedTexts.of(texts), np.array(labels)
    )
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], buckets, embedding_gradients)

    def compute_loss():
        return -np.log(
            np.where(labels, model.scores(texts), 1 - model.scores(texts))
        ).mean()

    assert_gradients_match(
        compute_loss, {**layers, "embeddings": model.embeddings}, gradients
    )


def test_wider_filters_learn_toxic_phrase_of_non_toxic_words():
    rng, labels = random.Random(1), np.arange(700) % 2
    phrases = ["lost and then get", "and then get lost"]
    texts = pa.array(
        [
            f"{generate_text(rng, 8, 40)} {phrases[label]} {generate_text(rng, 8, 40)}"
            for label in labels
        ]
    )
    model = TextCnn.fit(texts[:600], labels[:600])
    assert np.mean((model.scores(texts[600:]) >= 0.5) == labels[600:]) >= 0.95


def test_detects_toxic_words_regardless_of_position_or_case_and_scores_edge_cases(
    spark,
):
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 40, 300)} {rng.choice(TOXIC_WORDS) * (n % 4 == 0)} w1"
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (1, None),
        (4, 1),
        (None, 1),
        (999, 1),
    ]
    toxicity_filter = fit_toxicity_filter(
        create_documents_df(spark, texts), literal_df(spark, labels, LABEL_SCHEMA)
    )
    long_text = generate_text(rng, 100_000, 300)
    unseen_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} ZORGLE!! Quibnax.",
        "vrelmot",
        "vrelmot",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, unseen_texts, [None] * len(unseen_texts)), "score"
    )
    actual = collect_in_input_order(toxicity_filter.apply(docs))
    assert actual["rejected"] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [True] * 3
    assert actual["score"][0] == actual["score"][1] and all(
        0 <= score <= 1 for score in actual["score"]
    )
    assert toxicity_filter.apply(create_documents_df(spark, [])).collect() == []


def test_rejects_nothing_without_labels(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    toxicity_filter = fit_toxicity_filter(docs, empty_df(spark, LABEL_SCHEMA))
    assert not any(collect_in_input_order(toxicity_filter.apply(docs))["rejected"])


def test_calibrates_threshold_per_language_with_enough_examples(spark):
    scores_by_lang = {"de": (0.105, 0.305), "en": (0.705, 0.905), "fr": (0.1, 0.9)}
    rows = [
        (lang, label, scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    scored_df = literal_df(
        spark, [*rows, ("es", 1, 0.2)], "lang string, label int, score double"
    )
    assert to_sorted_tuples(calibrate_thresholds(scored_df)) == [
        ("de", 0.3),
        ("en", 0.71),
        ("fr", 0.5),
    ]


def test_bounded_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = [f"{number:04d}" * 5 for number in range(100)]
    docs = create_documents_df(spark, [*texts * 2, None, "x" * 5000])
    assert len(bounded_sample(docs, "text", SampleLimit(rows=30, bytes=10**6))) == 30
    sampled_texts = set(
        bounded_sample(docs, "text", SampleLimit(rows=1000, bytes=210)).to_pylist()
    )
    assert len(sampled_texts) == 10 and sampled_texts < set(texts)


def test_query_generalizes_to_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scores = to_sorted_pandas(queries.toxicity_scores(spark, sample_dir), "doc_id")
    held_out = scores[scores.held_out].merge(to_sorted_pandas(labels_df))
    assert auc(held_out.score, held_out.toxic) >= 0.9
    assert (held_out.predicted == held_out.toxic).mean() >= 0.92

    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    write_table(labels_df.withColumn("toxic", flipped_label), str(tmp_path), "labels")
    write_table(docs.withColumn("lang", lit("xx")), str(tmp_path), "documents")
    rerun_scores = to_sorted_pandas(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id"
    )
    np.testing.assert_allclose(rerun_scores.score, scores.score, atol=1e-6)
