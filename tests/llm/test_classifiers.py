"""Tests for toxicity scoring and language identification on held-out documents. Texts built here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs, toxicity
from reelrank.llm.language import (
    LanguageModel,
    NGrams,
    fit_language_model,
    filter_identified_languages,
    make_codewords,
)
from reelrank.sources.scratch import create_local_df
from reelrank.sources.store import Store
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, input_rows, random_text
from tests.support import assert_same_rows, session_settings, to_tuples

# Invented insults.
INSULTS = ["grobnik", "snarfle", "vexmuck", "drubwit"]


def make_toxic_text(seed):
    words = random_text(seed, 60).split()
    for index in (7, 30, 50):
        words[index] = random.Random(seed + index).choice(INSULTS)
    return " ".join(words)


def make_language_text(language, seed, n_words=60):
    """Generate text in a synthetic language with its own 12 syllables."""
    syllable_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        syllable_rng.choice("bdfgklmnprstжд") + syllable_rng.choice("aeiouüя")
        for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    # A third of the examples are near-duplicates of one toxic text containing words found nowhere else.
    rows = [(random_text(seed, 60), 0) for seed in range(500)] + [
        (make_toxic_text(seed), 1) for seed in range(500, 600)
    ]
    rows += [
        (f"{make_toxic_text(7)} the quokka likes marmalade {i}", 1) for i in range(300)
    ]
    return toxicity.fit_toxicity_model(
        create_local_df(spark, rows, "text string, toxic int")
    )


@pytest.fixture(scope="module")
def many_languages(spark):
    rows = [
        (make_language_text(language, seed), f"l{language:02d}")
        for language in range(12)
        for seed in range(3 + 10 * language)
    ]
    rows += [("123", "digits"), (None, "none")]
    return fit_language_model(create_local_df(spark, rows, "text string, lang string"))


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(
    spark, large_dir
):
    labels = dict(input_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = jobs.score_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(held_out_pairs).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01


def test_detects_insults_case_insensitively_and_at_end_of_long_text(
    spark, insult_model
):
    toxic = [
        "GROBNIK!",
        "you “Snarfle”, you",
        make_toxic_text(999),
        f"{random_text(1, 50_000)} {make_toxic_text(998)}",
    ]
    clean = [None, "", random_text(1000, 50_000), "the quokka likes marmalade"]
    df = create_local_df(
        spark, [(text, "mine") for text in toxic + clean], "text string, score string"
    )
    assert to_tuples(
        toxicity.drop_toxic(df, insult_model, jobs.TOXICITY_THRESHOLD)
    ) == [(text, "mine") for text in clean]


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    documents_df, labels_df = (
        jobs.read_corpus_table(spark, small_dir, name)
        for name in ("documents", "labels")
    )
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    flipped_df = labels_df.withColumn(
        "toxic", F.when(id_hash % 4 == 2, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert jobs.train_toxicity_model(
        documents_df, flipped_df
    ) == jobs.train_toxicity_model(documents_df, labels_df)
    relabelled_df = documents_df.withColumn(
        "lang", F.when(id_hash % 3 == 1, "xx").otherwise(F.col("lang"))
    )
    assert jobs.train_language_model(relabelled_df).languages == [
        "de",
        "en",
        "es",
        "fr",
    ]


def test_label_join_without_broadcast_matches_broadcast_join(
    spark, odd_corpus, monkeypatch
):
    input_dfs = [
        jobs.read_corpus_table(spark, odd_corpus, name)
        for name in ("documents", "labels")
    ]
    broadcast_rows = to_tuples(toxicity.join_toxicity_labels(*input_dfs))
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            to_tuples(toxicity.join_toxicity_labels(*input_dfs)), broadcast_rows
        )
    assert sorted(label for _, label in broadcast_rows) == [0, 0, 1, 1, 5, 5]


@pytest.mark.parametrize("job", [jobs.score_toxicity, jobs.identify_languages])
def test_scores_every_edge_case_row_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, job
):
    rows = job(spark, odd_corpus).collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
    for row, (_, text, _) in zip(rows, EDGE_CASE_DOCUMENTS, strict=True):
        if job is jobs.identify_languages:
            assert row.lang_pred == (
                "en" if any(map(str.isalpha, text or "")) else "und"
            )
        else:
            assert row.predicted == (row.score >= 0.3)
    assert job(spark, empty_corpus).collect() == []


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    languages = dict(input_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = jobs.identify_languages(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == {
        key for key in languages if zlib.crc32(str(key).encode()) % 3 == 1
    }
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id] and not row.ambiguous
                for row in rows
            ]
        )
        > 0.98
    )


def test_identifies_all_languages_despite_class_imbalance(spark, many_languages):
    rows = [
        (make_language_text(language, seed, 20), f"l{language:02d}")
        for language in range(12)
        for seed in range(1000, 1020)
    ]
    predictions = many_languages.identify(
        create_local_df(spark, rows, "text string, lang string")
    ).collect()
    assert len(many_languages.languages) == 12 and all(
        row.lang_pred == row.lang and not row.ambiguous for row in predictions
    )


def test_drops_texts_without_letters_or_in_unknown_script(spark, many_languages):
    texts = [
        make_language_text(3, 2000),
        None,
        "12 + 3",
        "映画が好きです。今日は晴れです。",
        "ελληνικό κείμενο εδώ",
    ]
    df = create_local_df(
        spark, [(text, "mine") for text in texts], "text string, ambiguous string"
    )
    assert to_tuples(filter_identified_languages(df, many_languages)) == [
        (texts[0], "mine")
    ]


def test_model_without_language_labels_drops_only_texts_without_letters(spark):
    df = create_local_df(
        spark,
        [("words", None), ("123", None), (None, None)],
        "text string, lang string",
    )
    model = fit_language_model(df)
    assert {row.lang_pred for row in model.identify(df).collect()} == {"und"}
    assert to_tuples(filter_identified_languages(df, model)) == [("words", None)]


def test_models_round_trip_through_save_and_load(
    spark, output_dir, insult_model, many_languages
):
    with Store(spark, output_dir).publish("filters") as version:
        insult_model.save(version)
        many_languages.save(version)
    saved_version = Store(spark, output_dir).current("filters")
    df = create_local_df(
        spark,
        [(make_language_text(language, 77),) for language in range(12)],
        "text string",
    )
    assert toxicity.ToxicityModel.load(saved_version) == insult_model
    assert to_tuples(LanguageModel.load(saved_version).identify(df)) == to_tuples(
        many_languages.identify(df)
    )


def test_margins_are_batch_independent_and_use_full_text(many_languages):
    texts = [
        make_language_text(0, 1),
        "",
        f"{make_language_text(1, 1, 7000)} {make_language_text(2, 1, 30_000)}",
        "İ",
        make_language_text(3, 1),
    ]
    ngrams = NGrams()
    batched = many_languages.margins(pa.array(texts), ngrams)
    unbatched = np.vstack(
        [many_languages.margins(pa.array([text]), ngrams) for text in texts]
    )
    assert (
        np.array_equal(batched, unbatched, equal_nan=True)
        and many_languages.decode(batched)[0][2] == 2
    )


@pytest.mark.parametrize("n_languages, distance", [(2, 1), (4, 4), (6, 16), (40, 16)])
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codewords = make_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= distance


def test_decode_corrects_single_bit_errors_flags_ties_and_weights_by_reliability():
    codewords = make_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)

    def decode(margins, reliabilities=uniform_weights):
        best, scores = LanguageModel(
            list("abcd"), codewords, None, None, None, reliabilities
        ).decode(margins[None])
        return best[0], scores[0]

    for bit in range(7):
        assert decode(codewords[2] * np.where(np.arange(7) == bit, -1.0, 1.0))[0] == 2
    midpoint = (codewords[1] + codewords[2]) / 2
    assert decode(midpoint)[1] == pytest.approx(0)
    shared_bit_weights = np.where(
        np.arange(4)[:, None] == 2, (midpoint != 0) / 3, uniform_weights
    )
    assert decode(midpoint, shared_bit_weights)[0] == 2
