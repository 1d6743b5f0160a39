from statistics import fmean

import pytest
from pyspark.sql import functions as F

from stockpot.llm import quality, queries
from stockpot.llm.quality import (
    fit_reference_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_words,
    get_texts_by_id,
)
from tests.support import assert_same_rows, index_by, collect_rows

CLEAN_TEXTS = {seed: " ".join(generate_words(seed, 200)) for seed in range(40)}
# Synthetic, deliberately corrupted texts that only the histogram checks can detect.
LOW_QUALITY_TEXTS = {
    100: " ".join(generate_words(100, 200)).upper(),
    101: "$$$ ".join(generate_words(101, 200)),
    102: " | ".join(dict.fromkeys(generate_words(102, 200))),
    103: " ".join(word for word in generate_words(103, 300) if len(word) > 3),
}


def rejected(verdicts_df):
    return {row.doc_id for row in verdicts_df.filter("NOT kept").collect()}


def test_jensen_shannon_distance_matches_expected_values(spark):
    pairs = [
        ([1, 0], [0, 5]),
        ([2, 6], [1, 3]),
        ([5, 0, 1, 9], [1, 4, 0, 2]),
        ([0, 0], [1, 1]),
    ]
    df = spark.createDataFrame(pairs, "one array<int>, other array<int>")
    distances = [
        row[0] for row in df.select(jensen_shannon_distance(df.one, df.other)).collect()
    ]
    assert distances == [1, 0, pytest.approx(plain.jensen_shannon(*pairs[2])), None]


def test_counts_are_exact_and_verdicts_agree_with_labels(spark, data, compiled):
    rows = index_by(collect_rows(queries.quality_verdicts(spark, data.dir)), "doc_id")
    texts = get_texts_by_id(data)
    assert rows.keys() == texts.keys()
    assert all(
        plain.base_counts(texts[doc_id]).items() <= row.items()
        for doc_id, row in rows.items()
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]]) for label in data.rows("labels")
    ]
    assert (
        fmean(
            row["kept"]
            for is_good, row in labeled_rows
            if is_good and not row["base_failed"]
        )
        > 0.99
    )
    assert (
        fmean(
            row["kept"]
            for is_good, row in labeled_rows
            if not is_good and not row["base_failed"]
        )
        < 0.1
    )


@pytest.mark.parametrize("broadcast_languages", [10, 0])
def test_distances_and_verdicts_match_brute_force_with_and_without_broadcast(
    spark, tiny, as_if_large, monkeypatch, broadcast_languages
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LANGUAGES", broadcast_languages)
    verdicts_df = queries.quality_verdicts(spark, tiny.dir).select(
        "doc_id", "kept", "char_distance", "word_distance"
    )
    assert_same_rows(verdicts_df, plain.quality_verdicts(tiny.rows("documents")))


def test_low_quality_duplicates_do_not_dominate_reference_profile(spark):
    duplicates = dict.fromkeys(range(200, 300), LOW_QUALITY_TEXTS[100])
    verdicts_df = evaluate_quality(
        documents(spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | duplicates)
    )
    assert (
        rejected(verdicts_df.filter("NOT base_failed"))
        == LOW_QUALITY_TEXTS.keys() | duplicates.keys()
    )


def test_short_texts_and_unknown_languages_use_only_character_distance(spark):
    references = fit_reference_profiles(documents(spark, CLEAN_TEXTS))
    assert references.table.filter("lang = 'en'").first().common_words[:5] == [
        "and",
        "in",
        "of",
        "the",
        "to",
    ]
    short_row = evaluate_quality(
        documents(spark, {1: " ".join(LOW_QUALITY_TEXTS[103].split()[:20])}), references
    ).first()
    assert short_row.kept and short_row.word_distance is None
    unknown_lang_df = evaluate_quality(
        documents(spark, LOW_QUALITY_TEXTS).withColumn("lang", F.lit("fi")), references
    )
    assert rejected(unknown_lang_df) >= {100, 101} and 103 not in rejected(
        unknown_lang_df
    )


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_rows(evaluate_quality(docs))
    assert len(rows) == docs.count()
    assert all(
        plain.base_counts(row["text"]).items() <= row.items() and row["row"] == "row"
        for row in rows
    )
    assert all(row["kept"] == (not row["base_failed"]) for row in rows)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_words_is_fully_rejected(spark, texts):
    assert rejected(evaluate_quality(documents(spark, texts))) == texts.keys()
