"""Test text quality metrics and divergence from language profiles."""

import random
import re
from collections import Counter
from math import log, log2, sqrt
from statistics import median

import pytest
import regex

from barsift.llm import expected_sql, jobs
from barsift.llm.quality_rules import apply_quality_rules, fit_profiles
from barsift.operators.skew import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    make_documents_df,
    sort_rows,
    make_corrupted_text,
    make_prose,
    collect_sorted_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_js_distance(counts: list[int], shares: list[float]) -> float:
    pairs = [
        (count / sum(counts), share)
        for count, share in zip(counts, shares, strict=True)
    ]
    return sqrt(
        sum(p * log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p)
    )


def reference_verdict(text: str, profiles: list) -> bool:
    def get_char_bin(character: str) -> int:
        patterns = (
            r"[\p{Lu}\p{Lt}]",
            r"[\p{Lo}\p{Lm}\p{M}]",
            r"\p{N}",
            r"(?![#*%&@_/\\])\p{P}",
        )
        patterns += ("(?!)", r"\p{Ll}", "[ \t-\r]")
        return next(
            (
                index
                for index, pattern in enumerate(patterns)
                if regex.match(pattern, character)
            ),
            4,
        )

    def exceeds_threshold(
        distance: float, threshold: float, length: int, min_length: int, n_bins: int
    ) -> bool:
        return length >= min_length and distance**2 > threshold**2 + 2 * (
            n_bins - 1
        ) / (8 * log(2) * length)

    n_words, *_, base_failed = reference_metrics(text)
    if base_failed:
        return False
    char_counts = [0] * 7
    term_counts = Counter(re.findall(r"[^ \t-\r.,]+", text.lower()))
    comparisons = []
    for character, count in Counter(text).items():
        char_counts[get_char_bin(character)] += count
    for profile in profiles:
        common_counts = [term_counts[word] for word in profile.words]
        char_distance = reference_js_distance(char_counts, profile.char_shares)
        word_distance = reference_js_distance(
            [*common_counts, term_counts.total() - sum(common_counts)],
            profile.word_shares,
        )
        diverges = exceeds_threshold(
            char_distance, 0.17, n_words, 25, 7
        ) or exceeds_threshold(
            word_distance, 0.28, term_counts.total(), 60, len(common_counts) + 1
        )
        comparisons.append((char_distance + word_distance, diverges))
    return not min(comparisons)[1]


@pytest.fixture(scope="module")
def profiles(spark):
    """Fit profiles on a corpus where a third of the documents are low quality and two languages have one document each."""
    texts = [
        *(make_prose(seed, 300) for seed in range(40)),
        *(make_corrupted_text(seed, 300) for seed in range(10)),
        *["spam " * 900] * 10,
    ]
    return fit_profiles(
        make_documents_df(
            spark,
            [*enumerate(texts), (90, "раз два", "ru"), (91, None), (92, "x", None)],
        )
    )


def test_low_quality_documents_do_not_distort_profile(profiles):
    english = profiles.where("lang = 'en'").first()
    assert (
        english.words[:4] == ["the", "of", "to", "and"] and "spam" not in english.words
    )
    assert sum(english.word_shares) == pytest.approx(1) and english.char_shares[4] == 0


def test_word_shares_count_all_words_in_language_and_pooled_profiles(spark):
    texts = [
        ("b a b, c. B d", "en"),
        ("c a", "en"),
        ("ja", "de"),
        (" \n.", "fr"),
        ("si " * 11, "es"),
    ]
    df = make_documents_df(
        spark, [(doc_id, text, lang) for doc_id, (text, lang) in enumerate(texts)]
    )
    assert collect_sorted_rows(
        fit_profiles(df, common_words=2, half_trust_documents=0),
        "lang",
        "words",
        "word_shares",
    ) == [
        (None, ["b", "a"], pytest.approx([3 / 9, 2 / 9, 4 / 9])),
        ("de", ["ja"], [1, 0]),
        ("en", ["b", "a"], [3 / 8, 2 / 8, 3 / 8]),
        ("es", [], [1]),
        ("fr", [], [1]),
    ]


def test_char_shares_are_medians_over_all_texts_including_repetitive_ones(spark):
    texts = [
        "Aaaaaaaaaa",
        "AAAaaaaa11",
        "AAAaaaaa11",
        "A111111aaa",
        "AAAAAAAAa1",
        "a " * 50,
    ]
    patterns = ("[A-Z]", "(?!)", "[0-9]", "(?!)", "(?!)", "[a-z]", " ")
    medians = [
        median(len(re.findall(pattern, text)) / len(text) for text in texts)
        for pattern in patterns
    ]
    df = make_documents_df(
        spark, [*enumerate(texts), (8, "ja", "de"), (9, "0 0.5", "de")]
    )
    english = (
        fit_profiles(df, common_words=1, half_trust_documents=0)
        .where("lang = 'en'")
        .first()
    )
    assert english.share == 6 / 8
    assert english.char_shares == pytest.approx(
        [value / sum(medians) for value in medians]
    )


def test_filters_only_corrupted_text_regardless_of_language_size_and_count(spark):
    rows = [(make_prose(seed, 150), f"lang{seed % 300}") for seed in range(600)]
    rows += [
        (make_corrupted_text(1, 150), f"of{size}")
        for size in (1, 9, 10)
        for _ in range(size)
    ] + [(make_corrupted_text(2, 150), "lang299")]
    df = make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    passed_df = apply_quality_rules(df, fit_profiles(df)).where("kept")
    assert collect_sorted_rows(passed_df, "doc_id") == [
        (doc_id,) for doc_id in range(600)
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_rare_language_is_evaluated_against_its_own_profile(
    spark, profiles, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    numeric_profile_df = spark.sql(
        "SELECT 'nu', 1e-4, array(0, 0, 0.75, 0, 0, 0, 0.25D), array('100'), array(0.5D, 0.5D)"
    )
    text = " ".join(f"100 {number}" for number in range(200, 300))
    df = with_conflicting_columns(
        make_documents_df(spark, [(1, text, "nu"), (2, text, "en"), (3, text, "new")]),
        "profile",
    )
    assert collect_sorted_rows(
        apply_quality_rules(df, profiles.union(numeric_profile_df)).where("kept"),
        "nearest_lang",
    ) == [("nu",)]


def test_job_matches_sql_metrics_and_keeps_clean_documents(spark, tables):
    verdicts = jobs.quality_verdicts(spark, tables.folder).toArrow()
    assert_tables_equal(
        verdicts.select(METRIC_COLUMNS),
        run_sql(tables.folder, expected_sql.TEXT_METRICS_SQL),
    )
    labelled = verdicts.to_pandas().merge(
        run_sql(tables.folder, "FROM labels").to_pandas()
    )
    assert not labelled.query("base_failed").kept.any()
    assert labelled.query("quality == 1 and not base_failed").kept.mean() > 0.99
    assert labelled.query("quality == 0 and not base_failed").kept.mean() < 0.15
    language_profiles = (
        fit_profiles(jobs.read_documents(spark, tables.folder))
        .where("lang IS NOT NULL")
        .collect()
    )
    actual = verdicts.to_pandas().merge(
        run_sql(tables.folder, "SELECT doc_id, text FROM documents").to_pandas()
    )
    assert actual.kept.tolist() == [
        reference_verdict(text, language_profiles) for text in actual.text
    ]


def test_metrics_match_reference_on_edge_case_rows(spark, profiles):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "\n", "#\r\n"], k=size))
        for size in range(0, 400, 8)
    ]
    boundary_texts = [
        " ".join([*"abcdefghijklmno" * 2, *map(str, range(n_unique))])
        for n_unique in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "w " * 8,
        "w " * 9,
        make_prose(1, 60_000) * 2,
        "x\n" * 50_000,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            make_documents_df(spark, rows), "kept", "n_words", "words"
        ),
        profiles,
    )
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS) == sort_rows(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_distances_match_jensen_shannon_reference(spark, profiles):
    english = profiles.where("lang = 'en'").first()
    text = "The 語 of THE 42 kalo, mi & the_end.\n"
    terms = re.findall(r"[^\s.,]+", text.lower())
    common_counts = [terms.count(word) for word in english.words]
    row = apply_quality_rules(make_documents_df(spark, [(1, text)]), profiles).first()
    assert row.char_distance == pytest.approx(
        reference_js_distance([4, 1, 2, 2, 2, 16, 9], english.char_shares)
    )
    assert row.word_distance == pytest.approx(
        reference_js_distance(
            [*common_counts, len(terms) - sum(common_counts)], english.word_shares
        )
    )


def test_verdicts_respect_minimum_lengths_and_language_fallbacks(spark, profiles):
    keywords = [word for word in make_prose(7, 900).split() if len(word) > 5]
    cases = [
        (True, make_prose(100, 25), "en"),
        (True, make_prose(101, 5000), None),
        (False, make_corrupted_text(102, 80), "en"),
        (False, make_corrupted_text(103, 80), None),
        (False, " ".join(keywords), "en"),
        (True, " ".join(keywords[:30]), "en"),
        (False, " ".join(keywords), "ru"),
        (False, make_corrupted_text(105, 80), "never seen"),
        (True, make_prose(106, 80), "never seen"),
        (False, make_prose(104, 19), "ru"),
    ]
    df = make_documents_df(
        spark, [(doc_id, text, lang) for doc_id, (_, text, lang) in enumerate(cases)]
    )
    passed_df = apply_quality_rules(df, profiles).where("kept")
    assert collect_sorted_rows(passed_df, "doc_id") == [
        (doc_id,) for doc_id, case in enumerate(cases) if case[0]
    ]
    plan = passed_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and plan.count("Generate") == 1


def test_only_base_rules_apply_without_profiles(spark):
    empty_profiles_df = fit_profiles(make_documents_df(spark, []))
    assert (
        empty_profiles_df.isEmpty()
        and apply_quality_rules(
            make_documents_df(spark, []), empty_profiles_df
        ).isEmpty()
    )
    result_df = apply_quality_rules(
        make_documents_df(spark, [(1, make_corrupted_text(1, 50), None), (2, None)]),
        empty_profiles_df,
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept", "nearest_lang") == [
        (1, True, None),
        (2, False, None),
    ]
