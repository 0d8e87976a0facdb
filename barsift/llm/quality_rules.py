"""Filter out texts that are too short, too repetitive or match no language profile, using native Spark expressions.

Each text has two histograms: character classes, and word frequencies over a language's common words plus an "other"
bin. Each is compared with the language profile by Jensen-Shannon distance, which is 0 for identical and 1 for disjoint
histograms. Scoring a text needs only its own row and a few profiles, so there is no shuffle if they can be broadcast.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from math import log
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    log1p,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    map_zip_with,
    percentile,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barsift.llm.frames import (
    WORD_PATTERN,
    bind,
    nest,
    build_struct,
    to_text,
    unnest,
    to_words,
)
from barsift.operators.ordering import get_top_n_per_key
from barsift.operators.skew import join_lookup
from barsift.runtime import checkpoint, stage_as_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Character histogram bins, in order: these classes, all other visible characters, lowercase letters and whitespace.
RARE_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"\p{N}",
    r"[\p{P}&&[^#*%&@_/\\]]",
)
# Language labels can be wrong, so each text is also compared with every language with at least this share of texts.
MAJOR_SHARE = 0.02

_START_BITS = 31
_ANY_WORD = ""
_PROFILE_SCHEMA = "struct<lang: string, char_shares: array<double>, words: array<string>, word_shares: array<double>>"
_PROFILE_BYTES = 1024


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.17
    max_word_distance: float = 0.28
    # Shorter texts have too few samples for a reliable histogram comparison.
    char_histogram_min_words: int = 25
    word_histogram_min_words: int = 60
    # Sampling noise adds a squared distance proportional to 1 / words. Tolerate this multiple of its expected value.
    chance_factor: float = 2.0


def fit_profiles(
    documents: DataFrame,
    *,
    common_words: int = 20,
    half_trust_documents: int = 30,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Fit one profile per language from all its texts, plus a pooled profile of all languages with a null ``lang``.

    Each row holds the language's ``share`` of texts, its ``char_shares``, its common ``words``, and ``word_shares`` for
    those words plus an "other" bin. The corpus is scanned once. The result can be saved and applied to other corpora.

    Fitting is robust to noisy input. Character shares are medians across texts, and texts with over 90% repeated
    words are excluded from the word counts. To avoid overfitting small samples, each profile is shrunk towards the
    pooled profile: the weights are equal at ``half_trust_documents`` texts, and their ratio grows with the square of
    the text count. Empty texts are skipped, and a null language is treated as the empty string.
    """
    texts = documents.select(
        _language(lang_col).alias("lang"), to_text(text_col).alias("text")
    ).filter("text != ''")
    bins = range(len(RARE_CHAR_CLASSES) + 3)

    def weighted_medians(shares: Iterable[Column], weight_col: str) -> Column:
        """Return exact weighted medians. Rounding limits each to at most 1,001 distinct input values."""
        return array(
            *(percentile(F.round(share, 3), 0.5, col(weight_col)) for share in shares)
        ).alias("medians")

    shares_by_bin = (when(col("mark.bin") == i, col("mark.share")) for i in bins)
    n_texts = expr("sum(count) FILTER (WHERE mark.bin = 0) AS n")
    counts = expr(
        "map_from_entries(collect_list(if(mark IS NULL, (entry, count), NULL))) AS counts"
    )
    top_entries = _aggregate_top_entries(
        _extract_histogram_entries(texts), common_words
    )
    lang_stats = checkpoint(
        top_entries.groupBy("lang").agg(
            n_texts, weighted_medians(shares_by_bin, "count"), counts
        )
    )
    pooled_entries = lang_stats.select(
        lit("").alias("lang"), explode("counts").alias("entry", "count")
    )
    pooled_words = (
        _aggregate_top_entries(pooled_entries, common_words)
        .groupBy("lang")
        .agg(counts)
        .drop("lang")
        .scalar()
        .alias("counts")
    )
    pooled_medians = weighted_medians((col("medians")[i] for i in bins), "n")
    pooled_stats = checkpoint(
        lang_stats.agg(F.sum("n").alias("n"), pooled_medians).select("*", pooled_words)
    )
    all_stats = lang_stats.unionByName(
        pooled_stats.filter("n > 0"), allowMissingColumns=True
    )
    lang_weight = F.pow("n", 2) / (F.pow("n", 2) + half_trust_documents**2)
    return stage_as_parquet(
        _blend_with_pooled_profile(
            all_stats.withColumn("pool", pooled_stats.select(struct("*")).scalar()),
            lang_weight,
            common_words,
        )
    )


def apply_quality_rules(
    documents: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Add document-level quality metrics and a ``kept`` flag to each row.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and ``SYMBOL_PATTERN`` matches.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in
    windows that occur more than once. ``base_failed`` flags short or repetitive texts. ``char_distance`` and
    ``word_distance`` are distances to the profile of ``nearest_lang``: the row's own language or a major one.
    Languages without a profile fall back to the pooled profile. With no profiles at all, only the base rules apply.

    Null text is treated as empty and fails. Long texts are not truncated, so their words must fit in task memory. Rows
    are evaluated independently, so duplicates get the same result. Ties between profiles are broken by language name.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    profile_struct = struct("lang", "char_shares", "words", "word_shares")
    is_major = col("share") >= MAJOR_SHARE
    inlined_profiles = {
        row[0].lang: row[0].asDict()
        for row in profiles.filter(is_major).select(profile_struct).collect()
    }
    vocabulary = sorted(
        {word for profile in inlined_profiles.values() for word in profile["words"]}
    )
    pooled_profile = from_json(
        lit(json.dumps(inlined_profiles.pop(None)) if inlined_profiles else None).cast(
            "string"
        ),
        _PROFILE_SCHEMA,
    )
    major_profiles = from_json(
        lit(json.dumps(list(inlined_profiles.values()))), f"array<{_PROFILE_SCHEMA}>"
    )
    rows = nest(documents, lang=_language(lang_col), text=col(text_col))
    minor_profiles = profiles.filter(~is_major).select(
        "lang", profile_struct.alias("profile")
    )
    if n_minor := minor_profiles.count():
        rows = join_lookup(
            rows, minor_profiles, ["lang"], _PROFILE_BYTES, n_minor, identity=()
        )
    else:
        rows = rows.withColumn("profile", lit(None).cast(_PROFILE_SCHEMA))
    row_profile = when(
        ~col("lang").isin(*inlined_profiles), coalesce("profile", pooled_profile)
    )
    candidate_profiles = array_compact(array_append(major_profiles, row_profile))

    def is_common(term: Column) -> Column:
        return term.isin(*vocabulary) | array_contains("profile.words", term)

    def compute_metrics(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return build_struct(
            words=bind(
                to_words(text),
                lambda words: _word_counts(words, thresholds.repeat_window),
            ),
            characters=_char_class_counts(text),
            n_dup_lines=bind(
                lines, lambda values: size(values) - size(array_distinct(values))
            ),
            terms=_term_counts(text, is_common),
        )

    def build_result(metrics: Column, nearest: Column) -> Column:
        n_words = metrics["words"]["total"]
        n_repeated = metrics["words"]["repeated"]
        base_failed = (n_words < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * n_words
        )
        return build_struct(
            n_words=n_words,
            word_chars=metrics["characters"]["visible"].cast("long"),
            n_symbols=metrics["characters"]["symbols"].cast("long"),
            n_dup_lines=metrics["n_dup_lines"].cast("long"),
            n_repeat_words=n_repeated,
            base_failed=base_failed,
            kept=~base_failed & ~coalesce(nearest["diverges"], lit(False)),
            nearest_lang=nearest["lang"],
            char_distance=nearest["chars"],
            word_distance=nearest["words"],
        )

    def evaluate_metrics(metrics: Column) -> Column:
        comparisons = transform(
            candidate_profiles,
            lambda profile: _compare_to_profile(metrics, profile, thresholds),
        )
        return bind(
            array_min(comparisons), lambda nearest: build_result(metrics, nearest)
        )

    return unnest(rows, bind(bind(to_text("text"), compute_metrics), evaluate_metrics))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def overlap(p: Column, q: Column) -> Column:
        return when(p * q > 0.0, p * log1p(q / p) + q * log1p(p / q)).otherwise(0.0)

    return sqrt(
        greatest(1 - _array_sum(zip_with(left, right, overlap)) / log(4), lit(0.0))
    )


def _language(lang_col: str | None) -> Column:
    return to_text(lang_col or lit(None))


def _extract_histogram_entries(texts: DataFrame) -> DataFrame:
    """Explode each text into ``entry`` and ``count`` rows, so both histograms can be aggregated in one pass.

    Entries are the text's words, ``_ANY_WORD`` with the total word count, and one entry per character bin. The latter
    encodes the bin index and its rounded share separated by a space, so it cannot collide with a word.
    """
    eligible_terms = bind(
        _extract_terms(col("text")),
        lambda terms: when(10 * size(array_distinct(terms)) >= size(terms), terms),
    )
    shares = _normalise_counts(_char_class_counts(col("text"))["counts"])
    bin_entries = transform(
        shares, lambda share, i: concat_ws(" ", i, F.round(share, 3))
    )
    entries = concat("marks", coalesce(array_append("terms", _ANY_WORD), array()))
    rows = texts.select(
        "lang", eligible_terms.alias("terms"), bin_entries.alias("marks")
    ).select("lang", size("terms").alias("n_terms"), explode(entries).alias("entry"))
    return rows.withColumn(
        "count", when(col("entry") == _ANY_WORD, col("n_terms")).otherwise(1)
    )


def _aggregate_top_entries(entries: DataFrame, n_words: int) -> DataFrame:
    """Sum counts per language for the top words, ``_ANY_WORD`` (ranked first) and each character bin ``mark``."""
    totals = entries.groupBy("lang", "entry").agg(F.sum("count").alias("count"))
    keyed_totals = totals.withColumn(
        "mark", when(col("entry").contains(" "), col("entry"))
    )
    ranked = get_top_n_per_key(
        keyed_totals, ["lang", "mark"], [desc("count"), "entry"], n_words + 1
    )
    bin_index, share = (split("mark", " ")[i] for i in range(2))
    bin_share = build_struct(bin=bin_index.cast("int"), share=share.cast("double"))
    return ranked.withColumn("mark", when(col("mark").isNotNull(), bin_share))


def _blend_with_pooled_profile(
    lang_stats: DataFrame, lang_weight: Column, n_words: int
) -> DataFrame:
    def blend(lang_share: Column, pooled_share: Column) -> Column:
        return lang_weight * coalesce(lang_share, lit(0.0)) + (
            1 - lang_weight
        ) * coalesce(pooled_share, lit(0.0))

    def blend_word_share(
        word: Column, lang_count: Column, pooled_count: Column
    ) -> Column:
        totals = (
            col(counts_col)[_ANY_WORD] for counts_col in ("counts", "pool.counts")
        )
        return blend(*map(try_divide, (lang_count, pooled_count), totals))

    shares = map_zip_with(
        coalesce("counts", create_map()), "pool.counts", blend_word_share
    )
    entries = map_entries(
        map_filter(shares, lambda word, value: (word != _ANY_WORD) & (value > 0))
    )
    ranked = sort_array(
        transform(
            entries, lambda entry: build_struct(rank=-entry["value"], entry=entry)
        )
    )
    top_words = coalesce(F.slice(ranked, 1, n_words), array())["entry"]
    return lang_stats.withColumn("common", top_words).select(
        "lang",
        expr("n / pool.n AS share"),
        zip_with(
            _normalise_counts(col("medians")),
            _normalise_counts(col("pool.medians")),
            blend,
        ).alias("char_shares"),
        col("common.key").alias("words"),
        array_append(
            "common.value", greatest(1 - _array_sum(col("common.value")), lit(0.0))
        ).alias("word_shares"),
    )


def _compare_to_profile(
    metrics: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    char_counts = metrics["characters"]["counts"]
    n_terms = metrics["terms"]["total"]
    common_counts = transform(
        profile["words"],
        lambda word: coalesce(metrics["terms"]["common"][word], lit(0)),
    )
    word_counts = bind(
        common_counts,
        lambda counts: array_append(counts, n_terms - _array_sum(counts).cast("int")),
    )
    distance_struct = build_struct(
        chars=jensen_shannon_distance(
            _normalise_counts(char_counts), profile["char_shares"]
        ),
        words=jensen_shannon_distance(
            _normalise_counts(word_counts), profile["word_shares"]
        ),
    )

    def exceeds_threshold(
        distance: Column,
        threshold: float,
        length: Column,
        min_length: int,
        bins: Column,
    ) -> Column:
        sampling_noise = try_divide(size(bins) - 1, 8 * log(2) * length)
        return (length >= min_length) & (
            distance**2 > threshold**2 + thresholds.chance_factor * sampling_noise
        )

    def build_comparison(distances: Column) -> Column:
        char_distance = distances["chars"]
        word_distance = distances["words"]
        # Characters within a word tend to share a class, so the word count is the sample size here too.
        n_words = metrics["words"]["total"]
        chars_diverge = exceeds_threshold(
            char_distance,
            thresholds.max_char_distance,
            n_words,
            thresholds.char_histogram_min_words,
            profile["char_shares"],
        )
        words_diverge = exceeds_threshold(
            word_distance,
            thresholds.max_word_distance,
            n_terms,
            thresholds.word_histogram_min_words,
            profile["word_shares"],
        )
        return build_struct(
            sum=char_distance + word_distance,
            lang=profile["lang"],
            chars=char_distance,
            words=word_distance,
            diverges=chars_diverge | words_diverge,
        )

    return bind(distance_struct, build_comparison)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalise_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        total = greatest(_array_sum(values), lit(1e-9))
        return bind(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return bind(counts, divide_by_total)


def _char_class_counts(text: Column) -> Column:
    """Count characters by class. Lowercase letters and spaces dominate, so they are stripped first to save work."""

    def count_classes(rare_chars: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.length(rare_chars) - F.length(
                regexp_replace(rare_chars, f"{pattern}+", "")
            )

        return build_struct(
            classes=array(*map(count_matches, RARE_CHAR_CLASSES)),
            symbols=count_matches(SYMBOL_PATTERN),
            breaks=count_matches(r"[\x09-\x0D]"),
            rare=F.length(rare_chars),
            not_blank=F.length(replace(text, lit(" "))),
        )

    def build_histogram(stats: Column) -> Column:
        n_visible = stats["not_blank"] - stats["breaks"]
        n_other = (
            stats["rare"] - stats["breaks"] - _array_sum(stats["classes"]).cast("int")
        )
        counts = concat(
            stats["classes"],
            array(
                n_other, stats["not_blank"] - stats["rare"], F.length(text) - n_visible
            ),
        )
        return build_struct(counts=counts, visible=n_visible, symbols=stats["symbols"])

    # An explicit character class is matched with a lookup table, which is faster than a Unicode category.
    stripped_text = regexp_replace(text, f"[ {ascii_lowercase}]+", "")
    return bind(
        bind(regexp_replace(stripped_text, r"\p{Ll}+", ""), count_classes),
        build_histogram,
    )


def _extract_terms(text: Column) -> Column:
    return to_words(lower(text), separators=".,")


def _term_counts(text: Column, is_common: Callable[[Column], Column]) -> Column:
    """Return the total term count and the frequency of each common term, found by sorting and run-length encoding."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            lengths = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
            )
            return map_from_arrays(
                transform(run_ends, lambda end: sorted_terms[end]), lengths
            )

        end_indices = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return bind(array_compact(end_indices), build_count_map)

    def count_terms(terms: Column) -> Column:
        common_terms = sort_array(F.filter(terms, is_common))
        return build_struct(
            total=size(terms), common=bind(common_terms, run_length_encode)
        )

    return bind(_extract_terms(text), count_terms)


def _word_counts(words: Column, width: int) -> Column:
    """Return the total word count and the number of words covered by repeated windows.

    If any window hashes match, the hashes are sorted to find the few candidates, which are verified word for word.
    """

    def find_candidate_starts(sorted_entries: Column) -> Column:
        """Return the starts of windows with matching hashes. Entries pack a hash (high bits) and a start (low bits)."""

        def pair_if_same_hash(entry: Column, next_entry: Column) -> Column:
            return when(
                shiftright(entry.bitwiseXOR(next_entry), _START_BITS) == 0,
                array(entry, next_entry),
            )

        pairs = array_compact(
            zip_with(
                sorted_entries,
                F.slice(sorted_entries, 2, size(sorted_entries)),
                pair_if_same_hash,
            )
        )
        entries = array_distinct(flatten(pairs))
        return transform(
            entries, lambda entry: entry.bitwiseAND(2**_START_BITS - 1).cast("int")
        )

    def build_window(start: Column) -> Column:
        return build_struct(
            words=concat_ws(" ", *(words[start + offset] for offset in range(width))),
            start=start,
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            return window["words"].isin(
                get(sorted_windows, i - 1)["words"], get(sorted_windows, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
            )
        )

    def count_repeated_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda window_hash, start: shiftleft(window_hash, _START_BITS).bitwiseOR(
                start
            ),
        )
        windows = transform(
            bind(sort_array(entries), find_candidate_starts), build_window
        )
        exact_count = bind(
            bind(sort_array(windows), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact_count)

    n_repeated = when(
        size(words) > width, bind(_window_hashes(words, width), count_repeated_words)
    )
    return build_struct(
        total=size(words).cast("long"),
        repeated=coalesce(n_repeated, lit(0)).cast("long"),
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by recursively combining the hashes of its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    step = width // 2

    def combine_halves(
        halves: Column, combine: Callable[[Column, Column], Column]
    ) -> Column:
        return zip_with(
            *(F.slice(halves, start, size(halves) - step) for start in (1, 1 + step)),
            combine,
        )

    if width == 2:
        return combine_halves(words, lambda left, right: xxhash64(left, right))
    return bind(
        _window_hashes(words, width - step),
        lambda halves: combine_halves(
            halves, lambda left, right: left.bitwiseXOR(shiftright(right, step))
        ),
    )
