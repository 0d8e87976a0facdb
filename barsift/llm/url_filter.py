"""Allow or block pages by URL, applying explicit rules first and falling back to host reputation.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on the other hosts of
its registered domain. The domain's prior is centred on the other domains of its suffix, and the suffix's on all other
suffixes. The prior strength at each level is estimated from the data. A host is blocked only if its posterior lower
bound is high, so a few bad pages are not enough, while an unseen host under a low-reputation domain can be blocked.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    var_samp,
    when,
)

from barsift.llm.compression_classifier import CompressionClassifier, score_quality
from barsift.llm.frames import (
    nest,
    build_struct,
    to_text,
    unnest,
    with_struct_fields,
    to_words,
)
from barsift.operators.skew import join_lookup
from barsift.runtime import Scratch, stage_as_parquet

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)
# Hierarchy levels from most to least specific. The last is the root shared by all sites.
LEVELS = ("site", "domain", "suffix", "web")
# Bounds on the estimated prior strength, as a pseudo-count of pages.
MIN_STRENGTH, MAX_STRENGTH = 4.0, 1000.0
ROW_BYTES = 160

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``. ``verdict`` is "allow" or "block"."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_rate: float = 0.3,
    n_stddevs: float = 2.0,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict``, and the host's ``bad_rate`` and ``bad_rate_low``.

    ``labelled_pages`` has a URL and a ``bad`` label per row. The longest matching rule takes precedence, with ties
    going to block rules. If no rule matches, a page is blocked when ``bad_rate_low`` (the posterior mean minus
    ``n_stddevs`` standard deviations) exceeds ``max_bad_rate``.

    A URL that is null or lacks ``://`` gets an empty host and path, and the empty host is scored like any other. Null
    labels are ignored. Duplicate rows are all counted and returned. Long URLs are not truncated. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """
    url = to_text(url_col)
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    # A site is the host without userinfo, port or trailing dot.
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "").alias(
        "site"
    )
    labels = labelled_pages.select(site, col("bad").cast("boolean"))
    reputations = estimate_site_reputations(
        labels.unionByName(pages.select(site), allowMissingColumns=True), suffixes
    )

    parsed = nest(
        pages, host=host, path=regexp_extract(url, _URL_PATTERN, 2), site=site
    )
    joined = join_lookup(
        parsed, reputations, ["site"], ROW_BYTES, reputations.count(), identity=()
    )
    mean = F.expr("alpha / (alpha + beta)")
    lower_bound = greatest(
        mean - n_stddevs * sqrt(mean * (1 - mean) / F.expr("alpha + beta + 1")),
        lit(0.0),
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    verdict = coalesce(
        rule["verdict"], when(lower_bound > max_bad_rate, "block").otherwise("allow")
    )
    url_parts = {"host": col("host"), "path": col("path")}
    return unnest(
        joined,
        build_struct(
            **url_parts,
            rule=rule["name"],
            verdict=verdict,
            bad_rate=mean,
            bad_rate_low=lower_bound,
        ),
    )


def label_pages(
    pages: DataFrame, model: CompressionClassifier, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``bad`` label to unlabelled pages, true if the quality classifier rejects the page's full visible text.

    ``bad`` is null for pages with no visible words. An existing ``bad`` column is overwritten, and empty input
    produces empty output.
    """
    visible_text = array_join(
        to_words(regexp_replace(to_text(html_col), _MARKUP_PATTERN, " ")), " "
    )
    scored = score_quality(
        with_struct_fields(
            nest(pages, **{html_col: col(html_col)}), build_struct(text=visible_text)
        ),
        model,
    )
    return unnest(
        scored, build_struct(bad=F.expr("if(text = '', NULL, predicted = 0)"))
    )


def estimate_site_reputations(
    labels: DataFrame, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Estimate the beta posterior (``alpha``, ``beta``) of each site's bad-page rate from ``site`` and ``bad`` rows.

    Pages of one site are correlated, so n of them have an effective sample size of n (s + 1) / (n + s), where s is the
    prior strength fitted for sites. This is their weight in the domain aggregate, and likewise at higher levels. A
    very large site therefore influences its siblings only to the extent that sibling rates are observed to agree.
    """
    site_counts = labels.groupBy("site").agg(
        count("bad").alias("n"), count_if("bad").alias("n_bad")
    )
    with Scratch(labels.sparkSession) as scratch:
        counts, levels = (
            scratch.add(
                site_counts.withColumns(_get_site_ancestors(col("site"), suffixes))
            ),
            [],
        )
        for parent_idx, (level, parent) in enumerate(pairwise(LEVELS), 1):
            strength, n_groups = _estimate_prior_strength(counts, parent)
            weighted = counts.withColumn(
                "weight", (strength + 1) / (col("n") + strength)
            )
            levels.append((level, parent, weighted, strength, n_groups))
            weighted_sums = F.expr("sum(weight * n) AS n"), F.expr(
                "sum(weight * n_bad) AS n_bad"
            )
            counts = scratch.add(
                weighted.groupBy(*LEVELS[parent_idx:]).agg(*weighted_sums)
            )

        posteriors, n_parents = (
            counts.selectExpr("web", "n_bad + 1 AS alpha", "n - n_bad + 1 AS beta"),
            1,
        )
        for level, parent, weighted, strength, n_groups in reversed(levels):
            prior_mean = F.expr(
                "(alpha - weight * n_bad) / (alpha + beta - weight * n)"
            )
            posteriors = join_lookup(
                weighted, posteriors, [parent], ROW_BYTES, n_parents
            ).select(
                level,
                (strength * prior_mean + col("n_bad")).alias("alpha"),
                (strength * (1 - prior_mean) + col("n") - col("n_bad")).alias("beta"),
            )
            n_parents = n_groups
        return stage_as_parquet(posteriors)


def _estimate_prior_strength(counts: DataFrame, parent: str) -> tuple[float, int]:
    """Return the method-of-moments prior strength and the row count. Overdispersion among siblings lowers strength."""
    rate = try_divide("n_bad", "n")
    parent_stats = counts.groupBy(parent).agg(
        count("*").alias("n_rows"),
        F.sum("n").alias("evidence"),
        count(rate).alias("k"),
        var_samp(rate).alias("scatter"),
        (avg(rate) * (1 - avg(rate)) + try_divide(var_samp(rate), count(rate))).alias(
            "variance"
        ),
        avg(try_divide(lit(1), "n")).alias("noise"),
    )
    sum_exprs = (
        "(k - 1) * (scatter - variance * noise)",
        "(k - 1) * variance * (1 - noise)",
        "evidence",
        "n_rows",
    )
    excess_var, max_excess_var, sample_size, n_rows = parent_stats.selectExpr(
        *(f"sum({expr})" for expr in sum_exprs)
    ).first()
    strength = (
        MIN_STRENGTH
        if excess_var is None
        else max_excess_var / excess_var - 1 if excess_var > 0 else MAX_STRENGTH
    )
    # Cap the prior strength at the sample size it was estimated from.
    return max(min(strength, sample_size or 0, MAX_STRENGTH), MIN_STRENGTH), n_rows or 0


def _get_site_ancestors(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a site's domain, suffix and root columns. An IP address is its own domain, with an empty suffix."""
    is_ip_address = site.rlike(r"\A(?:[\d.]+|\[.*\])\z")
    n_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = when(
            substring_index(site, ".", -length).isin(*suffixes), length
        ).otherwise(n_labels)

    def get_last_labels(n: Column) -> Column:
        return call_function("substring_index", site, lit("."), -n)

    return {
        "domain": when(is_ip_address, site).otherwise(get_last_labels(n_labels + 1)),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
        "web": lit(""),
    }


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host,
        ),
    )
    match_exprs = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            build_struct(name=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
