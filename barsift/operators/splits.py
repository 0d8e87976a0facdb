"""Validation splits: exact-size random holdouts, samples and walk-forward chunks."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, row_number, to_json, when

from barsift.functions.numbers import HASH_RANGE, uniform_hash
from barsift.operators.ordering import Blocks
from barsift.operators.skew import block_rows, broadcast_if_small, join_lookup
from barsift.vocabulary import BAR_KEY, SHAP_SAMPLE_SIZE

HOLDOUT_PARTS = 5
NUM_CHUNKS = 5

# The k-th smallest of m uniform draws lies within _BAND / sqrt(m) of k/m, except with a probability of at
# most 2 exp(-2 * 4**2), about 3e-14 (the Dvoretzky-Kiefer-Wolfowitz inequality).
_BAND = 4


def build_stratified_splits(targets: Sequence[str]) -> dict[str, str]:
    """Build one split per target, named ``held_<target>`` and stratified by whether the return is positive."""
    return {f"held_{target}": f"{target} > 0" for target in targets}


UNSTRATIFIED = {"held_out": "true"}


def with_holdout(
    df: DataFrame, splits: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a holdout flag per split that is true for exactly ceil(n / 5) random rows, overall or per ``by`` group.

    Each split's condition defines two strata, which are sampled proportionally by holding out the rows with the
    smallest seeded hashes. The cutoff hash is searched for only within a narrow confidence band, so only about
    8 sqrt(m) of m rows are sorted. ``df`` is scanned three times, so pass a materialised table.
    """
    hashed = df.withColumn("draw", uniform_hash("holdout", *BAR_KEY))
    stratum_exprs = {
        name: f"{2 * i} + int({condition})"
        for i, (name, condition) in enumerate(splits.items())
    }
    stratum_rows = _join_group_summary(
        hashed, _compute_holdout_quotas(df, splits.values(), by), by
    ).selectExpr(
        *by,
        "draw",
        "quotas",
        f"explode(array({', '.join(stratum_exprs.values())})) AS stratum",
    )
    # Map all hashes below the band to -1 so that partial aggregation collapses them to one row before the shuffle.
    cumulative_counts = (
        stratum_rows.filter("draw <= quotas[stratum].high")
        .selectExpr(
            *by,
            "stratum",
            "quotas[stratum].held AS held",
            "if(draw < quotas[stratum].low, -1, draw) AS draw",
        )
        .groupBy(*by, "stratum", "held", "draw")
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy(*by, "stratum").orderBy("draw")),
        )
    )
    cutoff_exprs = (
        f"coalesce(min(draw) FILTER (WHERE stratum = {stratum} AND held > 0 AND so_far >= held), -1)"
        for stratum in range(2 * len(splits))
    )
    cutoffs = cumulative_counts.groupBy(*by).agg(
        expr(f"array({', '.join(cutoff_exprs)}) AS cutoffs")
    )
    return _join_group_summary(hashed, cutoffs, by).selectExpr(
        *df.columns,
        *(
            f"draw <= cutoffs[{stratum}] AS {name}"
            for name, stratum in stratum_exprs.items()
        ),
    )


def _compute_holdout_quotas(
    df: DataFrame, conditions: Iterable[str], by: Sequence[str]
) -> DataFrame:
    """Compute ``quotas`` per group: each stratum's holdout size and the confidence band for its cutoff hash."""
    counts = df.groupBy(*by).agg(
        expr("count(*) AS n"),
        expr(f"(count(*) + {HOLDOUT_PARTS - 1}) DIV {HOLDOUT_PARTS} AS n_held"),
        expr(
            f"array({', '.join(f'count_if({condition})' for condition in conditions)}) AS n_meeting"
        ),
    )
    quota = "bigint(round(m * try_divide(n_held, n)))"
    both_strata = f"array(struct(n - m AS size, n_held - {quota} AS held), struct(m AS size, {quota} AS held))"
    low, high = (
        f"bigint({HASH_RANGE} * least(1, greatest(0, try_divide(each.held + {margin} * sqrt(each.size), each.size))))"
        for margin in (-_BAND, _BAND)
    )
    strata = f"flatten(transform(n_meeting, m -> {both_strata}))"
    return counts.selectExpr(
        *by,
        f"transform({strata}, each -> struct(each.held AS held, {low} AS low, {high} AS high)) AS quotas",
    )


def _join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the last column of ``summary``, which has one row per group, to each row of ``df``."""
    if by:
        return join_lookup(df, summary, by, row_bytes=640)
    (field,) = summary.schema
    value = summary.select(to_json(field.name)).first()[0]
    return df.withColumn(field.name, from_json(lit(value), field.dataType))


def sample_rows(df: DataFrame, size: int = SHAP_SAMPLE_SIZE) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` bars without replacement, or all bars if there are fewer."""
    return (
        df.withColumn("draw", uniform_hash("sample", *BAR_KEY))
        .orderBy("draw", *BAR_KEY)
        .limit(size)
        .drop("draw")
    )


def is_sampled(size: int, n_rows: int) -> Column:
    """Return a predicate for a deterministic uniform sample of about ``size`` of ``n_rows`` bars, without sorting."""
    return uniform_hash("sample", *BAR_KEY) < HASH_RANGE * size // max(size, n_rows)


def with_random_row_number(
    df: DataFrame,
    n_rows: int,
    salt: str,
    id_cols: Sequence[str] = BAR_KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``place``, a zero-based row number in seeded random order, overall or per ``by`` group of up to ``n_rows``.

    Hashes are uniform, so equal hash ranges form equal-sized blocks. Each block is numbered in its own task and
    offset by the sizes of the preceding blocks. ``id_cols`` must uniquely identify rows. ``df`` is scanned twice.
    """
    spark = df.sparkSession
    n_blocks = max(
        4 * spark.sparkContext.defaultParallelism, n_rows // block_rows(spark)
    )
    hashed = df.withColumn("draw", uniform_hash(salt, *id_cols, *by))
    hashed = hashed.withColumn(
        "draw_block", expr(f"draw DIV {HASH_RANGE // n_blocks + 1}")
    )
    keys = [*by, "draw_block"]
    running_total = F.sum("count").over(Window.partitionBy(*by).orderBy("draw_block"))
    offsets = (
        hashed.groupBy(*keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("block_start"))
    )
    numbered = hashed.withColumn(
        "in_block",
        row_number().over(Window.partitionBy(*keys).orderBy("draw", *id_cols)),
    )
    row_index = expr("block_start + in_block - 1 AS place")
    return numbered.join(broadcast_if_small(offsets), keys).select(
        *df.columns, row_index
    )


def with_folds(df: DataFrame, n_rows: int, target: str, n_folds: int) -> DataFrame:
    """Add a random, stratified, zero-based ``fold``. Total and per-class counts differ by at most one across folds."""
    numbered = with_random_row_number(
        df.withColumn("is_up", col(target) > 0), n_rows, "fold", by=["is_up"]
    )
    return numbered.select(
        *df.columns, expr(f"int(pmod(if(is_up, place, -1 - place), {n_folds})) AS fold")
    )


def with_folds_per_target(
    df: DataFrame, n_rows: int, targets: Sequence[str], n_folds: int
) -> DataFrame:
    """Add each target's ``with_folds`` result as ``fold_<target>``, using at most two sorts. Targets must not be null.

    The random order within each class (up or not up) is the same for all targets, so one sort per class serves them
    all, with each target counting only its own rows of that class. ``df`` is scanned three times.
    """
    if len(targets) == 1:
        return with_folds(df, n_rows, *targets, n_folds).withColumnRenamed(
            "fold", f"fold_{targets[0]}"
        )
    spark = df.sparkSession
    result = df.withColumns({f"fold_{target}": lit(0) for target in targets})
    n_blocks = max(spark.sparkContext.defaultParallelism, n_rows // block_rows(spark))
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = (
        f"OVER (PARTITION BY draw_block ORDER BY draw, {', '.join(BAR_KEY)} {frame})"
    )
    for is_up in (True, False):
        row_hash = uniform_hash("fold", *BAR_KEY, lit(is_up)).alias("draw")
        block = expr(f"int(draw DIV {HASH_RANGE // n_blocks + 1}) AS draw_block")
        counts = {target: f"count_if(({target} > 0) = {is_up})" for target in targets}
        sizes = (
            df.select("*", row_hash)
            .groupBy(block)
            .agg(*(expr(f"{n} AS n_{name}") for name, n in counts.items()))
        )
        offset_exprs = (
            f"nvl(sum(n_{name}) OVER (ORDER BY draw_block {frame}), 0) AS start_{name}"
            for name in targets
        )
        repartitioned = (
            result.select("*", row_hash)
            .select("*", block)
            .repartitionById(n_blocks, "draw_block")
        )
        numbered = repartitioned.selectExpr(
            "*", *(f"{n} {block_window} AS n_{name}" for name, n in counts.items())
        )
        fold_cols = {
            f"fold_{name}": expr(
                f"if(({name} > 0) = {is_up}, int(pmod({row_index}, {n_folds})), fold_{name})"
            )
            for name in targets
            for row_index in [
                f"start_{name} + n_{name}" if is_up else f"-1 - start_{name} - n_{name}"
            ]
        }
        offsets = broadcast_if_small(
            sizes.selectExpr("draw_block", *offset_exprs), n_blocks
        )
        result = (
            numbered.join(offsets, "draw_block")
            .withColumns(fold_cols)
            .select(*result.columns)
        )
    return result


def with_chunks(series: Blocks, conditions: Mapping[str, Column]) -> DataFrame:
    """Split each symbol's rows that match a condition into five consecutive chunks of equal size.

    Adds one struct per condition, with fields ``chunk`` (1 to 5) and ``chunk_rows`` (its size). The struct is null
    for non-matching rows and for the remainder of up to four trailing rows.
    """
    chunks = {}
    for name, condition in conditions.items():
        size = f"({name}_total DIV {NUM_CHUNKS})"
        chunk = expr(
            f"named_struct('chunk', int(({name} - 1) DIV greatest({size}, 1)) + 1, 'chunk_rows', {size})"
        )
        chunks[name] = when(condition & expr(f"{name} <= {NUM_CHUNKS} * {size}"), chunk)
    return series.running_counts(conditions).withColumns(chunks)


def explode_chunks_by_target(
    series: Blocks, targets: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per chunked bar and ``target``, with the given columns, its ``outcome`` and its chunk."""
    chunked = with_chunks(
        series, {f"in_{target}": col(target).isNotNull() for target in targets}
    )
    stack_args = ", ".join(
        f"{target!r}, {target}, in_{target}.chunk, in_{target}.chunk_rows"
        for target in targets
    )
    return chunked.selectExpr(
        *columns,
        f"stack({len(targets)}, {stack_args}) AS (target, outcome, chunk, chunk_rows)",
    ).filter("chunk IS NOT NULL")


def build_walk_forward_folds(chunks: DataFrame) -> DataFrame:
    """Replace ``chunk`` with ``fold`` and ``held_out``, so that fold i trains on chunk i and tests on chunk i + 1."""
    folds = chunks.selectExpr(
        "* EXCEPT (chunk)",
        "stack(2, chunk, false, chunk - 1, true) AS (fold, held_out)",
    )
    return folds.filter(col("fold").between(1, NUM_CHUNKS - 1))
