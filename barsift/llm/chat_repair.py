"""Repair conversations at minimum cost so that user and assistant turns alternate after an optional system turn.

Spark encodes each turn's role and fault as one symbol. Only these symbols are sent to Python, where the conversations
in a batch share one grammar of transfer matrices (see ``grammar``). Spark then applies the edits to the texts.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    flatten,
    from_json,
    greatest,
    instr,
    length,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    zip_with,
)

from barsift.llm.arrays import flatten_list_array, build_list_array, slices_by_size
from barsift.llm.frames import build_struct, to_text, with_struct_fields
from barsift.llm.grammar import INFINITE_COST, Grammar, TransferMatrices
from barsift.operators.ordering import Blocks
from barsift.operators.skew import join_lookup
from barsift.runtime import checkpoint, stage_as_parquet

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
# Roles are identified by their first letter: system, user, assistant, or "?" for anything else.
ROLE_INITIALS = ("s", "u", "a", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Maps each state to its expected role and next state. A system turn is also allowed, but only in the start state.
_EXPECTED_TRANSITIONS = dict.fromkeys(_STATES, ("user", _AFTER_USER)) | {
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT)
}
_TURN_SYMBOLS = list(product((*FAULTS, None), ROLE_INITIALS))
# Sentinel appended after a conversation's last turn. It transitions back to the start state.
_END_SYMBOL = len(_TURN_SYMBOLS)
_SYMBOLS_PER_BATCH = 2**17
_TURN_MARKER_SCHEMA = "struct<turn: bigint, initial: string>"
_STEPS_SCHEMA = "array<struct<cost: bigint, audit: string, inserted: array<string>, new_role: string, stays: boolean>>"


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for keeping a truncated turn. Keeping a valid turn is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class _RepairStep(NamedTuple):
    """The edits for one symbol: add the ``inserted`` empty turns, then keep, relabel or delete the symbol's turn."""

    cost: int
    audit: str = ""
    inserted: tuple[str, ...] = ()
    new_role: str | None = None
    stays: bool = False


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    part_turns: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return each conversation's id, ``part``, ``n_parts``, repaired ``turns``, ``audit`` and ``COUNT_COLUMNS``.

    Only a turn's first matching fault is counted: ``blank`` if it is all whitespace, ``duplicate`` if an earlier turn
    has the same role and text, ``truncated`` if it lacks sentence-ending punctuation. Blank and duplicate turns are
    always deleted. ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. The audit encodes the edits as K (keep), R (rerole), D (delete) and I (insert); cost ties are broken
    by the lexicographically smallest audit. Deleting every turn is a valid repair.

    A conversation with more than ``part_turns`` turns is split across rows so that no task has to hold all its texts.
    It is still repaired as a whole: concatenate the parts' turns and audits in order and sum their counts to get the
    result for the conversation.

    Turns are ordered by number (nulls first), then by role and text. Null roles and texts are treated as empty, and
    rows with a null id form one conversation. Texts of any length are compared in full, by SHA-256. Other columns are
    ignored, and empty input returns no rows.
    """
    turns_df = turns.select(
        struct(col(id_col).alias("id")).alias("key"),
        col(turn_col).cast("long").alias("turn"),
        to_text(role_col).alias("role"),
        to_text(text_col).alias("text"),
    )
    steps, terminals = _build_terminals(costs)
    long_keys = checkpoint(
        turns_df.groupBy("key")
        .agg((count("*") > part_turns).alias("is_long"))
        .filter("is_long")
    )
    default_bounds = {
        "entry": lit(_START),
        "exit": lit(_START),
        "before": lit(None).cast(_TURN_MARKER_SCHEMA),
    }
    if n_long := long_keys.count():
        turns_df = join_lookup(turns_df, long_keys, ["key"], 64, n_long)
        long_parts = _with_boundary_states(
            stage_as_parquet(_parts(turns_df.filter("is_long"), part_turns)), terminals
        )
        parts = (
            _parts(turns_df.filter("is_long IS NULL"), part_turns)
            .withColumns(default_bounds)
            .unionByName(long_parts)
        )
    else:
        parts = _parts(turns_df, part_turns).withColumns(default_bounds)

    @arrow_udf("array<int>")
    def find_min_cost_steps(
        symbols: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        results = []
        for batch_slice, grammar, roots, offsets in _compress_sequences(
            symbols, terminals
        ):
            path = grammar.unfold(
                roots,
                entry_states[batch_slice].to_numpy(),
                exit_states[batch_slice].to_numpy(),
            )
            results.append(
                build_list_array(
                    np.ravel_multi_index(path, terminals.cost.shape).astype(np.int32),
                    offsets,
                )
            )
        return pa.concat_arrays(results)

    step_lookup = from_json(
        lit(json.dumps([step._asdict() for step in steps])), _STEPS_SCHEMA
    )
    solved = parts.withColumn("steps", find_min_cost_steps("symbols", "entry", "exit"))
    edited = with_struct_fields(
        solved, build_struct(steps=transform("steps", lambda index: step_lookup[index]))
    )
    return edited.select(
        col("key.id").alias(id_col),
        "part",
        "n_parts",
        flatten(zip_with("steps", "rows", _apply_repair_step)).alias("turns"),
        array_join("steps.audit", "").alias("audit"),
        *_fault_count_columns(),
        _array_sum(col("steps.cost")).alias("cost"),
    )


def _build_terminals(costs: EditCosts) -> tuple[list[_RepairStep], TransferMatrices]:
    """Return the best step per (symbol, entry state, exit state), in row-major order, and the transfer matrices."""
    steps = [
        min(
            (
                step
                for end, step in _iter_transitions(symbol, entry, costs)
                if end == exit
            ),
            default=_RepairStep(INFINITE_COST),
        )
        for symbol, entry, exit in product(range(_END_SYMBOL + 1), _STATES, _STATES)
    ]
    cost, audits = (
        np.reshape(values, (-1, len(_STATES), len(_STATES)))
        for values in list(zip(*steps))[:2]
    )
    return steps, TransferMatrices(cost, audits.argsort(axis=2).argsort(axis=2))


def _iter_transitions(
    symbol: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, _RepairStep]]:
    """Yield (exit state, step) for each way to consume ``symbol`` from ``state``.

    At most two turns are inserted, since a third would reach no new state. Insertions are attached to the following
    turn, so no audit is a prefix of another audit of the same turns, and the order of two audits does not depend on
    what follows them.
    """
    inserted = ()
    for n in range(3):
        (expected_role, next_state), cost, audit = (
            _EXPECTED_TRANSITIONS[state],
            n * costs.insert,
            n * "I",
        )
        if symbol != _END_SYMBOL:
            fault, initial = _TURN_SYMBOLS[symbol]
            yield state, _RepairStep(cost + costs.delete, f"{audit}D", inserted)
            cost += costs.truncated * (fault == "truncated")
            if fault in ("truncated", None):
                if initial == expected_role[0] or (initial, state) == ("s", _START):
                    yield (
                        next_state if initial == expected_role[0] else _AFTER_SYSTEM
                    ), _RepairStep(cost, f"{audit}K", inserted, None, True)
                if initial != expected_role[0]:
                    yield next_state, _RepairStep(
                        cost + costs.rerole, f"{audit}R", inserted, expected_role, True
                    )
        elif state in (_START, _AFTER_ASSISTANT):
            yield _START, _RepairStep(cost, audit, inserted)
        state = next_state
        inserted = (*inserted, expected_role)


def _parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Group turns into parts with ordered ``rows`` and ``symbols``. Takes one shuffle unless a conversation is huge."""
    blocks = Blocks.cut(turns_df, ["key"], ["turn", "role", "text"])
    numbered = blocks.transform(
        lambda df: df.withColumn("stretch", col("block"))
    ).running_counts({"place": lit(True)})
    annotated = numbered.withColumn(
        "digest", sha2(concat_ws(":", length("role"), "role", "text"), 256)
    )

    def is_duplicate_within(partition_col: Column) -> Column:
        return (
            row_number().over(
                Window.partitionBy("key", partition_col, "digest").orderBy("place")
            )
            > 1
        )

    annotated = annotated.withColumn("is_repeat", is_duplicate_within(col("stretch")))
    if blocks.any_cut:
        # Only the first occurrence in each block is compared across blocks.
        is_cross_block_duplicate = is_duplicate_within(
            when(col("is_repeat"), col("stretch"))
        )
        annotated = annotated.withColumn(
            "is_repeat", col("is_repeat") | is_cross_block_duplicate
        )
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", FAULTS.index("blank"))
        .when(col("is_repeat"), FAULTS.index("duplicate"))
        .when(~last_char.isin(*SENTENCE_ENDS), FAULTS.index("truncated"))
        .otherwise(len(FAULTS))
    )
    initial = expr(
        f"if(left(role, 1) IN {ROLE_INITIALS}, left(role, 1), '{ROLE_INITIALS[-1]}')"
    )
    symbol = (
        fault * len(ROLE_INITIALS) + instr(lit("".join(ROLE_INITIALS)), initial) - 1
    )
    marker = build_struct(turn=col("turn"), initial=initial)
    row = build_struct(
        place=col("place"),
        mark=marker,
        symbol=symbol,
        role=col("role"),
        text=col("text"),
    )
    part = expr(f"(place - 1) DIV {part_turns} AS part")
    n_parts = expr(f"(place_total - 1) DIV {part_turns} + 1 AS n_parts")
    parts = annotated.groupBy("key", part, n_parts).agg(
        sort_array(collect_list(row)).alias("rows")
    )
    return parts.selectExpr(
        "*",
        f"if(part = n_parts - 1, array_append(rows.symbol, {_END_SYMBOL}), rows.symbol) AS symbols",
    )


def _compress_sequences(
    sequences: pa.Array, terminals: TransferMatrices
) -> Iterator[tuple[slice, Grammar, np.ndarray, np.ndarray]]:
    """Compress sequences in batches, yielding each batch's slice, grammar, root symbols and list offsets."""
    for batch_slice in slices_by_size(
        sequences.value_lengths().to_numpy(), _SYMBOLS_PER_BATCH
    ):
        grammar, (symbols, offsets) = Grammar(terminals), flatten_list_array(
            sequences[batch_slice]
        )
        yield batch_slice, grammar, grammar.compress(symbols, np.diff(offsets)), offsets


def _with_boundary_states(parts: DataFrame, terminals: TransferMatrices) -> DataFrame:
    """Add each part's entry and exit states in the optimal repair, and the preceding turn's marker as ``before``.

    Each part is reduced to its transfer matrix, and a conversation's matrices become the terminals of a second grammar.
    """
    shape = terminals.cost.shape[1:]

    @arrow_udf("array<bigint>")
    def compute_transfer_matrices(symbols: pa.Array) -> pa.Array:
        results = [
            np.stack(grammar.transfers, 1)[roots]
            for _, grammar, roots, _ in _compress_sequences(symbols, terminals)
        ]
        return build_list_array(
            np.concatenate(results).ravel(),
            np.arange(len(symbols) + 1) * results[0][0].size,
        )

    def resolve_boundary_states(summaries: pa.Table) -> pa.Table:
        summaries, n_parts = summaries.sort_by("part"), len(summaries)
        matrices = flatten_list_array(summaries["transfer"].combine_chunks())[
            0
        ].reshape(n_parts, 2, *shape)
        grammar = Grammar(TransferMatrices(matrices[:, 0], matrices[:, 1]))
        start = np.int32([_START])
        _, entry_states, exit_states = grammar.unfold(
            grammar.compress(np.arange(n_parts), [n_parts]), start, start
        )
        prev_markers = summaries["last"].take([None, *range(n_parts - 1)])
        return pa.table(
            [
                summaries["key"],
                summaries["part"],
                entry_states,
                exit_states,
                prev_markers,
            ],
            schema.names,
        )

    last_marker = element_at("rows.mark", -1).alias("last")
    summaries = parts.select(
        "key",
        "part",
        compute_transfer_matrices("symbols").alias("transfer"),
        last_marker,
    )
    schema = summaries.selectExpr(
        "key", "part", "0 AS entry", "0 AS exit", "last AS before"
    ).schema.toNullable()
    return parts.join(
        summaries.groupBy("key").applyInArrow(resolve_boundary_states, schema),
        ["key", "part"],
    )


def _apply_repair_step(step: Column, row: Column) -> Column:
    inserted = transform(
        step["inserted"], lambda role: build_struct(role=role, text=lit(""))
    )
    current_turn = build_struct(
        role=coalesce(step["new_role"], row["role"]), text=row["text"]
    )
    return when(step["stays"], concat(inserted, array(current_turn))).otherwise(
        inserted
    )


def _fault_count_columns() -> list[Column]:
    def sum_pairwise(metric: Callable[[Column, Column], Column]) -> Column:
        return _array_sum(
            array_compact(
                zip_with(concat(array("before"), "rows.mark"), "rows.mark", metric)
            )
        )

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return greatest(try_subtract(current["turn"], previous["turn"]) - 1, lit(0))

    def is_illegal(previous: Column, current: Column) -> Column:
        return (
            ~concat(previous["initial"], current["initial"]).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).cast("int")

    fault_counts = (
        expr(
            f"bigint(size(filter(rows.symbol, symbol -> symbol DIV {len(ROLE_INITIALS)} = {index}))) AS {fault}"
        )
        for index, fault in enumerate(FAULTS)
    )
    return [
        sum_pairwise(count_skipped_turns).alias("gaps"),
        *fault_counts,
        sum_pairwise(is_illegal).alias("illegal"),
    ]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
