"""Build a prefix trie of conversation turns and compute the tokens saved by caching each shared prefix.

The trie is reduced bottom-up (truncation peeling). At each depth, the conversations that end there are combined with
the nodes carried up from below, equal paths are merged into one node, and each node drops its last turn to contribute
to its parent. Every node is thus produced with its subtree totals, without exploding conversations into prefixes.

Spark sorts the paths, and tasks reduce slices of bounded size through all depths, however many conversations share a
prefix. A node on a slice's first or last path may have members in other slices. It is marked as open and emitted with
partial aggregates, and the few open nodes from all slices are reduced the same way in the next round.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    left,
    length,
    lit,
    lpad,
    nvl,
    sha2,
    unhex,
)

from barsift.llm.arrays import (
    get_string_buffers,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    build_string_array,
)
from barsift.llm.frames import build_struct, to_text
from barsift.operators.skew import join_lookup
from barsift.runtime import Scratch, stage_as_parquet

# Approximate number of bytes of paths that a task reduces at a time.
SLICE_BYTES = 4 * 2**20

# Encoding of each turn in a path: the first half of the SHA-256 of its role and text, and its token count.
_TURN_DTYPE = np.dtype([("digest", "S16"), ("n_tokens", ">u4")])
# Fields that are summed when conversations and partial aggregates are merged into a node.
_TOTAL_FIELDS = ("n_convs", "n_ended", "n_children", "n_leaves", "saved_tokens")
_NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("conv_id", "depth", "parent_conv_id", "n_tokens", *_TOTAL_FIELDS)
    ]
)
_REDUCED_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NODE_DTYPE.names)
    + ", members array<bigint>, is_open boolean, path binary"
)
_NAME_BYTES = 64


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and smallest member ``conv_id``, whose first turns define the path.

    Each row of ``nodes`` has ``parent_conv_id``, ``n_tokens`` (tokens in the last turn), ``n_convs`` (member count),
    ``n_ended`` (members with no further turn) and ``n_children``. ``n_leaves`` and ``saved_tokens`` are subtree totals
    that include the node itself; caching a node saves its tokens for all members but one.

    ``endings`` lists the ids of the ``members`` that end at each node. Long lists are split across several rows, each
    covering a sorted, non-overlapping range of ids.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    *,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, starting from an empty root at depth 0.

    Turns are compared by role and text. ``n_tokens`` must depend only on those two and defaults to the text's length
    in code points. The ids in ``conversations`` are members of the root even if they have no turns.

    Turns are ordered by turn number, nulls first, with ties broken by digest. Null roles and texts are treated as
    empty, duplicate rows count as separate turns, and rows with a null id are dropped. Other columns are ignored, and
    empty input produces no nodes. Texts of any length are hashed map-side, so only 20 bytes per turn are shuffled or
    held in memory for a conversation.
    """
    role, text = to_text(role_col), to_text(text_col)
    digest = left(
        sha2(concat_ws(":", length(role), role, text), 256),
        lit(2 * _TURN_DTYPE["digest"].itemsize),
    )
    token_count = coalesce(
        length(text) if n_tokens is None else n_tokens.cast("int"), lit(0)
    )
    step = build_struct(
        turn=col(turn_col),
        bytes=unhex(concat(digest, lpad(F.hex(token_count), 8, "0"))),
    )
    steps = turns.select(col(id_col).cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col(id_col).cast("long").alias("conv_id")), True
        )
    path = expr(
        "unhex(array_join(transform(sort_array(collect_list(step)), each -> hex(each.bytes)), '')) AS path"
    )
    paths = steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(path)
    initial_totals = {
        name: lit(int(name in ("n_convs", "n_ended"))).cast("long")
        for name in _TOTAL_FIELDS
    }
    with Scratch(turns.sparkSession) as scratch:
        return _assemble_trie(
            _reduce_in_rounds(
                scratch.table("paths", lambda: paths).withColumns(initial_totals)
            )
        )


def _reduce_in_rounds(entries: DataFrame) -> list[tuple[DataFrame, int]]:
    """Return each round's staged output and open node count. The last round uses one slice, so it closes all nodes."""
    rounds = []
    slice_bytes = SLICE_BYTES
    n_bytes = float("inf")
    while n_bytes:
        is_last = n_bytes <= slice_bytes
        partitioned = (
            entries.repartition(1)
            if is_last
            else entries.repartitionByRange("path", "conv_id")
        )
        reduce_fn = partial(
            _reduce_slices, slice_bytes=None if is_last else slice_bytes
        )
        reduced = stage_as_parquet(
            partitioned.sortWithinPartitions("path", "conv_id").mapInArrow(
                reduce_fn, _REDUCED_SCHEMA
            )
        )
        entries = reduced.filter("is_open").select("conv_id", "path", *_TOTAL_FIELDS)
        n_open, remaining_bytes = entries.agg(
            count("*"), F.sum(length("path") + _NAME_BYTES)
        ).first()
        rounds.append((reduced, n_open))
        # Grow the slices if progress stalls: a slice with only a few very long paths leaves them all open.
        slice_bytes = slice_bytes * (4 if 2 * (remaining_bytes or 0) > n_bytes else 1)
        n_bytes = remaining_bytes
    return rounds


def _assemble_trie(rounds: list[tuple[DataFrame, int]]) -> PrefixTrie:
    """Resolve provisional node ids and combine all rounds into a trie.

    An open node's provisional id is its smallest member so far. The next round lists it among a node's ``members``.
    """
    resolved = [rounds[-1][0]]
    for reduced, n_open in reversed(rounds[:-1]):
        id_mapping = resolved[-1].selectExpr(
            "depth AS named_depth", "explode(members) AS old_name", "conv_id AS name"
        )
        with_join_keys = reduced.selectExpr(
            "*",
            "if(is_open, depth, depth - 1) AS named_depth",
            "if(is_open, conv_id, parent_conv_id) AS old_name",
        )
        joined = join_lookup(
            with_join_keys,
            id_mapping,
            ["named_depth", "old_name"],
            _NAME_BYTES,
            n_open,
            identity=["conv_id"],
        )
        resolved_ids = {
            "conv_id": expr("if(is_open, name, conv_id)"),
            "parent_conv_id": nvl("name", "parent_conv_id"),
        }
        resolved.append(joined.withColumns(resolved_ids).select(*reduced.columns))
    nodes = (
        reduce(DataFrame.unionByName, resolved)
        .filter("NOT is_open")
        .select(*_NODE_DTYPE.names)
    )
    return PrefixTrie(
        nodes.withColumn("parent_conv_id", expr("if(depth > 0, parent_conv_id, NULL)")),
        resolved[-1].filter("size(members) > 0").select("conv_id", "depth", "members"),
    )


def _reduce_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Buffer batches into slices and reduce each. If ``slice_bytes`` is None, the batches must be the entire input."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if slice_bytes and n_bytes >= slice_bytes:
            yield from _reduce_slice(pa.concat_batches(buffered), has_neighbours=True)
            buffered, n_bytes = [], 0
    if buffered:
        yield from _reduce_slice(
            pa.concat_batches(buffered), has_neighbours=bool(slice_bytes)
        )


class _SortedPaths:
    """Sorted paths and their longest common prefix (LCP) lengths with the previous path and the first or last path."""

    def __init__(self, paths: pa.Array):
        data, offsets = get_string_buffers(paths)
        self.turns = data.view(_TURN_DTYPE)
        self.starts = offsets[:-1] // _TURN_DTYPE.itemsize
        self.depths = np.diff(offsets) // _TURN_DTYPE.itemsize
        lcp = np.minimum(self.depths[:-1], self.depths[1:])
        pair_indices = lengths_to_parent_indices(lcp)
        turn_indices = concat_ranges(self.starts[1:], lcp)
        is_mismatch = (
            self.turns["digest"][turn_indices]
            != self.turns["digest"][turn_indices - self.depths[pair_indices]]
        )
        np.minimum.at(
            lcp,
            pair_indices[is_mismatch],
            (turn_indices - self.starts[pair_indices + 1])[is_mismatch],
        )
        self.like_previous = np.append(-1, lcp)
        lcp_with_first = np.minimum.accumulate(np.append(self.depths[0], lcp))
        lcp_with_last = np.minimum.accumulate(np.append(lcp, self.depths[-1])[::-1])[
            ::-1
        ]
        self.like_outermost = np.maximum(lcp_with_first, lcp_with_last)

    def truncated(self, rows: np.ndarray, depth: int) -> pa.Array:
        lengths = np.full(len(rows), depth)
        data = self.turns[concat_ranges(self.starts[rows], lengths)].view(np.uint8)
        return build_string_array(
            data, lengths_to_offsets(lengths * _TURN_DTYPE.itemsize), pa.large_binary()
        ).cast(pa.binary())

    def last_tokens(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the last turn's token count for each path truncated to each depth, indexed by depth and row."""
        tokens = np.zeros((len(depths), len(rows)), np.int64)
        tokens[depths > 0] = self.turns["n_tokens"][
            self.starts[rows] + depths[depths > 0, None] - 1
        ]
        return tokens


def _reduce_slice(
    entries: pa.RecordBatch, has_neighbours: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the trie nodes of one sorted slice. Merging is only needed at depths where a path ends or branches."""
    paths = _SortedPaths(entries["path"])
    terminal_nodes = np.zeros(len(entries), _NODE_DTYPE)
    for name in ("conv_id", *_TOTAL_FIELDS):
        terminal_nodes[name] = entries[name]
    merge_depths = np.unique(np.concatenate([paths.depths, paths.like_previous, [0]]))[
        ::-1
    ]
    # Each active node is identified by its first row. ``pending`` holds the nodes at each depth since the last merge.
    active_rows = np.empty(0, np.intp)
    pending = np.zeros((1, 0), _NODE_DTYPE)
    members = pa.array([], pa.list_(pa.int64()))
    for depth, next_depth in zip(merge_depths, merge_depths[1:]):
        terminal_rows = np.flatnonzero(paths.depths == depth)
        rows = np.concatenate([active_rows, terminal_rows])
        contributions = np.concatenate(
            [_to_parent_contributions(pending[-1]), terminal_nodes[terminal_rows]]
        )
        nodes, first_rows = _merge_equal_paths(
            contributions, rows, paths.like_previous[rows] < depth
        )
        node_indices = np.searchsorted(first_rows, rows, "right") - 1
        pending[-1]["parent_conv_id"] = nodes["conv_id"][
            node_indices[: len(active_rows)]
        ]
        yield _to_record_batch(pending.ravel(), members)

        nodes["depth"] = depth
        n_members = np.bincount(node_indices[len(active_rows) :], minlength=len(nodes))
        members = build_list_array(
            terminal_nodes["conv_id"][terminal_rows], lengths_to_offsets(n_members)
        )
        is_open = has_neighbours & (paths.like_outermost[first_rows] >= depth)
        yield _to_record_batch(
            nodes[is_open],
            members.filter(is_open),
            paths.truncated(first_rows[is_open], depth),
        )
        active_rows = first_rows[~is_open]
        members = members.filter(~is_open)
        pending = _expand_unbranched_ancestors(
            nodes[~is_open],
            paths.last_tokens(active_rows, np.arange(depth, next_depth, -1)),
        )
    yield _to_record_batch(pending.ravel(), members)


def _merge_equal_paths(
    contributions: np.ndarray, rows: np.ndarray, is_new_path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate each run of equal paths into one node. Return the nodes and the first row index of each."""
    order = np.argsort(rows)
    starts = np.flatnonzero(is_new_path[order] | (np.arange(len(rows)) == 0))
    nodes = np.zeros(len(starts), _NODE_DTYPE)
    nodes["conv_id"] = np.minimum.reduceat(contributions["conv_id"][order], starts)
    for name in _TOTAL_FIELDS:
        nodes[name] = np.add.reduceat(contributions[name][order], starts)
    return nodes, rows[order[starts]]


def _expand_unbranched_ancestors(nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the finalized ``nodes`` followed by their single-child ancestors, with one array row per depth."""
    nodes["n_leaves"], nodes["parent_conv_id"] = (
        np.maximum(nodes["n_leaves"], 1),
        nodes["conv_id"],
    )
    levels = np.vstack(
        [nodes, np.tile(_to_parent_contributions(nodes), (len(tokens) - 1, 1))]
    )
    levels["depth"] -= np.arange(len(tokens))[:, None]
    levels["n_tokens"] = tokens
    levels["saved_tokens"] += (nodes["n_convs"] - 1) * tokens.cumsum(axis=0)
    return levels


def _to_parent_contributions(nodes: np.ndarray) -> np.ndarray:
    contributions = nodes.copy()
    contributions["n_ended"], contributions["n_children"] = 0, 1
    return contributions


def _to_record_batch(
    nodes: np.ndarray, members: pa.Array, open_paths: pa.Array | None = None
) -> pa.RecordBatch:
    """Convert ``nodes`` to a record batch. ``members`` applies to the leading nodes; only open nodes keep a path."""
    empty_members = build_list_array(
        np.empty(0, np.int64), np.zeros(len(nodes) - len(members) + 1, np.int32)
    )
    return pa.record_batch(
        {name: nodes[name] for name in _NODE_DTYPE.names}
        | {
            "members": pa.concat_arrays([members, empty_members]),
            "is_open": np.full(len(nodes), open_paths is not None),
        }
        | {
            "path": (
                pa.nulls(len(nodes), pa.binary()) if open_paths is None else open_paths
            )
        }
    )
