"""Find minimum-cost paths through batches of symbol sequences using a Re-Pair grammar (Larsson and Moffat, 2000).

Every symbol has a transfer matrix: the minimum cost of consuming it for each entry and exit state. A rule's matrix is
the min-plus product of its two children's matrices, so a substring shared by many sequences is solved once. Each cell
also stores the intermediate state, forming a rope that expands into the entry and exit states of every terminal.
"""

from typing import NamedTuple

import numpy as np

from barsift.llm.arrays import lengths_to_parent_indices, find_runs

# Sentinel cost for an impossible transition.
INFINITE_COST = 2**56


class TransferMatrices(NamedTuple):
    """Matrices indexed by symbol, entry state and exit state.

    ``rank`` breaks ties: it orders the best paths from an entry state by preference, regardless of what follows them.
    """

    cost: np.ndarray
    rank: np.ndarray


class Grammar:
    """A symbol table of terminals followed by rules, each of which expands to two earlier symbols."""

    def __init__(self, terminals: TransferMatrices):
        self.n_terminals, self.n_states, _ = terminals.cost.shape
        self.transfers = terminals
        self._halves = np.zeros((self.n_terminals, 2), np.int64)
        self._between = np.zeros(terminals.cost.shape, np.int8)

    @property
    def n_rules(self) -> int:
        return len(self._halves) - self.n_terminals

    def compress(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Reduce concatenated, non-empty sequences of the given ``lengths`` to one root symbol each.

        Each pass replaces, from left to right, the most frequent adjacent pair and all pairs over half as frequent.
        Once no pair repeats, this reduces the rest of each sequence to a balanced tree.
        """
        symbols = symbols.astype(np.int64)
        seq_ids = lengths_to_parent_indices(lengths)
        while len(positions := np.flatnonzero(seq_ids[1:] == seq_ids[:-1])):
            pairs = symbols[positions] << 32 | symbols[positions + 1]
            _, pair_ids, counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            frequent = np.flatnonzero(2 * counts[pair_ids] > counts.max())
            run_starts, run_lengths = find_runs(
                positions[frequent] - np.arange(len(frequent))
            )
            selected = frequent[
                (np.arange(len(frequent)) - run_starts.repeat(run_lengths)) % 2 == 0
            ]
            rules, rule_indices = np.unique(pairs[selected], return_inverse=True)
            symbols[positions[selected]] = len(self._halves) + rule_indices
            self._add_rules(*np.divmod(rules, 2**32))
            symbols = np.delete(symbols, positions[selected] + 1)
            seq_ids = np.delete(seq_ids, positions[selected] + 1)
        return symbols

    def unfold(
        self, symbols: np.ndarray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand ``symbols`` into their terminals in order, each with its entry and exit state on the optimal path."""
        while (is_rule := symbols >= self.n_terminals).any():
            rules = symbols[is_rule]
            mid_states = self._between[
                rules, entry_states[is_rule], exit_states[is_rule]
            ]
            left_positions = np.flatnonzero(is_rule) + np.arange(len(rules))
            symbols, entry_states, exit_states = (
                arr.repeat(1 + is_rule) for arr in (symbols, entry_states, exit_states)
            )
            symbols[left_positions], symbols[left_positions + 1] = self._halves[rules].T
            exit_states[left_positions] = entry_states[left_positions + 1] = mid_states
        return symbols, entry_states, exit_states

    def _add_rules(self, left: np.ndarray, right: np.ndarray) -> None:
        cost, rank = self.transfers
        # Axes: rule, entry state, intermediate state, exit state.
        path_costs = np.minimum(
            cost[left][:, :, :, None] + cost[right][:, None], INFINITE_COST
        )
        mid_states = (path_costs * self.n_states + rank[left][:, :, :, None]).argmin(
            axis=2
        )
        left_rank = np.take_along_axis(rank[left], mid_states, 2)
        right_rank = np.take_along_axis(rank[right], mid_states, 1)
        new_rank = (
            (left_rank * self.n_states + right_rank).argsort(axis=2).argsort(axis=2)
        )
        self.transfers = TransferMatrices(
            np.concatenate([cost, path_costs.min(axis=2)]),
            np.concatenate([rank, new_rank]),
        )
        self._halves = np.concatenate([self._halves, np.column_stack([left, right])])
        self._between = np.concatenate([self._between, mid_states.astype(np.int8)])
