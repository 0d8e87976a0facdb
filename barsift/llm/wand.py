"""Build an inverted index shard and search it with block-max WAND (Broder et al., 2003; Ding and Suel, 2011).

A query has one cursor per posting list. WAND sorts the cursors by current document and accumulates their upper bounds
until the sum reaches the score threshold. That document is the *pivot*, and no earlier one can enter the top k. Cursors
behind the pivot skip to it. Its postings are read and its score is computed only once no cursor is behind it.

All lists share the same block boundaries, and a cursor's upper bound is its list's maximum score in the current block.
Blocks whose summed maxima are below the threshold are pruned (Dimopoulos et al., 2013). The rest are traversed in
descending order of bound, so the threshold rises early. Traversals are vectorized: many advance in lockstep, with a few
flat-array operations per step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from barsift.llm import arrays
from barsift.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

# Documents are numbered by their index in ``ids``. A segment is the part of a term's posting list within one block: the
# block number, a bitmask of the documents containing the term, and the maximum term frequency. Segments and postings
# are sorted by term and document. Both are compressed because a row is copied several times on its way to a worker.
SHARD_SCHEMA = (
    "ids array<bigint>, lengths array<int>, block_starts array<int>, terms array<string>, doc_counts array<int>, "
    "segment_counts array<int>, segments binary, posting_counts binary"
)
SEGMENT_TYPE = np.dtype([("block", "<u2"), ("members", "u1"), ("peak", "<u4")])
COUNT_TYPE = np.dtype("<u4")
MAX_SHARD_DOCS = 2**14
# Block size limits, in documents and term occurrences. A larger block would contain most terms of a query with hundreds
# of terms, so its upper bound would be too loose to prune anything.
BLOCK_DOCS, BLOCK_LENGTH = 8, 1024
# Term scores are quantized to this unit, so sums are exact in any order and identical documents tie across shards.
SCORE_UNIT = 2.0**-30
# Batch sizes that limit the temporary arrays of a search.
QUERIES_AT_ONCE = 64
CURSORS_AT_ONCE = 2**16
SEGMENTS_AT_ONCE = 2**16
# Lists present in at least this fraction of blocks store their block maxima in a dense table, which is faster to sum.
# Table entries are rounded up to this many quantization steps so that they fit in a byte.
TABLED_SHARE, TABLE_STEPS = 1 / 64, 255
# Lists with fewer segments use binary search. Most lists are that short, and their skip tables would dwarf the shard.
MIN_SKIP_SEGMENTS = 16

# During shard construction, every block is padded to ``BLOCK_DOCS`` slots.
_SLOTS = MAX_SHARD_DOCS * BLOCK_DOCS
_LOWEST_BIT = np.array([(mask & -mask).bit_length() - 1 for mask in range(256)])


@dataclass(frozen=True)
class Bm25:
    n_docs: int
    mean_length: float
    k1: float
    b: float

    def rarity(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            counts
            * (self.k1 + 1)
            / (counts + self.k1 * (1 - self.b + self.b * lengths / self.mean_length))
        )


def build_shard(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one ``SHARD_SCHEMA`` row. Documents are sorted by length to keep scores within a block similar."""
    encoded_terms, lengths = zip(*map(_extract_terms, arrays.iter_text_slices([texts])))
    encoded_terms, lengths = pa.chunked_array(
        encoded_terms
    ).unify_dictionaries(), np.concatenate(lengths)
    order = np.lexsort((ids.to_numpy(), lengths))
    blocks = list(
        arrays.slices_by_size(
            np.maximum(lengths[order], BLOCK_LENGTH // BLOCK_DOCS), BLOCK_LENGTH
        )
    )
    block_starts = np.int32([block.start for block in blocks])
    slots = concat_ranges(
        np.arange(len(blocks)) * BLOCK_DOCS, np.diff(block_starts, append=len(ids))
    )
    occurrences = np.concatenate(
        [chunk.indices for chunk in encoded_terms.chunks], dtype=np.int64
    )
    terms = encoded_terms.chunk(0).dictionary.cast(pa.string())
    del encoded_terms
    arrays.release_free_memory()
    occurrences *= _SLOTS
    occurrences += np.repeat(np.int32(slots[np.argsort(order)]), lengths)
    occurrences.sort()
    starts, counts = find_runs(occurrences)
    postings = occurrences[starts]
    counts = counts.astype(COUNT_TYPE)
    del occurrences, starts
    starts = find_runs(postings // BLOCK_DOCS)[0]
    segments = np.empty(len(starts), SEGMENT_TYPE)
    segments["block"] = postings[starts] % _SLOTS // BLOCK_DOCS
    segments["members"] = np.bitwise_or.reduceat(
        1 << (postings % BLOCK_DOCS).astype(np.uint8), starts
    )
    segments["peak"] = np.maximum.reduceat(counts, starts)
    list_cols = {
        "ids": ids.take(order),
        "lengths": np.int32(lengths[order]),
        "block_starts": block_starts,
        "terms": terms,
    }
    posting_offsets = np.searchsorted(postings, np.arange(len(terms) + 1) * _SLOTS)
    list_cols["doc_counts"] = np.int32(np.diff(posting_offsets))
    list_cols["segment_counts"] = np.int32(
        np.diff(np.searchsorted(starts, posting_offsets))
    )
    binary_cols = {"segments": segments, "posting_counts": counts}
    return pa.record_batch(
        {
            name: build_list_array(values, [0, len(values)])
            for name, values in list_cols.items()
        }
        | {
            name: [zstandard.compress(values.tobytes(), level=1)]
            for name, values in binary_cols.items()
        }
    )


def terms_per_document(shard: pa.StructScalar) -> list[np.ndarray]:
    """Return each document's distinct terms as indices into the shard's ``terms``."""
    segments = _decompress_array(shard["segments"], SEGMENT_TYPE)
    n_terms = len(shard["terms"])
    terms = np.repeat(
        np.arange(n_terms, dtype=np.int32), shard["segment_counts"].values.to_numpy()
    )
    block_starts = shard["block_starts"].values.to_numpy().astype(np.int64)

    def get_slot_keys(slot: int) -> np.ndarray:
        segment_idx = np.flatnonzero(segments["members"] >> slot & 1)
        return (block_starts[segments["block"][segment_idx]] + slot) * n_terms + terms[
            segment_idx
        ]

    keys = np.concatenate([get_slot_keys(slot) for slot in range(BLOCK_DOCS)])
    keys.sort()
    starts = np.searchsorted(keys, np.arange(1, len(shard["ids"])) * n_terms)
    return np.split(np.int32(keys % n_terms), starts)


def _decompress_array(blob: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob.as_py()), kind)


def _extract_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the terms (lowercased runs of letters, marks and digits) and the number of terms in each text."""
    words = arrays.split_words(texts)
    encoded = words.values.dictionary_encode()
    parts = arrays.split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
        )
    )
    terms = parts.values.dictionary_encode()
    term_ids, offsets = arrays.flatten_list_array(
        build_list_array(terms.indices, parts.offsets).take(encoded.indices)
    )
    return pa.DictionaryArray.from_arrays(term_ids, terms.dictionary), np.diff(
        offsets[words.offsets]
    )


class Hits(NamedTuple):
    """Search hits as parallel arrays of query index, document id and score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def united(cls, parts: Sequence["Hits"]) -> "Hits":
        return cls(
            *map(
                np.concatenate,
                zip((np.zeros(0, int), np.zeros(0, int), np.zeros(0)), *parts),
            )
        )


class _TopKHits:
    """Tracks the running top ``k`` hits and the score threshold for each query in a batch."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.hits, self._k = Hits.united([]), k
        self._thresholds = min_scores.copy()
        self._last_ids = np.full(len(min_scores), np.iinfo(np.int64).max)

    def needed(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the minimum score each id needs to enter its query's top k. Ties go to the smaller id."""
        return self._thresholds[queries] + (ids > self._last_ids[queries])

    def admit(self, new_hits: Sequence[Hits]) -> None:
        queries, ids, scores = Hits.united([self.hits, *new_hits])
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.repeat(*find_runs(queries[order]))
        top_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self.hits = Hits(queries[top_idx], ids[top_idx], scores[top_idx])
        self._thresholds[queries[kth_idx]], self._last_ids[queries[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )


class ShardSearcher:
    """Searches a shard's posting lists for the given ``terms``, scoring with corpus-wide document frequencies."""

    def __init__(
        self, shard: pa.StructScalar, terms: pa.Array, doc_freqs: np.ndarray, bm25: Bm25
    ):
        self._ids = shard["ids"].values.to_numpy()
        self._lengths = shard["lengths"].values.to_numpy()
        self._bm25 = bm25
        self._block_starts = shard["block_starts"].values.to_numpy()
        self._least_ids, self._n_blocks = np.minimum.reduceat(
            self._ids, self._block_starts
        ), len(self._block_starts)
        self._counts = _decompress_array(shard["posting_counts"], COUNT_TYPE)
        self.n_blocks_walked = self.n_postings_read = 0

        term_idx = pc.index_in(terms, shard["terms"].values).fill_null(-1).to_numpy()
        in_shard = term_idx >= 0
        self._list_of_term = np.where(in_shard, in_shard.cumsum() - 1, -1)
        term_idx = term_idx[in_shard]
        self._weights = bm25.rarity(doc_freqs[in_shard]) / SCORE_UNIT
        segment_counts = shard["segment_counts"].values.to_numpy()
        self._make_room(segment_counts[term_idx])
        all_segments = _decompress_array(shard["segments"], SEGMENT_TYPE)
        segment_offsets = lengths_to_offsets(segment_counts)
        posting_offsets = lengths_to_offsets(shard["doc_counts"].values.to_numpy())
        for batch in arrays.slices_by_size(self._sizes, SEGMENTS_AT_ONCE):
            segments = all_segments.take(
                concat_ranges(segment_offsets[term_idx[batch]], self._sizes[batch])
            )
            self._load(batch, segments, posting_offsets[term_idx[batch]])
        self._upper_bounds = np.maximum.reduceat(
            self._maxima, self._first_segments[:-1]
        )
        self._bisected = np.flatnonzero(np.repeat(self._first_words == 0, self._sizes))
        self._bisected_keys = (
            np.int64(self._n_blocks) * self._lists[self._bisected]
            + self._blocks[self._bisected]
        )

    def _make_room(self, sizes: np.ndarray) -> None:
        """Allocate arrays for posting lists with the given segment counts.

        For each list and group of 64 blocks, the skip table holds a block bitmap and the index of the first segment.
        """
        self._sizes, self._first_segments, n_segments = (
            sizes,
            lengths_to_offsets(sizes),
            sizes.sum(),
        )
        self._blocks, self._members = np.empty(n_segments, np.uint16), np.empty(
            n_segments, np.uint8
        )
        self._lists, self._first_postings = np.empty((2, n_segments), np.int32)
        self._maxima = np.empty(n_segments)
        n_words = -(-self._n_blocks // 64)
        has_skips = sizes >= MIN_SKIP_SEGMENTS
        # Lists without skip entries share the first row, which stays empty.
        self._first_words = has_skips * has_skips.cumsum() * n_words
        self._skip_bits = np.zeros((1 + has_skips.sum()) * n_words, np.uint64)
        self._skip_starts = np.zeros(len(self._skip_bits), np.int32)
        is_dense = sizes >= TABLED_SHARE * self._n_blocks
        self._table_rows = np.where(is_dense, is_dense.cumsum() - 1, -1)
        self._table = np.zeros((is_dense.sum(), self._n_blocks), np.uint8)
        self._table_step = (
            self._weights[is_dense].max(initial=0) * (self._bm25.k1 + 1) // TABLE_STEPS
            + 1
        )

    def _load(
        self, batch: slice, segments: np.ndarray, posting_offsets: np.ndarray
    ) -> None:
        """Load all ``segments`` for a batch of posting lists whose postings start at ``posting_offsets``."""
        dest = slice(
            self._first_segments[batch.start], self._first_segments[batch.stop]
        )
        sizes = self._sizes[batch]
        lists = batch.start + lengths_to_parent_indices(sizes)
        blocks = segments["block"]
        # The first document of a block is the shortest, so its length gives an upper bound on the score.
        max_scores = self._scores(lists, segments["peak"], self._block_starts[blocks])
        self._lists[dest], self._blocks[dest], self._maxima[dest] = (
            lists,
            blocks,
            max_scores,
        )
        self._members[dest], offsets = (
            segments["members"],
            lengths_to_offsets(np.bitwise_count(segments["members"]))[:-1],
        )
        self._first_postings[dest] = offsets + np.repeat(
            posting_offsets - offsets[lengths_to_offsets(sizes)[:-1]], sizes
        )

        skip_idx = np.flatnonzero(self._first_words[lists])
        word_idx = self._first_words[lists[skip_idx]] + blocks[skip_idx] // 64
        starts, _ = find_runs(word_idx)
        self._skip_bits[word_idx[starts]] = np.bitwise_or.reduceat(
            _block_bitmask(blocks[skip_idx]), starts
        )
        self._skip_starts[word_idx[starts]] = dest.start + skip_idx[starts]
        rows = self._table_rows[lists]
        self._table[rows[rows >= 0], blocks[rows >= 0]] = np.ceil(
            max_scores[rows >= 0] / self._table_step
        )

    def top(
        self, queries: Sequence[np.ndarray], k: int, min_scores: np.ndarray
    ) -> Hits:
        """Return each query's top ``k`` hits that reach its minimum score, in query order.

        The terms within a query must be distinct.
        """
        min_scores = np.maximum(min_scores / SCORE_UNIT, 1)
        results = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            batch = slice(start, start + QUERIES_AT_ONCE)
            lists = [
                list_idx[list_idx >= 0]
                for list_idx in map(self._list_of_term.take, queries[batch])
            ]
            query_idx, ids, scores = self._search(lists, k, min_scores[batch])
            results.append(Hits(start + query_idx, ids, scores * SCORE_UNIT))
        return Hits.united(results)

    def _search(
        self, lists: Sequence[np.ndarray], k: int, min_scores: np.ndarray
    ) -> Hits:
        """Search in rounds, doubling the blocks per query each round and pruning those below its top-k threshold."""
        blocks, bounds = zip(*map(self._live_blocks, lists, min_scores))
        n_candidates = np.array([len(idx) for idx in blocks])
        n_lists = np.array([len(idx) for idx in lists])
        queries, blocks, bounds = (
            lengths_to_parent_indices(n_candidates),
            np.concatenate(blocks),
            np.concatenate(bounds),
        )
        _, rounds = np.frexp(concat_ranges(np.ones_like(n_candidates), n_candidates))
        top_k = _TopKHits(min_scores, k)
        for round_num in range(1, rounds.max(initial=0) + 1):
            pending = np.flatnonzero(rounds == round_num)
            pending = pending[
                bounds[pending]
                >= top_k.needed(queries[pending], self._least_ids[blocks[pending]])
            ]
            batches = [
                pending[batch]
                for batch in arrays.slices_by_size(
                    n_lists[queries[pending]], CURSORS_AT_ONCE
                )
            ]
            top_k.admit(
                [
                    hits
                    for batch in batches
                    for hits in self._walk(lists, queries[batch], blocks[batch], top_k)
                ]
            )
        return top_k.hits

    def _live_blocks(
        self, lists: np.ndarray, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks whose maxima summed over ``lists`` reach ``floor``, and those sums, highest first."""
        if self._upper_bounds[lists].sum() < floor:
            return np.zeros(0, int), np.zeros(0)
        rows = self._table_rows[lists]
        sparse_lists = lists[rows < 0]
        rows = rows[rows >= 0]
        segments = concat_ranges(
            self._first_segments[sparse_lists], self._sizes[sparse_lists]
        )
        quantized_sums = self._table.take(rows, axis=0).sum(
            axis=0, dtype=np.min_scalar_type(len(rows) * TABLE_STEPS)
        )
        bounds = quantized_sums * self._table_step
        bounds += np.bincount(
            self._blocks.take(segments), self._maxima.take(segments), self._n_blocks
        )
        candidates = np.flatnonzero(bounds >= floor)
        candidates = candidates[np.argsort(-bounds[candidates], kind="stable")]
        return candidates, bounds[candidates]

    def _cursors(
        self, lists: Sequence[np.ndarray], blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Seek each traversal's posting lists to its block.

        Return the traversal index and segment index of each list that has postings in that block.
        """
        traversals, lists = lengths_to_parent_indices(
            [len(list_idx) for list_idx in lists]
        ), np.concatenate(lists)
        word_offsets = self._first_words.take(lists)
        word_idx = word_offsets + (blocks // 64).take(traversals)
        bits = _block_bitmask(blocks).take(traversals)
        bitmaps = self._skip_bits.take(word_idx)
        present_idx = np.flatnonzero(bitmaps & bits != 0)
        n_preceding = np.bitwise_count(
            bitmaps.take(present_idx) & (bits.take(present_idx) - 1)
        )
        skip_targets = self._skip_starts.take(word_idx.take(present_idx)) + n_preceding

        bisect_idx = np.flatnonzero(word_offsets == 0)
        keys = lists.take(bisect_idx) * self._n_blocks + blocks.take(
            traversals.take(bisect_idx)
        )
        key_idx = np.searchsorted(self._bisected_keys[:-1], keys)
        found = self._bisected_keys[key_idx] == keys
        return traversals.take(np.append(present_idx, bisect_idx[found])), np.append(
            skip_targets, self._bisected[key_idx[found]]
        )

    def _walk(
        self,
        lists: Sequence[np.ndarray],
        queries: np.ndarray,
        blocks: np.ndarray,
        top_k: _TopKHits,
    ) -> Iterator[Hits]:
        """Run WAND for each (query, block) pair. Each cursor holds a bitmask of its remaining documents."""
        self.n_blocks_walked += len(blocks)
        traversals, segments = self._cursors(
            [lists[query] for query in queries.tolist()], blocks
        )
        remaining, max_scores = self._members.take(segments), self._maxima.take(
            segments
        )
        thresholds = top_k.needed(queries, self._least_ids[blocks])
        while len(traversals):
            # Summing the bounds per document implicitly orders the cursors, as in a counting sort.
            slots = traversals * BLOCK_DOCS + _LOWEST_BIT.take(remaining)
            cum_bounds = (
                np.bincount(slots, max_scores, len(blocks) * BLOCK_DOCS)
                .reshape(-1, BLOCK_DOCS)
                .cumsum(axis=1)
            )
            pivots = (cum_bounds < thresholds[:, None]).sum(axis=1)
            min_positions = (cum_bounds == 0).sum(axis=1)
            is_aligned = (pivots == min_positions) & (pivots < BLOCK_DOCS)
            if is_aligned.any():
                docs = self._block_starts[blocks] + pivots
                pivot_bits = (is_aligned << pivots).astype(np.uint8)
                on_pivot = np.flatnonzero(remaining & pivot_bits.take(traversals) != 0)
                traversal_idx = traversals.take(on_pivot)
                term_scores = self._read(
                    segments.take(on_pivot),
                    pivot_bits.take(traversal_idx),
                    docs.take(traversal_idx),
                )
                scores = np.bincount(traversal_idx, term_scores, len(blocks))
                hit_idx = np.flatnonzero(scores >= thresholds)
                yield Hits(queries[hit_idx], self._ids[docs[hit_idx]], scores[hit_idx])
            remaining &= (-1 << pivots + is_aligned).astype(np.uint8).take(traversals)
            active_idx = np.flatnonzero(remaining != 0)
            traversals, segments, remaining, max_scores = (
                values.take(active_idx)
                for values in (traversals, segments, remaining, max_scores)
            )

    def _read(
        self, segments: np.ndarray, doc_bits: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Score one posting per segment, selected by the corresponding bit in ``doc_bits``."""
        self.n_postings_read += len(docs)
        preceding_bits = self._members.take(segments) & (doc_bits - 1)
        counts = self._counts.take(
            self._first_postings.take(segments) + np.bitwise_count(preceding_bits)
        )
        return self._scores(self._lists.take(segments), counts, docs)

    def _scores(
        self, lists: np.ndarray, counts: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        scores = self._bm25.saturation(
            counts, self._lengths.take(docs)
        ) * self._weights.take(lists)
        return np.maximum(np.rint(scores), 1)


def _block_bitmask(blocks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (blocks % 64).astype(np.uint64)
