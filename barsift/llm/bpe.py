"""Vectorized byte-pair encoding (BPE) and decoding for tokenizer JSON files from the ``tokenizers`` library.

The symbols of a batch of words are stored in one flat array. Each iteration merges the lowest-ranked pair in every
word, looking up ranks by binary search over the sorted pairs. Only normalization and pre-tokenization are delegated to
the library, since both must match its Unicode tables.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from barsift.llm.arrays import (
    SLICE_BYTES,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    slices_by_size,
    iter_text_slices,
)
from barsift.llm.frames import build_struct, to_text, with_struct_fields
from barsift.llm.tokenizing import (
    WordwiseEncoder,
    byte_alphabet,
    load_tokenizer,
    read_tokenizer_file,
)
from barsift.runtime import cache_per_worker

NO_MERGE = np.iinfo(np.int32).max
UNKNOWN_ID = -1

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without inserting special tokens, truncating or padding.

    If ``decode`` is set, also add the ``decoded`` column that ``decode_ids`` produces, without the memory overhead of a
    second Python worker per task.

    Special token strings in a text map to their ids. Null texts are treated as empty and produce no ids. Duplicate
    rows are all encoded. Existing output columns are overwritten, and empty input produces empty output. Very long
    texts are encoded in chunks split at the tokenizer's word boundaries, so they need little memory beyond their ids.
    """
    spark = documents.sparkSession
    definition = _read_supported_tokenizer(tokenizer_file)
    get_encoder = cache_per_worker(spark, text_encoder, definition)
    get_decoder = cache_per_worker(spark, Decoder, definition)

    @arrow_udf(
        "struct<token_ids: array<int>, decoded: string>"
        if decode
        else "struct<token_ids: array<int>>"
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(
            get_encoder().encode, iter_text_slices(batches, SLICE_BYTES // 2)
        ):
            decoded = {"decoded": get_decoder().decode(ids)} if decode else {}
            yield pa.record_batch({"token_ids": ids} | decoded).to_struct_array()

    return with_struct_fields(documents, encode(to_text(text_col)))


def decode_ids(
    rows: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null list is treated as empty. Any existing ``decoded`` column is replaced.
    """
    get_decoder = cache_per_worker(
        rows.sparkSession, Decoder, _read_supported_tokenizer(tokenizer_file)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices_by_size(
                ids.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield get_decoder().decode(ids[row_slice])

    return with_struct_fields(
        rows,
        build_struct(
            decoded=decode(coalesce(col(ids_col).cast("array<int>"), array()))
        ),
    )


def text_encoder(definition: bytes) -> WordwiseEncoder:
    return WordwiseEncoder(definition, Encoder(definition).encode)


def _read_supported_tokenizer(path: str) -> bytes:
    definition = read_tokenizer_file(path)
    spec = json.loads(definition)
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in spec["added_tokens"])
    ]
    if spec["model"]["type"] != "BPE":
        unsupported.append(spec["model"]["type"])
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"{path} needs what this encoder does not offer: {', '.join(unsupported)}"
        )
    return definition


class Encoder:
    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = spec["model"]["vocab"]
        self._inner_ids = _build_char_lookup(vocab, "")
        self._last_ids = _build_char_lookup(
            vocab, spec["model"]["end_of_word_suffix"] or ""
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, self._merged_ids = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        keys = _pack_pair_keys(left_ids, right_ids)
        order = np.argsort(keys, kind="stable")
        self._sorted_keys = np.append(-1, keys[order])
        self._sorted_ranks = np.append(NO_MERGE, order)

        # If a merge can create a higher-priority pair, later occurrences of the merged pair must be deferred.
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged_ids, np.arange(len(merges)))
        self._one_merge_per_word = (
            np.maximum(creation_rank[left_ids], creation_rank[right_ids])
            > np.arange(len(merges))
        ).any()
        self._longest_token = max(map(len, vocab))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = []
        special_word_indices = []
        special_ids = []
        word_offsets = [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for i, segment in enumerate(self._special.split(text)):
                if i % 2:
                    special_word_indices.append(len(words))
                    special_ids.append(self._special_ids[segment])
                    words.append(" ")
                else:
                    words += self._words(segment)
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[last_indices] = self._last_ids.take(
            code_points[last_indices], mode="clip"
        )
        symbols[last_indices[special_word_indices]] = special_ids
        is_known = symbols != UNKNOWN_ID
        ids, word_ids = self._merge(
            symbols[is_known], lengths_to_parent_indices(lengths)[is_known]
        )
        return build_list_array(
            ids.astype(np.int32), np.searchsorted(word_ids, word_offsets)
        )

    def _words(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        words = (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )
        return [word for word in words if word]

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the final symbols and their word ids. Later iterations skip finished words."""
        finished = [(symbols[:0], word_ids[:0])]
        ranks = np.full(len(symbols), NO_MERGE)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            ranks[stale] = NO_MERGE
            pair_starts = np.flatnonzero(stale[:-1] & (word_ids[:-1] == word_ids[1:]))
            ranks[pair_starts] = self._ranks(
                symbols[pair_starts], symbols[pair_starts + 1]
            )
            starts, lengths = find_runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks != NO_MERGE
            finished.append((symbols[~active], word_ids[~active]))
            if lengths.max() > 3 * self._longest_token and not self._one_merge_per_word:
                merge_idx = self._unrivalled(ranks, word_ids)
            else:
                merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            merge_idx = (
                merge_idx[find_runs(word_ids[merge_idx])[0]]
                if self._one_merge_per_word
                else _drop_overlapping_pairs(merge_idx)
            )
            symbols[merge_idx] = self._merged_ids[ranks[merge_idx]]
            stale = np.zeros(len(symbols), bool)
            stale[merge_idx] = stale[merge_idx - 1] = True
            active[merge_idx + 1] = False
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = stale[active]
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _unrivalled(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Find pairs with no lower rank within the maximum token length, which no other merge can preempt.

        Merging them all at once produces the same ids and keeps the iteration count from growing with word length.
        """
        starts, lengths = find_runs(
            word_ids + np.arange(len(ranks)) // self._longest_token
        )
        block_min = np.minimum.reduceat(ranks, starts)
        same_word = np.diff(word_ids[starts]) == 0
        prev_min = np.append(NO_MERGE, np.where(same_word, block_min[:-1], NO_MERGE))
        next_min = np.append(np.where(same_word, block_min[1:], NO_MERGE), NO_MERGE)
        is_local_min = ranks == np.repeat(
            np.minimum.reduce([prev_min, block_min, next_min]), lengths
        )
        # Overlapping pairs are resolved from the start of their run, so a run is either merged in full or deferred.
        starts, lengths = find_runs(ranks)
        return np.flatnonzero(
            np.repeat(np.logical_and.reduceat(is_local_min, starts), lengths)
            & (ranks != NO_MERGE)
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self._sorted_keys, keys, "right") - 1
        return np.where(
            self._sorted_keys[indices] == keys, self._sorted_ranks[indices], NO_MERGE
        )


class Decoder:
    """Decode token ids with byte-level decoding, or join the raw tokens with spaces if no decoder is configured."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        self._byte_level = spec["decoder"] is not None
        vocab = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = byte_alphabet() if self._byte_level else {}
        token_bytes = [None] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_list_array(
            pa.ListArray.from_arrays(lists.offsets, lists.values.fill_null(UNKNOWN_ID))
        )
        is_known = self._is_known.take(ids.view(np.uint32), mode="clip")
        tokens = build_list_array(
            self._spellings.take(ids[is_known]), lengths_to_offsets(is_known)[offsets]
        )
        joined = pc.binary_join(tokens, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as ``aaaaa``."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[(np.arange(len(positions)) - np.repeat(starts, lengths)) % 2 == 0]


def _build_char_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry handles out-of-range lookups."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token and token[1:] == suffix
    }
    lookup = np.full(max(ids, default=0) + 2, UNKNOWN_ID, np.int32)
    lookup[list(ids)] = list(ids.values())
    return lookup
