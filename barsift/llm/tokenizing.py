"""Load tokenizers and split texts at boundaries that no token can span."""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from barsift.llm.arrays import (
    byte_lengths,
    get_string_buffers,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    find_runs,
    build_string_array,
    iter_text_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Length in characters after which a span without spaces is split, and the approximate bytes per tokenizer call.
STRETCH_LENGTH, CALL_BYTES = 2**13, 2**18

# UTF-8 lead bytes of non-ASCII whitespace and of the SentencePiece space marker.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3)
# Covers the common combinations of letters, digits, marks and punctuation on either side of a space.
_PROBE_TEXT = "It's of the, in the 12 345 . ! 's (a) b\n c  d\te Über ΟΔΟΣ ́x 日本 語 ... -- New York , and so on"
# The pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space and a short run of visible characters from older scripts, whose categories are stable across Unicode versions.
_PLAIN_WORD_PATTERN = r"^ [!-~\x{A1}-\x{52F}]{1,48}$"
_WORDS_PER_CALL = 4096
# Candidate word boundaries that need no following space, and the characters of context checked on each side.
_WORD_END = re.compile(r"(?<=\S)(?=\s)|(?<=[^\W_])(?=[\W_])|(?<=\d)(?=\D)|(?=<)")
_CONTEXT = 64


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Its contents are shipped with the job, so executors need no local copy."""
    return Path(path).read_bytes()


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism is disabled because each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_at_blanks(
    texts: pa.Array, segment_bytes: int = 1
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments of about ``segment_bytes``. Return the segments and each text's offset into them.

    Splits occur only before a single space between two visible characters. A span with no such space is not split.
    """
    data, offsets = get_string_buffers(texts)
    space_positions = (
        np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[2:] > 0x20))
        + 1
    )
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_unsafe = (
        is_text_boundary[space_positions]
        | is_text_boundary[space_positions + 1]
        | np.isin(data[space_positions + 1], (_TWO_BYTE_LEAD, *_THREE_BYTE_LEADS))
        | (data[np.maximum(space_positions - 2, 0)] == _TWO_BYTE_LEAD)
        | np.isin(data[np.maximum(space_positions - 3, 0)], _THREE_BYTE_LEADS)
    )
    split_points = space_positions[~is_unsafe]
    split_points = split_points[find_runs(split_points // segment_bytes)[0]]
    insert_idx = np.searchsorted(split_points, offsets)
    return build_string_array(
        data, np.insert(split_points, insert_idx, offsets)
    ), insert_idx + np.arange(len(offsets))


def leave_whole(texts: pa.Array, segment_bytes: int = 1) -> tuple[pa.Array, np.ndarray]:
    """Return each text as one segment. Replaces ``split_at_blanks`` for tokenizers whose tokens can span spaces."""
    return texts, np.arange(len(texts) + 1)


def get_safe_splitter(
    tokenizer_json: bytes,
) -> Callable[..., tuple[pa.Array, np.ndarray]]:
    """Return ``split_at_blanks`` if the tokenizer also splits at those boundaries, otherwise ``leave_whole``."""
    tokenizer = load_tokenizer(tokenizer_json)
    pre_tokenize = partial(_words, tokenizer)
    added_tokens = json.loads(tokenizer_json)["added_tokens"]
    if tokenizer.pre_tokenizer is None or any(
        token["rstrip"] or " " in token["content"] for token in added_tokens
    ):
        return leave_whole
    segments = split_at_blanks(pa.array([_PROBE_TEXT]))[0].to_pylist()
    return (
        split_at_blanks
        if pre_tokenize(_PROBE_TEXT)
        == [word for part in segments for word in pre_tokenize(part)]
        else leave_whole
    )


def split_long_text(
    text: str, is_safe_boundary: Callable[[str, str], bool]
) -> list[str]:
    """Split a long text before line breaks, tabs or punctuation, where ``is_safe_boundary(left, right)`` is true."""
    parts, start, search_from = [], 0, STRETCH_LENGTH
    while match := _WORD_END.search(text, search_from):
        boundary = match.start()
        if is_safe_boundary(
            text[max(start, boundary - _CONTEXT) : boundary],
            text[boundary : boundary + _CONTEXT],
        ):
            parts.append(text[start:boundary])
            start = boundary
        search_from = max(
            start + STRETCH_LENGTH, boundary + 1 + (boundary - start) // STRETCH_LENGTH
        )
    return [*parts, text[start:]]


def _words(tokenizer: Tokenizer, text: str) -> list[str]:
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _build_boundary_check(tokenizer_json: bytes) -> Callable[[str, str], bool]:
    """Build a predicate that accepts a split if it preserves pre-tokenization and no special token spans it."""
    config = json.loads(tokenizer_json)
    special_tokens = tuple(token["content"] for token in config["added_tokens"])
    empty_vocab = {
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    pre_tokenize = partial(
        _words, load_tokenizer(json.dumps(config | empty_vocab).encode())
    )
    is_context_sensitive = any(
        token["single_word"] or token["normalized"] for token in config["added_tokens"]
    )

    def is_safe_boundary(left: str, right: str) -> bool:
        splits_token = any(
            token in left[1 - len(token) :] + right[: len(token) - 1]
            for token in special_tokens
        )
        return not splits_token and (
            right.startswith(special_tokens)
            or pre_tokenize(left + right) == pre_tokenize(left) + pre_tokenize(right)
        )

    return (
        (lambda *_: False)
        if is_context_sensitive or max(map(len, special_tokens), default=0) > _CONTEXT
        else is_safe_boundary
    )


class WordwiseEncoder:
    """Encodes texts word by word with a cache, so ``encode_words`` encodes a frequent word only once per process.

    The input size per call is bounded, unless the tokenizer itself treats a huge span as a single word.
    """

    # These limits on entry count and key length keep the word cache under 60 MB.
    MAX_REMEMBERED, MAX_REMEMBERED_LENGTH = 300_000, 24

    def __init__(
        self, tokenizer_json: bytes, encode_words: Callable[[pa.Array], pa.ListArray]
    ):
        self._split = get_safe_splitter(tokenizer_json)
        self._encode_words = encode_words
        self._ends_word = _build_boundary_check(tokenizer_json)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, offsets = self._split(texts)
        dict_array = segments.cast(pa.large_binary()).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, words)), pa.large_binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        ids, id_offsets = self._encode_new(
            dict_array.dictionary.filter(is_miss).cast(pa.large_string())
        )
        new_ids = build_string_array(ids, ids.itemsize * id_offsets, pa.large_binary())
        if len(self._known) < self.MAX_REMEMBERED:
            is_short = (
                byte_lengths(dict_array.dictionary)[is_miss]
                <= self.MAX_REMEMBERED_LENGTH
            )
            self._known.update(
                zip(
                    words[is_miss][is_short],
                    new_ids.filter(is_short).to_numpy(zero_copy_only=False),
                )
            )
        data, byte_offsets = get_string_buffers(
            pc.replace_with_mask(cached_ids, is_miss, new_ids).take(dict_array.indices)
        )
        return build_list_array(
            data.view(ids.dtype), byte_offsets[offsets] // ids.itemsize
        )

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.arange(len(words) + 1)
        if (
            self._split is split_at_blanks
            and byte_lengths(words).max(initial=0) > STRETCH_LENGTH
        ):
            parts = pa.array(
                [split_long_text(word, self._ends_word) for word in words.to_pylist()],
                pa.list_(words.type),
            )
            words, offsets = parts.flatten(), parts.offsets.to_numpy()
        encoded = [
            self._encode_words(batch) for batch in iter_text_slices([words], CALL_BYTES)
        ]
        ids, id_offsets = flatten_list_array(
            pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        )
        return ids, id_offsets[offsets]


class LibraryEncoder:
    """Encodes individual words, matching the output of the Hugging Face tokenizers library.

    With a standard byte-level vocabulary, simple words use tiktoken, which returns the same ids several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranked = None
        if ranks := _ranks(config, self._tokenizer):
            self._ranked = tiktoken.Encoding(
                "",
                pat_str=_BYTE_LEVEL_WORD_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)

    def encode(self, words: pa.Array) -> pa.ListArray:
        if self._ranked is None:
            return self._one_by_one(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for special_token in self._special:
            is_plain &= ~pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        data, offsets = get_string_buffers(words.filter(is_plain))
        ids = self._ranked.encode_to_numpy(data.tobytes().decode()).astype(np.int32)
        fast_path_ids = build_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        all_ids = pa.concat_arrays(
            [fast_path_ids, self._one_by_one(words.filter(~is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, is_plain.cumsum(), len(fast_path_ids) + (~is_plain).cumsum()
            )
            - 1
        )

    def _one_by_one(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for batch in encoded for encoding in batch],
            pa.list_(pa.int32()),
        )


def byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Printable bytes represent themselves; others use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _ranks(config: dict, tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Return tiktoken ranks (token bytes to id) for a byte-level BPE vocabulary, or None if it is incompatible.

    Merging by id must be equivalent to applying the merge list. This holds if ids increase in merge order and the
    merges encode each token's own bytes as that single token.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    char_to_byte = byte_alphabet()
    is_standard = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    if (
        config["normalizer"]
        or not is_standard
        or model["type"] != "BPE"
        or model.get("ignore_merges")
    ):
        return None
    sorted_tokens = sorted(model["vocab"], key=model["vocab"].get)
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        set(sorted_tokens[:256]) != set(char_to_byte)
        or sorted_tokens[256:] != merged_tokens
    ):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in merged_tokens):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in sorted_tokens
    }
