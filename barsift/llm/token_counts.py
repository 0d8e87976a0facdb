"""Count tokens per document. The Python workers return only the counts, never the tokens."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from barsift.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    slices_by_size,
    iter_text_slices,
)
from barsift.llm.frames import build_struct, to_text, with_struct_fields
from barsift.llm.tokenizing import (
    LibraryEncoder,
    WordwiseEncoder,
    leave_whole,
    read_tokenizer_file,
    get_safe_splitter,
    split_at_blanks,
    split_long_text,
)
from barsift.runtime import cache_per_worker


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    batch_bytes: int = 128 * 2**10,
    segment_bytes: int = 4 * 2**10,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens``, counted without adding special tokens, truncating or padding.

    ``tokenizer_file`` is a SentencePiece ``.model`` file or a Hugging Face tokenizers JSON file. Texts are split at
    token-safe boundaries into segments of about ``segment_bytes`` and encoded in batches of ``batch_bytes``. The
    tokenizer therefore uses the same memory for one huge text as for many small ones, and neither setting affects the
    counts. Text without spaces is split at line breaks, tabs or punctuation; only a span that the tokenizer treats as
    a single word is never split.

    Null text is treated as empty and counts as 0. Duplicate rows are counted individually. Existing columns with the
    output names are overwritten, and empty input produces empty output.
    """
    counter_cls = _PieceCounter if tokenizer_file.endswith(".model") else _TokenCounter
    get_counter = cache_per_worker(
        documents.sparkSession, counter_cls, read_tokenizer_file(tokenizer_file)
    )

    @arrow_udf("bigint")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = get_counter()
        for texts in iter_text_slices(batches):
            segments, offsets = counter.split(texts, segment_bytes)
            is_continuation = np.ones(len(segments), bool)
            is_continuation[offsets[:-1]] = False
            counts = np.zeros(len(segments), np.int64)
            for batch in slices_by_size(byte_lengths(segments), batch_bytes):
                counts[batch] = counter.count(
                    segments[batch].to_pylist(), is_continuation[batch]
                )
            yield pa.array(np.diff(lengths_to_offsets(counts)[offsets]))

    text = to_text(text_col)
    return with_struct_fields(
        documents,
        build_struct(n_bytes=octet_length(text).cast("long"), n_tokens=count_udf(text)),
    )


class _TokenCounter:
    def __init__(self, tokenizer_json: bytes):
        self._encoder = WordwiseEncoder(
            tokenizer_json, LibraryEncoder(tokenizer_json).encode
        )
        self.split = get_safe_splitter(tokenizer_json)

    def count(self, segments: list[str], is_continuation: np.ndarray) -> list[int]:
        return (
            self._encoder.encode(pa.array(segments, pa.string()))
            .value_lengths()
            .to_pylist()
        )


class _PieceCounter:
    """SentencePiece token counter. The model's dummy prefix replaces the leading space of a continuation segment."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = list(map(self._model.id_to_piece, range(len(self._model))))
        self._neighbours = {pair for piece in pieces for pair in pairwise(piece)}
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.split = (
            split_at_blanks
            if self._model.normalize("a b") == "▁a▁b" and not spans_words
            else leave_whole
        )

    def count(self, segments: list[str], is_continuation: np.ndarray) -> list[int]:
        texts = [
            segment[1:] if strip_space else segment
            for segment, strip_space in zip(segments, is_continuation)
        ]
        return [
            self._count_in_parts(split_long_text(text, self._ends_piece))
            for text in texts
        ]

    def _count_in_parts(self, parts: list[str]) -> int:
        """Sum the parts' token counts, prepending the preceding character to later parts to absorb the dummy prefix."""
        encode = self._model.encode
        return len(encode(parts[0])) + sum(
            len(encode(a[-1] + b)) - len(encode(a[-1])) for a, b in pairwise(parts)
        )

    def _ends_piece(self, left: str, right: str) -> bool:
        context = left[-1] + right[:2]
        return (left[-1], right[0]) not in self._neighbours and self._model.normalize(
            context
        ) == f"▁{context}"
