"""Tests for token counting, encoding, decoding and packing against tokenizer library output on unsplit texts."""

import hashlib
import json
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from barsift.llm import bpe, jobs, packing, token_counts, tokenizing
from barsift.llm.packing import assemble_sequences, pack_documents
from barsift.llm.token_counts import count_tokens
from barsift.llm.tokenizing import (
    leave_whole,
    read_tokenizer_file,
    get_safe_splitter,
    split_at_blanks,
    tokenizer_path,
)
from barsift.operators.skew import BROADCAST_BYTES_SETTING
from barsift.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_prose,
    collect_sorted_rows,
    load_sample_texts,
    with_conflicting_columns,
)

BYTES, WORDS = map(tokenizer_path, (jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER))
SENTENCEPIECE_MODEL_PATH = tokenizer_path("piece_bpe_32k.model")
TEXT_FRAGMENTS = [*"   \n\t\u00a0\u2003▁aBé\u03011.語", "'s", "<|endoftext|>"]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(4)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(200)]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, make_prose(1, 40_000)]),
        (3, "one"),
        (None, "no id"),
    ]


def make_texts_without_spaces() -> list[str]:
    words = make_prose(3, 4000).split()
    rng = random.Random(8)
    chinese_text = "".join(rng.choices("的一是不了人我在有他，。", k=20_000))
    mixed_text = "".join(
        rng.choices(
            [*TEXT_FRAGMENTS[3:], "\r\n", "  ", "_", "Σ", "\u1100", "\u1161"], k=30_000
        )
    )
    return [
        "\n".join(words),
        "\t".join(words),
        chinese_text,
        mixed_text,
        "<|endoftext|>" * 2000,
    ]


def reference_token_ids(path: str, rows: list[tuple]) -> list[tuple]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [(doc_id, encoding.ids) for (doc_id, _), encoding in zip(rows, encodings)]


def test_token_counts_job_matches_reference(spark, tables):
    rows = load_sample_texts(tables.folder)
    expected_counts = [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, text), (_, ids) in zip(rows, reference_token_ids(BYTES, rows))
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, tables.folder)) == [
        (*row, row[2] > 1024) for row in expected_counts
    ]


@pytest.mark.parametrize("path", [BYTES, WORDS, SENTENCEPIECE_MODEL_PATH])
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, path):
    rows = make_edge_case_rows()
    if path == SENTENCEPIECE_MODEL_PATH:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [(doc_id, model.encode(text or "")) for doc_id, text in rows]
    else:
        expected = reference_token_ids(path, rows)
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows), "n_tokens"),
        path,
        segment_bytes=1,
        batch_bytes=500,
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        (doc_id, len(ids)) for doc_id, ids in expected
    )


def test_does_not_split_text_when_tokenization_would_change():
    tokenizer = Tokenizer(models.BPE({"a": 0}, []))
    assert get_safe_splitter(tokenizer.to_str().encode()) is leave_whole
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert get_safe_splitter(tokenizer.to_str().encode()) is split_at_blanks
    tokenizer.normalizer = normalizers.Prepend("^")
    assert get_safe_splitter(tokenizer.to_str().encode()) is leave_whole
    assert [
        get_safe_splitter(read_tokenizer_file(path)) for path in (BYTES, WORDS)
    ] == [split_at_blanks] * 2


def test_bpe_round_trip_job_matches_reference(spark, tables):
    tokenizer = Tokenizer.from_file(WORDS)
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )
        for doc_id, ids in reference_token_ids(WORDS, load_sample_texts(tables.folder))
        for texts in [
            (" ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        ]
    ]
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, tables.folder)) == expected


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoding_and_decoding_match_reference_on_edge_cases(spark, path):
    rows = make_edge_case_rows()
    decode = Tokenizer.from_file(path).decode
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(
            make_documents_df(spark, rows), "token_ids", "decoded"
        ),
        path,
    )
    expected = sort_rows(
        (doc_id, ids, decode(ids, skip_special_tokens=False))
        for doc_id, ids in reference_token_ids(path, rows)
    )
    assert (
        collect_sorted_rows(
            bpe.decode_ids(encoded_df, path), "doc_id", "token_ids", "decoded"
        )
        == expected
    )


@pytest.mark.parametrize("operator", [bpe, packing])
@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_encoding_matches_reference_on_arbitrary_text(path, operator):
    encoder = operator.text_encoder(read_tokenizer_file(path))
    reference_tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map(
                "".join
            ),
            min_size=1,
        )
    )
    @example(
        [f"x a{char}a 1{char}1 .{char}. {char}'s" for char in map(chr, range(0x600))]
    )
    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_matches_reference()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_batched_merges_match_reference_on_very_long_words(path):
    rng = random.Random(8)
    repetitive_fragments = [
        ["o", "l", "t", "o" * 301, "ha" * 150],
        ["!", "=", "-" * 500, "."],
    ]
    words = ["short", "".join(rng.choices("etaoinshrdlu", k=20_000)), "one"]
    words += [
        "".join(rng.choices(fragments, k=200)) for fragments in repetitive_fragments
    ]
    expected = [ids for _, ids in reference_token_ids(path, list(enumerate(words)))]
    assert (
        bpe.Encoder(read_tokenizer_file(path)).encode(pa.array(words)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("path", "operator"), [(BYTES, packing), (BYTES, bpe), (WORDS, bpe)]
)
def test_encodes_long_texts_without_spaces_in_bounded_chunks(
    path, operator, monkeypatch
):
    monkeypatch.setattr(tokenizing, "STRETCH_LENGTH", 100)
    monkeypatch.setattr(tokenizing, "CALL_BYTES", 2000)
    encoder = operator.text_encoder(read_tokenizer_file(path))
    chunk_sizes = []
    encode_words = encoder._encode_words
    encoder._encode_words = lambda words: chunk_sizes.append(
        len("".join(words.to_pylist()).encode())
    ) or encode_words(words)
    expected = [
        ids
        for _, ids in reference_token_ids(
            path, list(enumerate(make_texts_without_spaces()))
        )
    ]
    assert encoder.encode(pa.array(make_texts_without_spaces())).to_pylist() == expected
    assert max(chunk_sizes) <= 2000


def test_sentencepiece_counter_chunks_long_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokenizing, "STRETCH_LENGTH", 100)
    counter = token_counts._PieceCounter(read_tokenizer_file(SENTENCEPIECE_MODEL_PATH))
    texts = make_texts_without_spaces()
    assert counter.count(texts, [False] * len(texts)) == list(
        map(len, counter._model.encode(texts))
    )
    assert (
        max(
            len(chunk)
            for text in texts
            for chunk in tokenizing.split_long_text(text, counter._ends_piece)
        )
        < 200
    )


def test_newly_formed_higher_priority_pair_is_merged_first():
    tokenizer = Tokenizer(
        models.BPE({"a": 0, "b": 1, "ab": 2, "aba": 3}, [("ab", "a"), ("a", "b")])
    )
    texts = ["ababab", "a?bab"]
    expected = [tokenizer.encode(text).ids for text in texts]
    encoder = bpe.Encoder(tokenizer.to_str().encode())
    assert (
        encoder.encode(pa.array(texts)).to_pylist() == expected == [[3, 1, 2], [3, 1]]
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    token_id_lists = [None, [64, None, -1, 99_999, 65], [127]]
    encoded_df = create_local_table(
        spark, [{"token_ids": ids} for ids in token_id_lists], "token_ids array<bigint>"
    )
    assert collect_sorted_rows(bpe.decode_ids(encoded_df, BYTES), "decoded") == [
        ("",),
        ("ab",),
        ("\ufffd",),
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Tokenizer(models.BPE({"a": 0}, [], byte_fallback=True)).to_str()
    )
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode_texts(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_packing_job_packs_every_token_once_without_gaps(spark, tables):
    pieces = (
        jobs.packed_pieces(spark, tables.folder)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    tokens_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in reference_token_ids(BYTES, load_sample_texts(tables.folder))
    }
    global_offset = 0
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 1024
        ) and piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        global_offset, doc_offsets[piece.doc_id] = (
            global_offset + piece.length,
            piece.start + piece.length,
        )
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}


def test_edge_case_documents_can_be_reconstructed_from_sequence_boundaries(
    spark, setting
):
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    rows = make_edge_case_rows()
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows, n_partitions=5),
        "start",
        "partition",
        "tokens",
        "offset",
    )
    pieces_df = pack_documents(documents_df, BYTES, sequence_length=48, end_id=50256)
    sequences = (
        assemble_sequences(pieces_df, sequence_length=48)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        size for size, _ in groupby(sequence.n_tokens for sequence in sequences[:-1])
    ] == [48]
    reconstructed = []
    for sequence in sequences:
        for offset, length, start, doc_id in sequence.boundaries:
            reconstructed += [] if start else [(doc_id, [])]
            reconstructed[-1][1].extend(sequence.input_ids[offset : offset + length])
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, [*ids, 50256]) for doc_id, ids in reference_token_ids(BYTES, rows)
    )


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a b c", [64, 275, 269, 0]), ("a b", [64, 275, 0, 9, 9, 9, 9, 9])],
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, text, ids):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, text)]), BYTES, sequence_length=8
    )
    assert (
        assemble_sequences(pieces_df, sequence_length=8, pad_id=9).first().input_ids
        == ids
    )


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode_texts, pack_documents])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents_df(spark, []), BYTES).isEmpty()
