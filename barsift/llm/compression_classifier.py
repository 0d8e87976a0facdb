"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's margin is its size under the bad dictionary
minus its size under the good one, per byte of text. Logistic calibration on examples held out from both dictionaries
converts the margin into the probability that the text is good.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from barsift.llm.arrays import iter_text_slices
from barsift.llm.frames import bind, build_struct, to_text, with_struct_fields
from barsift.runtime import Scratch

# Texts are compressed in chunks. Otherwise, matches against a text's own earlier content would outweigh the dictionary.
CHUNK_BYTES = 512
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110_000
# Smoothing term added to the margin's denominator, so that a byte or two cannot get a very short text rejected.
NEUTRAL_BYTES = 200
# Every nth example of each class is held out from dictionary training and used for calibration.
CALIBRATION_STRIDE = 3
RIDGE_PENALTY = 1e-2
# Floor on the standard deviation used for scaling. Amplifying a near-constant feature would distort unseen texts' scores.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class CompressionClassifier:
    good_dictionary: bytes
    bad_dictionary: bytes
    # Logistic regression coefficients, one per feature column returned by ``evidence``.
    weights: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return two features per text: its margin, and ``NEUTRAL_BYTES`` as a fraction of its smoothed length."""
        bad = _build_compressor(self.bad_dictionary)
        good = _build_compressor(self.good_dictionary)
        bytes_saved = [
            sum(
                len(bad.compress(chunk)) - len(good.compress(chunk))
                for chunk in _split_into_chunks(text)
            )
            for text in texts
        ]
        smoothed_lengths = np.array([len(text) + NEUTRAL_BYTES for text in texts])
        return np.column_stack(
            [np.array(bytes_saved) / smoothed_lengths, NEUTRAL_BYTES / smoothed_lengths]
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(self.evidence(texts) @ self.weights + self.intercept)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 6_000,
    max_bytes: int = 32 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> CompressionClassifier:
    """Fit on a deterministic sample of untruncated labelled texts, capped at ``max_examples`` and ``max_bytes`` in total.

    Label 1 is good and 0 is bad. Other labels, null labels and null ids are ignored. Ids are deduplicated using their
    minimum label and maximum text. If either class has fewer than three examples, the model is intercept-only and
    scores every text as the smoothed fraction of good examples, or 0.5 if there are no examples.
    """
    examples = _sample_examples(
        documents.select(col(id_col).alias("id"), to_text(text_col).alias("text")),
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        ),
        max_examples,
        max_bytes,
    )
    bad, good = (
        [text for text, label in examples if label == class_label]
        for class_label in (0, 1)
    )
    if min(len(bad), len(good)) < CALIBRATION_STRIDE:
        return CompressionClassifier(
            b"", b"", intercept=float(np.log((len(good) + 1) / (len(bad) + 1)))
        )
    held_out_bad = bad[::CALIBRATION_STRIDE]
    held_out_good = good[::CALIBRATION_STRIDE]
    del bad[::CALIBRATION_STRIDE], good[::CALIBRATION_STRIDE]
    model = CompressionClassifier(_dictionary(good), _dictionary(bad))
    is_good = np.repeat([0.0, 1.0], [len(held_out_bad), len(held_out_good)])
    intercept, *weights = _calibrate(
        model.evidence(held_out_bad + held_out_good), is_good
    ).tolist()
    return replace(model, weights=tuple(weights), intercept=intercept)


def score_quality(
    documents: DataFrame,
    model: CompressionClassifier,
    *,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted``, 1 if ``score >= threshold``.

    The score depends only on the text, so duplicate rows get the same score. A null text is treated as empty and scores
    like a very short one. Long texts are compressed in chunks without truncation. Existing ``score`` and ``predicted``
    columns are replaced, and empty input returns no rows.
    """

    @arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(
                model.probabilities(texts.cast(pa.large_binary()).to_pylist())
            )

    prediction = bind(
        predict_proba(to_text(text_col)),
        lambda score: build_struct(
            score=score, predicted=(score >= threshold).cast("int")
        ),
    )
    return with_struct_fields(documents, prediction)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample (text, label) pairs, choosing ids before reading any text and checking sizes before collecting it."""
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    with Scratch(texts.sparkSession) as scratch:
        staged = scratch.table("examples", lambda: sample)
        over_budget, remaining_bytes = [], max_bytes
        for id_hash, size in sorted(
            staged.select("draw", octet_length("text")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                over_budget.append(id_hash)
        rows = staged.filter(~col("draw").isin(over_budget)).collect()
    return [(text.encode(), label) for _, label, text in sorted(rows)]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    ]


def _dictionary(texts: Sequence[bytes]) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using all of it as a raw-content dictionary.
        return b"".join(chunks)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit a weakly L2-regularised logistic regression by Newton's method and return its intercept and weights."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), MIN_SPREAD)
    design_matrix = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - is_good) + RIDGE_PENALTY * coefs
        )
        coefs -= step / max(1.0, np.abs(step).max())
    weights = coefs[1:] / scale
    return np.concatenate([[coefs[0] - weights @ mean], weights])
