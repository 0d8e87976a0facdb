"""Test the compression classifier, including evaluation on held-out labels."""

import zlib
from math import exp

import pytest
import zstandard
from pyspark.sql.functions import col, when

from barsift.llm import compression_classifier, jobs
from barsift.llm.compression_classifier import fit_classifier, score_quality
from barsift.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    make_documents_df,
    make_corrupted_text,
    make_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

CORPUS = [
    (
        doc_id,
        make_prose(doc_id, 200) if doc_id % 3 else make_corrupted_text(doc_id, 200),
    )
    for doc_id in range(90)
]


def make_labels_df(spark, pairs):
    return create_local_table(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_classifier(
        make_documents_df(spark, CORPUS),
        make_labels_df(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in CORPUS]),
    )


def test_classifies_held_out_documents_with_calibrated_scores(spark, tables):
    scored = frame(jobs.quality_scores(spark, tables.folder))
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert scored.predicted.tolist() == (scored.score >= 0.3).astype(int).tolist()
    holdout = scored[scored.held_out].merge(
        run_sql(tables.folder, "FROM labels").to_pandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.85
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    jobs.read(spark, small_tables.folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(jobs.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = jobs.read(spark, small_tables.folder, "labels")
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    models = [
        jobs.train_quality_classifier(spark, folder)
        for folder in (small_tables.folder, str(tmp_path))
    ]
    assert models[0] == models[1]


def test_scores_match_reference_implementation(spark, model):
    def compressed_size(data: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(data[start : start + 512]))
            for start in range(0, len(data), 512)
        )

    def reference_score(data: bytes) -> float:
        bytes_saved = compressed_size(data, model.bad_dictionary) - compressed_size(
            data, model.good_dictionary
        )
        return 1 / (
            1
            + exp(
                -model.intercept
                - (model.weights[0] * bytes_saved + model.weights[1] * 200)
                / (len(data) + 200)
            )
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    make_prose(n, 300 - n) + make_corrupted_text(n, n)
                    for n in range(0, 300, 25)
                ),
            ]
        )
    )
    expected = [
        (doc_id, pytest.approx(reference_score((text or "").encode())))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(
            score_quality(make_documents_df(spark, rows), model), "doc_id", "score"
        )
        == expected
    )


def test_long_texts_are_scored_without_truncation(spark, model):
    rows = [
        (1, make_prose(500, 40_000)),
        (2, make_prose(500, 2_000) + make_corrupted_text(501, 38_000)),
    ]
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, rows), model), "doc_id", "predicted"
    ) == [(1, 1), (2, 0)]


def test_invalid_labels_duplicates_and_partitioning_do_not_change_model(spark, model):
    pairs = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in CORPUS]
    dirty_labels_df = make_labels_df(
        spark, [*pairs, *pairs[:9], (None, 0), (1, None), (2, 7), (1000, 1)]
    )
    corpus_df = make_documents_df(
        spark, [*reversed(CORPUS), *CORPUS[:9], (None, "no id")], n_partitions=5
    )
    assert (
        fit_classifier(
            with_conflicting_columns(corpus_df, "quality", "label", "draw"),
            with_conflicting_columns(dirty_labels_df, "text"),
        )
        == model
    )


def test_training_sample_respects_max_examples_and_max_bytes(spark, monkeypatch):
    sampled_texts = []
    monkeypatch.setattr(
        compression_classifier,
        "_dictionary",
        lambda texts: sampled_texts.extend(texts) or b"",
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in CORPUS])
    fit_classifier(make_documents_df(spark, CORPUS), labels_df, max_examples=30)
    assert 0 < len(sampled_texts) <= 20
    sampled_texts.clear()
    fit_classifier(make_documents_df(spark, CORPUS), labels_df, max_bytes=30_000)
    assert 0 < sum(map(len, sampled_texts)) <= 30_000


def test_scores_all_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "Predicted"),
        model,
    )
    actual = frame(scored_df.drop("mapping"), "doc_id")
    assert scored_df.columns[-3:] == ["mapping", "score", "predicted"]
    assert len(actual) == len(rows) and actual.score.between(0, 1).all()
    assert actual.score[0] == actual.score[1] and actual.score[3] == actual.score[4]


@pytest.mark.parametrize(("pairs", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, pairs, score):
    constant_model = fit_classifier(
        make_documents_df(spark, CORPUS), make_labels_df(spark, pairs)
    )
    assert (
        collect_sorted_rows(
            score_quality(make_documents_df(spark, CORPUS[:2]), constant_model), "score"
        )
        == [(pytest.approx(score),)] * 2
    )


def test_fits_null_texts_and_scores_empty_input(spark):
    null_text_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(8)])
    fitted_model = fit_classifier(
        null_text_df,
        make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(8)]),
    )
    assert set(
        collect_sorted_rows(score_quality(null_text_df, fitted_model), "score")
    ) == {(0.5,)}
    assert score_quality(make_documents_df(spark, []), fitted_model).isEmpty()
