"""Test the corpus pipeline stages individually and end to end."""

from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    make_documents_df,
    make_prose,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame, stop_after_write


def test_pipeline_resumes_after_failure_and_applies_every_stage(spark, tables, out_dir):
    with stop_after_write("quality_classifier"), pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables.folder, out_dir)
    packed = frame(corpus_pipeline.run(spark, tables.folder, out_dir))

    versions = [list(Path(out_dir, name).iterdir()) for name, _ in STAGES]
    assert [len(paths) for paths in versions] == [1] * 5
    rule_filtered, classified, deduplicated, trimmed = (
        pd.read_parquet(paths[0]).set_index("doc_id") for paths in versions[:4]
    )
    labelled = run_sql(
        tables.folder, "FROM labels JOIN documents USING (doc_id) WHERE n_chars > 300"
    ).to_pandas()
    retention_rate = (
        labelled.doc_id.isin(classified.index).groupby(labelled.quality).mean()
    )
    assert retention_rate[1] > 0.98 and retention_rate[0] < 0.03
    assert (
        set(rule_filtered.index)
        > set(classified.index)
        > set(deduplicated.index)
        == set(trimmed.index)
        == set(packed.doc_id)
    )
    assert deduplicated.text.is_unique and not classified.text.is_unique
    assert (
        trimmed.n_chars.tolist() == trimmed.text.str.len().tolist()
        and trimmed.n_chars.sum() < deduplicated.n_chars.sum()
    )
    assert set(packed.groupby("sequence_id").length.sum().iloc[:-1]) == {1024}


@pytest.mark.parametrize(("name", "apply"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_tables, name, apply):
    text = make_prose(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text, None),
        (None, make_prose(2, 90)),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows),
        "kept",
        "score",
        "predicted",
        "component_id",
        "n_removed",
        "start",
    )
    result_df = apply(spark, df, small_tables.folder)
    assert apply(spark, df.limit(0), small_tables.folder).isEmpty()
    if name == "packing":
        assert result_df.where("start = 0").count() == len(rows)
        return
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    ids = [doc_id for doc_id, in collect_sorted_rows(result_df, "doc_id")]
    if name == "quality_rules":
        assert ids == [None, 20, 20, 21]
    elif name == "quality_classifier":
        assert ids.count(20) == 2 * ids.count(21)
    elif name == "simhash_near_dedup":
        assert ids == [None, 0, *range(3, len(EDGE_CASE_TEXTS)), 20]
    else:
        assert len(ids) == len(rows) and collect_sorted_rows(
            result_df.where("doc_id = 21"), "text", "n_chars"
        ) == [("", 0)]
