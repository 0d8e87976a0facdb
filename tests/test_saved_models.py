"""Tests for the model store and for scoring and explaining with saved models."""

import math

import numpy as np
import pytest
from barsift.plans import saved_models as jobs
from barsift.storage.workspace import Workspace
from barsift.vocabulary import FLAGS
from tests.support import (
    START_TIME,
    Tables,
    collect_column,
    write_input_file,
    frame,
    read_report,
)

TERM = {"all_of": ["below_ema8"], "none_of": ["below_orb"], "weight": 1.0}


def make_saved_model_row(model_id: int, **overrides) -> dict:
    features = ["below_ema8", "below_orb"]
    model_key = {
        "family": "boosted",
        "task": "classification",
        "features": features,
        "target": "return_15m",
    }
    return {
        "model_id": model_id,
        **model_key,
        "intercept": 0.0,
        "terms": [TERM],
        "saved_at": START_TIME,
        **overrides,
    }


def test_only_valid_models_are_marked_usable(spark, tmp_path, out_dir):
    valid_cases = [{}, {"terms": []}, {"terms": [TERM | {"all_of": [], "none_of": []}]}]
    invalid_cases = [
        {"task": "ranking"},
        {"target": "15m"},
        {"intercept": math.nan},
        *(
            {"features": names, "terms": []}
            for names in ([], ["rsi_low"] * 2, ["rsi_low", None], ["body"], FLAGS[:6])
        ),
        *({"terms": terms} for terms in (None, [TERM, None])),
        *(
            {"terms": [TERM | invalid_field]}
            for invalid_field in (
                {"weight": math.inf},
                {"all_of": None},
                {"none_of": [None]},
            )
        ),
        {"terms": [TERM | {"all_of": ["rsi_low"]}]},
    ]
    model_rows = [
        make_saved_model_row(model_id, family=f"family {model_id}", **overrides)
        for model_id, overrides in enumerate(valid_cases + invalid_cases)
    ]
    data = Tables.build(tmp_path, saved_models=model_rows)

    listing_df = jobs.store_models(spark, data.folder, out_dir)

    assert collect_column(listing_df, "usable", "model_id") == [True] * len(
        valid_cases
    ) + [False] * len(invalid_cases)
    assert len(read_report(out_dir, "unusable_models")) == len(invalid_cases)
    stored_df = Workspace(spark, data.folder, out_dir).read("model_store")
    assert collect_column(stored_df, "terms", "model_id") == [
        row["terms"] for row in model_rows
    ]


def test_scoring_reads_stored_and_newly_saved_models(spark, tmp_path, out_dir):
    data = Tables.build(
        tmp_path,
        saved_models=[
            make_saved_model_row(1),
            make_saved_model_row(2),
            make_saved_model_row(3, family="forest"),
        ],
    )
    jobs.store_models(spark, data.folder, out_dir)
    write_input_file(data.folder, "saved_models", [make_saved_model_row(4)])
    assert collect_column(
        Workspace(spark, data.folder, out_dir).savings(), "model_id", "model_id"
    ) == [2, 3, 4]
