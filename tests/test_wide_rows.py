"""The rows of the indicator bank are a hundred times as wide as the bars: only jobs that promise a table of them write them, once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tickwise.operators import dataset
from tickwise.plans import bar_jobs

#: How many tables with the features of all families each job writes.
WIDE_TABLES = {
    "anova_scores": 0,
    "mutual_info_scores": 0,
    "select_features": 0,
    "feature_image": 0,
    "sample_weights": 0,
    "split_stratified": 0,
    "transform_splits": 0,
    "labelled_dataset": 1,
    "split_chronological": 1,
}


@pytest.mark.parametrize("job", WIDE_TABLES)
def test_wide_tables_written(spark, small, tmp_path, monkeypatch, job):
    written, write = [], DataFrameWriter.parquet

    def record(self, *args, **kwargs):
        written.append(self._df.columns)
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    for name in ("bars", "symbol_settings"):  # Under a new path nothing is stored yet.
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert getattr(bar_jobs, job)(spark, str(tmp_path)).count() > 0
    assert written and sum("rsi" in columns or "rsi_14" in columns for columns in written) == WIDE_TABLES[job]


def test_features_are_chosen_from_stored_scores(spark, small, tmp_path, monkeypatch):
    plans, choose = [], dataset.select_features

    def record(*scores):
        plans.extend(s._jdf.queryExecution().optimizedPlan().toString() for s in scores)
        return choose(*scores)

    monkeypatch.setattr(dataset, "select_features", record)
    for name in ("bars", "symbol_settings"):  # Under a new path nothing is stored yet.
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert bar_jobs.select_features(spark, str(tmp_path)).count() == 225
    assert len(plans) == 2 and not any("Pandas" in plan for plan in plans)
