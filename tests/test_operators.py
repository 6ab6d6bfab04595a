"""Operators without a SQL statement, checked against brute force in numpy or pandas,
against themselves under another partitioning, or on small rows the test builds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_rows import assert_same_rows
from tickwise.operators import bank as bank_ops
from tickwise.plans import bar_jobs


@pytest.fixture(scope="module")
def train_pdf(spark, small):
    rows = bar_jobs.train_rows(spark, small)
    flat = rows.select(F.col("labels").alias("label"), *bank_ops.flat_bank_columns()).toPandas()
    return rows, flat


def test_block_size_does_not_change_the_bank(spark, small):
    series = bar_jobs.bars_series(spark, small)
    whole = bank_ops.indicator_bank(series)
    cut = bank_ops.indicator_bank(series, block_rows=499)
    flat = bank_ops.flat_bank_columns()
    assert_same_rows(cut.select("symbol", "ts", *flat), whole.select("symbol", "ts", *flat), tol=1e-7, key_cols=2)


def test_schema_domains_at_the_size_limit(spark):
    from tickwise.operators import profile as prof

    n = 60
    rows = [(f"v{i % 20:02d}", f"w{i % 21:02d}", None if i % 7 == 0 else "é" if i % 2 else "z", float(i))
            for i in range(n)]
    df = spark.createDataFrame(rows, "twenty STRING, twentyone STRING, sparse STRING, x DOUBLE")
    got = {r["column"]: r for r in prof.infer_schema(df).collect()}
    assert got["twenty"]["domain"] == sorted({f"v{i:02d}" for i in range(20)})
    assert got["twentyone"]["domain"] is None
    assert got["sparse"]["domain"] == ["z", "é"]
    assert got["sparse"]["required"] is False
    assert got["sparse"]["presence"] == pytest.approx(sum(1 for i in range(n) if i % 7) / n)
    assert got["x"]["domain"] is None and got["x"]["type"] == "DOUBLE" and got["x"]["required"] is True
