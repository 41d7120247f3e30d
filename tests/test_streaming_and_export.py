"""Streaming jobs end where their batch counterparts do; the CSV export reads back."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tablelab.plans.cleaning_jobs import export_cleaned_csv


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_export_reads_back(spark, odd_dir):
    out = export_cleaned_csv(spark, odd_dir)
    assert out.where(~F.col("roundtrip_ok")).count() == 0
    assert out.agg(F.sum("n_rows")).first()[0] == spark.read.parquet(
        os.path.join(odd_dir, "observations.parquet")).dropDuplicates().count()


def test_export_is_read_back_once(spark, small_dir):
    plan = export_cleaned_csv(spark, small_dir)._jdf.queryExecution().analyzed().toString()
    assert plan.count("] csv") == 1
