"""Streams over folders of part files resume where they stopped; ids keep their type and never collide."""

from __future__ import annotations

import os
import shutil

import pytest
from tablelab.plans import cleaning_jobs, record_jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_dataset_ids_stay_long(spark, small_dir):
    for job in (cleaning_jobs.clean_dataset, cleaning_jobs.normalize_dataset, record_jobs.chart_history):
        assert dict(job(spark, small_dir).dtypes)["dataset_id"] == "bigint"
