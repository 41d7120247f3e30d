"""Every job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from tablelab.plans import chart_jobs, cleaning_jobs, profiling_jobs, record_jobs
from tablelab.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {
    "clean_dataset": cleaning_jobs.clean_dataset,
    "drop_duplicates": cleaning_jobs.drop_duplicates,
    "encode_booleans": cleaning_jobs.encode_booleans,
    "impute_median": cleaning_jobs.impute_median,
    "replace_outliers": cleaning_jobs.replace_outliers,
    "fill_and_strip": cleaning_jobs.fill_and_strip,
    "label_encode": cleaning_jobs.label_encode,
    "cleaning_preview": cleaning_jobs.cleaning_preview,
    "standardize_columns": cleaning_jobs.standardize_columns,
    "add_row_id": cleaning_jobs.add_row_id,
    "describe_numeric": profiling_jobs.describe_numeric,
    "describe_categorical": profiling_jobs.describe_categorical,
    "missing_values": profiling_jobs.missing_values,
    "duplicate_stats": profiling_jobs.duplicate_stats,
    "table_overview": profiling_jobs.table_overview,
    "dataset_dashboard": profiling_jobs.dataset_dashboard,
    "value_counts": profiling_jobs.value_counts,
    "correlation_matrix": profiling_jobs.correlation_matrix,
    "top_correlated": profiling_jobs.top_correlated,
    "class_balance": profiling_jobs.class_balance,
    "infer_task": profiling_jobs.infer_task,
    "preview_rows": profiling_jobs.preview_rows,
    "profile_all_datasets": profiling_jobs.profile_all_datasets,
    "histogram": chart_jobs.histogram,
    "group_mean": chart_jobs.group_mean,
    "group_share": chart_jobs.group_share,
    "box_stats": chart_jobs.box_stats,
    "line_series": chart_jobs.line_series,
    "scatter_points": chart_jobs.scatter_points,
    "column_roles": profiling_jobs.column_roles,
    "feature_ranges": profiling_jobs.feature_ranges,
    **record_jobs.JOBS,
}

CASES = [n for n in JOBS if reference_sql(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(JOBS[name](spark, data_dir), reference_sql(name), data_dir)
