"""Profiling jobs over the stacked observations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.operators import profile as P
from tablelab.operators.cleaning import drop_duplicates as dedup
from tablelab.plans.cleaning_jobs import GROUP_COL, NUMERIC, TEXT, cleaned_observations, observations

MODEL_FEATURES = ["age", "income", "tenure_months", "is_member", "plan", "city"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    cols = ["obs_id", GROUP_COL, *NUMERIC, "last_active"]
    return P.describe_numeric(obs, cols)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_categorical(observations(spark, data_dir), [*TEXT[:3], "comment", "churned"])


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_values(observations(spark, data_dir), GROUP_COL)


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_stats(observations(spark, data_dir), GROUP_COL)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.table_overview(observations(spark, data_dir))


def dataset_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.dataset_dashboard(observations(spark, data_dir), GROUP_COL)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_roles(observations(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str, column: str = "churned") -> DataFrame:
    return P.value_counts(observations(spark, data_dir), column)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(observations(spark, data_dir), NUMERIC)


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_correlated(correlation_matrix(spark, data_dir))


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, _ = cleaned_observations(spark, data_dir, columns=MODEL_FEATURES)
    return P.feature_ranges(cleaned, MODEL_FEATURES)


def class_balance(spark: SparkSession, data_dir: str, target: str = "churned") -> DataFrame:
    return P.class_balance(dedup(observations(spark, data_dir)), target)


def infer_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.infer_task(observations(spark, data_dir), GROUP_COL, ["churned", "monthly_spend", "tenure_months"])


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return P.preview_rows(observations(spark, data_dir), GROUP_COL, "obs_id", n)


def profile_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(observations(spark, data_dir), NUMERIC, [GROUP_COL])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_column_profile(observations(spark, data_dir), GROUP_COL, NUMERIC,
                                   [*TEXT[:3], "comment", "churned"])
