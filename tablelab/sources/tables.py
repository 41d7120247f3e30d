"""Loading the bookkeeping and data tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = ["obs_id", "dataset_id", "age", "income", "tenure_months", "city", "plan",
                       "is_member", "signup_date", "last_active", "comment", "monthly_spend", "churned"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def last_dataset_id(spark: SparkSession, data_dir: str) -> int:
    """The largest dataset id in the registry, 0 if it is empty."""
    return read_table(spark, data_dir, "dataset_registry").agg(F.max("dataset_id")).first()[0] or 0
