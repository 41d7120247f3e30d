"""Cleaning jobs over the stacked observations table.

Each uploaded dataset is cleaned on its own (statistics per ``dataset_id``);
the target column is left untouched.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.functions.stats import to_long
from tablelab.operators import cleaning as C
from tablelab.session import run_folder
from tablelab.sources.tables import read_table

TARGET = "churned"
GROUP_COL = "dataset_id"
NUMERIC = ["age", "income", "tenure_months", "monthly_spend"]
TEXT = ["city", "plan", "signup_date", "comment"]
ENCODED = ["city", "plan", "is_member", "signup_date", "comment"]


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def cleaned_observations(spark: SparkSession, data_dir: str, target: str = TARGET,
                         obs: DataFrame | None = None,
                         columns: Sequence[str] | None = None) -> tuple[DataFrame, C.CleanerModel]:
    """Deduplicated, per-dataset cleaned observations (all or some columns) and the fitted cleaner."""
    obs = obs if obs is not None else observations(spark, data_dir)
    return C.clean(obs, GROUP_COL, target, keep=("obs_id", "last_active"), columns=columns)


def normalized_observations(spark: SparkSession, data_dir: str, target: str = TARGET,
                            columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned observations (all or some columns) with numeric and encoded columns standardized per dataset."""
    cleaned, _ = cleaned_observations(spark, data_dir, target, columns=columns)
    cols = [c for c in [*NUMERIC, *ENCODED] if c != target and c in cleaned.columns]
    return C.standardize(cleaned, cols, GROUP_COL)


def _log_rows(spark: SparkSession, data_dir: str, dataset_ids: DataFrame, action: str,
              parameters: str) -> DataFrame:
    """New preprocessing-log rows, numbered after the largest existing log id."""
    base = read_table(spark, data_dir, "prep_log").agg(F.coalesce(F.max("log_id"), F.lit(0)).alias("_base"))
    ids = row_numbers(dataset_ids.select(GROUP_COL).distinct(), [], [GROUP_COL], "_n")
    return (ids.crossJoin(base)
            .select((F.col("_base") + F.col("_n")).alias("log_id"), GROUP_COL,
                    F.lit(action).alias("action"), F.lit(parameters).alias("parameters"),
                    F.localtimestamp().alias("logged_at")))


def _by_dataset(rows: DataFrame) -> DataFrame:
    """Gather each dataset's rows before a partitioned write, so that it gets few files; large ones are split."""
    return rows.hint("rebalance", F.col(GROUP_COL))


def clean_dataset(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Clean every dataset and record the run.

    Writes, under a new run folder: the cleaned table partitioned by dataset,
    the cleaning report, the fitted cleaner (medians, fences, dictionaries),
    the registry with cleaned datasets marked processed, and the new
    'Data Cleaning' log rows. Returns the cleaned table as written.
    """
    out = run_folder(spark, "clean_dataset")
    obs = observations(spark, data_dir)
    cleaned, model = cleaned_observations(spark, data_dir, target, obs)
    cleaned_path = os.path.join(out, "cleaned")
    _by_dataset(cleaned).write.mode("overwrite").partitionBy(GROUP_COL).parquet(cleaned_path)
    model.save(os.path.join(out, "cleaner"))
    C.cleaning_report(obs, model).write.mode("overwrite").parquet(os.path.join(out, "report"))
    done = spark.read.schema(cleaned.schema).parquet(cleaned_path).select(GROUP_COL).distinct()
    registry = read_table(spark, data_dir, "dataset_registry")
    marked = (registry.join(done.withColumn("_done", F.lit(True)), GROUP_COL, "left")
              .withColumn("status", F.when(F.col("_done"), F.lit("processed")).otherwise(F.col("status")))
              .withColumn("cleaned_file", F.when(F.col("_done"), F.format_string(
                  "%s/%s=%d", F.lit(cleaned_path), F.lit(GROUP_COL), F.col(GROUP_COL)))
                  .otherwise(F.col("cleaned_file")))
              .drop("_done"))
    marked.write.mode("overwrite").parquet(os.path.join(out, "dataset_registry"))
    _log_rows(spark, data_dir, done, "Data Cleaning", '{"target": "%s"}' % target) \
        .write.mode("overwrite").parquet(os.path.join(out, "prep_log_new"))
    written = spark.read.schema(cleaned.schema).parquet(cleaned_path)
    return written.select(*obs.columns)


def normalize_dataset(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Standardize each cleaned dataset's feature columns; write the table and log the step.

    All datasets go into one table, as most are far too small for files of their own.
    """
    out = run_folder(spark, "normalize_dataset")
    norm = normalized_observations(spark, data_dir, target)
    path = os.path.join(out, "normalized")
    norm.write.mode("overwrite").parquet(path)
    written = spark.read.schema(norm.schema).parquet(path)
    scaled = [c for c in [*NUMERIC, *ENCODED] if c != target]
    _log_rows(spark, data_dir, written.select(GROUP_COL).distinct(), "Normalization",
              '{"scaled_columns": [%s]}' % ", ".join(f'"{c}"' for c in scaled)) \
        .write.mode("overwrite").parquet(os.path.join(out, "prep_log_new"))
    return written.select(*norm.columns)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_duplicates(observations(spark, data_dir))


def encode_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir)
    return C.encode_booleans(obs.select("obs_id", GROUP_COL, "is_member"), ["is_member"]) \
        .withColumnRenamed("is_member", "is_member_code")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir).select("obs_id", GROUP_COL, *NUMERIC)
    return C.impute_median(obs, GROUP_COL, NUMERIC)


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = impute_median(spark, data_dir)
    return C.replace_outliers(filled, GROUP_COL, NUMERIC)


def fill_and_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = observations(spark, data_dir).select("obs_id", GROUP_COL, *TEXT)
    return C.fill_and_strip(obs, TEXT)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    stripped = fill_and_strip(spark, data_dir)
    return C.label_encode(stripped, GROUP_COL, TEXT).select(GROUP_COL, "column_name", "value", "code")


def cleaning_report(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    obs = observations(spark, data_dir)
    model = C.fit_cleaner(obs, GROUP_COL, target, keep=("obs_id", "last_active"))
    return C.cleaning_report(obs, model).select(GROUP_COL, "column_name", "action", "count")


def cleaning_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_preview(observations(spark, data_dir), GROUP_COL)


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """age, income, tenure_months imputed per dataset, then standardized over the whole table."""
    cols = ["age", "income", "tenure_months"]
    filled = C.impute_median(observations(spark, data_dir).select("obs_id", GROUP_COL, *cols),
                             GROUP_COL, cols)
    return C.standardize(filled, cols)


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless ``ID`` 1..n over the whole table, ordered by dataset and row id."""
    obs = observations(spark, data_dir).select("obs_id", GROUP_COL)
    numbered = row_numbers(obs, [], [GROUP_COL, "obs_id"], "ID")
    return numbered.select("ID", "obs_id", GROUP_COL)


def numeric_long(df: DataFrame, cols=NUMERIC) -> DataFrame:
    return to_long(df, [GROUP_COL], cols)


CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def export_cleaned_csv(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Write each cleaned dataset as one headed CSV file and check that it reads back to the same rows.

    Files go to ``csv/dataset=<id>/`` under a new run folder; the registry copy
    written beside them points each dataset's ``cleaned_file`` at its folder.
    """
    out = run_folder(spark, "export_cleaned_csv")
    cleaned, _ = cleaned_observations(spark, data_dir, target)
    cols = cleaned.columns
    path = os.path.join(out, "csv")
    # One file per dataset: the rows of a dataset are gathered into one writer task.
    (cleaned.withColumn("dataset", F.col(GROUP_COL)).repartition("dataset")
     .write.mode("overwrite").partitionBy("dataset").options(**CSV_OPTIONS).csv(path))
    back = spark.read.schema(cleaned.schema.add("dataset", "long")).options(**CSV_OPTIONS).csv(path).drop("dataset")
    # Equal rows meet once; both sides must have as many of them.
    sides = (cleaned.select(*cols, F.lit(1).alias("_kept"), F.lit(0).alias("_back"))
             .unionByName(back.select(*cols, F.lit(0).alias("_kept"), F.lit(1).alias("_back"))))
    rows = sides.groupBy(*cols).agg(F.sum("_kept").alias("_kept"), F.sum("_back").alias("_back"))
    written = (rows.groupBy(GROUP_COL).agg(F.sum("_back").alias("n_rows"), F.every(F.col("_kept") == F.col("_back")).alias("roundtrip_ok"))
               .where(F.col("n_rows") > 0).persist())
    registry = read_table(spark, data_dir, "dataset_registry")
    (registry.join(written.select(GROUP_COL, F.lit(True).alias("_w")), GROUP_COL, "left")
     .withColumn("cleaned_file", F.when(F.col("_w"), F.format_string("%s/dataset=%d", F.lit(path), F.col(GROUP_COL)))
                 .otherwise(F.col("cleaned_file"))).drop("_w")
     .write.mode("overwrite").parquet(os.path.join(out, "dataset_registry")))
    return written.select(GROUP_COL, "n_rows", F.lit(len(cols)).cast("long").alias("n_columns"), "roundtrip_ok")
