"""Bookkeeping reports over datasets, owners, runs, metrics, logs and charts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import records as R
from tablelab.session import run_folder
from tablelab.sources.tables import read_table

KEYWORDS = ["zel", "mar", "quiros", "danbri"]
KEYWORD_AS_OF = dt.datetime(2024, 12, 15)
COMPLETENESS_AS_OF = dt.datetime(2025, 1, 1)
REPORT_METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc", "mean_squared_error",
                  "r2_score", "silhouette_score"]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_summary(_t(spark, data_dir, "owners"), _t(spark, data_dir, "dataset_registry"))


def keyword_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyword_period_counts(_t(spark, data_dir, "dataset_registry"), "description", "uploaded_at",
                                   KEYWORDS, KEYWORD_AS_OF)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_completeness(_t(spark, data_dir, "dataset_registry"), "uploaded_at", "status",
                                  COMPLETENESS_AS_OF)


def file_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.file_type_counts(_t(spark, data_dir, "dataset_registry"), "file_path")


def usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.usage_share(_t(spark, data_dir, "dataset_registry"), _t(spark, data_dir, "model_runs"), "dataset_id")


def metric_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge metric records into the current-metrics table and write it."""
    current = R.metric_upsert(_t(spark, data_dir, "run_results"))
    path = os.path.join(run_folder(spark, "metric_upsert"), "current_metrics")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def metric_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    current = R.metric_upsert(_t(spark, data_dir, "run_results"))
    return R.metric_averages(_t(spark, data_dir, "model_runs"), current)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_activity(_t(spark, data_dir, "dataset_registry"), _t(spark, data_dir, "model_runs"))


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    current = R.metric_upsert(_t(spark, data_dir, "run_results"), nan_as_null=False)
    return R.latest_runs(_t(spark, data_dir, "dataset_registry"), _t(spark, data_dir, "model_runs"), current)


def run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.run_listing(_t(spark, data_dir, "dataset_registry"), _t(spark, data_dir, "model_runs"),
                         _t(spark, data_dir, "run_results"))


def latest_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_completed(_t(spark, data_dir, "dataset_registry"), _t(spark, data_dir, "model_runs"))


def parse_saved_at(c):
    """Saved-chart times written as 'yyyy-MM-dd HH:mm:ss', with a 'T', or as a bare date."""
    return F.coalesce(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
                      F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def chart_history(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Keep each dataset's newest ``n`` saved charts and write the trimmed list."""
    charts = _t(spark, data_dir, "chart_saves").withColumn(
        "saved_at", parse_saved_at(F.col("created_at")).cast("timestamp_ntz"))
    kept = R.keep_latest(charts, "dataset_id", [F.desc("saved_at"), F.desc("chart_id")], n)
    out = kept.select("chart_id", "dataset_id", "graph_type", "x_column", "y_column", "saved_at", "rank")
    path = os.path.join(run_folder(spark, "chart_history"), "chart_saves")
    out.write.mode("overwrite").partitionBy("dataset_id").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per registered dataset with owner, row, run and chart counts and its latest action."""
    reg = _t(spark, data_dir, "dataset_registry")
    owners = _t(spark, data_dir, "owners").select("owner_id", "username")
    rows = _t(spark, data_dir, "observations").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    runs = _t(spark, data_dir, "model_runs").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_runs"))
    charts = _t(spark, data_dir, "chart_saves").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_charts"))
    last = (_t(spark, data_dir, "prep_log").groupBy("dataset_id")
            .agg(F.max_by("action", F.struct("logged_at", "log_id")).alias("last_action")))
    j = (reg.join(owners, "owner_id", "left").join(rows, "dataset_id", "left").join(runs, "dataset_id", "left")
         .join(charts, "dataset_id", "left").join(last, "dataset_id", "left"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select("dataset_id", "name", "owner_id", "username", "status", z("n_rows"), z("n_runs"),
                    z("n_charts"), "last_action")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per run: attributes, dataset size and its metrics to 4 places."""
    runs = _t(spark, data_dir, "model_runs")
    reg = _t(spark, data_dir, "dataset_registry").select("dataset_id", F.col("name").alias("dataset_name"))
    rows = _t(spark, data_dir, "observations").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_rows"))
    n_cols = len(_t(spark, data_dir, "observations").columns)
    current = R.metric_upsert(_t(spark, data_dir, "run_results"))
    wide = current.where(F.col("metric").isin(*REPORT_METRICS)).groupBy("model_id").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("metric_value"))).alias(m) for m in REPORT_METRICS])
    j = runs.join(reg, "dataset_id", "left").join(rows, "dataset_id", "left").join(wide, "model_id", "left")
    n_rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    return j.select("model_id", "algorithm", "training_status", "created_at", "dataset_id", "dataset_name",
                    n_rows.alias("n_rows"),
                    F.when(n_rows > 0, F.lit(n_cols - 1)).cast("long").alias("n_features"),
                    *[F.round(F.col(m), 4).alias(m) for m in REPORT_METRICS])


DELETE_TABLES = ["dataset_registry", "observations", "prep_log", "chart_saves", "model_runs", "run_results"]


def delete_dataset(spark: SparkSession, data_dir: str, owner_id: int = 1) -> DataFrame:
    """Delete an owner's datasets with everything that hangs off them; write what remains."""
    reg = _t(spark, data_dir, "dataset_registry")
    doomed = reg.where(F.col("owner_id") == owner_id).select("dataset_id")
    return cascade_delete(spark, data_dir, doomed)


def cascade_delete(spark: SparkSession, data_dir: str, doomed: DataFrame) -> DataFrame:
    """Remove the given datasets and their rows, logs, charts, runs and run metrics."""
    out = run_folder(spark, "delete_dataset")
    tables = {n: _t(spark, data_dir, n) for n in DELETE_TABLES}
    runs = tables["model_runs"]
    doomed_runs = runs.join(doomed, "dataset_id", "left_semi").select("model_id")
    remaining = {n: tables[n].join(doomed, "dataset_id", "left_anti") for n in DELETE_TABLES[:5]}
    remaining["run_results"] = tables["run_results"].join(doomed_runs, "model_id", "left_anti")
    counts = []
    for n in DELETE_TABLES:
        path = os.path.join(out, n)
        remaining[n].write.mode("overwrite").parquet(path)
        counts.append(tables[n].agg(F.count(F.lit(1)).alias("rows_before"))
                      .crossJoin(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after")))
                      .select(F.lit(n).alias("table_name"), "rows_before", "rows_after"))
    res = counts[0]
    for c in counts[1:]:
        res = res.unionByName(c)
    return res


def general_dashboard(spark: SparkSession, data_dir: str, owner_id: int = 1) -> DataFrame:
    """One owner's home page figures as (section, label, value) rows."""
    reg = _t(spark, data_dir, "dataset_registry")
    mine = reg.where(F.col("owner_id") == owner_id)
    runs = _t(spark, data_dir, "model_runs")
    my_runs = runs.join(mine.select("dataset_id"), "dataset_id", "left_semi")
    owners = _t(spark, data_dir, "owners").where(F.col("owner_id") == owner_id)
    current = R.metric_upsert(_t(spark, data_dir, "run_results").join(my_runs.select("model_id"), "model_id",
                                                                      "left_semi"))
    def val(c):
        return F.col(c).cast("double")
    parts = [
        R.status_summary(owners, mine).select(F.lit("status").alias("section"), F.lit("pct_processed").alias("label"),
                                              val("pct_processed").alias("value")),
        R.status_summary(owners, mine).select(F.lit("status").alias("section"), F.lit("total").alias("label"),
                                              val("total").alias("value")),
        R.keyword_period_counts(mine, "description", "uploaded_at", KEYWORDS, KEYWORD_AS_OF).select(
            F.lit("keywords").alias("section"), F.col("keyword").alias("label"), val("current").alias("value")),
        R.monthly_completeness(mine, "uploaded_at", "status", COMPLETENESS_AS_OF).select(
            F.lit("completeness").alias("section"), F.date_format("month", "yyyy-MM").alias("label"),
            val("completeness").alias("value")),
        R.file_type_counts(mine, "file_path").select(F.lit("file_types").alias("section"),
                                                     F.col("file_type").alias("label"), val("n").alias("value")),
        R.usage_share(mine, my_runs, "dataset_id").select(F.lit("usage").alias("section"), F.col("name").alias("label"),
                                                          val("usage_pct").alias("value")),
        R.metric_averages(my_runs, current).select(F.lit("metric_averages").alias("section"),
                                                   F.col("metric").alias("label"), val("average").alias("value")),
        R.recent_activity(mine, my_runs).select(F.lit("recent_activity").alias("section"),
                                                F.col("description").alias("label"), val("rank").alias("value")),
        R.latest_runs(mine, my_runs, current).select(F.lit("latest_runs").alias("section"),
                                                     F.col("algorithm").alias("label"), val("accuracy").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


JOBS = {
    "status_summary": status_summary,
    "keyword_period_counts": keyword_period_counts,
    "monthly_completeness": monthly_completeness,
    "file_type_counts": file_type_counts,
    "usage_share": usage_share,
    "metric_upsert": metric_upsert,
    "metric_averages": metric_averages,
    "recent_activity": recent_activity,
    "latest_runs": latest_runs,
    "run_listing": run_listing,
    "latest_completed": latest_completed,
    "chart_history": chart_history,
    "dataset_catalog": dataset_catalog,
    "model_report": model_report,
    "delete_dataset": delete_dataset,
}
