"""Chart-table jobs over the observations table, and the chart router."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.operators import charts as G
from tablelab.operators import profile as P
from tablelab.plans.cleaning_jobs import observations


def histogram(spark: SparkSession, data_dir: str, column: str = "monthly_spend", bins: int = 30) -> DataFrame:
    return G.histogram(observations(spark, data_dir), column, bins)


def group_mean(spark: SparkSession, data_dir: str, x: str = "plan", y: str = "monthly_spend") -> DataFrame:
    return G.group_mean(observations(spark, data_dir), x, y)


def group_share(spark: SparkSession, data_dir: str, x: str = "city", y: str = "monthly_spend") -> DataFrame:
    return G.group_share(observations(spark, data_dir), x, y)


def box_stats(spark: SparkSession, data_dir: str, x: str = "plan", y: str = "income") -> DataFrame:
    return G.box_stats(observations(spark, data_dir), x, y)


def line_series(spark: SparkSession, data_dir: str, x: str = "age", y: str = "monthly_spend",
                dataset_id: int = 1) -> DataFrame:
    obs = observations(spark, data_dir).where(F.col("dataset_id") == dataset_id)
    return G.line_series(obs, x, y, "obs_id")


def scatter_points(spark: SparkSession, data_dir: str, x: str = "income", y: str = "monthly_spend") -> DataFrame:
    return G.scatter_points(observations(spark, data_dir), x, y)


def _is_categorical_axis(df: DataFrame, col: str, max_distinct: int = 10) -> bool:
    if isinstance(df.schema[col].dataType, T.StringType):
        return True
    # Distinct values with null as one value; stop counting past the limit.
    return df.select(col).distinct().limit(max_distinct + 1).count() <= max_distinct


def chart_data(df: DataFrame, x: str, y: str | None, kind: str = "bar_chart") -> DataFrame:
    """The table behind a chart, routed as the chart page routes requests.

    y = 'count' gives value counts of x. Box, line and scatter need two
    non-categorical axes. A bar chart with a non-categorical x counts y. A pie
    chart needs at most ten values of x. Histograms bin x. Anything else is
    the mean of y per x.
    """
    if y == "count":
        return P.value_counts(df, x)
    if kind == "histogram":
        return G.histogram(df, x)
    if kind in ("box_plot", "line_chart", "scatter_plot"):
        if _is_categorical_axis(df, x) or _is_categorical_axis(df, y):
            raise ValueError(f"{kind} needs two non-categorical columns")
        if kind == "box_plot":
            return G.box_stats(df.withColumn("_all", F.lit("all")), "_all", y)
        if kind == "line_chart":
            return G.line_series(df.withColumn("_row", F.monotonically_increasing_id()), x, y, "_row")
        return G.scatter_points(df, x, y)
    if kind == "bar_chart" and not _is_categorical_axis(df, x):
        return P.value_counts(df, y)
    if kind == "pie_chart":
        if df.select(x).distinct().limit(11).count() > 10:
            raise ValueError("a pie chart needs at most 10 values of x")
        return G.group_share(df, x, y)
    return G.group_mean(df, x, y)


def chart_table(spark: SparkSession, data_dir: str, x: str = "plan", y: str = "monthly_spend",
                kind: str = "bar_chart") -> DataFrame:
    return chart_data(observations(spark, data_dir), x, y, kind)
