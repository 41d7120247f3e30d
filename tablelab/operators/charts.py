"""Chart tables: the numbers behind bar, pie, histogram, box, line and scatter
charts, computed as aggregates rather than drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.functions.stats import exact_quantiles


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins kept.

    A constant column spans [v − 0.5, v + 0.5].
    """
    v = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    rng = rng.select(F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                     F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / w) + 1, F.lit(1)), F.lit(bins)).cast("int")
    counts = vals.crossJoin(rng).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(rng)
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("lo") + F.col("bin") * w).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def group_mean(df: DataFrame, x: str, y: str, z: float = 1.96) -> DataFrame:
    """Mean of y per x with a normal-approximation interval mean ± z·sd/√n."""
    yv = F.nanvl(F.col(y).cast("double"), F.lit(None).cast("double"))
    g = (df.select(F.col(x).cast("string").alias("x"), yv.alias("y"))
         .where(F.col("x").isNotNull() & F.col("y").isNotNull())
         .groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"),
                           F.stddev_samp("y").alias("_sd")))
    sd = F.when(F.col("n") >= 2, F.col("_sd"))
    half = z * sd / F.sqrt(F.col("n"))
    return g.select("x", "n", "mean", sd.alias("sd"), (F.col("mean") - half).alias("ci_low"),
                    (F.col("mean") + half).alias("ci_high"))


def group_share(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sum of y per non-null x and its share of the total."""
    yv = F.nanvl(F.col(y).cast("double"), F.lit(None).cast("double"))
    g = (df.where(F.col(x).isNotNull()).groupBy(F.col(x).cast("string").alias("x"))
         .agg(F.coalesce(F.sum(yv), F.lit(0.0)).alias("total")))
    tot = g.agg(F.sum("total").alias("_all"))
    return g.crossJoin(tot).select("x", "total", F.try_divide(F.col("total"), F.col("_all")).alias("share"))


def box_stats(df: DataFrame, x: str, y: str, k: float = 1.5) -> DataFrame:
    """Quartiles per x, whiskers at the furthest values within k·IQR, outlier counts."""
    yv = F.nanvl(F.col(y).cast("double"), F.lit(None).cast("double"))
    data = (df.select(F.col(x).cast("string").alias("x"), yv.alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    q = exact_quantiles(data, ["x"], "y", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    j = data.join(q.select("x", "q1", "q3", (F.col("q1") - k * iqr).alias("_lf"),
                           (F.col("q3") + k * iqr).alias("_hf")), "x")
    wh = j.groupBy("x").agg(F.min(F.when(F.col("y") >= F.col("_lf"), F.col("y"))).alias("whisker_low"),
                            F.max(F.when(F.col("y") <= F.col("_hf"), F.col("y"))).alias("whisker_high"),
                            F.count_if((F.col("y") < F.col("_lf")) | (F.col("y") > F.col("_hf"))).alias("n_outliers"))
    return (q.join(wh, "x")
            .select("x", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.col("n_outliers").cast("long")))


def line_series(df: DataFrame, x: str, y: str, order_by: str) -> DataFrame:
    """(x, y) points in row order with a gapless sequence number; nulls kept."""
    pts = df.select(F.col(order_by).alias("_o"), F.col(x).cast("double").alias("x"),
                    F.col(y).cast("double").alias("y"))
    return row_numbers(pts, [], ["_o"], "seq").select("seq", "x", "y")


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Every row where both coordinates are present."""
    return (df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
