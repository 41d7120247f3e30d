"""Data-quality profiling: summaries, missing values, duplicates, roles, counts,
correlations and target checks.

All statistics are aggregates with map-side partial aggregation; exact
quantiles use ``tablelab.functions.stats`` so no column or group is held in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.ranking import row_numbers, split_by_size
from tablelab.functions.stats import exact_quantiles

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_FLOATING = (T.FloatType, T.DoubleType)


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    if isinstance(df.schema[c].dataType, _FLOATING):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _as_double(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        # Seconds since 1970-01-01, with fraction, independent of the session zone.
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                        f"cast(`{c}` as timestamp_ntz))")
        return (micros / 1e6).alias(c)
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)


def describe_numeric(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column (and group).

    Timestamps are described as seconds since the epoch. All-null columns give
    count 0 and nulls elsewhere.
    """
    group_cols = list(group_cols)
    long = (df.select(*group_cols, *[_as_double(df, c) for c in cols])
            .unpivot(group_cols, list(cols), "column_name", "v"))
    keys = [*group_cols, "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, keys, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n")
    out = basic.join(q, keys, "left")
    return out.select(*keys, F.col("count").cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "p25", "p50", "p75", "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per = freq.groupBy("column_name").agg(F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
                                          F.max("cnt").alias("freq"))
    top = (freq.join(per.select("column_name", "freq"), "column_name")
           .where(F.col("cnt") == F.col("freq")).groupBy("column_name").agg(F.min("value").alias("top")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(per, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                    "top", F.col("freq").cast("long").alias("freq")))


def missing_values(df: DataFrame, group_col: str) -> DataFrame:
    """Nulls (and NaNs) per column and group, with the group's total and percentage."""
    cols = df.columns
    per = df.groupBy(F.col(group_col).alias("_g")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    total = sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0))
    per = per.withColumn("_total", total)
    long = per.select("_g", "_rows", "_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_null")) for i, c in enumerate(cols)]))
        .alias("s"))
    return long.select(F.col("_g").alias(group_col), "s.column_name", F.col("s.n_null").cast("long").alias("n_null"),
                       F.col("_total").cast("long").alias("total_null"),
                       (F.col("_total") / (F.col("_rows") * len(cols)) * 100).alias("missing_pct"))


def duplicate_stats(df: DataFrame, group_col: str) -> DataFrame:
    """Rows repeating an earlier row (all columns, nulls equal) and their share."""
    rows = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = df.dropDuplicates().groupBy(group_col).agg(F.count(F.lit(1)).alias("_d"))
    j = rows.join(distinct, group_col)
    dup = (F.col("n_rows") - F.col("_d"))
    return j.select(group_col, "n_rows", dup.alias("duplicate_rows"),
                    (dup / F.col("n_rows") * 100).alias("duplicate_pct"))


def type_counts(schema: T.StructType) -> dict[str, int]:
    """Numeric, categorical (string), datetime and boolean column counts."""
    counts = {"numeric": 0, "categorical": 0, "datetime": 0, "boolean": 0}
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.BooleanType):
            counts["boolean"] += 1
        elif isinstance(t, _NUMERIC):
            counts["numeric"] += 1
        elif isinstance(t, T.StringType):
            counts["categorical"] += 1
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            counts["datetime"] += 1
    return counts


def _cell_bytes(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, T.StringType):
        return F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    width = 1 if isinstance(t, T.BooleanType) else 8
    return F.when(F.col(c).isNotNull(), F.lit(width)).otherwise(F.lit(0))


def table_overview(df: DataFrame) -> DataFrame:
    """Shape, type counts, logical size in MiB, complete and unique percentages."""
    cols = df.columns
    tc = type_counts(df.schema)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))).alias("_filled"),
                 F.sum(sum((_cell_bytes(df, c) for c in cols), F.lit(0))).alias("_bytes"))
    distinct = df.dropDuplicates().agg(F.count(F.lit(1)).alias("_distinct"))
    n = F.col("n_rows")
    return agg.crossJoin(distinct).select(
        F.col("n_rows").cast("long"), F.lit(len(cols)).cast("long").alias("n_columns"),
        F.lit(tc["numeric"]).cast("long").alias("numeric_columns"),
        F.lit(tc["categorical"]).cast("long").alias("categorical_columns"),
        F.lit(tc["datetime"]).cast("long").alias("datetime_columns"),
        F.lit(tc["boolean"]).cast("long").alias("boolean_columns"),
        (F.col("_bytes") / (1024.0 * 1024.0)).alias("size_mib"),
        (F.col("_filled") / (n * len(cols)) * 100).alias("complete_pct"),
        (F.col("_distinct") / n * 100).alias("unique_pct"))


def dataset_dashboard(df: DataFrame, group_col: str) -> DataFrame:
    """Per-group shape, missing cells, repeated rows and column type counts."""
    cols = df.columns
    tc = type_counts(df.schema)
    per = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(sum((F.when(is_missing(df, c), 1).otherwise(0) for c in cols), F.lit(0))).alias("missing_cells"))
    distinct = df.dropDuplicates().groupBy(group_col).agg(F.count(F.lit(1)).alias("_d"))
    j = per.join(distinct, group_col)
    n, k = F.col("n_rows"), len(cols)
    missing_pct = F.col("missing_cells") / (n * k) * 100
    dup = n - F.col("_d")
    return j.select(group_col, n.cast("long").alias("n_rows"), F.lit(k).cast("long").alias("n_columns"),
                    F.col("missing_cells").cast("long"), missing_pct.alias("missing_pct"),
                    dup.cast("long").alias("duplicate_rows"), (dup / n * 100).alias("duplicate_pct"),
                    F.lit(tc["numeric"]).cast("long").alias("numeric_columns"),
                    F.lit(tc["categorical"]).cast("long").alias("categorical_columns"),
                    F.lit(tc["datetime"]).cast("long").alias("datetime_columns"),
                    F.lit(tc["boolean"]).cast("long").alias("boolean_columns"),
                    (100 - missing_pct).alias("complete_pct"), (F.col("_d") / n * 100).alias("unique_pct"))


def column_roles(df: DataFrame, max_len: float = 50, max_distinct: int = 10) -> DataFrame:
    """Chart role of each column and whether it can be a categorical axis.

    Distinct counts include null as a value; they are computed exactly with
    one distinct pass per column over (column, value) pairs.
    """
    schema = df.schema
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    lens = df.agg(*[F.avg(F.length(c)).alias(c) for c in strings]) if strings else None
    long = (df.select(*[F.to_json(F.struct(F.col(c).alias("v"))).alias(c) for c in df.columns])
            .unpivot([], df.columns, "column_name", "value"))
    nd = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    rows = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            role = None
        elif isinstance(t, T.BooleanType):
            role = "boolean"
        elif isinstance(t, _NUMERIC):
            role = "numeric"
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            role = "timestamp"
        else:
            role = "other"
        rows.append((f.name, role, isinstance(t, T.StringType)))
    meta = df.sparkSession.createDataFrame(rows, "column_name string, role string, is_string boolean")
    if lens is not None:
        lens_long = lens.unpivot([], strings, "column_name", "mean_len")
        meta = meta.join(lens_long, "column_name", "left")
    else:
        meta = meta.withColumn("mean_len", F.lit(None).cast("double"))
    role = F.coalesce(F.col("role"), F.when(F.col("mean_len").isNull() | (F.col("mean_len") <= max_len),
                                            F.lit("categorical")).otherwise(F.lit("text")))
    return (meta.join(nd, "column_name", "left")
            .select("column_name", role.alias("role"), "mean_len", F.col("n_distinct").cast("long"),
                    (F.col("is_string") | (F.col("n_distinct") <= max_distinct)).alias("categorical_axis")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-null value; rank by count desc, then value."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").alias("_total"))
    ranked = row_numbers(counts, [], [F.negative(F.col("n")), F.col("value")], "rank")
    return (ranked.crossJoin(total)
            .select("value", "n", (F.col("n") / F.col("_total")).alias("share"), F.col("rank").cast("int")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are present."""
    aggs = []
    for a in cols:
        for b in cols:
            y, x = F.nanvl(F.col(a).cast("double"), F.lit(None)), F.nanvl(F.col(b).cast("double"), F.lit(None))
            r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
            ok = (F.regr_count(y, x) >= 2) & (F.regr_sxx(y, x) > 0) & (F.regr_syy(y, x) > 0)
            aggs.append(F.when(ok, r).alias(f"{a}\u0001{b}"))
    wide = df.agg(*aggs)
    names = [f"{a}\u0001{b}" for a in cols for b in cols]
    long = wide.unpivot([], names, "_pair", "r")
    parts = F.split(F.col("_pair"), "\u0001")
    return long.select(parts.getItem(0).alias("col_a"), parts.getItem(1).alias("col_b"), "r")


def top_correlated(corr: DataFrame, n: int = 10) -> DataFrame:
    """Columns ranked by mean |r| over their row of the matrix (diagonal included)."""
    means = corr.groupBy("col_a").agg(F.avg(F.abs("r")).alias("mean_abs_r"))
    w = Window.orderBy(F.desc_nulls_last("mean_abs_r"), "col_a")
    # The matrix has one row per column, so this window sorts a handful of rows.
    return (means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(F.col("col_a").alias("column_name"), "mean_abs_r", F.col("rank").cast("int")))


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each feature, nulls ignored."""
    agg = df.agg(*[F.min(F.col(c).cast("double")).alias(f"min\u0001{c}") for c in features],
                 *[F.max(F.col(c).cast("double")).alias(f"max\u0001{c}") for c in features])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"min\u0001{c}").alias("min"), F.col(f"max\u0001{c}").alias("max"))
        for c in features])).alias("s")).select("s.*")


def class_balance(df: DataFrame, target: str, threshold: float = 0.8) -> DataFrame:
    """Class counts and whether smallest / largest is below the threshold."""
    counts = df.where(F.col(target).isNotNull()).groupBy(F.col(target).cast("string").alias("class")) \
        .agg(F.count(F.lit(1)).alias("n"))
    ext = counts.agg((F.min("n") / F.max("n")).alias("ratio"))
    return counts.crossJoin(ext).select("class", "n", "ratio", (F.col("ratio") < threshold).alias("imbalanced"))


def infer_task(df: DataFrame, group_col: str, targets: Sequence[str], limit: int = 10) -> DataFrame:
    """Classification when a target is text or has fewer than ``limit`` distinct values."""
    parts = []
    for t in targets:
        is_text = isinstance(df.schema[t].dataType, T.StringType)
        d = (df.where(F.col(t).isNotNull()).select(group_col, F.col(t).cast("string").alias("_v")).distinct()
             .groupBy(group_col).agg(F.count(F.lit(1)).alias("n_distinct")))
        base = df.select(group_col).distinct().join(d, group_col, "left") \
            .withColumn("n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long"))
        task = F.lit("classification") if is_text else F.when(
            F.col("n_distinct") < limit, F.lit("classification")).otherwise(F.lit("regression"))
        parts.append(base.select(group_col, F.lit(t).alias("target"), "n_distinct", task.alias("task")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, group_col: str, order_col: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each group in ``order_col`` order, with their position.

    A rank-limit window: Spark keeps only ``n`` rows per group before the
    shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(group_col).orderBy(order_col)
    rest = [c for c in df.columns if c != group_col]
    return (df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select(group_col, F.col("position").cast("int"), *rest))


def approx_column_profile(df: DataFrame, group_col: str, numeric: Sequence[str], text: Sequence[str],
                          accuracy: int = 10000, exact_below: int = 200) -> DataFrame:
    """Quartiles and distinct counts per group and column, from sketches where a group is large.

    A sketch takes as much room for ten rows as for millions, so small groups are counted instead.
    """
    small, large = split_by_size(df.select(group_col, *numeric, *text), [group_col])
    return (_counted_profile(small, group_col, numeric, text)
            .unionByName(_sketched_profile(large, group_col, numeric, text, accuracy, exact_below)))


def _counted_profile(df: DataFrame, group_col: str, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """The exact profile of groups that each fit into one task."""
    gathered = df.groupBy(group_col).agg(*[F.sort_array(F.collect_list(F.col(c).cast("double"))).alias(c) for c in numeric],
                                         *[F.size(F.collect_set(c)).cast("long").alias(c) for c in text])
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.get(c, F.ceil(F.size(c) * F.lit(q)).cast("int") - 1).alias(name) for name, q in quartiles.items()],
                     F.lit(None).cast("long").alias("n_distinct")) for c in numeric]
    rows += [F.struct(F.lit(c).alias("column_name"), *[F.lit(None).cast("double").alias(name) for name in quartiles],
                      F.col(c).alias("n_distinct")) for c in text]
    return gathered.select(group_col, F.inline(F.array(*rows)))


def _sketched_profile(df: DataFrame, group_col: str, numeric: Sequence[str], text: Sequence[str],
                      accuracy: int, exact_below: int) -> DataFrame:
    """The profile of groups of any size.

    Quartiles come from ``percentile_approx`` (rank error at most n/accuracy).
    Distinct counts come from HyperLogLog++; where the estimate is small the
    count is recomputed exactly, which is cheap because such columns have few
    values.
    """
    num_long = (df.select(group_col, *[F.col(c).cast("double").alias(c) for c in numeric])
                .unpivot([group_col], list(numeric), "column_name", "v"))
    q = num_long.groupBy(group_col, "column_name").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    q = q.select(group_col, "column_name", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                 F.col("_q")[2].alias("p75"), F.lit(None).cast("long").alias("n_distinct"))
    txt_long = df.select(group_col, *text).unpivot([group_col], list(text), "column_name", "value")
    est = txt_long.groupBy(group_col, "column_name").agg(
        F.approx_count_distinct("value", 0.01).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(group_col, "column_name")
    exact = (txt_long.where(F.col("value").isNotNull()).join(small, [group_col, "column_name"], "left_semi")
             .distinct().groupBy(group_col, "column_name").agg(F.count(F.lit(1)).alias("_exact")))
    d = (est.join(exact, [group_col, "column_name"], "left")
         .select(group_col, "column_name", F.lit(None).cast("double").alias("p25"),
                 F.lit(None).cast("double").alias("p50"), F.lit(None).cast("double").alias("p75"),
                 F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
                 .otherwise(F.col("_est")).cast("long").alias("n_distinct")))
    return q.unionByName(d)
