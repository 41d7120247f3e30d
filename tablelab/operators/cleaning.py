"""Automatic cleaning: duplicates, booleans, missing values, outliers, text codes.

The cleaner is a fit/transform pair. ``fit_cleaner`` computes per-group
statistics (exact medians and quartile fences of numeric columns, sorted
dictionaries of text columns) as small Spark tables; ``CleanerModel.transform``
is one projection plus joins against those tables, so it can be applied to
new rows, one row or a stream without refitting.

Column roles come from the schema: numeric columns are imputed and have
outliers replaced, booleans become 0/1, strings are filled, stripped and
label-encoded; the target, id, group and timestamp columns pass through.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.ranking import dense_codes, split_by_size
from tablelab.functions.stats import exact_quantiles, to_long
from tablelab.functions.text import strip_unicode
from tablelab.session import checkpoint_dir

FILL_TEXT = "Unknown"
GROUP = "_group"
#: Distinct texts of a column up to which a row finds its code by going through them.
LOOKUP = 500


def _nan_to_null(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


@dataclass
class Roles:
    """Which columns the cleaner treats as numeric, boolean or text."""
    numeric: list[str]
    boolean: list[str]
    text: list[str]
    passthrough: list[str]


def column_roles_for_cleaning(schema: T.StructType, target: str | None,
                              keep: Sequence[str] = ()) -> Roles:
    numeric, boolean, text, passthrough = [], [], [], []
    for f in schema.fields:
        if f.name == target or f.name in keep:
            passthrough.append(f.name)
        elif isinstance(f.dataType, T.BooleanType):
            boolean.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
        else:
            passthrough.append(f.name)
    return Roles(numeric, boolean, text, passthrough)


def _with_group(df: DataFrame, group_col: str | None) -> DataFrame:
    return df.withColumn(GROUP, F.col(group_col) if group_col else F.lit(0).cast("long"))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows over every column; nulls (and NaNs) compare equal."""
    return df.dropDuplicates()


def encode_booleans(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Booleans to 0/1 longs, null counted as false."""
    return df.select(*[(F.coalesce(F.col(c), F.lit(False)).cast("long").alias(c) if c in cols else F.col(c))
                       for c in df.columns])


def fill_and_strip(df: DataFrame, cols: Sequence[str], fill: str = FILL_TEXT) -> DataFrame:
    """Null text becomes ``fill``; every value loses surrounding Unicode white space."""
    return df.select(*[(strip_unicode(F.coalesce(F.col(c), F.lit(fill))).alias(c) if c in cols else F.col(c))
                       for c in df.columns])


def group_medians(df: DataFrame, group_col: str | None, cols: Sequence[str]) -> DataFrame:
    """Exact median of the non-null values of each column per group: (group, column_name, median)."""
    g = _with_group(df, group_col)
    long = to_long(g, [GROUP], list(cols))
    q = exact_quantiles(long, [GROUP, "column_name"], "v", [0.5], ["median"])
    return q.select(GROUP, "column_name", "median")


def _wide_columns(cols: Sequence[str], fields: Sequence[str]) -> list[Column]:
    return [F.max(F.when(F.col("column_name") == c, F.col(f))).alias(f"{f}__{c}") for c in cols for f in fields]


def _wide(stats: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """(group, column_name, f...) to one row per group with ``<f>__<column>``."""
    return stats.groupBy(GROUP).agg(*_wide_columns(cols, fields))


def impute_median(df: DataFrame, group_col: str | None, cols: Sequence[str]) -> DataFrame:
    """Numeric nulls become their group's median; columns become double."""
    med = _wide(group_medians(df, group_col, cols), cols, ["median"])
    g = _with_group(df, group_col).join(med, GROUP, "left")
    out = [F.coalesce(_nan_to_null(c), F.col(f"median__{c}")).alias(c) if c in cols else F.col(c)
           for c in df.columns]
    return g.select(*out)


def outlier_fences(filled: DataFrame, group_col: str | None, cols: Sequence[str],
                   k: float = 1.5) -> DataFrame:
    """Median, quartiles and fences of already-imputed columns per group."""
    g = _with_group(filled, group_col)
    long = to_long(g, [GROUP], list(cols))
    q = exact_quantiles(long, [GROUP, "column_name"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select(GROUP, "column_name", "n", "q1", "median", "q3",
                    (F.col("q1") - k * iqr).alias("lo"), (F.col("q3") + k * iqr).alias("hi"))


def replace_outliers(filled: DataFrame, group_col: str | None, cols: Sequence[str],
                     k: float = 1.5) -> DataFrame:
    """Values strictly outside [q1 − k·IQR, q3 + k·IQR] of their group become the median."""
    fences = _wide(outlier_fences(filled, group_col, cols, k), cols, ["median", "lo", "hi"])
    g = _with_group(filled, group_col).join(fences, GROUP, "left")
    out = []
    for c in filled.columns:
        if c in cols:
            v = F.col(c)
            out.append(F.when((v < F.col(f"lo__{c}")) | (v > F.col(f"hi__{c}")), F.col(f"median__{c}"))
                       .otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return g.select(*out)


def text_dictionary(stripped: DataFrame, group_col: str | None, cols: Sequence[str]) -> DataFrame:
    """Codes 0..k−1 of each group's distinct values per column, in code-point order.

    Returns (group, column_name, value, code); built with a distributed ranking,
    so a column of any cardinality is encoded.
    """
    g = _with_group(stripped, group_col)
    long = g.select(GROUP, *cols).unpivot([GROUP], list(cols), "column_name", "value")
    # Binary collation: UTF-8 byte order equals code-point order.
    return dense_codes(long, [GROUP, "column_name"], "value", "code")


def label_encode(stripped: DataFrame, group_col: str | None, cols: Sequence[str]) -> DataFrame:
    """The dictionary of ``text_dictionary`` with the group column restored."""
    d = text_dictionary(stripped, group_col, cols)
    name = group_col or GROUP
    return d.withColumnRenamed(GROUP, name) if group_col else d


def standardize(df: DataFrame, cols: Sequence[str], group_col: str | None = None,
                fit_on: DataFrame | None = None) -> DataFrame:
    """(x − mean) / population σ per column (per group when given); 0 when σ is 0."""
    src = _with_group(fit_on if fit_on is not None else df, group_col)
    stats = src.groupBy(GROUP).agg(*[F.avg(_nan_to_null(c)).alias(f"mu__{c}") for c in cols],
                                   *[F.stddev_pop(_nan_to_null(c)).alias(f"sd__{c}") for c in cols])
    g = _with_group(df, group_col).join(stats, GROUP, "left")
    out = []
    for c in df.columns:
        if c in cols:
            x = _nan_to_null(c)
            out.append(F.when(x.isNull(), F.lit(None).cast("double"))
                       .when(F.col(f"sd__{c}") == 0, F.lit(0.0))
                       .otherwise((x - F.col(f"mu__{c}")) / F.col(f"sd__{c}")).alias(c))
        else:
            out.append(F.col(c))
    return g.select(*out)


@dataclass
class CleanerModel:
    """Fitted cleaning statistics; ``transform`` applies them to any rows."""
    group_col: str | None
    target: str | None
    roles: Roles
    fences: DataFrame          # (_group, column_name, n, q1, median, q3, lo, hi)
    dictionary: DataFrame      # (_group, column_name, value, code)
    columns: list[str] = field(default_factory=list)
    k: float = 1.5

    def dictionary_sizes(self) -> DataFrame:
        return self.dictionary.groupBy(GROUP, "column_name").agg(F.count(F.lit(1)).alias("size"))

    def transform(self, df: DataFrame, unseen: str = "next") -> DataFrame:
        """Clean rows with the fitted statistics.

        ``unseen="next"`` gives a text value absent from the dictionary the code
        k (one past the dictionary); ``unseen="null"`` leaves it null.
        """
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"missing columns: {', '.join(missing)}")
        r, g = self.roles, _with_group(df, self.group_col)
        fields = ["median", "lo", "hi"]
        if not r.text:
            return g.join(_wide(self.fences, r.numeric, fields), GROUP, "left").select(*self._cleaned()) \
                if r.numeric else g.select(*self._cleaned())
        sizes = self.dictionary_sizes()
        # Fewer keys than one for every LOOKUP entries of the dictionary.
        long = F.broadcast(sizes.where(F.col("size") > LOOKUP).select(GROUP).distinct())

        # Most groups have few texts. These come with the other statistics, so each row moves once.
        known = self.fences.unionByName(self.dictionary.join(long, GROUP, "left_anti"), allowMissingColumns=True)
        entry = F.struct("code", "value")
        stats = known.groupBy(GROUP).agg(*_wide_columns(r.numeric, fields), *[
            F.sort_array(F.collect_list(F.when((F.col("column_name") == c) & F.col("code").isNotNull(), entry)))["value"]
            .alias(f"texts__{c}") for c in r.text])

        def looked_up(c: str, text: Column) -> Column:
            code = F.nullif(F.array_position(f"texts__{c}", text), F.lit(0)) - 1
            return F.coalesce(code, F.size(f"texts__{c}"), F.lit(0)) if unseen == "next" else code

        short = g.join(long, GROUP, "left_anti").join(stats, GROUP, "left").select(*self._cleaned(looked_up))

        # The texts of the other groups are joined. Each gives way to its code before the next join, which then moves less.
        stats = (self.fences.unionByName(sizes, allowMissingColumns=True).groupBy(GROUP)
                 .agg(*_wide_columns(r.numeric, fields), *_wide_columns(r.text, ["size"])))
        rest = (g.join(long, GROUP, "left_semi").join(stats, GROUP, "left")
                .select(GROUP, *self._cleaned(), *[f"size__{c}" for c in r.text]))
        for c in r.text:
            d = (self.dictionary.where(F.col("column_name") == c)
                 .select(GROUP, F.col("value").alias(c), F.col("code").alias("_code")))
            code = F.coalesce("_code", f"size__{c}", F.lit(0)) if unseen == "next" else F.col("_code")
            rest = rest.join(d, [GROUP, c], "left").withColumn(c, code.cast("long")).drop("_code", f"size__{c}")
        return short.unionByName(rest.select(*self.columns))

    def _cleaned(self, encode: Callable[[str, Column], Column] = lambda c, text: text) -> list[Column]:
        """Every column after cleaning, from rows with their group's statistics; ``encode`` gets the stripped texts."""
        r, out = self.roles, []
        for c in self.columns:
            if c in r.numeric:
                v = F.coalesce(_nan_to_null(c), F.col(f"median__{c}"))
                out.append(F.when((v < F.col(f"lo__{c}")) | (v > F.col(f"hi__{c}")), F.col(f"median__{c}"))
                           .otherwise(v).alias(c))
            elif c in r.boolean:
                out.append(F.coalesce(F.col(c), F.lit(False)).cast("long").alias(c))
            elif c in r.text:
                out.append(encode(c, strip_unicode(F.coalesce(F.col(c), F.lit(FILL_TEXT)))).alias(c))
            else:
                out.append(F.col(c))
        return out

    def save(self, path: str) -> None:
        """Write the statistics as Parquet plus a small JSON description."""
        spark = self.fences.sparkSession
        self.fences.write.mode("overwrite").parquet(os.path.join(path, "fences"))
        self.dictionary.write.mode("overwrite").parquet(os.path.join(path, "dictionary"))
        meta = {"group_col": self.group_col, "target": self.target, "columns": self.columns,
                "k": self.k, "roles": self.roles.__dict__}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CleanerModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        return CleanerModel(meta["group_col"], meta["target"], Roles(**meta["roles"]),
                            spark.read.parquet(os.path.join(path, "fences")),
                            spark.read.parquet(os.path.join(path, "dictionary")),
                            meta["columns"], meta["k"])


def _gathered(rows: DataFrame, roles: Roles) -> DataFrame:
    """One row for each group that fits into one task: its size, sorted numbers and sorted distinct texts."""
    text = [strip_unicode(F.coalesce(F.col(c), F.lit(FILL_TEXT))) for c in roles.text]
    return rows.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_total"),
                                   *[F.sort_array(F.collect_list(_nan_to_null(c))).alias(c) for c in roles.numeric],
                                   *[F.sort_array(F.collect_set(t)).alias(c) for c, t in zip(roles.text, text)])


def _gathered_fences(gathered: DataFrame, cols: Sequence[str], k: float) -> DataFrame:
    """What ``outlier_fences`` returns for the imputed columns of gathered groups."""
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])
    known = gathered.select(GROUP, "_total", F.inline(named if cols else F.expr(
        "cast(array() AS array<struct<column_name: string, v: array<double>>>)"))).where(F.size("v") > 0)

    def quantile(values: str, q: float) -> Column:
        place = (F.size(values) - 1) * F.lit(q)
        low, high = (F.get(values, end(place).cast("int")) for end in (F.floor, F.ceil))
        return low + (high - low) * (place - F.floor(place))

    # Nulls become the median, which belongs in the middle of the sorted values.
    half = F.ceil(F.size("v") / 2).cast("int")
    filled = F.concat(F.slice("v", F.lit(1), half), F.array_repeat("median", (F.col("_total") - F.size("v")).cast("int")),
                      F.slice("v", half + 1, F.size("v")))
    q = (known.withColumn("median", quantile("v", 0.5)).withColumn("v", filled)
         .select(GROUP, "column_name", F.col("_total").alias("n"), quantile("v", 0.25).alias("q1"),
                 quantile("v", 0.5).alias("median"), quantile("v", 0.75).alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lo", F.col("q1") - k * iqr).withColumn("hi", F.col("q3") + k * iqr)


def _gathered_texts(gathered: DataFrame, cols: Sequence[str]) -> DataFrame:
    """What ``text_dictionary`` returns for gathered groups."""
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])
    known = gathered.select(GROUP, F.inline(named if cols else F.expr(
        "cast(array() AS array<struct<column_name: string, v: array<string>>>)")))
    return (known.select(GROUP, "column_name", F.posexplode("v").alias("code", "value"))
            .select(GROUP, "column_name", "value", F.col("code").cast("long").alias("code")))


def fit_cleaner(df: DataFrame, group_col: str | None = "dataset_id", target: str | None = None,
                keep: Sequence[str] = ("obs_id",), k: float = 1.5,
                deduplicate: bool = True) -> CleanerModel:
    """Fit cleaning statistics on ``df`` (deduplicated first when asked).

    Medians come from the non-null values; quartiles from the imputed column,
    so the fences match cleaning in place. Rows of small groups are gathered once for all their statistics.
    """
    keep = [c for c in [*keep, group_col] if c]
    roles = column_roles_for_cleaning(df.schema, target, keep)
    # Several statistics passes read the de-duplicated rows; keep them once.
    base = drop_duplicates(df).persist() if deduplicate else df
    small, large = split_by_size(_with_group(base, group_col).select(GROUP, *roles.numeric, *roles.text), [GROUP])
    gathered = _gathered(small, roles).persist()
    fences, dictionary = _gathered_fences(gathered, roles.numeric, k), _gathered_texts(gathered, roles.text)
    if not large.isEmpty():
        if roles.numeric:
            filled = impute_median(large.select(GROUP, *roles.numeric), GROUP, roles.numeric)
            fences = fences.unionByName(outlier_fences(filled, GROUP, roles.numeric, k))
        if roles.text:
            dictionary = dictionary.unionByName(text_dictionary(fill_and_strip(large, roles.text), GROUP, roles.text))
    # The statistics are reused by every transform; writing them once cuts the
    # fit lineage out of later plans.
    checkpoint_dir(df.sparkSession)
    fences = fences.checkpoint()
    dictionary = dictionary.checkpoint()
    gathered.unpersist()
    if deduplicate:
        base.unpersist()
    return CleanerModel(group_col, target, roles, fences, dictionary, list(df.columns), k)


def clean(df: DataFrame, group_col: str | None = "dataset_id", target: str | None = None,
          keep: Sequence[str] = ("obs_id",), k: float = 1.5,
          columns: Sequence[str] | None = None) -> tuple[DataFrame, CleanerModel]:
    """Deduplicate, then apply a cleaner fitted on the deduplicated rows.

    Copies are rows that agree in every column of ``df``. With ``columns``, only those columns are
    cleaned; they are returned with the group, target and kept columns. The cleaned rows are persisted.
    """
    rows = drop_duplicates(df)
    if columns is not None:
        wanted = {*columns, *keep, group_col, target}
        rows = rows.select(*[c for c in df.columns if c in wanted])
    # The fit and its use both read the distinct rows; once the cleaned ones are kept, these can go.
    rows = rows.persist()
    model = fit_cleaner(rows, group_col, target, keep, k, deduplicate=False)
    cleaned = model.transform(rows).persist()
    cleaned.count()
    rows.unpersist()
    return cleaned, model


def cleaning_report(df: DataFrame, model: CleanerModel) -> DataFrame:
    """What cleaning changes per group: (group, column_name, action, count).

    Actions: ``rows_removed`` (column ``*``), ``nulls_filled`` per cleaned
    column, ``outliers_replaced`` per numeric column, ``encoded`` per text
    column (count = dictionary size). Rows with a zero count are left out,
    except ``encoded``.
    """
    r = model.roles
    grp = model.group_col
    raw = _with_group(df, grp)
    dedup = _with_group(drop_duplicates(df), grp)
    removed = (raw.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_raw"))
               .join(dedup.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_kept")), GROUP)
               .select(GROUP, F.lit("*").alias("column_name"), F.lit("rows_removed").alias("action"),
                       (F.col("_raw") - F.col("_kept")).alias("count")))
    parts = [removed]
    null_cols = [*r.numeric, *r.boolean, *r.text]
    if null_cols:
        nulls = dedup.groupBy(GROUP).agg(*[F.count_if(_nan_to_null(c).isNull() if c in r.numeric
                                                      else F.col(c).isNull()).alias(c) for c in null_cols])
        parts.append(nulls.unpivot([GROUP], null_cols, "column_name", "count")
                     .select(GROUP, "column_name", F.lit("nulls_filled").alias("action"), "count"))
    if r.numeric:
        fences = _wide(model.fences, r.numeric, ["median", "lo", "hi"])
        j = dedup.join(fences, GROUP, "left")
        aggs = []
        for c in r.numeric:
            v = F.coalesce(_nan_to_null(c), F.col(f"median__{c}"))
            aggs.append(F.count_if((v < F.col(f"lo__{c}")) | (v > F.col(f"hi__{c}"))).alias(c))
        parts.append(j.groupBy(GROUP).agg(*aggs).unpivot([GROUP], r.numeric, "column_name", "count")
                     .select(GROUP, "column_name", F.lit("outliers_replaced").alias("action"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("count") > 0)
    if r.text:
        enc = (model.dictionary_sizes().select(GROUP, "column_name", F.lit("encoded").alias("action"),
                                               F.col("size").alias("count")))
        out = out.unionByName(enc)
    name = grp or GROUP
    return out.withColumnRenamed(GROUP, name).withColumn("count", F.col("count").cast("long"))


def cleaning_preview(df: DataFrame, group_col: str = "dataset_id") -> DataFrame:
    """Tasks a dataset needs before cleaning: three fixed ones, plus missing
    values and duplicate rows when there are any (with their counts)."""
    cols = df.columns
    nulls = sum((F.when((_nan_to_null(c) if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
                         else F.col(c)).isNull(), 1).otherwise(0) for c in cols), F.lit(0))
    per = df.groupBy(group_col).agg(F.sum(nulls).alias("_nulls"), F.count(F.lit(1)).alias("_rows"))
    distinct = df.dropDuplicates().groupBy(group_col).agg(F.count(F.lit(1)).alias("_distinct"))
    j = per.join(distinct, group_col)
    fixed = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(None).cast("long").alias("count"))
                      for t in ("encode categorical columns", "scale numeric columns", "handle outliers")])
    extra = F.array(
        F.struct(F.lit("fill missing values").alias("task"), F.col("_nulls").cast("long").alias("count")),
        F.struct(F.lit("remove duplicate rows").alias("task"),
                 (F.col("_rows") - F.col("_distinct")).cast("long").alias("count")))
    tasks = F.concat(fixed, F.filter(extra, lambda s: s["count"] > 0))
    return (j.select(group_col, F.explode(tasks).alias("t"))
            .select(group_col, "t.task", "t.count"))
