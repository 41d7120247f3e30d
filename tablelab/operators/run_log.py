"""Run records that any number of jobs may append to at the same time.

New ids come in blocks of 2^32. A job owns a block once it has created the block's claim file, which
only one job can do, so ids never collide even if two jobs read the same largest id. Appended rows are
written in a folder of their own per block; nothing is ever rewritten.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.ranking import row_numbers
from tablelab.session import workspace
from tablelab.sources.tables import read_table


def claim_block(spark: SparkSession, table: str, last_id: int = 0) -> int:
    """Claim a block of ids above ``last_id``; the caller may use the 2^32 - 1 ids after the returned one."""
    block = (last_id >> 32) + 1
    while True:
        path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(workspace(spark), "ids", table, str(block)))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(path.getParent())
        try:
            if files.createNewFile(path):
                return block << 32
        except Py4JJavaError:
            if not files.exists(path):  # another job was faster if the file exists
                raise
        block += 1


def _folder(spark: SparkSession, table: str) -> str:
    return os.path.join(workspace(spark), "records", table)


def append_runs(spark: SparkSession, data_dir: str, runs: DataFrame, metrics: DataFrame) -> int:
    """Append completed runs and their metrics to the stored records.

    ``runs`` has ``run`` (from 1, no value twice), dataset_id, algorithm and model_path; ``metrics`` has run,
    metric_name and metric_value. The run gets the model id returned plus ``run``.
    """
    last = read_table(spark, data_dir, "model_runs").agg(F.max("model_id")).first()[0] or 0
    first = claim_block(spark, "model_runs", last)
    (runs.select((F.col("run") + first).alias("model_id"), F.col("dataset_id").cast("long"), "algorithm", "model_path",
                 F.lit("completed").alias("training_status"), F.localtimestamp().alias("created_at"))
     .write.parquet(os.path.join(_folder(spark, "model_runs"), f"block={first >> 32}")))
    last = read_table(spark, data_dir, "run_results").agg(F.max("result_id")).first()[0] or 0
    results = claim_block(spark, "run_results", last)
    (row_numbers(metrics, [], ["run", "metric_name"], "_no")
     .select((F.col("_no") + results).alias("result_id"), (F.col("run") + first).alias("model_id"), "metric_name",
             F.col("metric_value").cast("double"), F.lit(None).cast("string").alias("visualization_path"),
             F.localtimestamp().alias("generated_at"))
     .write.parquet(os.path.join(_folder(spark, "run_results"), f"block={results >> 32}")))
    return first


def stored_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All rows of ``model_runs`` or ``run_results``, those appended since included."""
    given = read_table(spark, data_dir, table)
    path = spark._jvm.org.apache.hadoop.fs.Path(_folder(spark, table))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return given
    return given.unionByName(spark.read.schema(given.schema).parquet(_folder(spark, table)).select(given.columns))
