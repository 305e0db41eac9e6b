"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import new_run_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared folder and read it back.

    Later steps then start from files every executor can read, so a lost executor costs its own tasks only and
    nothing upstream is computed twice.
    """
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few_of_each(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows for each value of ``label``, chosen by a hash of ``doc_id``.

    Rows are first thinned to about twice as many as wanted, by the counts of the labels, so that what is ranked does
    not grow with the table. A label has as few values as the classes of the model that learns it.
    """
    counts = rows.groupBy(label).agg(F.count("*").alias("_of_label"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    thinned = rows.join(F.broadcast(counts), label).where(chance * F.col("_of_label") < 2 * per_label + 50)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return thinned.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).select(rows.columns)
