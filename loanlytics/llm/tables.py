"""Readers for the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` from a reliable checkpoint, with the shuffle files of the steps before it given up.

    Spark deletes those files once the driver has collected the plans that
    made them as garbage, which a driver with free memory may put off for long.
    """
    checkpoint = df.checkpoint()
    df.sparkSession.sparkContext._jvm.System.gc()
    return checkpoint
