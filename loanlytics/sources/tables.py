"""Readers for the credit-decision tables, always under a declared schema."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loanlytics.schemas import TABLE_SCHEMAS

FILES_PER_TASK = 2_000


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one of the known tables as Parquet with its declared schema.

    Declaring the schema skips the footer-merging inference pass and lets
    Catalyst prune columns and push filters into the scan.
    """
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_record")


def credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_record")


def history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_loads")


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decision_log")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             header: bool = True, corrupt: str | None = None) -> DataFrame:
    """CSV with a header row; a declared schema is used when given, else types are inferred.

    Quoted text is taken as it stands: line breaks, doubled quotes, backslashes
    and outer spaces are kept, and ``""`` is empty text where nothing is null.
    ``corrupt`` names a column for the text of rows that don't fit the schema.
    A quoted line break hides where rows start, so each file is read by one task.
    """
    reader = spark.read.options(
        header=header, multiLine=True, lineSep="\n", quote='"', escape='"', emptyValue="",
        # stands for an unquoted empty field while a row is parsed, so no text may equal it
        nullValue=f"null-{uuid.uuid4()}")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if corrupt:
        schema = StructType([*schema.fields, StructField(corrupt, StringType())])
        reader = reader.option("columnNameOfCorruptRecord", corrupt)
    return reader.schema(schema).csv(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin spreads rows over the cluster's cores when the scan has fewer splits.

    For CPU-heavy row work (JSON parsing) on inputs stored as few large
    files. On a cluster the scan already has at least one split per core,
    and the plan is returned unchanged, without an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_request_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Uploaded request files as raw request rows: one JSON document per file.

    Each file is read whole (a pretty-printed body may span lines); the file
    name identifies the upload and the file's modification time stands in
    for the receipt time; an empty file has an empty body and no time. The result has the raw request columns
    (request_id, received_at, file_name, body), with request_id a stable
    hash of the file path, so the usual parse, validation and scoring steps
    apply unchanged.
    """
    from pyspark.sql import functions as F

    # the text reader sets up a job configuration for each file, which costs more than reading a small one
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    paths = raw.inputFiles()

    def one_form(path: str) -> F.Column:  # file:/a and file:///a are the same
        return F.regexp_replace(path, "^file:/+", "file:/")

    # a scan takes some thirty small files a task; many files would make more tasks than work
    tasks = max(4 * spark.sparkContext.defaultParallelism, len(paths) // FILES_PER_TASK)
    read = raw.select(
        one_form("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("content").cast("string").alias("body"),
    ).coalesce(tasks)
    # Spark lists empty files, but reads none of them
    listed = spark.createDataFrame([(p,) for p in paths], "path string").select(one_form("path").alias("path"))
    name = F.url_decode(F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")))
    return listed.join(read, "path", "left").select(
        F.xxhash64("path").alias("request_id"),
        "received_at",
        name.alias("file_name"),
        F.coalesce("body", F.lit("")).alias("body"),
    )
