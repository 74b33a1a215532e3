"""Writers: Parquet tables, JSON Lines files and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Returning the written table, rather than the plan that produced it, cuts
    the lineage: later steps read the files instead of recomputing them.
    """
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partitions rows by the output partition columns, then a row hash.

    Each task then holds a contiguous run of output partitions, so the write
    makes about one file per task plus one per partition value, instead of
    one per task and value; the row hash lets a large value (a busy day)
    spread over several tasks, and being deterministic it keeps retried
    tasks identical.
    """
    return df.repartitionByRange(*[F.col(c) for c in partition_by], F.xxhash64(*df.columns))


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON Lines, keeping null fields as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as CSV with a header, such that ``read_csv`` gives every value back.

    Text is quoted where it must be, with its quotes doubled; null is an empty
    field and empty text a pair of quotes.
    """
    df.write.mode(mode).options(
        header=True, lineSep="\n", quote='"', escape='"', nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def to_json_record(columns: list[str]) -> F.Column:
    """One JSON object text per row; null values stay as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
