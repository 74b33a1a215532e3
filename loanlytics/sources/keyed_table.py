"""A table with one current row per key, merged in place of whole rewrites.

Rows lie in buckets by a hash of their key. A merge writes the buckets that it
touches into a new folder ``version=<n>``, and last of all that version's list
of where each bucket's rows are. The list is what readers go by, so a merge
that dies half-way leaves the table as it was, and a DataFrame read earlier
stays readable, as no merge replaces a file. Old versions are kept; delete
them when nobody reads them any more.

One job merges at a time: of two that start from the same version, the second
to write fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.sources.sinks import write_parquet
from loanlytics.sources.workspace import numbered_folders

# Take as many buckets as give each a few hundred MB.
BUCKETS = 64


def read_keyed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table at ``path``; none if nothing was merged yet."""
    return _rows(spark, path, _places(spark, path), schema)


def merge_newest(spark: SparkSession, path: str, rows: DataFrame, key: str, newest_by: list[str],
                 buckets: int = BUCKETS, replace: bool = False) -> DataFrame:
    """Merges ``rows`` into the table and returns its current rows.

    Each key keeps the row that is greatest by ``newest_by``, then by its other
    columns, so that batches may come in any order and more than once. With
    ``replace`` the table starts anew from ``rows``. ``buckets`` counts for a
    new table only.
    """
    places = {} if replace else _places(spark, path)
    buckets = len(places) or buckets
    version = max(numbered_folders(spark, path, "version"), default=0) + 1
    folder = f"{path}/version={version}"
    schema, columns = rows.schema, rows.columns
    in_bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")

    changes = write_parquet(rows.select("*", in_bucket), f"{folder}/changes", mode="error")
    touched = {row["bucket"] for row in changes.select("bucket").distinct().collect()}
    stored = _rows(spark, path, {b: v for b, v in places.items() if b in touched}, schema)
    rest = [c for c in columns if c not in (key, *newest_by)]
    # one shuffle: rows that meet by bucket have met by key as well
    merged = (changes.unionByName(stored.select("*", in_bucket)).repartition("bucket")
              .groupBy("bucket", key).agg(F.max(F.struct(*newest_by, *rest)).alias("newest"))
              .select("bucket", key, "newest.*").select("bucket", *columns))
    merged.write.partitionBy("bucket").parquet(f"{folder}/rows")

    places = {b: version if b in touched else places.get(b) for b in range(buckets)}
    spark.createDataFrame(list(places.items()), "bucket int, version int").coalesce(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{folder}/places")
    return _rows(spark, path, places, schema)


def _places(spark: SparkSession, path: str) -> dict[int, int | None]:
    """The version that holds each bucket's rows, None for an empty bucket; as many entries as buckets."""
    versions = numbered_folders(spark, path, "version", "places/_SUCCESS")
    if not versions:
        return {}
    return dict(map(tuple, spark.read.parquet(f"{path}/version={max(versions)}/places").collect()))


def _rows(spark: SparkSession, path: str, places: dict[int, int | None], schema) -> DataFrame:
    folders = [f"{path}/version={v}/rows/bucket={b}" for b, v in places.items() if v is not None]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
