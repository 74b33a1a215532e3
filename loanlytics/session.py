"""A SparkSession configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew-join
# splitting, and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "loanlytics", master: str | None = None,
                   shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the library's defaults.

    ``master`` and ``shuffle_partitions`` are left to the launcher unless
    given; on a cluster, size shuffle partitions so each holds roughly
    128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
