"""Approximate summaries with bounded error: quantiles, distinct counts, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, column: str, probabilities: list[float],
                     relative_error: float = 1e-3) -> DataFrame:
    """Quantiles of a column from Spark's mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded-size summary per partition and
    merges them, so the rank error is at most ``relative_error * n`` without
    sorting the column.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    one = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("_v")
    )
    return one.select(
        F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct(df: DataFrame, column: str | F.Column, source: str,
                    relative_sd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct count of one column, as one row."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(c, relative_sd).alias("n_ids"),
    )


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts and shares.

    Counting per key is one aggregate with map-side combining, so a hot key
    costs one row per map task in the shuffle; the total is a one-row
    aggregate broadcast to the counts. Counts are exact, which is within
    any stated error.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("n_rows") >= F.col("_n") * F.lit(min_share))
        .select(key, "n_rows", (F.col("n_rows") / F.col("_n")).alias("share"))
    )
