"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows: at most ``1 / min_share`` of them.

    One aggregate with map-side combining; its result size is bounded by
    the share, which is what makes it safe to broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).where(
        F.col("_n") >= F.col("_total") * F.lit(min_share)).select(key)


def skew_split_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                    min_share: float = HOT_KEY_SHARE) -> DataFrame:
    """Joins a large, possibly skewed side to a side with one row per key.

    Rows of hot keys (each holding at least ``min_share`` of ``big``) are
    joined by broadcasting the matching rows of ``small``, of which there
    are at most ``1 / min_share``, so a hot key is spread over all tasks of
    ``big`` instead of landing in one. All other rows use an ordinary
    shuffle join, asked for by name: a well-compressed table looks small
    enough by its files to be broadcast, and its rows then fill the driver.
    ``how`` is ``inner`` or ``left`` (``big`` on the left).

    ``big`` is read four times and ``small`` twice, so both should be scans
    of stored tables (or cheap projections of them), not costly plans.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot_keys(big, key, min_share))
    big_hot = big.join(hot, key, "left_semi")
    big_rest = big.join(hot, key, "left_anti")
    small_hot = small.join(hot, key, "left_semi")
    return big_hot.join(F.broadcast(small_hot), key, how).unionByName(
        big_rest.join(small.hint("merge"), key, how))
