"""Repeatable splits, samples and cross-validation folds.

Every assignment is a function of a keyed md5 hash, so it never depends on
partitioning, row order or the number of executors.

Exact splits and folds need each row's global rank in hash order. A global
``row_number`` would pull the table into one task, so ranks are computed in
three distributed steps instead:

1. the hash range [0, 1) is cut into ``buckets`` equal slices; rows of a slice
   are counted (a small aggregate, at most ``buckets`` rows per stratum);
2. running offsets of those counts are computed on that small table and
   broadcast (its size is bounded by ``buckets`` times the strata);
3. each row's rank is its slice offset plus its ``row_number`` inside the
   slice, a window partitioned by slice.

Hash values are uniform, so slices are balanced and no slice is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlytics.functions.columns import col_, keyed_unit_hash

DEFAULT_SEED = 42
MAX_BUCKETS = 1 << 16


def split_by_hash(df: DataFrame, key: str | Column = "id", train_fraction: float = 0.7,
                  seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: train when the keyed hash is below ``train_fraction``, else test."""
    u = keyed_unit_hash(str(seed), key)
    return df.withColumn(
        "split", F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def sample_by_hash(df: DataFrame, key: str = "id", fraction: float = 0.1,
                   seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Rows whose keyed hash is below ``fraction``: a repeatable sample of about that share."""
    return df.where(keyed_unit_hash(str(seed), key) < F.lit(fraction))


def rank_by_hash(df: DataFrame, u: Column, tie: str = "id", strata: list[str] | None = None,
                 buckets: int = 4096) -> DataFrame:
    """Adds ``_rank`` (0-based, in order of ``u`` then ``tie`` within ``strata``) and ``_total``.

    ``u`` must lie in [0, 1). See the module notes for the plan.
    """
    strata = list(strata or [])
    buckets = max(1, min(int(buckets), MAX_BUCKETS))
    keyed = df.withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets).cast("int"), F.lit(buckets - 1))
    )
    counts = keyed.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    by_stratum = Window.partitionBy(*strata)
    running = by_stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *strata,
        "_bucket",
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(by_stratum).alias("_total"),
    )
    within = Window.partitionBy(*strata, "_bucket").orderBy("_u", tie)
    ranked = keyed.join(F.broadcast(offsets), strata + ["_bucket"], "inner")
    return ranked.withColumn(
        "_rank", F.col("_offset") + F.row_number().over(within) - F.lit(1)
    ).drop("_bucket", "_offset", "_u")


def split_exact(df: DataFrame, key: str = "id", test_fraction: float = 0.3,
                seed: int | str = DEFAULT_SEED, buckets: int = 4096) -> DataFrame:
    """Adds ``split`` with exactly ``ceil(test_fraction * n)`` test rows, first in hash order."""
    ranked = rank_by_hash(df, keyed_unit_hash(str(seed), key), tie=key, buckets=buckets)
    # Decimal arithmetic keeps ceil exact: 0.3 * 10 is 3, not 3.0000000000000004.
    fraction = F.lit(str(test_fraction)).cast("decimal(20,10)")
    n_test = F.ceil(F.col("_total").cast("decimal(38,0)") * fraction)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank", "_total")


def assign_folds(df: DataFrame, key: str = "id", k: int = 5, seed: int | str = DEFAULT_SEED,
                 stratify: str | None = None, buckets: int = 4096) -> DataFrame:
    """Adds ``fold``: rank in fold-hash order modulo k, optionally within each stratum."""
    u = keyed_unit_hash(f"fold:{seed}", key)
    ranked = rank_by_hash(df, u, tie=key, strata=[stratify] if stratify else None, buckets=buckets)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_total")


def months_split(df: DataFrame, train_fraction: float = 0.7, seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Row-level split of month-grain rows by ``hash('<seed>:<id>:<month>')``.

    Exact repeats share a split; a null month is written as the text null.
    """
    month_text = F.coalesce(F.col("months_balance").cast("string"), F.lit("null"))
    key = F.concat(col_("id").cast("string"), F.lit(":"), month_text)
    return split_by_hash(df, key, train_fraction, seed)
