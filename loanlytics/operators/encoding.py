"""Category codes, one-hot encodings, polynomial terms and feature scaling.

Vocabularies are fitted with one distributed aggregate and stay tables: codes
are joined to the rows. Only where values become columns of their own does the
vocabulary reach the driver, which then checks it against ``MAX_CATEGORIES``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlytics.operators.order import numbered

MAX_CATEGORIES = 10_000


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column_name, non-null value), values compared exactly."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def fit_category_codes(df: DataFrame, columns: list[str], order: str = "frequency") -> DataFrame:
    """Integer codes per column value: by descending frequency (ties by value) or alphabetically.

    Distinct values are numbered by ranges of the order, so a column may have any number of them.
    """
    orders = {"frequency": [F.col("n").desc(), F.col("value")], "alphabet": [F.col("value")]}
    if order not in orders:
        raise ValueError(f"unknown order {order!r}")
    return numbered(category_counts(df, columns), "column_name", orders[order], "code").select(
        "column_name", "value", "n", "code")


def with_codes(df: DataFrame, codes: DataFrame, columns: list[str], suffix: str = "_code") -> DataFrame:
    """Adds the fitted code of each column's value, null for null or unseen ones.

    Codes are joined, not held by the driver: Spark broadcasts them where they are small.
    """
    for c in columns:
        values = codes.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("code").alias(f"{c}{suffix}"))
        df = df.join(values, df[c].cast("string") == F.col("_value"), "left").drop("_value")
    return df


def collect_vocabulary(codes: DataFrame, max_values: int = MAX_CATEGORIES) -> dict[str, list[str]]:
    """Values of each column in code order; fails if a column is not categorical in size.

    One job: at most ``max_values + 1`` codes per column are brought to the
    driver, enough to tell an oversized column without collecting it.
    """
    rows = codes.where(F.col("code") <= max_values).select("column_name", "value", "code").collect()
    vocab: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        vocab.setdefault(row["column_name"], []).append((row["code"], row["value"]))
    for name, entries in vocab.items():
        if len(entries) > max_values:
            raise ValueError(f"column {name} has more than {max_values} distinct values")
    return {name: [v for _, v in sorted(entries)] for name, entries in vocab.items()}


def code_of(column: str | Column, values: list[str]) -> Column:
    """Code of a value from a fitted vocabulary; null for null or unseen values."""
    c = F.col(column) if isinstance(column, str) else column
    if not values:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
    return F.try_element_at(mapping, c.cast("string")).cast("int")


def one_hot_array(code: Column, size: int, drop_last: bool = True) -> Column:
    """Dense 0/1 array with 1.0 at ``code``; width size-1 when dropping the last category."""
    width = size - 1 if drop_last else size
    zeros = F.array_repeat(F.lit(0.0), F.lit(max(width, 0)))
    hot = F.transform(zeros, lambda _x, i: F.when(i == code, F.lit(1.0)).otherwise(F.lit(0.0)))
    return F.when(code.isNull(), F.lit(None).cast("array<double>")).otherwise(hot)


def column_name_for(prefix: str, value: str) -> str:
    """A safe column name ``<prefix>_<value>``: runs of other characters become one underscore."""
    return f"{prefix}_{re.sub(r'[^0-9A-Za-z]+', '_', value).strip('_')}"


def one_hot_columns(column: str, values: list[str], taken: set[str] | None = None) -> list[Column]:
    """One 0/1 double column per vocabulary value, named ``<column>_<value>``.

    Names are sanitised; a clash (two values that sanitise alike) gets a
    numeric suffix so no column is silently overwritten. Names that differ only
    in letter case clash too, as Spark takes them for the same column.
    """
    taken = taken if taken is not None else set()
    taken.update([name.lower() for name in taken])
    out = []
    for v in values:
        name = base = column_name_for(column, v)
        k = 2
        while name.lower() in taken:
            name = f"{base}_{k}"
            k += 1
        taken.add(name.lower())
        out.append((F.col(column) == F.lit(v)).cast("double").alias(name))
    return out


def polynomial_terms(columns: list[str], names: list[str]) -> list[Column]:
    """Degree-2 products a*b for every pair with a at or before b, named ``<a>_<b>``."""
    out = []
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            term = F.col(columns[i]).cast("double") * F.col(columns[j]).cast("double")
            out.append(term.alias(f"{names[i]}_{names[j]}"))
    return out


def strip_prefixes(df: DataFrame, separator: str = "__") -> DataFrame:
    """Renames columns by removing everything up to the first ``separator``.

    Raises when two columns would end up with the same name.
    """
    new = [c.split(separator, 1)[1] if separator in c else c for c in df.columns]
    folded = [n.lower() for n in new]
    if len(set(folded)) != len(new):
        dup = sorted({n for n in new if folded.count(n.lower()) > 1})
        raise ValueError(f"stripping prefixes makes duplicate columns: {dup}")
    return df.toDF(*new)


def fit_population_stats(train: DataFrame, columns: list[str]) -> DataFrame:
    """One row of per-column mean and population deviation (divisor n) over ``train``."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c)).alias(f"_mean_{c}"), F.stddev_pop(F.col(c)).alias(f"_std_{c}")]
    return train.agg(*aggs)


def apply_population_z(df: DataFrame, stats: DataFrame, columns: list[str],
                       keep: list[str], as_array: str | None = None) -> DataFrame:
    """z = (x - mean) / deviation with divisor 1 where the deviation is 0 or undefined.

    ``stats`` is a single row, broadcast to every partition.
    """
    z = []
    for c in columns:
        std = F.col(f"_std_{c}")
        div = F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std)
        z.append(((F.col(c) - F.col(f"_mean_{c}")) / div).alias(c))
    joined = df.crossJoin(F.broadcast(stats))
    if as_array:
        return joined.select(*keep, F.array(*z).alias(as_array))
    return joined.select(*keep, *z)


def fit_sample_std(train: DataFrame, columns: list[str]) -> DataFrame:
    """Long table of n and sample standard deviation (divisor n-1) per feature, with the factor.

    factor = 1 / std, or 0 where the deviation is 0 or undefined, which is how
    a scaler without centring maps constant features.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(F.col(c)).alias(f"_s{i}") for i, c in enumerate(columns)]
    one = train.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(f"_s{i}").alias("std"))
            for i, c in enumerate(columns)]
    long = one.select("_n", F.explode(F.array(*rows)).alias("r"))
    std = F.col("r.std")
    return long.select(
        "r.feature",
        F.col("r.position").cast("int").alias("position"),
        F.col("_n").alias("n"),
        std.alias("std"),
        F.when(std.isNull() | (std == 0) | F.isnan(std), F.lit(0.0)).otherwise(F.lit(1.0) / std).alias("factor"),
    )
