"""Per-applicant summaries of the monthly repayment history.

The history is the largest input and one applicant id can hold a large share
of it (bulk-loaded test accounts, feeds loaded twice). Every summary here is
built from aggregates that Spark computes partially on the map side (count,
sum, min, max, min of a struct), so a hot id collapses to a handful of rows
per map task before any shuffle, and no task ever holds an id's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlytics.functions.columns import RECENT_MONTH
from loanlytics.schemas import OVERDUE_CODES

ROWS_PER_TASK = 2_000_000


def month_sets(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, block, months): the distinct months of each group, 64 to a number, one bit each.

    A group of many months is then a row or two instead of a row per month, both
    in the memory of a task and in the shuffle. Month m is bit m mod 64 of block
    floor(m / 64); rows must have a month.
    """
    bit = F.expr("shiftleft(1L, CAST(months_balance & 63 AS INT))")
    return rows.groupBy(*keys, F.shiftright("months_balance", 6).alias("block")).agg(F.bit_or(bit).alias("months"))


def history_stats(credit: DataFrame, since: int = RECENT_MONTH) -> DataFrame:
    """One row per distinct id with every history aggregate the jobs use.

    Columns: id, n_rows, n_status_rows, modal_status, first_status, n_months,
    first_month, last_month, credit_history_length, recent_activity.

    * modal_status: the non-null status with most rows; ties go to the
      smallest code by code point.
    * first_status: the status of the newest non-null month, smallest
      non-null status within that month; rows with a null month only count
      when the id has no other rows.

    Two levels of plain hash aggregation: rows collapse to (id, status)
    cells (at most one per status code and id, map-side combined, so a hot
    id costs a few rows per task), then each id's cells are reduced. The
    mode is the cell with the largest count, ties to the smallest code:
    ``min`` of (-count, status). The distinct month count runs on sets of
    months and is joined by id only when a caller selects it; otherwise
    Catalyst prunes that branch.
    """
    mb = F.col("months_balance")
    st = F.col("status")
    newest_first = F.struct(
        mb.isNull().alias("no_month"),
        (-mb.cast("bigint")).alias("neg_month"),
        st.isNull().alias("no_status"),
        st.alias("status"),
    )
    cells = credit.groupBy("id", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(newest_first).alias("newest"),
        F.min(mb).alias("lo"),
        F.max(mb).alias("hi"),
        F.max(F.when(mb >= F.lit(since), 1).otherwise(0)).alias("recent"),
    )
    per_id = cells.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(st.isNotNull(), F.col("n")).otherwise(0)).alias("n_status_rows"),
        F.min(F.when(st.isNotNull(), F.struct((-F.col("n")).alias("neg_n"), st.alias("status")))).alias("_mode"),
        F.min("newest").alias("_newest"),
        F.min("lo").alias("first_month"),
        F.max("hi").alias("last_month"),
        F.max("recent").alias("recent_activity"),
    )
    months = month_sets(credit.where(mb.isNotNull()), "id").groupBy("id").agg(
        F.sum(F.bit_count("months")).alias("n_months"))
    joined = per_id.join(months, "id", "left")
    return joined.select(
        "id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_status_rows").cast("bigint").alias("n_status_rows"),
        F.col("_mode.status").alias("modal_status"),
        F.col("_newest.status").alias("first_status"),
        F.coalesce(F.col("n_months"), F.lit(0)).cast("bigint").alias("n_months"),
        "first_month",
        "last_month",
        (F.col("last_month") - F.col("first_month")).cast("int").alias("credit_history_length"),
        F.col("recent_activity").cast("int").alias("recent_activity"),
    )


def modal_status(credit: DataFrame) -> DataFrame:
    """Most frequent status per id with at least one non-null status."""
    return (
        history_stats(credit)
        .where(F.col("n_status_rows") > 0)
        .select("id", "modal_status", F.col("n_status_rows").alias("n_rows"))
    )


def first_status(credit: DataFrame) -> DataFrame:
    """Status of each id's newest history month."""
    return history_stats(credit).select("id", "first_status")


def history_summary(credit: DataFrame, since: int = RECENT_MONTH) -> DataFrame:
    """Span, recency and counts of each id's history."""
    return history_stats(credit, since).select(
        "id",
        "n_rows",
        "n_months",
        "first_month",
        "last_month",
        "credit_history_length",
        "recent_activity",
    )


def status_value_counts(credit: DataFrame) -> DataFrame:
    """Rows per status code over the whole history, nulls left out, with their share."""
    counts = credit.where(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The aggregated table has one row per distinct code, so the total is a
    # window over a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("status", "n", (F.col("n") / total).alias("share"))


def status_counts_by_month(credit: DataFrame) -> DataFrame:
    """Status mix per month offset, with each status's share of its month."""
    counts = (
        credit.where(F.col("months_balance").isNotNull() & F.col("status").isNotNull())
        .groupBy("months_balance", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_month = Window.partitionBy("months_balance")
    return counts.select(
        "months_balance", "status", "n", (F.col("n") / F.sum("n").over(per_month)).alias("share")
    )


def status_roll_rates(credit: DataFrame) -> DataFrame:
    """Moves between neighbouring months: (from_status, to_status, n, share of all moves from there).

    An id has one status a month, the smallest of several. Each status of an id
    has the set of its months, from which those of smaller codes are taken out.
    Moved on by a month, a set meets the sets that hold the month after; gaps
    are never bridged. An id has at most 65 such sets per 64 months, however
    many rows it has.
    """
    held = month_sets(credit.where(F.col("months_balance").isNotNull() & F.col("status").isNotNull()), "id", "status")
    smaller = Window.partitionBy("id", "block").orderBy("status").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("months").over(smaller), F.lit(0).cast("bigint"))
    own = held.select("id", "block", "status", F.col("months").bitwiseAND(F.bitwise_not(taken)).alias("months"))
    ends = own.select("id", "status", F.explode(F.array(
        F.struct("block", F.col("months").alias("now"), F.shiftleft("months", 1).alias("next")),
        F.struct((F.col("block") + 1).alias("block"), F.lit(0).cast("bigint").alias("now"),
                 F.shiftrightunsigned("months", 63).alias("next")),
    )).alias("e")).select("id", "status", "e.*").where((F.col("now") != 0) | (F.col("next") != 0))
    sets = ends.groupBy("id", "block").agg(F.collect_list(F.struct("status", "now", "next")).alias("sets"))
    pairs = sets.select("sets", F.explode("sets").alias("a")).select("a", F.explode("sets").alias("b"))
    moves = pairs.select(F.col("a.status").alias("from_status"), F.col("b.status").alias("to_status"),
                         F.bit_count(F.col("a.next").bitwiseAND(F.col("b.now"))).alias("n")).where(F.col("n") > 0)
    counts = moves.groupBy("from_status", "to_status").agg(F.sum("n").alias("n"))
    all_from = F.sum("n").over(Window.partitionBy("from_status"))
    return counts.select("from_status", "to_status", "n", (F.col("n") / all_from).alias("share"))


def vintage_overdue_rates(credit: DataFrame, bands: int = 6) -> DataFrame:
    """Vintage curves: who of those that started in a month was overdue by each month since.

    Columns: first_month, months_since_start, band, n_ids (with a history that
    long), n_reached (of these, with a status from ``band`` up by then) and
    share_reached. An id gives its span and the first month in which it reached
    each band, nothing per month. Equal ones are counted before the months are
    laid out, so that step grows with the lengths of histories, not with ids.
    """
    dated = credit.where(F.col("months_balance").isNotNull())
    severity = F.when(F.col("status").isin(*OVERDUE_CODES), F.col("status").try_cast("int"))
    cells = dated.groupBy("id", severity.alias("severity")).agg(
        F.min("months_balance").alias("lo"), F.max("months_balance").alias("hi"))
    first_at = [F.min(F.when(F.col("severity") >= band, F.col("lo"))).alias(f"b{band}") for band in range(bands)]
    per_id = cells.groupBy("id").agg(F.min("lo").alias("first_month"), F.max("hi").alias("last_month"), *first_at)
    spans = per_id.select(
        "first_month", (F.col("last_month") - F.col("first_month")).alias("span"),
        F.posexplode(F.array(*[F.col(f"b{band}") - F.col("first_month") for band in range(bands)])).alias("band", "at"))
    counted = spans.groupBy("first_month", "band", "span", "at").agg(F.count(F.lit(1)).alias("n"))
    # a vintage has at most (months + 1)^2 / 2 such counts a band, whatever its number of ids
    by_month = counted.select("first_month", "band", "n", "at", F.explode(F.sequence(F.lit(0), "span")).alias("months_since_start"))
    return by_month.groupBy("first_month", "months_since_start", "band").agg(
        F.sum("n").alias("n_ids"),
        F.sum(F.when(F.col("at") <= F.col("months_since_start"), F.col("n")).otherwise(0)).alias("n_reached"),
    ).withColumn("share_reached", F.col("n_reached") / F.col("n_ids"))


def history_snapshots(credit: DataFrame, cut_offs: list[int], outcome_months: int = 12) -> DataFrame:
    """What each id's history shows at several cut-off months, from one pass over it.

    One row per id and cut-off with a known month: ``credit_history_length``
    and ``recent_activity`` (a month in the last five) come from months up to
    the cut-off alone, ``next_status`` is the most frequent status of the
    ``outcome_months`` after it, ties to the smallest code.
    """
    month = F.col("months_balance")
    cells = credit.where(month.isNotNull()).groupBy("id", "status").agg(*[
        column for i, at in enumerate(cut_offs) for column in (
            F.min(F.when(month <= at, month)).alias(f"lo{i}"), F.max(F.when(month <= at, month)).alias(f"hi{i}"),
            F.count_if((month > at) & (month <= at + outcome_months)).alias(f"n{i}"))])
    snapshots = F.explode(F.array(*[F.struct(
        F.lit(at).alias("cut_off"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"), F.col(f"n{i}").alias("n"))
        for i, at in enumerate(cut_offs)])).alias("s")
    voted = F.when((F.col("n") > 0) & F.col("status").isNotNull(), F.struct((-F.col("n")).alias("votes"), "status"))
    per_id = cells.select("id", "status", snapshots).select("id", "status", "s.*").groupBy("id", "cut_off").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.min(voted).alias("mode"))
    return per_id.where(F.col("lo").isNotNull()).select(
        "id", "cut_off", (F.col("hi") - F.col("lo")).alias("credit_history_length"),
        (F.col("hi") >= F.col("cut_off") + RECENT_MONTH).cast("int").alias("recent_activity"),
        F.col("mode.status").alias("next_status"))


def settled_months(loads: DataFrame) -> DataFrame:
    """(id, months_balance, status, n_statuses): each month's status by its last load, ties to the smallest code.

    ``n_statuses`` counts the distinct codes that the month has had. Rows
    without a month or status settle nothing.

    Few rows of a month repeat, so collapsing them where they are read would
    hold nearly all rows of a file. They are dealt by id and month instead, to
    tasks whose number grows with the rows. The settled months of an id then
    come together, for the summaries by id that follow.
    """
    tasks = max(loads.sparkSession.sparkContext.defaultParallelism, -(-loads.count() // ROWS_PER_TASK))
    usable = loads.where(F.col("months_balance").isNotNull() & F.col("status").isNotNull()).repartition(
        tasks, "id", "months_balance")
    cells = usable.groupBy("id", "months_balance", "status").agg(F.max(F.unix_micros("loaded_at")).alias("loaded"))
    last = F.min(F.struct((-F.col("loaded")).alias("newest"), "status"))
    return cells.groupBy("id", "months_balance").agg(last.alias("last"), F.count(F.lit(1)).alias("n_statuses")).select(
        "id", "months_balance", "last.status", "n_statuses").repartition(tasks, "id")


def most_frequent_status(rows: DataFrame) -> DataFrame:
    """(id, status) with most rows of each id, ties to the smallest code; null statuses have no vote."""
    counts = rows.where(F.col("status").isNotNull()).groupBy("id", "status").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("id").agg(F.min(F.struct((-F.col("n")).alias("votes"), "status")).alias("mode")).select(
        "id", "mode.status")
