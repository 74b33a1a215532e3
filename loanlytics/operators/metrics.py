"""Classifier metrics computed on executors and returned as DataFrames.

Nothing collects predictions to the driver. Counts are aggregates; the exact
ROC area is a rank-sum over distinct scores whose running negative counts are
computed per score slice plus broadcast slice offsets (see
``loanlytics.operators.sampling`` for the same plan on ranks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stand_in_scores(modelling: DataFrame) -> DataFrame:
    """A fixed scoring rule on income: score, and prediction at 0.5. Used to check metrics."""
    score = F.least(F.lit(1.0), F.round(F.col("amt_income_total") / F.lit(300000.0), 2))
    return modelling.select(
        "id",
        "label",
        score.alias("score"),
        F.when(score >= F.lit(0.5), 1).otherwise(0).cast("int").alias("prediction"),
    )


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     group_by: list[str] | None = None) -> DataFrame:
    """Rows per (label, prediction) over {0, 1} x {0, 1}, empty cells included."""
    group_by = list(group_by or [])
    counts = scored.groupBy(*group_by, F.col(label).cast("int").alias("label"),
                            F.col(prediction).cast("int").alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))
    cells = scored.sparkSession.range(4).select(
        (F.col("id") / 2).cast("int").alias("label"), (F.col("id") % 2).cast("int").alias("prediction")
    )
    if group_by:
        groups = counts.select(*group_by).distinct()
        cells = groups.crossJoin(F.broadcast(cells))
    return (
        cells.join(counts, group_by + ["label", "prediction"], "left")
        .select(*group_by, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def confusion_wide(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   group_by: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp in one row (per group), class 1 positive."""
    group_by = list(group_by or [])
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return scored.groupBy(*group_by).agg(
        cnt((y == 0) & (p == 0)).alias("tn"),
        cnt((y == 0) & (p == 1)).alias("fp"),
        cnt((y == 1) & (p == 0)).alias("fn"),
        cnt((y == 1) & (p == 1)).alias("tp"),
    )


def hard_metrics(wide: DataFrame) -> DataFrame:
    """Adds accuracy and the hard-label ROC area ((TPR + TNR) / 2) to confusion counts."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    tpr = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    return wide.withColumn("accuracy", F.try_divide(F.col("tn") + F.col("tp"), n).cast("double")).withColumn(
        "auc_hard", ((tpr + tnr) / F.lit(2.0)).cast("double")
    )


def class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    w = confusion_wide(scored, label, prediction)

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    per_class = {
        "0": (ratio(tn, tn + fn), ratio(tn, tn + fp), tn + fp),
        "1": (ratio(tp, tp + fp), ratio(tp, tp + fn), tp + fn),
    }

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    rows = []
    for name, (p, r, s) in per_class.items():
        rows.append(F.struct(F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"),
                             f1(p, r).alias("f1"), s.cast("bigint").alias("support")))
    (p0, r0, s0), (p1, r1, s1) = per_class["0"], per_class["1"]
    f0, f1_ = f1(p0, r0), f1(p1, r1)
    acc = ratio(tn + tp, total)
    rows.append(F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"),
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("row"), ((p0 + p1) / 2).alias("precision"),
                         ((r0 + r1) / 2).alias("recall"), ((f0 + f1_) / 2).alias("f1"),
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row"), ratio(p0 * s0 + p1 * s1, total).alias("precision"),
                         ratio(r0 * s0 + r1 * s1, total).alias("recall"),
                         ratio(f0 * s0 + f1_ * s1, total).alias("f1"), total.cast("bigint").alias("support")))
    return w.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.row",
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        "r.support",
    )


def roc_auc_score(scored: DataFrame, score: str = "score", label: str = "label",
                  group_by: list[str] | None = None, slices: int = 1 << 14) -> DataFrame:
    """Exact ROC area of a score in [0, 1]: P(score of a positive > score of a negative), ties half.

    Rows are first reduced to one row per distinct (group, score) with their
    positive and negative counts. Negatives below each score are the running
    count over the score slice (a window inside one slice) plus the negatives
    of all lower slices (a small table, broadcast). Returns group columns,
    n_pos, n_neg and auc (null when a class is missing).
    """
    group_by = list(group_by or [])
    y = F.col(label)
    per_score = scored.where(y.isin(0, 1) & F.col(score).isNotNull()).groupBy(
        *group_by, F.col(score).cast("double").alias("_s")
    ).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
        F.sum(F.when(y == 0, 1).otherwise(0)).cast("bigint").alias("_neg"),
    )
    sliced = per_score.withColumn(
        "_slice", F.least(F.greatest(F.floor(F.col("_s") * slices).cast("int"), F.lit(0)), F.lit(slices - 1))
    )
    slice_neg = sliced.groupBy(*group_by, "_slice").agg(F.sum("_neg").alias("_slice_neg"))
    below = Window.partitionBy(*group_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_neg.select(*group_by, "_slice",
                               F.coalesce(F.sum("_slice_neg").over(below), F.lit(0)).alias("_neg_before"))
    within = Window.partitionBy(*group_by, "_slice").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = sliced.join(F.broadcast(offsets), group_by + ["_slice"], "inner").withColumn(
        "_neg_lower", F.col("_neg_before") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    wins = F.col("_pos").cast("double") * (F.col("_neg_lower") + F.col("_neg") * F.lit(0.5))
    agg = ranked.groupBy(*group_by).agg(
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    return agg.select(
        *group_by, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
                   tolerance: float = 0.005, bins: int = 1 << 16) -> DataFrame:
    """ROC area from a fixed histogram of scores in [0, 1], with a proven error bound.

    Scores are counted in ``bins`` equal-width bins (one small aggregate, no
    sort of the rows). Pairs in different bins are ordered exactly; pairs
    that share a bin count one half, which is exact for equal scores, so the
    error is at most ``0.5 * sum(pos_b * neg_b) / (P * N)`` over bins whose
    scores are not all equal. That bound is returned as
    ``max_error``; bins are refined tenfold (on the same small histogram
    pass) until it is within ``tolerance``. Scores too close together for
    the finest bins get the exact area, with an error of 0.
    """
    y = F.col(label)
    base = scored.where(y.isin(0, 1) & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), y.alias("_y"))
    current = bins
    while True:
        hist = base.groupBy(
            F.least(F.greatest(F.floor(F.col("_s") * current).cast("long"), F.lit(0)), F.lit(current - 1)).alias("_b")
        ).agg(
            F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("double").alias("_pos"),
            F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).cast("double").alias("_neg"),
            (F.max("_s") > F.min("_s")).alias("_mixed"),
        )
        # The histogram holds at most ``current`` rows, so one ordered window is bounded.
        lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        acc = hist.withColumn("_neg_lower", F.coalesce(F.sum("_neg").over(lower), F.lit(0.0))).agg(
            F.sum("_pos").cast("bigint").alias("n_pos"),
            F.sum("_neg").cast("bigint").alias("n_neg"),
            F.sum(F.col("_pos") * (F.col("_neg_lower") + F.col("_neg") * 0.5)).alias("_wins"),
            F.sum(F.when(F.col("_mixed"), F.col("_pos") * F.col("_neg") * 0.5).otherwise(0.0)).alias("_tied"),
        )
        result = acc.select(
            "n_pos", "n_neg",
            F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                   F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
            F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                   F.col("_tied") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("max_error"),
        )
        row = result.first()
        if row is None or row["max_error"] is None or row["max_error"] <= tolerance:
            return result
        if current >= 1 << 24:
            return roc_auc_score(scored, score, label).withColumn("max_error", F.lit(0.0))
        current *= 10
