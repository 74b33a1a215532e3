"""Quality rules whose cutoffs carry a guarantee on labelled documents.

Each rule rejects documents in which some measure is high. Where "high" begins
is learned from documents labelled good: within each stratum (a band of text
length), the cutoff is the lowest one at which an exact binomial bound still
shows that the rule rejects at most its share of good documents. Cutoffs are
tested from the highest down and the search ends at the first that fails, so
trying many costs nothing; the error probability is divided by the number of
rules and strata (Bonferroni), so the guarantee holds for all of them together.
Too few labels in a stratum certify no cutoff, and the rule rejects nothing there.

Defined results: a null text has no words, which fails the base rules;
documents without labels are judged but teach nothing; a label row counts once
for each document row with its id; an empty table gives an empty result. Other
columns of the input play no part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus, stored
from loanlytics.llm.words import WHITE_SPACE, bind, positions, white_space_words
from loanlytics.sources.workspace import shared_root

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"

# Good documents that all rules together may reject in a stratum, and the
# probability that any cutoff breaks this.
FALSE_REJECTION = 0.05
ERROR = 0.05

# Measures run from 0 to 1 and are compared on this grid.
STEPS = 1000

# Strata: texts of fewer words than each of these, and the rest.
LENGTH_BANDS = (200, 1000)

RULES = ("symbols", "repeats", "duplicate_lines", "exclamations")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds at least twice.

    Sorting the windows by hash puts equal ones side by side, so the work is
    that of one sort however often a window comes back.
    """
    windows = bind(words, lambda w: F.array_sort(F.transform(positions(F.size(w) - 2), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))))
    starts = bind(windows, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"])),
        lambda x: x["at"])))
    # a window adds the words up to the next one's start, three at most
    return bind(starts, lambda a: F.aggregate(
        positions(F.size(a)), F.lit(0),
        lambda total, i: total + F.least(F.lit(3), F.coalesce(F.get(a, i + 1) - F.get(a, i), F.lit(3)))))


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules are made of."""
    filled = F.coalesce(text, F.lit(""))
    words = white_space_words(text)
    lines = F.filter(F.split(filled, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def without(characters: str) -> Column:
        return F.length(filled) - F.length(F.translate(filled, characters, ""))

    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(filled, WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        without(SYMBOLS).cast("bigint").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"),
        without("!").cast("bigint").alias("n_exclamations"),
        F.size(lines).cast("bigint").alias("n_lines"))


def _share(part: str, whole: str) -> Column:
    """A measure on the grid 0 .. STEPS."""
    return F.coalesce(F.floor(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0)).cast("int")


def rule_measures() -> dict[str, Column]:
    """What each rule compares with its cutoff, from the columns of ``text_measures``."""
    return dict(zip(RULES, (
        _share("n_symbols", "word_chars"), _share("n_repeat_words", "n_words"),
        _share("n_dup_lines", "n_lines"), _share("n_exclamations", "word_chars"))))


def stratum() -> Column:
    """Number of the length band that a text falls into."""
    return sum(((F.col("n_words") >= limit).cast("int") for limit in LENGTH_BANDS), F.lit(0))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials, for k below the mean."""
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def most_rejected(n: int, p: float, error: float) -> int:
    """The most rejections among ``n`` good documents that still prove a rate of at most ``p``; -1: none do."""
    low, high = -1, int(n * p)
    while low < high:
        middle = (low + high + 1) // 2
        if binomial_tail(middle, n, p) <= error:
            low = middle
        else:
            high = middle - 1
    return low


def certified_cutoffs(good: DataFrame) -> dict[tuple[str, int], int]:
    """Cutoff by (rule, stratum): a document is rejected if its measure is above it.

    ``good`` has the columns of ``text_measures``. What comes back from Spark
    is a histogram of at most rules x strata x (STEPS + 1) rows.
    """
    values = F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("value"))
                       for rule, value in rule_measures().items()])
    counted = (good.select(stratum().alias("stratum"), F.explode(values).alias("m"))
               .groupBy("m.rule", "stratum", "m.value").count().collect())
    histograms: dict[tuple[str, int], dict[int, int]] = {}
    for row in counted:
        histograms.setdefault((row["rule"], row["stratum"]), {})[row["value"]] = row["count"]
    share, error = FALSE_REJECTION / len(RULES), ERROR / (len(RULES) * (len(LENGTH_BANDS) + 1))
    cutoffs = {}
    for key, histogram in histograms.items():
        allowed = most_rejected(sum(histogram.values()), share, error)
        if allowed < 0:
            continue
        above, cutoff = 0, max(histogram)
        for value in sorted(histogram, reverse=True):
            cutoff = value
            above += histogram[value]
            if above > allowed:
                break
        cutoffs[key] = cutoff
    return cutoffs


def passes_rules(cutoffs: dict[tuple[str, int], int]) -> Column:
    """Whether no rule's measure is above its cutoff, from the columns of ``text_measures``."""
    rejected = F.lit(False)
    for (rule, band), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((stratum() == band) & (rule_measures()[rule] > cutoff))
    return ~rejected


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and the final verdict."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    shared_root(spark)
    # texts are measured once, and only their few numbers meet the labels
    measured = stored(docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*"))
    cutoffs = certified_cutoffs(measured.join(labels, "doc_id"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes_rules(cutoffs)).alias("kept"))
