"""Links texts whose sets of word n-grams are nearly equal, and groups them.

Two sets of Jaccard similarity t or more must share a token among the first
(1 - t) n + 1 of each, whatever order the tokens are put in. Candidates must
do so under three global orders: rare tokens first, ascending and descending
hash. The first, by counts over all texts, generates the candidates; the other
two are tested before the sets are compared in full.

Equal sets are one item throughout, so copies cost nothing beyond their row.
Near copies come in groups too large for all their pairs. Texts that share a
token are therefore first compared with a few leaders each, links are joined
to components, and only pairs of different components remain to be compared.
Every one of those is, so no link that would join two groups is missed.

Defined results: a text of fewer words than an n-gram has one shingle, all of
its words; a null text or one without words has none and stands alone; repeated
rows are equal sets; a row without id takes part, but never names a group; an
empty table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus, stored
from loanlytics.llm.words import ascii_lower, shingle_hashes, white_space_words
from loanlytics.sources.workspace import shared_root

# Words of an n-gram, and the least similarity of linked texts, unless the caller says otherwise.
SHINGLE_WORDS = 4
PERCENT = 85

# Token counts are kept by hash in this many cells: the order needs to be the
# same for all texts and to put frequent tokens last, not to be exact.
CELLS = 1 << 18

# Ids of texts to compare are kept by hash in this many bits, to skip the rest.
ID_CELLS = 1 << 20

# Leaders are tried while more pairs than this for each text are left.
PAIRS_PER_TEXT = 4

# They are tried again only if the last attempt left at most this share of the pairs before it.
WORTH_ANOTHER = 0.3


def ngram_hashes(docs: DataFrame, text: str, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of a text's word n-grams, repeated ones included."""
    return shingle_hashes(white_space_words(ascii_lower(docs[text])), words)


def ngram_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, set_id, n, shingles): sorted distinct shingle hashes; equal sets have equal ``set_id``."""
    shingles = F.sort_array(F.array_distinct(ngram_hashes(docs, text, words)))
    sets = docs.select(docs[doc_id].alias("doc_id"), shingles.alias("shingles"))
    return sets.select("doc_id", F.xxhash64("shingles").alias("set_id"), F.size("shingles").alias("n"), "shingles")


def _has_words(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")


def prefix_length(n: Column, percent: int = PERCENT) -> Column:
    """How many first tokens of a set can't all be missing from a similar one."""
    return n - F.ceil(n * percent / 100).cast("int") + 1


def _cell_lookup(spark: SparkSession, table: np.ndarray, kind: str) -> Callable[[Column], Column]:
    """Function from a cell number to its value; ``table`` has a fixed size."""
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf(kind)
    def value(cells: pd.Series) -> pd.Series:
        return pd.Series(shared.value[cells.to_numpy()])

    return value


def token_prefixes(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """(doc_id, set_id, n, prefix): each set's rarest tokens, rarest first."""
    cells = docs.select(F.explode(ngram_hashes(docs, text, words)).alias("token")).groupBy(
        F.pmod("token", F.lit(CELLS)).alias("cell")).count().toPandas()
    counts = np.zeros(CELLS, dtype=np.int64)
    counts[cells["cell"].to_numpy(dtype=np.int64)] = cells["count"]
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    sets = ngram_sets(docs.where(_has_words(docs[text])), doc_id, text, words)

    @F.pandas_udf("array<bigint>")
    def rarest(shingles: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([s[np.lexsort((s, shared.value[s % CELLS]))[:k]] for s, k in zip(shingles, lengths)],
                         dtype=object)

    return sets.select("doc_id", "set_id", "n", rarest("shingles", prefix_length(F.col("n"), percent)).alias("prefix"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of the nodes of (a, b): the smallest node that each can reach.

    Alternates two steps that tie nodes to their smallest neighbour until
    every component is a star, which takes few rounds whatever its shape.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = large.join(smallest(large), "a")
        edges = small.select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a != b")
        edges = edges.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _similar(pairs: DataFrame, docs: DataFrame, representatives: DataFrame, doc_id: str, text: str,
             words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of set ids that are similar, by their whole sets."""
    spark = docs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    cells = wanted.join(representatives, "set_id").select("cell").distinct().toPandas()["cell"]
    marked = np.zeros(ID_CELLS, dtype=bool)
    marked[cells.to_numpy(dtype=np.int64)] = True
    is_wanted = _cell_lookup(spark, marked, "boolean")
    sets = ngram_sets(docs.where(is_wanted(_id_cell(docs[doc_id]))), doc_id, text, words)
    sets = sets.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]).select("set_id", "n", "shingles")
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))

    def first(shingles: str, n: str) -> Column:
        return F.slice(shingles, F.lit(1), prefix_length(F.col(n), percent))

    def last(shingles: str, n: str) -> Column:
        length = prefix_length(F.col(n), percent)
        return F.slice(shingles, F.col(n) - length + 1, length)

    shared = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(F.arrays_overlap(first("s_a", "n_a"), first("s_b", "n_b")))
            .where(F.arrays_overlap(last("s_a", "n_a"), last("s_b", "n_b")))
            .where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def _id_cell(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(ID_CELLS))


def _sizes_allow(n_a: str, n_b: str, percent: int) -> Column:
    return 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row; linked texts have the same component.

    Texts are linked whose sets of ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` in a hundred.
    """
    shared_root(docs.sparkSession)
    prefixes = stored(token_prefixes(docs, doc_id, text, words, percent))
    representatives = prefixes.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select(
        "set_id", _id_cell(F.col("doc_id")).alias("cell"))
    distinct = stored(prefixes.dropDuplicates(["set_id"]))  # copies add nothing to the lists of tokens
    tokens = distinct.select("set_id", "n", F.posexplode("prefix").alias("at", "token"))
    in_several = tokens.groupBy("token").agg(
        F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("rows")).where(
        "low < high").select("token", "rows")
    tokens = tokens.join(in_several, "token")
    tokens = stored(tokens.join(tokens.groupBy("set_id").agg(F.sum("rows").alias("support")), "set_id").drop("rows"))

    n_sets = prefixes.agg(F.approx_count_distinct("set_id")).first()[0]
    grouped = tokens.withColumn("component", F.col("set_id"))
    edges, components, left, attempt = None, None, _pairs_left(grouped), 0
    while left:
        exhaustive = left <= PAIRS_PER_TEXT * n_sets
        pairs = _all_pairs(grouped, percent) if exhaustive else _leader_pairs(grouped, attempt, percent)
        links = stored(_similar(stored(pairs), docs, representatives, doc_id, text, words, percent))
        edges = links if edges is None else edges.union(links)
        components = connected_components(edges)
        if exhaustive:
            break
        grouped = stored(_with_components(tokens, components))
        before, left, attempt = left, _pairs_left(grouped), attempt + 1
        if left > before * WORTH_ANOTHER:
            # the texts that leaders could link are linked: the rest is compared pair by pair
            pairs = stored(_all_pairs(grouped, percent))
            links = stored(_similar(pairs, docs, representatives, doc_id, text, words, percent))
            components = connected_components(edges.union(links))
            break
    return _name_groups(docs, prefixes, components, doc_id, text)


def _with_components(tokens: DataFrame, components: DataFrame) -> DataFrame:
    return tokens.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def _pairs_left(grouped: DataFrame) -> int:
    """Pairs of sets that share a prefix token but no component, counted at each such token."""
    cells = grouped.groupBy("token", "component").count()
    totals = cells.groupBy("token").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("own"))
    return int(totals.agg(F.sum((F.col("n").cast("double") * F.col("n") - F.col("own")) / 2)).first()[0] or 0)


def _leader_pairs(grouped: DataFrame, attempt: int, percent: int) -> DataFrame:
    """Each set with the leaders of its tokens.

    One leader is the set whose prefix others share most: the text that near
    copies were made from is closer to each of them than they are to each
    other. The second one is another with every attempt.
    """
    def first(rank: Column) -> Column:
        return F.min(F.struct(rank.alias("rank"), F.xxhash64("set_id").alias("tie"), "set_id", "n", "component"))

    leaders = grouped.groupBy("token").agg(F.array(
        first(-F.col("support")), first(F.xxhash64("component", "set_id", F.lit(attempt)))).alias("leaders"))
    return grouped.join(leaders, "token").select("set_id", "n", "component", F.explode("leaders").alias("l")).where(
        (F.col("component") != F.col("l.component")) & _sizes_allow("n", "l.n", percent)
    ).select(F.least("set_id", "l.set_id").alias("a"), F.greatest("set_id", "l.set_id").alias("b")).distinct()


def _all_pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components at a token that can be the first they share."""
    a = grouped.select("token", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"),
                       F.col("component").alias("c_a"))
    b = grouped.select("token", F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"),
                       F.col("component").alias("c_b"))
    most_shared = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    return a.join(b, "token").where(
        (F.col("a") < F.col("b")) & (F.col("c_a") != F.col("c_b")) & _sizes_allow("n_a", "n_b", percent)
        & ((100 + percent) * most_shared >= percent * (F.col("n_a") + F.col("n_b")))).select("a", "b").distinct()


def _name_groups(docs: DataFrame, prefixes: DataFrame, components: DataFrame | None, doc_id: str, text: str) -> DataFrame:
    """Every row's component, named by its smallest document id."""
    members = prefixes.select("doc_id", "set_id", "n")
    if components is None:
        grouped = members.withColumn("component", F.col("set_id"))
    else:
        grouped = _with_components(members, components)
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select(
        F.col("doc_id").alias(doc_id), F.col("n").cast("bigint").alias("n_shingles"), "component_id")
    wordless = docs.where(~_has_words(docs[text]))
    return named.union(wordless.select(docs[doc_id], F.lit(0).cast("bigint"), docs[doc_id]))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies that it is in."""
    return link_similar(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
