"""Groups near copies by one-permutation hashing with banded buckets.

Every shingle of a text is hashed once. The hashes are dealt into bins by
their leading bits, and each bin keeps its smallest: one pass gives a whole
sketch. An empty bin copies the first occupied bin of an order of its own, so
that two sketches still agree in each bin as often as their sets are similar.
Runs of bins are the bands, and texts with an equal band share a bucket. With
32 bands of 5 bins, texts at the least similarity of 0.8 miss each other in
about 3 of a million cases.

A bucket never gives all its pairs. Its members are compared with one hub, the
member that meets others most often, which makes a star. Linked texts become
one component. Two texts of one star that are not linked yet can only be similar
if they share shingles that their hub lacks, so these find the few pairs that
are left. Every link is confirmed on the full sets, and the stars lose none.

Defined results: a text with fewer words than a shingle has one shingle, all
its words; a null text or one without words has none and stands alone; repeated
rows and equal sets are one item; a row without id takes part, but never names
a group; an empty table gives an empty result. Other columns play no part.
Sets are told apart by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.ngram_join import connected_components
from loanlytics.llm.tables import read_corpus, stored
from loanlytics.sources.workspace import shared_root

SHINGLE_WORDS = 2
PERCENT = 80
BANDS = 32
BAND_BINS = 5
BINS = BANDS * BAND_BINS

# Sets whose shingles are needed are marked in a bitmap of this many bits, 8 MB at most.
MARKS = 1 << 26
BITMAP_BITS = 1 << 15


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _folded(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row of several columns, by their order."""
    total = np.zeros_like(columns[0])
    for column in columns:
        total = _mixed(total + column)
    return total


# For each bin, the order in which it looks for an occupied one.
_ORDERS = np.argsort(_mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's shingles; upper and lower case of A-Z are equal."""
    import xxhash

    tokens = text.lower().split() if text else []  # bytes split at ASCII white space alone
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if len(hashes) > words:
        hashes = _folded([hashes[i:len(hashes) - words + 1 + i] for i in range(words)])
    elif len(hashes):
        hashes = _folded([hashes[i:i + 1] for i in range(len(hashes))])
    return np.unique(hashes)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin, for a set that is not empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    occupied = np.zeros(BINS, dtype=bool)
    occupied[bins[first]] = True
    smallest = np.zeros(BINS, dtype=np.uint64)
    smallest[bins[first]] = shingles[first]
    empty = np.flatnonzero(~occupied)
    if len(empty):
        orders = _ORDERS[empty]
        smallest[empty] = smallest[orders[np.arange(len(empty)), occupied[orders].argmax(axis=1)]]
    return smallest


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band."""
    bands = sketch(shingles).reshape(BANDS, BAND_BINS)
    return _folded([np.arange(BANDS, dtype=np.uint64), *bands.T]).view(np.int64)


def _set_id(shingles: np.ndarray) -> int:
    import xxhash

    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n, set_id, bands) of every row; without words the last two are null."""
    @F.pandas_udf("n bigint, set_id bigint, bands array<bigint>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in texts]
        return pd.DataFrame({
            "n": [len(s) for s in sets],
            "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], dtype="Int64"),
            "bands": pd.Series([band_keys(s) if len(s) else None for s in sets], dtype=object)})

    return docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """(bucket, set_id, n, support) of buckets with several sets; ``support`` counts the sets met in all buckets."""
    rows = sketches.select("set_id", "n", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    members = stored(rows.join(shared.select("bucket"), "bucket").distinct())
    sizes = members.groupBy("bucket").count()
    support = members.join(sizes, "bucket").groupBy("set_id").agg(F.sum("count").alias("support"))
    return stored(members.join(support, "set_id"))


def _hubs(members: DataFrame) -> DataFrame:
    """(set_id, hub): the strongest hub in each set's buckets, unless that is the set itself."""
    strongest = F.max(F.struct("support", F.col("set_id").alias("hub"))).alias("h")
    stars = members.join(members.groupBy("bucket").agg(strongest).checkpoint(), "bucket")
    return stars.groupBy("set_id").agg(F.max("h").alias("h")).select("set_id", F.col("h.hub").alias("hub")).where("set_id != hub")


def _measured(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, hub, shared, extra, similar): what each set has in common with its hub, and what it has besides."""
    hubs = sets.select(F.col("set_id").alias("hub"), F.col("n").alias("n_hub"), F.col("shingles").alias("s_hub"))
    pairs = stars.join(sets, "set_id").join(hubs, "hub").withColumn("extra", F.array_except("shingles", "s_hub"))
    pairs = pairs.withColumn("shared", F.col("n") - F.size("extra"))
    return pairs.select("set_id", "hub", "shared", "extra", _enough("shared", F.col("n") + F.col("n_hub"), percent).alias("similar"))


def _enough(shared: str, sizes: Column, percent: int) -> Column:
    """Whether two sets with this sum of sizes are similar if they share so many shingles."""
    return (100 + percent) * F.col(shared) >= percent * sizes


def _stars(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each set measured against its hub, and the links (a, b) that were found.

    A set whose hub is similar to a stronger one moves on to that, so that a
    group of near copies has one hub, mostly the text they were made from.
    """
    stars = stored(_measured(stored(_hubs(members)), sets, percent))
    links = stars.where("similar").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
    while True:
        onward = stars.where("similar").select(F.col("set_id").alias("hub"), F.col("hub").alias("next"))
        moving = stars.select("set_id", "hub").join(onward, "hub").select("set_id", F.col("next").alias("hub")).checkpoint()
        if moving.isEmpty():
            return stars, links
        moved = _measured(moving, sets, percent).checkpoint()
        links = links.union(moved.where("similar").select(F.col("hub").alias("a"), F.col("set_id").alias("b")))
        stars = stars.join(moving, "set_id", "left_anti").union(moved).checkpoint()


def _pairs_left(members: DataFrame, stars: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that may still be similar.

    Two such sets of one hub are not both similar to it. What the lesser of
    them shares with the hub is then too little for the two, and they must
    share a shingle that the hub lacks. Only where that doesn't follow, for
    sets shorter than their hub, and for sets of different hubs, is a common
    bucket the sign to go by.
    """
    facts = members.select("set_id", "n").distinct().join(stars, "set_id", "left").join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "n", F.coalesce("component", "set_id").alias("component"), F.coalesce("hub", "set_id").alias("hub"),
        F.coalesce("shared", "n").alias("shared"), "extra").checkpoint()

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select(*keys, *[F.col(c).alias(f"{c}_{name}") for c in facts.drop("extra", *keys).columns])

    different = (F.col("component_a") != F.col("component_b")) & (
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    extra = facts.select("*", F.explode("extra").alias("token"))
    by_extra = side(extra, "a", "hub", "token").join(side(extra, "b", "hub", "token"), ["hub", "token"]).where(
        different & (F.col("set_id_a") < F.col("set_id_b")))

    placed = members.select("bucket", "set_id").join(facts.drop("extra"), "set_id")
    mixed = placed.groupBy("bucket").agg(F.min("hub").alias("low"), F.max("hub").alias("high")).where("low < high")
    mixed = placed.join(mixed.select("bucket"), "bucket")
    by_hub = side(mixed, "a", "bucket").join(side(mixed, "b", "bucket"), "bucket").where(
        different & (F.col("hub_a") < F.col("hub_b")))

    # the similar partner of a set has at least percent in a hundred of its shingles
    short = placed.where(100 * F.col("shared") >= percent * F.col("n"))
    unlinked = short.join(stars.where("similar").select("set_id"), "set_id", "left_anti").where("set_id != hub")
    by_size = side(unlinked, "a", "bucket").join(side(short, "b", "bucket"), "bucket").where(
        different & (F.col("hub_a") == F.col("hub_b")) & _enough("shared_a", F.col("n_a") + F.col("n_b"), percent)
        & _enough("shared_b", F.col("n_a") + F.col("n_b"), percent))
    pairs = by_extra.select("set_id_a", "set_id_b").union(by_hub.select("set_id_a", "set_id_b")).union(
        by_size.select("set_id_a", "set_id_b"))
    return pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()


def _marks(set_ids: DataFrame) -> dict[int, np.ndarray]:
    """Bitmaps in which the given sets are marked by hash; their total size has a fixed bound."""
    mark = F.pmod("set_id", F.lit(MARKS))
    rows = set_ids.groupBy(F.floor(mark / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg((mark % BITMAP_BITS).cast("bigint")).alias("bits")).collect()
    return {row["part"]: np.frombuffer(row["bits"], dtype=np.uint8) for row in rows}


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_id, n, shingles) of the wanted sets, each once."""
    marks = docs.sparkSession.sparkContext.broadcast(_marks(wanted))

    def is_marked(set_id: int) -> bool:
        part, bit = divmod(set_id % MARKS, BITMAP_BITS)
        bits = marks.value.get(part)
        return bits is not None and bool(bits[bit // 8] >> (bit % 8) & 1)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                set_id = _set_id(shingles)
                if len(shingles) and set_id not in seen and is_marked(set_id):
                    seen.add(set_id)
                    rows.append((set_id, len(shingles), shingles.view(np.int64)))
            yield pd.DataFrame(rows, columns=["set_id", "n", "shingles"])

    found = docs.select("text").mapInPandas(sets, "set_id bigint, n bigint, shingles array<bigint>")
    return found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def _links(docs: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the sets that are linked with others."""
    members = _bucket_members(sketches)
    sets = stored(_full_sets(docs, members.select("set_id").distinct(), words))
    stars, links = _stars(members, sets, percent)
    links = stored(links)
    left = stored(_pairs_left(members, stars, stored(connected_components(links)), percent))
    more = stored(_measured(left.withColumnsRenamed({"a": "hub", "b": "set_id"}), sets, percent).where("similar"))
    return connected_components(links.union(more.select(F.col("hub").alias("a"), F.col("set_id").alias("b"))))


def group_by_minhash(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row; similar texts have the same component.

    Texts are similar whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred, and so are those that a
    chain of similar ones connects. A component is named by its smallest id.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("binary").alias("text"))
    sketches = stored(_sketches(docs, words))
    components = _links(docs, sketches.where("n > 0"), words, percent)
    names = sketches.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("component_id")).checkpoint()
    linked = components.withColumnRenamed("node", "set_id").checkpoint()
    smallest = names.join(linked, "set_id").groupBy("component").agg(F.min("component_id").alias("smallest"))
    smallest = linked.join(smallest.checkpoint(), "component").select("set_id", "smallest")
    names = names.join(smallest, "set_id", "left").select(
        "set_id", F.coalesce("smallest", "component_id").alias("component_id")).checkpoint()
    grouped = sketches.select("doc_id", "n", "set_id").join(names, "set_id", "left")
    return grouped.select(F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_group_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    groups = group_by_minhash(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
