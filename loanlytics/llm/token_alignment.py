"""Aligns the tokens of two tokenizers over the same text.

A byte-level BPE and a SentencePiece vocabulary cut one text at different
places. Wherever both end a token at the same byte, the tokens up to there form
a group, and every two tokens whose bytes overlap are linked. How many
documents hold a linked pair of ids, corpus-wide, tells which token of one
vocabulary stands for which of the other.

Common ends are found by galloping: each end of the shorter list is sought in
the longer one by doubling steps, then by bisection. The ranks that the search
gives are the ranges of overlapping tokens. Neither tokenizer joins characters
across a space that follows a word, so each task aligns every distinct word
once and puts a text together from its words.

Defined results: a null or empty text has no tokens, and neither has one that
the tokens of either side don't spell, such as one with the marker ``▁`` in it;
repeated rows count as documents of their own; an empty table gives an empty
result. Other columns play no part.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus
from loanlytics.sources.workspace import shared_root

MARKER = "▁"
BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# A space starts a new word unless white space or a marker stands before it.
_WORD = re.compile(rf" (?:[^ ]+|(?<=[\s{MARKER}]) )*")

# Characters of distinct words that a task keeps; beyond it the table starts anew.
TABLE_CHARS = 4_000_000

# Rows that a task hands over at a time: a text's groups are several times as long as the text.
ROWS_AT_A_TIME = 256

# Id pairs whose counts are held in memory at a time, 12 bytes each.
PAIRS_AT_A_TIME = 4_000_000

ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<int>, times array<int>"


class Aligned(NamedTuple):
    """Alignment of one word; ``pairs`` holds a * (size of B) + b of each link as 32-bit numbers."""

    spelled: bool
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: bytes


def gallop(ends: list[int], sought: int, start: int) -> int:
    """Rank of the first end from ``start`` on that is not below ``sought``."""
    step = 1
    while start + step < len(ends) and ends[start + step] < sought:
        step *= 2
    return bisect_left(ends, sought, start + step // 2, min(start + step + 1, len(ends)))


def overlaps(short: list[int], long: list[int]) -> tuple[list[tuple[int, int]], list[range]]:
    """Common ends as pairs of ranks, and for each token of ``short`` the tokens of ``long`` it overlaps."""
    common, ranges, rank = [], [], 0
    for i, end in enumerate(short):
        last = gallop(long, end, rank)
        ranges.append(range(rank, last + 1))
        rank = last
        if long[last] == end:
            common.append((i, last))
            rank += 1
    return common, ranges


def byte_of_symbol() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordAligner:
    """Alignments of distinct words, filled as words turn up."""

    def __init__(self, byte_model: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_model)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_of_symbol()
        self.a_bytes = [bytes(symbols.get(c, 0x20) for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.b_size = self.b.get_piece_size()
        pieces = [self.b.id_to_piece(i) for i in range(self.b_size)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARKER, " ").encode()
                        for i, p in enumerate(pieces)]
        self.marker_ids = [self.b.piece_to_id(MARKER)]
        self.words: dict[str, Aligned] = {}
        self.chars = 0

    def align(self, text: str | None) -> list[Aligned]:
        """The alignment of each word of a text, in order; none without tokens."""
        if not text:
            return []
        words = _WORD.findall(" " + text)
        if self.chars > TABLE_CHARS:
            self.words, self.chars = {}, 0
        lacking = [w for w in dict.fromkeys(words) if w not in self.words]
        if lacking:
            a = self.a.encode_batch_fast(lacking, add_special_tokens=False)
            b = self.b.encode([w[1:] for w in lacking], num_threads=1)  # puts the space before a word itself
            for word, of_a, of_b in zip(lacking, a, b):
                self.words[word] = self._aligned(word.encode(), of_a.ids, of_b if len(word) > 1 else self.marker_ids)
                self.chars += len(word)
        found = [self.words[w] for w in words]
        return found if all(w.spelled for w in found) else []

    def _aligned(self, word: bytes, a: list[int], b: list[int]) -> Aligned:
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != word or b"".join(b_bytes) != word:
            return Aligned(False, 0, 0, 0, 0, "", b"")
        a_ends, b_ends = _ends(a_bytes), _ends(b_bytes)
        if len(a) <= len(b):
            common, ranges = overlaps(a_ends, b_ends)
            links = [a[i] * self.b_size + b[j] for i, over in enumerate(ranges) for j in over]
        else:
            common, ranges = overlaps(b_ends, a_ends)
            common = [(i, j) for j, i in common]
            links = [a[i] * self.b_size + b[j] for j, over in enumerate(ranges) for i in over]
        groups, i, j = [], 0, 0
        for to_i, to_j in common:
            groups.append(f"{','.join(map(str, a[i:to_i + 1]))}|{','.join(map(str, b[j:to_j + 1]))}")
            i, j = to_i + 1, to_j + 1
        return Aligned(True, len(a), len(b), len(common), len(links), ";".join(groups),
                       np.array(links, dtype=np.uint32).tobytes())


def _ends(tokens: list[bytes]) -> list[int]:
    ends, end = [], 0
    for token in tokens:
        end += len(token)
        ends.append(end)
    return ends


def align_texts(docs: DataFrame, byte_model: str, piece_model: str, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Aligned tokens of each text.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``groups``, the ids of both sides as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the
    distinct linked ids as a * (size of the piece vocabulary) + b; ``times``,
    how often each is linked. The two models are files that the caller can
    read; they are sent to the tasks, so executors need no copy.
    """
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = WordAligner(*models.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_A_TIME):
                part = batch.iloc[start:start + ROWS_AT_A_TIME]
                yield pd.DataFrame({"doc_id": part["doc_id"]} | _columns([aligner.align(t) for t in part["text"]]))

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(aligned, f"doc_id {id_type}, {ALIGNED}")


def _columns(texts: list[list[Aligned]]) -> dict[str, object]:
    pairs = [np.unique(np.frombuffer(b"".join([w.pairs for w in words]), dtype=np.uint32), return_counts=True)
             for words in texts]
    counts = {name: np.array([sum([getattr(w, name) for w in words]) for words in texts], dtype=np.int64)
              for name in ("n_a", "n_b", "n_groups", "n_links")}
    return {name: pd.Series(values).to_numpy() for name, values in counts.items()} | {
        "groups": [";".join([w.groups for w in words]) for words in texts],
        "pairs": [distinct.view(np.int32) for distinct, _ in pairs],
        "times": [times.astype(np.int32) for _, times in pairs]}


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """(pair, documents, is_best): how many documents hold a pair linked, and whether its first id has none more common."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    counts = counts.withColumn("a", F.floor(_unsigned(F.col("pair")) / b_size)).checkpoint()
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def _unsigned(pair: F.Column) -> F.Column:
    return F.pmod(pair.cast("bigint"), F.lit(1 << 32))


def score_links(aligned: DataFrame, b_size: int, at_a_time: int = PAIRS_AT_A_TIME) -> DataFrame:
    """(row, n_best, count_sum) for each ``row`` of aligned texts, which must be a stored table.

    ``n_best`` counts the links whose pair is its first id's most common one,
    and ``count_sum`` adds up the documents of all links. The counts are
    looked up a slice of ``at_a_time`` pairs after the other, so memory stays
    bounded however many pairs a corpus has.
    """
    counts = pair_counts(aligned, b_size).checkpoint()
    slices = max(1, -(-counts.count() // at_a_time))
    parts = None
    for number in range(slices):
        part = _score_slice(aligned, counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == number))
        parts = part if parts is None else parts.union(part)
    return parts if slices == 1 else parts.groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _score_slice(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``score_links`` over the pairs that ``counts`` holds."""
    known = counts.toPandas().sort_values("pair")
    # an entry's sign tells whether the pair is the best of its first id
    values = np.where(known["is_best"], -known["documents"], known["documents"])
    shared = aligned.sparkSession.sparkContext.broadcast((known["pair"].to_numpy(), values))

    @F.pandas_udf("n_best bigint, count_sum bigint")
    def scored(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        keys, documents = shared.value
        rows = []
        for sought, often in zip(pairs, times):
            at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
            found = np.where(keys[at] == sought, documents[at], 0) if len(sought) else at
            rows.append((int(often[found < 0].sum()), int((np.abs(found) * often).sum())))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    if known.empty:
        return aligned.select("row", F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum"))
    return aligned.select("row", scored("pairs", "times").alias("s")).select("row", "s.*")


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token groups and links between the two vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    piece_model = os.path.join(folder, PIECE_MODEL)
    docs = read_corpus(spark, data_dir, "documents")
    aligned = align_texts(docs, os.path.join(folder, BYTE_MODEL), piece_model)
    return with_link_scores(aligned, _piece_count(piece_model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _piece_count(model: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()


def with_link_scores(aligned: DataFrame, b_size: int, at_a_time: int = PAIRS_AT_A_TIME) -> DataFrame:
    """Aligned texts with the digest of their groups, ``n_best`` and ``count_sum`` in place of the lists."""
    shared_root(aligned.sparkSession)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest).drop("groups").checkpoint()
    scores = score_links(stored, b_size, at_a_time)
    return stored.drop("pairs", "times").join(scores, "row")
