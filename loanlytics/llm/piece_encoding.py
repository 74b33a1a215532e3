"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes each space as a marker and segments the whole text. In a
vocabulary where no piece has a marker after another character, pieces never
cross the start of a marked word, so a word always gets the same ids. Each
task therefore encodes every distinct marked word once and joins the ids back
by position. ``words_are_independent`` checks the vocabulary for this.

Defined results: a null text counts as empty and has no ids; repeated rows get
equal ids; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# a run of markers (or the spaces they stand for) and what follows up to the next
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")

# Characters of distinct words that a task keeps; beyond it the table starts anew.
TABLE_CHARS = 32_000_000


def words_are_independent(processor) -> bool:
    """Whether no piece crosses from a word into the marker of the next one."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(MARKER in piece.lstrip(MARKER) for piece in pieces)


class WordTable:
    """Ids and decoded text of distinct marked words, filled as words turn up."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not words_are_independent(self.processor):
            raise ValueError("this vocabulary has pieces that cross word markers")
        self.marker_ids = [self.processor.piece_to_id(MARKER)]
        self.entries: dict[str, tuple] = {}
        self.chars = 0

    def add(self, words: list[str]) -> None:
        """Segment the words that the table lacks, each once."""
        # The encoder puts a marker before its input, which stands for the word's first one.
        for word, ids in zip(words, self.processor.encode([w[1:] for w in words], num_threads=1)):
            ids = ids if len(word) > 1 else self.marker_ids
            self.entries[word] = (len(ids), ids, " " + self.processor.decode(ids))
            self.chars += len(word)

    def segments(self, text: str) -> list[tuple]:
        """The table's entry (count, ids, decoded) of each marked word, in order."""
        if not text:
            return []
        words = _MARKED_WORD.findall(" " + text)
        if self.chars > TABLE_CHARS:
            self.entries, self.chars = {}, 0
        entries = self.entries
        lacking = [w for w in dict.fromkeys(words) if w not in entries]
        if lacking:
            self.add(lacking)
        return [entries[w] for w in words]


def encode_text(docs: DataFrame, model_path: str, text: str = "text") -> F.Column:
    """Column of token ids (array<int>) of each text, without begin or end ids.

    ``model_path`` is a SentencePiece model that the caller can read; it is
    sent to the tasks, so executors need no copy.
    """
    model = _shared_model(docs.sparkSession, model_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(model.value)
        for batch in batches:
            yield pd.Series([[i for _, ids, _ in table.segments(x or "") for i in ids] for x in batch],
                            dtype=object)

    return encode(docs[text])


def encoding_digests(docs: DataFrame, model_path: str, text: str = "text") -> F.Column:
    """Column struct(n_tokens, ids_sha256, decoded_sha256) of each text's encoding.

    The digests are of the decimal ids joined by commas and of the text that
    the ids decode to; they compare encodings without storing the ids.
    """
    model = _shared_model(docs.sparkSession, model_path)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.value)
        for batch in batches:
            rows = []
            for x in batch:
                parts = table.segments(x or "")
                ids = ",".join([str(i) for _, ids, _ in parts for i in ids])
                decoded = "".join([d for _, _, d in parts])[1:]
                rows.append((sum([n for n, _, _ in parts]), hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(docs[text])


def _shared_model(spark: SparkSession, path: str):
    """The model file, broadcast: its size is that of a vocabulary, whatever the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def default_model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", encoding_digests(docs, default_model_path()).alias("encoded")).select(
        "doc_id", "encoded.*")
