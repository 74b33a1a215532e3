"""Secret scanning: keyword automaton, anchored patterns at its hits, checksums.

An Aho-Corasick automaton finds every keyword of every kind in one pass over a
text. A pattern is tried only where one of its keywords starts, so the cost
beyond that pass follows the number of hits, not the length of the text. Token
kinds that carry a check value are then kept only if it is right.

Defined results: a null text counts as empty and holds no secret; equal rows
get equal results; an empty table gives an empty result; other columns of the
input play no part.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
GITHUB_PREFIXES = (b"ghp_", b"gho_", b"ghu_", b"ghs_", b"ghr_")
NPM_PREFIX = b"npm_"
ACCESS_PREFIX = b"AKIA"

# bytes patterns, so that letter case is folded for A-Z only
PATTERNS = {
    "assign": re.compile(
        rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        re.IGNORECASE),
    "access": re.compile(rb"AKIA([A-Z0-9]+)"),
    "hex": re.compile(rb"([0-9a-f]+)"),
    "github": re.compile(rb"gh[pousr]_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
    "npm": re.compile(rb"npm_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
}
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

# Byte classes for hex runs: a run has no keyword of its own, but seen through
# this table the shortest run that counts is one fixed string.
_HEX_CLASS = bytes(0x68 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_HEX_RUN = b"h" * MIN_HEX

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def _automaton():
    """Keywords of all kinds in lower case; each carries its length and kind."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", (ACCESS_PREFIX,)),
                        ("github", GITHUB_PREFIXES), ("npm", (NPM_PREFIX,))):
        for word in words:
            found.add_word(word.lower().decode("latin-1"), (len(word), kind))
    found.make_automaton()
    return found


def checksum_matches(body: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before them."""
    value, digits = zlib.crc32(body[:-6]), ""
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = BASE62[rest] + digits
    return digits.encode() == body[-6:]


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= MIN_ASSIGNED
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    if kind == "hex":
        return len(match[0]) >= MIN_HEX
    return checksum_matches(match[1])


def _hits(raw: bytes) -> Iterator[tuple[int, str]]:
    """Places where a pattern is worth trying, in the order of each kind's text."""
    for end, (length, kind) in _automaton().iter(raw.lower().decode("latin-1")):
        yield end - length + 1, kind
    classes = raw.translate(_HEX_CLASS)
    at = classes.find(_HEX_RUN)
    while at >= 0:
        yield at, "hex"
        end = classes.find(b" ", at)
        at = classes.find(_HEX_RUN, end) if end >= 0 else -1


def find_secrets(raw: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a UTF-8 text, as code points, end exclusive.

    Within a kind, matches are leftmost and don't overlap; a match that fails
    its length or checksum is dropped but still takes up its place.
    """
    taken = dict.fromkeys(KINDS, 0)
    found = []
    for start, kind in _hits(raw):
        if start < taken[kind]:
            continue
        match = PATTERNS[kind].match(raw, start)
        if match:
            taken[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, match.end(), kind))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    if found and not raw.isascii():
        places, at, points = {}, 0, 0
        for place in sorted({p for start, end, _ in found for p in (start, end)}):
            points += len(raw[at:place].decode("utf-8", "replace"))
            places[place], at = points, place
        found = [(places[start], places[end], kind) for start, end, kind in found]
    return found


def secret_spans(docs: DataFrame, text: str = "text") -> F.Column:
    """Column with the secrets of each text: array of struct(start, end, kind)."""

    @F.pandas_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(raw or b"")]
                for raw in batch
            ], dtype=object)

    return scan(docs[text].cast("binary"))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> F.Column:
    """Column with each text, every stretch covered by secrets replaced by ``mark``.

    A null text stays null.
    """

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_redacted(x, mark) for x in batch], dtype=object)

    return redact(docs[text])


def _redacted(text: str | None, mark: str) -> str | None:
    if text is None:
        return None
    parts, at = [], 0
    for start, end, _ in find_secrets(text.encode("utf-8", "surrogatepass")):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all spans.

    ``base_sha256`` digests the spans of the assign, access and hex kinds;
    ``spans`` lists all kinds as ``kind:start:end``, the GitHub and npm tokens
    with a right checksum included.
    """
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(docs).alias("found"))

    def of_kinds(*kinds: str) -> F.Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(of_kinds("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(of_kinds("github", "npm")).cast("bigint").alias("n_checksummed"),
    )
