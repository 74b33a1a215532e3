"""Token alignment against a walk over both token lists, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlytics.llm import token_alignment

DOCS = "doc_id bigint, text string, n_a string, row string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["The", "größte", "l'été", "don't", "snake_case", "12345", "…", "　", "\n", "\t", "\x85", "\xa0", " ", "  ",
             "日本語", "\U0001F600", "<s>", "<|endoftext|>", "<0x0A>", "word", "word,", "\x00", "​", "é", "ﬁ"]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(250)]
    return [None, "", " ", "   ", "a", " a ", "\n", "has ▁ inside", "x" * 5000, "the word " * 4000, *mixed]


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return [os.path.join(folder, name) for name in (token_alignment.BYTE_MODEL, token_alignment.PIECE_MODEL)]


def walk(texts: list[str | None], models: list[str]) -> list[tuple]:
    """What whole texts give when both lists are read side by side, byte by byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    byte_level.encode_special_tokens = True
    symbols = token_alignment.byte_of_symbol()
    rows, links = [], []
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + text).encode():
            rows.append((0, 0, 0, ""))
            links.append(Counter())
            continue
        owner_a = [i for i, token in enumerate(a_bytes) for _ in token]
        owner_b = [i for i, token in enumerate(b_bytes) for _ in token]
        occurrences = sorted(set(zip(owner_a, owner_b)))
        groups, of_a, of_b = [], [], []
        for at, (i, j) in enumerate(zip(owner_a, owner_b)):
            end_a = at + 1 == len(owner_a) or owner_a[at + 1] != i
            end_b = at + 1 == len(owner_b) or owner_b[at + 1] != j
            of_a += [str(a[i])] * end_a
            of_b += [str(b[j])] * end_b
            if end_a and end_b:
                groups.append(f"{','.join(of_a)}|{','.join(of_b)}")
                of_a, of_b = [], []
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(Counter((a[i], b[j]) for i, j in occurrences))
    documents = Counter(pair for found in links for pair in found)
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(n, *row[:3], sum(found.values()), sum(k for p, k in found.items() if documents[p] == best[p[0]]),
             sum(k * documents[p] for p, k in found.items()), row[3]) for n, (row, found) in enumerate(zip(rows, links))]


@pytest.mark.parametrize("at_a_time", [token_alignment.PAIRS_AT_A_TIME, 100])
def test_alignment_equals_a_walk_over_both_lists(spark, models, at_a_time):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts)], DOCS)
    aligned = token_alignment.align_texts(docs, *models)
    found = token_alignment.with_link_scores(aligned, 32_000, at_a_time).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(map(tuple, found.collect())) == walk(texts, models)


def test_empty_table_gives_an_empty_result(spark, models):
    aligned = token_alignment.align_texts(spark.createDataFrame([], DOCS), *models)
    assert token_alignment.with_link_scores(aligned, 32_000).where(F.lit(True)).collect() == []


def test_galloping_finds_the_rank_that_a_scan_finds():
    rng = random.Random(1)
    for _ in range(300):
        ends = sorted(rng.sample(range(200), rng.randint(1, 60)))
        start = rng.randrange(len(ends))
        sought = rng.randint(0, ends[-1])
        scan = next(i for i in range(start, len(ends)) if ends[i] >= sought or i == len(ends) - 1)
        assert token_alignment.gallop(ends, sought, start) == scan
