"""Repairs the structure of conversations at the least cost of edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. A turn can be kept (K) for nothing, given the
role of user or assistant (R) for 2, or deleted (D) for 3; an empty turn can be
inserted (I) anywhere for 2. Blank and repeated turns must go, and a turn that
breaks off costs 1 more if it stays.

What a repair costs depends on each turn's role and fault alone. These make a
signature, one letter a turn, and conversations with equal signatures are
repaired once. Signatures that end alike share that end: read backwards and in
order, they are the paths of an automaton that is minimised from the end, and
the cost to go is worked out once for every node and state of the grammar.

Defined results: turns are taken in order of their number, null first, ties by
role and text; a null role or text is one space; repeated rows are repeated
turns; rows without a conversation id form one conversation; an empty table
gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLE_OF = {"u": "user", "a": "assistant"}

# Per grammar state (nothing yet, after system, after user, after assistant): the next state for each role's initial.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
START, ENDS = 0, (0, 3)
RETITLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# A turn's letter in the signature: its role's initial, upper case if it breaks off, or one of these.
MUST_GO, OTHER_ROLE = "-", "x"

REPAIR = "signature string, cost bigint, audit string, sources array<int>, roles array<string>"


def assess_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, position, role, text, fault, letter, is_new_turn, is_illegal) of every turn.

    ``fault`` is the first that holds of blank, duplicate (role and text seen
    earlier) and truncated (no full stop, exclamation or question mark at the
    end), else null.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.select("*", (F.row_number().over(in_order) - 1).alias("position"),
                       F.lag("turn").over(in_order).alias("turn_before"),
                       F.lag(F.substring("role", 1, 1)).over(in_order).alias("before"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(ending == "", "blank").when(seen, "duplicate").when(
        ~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    return rows.withColumn("fault", fault).select(
        "conv_id", "turn", "position", "role", "text", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known).alias("letter"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("is_new_turn"),
        ((F.col("position") > 0) & ~F.concat("before", initial).isin("su", "ua", "au")).alias("is_illegal"))


def conversation_faults(assessed: DataFrame) -> DataFrame:
    """(conv_id, signature, gaps, blank, duplicate, truncated, illegal) of each conversation."""
    in_order = F.array_sort(F.collect_list(F.struct("position", "letter")))
    return assessed.groupBy("conv_id").agg(
        F.array_join(F.transform(in_order, lambda x: x["letter"]), "").alias("signature"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("is_new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("is_illegal").alias("illegal"))


class Suffixes:
    """The nodes on the way from the end of a signature to its start.

    A node holds, for each grammar state, the least cost from there to the end
    and the edit that starts the cheapest repair, the first in the order D, I,
    K, R of equal ones. Signatures must come in the order of their reversed
    letters: then each node is made once, and one path is all that is kept.
    """

    def __init__(self):
        self.path = ""
        self.nodes = [self._node([(0 if q in ENDS else None, "", None) for q in range(len(NEXT))])]

    @staticmethod
    def _node(options: list[tuple]) -> list[tuple]:
        """Options (cost, edit, next state) of each state, with insertions before this node added."""
        for _ in NEXT:  # each insertion leads on to another state
            for q, ways in enumerate(NEXT):
                to = ways.get("u", ways.get("a"))
                cost, edit, _ = options[q]
                if options[to][0] is not None:
                    inserted = options[to][0] + INSERT
                    if cost is None or (inserted, "I") < (cost, edit):
                        options[q] = (inserted, "I", to)
        return options

    def _before(self, letter: str, after: list[tuple]) -> list[tuple]:
        """The node of a turn and all that follows it."""
        node, extra = [], TRUNCATED if letter.isupper() else 0
        for q, ways in enumerate(NEXT):
            options = [(after[q][0] + DELETE, "D", q)]
            if letter != MUST_GO:
                to = ways.get("u", ways.get("a"))
                options.append((after[to][0] + RETITLE + extra, "R", to))
                if letter.lower() in ways:
                    to = ways[letter.lower()]
                    options.append((after[to][0] + extra, "K", to))
            node.append(min(options))
        return self._node(node)

    def repair(self, signature: str) -> tuple[int, str, list[int | None], list[str | None]]:
        """Cost, edits, and for each edit its turn's position and the new role, if any."""
        path = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(path, self.path)) if a != b), min(len(path), len(self.path)))
        del self.nodes[shared + 1:]
        for letter in path[shared:]:
            self.nodes.append(self._before(letter, self.nodes[-1]))
        self.path = path

        edits, sources, roles = [], [], []
        left, state = len(path), START
        while self.nodes[left][state][1]:
            _, edit, to = self.nodes[left][state]
            edits.append(edit)
            sources.append(None if edit == "I" else len(path) - left)
            roles.append(ROLE_OF["u" if to == 2 else "a"] if edit in "IR" else None)
            left, state = left - (edit != "I"), to
        return self.nodes[-1][START][0], "".join(edits), sources, roles


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """(signature, cost, audit, sources, roles) of each distinct signature.

    ``audit`` has one letter an edit. Ranges of reversed signatures go to one
    task each, so that shared ends meet there, however many signatures end alike.
    """
    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        suffixes = Suffixes()
        for batch in batches:
            rows = [(s, *suffixes.repair(s)) for s in batch["signature"]]
            yield pd.DataFrame(rows, columns=["signature", "cost", "audit", "sources", "roles"])

    backwards = F.reverse("signature")
    distinct = signatures.select("signature").distinct()
    return distinct.repartitionByRange(backwards).sortWithinPartitions(backwards).mapInPandas(repaired, REPAIR)


def repaired_turns(assessed: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text) of the turns that make the repaired conversations.

    ``repairs`` holds ``conv_id`` and the ``audit``, ``sources`` and ``roles``
    of its repair. An inserted turn has empty text.
    """
    edits = repairs.select("conv_id", F.posexplode(F.arrays_zip(
        F.split("audit", "").alias("edit"), F.col("sources"), F.col("roles"))).alias("place", "e"))
    edits = edits.select(F.col("conv_id").alias("conv"), "place", "e.edit",
                         F.col("e.sources").alias("source"), F.col("e.roles").alias("new_role")).where("edit in ('K', 'R', 'I')")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("position") == F.col("source"))
    return edits.join(assessed.select("conv_id", "position", "role", "text"), same, "left").select(
        F.col("conv").alias("conv_id"), "place", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def digest_of(lines: Column) -> Column:
    """SHA-256 of the (place, line) structs of a group, in order, joined by line breaks."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(lines)), lambda x: x["line"]), "\n"), 256)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the digest of the repaired turns.

    Columns: conv_id, gaps (turn numbers that are missing), blank, duplicate,
    truncated, illegal (neighbours whose roles don't follow each other), cost,
    audit, and repaired_sha256 over the lines ``role:text``.
    """
    assessed = assess_turns(turns)
    faults = conversation_faults(assessed).checkpoint()
    repairs = faults.join(cheapest_repairs(faults).checkpoint(), "signature").drop("signature")
    lines = F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = repaired_turns(assessed, repairs).groupBy(F.col("conv_id").alias("conv")).agg(
        digest_of(lines).alias("digest"))
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
