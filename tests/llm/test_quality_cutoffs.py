"""Certified cutoffs with enough labels, on texts made up for the test."""

from __future__ import annotations

import random

from loanlytics.llm import quality_rules


def test_enough_labels_certify_cutoffs_that_decide(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(900)) for _ in range(80)) for _ in range(3000)]
    noisy = [t + " " + "#" * 400 for t in texts[:50]]
    rows = [(i, t) for i, t in enumerate(texts + noisy)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(3000)], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark, str(tmp_path)).collect()}
    good = [found[i].kept for i in range(3000)]
    assert sum(good) >= 3000 * (1 - quality_rules.FALSE_REJECTION)
    assert not any(found[i].base_failed or found[i].kept for i in range(3000, 3050))
