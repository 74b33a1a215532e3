"""Pages on their way into the archive."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlytics.llm import web_archive


def test_pages_are_shuffled_compressed_and_come_back_whole(spark):
    # made-up pages, one with bytes that are no valid UTF-8
    pages = spark.createDataFrame([(b"",), ("<p>grüß</p>\r\n".encode() * 500,), (b"\xff\xfe<b>\x00" * 200,)], "raw binary")
    text = F.col("raw").cast("string")
    through = pages.select("raw", web_archive.packed(text).alias("data")).select(
        "raw", "data", web_archive.unpacked(F.col("data")).cast("binary").alias("back")).collect()
    assert all(r.back == r.raw for r in through)
    assert all(len(r.data) < len(r.raw) / 10 for r in through if r.raw)
    records = web_archive._records(spark.createDataFrame([(1, "http://a.example/", "x")], "page_id bigint, url string, html string"))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join LeftOuter"):]
    assert "ArrowEvalPython" in joined
