"""Which tables an embedding run sends through the driver."""

import re

from crawlsim.plans.embed import embed_pages
from crawlsim.sources.tables import WARC_RECORDS_SCHEMA


def test_only_archive_tables_are_broadcast(spark):
    records = spark.createDataFrame(
        [("one.gz", 0, [("WARC-Type", "request")], b"<html><head><title>One</title></head></html>")],
        WARC_RECORDS_SCHEMA)
    words = spark.createDataFrame([("One", [1.0, 2.0])], "word string, vector array<double>")
    numbers = spark.createDataFrame([("one.gz", 0)], "path string, archive_no bigint")
    pages = embed_pages(records, words, None, numbers)
    plan = pages._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert "SortMergeJoin" in plan
    assert not [k for k in keys if re.search("title|word|record_no", k)]
    assert [r["vector"] for r in pages.collect()] == [[1.0, 2.0]]
