"""Main text of pages against a plain count of every run of words, and odd markup."""

import random
from collections import defaultdict

from crawlsim.llm import main_text

PAGES = "page_id bigint, url string, html string"


def texts(spark, rows):
    df = spark.createDataFrame(rows, PAGES).repartition(3)
    return {r["page_id"]: r["text"] for r in main_text.extract_main_text(df).collect()}


def test_omitted_end_tags():
    page = "<article><h1>Title</h1><p class='share'>Share this<p>Body one.<p>Body <i>two</i>.</article>"
    found = main_text.blocks_of(page)
    assert [t for t, sign in found if sign == main_text.IN_ARTICLE] == ["Title", "Body one.", "Body two."]
    listed = main_text.blocks_of("<ul><li class='promo'>Buy<ul><li>Inner</ul><li>Own</ul><table><tr><td class=ad>Ad<td>Cell</table>")
    assert [t for t, sign in listed if sign == main_text.PLAIN] == ["Own", "Cell"]


def brute_force(pages):
    """Words outside the runs of eight that a second page of the host has."""
    runs = defaultdict(set)
    words = {i: " ".join(blocks).split() for i, _, blocks in pages}
    for i, host, _ in pages:
        for at in range(len(words[i]) - 7):
            runs[host, tuple(words[i][at:at + 8])].add(i)
    result = {}
    for i, host, _ in pages:
        gone = {at + k for at in range(len(words[i]) - 7)
                if len(runs[host, tuple(words[i][at:at + 8])]) > 1 for k in range(8)}
        result[i] = " ".join(w for at, w in enumerate(words[i]) if at not in gone)
    return result


def test_repeated_blocks_equal_a_plain_count(spark):
    rng = random.Random(3)
    shared = [" ".join(f"s{k}w{i}" for i in range(rng.randint(8, 30))) for k in range(12)]
    pages = []
    for i in range(150):
        own = [" ".join(f"p{i}b{b}w{w}" for w in range(rng.randint(30, 80))) for b in range(3)]
        blocks = own + rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(blocks)
        pages.append((i, f"h{i % 3}.example", blocks))
    rows = [(i, f"https://{host}/{i}", "".join(f"<div>{b}</div>" for b in blocks)) for i, host, blocks in pages]
    assert texts(spark, rows) == brute_force(pages)
