"""Main text of web pages, told from what a host repeats on its pages.

Runs of eight words are counted over all pages of their host, so menus, notices
and footers are found without knowing the host's templates, on small and on very
large hosts alike. Text found on one page only is its own. Counted are the first
and last run of every block and, by winnowing, the run with the smallest hash
among any eight neighbours: every repeated block of eight words or more is
found, and every repeated passage of fifteen.

Markup says how much repetition it takes. Text in an article element may be
quoted or copied by other pages, so it goes only if a good part of the host's
pages have it; other text goes if a second page has it, unless that is most of
the page: then it is a story with several addresses. Text marked as page
furniture (menus, forms, adverts) is left out even if unique, unless a page
without an article has most of its own words there.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import free_name
from crawlsim.session import ship_package

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title iframe object svg canvas".split())
FURNITURE = frozenset("nav header footer aside button select textarea dialog menu".split())
#: Words of a class or id that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement adbox banner sponsored promo cookie cookies consent notice notices popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar sidebars header footer masthead comment comments "
    "disqus replies related recommended share sharing social newsletter subscribe signup login search widget "
    "pagination pager".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
ARTICLE = frozenset(["article", "main"])
#: Start tags that end an open element whose end tag HTML lets authors omit, and
#: the elements that an omitted end tag does not reach beyond.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
OMITTED_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
                "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "tbody": ("thead", "tbody"),
                "tfoot": ("thead", "tbody")}
REACH = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select", "datalist"}, "td": {"tr", "table"},
         "th": {"tr", "table"}, "tr": {"table"}, "tbody": {"table"}, "tfoot": {"table"}}
PARAGRAPH_REACH = frozenset("button td th caption object template".split())
#: What markup says of a block. A name is a weaker sign than an element: an
#: article inside a wrapper with such a name is still an article.
PLAIN, IN_ARTICLE, NAMED, MARKED, HIDDEN = range(5)

#: Words of a run that is counted.
RUN_WORDS = 8
#: Inside an article a run goes if at least so many pages and so large a share
#: of the host's different pages have it.
ARTICLE_PAGES, ARTICLE_SHARE = 5, 0.25
#: The same outside an article, on pages that have little text of their own.
STORY_PAGES = 3
#: Of so many neighbouring runs at least one is counted.
WINDOW_RUNS = 8
#: Pages handled together, and the characters of HTML that end such a chunk early.
CHUNK_PAGES, CHUNK_CHARS = 256, 8_000_000
#: Runs are counted in ranges of their hashes, one for about so many characters.
RANGE_CHARS, LEAST_RANGES = 2_000_000, 64
BROADCAST_ROWS = 100_000


class BlockParser(HTMLParser):
    """Collects the visible blocks of text as (text, what markup says of it)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = []
        self.text: list[str] = []

    def _state(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self._state()))
        self.text = []

    def _end_omitted(self, tag: str) -> None:
        """Closes what a start tag closes without an end tag."""
        if tag in ENDS_PARAGRAPH or tag == "li":
            self._close(("p",), PARAGRAPH_REACH)
        if tag in REACH:
            self._close(OMITTED_ENDS[tag], REACH[tag])

    def _close(self, tags: tuple[str, ...], reach) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in reach:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            self._end_omitted(tag)
        if tag in VOID:
            return
        state = self._state()
        if state != HIDDEN:
            attributes = dict(attrs)
            words = re.split(r"[^a-z]+", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower())
            named = tag == "form" or tag not in ("html", "body") and not FURNITURE_NAMES.isdisjoint(words)
            if tag in UNSEEN or "hidden" in attributes:
                state = HIDDEN
            elif state == MARKED or tag in FURNITURE or (attributes.get("role") or "") in FURNITURE_ROLES:
                state = MARKED
            elif tag in ARTICLE:
                state = NAMED if state == NAMED and named else IN_ARTICLE
            elif named:
                state = NAMED
        self.open.append((tag, state))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        self._close((tag,), ())

    def handle_data(self, data):
        if self._state() != HIDDEN:
            self.text.append(data)

    def close(self):
        super().close()
        self._end_block()


def blocks_of(html: str | None) -> list[tuple[str, int]]:
    """The visible blocks of a page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def run_hashes(pages: list[list[str]], hosts: list[int]) -> list[np.ndarray]:
    """For each page a 64-bit hash of each run of ``RUN_WORDS`` words, different
    for each host. Equal words of all pages are hashed once."""
    words = pd.util.hash_array(np.array([w for page in pages for w in page], object))
    hashes, at = [], 0
    for page, host in zip(pages, hosts):
        n = max(0, len(page) - RUN_WORDS + 1)
        run = np.full(n, host % 2 ** 64, np.uint64)
        for i in range(RUN_WORDS if n else 0):
            run = (run ^ (run >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[at + i:at + i + n]
        hashes.append((run ^ (run >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
        at += len(page)
    return hashes


def counted_runs(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of a page that are counted, from all its runs and the number of
    words of each block."""
    if len(runs) <= WINDOW_RUNS:
        return np.unique(runs)
    low = np.lib.stride_tricks.sliding_window_view(runs, WINDOW_RUNS).min(1)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    return np.unique(np.concatenate([low, runs[starts[starts < len(runs)]], runs[ends[ends >= RUN_WORDS] - RUN_WORDS]]))


def long_runs(covered: np.ndarray) -> np.ndarray:
    """Without covered stretches too short to be a repeated run by themselves:
    a run that spills over from the block before says nothing about this one."""
    if covered.all():
        return covered
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
    covered = covered.copy()
    for start, stop in edges.reshape(-1, 2):
        covered[start:stop] = stop - start >= RUN_WORDS
    return covered


def main_text(blocks: list[tuple[str, int]], run_pages: np.ndarray, host_pages: int) -> str:
    """Main text of a page, from the number of pages that have each of its runs."""
    seen = np.zeros(len(run_pages) + RUN_WORDS - 1 if len(run_pages) else 0, np.int64)
    for i in range(RUN_WORDS if len(run_pages) else 0):
        part = seen[i:i + len(run_pages)]
        np.maximum(part, run_pages, out=part)
    often = ARTICLE_SHARE * host_pages

    def own_text(least_pages: float) -> list[tuple[str, int, int]]:
        own, at = [], 0
        for text, sign in blocks:
            size = text.count(" ") + 1
            known = seen[at:at + size]
            at += size
            if len(known) and known.max() > 1:
                drop = long_runs(known >= (max(ARTICLE_PAGES, often) if sign == IN_ARTICLE else least_pages))
                if drop.any():
                    kept = [t for t, d in zip(text.split(" "), drop) if not d]
                    text, size = " ".join(kept), len(kept)
            own.append((text, size, sign))
        return own

    def words(own: list[tuple[str, int, int]], furniture: bool = False) -> int:
        return sum(size for _, size, sign in own if (sign >= NAMED) == furniture)

    own = own_text(2)
    if len(seen) and seen.max() > 1:
        story = own_text(max(STORY_PAGES, often))
        if 2 * words(own) < words(story):
            own = story
    trusted = any(sign == IN_ARTICLE for _, _, sign in own) or words(own, furniture=True) <= words(own)
    return " ".join(text for text, _, sign in own if text and (sign < NAMED or not trusted))


def _unpack(page: str) -> list[tuple[str, int]]:
    return [(line[1:], int(line[0])) for line in page.split("\n")] if page else []


def _words(blocks: list[tuple[str, int]]) -> list[str]:
    return [w for text, _ in blocks for w in text.split(" ")]


def _sizes(blocks: list[tuple[str, int]]) -> np.ndarray:
    return np.array([text.count(" ") + 1 for text, _ in blocks], np.int64)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def _cuts(chars: list[int]) -> list[tuple[int, int]]:
    """Chunks of rows, (start, stop), from the characters of each."""
    cuts, start, total = [], 0, 0
    for i, n in enumerate(chars):
        if i > start and (i - start == CHUNK_PAGES or total + n > CHUNK_CHARS):
            cuts.append((start, i))
            start, total = i, 0
        total += n
    return [*cuts, (start, len(chars))] if chars else []


def parsed_chunks(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """The visible blocks of all pages, in compressed chunks of pages, kept because
    parsing is the dearest step. Per page there is a hash of its host and one of its
    host and content.

    Partitions are sorted first. A chunk that is lost is then made again with the
    same pages and number, and pages of one host share chunks, so that what they
    repeat is counted before it is shuffled. What is kept is dealt by chunk, which
    spares the later joins by chunk from moving pages again."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rest = [c for c in pages.columns if c != html_col]

    def parse(batches):
        for batch in batches:
            html, hosts = batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist()
            for start, stop in _cuts([len(h or "") for h in html]):
                found = [blocks_of(h) for h in html[start:stop]]
                content = [" ".join(t for t, sign in blocks if sign < NAMED) or " ".join(t for t, _ in blocks)
                           for blocks in found]
                lines = pa.array(["\n".join(f"{sign}{text}" for text, sign in blocks) for blocks in found], pa.string())
                # Columns go by place, whatever their names.
                columns = [*batch.slice(start, stop - start).columns[:len(rest)], lines]
                table = pa.Table.from_arrays(columns, names=[str(i) for i in range(len(columns))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_packed(table)], pa.binary()), pa.array([hosts[start:stop]], pa.list_(pa.int64())),
                     pa.array([content], pa.list_(pa.string())), pa.array([sum(map(len, content))], pa.int64())],
                    names=["pages", "hosts", "content", "chars"])

    host_col, html_hash = free_name(pages.columns, "host"), free_name(pages.columns, "html_hash")
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pages.select(*rest, html_col, F.xxhash64(host).alias(host_col), F.xxhash64(html_col).alias(html_hash))
            .sortWithinPartitions(host_col, url_col, html_hash).drop(html_hash)
            .mapInArrow(parse, "pages binary, hosts array<bigint>, content array<string>, chars bigint")
            .select(F.monotonically_increasing_id().alias("chunk"), "pages", "hosts", "chars",
                    F.zip_with("hosts", "content", lambda h, c: F.xxhash64(h, c)).alias("contents"))
            .repartition(tasks, "chunk").persist())


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      text_col: str = "text") -> DataFrame:
    """Replaces ``html_col`` by ``text_col``, for every row of ``pages``. Null or
    empty pages give an empty text; pages without a host are compared with each
    other. Pages that differ in furniture only count as one. If ``pages`` has
    another column named ``text_col``, that stays and the new one gets
    underscores in front."""
    ship_package(pages.sparkSession)
    rest = [c for c in pages.columns if c != html_col]
    schema = pages.select(*rest, F.lit("").alias(free_name(rest, text_col))).schema
    chunks = parsed_chunks(pages, url_col, html_col)
    ranges = max(LEAST_RANGES, (chunks.agg(F.sum("chars")).first()[0] or 0) // RANGE_CHARS)

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table

    each = chunks.select("chunk", F.posexplode(F.arrays_zip("hosts", "contents")).alias("place", "p")) \
        .select("chunk", "place", F.col("p.hosts").alias("host"), F.col("p.contents").alias("content"))
    contents = each.groupBy("host", "content").agg(F.min(F.struct("chunk", "place")).alias("first"), F.count("*").alias("n"))
    copied = small(contents.where("n > 1").select("content", "first"))
    host_pages = small(contents.groupBy("host").agg(F.count("*").alias("host_pages")))
    # A chunk has few pages, so what is gathered per chunk is bounded.
    known = (each.join(copied, "content", "left").join(host_pages, "host")
             .select("chunk", F.struct("place", "host_pages", F.coalesce(
                 F.col("first") == F.struct("chunk", "place"), F.lit(True)).alias("counts")).alias("page"))
             .groupBy("chunk").agg(F.sort_array(F.collect_list("page")).alias("known"))
             .select("chunk", F.col("known.host_pages").alias("host_pages"), F.col("known.counts").alias("counts")))
    ready = chunks.select("chunk", "pages", "hosts").join(known.hint("merge"), "chunk")

    def runs_of_chunks(batches):
        edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
        for batch in batches:
            for chunk, packed, hosts, counts in zip(*[column.to_pylist() for column in batch.columns]):
                found = [_unpack(page) for page in _table(packed).columns[-1].to_pylist()]
                own = [counted_runs(runs, _sizes(blocks))
                       for runs, blocks in zip(run_hashes([_words(b) for b in found], hosts), found)]
                runs, place = np.unique(np.concatenate(own), return_inverse=True)
                n = np.bincount(place, np.repeat(np.array(counts, float), [len(o) for o in own]), len(runs))
                cuts = [0, *np.searchsorted(runs, edges), len(runs)]
                rows = [(i, chunk, runs[a:b].tobytes(), n[a:b].astype(np.uint32).tobytes())
                        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["range", "chunk", "runs", "n"]), preserve_index=False, schema=pa.schema(
                        [("range", pa.int32()), ("chunk", pa.int64()), ("runs", pa.binary()), ("n", pa.binary())]))

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(group["runs"]), np.uint64)
        _, place = np.unique(runs, return_inverse=True)
        n = np.bincount(place, np.frombuffer(b"".join(group["n"]), np.uint32))[place].astype(np.int64)
        rows, at = [], 0
        for chunk, packed in zip(group["chunk"], group["runs"]):
            part = slice(at, at + len(packed) // 8)
            at = part.stop
            often = n[part] > 1
            if often.any():
                rows.append((chunk, runs[part][often].tobytes(), n[part][often].tobytes()))
        return pd.DataFrame(rows, columns=["chunk", "runs", "n"])

    names = [*schema.names]

    def extract(group: pa.Table, found: pa.Table) -> pa.Table:
        runs = np.frombuffer(b"".join(found.column("runs").to_pylist()), np.uint64)
        order = np.argsort(runs)
        runs = np.append(runs[order], np.uint64(0))
        n = np.append(np.frombuffer(b"".join(found.column("n").to_pylist()), np.int64)[order], 0)
        row = group.to_pylist()[0]
        table, texts = _table(row["pages"]), []
        pages_blocks = [_unpack(page) for page in table.columns[-1].to_pylist()]
        hashes = run_hashes([_words(blocks) for blocks in pages_blocks], row["hosts"])
        for blocks, own, pages_of_host in zip(pages_blocks, hashes, row["host_pages"]):
            at = np.searchsorted(runs[:-1], own)
            texts.append(main_text(blocks, np.where(runs[at] == own, n[at], 0), pages_of_host))
        return pa.Table.from_arrays([*table.columns[:-1], pa.array(texts, pa.string())], names=names)

    hits = (ready.select("chunk", "pages", "hosts", "counts")
            .mapInArrow(runs_of_chunks, "range int, chunk bigint, runs binary, n binary")
            .groupBy("range").applyInPandas(repeated, "chunk bigint, runs binary, n binary"))
    return (ready.select("chunk", "pages", "hosts", "host_pages").groupBy("chunk")
            .cogroup(hits.groupBy("chunk")).applyInArrow(extract, schema))
