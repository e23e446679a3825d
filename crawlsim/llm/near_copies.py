"""Near copies by SimHash, searched with the generalised pigeonhole principle.

A text's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes. Texts are near copies if their fingerprints differ in few bits, and
groups are whatever such links connect.

To find all fingerprints within ``distance`` bits of one, its bits are dealt
into parts, correlated bits together. If the thresholds t_i of the parts
satisfy sum(t_i + 1) = distance + 1, every near fingerprint is within t_i bits
in at least one part i; a part with t_i = -1 need not be searched. So each
fingerprint chooses its thresholds by dynamic programming: where many others
share its value in one part, that part gets a low threshold and another part a
higher one. All values within the thresholds are probed by an equi-join, and
candidates are verified on all bits. No link is lost, whatever the estimates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import free_name
from crawlsim.operators.components import connected_components
from crawlsim.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BITS = 64
#: Two parts of 32 bits keep buckets small even among billions of fingerprints.
PARTS = 2
PART_BITS = BITS // PARTS
#: Counts are kept for blocks of 16 bits, two to a part.
BLOCK_BITS = 16
BLOCKS = BITS // BLOCK_BITS


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned integer. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()  # both touch ASCII only
    if not words:
        return 0
    votes, count = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, count, 1 << 16):
        some = words[at:min(at + (1 << 16), count) + shingle_words - 1]
        shingles = some[:len(some) - shingle_words + 1] if len(some) >= shingle_words else [b" ".join(some)]
        if len(some) >= shingle_words:
            for k in range(1, shingle_words):
                shingles = [a + b" " + b for a, b in zip(shingles, some[k:])]
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replaces ``text_col`` by the fingerprint (bigint, the same 64 bits)."""
    ship_package(docs.sparkSession)
    rest = [c for c in docs.columns if c != text_col]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(text_col)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(values.view(np.int64))], names=[*rest, out_col])

    return docs.mapInArrow(convert, docs.select(*rest, F.lit(0).cast("bigint").alias(out_col)).schema)


def group_bits(prints: DataFrame) -> list[int]:
    """An order of the bits in which each part holds correlated ones.

    ``prints`` has distinct fingerprints in ``fingerprint``. The co-occurrence
    counts are summed on the cluster; 64 x 64 numbers come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)).astype(np.float32)
            for at in range(0, len(bits), 1 << 16):
                both += bits[at:at + (1 << 16)].T @ bits[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(both.ravel().astype(np.int64))], names=["cell", "n"])

    rows = (prints.select("fingerprint").mapInArrow(count, "cell bigint, n bigint")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    both = np.zeros(BITS * BITS)
    for r in rows:
        both[r["cell"]] = r["n"]
    return order_by_correlation(both.reshape(BITS, BITS), prints.count())


def order_by_correlation(both: np.ndarray, total: int) -> list[int]:
    """Greedy: start a part with any free bit, then add the free bit most
    correlated with those already in it."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    link = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, order = list(range(BITS)), []
    for _ in range(PARTS):
        part = [free.pop(0)]
        while len(part) < PART_BITS:
            part.append(free.pop(int(np.argmax(link[np.ix_(free, part)].sum(1)))))
        order += part
    return order


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def reorder(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Fingerprints with their bits in the given order."""
    return np.ascontiguousarray(np.packbits(_bits(values)[:, order], axis=1, bitorder="little")).view(np.uint64).ravel()


def near_counts(histogram: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """For every block value and d: how many lie at exactly d bits from it."""
    at = np.zeros((distance + 1, len(histogram)), np.float32)
    at[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(BLOCK_BITS):
        at[1:] += at[:-1][:, values ^ (1 << bit)]
    return at


def choose_thresholds(values: np.ndarray, counts: np.ndarray, total: int,
                      distance: int = MAX_DISTANCE) -> np.ndarray:
    """Thresholds per fingerprint and part with the least expected work.

    The work of a part is its number of probes plus the candidates expected,
    from the counts of its two blocks taken as independent. Dynamic programming
    over the parts spends ``distance + 1`` units, where a part with threshold t
    takes t + 1.
    """
    blocks = values.view(np.uint16).reshape(-1, BLOCKS)
    work = np.zeros((PARTS, distance + 2, len(values)), np.float32)
    for part in range(PARTS):
        low, high = (counts[2 * part + i][:, blocks[:, 2 * part + i]] for i in (0, 1))
        for t in range(distance + 1):
            near = sum(low[d] * high[e] for d in range(t + 1) for e in range(t + 1 - d)) / max(total, 1)
            work[part, t + 1] = near + len(masks(t))
    best, choice = work[0], []
    for part in range(1, PARTS):
        ways = [np.stack([best[units - own] + work[part, own] for own in range(units + 1)])
                for units in range(distance + 2)]
        choice.append(np.stack([w.argmin(0) for w in ways]))
        best = np.stack([w.min(0) for w in ways])
    thresholds, left = np.empty((PARTS, len(values)), np.int64), np.full(len(values), distance + 1)
    for part in range(PARTS - 1, 0, -1):
        own = choice[part - 1][left, np.arange(len(values))]
        thresholds[part], left = own - 1, left - own
    thresholds[0] = left - 1
    return thresholds


def masks(threshold: int) -> np.ndarray:
    """All ways to flip up to ``threshold`` bits of a part."""
    return np.array([sum(1 << b for b in chosen) for n in range(threshold + 1)
                     for chosen in combinations(range(PART_BITS), n)], np.uint64)


def find_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at most ``distance`` bits apart."""
    ship_package(prints.sparkSession)
    order = group_bits(prints)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            halves = reorder(own.view(np.uint64), order).view(np.uint32).reshape(-1, PARTS)
            for part in range(PARTS):
                yield _rows(part, halves[:, part].astype(np.int64), own)

    def _rows(part: int, value: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        key = value << 1 | part
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(own)], names=["key", "print"])

    index = prints.select("fingerprint").mapInArrow(parts, "key bigint, print bigint")
    # Block counts: at most 4 x 65,536 numbers, whatever the input.
    cells = index.select(F.explode(F.expr(
        "array((key & 1) * 131072 + (shiftright(key, 1) & 65535),"
        " (key & 1) * 131072 + 65536 + shiftright(key, 17))")).alias("cell")) \
        .groupBy("cell").count().toPandas()
    histogram = np.zeros(BLOCKS << BLOCK_BITS)
    histogram[cells["cell"].to_numpy(np.int64)] = cells["count"].to_numpy()
    total = int(histogram[:1 << BLOCK_BITS].sum())
    counts = prints.sparkSession.sparkContext.broadcast(
        np.stack([near_counts(h, distance) for h in histogram.reshape(BLOCKS, -1)]))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(own), 2000):
                some = own[at:at + 2000]
                values = reorder(some.view(np.uint64), order)
                halves = values.view(np.uint32).reshape(-1, PARTS)
                chosen = choose_thresholds(values, counts.value, total, distance)
                for part in range(PARTS):
                    for t in np.unique(chosen[part][chosen[part] >= 0]):
                        rows, flips = np.flatnonzero(chosen[part] == t), masks(int(t))
                        for k in range(0, len(rows), max(1, 200_000 // len(flips))):
                            few = rows[k:k + max(1, 200_000 // len(flips))]
                            value = halves[few, part].astype(np.uint64)[:, None] ^ flips[None, :]
                            yield _rows(part, value.ravel().astype(np.int64), np.repeat(some[few], len(flips)))

    probed = prints.select("fingerprint").mapInArrow(probes, "key bigint, print bigint")
    return (probed.withColumnRenamed("print", "a").join(index.withColumnRenamed("print", "b"), "key")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b").distinct())


def group_near_copies(prints: DataFrame, id_col: str = "doc_id", distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, root, component_id``: for every fingerprint in ``prints``
    (``id_col``, ``fingerprint``) the smallest fingerprint of its group, which
    names the group, and the smallest id (null only if no member has an id)."""
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")).persist()
    roots = connected_components(find_links(classes, distance))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(groups, "root").select("fingerprint", "root", "component_id")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     distance: int = MAX_DISTANCE) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``. Null and
    blank texts have fingerprint 0 and are linked like any other."""
    prints = with_fingerprints(docs.select(id_col, text_col), text_col).persist()
    return prints.join(group_near_copies(prints, id_col, distance), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of every group of near copies: that of the
    smallest id (rows without an id come last). Of fully equal rows one stays."""
    one, two = free_name(docs.columns, "row_hash"), free_name(docs.columns, "row_check")
    hashes = [F.xxhash64(id_col, text_col).alias(one), F.hash(text_col, id_col).alias(two)]
    prints = with_fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *hashes)).persist()
    groups = group_near_copies(prints, "doc_id", distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(one), F.col(two)))
    named = prints.join(groups, "fingerprint")
    kept = (named.groupBy("root").agg(first.alias("k")).select(f"k.{one}", f"k.{two}"))
    copies = prints.join(kept, [one, two], "left_semi").groupBy(one, two).count().where("count > 1").persist()
    marked = docs.select("*", *hashes)
    unique = marked.join(kept, [one, two], "left_semi")
    if copies.isEmpty():
        return unique.drop(one, two)
    rest = unique.join(copies, [one, two], "left_anti")
    repeated = unique.join(copies, [one, two], "left_semi").dropDuplicates([one, two])
    return rest.unionByName(repeated).drop(one, two)
