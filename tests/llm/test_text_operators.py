import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from crawlsim.llm import (byte_pairs, credentials, language_id,
                          near_copies, perspectives)
from crawlsim.operators.components import connected_components


def found(kind, pattern, text, keep=lambda m: True, flags=0):
    return [(m.start(), kind, m.end()) for m in re.finditer(pattern, text, flags) if keep(m)]


def rendered(names, spans):
    return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans))


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def luhn(text):
    d = digits(text)[::-1]
    return 12 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d)) % 10 == 0


def test_decoder_streams_characters_across_tokens():
    decoder = byte_pairs.Decoder({bytes([i]): i for i in range(256)})
    parts = [decoder.feed([b]) for b in "é🙂".encode()]
    assert parts == ["", "é", "", "", "", "🙂"] and decoder.finish() == ""
    assert decoder.decode([0xE2, 0x82]) == "�"


def test_character_pairs_are_counted_in_compiled_code(spark):
    # Tokens made up for the test: repeated, null, empty, too short and with characters that no token has.
    tokens = ["aab/Z9", "aab/Z9", "zz", "a", "", None, "two words", "na\u00efve_name"]
    samples = spark.createDataFrame([(t, r) for t in tokens for r in (True, False, False)], "token string, random boolean")
    pairs = credentials.count_pairs(samples)
    expected = Counter((r, t[i:i + 2].encode()) for t in ("aab/Z9", "aab/Z9", "zz") for r in (True, False, False)
                       for i in range(len(t) - 1))
    assert {(r["random"], bytes(r["pair"])): r["count"] for r in pairs.collect()} == expected
    assert "lambda" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def brute_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_thresholds_always_cover_the_distance():
    values = np.random.default_rng(0).integers(0, 2 ** 63, 500).astype(np.uint64)
    values[:100] &= np.uint64(0xFFFFFFFF)  # a hot part
    blocks = values.view(np.uint16).reshape(-1, 4)
    counts = np.stack([near_copies.near_counts(np.bincount(blocks[:, i], minlength=1 << 16) * 1e6) for i in range(4)])
    chosen = near_copies.choose_thresholds(values, counts, int(5e8))
    assert ((chosen + 1).sum(0) == near_copies.MAX_DISTANCE + 1).all() and (chosen >= -1).all()
    assert len(np.unique(chosen[0])) > 1


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, **{i: 200 for i in range(200, 203)}}


def test_every_participant_gets_the_dialogue(spark):
    # Turns made up for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None),
             (1, 3, "cy", "<|end|> trick"), (1, 600, "ann", "late"), (None, None, None, "alone"), (2, 0, "system", "only")]
    rows = perspectives.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    by = {(r["conversation"], r["speaker"], r["part"]): r for r in rows}
    assert set(by) == {(1, s, p) for s in ("ann", "bob", "cy") for p in (0, 1)} | {(None, "unknown", 0)}
    ann = by[1, "ann", 0]
    assert ann["text"] == ("<|turn|>system\nBe kind.<|end|>\n<|turn|>assistant\nHi<|end|>\n" + 2 * "<|turn|>user name=bob\n<|end|>\n"
                           + "<|turn|>user name=cy\n< |end|> trick<|end|>\n")
    assert [ann["text"][a:b] for a, b in ann["mask"]] == ["Hi<|end|>"]
    assert by[1, "cy", 1]["mask"] == [] and len(by[1, "bob", 0]["mask"]) == 2


def test_crowded_conversations_are_cut_by_position(spark):
    # Turns made up for the test: no id and no number, or one number for all.
    turns = [(None, None, "ann", f"t{i % 1500:04}") for i in range(3000)] + [("", 1, "bob", "same")] * 1100
    turns += [("", 700, "bob", "later"), ("x", 600, "cy", "calm")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(
        turns, "conv_id string, turn bigint, role string, text string").repartition(5)).collect()
    by = {(r["conversation"], r["part"]): r for r in rows}
    assert len(by) == len(rows) and max(r["n_turns"] for r in rows) == perspectives.PART_TURNS
    said = [w for p in range(6) for w in re.findall(r"t\d{4}", by[None, p]["text"])]
    assert said == sorted(t[3] for t in turns[:3000])
    assert [by["", p]["n_turns"] for p in range(4)] == [512, 512, 76, 1] and by["x", 1]["n_turns"] == 1


def test_every_language_gives_a_sample_however_many_copies(spark):
    copies = spark.range(20_000).selectExpr("'xx' AS lang", "concat('copied text ', id % 2) AS text")
    other = spark.range(3000).selectExpr("'yy' AS lang", "concat('text of its own ', id) AS text")
    sample = language_id.labelled_sample(copies.unionByName(other), rows=20)
    assert sorted(t for lang, t in sample if lang == "xx") == ["copied text 0", "copied text 1"]
    assert len({t for lang, t in sample if lang == "yy"}) == 20
