"""Plain-Python statements of what the archive and title queries return.

Each function reads the Parquet tables with PyArrow and computes the answer
row by row, following the query's definition directly (whole archives are
concatenated and decoded in one piece), so it shares no code or shortcuts
with the Spark implementation.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq

WS_EXTRA = "\x1c\x1d\x1e\x1f"
ASCII_KEEP = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz\t\n\x0b\x0c\r ")
HEAD_TITLE = re.compile(r"<html.*<head.*<title>(.+)</title>.*/head>", re.S)


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct(data_dir, name="warc_records"):
    out = {}
    for r in rows(data_dir, name):
        out.setdefault((r["path"], r["record_no"]), r)
    return out


def by_path(recs):
    groups = defaultdict(list)
    for (path, no), r in recs.items():
        groups[path].append(r)
    for path in groups:
        groups[path].sort(key=lambda r: r["record_no"])
    return groups


def archive_bytes(records):
    out = []
    for r in records:
        out.append(b"WARC/1.0\r\n")
        for h in r["headers"]:
            out.append(f"{h['name']}: {h['value']}\r\n".encode())
        out.append(b"\r\n")
        out.append(r["payload"])
        out.append(b"\r\n\r\n")
    return b"".join(out)


def text_lines(data_dir):
    res = []
    for path, recs in by_path(distinct(data_dir)).items():
        text = archive_bytes(recs).decode("utf-8", "replace")
        parts = re.split(r"\r\n|\r|\n", text)
        if parts and parts[-1] == "":
            parts = parts[:-1]
        res.extend((path, i, v) for i, v in enumerate(parts))
    return res


def chunks(data_dir, delimiter="WARC/1.0"):
    res = []
    for path, recs in by_path(distinct(data_dir)).items():
        pieces = archive_bytes(recs).split(delimiter.encode())
        if len(pieces) > 1 and pieces[-1] == b"":
            pieces = pieces[:-1]
        res.extend((path, i, p.decode("utf-8", "replace")) for i, p in enumerate(pieces))
    return res


def ascii_clean(s):
    return "".join(c for c in s if c in ASCII_KEEP)


def strip(s):
    return s.strip(None).strip(WS_EXTRA).strip(None) if s is not None else None


def unicode_clean(s):
    return "".join(c for c in s.strip().lower() if c.isalpha() or c.isspace())


def line_title(line):
    m = re.search(r"<title>(.+)</title>", line)
    return None if m is None else ascii_clean(m.group(1))


def filter_title_lines(data_dir):
    return [(p, i, v) for p, i, v in text_lines(data_dir)
            if "<title>" in v and "</title>" in v]


def extract_line_titles(data_dir):
    out = []
    for p, i, v in text_lines(data_dir):
        t = line_title(v)
        if t is not None:
            out.append((p, i, t))
    return out


def strict_fields(text):
    uri = title = None
    for line in text.split("\n"):
        if uri is None and "WARC-Target-URI: " in line:
            uri = line.split("WARC-Target-URI: ", 1)[1].rstrip()
        if title is None:
            m = re.search(r"<title>(.*)</title>", line)
            if m:
                title = unicode_clean(m.group(1))
    return uri, title


def extract_uri_title_strict(data_dir):
    out = []
    for p, i, v in chunks(data_dir, "WARC/1.0"):
        uri, title = strict_fields(v)
        if uri is not None and title is not None:
            out.append((p, i, uri, title))
    return out


def defaulted_fields(text):
    uri = "http://default.com"
    for line in text.split("\n"):
        if "WARC-Target-URI:" in line:
            uri = line.split("WARC-Target-URI:", 1)[1].strip()
            break
    m = HEAD_TITLE.search(text)
    return uri, (m.group(1) if m else "default, hello word")


def extract_uri_title_defaulted(data_dir):
    return [(p, i, *defaulted_fields(v)) for p, i, v in chunks(data_dir, "WARC-Type: request")]


def payload_title_tokens(data_dir):
    """(path, tokens) for each payload title line of each distinct record."""
    out = []
    for (path, _), r in sorted(distinct(data_dir).items()):
        for line in r["payload"].decode("utf-8", "replace").split("\n"):
            t = line_title(line)
            if t is not None:
                out.append((path, t.split(" ")))
    return out


def title_word_counts(data_dir, min_count=5):
    c = Counter(w for _, toks in payload_title_tokens(data_dir) for w in toks)
    return sorted((w, n) for w, n in c.items() if n >= min_count)


def union_segments(data_dir):
    corpus = defaultdict(list)
    for path, toks in payload_title_tokens(data_dir):
        corpus[path].append(toks)
    out = []
    for r in rows(data_dir, "crawl_files"):
        if r["kind"] == "warc":
            out.extend((r["path"], toks) for toks in corpus.get(r["path"], []))
    return out


def build_title_collection(data_dir):
    out = []
    for (path, no), r in distinct(data_dir).items():
        text = "\n".join(f"{h['name']}: {h['value']}" for h in r["headers"])
        text += "\n" + r["payload"].decode("utf-8", "replace")
        uri, title = strict_fields(text)
        if uri is not None and title is not None:
            out.append((path, no, uri, title))
    return out


def last_header(r, name):
    vals = [h["value"] for h in r["headers"] if h["name"].lower() == name]
    return vals[-1] if vals else None


def header_map(r):
    m = {}
    for h in r["headers"]:
        m[h["name"].lower()] = h["value"]
    return m


def page_titles(data_dir):
    out = []
    for path, recs in by_path(distinct(data_dir)).items():
        current = None
        groups = []
        for r in recs:
            t = last_header(r, "warc-type")
            if t is not None and t.strip().lower() == "request":
                current = [r]
                groups.append(current)
            elif current is not None:
                current.append(r)
        for g in groups:
            uris = [h["value"] for r in g for h in r["headers"] if h["name"] == "WARC-Target-URI"]
            uri = uris[0].strip() if uris else "http://default.com"
            text = "\n".join(r["payload"].decode("utf-8", "replace") for r in g)
            m = HEAD_TITLE.search(text)
            out.append((path, g[0]["record_no"], uri,
                        m.group(1) if m else "default, hello word"))
    return out


def title_vector(title, vocab, fallback="MS"):
    if title is None:
        return vocab.get(fallback)
    toks = ascii_clean(strip(title)).split(" ")
    known = [vocab[t] for t in toks if t in vocab]
    if not known:
        return vocab.get(fallback)
    return [sum(col) / len(known) for col in zip(*known)]


def b32_sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def validate(data_dir):
    out = []
    for (path, no), r in distinct(data_dir).items():
        def h(name):
            v = last_header(r, name)
            return None if v is None else strip(v)
        reason = None
        date = h("warc-date")
        date_ok = False
        if date is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", date):
            try:
                datetime.strptime(date, "%Y-%m-%dT%H:%M:%SZ")
                date_ok = True
            except ValueError:
                date_ok = False
        length = h("content-length")
        digest = h("warc-block-digest")
        if not h("warc-type"):
            reason = "no_type"
        elif not h("warc-record-id"):
            reason = "no_id"
        elif not date_ok:
            reason = "bad_date"
        elif not (length and re.fullmatch(r"[0-9]+", length) and int(length) == len(r["payload"])):
            reason = "bad_length"
        elif digest is not None and digest != "sha1:" + b32_sha1(r["payload"]):
            reason = "bad_digest"
        out.append((path, no, reason is None, reason))
    return out


def warc_load(data_dir, paths=None, cap=3_000_000):
    out = []
    for (path, no), r in distinct(data_dir).items():
        if paths is not None and path not in paths:
            continue
        m = header_map(r)
        if "warc-target-uri" not in m:
            continue
        out.append((path, no, m.get("warc-type"), m.get("warc-target-uri"), m,
                    r["payload"][:cap]))
    return out


def wet_load(data_dir, cap=3_145_728):
    out = []
    for (path, no), r in distinct(data_dir, "wet_records").items():
        m = header_map(r)
        if "warc-target-uri" not in m:
            continue
        raw = r["content"].encode("utf-8")
        content = r["content"] if len(raw) <= cap else raw[:cap].decode("utf-8", "replace")
        out.append((path, no, m.get("warc-type"), m.get("warc-target-uri"),
                    m.get("warc-refers-to"), m, content))
    return out
