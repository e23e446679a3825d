"""Byte-level BPE encoding and decoding with finite-state transducers.

Encoding. Merging by rank picks, for every text, the one sequence of tokens in
which each two neighbours are *compatible*: merging their joined bytes gives
back just these two tokens. So a transducer can read bytes from left to right
and keep every token that may still be in progress, each with the tokens that
would precede it. As soon as all of them agree on their first tokens, those
are emitted; a token is at most as long as the longest entry of the
vocabulary, which bounds the lookahead. States and transitions are made on
first use and then looked up (lazy determinisation).

Decoding. Tokens may end inside a character. An incremental UTF-8 machine
carries the unfinished bytes over to the next token.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from crawlsim.llm.columns import free_name
from crawlsim.session import ship_package

GPT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ROOT = 0
#: Entries after which a worker's lookup tables start afresh, to bound memory.
MAX_PIECES, MAX_STATES, MAX_PAIRS = 200_000, 200_000, 500_000


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary from lines of a base64 token and its rank."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}


def spines(token: bytes, ranks: dict[bytes, int]) -> tuple[list[int], list[int]]:
    """How merging by rank builds a token, seen from either end: the ranks of
    all parts that hold its first byte and of all that hold its last byte, from
    the single byte to the last part that merging reaches."""
    parts = [token[i:i + 1] for i in range(len(token))]
    first, last = [ranks[parts[0]]], [ranks[parts[-1]]]
    none = len(ranks)
    while len(parts) > 1:
        rank, i = min([(ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1)])
        if rank == none:
            break
        if i == 0:
            first.append(rank)
        if i == len(parts) - 2:
            last.append(rank)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return first, last


class Transducer:
    """Bytes in, token ids out."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token = {i: t for t, i in ranks.items()}
        self.next_node: dict[int, int] = {}
        self.ends: list[int] = [-1]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                key = node << 8 | byte
                if key not in self.next_node:
                    self.next_node[key] = len(self.ends)
                    self.ends.append(-1)
                node = self.next_node[key]
            self.ends[node] = rank
        self.inner = {key >> 8 for key in self.next_node}  # nodes that lead on
        self.pairs: dict[int, bool] = {}  # by left << 32 | right
        self.built: dict[int, tuple[list[int], list[int]]] = {}
        self._restart()

    def _restart(self) -> None:
        # A hypothesis: last finished token, trie node of the token in
        # progress, finished tokens not yet emitted. A state holds them by where
        # the token in progress began; the last one has just finished a token.
        # They lie flat in one tuple, which takes a third of the memory.
        self.hypotheses = [(-1, ROOT, ())]
        self.numbers = {self.hypotheses[0]: 0}
        # By state << 8 | byte: most states have one move, too few for a table each.
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _spines(self, token: int) -> tuple[list[int], list[int]]:
        if token not in self.built:
            self.built[token] = spines(self.token[token], self.ranks)
        return self.built[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` (-1: the start of the text)."""
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            known = self.pairs[left << 32 | right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Follows the parts on both sides of the border as merging by rank
        grows them: the tokens stay apart if no merge across the border ever
        comes first (of equal ranks, the leftmost merges first)."""
        after = self._spines(right)[0]
        if after[-1] != right:  # merging never makes this token
            return False
        if left < 0:
            return True
        before, never, i, j = self._spines(left)[1], len(self.ranks), 0, 0
        while True:
            across = self.ranks.get(self.token[before[i]] + self.token[after[j]], never)
            grow_left = before[i + 1] if i + 1 < len(before) else never
            grow_right = after[j + 1] if j + 1 < len(after) else never
            if across < grow_left and across <= grow_right and across != never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        next_node, ends, inner, pairs = self.next_node, self.ends, self.inner, self.pairs
        found = []
        closed = None  # exactly one way to end a token here is right
        known = iter(self.hypotheses[state])
        for last, node, waiting in zip(known, known, known):
            node = next_node.get(node << 8 | byte)
            if node is None:
                continue
            if node in inner:
                found.append((last, node, waiting))
            token = ends[node]
            if closed is None and token >= 0:
                fits = pairs.get(last << 32 | token)
                if fits or fits is None and self.compatible(last, token):
                    closed = (token, ROOT, (*waiting, token))
        found.append(closed)
        agreed = found[0][2]
        for _, _, w in found:
            while w[:len(agreed)] != agreed:
                agreed = agreed[:-1]
        if agreed:
            n = len(agreed)
            found = [(last, node, w[n:]) for last, node, w in found]
        target = tuple(chain.from_iterable(found))
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.hypotheses)
            self.hypotheses.append(target)
        move = self.moves[state << 8 | byte] = (number, agreed)
        return move

    def encode(self, text: bytes) -> list[int]:
        if len(self.hypotheses) >= MAX_STATES:
            self._restart()
        out: list[int] = []
        state, moves = 0, self.moves
        for byte in text:
            move = moves.get(state << 8 | byte)
            state, emitted = move if move is not None else self._move(state, byte)
            if emitted:
                out.extend(emitted)
        out.extend(self.hypotheses[state][-1])  # the way that ends here
        return out


class Table(dict):
    """Token ids of short strings as packed 32-bit integers, made on first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self.encode(text)
        if len(text) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[text] = packed
        return packed


class Encoder:
    """Encodes whole texts, each match of the split pattern by itself."""

    #: A space between two other white-space characters, or last after one.
    INNER_SPACE = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, ranks: dict[bytes, int], pattern: str = GPT_PATTERN):
        # \s stands for Unicode white space, without the separators 1C to 1F.
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.transducer = Transducer(ranks)
        self.table = Table(self._piece)
        self.words = Table(self._word)
        # With this pattern every space but an inner one begins a piece, so the
        # words between spaces can be looked up without splitting them again.
        self.cut_at_spaces = pattern == GPT_PATTERN

    def _piece(self, piece: str) -> bytes:
        return array("i", self.transducer.encode(piece.encode())).tobytes()

    def _word(self, word: str) -> bytes:
        """The tokens of a space and the word after it."""
        if word.isalpha():
            return self._piece(" " + word)
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return self.words[word[:-1]] + self.table[word[-1]]
        return self._split(" " + word)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.table.__getitem__, self.pieces.findall(text)))

    def encode_packed(self, text: str) -> bytes:
        if not self.cut_at_spaces or self.INNER_SPACE.search(text):
            return self._split(text)
        first, *words = text.split(" ")
        return self._split(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return list(memoryview(self.encode_packed(text)).cast("i"))


def complete_length(data: bytes) -> int:
    """Length of ``data`` without a character that its end cuts short."""
    for back in range(1, min(3, len(data)) + 1):
        byte = data[-back]
        if byte >= 0xC0:  # the first byte of a longer character
            needed = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            return len(data) - back if needed > back else len(data)
        if byte < 0x80:
            break
    return len(data)


class DecoderState(dict):
    """What each token gives after some unfinished bytes: text, next state."""

    def __init__(self, unfinished: bytes, machine: "Decoder"):
        super().__init__()
        self.unfinished, self.machine = unfinished, machine

    def __missing__(self, token: int) -> tuple[str, "DecoderState"]:
        data = self.unfinished + self.machine.tokens[token]
        cut = complete_length(data)
        step = self[token] = (data[:cut].decode("utf-8", "replace"), self.machine.state(data[cut:]))
        return step


class Decoder:
    """Token ids to text, as a stream: every call to ``feed`` returns the
    characters completed so far. Bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {i: t for t, i in ranks.items()}
        self.states: dict[bytes, DecoderState] = {}
        self.now = self.state(b"")

    def state(self, unfinished: bytes) -> DecoderState:
        if unfinished not in self.states:
            self.states[unfinished] = DecoderState(unfinished, self)
        return self.states[unfinished]

    def feed(self, ids: Iterable[int]) -> str:
        out, now = [], self.now
        for i in ids:
            text, now = now[i]
            out.append(text)
        self.now = now
        return "".join(out)

    def finish(self) -> str:
        rest, self.now = self.now.unfinished, self.state(b"")
        return rest.decode("utf-8", "replace")

    def decode(self, ids: Iterable[int]) -> str:
        return self.feed(ids) + self.finish()


_TOOLS: dict[tuple, object] = {}


def _tool(kind: type, data: bytes, *args: str):
    """One encoder or decoder per worker process and vocabulary."""
    key = (kind, hash(data), *args)
    if key not in _TOOLS:
        _TOOLS.clear()
        _TOOLS[key] = kind(parse_ranks(data), *args)
    return _TOOLS[key]


def _with_column(df: DataFrame, name: str, kind: str, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    ship_package(df.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, make(part)], names=[*part.schema.names, name])

    return df.mapInArrow(add, df.withColumn(name, _null_of(kind)).schema)


def _null_of(kind: str):
    from pyspark.sql import functions as F
    return F.lit(None).cast(kind)


def encode_texts(df: DataFrame, ranks_path: str | None = None, text_col: str = "text",
                 ids_col: str = "token_ids", pattern: str = GPT_PATTERN) -> DataFrame:
    """Adds ``ids_col`` (array<int>): the tokens of every whole text, without
    special tokens. A null or empty text has none. The vocabulary file is read
    once by the caller's process and sent along with the tasks."""
    with open(ranks_path or default_ranks_path(), "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def make(batch: pa.RecordBatch) -> pa.Array:
        encoder = _tool(Encoder, shared.value, pattern)
        packed = [encoder.encode_packed(t) if t else b"" for t in batch.column(text_col).to_pylist()]
        ends = [0]
        for p in packed:
            ends.append(ends[-1] + len(p) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return _with_column(df, free_name(df.columns, ids_col), "array<int>", make)


def decode_tokens(df: DataFrame, ranks_path: str | None = None, ids_col: str = "token_ids",
                  text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col``: the text of every row's tokens; null ids give an empty text."""
    with open(ranks_path or default_ranks_path(), "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def make(batch: pa.RecordBatch) -> pa.Array:
        decoder = _tool(Decoder, shared.value)
        return pa.array([decoder.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) if ids.is_valid else ""
                         for ids in batch.column(ids_col)], pa.string())

    return _with_column(df, free_name(df.columns, text_col), "string", make)
