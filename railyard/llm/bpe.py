"""Byte-level BPE with a vocabulary of ranked merges, as a transducer over bytes.

Merging gives every text one sequence of tokens, and a sequence is that one exactly if merging
any two neighbours' bytes gives the two again. So the tokens of a text's first bytes follow from
the tokens of shorter starts: one token is added that fits the one before it. The transducer reads
byte by byte and keeps every start that a longer token may still continue. What all of them agree
on is written out; the rest waits for at most as many bytes as the longest token has. States and
moves are made when a text first needs them and are then only looked up.
"""

from __future__ import annotations

import base64
import codecs
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files; merges never cross its matches.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space after anything else always starts a new match, so a long text can be cut there.
CUT = regex.compile(r"(?<=\S)\s")
BLOCK = 1 << 20  # characters split, or tokens decoded, at a time
SLICE = 100  # texts given back to Spark at a time
MOST_STATES = 1 << 17
MOST_PIECES = 1 << 17

Thread = tuple[int, int, tuple[int, ...]]  # place in the trie, token before it, tokens not yet written
State = tuple[Thread, ...]


class Transducer:
    """Encodes pieces of text; its states are made as they are needed and start afresh beyond a bound."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: data for data, rank in ranks.items()}
        self.children: dict[int, int] = {}  # node * 256 + byte: node
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()  # nodes that longer tokens pass
        for data, rank in ranks.items():
            node = 0
            for byte in data:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
            self.token_at[node] = rank
        self.halves: dict[int, tuple[int, int]] = {}  # token: the two that its last merge joined
        self.fitting: dict[tuple[int, int], bool] = {}
        for data, rank in sorted(ranks.items(), key=lambda pair: pair[1]):
            for cut in range(1, len(data)):
                left, right = ranks.get(data[:cut], rank), ranks.get(data[cut:], rank)
                if left < rank > right and self.stay_apart(left, right, rank):
                    self.halves[rank] = left, right
                    break
        self.restart()

    def restart(self) -> None:
        self.states: list[State] = [((0, -1, ()),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}  # state * 256 + byte: state, tokens written
        self.ends: dict[int, tuple[int, ...]] = {}  # state * 256 + last byte: all tokens still to write

    def stay_apart(self, left: int, right: int, limit: int = 1 << 32) -> bool:
        """Whether no merge ranked below ``limit`` joins bytes of two neighbouring tokens.

        The merges that made the two are undone from the latest on. What then lies at their border
        stood side by side at that time, and would have been joined by a merge that ranks lower.
        Of merges with one rank, the leftmost came first.
        """
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], limit) < limit:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                limit, left = left, self.halves[left][1]
            elif right in self.halves:
                limit, right = right + 1, self.halves[right][0]
            else:
                return True

    def fits(self, before: int, token: int) -> bool:
        """Whether merging leaves a token as it is after the one before it (-1: at the start)."""
        found = self.fitting.get((before, token))
        if found is None:
            if len(self.fitting) > MOST_STATES:
                self.fitting.clear()
            found = (token in self.halves or len(self.bytes_of[token]) == 1) and (before < 0 or self.stay_apart(before, token))
            self.fitting[before, token] = found
        return found

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens that are certain by then."""
        threads: list[Thread] = []
        whole: Thread | None = None
        for node, before, waiting in self.states[state]:
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            token = self.token_at.get(child)
            if token is not None and whole is None and self.fits(before, token):
                whole = (0, token, (*waiting, token))
            if child in self.inner:
                threads.append((child, before, waiting))
        threads.append(whole)
        written = threads[0][2]
        if written:
            agreed = sum(1 for _ in takewhile(lambda tokens: len(set(tokens)) == 1, zip(*[t[2] for t in threads], strict=False)))
            written = written[:agreed]
            threads = [(node, before, waiting[agreed:]) for node, before, waiting in threads]
        following = tuple(threads)
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
        self.moves[state << 8 | byte] = found = (number, written)
        return found

    def end(self, state: int, byte: int) -> tuple[int, ...]:
        """The tokens still to write when a piece ends with this byte."""
        for node, before, waiting in self.states[state]:
            token = self.token_at.get(self.children.get(node << 8 | byte))
            if token is not None and self.fits(before, token):
                self.ends[state << 8 | byte] = found = (*waiting, token)
                return found
        raise ValueError("the vocabulary lacks a single byte")

    def encode(self, piece: bytes) -> array:
        """The tokens of one match of the split pattern."""
        if len(self.states) > MOST_STATES or len(self.ends) > 4 * MOST_STATES:
            self.restart()
        state, tokens = 0, array("I")
        for byte in piece[:-1]:
            state, written = self.moves.get(state << 8 | byte) or self.move(state, byte)
            if written:
                tokens.extend(written)
        tokens.extend(self.ends.get(state << 8 | piece[-1]) or self.end(state, piece[-1]))
        # A vocabulary may hold tokens that its own merges do not lead to; as a whole piece they count.
        return tokens if len(tokens) < 2 or piece not in self.ranks else array("I", [self.ranks[piece]])


class Pieces(dict):
    """Packed tokens of the pieces met so far, since texts repeat their words.

    When it is full, pieces that are not met again before it is full once more are forgotten.
    """

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            tokens = self.transducer.encode(piece.encode())
            if sys.byteorder == "big":
                tokens.byteswap()
            packed = tokens.tobytes()
        if len(piece) < 64:
            if len(self) >= MOST_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


def _blocks(text: str) -> Iterator[str]:
    """The text in parts that no match of the split pattern crosses."""
    at = 0
    while at < len(text):
        cut = CUT.search(text, at + BLOCK) if len(text) > at + BLOCK else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def _ranks(file: bytes) -> Iterator[tuple[bytes, int]]:
    return ((base64.b64decode(data), int(rank)) for data, rank in (line.split() for line in file.splitlines() if line))


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Pieces:
    """Encoder of a rank file; a Python worker keeps it from task to task."""
    return Pieces(Transducer(dict(_ranks(file))))


@lru_cache(maxsize=2)
def _token_bytes(file: bytes) -> dict[int, bytes]:
    """Decoder of a rank file, which needs no transducer: encoding and decoding run in different workers."""
    return {rank: data for data, rank in _ranks(file)}


def encode_text(file: bytes, text: str | None) -> bytes:
    """The tokens of a text as little-endian unsigned 32-bit integers."""
    pieces = _vocabulary(file)
    return b"".join(b"".join(map(pieces.__getitem__, SPLIT.findall(block))) for block in _blocks(text or ""))


def decode_stream(file: bytes, blocks: Iterator[array]) -> Iterator[str]:
    """Text of a stream of tokens, given out as soon as its characters are complete.

    A character's bytes may lie in several tokens; the decoder keeps an unfinished one until the
    rest arrives. Bytes that are no UTF-8 become the replacement character.
    """
    bytes_of = _token_bytes(file)
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for tokens in blocks:
        yield utf8.decode(b"".join(map(bytes_of.__getitem__, tokens)))
    yield utf8.decode(b"", final=True)


def _unpacked(ids: bytes) -> Iterator[list[int]]:
    for at in range(0, len(ids), 4 * BLOCK):
        yield memoryview(ids[at:at + 4 * BLOCK]).cast("I").tolist()


def rank_file(spark: SparkSession, path: str) -> Broadcast:
    """A tiktoken rank file, read by the driver and sent along, so executors need no copy."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Few texts at a time, so that a worker holds no second and third copy of a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.slice(start, SLICE)


def encoded(ranks: Broadcast, text: Column) -> Column:
    """The tokens of a text, packed as little-endian unsigned 32-bit integers.

    Special tokens' names are ordinary text. A null text has no tokens, like an empty one.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _slices(batches):
            yield pa.array([encode_text(ranks.value, t.as_py()) for t in texts], pa.binary())

    # Spark repeats a deterministic function for every use of its result.
    return encode.asNondeterministic()(text)


def decoded(ranks: Broadcast, ids: Column) -> Column:
    """The text of packed tokens; null for null."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in _slices(batches):
            found = (p.as_py() for p in packed)
            yield pa.array([None if p is None else "".join(decode_stream(ranks.value, _unpacked(p))) for p in found], pa.string())

    return decode(ids)
