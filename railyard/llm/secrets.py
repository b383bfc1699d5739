"""Secrets in text: known forms, and random strings told by how badly they tokenize.

A byte-pair vocabulary was built from text that people write, so words need few tokens and
random strings need many. A long run of token characters with a low number of characters per
token is reported, unless it is of a known harmless form: a digest, a UUID or a plain number.
In other runs, such as paths and long names, the random stretches between the words are looked for.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
IDENTIFIER = re.compile(rf"{UUID}|[0-9]+([-/_][0-9]+)*", re.I)
DIGEST = re.compile(r"([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})=*", re.I)
HARMLESS = re.compile(rf"(?<![a-z0-9+])(?:{UUID}|{DIGEST.pattern})(?![a-z0-9+])", re.I)  # as a part of a run
# A part of a run, with the padding that may end it, or what separates two parts.
PART = re.compile(r"[A-Za-z0-9+]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?|[/_=-]+")

Span = tuple[int, int, int]  # start, place in KINDS, end


def known_spans(text: str) -> list[Span]:
    """Spans of assigned values of 8 or more characters, access keys of 16 and hex runs of 32."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _gaps(spans: list[tuple[int, int]], end: int) -> Iterator[tuple[int, int]]:
    """What the spans leave of a text that ends at ``end``."""
    at = 0
    for start, stop in sorted(spans):
        if at < start:
            yield at, start
        at = max(at, stop)
    yield at, end


def _may_be_secret(run: str) -> bool:
    """Whether a run mixes digits with letters and has no harmless form."""
    return bool(re.search("[0-9]", run) and re.search("[A-Za-z]", run)) and not IDENTIFIER.fullmatch(run) and not DIGEST.fullmatch(run)


def _surplus(run: str, encode, most: float) -> float:
    """By how many characters a run is shorter than its tokens allow; negative for words."""
    # In blocks, so that one very long run costs no more than its length.
    return most * sum(len(encode(run[i:i + 4096])) for i in range(0, len(run), 4096)) - len(run)


def _stretches(text: str, start: int, end: int, encode, most: float) -> Iterator[tuple[int, int]]:
    """The separate stretches of a run's parts that have the largest surplus.

    These are the maximal scoring subsequences of Ruzzo and Tompa, found in one pass. Numbers and
    separators take few characters a token in any text, so they never speak for a secret.
    """
    found: list[tuple[float, float, int, int, int]] = []  # surplus before and after, start, end, last one with less before
    total = 0.0
    for m in PART.finditer(text, start, end):
        before = total
        surplus = _surplus(m[0], encode, most)
        total += surplus if re.search("[A-Za-z]", m[0]) else min(0.0, surplus)
        if total <= before:
            continue
        first, last = m.start(), len(found) - 1
        while True:
            while last >= 0 and found[last][0] >= before:
                last = found[last][4]
            if last < 0 or found[last][1] >= total:
                break
            before, _, first, _, link = found[last]
            del found[last:]
            last = link
        found.append((before, total, first, m.end(), last))
    return ((first, stop) for _, _, first, stop, _ in found)


def random_spans(text: str, encode, most: float, known: list[Span]) -> list[Span]:
    """Spans of random strings of 20 or more characters, beside the ``known`` spans.

    A run with at most ``most`` characters per token is one such string. What known spans leave
    of a run, and runs that words make longer, are searched for random stretches. A string must
    mix digits with letters; prose, paths and dashed words do not.
    """
    runs = [m.span() for m in RUN.finditer(text) if _may_be_secret(m[0])]
    if not runs:
        return []
    taken = [(start, end) for start, _, end in known]
    found = [(a, b) for a, b in runs if _surplus(text[a:b], encode, most) >= 0 and not any(a < end and start < b for start, end in taken)]
    harmless = [m.span() for a, b in runs for m in HARMLESS.finditer(text, a, b)]
    for a, b in _gaps(taken + found + harmless, len(text)):
        for m in RUN.finditer(text, a, b):
            if _may_be_secret(m[0]):
                found += [s for s in _stretches(text, *m.span(), encode, most) if s[1] - s[0] >= 20 and _may_be_secret(text[slice(*s)])]
    return [(start, 3, end) for start, end in found]


def join_spans(spans: list[Span]) -> str:
    """``kind:start:end`` joined by commas; offsets in code points, the end exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(df: DataFrame, key: str, text: str, ranks: str, most: float = 2.2) -> DataFrame:
    """(key, ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``known``, ``spans``) of every row.

    ``known`` lists the spans of known forms, ``spans`` also the random strings beside them. ``ranks`` is the path of a tiktoken rank file; the driver reads it and sends
    its contents along, so executors need no copy. A null text counts as empty. Repeated rows
    and null keys each keep a result row; other columns are not looked at.
    """
    with open(ranks, "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in vocabulary.value.splitlines() if line)
        encode = tiktoken.Encoding(
            "text", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        ).encode_ordinary
        for batch in batches:
            counts, known, spans = [[], [], [], []], [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                base = known_spans(body)
                more = random_spans(body, encode, most, base)
                for kind, column in enumerate(counts):
                    column.append(sum(s[1] == kind for s in base + more))
                known.append(join_spans(base))
                spans.append(join_spans(sorted(base + more)))
            columns = [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(known, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", *[f"n_{k}" for k in KINDS], "known", "spans"])

    kind = df.select(key).schema[0].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    found = df.select(F.col(key).alias("key"), F.col(text)).mapInArrow(run, f"key {kind}, {counts}, known string, spans string")
    return found.withColumnRenamed("key", key)
