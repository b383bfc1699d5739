"""Windows of text that occur more than once in a corpus, found without comparing all pairs.

A text is a sequence of units (bytes or words). Of the short runs inside a window, the one with
the smallest hash is the window's anchor, so equal windows have equal anchors wherever they
stand. The windows around one anchor form a piece. Pieces travel as hashes: those whose anchor
occurs once are dropped, and equal ones repeat each other as a whole. Only where different
pieces share an anchor is the first copy of each cut from its text and searched exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

POSITION = np.uint64((1 << 31) - 1)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
# An anchor with more different pieces than this is not searched as one group: each of its
# windows is looked up by its own hash instead.
BUSY = 2_000
GROUP_UNITS = 500_000


@cache
def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


def _spans(units: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]:
    """A function that gives a number for each (starts, stops) stretch of units, equal for equal units."""
    n = len(units)
    size = 1 << n.bit_length()
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((units.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:n], out=sums[1:])
    back = _powers(pow(BASE, -1, 1 << 64), size)
    return lambda starts, stops: (sums[stops] - sums[starts]) * back[starts]


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` units."""
    count = len(units) - length + 1
    return _mixed(_spans(units)(slice(0, count), slice(length, length + count)))


def anchors(units: np.ndarray, window: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, piece, start, length) of every piece: hashes, and where the piece lies.

    A window's anchor is its run with the smallest hash, the first of equals; a piece is what
    the windows with one anchor cover. Equal pieces hold their anchor at the same place.
    """
    if len(units) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = run_hashes(units, run)
    ranked = hashes & ~POSITION | np.arange(len(hashes), dtype=np.uint64)
    width = window - run + 1
    rows = np.concatenate([ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(ranked) - width + 1
    least = np.minimum(ahead[:count], behind[width - 1:width - 1 + count])
    starts = np.nonzero(np.concatenate([[True], least[1:] != least[:-1]]))[0]
    places = (least[starts] & POSITION).astype(np.int64)
    stops = np.append(starts[1:], count) + window - 1
    shape = ((stops - starts) << 32 | places - starts).astype(np.uint64)
    return hashes[places], _mixed(_spans(units)(starts, stops) ^ _mixed(shape)), starts, stops - starts


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows at most."""
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def occurring_again(places: DataFrame, keys: list[str], first_stays: bool) -> DataFrame:
    """(doc, row, start, end) of places whose keys another place has too, or has earlier."""
    at = F.struct("doc", "row", "start")
    # Written first: Spark splits a hot key of a join only where no aggregate shares the join's stage.
    shared = stored(places.groupBy(*keys).agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last").drop("last"), "shared-keys")
    found = places.join(shared, keys)
    if first_stays:
        found = found.where(at != F.col("first"))
    return found.select("doc", "row", "start", (F.col("start") + F.col("length")).alias("end"))


def repeated_windows(df: DataFrame, encode: Callable[[str | None], np.ndarray], window: int, run: int,
                     classes: Callable[[np.ndarray, np.ndarray], np.ndarray], first_stays: bool) -> DataFrame:
    """(doc, row, ranges) of texts with repeated windows: ranges in units, possibly overlapping.

    ``df`` has ``doc`` (long), ``row`` (long, the same for equal rows only) and ``text``; texts
    are ordered by ``doc``, then ``row``. ``classes(units, starts)`` numbers the windows that
    start at the given places so that equal ones share a number. With ``first_stays`` the
    earliest of equal windows is not reported.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(encode(t.as_py()), window, run) for t in batch.column("text")]
            if not found:
                continue
            anchor, piece, start, length = (np.concatenate(c) for c in zip(*found, strict=True))
            counts = [len(f[0]) for f in found]
            doc, row = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), counts) for c in ("doc", "row"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchor.view(np.int64), piece.view(np.int64), doc, row, start.astype(np.int32), length.astype(np.int32))],
                names=["anchor", "piece", "doc", "row", "start", "length"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The units of each piece, or the hash of each of its windows where the anchor is busy."""
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc, row, text, *spots in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    units = encode(text)
                    hashes = run_hashes(units, window).view(np.int64) if any(spots[-1]) else None
                    for anchor, start, length, busy in zip(*spots, strict=True):
                        if busy:
                            for at in range(start, start + length - window + 1):
                                yield int(hashes[at]), doc, row, at, window, None
                        else:
                            yield anchor, doc, row, start, length, units[start:start + length].tobytes()

        types = {"group": pa.int64(), "doc": pa.int64(), "row": pa.int64(), "start": pa.int32(), "length": pa.int32(), "units": pa.binary()}
        yield from record_batches(rows(), pa.schema(types), 10_000)

    kind = encode("").dtype

    def search(group: pd.DataFrame) -> pd.DataFrame:
        """The stretches of repeated windows in pieces that share anchors."""
        lengths = group["length"].to_numpy(np.int64)
        offsets = np.cumsum(lengths) - lengths
        counts = lengths - window + 1
        piece = np.repeat(np.arange(len(group)), counts)
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        number = classes(np.frombuffer(b"".join(group["units"]), kind), offsets[piece] + inside)
        text = group.groupby(["doc", "row"]).ngroup().to_numpy()  # in the order of the texts
        start = (text[piece] << 32) + group["start"].to_numpy(np.int64)[piece] + inside
        least, most = np.full(number.max() + 1, 2**62), np.full(number.max() + 1, -1)
        np.minimum.at(least, number, start)
        np.maximum.at(most, number, start)
        flags = start > least[number] if first_stays else most[number] > least[number]
        hits = np.nonzero(flags)[0]
        # Neighbouring windows of one piece make one stretch.
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (np.diff(piece[hits]) > 0)
        opens, closes = hits[new], hits[np.append(new[1:], True)] if len(hits) else hits
        found = group[["doc", "row", "start"]].iloc[piece[opens]]
        return found.assign(start=found["start"].to_numpy() + inside[opens], end=found["start"].to_numpy() + inside[closes] + window)

    places = df.select("doc", "row", "text").mapInArrow(find, "anchor long, piece long, doc long, row long, start int, length int")
    shared = stored(places.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    held = stored(places.join(shared, "anchor"), "shared-places")
    firsts = held.groupBy("anchor", "piece").agg(F.min(F.struct("doc", "row", "start", "length")).alias("at"))
    mixed = firsts.groupBy("anchor").count().where("count > 1")
    # One row per text; its pieces are no more than its length.
    wanted = firsts.join(mixed, "anchor").groupBy("at.doc", "at.row").agg(
        F.collect_list(F.struct("anchor", "at.start", "at.length", (F.col("count") > BUSY).alias("busy"))).alias("spots"))
    pieces = stored(
        df.join(wanted, ["doc", "row"]).select("doc", "row", "text", "spots.anchor", "spots.start", "spots.length", "spots.busy")
        .mapInArrow(cut, "group long, doc long, row long, start int, length int, units binary"), "shared-pieces")
    cuts = pieces.where("units is not null")
    parts = 1 + int(cuts.agg(F.sum("length")).first()[0] or 0) // GROUP_UNITS
    searched = cuts.groupBy(F.pmod(F.xxhash64("group"), F.lit(parts)).alias("part")).applyInPandas(search, "doc long, row long, start int, end int")
    found = searched.union(occurring_again(held, ["anchor", "piece"], first_stays)).union(
        occurring_again(pieces.where("units is null"), ["group"], first_stays))
    return found.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def kept(length: int, ranges: list[dict] | None) -> np.ndarray:
    """Which units no range covers."""
    ranges = ranges or []
    changes = np.zeros(length + 1, np.int64)
    np.add.at(changes, np.array([r["start"] for r in ranges], np.int64), 1)
    np.add.at(changes, np.array([r["end"] for r in ranges], np.int64), -1)
    return np.cumsum(changes)[:-1] == 0


def identified(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, doc, row, text) for ``repeated_windows``: a null key comes first, equal rows share ``row``."""
    return df.select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col(key), F.lit(-(2**63))).cast("long").alias("doc"),
        F.xxhash64(key, text).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
