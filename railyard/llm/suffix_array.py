"""Removes long byte strings that occurred earlier, by suffix arrays built through induced sorting."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railyard.llm.repeats import identified, kept, record_batches, repeated_windows

RUN = 24  # bytes of an anchor


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the text's end is smaller than any byte."""
    ends = np.append(np.nonzero(text[1:] != text[:-1])[0], len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order.

    Larger suffixes follow from a pass up through the buckets of equal first bytes, smaller
    ones from a pass down. Within a bucket, suffixes are taken in waves: those that a wave
    puts into the same bucket form the next one.
    """
    sizes = np.bincount(text, minlength=256)
    stops = np.cumsum(sizes)
    starts = stops - sizes
    array = np.empty(len(text), np.int64)
    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])

    def place(wave: np.ndarray, ends: np.ndarray, up: bool) -> None:
        before = wave[wave > 0] - 1
        before = before[smaller[before] != up]
        if not len(before):
            return
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        before, counts = before[order], np.bincount(byte, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(ends, counts)
        array[at + rank if up else at - 1 - rank] = before
        ends += counts if up else -counts

    heads = starts.copy()
    place(np.array([len(text)]), heads, True)
    for byte in np.nonzero(sizes)[0]:
        done = starts[byte]
        while done < heads[byte]:
            wave, done = array[done:heads[byte]], heads[byte]
            place(wave, heads, True)
        place(seeds[byte], heads, True)
    tails = stops.copy()
    for byte in np.nonzero(sizes)[0][::-1]:
        done = stops[byte]
        while done > tails[byte]:
            wave, done = array[tails[byte]:done][::-1], tails[byte]
            place(wave, tails, False)
        place(array[starts[byte]:heads[byte]][::-1], tails, False)
    return array


def _rank(names: np.ndarray, step: int, depth: int) -> np.ndarray:
    """Ranks of the sequences of names from each place on, recursively of twice as many names.

    It ends when all ranks differ or ``depth`` names have been compared.
    """
    if step >= depth or names.max(initial=0) + 1 == len(names):
        return names
    after = np.append(names[step:] + 1, np.zeros(min(step, len(names)), names.dtype))
    return _rank(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1], 2 * step, depth)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of a byte text ordered by at least the first ``depth`` bytes from there on."""
    smaller = _smaller(text)
    leftmost = np.nonzero(smaller[1:] & ~smaller[:-1])[0] + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost)
    # Any order by first byte sorts the substrings between leftmost smaller places.
    order = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    marks = np.zeros(len(text), bool)
    marks[leftmost] = True
    order = order[marks[order]]
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(leftmost, append=len(text)) + 1
    a, b = order[:-1], order[1:]
    differ = (length[a] != length[b]) | (b == leftmost[-1]) | (a == leftmost[-1])
    same = np.nonzero(~differ)[0]
    for at in range(int(length[a[same]].max(initial=0))):
        same = same[length[a[same]] > at]
        wrong = text[a[same] + at] != text[b[same] + at]
        differ[same[wrong]] = True
        same = same[~wrong]
    names = np.empty(len(text), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(differ)])
    # Each further name adds at least two bytes.
    ranks = _rank(names[leftmost], 1, depth // 2 + 1)
    return _induce(text, smaller, leftmost[np.argsort(ranks, kind="stable")])


def equal_windows(text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A number for each start, shared by those whose next ``window`` bytes are equal."""
    wanted = np.full(len(text), -1)
    wanted[starts] = np.arange(len(starts))
    order = suffix_array(text, window)
    order = order[wanted[order] >= 0]
    # Common prefixes of neighbours, eight bytes at a time; only those still equal go on.
    words = np.ndarray(len(text), "<u8", np.append(text, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    equal = np.arange(1, len(order))
    for at in [*range(0, window - 8, 8), max(0, window - 8)]:
        equal = equal[words[order[equal] + at] == words[order[equal - 1] + at]]
    new = np.ones(len(order), np.int64)
    new[equal] = 0
    number = np.empty(len(starts), np.int64)
    number[wanted[order]] = np.cumsum(new) - 1
    return number


def remove_repeated_bytes(df: DataFrame, key: str, text: str, window: int = 100) -> DataFrame:
    """(key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) of every row; ``kept`` is what remains.

    Texts are UTF-8 bytes, ordered by key. A byte goes if it lies in a string of ``window``
    bytes (at least 32) that also starts earlier, in a smaller key or before in the same text.
    Null texts count as empty. Rows with equal key and text are one text and share its result;
    a null key comes before all others. Other columns are not looked at.
    """
    def encode(body: str | None) -> np.ndarray:
        return np.frombuffer((body or "").encode(), np.uint8)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, body, ranges in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    data = encode(body)
                    stays = kept(len(data), ranges)
                    spans = int(np.count_nonzero(np.diff(np.concatenate([[1], stays.astype(np.int8)])) == -1))
                    yield name, len(data), int((~stays).sum()), spans, data[stays].tobytes()

        types = {"key": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        yield from record_batches(rows(), pa.schema(types), 256)

    rows = identified(df, key, text)
    found = repeated_windows(rows, encode, window, RUN, lambda t, s: equal_windows(t, s, window), first_stays=True)
    return (
        rows.join(found, ["doc", "row"], "left").select("key", "text", "ranges")
        .mapInArrow(strip, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
    )
