"""Passages of benchmark items inside documents.

Each item is compared with windows of its own length in words. Only windows that share a word
shingle with an item can resemble it, so only those are fingerprinted. A SimHash fingerprint
is cut into blocks, and an index by block finds every item whose fingerprint lies within the
radius; the shingles' counts then decide exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.simhash import shingle_hashes

# ASCII characters that are no part of a word become blanks; all other bytes stay.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
BLOCKS = 8  # of 8 bits each
# Of two shingle multisets with similarity 0.8, fingerprints differ in 10 bits of 64 on average
# and in more than 20 once in several thousand times.
RADIUS = 20
STEP = 1 << 14  # windows fingerprinted at once


def plain(text: str | None) -> str:
    """The text's words in lower case, without ASCII punctuation."""
    return (text or "").lower().encode().translate(WORD_BYTES).decode()


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 values, 1 or -1, for each hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.int8) * np.int8(2) - np.int8(1)


def _pack(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1, bitorder="little")


def covering_starts(positions: np.ndarray, size: int, length: int) -> np.ndarray:
    """Starts of all windows of ``size`` shingles, of ``length``, that hold one of the positions."""
    change = np.zeros(length - size + 2, np.int64)
    np.add.at(change, np.clip(positions - size + 1, 0, length - size), 1)
    np.add.at(change, np.clip(positions, 0, length - size) + 1, -1)
    return np.nonzero(np.cumsum(change))[0]


def window_similarities(item: Counter, hashes: np.ndarray, starts: np.ndarray, size: int) -> Iterator[float]:
    """For each window, its shared shingles with the item over all shingles, each as often as it occurs.

    Starts ascend, and the counts of one window are carried on to the next.
    """
    total = item.total() + size
    held: Counter = Counter()
    shared = left = right = 0
    for start in starts.tolist():
        if start >= right:
            held.clear()
            shared, left, right = 0, start, start
        for h in hashes[right:start + size].tolist():
            held[h] += 1
            shared += held[h] <= item[h]
        for h in hashes[left:start].tolist():
            shared -= held[h] <= item[h]
            held[h] -= 1
        left, right = start, start + size
        yield shared / (total - shared)


class ItemIndex:
    """Benchmark items that share one shingle length, by shingle and by fingerprint block."""

    def __init__(self, items: list[tuple[object, np.ndarray]], shingle: int, radius: int = RADIUS) -> None:
        self.keys = [key for key, _ in items]
        self.shingle, self.radius = shingle, radius
        self.counts = [Counter(hashes.tolist()) for _, hashes in items]
        self.sizes = np.array([len(hashes) for _, hashes in items])
        self.prints = np.vstack([_pack(_bits(hashes).sum(axis=0)[None]) for _, hashes in items])
        self.having = defaultdict(set)
        for number, (_, hashes) in enumerate(items):
            for h in hashes.tolist():
                self.having[h].add(number)
        self.hashes = np.array(sorted(self.having), np.uint64)
        # Of fingerprints within the radius, one block differs in at most radius / BLOCKS bits.
        values = np.arange(256, dtype=np.uint8)
        self.blocks = [np.bitwise_count(values[:, None] ^ self.prints[None, :, b]) <= radius // BLOCKS for b in range(BLOCKS)]

    def matches(self, text: str, similarity: float) -> Iterator[tuple[object, float, int, int]]:
        """(item, similarity, first word, words) of the best window for every item found in a plain text."""
        hashes = shingle_hashes(text, self.shingle)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        shared = np.nonzero(self.hashes[place] == hashes)[0]
        if not len(shared):
            return
        at = defaultdict(list)
        for position in shared.tolist():
            for item in self.having[int(hashes[position])]:
                at[item].append(position)
        sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(_bits(hashes), axis=0, dtype=np.int32)])
        for item, positions in at.items():
            size = min(int(self.sizes[item]), len(hashes))
            starts = covering_starts(np.array(positions), size, len(hashes))
            near = []
            for part in np.split(starts, range(STEP, len(starts), STEP)):
                prints = _pack(sums[part + size] - sums[part])
                likely = reduce(np.logical_or, (self.blocks[b][prints[:, b], item] for b in range(BLOCKS)))
                part, prints = part[likely], prints[likely]
                near.append(part[np.bitwise_count(prints ^ self.prints[item]).sum(axis=1) <= self.radius])
            starts = np.concatenate(near)
            scores = window_similarities(self.counts[item], hashes, starts, size)
            best = max(zip(scores, (-starts).tolist(), strict=True), default=(-1.0, 0))
            if best[0] >= similarity:
                yield self.keys[item], best[0], -best[1], size + self.shingle - 1


def _indexes(items: Iterable[tuple[object, str]], shingle: int) -> list[ItemIndex]:
    """One index for each shingle length; an item of fewer words than ``shingle`` is one shingle."""
    by_length = defaultdict(list)
    for key, text in items:
        if words := len(text.split()):
            by_length[min(words, shingle)].append((key, shingle_hashes(text, shingle)))
    return [ItemIndex(group, length) for length, group in by_length.items()]


def find_leaks(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", shingle: int = 5, similarity: float = 0.8, block_chars: int = 20_000_000) -> DataFrame:
    """(key, item key, ``similarity``, ``first_word``, ``n_words``) for every item found in a row's text.

    The items are the query set: they are taken in blocks of at most ``block_chars`` characters
    (or one item), and each block is compared with all rows. Null and wordless texts and items
    match nothing; repeated rows and items each give their own result rows. Other columns are
    not looked at.
    """
    names = (key, item_key)
    kinds = (df.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString())
    schema = f"`{key}` {kinds[0]}, `{item_key}` {kinds[1]}, similarity double, first_word int, n_words int"
    rows = df.select(F.col(key), F.col(text))

    def compared(block: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = _indexes(block, shingle)
            for batch in batches:
                found = [
                    (doc.as_py(), *match)
                    for doc, body in zip(batch.column(0), batch.column(1), strict=True)
                    for words in [plain(body.as_py())] for index in indexes for match in index.matches(words, similarity)
                ]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                types = (batch.schema.field(0).type, None, pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) if t else pa.array(c, item_type) for c, t in zip(columns, types, strict=True)],
                    names=[*names, "similarity", "first_word", "n_words"])
        return rows.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type
    item_type = to_arrow_type(items.schema[item_key].dataType)
    block, chars, results = [], 0, []
    for item in items.select(item_key, item_text).toLocalIterator():
        body = plain(item[1])
        if block and chars + len(body) > block_chars:
            results.append(compared(block))
            block, chars = [], 0
        block.append((item[0], body))
        chars += len(body)
    results.append(compared(block))
    return reduce(DataFrame.unionByName, results)
