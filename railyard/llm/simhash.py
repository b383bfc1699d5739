"""SimHash near-duplicates, found by comparing all fingerprints tile by tile.

Two fingerprints at most ``radius`` bits apart agree on at least one of radius + 1 bit
ranges, so the comparison is cut into tiles that share the leading bits of a range. Inside a
tile every pair is compared with exclusive-or and a bit count, except where the fingerprints'
own bit counts already differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.components import connected_components
from railyard.llm.storage import stored

BITS = 64
HASH_SEED = 42
# Fingerprints that one task compares with each other, and those compared in one step.
TILE, STEP = 8192, 256


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words of the text with A-Z lower-cased.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    runs = map(b" ".join, zip(*[words[i:] for i in range(min(shingle, len(words)))], strict=False)) if words else []
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is set in more than half of the shingle hashes; no shingles: 0."""
    hashes = shingle_hashes(text, shingle)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, ``fingerprint``) of every row; the fingerprint is a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["key", "fingerprint"])

    kind = df.select(key).schema[0].dataType.simpleString()
    return df.select(F.col(key).alias("key"), F.col(text)).mapInArrow(run, f"key {kind}, fingerprint long")


def tile_links(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct fingerprints, the place of the first one that links reach from it.

    Links within the radius are followed through the tile, so a group of n fingerprints is
    told by n places instead of all its pairs.
    """
    counts = np.bitwise_count(values)
    order = np.argsort(counts, kind="stable")
    values, counts = values[order], counts[order]
    root = np.arange(len(values))
    for start in range(0, len(values), STEP):
        stop = min(start + STEP, len(values))
        # Beyond this place all bit counts differ by more than the radius.
        last = np.searchsorted(counts, counts[stop - 1] + np.uint8(radius), "right")
        near = np.bitwise_count(values[start:stop, None] ^ values[None, start:last]) <= radius
        a, b = np.nonzero(near)
        a, b = a + start, b + start
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    first = np.empty_like(root)
    first[order] = order[root]
    return first


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints at most ``radius`` bits apart.

    The leading bits used of each range follow the number of fingerprints. A tile of more than
    ``TILE`` fingerprints is dealt out in parts and every two parts meet in a task, so memory
    stays bounded however alike the fingerprints are.
    """
    n = prints.count()
    width = BITS // (radius + 1)
    used = min(width, max(0, (n // TILE).bit_length()))
    ranges = [(i * BITS // (radius + 1)) for i in range(radius + 1 if used else 1)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("range"),
                 F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << used) - 1)).alias("bits"))
        for i, at in enumerate(ranges)
    ])
    rows = prints.select("fingerprint", F.explode(keys).alias("tile"))
    # At most (radius + 1) * 2 ** used rows, about one per TILE fingerprints.
    parts = rows.groupBy("tile").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = rows.join(parts, "tile").select(
        "fingerprint", "tile", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    ).select("fingerprint", "tile", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(tile["fingerprint"].to_numpy())
        first = values[tile_links(values.view(np.uint64), radius)]
        return pd.DataFrame({"src": values, "dst": first})[values != first]

    return dealt.groupBy("tile", "a", "b").applyInPandas(link, "src long, dst long")


def near_duplicates(df: DataFrame, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """(key, ``fingerprint``, ``component_id``) of every row.

    Rows are in one component if links of at most ``radius`` differing bits lead from one to
    the other; ``component_id`` is the smallest key among them, null keys aside. Null and
    wordless texts have fingerprint 0, which links like any other. Repeated rows each keep a
    result row. Other columns of ``df`` are not looked at; an empty table gives an empty result.
    """
    rows = stored(fingerprints(df, key, text, shingle), "simhash")
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    links = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    prints = stored(prints.join(links, prints["fingerprint"] == links["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "simhash-prints")
    # Grouped tables are written before they are joined, so that the joins can split a large component
    # and a fingerprint that very many rows share.
    least = stored(prints.groupBy("component").agg(F.min("least").alias("component_id")), "simhash-components")
    found = stored(prints.join(least, "component").select("fingerprint", "component_id"), "simhash-found")
    return rows.join(found, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
