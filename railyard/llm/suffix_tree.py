"""Removes word passages that occur more than once, by prefix-partitioned suffix trees.

The suffixes of the corpus are split by a shared prefix of words, a longer one where the prefix
is frequent, so that each group's subtree fits in memory. Where even that is not enough, the
prefix is the whole window and its leaves are only counted. A subtree is held level by level:
suffixes with equal first words share a node, and each level joins the nodes of two shorter
ones. A node as deep as the window with more than one leaf is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from railyard.llm.repeats import identified, kept, record_batches, repeated_windows

PREFIX = 12  # words


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # on bytes: ASCII white space only


def encode(text: str | None) -> np.ndarray:
    """A 64-bit hash for every word; passages are equal if all their hashes are."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words(text)), np.uint64)


def nodes_at_depth(units: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each start, the number of the tree node that its first ``depth`` words lead to."""
    node = np.unique(units, return_inverse=True)[1]
    reached = 1
    while reached < depth:
        step = min(reached, depth - reached)
        below = np.append(node[step:], np.zeros(step, node.dtype))[:len(node)]
        node = np.unique(node * (len(node) + 1) + below, return_inverse=True)[1]
        reached += step
    return node[starts]


def remove_repeated_passages(df: DataFrame, key: str, text: str, window: int = 35) -> DataFrame:
    """(key, ``n_words``, ``n_removed``, ``kept``) of every row; ``kept`` joins what remains by single spaces.

    A word goes if it lies in a run of ``window`` words (at least 12) that also starts anywhere
    else, in another text or the same one. Null texts have no words. Rows with equal key and
    text are one text and share its result, so they do not repeat each other. Other columns are
    not looked at.
    """
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, body, ranges in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    all_words = words(body)
                    stays = kept(len(all_words), ranges)
                    yield name, len(all_words), int((~stays).sum()), b" ".join(compress(all_words, stays.tolist())).decode()

        types = {"key": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
        yield from record_batches(rows(), pa.schema(types), 256)

    rows = identified(df, key, text)
    found = repeated_windows(rows, encode, window, PREFIX, lambda u, s: nodes_at_depth(u, s, window), first_stays=False)
    return (
        rows.join(found, ["doc", "row"], "left").select("key", "text", "ranges")
        .mapInArrow(strip, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
    )
