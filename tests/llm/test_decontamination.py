"""Benchmark passages against a comparison with every window."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

from railyard.llm.decontamination import ItemIndex, find_leaks, plain
from railyard.llm.simhash import shingle_hashes

from .conftest import words


def best(text, item):
    """Largest weighted similarity of the item with any window of its size."""
    def shingles(w):
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
    w, v = plain(text).split(), plain(item).split()
    if not v or len(w) < min(5, len(v)):
        return 0.0
    scores = []
    for s in range(max(1, len(w) - len(v) + 1)):
        a, b = shingles(w[s:s + len(v)]), shingles(v)
        scores.append((a & b).total() / (a | b).total())
    return max(scores)


def test_leaks_against_all_windows(spark, odd_docs, no_docs, odd_rows):
    rng = random.Random(9)
    items = [words(rng, n) for n in (14, 20, 40, 59)] + ["Short one", "", None, "...", odd_rows[7][1]]
    docs = []
    for i in range(60):
        body = words(rng, 80).split()
        passage = (items[i % 4] or "").split()
        if i % 3 == 0 and i > 12:
            passage[rng.randrange(len(passage))] = "changed"
        if i % 5:
            body[20:20] = [w.upper() + "," if i % 2 else w for w in passage]
        docs.append((100 + i, " ".join(body)))
    docs += [(200, "a short one here"), (201, None), (202, "")]
    df = odd_docs.select("doc_id", "text", "key").union(spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, key string"))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_leaks(df, table, block_chars=500).collect()}
    wanted = {(d, i): s for d, t in [*docs, *[(r[0], r[1]) for r in odd_rows if r[0] != 47]] for i, item in enumerate(items) if (s := best(t, item)) >= 0.8}
    assert found.keys() == wanted.keys()
    assert all(abs(found[k] - wanted[k]) < 1e-9 for k in wanted)
    assert find_leaks(no_docs, table).count() == 0
    assert find_leaks(df, table.where("false")).count() == 0


def test_a_very_long_item_takes_memory_in_proportion_to_the_text():
    rng = random.Random(5)
    item = words(rng, 20_000).split()
    index = ItemIndex([(7, shingle_hashes(" ".join(item), 5))], 5)
    copied = [w if i % 100 else "changed" for i, w in enumerate(item)]
    text = " ".join(words(rng, 3000).split() + copied + words(rng, 3000).split())
    tracemalloc.start()
    found = list(index.matches(text, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(f[0], f[2], f[3]) for f in found] == [(7, 3000, 20_000)] and found[0][1] > 0.9
    assert peak < 1000 * len(text.split())  # bytes a word
