"""Fingerprints and groups against a direct computation over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from railyard.llm.components import connected_components
from railyard.llm.simhash import near_duplicates, tile_links


def fingerprint(text):
    words = [w.encode() for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        str.maketrans(dict.fromkeys("\t\n\x0b\f\r", " "))).split(" ") if w]
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Smallest place reachable for every fingerprint."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_of_odd_documents(spark, odd_docs, no_docs, odd_rows):
    found = near_duplicates(odd_docs, "doc_id", "text", shingle=4, radius=4).collect()
    rows = sorted((r for r in odd_rows), key=lambda r: (r[0] is None, r[0] or 0))
    prints = [fingerprint(t) for _, t, _ in rows]
    wanted = sorted((str(r[0]), p, str(rows[least][0])) for r, p, least in zip(rows, prints, groups(prints, 4), strict=True))
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, str(r["component_id"])) for r in found) == wanted
    assert near_duplicates(no_docs, "doc_id", "text", shingle=4, radius=4).count() == 0


def test_tiles_link_the_same_groups_as_all_pairs():
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    while len(prints) < 700:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 1, 30])):
            prints.add(value)
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) & (2**64 - 1)
    values = np.array(sorted(prints), np.uint64)
    roots = tile_links(values, 4)
    wanted = groups([int(v) for v in values], 4)
    assert len({*zip(roots.tolist(), wanted, strict=True)}) == len(set(wanted)) == len(set(roots.tolist()))


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(300)] + [(500 + i, 500 + (i + 1) % 9) for i in range(9)]
    links += [(7, 7), (None, 3), (100, 105), (900, 900)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    by_group: dict = {}
    for r in found:
        by_group.setdefault(r["component"], set()).add(r["node"])
    assert sorted(map(sorted, by_group.values())) == [list(range(61)), list(range(100, 401)), list(range(500, 509))]
