"""Removed bytes and words against a look-up of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from railyard.llm import repeats
from railyard.llm.suffix_array import remove_repeated_bytes, suffix_array
from railyard.llm.suffix_tree import remove_repeated_passages

from .conftest import words


@pytest.fixture(scope="module")
def rows(odd_rows):
    """The odd rows, and texts that share passages with each other and with themselves."""
    rng = random.Random(11)
    passages = [words(rng, n) for n in (20, 36, 60, 150)]
    out = [(i, t) for i, t, _ in odd_rows]
    for i in range(80):
        parts = [words(rng, rng.randint(0, 30))]
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) // 2) if rng.random() < 0.5 else 0
            parts += [p[cut:], words(rng, rng.randint(0, 8))]
        out.append((100 + i, rng.choice([" ", "\n", "  "]).join(parts)))
    return out + [(300, "é" * 120), (301, "xé" + "é" * 60), (302, "ab" * 400), (303, "to be " * 60), (304, "x" * 99), (305, "x" * 100)]


def removed(rows, units, window, first_stays):
    """Per row: its units and which of them stay."""
    texts = sorted({(r[0] is not None, r[0] or 0, r[1] or "") for r in rows})
    starts = defaultdict(list)
    for number, (*_, text) in enumerate(texts):
        u = units(text)
        for at in range(len(u) - window + 1):
            starts[tuple(u[at:at + window])].append((number, at))
    found = {}
    for number, text in enumerate(texts):
        u = units(text[2])
        stays = np.ones(len(u), bool)
        for at in range(len(u) - window + 1):
            same = starts[tuple(u[at:at + window])]
            if same[0] != (number, at) if first_stays else len(same) > 1:
                stays[at:at + window] = False
        found[text] = (u, stays)
    return [((r[0]), *found[(r[0] is not None, r[0] or 0, r[1] or "")]) for r in rows]


@pytest.mark.parametrize("busy", [repeats.BUSY, 3])
def test_bytes_that_occurred_earlier_go(spark, rows, busy, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY", busy)
    monkeypatch.setattr(repeats, "GROUP_UNITS", 20_000)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, start int, row string").repartition(4)
    found = remove_repeated_bytes(df, "doc_id", "text").collect()
    wanted = []
    for key, units, stays in removed(rows, lambda t: t.encode(), 100, first_stays=True):
        spans = sum(bool(not s and (not i or stays[i - 1])) for i, s in enumerate(stays))
        left = bytes(b for b, s in zip(units, stays, strict=True) if s)
        wanted.append((str(key), len(units), int((~stays).sum()), spans, left))
    assert sorted(map(repr, wanted)) == sorted(
        repr((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]))) for r in found)
    assert remove_repeated_bytes(df.where("false"), "doc_id", "text").count() == 0


@pytest.mark.parametrize("busy", [repeats.BUSY, 3])
def test_passages_that_occur_twice_go(spark, rows, busy, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY", busy)
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(4)
    found = remove_repeated_passages(df, "doc_id", "text").collect()
    wanted = []
    for key, units, stays in removed(rows, lambda t: t.encode().split(), 35, first_stays=False):
        left = b" ".join(w for w, s in zip(units, stays, strict=True) if s).decode()
        wanted.append((str(key), len(units), int((~stays).sum()), left))
    assert sorted(map(repr, wanted)) == sorted(repr((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"])) for r in found)
    assert remove_repeated_passages(df.where("false"), "doc_id", "text").count() == 0


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 3, 30) * 25:
        text = np.tile(rng.integers(0, letters, rng.integers(1, 120)).astype(np.uint8), rng.integers(1, 4))
        data = text.tobytes()
        assert suffix_array(text, 10**9).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
