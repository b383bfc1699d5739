"""Toxicity scores from a lexicon, its misspellings and the words around a hit.

The lexicon starts from common insults and grows by words and stems that labelled toxic
texts use and clean ones do not. Levenshtein automata run on the lexicon's trie find terms
with a letter changed, added or left out. A hit inside quotation marks is counted apart from
a plain one, because quoting a term is not abuse; how much each kind of hit says is learned
from the labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.fuzzy import END, FuzzyLexicon
from railyard.llm.minhash import shingle_hashes
from railyard.llm.storage import stored

# Whole-word insults that the lexicon always has.
INSULTS = (
    "arschloch", "bastard", "clown", "connard", "coward", "crétin", "degenerate", "disgusting", "dumb", "estúpido",
    "filth", "fool", "freak", "idiot", "idiota", "imbecile", "imbécile", "jerk", "liar", "loser", "lunatic", "moron",
    "parasite", "pathetic", "pendejo", "pervert", "pig", "psycho", "scum", "stupid", "trash", "vermin", "worthless",
)
WORD = re.compile(r"\w+")
MARK = re.compile(r"""["“”„«»'‘’\n]""")
# A mark opens a quotation after white space, except where it stands for left-out letters, as in 'cause.
OPENS = re.compile(r"""(?<![^\s(])(["“„«]|['‘](?!(bout|cause|cuz|em|n|round|til|till|tis|twas)\b))""")
CLOSES = re.compile(r"""["“”»'’](?!\w)""")
SKETCH = 4  # hashes by which near copies are told
SHORTEST_STEM, LONGEST_STEM = 4, 24  # letters; longer runs are links or data, not terms


def quotations(text: str) -> list[tuple[int, int]]:
    """Start and end of every quotation that opens and closes on one line, the outermost ones only."""
    found: list[tuple[int, int]] = []
    double = single = None  # where the quotation in such marks opened
    for m in MARK.finditer(text):
        at = m.start()
        closes, opens = CLOSES.match(text, at), OPENS.match(text, at)
        if m[0] in "'‘’":
            if single is not None and closes:
                found.append((single, at))
                single = None
            elif opens:
                single = at
            continue
        if double is not None and closes:
            while found and found[-1][0] > double:
                found.pop()
            found.append((double, at))
            double = None
        else:
            double = at if opens else None
        single = None
    return found


def hits(text: str | None, lexicon: FuzzyLexicon) -> set[tuple[int, int, bool]]:
    """All hits in a text: (term, edits, whether every such hit is quoted)."""
    text = (text or "").lower()
    found = {word: hit for word in set(WORD.findall(text)) if (hit := lexicon.find(word))}
    if not found:
        return set()
    marked = quotations(text)
    quoted: dict[tuple[int, int], bool] = {}
    for m in WORD.finditer(text):
        if hit := found.get(m[0]):
            kind = (hit[1], hit[0])
            if quoted.get(kind, True):
                before = bisect(marked, (m.start(),))
                quoted[kind] = before > 0 and m.end() <= marked[before - 1][1]
    return {(term, edits, q) for (term, edits), q in quoted.items()}


def clearest(found: set[tuple[int, int, bool]]) -> set[tuple[int, int, bool]]:
    """The hits that a text's label is evidence for.

    Exact terms outside quotations are clearest, then quoted ones, then misspellings. Weaker
    hits beside clearer ones are left out, so that they are judged by texts that have no others.
    """
    best = min((h[1:] for h in found), default=None)
    return {h for h in found if h[1:] == best}


@dataclass
class ToxicityModel:
    """Terms and what share of the labelled texts with each kind of hit is toxic."""

    terms: list[str]
    shares: dict[tuple[int, int, bool], float]
    typical: dict[tuple[int, bool], float]
    without: float

    def score(self, text: str | None, lexicon: FuzzyLexicon) -> float:
        """The largest share among all the text's hits; without hits, that of texts without hits."""
        return max((self.shares.get(h, self.typical.get(h[1:], self.without)) for h in hits(text, lexicon)), default=self.without)


def _stem_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Labelled texts, toxic and clean, that use each whole word and each start of a word."""
    for frame in frames:
        counts = (Counter(), Counter())
        for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
            words = {w for w in WORD.findall((text or "").lower()) if SHORTEST_STEM <= len(w) <= LONGEST_STEM}
            counts[toxic].update({w[:n] for w in words for n in range(SHORTEST_STEM, len(w) + 1)} | {w + END for w in words})
        if stems := list(counts[0] | counts[1]):
            yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems], "clean": [counts[0][s] for s in stems]})


def choose_terms(counts: dict[str, int]) -> list[str]:
    """From stems with the number of toxic texts that use them, those that say it best.

    Starting from each shortest stem, letters are added as long as nearly all its texts agree
    on the next one; ``loser$`` is then a whole word and a stem with many endings stays open.
    """
    longer = defaultdict(list)
    for stem in counts:
        longer[stem[:-1]].append(stem)
    terms = []
    for stem in counts:
        if stem[:-1] in counts:
            continue
        while longer[stem]:
            following = max(longer[stem], key=lambda s: (counts[s], s))
            if counts[following] < 0.9 * counts[stem]:
                break
            stem = following
        terms.append(stem)
    return terms


def fit_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 rows: int = 20_000, chance: float = 1e-4, precision: float = 0.9, spread: int = 50) -> ToxicityModel:
    """Learn from at most ``rows`` labelled texts, those with the smallest hash of their key.

    ``labels`` has the key and ``toxic`` (0 or 1; null rows are left out, and of repeated keys
    the largest label counts). Near copies with one label are learned from once: those that share
    their ``SKETCH`` smallest shingle hashes. At least ``precision`` of the texts with a term must be
    toxic, and so many toxic ones must be unlikely to meet by chance: the bound on that probability
    must be below ``chance``. One of every ``spread`` toxic texts must use the term, or the words of
    a few alike texts would count as terms. Without any labels the model has the common insults alone.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(key)).limit(rows)
    )
    labelled = df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
    sketch = F.slice(F.array_sort(shingle_hashes(F.col("text"))), 1, SKETCH)
    alike = labelled.groupBy(sketch, "toxic").agg(F.min("text").alias("text"))
    sample = stored(alike.select("text", "toxic"), "toxicity-sample")
    usual, toxic = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    both, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    # Chernoff's bound: texts times the divergence of the term's share from the usual one.
    surprise = both * (share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0))
    found = (
        sample.mapInPandas(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(1, toxic // spread)) & (share >= precision) & (share > usual) & (surprise >= -math.log(chance)))
        .collect()
    )
    terms = sorted({i + END for i in INSULTS} | set(choose_terms({r["stem"]: r["toxic"] for r in found})))

    def count_hits(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = FuzzyLexicon(terms)
        for frame in frames:
            kinds: Counter = Counter()
            for body, label in zip(frame["text"], frame["toxic"], strict=True):
                kinds.update((*h, label) for h in clearest(hits(body, lexicon)) or [(-1, 0, False)])
            yield pd.DataFrame([(*k, n) for k, n in kinds.items()], columns=["term", "edits", "quoted", "label", "n"])

    told: dict[tuple[int, int, bool], list[int]] = defaultdict(lambda: [0, 0])
    kinds = sample.mapInPandas(count_hits, "term int, edits int, quoted boolean, label int, n long")
    for r in kinds.groupBy("term", "edits", "quoted", "label").agg(F.sum("n").alias("n")).collect():
        told[r["term"], r["edits"], r["quoted"]][r["label"]] += r["n"]
    clean, bad = told.pop((-1, 0, False), [0, 0])
    # Until labels say otherwise: a plain hit is abuse, a quoted or misspelled one may be.
    prior = {(0, False): 0.9, (1, False): 0.5, (0, True): 0.25, (1, True): 0.1}
    typical = {}
    for kind, share in prior.items():
        seen = [n for (_, *rest), n in told.items() if tuple(rest) == kind]
        typical[kind] = (sum(n[1] for n in seen) + 2 * share) / (sum(map(sum, seen)) + 2)
    shares = {kind: (n[1] + 2 * typical[kind[1:]]) / (sum(n) + 2) for kind, n in told.items()}
    return ToxicityModel(terms, shares, typical, min(0.2, (bad + 0.05) / (clean + bad + 1)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, higher where abuse is likelier; null and empty texts have the lowest."""
    shared: list[FuzzyLexicon] = []

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not shared:
            shared.append(FuzzyLexicon(model.terms))
        return texts.map(lambda t: model.score(t, shared[0]), na_action=None).astype("float64")

    return score(text)
