"""Fuzzy matching against plain edit distances, and scores on held-out rows. All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from railyard.llm.fuzzy import FuzzyLexicon
from railyard.llm.toxicity import ToxicityModel, fit_toxicity, hits, toxicity


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_what_edit_distance_finds():
    terms = ["idiot$", "moron$", "morons$", "trash", "clown$", "pig$", "vequ"]
    lexicon = FuzzyLexicon(terms)
    rng = random.Random(2)
    tried = {"", "idiot", "trashy", "pigs", "vequest", "vega"}
    while len(tried) < 4000:
        word = list(rng.choice(terms).rstrip("$"))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "o", "t", "s", "é"])
        tried.add("".join(word) + rng.choice(["", "", "ing"]))
    for word in tried:
        edits = []
        for term in lexicon.terms:
            plain = term.rstrip("$")
            starts = [word] if term.endswith("$") else [word[:n] for n in range(len(word) + 1)]
            best = min(distance(s, plain) for s in starts)
            if best <= (len(term) >= 6):
                edits.append(best)
        found = lexicon.find(word)
        assert (found[0] if found else None) == min(edits, default=None), word


def made_up(rng, toxic, quoted=False):
    words = ["".join(rng.choices("aeiounrstlm", k=rng.randint(3, 8))) for _ in range(60)]
    for _ in range(4 if toxic else 0):
        term = rng.choice(["idiot", "m0ron", "zorgl" + rng.choice(["a", "ing", "est", "o", "us"])])
        words.insert(rng.randrange(60), f'"{term}"' if quoted else term)
    return " ".join(words)


def test_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0, quoted=i % 8 == 4), int(i % 8 == 0)) for i in range(1200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = df.where("doc_id < 800").select("doc_id", F.col("truth").alias("toxic"))
    model = fit_toxicity(df, labels)
    scored = df.where("doc_id >= 800").withColumn("score", toxicity(model, F.col("text"))).collect()
    right = sum((r["score"] >= 0.3) == r["truth"] for r in scored) / len(scored)
    assert right > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)
    odd = odd_docs.withColumn("score", toxicity(model, F.col("text"))).collect()
    assert all(r["score"] == model.without for r in odd if not (r["text"] or "").strip())
    # The very long text is random letters and holds short real words by chance.
    assert max(r["score"] for r in odd if r["doc_id"] != 47) < 0.3
    untrained = fit_toxicity(no_docs, labels.where("false"))
    assert no_docs.withColumn("score", toxicity(untrained, F.col("text"))).count() == 0
    assert odd_docs.limit(1).select(toxicity(untrained, F.lit("you idiot")).alias("s")).first()["s"] > 0.3


def test_harmless_hits_hide_no_others():
    lexicon = FuzzyLexicon(["idiot$", "pig$"])
    model = ToxicityModel(lexicon.terms, {(0, 1, False): 0.8, (0, 0, True): 0.2, (1, 0, False): 0.1}, {}, 0.05)
    assert model.score("you idjot", lexicon) == 0.8
    assert model.score('he wrote "idiot" there, you idjot', lexicon) == 0.8
    assert model.score("the pig sleeps, you idjot", lexicon) == 0.8
    assert model.score('the pig sleeps and he wrote "idiot" there', lexicon) == 0.2
    assert model.score("nothing here", lexicon) == 0.05


def test_terms_in_quotations_of_any_length():
    lexicon, long = FuzzyLexicon(["idiot$"]), "so many words " * 20
    quoted = [f'"{long}idiot {long}" he said', f"“{long}'yes' idiot, {long}”", f"'{long}don't idiot {long}.'", "(«idiot»)", f'"a" b "{long} idiot"']
    plain = [f'"{long}" idiot "{long}"', f'"{long}idiot\n{long}"', f"'cause {long}idiot {long}talkin' ", f'idiot "{long}"', f'"{long} idiot', f'"idiot" {long} idiot']
    assert [hits(t, lexicon) for t in quoted] == [{(0, 0, True)}] * len(quoted)
    assert [hits(t, lexicon) for t in plain] == [{(0, 0, False)}] * len(plain)


def test_texts_that_share_a_passage_are_all_learned_from(spark):
    """Made-up texts with one common passage: toxic ones still teach their term, clean ones stay clean."""
    passage = "one two three four five six seven eight nine ten"
    rows = [(i, f"{passage} {'grobzak' if i % 4 == 0 else 'garden'} w{i} x{i} y{i} z{i}", int(i % 4 == 0)) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    scores = {r["toxic"]: r["score"] for r in df.select("toxic", toxicity(model, F.col("text")).alias("score")).distinct().collect()}
    assert scores[1] > 0.8 and scores[0] < 0.3
