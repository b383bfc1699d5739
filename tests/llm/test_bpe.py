from __future__ import annotations

import base64
import os
import random
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from railyard.llm import bpe

# Made-up text: runs, code, white space of all kinds, scripts with long characters and junk.
ALPHABETS = ["abcdefghij", "aab ", "\x1c\x1f\x85​\t\n \xa0　a1", "éèüßñ日本語🙂👩‍👩‍👧 x", "0123456789٣½²", "!?#-=_*/\\ ", "'strvemld "]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def reference(path):
    with open(path, "rb") as file:
        pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=pairs, special_tokens={})


def unpacked(ids):
    return memoryview(ids).cast("I").tolist()


def test_tokens_equal_tiktoken_and_decode(ranks):
    encoding, rng = reference(ranks), random.Random(3)
    with open(ranks, "rb") as file:
        data = file.read()
    for i in range(3000):
        mixed = i % 2
        text = "".join(rng.choice(rng.choice(ALPHABETS) if mixed else ALPHABETS[i // 2 % len(ALPHABETS)]) for _ in range(rng.randint(0, 60)))
        tokens = unpacked(bpe.encode_text(data, text))
        assert tokens == encoding.encode_ordinary(text), text
        # One token at a time: characters that lie in several tokens are kept until they are complete.
        assert "".join(bpe.decode_stream(data, (array("I", [t]) for t in tokens))) == text


def test_states_and_pieces_start_afresh(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_STATES", 20)
    monkeypatch.setattr(bpe, "MOST_PIECES", 5)
    monkeypatch.setattr(bpe, "BLOCK", 50)
    bpe._vocabulary.cache_clear()
    text = "The quick brown fox, naïve as ever,  jumps over 13 lazy dogs.\n\n   " * 20 + "x" * 500
    with open(ranks, "rb") as file:
        assert unpacked(bpe.encode_text(file.read(), text)) == reference(ranks).encode_ordinary(text)
    bpe._vocabulary.cache_clear()


def test_columns(spark, odd_docs, no_docs, ranks):
    shared, encoding = bpe.rank_file(spark, ranks), reference(ranks)
    tokens = odd_docs.select("text", bpe.encoded(shared, F.col("text")).alias("ids"))
    for r in tokens.withColumn("again", bpe.decoded(shared, F.col("ids"))).collect():
        assert unpacked(r["ids"]) == encoding.encode_ordinary(r["text"] or "")
        assert r["again"] == (r["text"] or "")
    assert no_docs.select(bpe.encoded(shared, F.col("text"))).count() == 0


def test_decoding_builds_no_encoder(ranks):
    with open(ranks, "rb") as file:
        data = file.read()
    bpe._vocabulary.cache_clear()
    assert "".join(bpe.decode_stream(data, iter([array("I", reference(ranks).encode_ordinary("naïve fox"))]))) == "naïve fox"
    assert bpe._vocabulary.cache_info().currsize == 0
