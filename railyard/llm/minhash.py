"""One-permutation MinHash fingerprints, as column expressions.

Every word shingle of a text is hashed once. The hash's leading bits name a bin and each bin
keeps its smallest hash. An empty bin borrows from bins that a fixed random walk visits, the
same walk for every text (optimal densification). Only the low-order bits of each bin are
kept, packed into 64-bit codes; two fingerprints' equal bins, less the share that is equal by
chance, estimate the texts' Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4  # kept of each bin
CODES = BINS * LOW_BITS // 64
WALK = 8  # steps tried one by one before all filled bins are ranked
WHITE_SPACE = "\t\n\x0b\f\r "
_REST = (1 << (64 - BIN_BITS)) - 1  # the bits of a hash below its bin


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS)


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) != _REST


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run, a null text is empty."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+")
    return _once(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, F.lit(SHINGLE)))))


def _densified(bins: Column) -> Column:
    def borrowed(empty: Column) -> Column:
        steps = []
        for step in range(WALK):
            value = F.get(bins, F.pmod(F.xxhash64(_bin(empty), F.lit(step)), F.lit(BINS)).cast("int"))
            steps.append(F.when(_filled(value), value))
        ranked = F.transform(F.filter(bins, _filled), lambda b: F.struct(F.xxhash64(_bin(empty), _bin(b)).alias("rank"), b.alias("value")))
        return F.coalesce(*steps, F.array_min(ranked)["value"])

    return F.transform(bins, lambda b: F.when(_filled(b), b).otherwise(borrowed(b)))


def minhash(text: Column) -> Column:
    """The text's fingerprint: an array of packed 64-bit codes. Equal texts have equal ones."""
    half = BINS // 2
    # One largest possible hash for each bin: it stays the smallest only where the bin is empty.
    marks = F.transform(F.sequence(F.lit(-half), F.lit(half - 1)), lambda b: F.shiftleft(b.cast("long"), 64 - BIN_BITS).bitwiseOR(F.lit(_REST)))
    smallest = _once(F.sort_array(F.concat(shingle_hashes(text), marks)), lambda hashes: F.filter(
        hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1)))))
    width = 64 // LOW_BITS
    return _once(_once(smallest, _densified), lambda bins: F.transform(
        F.sequence(F.lit(0), F.lit(CODES - 1)),
        lambda code: F.aggregate(
            F.slice(bins, code * width + 1, F.lit(width)), F.lit(0).cast("long"),
            lambda packed, b: F.shiftleft(packed, LOW_BITS).bitwiseOR(b.bitwiseAND(F.lit((1 << LOW_BITS) - 1))))))


def to_hex(codes: Column) -> Column:
    """A fingerprint as lower-case hexadecimal digits, one for each bin."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.lower(F.hex(c)), 64 // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from 0 to 1.

    Bins of unlike texts agree by chance once in 2 ** LOW_BITS times; that share is taken out.
    """
    ones = int("1" * (64 // LOW_BITS), 16)  # the lowest bit of every bin

    def differing(x: Column, y: Column) -> Column:
        def count(z: Column) -> Column:
            any_bit = z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseOR(F.shiftrightunsigned(z, 2)).bitwiseOR(F.shiftrightunsigned(z, 3))
            return F.bit_count(any_bit.bitwiseAND(F.lit(ones)))
        return _once(x.bitwiseXOR(y), count)

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), ((1 - unequal / BINS) - chance) / (1 - chance))
