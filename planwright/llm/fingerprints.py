"""Compact document fingerprints by one-permutation MinHash, in built-in column functions only.

All shingles are hashed once. The top byte of a hash names its bin, and each bin keeps its
smallest hash. An empty bin borrows from the first filled bin in a probing order of its own
that is the same for all documents. Four low bits of every bin are stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BIN_SHIFT = 56  # the bin is the top byte of a 64-bit hash
EMPTY = (1 << BIN_SHIFT) - 1  # the largest hash of a bin stands for "no shingle fell here"
STORED_BITS = 4
BINS_PER_WORD = 64 // STORED_BITS
PROBES = 8  # borrowed bins looked up one by one before all filled bins are ranked


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(EMPTY)) != EMPTY


def _shingle_hashes(words: Column) -> Column:
    """One hash per run of five words; a shorter text is a single shingle."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS))))


def _smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin in bin order; an empty bin holds its largest possible hash."""
    markers = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("bigint"), BIN_SHIFT).bitwiseOR(F.lit(EMPTY)))
    return let(
        F.sort_array(F.concat(hashes, markers)),
        lambda ranked: F.filter(
            ranked,
            lambda h, i: (i == 0)
            | (F.shiftrightunsigned(h, BIN_SHIFT) != F.shiftrightunsigned(F.get(ranked, i - 1), BIN_SHIFT)),
        ),
    )


def _densified(bins: Column) -> Column:
    """Fill each empty bin from the first filled bin in its probing order."""

    def borrow(b: Column) -> Column:
        probes = []
        for attempt in range(PROBES):
            donor = F.get(bins, F.pmod(F.xxhash64(b, F.lit(attempt)), F.lit(BINS)).cast("int"))
            probes.append(F.when(_filled(donor), donor))
        ranked = F.transform(
            F.filter(bins, _filled),
            lambda v: F.struct(F.xxhash64(b, F.shiftrightunsigned(v, BIN_SHIFT)).alias("order"), v.alias("value")),
        )
        # mixed with the bin, so that the borrowers of one hash store different bits of it
        return F.xxhash64(F.coalesce(*probes, F.array_min(ranked)["value"]), b)

    return F.transform(bins, lambda v, b: F.when(_filled(v), v).otherwise(borrow(b)))


def _packed(bins: Column) -> Column:
    """The low bits of all bins, BINS_PER_WORD bins to a 64-bit word."""
    mask = F.lit((1 << STORED_BITS) - 1).cast("bigint")
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // BINS_PER_WORD - 1)),
        lambda w: F.aggregate(
            F.slice(bins, w * BINS_PER_WORD + 1, F.lit(BINS_PER_WORD)),
            F.lit(0).cast("bigint"),
            lambda packed, v: F.shiftleft(packed, STORED_BITS).bitwiseOR(v.bitwiseAND(mask)),
        ),
    )


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of a text column: an array of 16 64-bit words.

    Words are separated by white space and compared in lower case. Null, empty and blank
    texts all have the fingerprint of the single empty shingle. Equal texts have equal
    fingerprints.
    """
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"\s+")
    hashes = let(words, _shingle_hashes)
    return let(let(_smallest_per_bin(hashes), _densified), _packed)


def fingerprint_hex(fingerprint: Column) -> Column:
    """The fingerprint as lower-case hex digits, one digit per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda w: F.lpad(F.hex(w), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, 0 to 1.

    Bins of unrelated texts agree by chance once in 2 ** STORED_BITS times; the estimate is
    corrected for that.
    """

    def differing(x: Column, y: Column) -> Column:
        different = x.bitwiseXOR(y)
        for shift in (2, 1):
            different = different.bitwiseOR(F.shiftrightunsigned(different, shift))
        return F.bit_count(different.bitwiseAND(F.lit(0x1111111111111111)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << STORED_BITS)
    return F.greatest((1 - unequal / BINS - chance) / (1 - chance), F.lit(0.0))
