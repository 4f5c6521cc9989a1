"""Document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Every piece of a paragraph is hashed to a wide vector of signs, and a text's fingerprint is the sum of
these vectors modulo a power of two.  Sums do not depend on order, so texts with the same paragraphs have
equal fingerprints, and a paragraph is added or taken away by adding or subtracting its own
fingerprint, without reading the rest of the text.  The square length of the difference of two
fingerprints estimates in how many pieces two texts differ, which gives their likeness.

A fingerprint is an array of integers below 2**60, each holding four signed sums of 15 bits.  Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

# Signed sums held by one integer, and their bits.
LANES, BITS = 4, 15
MASK = 2 ** (LANES * BITS) - 1
ONES = sum(1 << BITS * lane for lane in range(LANES))
# Hashes for each piece; each gives BITS integers, with a sign for every lane.
SEEDS = 3
# Up to four words of one sentence; words end after 24 characters, for scripts without spaces.
PIECE = r"[^\s.!?]{1,24}(?:[ \t]{1,4}[^\s.!?]{1,24}){0,3}"


def _pieces(text: Column) -> Column:
    """Hashes of the whole paragraphs (lines) and of the short runs of words inside them."""
    whole = F.transform(F.split(text, "\n"), lambda p: F.xxhash64(p, F.lit(1)))
    return F.concat(whole, F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p)))


def _sum(values: Column, each) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, value: (total + each(value)).bitwiseAND(F.lit(MASK)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``; null counts as empty.

    Equal for texts with the same paragraphs in any order.  An empty text has one, empty, paragraph.
    """
    def vector(pieces: Column) -> Column:
        # Bits are summed first; twice their sum less the number of pieces is the sum of the signs.
        count = _sum(pieces, lambda _: F.lit(ONES))
        hashes = F.transform(F.sequence(F.lit(1), F.lit(SEEDS)), lambda seed: F.struct(F.transform(pieces, lambda p: F.xxhash64(p, seed)).alias("of"), count.alias("count")))
        sums = F.transform(hashes, lambda h: F.array(*[
            (2 * _sum(h["of"], lambda p, bit=bit: F.shiftrightunsigned(p, bit).bitwiseAND(F.lit(ONES))) - h["count"]).bitwiseAND(F.lit(MASK)) for bit in range(BITS)]))
        return F.flatten(sums)
    # A fold over a single value computes the pieces once for all their uses.
    return F.element_at(F.transform(F.array(_pieces(F.coalesce(text, F.lit("")))), vector), 1)


def with_added(total: Column, other: Column) -> Column:
    """The fingerprint of a text with the paragraphs of ``other`` added."""
    return F.zip_with(total, other, lambda a, b: (a + b).bitwiseAND(F.lit(MASK)))


def with_removed(total: Column, other: Column) -> Column:
    """The fingerprint of a text with the paragraphs of ``other`` taken away."""
    return F.zip_with(total, other, lambda a, b: (a - b).bitwiseAND(F.lit(MASK)))


def _square_length(vector: Column) -> Column:
    half = 1 << BITS - 1

    def squares(value: Column) -> Column:
        shifted = (value + F.lit(half * ONES)).bitwiseAND(F.lit(MASK))
        lanes = [F.shiftright(shifted, BITS * lane).bitwiseAND(F.lit(2 * half - 1)) - F.lit(half) for lane in range(LANES)]
        return reduce(lambda a, b: a + b, [lane * lane for lane in lanes])
    return F.aggregate(vector, F.lit(0).cast("bigint"), lambda total, value: total + squares(value))


def likeness(a: Column, b: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal fingerprints): the share of pieces that two texts have in common.

    An estimate: its standard error is about 0.1 for texts without common pieces.
    """
    both = (_square_length(a) + _square_length(b)).cast("double")
    near = 1 - _square_length(with_removed(a, b)) / F.greatest(both, F.lit(1.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))


def as_text(vector: Column) -> Column:
    """The fingerprint in hexadecimal digits, for storing and comparing."""
    return F.array_join(F.transform(vector, lambda value: F.lpad(F.hex(value), LANES * BITS // 4, "0")), "")
