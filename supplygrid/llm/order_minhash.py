"""Order MinHash fingerprints: alike where texts share words in the same order.

A text's k-mers are its runs of K words, each numbered by how often the same run occurred
before.  A random order of all numbered k-mers is cut into BINS equal ranges, and the two
smallest of a text in each range are kept, put back into text order and hashed as a pair.  A
range with fewer than two takes the next ones of the order, so short texts have pairs as well.
Two texts share a pair when they share both k-mers and have them in the same order, so the
share of equal pairs falls with the edit distance, not only with the words in common.

Everything is an expression of built-in functions over one row: no shuffle, whatever the
text's length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 3
BINS = 64
_WORD = r"\S{1,24}"  # cuts a longer word, so text without spaces has k-mers too
_PLACE = 26  # bits of a word's place in its text
_RANK = 31  # bits of a k-mer's place within its range


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _occurrence(packed: Column, i: Column) -> Column:
    """How many entries right before ``packed[i]`` have its k-mer, found by halving steps."""
    def same(distance: Column) -> Column:
        return (i >= distance) & (F.shiftright(F.get(packed, i - distance), _PLACE)
                                  == F.shiftright(F.get(packed, i), _PLACE))

    steps = F.array(*[F.lit(1 << b) for b in reversed(range(_PLACE))])
    return F.when(same(F.lit(1)), F.aggregate(steps, F.lit(0), lambda d, s: F.when(same(d + s), d + s).otherwise(d))
                  ).otherwise(F.lit(0))


def signature(text: Column) -> Column:
    """Sorted array of (range number, pair hash) packed into longs, one for each range.

    Null and empty texts, and those of white space, have an empty signature.
    """
    def kmers(words: Column) -> Column:
        """Hash of each k-mer (upper bits) with its place; sorting brings equal k-mers together."""
        places = F.slice(F.sequence(F.lit(0), F.size(words)), 1, F.greatest(
            F.size(words) - (K - 1), F.least(F.size(words), F.lit(1))))
        return F.sort_array(F.transform(places, lambda i: F.shiftleft(F.shiftright(
            F.xxhash64(*[F.get(words, i + j) for j in range(K)]), _PLACE), _PLACE).bitwiseOR(i.cast("long"))))

    def numbered(packed: Column) -> Column:
        """Range number, rank within the range and place of every occurrence-numbered k-mer, sorted."""
        rank = F.transform(packed, lambda x, i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(
            F.shiftright(x, _PLACE), _occurrence(packed, i)), 64 - 6 - _RANK), _PLACE).bitwiseOR(
            x.bitwiseAND(F.lit((1 << _PLACE) - 1))))
        return F.sort_array(rank)

    def bin_of(x: Column) -> Column:
        return F.shiftright(x, _RANK + _PLACE)

    def rank_of(x: Column) -> Column:
        return F.shiftright(x, _PLACE)

    def place_of(x: Column) -> Column:
        return x.bitwiseAND(F.lit((1 << _PLACE) - 1))

    def smallest(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, i: (i < 2) | (bin_of(F.get(ranked, i - 2)) != bin_of(x)))

    def pairs(kept: Column) -> Column:
        """For each range, the first two k-mers from its start on; after the last range comes the first."""
        n = F.size(kept)

        def from_here(i: Column) -> Column:
            """The pair that starts at ``kept[i]``, for its range and the empty ones before it."""
            x, second = F.get(kept, i % n), F.get(kept, (i + 1) % n)
            ordered = F.when(n == 1, F.xxhash64(rank_of(x))).when(
                place_of(x) < place_of(second), F.xxhash64(rank_of(x), rank_of(second))).otherwise(
                F.xxhash64(rank_of(second), rank_of(x)))
            low = F.when(i == 0, F.lit(0).cast("long")).otherwise(bin_of(F.get(kept, i - 1)) + 1)
            high = F.when(i == n, F.lit(BINS - 1).cast("long")).otherwise(bin_of(x))
            return F.when(low <= high, _let(F.shiftrightunsigned(ordered, 32), lambda h: F.transform(
                F.sequence(low, high), lambda b: F.shiftleft(b, 32).bitwiseOR(h))))

        return F.when(n > 0, F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), n), from_here)))).otherwise(
            F.array().cast("array<long>"))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))
    return _let(words, lambda w: _let(kmers(w), lambda p: _let(numbered(p), lambda r: _let(smallest(r), pairs))))


def fingerprint(signature: Column) -> Column:
    """A signature as text: ten hexadecimal digits for each range."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal pairs among the ranges that either signature uses; 1 for two empty ones."""
    ranges = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)),
                                  F.transform(b, lambda x: F.shiftright(x, 32))))
    return F.when(ranges == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / ranges)
