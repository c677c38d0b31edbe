"""Fingerprints that near copies have in common: I-Match over randomised lexicons.

A text's distinct terms are kept if their inverse document frequency lies in a band: neither words
that most documents use nor words that hardly any other has.  The kept terms are sorted and hashed
once for each of several random subsets of the lexicon, and a change to the text only alters the
hashes of the subsets that hold a changed term.  Subsets are about as many times smaller
than the lexicon as the text has terms, so that each holds about one of them: with larger
subsets every edit would change all hashes of a long text.  Each text uses subsets of three
sizes, from the power of two below its number of terms, to have some in common with longer ones.

The lexicon is a bitmap of ``SLOTS`` hashed terms, whatever the size of the corpus, and goes
to every task as a constant.  Document frequencies are counted for the slots, so terms that share
one are in the band together.  All work is done by built-in functions, a row at a time, so the
rows stay where they are.

Terms are runs of letters and digits, lower-cased.  A text without terms in the band is
fingerprinted by all its terms, and one without any, null and empty ones too, has an empty
fingerprint.  Equal texts have equal fingerprints, repeated rows too.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
SUBSETS = 16  # random subsets of the lexicon of each size
SIZES = 3  # sizes of subsets used for a text
_HASH_BITS = 48  # of a signature; the size and number of its subset stand above them


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms."""
    words = F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _slot(term: Column) -> Column:
    return F.pmod(term, F.lit(SLOTS)).cast("int")


def _power(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def learn_lexicon(docs: DataFrame, text: str = "text", least: float = 0.001, most: float = 0.5) -> Column:
    """The terms that at least ``least`` and at most ``most`` of all documents hold, as a constant.

    The default band is an inverse document frequency of ln 2 to ln 1000.  In a corpus of fewer
    than ``1 / most`` documents no term is in the band.
    """
    slots = docs.select(F.explode(F.array_distinct(F.transform(_terms(F.col(text)), _slot))).alias("slot"))
    n = docs.count()
    often = slots.groupBy("slot").count().where(F.col("count").between(math.ceil(least * n), math.floor(most * n)))
    word = F.shiftright("slot", 6).alias("word")
    words = often.groupBy(word).agg(F.bit_or(_power(F.col("slot").bitwiseAND(63))).alias("bits"))
    bits = [0] * (SLOTS // 64)
    for r in words.collect():  # at most SLOTS / 64 rows
        bits[r["word"]] = r["bits"]
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def _subset(term: Column, size: Column) -> Column:
    """The random subset that a term belongs to, of 2 ** size; a larger size divides each subset."""
    return F.pmod(F.shiftright(term, 20), _power(size))


def _signatures(terms: Column, size: Column) -> Column:
    """A hash of the sorted terms in each of the first subsets that holds any."""

    def sign(i: Column, own: Column) -> Column:
        place = F.shiftleft(size.cast("long") * SUBSETS + i, _HASH_BITS)
        return F.when(F.size(own) > 0, place.bitwiseOR(F.xxhash64(own).bitwiseAND(F.lit((1 << _HASH_BITS) - 1))))

    each = lambda i: _given(F.filter(terms, lambda t: _subset(t, size) == i), lambda own: sign(i, own))
    return F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), each))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The signatures of a text in all its subsets: an array of longs, never null."""
    known = lambda t: F.getbit(F.get(lexicon, F.shiftright(_slot(t), 6)), _slot(t).bitwiseAND(63)) == 1
    used = lambda terms: _given(F.filter(terms, known), lambda banded: F.when(F.size(banded) > 0, banded).otherwise(terms))
    drawn = lambda terms, size: F.array_sort(F.filter(terms, lambda t: _subset(t, size) < SUBSETS))  # holds those of larger sizes
    sign = lambda terms, size: _given(drawn(terms, size), lambda few: F.concat(*[_signatures(few, size + i) for i in range(SIZES)]))
    size = lambda terms: F.length(F.bin(F.size(terms).cast("long"))) - 1
    return _given(_given(_terms(text), used), lambda terms: _given(size(terms), lambda n: sign(terms, n)))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts' terms is the same, from 0 to 1, by their fingerprints.

    Of the subsets of a size that both fingerprints have, and in which either text has terms, the
    share with equal hashes.  Texts whose numbers of terms differ more than eightfold have no
    such subsets and likeness 0; equal fingerprints have likeness 1, empty ones too.
    """
    place = lambda s: F.shiftright(s, _HASH_BITS)
    size = lambda s: F.floor(place(s) / SUBSETS)
    places = lambda own, sizes: F.transform(F.filter(own, lambda s: F.array_contains(sizes, size(s))), place)
    subsets = lambda a, b: _given(F.array_intersect(F.transform(a, size), F.transform(b, size)), lambda sizes: F.size(F.array_union(places(a, sizes), places(b, sizes))))
    score = lambda a, b: F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), subsets(a, b)), F.lit(0.0)))
    return _given(F.struct(a.alias("a"), b.alias("b")), lambda both: score(both["a"], both["b"]))


def spelled(fingerprint: Column) -> Column:
    """The fingerprint as text: hexadecimal signatures joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda s: F.hex(s)), ",")
