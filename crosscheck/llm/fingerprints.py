"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and from every ``WINDOW`` hashes in
a row the smallest is kept (the rightmost of equal ones) with its position. Two
texts that share a run of ``GRAM + WINDOW - 1`` characters are certain to share
a hash, so short texts and scripts without spaces are compared as well as long
ones. All steps are column expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM, WINDOW = 8, 8


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes as longs: 32 bits of hash above 32 bits that hold the position.

    The position is stored counting down from 2**31 - 1, so that the smallest
    number in a window is the smallest hash and, of equal ones, the rightmost.
    Any white space counts as one space, and none at the ends. A text shorter
    than a gram has one hash of all of it, and a text with fewer hashes than a
    window keeps the smallest of them; NULL reads as empty, and an empty text
    has one hash as well.
    """

    # Four bytes for each character, so that a gram is found without reading the text before it.
    def hashes(characters: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.floor(F.octet_length(characters) / 4).cast("int") - gram, F.lit(0)))
        return F.transform(
            starts, lambda i: F.shiftleft(F.hash(F.substring(characters, i * 4 + 1, 4 * gram)).cast("long"), 32) + (F.lit(2**31 - 1) - i)
        )

    # get() is NULL beyond the end, and least() passes over NULLs.
    def smallest(grams: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(grams) - window, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.least(*(F.get(grams, i + k) for k in range(window)))))

    spaced = F.coalesce(text, F.lit(""))
    for space in "\n\t\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    # A single space splits without a regular expression.
    words = F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")
    return let(let(F.encode(words, "UTF-32"), hashes), smallest)


def hashes_of(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int")))


def positions_of(fingerprint: Column) -> Column:
    """Character number, from 0, at which each selected gram starts."""
    return F.transform(fingerprint, lambda x: F.lit(2**31 - 1) - x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have (Dice), from 0 to 1."""
    return let(
        F.struct(hashes_of(a).alias("a"), hashes_of(b).alias("b")),
        lambda s: 2.0 * F.size(F.array_intersect(s["a"], s["b"])) / (F.size(s["a"]) + F.size(s["b"])),
    )


def show(fingerprint: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per selected hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
