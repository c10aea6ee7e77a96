"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted for typed fields of landing lines.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

TWO_POW_32 = 4294967296


# ---------------------------------------------------------------- parsing

def parse_int(text: Column) -> Column:
    """32-bit integer written as optional sign and digits, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """64-bit integer written as optional sign and digits, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Finite decimal number (sign, digits, optional fraction), else null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def field(parts: Column, i: int) -> Column:
    """Element ``i`` (from 0) of a split array, null when absent (ANSI-safe)."""
    return F.get(parts, i)


def fail_unless(ok: Column, message: Column) -> Column:
    """A filter condition that is true when ``ok`` and raises otherwise.

    Used as ``df.filter(fail_unless(...))``: a filter is never pruned away by
    the optimizer, so the check runs on every row the job reads.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


# ---------------------------------------------------------------- hashing

def hash_bucket32(prefix: str, key: Column) -> Column:
    """First 8 hex digits of md5(prefix || key) as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(prefix), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def hash_unit(salt: str, key: Column) -> Column:
    """A reproducible uniform number in [0, 1) decided by ``key`` and ``salt`` only."""
    return hash_bucket32(f"{salt}:", key) / F.lit(float(TWO_POW_32))


def base11_vector(h: Column, dim: int) -> Column:
    """``[((h div 11^j) mod 11 - 5) / 4 for j < dim]`` for a non-negative long ``h``."""
    comps = []
    for j in range(dim):
        digit = F.pmod(F.floor(h / F.lit(11 ** j)).cast("long"), F.lit(11))
        comps.append(((digit - 5) / F.lit(4.0)).cast("double"))
    return F.array(*comps)


def id_factor_vector(id_col: Column, rank: int = 8) -> Column:
    """Formula-defined factors of an integer id: multiplicative hash, base-11 digits."""
    h = F.pmod(id_col.cast("long") * F.lit(2654435761), F.lit(TWO_POW_32))
    return base11_vector(h, rank)


def word_formula_vector(word: Column, dim: int = 8) -> Column:
    """Formula-defined vector of a word: md5 of ``'w2v:' || word``, base-11 digits."""
    return base11_vector(hash_bucket32("w2v:", word), dim)


# ---------------------------------------------------------------- text

def tokenize(text: Column) -> Column:
    """Split at every U+0020 space, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, so ``'a  b '`` gives ``['a', '', 'b']``,
    the empty string gives ``['']`` and a string of only spaces gives ``[]``.
    Tabs and other white space are ordinary characters.  Null stays null.
    """
    trimmed = F.rtrim(text)
    return (F.when(text.isNull(), F.lit(None))
            .when((text != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


# ---------------------------------------------------------------- vectors

def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def dot_fixed(a: Column, b: Column, dim: int) -> Column:
    """Dot product of arrays of known length, unrolled into plain arithmetic."""
    total = F.lit(0.0)
    for j in range(dim):
        total = total + F.get(a, j) * F.get(b, j)
    return total


def sq_distance_to(point: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a constant vector."""
    total = F.lit(0.0)
    for j, c in enumerate(center):
        d = F.get(point, j) - F.lit(float(c))
        total = total + d * d
    return total


def zeros(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0), dim)
