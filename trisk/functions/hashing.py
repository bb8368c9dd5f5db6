"""Seeded hash families used to colour vertices, group edges and sketch items.

All arithmetic is exact 64-bit: inputs are reduced modulo the prime before
any product, so ids near the 64-bit limits and negative ids never overflow
and always give non-negative residues.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the affine family h(x) = (a*x + b) mod p.
HASH_PRIME = 8191

# Modulus of the polynomial family (the Mersenne prime 2^31 - 1).
POLY_PRIME = 2_147_483_647


def _col(x) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def affine_residue(x, a, b) -> Column:
    """``(a*x + b) mod 8191`` in [0, 8190], exact for every long ``x``."""
    p = F.lit(HASH_PRIME).cast("bigint")
    reduced = F.pmod(_col(x).cast("bigint"), p)
    return F.pmod(_col(a).cast("bigint") * reduced + _col(b).cast("bigint"), p)


def affine_color(x, a, b, colors) -> Column:
    """Colour of vertex ``x``: the affine residue modulo ``colors``."""
    return (affine_residue(x, a, b) % _col(colors).cast("bigint")).cast("int")


def affine_bucket(x, a, b, width) -> Column:
    """Count Sketch bucket of item ``x``: the affine residue modulo ``width``."""
    return (affine_residue(x, a, b) % _col(width).cast("bigint")).cast("int")


def affine_sign(x, a, b) -> Column:
    """Count Sketch sign of item ``x``: +1 for an odd residue, -1 for even."""
    return F.when(affine_residue(x, a, b) % 2 == 1, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def edge_group(salt, src, dst, groups) -> Column:
    """Salted pseudo-random group of an edge, independent of physical layout.

    The first 8 hex digits of MD5 of the text ``'salt,src,dst'`` (decimal ids,
    ``-`` for negatives), read as an unsigned number, modulo ``groups``.
    """
    text = F.concat_ws(",", _col(salt).cast("string"), _col(src).cast("string"),
                       _col(dst).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head % _col(groups).cast("bigint")).cast("int")


def poly_coefficient(seed: int, role: str, rep: int, power: int) -> int:
    """Coefficient of ``x**power`` for the polynomial family.

    The first 15 hex digits of ``md5("seed,role,rep,power")``, reduced modulo
    2^31 - 1. Derived from the seed alone, so results are reproducible.
    """
    digest = hashlib.md5(f"{seed},{role},{rep},{power}".encode()).hexdigest()
    return int(digest[:15], 16) % POLY_PRIME


def poly_hash(x, coefficients) -> Column:
    """Degree-3 polynomial hash modulo 2^31 - 1 (four-wise independent).

    ``coefficients`` are four Columns or ints, constant term first. Horner's
    rule with a reduction after every step keeps each product below 2^62.
    """
    p = F.lit(POLY_PRIME).cast("bigint")
    xr = F.pmod(_col(x).cast("bigint"), p)
    c0, c1, c2, c3 = [_col(c).cast("bigint") for c in coefficients]
    acc = c3
    for c in (c2, c1, c0):
        acc = F.pmod(acc * xr + c, p)
    return acc


def poly_repetitions(seed: int, reps: int, roles: list[str]) -> Column:
    """Literal array with one struct per repetition: ``rep`` and ``<role><j>`` coefficients.

    Use with ``F.inline`` to give every row one copy per repetition with its
    hash coefficients, without joining to a parameter table.
    """
    structs = []
    for r in range(reps):
        fields = [F.lit(r).alias("rep")]
        fields += [F.lit(poly_coefficient(seed, role, r, j)).cast("bigint").alias(f"{role}{j}")
                   for role in roles for j in range(4)]
        structs.append(F.struct(*fields))
    return F.array(*structs)
