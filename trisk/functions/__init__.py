"""Column expressions: strict integer parsing and the hash families."""

from trisk.functions.hashing import (
    HASH_PRIME,
    affine_bucket,
    affine_color,
    affine_residue,
    affine_sign,
    edge_group,
    poly_hash,
)
from trisk.functions.parse import edge_fields, strict_long

__all__ = [
    "HASH_PRIME",
    "affine_bucket",
    "affine_color",
    "affine_residue",
    "affine_sign",
    "edge_group",
    "edge_fields",
    "poly_hash",
    "strict_long",
]
