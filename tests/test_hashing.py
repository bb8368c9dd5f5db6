import hashlib

from pyspark.sql import functions as F

from trisk.functions.hashing import (
    POLY_PRIME,
    affine_bucket,
    affine_color,
    affine_sign,
    edge_group,
    poly_coefficient,
    poly_hash,
)

IDS = [0, 1, 7, 8190, 8191, 8192, -1, -8191, -123456789, 9223372036854775807,
       -9223372036854775808, 4093]


def test_affine_matches_exact_integer_arithmetic(spark):
    a, b = 5003, 77
    df = spark.createDataFrame([(x,) for x in IDS], "x long")
    rows = df.select("x", affine_color("x", a, b, 4).alias("c"),
                     affine_bucket("x", a, b, 31).alias("k"),
                     affine_sign("x", a, b).alias("s")).collect()
    for r in rows:
        residue = (a * r["x"] + b) % 8191
        assert r["c"] == residue % 4
        assert r["k"] == residue % 31
        assert r["s"] == (1 if residue % 2 == 1 else -1)


def test_ids_equal_modulo_prime_share_colour(spark):
    df = spark.createDataFrame([(1,), (8192,), (16383,)], "x long")
    colours = {r[0] for r in df.select(affine_color("x", 1237, 4021, 8)).collect()}
    assert len(colours) == 1


def test_edge_group_is_salted_md5(spark):
    pairs = [(1, 2), (-5, 7), (3, 9223372036854775807)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = [r[0] for r in df.select(edge_group(42, F.col("src"), F.col("dst"), 5)).collect()]
    want = [int(hashlib.md5(f"42,{u},{v}".encode()).hexdigest()[:8], 16) % 5 for u, v in pairs]
    assert got == want


def test_poly_hash_matches_python(spark):
    coeffs = [poly_coefficient(42, "bucket", 0, j) for j in range(4)]
    assert coeffs == [1847849764, 1411007282, 30921076, 172975249]
    df = spark.createDataFrame([(x,) for x in IDS], "x long")
    got = [r[0] for r in df.select(poly_hash(F.col("x"), coeffs)).collect()]
    for x, h in zip(IDS, got):
        xr = x % POLY_PRIME
        want = sum(c * pow(xr, j, POLY_PRIME) for j, c in enumerate(coeffs)) % POLY_PRIME
        assert h == want
