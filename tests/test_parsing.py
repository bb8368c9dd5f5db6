from pyspark.sql import functions as F

from trisk.functions.parse import edge_fields, strict_long

# Made-up landed lines covering every accepted and rejected form.
ITEM_CASES = [
    ("42", 42), ("+42", 42), ("-42", -42), ("007", 7), ("-0", 0), ("  5 \t", 5), ("5\r", 5),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("9223372036854775808", None), ("", None), ("   ", None), ("1.0", None), ("1e0", None),
    ("0x10", None), ("１２", None), ("item 4", None), ("4 5", None), ("4,5", None),
    ("+", None), ("--1", None), ("1_000", None), (None, None),
]

EDGE_CASES = [
    ("1,2", (1, 2)), (" 1 , 2 ", (1, 2)), ("1,2,7", (1, 2)), ("1,2\r", (1, 2)), ("+1,-2", (1, -2)),
    ("2,1", (2, 1)), ("3,3", (3, 3)), ("src,dst", None), ("", None), ("# note", None),
    ("1\t2", None), ("1.5,2", None), ("1,", None), (",2", None), ("1", None), ("1,n/a", None),
    ("99999999999999999999,1", None), ("１,2", None),
]


def test_strict_long(spark):
    df = spark.createDataFrame([(s,) for s, _ in ITEM_CASES], "s string")
    got = [r[0] for r in df.select(strict_long(F.col("s"))).collect()]
    assert got == [v for _, v in ITEM_CASES]


def test_edge_fields(spark):
    df = spark.createDataFrame([(s,) for s, _ in EDGE_CASES], "s string")
    src, dst = edge_fields(F.col("s"))
    got = [None if r[0] is None else (r[0], r[1]) for r in df.select(src, dst).collect()]
    assert got == [v for _, v in EDGE_CASES]
