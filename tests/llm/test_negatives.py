"""Hard negatives against scores of all pairs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trisk.llm.negatives import hard_negatives

ROWS = "vec_id bigint, label int, embedding array<float>, rank string"


def plain_negatives(rows, positives=5, negatives=5):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    found = []
    for anchor in (r for r in whole if r[0] % 10 == 0):
        order = sorted((-score(anchor, r), r[0], r[1]) for r in whole if r is not anchor)
        for p, positive, _ in [o for o in order if o[2] == anchor[1]][:positives]:
            hard = [(n, i) for n, i, label in order if label != anchor[1] and 80 * -p <= 100 * -n <= 100 * -p]
            found += [(anchor[0], positive, k, i, -p, -n) for k, (n, i) in enumerate(hard[:negatives], 1)]
    return Counter(found)


@pytest.mark.parametrize("block", [8, 10_000])
def test_negatives_equal_plain_version(spark, block):
    """Vectors of very different lengths, many equal ones, and rows that lack a part."""
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(400, 12)) * pick.choice([0.02, 1, 30], 400)[:, None]
    vectors[100:200] = vectors[100]
    rows = [(i, int(pick.integers(0, 3)), [float(np.float32(x)) for x in v], "mine") for i, v in enumerate(vectors)]
    rows += [(401, None, [1.0] * 12, ""), (402, 1, None, ""), (403, 1, [None] * 12, ""), (None, 1, [1.0] * 12, ""),
             (404, 1, [float("nan")] * 12, ""), (405, 1, [float("inf")] * 12, ""), (410, 1, [], ""), (420, 2, [50.0], "")]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, block=block)
    assert Counter(map(tuple, found.collect())) == plain_negatives(rows)


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([(10, 1, [1.0], ""), (20, 1, [1.0], "")], ROWS)
    for some in (rows, rows.limit(1), rows.limit(0)):
        assert hard_negatives(some, F.col("vec_id") % 10 == 0).count() == 0
