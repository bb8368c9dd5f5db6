"""Heavy ranges and hourly sketches against plain counts."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tables import T0, write_root
from trisk.plans import hourly
from trisk.plans.concentration import heavy_item_ranges
from trisk.plans.items import ItemJob

EDGE = 2 ** 63


def plain_ranges(items):
    """All levels from the bottom, with every block of every level."""
    n, found = len(items), []
    total, own = Counter(items), Counter(items)
    for level in range(64):
        if level:
            total, own = ({b: sum(c) for b, c in _halved(x).items()} for x in (total, own))
        for block, count in own.items():
            if count * 100 >= n:
                found.append((block << level, ((block + 1) << level) - 1, total[block], count))
                own[block] = 0
    return sorted(found)


def _halved(counts):
    wider = defaultdict(list)
    for block, n in counts.items():
        wider[block >> 1].append(n)
    return wider


def run(run_id, stream_id, lo=-EDGE, hi=EDGE - 1):
    return (run_id, stream_id, 1, 1, lo, hi, 1, None, T0)


def test_heavy_ranges(spark, scratch):
    draw = random.Random(1)
    streams = {1: [7] * 30 + [draw.randrange(-4000, 4000) for _ in range(900)] + [-EDGE, EDGE - 1, -1, 0] * 9,
               2: [draw.randrange(-EDGE, EDGE) for _ in range(700)], 3: [5],
               4: [int(draw.gauss(10 ** 6, 300)) for _ in range(2000)]}
    lines = [(s, i, T0, str(x)) for s, items in streams.items() for i, x in enumerate(items)]
    root = write_root(spark, scratch, item_lines=lines + lines[:50],
                      sketch_runs=[run(s, s) for s in streams] + [run(8, 1, -100, 2000), run(9, 3, 6, 9), run(10, 77)])
    found = defaultdict(list)
    for r in heavy_item_ranges(spark, root).collect():
        found[r.run_id].append(tuple(r)[1:])
    expected = {s: plain_ranges(items) for s, items in streams.items()}
    expected[8] = plain_ranges([x for x in streams[1] if -100 <= x <= 2000])
    assert {s: sorted(rows) for s, rows in found.items()} == expected
    assert all(len(rows) <= 100 for rows in found.values())


def plain_days(lines, lo, hi):
    """Exact distinct numbers of ``(hour, item)`` pairs per trailing day; an item of None is an invalid line."""
    hours = {h for h, _ in lines}
    return {h: len({x for at, x in lines if h - 24 < at <= h and x is not None and lo <= x <= hi})
            for h in range(min(hours), max(hours) + 1)}


def test_trailing_days_in_any_order_and_pieces(spark, scratch):
    draw = random.Random(2)
    rows = [(draw.choice([0, 1, 2, 30, 31, 60]), draw.randrange(40_000)) for _ in range(60_000)] + [(90, None), (95, None)]
    lines = [(1, i, T0 + dt.timedelta(hours=h, seconds=i % 3600), "n/a" if x is None else f"+{x}")
             for i, (h, x) in enumerate(rows)]
    root = write_root(spark, f"{scratch}/in", item_lines=lines, sketch_runs=[run(1, 1), run(2, 1, 50, 60), run(3, 5)])
    found = hourly.trailing_day_distinct_items(spark, root).collect()
    for number, lo, hi in ((1, 0, 40_000), (2, 50, 60)):
        exact = plain_days(rows, lo, hi)
        estimates = {(r.hour - T0).total_seconds() / 3600: r.n_distinct_est for r in found if r.run_id == number}
        assert estimates.keys() == exact.keys()
        assert all(abs(estimates[h] - n) <= 0.02 * n for h, n in exact.items())
    assert {r.run_id for r in found} == {1, 2}

    # In pieces, in another order, with lines delivered again.
    job, folder = ItemJob(spark, root), f"{scratch}/pieces"
    for piece in range(3):
        hourly.add_lines(job.lines.where(F.col("seq") % 4 >= piece).repartition(1).sortWithinPartitions("line"), job.runs, folder)
    hourly.add_lines(job.lines.where("seq % 4 = 3"), job.runs, folder)
    summaries = hourly.read_summaries(spark, folder)
    assert sorted(hourly.trailing_distinct(summaries).collect()) == sorted(found)
    single = spark.createDataFrame(lines, job.lines.schema).coalesce(1)
    hourly.add_lines(single, job.runs, f"{scratch}/single")
    assert sorted(hourly.trailing_distinct(hourly.read_summaries(spark, f"{scratch}/single")).collect()) == sorted(found)
    between = hourly.distinct_between(summaries, F.lit(T0 + dt.timedelta(hours=1)), F.lit(T0 + dt.timedelta(hours=30)))
    exact = len({x for h, x in rows if 1 <= h <= 30})
    assert {r.run_id: r.n_distinct_est for r in between.collect()}[1] == pytest.approx(exact, rel=0.02)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_tables(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    job = ItemJob(spark, root)
    items = defaultdict(list)
    for r in job.run_hist.collect():
        items[r.run_id] += [r.item] * r.freq
    found = defaultdict(list)
    for r in heavy_item_ranges(spark, root).collect():
        found[r.run_id].append(tuple(r)[1:])
    assert {s: sorted(rows) for s, rows in found.items()} == {s: plain_ranges(x) for s, x in items.items()}
    pairs = defaultdict(list)
    hour = hourly.hour_number(F.col("recv_ts"))
    parsed = job.lines.select("stream_id", hour.alias("h"), hourly.strict_long(F.col("line")).alias("item")).distinct()
    for r in parsed.collect():
        pairs[r.stream_id].append((r.h, r.item))
    days = defaultdict(dict)
    for r in hourly.trailing_day_distinct_items(spark, root).withColumn("h", hourly.hour_number(F.col("hour"))).collect():
        days[r.run_id][r.h] = r.n_distinct_est
    for r in job.runs.collect():
        exact = plain_days(pairs[r.stream_id], r.lo, r.hi) if pairs[r.stream_id] else {}
        assert days[r.run_id].keys() == exact.keys()
        assert all(abs(days[r.run_id][h] - n) <= 0.02 * n for h, n in exact.items())
