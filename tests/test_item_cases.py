"""A hand-checked item stream with a narrow sketch."""

import datetime as dt

import pytest

from tables import AFFINE_DRAWS, T0, write_root
from trisk.plans import items as I

ITEMS = [1, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 9]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("items"))
    lines = [(1, seq + 1, T0 + dt.timedelta(seconds=seq), str(x)) for seq, x in enumerate(ITEMS)]
    # Made-up delivery faults: a redelivered row and a line that is not a number.
    lines.append(lines[0])
    lines.append((1, 99, T0 + dt.timedelta(seconds=99), "1.0"))
    runs = [(1, 1, 3, 3, 1, 4, 3, None, T0), (2, 1, 3, 3, 1, 4, 2, None, T0),
            (3, 1, 3, 3, 1, 4, 10, None, T0), (4, 1, 3, 3, 100, 200, 3, None, T0)]
    draws = [(run, r, a, b) for run in (1, 2, 3, 4) for r, a, b in AFFINE_DRAWS[:3]]
    return write_root(spark, folder, item_lines=lines, sketch_runs=runs, hash_draws=draws)


def by_run(df, *cols):
    return {r["run_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_totals_and_moments(spark, root):
    rep = by_run(I.frequency_report(spark, root), "n_total", "n_in_range", "n_distinct",
                 "f2_norm", "f2_est_norm", "avg_rel_error")
    n_total, n_in, n_distinct, f2_norm, f2_est_norm, err = rep[1]
    assert (n_total, n_in, n_distinct) == (12, 11, 4)
    assert round(f2_norm, 6) == 0.289256
    assert f2_est_norm == pytest.approx(41 / 121)
    assert round(err, 6) == 0.111111
    assert rep[4][:3] == (12, 0, 0) and rep[4][3:] == (None, None, None)


def test_sketch_counters(spark, root):
    cells = {}
    for r in I.count_sketch(spark, root).where("run_id = 1").collect():
        cells.setdefault(r["rep"], [0, 0, 0])[r["bucket"]] = r["counter"]
    assert cells == {0: [3, -4, -4], 1: [0, -1, -2], 2: [4, 4, -3]}


def test_point_estimates(spark, root):
    est = {r["item"]: (r["freq"], r["est_freq"])
           for r in I.sketch_point_estimates(spark, root).where("run_id = 1").collect()}
    assert est == {1: (4, 4.0), 2: (3, 3.0), 3: (3, 4.0), 4: (1, 4.0)}


def test_second_moment(spark, root):
    f2 = by_run(I.second_moment_job(spark, root), "f2")
    est = by_run(I.second_moment_estimate(spark, root), "f2_est")
    assert f2[1] == (35,) and est[1] == (41.0,)


def test_top_k_cuts_ties_by_item(spark, root):
    top = {}
    for r in I.top_k_items(spark, root).collect():
        top.setdefault(r["run_id"], []).append((r["rank"], r["item"], r["freq"], r["phi_k"]))
    assert sorted(top[2]) == [(1, 1, 4, 3), (2, 2, 3, 3)]
    assert [x[1] for x in sorted(top[3])] == [1, 2, 3, 4]
    assert 4 not in top
    ties = [r for r in I.top_k_items_with_ties(spark, root).collect() if r["run_id"] == 2]
    assert sorted((r["rank"], r["item"]) for r in ties) == [(1, 1), (2, 2), (3, 3)]


def test_stream_quality_counts_faults(spark, root):
    q = I.item_stream_quality(spark, root).collect()[0]
    assert (q["n_rows"], q["n_deliveries"], q["n_redelivered"], q["n_invalid"], q["n_items"]) == (
        14, 13, 1, 1, 12)


def test_sketch_of_a_split_equals_sketch_of_the_whole(spark, root):
    from trisk.operators.sketch import sketch_cells, update_sketch

    job = I.ItemJob(spark, root)
    hist = job.run_hist
    left = hist.where("item % 2 = 0")
    right = hist.where("item % 2 = 1")
    folded = update_sketch(sketch_cells(left, job.draws), right, job.draws)
    whole = sketch_cells(hist, job.draws)
    assert sorted(map(tuple, folded.where("counter != 0").collect())) == sorted(
        map(tuple, whole.where("counter != 0").collect()))
