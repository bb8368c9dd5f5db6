"""Every corpus job with a definite result, compared with a plain version on whole small tables."""

import os
import zlib
from collections import Counter, defaultdict

import plain
import pytest

from trisk.llm import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def compare(found, expected):
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_quality_statistics(spark, root):
    found = jobs.quality_verdicts(spark, root).collect()
    compare([r[:7] for r in found],
            [(d.doc_id, *plain.statistics(d.text)) for d in table(spark, root, "documents")])
    assert not any(r.kept and r.base_failed for r in found)


def test_benchmark_leaks(spark, root):
    items = [(b.item_id, b.text) for b in table(spark, root, "benchmark")]
    compare(jobs.benchmark_leaks(spark, root).collect(),
            [(d.doc_id, *plain.leaks(d.text, items)) for d in table(spark, root, "documents")])


def test_near_duplicate_groups(spark, root):
    docs = [(d.doc_id, d.text) for d in table(spark, root, "documents")]
    compare(jobs.near_duplicate_groups(spark, root).collect(), plain.near_groups(docs))


def test_secret_findings(spark, root):
    expected = [(d.doc_id, *plain.secrets(d.text)) for d in table(spark, root, "documents")]
    compare(jobs.secret_findings(spark, root).collect(), expected)
    # The second run finds everything in its ledger.
    compare(jobs.secret_findings(spark, root).collect(), expected)


def test_source_mix(spark, root):
    docs = table(spark, root, "documents")
    found = jobs.source_mix(spark, root).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter(
        (d.doc_id, len(plain.words(d.text))) for d in docs)
    assert found and all(r.taken in (0, r.size, 2 * r.size) for r in found)
    sizes, largest = defaultdict(int), 0
    for d in docs:
        sizes[d.source] += len(plain.words(d.text))
        largest = max(largest, len(plain.words(d.text)))
    source = {d.doc_id: d.source for d in docs}
    taken, target = defaultdict(int), plain.targets(sizes)
    for r in found:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2 * largest
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= largest
    compare(found, jobs.source_mix(spark, root).collect())


def test_url_verdicts(spark, root):
    found = {r.page_id: r for r in jobs.url_verdicts(spark, root).collect()}
    pages = table(spark, root, "pages")
    assert len(found) == len({p.page_id for p in pages})
    for p in pages:
        host, path, (rule, verdict) = plain.url_rule(p.url)
        assert found[p.page_id][1:4] == (host, path, rule)
        assert found[p.page_id].verdict == verdict if rule else found[p.page_id].verdict in ("allow", "block")


def test_shard_layout(spark, root):
    found = jobs.shard_layout(spark, root).collect()
    compare([r[:3] for r in found],
            [(d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode()))
             for d in table(spark, root, "documents")])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_chat_texts(spark, root):
    expected, comparable = plain.chat_texts(table(spark, root, "conversations"))
    found = {tuple(r) for r in jobs.chat_texts(spark, root).collect()}
    assert expected and {r for r in found if r[0] in comparable} - expected == set()
    if len(comparable) == len({r.conv_id for r in table(spark, root, "conversations")}):
        assert found == expected


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.9)])
def test_scores_of_documents_that_were_not_learnt_from(spark, data_dir, job, label, least):
    root = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r[label] for r in table(spark, root, "labels") if r[label] is not None}
    rows = [(r.score, labels[r.doc_id]) for r in job(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert all(r.held_out == plain.held_out(r.doc_id) for r in job(spark, root).limit(20).collect())
    assert plain.auc(rows) >= least
