"""Nulls, empty and long texts, repeated rows, empty tables and clashing columns.

All texts, credentials and chat turns here are made up for the tests.
"""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from trisk.llm import jaccard, mixing, sharding
from trisk.llm.chat import render_conversations
from trisk.llm.common import row_key
from trisk.llm.decontamination import find_passages, without_passages
from trisk.llm.line_quality import apply_quality_rules
from trisk.llm.quality_model import score_quality, train_quality_model
from trisk.llm.secret_scan import read_ledger, scan_versions
from trisk.llm.text_groups import near_copy_groups, sketch
from trisk.llm.toxicity import score_toxicity, train_toxicity_model
from trisk.llm.url_rules import judge_urls, mine_rules

# Names that the operators use for results or steps of their own.
CLASHES = ["n_words", "score", "kept", "shard", "slot", "blob", "hit_starts", "copies", "node", "row"]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = " ".join(f"w{i % 9973}" for i in range(250_000))


@pytest.fixture(scope="module")
def docs(spark):
    base = " ".join(f"word{i}" for i in range(80))
    rows = [(1, base, "en", "a", 1), (1, base, "en", "a", 1), (2, base + " more", None, None, None),
            (3, None, "en", "a", 0), (4, "", "en", "b", 0), (None, base.upper(), "en", "b", 5),
            (None, None, None, None, None), (5, " \t\n ", "de", "c", 4), (6, LONG, "en", "a", 9),
            (7, LONG + " end", "en", "a", 9), (8, "kurz und gut", "de", "c", 12)]
    df = spark.createDataFrame(rows, DOCS)
    return df.select("*", *[F.lit("mine").alias(c) for c in CLASHES]).cache()


def test_quality_rules(docs):
    found = apply_quality_rules(docs).collect()
    assert len(found) == 11
    assert all(r.kept == (r.n_words >= 50 and r.doc_id not in (6, 7)) for r in found if r.n_words < 1000)
    assert {r.lang for r in found} == {"en", "de", None}
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_boilerplate_lines_go_and_depleted_documents_are_rejected(spark):
    menu = "home about contact imprint " * 20
    rows = [(i, f"{menu}\n" + " ".join(f"t{i}x{k}" for k in range(100 if i else 2)), "en", "host", 0)
            for i in range(30)] + [(99, menu, "en", "other", 0)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert "imprint" not in found[1].clean_text and found[1].clean_text.startswith("t1x0")
    assert not found[0].kept
    assert found[99].clean_text == menu


def test_hosts_of_any_size_lose_the_same_lines(spark):
    """Of the texts of either host, 10 percent hold a licence line and 0.4 percent a short sentence."""
    rows = []
    for host, size in (("small", 150), ("large", 1500)):
        for i in range(size):
            own = " ".join(f"{host}{i}x{k}" for k in range(60))
            shared = ["under the usual licence"] * (i % 10 == 0) + ["he left"] * (i % 250 == 1)
            rows.append((len(rows), "\n".join([own, *shared]), "en", host, 0))
    docs = spark.createDataFrame(rows, DOCS)
    lost = (apply_quality_rules(docs).where("clean_text != text")
            .select("source", F.expr("substring(text, length(clean_text) + 2)").alias("line")))
    assert {tuple(r) for r in lost.collect()} == {(h, "under the usual licence") for h in ("small", "large")}


def test_near_copies_leave_the_first_stages_as_one_whole_document(spark):
    word = lambda i, k: f"w{i * 7919 % 1009}" if i != 3 * k else f"own{k}"
    copies = ["\n".join(" ".join(word(i, k) for i in range(at, at + 20)) for at in range(0, 300, 20))
              for k in range(100)]
    docs = spark.createDataFrame([(k, t, "en", "host", len(t)) for k, t in enumerate(copies)], DOCS)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "")
    assert [(r.doc_id, r.text) for r in docs.collect()] == [(0, copies[0])]


def test_near_duplicates(spark, docs):
    found = jaccard.near_duplicates(docs).collect()
    expected = plain.near_groups([(r.doc_id, r.text) for r in docs.collect()])
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    kept = jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, 8, None}
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_a_chain_of_similar_sets_becomes_a_star():
    names = [b"%03d" % i for i in range(200)]
    chain = [(names[i], names[i - 1]) for i in range(199, 0, -1)] + [(b"y", b"x")]
    links = jaccard.star_links(chain).to_pylist()
    assert {(link["a"], link["b"]) for link in links} == {(name, b"000") for name in names[1:]} | {(b"y", b"x")}


@pytest.mark.parametrize("tile", [400, 2000])
def test_near_duplicates_in_divided_groups(spark, tile):
    """A chain of texts, each similar only to its neighbours, stays one group over many tiles."""
    word = lambda i: f"v{i}"
    chain = [(i, " ".join(map(word, range(8 * i, 8 * i + 120)))) for i in range(40)]
    apart = [(100 + i, " ".join(map(word, [*range(i * 3, i * 3 + 60), *range(5000 + 99 * i, 5060 + 99 * i)])))
             for i in range(20)]
    rows = chain + apart
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), tile).collect()
    assert sorted(map(tuple, found)) == sorted(plain.near_groups(rows))


def test_large_key_groups_are_refined(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_GROUP", 3)
    rows = [(i, " ".join(f"c{k}" if k != 7 * i % 90 else f"own{i}" for k in range(100))) for i in range(30)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == sorted(plain.near_groups(rows))


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame(
        [("x", "Word3, word4 word5 word6 word7 word8 word9 word10 word11 word12 word13"), ("y", "KURZ und"),
         ("z", None), (None, "gut"), ("x", "")], "item_id string, text string")
    for most in (10 ** 6, 40):
        found = find_passages(docs, items, max_bytes=most).collect()
        hits = {r.doc_id: (r.hit_starts, r.hit_ends, r.hit_items) for r in found if r.doc_id}
        assert hits[1] == hits[2] == ([3], [14], ["x"])
        assert hits[8] == ([0], [3], ["y"])
        assert hits[3] == hits[4] == ([], [], [])
    # Two words of an item are no reason to drop document 8, unless asked for.
    kept = without_passages(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, 8, None}
    assert {r.doc_id for r in without_passages(docs, items, min_words=1).collect()} == {3, 4, 5, 6, 7, None}
    assert find_passages(docs, items.limit(0)).where("size(hit_starts) > 0").count() == 0


def test_mixing(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(plain.words(r.text) for r in mixed.collect())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_sharding(docs):
    placed = sharding.assign_shards(docs, 4, ["doc_id", "text"]).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(i % 4, i // 4) for i in sorted(range(11), key=lambda i: (i % 4, i))]
    assert sharding.assign_shards(docs.limit(0), 4, ["doc_id"]).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 10, 1000, 1023, 4097])
def test_places_are_a_permutation(spark, rows):
    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 3).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))


def test_secret_ledger(spark, docs, scratch):
    # The credential is invented.
    more = docs.unionByName(docs.where("doc_id = 8").withColumn("text", F.lit("ü PassWord: 'abc123xyz' end")))
    found = scan_versions(more, f"{scratch}/ledger").collect()
    assert len(found) == 12
    assert [(r.kinds, r.starts, r.ends) for r in found if r.kinds] == [(["assign"], [2], [22])]
    known = read_ledger(spark, f"{scratch}/ledger").count()
    assert scan_versions(docs, f"{scratch}/ledger").count() == 11
    assert read_ledger(spark, f"{scratch}/ledger").count() == known
    added = docs.where("doc_id = 8").withColumn("text", F.lit("token=9f8e7d6c and more"))
    assert [r.kinds for r in scan_versions(added, f"{scratch}/ledger").collect()] == [["assign"]]
    assert read_ledger(spark, f"{scratch}/ledger").count() == known + 1


def test_secret_scans_at_the_same_time(spark, scratch):
    # The credentials are invented.
    texts = spark.range(60).select("id", F.concat(F.lit("secret=abcdef"), "id").alias("text"))
    with ThreadPoolExecutor(4) as pool:
        runs = list(pool.map(lambda i: scan_versions(texts.where(F.col("id") >= i), f"{scratch}/ledger").collect(), range(4)))
    assert [len(r) for r in runs] == [60, 59, 58, 57]
    assert all(x.kinds == ["assign"] for r in runs for x in r)
    assert read_ledger(spark, f"{scratch}/ledger").select("blob").distinct().count() == 60


def test_models(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1), (4, None)], "doc_id bigint, label int")
    for some in (labels, labels.limit(0)):
        scored = score_quality(docs, train_quality_model(docs, some)).collect()
        assert len(scored) == 11 and all(0 <= r.score <= 1 for r in scored)
    for some in (labels.where("label = 1"), labels.limit(0)):
        scored = score_toxicity(docs, train_toxicity_model(docs, some, 0.1)).collect()
        assert len(scored) == 11 and all(0 <= r.score <= 1 for r in scored)


def test_mined_url_rules(spark):
    # Invented hosts: all pages of the betting hosts are labelled bad.
    rows = [(f"https://{h}{i % 7}.site.org/en/{i}", bad) for i in range(60)
            for h, bad in (("bets-", True), ("news-", False))]
    labelled = spark.createDataFrame(rows + [(None, True), ("https://a.org", None)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://bets-3.site.org/fr/1", "x"), (2, "http://news-3.site.org/", "x"),
                                   (3, None, "x"), (4, "no url", "x"), (5, "http://WWW.Example.com/en/1?q=/es/", "x"),
                                   (6, "http://a.net/es/", "x")], "page_id int, url string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, labelled).collect()}
    assert found == {1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"),
                     5: ("www.example.com/en/", "allow"), 6: ("net/es/", "block")}
    assert judge_urls(pages, labelled.limit(0)).where("rule IS NULL AND verdict = 'block'").count() == 0


def test_mined_rules_equal_counting_all_combinations(spark):
    # Invented hosts and paths. One URL is repeated very often.
    draw = random.Random(5)
    rows = []
    for i in range(600):
        host, path = draw.choice(["a", "b", "c"]), draw.sample(["p", "q", "r", "s"], draw.randint(0, 3))
        bad = draw.random() < (0.95 if {"p", "q"} <= set(path) or (host == "a" and "r" in path) else 0.3)
        rows.append((f"https://{host}/{'/'.join(path)}/{i}", bad))
    rows += [("https://c/s/q/", True)] * 3000 + [("https://c/s/", False)] * 2000
    urls, bad_urls = Counter(), Counter()
    for url, bad in rows:
        host, *path = url.split("//")[1].split("/")
        tokens = [f"host={host}", *(f"path={x}" for x in path if x and not x.isdigit())]
        for n in range(1, len(tokens) + 1):
            for some in combinations(sorted(tokens), n):
                urls[some] += 1
                bad_urls[some] += bad
    sure = {t: bad_urls[t] / urls[t] for t in urls if bad_urls[t] >= 20 and bad_urls[t] / urls[t] >= 0.8}
    alone = {t for (t, *more) in sure if not more}
    expected = {t: c for t, c in sure.items() if len(t) == 1 or (len(t) <= 4 and not alone & set(t))}
    found = mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()
    assert {tuple(sorted(r.tokens)): r.confidence for r in found} == pytest.approx(expected)
    assert len(found) == len(expected) > 3 and all(r.key in r.tokens for r in found)


def test_bad_hosts_are_found_among_any_number_of_labelled_urls(spark):
    # Invented hosts. Bad are: all pages of one, and of another those under /win/ alone.
    rows = ([(f"https://bets.org/{i}", True) for i in range(20)]
            + [(f"https://mixed.org/{'win' if i < 20 else 'news'}/{i}", i < 20) for i in range(60)]
            + [(f"https://host{i % 700}.org/win/{i}", i % 3 == 0) for i in range(20_000)])
    pages = spark.createDataFrame([(1, "http://bets.org/x"), (2, "http://mixed.org/win/1"),
                                   (3, "http://mixed.org/news/1"), (4, "http://host4.org/win/")], "page_id int, url string")
    found = judge_urls(pages, spark.createDataFrame(rows, "url string, bad boolean"))
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_chat_snapshots(spark):
    # Invented turns. Conversation 2 continues 1, 3 equals 2, and 4 differs in its first turn.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|end|>"),
             (3, 1, "assistant", "hello <|end|>"), (3, 0, "user", "hi"), (3, 0, "user", "hi"),
             (4, 0, "user", "ho"), (4, 1, None, None), (None, 0, "user", "alone"), (5, None, "user", "hi")]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn bigint, role string, text string, place int")
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in render_conversations(df).collect()}
    assert found == {
        2: (2, 2, "<|user|>\nhi<|end|>\n<|assistant|>\nhello < |end|><|end|>\n"),
        4: (2, 1, "<|user|>\nho<|end|>\n<|unknown|>\n<|end|>\n"),
        None: (1, 1, "<|user|>\nalone<|end|>\n")}
    assert render_conversations(df.limit(0)).count() == 0


def test_rows_that_differ_in_where_a_null_is(spark):
    rows = spark.createDataFrame([("x y", "a", None, [None, "b"]), ("x y", None, "a", ["b", None]), ("x y", None, "a", None)],
                                 "text string, lang string, source string, extra array<string>")
    assert rows.select(row_key(rows)).distinct().count() == 3
    # The mix takes three copies of these two rows of two words, but none three times.
    mixed = mixing.mixed_documents(rows.drop("extra").limit(2)).collect()
    assert len(mixed) == 3 and len(set(mixed)) == 2
    turns = spark.createDataFrame([(1, 0, "user", None), (2, 0, None, "user")],
                                  "conv_id bigint, turn bigint, role string, text string")
    assert {(r.conv_id, r.text) for r in render_conversations(turns).collect()} == {
        (1, "<|user|>\n<|end|>\n"), (2, "<|unknown|>\nuser<|end|>\n")}
    same = spark.createDataFrame([(5, "w1 w2"), (None, "5\tw1 w2"), (5, None), (5, "")], "doc_id bigint, text string")
    assert same.select(jaccard.row_id()).distinct().count() == 4


def test_long_repetitive_texts_are_no_near_copies(spark):
    """Few different windows, each many times: the sketch must still tell the texts apart."""
    texts = spark.createDataFrame([(i, (f"a{i} b{i} c{i} d{i} e{i} f{i} " * 400).split()) for i in range(8)],
                                  "node bigint, words array<string>").select("node", sketch("words").alias("sketch"))
    assert texts.where("size(sketch) < 3").count() == 0
    assert near_copy_groups(texts).count() == 0


def test_pipeline_passes_user_columns_on(spark, docs):
    items = spark.createDataFrame([("x", "nothing like it")], "item_id string, text string")
    rules = corpus_pipeline.apply_rules(spark, docs, "")
    kept = without_passages(keep_first(rules), items)
    assert rules.columns == kept.columns == docs.columns
    assert {tuple(r[c] for c in CLASHES) for r in kept.collect()} == {("mine",) * len(CLASHES)}
    for _, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[1], corpus_pipeline.STAGES[3]):
        assert stage(spark, docs.limit(0), "").count() == 0


def keep_first(docs):
    return corpus_pipeline.keep_one_of_each_group(None, docs, "")
