"""The tree of conversation prefixes against a plain recursive version. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from trisk.llm.prefix_tree import prefix_tree
from trisk.llm.spilling import SpillingQueue

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(conversations):
    """One row per prefix of ``conversations``, which maps ids to lists of (role, text)."""
    members, children, rows = defaultdict(list), defaultdict(list), []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def visit(node):
        below = [visit(child) for child in children[node]]
        leaves = sum(n for n, _ in below) or 1
        saved = sum(s for _, s in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return Counter(rows)


@pytest.mark.parametrize("shard_size", [3, 1000])
def test_tree_equals_plain_version(spark, shard_size):
    """Few different turns, so that many openings are shared, also between shards."""
    pick = random.Random(5)
    conversations = {c - 50: [(pick.choice(["user", ""]), pick.choice(["", "ja", "nö", "x" * 50]))
                              for _ in range(pick.choice([0, 1, 2, 5, 40]))] for c in range(300)}
    # A third of all conversations are equal.
    conversations |= {c: [("user", "same"), ("assistant", "answer")] for c in range(1000, 1150)}
    rows = [(c, i, role or None, text or None, "mine") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    rows += [(None, 0, "user", "no conversation", "mine")]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = prefix_tree(spark.createDataFrame(rows, TURNS), ids, shard_size)
    assert Counter(map(tuple, found.collect())) == plain_tree(conversations)


def test_turn_order_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 2, "b", "2", ""), (1, None, "a", "1", ""), (1, 2, "b", "2", "")], TURNS)
    expected = plain_tree({1: [("a", "1"), ("b", "2"), ("b", "2")]})
    assert Counter(map(tuple, prefix_tree(turns).collect())) == expected
    assert prefix_tree(turns.limit(0)).count() == 0


def test_queue_spills_and_keeps_order():
    pick, queue, held, out = random.Random(1), SpillingQueue(room=50, chunk=7), [], []
    for _ in range(3000):
        if held and pick.random() < 0.4:
            out.append(queue.pop())
            held.sort()
            assert out[-1] == held.pop(0)
        else:
            held.append((pick.randrange(1000), len(out)))
            queue.push(held[-1])
    assert queue.spilled and queue.peek() == min(held)
    assert [queue.pop() for _ in held] == sorted(held) and queue.peek() is None
