"""The conversation trie against a plain tree of dictionaries. All conversations are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marquee.llm.prefix_trie import MessageQueue, build_trie, end_digests


def brute_force(conversations: dict) -> dict:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    out, totals = {}, {}
    for key in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[key]]
        saved = (len(members[key]) - 1) * len(key[-1][1]) if key else 0
        totals[key] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(map(str, sorted(c for c in members[key] if len(conversations[c]) == len(key))))
        parent = min(members[key[:-1]]) if key else None
        out[min(members[key]), len(key)] = (parent, len(members[key]), len(below), *totals[key], ends)
    return out


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(3)
    said = [("user", "Hi"), ("user", ""), ("", "Hi"), ("assistant", "Olá 🙂"), ("system", "x" * 300)]
    made = {}
    for conv in pick.sample(range(-50, 20_000), 300):
        start = list(made[pick.choice(list(made))]) if made and pick.random() < 0.7 else []
        made[conv] = start[:pick.randint(0, 6)] + [pick.choice(said) for _ in range(pick.choice([0, 1, 2, 3]))]
    made[20_001] = [said[0]] * 700  # longer than a part
    made[20_002] = [said[0]] * 699 + [said[3]]
    return made


@pytest.mark.parametrize("queue_messages", [1 << 20, 3])
def test_trie_equals_brute_force(spark, conversations, queue_messages):
    rows = [(c, k if k else None, *(v or None for v in turn), "extra") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", "extra")],
                                  "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    trie = build_trie(turns, ids, queue_messages)
    expected = brute_force(conversations)
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in trie.nodes.collect()}
    assert found == {node: values[:5] for node, values in expected.items()}
    if queue_messages > 3:
        digests = {(r.conv_id, r.depth): r.ends_sha256 for r in end_digests(trie).collect()}
        assert digests == {node: sha256(v[5].encode()).hexdigest() for node, v in expected.items() if v[5]}


def test_repeated_rows_are_turns_and_no_rows_are_no_trie(spark):
    schema = "conv_id long, turn long, role string, text string"
    trie = build_trie(spark.createDataFrame([(1, 0, "user", "ab"), (1, 0, "user", "ab"), (2, None, "user", "ab")], schema))
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in trie.nodes.collect()) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 1, 0)]
    assert build_trie(spark.createDataFrame([], schema)).nodes.collect() == []


def test_queue_gives_all_messages_in_order():
    pick = np.random.default_rng(2)
    queue, sent, got = MessageQueue(limit=10), [], []
    for last in range(0, 100, 5):
        places = np.array([b"%03d" % p for p in pick.integers(last, 120, 7)], "S24")
        values = pick.integers(0, 9, (7, 3))
        queue.push(places, values)
        sent += zip(places.tolist(), values.tolist())
        found = queue.take(b"%03d" % (last + 4))
        assert (found[0] <= b"%03d" % (last + 4)).all()
        got += zip(found[0].tolist(), found[1].tolist())
    found = queue.take(b"999")
    assert sorted(got + list(zip(found[0].tolist(), found[1].tolist()))) == sorted(sent)
