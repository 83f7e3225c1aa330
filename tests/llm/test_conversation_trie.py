"""Shared prefixes of conversations, against a dictionary of all prefixes. All chat turns here are made up for the tests."""

import hashlib
import random

import pytest

from gridlens.llm import conversation_trie
from gridlens.llm.conversation_trie import ZFastTrie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def expected(conversations):
    """Each prefix of each conversation, counted one by one."""
    members, ends, children = {}, {}, {}
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        ends.setdefault(turns, []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
            if depth:
                children.setdefault(turns[: depth - 1], set()).add(turns[:depth])
    rows = []
    for prefix, convs in members.items():
        under = [p for p in members if p[: len(prefix)] == prefix]
        rows.append(
            (
                min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children.get(prefix, ())),
                sum(p not in children for p in under), sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in under if p),
                hashlib.sha256(",".join(map(str, sorted(ends.get(prefix, [])))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("parts", [1, 8, 60])
def test_prefixes_are_those_of_a_dictionary(spark, monkeypatch, parts):
    monkeypatch.setattr(conversation_trie, "LEAST_PARTS", parts)
    monkeypatch.setattr(conversation_trie, "RUN_IDS", 3)
    rng = random.Random(parts)
    turns = [("user", "hello there"), ("user", None), (None, "a b  c"), ("assistant", "yes"), ("user", "yes")]
    conversations = {i: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for i in range(120)}
    conversations |= {i: [turns[0]] * 4 for i in range(200, 240)}  # one group of copies
    conversations |= {300 + i: [turns[3]] * i for i in range(40)}  # each goes on where the last one ended
    rows = [(c, i or None, *t, "other") for c, all_turns in conversations.items() for i, t in enumerate(all_turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    found = conversation_trie.conversation_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(6), ids)
    assert sorted(map(tuple, found.collect()), key=str) == expected(conversations)


def test_exit_nodes_are_found_in_any_order():
    rng = random.Random(5)
    texts = list({"".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(400)})
    names = lambda text: [text[:i].encode() for i in range(len(text) + 1)]
    trie = ZFastTrie(b"")
    for start in range(0, len(texts), 50):
        trie.insert([names(t) for t in texts[start : start + 50]])
    branches = {a[:i] for a in texts for i in range(len(a)) if {a[:i] + "a", a[:i] + "b"} <= {b[: i + 1] for b in texts}} | set(texts) | {""}
    assert len(trie.top) == len(branches)
    for text in [*texts, *("".join(rng.choices("ab", k=30)) for _ in range(100))]:
        node = trie.exit(names(text))
        assert text[: trie.extent[node]] == max((b for b in branches if text.startswith(b)), key=len)
    for number, text in enumerate(texts, 1):
        assert trie.ends[trie.exit(names(text))] == number


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_prefixes(empty).count() == 0
    rows = [(None, 1, "user", "x", ""), (7, None, None, None, ""), (7, None, None, None, ""), (7, 0, "user", "long " * 50_000, "")]
    found = conversation_trie.conversation_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in found) == [(7, 0, 1), (7, 1, 1), (7, 2, 1), (7, 3, 1)]
