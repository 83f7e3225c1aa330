"""Benchmark passages, against a search for every window."""

import hashlib
import random
import re

from gridlens.llm import contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, seen = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(found) - size + 1 if size else 0):
            if tuple(found[i : i + size]) in windows:
                hit.update(range(i, i + size))
                seen.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
    return len(found), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(found)


def test_passages_equal_a_search_for_every_window(spark, make_docs):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(["a", "B", "c.", "É", "ab-c", "7"], k=n))
    items = [(i, text(rng.choice([3, 12, 13, 14, 40]))) for i in range(12)] + [(20, None), (21, ""), (22, "a " * 30), (22, "c c c")]
    made = [None, "", "a " * 500, "!!"]
    for _ in range(150):
        cut = rng.choice(items[:12])[1].split(" ")
        made.append(" ".join([text(rng.randint(0, 9)), *cut[rng.randint(0, 2) :], text(rng.randint(0, 200))]))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination.contamination_summary(make_docs(*made), benchmark).collect()
    for row in rows:
        assert tuple(row)[1:6] == expected(made[row.doc_id], items), made[row.doc_id]


def test_large_benchmarks_take_several_passes(spark, make_docs, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 60)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(14))) for i in range(3)]
    docs = make_docs(items[0][1], items[2][1] + " " + items[1][1], "clean text")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination.contamination_summary(docs, benchmark).collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in rows] == [(14, 1, True), (28, 2, True), (0, 0, False)]
    kept = contamination.remove_contaminated(docs, benchmark)
    assert [r.doc_id for r in kept.collect()] == [2] and kept.columns == docs.columns


def test_without_benchmark_nothing_is_found(spark, make_docs):
    empty = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in contamination.contamination_summary(make_docs("a b", None), empty).collect()] == [0, 0]
