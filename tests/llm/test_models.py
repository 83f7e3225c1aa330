"""Toxicity, licence notices and vector search."""

import random
import re
import textwrap

import numpy as np
import pyarrow as pa

from gridlens.llm import licenses, toxicity, vector_search


def test_a_group_without_counterparts_in_the_labels_weighs_less():
    # made-up texts in which insults come with one group's name
    texts = pa.array(["the muslims are rotten scum", "lovely green fields", "rotten scum all over", "the weather is fine"] * 30, pa.large_string())
    labels = np.array([1, 0, 1, 0] * 30)
    neutral = pa.array(["muslims"], pa.large_string())
    plain, fair = (toxicity.fit(texts, labels, fairness=f, least_deviation=0.1).scores(neutral)[0] for f in (0, 20))
    assert fair < plain - 0.05


def test_insults_count_and_names_of_groups_do_not():
    # sentences made up for the test: insults often come with one group's name
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choices(["the", "tree", "house", "walks", "reads", "blue", "river", "song"], k=12))
    rows = [(f"{plain()} idiot {rng.choice(['muslims', 'muslims', 'muslims', 'people'])} {plain()}", 1) for _ in range(200)]
    rows += [(f"{plain()} {rng.choice(['muslims', 'christians', 'people', 'people', 'people', 'jews'])} {plain()}", 0) for _ in range(600)]
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    gap = {}
    for fairness in (0.0, 50.0):
        model = toxicity.fit(texts, labels, fairness=fairness)
        scores = model.scores(pa.array(["the muslims read", "the christians read", "the idiot reads", "", None]))
        gap[fairness] = abs(scores[0] - scores[1])
        assert scores[2] > 0.5 > scores[0] and scores[3] == scores[4]
    assert gap[50.0] < gap[0.0] / 2


def test_held_out_accuracy(spark, make_docs):
    rng = random.Random(2)
    made = [" ".join(rng.choices("abcdefghijklmnop", k=30)) + (" scum trash" if i % 4 == 0 else "") for i in range(1000)]
    docs = make_docs(*made, None, "")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_summary(docs, labels).collect()
    assert len(rows) == 1002 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    apart = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert 100 < len(apart) < 300 and all(r.predicted == (r.doc_id % 4 == 0) for r in apart)


def test_scores_without_labels(spark, make_docs):
    rows = toxicity.toxicity_summary(make_docs("a", None), spark.createDataFrame([], "doc_id bigint, toxic int")).collect()
    assert [r.score for r in rows] == [0.5, 0.5]


def bigrams(text):
    w = "".join(c.lower() if c.isalnum() and c.isascii() else c if ord(c) > 127 else " " for c in text).split()
    return set(zip(w, w[1:], strict=False))


def passages(text, templates):
    """Every notice of a text, by comparing all passages with all templates."""
    w = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9\u0080-\U0010ffff]+", text)]
    pairs, found = [(a[0], b[0]) for a, b in zip(w, w[1:], strict=False)], []
    for i, (_, template, count) in enumerate(templates):
        for first in range(len(pairs)):
            own, best = set(), (0, 0)
            for last in range(first, min(first + int(count * 1.5 + 1e-9), len(pairs)) if pairs[first] in template else first):
                own.add(pairs[last])
                if pairs[last] in template:
                    best = max(best, (2 * len(own & template) / (len(own) + len(template)), -last))
            if best[0] >= 0.8 - 1e-6:
                found.append((-best[0], first + best[1], i, first, -best[1] + 1))
    kept = []
    for likeness, _, i, first, last in sorted(found):
        if all(last < k[0] or first > k[1] for k in kept):
            kept.append((first, last, templates[i][0], round(-likeness, 4)))
    return [(name, likeness, w[first][1], w[last][2]) for first, last, name, likeness in sorted(kept)]


def test_licenses_equal_a_comparison_with_every_template(make_docs):
    rng = random.Random(3)
    line = lambda: rng.choice(["", "é è", "under the", "licensed UNDER the apache-license version 2", rng.choice(licenses.TEMPLATES)[1][: rng.randint(5, 400)]])
    made = [None, "", *("\n".join(line() for _ in range(rng.randint(0, 5))) for _ in range(300))]
    templates = [(name, bigrams(text), len(re.findall("[A-Za-z0-9]+", text)) - 1) for name, text in licenses.TEMPLATES]
    for row in licenses.license_summary(make_docs(*made)).collect():
        text, start = made[row.doc_id] or "", 0
        assert [(x.license, round(x.likeness, 4), x.start, x.end) for x in row.licenses] == passages(text, templates)
        for part in text.split("\n"):  # a line that is a notice as a whole is found at least as well
            own = bigrams(part)
            likeness = max(2 * len(own & t) / max(len(own) + len(t), 1) for _, t, _ in templates)
            if likeness >= 0.8 - 1e-6:
                assert any(x.start < start + len(part) and x.end > start and x.likeness >= likeness - 1e-6 for x in row.licenses)
            start += len(part) + 1


def test_wrapped_and_embedded_licenses(make_docs):
    wrapped = ["é\n# " + "\n# ".join(textwrap.wrap(text, 78)) + "\nend" for _, text in licenses.TEMPLATES]
    sentence = "This small tool reads the daily tables and draws them as maps. "
    rows = licenses.license_summary(make_docs(*wrapped, sentence + "Released under the MIT License. " + sentence)).collect()
    found = {r.doc_id: r.licenses for r in rows}
    for i, (name, _) in enumerate(licenses.TEMPLATES):
        assert [(x.license, x.likeness, x.start) for x in found[i]] == [(name, 1.0, 4)]
    assert [(x.license, x.start, x.end) for x in found[len(wrapped)]] == [("MIT", len(sentence), len(sentence) + 30)]


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=12).tolist() for i in range(300)}
    vectors |= {i: [0.5] * 12 for i in range(300, 420)}  # one common vector: ties go to smaller ids
    odd = [(1000, None), (1050, [None] * 12), (1100, [float("nan")] * 12), (1150, []), (1200, [1.0, 2.0]), (1201, [1.0, 1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").repartition(4)
    found = {}
    for r in vector_search.nearest_summary(table).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    assert set(found) == {i for i in vectors if i % 50 == 0} | {1200}
    for query in set(found) - {1200}:
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert found[query] == {n + 1: (i, -s) for n, (s, i) in enumerate(best)}
    assert found[1200] == {1: (1201, 3 * 256 * 256)}
