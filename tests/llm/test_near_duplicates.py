"""Near-duplicate classes, against the similarity of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridlens.llm import near_duplicates as nd
from gridlens.llm.components import connected_components


def words(rng, count):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(count)]


def edited(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = "edited" + str(rng.random())
    return text


def test_similar_texts_share_a_class(spark, make_docs):
    rng, made = random.Random(1), [None, None, "", "!?", "one two", "One, two!", "one three"]
    for _ in range(25):
        base = words(rng, 200)
        made += [" ".join(edited(rng, base, n)) for n in (0, 0, 1, 3, 12, 60)]
    hot = words(rng, 150)  # a large group of copies and near copies
    made += [" ".join(edited(rng, hot, i % 4)) for i in range(150)]
    found = {r.doc_id: r.class_id for r in nd.group_near_duplicates(make_docs(*made)).collect()}
    assert len(found) == len(made) and all(found[c] == c <= i for i, c in found.items())
    assert [found[i] for i in range(7)] == [0, 1, 2, 3, 4, 4, 6]

    # links of all pairs, by sets of shingles
    sets = {}
    for i, text in enumerate(made[7:], 7):
        w = text.split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(len(w) - 4)}
    for i, a in sets.items():
        for j, b in sets.items():
            likeness = len(a & b) / len(a | b) if i < j and not a.isdisjoint(b) else 0
            if likeness >= 0.85:
                assert found[i] == found[j], (i, j, likeness)
    groups = {}
    for i in sets:
        groups.setdefault(found[i], []).append(i)
    for members in groups.values():
        assert len(members) == 1 or all(max(len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in members if j != i) >= 0.75 for i in members)


def test_copies_that_are_like_their_original_only_share_its_class(spark, make_docs):
    rng = random.Random(3)
    original = words(rng, 200)  # this text and its edited copies are made up for the test
    made = [" ".join(edited(rng, original, 3)) for _ in range(300)]
    made[150] = " ".join(original)
    assert {r.class_id for r in nd.group_near_duplicates(make_docs(*made)).collect()} == {0}


def test_links_in_a_large_group_are_found_with_few_comparisons(spark, make_docs, monkeypatch):
    # one original and copies of it with up to 16 edits, some of them copied again, all made up for the test
    rng = random.Random(4)
    original = words(rng, 200)
    made = [edited(rng, original, rng.randrange(17)) for _ in range(500)]
    made += [edited(rng, rng.choice(made), 2) for _ in range(100)]
    made.insert(250, original)
    compared, similar = [], nd._similar
    monkeypatch.setattr(nd, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = {r.doc_id: r.class_id for r in nd.group_near_duplicates(make_docs(*map(" ".join, made))).collect()}
    sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in made]
    # the weights of shingles make a difference of a few hundredths to the similarity
    pairs = [(i, j) for i in range(len(made)) for j in range(i) if len(sets[i] & sets[j]) >= 0.85 * len(sets[i] | sets[j])]
    assert sum(found[i] == found[j] for i, j in pairs) >= 0.99 * len(pairs)
    # some texts are like one or two others only
    classes = [found[i] for i in range(len(made))]
    linked = {i for pair in pairs for i in pair}
    assert sum(classes.count(found[i]) > 1 for i in linked) >= 0.95 * len(linked)
    assert sum(compared) < 5 * len(made)


def test_similar_pairs_in_a_large_bucket_are_all_linked(spark):
    # pairs of similar texts, made up for the test, of which each is unlike all others of its bucket
    rng = random.Random(5)
    made = []
    for _ in range(40):
        base = words(rng, 200)
        made += [" ".join(base), " ".join(base[:-18] + words(rng, 18))]
    texts = spark.createDataFrame(list(enumerate(made)), "id bigint, text string")
    rarity = spark.sparkContext.broadcast(nd.shingle_rarity(texts, "text"))
    entries = texts.select(F.lit(1).cast("bigint").alias("bucket"), "id")
    found = {r.node: r.component for r in nd._links(entries, texts, rarity, nd.SIMILARITY).collect()}
    assert [found.get(i, i) for i in range(len(made))] == [i - i % 2 for i in range(len(made))]


def test_one_document_of_each_class_stays(spark, make_docs):
    docs = make_docs("a b c d e f", "x y", "A b c d, e f", None, "", "x y")
    docs = docs.unionAll(spark.createDataFrame([(None, "x y", None, None, None)], docs.schema)).withColumnRenamed("lang", "class_id")
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (False, 4), (True, None)]
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_document_stays(spark, make_docs):
    docs = make_docs("a b c d e f", "x y", None)
    again = spark.createDataFrame([(0, "a b c d e g", None, "s", 11), (1, "x y", "en", "s", 3), (None, "z", None, "s", 1), (None, "z", None, "s", 1)], docs.schema)
    kept = nd.drop_near_duplicates(docs.unionAll(docs).unionAll(again)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text, r.lang) for r in kept if r.text) == [
        (False, 0, "a b c d e g", None), (False, 1, "x y", "en"), (True, 0, "z", None), (True, 0, "z", None)
    ]
    assert [r.doc_id for r in kept if r.text is None] == [2]


def test_samples_agree_as_often_as_weights_overlap():
    rng = random.Random(2)
    base = words(rng, 400)
    texts = pa.array([" ".join(base), " ".join(edited(rng, base, 15))])
    rarity = nd.Rarity(np.zeros(1 << nd.SLOT_BITS, np.int64), 2)
    likeness = nd.similarities(texts[:1], texts[1:], rarity)[0]
    agree = []
    for shift in range(150):  # other shingle numbers give other draws
        found = nd.shingles(texts)
        moved = found._replace(numbers=(found.numbers + np.uint64(shift * 977)) & np.uint64((1 << nd.BITS) - 1))
        bands = nd.Sampler(rarity).bands(moved)
        agree.append((bands[0] == bands[1]).mean())
    assert abs(np.mean(agree) - likeness**nd.BAND_SAMPLES) < 0.05


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3), (500, 400), (400, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)} | {400: 400, 500: 400}
