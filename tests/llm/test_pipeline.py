"""The stages of the corpus pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item, clean = text(30), {i: text(80) for i in range(60)}
    # insults, copies and secrets are made up for the test
    docs = clean | {100 + i: text(40) + " scum trash idiot" for i in range(40)} | {200: clean[5], 201: clean[6] + " end"}
    docs |= {300: text(20) + " " + item, 400: "before token=abcdefghijkl12 after", 500: None, 501: ""}
    folder = str(tmp_path)
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i in docs]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == set(clean) | {400, 500, 501}
    assert found[400].decoded == "before [secret] after"
    assert all(found[i].decoded == t for i, t in clean.items())
