"""Documents packed into sequences, against the tokenizer's own ids and exhaustive packings."""

import itertools
import zlib

import numpy as np
import pytest

from gridlens.llm import packing


def fewest_by_trying(sizes, length):
    """The fewest sequences, from all ways to fill them one after the other."""
    best = len(sizes)
    for order in itertools.permutations(sizes):
        count, space = 0, 0
        for size in order:
            if size > space:
                count, space = count + 1, length
            space -= size
        best = min(best, count)
    return best


def test_the_bound_never_exceeds_the_fewest_sequences():
    rng = np.random.default_rng(1)
    reached = 0
    for _ in range(60):
        sizes = rng.integers(1, 21, 6)
        fewest, bound = fewest_by_trying(sizes.tolist(), 20), packing.fewest_sequences(sizes, 20)
        assert bound <= fewest
        reached += bound == fewest
    assert reached > 50
    # no two of these fit together, though their sum would fit fewer
    assert packing.fewest_sequences(np.full(9, 11), 20) == 9
    # three of each size fit, not more
    assert packing.fewest_sequences(np.full(8, 6), 20) == 3


def test_best_fit_decreasing_takes_the_tightest_space():
    sizes = np.array([6, 7, 3, 4])
    sequence, offset, left = packing.best_fit_decreasing(sizes, 10)
    assert sequence.tolist() == [1, 0, 0, 1] and offset.tolist() == [0, 0, 7, 6] and left.tolist() == [0, 0]


@pytest.mark.parametrize("part_pieces", [50_000, 40])
def test_packed_documents_give_back_every_text(spark, make_docs, vocabulary, monkeypatch, part_pieces):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "PART_PIECES", part_pieces)
    rng = np.random.default_rng(2)
    made = [None, "", "same words", "same words", "long " * 3000, "x" * 1023, *("word " * int(n) for n in rng.integers(0, 1500, 300))]
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    packed = packing.pack_documents(make_docs(*made).repartition(4), with_ids=True)
    rows = packed.collect()
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    total = 0
    for key, parts in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)), lambda r: r.doc_id):
        parts = list(parts)
        ids = [*library.encode(made[key] or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        assert [r.piece for r in parts] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in parts[1:]) and sum(r.length for r in parts) == len(ids)
        for r in parts:
            assert r.ids == ids[r.start : r.start + r.length] == whole[r.sequence_id][r.offset : r.offset + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert sum(map(len, whole.values())) == total and max(map(len, whole.values())) <= 1024
    bound = packing.fewest_sequences(np.array([r.length for r in rows]))
    assert bound <= len(whole) <= bound * 1.03


def test_empty_and_odd_tables_are_packed(spark):
    schema = "doc_id string, text string, length int, part string"
    assert packing.pack_documents(spark.createDataFrame([], schema)).count() == 0
    rows = packing.pack_documents(spark.createDataFrame([(None, "a", 1, "p"), (None, "a", 1, "p")], schema)).collect()
    assert sorted((r.doc_id, r.piece, r.length, r.offset) for r in rows) == [(None, 0, 2, 0), (None, 0, 2, 2)]
