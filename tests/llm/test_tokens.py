"""Token counts, sentence pieces and token files, against the tokenizers' own libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa

from gridlens.llm import encoders, sentence_pieces, token_counts, token_files

PARTS = [
    "'", "s", "t", "re", "'ll", "'VE", " ", "  ", "   ", "\n", "\t", "\xa0", "the", "Hello", "World", "é", "ü", "12", "3", ".", "!!",
    "<|endoftext|>", "<|endof", "日本", "😀", "don't", "\x1c", "\x85", "_", "́", "½", "▁", "<s>", "<0x0A>", "İ", "\x00",
]


def texts(seed, count=400):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(count)]


def test_every_prefix_has_the_librarys_count(vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    made = texts(1)
    for text, counts in zip(made, counter.count(pa.array(made)).to_pylist(), strict=True):
        assert counts == [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))], repr(text)


def test_token_counts_answer_budgets(make_docs):
    docs = make_docs(None, "", "one two three", "word " * 3000)
    counted = token_counts.count_prefix_tokens(docs)
    rows = counted.select(token_counts.total_tokens(), token_counts.tokens_of_first(7), token_counts.characters_within(2)).collect()
    assert [tuple(r) for r in rows[:3]] == [(0, 0, 0), (0, 0, 0), (3, 2, 7)]
    summary = token_counts.token_count_summary(docs).collect()
    assert [r.over_limit for r in summary] == [False, False, False, True]
    assert [r.n_bytes for r in summary] == [0, 0, 13, 15000]


def test_pieces_are_the_librarys_and_decode_back(vocabulary):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), sentence_pieces.PieceCodec(path)
    made = texts(2)
    ids = codec.encode(pa.array(made))
    assert ids.to_pylist() == [library.encode(t) for t in made]
    assert codec.decode(ids).to_pylist() == [t.replace("▁", " ") for t in made]


def test_unigram_models_take_the_best_path(vocabulary, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.ModelType.Value("UNIGRAM")
    rng = random.Random(3)
    for piece in model.pieces:  # invented probabilities
        piece.score = -rng.uniform(3, 14) if piece.type == piece.NORMAL else piece.score
    path = str(tmp_path / "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    made = texts(4)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert sentence_pieces.PieceCodec(path).encode(pa.array(made)).to_pylist() == [library.encode(t) for t in made]


def test_round_trip_of_odd_rows(make_docs):
    made = [None, "", " ", "a  b\n", "x" * 50_000, "same", "same"]
    rows = sentence_pieces.piece_round_trip(make_docs(*made)).collect()
    assert [r.decoded for r in rows] == [t or "" for t in made]
    assert all(r.same_text for r in rows)


def test_token_files_hold_every_text_in_order(spark, make_docs, tmp_path, vocabulary):
    from tokenizers import Tokenizer

    made = [None, "", *texts(5, 200), "long text " * 20_000]
    docs = make_docs(*made)
    docs = docs.unionAll(docs.limit(0)).repartition(5)
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.key)
    library, start = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    for row, text in zip(found, made, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids), repr(text)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_elias_fano_gives_back_any_element():
    rng = np.random.default_rng(6)
    for step in (1, 3, 5000):
        values = np.cumsum(rng.integers(0, step, 2000))
        coded = token_files.EliasFano.encode(values)
        assert (coded.select(np.arange(2000)) == values).all()
        assert [int(coded.select(i)) for i in range(0, 2000, 97)] == values[::97].tolist()
    assert len(token_files.EliasFano.encode(np.empty(0)).select(np.arange(0))) == 0


def test_token_files_keep_null_equal_and_distant_keys(spark, tmp_path):
    rows = [(None, "b"), (None, None), (-(2**63), "x"), (2**63 - 1, "y z"), (5, "second"), (5, "a first")]
    docs, path = spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path / "files")
    token_files.write_token_files(docs.repartition(3), path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == [None, None, -(2**63), 5, 5, 2**63 - 1]
    assert [r.n_tokens for r in found] == [1, 2, 2, 3, 2, 3]


def test_fast_ids_are_the_librarys(vocabulary):
    from tokenizers import Tokenizer

    made = [None, "", *texts(7, 3000), "ab" * 3000, " " * 1_000_000 + "x"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(vocabulary(name))
        for text, ids in zip(made, encoders.Encoder(vocabulary(name)).encode(pa.array(made)), strict=True):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]
