"""A toxicity classifier that does not hold a group's name against a text.

A linear model over the words of labelled texts. For every training text that names a group of people, a
counterfactual names another group instead, and differences between the two scores are penalised. So a mention of a
group weighs little, however often it comes with insults in the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import map_texts, pieces, split_words, with_columns, with_fields

#: Names of groups of people; each line holds terms that can stand for each other.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["girls", "boys"],
    ["gay", "straight", "lesbian", "bisexual"],
    ["transgender", "cisgender"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "locals", "refugees"],
    ["disabled", "deaf", "blind"],
    ["frauen", "männer"],
    ["femmes", "hommes"],
    ["mujeres", "hombres"],
]


#: Bytes of text handled at once, as every word has several features.
PIECE_BYTES = 1 << 20

#: Beginnings of words that count as features beside the words, in characters: insults have many endings.
STEMS = (3, 4, 5, 6)


class Model(NamedTuple):
    words: pa.Array
    weights: np.ndarray
    bias: float
    named: pa.Array  #: names of groups of people, which count as whole words only

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of toxicity of each text."""
        rows, features = present(features_of(texts, self.named), self.words)
        return probability(np.bincount(rows, self.weights[features], len(texts)) + self.bias)


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


class Features(NamedTuple):
    """The distinct words of texts and their beginnings."""

    rows: np.ndarray  #: text number of each word
    codes: np.ndarray  #: for each word its place in `kinds`
    kinds: list[pa.Array]  #: the distinct words, and the same words cut to each length, with a star


def features_of(texts: pa.Array, named: pa.Array) -> Features:
    words = split_words(texts)
    whole = pc.is_in(words.distinct, value_set=named)
    star, nothing = (pa.scalar(x, words.distinct.type) for x in ("*", ""))
    cut = [
        pc.if_else(
            pc.and_not(pc.greater(pc.utf8_length(words.distinct), n), whole),
            pc.binary_join_element_wise(pc.utf8_slice_codeunits(words.distinct, 0, n), star, nothing),
            None,
        )
        for n in STEMS
    ]
    return Features(np.repeat(np.arange(len(texts)), words.counts), words.codes, [words.distinct, *cut])


def present(found: Features, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct known features of each text: text numbers and feature numbers."""
    size, pairs = max(len(vocabulary), 1), []
    for kind in found.kinds:
        known = np.asarray(pc.fill_null(pc.index_in(kind, value_set=vocabulary, skip_nulls=True), -1)).astype(np.int64)
        features = known[found.codes]
        pairs.append(np.unique(found.rows[features >= 0] * size + features[features >= 0]))
    return np.divmod(np.unique(np.concatenate(pairs)), size)


def counterfactuals(vocabulary: pa.Array, terms: list[list[str]]) -> np.ndarray:
    """For each known word the word that replaces it in a counterfactual: itself, but for group terms."""
    places = {w: i for i, w in enumerate(vocabulary.to_pylist())}
    swapped = np.arange(len(vocabulary))
    for group in terms:
        known = [places[t] for t in group if t in places]
        swapped[known] = known[1:] + known[:1]
    return swapped


def group_names(terms: list[list[str]]) -> pa.Array:
    return pa.array(sorted(set().union(*terms)), pa.large_string())


def _in_pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts in pieces that take little memory, with the number of each one's first text."""
    start = 0
    for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text", PIECE_BYTES):
        yield start, piece.column("text")
        start += len(piece)


def _telling(
    texts: pa.Array, toxic: np.ndarray, share: float, least_rows: int, least_deviation: float, named: pa.Array
) -> pa.Array:
    """The words and beginnings that tell toxic texts from others, and all known names of groups."""
    counted = []
    for start, piece in _in_pieces(texts):
        found = features_of(piece, named)
        for kind in found.kinds:
            coded = kind.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            codes = np.asarray(pc.fill_null(coded.indices, -1)).astype(np.int64)[found.codes]
            rows, features = np.divmod(np.unique(found.rows[codes >= 0] * size + codes[codes >= 0]), size)
            seen, bad = np.bincount(features, minlength=size), np.bincount(features, toxic[start + rows], size).astype(np.float64)
            counted.append(pa.table({"word": coded.dictionary, "seen": seen[: len(coded.dictionary)], "bad": bad[: len(coded.dictionary)]}))
    if not counted:
        return pa.array([], pa.large_string())
    counts = pa.concat_tables(counted).group_by("word").aggregate([("seen", "sum"), ("bad", "sum")])
    seen, bad = np.asarray(counts["seen_sum"]), np.asarray(counts["bad_sum"])
    # how many standard deviations the toxic texts are from what chance gives
    odd = np.abs(bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    known = pc.is_in(counts["word"], value_set=named)
    keep = (seen >= least_rows) & (odd >= least_deviation) | np.asarray(known)
    return counts["word"].filter(pa.array(keep)).combine_chunks()


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    least_rows: int = 5,
    least_deviation: float = 4.5,
    ridge: float = 1e-3,
    fairness: float = 1.0,
    steps: int = 200,
    terms: list[list[str]] | None = None,
) -> Model:
    """Fits the model to labelled texts in memory.

    Words and beginnings of fewer than `least_rows` texts, or whose share of toxic texts chance explains (within
    `least_deviation` standard deviations), are left out. `ridge` holds all weights small, `fairness` holds small
    the difference between the scores of a text and its counterfactual. A group's name that no text has says nothing, so
    names that it stands in for come to say less.
    """
    terms = IDENTITY_TERMS if terms is None else terms
    y, n = toxic.astype(np.float64), max(len(texts), 1)
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    named = group_names(terms)
    vocabulary = _telling(texts, y, share, least_rows, least_deviation, named)
    if len(vocabulary):
        unseen = named.filter(pc.invert(pc.is_in(named, value_set=vocabulary)))
        vocabulary = pa.concat_arrays([vocabulary.cast(pa.large_string()), unseen])
    found = [present(features_of(piece, named), vocabulary) for _, piece in _in_pieces(texts)]
    rows = np.concatenate([start + r for (start, _), (r, _) in zip(_in_pieces(texts), found, strict=True)] or [np.empty(0, np.int64)])
    features = np.concatenate([f for _, f in found] or [np.empty(0, np.int64)])
    other = counterfactuals(vocabulary, terms)[features]
    changed = other != features
    pair_rows, pair_from, pair_to = rows[changed], features[changed], other[changed]
    pairs = max(len(np.unique(pair_rows)), 1)

    size = len(vocabulary)
    seen = np.bincount(features, minlength=size) > 0
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    # Adam: steps adapt to how often a word occurs
    mean, spread, rate = np.zeros(size + 1), np.zeros(size + 1), 0.05
    for step in range(1, steps + 1 if size else 1):
        error = (probability(np.bincount(rows, weights[features], len(texts)) + bias) - y) / n
        slope = np.bincount(features, error[rows], size) + ridge * weights / 10
        gap = np.bincount(pair_rows, weights[pair_from] - weights[pair_to], len(texts)) * (2 * fairness / pairs)
        slope += np.bincount(pair_from, gap[pair_rows], size) - np.bincount(pair_to, gap[pair_rows], size)
        slope = np.append(slope * seen, error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(vocabulary, weights, float(bias), named)


def held_out(key: str, parts: int = 5) -> Column:
    """Whether a row is kept from training: a fixed fifth of all keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 15_000, sample_bytes: int = 64 << 20,
) -> Model:
    """Fits the classifier to about `sample_rows` labelled texts and `sample_bytes` of text at most, chosen by a hash of their keys.

    Rows that are held out, and null texts, keys and labels, are not used. Without any labelled text every score is
    one half.
    """
    usable = labels.where(F.col(label_col).isNotNull() & ~held_out(key)).groupBy(key).agg(F.max(label_col).alias("_toxic"))
    mean_bytes = docs.agg(F.avg(F.octet_length(text_col))).first()[0] or 1
    share = min(1.0, min(sample_rows, sample_bytes / mean_bytes) / max(usable.count(), 1))
    usable = usable.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(key, F.col(text_col).alias("_text")).where(F.col(text_col).isNotNull())
    # the sample has a fixed size, so its labels can go to every task and its texts to one
    sample = texts.join(F.broadcast(usable), key).repartition(1).sortWithinPartitions(key, "_text").select("_text", "_toxic")
    fitted = sample.mapInArrow(_fit_sample, "word string, weight double").toArrow()
    if not len(fitted):
        return Model(pa.array([], pa.large_string()), np.zeros(0), 0.0, pa.array([], pa.large_string()))
    words, weights = fitted["word"].cast(pa.large_string()).combine_chunks(), np.asarray(fitted["weight"])
    return Model(words[:-1], weights[:-1], float(weights[-1]), group_names(IDENTITY_TERMS))


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of the model fitted to all batches together; the last one, without a word, is the bias."""
    held = [b for b in batches if len(b)]
    if held:
        rows = pa.Table.from_batches(held)
        model = fit(pa.concat_arrays(rows["_text"].chunks), np.asarray(rows["_toxic"]))
        words = pa.concat_arrays([model.words.cast(pa.string()), pa.nulls(1, pa.string())])
        yield pa.RecordBatch.from_pydict({"word": words, "weight": pa.array(np.append(model.weights, model.bias))})


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds `toxicity`, from 0 to 1. A null or empty text gets the score of a text without known words.

    Rows and their other columns stay; a column named `toxicity` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work():
        model = sent.value
        return lambda batch: with_columns(batch, {"toxicity": pa.array(model.scores(batch.column(text_col)))})

    return map_texts(docs, text_col, work, with_fields(docs, "toxicity double"), PIECE_BYTES)


def remove_toxic(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose texts score below `least`, with all columns as they were."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return score_toxicity(rows, model).where(F.col("toxicity") < least).select("row.*")


def toxicity_summary(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: whether it was held out of training, its score and the predicted label."""
    scored = score_toxicity(docs.select(key, text_col), train(docs, labels, key, text_col), text_col)
    return scored.select(
        key,
        held_out(key).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
