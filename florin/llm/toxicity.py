"""Toxic spans and document scores from a linear-chain conditional random field.

Labelled documents say only whether a text is toxic. Words, and word beginnings (stems),
that toxic texts use in many different places and clean texts hardly ever do, mark the
toxic tokens of those texts; the field is trained on these labelled tokens. Its
potentials are how strongly a token and its neighbours are tied to toxic texts, and the
step from one token's state to the next. Forward and backward messages give each token's
chance to be toxic; their sum and maximum give the document's score, and runs of likely
tokens give the offending offsets.

Null and empty texts have no tokens: no spans, and the score of a text without toxic
tokens. Null labels are not learned from; without any labels every score is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from florin.llm.sampling import labelled_texts
from florin.llm.words import NON_ALPHANUMERIC, Words, prefix_hashes, slices, split_words, word_hashes

#: Labelled documents that a model is fitted on, at most about so many, and the longest of them in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 5_000, 20_000
STEMS = (3, 4, 5, 6, 7)
#: Upper bounds of the classes that a token's tie to toxic texts (a log ratio) falls in.
TIES = np.array([1.5, 2.5, 3.5, 4.5, 5.5])
#: A tie from which a token of a toxic text counts as toxic, and in how many places the stem must be seen.
TOXIC_TIE, PLACES = 3.5, 8
_PIECE = 200


class Field(NamedTuple):
    """``keys`` and ``ties``: known words and stems. ``weights``: by offset (-1, 0, 1) and class of tie."""

    keys: np.ndarray
    ties: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    score_weights: np.ndarray


def token_keys(words: Words) -> np.ndarray:
    """A row of hashes for each word: itself and its beginnings (0 where it is shorter)."""
    return np.column_stack([word_hashes(words), prefix_hashes(words, *STEMS)])


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(keys.shape)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


def _potentials(words: Words, field: Field) -> np.ndarray:
    """How much each token speaks for the toxic state, as a log ratio."""
    tie = _looked_up(token_keys(words), field.keys, field.ties).max(axis=1, initial=0)
    return _emissions(np.searchsorted(TIES, tie), words.first, field.weights)


def _neighbours(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words have one before them, and one after them, in their text."""
    before = np.ones(first[-1] + 1, bool)
    before[first] = False
    after = np.ones(first[-1] + 1, bool)
    after[first[1:] - 1] = False
    return before[:-1], after[:-1]


def _emissions(kind: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = weights[1][kind]
    before, after = _neighbours(first)
    out[before] += weights[0][kind[np.flatnonzero(before) - 1]]
    out[after] += weights[2][kind[np.flatnonzero(after) + 1]]
    return out


def messages(emission: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of all texts side by side: each token's share of the toxic state."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    lanes = np.searchsorted(-lengths, -np.arange(longest), "left")
    ratio, step = np.exp(np.clip(emission, -30, 30)), np.exp(steps)
    forward, backward = np.empty(len(emission)), np.empty(len(emission))
    state = None
    for t in range(longest):
        at = begins[:lanes[t]] + t
        if state is None:
            one, zero = ratio[at], 1.0
        else:
            state = state[:lanes[t]]
            one = (step[0, 1] + state * (step[1, 1] - step[0, 1])) * ratio[at]
            zero = step[0, 0] + state * (step[1, 0] - step[0, 0])
        state = forward[at] = one / (one + zero)
    message = np.zeros(0)
    for t in range(longest - 1, -1, -1):
        at = begins[:lanes[t]] + t
        if len(message):
            toxic = message * ratio[at[:len(message)] + 1]
            clean = 1 - message
            one, zero = step[1, 0] * clean + step[1, 1] * toxic, step[0, 0] * clean + step[0, 1] * toxic
            message = one / (one + zero)
        message = np.concatenate([message, np.full(lanes[t] - len(message), 0.5)])
        backward[at] = message
    return forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    one = forward * backward
    return one / (one + (1 - forward) * (1 - backward))


def _fit_chain(kind: np.ndarray, first: np.ndarray, toxic: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the labelled tokens, by gradient steps of adaptive size."""
    size = 3 * (len(TIES) + 1)
    theta, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    theta[size // 3:2 * size // 3] = np.linspace(-4, 4, size // 3)
    before, after = _neighbours(first)
    at, back = np.flatnonzero(before), np.flatnonzero(after)
    pairs = np.bincount(2 * toxic[at - 1] + toxic[at], minlength=4)
    for n in range(1, rounds + 1):
        weights, steps = theta[:size].reshape(3, -1), theta[size:].reshape(2, 2)
        emission = _emissions(kind, first, weights)
        forward, backward = messages(emission, first, steps)
        miss = toxic - marginals(forward, backward)
        joint = np.stack([(1 - forward[at - 1]) * (1 - backward[at]) * np.exp(steps[0, 0]),
                          (1 - forward[at - 1]) * backward[at] * np.exp(steps[0, 1] + emission[at]),
                          forward[at - 1] * (1 - backward[at]) * np.exp(steps[1, 0]),
                          forward[at - 1] * backward[at] * np.exp(steps[1, 1] + emission[at])])
        classes = size // 3
        slope = np.concatenate([
            np.bincount(kind[at - 1], miss[at], classes), np.bincount(kind, miss, classes),
            np.bincount(kind[back + 1], miss[back], classes), pairs - (joint / joint.sum(axis=0)).sum(axis=1)])
        slope = slope / max(1, toxic.sum()) - 0.001 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta = theta + 0.2 * (mean / (1 - 0.9 ** n)) / (np.sqrt(square / (1 - 0.99 ** n)) + 1e-8)
    return theta[:size].reshape(3, -1), theta[size:].reshape(2, 2)


def _summaries(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text: 1, the logarithm of its expected number of toxic tokens, and the likeliest token's chance."""
    sums = np.diff(np.concatenate(([0], np.cumsum(chance)))[first])
    most = np.zeros(len(first) - 1)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        most[full] = np.maximum.reduceat(chance, first[full])
    return np.column_stack([np.ones(len(most)), np.log1p(np.maximum(sums, 0)), most])


def _fit_score(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (labels - chance) - 0.1 * weights
        weights += np.linalg.solve((rows.T * (chance * (1 - chance) + 1e-6)) @ rows + 0.1 * np.eye(len(weights)), slope)
    return weights


def _places(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Words and stems (of those known), once for each word that stands before them, and how many places there are.

    A word after the same word counts once, so that copies of a text add nothing.
    """
    keys, places, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], 0
    for part in slices(iter([pa.record_batch({"text": texts})]), "text"):
        own = token_keys(split_words(part.column("text"), NON_ALPHANUMERIC))
        place = own * np.uint64(31) + np.concatenate(([np.uint64(0)], own[:-1, 0]))[:len(own), None]
        chosen = own != 0
        n += int(chosen.sum())
        if known is not None:
            chosen = np.isin(own, known)
        place, at = np.unique(place[chosen], return_index=True)
        places.append(place)
        keys.append(own[chosen][at])
    _, at = np.unique(np.concatenate(places), return_index=True)
    return *np.unique(np.concatenate(keys)[at], return_counts=True), max(1, n)


def fit_field(texts: pa.Array, labels: np.ndarray) -> Field:
    """Train on texts that are labelled toxic (1) or clean (0)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    known, in_toxic, n_toxic = _places(texts.filter(pa.array(labels == 1)))
    known, in_toxic = known[in_toxic >= PLACES], in_toxic[in_toxic >= PLACES]
    seen, counts, n_clean = _places(texts.filter(pa.array(labels != 1)), known)
    ties = np.log((in_toxic + 0.5) / n_toxic) - np.log((_looked_up(known, seen, counts) + 0.5) / n_clean)
    known, ties = known[ties > TIES[0]], ties[ties > TIES[0]]
    kinds, ends, toxic_marks = [np.zeros(0, np.int8)], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    at = 0
    for part in slices(iter([pa.record_batch({"text": texts, "label": labels})]), "text"):
        own = split_words(part.column("text"), NON_ALPHANUMERIC)
        tie = _looked_up(token_keys(own), known, ties).max(axis=1, initial=0)
        kinds.append(np.searchsorted(TIES, tie).astype(np.int8))
        toxic_marks.append(((part.column("label").to_numpy()[own.text_of()] == 1) & (tie >= TOXIC_TIE)).astype(np.int32))
        ends.append(own.first[1:] + at)
        at += len(tie)
    kind, first, toxic = np.concatenate(kinds), np.concatenate(ends), np.concatenate(toxic_marks)
    # the chain is trained on pieces that hold a toxic token, and as many others
    bounds = np.unique(np.concatenate([first, np.arange(0, len(kind), _PIECE)]))
    with_toxic = np.add.reduceat(toxic, bounds[:-1]) > 0 if len(kind) else np.zeros(0, bool)
    others = np.flatnonzero(~with_toxic)
    chosen = np.sort(np.concatenate([np.flatnonzero(with_toxic), others[::max(1, len(others) // max(1000, with_toxic.sum()))]]))
    sizes = np.diff(bounds)[chosen]
    rows = np.repeat(bounds[:-1][chosen] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum()) \
        if len(chosen) else np.zeros(0, np.int64)
    piece_bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    weights, steps = _fit_chain(kind[rows], piece_bounds, toxic[rows])
    chance = marginals(*messages(_emissions(kind, first, weights), first, steps))
    return Field(known, ties, weights, steps, _fit_score(_summaries(chance, first), labels))


def scored(texts: pa.Array, field: Field) -> tuple[np.ndarray, list[list[dict]]]:
    """The score of each text, and its toxic spans as character offsets."""
    words = split_words(texts, NON_ALPHANUMERIC)
    chance = marginals(*messages(_potentials(words, field), words.first, field.steps))
    scores = 1 / (1 + np.exp(-_summaries(chance, words.first) @ field.score_weights))
    spans: list[list[dict]] = [[] for _ in scores]
    likely = np.flatnonzero(chance >= 0.5)
    if len(likely):
        characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        text = np.searchsorted(words.first, likely, "right") - 1
        new = np.concatenate(([True], (np.diff(likely) > 1) | (np.diff(text) > 0)))
        last = np.concatenate((new[1:], [True]))
        for doc, a, b in zip(text[new], words.begins[likely[new]], words.ends[likely[last]]):
            start = characters[words.text_bounds[doc]]
            spans[doc].append({"begin": int(characters[a] - start), "end": int(characters[b] - start)})
    return scores, spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id",
                 text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> Field:
    """Fit on a sample of about ``sample_rows`` labelled documents of at most ``SAMPLE_CHARS`` characters."""
    sample = labelled_texts(docs, labels, label_column, id_column, text_column, sample_rows)
    got = sample.where(F.length("text") <= SAMPLE_CHARS).toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    return fit_field(got.column("text"), got.column("label").to_numpy())


def add_toxicity(docs: DataFrame, field: Field, text_column: str = "text", name: str = "score",
                 spans_name: str = "toxic_spans") -> DataFrame:
    """All columns, the chance that a text is toxic, and its toxic spans; columns of these names are replaced."""
    kept = docs.drop(name, spans_name)
    span = StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([*kept.schema.fields, StructField(name, DoubleType()), StructField(spans_name, ArrayType(span))])
    span_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            scores, spans = scored(part.column(text_column), field)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(spans, span_type)],
                                             [*part.schema.names, name, spans_name])

    return kept.mapInArrow(add, schema)
