"""Text quality by histogram gradient-boosted trees over document statistics.

The statistics of a document are computed for many texts at once. Trees are fitted on a
bounded sample of labelled rows whose statistics are cut into histogram bins, and are
then flattened into arrays, so that a batch of documents walks all trees in numpy.

Null and empty texts have statistics of zero and are scored like any others. Labels that
are null are not learned from. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from florin.llm.sampling import labelled_texts
from florin.llm.words import WHITE_SPACE, slices, split_words, word_hashes

#: Labelled documents that a model is fitted on, at most about so many.
SAMPLE_ROWS = 20_000

STATISTICS = ("log_bytes", "log_words", "word_bytes", "long_words", "upper", "digits", "symbols", "punctuation",
              "non_ascii", "lines_per_word", "distinct_words", "commonest_word", "repeated_pairs", "symbol_ends", "lone_symbols",
              "distinct_lines")

_UPPER, _DIGIT, _SYMBOL, _POINT, _WIDE, _LINE = (
    np.isin(np.arange(256), list(chars)) for chars in
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^\\/@+", b".,;:!?'\"()-", range(128, 256), b"\n"))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text."""
    words = split_words(texts, WHITE_SPACE, lower=False)
    n = len(words.first) - 1
    n_bytes, n_words = np.diff(words.text_bounds).astype(float), words.counts().astype(float)
    per_byte, per_word = np.maximum(n_bytes, 1), np.maximum(n_words, 1)
    text_of, lengths = words.text_of(), words.ends - words.begins

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind[words.data])))[words.text_bounds]).astype(float)

    def words_with(condition: np.ndarray) -> np.ndarray:
        return np.bincount(text_of, condition, n)

    hashes = word_hashes(words)
    distinct, most = _repetition(text_of, hashes, n)
    inner = text_of[1:] == text_of[:-1]
    pairs, _ = _repetition(text_of[1:][inner], (hashes[1:] * np.uint64(31) + hashes[:-1])[inner], n)
    symbol_end = _SYMBOL[words.data[words.ends - 1]] | (words.data[words.ends - 1] == ord("!"))
    lines = split_words(texts, b"\n", lower=False)
    distinct_lines, _ = _repetition(lines.text_of(), word_hashes(lines), n)
    return np.column_stack([
        np.log1p(n_bytes), np.log1p(n_words), words_with(lengths) / per_word, words_with(lengths > 20) / per_word,
        bytes_of(_UPPER) / per_byte, bytes_of(_DIGIT) / per_byte, bytes_of(_SYMBOL) / per_byte, bytes_of(_POINT) / per_byte,
        bytes_of(_WIDE) / per_byte, bytes_of(_LINE) / per_word, distinct / per_word, most / per_word,
        1 - pairs / np.maximum(n_words - 1, 1), words_with(symbol_end & (lengths > 1)) / per_word,
        words_with(symbol_end & (lengths == 1)) / per_word, distinct_lines / np.maximum(lines.counts(), 1)])


def _repetition(text_of: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many different hashes it has, and how often the commonest occurs."""
    order = np.lexsort((hashes, text_of))
    texts, values = text_of[order], hashes[order]
    first = np.flatnonzero(np.concatenate(([True], (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])))) if len(order) else order
    most = np.zeros(n)
    np.maximum.at(most, texts[first], np.diff(np.append(first, len(order))))
    return np.bincount(texts[first], minlength=n).astype(float), most


class Trees(NamedTuple):
    """Nodes of all trees in flat arrays; a leaf leads to itself. ``roots`` holds the first node of each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        if not len(self.roots):
            return np.full(len(rows), 1 / (1 + np.exp(-self.start)))
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.start - self.value[at].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.1, smoothing: float = 5.0, least: int = 20) -> Trees:
    """Boost trees on the logistic loss; each level takes the best split of every node from gradient histograms."""
    nodes: list[list[float]] = []
    roots: list[int] = []
    if not len(labels):
        return Trees(*np.zeros((5, 0)), np.zeros(0, int), depth, 0.0)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)])
    features = rows.shape[1]
    total = np.full(len(labels), start)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        root = len(nodes)
        roots.append(root)
        nodes.append([0, np.inf, root, root, 0.0])
        at = np.full(len(labels), root)
        level = [root]
        for step in range(depth + 1):
            following = []
            for node in level:
                own = np.flatnonzero(at == node)
                g, h = gradient[own].sum(), weight[own].sum()
                nodes[node][4] = rate * g / (h + smoothing)
                if step == depth or len(own) < 2 * least:
                    continue
                places = (binned[own] + np.arange(features) * bins).ravel()
                sums = [np.bincount(places, np.repeat(x, features), features * bins).reshape(features, bins).cumsum(axis=1)
                        for x in (gradient[own], weight[own], np.ones(len(own)))]
                gl, hl, nl = sums
                gain = gl ** 2 / (hl + smoothing) + (g - gl) ** 2 / (h - hl + smoothing) - g ** 2 / (h + smoothing)
                gain[(nl < least) | (len(own) - nl < least)] = 0
                feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[feature, cut] <= 1e-6:
                    continue
                left, right = len(nodes), len(nodes) + 1
                nodes[node][:4] = [feature, cuts[feature][cut], left, right]
                nodes += [[0, np.inf, left, left, 0.0], [0, np.inf, right, right, 0.0]]
                at[own] = np.where(binned[own, feature] <= cut, left, right)
                following += [left, right]
            level = following
        total += np.array([n[4] for n in nodes[root:]])[at - root]
    feature, threshold, left, right, value = np.array(nodes).T
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, start)


def fit_quality(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on a sample of about ``sample_rows`` labelled documents; only their statistics reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = document_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows.T), part.column("label")], [*STATISTICS, "label"])

    sample = labelled_texts(docs, labels, label_column, id_column, text_column, sample_rows)
    schema = ", ".join(f"{name} double" for name in STATISTICS) + ", label double"
    got = sample.mapInArrow(measure, schema).toArrow()
    rows = np.column_stack([got.column(name).to_numpy() for name in STATISTICS])
    # rows in one order on every run, so that equal data give equal trees
    rows = np.column_stack([rows, got.column("label").to_numpy()])
    rows = rows[np.lexsort(rows.T)]
    return fit_trees(rows[:, :-1], rows[:, -1])


def add_quality(docs: DataFrame, model: Trees, text_column: str = "text", name: str = "score") -> DataFrame:
    """All columns, and the chance that a text is good; a column of that name is replaced."""
    kept = docs.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            scores = model.score(document_statistics(part.column(text_column)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, name])

    return kept.mapInArrow(add, StructType([*kept.schema.fields, StructField(name, DoubleType())]))
