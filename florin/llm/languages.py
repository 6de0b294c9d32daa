"""Language of a text by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary; only their chances in each language are
learned, by expectation maximisation over the words of a bounded sample. A word's
likelihood is the sum over every way to cut it into pieces, found by the forward
algorithm for all different words of a batch at once, and a text's is the product over
its words. Pieces never cross white space, digits or ASCII punctuation, and A-Z count as
lower case. A byte outside all pieces has a small fixed chance, so every text has a score.

Texts that are null or hold no letter get ``und`` with score 0. Texts whose language is
null are not learned from; if nothing can be learned, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from florin.llm.words import SpanHashes, Words, slices, split_words, word_hashes

#: Texts learned from, at most about so many over all languages, and the longest of them in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 30_000
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Longer words, in bytes, are learned from in parts of this size, and scored whole but step by step.
PART = 40
OTHER_BYTE = 1e-7
_WORD_START = "▁"


class Model(NamedTuple):
    """``keys``: sorted hashes of pieces of at most ``longest`` bytes; row i of ``chances``: the piece's chance in each of ``languages``."""

    keys: np.ndarray
    chances: np.ndarray
    languages: list[str]
    longest: int = PART


def vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model file."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return [pieces.id_to_piece(i) for i in range(pieces.get_piece_size()) if not pieces.is_control(i)
            and not pieces.is_unknown(i) and not pieces.is_byte(i)]


def piece_keys(pieces: list[str]) -> np.ndarray:
    """Sorted hashes; a piece that begins a word differs from the same letters within one."""
    begins = np.array([p.startswith(_WORD_START) for p in pieces])
    words = split_words(pa.array([p.lstrip(_WORD_START) for p in pieces]), b"")
    full = words.counts() > 0
    return np.unique(word_hashes(words) + begins[full].astype(np.uint64))


def longest_piece(pieces: list[str]) -> int:
    """Bytes of the longest piece that can occur in a word."""
    letters = (p.lstrip(_WORD_START).encode() for p in pieces)
    return max((len(p) for p in letters if set(p).isdisjoint(NO_LETTERS)), default=0)


class _Lattice:
    """The pieces that end at each byte of many words of similar length."""

    def __init__(self, words: Words, hashes: SpanHashes, chosen: np.ndarray, keys: np.ndarray, longest: int = PART):
        self.begins, self.sizes = words.begins[chosen], (words.ends - words.begins)[chosen]
        self.width = int(self.sizes.max(initial=0))
        starts = self.begins[:, None] + np.arange(self.width)
        longest = min(longest, self.width)
        self.pieces = np.full((longest, len(chosen), self.width + 1), len(keys), np.int32)
        for size in range(1, longest + 1):
            row, column = np.nonzero(np.arange(self.width - size + 1) + size <= self.sizes[:, None])
            at = starts[row, column]
            key = hashes(at, at + size) + (column == 0).astype(np.uint64)
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            self.pieces[size - 1, row, column + size] = np.where(keys[place] == key, place, len(keys))
        #: for each place, the sizes of the pieces that end there in any word
        self.piece_sizes = [np.flatnonzero(found) + 1 for found in (self.pieces < len(keys)).any(axis=1).T]

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each word and place, the summed chance of all ways to cut what stands before it."""
        out = np.zeros((self.width + 1, len(self.sizes), chances.shape[1]))
        out[0] = 1
        for end in range(1, self.width + 1):
            out[end] = out[end - 1] * OTHER_BYTE
            for size in self.piece_sizes[end]:
                out[end] += out[end - size] * chances[self.pieces[size - 1, :, end]]
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all ways to cut the words, weighted by their likelihood."""
        ahead = self.forward(chances)
        rows = np.arange(len(self.sizes))
        total = ahead[self.sizes, rows]
        back = np.zeros_like(ahead)
        back[self.sizes, rows] = counts / total
        pieces, uses = [], []
        for end in range(self.width, 0, -1):
            back[end - 1] += back[end] * OTHER_BYTE
            for size in self.piece_sizes[end]:
                piece = self.pieces[size - 1, :, end]
                own = np.flatnonzero(piece < len(chances) - 1)
                weight = back[end][own] * chances[piece[own]]
                pieces.append(piece[own])
                uses.append(weight * ahead[end - size][own])
                back[end - size][own] += weight
        piece, use = np.concatenate(pieces), np.concatenate(uses)
        return np.column_stack([np.bincount(piece, column, len(chances)) for column in use.T])


def _long_words(words: Words, hashes: SpanHashes, chosen: np.ndarray, model: Model) -> np.ndarray:
    """Log-likelihoods of words of any length, in steps of ``PART`` bytes.

    The values of the last places go on to the next step, relative to the very last one, so
    pieces may lie across steps and no chance becomes too small for a number.
    """
    begins, sizes, longest = words.begins[chosen], (words.ends - words.begins)[chosen], max(1, model.longest)
    values = np.zeros((longest + PART, len(chosen), len(model.languages)))
    values[longest - 1] = 1
    scale, out = np.zeros(values.shape[1:]), np.zeros(values.shape[1:])
    for at in range(0, int(sizes.max(initial=0)), PART):
        ends = at + 1 + np.arange(PART)
        pieces = np.full((longest, len(chosen), PART), len(model.keys))
        for size in range(1, longest + 1):
            row, column = np.nonzero((ends >= size) & (ends <= sizes[:, None]))
            start = begins[row] + ends[column] - size
            key = hashes(start, start + size) + (ends[column] == size).astype(np.uint64)
            place = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
            pieces[size - 1, row, column] = np.where(model.keys[place] == key, place, len(model.keys))
        for n, found in enumerate((pieces < len(model.keys)).any(axis=1).T):
            values[longest + n] = values[longest + n - 1] * OTHER_BYTE
            for size in np.flatnonzero(found) + 1:
                values[longest + n] += values[longest + n - size] * model.chances[pieces[size - 1, :, n]]
        ended = np.flatnonzero((sizes > at) & (sizes <= at + PART))
        out[ended] = np.log(values[longest - 1 + sizes[ended] - at, ended]) + scale[ended]
        last = values[-1].copy()
        values[:longest] = values[PART:] / last
        scale += np.log(last)
    return out


def _parts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words cut into parts of at most ``PART`` bytes, and the text of each part."""
    words = split_words(texts, NO_LETTERS)
    n = -(-(words.ends - words.begins) // PART)
    begins = np.repeat(words.begins, n) + PART * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    return (words._replace(begins=begins, ends=np.minimum(begins + PART, np.repeat(words.ends, n))),
            np.repeat(words.text_of(), n))


def _batches(words: Words, most: int = 4096) -> Iterator[np.ndarray]:
    order = np.argsort(words.ends - words.begins, kind="stable")
    for at in range(0, len(order), most):
        yield order[at:at + most]


def _different(words: Words) -> tuple[Words, np.ndarray]:
    """Each different word once, and for all words which one it is."""
    _, at, which = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    return words._replace(begins=words.begins[at], ends=words.ends[at]), which


def fit_model(texts: pa.Array, languages: list[str], keys: np.ndarray, longest: int = PART, rounds: int = 4) -> Model:
    """Learn the chances of all pieces in each language."""
    names = sorted(set(languages))
    words, text_of = _parts(texts)
    different, which = _different(words)
    spoken = np.array([names.index(x) for x in languages], int)[text_of]
    counts = np.zeros((len(different.begins), len(names)))
    np.add.at(counts, (which, spoken), 1)
    chances = np.full((len(keys) + 1, len(names)), 1 / max(1, len(keys)))
    chances[-1] = 0
    hashes = SpanHashes(different)
    lattices = [(chosen, _Lattice(different, hashes, chosen, keys, longest)) for chosen in _batches(different)]
    for _ in range(rounds):
        used = np.full(chances.shape, 0.01)
        for chosen, lattice in lattices:
            used += lattice.expected(chances, counts[chosen])
        used[-1] = 0
        chances = used / used.sum(axis=0)
    return Model(keys, chances, names, longest)


def scored(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its chance among the learned ones."""
    words = split_words(texts, NO_LETTERS)
    text_of = words.text_of()
    different, which = _different(words)
    likelihood = np.zeros((len(different.begins), len(model.languages)))
    hashes = SpanHashes(different)
    for chosen in _batches(different):
        long = (different.ends - different.begins)[chosen] > PART
        for some in np.array_split(chosen[long], -(-int(long.sum()) // 256) or 1):
            likelihood[some] = _long_words(different, hashes, some, model)
        chosen = chosen[~long]
        lattice = _Lattice(different, hashes, chosen, model.keys, model.longest)
        likelihood[chosen] = np.log(lattice.forward(model.chances)[lattice.sizes, np.arange(len(chosen))])
    sums = np.column_stack([np.bincount(text_of, column, len(texts)) for column in likelihood[which].T])
    shares = np.exp(sums - sums.max(axis=1, keepdims=True))
    best, score = sums.argmax(axis=1), shares.max(axis=1) / shares.sum(axis=1)
    names = [model.languages[i] for i in best]
    ascii_letter = np.bincount(text_of, words.data[words.begins] < 128, len(texts)) > 0
    for i in np.flatnonzero(~ascii_letter):
        if not any(map(str.isalpha, texts[int(i)].as_py() or "")):
            names[i], score[i] = "und", 0.0
    return names, score


def fit_languages(docs: DataFrame, vocabulary_path: str, language_column: str = "lang", text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn from a sample that holds about as many texts of each language."""
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where(
        F.col("language").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    sizes = rows.groupBy("language").count().collect()
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    share = F.lit(None)
    for r in sizes:
        share = F.when(F.col("language") == r["language"], int(min(1.0, sample_rows / len(sizes) / r["count"]) * (1 << 30))).otherwise(share)
    pieces = vocabulary(vocabulary_path)
    got = rows.where(part < share).toArrow()
    return fit_model(got.column("text"), got.column("language").to_pylist(), piece_keys(pieces), longest_piece(pieces))


def add_language(docs: DataFrame, model: Model, text_column: str = "text", name: str = "lang_pred",
                 score_name: str = "score") -> DataFrame:
    """All columns, the language of each text and its chance; columns of these names are replaced."""
    kept = docs.drop(name, score_name)
    schema = StructType([*kept.schema.fields, StructField(name, StringType()), StructField(score_name, DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, 1 << 21):
            if model.languages:
                names, scores = scored(part.column(text_column), model)
            else:
                names, scores = ["und"] * part.num_rows, np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*part.schema.names, name, score_name])

    return kept.mapInArrow(add, schema)
