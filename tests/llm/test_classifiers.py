import itertools
import os
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from florin.llm import boosting, languages, toxicity
from florin.llm.words import split_words


def tables(spark, root):
    return (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))


def test_messages_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    first, emission, steps = np.array([0, 5, 5, 6, 9]), rng.normal(size=9), rng.normal(size=(2, 2))
    got = toxicity.marginals(*toxicity.messages(emission, first, steps))
    for a, b in zip(first, first[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for tags in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(emission[a:b] @ np.array(tags, float) + sum(steps[x, y] for x, y in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(got[a:b], toxic / total)


@pytest.mark.parametrize("fit, add, label, least", [
    (toxicity.fit_toxicity, toxicity.add_toxicity, "toxic", 0.95), (boosting.fit_quality, boosting.add_quality, "quality", 0.95)])
def test_held_out_accuracy_and_odd_rows(spark, sf001, fit, add, label, least):
    docs, labels = tables(spark, sf001)
    model = fit(docs, labels.where("doc_id % 4 > 0"), label)
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").withColumn("score", docs.lang)
    judged = add(held_out, model).select("score", label).collect()
    assert np.mean([(r.score >= 0.5) == r[label] for r in judged]) > least
    odd = spark.createDataFrame([(None,), ("",), ("é",), ("word " * 200_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in add(odd, model).collect())
    assert add(odd.limit(0), model).count() == 0
    nothing = fit(docs, labels.limit(0), label)
    assert len({r.score for r in add(odd, nothing).collect()}) == 1


def test_spans_are_character_offsets():
    toxic = [f"é word{i} awful thing{i % 9}" for i in range(60)]
    clean = [f"é word{i} lovely thing{i % 9}" for i in range(60)]
    field = toxicity.fit_field(pa.array(toxic + clean), np.repeat([1.0, 0.0], 60))
    scores, spans = toxicity.scored(pa.array(["ü so", "ü Awful. é", None]), field)
    assert spans == [[], [{"begin": 2, "end": 7}], []]
    assert scores[1] > 0.5 > scores[0]


def test_segmentations_are_summed():
    keys = languages.piece_keys(["▁a", "▁ab", "a", "b", "bc", "c", "▁"])
    names = {k: languages.piece_keys([k])[0] for k in ("▁a", "▁ab", "b", "bc", "c")}
    chances = np.zeros((len(keys) + 1, 1))
    for piece, chance in {"▁a": 0.3, "▁ab": 0.2, "b": 0.1, "bc": 0.15, "c": 0.25}.items():
        chances[np.searchsorted(keys, names[piece])] = chance
    words, _ = languages._parts(pa.array(["abc"]))
    lattice = languages._Lattice(words, languages.SpanHashes(words), np.array([0]), keys)
    assert np.isclose(lattice.forward(chances)[3, 0, 0], 0.3 * 0.1 * 0.25 + 0.3 * 0.15 + 0.2 * 0.25, atol=1e-6)


@pytest.mark.parametrize("size", [1, 39, 40, 41, 80, 333])
def test_words_of_any_length_are_scored_whole(size):
    rng = np.random.default_rng(size)
    pieces = ["▁a", "▁ab", "a", "b", "bab", "aabba", "bb" * 8]
    keys = languages.piece_keys(pieces)
    place = {p: int(np.searchsorted(keys, languages.piece_keys([p])[0])) for p in pieces}
    model = languages.Model(keys, np.vstack([rng.random((len(keys), 2)) / 9, np.zeros((1, 2))]), ["x", "y"], 16)
    word = "".join(rng.choice(list("aabbbé"), size))[:size]
    raw, logs = word.encode(), []
    for n in range(2):
        ways = [Decimal(1)]
        for end in range(1, len(raw) + 1):
            ways.append(ways[-1] * Decimal(languages.OTHER_BYTE))
            for piece, at in place.items():
                letters = piece.lstrip("▁").encode()
                if raw[:end].endswith(letters) and piece.startswith("▁") == (end == len(letters)):
                    ways[-1] += ways[end - len(letters)] * Decimal(float(model.chances[at, n]))
        logs.append(float(ways[-1].ln()))
    words = split_words(pa.array(["b", word]))
    got = languages._long_words(words, languages.SpanHashes(words), np.array([0, 1]), model)
    assert np.allclose(got[1], logs)
    share = 1 / (1 + np.exp(-abs(logs[0] - logs[1])))
    assert np.isclose(languages.scored(pa.array([word]), model)[1][0], share)


def test_unknown_letters_have_a_score():
    model = languages.fit_model(pa.array(["ab", "漢" * 50]), ["x", "y"], languages.piece_keys(["▁a", "b"]))
    names, scores = languages.scored(pa.array(["漢" * n for n in (13, 14, 40, 4000)]), model)
    assert np.isfinite(scores).all() and "und" not in names


def test_long_pieces_count():
    pieces = ["▁", "a", "▁verantwoordelijkheid", "▁1234567890123456789012345"]
    assert languages.longest_piece(pieces) == len("verantwoordelijkheid")
    model = languages.fit_model(pa.array(["verantwoordelijkheid"]), ["nl"], languages.piece_keys(pieces), languages.longest_piece(pieces))
    words, _ = languages._parts(pa.array(["verantwoordelijkheid"]))
    lattice = languages._Lattice(words, languages.SpanHashes(words), np.array([0]), model.keys, model.longest)
    assert lattice.forward(model.chances)[-1, 0, 0] > 0.9


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = languages.fit_languages(docs.where("doc_id % 3 > 0"), path, sample_rows=600)
    judged = languages.add_language(docs.where("doc_id % 3 = 0 AND n_chars > 20"), model).select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in judged]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3 …٣",), ("é",), ("x" * 100_000,)], "text string")
    got = [r.lang_pred for r in languages.add_language(odd, model).collect()]
    assert got[:3] == ["und"] * 3 and "und" not in got[3:]
    assert languages.add_language(odd, languages.fit_languages(docs.limit(0), path)).where("lang_pred = 'und'").count() == 5
