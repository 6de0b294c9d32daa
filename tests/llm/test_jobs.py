"""The text jobs against plain versions, over small stored documents with odd rows among them."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from florin.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {n: n + 32 for n in range(65, 91)}


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    """Some stored documents, made-up odd ones, and benchmark items of which three occur in them."""
    out = str(tmp_path_factory.mktemp("corpus"))
    stored = spark.read.parquet(f"{sf0001}/documents.parquet").where("doc_id % 4 = 0").select("doc_id", "text", "lang")
    phrase = "one Two three four five six seven eight nine ten eleven"
    odd = [(-1, None, "en"), (-2, "", None), (-3, " \n\t ", "en"), (-4, f"zero {phrase}, twelve {phrase}", "en"), (-5, "x, SHORT\nitem! y", "en"),
           (-6, "word " * 3000, "de"), (-7, "word " * 3000, "de"), (-8, "é É ß x", None), (-9, "same line\nsame line\n\nsame line", "en")]
    stored.union(spark.createDataFrame(odd, stored.schema)).write.parquet(f"{out}/documents.parquet")
    items = [("b", phrase.upper()), ("a", "six seven eight nine ten eleven twelve one two three four"), ("c", "short item"), ("d", None), ("e", "?!"), ("f", "absent")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{out}/labels.parquet")
    return out


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def held_out(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_contamination(spark, root, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        words = word.findall((r.text or "").translate(UPPER))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(r.item_id)
    sizes, expected = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        words, hit, items = word.findall(text.translate(UPPER)), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        expected[doc] = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert expected[-4][1:3] == (23, 2) and expected[-5][1:3] == (2, 1)
    got = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, root).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()}
    assert got == expected


def test_simhash_groups(spark, root, texts):
    prints = {}
    for doc, text in texts.items():
        words = WORD.findall(text.translate(UPPER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[at:at + 4]).encode(), 42) for at in range(max(1, len(words) - 3) if words else 0)]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}

    def root_of(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    docs = sorted(prints)
    for n, a in enumerate(docs):
        for b in docs[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root_of(a), root_of(b)))
                group[high] = low
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_groups(spark, root).collect()}
    assert got == {doc: (f"{prints[doc]:016x}", root_of(doc)) for doc in docs}


def test_quality_rules(spark, root, texts):
    expected = {}
    for doc, text in texts.items():
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(8)}
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    rows = jobs.quality_rules(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == expected
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_language_model_scores(spark, root, texts):
    tokens = {doc: [*WORD.findall(text.translate(UPPER)), None] for doc, text in texts.items()}
    counts = Counter(t for doc, own in tokens.items() if not held_out(doc, 10, 0) for t in own)
    total, different = sum(counts.values()), len(counts)
    rows = jobs.language_model_scores(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id, 10, 0), len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (different + 1))) for t in own))
        assert r.score < 0


def test_stored_tokens(spark, root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, []
    for doc in sorted(texts):
        ids = [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))))
        start += len(ids)
    got = jobs.stored_tokens(spark, root).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == expected


@pytest.mark.parametrize("job, parts, part", [(jobs.toxicity_scores, 5, 0), (jobs.quality_scores, 3, 1)])
def test_scores_of_all_documents(spark, root, texts, job, parts, part):
    rows = job(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {doc: held_out(doc, parts, part) for doc in texts} and len(rows) == len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
