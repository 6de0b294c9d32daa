import re

from florin.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, window):
    out = {}
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            terms = words(passage)
            length = min(window, len(terms))
            for a in range(len(terms) - length + 1) if length else ():
                for b in range(len(own) - length + 1):
                    if own[b:b + length] == terms[a:a + length]:
                        hit.update(range(b, b + length))
                        found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def test_matches_equal_a_plain_search(spark, sf0001):
    made_up = " ".join(f"w{i % 7}" for i in range(60))
    items = [(1, made_up[:60]), (2, "One, two; THREE"), (3, None), (4, "..."), (10, "one two three"), (5, "é ü " * 8)]
    docs = [(1, made_up), (2, "zero one TWO-three four"), (3, None), (4, ""), (5, "one two"), (6, "three"),
            (7, "É " + "é ü " * 9), (8, "x " * 70_000 + "one two three"), (9, "one two three one two three")]
    rest = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    passages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    docs += [(d + 100, t) for d, t in rest if len(t or "") < 3000]
    items += [(i + 100, t) for i, t in passages]
    found = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS items", "1 AS segment"),
        spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    expected = by_hand([d for d in docs if d[0] != 8], items, 10)
    assert got.pop(8) == (70_003, 3, ["10", "2"])
    assert got == expected
    assert any(n for _, n, _ in expected.values())


def test_words_apart_match_with_slop(spark):
    docs = spark.createDataFrame([(1, "alpha beta gap gamma"), (2, "gamma beta alpha")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string")
    assert {r.doc_id: r["items"] for r in decontamination.contamination(docs, items).collect()} == {1: [], 2: []}
    assert {r.doc_id: r["items"] for r in decontamination.contamination(docs, items, slop=1).collect()}[1] == ["i"]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(docs, items).count() == 0
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(one, items).collect()] == [(None, 2, 0, [])]
