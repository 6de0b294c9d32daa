import re

from florin.llm import rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))


def test_counts_equal_a_plain_count(spark, sf0001):
    texts = [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 9, "one\n\none\n two#\n two#\r\n é😀 | <b>",
             "a b c d e f g h i a b c d e f g h j a b c", "x\n" * 30, "a\x0bb\x0cc d"]
    texts += [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if len(r.text or "") < 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "-1 AS n_words", "'x' AS _words")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.text_statistics(df).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_learned_rules_reject_bad_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    counted = rules.text_statistics(docs)
    learned = rules.learn_rules(counted, labels)
    assert learned.rules
    judged = counted.join(labels.where("quality IS NOT NULL"), "doc_id").select("quality", learned.keeps().alias("kept")).collect()
    assert sum(r.kept == bool(r.quality) for r in judged) > 0.97 * len(judged)


def test_every_kind_of_bad_text_gets_its_rule(spark):
    usual = {"n_words": 100, "word_chars": 500, "n_symbols": 10, "n_dup_lines": 2, "n_repeat_words": 10, "n_capitals": 50, "n_lines": 10,
             "n_different_words": 60}
    kinds = [{"n_symbols": 0}, {"n_symbols": 40}, {"n_capitals": 10}, {"n_capitals": 200}, {"n_repeat_words": 0}, {"n_repeat_words": 50},
             {"n_different_words": 20}, {"n_different_words": 90}, {"n_dup_lines": 0}, {"n_dup_lines": 8}]
    rows = [(usual | kind, 0) for kind in kinds for _ in range(30)] + [(usual, 1)] * 200
    counted = spark.createDataFrame([(i, *(row[c] for c in rules.COUNTS)) for i, (row, _) in enumerate(rows)],
                                    ", ".join(f"{c} long" for c in ("doc_id", *rules.COUNTS)))
    labels = spark.createDataFrame([(i, quality) for i, (_, quality) in enumerate(rows)], "doc_id long, quality int")
    learned = rules.learn_rules(counted, labels)
    assert len(learned.rules) == len(kinds)
    assert {r.doc_id for r in counted.where(learned.keeps()).collect()} == {i for i, (_, quality) in enumerate(rows) if quality}


def test_no_labels_keep_everything(spark):
    counted = rules.text_statistics(spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string"))
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    learned = rules.learn_rules(counted, none)
    assert learned.rules == [] and counted.where(learned.keeps()).count() == 2
