"""Quality measures against a plain version, and the cascade's verdicts."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm import quality


def plain_repeat_words(text):
    words = quality.WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            covered.update(range(i, i + 8))
    return len(covered)


def test_repeated_windows_equal_brute_force():
    rng = random.Random(3)
    for _ in range(400):
        text = " ".join(rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(0, 60)))
        assert quality.TextFacts(text).n_repeat_words == plain_repeat_words(text)


def test_verdicts(spark):
    prose = " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60))
    texts = {
        "good": prose,
        "null": None,
        "empty": "",
        "short": "only five words are here",
        "repeats": "the same eight words come again and again " * 9,
        "symbols": prose.replace(" ", "*** "),
        "table": prose.replace(" ", " | "),
        "capitals": prose.upper(),
        "long": " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(15000)),
    }
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()] * 2, "doc_id string, text string, kept int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == ["good", "good", "long", "long"]
    assert quality.keep_good(docs.where("false")).count() == 0


def test_order_puts_cheap_rejections_first(spark):
    slow = quality.Rule("slow", lambda t: sum(range(20000)) < 0)
    docs = spark.createDataFrame([("a b",)] * 50, "text string")
    assert [r.name for r in quality.cascade_order(docs, [slow, quality.TOO_SHORT])] == ["too_short", "slow"]


def test_documents(spark, sf001):
    rows = quality.document_quality(spark, sf001)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    got = {r.doc_id: r for r in rows.collect()}
    assert got.keys() == texts.keys()
    for key, r in got.items():
        words = quality.WORD.findall(texts[key])
        lines = [line for line in texts[key].split("\n") if quality.WORD.search(line)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(ch in "#*$%&|<>" for ch in texts[key])
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == plain_repeat_words(texts[key])
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_labelled_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("quality is not null")
    joined = quality.document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed")
    share = {r.quality: r.share for r in joined.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.98 and share[0] < 0.1
