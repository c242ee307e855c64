"""Text statistics against a plain count, and robust verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm import quality
from tidemark.sources.tables import new_folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def plain_counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}))


def test_counts_and_outliers(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a\x85b\xa0c d\x0be", "x y z " * 40, "é\n\n é\né\n" * 30, "w " * 100_000]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(60, 300))) + "\nend." * rng.choice((0, 0, 1)) for _ in range(600)]
    junk = [" ".join(w.upper() + "***" for w in rng.choices(vocabulary, k=100)) for _ in range(40)]
    rows = [(i, t, "en", rng.choice(("big", "big", "small", None))) for i, t in enumerate(texts + junk)]
    rows += [(9000, texts[-1], None, "lonely")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in quality.judged(docs, new_folder(spark, "test")).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        want = plain_counts(text)
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
    clean = [got[i].kept for i in range(10, len(texts))]
    assert sum(clean) >= len(clean) - 2 and got[9000].kept
    assert not any(got[i].kept for i in range(len(texts), len(texts) + len(junk)))


def test_empty_table_and_few_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 3 + "other " + " ".join(map(str, range(60))), None, None, "x")], SCHEMA)
    assert [r.kept for r in quality.judged(docs, new_folder(spark, "test")).collect()] == [True]
    assert quality.judged(docs.filter(F.lit(False)), new_folder(spark, "test")).count() == 0


def test_texts_of_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for lang, source, n in (("en", "big", 300), ("en", "tiny", 30), ("es", "web", 40), ("es", None, 20)):
        rows += [(" ".join(rng.choices(vocabulary, k=rng.randint(60, 300))), lang, source, "clean") for _ in range(n)]
        # text corrupted on purpose, made up for this test
        rows += [(" ".join(w.upper() + "***" for w in rng.choices(vocabulary, k=100)), lang, source, "junk") for _ in range(3)]
    docs = spark.createDataFrame([(i, t, lang, source, kind) for i, (t, lang, source, kind) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in quality.judged(docs, new_folder(spark, "test")).collect()}
    assert len(got) == len(rows) and all(r.distance is not None for r in got.values())
    assert not any(got[i].kept for i, row in enumerate(rows) if row[3] == "junk")
    assert sum(not got[i].kept for i, row in enumerate(rows) if row[3] == "clean") <= 2
