"""Collocations, quality rules and hard negatives against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tillhouse.llm.collocations import collocations
from tillhouse.llm.hard_negatives import CandidateLists, hard_negatives, whole_vector
from tillhouse.llm.quality_rules import judge_quality, text_statistics
from tillhouse.llm.shared import shuffles_removed, stored

DOCS = "doc_id long, text string, lang string, source string, n long, words string"
WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 2) + rng.choice(["", "", "é", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages and no language, repeated passages and lines, junk, odd and repeated rows."""
    rng = random.Random(3)
    rows = [(prose(rng, rng.randint(5, 200)), rng.choice(["en", "DE", None])) for _ in range(150)]
    rows += [("New York City hall. new\tYORK city", "en")] * 40
    rows += [("a b c d e f g h " * 4, "en"), ("same line\nsame line\n \nsame line ", "en"), ("x\x0by\fz\r\nx", None)]
    rows += [("$$$ ### " * 40, "en"), ("", "en"), (None, None), (" \t\n", "en"), ("one", "fr"), ("long " * 20_000, "en")]
    rows = [(i // 2, text, lang, "web", 5, "w") for i, (text, lang) in enumerate(rows)]
    return spark.createDataFrame(rows + rows[:5], DOCS).repartition(3).cache()


def expected_collocations(rows, min_count, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        phrases = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize("min_count, top", [(30, 2000), (3, 7)])
def test_collocations_equal_brute_force(docs, min_count, top):
    expected = expected_collocations([(r.lang, r.text) for r in docs.collect()], min_count, top)
    found = collocations(docs, min_count=min_count, top=top)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected and expected


def test_counting_phrases_of_a_few_texts_sends_tasks_little(docs, monkeypatch):
    """What is broadcast with a function lies on the disk of every executor, once per scan."""
    sent = []
    broadcast = SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: sent.append(len(value)) or broadcast(self, value))
    assert collocations(docs, min_count=3).count()
    assert sum(sent) < 1 << 20


def shuffled_files(spark):
    """Names of the shuffle files that lie on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = {files.apply(i).getName() for i in range(files.size())}
    return {name for name in names if name.endswith(".data")}


def test_stored_counts_leave_no_shuffle_files(spark):
    before = shuffled_files(spark)
    with shuffles_removed(spark):
        counts = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts")
    assert not shuffled_files(spark) - before
    assert counts.count() == 10


def test_collocations_of_an_empty_table(docs):
    assert collocations(docs.limit(0)).count() == 0


def expected_statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            repeated.update(range(i, i + 8))
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_brute_force(docs):
    for row in text_statistics(docs, keep=[F.col("text").alias("t")]).collect():
        assert tuple(row)[1:] == expected_statistics(row.t), row.t


def test_quality_keeps_prose_and_rejects_junk(docs):
    judged = judge_quality(docs)
    rows = judged.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept is not None and not (r.kept and r.base_failed)
    prose_rows = [r for r in rows if r.n_words >= 20 and not r.n_symbols and not r.n_repeat_words]
    assert len(prose_rows) > 100 and all(r.kept for r in prose_rows)
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_finds_outliers_among_up_to_a_quarter_of_junk(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 80), "en", "web") for i in range(80)]
    rows += [(100 + i, " ".join(f"{w}$$#" for w in prose(rng, 80).split()), "en", "web") for i in range(20)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(80))


def expected_negatives(rows, every):
    out = set()
    for a, alabel, avector in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(avector, v)), i, label) for i, label, v in rows)
        positives = [(i, -s) for s, i, label in scored if label == alabel and i != a][:5]
        for p, top in positives:
            near = [(i, -s) for s, i, label in scored if label != alabel and 80 * top <= -100 * s <= 100 * top][:5]
            out.update((a, p, rank, i, top, s) for rank, (i, s) in enumerate(near, 1))
    return out


@pytest.mark.parametrize("size, spread", [(3, 4), (8, 300)])
def test_hard_negatives_equal_brute_force(spark, size, spread):
    """Few different components give many ties, and groups of copies."""
    rng = np.random.default_rng(size)
    rows = [(i, int(rng.integers(3)), rng.integers(-spread, spread, size).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 2, rows[0][2]) for i in range(60)]
    odd = [(None, 1, [1] * size), (2000, None, [1] * size), (2001, 1, None), (2002, 1, [None] * size)]
    vectors = spark.createDataFrame(rows + rows[:9] + odd, "vec_id long, label int, vector array<long>")
    found = hard_negatives(vectors.withColumn("id", F.lit("x")).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_negatives(rows, 10)


def test_hard_negatives_without_rows_or_partners(spark):
    vectors = spark.createDataFrame([(0, 1, [1, 2])], "vec_id long, label int, vector array<long>")
    assert hard_negatives(vectors, F.lit(True)).count() == 0
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_search_stops_before_it_has_met_all_rows():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (5000, 4))
    vectors[:3] = 100
    lists = CandidateLists(np.arange(5000), np.zeros(5000), vectors)
    rows, scores = lists.search(np.array([5, 1, 0, 2]), lambda met, scores, bound: np.count_nonzero(scores > bound) >= 3)
    assert len(rows) < 100 and sorted(scores)[-3:] == [800] * 3


def test_whole_vector_refuses_what_is_not_finite(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_vector(F.col("v"), 256)).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]
