"""Toxic documents, found by a subsequence-kernel SVM over their words.

Insults are often spelt with gaps, inserted characters or changing endings.  The kernel
compares two words by the letter triples they share in order, gaps allowed, so such forms
stay close to each other.  Nyström landmarks turn the kernel into a linear model, which
folds into one weight per triple; a text then costs a few look-ups per distinct word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import text_slices

# Bounds of the training sample: labelled documents, and words of either kind.
TRAINING_DOCS = 16_000
TOXIC_WORDS = 600
CLEAN_WORDS = 20_000

LANDMARKS = 300
# Words whose triples are held at once while they are turned into features.
WORDS_AT_ONCE = 1_000
DECAY = 0.7  # weight of a triple for each letter it spans
# Distances of the second and third letter from the first: spans of up to five letters.
GAPS = [(i, j) for j in range(2, 5) for i in range(1, j)]
SENTENCE_END = r"[.!?\n]+"
NOT_LETTER = re.compile(r"[\W\d_]+")
SPACED_LETTERS = re.compile(r"(?<!\S)(?:[^\W\d_]\s){4,}[^\W\d_](?!\S)")

THRESHOLD = 0.7  # scores from here on are predicted toxic
# A text's margin mixes those of its two most toxic words; TOXIC_MARGIN scores THRESHOLD.
FIRST_SHARE = 0.25
TOXIC_MARGIN = 0.3
STEEPNESS = 8.0

# Distinct words a task remembers at once.
MEMORY = 1 << 19


def triples(word: str) -> dict[tuple[str, str, str], float]:
    """Letter triples of a word in order, weighted down by the letters they span."""
    word, found = f"^{word}$", {}
    for i, j in GAPS:
        for t in zip(word, word[i:], word[j:]):
            found[t] = found.get(t, 0.0) + DECAY ** (j - 2)
    return found


def _length(word: str) -> float:
    """Norm of a word's triples, taken as distinct."""
    return sum(max(0, len(word) + 2 - j) * DECAY ** (2 * (j - 2)) for _, j in GAPS) ** 0.5 or 1.0


class WordModel:
    """Scores words; positive means toxic."""

    def __init__(self, weights: dict[tuple[str, str, str], float], bias: float) -> None:
        self.weights, self.bias = weights, bias
        self.by_gap = [(i, j, DECAY ** (j - 2)) for i, j in GAPS]

    def __call__(self, word: str) -> float:
        marked, get = f"^{word}$", self.weights.get
        total = sum(w * sum(map(get, zip(marked, marked[i:], marked[j:]), repeat(0.0))) for i, j, w in self.by_gap)
        return total / _length(word) + self.bias


def fit_words(toxic: list[str], clean: list[str]) -> WordModel:
    """A support vector machine on Nyström features, trained on words of either kind."""
    chosen = toxic[: LANDMARKS // 2] + clean[: LANDMARKS // 2]
    columns: dict[tuple[str, str, str], int] = {}

    def matrix(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(columns)))
        for row, word in zip(out, words):
            for t, w in triples(word).items():
                if t in columns:
                    row[columns[t]] = w / _length(word)
        return out

    for word in chosen:
        for t in triples(word):
            columns.setdefault(t, len(columns))
    marks = matrix(chosen)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    solid = values > 1e-3 * values[-1]
    to_features = marks.T @ (vectors[:, solid] / np.sqrt(values[solid]))

    # Clean words that look toxic join the training set until none is left out.
    parts = [clean[at:at + WORDS_AT_ONCE] for at in range(0, len(clean), WORDS_AT_ONCE)]
    tested = np.vstack([matrix(part) @ to_features for part in parts])
    positive = matrix(toxic) @ to_features
    used = np.zeros(len(clean), bool)
    used[: max(len(toxic) * 2, 400)] = True
    for _ in range(5):
        x = np.vstack([positive, tested[used]])
        y = np.append(np.ones(len(positive)), -np.ones(used.sum()))
        weights, bias = _svm(x, y)
        wrong = (tested @ weights + bias > -0.5) & ~used
        if not wrong.any():
            break
        used |= wrong
    return WordModel(dict(zip(columns, (to_features @ weights).tolist())), float(bias))


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        scaled = x[inside] * (cost * share[inside, None])
        new = np.linalg.solve(ridge + scaled.T @ x[inside], scaled.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def _with_neighbour(sentence: Column) -> Column:
    """Lower-case words of a sentence, letters only, each with the word before it."""
    plain = F.transform(F.split(F.lower(F.trim(sentence)), r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}]+", ""))
    before = F.concat(F.array(F.lit("")), plain)
    return F.arrays_zip(plain.alias("word"), F.slice(before, 1, F.size(plain)).alias("before"))


def learn_words(docs: DataFrame, labels: DataFrame) -> WordModel | None:
    """Fit the word model on sentences of labelled documents; None without both kinds.

    ``docs`` has ``id, text``; ``labels`` has ``id, toxic``.  At most ``TRAINING_DOCS``
    labelled rows are used, picked by a hash of their id.  A sentence has its document's
    label.  A word counts once after each different word, so copied passages prove little.
    """
    sample = labels.where("id IS NOT NULL AND toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCS)
    counts = (
        docs.join(F.broadcast(sample), "id")
        .select("toxic", F.explode(F.split("text", SENTENCE_END)).alias("sentence"))
        .select("toxic", F.inline(_with_neighbour(F.col("sentence"))))
        .where(F.length("word") > 2)
        .groupBy("word", "before")
        .agg(F.min("toxic").alias("toxic"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("n"))
    ).persist()
    total = counts.agg(F.sum("hits"), F.sum("n"), F.count(F.lit(1))).first()
    if not total[0] or total[0] == total[1]:
        counts.unpersist()
        return None
    base = total[0] / total[1]
    # Log likelihood ratio of the word's share of toxic sentences against all words'; among many
    # words some reach a high one by chance.
    share = F.col("hits") / F.col("n")
    gain = F.col("hits") * F.log(share / base) + F.when(
        F.col("hits") < F.col("n"), (F.col("n") - F.col("hits")) * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    toxic = counts.where((share > 0.8) & (gain > math.log(total[2]) + 1)).orderBy(gain.desc(), "word").limit(TOXIC_WORDS)
    clean = counts.where(share <= 2 * base).orderBy(F.col("n").desc(), "word").limit(CLEAN_WORDS)
    found = [[r["word"] for r in part.select("word").collect()] for part in (toxic, clean)]
    counts.unpersist()
    return fit_words(*found) if all(found) else None


class DocumentModel:
    """Scores texts from their two most toxic words, a repeated word counting twice."""

    def __init__(self, word_model: WordModel) -> None:
        self.word_model = word_model
        self.margins: dict[str, float] = {}

    def _margin(self, token: str) -> float:
        margin = self.margins.get(token)
        if margin is None:
            if len(self.margins) >= MEMORY:
                self.margins.clear()
            word = NOT_LETTER.sub("", token)
            margin = self.margins[token] = min(1.0, max(-1.0, self.word_model(word))) if len(word) > 2 else -1.0
        return margin

    def __call__(self, text: str) -> float:
        lowered = text.lower()
        tokens = lowered.split() + ["".join(m.split()) for m in SPACED_LETTERS.findall(lowered)]
        ranked = sorted(((self._margin(t), t) for t in set(tokens)), reverse=True)[:2]
        first = ranked[0][0] if ranked else -1.0
        second = ranked[1][0] if len(ranked) > 1 else -1.0
        if ranked and second < first and tokens.count(ranked[0][1]) > 1:
            second = first
        margin = FIRST_SHARE * first + (1 - FIRST_SHARE) * second
        return 1 / (1 + math.exp(-STEEPNESS * (margin - TOXIC_MARGIN)) * (1 - THRESHOLD) / THRESHOLD)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """One row per input row: id, ``score`` from 0 to 1 and ``predicted`` (1 from ``THRESHOLD`` on).

    ``labels`` holds an id and a 0/1 label of some documents; the model learns from them
    alone and scores all rows by their text alone.  If they lack a kind, or no word marks
    the toxic ones, every score is the same low one.  A NULL text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = learn_words(rows, labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = DocumentModel(model or WordModel({}, -1.0))
        for batch in text_slices(batches):
            scores = [score(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows predicted toxic; rows without an id are kept."""
    toxic = score_documents(docs, labels, id_col, text_col).where("predicted = 1").select(id_col).distinct()
    return docs.join(toxic, id_col, "left_anti").select(docs.columns)
