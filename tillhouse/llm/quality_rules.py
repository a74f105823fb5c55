"""Quality rules for documents: fixed limits, then robust outliers among their peers.

Five counts describe a text.  Their ratios, transformed so that ordinary texts spread
evenly, form a vector of whole numbers.  For every language and source the minimum
covariance determinant gives the centre and spread of the tightest three quarters of all
vectors; a document far from that centre by Mahalanobis distance is rejected.

Built from DataFrame functions only.  Equal vectors are counted before anything else, so
the estimates work on a table whose size is bounded by the grid of possible vectors, not by
the number of documents.  All sums are of whole numbers and hence the same for any layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.shared import stored

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Vector values are multiples of 1/GRID.
GRID = 64
# The spread, in the units of each value, that ordinary texts may always have.
LEAST_SPREAD = {"word_length": 0.15, "symbols": 0.05, "dup_lines": 0.25, "repeats": 0.2}
VALUES = tuple(LEAST_SPREAD)
# Share of a group's documents that the tightest subset holds, and the factor that makes the
# covariance of that subset right for four normally distributed values.
SUBSET_PERCENT = 75
SUBSET_FACTOR = 1.485
# Squared distance that one in 10,000 normally distributed vectors of four values exceeds.
MAX_DISTANCE = 23.5
MAX_STEPS = 20


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once although lambdas inside refer to it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """One value for every window of eight words: halves of two, four, then eight words combined."""

    def joined(step: int) -> Callable[[Column], Column]:
        def use(parts: Column) -> Column:
            n = F.greatest(F.size(parts) - step, F.lit(0))
            return F.zip_with(F.slice(parts, F.lit(1), n), F.slice(parts, F.lit(1 + step), n), combine)

        return use

    return reduce(lambda parts, step: _with(parts, joined(step)), (1, 2, 4), words)


def _covered_words(words: Column) -> Column:
    """Words inside windows whose text stands in ``words`` twice or more."""
    texts = _windows(words, lambda left, right: F.concat_ws(" ", left, right))
    placed = F.sort_array(F.transform(texts, lambda text, i: F.struct(text.alias("text"), i.alias("start"))))

    def repeated(entries: Column) -> Column:
        def twin(entry: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(entries, i - 1)["text"])
            after = F.get(entries, i + 1)["text"]
            return entry["text"].eqNullSafe(before) | entry["text"].eqNullSafe(after)

        return F.sort_array(F.transform(F.filter(entries, twin), lambda entry: entry["start"]))

    def add(seen: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return F.struct((seen["n"] + end - F.greatest(seen["end"], start)).alias("n"), end.alias("end"))

    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(_with(placed, repeated), nothing, add, lambda seen: seen["n"])


def text_statistics(docs: DataFrame, text_col: str = "text", keep: Sequence[Column] = ()) -> DataFrame:
    """``keep``, then ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` per row.

    Words are runs without ASCII white space.  ``word_chars`` counts their code points,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_lines`` the lines with a word and
    ``n_dup_lines`` those equal to an earlier line.  ``n_repeat_words`` counts the words in
    windows of eight that the text holds twice or more.  A NULL text has no words.  The words
    of one text are held in memory at once, about 15 bytes for each byte of text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        *keep,
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        F.array_remove(F.split(text, f"[{BLANKS}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"),
    )
    kept = [c for c in split.columns if c not in ("words", "lines")]
    hashed = split.select(
        *kept, "words",
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _windows(
            F.transform("words", lambda word: F.xxhash64(word)), lambda left, right: F.xxhash64(left, right)
        ).alias("hashes"),
    )
    # Texts whose windows all hash differently repeat none; only the others compare words.
    repeats = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"), _covered_words(F.col("words"))
    ).otherwise(F.lit(0))
    return hashed.select(
        *[c for c in kept if c != "n_symbols"],
        F.size("words").cast("long").alias("n_words"),
        *[F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        repeats.cast("long").alias("n_repeat_words"),
    )


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(VALUES)) for j in range(i + 1)]


FACTORS = [f"m{i}" for i in range(len(VALUES))] + [f"d{i}" if i == j else f"l{i}{j}" for i, j in _pairs()]


def _value_columns() -> list[Column]:
    """The vector of a text with words, as whole numbers."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    values = (
        F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / lines), F.sqrt(F.col("n_repeat_words") / words),
    )
    return [F.round(value * GRID).cast("long").alias(name) for name, value in zip(VALUES, values)]


def _spread(sums: DataFrame) -> DataFrame:
    """Centre ``m``, factors ``l``, ``d`` of the covariance and its ``log_det``, from a subset's sums.

    ``LEAST_SPREAD`` is added on the diagonal, so that a value which is the same in nearly
    all texts still has a scale.
    """
    out = sums.withColumns({f"m{i}": F.col(f"s{i}") / F.col("weight") for i in range(len(VALUES))})
    for i, j in _pairs():
        value = SUBSET_FACTOR * (F.col(f"s{i}{j}") / F.col("weight") - F.col(f"m{i}") * F.col(f"m{j}"))
        if i == j:
            value = value + (LEAST_SPREAD[VALUES[i]] * GRID) ** 2
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}")
        out = out.withColumn(*((f"d{i}", value) if i == j else (f"l{i}{j}", value / F.col(f"d{j}"))))
    log_det = sum(F.log(f"d{i}") for i in range(len(VALUES)))
    return out.withColumn("log_det", log_det).select("peers", "start", "total", "log_det", *FACTORS)


def distance() -> Column:
    """Squared Mahalanobis distance of a vector from the centre of its group."""
    apart: list[Column] = []
    for i, name in enumerate(VALUES):
        from_centre = F.col(name) - F.col(f"m{i}")
        apart.append(from_centre - sum((F.col(f"l{i}{k}") * apart[k] for k in range(i)), F.lit(0.0)))
    return sum(part * part / F.col(f"d{i}") for i, part in enumerate(apart))


def _nearest(cells: DataFrame, state: DataFrame) -> DataFrame:
    """The spread of the vectors nearest to each centre of ``state``."""
    ranked = cells.join(state, "peers").withColumn("distance", distance())
    upto = F.sum("n").over(Window.partitionBy("peers", "start").orderBy("distance", *VALUES))
    wanted = F.ceil(F.col("total") * SUBSET_PERCENT / 100)
    subset = ranked.withColumn("weight", F.least("n", wanted - upto + F.col("n"))).where("weight > 0")
    values = [F.col(name) for name in VALUES]
    sums = subset.groupBy("peers", "start", "total").agg(
        F.sum("weight").alias("weight"),
        *[F.sum(F.col("weight") * value).alias(f"s{i}") for i, value in enumerate(values)],
        *[F.sum(F.col("weight") * values[i] * values[j]).alias(f"s{i}{j}") for i, j in _pairs()],
    )
    return _spread(sums)


def robust_spread(vectors: DataFrame) -> DataFrame:
    """Minimum covariance determinant of the vectors of each group ``peers``.

    Two searches start for every group, around its medians and around its means.  Each keeps
    replacing its subset by the vectors nearest to the subset's centre, which never raises
    the determinant, until nothing changes; the lower determinant counts.
    """
    cells = stored(vectors.groupBy("peers", *VALUES).agg(F.count(F.lit(1)).alias("n")), "vectors")
    wide = {f"d{i}": F.lit((spread * GRID) ** 2) for i, spread in enumerate(LEAST_SPREAD.values())}
    level = {f"l{i}{j}": F.lit(0.0) for i, j in _pairs() if i != j}

    def around(start: str, centre: Callable[[str], Column]) -> DataFrame:
        centres = cells.groupBy("peers").agg(
            F.sum("n").alias("total"), *[centre(name).alias(f"m{i}") for i, name in enumerate(VALUES)]
        )
        return centres.withColumns({"start": F.lit(start), "log_det": F.lit(0.0), **wide, **level})

    medians = around("medians", lambda name: F.percentile(name, 0.5, F.col("n")))
    means = around("means", lambda name: F.sum(F.col(name) * F.col("n")) / F.sum("n"))
    state, before = medians.unionByName(means), None
    for _ in range(MAX_STEPS):
        state = stored(_nearest(cells, state), "spread")
        now = state.agg(F.sum(F.xxhash64("peers", "start", *FACTORS).cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    best = state.groupBy("peers").agg(F.min(F.struct("log_det", "start", *FACTORS)).alias("best"))
    return best.select("peers", *[f"best.{name}" for name in FACTORS])


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    peer_cols: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """One row per input row: id, the counts of :func:`text_statistics`, ``base_failed``, ``distance``, ``kept``.

    ``base_failed``: under 20 words, or over 30 % of all words in repeated windows.  Other
    texts are kept unless they stand far from the texts with the same ``peer_cols``, where
    NULL is a value like any other.  ``distance`` is NULL for a text without words.  Repeated
    rows each count.
    """
    peers = F.struct(*[F.col(c).alias(f"p{i}") for i, c in enumerate(peer_cols)]).alias("peers")
    counts = text_statistics(docs, text_col, keep=[F.col(id_col).alias("id"), peers])
    counts = stored(counts.select("*", *_value_columns()), "text-statistics")
    spread = robust_spread(counts.where("n_words > 0"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = F.when(F.col("n_words") > 0, distance())
    return counts.join(spread, "peers", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), far.alias("distance"), (~failed & (far <= MAX_DISTANCE)).alias("kept"),
    )
