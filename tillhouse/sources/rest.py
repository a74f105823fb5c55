"""Product catalogue REST responses: fetching pages and turning bodies into rows.

Fetching runs inside ``mapInArrow`` tasks: the URLs are split over partitions and
each task issues its own GET requests, so no response passes through the Spark
driver.
Parsing is pure Spark SQL (``from_json`` and ``explode``) over a column of bodies,
so it scales with the number of pages like any other scan.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Typed fields kept from each product object; other keys are ignored.
PRODUCT_SCHEMA = "id int, title string, description string, price double"
PRODUCT_COLUMNS = ["id", "title", "description", "price"]
# How much of a failed body is kept in the quarantine.
BODY_PREVIEW_CHARS = 500
# Status recorded for a request that got no answer at all.
NO_ANSWER = 599
# Answers worth asking for again: too many requests, and errors of the server or the way to it.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504, NO_ANSWER})

_ENVELOPE = "products array<string>, _corrupt string"


def _envelope(body: Column) -> Column:
    return F.from_json(body, _ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt"})


def _is_object(body: Column, envelope: Column) -> Column:
    return F.ltrim(body).startswith("{") & envelope["_corrupt"].isNull()


def product_rows(pages: DataFrame, ok_status: int = 200) -> DataFrame:
    """One row per element of the ``products`` array of each successful page.

    ``id`` is an int when the JSON value is an integer in int range, ``price`` a
    double when it is a JSON number; anything else (missing, null, text, overflow)
    gives NULL for that field only.  Rows keep the ``page_id`` of their page.
    """
    env = _envelope(F.col("body"))
    readable = pages.filter(F.col("status") == ok_status).select(
        "page_id", env.alias("_env"), F.col("body")
    ).filter(_is_object(F.col("body"), F.col("_env")))
    elements = readable.select("page_id", F.explode("_env.products").alias("_item"))
    parsed = elements.select(
        "page_id", F.from_json("_item", PRODUCT_SCHEMA).alias("_p"), F.try_parse_json("_item").alias("_v")
    )

    def is_text(field: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("_v", f"$.{field}", "variant")) == "STRING"

    # from_json would turn numbers into text, and the text "NaN" into a number.
    typed = {
        "title": F.when(is_text("title"), F.col("_p.title")),
        "description": F.when(is_text("description"), F.col("_p.description")),
        "price": F.when(~is_text("price"), F.col("_p.price")),
    }
    return parsed.select("page_id", *[typed.get(c, F.col(f"_p.{c}")).alias(c) for c in PRODUCT_COLUMNS])


def quarantined_pages(pages: DataFrame, ok_status: int = 200) -> DataFrame:
    """Pages that yield no products because the fetch failed or the body is not JSON."""
    env = _envelope(F.col("body"))
    ok = (F.col("status") == ok_status) & F.coalesce(_is_object(F.col("body"), env), F.lit(False))
    return pages.filter(~ok).select(
        "page_id",
        "status",
        F.when(F.col("status") != ok_status, F.lit("http_status"))
        .otherwise(F.lit("unreadable_body"))
        .alias("reason"),
        F.substring(F.coalesce(F.col("body"), F.lit("")), 1, BODY_PREVIEW_CHARS).alias("body_start"),
    )


# -- fetching ------------------------------------------------------------------------

def _default_fetch(url: str, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:  # GET only
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def fetch_pages(
    urls: DataFrame,
    fetch: Callable[[str, float], tuple[int, str]] | None = None,
    timeout: float = 30.0,
    attempts: int = 3,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch every distinct ``url`` on the executors: ``url, status, fetched_at, body``.

    The requests are spread over ``tasks`` tasks (default: one per core) and each answer is
    handed on as it comes, so no task holds many bodies.  Answers of ``RETRY_STATUSES`` are
    asked for again, ``attempts`` times in all, with growing pauses.  A page that still
    fails keeps its last answer; without any answer it gets status 599 and the error.
    ``fetch(url, timeout) -> (status, body)`` can be replaced, for example to add
    authentication.  Store the result before using it twice: each use sends the requests.
    """
    do_fetch = fetch or _default_fetch

    def answer(url: str) -> tuple[int, str]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(2 ** (attempt - 1))
            try:
                status, body = do_fetch(url, timeout)
            except Exception as exc:
                status, body = NO_ANSWER, f"{type(exc).__name__}: {exc}"
            if status not in RETRY_STATUSES:
                break
        return status, body

    def fetch_partition(batches: Iterator) -> Iterator:
        for batch in batches:
            for url in batch.column(0).to_pylist():
                status, body = answer(url)
                now = dt.datetime.now(dt.timezone.utc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([url]), pa.array([status], pa.int32()), pa.array([now], pa.timestamp("us", "UTC")),
                     pa.array([body], pa.string())],
                    ["url", "status", "fetched_at", "body"],
                )

    spread = tasks or urls.sparkSession.sparkContext.defaultParallelism
    wanted = urls.select("url").where("url IS NOT NULL").distinct().repartition(spread)
    return wanted.mapInArrow(fetch_partition, "url string, status int, fetched_at timestamp, body string")


def responses(fetched: DataFrame, ok_status: int = 200) -> DataFrame:
    """``url, status, body, error``: the body of each good page, the start of each other answer."""
    good = F.col("status") == ok_status
    return fetched.select(
        "url", "status", F.when(good, F.col("body")).alias("body"),
        F.when(~good, F.substring("body", 1, BODY_PREVIEW_CHARS)).alias("error"),
    )


def page_urls(spark: SparkSession, base_url: str, page_size: int, pages: int) -> DataFrame:
    """The addresses ``base?limit=n&skip=k`` of a paged catalogue, as rows to fetch."""
    sep = "&" if "?" in base_url else "?"
    skip = (F.col("id") * page_size).cast("string")
    return spark.range(pages).select(F.concat(F.lit(f"{base_url}{sep}limit={page_size}&skip="), skip).alias("url"))
