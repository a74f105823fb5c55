"""Text of ordinary, carelessly written pages, and near copies under repeated ids; all made up for the tests."""

import time

import pytest

from tillhouse.llm.page_text import extract_pages, main_text
from tillhouse.llm.simhash import drop_near_duplicates

LONG = "This is an ordinary paragraph of more than ten words, plain and simple."
OTHER = "Here stands another paragraph, just as long as the first one, and just as plain."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<html><head><title>T</title><style>b</style><p>{LONG}</p>", LONG),
        (f"<head><meta charset=utf-8>\n<p>{LONG}<p>{OTHER}", f"{LONG}\n{OTHER}"),
        (f"<body><p>{LONG}</p><button>Menu<p>{OTHER}</p>", f"{LONG}\n{OTHER}"),
        (f"<body><BUTTON><div>Go İ</div></BUTTON><p>{LONG}</p>", LONG),
        (f"<body><p>{LONG}</p><p><a href='/x'>Read on</a></p><p>{OTHER}</p>", f"{LONG}\n{OTHER}"),
        (f"<p>{LONG}</p><ul><li>one</li><li>two</li><li>three</li></ul><p>{OTHER}</p>", f"{LONG}\none\ntwo\nthree\n{OTHER}"),
        ("<head><title>only a title</title>", ""),
    ],
)
def test_pages_without_all_tags_keep_their_text(html, text):
    assert main_text(html) == text


def test_a_page_of_very_many_blocks_takes_seconds():
    began = time.monotonic()
    text = main_text("<body>" + f"<p>{LONG}</p><p><a href='/x'>x</a></p>" * 50_000)
    assert text.count("\n") == 49_999
    assert time.monotonic() - began < 60


def test_pages_of_an_empty_table_and_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{LONG}", 7, "t")], "page_id long, url string, html string, id int, text string")
    assert [tuple(r) for r in extract_pages(pages).collect()] == [(1, "u", LONG, len(LONG))]
    assert extract_pages(pages.limit(0)).collect() == []


def test_an_unrelated_text_under_the_id_of_a_near_copy_stays(spark):
    copied = " ".join(f"word{i}" for i in range(60))
    rows = [(1, copied), (2, copied), (2, OTHER), (None, copied), (3, None), (4, ""), (5, LONG), (5, LONG)]
    docs = spark.createDataFrame([(i, t, 0, "h") for i, t in rows], "doc_id long, text string, id int, hash string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == sorted(
        [(0, copied), (1, copied), (2, OTHER), (3, ""), (5, LONG), (5, LONG)]
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []
