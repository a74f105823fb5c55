"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import (
    bpe_codec, exact_dedup, feature_digest, gray_index, license_scan, packing, page_text, repeated_passages, simhash,
    token_counts, toxicity,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.shared import stored

SCHEMA = "doc_id long, text string, id string, code long, source string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    """Invented words, some common and some rare."""
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", "ing", "ed", "é", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd white space, NULL, empty and long texts."""
    rng = random.Random(7)
    shared = prose(rng, 40)
    base = prose(rng, 300)
    rows = [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    rows += [base, base, base + " more", base.upper(), f"{prose(rng, 9)} {shared} {prose(rng, 5)}", f"{shared}\n{shared}"]
    rows += ["", None, " \t\n", "one", "one two", "Ünï code 😀 İ", "<|endoftext|> x", "same " * 3000, "x" * 20_000]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "extra", 5, None) for i, t in texts], SCHEMA).repartition(3).cache()


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_copies_keep_one_row_of_each_text(docs, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(t or "", []).append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        for i, r in by_id(exact_dedup.copy_groups(docs, keep=keep)).items():
            text = dict(texts)[i] or ""
            assert (r.keep_id, r.group_size, r.kept) == (pick(groups[text]), len(groups[text]), i == pick(groups[text]))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        left = exact_dedup.drop_copies(docs, keep=keep)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(map(pick, groups.values()))


def test_texts_that_share_a_hash_stay_apart(docs, texts):
    weak = exact_dedup.copy_groups(docs, hash_text=lambda t: F.length(t) % 2)
    strong = exact_dedup.copy_groups(docs)
    assert sorted(weak.collect()) == sorted(strong.collect())


def test_copies_without_ids_and_repeated_rows(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect())
    assert found == {(None, 2, 3, False): 1, (2, 2, 3, True): 2, (None, None, 2, True): 2}
    assert Counter(map(tuple, exact_dedup.drop_copies(docs).collect())) == {(2, "a"): 1, (None, "b"): 1}


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(codes, most):
    label = {i: i for i in codes}
    while True:
        new = {i: min(label[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= most) for i in codes}
        if new == label:
            return label
        label = new


def test_simhash_components(docs, texts):
    codes = {i: brute_fingerprint(t) for i, t in texts}
    expected = brute_components(codes, 3)
    found = by_id(simhash.near_duplicates(docs))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{codes[i]:016x}", expected[i]) for i in codes
    }
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_close_links_connect_every_close_pair(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = list({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (2**64 - 1) for c in centres * 12})
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.close_links(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() for a, b in links)
    parent = {c: c for c in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert root(a) == root(b)


def test_gray_index_finds_the_pairs_of_each_bucket():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 12, 3000).astype(np.uint64)
    bucket = np.sort(rng.integers(0, 5, 3000))
    order = np.lexsort((gray_index.gray_rank(codes), bucket))
    codes = codes[order]
    starts = np.flatnonzero(np.append(True, np.diff(bucket)))
    found = {(a, b) for x, y in gray_index.GrayIndex(codes, starts).links(2) for a, b in zip(x.tolist(), y.tolist())}
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    a, b = np.nonzero(np.triu(near & (bucket[:, None] == bucket), 1))
    assert found == set(zip(a.tolist(), b.tolist()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(1, 61)] + [(1000 + i, 1000) for i in range(1, 50)]


def brute_removal(texts, k=13):
    first = {}
    words = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        for j in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][j : j + k]), i)
    for i, w in words.items():
        gone = {x for j in range(len(w) - k + 1) if first[tuple(w[j : j + k])] < i for x in range(j, j + k)}
        yield i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_repeated_passages_are_cut(docs, texts):
    found = by_id(repeated_passages.remove_repeats(docs))
    left = by_id(repeated_passages.remove_repeated_passages(docs))
    removed = 0
    for i, n, gone, kept in brute_removal(texts):
        r = found[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(kept).hexdigest())
        assert left[i].text == (kept.decode() if gone else dict(texts)[i]) and left[i].id == "extra"
        removed += gone
    assert removed > 300


def test_a_passage_travels_once_per_slice():
    rng = random.Random(3)
    shared = prose(rng, 13)
    rows = [(i, f"{i} {shared} {i}".encode()) for i in range(200, 0, -1)]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], names=["id", "text"])
    sent = repeated_passages.pack_windows(batch, 4, 13, repeated_passages._Vocabulary(), {})
    strings = [repeated_passages._unpack(p) for p in sent.column("packed").drop_null().to_pylist()]
    assert sum(text.count(shared.encode()) for *_, text in strings) == 1
    known = np.concatenate([np.frombuffer(r, np.int64).reshape(3, -1) for r in sent.column("ranges").drop_null().to_pylist()], axis=1)
    assert sorted(zip(*known.tolist())) == [(i, 1, 14) for i in range(2, 201)]


def test_different_windows_around_a_frequent_phrase_are_spread(spark, monkeypatch):
    rng = random.Random(8)

    def hashed(words):
        return int(repeated_passages._rolling(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64), 3)[0])

    def around():
        return " ".join(str(rng.randrange(10**6)) for _ in range(12))

    phrase = " ".join(min(([f"w{i}", "of", "the"] for i in range(20_000)), key=hashed))
    texts = [(i, f"{around()} {phrase} {around()}") for i in range(600)]
    texts += [(i + 600, text) for i, text in texts[:50]]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = docs.selectExpr("doc_id AS id", "CAST(text AS BINARY) AS text")
    monkeypatch.setattr(repeated_passages, "FULL_BYTES", 40_000)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 10_000)
    parts = repeated_passages.overfull_buckets(rows, 64, 13)
    assert len(parts) == 1

    batch = pa.record_batch([pa.array([i for i, _ in texts]), pa.array([t.encode() for _, t in texts])], names=["id", "text"])
    sent = repeated_passages.pack_windows(batch, 64, 13, repeated_passages._Vocabulary(), parts)
    sizes = [int.from_bytes(p[:8], "little") for p in sent.column("packed").drop_null().to_pylist()]
    assert max(sizes) < 40_000

    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2_000)
    found = by_id(repeated_passages.remove_repeats(docs))
    for i, n, gone, kept in brute_removal(texts):
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (n, gone, hashlib.sha256(kept).hexdigest())
    assert sum(r.n_removed for r in found.values()) == 50 * 27


def test_token_counts_match_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = by_id(token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json"), 100))
    for i, t in texts:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert tuple(found[i]) == (i, len((t or "").encode()), n, n > 100)


def test_packing_places_every_token_once(docs, texts):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).collect()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts}
    at = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert (p.start, p.doc_tokens, p.ids_crc32) == (at[p.doc_id], len(ids[p.doc_id]), zlib.crc32(part.tobytes()))
        at[p.doc_id] += p.length
    assert at == {i: len(x) for i, x in ids.items()}
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 2048 and n.bit_count() == 1 for n in filled.values())


def test_bpe_ids_match_the_library_and_decode(docs, texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding(
        "test", pat_str=bpe_codec.PRE_TOKEN, mergeable_ranks=bpe_codec.read_ranks(path), special_tokens={}
    )
    found = by_id(bpe_codec.encode_documents(docs, path))
    for i, t in texts:
        assert np.frombuffer(found[i].ids, "<u4").tolist() == library.encode_ordinary(t or "")
        assert found[i].decoded == (t or "").encode()


def test_digests_follow_shared_content(docs, texts):
    found = by_id(feature_digest.digest_with_edit(docs))
    ordered = sorted(texts)
    prints = {}
    for (i, t), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        t, after = t or "", after or ""
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(t, found[i].fingerprint) == found[i].fingerprint
        assert 0 <= found[i].near_next <= 1 and (t != after or found[i].near_next == 1)
    rng = random.Random(1)
    a, b = (" ".join("".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(900)) for _ in range(2))
    whole, half, other = feature_digest.digests([a.encode(), (a[:3000] + b[:3000]).encode(), b.encode()])
    assert feature_digest.likeness(whole, half) > 0.3 > 0.05 > feature_digest.likeness(whole, other)


def test_window_entropy():
    data = b"the quick brown fox, the lazy dog and aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa b"
    found = feature_digest.window_entropy(np.frombuffer(data, np.uint8))
    for i, x in enumerate(found):
        counts = Counter(data[i : i + 64]).values()
        assert x == pytest.approx(-sum(n / 64 * math.log2(n / 64) for n in counts), abs=0.01)


def test_license_phrases_and_notices(spark):
    rows = [
        "Under CC-BY or cc by; all Rights RESERVED.", "GNU General Public License", "general public licenses",
        "Licensed under the Apache License, Version 2.0.", "apache license", "Released under the MIT License. é" * 3,
        "", None, "by cc", "all rights reserved " * 2000, "licensed beneath the apache license version 2 0",
    ]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
             for r in sorted(license_scan.scan_licenses(docs).collect())]
    assert found == [
        (9, 3, 1, 6, "cc-by,reserved", "cc-by,reserved"), (4, 1, 1, 1, "gpl", "gpl"), (3, 0, None, None, "", ""),
        (8, 0, None, None, "", "apache-2.0"), (2, 0, None, None, "", ""), (16, 0, None, None, "", "mit"),
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (2, 0, None, None, "", ""),
        (6000, 2000, 0, 5997, "reserved", "reserved"), (8, 0, None, None, "", "apache-2.0"),
    ]


def test_license_labels_do_not_depend_on_the_other_texts(spark):
    rows = {"Distributed under the MIT License": "mit", "MIT License": "mit", "Apache License, Version 2.0": "apache-2.0",
            "# MIT License, or the Mozilla Public License": "mit,mpl-2.0", "Der Text ist mit der Hand geschrieben": ""}
    german, english = "Wir fahren mit dem Zug", "released and licensed, a license for the public"
    for others in ([], [german] * 300, [english] * 300):
        docs = spark.createDataFrame(list(enumerate([*rows, *others])), "doc_id long, text string")
        found = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
        assert [found[i] for i in range(len(rows))] == list(rows.values())


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Shops</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<main><h1>Fish &amp; chips</h1><p>First   <b>bold</b>ly&nbsp;said,<br>then more.<p>Short.<aside>Read also</aside>
<form><label>Mail</label></form></main><div id="comments"><p>Reader one wrote a long comment here, and went on and on.</p></div>
<footer>&copy; 2024</footer>"""


def test_page_text_keeps_the_article(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav>Menu</nav>"), (5, "u", "<div><p>" * 3000 + "x")]
    found = {r.page_id: r for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Fish & chips\nFirst boldly said, then more.\nShort."
    assert found[1].n_chars == len(found[1].text)
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]


LONG = "The ferry to the island leaves from the old pier at nine every morning."
REPLY = "A reader answers at great length that the ferry was late again, as it has been all year. " * 9


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar"><nav>Menu</nav><article><p>{}</p></article><div class="sidebar">Ads</div>',
    '<body class="sidebar widget"><p>{}</p><footer>2024</footer>',
    '<div id="page" class="no-comments"><nav>Menu</nav><p>{}</p></div>',
    '<div class="sidebar-left"><p>{}</p><div class="sidebar">Read also</div></div>',
    '<form action="/"><div><p>{}</p></div><footer>2024</footer></form>',
    '<form action="/"><main class="widget"><p>{}</p></main></form>',
    '<div class="widget"><article class="post comments-open"><p>{}</p></article></div><div id="comments">' + REPLY + "</div>",
    '<div class="post"><p>{}</p></div><div id="comments"><article>' + REPLY + "</article></div>",
    '<main><p>{}</p><div id="comments">' + REPLY + "</div></main>",
    '<article><p>{}</p></article><div class="related">' + REPLY + "</div>",
])
def test_names_around_the_content_do_not_hide_it(page):
    assert page_text.main_text(page.format(f"{LONG}</p><p>{LONG}")) == f"{LONG}\n{LONG}"


def test_an_ad_longer_than_the_article_stays_out():
    page = f'<nav>Menu</nav><div class="ad">{LONG}</div><article><h1>Ferry</h1><p>Runs daily.</article>'
    assert page_text.main_text(page) == "Ferry\nRuns daily."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [{} for _ in range(n)]
        for i in range(1, n):
            j = rng.randrange(i)
            edges[i][j] = edges[j][i] = rng.uniform(0, 2)

        def cost(keep, pairs=[(i, j, w) for i in range(n) for j, w in edges[i].items() if j < i]):
            lost = sum(-s if k else s for s, k in zip(scores, keep) if (s < 0) == k)
            return lost + sum(w for i, j, w in pairs if keep[i] != keep[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(page_text.minimum_cut(scores, [dict(e) for e in edges])) == pytest.approx(best)


def test_toxicity_on_held_out_documents(spark):
    """Insults and texts are made up; some insults come with endings and inserted characters."""
    rng = random.Random(11)
    insults = ["grobnik", "zwatzel"]
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, 60).split()
        toxic = i % 4 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", "s", "en", "!"]))
        rows.append((i, " ".join(words)))
        if i < 600:
            labels.append((i, int(toxic)))
    rows += [(9001, "you gro-bnik and zwa*tzel " + prose(rng, 30)), (9002, None), (9003, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = by_id(toxicity.score_documents(docs, known))
    held = range(600, 900)
    assert sum(found[i].predicted == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert [found[i].predicted for i in (9001, 9002, 9003)] == [1, 0, 0]
    left = toxicity.drop_toxic(docs, known)
    assert left.columns == docs.columns and 9002 in {r.doc_id for r in left.collect()}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (
        exact_dedup.copy_groups(docs), exact_dedup.drop_copies(docs), simhash.near_duplicates(docs),
        repeated_passages.remove_repeats(docs), feature_digest.digest_with_edit(docs), license_scan.scan_licenses(docs),
        token_counts.token_counts(docs, tokenizer("byte_bpe_50k.json"), 5), toxicity.score_documents(docs, labels),
        packing.pack_documents(docs, tokenizer("word_bpe_49k.json")),
        bpe_codec.encode_digests(docs, tokenizer("byte_bpe_multi_50k.tiktoken")),
    ):
        assert found.count() == 0


def test_triples_of_all_words_are_never_held_at_once():
    words = [f"{a}{b}{c}ness" for a in "bcdfghklmn" for b in "aeiou" for c in "bcdfghklmnprstvwxyz"]
    clean = [f"{word}{end}" for word in words for end in ("", "es", "ful", "less", "ly", "ing")]
    tracemalloc.start()
    toxicity.fit_words([f"zz{word}qx" for word in words[:300]], clean)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64_000_000


def test_stored_rows_of_megabytes_lie_in_small_files(spark):
    written = stored(spark.range(5).coalesce(1), "large-rows", rows_per_file=2)
    assert len(written.inputFiles()) == 3 and written.count() == 5
