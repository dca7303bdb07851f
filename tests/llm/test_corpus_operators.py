"""Duplicates, URLs, archives, benchmark leaks and training order on small tables made up for the tests."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from stationflow.llm import components, decontamination, simhash, training_order, url_filter, warc
from stationflow.session import scratch_path


def reachable(pairs: list[tuple[int, int]]) -> dict[int, int]:
    least = {n: n for pair in pairs for n in pair}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_stars_and_random_graphs(spark):
    draw = random.Random(4)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    pairs += [(draw.randint(200, 300), draw.randint(200, 300)) for _ in range(60)]
    edges = spark.createDataFrame([*pairs, *pairs[:5], (None, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {n: c for n, c in reachable(pairs).items() if n in got}
    assert {n for pair in pairs if pair[0] != pair[1] for n in pair} == set(got)
    assert components.connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_fingerprints_connect_what_pairs_connect(spark, distance):
    draw = random.Random(6)
    values = {0, -1, 1 << 62}
    while len(values) < 150:
        start = draw.choice(sorted(values))
        values.add(int(np.int64(np.uint64(start & (2**64 - 1)) ^ np.uint64(1 << draw.randint(0, 63)))) if draw.random() < 0.7 else draw.getrandbits(62))
    near = [(a, b) for a in values for b in values if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "v long"), distance)
    got = [(r["a"], r["b"]) for r in links.collect()]
    assert set(got) <= set(near) and reachable(got) == reachable(near)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "One two\tthree four", "c"), (3, "one two three  FOUR", "c"), (3, "one two three four", "c")]
    rows += [(8, None, None), (7, " \n", None), (None, "", None), (9, "x", None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    found = sorted(((r["doc_id"], r["component_id"]) for r in got), key=str)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (8, 7), (7, 7), (None, 7), (9, 9)], key=str)
    assert {r["fingerprint"] for r in got if r["component_id"] == 7} == {"0" * 16}


def test_one_of_each_keeps_texts_with_missing_or_shared_ids(spark):
    rows = [(None, "red fox runs"), (None, "blue whale sings"), (None, "old copy here"), (4, "old copy here")]
    rows += [(1, "first text of one"), (1, "second text of one"), (2, "first text of one"), (3, "same row"), (3, "same row")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each(spark, documents, "")
    assert got.columns == documents.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*rows[:2], *rows[3:6], rows[7]], key=str)


def test_url_verdicts(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow"), url_filter.Rule("org", "/fr/", "allow")]
    expected = {
        "http://x.A.net/en/1": ("a.net/en/", "allow"),
        "http://xa.net/en/1": ("net/", "block"),
        "https://alias.com/p?utm_source=f": (None, "block"),  # an alias of a blocked address
        "http://www.alias.com/p/": (None, "block"),  # another spelling of it
        "http://both.com/": (None, "allow"),  # linked to a blocked and an allowed address
        "http://free.com": (None, "allow"),
        "nothing": (None, "allow"),
        None: (None, "allow"),
    }
    links = [("https://alias.com/p", "http://b.net/"), ("http://both.com/", "http://c.net/"), ("http://both.com/", "http://o.org/fr/")]
    urls = spark.createDataFrame([(u, "old") for u in [*expected, "http://free.com"]], "url string, rule string")
    got = url_filter.judge_urls(urls, spark.createDataFrame([*links, (None, None)], "s string, t string"), rules).collect()
    assert len(got) == len(expected) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == expected


def test_declared_links(spark):
    page = '<link rel="canonical" href="https://b.com/y"><META http-equiv=refresh content="0; url=https://c.com/"><link rel=icon href="https://d.com">'
    pages = spark.createDataFrame([("u", page), ("v", None), ("w", "")], "url string, html string")
    assert {r["target"] for r in url_filter.declared_links(pages).collect()} == {"https://b.com/y", "https://c.com/"}


def test_relative_and_encoded_links(spark):
    links = {
        "/de/x?a=1&amp;b=2": "http://a.com/de/x?a=1&b=2",
        "../up/./y": "http://a.com/p/up/y",
        "z": "http://a.com/p/q/z",
        "?n=/../1": "http://a.com/p/q/r?n=/../1",
        "//b.com/c": "http://b.com/c",
        "HTTPS://c.com": "HTTPS://c.com",
        "../../../../top": "http://a.com/top",
        "mailto:x@y.invalid": None,
    }
    for link, target in links.items():
        pages = spark.createDataFrame([("http://a.com/p/q/r?s#t", f"<link rel=canonical href='{link}'>")], "url string, html string")
        assert [r["target"] for r in url_filter.declared_links(pages).collect()] == [t for t in [target] if t]


def test_spellings_of_an_address(spark):
    urls = ["http://www.de/x", "http://m.de/x", "http://www.a.de/x/", "https://m.a.de/x#top", "http://a.de/x?utm_source=b"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filter.address(F.col("url"))).collect()
    assert [r[0] for r in got] == ["https://www.de/x", "https://m.de/x", *["https://a.de/x"] * 3]


def test_archives_give_back_every_record(spark):
    long = "é\r\n\r\n" * 50
    rows = [(2, "http://a b", long), (1, None, long), (3, "u", "short"), (4, "u", "short"), (None, None, None), (5, "u", long)]
    folder = scratch_path(spark, "bundles")
    warc.bundle_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).write.parquet(folder)
    bundles = spark.read.parquet(folder)
    got = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_bundles(bundles).collect()}
    size = len(long.encode())
    assert got == {
        "urn:page:1": ("response", None, size),
        "urn:page:2": ("revisit", "urn:page:1", size),
        "urn:page:5": ("revisit", "urn:page:1", size),
        "urn:page:3": ("response", None, 5),
        "urn:page:4": ("response", None, 5),
        "urn:page:": ("response", None, 0),
    }
    for row in bundles.collect():
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(row["archive"]), read_across_frames=True).read()
        single = [warc.read_record(row["archive"], r["frame"], r["offset"], r["length"]) for r in row["records"]]
        assert b"".join(single) == whole


def test_leaks_are_those_of_a_full_comparison(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(3, 60)))) for i in range(40)] + [(None, None)]
    texts = []
    for i in range(80):
        body = draw.choices(words, k=draw.randint(0, 400))
        passage = (items[i % 40][1] or "").split()
        for _ in range(i % 3):
            passage[draw.randrange(len(passage))] = "changed"
        texts.append((i, " ".join(body[:50] + passage + body[50:]).upper()))
    documents = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_leaks(documents, benchmark).select("doc_id", F.explode("leaks.item").alias("item"))
    sets = {i: decontamination.shingles(decontamination.words_of(t), 5) for i, t in items}
    expected = {
        (d, i)
        for d, text in texts
        for held in [decontamination.shingles(decontamination.words_of(text), 5)]
        for i, s in sets.items()
        if s and len(s & held) >= 0.8 * len(s)
    }
    whole = [(i, decontamination.words_of(t)) for i, t in items]
    expected |= {  # shorter than a shingle: all words in a row
        (d, i)
        for d, text in texts
        for i, parts in whole
        if 0 < len(parts) < 5 and f" {' '.join(parts)} " in f" {' '.join(decontamination.words_of(text))} "
    }
    assert {tuple(r) for r in found.collect()} == expected and expected
    assert decontamination.with_leaks(documents, benchmark.limit(0)).where("size(leaks) = 0").count() == 81


def test_short_and_unspaced_items_in_several_passes(spark):
    texts = [(1, "So: the Answer, is 42!"), (2, "他说今天的天气非常好，我们去公园散步吧。"), (3, "the answer was 42"), (4, "答案")]
    items = [(1, "The answer is 42."), (2, "今天的天气非常好"), (3, "42"), (4, "?"), (5, "答案是")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 30):
        found = decontamination.with_leaks(documents, benchmark, pass_bytes=size)
        got = {r["doc_id"]: sorted(leak["item"] for leak in r["leaks"]) for r in found.collect()}
        assert got == {1: [1, 3], 2: [2], 3: [3], 4: []}


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.permuted(np.arange(count), count, key=3)
        assert sorted(slots) == list(range(count))
    assert list(training_order.permuted(np.arange(50), 50, 1)) != list(training_order.permuted(np.arange(50), 50, 2))


def test_shards_hold_every_token_at_its_place(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, "word " * (i * 3)) for i in range(30)] + [(None, None), (4, "again <|endoftext|>")]
    folder = scratch_path(spark, "shards")
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    training_order.write_shards(documents, folder, ranks, length=16, per_shard=8)
    shards = spark.read.parquet(folder)
    data = {r["shard"]: r["data"] for r in shards.collect()}
    places = training_order.read_order(shards, length=16).collect()
    assert sorted(r["slot"] for r in places) == list(range(len(places)))
    with open(ranks, "rb") as file:
        encoding = training_order.load_encoding(file.read())
    parts: dict = {}
    for r in sorted(places, key=lambda r: r["part"]):
        ids = np.frombuffer(data[r["shard"]], "<u2", r["n_tokens"], r["byte_offset"])
        parts.setdefault(r["key"], []).extend(ids.tolist())
    for key, text in rows[:4] + rows[5:31]:
        assert parts[key] == [*encoding.encode_ordinary(text or ""), encoding.n_vocab]
    assert training_order.read_order(shards, length=16, from_slot=10).count() == len(places) - 10

    later = {r["slot"]: r["tokens"] for r in training_order.read_tokens(shards, length=16, from_slot=10).collect()}
    assert later == {
        r["slot"]: np.frombuffer(data[r["shard"]], "<u2", r["n_tokens"], r["byte_offset"]).tolist() for r in places if r["slot"] >= 10
    }
