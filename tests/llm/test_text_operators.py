"""Main text, token counts, pieces and quality on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from stationflow.llm import main_text, pieces, quality_model, quality_rules, token_counts

DOCUMENTS = "doc_id long, text string, lang string, kept string, n_words string"


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def odd_texts(count: int) -> list[str]:
    draw = random.Random(3)
    parts = ["a", "ing", "the", " ", "  ", "\n", "é", "①", "漢", "▁", "<s>", "==", "7", " of", "\t"]
    return ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(count)]


LONG = "A long paragraph, with commas, tells of the harbour. It goes on for a while, as articles do; then it ends here. " * 2
LONG = LONG.strip() + "."

PAGES = {
    "<body><nav>Menu, with. dots</nav><article><h1>Head</h1><p>One &amp; <b>t</b>wo.<br>Three<p>Four</article>": "Head One & two. Three Four",
    "<div class='cookie-notice'>We use cookies.</div><div><h1>A</h1><p>Long text, with marks. More.</div>": "A Long text, with marks. More.",
    "<main><p>Text, yes.</p><div id=comments><p>Nice, very nice, post!</div><form>Mail <input></form></main>": "Text, yes.",
    "<header>Site</header><article><script>var t='<p>x</p>'</script><p>Only.</p></article><footer>&copy;</footer>": "Only.",
    f"<nav>Menu</nav><div class='content-sidebar-wrap'><article><h1>Head</h1><p>{LONG}</article></div>": f"Head {LONG}",
    f"<div class=elementor-widget><h1>Head</h1></div><div class=elementor-widget><p>{LONG}</div>": f"Head {LONG}",
    f"<form id=page><nav><a href=/>Menu</a></nav><div><h1>Head</h1><p>{LONG}</div></form>": f"Head {LONG}",
    f"<article><p>{LONG}</p><div class=related-work><p>{LONG}</div><p>End.</article>": f"{LONG} {LONG} End.",
    f"<article><p>{LONG}</p><ul><li>point</ul><div class=x><p>Nice post!</div><ul><li><a href=/y>More, here.</a></ul></article>": f"{LONG} point",
    f"<div class=post><h1>Head</h1><p>{LONG}</div><div class=more><article><h3><a href=/t>Teaser</a></h3></article></div>": f"Head {LONG}",
    f"<nav>Menu</nav><div><p>{LONG}</p><pre>{LONG * 80}</pre><p>{LONG}</p><p>End.</div>": f"{LONG} {LONG * 80} {LONG} End.",
    f"<section class=a><p>{LONG}</section><section class=b><p>{LONG * 60}</section><section class=c><p>{LONG}</section>": f"{LONG} {LONG * 60} {LONG}",
    f"<article><p>{LONG}</p><section id=comments><p>{LONG}</p><p>Nice post!</p></section></article>": LONG,
    f"<article><p>{LONG}</p></article><div class=comment-list><p>{LONG}</div>": LONG,
    f"<div><h1>Head</h1><p>{LONG}</p><p>{LONG}</div><div class='comments'><p>{LONG}</div>": f"Head {LONG} {LONG}",
    f"<div class=cookie-notice><p>{LONG}</div><article><p>{LONG}</p></article>": LONG,
    f"<div class=sidebar><p>{LONG}</div><div class=text><p>{LONG}</p><p>{LONG}</div>": f"{LONG} {LONG}",
    f"<article><p>{LONG}</p><div class=advertisement>{LONG}</div><p>End.</article>": f"{LONG} End.",
    "<![if IE]><p>One, two.<![endif]><p>Three.<![%s <p>": "One, two. Three.",
    "<p>One, two.<!-- open <p>Three.": "One, two.",
    "just text": "just text",
    "<p></p>": "",
    "": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text.main_text(page) == PAGES[page]


def test_main_text_of_deep_pages():
    start = time.process_time()
    assert main_text.main_text("<div class=a>" * 20_000 + "Deep, text." + "</b></span>" * 20_000) == "Deep, text."
    assert time.process_time() - start < 3


def test_main_text_of_tables(spark):
    rows = [(1, None, "old"), (1, None, "old"), (None, "<p>x y", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(r["text"] for r in main_text.extract_main_text(pages).collect()) == ["", "", "x y"]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_spliced_chunks_count_as_the_whole(model_file, tokenizer):
    counter = token_counts.Counter(pieces.read_model(model_file))
    draw = random.Random(5)
    for text in odd_texts(500) + ["a" * 500, "the cat " * 200]:
        counter.chunk, counter.overlap = draw.randint(3, 40), draw.randint(1, 6)
        assert counter.count(text) == len(tokenizer.encode(text)), text


def test_token_counts_of_tables(spark, model_file):
    documents = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "é a", 9)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(documents, model_file, limit=1).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in got] == [(0, 0, False), (0, 0, False), (4, 2, True)]


def test_pieces_are_those_of_the_library(model_file, tokenizer):
    table = pieces.Pieces(pieces.read_model(model_file))
    texts = [*odd_texts(3000), *(" " * n + "x" * (n % 2) for n in range(1, 90)), "", "\0a\0", "a" * 5000]
    for text, ids in zip(texts, table.encode(texts)):
        assert ids.tolist() == tokenizer.encode(text), text
        assert table.decode(ids) == text.replace("▁", " ")  # which share their pieces


def test_pieces_of_tables(spark, model_file):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, " a\n b")], "doc_id long, text string")
    found = documents.select("doc_id", pieces.encoded(F.col("text"), model_file).alias("p")).select("doc_id", "p.*")
    got = found.withColumn("text", pieces.decoded(F.col("piece_ids"), model_file)).orderBy("doc_id").collect()
    assert [(bool(r["piece_ids"]), r["lossless"], r["text"]) for r in got] == [(False, True, ""), (False, True, ""), (True, True, " a\n b")]


def counts_by_hand(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


#: Function words in about their usual share of English text.
PROSE = (
    "the of house and river stone to green in window morning is that garden letter walked summer bridge quiet paper "
    "under candle yellow doctor market winter silver broken carried village answer people music engine forest harbour"
).split()


def test_rule_counts_and_verdicts(spark):
    draw = random.Random(1)
    prose = PROSE
    texts = [" ".join(draw.choices(prose, k=draw.randint(1, 300))) + "." for _ in range(60)]
    texts += [" ".join(prose[:13] * 9), "a b c\na b c\n\n \na b c d", "|".join(prose) * 3, "", "x", "é\x0b|#\r\nx\x85y"]
    loud = " ".join("".join(draw.choices("QWXZ#$", k=7)) for _ in range(200))
    rows = [(i, t, "en", "old", "old") for i, t in enumerate([*texts, loud])] + [(None, None, None, None, None)] * 2
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(judged) == len(rows)
    for r in judged:
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert counts == counts_by_hand(r["text"] or "")
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["kept"] == (not r["base_failed"] and r["text"] != loud)


@pytest.mark.parametrize("clean, noisy", [(1, 0), (0, 1), (5, 5), (1, 20)])
def test_verdicts_do_not_depend_on_other_documents(spark, clean, noisy):
    draw = random.Random(7)
    good = [" ".join(draw.choices(PROSE, k=150)) + "." for _ in range(clean)]
    noise = [" ".join(w + "###" for w in draw.choices(PROSE, k=150)) for _ in range(noisy)]  # made up for the test
    rows = [(i, t, "en", "", "") for i, t in enumerate(good + noise)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: i < clean for i in range(clean + noisy)}


def test_a_filter_on_the_verdict_keeps_the_same_rows(spark):
    rows = [(1, "the cat and dog of it " + " ".join(a + b for a in PROSE[:9] for b in PROSE[9:18]), "en", "", ""), (2, "no", "xx", "", "")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    assert [r["doc_id"] for r in quality_rules.judge_quality(documents).where("kept").collect()] == [1]
    assert quality_rules.judge_quality(documents.limit(0)).count() == 0


def test_quality_model_tells_prose_from_noise(spark):
    draw = random.Random(2)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(80)]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = quality_model.fit_quality(documents, labels)
    scores = {r[0]: r[1] for r in documents.select("doc_id", model.score(F.col("text"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows if i % 4 == 0]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    untrained = quality_model.fit_quality(documents, labels.limit(0))
    assert documents.select(untrained.score(F.col("text"))).count() == 402
