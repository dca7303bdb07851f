"""The corpus jobs and the pipeline over whole table folders, against plain Python."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stationflow.llm import jobs
from stationflow.session import scratch_path


def column(spark, base: str, name: str, key: str, value: str) -> dict:
    return {r[0]: r[1] for r in spark.read.parquet(f"{base}/{name}.parquet").select(key, value).collect()}


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, data_dir):
    base = f"{data_dir}/odd"
    texts = column(spark, base, "documents", "doc_id", "text")
    prints = {key: fingerprint(text) for key, text in texts.items()}
    first: dict = {}
    for key in sorted(prints):  # by union of all close pairs of different fingerprints
        first.setdefault(prints[key], key)
    group = dict(zip(first, first.values()))
    close = [(a, b) for a in first for b in first if a < b and (a ^ b).bit_count() <= 2]
    for _ in first:
        before = dict(group)
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = jobs.similar_documents(spark, base).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        key: (f"{value:016x}", group[value]) for key, value in prints.items()
    }


def test_archived_pages(spark, data_dir):
    pages = column(spark, f"{data_dir}/odd", "pages", "page_id", "html")
    first: dict = {}
    for key in sorted(pages):
        first.setdefault(pages[key] or "", key)
    expected = {}
    for key, page in pages.items():
        payload = (page or "").encode()
        original = first[page or ""] if len(payload) >= 100 else key
        kind = ("response", None) if original == key else ("revisit", original)
        expected[key] = (len(payload), sha256(payload).hexdigest(), *kind)
    got = jobs.page_archives(spark, f"{data_dir}/odd").collect()
    assert {r["page_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(pages)


def test_scores_stay_away_from_held_out_labels(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    labels = column(spark, base, "labels", "doc_id", "quality")
    rows = {r["doc_id"]: r for r in jobs.document_quality_scores(spark, base).collect()}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows.values())
    apart = [key for key, r in rows.items() if r["held_out"] and key in labels]
    assert apart and sum(rows[key]["predicted"] == labels[key] for key in apart) >= 0.9 * len(apart)


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline(spark, data_dir, empty):
    base = scratch_path(spark, "tables")
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
        (rows.limit(0) if empty else rows).write.parquet(f"{base}/{name}.parquet")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, base).checkpoint()
        assert kept.columns[: len(documents.columns)] == documents.columns
        assert kept.select(documents.columns).exceptAll(before.select(documents.columns)).count() == 0
    result = corpus_pipeline.run(spark, base)
    assert result.columns == [*documents.columns, "piece_ids"]
    assert result.count() == kept.count() and (kept.count() > 0) != empty
    assert result.where(F.size("piece_ids") == 0).where("length(text) > 0").count() == 0
