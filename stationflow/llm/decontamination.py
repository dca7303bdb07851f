"""Benchmark decontamination: finds short test items inside long documents.

Comparing whole documents with items fails, as a long document resembles no short item. Containment asks instead
how much of an item a document holds. Items are partitioned by size, and each is sketched by the smallest hashes of
its shingles: as many as its partition's largest item may miss, and one more. A document that holds enough of an
item holds at least one shingle of any such sketch, so looking up a document's shingles among the sketches finds
every item; the exact shares of shingles then decide.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stationflow.session import checkpoint_root

#: Scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
#: UTF-8 bytes of items that a pass over the documents looks for; more items take more passes.
PASS_BYTES = 1 << 22


def words_of(text: str | None) -> list[str]:
    """The words of a text, in lower case; every character of an unspaced script is one."""
    return WORD.findall((text or "").lower())


def shingles(words: list[str], width: int) -> set[str]:
    return {" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}


def rolled(words: list[str], width: int) -> np.ndarray:
    """A 64-bit hash of every shingle, rolled over the words' hashes."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Sketches:
    """Items of one shingle width with the sketches of their size partitions."""

    def __init__(self, items: list[tuple[object, list[str]]], width: int, share: float) -> None:
        self.width, self.share = width, share
        self.items = [(key, shingles(words, width)) for key, words in items]
        owners: dict[int, list[int]] = defaultdict(list)
        for i, (_, held) in enumerate(self.items):
            largest = (1 << len(held).bit_length()) - 1  # of the partition of sizes with as many binary digits
            size = largest - math.ceil(share * largest) + 1
            hashes = {int(rolled(s.split(" "), width)[0]) for s in held}
            for h in sorted(hashes)[:size]:
                owners[h].append(i)
        self.keys = np.array(sorted(owners), np.uint64)
        self.owners = [owners[int(k)] for k in self.keys]

    def found(self, words: list[str]) -> list[tuple[object, float]]:
        """The items that a document holds, with the share of their shingles that it has."""
        hashes = rolled(words, self.width)
        if not len(hashes):
            return []
        at = np.searchsorted(self.keys, hashes)
        at = np.unique(at[self.keys[np.minimum(at, len(self.keys) - 1)] == hashes])
        if not len(at):
            return []
        held = shingles(words, self.width)
        shares = ((i, len(self.items[i][1] & held) / len(self.items[i][1])) for i in {i for k in at for i in self.owners[k]})
        return [(self.items[i][0], share) for i, share in sorted(shares) if share >= self.share]


def sketched(items: list[tuple[object, str]], words: int, share: float) -> list[Sketches]:
    """The items by shingle width: ``words``, or all words of an item that has fewer."""
    widths: dict[int, list[tuple[object, list[str]]]] = defaultdict(list)
    for key, text in items:
        if found := words_of(text):
            widths[min(len(found), words)].append((key, found))
    return [Sketches(some, width, share) for width, some in sorted(widths.items())]


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    share: float = 0.8,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``documents`` with ``leaks``: an array of the benchmark items each one holds, with their ``containment``.

    An item is held if ``share`` or more of its distinct shingles of ``words`` words occur, wherever they stand;
    case and punctuation do not count. A shorter item has one shingle, all its words, so an item of one word is held by
    every document with that word. Null texts hold nothing, and items without words are held by none; repeated items
    and documents are reported as often as they occur.

    Tasks and driver hold the items of one pass at a time. If there are several, each pass's result is stored.
    """
    checkpoint_root(documents.sparkSession)
    items = benchmark.select(item, item_text).where(F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.octet_length(item_text) + 16)).first()[0] or 0
    passes = math.ceil(size / pass_bytes)
    kind = StructType([StructField("item", benchmark.schema[item].dataType), StructField("containment", DoubleType())])

    def search(some: list[tuple[object, str]]) -> object:
        @F.pandas_udf(ArrayType(kind))
        def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            sketches = sketched(some, words, share)

            def held(text: str | None) -> list[dict]:
                parts = words_of(text)
                return [{"item": i, "containment": c} for width in sketches for i, c in width.found(parts)]

            for batch in texts:
                yield pd.Series([held(text) for text in batch], dtype="object")

        # Else exploding the leaks would add a filter on their number, which searches every text once more.
        return leaks.asNondeterministic()(F.col(text))

    found = documents.withColumn("leaks", F.array().cast(ArrayType(kind)))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64(item_text, item), F.lit(passes)) == k)
        found = found.withColumn("leaks", F.concat("leaks", search([tuple(row) for row in part.collect()])))
        if passes > 1:
            found = found.checkpoint()
    return found
