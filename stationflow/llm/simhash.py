"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint is the bitwise majority over the hashes of its shingles. To find fingerprints at two or
fewer differing bits without comparing pairs, each distinct fingerprint enumerates the small Hamming balls within
its segments: itself, and itself with one bit of one segment flipped. Two fingerprints within two bits share such a
key, and a key has at most 65 of them, so no group of near copies, however large, makes a large bucket. Each match
fetched from the table of keys is verified by its complete distance; the links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stationflow.llm.components import connected_components
from stationflow.session import checkpoint_root

BITS, SEGMENTS = 64, 4
HASH_SEED = 42


def fingerprint_of(text: bytes | None, words: int) -> int:
    """The fingerprint of one text in UTF-8, as a signed 64-bit number."""
    parts = (text or b"").lower().split()  # on bytes, both handle ASCII only
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    count = max(len(parts) - words + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, count, 1 << 16):
        block = hashes[k : k + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int) -> Column:
    """SimHash over shingles of ``words`` words, repeats included; a null or blank text has fingerprint 0."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t, words) for t in batch], dtype="int64")

    return fingerprints(text.cast("binary"))


def ball(value: Column) -> Column:
    """The fingerprint and, segment by segment, every value that differs from it in one bit of the segment."""
    width = BITS // SEGMENTS
    flips = [F.shiftleft(F.lit(1).cast("long"), s * width + i) for s in range(SEGMENTS) for i in range(width)]
    return F.array(value, *(value.bitwiseXOR(bit) for bit in flips))


def near_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs at ``max_distance`` (0 to 2) or fewer bits.

    ``fingerprints`` has one column of distinct values. All members of a key are within two bits of each other, so
    linking them to the smallest one loses no connection; below two bits, they are linked to the key itself.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    (name,) = fingerprints.columns
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fingerprints.repartition(tasks, name)  # each row becomes 65 keys
    keys = spread.select(F.col(name).alias("a"), F.explode(ball(F.col(name))).alias("key"))
    met = keys.groupBy("key").agg(F.collect_list("a").alias("values")).where(F.size("values") > 1)
    centre = F.array_min("values") if max_distance == 2 else F.when(F.array_contains("values", F.col("key")), F.col("key"))
    links = met.select(F.explode("values").alias("a"), centre.alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") != F.col("b")) & (distance <= max_distance)).distinct()


def fingerprint_groups(marked: DataFrame, key: str, max_distance: int) -> DataFrame:
    """Every fingerprint ``_print`` with its smallest key ``_first`` and its group ``_component``."""
    groups = marked.groupBy("_print").agg(F.min(key).alias("_first")).checkpoint()
    linked = connected_components(near_fingerprints(groups.select("_print"), max_distance))
    return groups.join(linked, groups["_print"] == linked["node"], "left").select(
        "_print", "_first", F.coalesce("component", "_print").alias("_component")
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key reachable over links of ``max_distance`` or fewer bits. Repeated rows are
    returned as often as they occur; documents without words share fingerprint 0. A null key is returned but never
    names a group, unless no document of the group has a key.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select(F.col(key), fingerprint(F.col(text), words).alias("_print")).checkpoint()
    joined = fingerprint_groups(marked, key, max_distance)
    smallest = joined.groupBy("_component").agg(F.min("_first").alias("component_id"))
    named = joined.join(smallest, "_component").select("_print", "component_id")
    return marked.join(named, "_print").select(
        key, F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One whole row of every near-duplicate group: the one with the smallest key.

    Keys need not be unique or known: rows are told apart by their fingerprints, and a row without a key stands for
    its group if no other has one.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.withColumn("_print", fingerprint(F.col(text), words))
    groups = fingerprint_groups(marked.select(key, "_print"), key, max_distance)
    rank = F.struct(F.col("_first").isNull(), "_first", "_print")
    chosen = groups.groupBy("_component").agg(F.min_by("_print", rank).alias("_print")).select("_print")
    order = F.struct(F.col(key).isNull(), key, F.xxhash64(*documents.columns))
    rows = marked.groupBy("_print").agg(F.min_by(F.struct(*documents.columns), order).alias("_row"))
    return rows.join(chosen, "_print", "left_semi").select("_row.*")
