"""Token sequences in training order, as binary shards of fixed stride.

Documents become sequences of token ids. Sequences are numbered without gaps, and a keyed Feistel permutation gives
each number its slot in the training order: on a power of four at least as large as the count, walked on until the
slot lies below the count. No sort by random numbers, no table of the order: key and count alone define it. Ranges
of slots go to shards, in which a slot's record stands at a fixed offset, so training reads sequentially and resumes
at any slot.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from stationflow.session import scratch_path

#: The split pattern of the byte-level vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ROUNDS = 6


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def token_sequences(text: Column, rank_file: str, length: int) -> Column:
    """A text's token ids and an end token, cut into runs of ``length``: an array of little-endian 16-bit ids.

    ``rank_file`` holds a vocabulary below 65,536 tokens; the first free id ends each text. Null texts are empty.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.pandas_udf(ArrayType(BinaryType()))
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks)
        end = np.array([encoding.n_vocab], "<u2")
        for batch in texts:
            rows = []
            for text in batch:
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u2"), end)
                rows.append([ids[i : i + length].tobytes() for i in range(0, len(ids), length)])
            yield pd.Series(rows)

    # Else exploding the parts would add a filter on their number, which encodes every text once more.
    return cut.asNondeterministic()(text)


def mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = (x ^ np.uint64(key)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` in a permutation of 0 to ``count`` - 1 that ``key`` chooses."""
    half = np.uint64(max((max(count - 1, 1).bit_length() + 1) // 2, 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [int(k) for k in np.random.default_rng(key).integers(0, 1 << 63, ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (mixed(right, k) & mask)
        return (left << half) | right

    slots = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(slots >= count)):
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def slot_of(number: Column, count: int, key: int) -> Column:
    @F.pandas_udf(LongType())
    def slots(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(np.int64), count, key))

    return slots(number)


def write_shards(
    documents: DataFrame,
    folder: str,
    rank_file: str,
    key: str = "doc_id",
    text: str = "text",
    length: int = 1024,
    per_shard: int = 4096,
    seed: int = 42,
) -> None:
    """Writes every document's sequences to ``folder``, a new one, in the order that ``seed`` chooses.

    A row is a shard: ``shard`` (its number), ``first_slot``, ``data`` (records of ``length`` ids of two bytes,
    filled up with end tokens) and ``sequences``, which names each record's document, part and number of tokens.
    Each row of ``documents`` has at least one sequence, also when its text is null or empty.
    """
    spark = documents.sparkSession
    staged = scratch_path(spark, "sequences")
    cut = documents.select(F.col(key).alias("key"), token_sequences(F.col(text), rank_file, length).alias("parts"))
    numbered = cut.select("key", F.posexplode("parts").alias("part", "ids")).withColumns(
        {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}
    )
    numbered.write.option("compression", "zstd").parquet(staged)
    sequences = spark.read.parquet(staged)
    counts = sorted(tuple(r) for r in sequences.groupBy("task").count().collect())  # a row per task
    starts = [0, *accumulate(n for _, n in counts)]
    offsets = spark.createDataFrame([(t, s) for (t, _), s in zip(counts, starts)], "task int, start long")
    placed = sequences.join(F.broadcast(offsets), "task").select(
        "key", "part", "ids", slot_of(F.col("start") + F.col("row"), starts[-1], seed).alias("slot")
    )
    ranges = placed.withColumn("shard", F.floor(F.col("slot") / per_shard)).repartitionByRange("shard")
    kind = documents.schema[key].dataType.simpleString()

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, data, entries = None, bytearray(), []

        def closed() -> pd.DataFrame:
            row = {"shard": [shard], "first_slot": [shard * per_shard], "data": [bytes(data)], "sequences": [entries]}
            return pd.DataFrame(row)

        for batch in batches:
            for name, part, ids, number in zip(batch["key"], batch["part"], batch["ids"], batch["shard"]):
                if number != shard:
                    if entries:
                        yield closed()
                    shard, data, entries = number, bytearray(), []
                data += ids + ids[-2:] * (length - len(ids) // 2)
                entries.append({"key": None if pd.isna(name) else name, "part": part, "n_tokens": len(ids) // 2})
        if entries:
            yield closed()

    columns = f"shard long, first_slot long, data binary, sequences array<struct<key:{kind},part:int,n_tokens:int>>"
    shards = ranges.sortWithinPartitions("slot").mapInPandas(filled, columns)
    shards.write.option("compression", "zstd").parquet(folder)


def shards_from(shards: DataFrame, slot: int) -> DataFrame:
    """The shards that hold a slot or later ones."""
    return shards.where(F.col("first_slot") + F.size("sequences") > slot)


def read_order(shards: DataFrame, length: int = 1024, from_slot: int = 0) -> DataFrame:
    """The sequences from a slot on: ``slot``, ``shard``, ``byte_offset``, ``key``, ``part`` and ``n_tokens``."""
    rows = shards_from(shards, from_slot).select("shard", "first_slot", F.posexplode("sequences").alias("at", "s"))
    return rows.select(
        (F.col("first_slot") + F.col("at")).alias("slot"),
        "shard",
        (F.col("at").cast("long") * (2 * length)).alias("byte_offset"),
        "s.key",
        "s.part",
        "s.n_tokens",
    ).where(F.col("slot") >= from_slot)


def read_tokens(shards: DataFrame, length: int = 1024, from_slot: int = 0) -> DataFrame:
    """The token ids from a slot on, to resume training there: ``slot`` and ``tokens``, without the filling.

    Each record is cut out of its shard at its offset; shards before the slot are not opened.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, data, counts in zip(batch["first_slot"], batch["data"], batch["counts"]):
                at = range(max(from_slot - first, 0), len(counts))
                tokens = [np.frombuffer(data, "<u2", counts[i], 2 * length * i).astype(np.int32) for i in at]
                yield pd.DataFrame({"slot": [first + i for i in at], "tokens": tokens})

    kept = shards_from(shards, from_slot).select("first_slot", "data", F.col("sequences.n_tokens").alias("counts"))
    return kept.mapInPandas(records, "slot long, tokens array<int>")
