"""Token counts of whole texts, exact for documents of any length.

Encoding time and memory grow faster than the text, so huge documents are encoded in overlapping chunks with
character offsets. Two neighbouring chunks are spliced at a token boundary that both have and that is stable: no
piece of the vocabulary holds the two characters around it side by side, so no merge can cross it, whatever
stands further away. If an overlap has no such boundary, it is widened, up to one chunk for the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SPACE = "▁"


@dataclass
class Counter:
    """Counts the tokens of texts with one SentencePiece model."""

    model: bytes
    chunk: int = 1 << 17
    overlap: int = 1 << 9

    def __post_init__(self) -> None:
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = [self.tokenizer.id_to_piece(i).replace(SPACE, " ") for i in range(self.tokenizer.vocab_size())]
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def starts(self, text: str, at: int, end: int) -> np.ndarray:
        """Where in ``text`` the tokens of the chunk from ``at`` to ``end`` start."""
        offsets = self.tokenizer.encode(text[at:end], return_type="offset_mapping")["offsets"]
        return at + np.fromiter((start for start, _ in offsets), np.int64, len(offsets))

    def common(self, text: str, left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        """The middle one of the stable boundaries that both chunks have strictly between two positions."""
        both = np.intersect1d(left, right)
        stable = [p for p in both[(both > after) & (both < before)].tolist() if text[p - 1 : p + 1] not in self.joined]
        return stable[len(stable) // 2] if stable else None

    def count(self, text: str) -> int:
        total, counted, at, end = 0, 0, 0, min(self.chunk, len(text))
        tokens = self.starts(text, at, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                start, stop = max(end - overlap, at), min(end - overlap + self.chunk + overlap, len(text))
                following = self.starts(text, start, stop)
                cut = self.common(text, tokens, following, max(start, counted), end)
                if cut is not None:
                    total += int(((tokens >= counted) & (tokens < cut)).sum())
                    counted = cut
                    break
                if start == at:  # nothing to splice at in the whole chunk: the longer one replaces it
                    break
                overlap *= 4
            tokens, at, end = following, start, stop
        return total + int((tokens >= counted).sum())

    def counts(self, texts: pd.Series, together: int = 64) -> pd.Series:
        out = np.zeros(len(texts), np.int64)
        short = []
        for i, text in enumerate(texts):
            if text and len(text) > self.chunk:
                out[i] = self.count(text)
            elif text:
                short.append(i)
        for k in range(0, len(short), together):
            some = short[k : k + together]
            encoded = self.tokenizer.encode([texts.iat[i] for i in some], num_threads=1, return_type="numpy")
            out[some] = [len(ids) for ids in encoded]
        return pd.Series(out)


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of a text, without begin, end or other added tokens; 0 for null.

    ``model_file`` is a SentencePiece model that the driver can read; its bytes go to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf(LongType())
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(model)
        for batch in texts:
            yield counter.counts(batch)

    return counted(text)


def count_tokens(documents: DataFrame, model_file: str, limit: int, text: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null texts count as empty; columns of those names are replaced.
    """
    return documents.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": token_count(F.col(text), model_file),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)
