"""SentencePiece encoding and decoding over word lattices.

Texts are split into words that no piece crosses, and the distinct words of many texts are solved together: all
their substrings are looked up in the piece table, length by length, for as long as a piece begins like them, and the
matches are the edges of the words' lattices. The models here are of the merging kind, whose answer is not the path
with the best sum of scores, so the edges are folded in merge order instead: of the edges that join two neighbouring
parts of a word, the first in that order replaces them, until none is left.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+")
#: Distinct words that a worker remembers from one group of texts to the next.
REMEMBERED = 1 << 18
#: Words solved in one go, and the longest of them; longer ones are solved alone.
TOGETHER, WIDEST = 1 << 12, 32
#: Characters of the texts that are encoded as one group.
GROUP = 1 << 20
NEVER = np.iinfo(np.int32).max


class Pieces(dict):
    """The pieces of a merging model; as a dictionary, the ids of the words met so far, as 32-bit numbers.

    ``ranks`` has each piece's place in the merge order, from 1, and 0 for texts that only begin a piece.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids, self.ranks, self.bytes, self.shown = {}, {}, {}, []
        for i in range(table.vocab_size()):
            piece = table.id_to_piece(i)
            if table.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.shown.append(bytes([int(piece[1:-1], 16)]))
            elif table.is_control(i) or table.is_unknown(i):
                self.shown.append(b"")
            else:
                self.ids[piece], self.ranks[piece] = i, 1 - table.get_score(i)
                self.shown.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in piece.lstrip(SPACE) or (len(piece) > 1 and "\n" in piece) for piece in self.ids):
            raise ValueError("pieces of this model cross words")
        for begun in {piece[:k] for piece in self.ids for k in range(2, len(piece))}:
            self.ranks.setdefault(begun, 0)
        self.number_beginnings()

    def number_beginnings(self) -> None:
        """Numbers the beginnings of pieces from 1, each found by the number of the one before and a character."""
        self.longest = max(map(len, self.ids))
        begun = sorted({piece[:k] for piece in self.ids for k in range(1, len(piece) + 1)})
        number = {"": 0} | {text: i for i, text in enumerate(begun, 1)}
        steps = np.array([number[text[:-1]] << 21 | ord(text[-1]) for text in begun], np.int64)
        self.numbers = (np.argsort(steps) + 1).astype(np.int32)
        self.steps = np.sort(steps)
        self.order = np.array([NEVER, *(self.ranks[t] if t in self.ids else NEVER for t in begun)]).astype(np.int32)
        self.id_of = np.array([-1, *(self.ids.get(t, -1) for t in begun)], np.int32)

    def longer(self, begun: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The numbers of beginnings that are one character longer; 0 where no piece begins so."""
        wanted = begun.astype(np.int64) << 21 | characters
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        return np.where(self.steps[at] == wanted, self.numbers[at], 0)

    def learn(self, words: set[str]) -> None:
        """Remembers the ids of new words."""
        short = sorted((w for w in words if len(w) <= WIDEST), key=len)
        for k in range(0, len(short), TOGETHER):
            self.solve(short[k : k + TOGETHER])
        for word in words:
            if word not in self:  # long, or with characters that have no piece
                ids: list[int] = []
                for part in self.fold(word):
                    ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
                self[word] = array("i", ids).tobytes()

    def solve(self, words: list[str]) -> None:
        """Remembers the ids of those words whose characters all have pieces."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max()) + 1  # the last column ends every word
        text = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le")
        characters = np.frombuffer(text, np.uint32).astype(np.int64)
        # edges[k]: for every character, the beginning of a piece that the k characters from there on are.
        edges = np.zeros((self.longest + 2, len(characters)), np.int32)
        at = np.arange(len(characters))
        for k in range(1, self.longest + 1):
            at = at[at < len(characters) - k + 1]
            edges[k, at] = found = self.longer(edges[k - 1, at], characters[at + k - 1])
            at = at[found > 0]
        edges = edges.reshape(-1, len(words), width)
        column = np.arange(width)
        inside = column < sizes[:, None]

        end, before = np.tile(column + 1, (len(words), 1)), np.tile(column - 1, (len(words), 1))
        end[:, -1] = width + self.longest
        turn = self.order[edges[2]]  # when the part that starts here joins the next one

        def joined(rows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return self.order[edges[np.minimum(stop - start, self.longest + 1), rows, start]]

        rows = np.arange(len(words))
        while len(rows):
            start = turn[rows].argmin(axis=1)  # the leftmost of equals
            some = turn[rows, start] < NEVER
            rows, start = rows[some], start[some]
            middle = end[rows, start]
            stop = end[rows, middle]
            turn[rows, middle], end[rows, middle] = NEVER, 0
            end[rows, start], before[rows, stop] = stop, start
            turn[rows, start] = joined(rows, start, end[rows, stop])
            previous = before[rows, start]  # -1 is the last column, where nothing starts
            turn[rows, previous] = joined(rows, previous, stop)
        row, start = np.nonzero((end > 0) & inside)
        ids = self.id_of[edges[end[row, start] - start, row, start]].tobytes()
        known = ((self.id_of[edges[1]] >= 0) | ~inside).all(axis=1).tolist()
        stops = (4 * np.cumsum(np.bincount(row, minlength=len(words)))).tolist()
        for word, whole, a, b in zip(words, known, [0, *stops], stops):
            if whole:
                self[word] = ids[a:b]

    def fold(self, word: str) -> list[str]:
        """The word cut into pieces, and into single characters where it has none."""
        size, rank, edges = len(word), self.ranks.get, []
        for i in range(size - 1):
            for j in range(i + 2, size + 1):
                order = rank(word[i:j])
                if order is None:  # no piece begins like this
                    break
                if order:
                    edges.append((order, i, j))
        edges.sort()
        end = [*range(1, size + 1), 0]  # of the part that starts here; 0 inside a part
        at = 0
        while at < len(edges):
            order, i, j = edges[at]
            middle = end[i]
            at += 1
            if i < middle < j and end[middle] == j:
                end[i], end[middle] = j, 0
                if i and word[j - 1] == SPACE:  # runs of spaces share one rank: the part before may grow again
                    before = i - 1
                    while not end[before]:
                        before -= 1
                    at = bisect_left(edges, (order, before))
        return [word[i : end[i]] for i in range(size) if end[i]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of texts, a space set before each; none for null and empty texts."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.learn(set().union(*split).difference(self))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray | None) -> str:
        parts = () if ids is None else np.asarray(ids).tolist()
        text = b"".join(map(self.shown.__getitem__, parts)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def pieces_of(model: bytes) -> Pieces:
    """One table for a Python worker, which runs many tasks."""
    return Pieces(model)


def grouped(texts: pd.Series) -> Iterator[list[str | None]]:
    """Texts in order, in groups of about ``GROUP`` characters, which bound the memory in use."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "") + 1
        if size >= GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def read_model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encoded(text: Column, model_file: str) -> Column:
    """A text's ``piece_ids``, as the model's own library gives them, and whether decoding them is ``lossless``.

    Null and empty texts have no ids. ``model_file`` is a merging SentencePiece model that the driver can read; its
    bytes go to the tasks.
    """
    model = read_model(model_file)

    @F.pandas_udf(StructType([StructField("piece_ids", ArrayType(IntegerType())), StructField("lossless", BooleanType())]))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(model)
        for batch in batches:
            for group in grouped(batch):
                ids = pieces.encode(group)
                same = [pieces.decode(found) == (text or "") for found, text in zip(ids, group)]
                yield pd.DataFrame({"piece_ids": ids, "lossless": same})
        pieces.clear()  # an idle worker keeps the table only

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text of piece ids; empty for null and for no ids."""
    model = read_model(model_file)

    @F.pandas_udf(StringType())
    def decode(arrays: pd.Series) -> pd.Series:
        pieces = pieces_of(model)
        return pd.Series([pieces.decode(found) for found in arrays], dtype="object")

    return decode(ids)
