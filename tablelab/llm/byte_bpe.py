"""Byte-level BPE encoding and decoding from a file of token ranks.

Encoding finds the exact merge result without merging. Two adjacent tokens are compatible when merging
their joined bytes gives the two tokens back, and a sequence of tokens is the merge result of its bytes
exactly when all its neighbours are compatible. So the encoder takes the longest token at each place,
shortens it while it clashes with the token before, and steps back when nothing fits; places found to be
dead ends are never tried again, so the work is linear in the length. Bytes are mapped to Latin-1
characters for the automaton that finds the longest tokens. Compatibility and frequent words are
memoised, both within fixed bounds.

Defined results: a null text counts as empty and gives no ids; special tokens' strings are ordinary
text; ids are stored as little-endian unsigned 32-bit integers; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.llm.common import whole

#: The pattern that splits a text before encoding; it belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Most entries of each memo; it starts anew when full.
MEMO = 300_000
#: Longer pieces are not memoised.
MEMO_CHARS = 64
#: Rows handed on at a time.
ROWS = 200
NEVER = 1 << 40


def id_bytes(token: int) -> bytes:
    return token.to_bytes(4, "little")


class _Memo(dict):
    """A bounded dict that computes missing values."""

    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= MEMO_CHARS:
            if len(self) >= MEMO:
                self.clear()
            self[key] = value
        return value


class ByteBPE:
    """Encoder and decoder for one rank table (bytes of each token to its rank)."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(split)
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            if len(token) > 1:
                self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()
        self.coded = {token: id_bytes(rank) for token, rank in self.ranks.items()}
        self.shorter = _Memo(self._shorter)
        self.edges = _Memo(self._edges)
        self.pieces = _Memo(self._piece_ids)
        self.words = _Memo(self._word_ids)
        self.fits = lru_cache(MEMO)(self._fits)

    def _edges(self, token: str) -> tuple[list, list]:
        """What stands at the first and at the last place of a token while its bytes merge.

        Each entry is a part and the rank of the merge that takes it up; the whole token is never taken up.
        """
        parts, rank_of = list(token), self.ranks.get
        first, last = [], []
        while len(parts) > 1:
            ranks = [rank_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == NEVER:  # merging never makes this token, so it fits nowhere
                return [("", -1)], [("", -1)]
            at = ranks.index(lowest)
            if at == 0:
                first.append((parts[0], lowest))
            if at == len(ranks) - 1:
                last.append((parts[-1], lowest))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (token, NEVER)], [*last, (token, NEVER)]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the joined bytes of two tokens gives both back.

        It does unless some merge across the border comes before the merges that take up its two parts;
        of equal merges the leftmost comes first.
        """
        lasts, firsts = self.edges[left][1], self.edges[right][0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
            if a_ends < 0 or b_ends < 0:
                return False
            across = self.ranks.get(a + b, NEVER)
            if across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _shorter(self, token: str) -> str | None:
        """The longest token that is a proper prefix of ``token``."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def piece_tokens(self, piece: str) -> list[str]:
        """The tokens of one split piece, given as Latin-1 characters."""
        if piece in self.ranks:
            return [piece]
        longest = list(piece)  # the longest token from each place on; matches come by their end
        for end, (before, token) in self.automaton.iter(piece):
            longest[end - before] = token
        dead = bytearray(len(piece) + 1)
        out: list[str] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None and (dead[at + len(token)] or (out and not self.fits(out[-1], token))):
                token = self.shorter[token]
            if token is None:  # nothing fits here after this neighbour: shorten the neighbour
                dead[at] = 1
                last = out.pop()
                at, token = at - len(last), self.shorter[last]
            else:
                out.append(token)
                at += len(token)
                token = longest[at] if at < len(piece) else None
        return out

    def _piece_ids(self, piece: str) -> bytes:
        return b"".join(map(self.coded.__getitem__, self.piece_tokens(piece.encode().decode("latin-1"))))

    def _word_ids(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split.findall(word)))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each.

        A single space between visible characters always starts a piece, so the text is cut there and
        repeated words are looked up; texts with longer runs of white space are split as a whole.
        """
        if _DOUBLE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
            return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([self.words[first], *map(self.words.__getitem__, [" " + w for w in rest])])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_DOUBLE_SPACE = re.compile(r"\s\s")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def _codec(path: str) -> ByteBPE:
    return ByteBPE(read_ranks(path))


def rank_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, which every machine must have; default: TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(text: str | Column, path: str) -> Column:
    """The ids of each whole text as binary, four bytes an id."""

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        codec = _codec(path)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    # Else the planner may encode once more for every use of the ids.
    return ids_of.asNondeterministic()(text)


def decode(ids: str | Column, path: str) -> Column:
    """The bytes that the ids stand for; for ids of ``encode``, the text in UTF-8."""

    @F.pandas_udf("binary")
    def bytes_of(rows: pd.Series) -> pd.Series:
        codec = _codec(path)
        return pd.Series([codec.decode(r or b"") for r in rows], dtype=object)

    return bytes_of(ids)


def round_trip(docs: DataFrame, keep: list[str], path: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with the ``ids`` of each whole text and the bytes that they decode to (``decoded``).

    One Python worker does both, and hands on a few rows at a time.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                ids = [codec.encode(text.as_py()) for text in rows[len(keep)]]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:len(keep)], pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                    [*keep, "ids", "decoded"])

    kept = docs.select(*keep, whole(text_col).alias("_text"))
    schema = T.StructType([*kept.schema.fields[:-1], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    return kept.mapInArrow(code, schema)


def token_count(ids: str | Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
