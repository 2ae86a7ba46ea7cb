"""Tokenizer ids of whole texts, with content-defined chunks encoded once and reused.

Encoding is slow beside reading, and copied passages are common, so a text is
cut where a rolling hash of its last characters says so. Equal passages are
then cut alike wherever they stand, and a chunk that was met before costs one
look-up. Chunks end at white space. At each join the words around it are
encoded together, in a window that widens until its ids agree with the chunks
on both sides. Chunks are kept per Python worker and shared by all documents
that the worker handles, so no text has to be shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The rolling hash covers this many characters; one white-space position in this many ends a chunk.
HASHED, SPACING = 8, 128
#: Characters of text whose ids a worker keeps: of chunks and of words.
CHUNK_CHARS, WORD_CHARS = 4_000_000, 2_000_000

# Texts of these characters alone are the same in Unicode's composed form, and
# their words can be told apart without a table of letters.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")


def content_chunks(text: str) -> list[str]:
    """``text`` in pieces that end after white space, where the characters before it hash to a set value."""
    if len(text) <= HASHED:
        return [text] if text else []
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    rolled = np.zeros(len(codes) - HASHED, dtype=np.uint32)
    for back in range(HASHED):
        rolled = rolled * np.uint32(0x01000193) + codes[back : back + len(rolled)]
    spaces = (codes[HASHED:] == 32) | (codes[HASHED:] == 10)
    mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    ends = np.flatnonzero(spaces & ((mixed >> np.uint32(12)) % SPACING == 0)) + HASHED + 1
    edges = [0, *ends.tolist(), len(text)]
    return [text[a:b] for a, b in zip(edges, edges[1:]) if a < b]


class Memory(dict):
    """Ids by text, emptied when the texts exceed ``most`` characters."""

    def __init__(self, most: int) -> None:
        self.most, self.chars = most, 0

    def keep(self, text: str, ids: bytes) -> bytes:
        self.chars += len(text)
        if self.chars > self.most:
            self.clear()
            self.chars = len(text)
        self[text] = ids
        return ids


class ChunkEncoder:
    """Encodes texts as ``tokenizer`` does without special tokens added, as little-endian 32-bit ids."""

    def __init__(self, tokenizer: Tokenizer, words_alone: bool = False) -> None:
        """``words_alone``: the tokenizer lower-cases, drops white space and encodes word by word."""
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.words_alone = tokenizer, words_alone
        self.chunks, self.words = Memory(CHUNK_CHARS), Memory(WORD_CHARS)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _chunk(self, text: str) -> bytes:
        """Ids of a chunk; words of plain text are looked up as well."""
        if not self.words_alone or "<|" in text or not _PLAIN.fullmatch(text):
            return self._whole(text)
        return b"".join([self.words.get(w) or self.words.keep(w, self._whole(w)) for w in _WORDS.findall(text.lower())])

    def _known(self, text: str) -> bytes:
        ids = self.chunks.get(text)
        return self.chunks.keep(text, self._chunk(text)) if ids is None else ids

    def _joined(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes | None:
        """Ids of ``left + right`` if they aren't those of both, from a window around the join that widens by words."""
        start, end = len(left), 0
        while start > 0 or end < len(right):
            start = max(left.rfind(" ", 0, max(start - 1, 0)), 0)
            space = right.find(" ", end + 1)
            end = space if space > 0 else len(right)
            a, b = self._chunk(left[start:]), self._chunk(right[:end])
            if left_ids.endswith(a) and right_ids.startswith(b):
                both = self._chunk(left[start:] + right[:end])
                return None if both == a + b else left_ids[: len(left_ids) - len(a)] + both + right_ids[len(b) :]
        return self._whole(left + right)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        done: list[bytes] = []
        last = ""
        for chunk in content_chunks(text or ""):
            ids = self._known(chunk)
            if done and (repaired := self._joined(last, done[-1], chunk, ids)) is not None:
                done[-1:], ids, chunk = [], repaired, last + chunk
            done.append(ids)
            last = chunk
        return b"".join(done)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _encoder(path: str, words_alone: bool) -> ChunkEncoder:
    return ChunkEncoder(_tokenizer(path), words_alone)


def encode(text: Column, tokenizer_file: str, words_alone: bool = False) -> Column:
    """Ids of a text column as binary, four little-endian bytes each. The file must be at the same path on all executors."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = _encoder(tokenizer_file, words_alone)
        return pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return ids(text)


def _decoder(path: str) -> Callable[[list[bytes]], pa.Array]:
    """Decodes a list of ids in binary form; a tokenizer without a decoder puts a space between tokens."""
    tokenizer = _tokenizer(path)
    if tokenizer.decoder is not None:
        return lambda some: pa.array(tokenizer.decode_batch([np.frombuffer(x, dtype="<u4").tolist() for x in some], skip_special_tokens=False), pa.string())
    tokens = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())

    def joined(some: list[bytes]) -> pa.Array:
        ends = np.cumsum([0, *(len(x) // 4 for x in some)])
        found = tokens.take(pa.array(np.frombuffer(b"".join(some), dtype="<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), " ")

    return joined


def round_trip(docs: DataFrame, tokenizer_file: str, words_alone: bool = False, rows: int = 200) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row of ``docs(doc_id, text)``: its ids as ``encode`` gives them, and their text.

    Special tokens are decoded too. A null text is an empty one. Results leave
    a task ``rows`` at a time, so that it holds few texts at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoded = _encoder(tokenizer_file, words_alone), _decoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = [encoder.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded(ids)], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
