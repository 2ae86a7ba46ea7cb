"""How the tokens of two tokenizers match in the same texts.

Both tokenizers cut a text into pieces of bytes. Where pieces of both end at
the same byte, the text falls into groups, most of them one token of each. So
the two arrays of ends are mostly equal but for a shift of the index. Long
equal stretches are jumped over by comparing slices that double in size; only
the groups between them are walked token by token, and the shift changes there.

Links between tokens that share bytes are counted over the whole corpus, which
shows which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.byte_level import byte_level_tokenizer

SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: int>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def _equal_stretch(a: list[int], b: list[int], at: int, shift: int) -> int:
    """How many items of ``a`` from ``at`` on equal those of ``b`` at the index moved by ``shift``."""
    most = min(len(a) - at, len(b) - at - shift)
    start, size = at, 1
    while start - at < most:
        size = min(size, most - (start - at))
        if a[start : start + size] != b[start + shift : start + shift + size]:
            break
        start, size = start + size, 2 * size
    else:
        return most
    while size > 1:  # the first difference lies within these items
        half = size // 2
        if a[start : start + half] == b[start + shift : start + shift + half]:
            start, size = start + half, size - half
        else:
            size = half
    return start - at


def align(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int, int, int]]:
    """Links between two ways to cut the same bytes, given where the pieces end.

    ``(i, j, length, closed)``: pieces i and j share bytes, and so do the next ones up to ``length``
    links. ``closed`` is 1 if both pieces of each of these links end at the same byte, so a group ends there.
    """
    links, i, shift = [], 0, 0
    while i < len(ends_a):
        if length := _equal_stretch(ends_a, ends_b, i, shift):
            links.append((i, i + shift, length, 1))
            i += length
            continue
        while (left := ends_a[i]) != (right := ends_b[i + shift]):
            links.append((i, i + shift, 1, 0))
            if left < right:
                i, shift = i + 1, shift - 1
            else:
                shift += 1
        links.append((i, i + shift, 1, 1))
        i += 1
    return links


class _Vocabulary:
    """The bytes of all tokens by id, and their lengths."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)

    def ends(self, ids: np.ndarray, whole: bytes) -> np.ndarray | None:
        """Where the tokens end in ``whole``; None if they don't spell it."""
        ends = np.cumsum(self.lengths[ids])
        if not len(ids) or ends[-1] != len(whole) or self.tokens.take(pa.array(ids)).buffers()[2].to_pybytes()[: len(whole)] != whole:
            return None
        return ends


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (a), given a space before the text, with those of a sentencepiece model (b)."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        self.a = byte_level_tokenizer(byte_level_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        known = self.a.token_bytes
        self.a_tokens = _Vocabulary([known.get(i, b"") for i in range(max(known) + 1)])
        ids = range(self.b.get_piece_size())
        spelled = lambda i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        self.b_tokens = _Vocabulary([spelled(i) for i in ids])
        self.size = max(max(known) + 1, len(ids))
        # Every id after each of the marks that can stand before it in a written alignment.
        self.written = pa.array([mark + str(i) for mark in ("", ";", ",", "|") for i in range(self.size)], pa.large_string())

    def text_links(self, text: str | None) -> tuple | None:
        """Ids of both tokenizers and their links, as the tokens i and j of each and whether a group ends there; None without tokens."""
        if not text:
            return None
        whole = b" " + text.encode()
        a = self.a.ids(" " + text, special=False).astype(np.int64)
        b = np.array(self.b.encode(text), dtype=np.int64)
        ends_a, ends_b = self.a_tokens.ends(a, whole), self.b_tokens.ends(b, whole)
        if ends_a is None or ends_b is None:
            return None
        i, j, length, closed = np.array(align(ends_a.tolist(), ends_b.tolist()), dtype=np.int64).T
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return a, b, np.repeat(i, length) + step, np.repeat(j, length) + step, np.repeat(closed, length).astype(bool)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
        """Places in ``written`` of all ids, group by group, from the last tokens of each group."""
        out = np.empty(len(a) + len(b), dtype=np.int64)
        for ids, last, before, mark in ((a, last_a, np.append(0, last_b[:-1] + 1), 1), (b, last_b, last_a + 1, 3)):
            first = np.append(0, last[:-1] + 1)
            marks = np.full(len(ids), 2)
            marks[first] = mark
            out[np.arange(len(ids)) + np.repeat(before, last - first + 1)] = marks * self.size + ids
        out[0] -= self.size
        return out

    def batch(self, texts: list[str | None]) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Numbers of tokens a, tokens b, groups and links of each text, the groups as text, and how often each pair of ids is linked."""
        counts, groups, links = np.zeros((len(texts), 4), dtype=np.int64), [], []
        for at, text in enumerate(texts):
            found = self.text_links(text)
            if found:
                a, b, i, j, closed = found
                counts[at] = len(a), len(b), closed.sum(), len(i)
                groups.append(self._groups(a, b, i[closed], j[closed]))
                links.append(np.unique(a[i] * self.size + b[j], return_counts=True))
            else:
                groups.append(np.zeros(0, dtype=np.int64))
                links.append((np.zeros(0, dtype=np.int64),) * 2)
        edges = lambda parts: np.cumsum([0, *map(len, parts)])
        # The ids of a text lie next to each other, so its string is a longer slice of the same bytes.
        written = self.written.take(pa.array(np.concatenate(groups)))
        offsets = np.frombuffer(written.buffers()[1], dtype=np.int64)[edges(groups)] if len(written) else np.zeros(len(texts) + 1, dtype=np.int64)
        strings = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), written.buffers()[2] or pa.py_buffer(b""))
        pairs, times = (np.concatenate(x) for x in zip(*links))
        fields = [pa.array(x, pa.int32()) for x in (pairs // self.size, pairs % self.size, times)]
        lists = pa.ListArray.from_arrays(pa.array(edges([p for p, _ in links]), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_LINK)))
        return counts, strings.cast(pa.string()), lists


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str, rows: int = 64) -> DataFrame:
    """The tokens of two tokenizers aligned in every row of ``docs(doc_id, text)``.

    ``groups`` has the ids of both, such as ``5,6|7;8|9``: tokens 5 and 6 of the first cover the same
    bytes as token 7 of the second. ``links`` says how often each pair of ids shares bytes.
    ``row`` tells rows apart until the result is computed anew. Null and empty texts, and those whose
    tokens don't spell the text, have no tokens: zeros and empty columns. Special tokens in texts are
    plain text. Other columns are left out. The files must be at the same paths on all executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                counts, groups, links = aligner.batch(part.column(2).to_pylist())
                columns = [*part.columns[:2], *(pa.array(c) for c in counts.T), groups, links]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    ids = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, SCHEMA)


def linked_documents(aligned: DataFrame) -> DataFrame:
    """``(a, b, n_docs, best)``: how many rows of ``aligned(links)`` link each pair of ids, and whether no other b is linked with a in more."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)`` of rows with links: how many are the best of their a, and the sum of their ``n_docs``."""
    links = aligned.select("row", F.inline("links")).join(counts, ["a", "b"])
    return links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).cast("long").alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))
