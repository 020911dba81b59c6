"""Pack tokenised documents into training sequences, in order, with little padding.

Documents follow one another as a stream of tokens. Where a sequence ends is a choice: at the end of
a document it costs nothing, at the end of a sentence a little, and inside a sentence more; every
token of padding costs one. Dynamic programming finds the cheapest cuts. The best previous cut of
each point comes from a monotone queue, so the work is linear in the number of possible cuts.

Each Spark partition packs its own documents, so nothing is shuffled, and only the last sequence of
a partition is cut short by it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candela.llm.words import NON_SPACE, find_words, text_buffers, text_slices
from candela.session import ship_package

#: Costs of ending a sequence, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4, 16
#: Tokens between the possible cuts inside a sentence.
INNER_STEP = 32
#: Distinct words whose ids a task keeps.
KNOWN_WORDS = 500_000

_LETTERS, _STOPS, _SENTENCE_ENDS = (np.zeros(256, bool) for _ in range(3))
_LETTERS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_STOPS[[*b".,"]] = True
_SENTENCE_ENDS[[*b".!?"]] = True


class Tokens(NamedTuple):
    """Ids of a column's texts in one array, each row's first id, and the ends of its sentences."""

    ids: np.ndarray
    first: np.ndarray
    sentence_ends: np.ndarray


class WordTokenizer:
    """A tokenizer that drops white space, applied once to each distinct word.

    Words are split at ASCII white space, and between a letter and a full stop or comma, where such
    a tokenizer always ends a token. The ids of words seen before are kept.
    """

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        size = self.tokenizer.get_vocab_size()
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, place of each word's first id, number of its ids)"""
        plain = np.array([w.lower().isalpha() for w in words], bool)
        starts, sizes = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        blocks, total = [np.zeros(0, np.uint32)], 0
        alone = np.flatnonzero(~plain).tolist()
        letters = np.flatnonzero(plain).tolist()
        for at in range(0, len(letters), 1000):  # words of letters become one closed run of tokens each
            part = letters[at:at + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(words[i] for i in part),
                                                 add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(part) and ends[-1] == len(ids):
                sizes[part] = np.diff(ends, prepend=0)
                starts[part] = total + ends - sizes[part]
                blocks.append(ids)
                total += len(ids)
            else:
                alone += part
        done = self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)
        rows = [encoding.ids for encoding in done]
        if rows:
            sizes[alone] = [len(row) for row in rows]
            starts[alone] = total + np.cumsum(sizes[alone]) - sizes[alone]
            blocks.append(np.fromiter(chain.from_iterable(rows), np.uint32))
        return np.concatenate(blocks), starts, sizes

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, starts, sizes = self._encode(words)
        starts += len(self.ids)
        order = np.argsort(np.concatenate((self.keys, keys)), kind="stable")
        self.keys = np.concatenate((self.keys, keys))[order]
        self.starts = np.concatenate((self.starts, starts))[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.ids = np.concatenate((self.ids, ids))

    def _known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys
                                        if len(self.keys) else False)

    def __call__(self, texts: pa.Array) -> Tokens:
        words = find_words(texts, NON_SPACE, (_LETTERS, _STOPS), fold=False)
        raw, _ = text_buffers(texts)
        code, keys = pd.factorize(words.hashes)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~self._known(keys))
        if len(new):
            place = np.zeros(len(keys), np.int64)
            place[code[::-1]] = np.arange(len(code))[::-1]
            place = place[new]
            self._learn(keys[new], [raw[a:b].tobytes().decode() for a, b in
                                    zip(words.starts[place].tolist(), words.ends[place].tolist(), strict=True)])
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at][code] if len(code) else np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        begins = self.starts[at][code] if len(code) else sizes
        ids = self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        stops = ends[_SENTENCE_ENDS[raw[words.ends - 1]]] if len(ends) else ends
        return Tokens(ids, np.concatenate(([0], ends))[words.first], stops)


def choose_cuts(points: list[int], costs: list[int], size: int) -> list[int]:
    """Indexes of the points at which sequences end, with the least padding and cut costs in all.

    ``points`` increases from 0, by at most ``size`` each time. The last point is always an end.
    """
    best, previous = [0] * len(points), [0] * len(points)
    queue, head = [0], 0  # points in reach, their best cost plus place increasing
    for j in range(1, len(points)):
        here = points[j]
        while points[queue[head]] < here - size:
            head += 1
        i = queue[head]
        previous[j] = i
        best[j] = total = best[i] + size + costs[j]  # best cost plus place: the place cancels out
        while len(queue) > head and best[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    ends, j = [], len(points) - 1
    while j > 0:
        ends.append(j)
        j = previous[j]
    return ends[::-1]


class _Stream:
    """Tokens that wait for their sequence, and the documents they come from."""

    def __init__(self, size: int, sequence: int):
        self.size, self.sequence = size, sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs: list[tuple[object, int, int]] = []  # (doc_id, place of its first token, tokens)
        self.sentences = np.zeros(0, np.int64)

    def add(self, doc_ids: list, tokens: Tokens, end_id: int) -> None:
        """Append documents, each closed by ``end_id``."""
        base, bounds = len(self.ids), tokens.first
        ids = np.insert(tokens.ids, bounds[1:], end_id).astype(np.uint32)
        firsts = bounds[:-1] + np.arange(len(doc_ids)) + base
        self.docs += zip(doc_ids, firsts.tolist(), (np.diff(bounds) + 1).tolist(), strict=True)
        ends = tokens.sentence_ends
        ends = ends + np.searchsorted(bounds[1:], ends, "left") + base
        self.sentences = np.concatenate((self.sentences, ends))
        self.ids = np.concatenate((self.ids, ids))

    def _points(self) -> tuple[np.ndarray, np.ndarray]:
        total = len(self.ids)
        ends = np.array([first + n for _, first, n in self.docs], np.int64)
        known = np.unique(np.concatenate(([0, total], ends, self.sentences)))
        gaps = np.diff(known)
        extra = (gaps - 1) // INNER_STEP
        step = np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        inner = np.repeat(known[:-1], extra) + step * INNER_STEP
        points = np.concatenate((known, inner))
        costs = np.concatenate((np.full(len(known), SENTENCE_CUT), np.full(len(inner), INNER_CUT)))
        costs[:len(known)][np.isin(known, ends)] = 0
        order = np.argsort(points, kind="stable")
        return points[order], costs[order]

    def cut(self, last: bool) -> pa.RecordBatch:
        """Pieces of all settled sequences. Unless it is the last call, the last one waits."""
        points, costs = self._points()
        ends = points[choose_cuts(points.tolist(), costs.tolist(), self.size)] if len(points) > 1 else points[:0]
        ends = ends if last else ends[:-1]
        done = int(ends[-1]) if len(ends) else 0
        firsts = np.array([first for _, first, _ in self.docs], np.int64)
        starts = np.unique(np.concatenate((np.maximum(firsts[firsts < done], 0), [0], ends[:-1]))) if done else ends
        stops = np.append(starts[1:], done) if done else ends
        doc = np.searchsorted(firsts, starts, "right") - 1
        sequence = np.searchsorted(ends, starts, "right")
        begin = np.concatenate(([0], ends))[sequence]
        rows = [self.docs[i] for i in doc.tolist()]
        batch = pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows]), pa.array(starts - firsts[doc], pa.int64()),
            pa.array(stops - starts, pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
            pa.array(sequence + self.sequence, pa.int64()), pa.array(starts - begin, pa.int64()),
            pa.array([self.ids[a:b].astype("<u4").tobytes() for a, b in
                      zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
        ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(ends)
        self.ids = self.ids[done:]
        self.docs = [(key, first - done, n) for key, first, n in self.docs if first + n > done]
        self.sentences = self.sentences[self.sentences > done] - done
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut documents into pieces and place these in sequences of at most ``size`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer_file`` is a tokenizer that
    drops white space and marks the last token of a word by ``</w>``; every executor must find it at
    this path. Returns a row for each piece: doc_id, start (the document's tokens before it),
    length, doc_tokens (all its tokens, with ``end_id`` at the end), sequence_id, offset (place in
    the sequence) and ids (little-endian unsigned 32-bit). Every token is in exactly one piece. A
    null or empty text is the end id alone. Repeated rows are packed as often as they come.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_file)  # gone with the task, as later work needs the memory
        stream = _Stream(size, TaskContext.get().partitionId() << 33)
        for batch in text_slices(batches, "text", 2 << 20):
            stream.add(batch.column("doc_id").to_pylist(), tokenizer(batch.column("text")), end_id)
            schema = pa.schema([pa.field("doc_id", batch.schema.field("doc_id").type)])
            yield _typed(stream.cut(last=False), schema)
        if stream.docs:
            yield _typed(stream.cut(last=True), schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")


def _typed(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = [batch.column(0).cast(schema.field(0).type), *batch.columns[1:]]
    return pa.RecordBatch.from_arrays(columns, batch.schema.names)
