"""Find benchmark passages in documents by an exact, prefix-filtered window join.

Every run of ``width`` consecutive words of a benchmark item is a window; an item of fewer words is
one window. A window is a set of short word shingles, and a document that contains the window
contains them all, so joining a single shingle of each window is enough. The shingle that is rarest
in the documents is taken, which keeps candidates few. Its place in the window gives the only place
where the window can lie in the document; that place must have room for the whole window, and the
words there must be the window's words.

The benchmark is a query set. It is held against all documents in blocks of a bounded number of
windows, so no broadcast grows with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import ALPHANUMERIC, hash_words, text_slices, window_hashes
from candela.session import ship_package, stored_copy

#: Words of a shingle by which a window is looked up.
SHINGLE = 3
#: Windows in one block of the benchmark.
BLOCK_WINDOWS = 1_000_000
_FILTER_BITS = 20


class WordLookup:
    """Finds the given hashes in long arrays: a small table rules most values out first."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``values``, indexes into ``keys``) of all that are present."""
        at = np.flatnonzero(self.maybe[values >> np.uint64(64 - _FILTER_BITS)])
        index = np.searchsorted(self.keys, values[at])
        index[index == len(self.keys)] = 0
        same = self.keys[index] == values[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], index[same]


def _windows(items: DataFrame, width: int) -> DataFrame:
    """(item_id, words) for each window of each item, words being the hashes of its words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            words, first = hash_words(batch.column("text"), ALPHANUMERIC)
            found, owners = [], []
            for row, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True)):
                size = min(width, end - start)
                for at in range(start, end - size + 1) if size else ():
                    found.append(words[at:at + size].view(np.int64))
                    owners.append(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owners, pa.int64())),
                 pa.array(found, pa.list_(pa.int64()))], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, words array<long>")


class WindowIndex:
    """One block of windows, indexed by the rarest shingle of each."""

    def __init__(self, windows: list[tuple[str, list[int]]]):
        self.items = np.array(sorted({item for item, _ in windows}), object)
        place = {item: i for i, item in enumerate(self.items)}
        by_window: dict[bytes, set[int]] = {}
        for item, words in windows:
            by_window.setdefault(np.array(words, np.int64).tobytes(), set()).add(place[item])
        self.words = [np.frombuffer(key, np.uint64) for key in by_window]
        self.owners = [np.array(sorted(owners)) for owners in by_window.values()]
        self.shingles = [window_hashes(words, min(SHINGLE, len(words))) for words in self.words]
        self.widths = sorted({min(SHINGLE, len(words)) for words in self.words})
        self.lookup = WordLookup(np.concatenate(self.shingles) if self.shingles else np.zeros(0, np.uint64))

    def choose(self, counts: np.ndarray) -> None:
        """Index every window by its shingle with the smallest count."""
        chosen, offsets = [], []
        for shingles in self.shingles:
            keys = np.searchsorted(self.lookup.keys, shingles)
            offsets.append(int(np.lexsort((keys, counts[keys]))[0]))
            chosen.append(shingles[offsets[-1]])
        chosen, offsets = np.array(chosen, np.uint64), np.array(offsets, np.int64)
        self.lookup = WordLookup(chosen)
        key = np.searchsorted(self.lookup.keys, chosen)
        self.order = np.argsort(key, kind="stable")
        self.first = np.searchsorted(key[self.order], np.arange(len(self.lookup.keys) + 1))
        self.offsets = offsets
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.padded = np.zeros((len(self.words), int(self.sizes.max(initial=1))), np.uint64)
        for i, words in enumerate(self.words):
            self.padded[i, :len(words)] = words

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every place in the rows' words where a window occurs."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width in self.widths:
            at, key = self.lookup.find(window_hashes(words, width))
            share = self.first[key + 1] - self.first[key]
            at, low = np.repeat(at, share), np.repeat(self.first[key], share)
            step = np.arange(len(at)) - np.repeat(np.cumsum(share) - share, share)
            window = self.order[low + step]
            start, size = at - self.offsets[window], self.sizes[window]
            row = np.searchsorted(first, at, "right") - 1
            fits = ((np.minimum(size, SHINGLE) == width) & (start >= first[row])
                    & (start + size <= first[np.minimum(row + 1, len(first) - 1)]))
            start, window, size = start[fits], window[fits], size[fits]
            same = np.ones(len(start), bool)
            for i in range(self.padded.shape[1]):
                inside = i < size
                same[inside] &= words[start[inside] + i] == self.padded[window[inside], i]
            starts.append(start[same])
            windows.append(window[same])
        return np.concatenate(starts), np.concatenate(windows)


def _shingle_counts(docs: DataFrame, index: WindowIndex) -> np.ndarray:
    """How often each shingle of the index occurs in all documents."""
    lookup, widths = index.lookup, index.widths
    shared = docs.sparkSession.sparkContext.broadcast(lookup)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        counts = np.zeros(len(keys.keys), np.int64)
        for batch in text_slices(batches, "text"):
            words, _ = hash_words(batch.column("text"), ALPHANUMERIC)
            for width in widths:
                counts += np.bincount(keys.find(window_hashes(words, width))[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["key", "n"])

    counts = np.zeros(len(lookup.keys), np.int64)
    rows = docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n")).collect()
    for key, n in rows:  # at most the shingles of one block
        counts[key] = n
    return counts


def _scan(docs: DataFrame, index: WindowIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in text_slices(batches, "text"):
            words, first = hash_words(batch.column("text"), ALPHANUMERIC)
            start, window = index.occurrences(words, first)
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + index.sizes[window], -1)
            edges = np.diff(np.concatenate(([0], (np.cumsum(depth) > 0).astype(np.int8))))
            begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
                for row in range(int(np.searchsorted(first, begin, "right")) - 1, batch.num_rows):
                    if first[row] >= end:  # a run of hits may go on in the next row
                        break
                    low, high = max(begin, first[row]), min(end, first[row + 1])
                    if low < high:
                        spans[row].append({"start": int(low - first[row]), "end": int(high - first[row])})
            items: list[set[int]] = [set() for _ in range(batch.num_rows)]
            for row, w in set(zip((np.searchsorted(first, start, "right") - 1).tolist(), window.tolist(),
                                  strict=True)):
                items[row].update(index.owners[w].tolist())
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(np.diff(first)),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array([[index.items[i] for i in sorted(x)] for x in items], pa.list_(pa.string())),
            ], ["row", "doc_id", "n_words", "spans", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, doc_id {kind}, n_words long, "
                                "spans array<struct<start: long, end: long>>, items array<string>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Where passages of the benchmark occur in each document.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other columns are ignored.
    Returns for each row of ``docs``: doc_id, n_words, n_hit (words inside any occurrence), spans
    (merged word ranges of the occurrences, end exclusive) and items (ids with an occurring window,
    as strings in order). Words are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased. A null or empty text has no words and no hits. Items without words or id find
    nothing, and repeated items count once. Repeated documents are judged alike, row by row.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    windows = _windows(benchmark.where("item_id is not null"), width).distinct()
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    if blocks > 1:  # every block numbers the rows alike only if they are stored
        docs = stored_copy(docs, "numbered-documents")
    found = None
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        index = WindowIndex([(r.item_id, r.words) for r in rows])
        index.choose(_shingle_counts(docs, index))
        part = _scan(docs, index)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        found = found.withColumn("spans", _merged("spans"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", "items")


def _merged(spans: str):
    """Overlapping and touching spans joined, in order."""
    empty = F.lit(None).cast("array<struct<start: long, end: long>>")
    start = F.coalesce(empty, F.slice(F.array_sort(spans), 1, 0))

    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (last["end"] >= span["start"]),
                      F.concat(F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), start, add)
