"""Exact similarity join of documents on word shingles, by enumerated partition signatures.

Two documents link when the Jaccard similarity of their sets of distinct word shingles reaches a
threshold. The join never compares documents that have nothing to do with each other:

- Sets of a similar size share a size band. Two linked sets of a band differ in at most k shingles,
  a bound that follows from the threshold and their sizes.
- A band splits the domain of shingles into groups of ``PARTS`` partitions. Differences are few, so
  in one of the first k // (TOLERATED + 1) + 1 groups at most ``TOLERATED`` partitions differ. Each
  set emits a signature for every subset of ``PARTS - TOLERATED`` partitions of these groups, so
  linked sets share one. Groups in which a set has too few shingles to tell anything don't count
  towards that number. A set that runs out of groups goes on with another split of the domain; of
  two linked sets, either one stops at a split and shares a signature there, or both go on.
- Signatures are matched in ``RANGES`` ranges of their hash, one after the other, so that only a part
  of them takes disk at a time. Sets that share a signature are candidates. First each is compared with the best-connected set of
  each signature, which links large groups of near copies without forming their pairs. Only what
  is still unconnected is then compared in pairs, inside a join whose condition is a lower bound of
  the difference, from parity sketches. The shingles themselves decide, and only those of sets that the
  sketches leave in a pair are ever moved.

Equal sets are one class from the start, so copies are never paired.

Sets, signatures and sketches come from vectorised Python or, where asked, from DataFrame operations
alone (``candela.llm.shingle_columns``). The links are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.shingle_columns import parity_sketches, shingle_sets_of, signed_sets
from candela.llm.words import NON_SPACE, hash_words, mix, text_slices, window_hashes
from candela.session import new_work_dir, ship_package, stored_at

_U = np.uint64

#: Partitions in a group, and how many of them may differ.
PARTS, TOLERATED = 3, 2
#: Upper size of a band over its lower size.
BAND_RATIO = 1.5
#: 64-bit words of a parity sketch. Long sets fill it, so sets of ``LONG`` shingles or more have a wide one too.
SKETCH_WORDS, WIDE_WORDS, LONG = 16, 128, 1000
#: Ranges of signatures that are matched one after the other; a power of two.
RANGES = 4
#: Buckets of document ids that are broadcast to thin out a scan before its exact join.
ID_BUCKETS = 1 << 20


class ShingleSets(NamedTuple):
    """Sorted distinct shingle hashes of many texts in one array, and where each text's begin (one more at the end)."""

    elements: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def keys(self) -> np.ndarray:
        """64-bit identity of each set."""
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(self.elements))))
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(_U)).view(np.int64)

    def of_rows(self, rows: np.ndarray) -> ShingleSets:
        """The sets of the given rows, in that order."""
        sizes = self.sizes[rows]
        first = np.concatenate(([0], np.cumsum(sizes)))
        return ShingleSets(self.elements[np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)], first)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """The shingles of each text. A text of fewer words is one shingle."""
    words, first = hash_words(texts, NON_SPACE)
    shingles = np.concatenate((window_hashes(words, width), np.zeros(min(len(words), width - 1), _U)))
    count = np.diff(first)
    for row in np.flatnonzero((count > 0) & (count < width)).tolist():
        shingles[first[row]] = window_hashes(words[first[row]:first[row + 1]], int(count[row]))[0]
    ends = first[:-1] + np.where(count >= width, count - width + 1, np.minimum(count, 1))
    distinct = np.zeros(len(words), bool)
    for start, end in zip(first[:-1].tolist(), ends.tolist(), strict=True):
        shingles[start:end].sort()
        distinct[start:end] = True
    distinct[1:] &= shingles[1:] != shingles[:-1]
    begins = first[:-1][count > 0]
    distinct[begins] = True
    return ShingleSets(shingles[distinct], np.concatenate(([0], np.cumsum(distinct)))[first])


def bands(percent: int) -> np.ndarray:
    """Lower sizes of the size bands. Linked sets lie in one band or in neighbours."""
    ratio, lows = max(BAND_RATIO, 100 / percent), [1]
    while lows[-1] < 1 << 40:
        lows.append(int(lows[-1] * ratio) + 1)
    return np.array(lows)


def signatures(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, row of its set): those of each set's own band and, if it can have partners there, the next."""
    lows, sizes = bands(percent), sets.sizes
    partner = sizes * 100 // percent
    band, found = np.searchsorted(lows, sizes, "right") - 1, []
    rows = np.flatnonzero(sizes)
    while len(rows):
        top = lows[band[rows] + 1] - 1
        differ = _difference(sizes[rows] + np.minimum(partner[rows], top), percent)
        some = differ > 0
        found += _enumerate(sets, rows[some], band[rows[some]], _difference(2 * top[some], percent), differ[some])
        band[rows] += 1
        rows = rows[lows[band[rows]] <= partner[rows]]
    return (np.concatenate([s for s, _ in found] or [np.zeros(0, _U)]),
            np.concatenate([row for _, row in found] or [np.zeros(0, np.int64)]))


def _difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most elements in which two linked sets differ whose sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def _enumerate(sets: ShingleSets, rows: np.ndarray, band: np.ndarray, widest: np.ndarray, differ: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures in one band for each of the rows, which have enough groups once ``needed`` of them tell something."""
    needed = differ // (TOLERATED + 1) + 1
    groups = ((widest // (TOLERATED + 1) + 1) * 1.1).astype(np.int64) + 1
    split = 0
    while len(rows):
        elements, first = sets.of_rows(rows)
        size = np.diff(first)
        start = np.cumsum(groups) - groups
        spread = mix(elements + np.repeat((band << 16 | split).astype(_U), size))
        part = ((spread >> _U(32)) * np.repeat((groups * PARTS).astype(_U), size) >> _U(32)).astype(np.int64)
        sums = np.zeros(int(groups.sum()) * PARTS, _U)
        np.add.at(sums, part + np.repeat(start * PARTS, size), mix(spread + _U(1)))
        sums = sums.reshape(-1, PARTS)

        telling = (sums != 0).sum(1) > TOLERATED
        seen = np.concatenate(([0], np.cumsum(telling)))
        before = seen[:-1] - np.repeat(seen[start], groups)
        used = np.flatnonzero(before < np.repeat(needed, groups))
        owner = np.repeat(np.arange(len(rows)), groups)[used]
        place, sums = (used - start[owner]).astype(_U) * _U(64), sums[used]
        for i, subset in enumerate(combinations(range(PARTS), PARTS - TOLERATED)):
            total, filled = place + _U(i), np.zeros(len(used), bool)
            for j in subset:
                total = mix(total + sums[:, j])
                filled |= sums[:, j] != 0
            yield total[filled], rows[owner[filled]]

        short = seen[start + groups] - seen[start] < needed
        rows, band, needed, groups = rows[short], band[short], needed[short], groups[short]
        split += 1


def _sketches(sets: ShingleSets, words: int) -> np.ndarray:
    """Parity of the number of elements hashed to each bit: sets differ in no fewer elements."""
    bits = words * 64
    place = (mix(sets.elements) % _U(bits)).astype(np.int64) + np.repeat(np.arange(len(sets.sizes)) * bits, sets.sizes)
    odd = np.bincount(place, minlength=len(sets.sizes) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, wide) of every row.

    set_id is null for an empty set, and wide is empty for a short one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"), width)
            long = sets.sizes >= LONG
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sets.sizes), pa.array(sets.keys(), mask=sets.sizes == 0),
                _lists(_sketches(sets, SKETCH_WORDS), np.arange(len(sets.sizes) + 1) * SKETCH_WORDS),
                _lists(_sketches(sets.of_rows(np.flatnonzero(long)), WIDE_WORDS),
                       np.concatenate(([0], np.cumsum(long))) * WIDE_WORDS),
            ], ["doc_id", "n_shingles", "set_id", "sketch", "wide"])

    return docs.mapInArrow(
        run, f"doc_id {_id_type(docs)}, n_shingles long, set_id long, sketch array<long>, wide array<long>")


def _signature_rows(docs: DataFrame, width: int, percent: int, part: int) -> DataFrame:
    """(signature, set_id) of one range of signatures, once for each distinct set of a partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"), width)
            keys, rows = np.unique(sets.keys(), return_index=True)
            new = np.array([key not in seen for key in keys.tolist()], bool)
            seen.update(keys[new].tolist())
            found, owner = signatures(sets.of_rows(rows[new]), percent)
            inside = found % _U(RANGES) == _U(part)
            found, owner = found[inside], owner[inside]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(keys[new][owner])], ["signature", "set_id"])

    return docs.select("text").mapInArrow(run, "signature long, set_id long")


def _elements(docs: DataFrame, width: int) -> DataFrame:
    """(set_id, size, elements) of each row with a text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sets = sets.of_rows(np.flatnonzero(sets.sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.keys()), pa.array(sets.sizes), _lists(*sets)], ["set_id", "size", "elements"])

    return docs.select("text").mapInArrow(run, "set_id long, size long, elements array<long>")


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _thinned(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` less most of those whose key isn't wanted, so that a join by key moves fewer of them.

    At most ID_BUCKETS integers are broadcast, whatever the size of either side.
    """
    def bucket(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(ID_BUCKETS)).cast("int")

    buckets = wanted.select(bucket(wanted_key).alias("bucket")).distinct()
    return rows.join(F.broadcast(buckets), bucket(key) == F.col("bucket"), "left_semi")


def _may_link(percent: int) -> Column:
    """Whether the sizes and sketches of the sides x and y leave room for a link."""
    differ = sum((F.bit_count(F.get("x.sketch", F.lit(i)).bitwiseXOR(F.get("y.sketch", F.lit(i))))
                  for i in range(SKETCH_WORDS)), F.lit(0))
    sizes = F.col("x.size") + F.col("y.size")
    return ((F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
            & (differ * (100 + percent) <= sizes * (100 - percent)))


def _wide_may_link(percent: int) -> Column:
    """As ``_may_link``, from the wide sketches where both sides have one."""
    differ = F.aggregate(F.zip_with("x.wide", "y.wide", lambda a, b: F.coalesce(F.bit_count(a.bitwiseXOR(b)), F.lit(0))),
                         F.lit(0), lambda a, b: a + b)
    return ((F.size("x.wide") != F.size("y.wide"))
            | (differ * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)))


def _shingles_of(wanted: DataFrame, docs: DataFrame, profiles: DataFrame, elements: Callable[[DataFrame], DataFrame],
                 folder: str) -> DataFrame:
    """(set_id, size, elements) of the sets of ``wanted``, each from the text of one of its documents."""
    owners = stored_at(  # before the join with the texts, so that its size is known there
        profiles.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")),
        f"{folder}-owners")
    owned = _thinned(docs, "doc_id", owners, "doc_id").join(owners, "doc_id", "left_semi")
    unnamed = docs.where("doc_id is null")  # a null id finds no owner in a join, so such rows all count
    return (elements(owned.unionByName(unnamed)).join(owners.select("set_id"), "set_id")
            .select("set_id", "size", "elements").dropDuplicates(["set_id"]))


def _linked(pairs: DataFrame, sets: DataFrame, shingles_of: Callable[[DataFrame, str], DataFrame], percent: int,
            folder: str) -> DataFrame:
    """The pairs (a, b) whose sets are as similar as asked, first by sketch, then by shingle.

    What each kind of sketch leaves is stored, so that Spark knows how little it is before it would
    shuffle the wide sketches of all sets or read any shingles.
    """
    def kept(pairs: DataFrame, sets: DataFrame, condition: Column) -> DataFrame:
        return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.set_id"))
                .join(sets.alias("y"), (F.col("b") == F.col("y.set_id")) & condition).select("a", "b"))

    near = stored_at(kept(pairs, sets.select("set_id", "size", "sketch"), _may_link(percent)), folder)
    near = stored_at(kept(near, sets.select("set_id", "size", "wide"), _wide_may_link(percent)), f"{folder}-wide")
    common = F.size(F.array_intersect("x.elements", "y.elements"))
    alike = common * 100 >= (F.col("x.size") + F.col("y.size") - common) * percent
    wanted = near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    return kept(near, stored_at(shingles_of(wanted, folder), f"{folder}-shingles"), alike)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, python: bool = True) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` per cent.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for each row doc_id,
    n_shingles (size of its set) and component_id (smallest doc_id reachable by links, itself
    included). Words are runs of other characters than ASCII white space, with A-Z lower-cased. A
    text with fewer than ``width`` words is one shingle. A null, empty or blank text has no
    shingles and links with nothing. Repeated rows are returned as often as they come. A null
    doc_id is kept; such a row gets the smallest other id of its group, or null.
    Shingles and sets are identified by 64-bit hashes. Without ``python``, executors start no Python
    workers; this takes more CPU time.
    """
    spark = docs.sparkSession
    if python:
        ship_package(spark)
    docs = docs.select("doc_id", "text")
    folder = new_work_dir(spark, "similar-documents")
    stored = stored_at(_profiles(docs, width) if python else signed_sets(docs, width, percent), f"{folder}/profiles")
    profiles = stored.drop("signatures")

    def signatures_of(part: int) -> DataFrame:
        if python:
            return _signature_rows(docs, width, percent, part)
        rows = stored.where("set_id is not null").select(F.explode("signatures").alias("signature"), "set_id")
        return rows.where(F.col("signature").bitwiseAND(F.lit(RANGES - 1)) == part).distinct()

    def shingles_of(wanted: DataFrame, folder: str) -> DataFrame:
        return _shingles_of(wanted, docs, profiles, lambda rows: _elements(rows, width) if python else shingle_sets_of(rows, width),
                            folder)

    around = Window.partitionBy("signature")
    for part in range(RANGES):
        stored_at(signatures_of(part)
                .withColumns({"low": F.min("set_id").over(around), "high": F.max("set_id").over(around),
                              "members": F.count("*").over(around)})
                .where("low < high").select("signature", "set_id", "members").distinct(),
                f"{folder}/shared/range={part}")
    shared = spark.read.schema("signature long, set_id long, members long").parquet(f"{folder}/shared/range=*")
    candidates = shared.select("set_id").distinct()
    sets = stored_at(
        profiles.join(candidates, "set_id", "left_semi")
        .select("set_id", F.col("n_shingles").alias("size"), "sketch", "wide").dropDuplicates(["set_id"]) if python
        else parity_sketches(shingles_of(candidates, f"{folder}/sets"), SKETCH_WORDS, WIDE_WORDS, LONG),
        f"{folder}/sets")

    weights = shared.groupBy("set_id").agg(F.sum("members").alias("weight"))
    leaders = (shared.join(weights, "set_id").groupBy("signature")
               .agg(F.max(F.struct("weight", "set_id"))["set_id"].alias("leader")))
    to_leader = (shared.join(leaders, "signature").where("set_id <> leader")
                 .select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b"))
                 .distinct())
    links = stored_at(_linked(to_leader, sets, shingles_of, percent, f"{folder}/near-leaders"), f"{folder}/leader-links")
    joined = connected_components(links)

    label = F.coalesce("component", "set_id")
    apart = (shared.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("signature", "set_id", label.alias("label"))
             .withColumns({"low": F.min("label").over(around), "high": F.max("label").over(around)})
             .where("low < high").select("signature", "set_id", "label")
             .join(sets.select("set_id", "size", "sketch"), "set_id"))
    pairs = (apart.alias("x").join(
        apart.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.set_id") < F.col("y.set_id"))
        & (F.col("x.label") != F.col("y.label")) & _may_link(percent))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    more = stored_at(_linked(pairs, sets, shingles_of, percent, f"{folder}/near-pairs"), f"{folder}/pair-links")
    joined = connected_components(links.unionByName(more))

    classes = (profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
               .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "doc_id", label.alias("label")))
    lowest = classes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (profiles.join(classes.join(lowest, "label").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
