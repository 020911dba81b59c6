"""Shingle sets, partition signatures and parity sketches as DataFrame operations, without Python workers.

The signatures fulfil the same promise as those of ``candela.llm.jaccard``: linked sets share one.

- Sets of a similar size share a size band, from one power of two to the next. Two linked sets of a
  band differ in at most k shingles, a bound that follows from the threshold and their sizes.
- A band splits the domain of shingle hashes into partitions, somewhat more than k. Each set emits a
  signature for its first k + 1 partitions that aren't empty. At most k of them differ from those of
  a linked set, so the two share one. A set with fewer such partitions emits all of them, and its
  first shingles one by one, as many as can't all be missing in a linked set. Of two linked sets,
  either one has enough partitions and shares one of them, or both share a shingle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import bound, lower_ascii


def _word_hashes(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(lower_ascii(text))  # the first is faster
    return F.transform(F.array_remove(F.split(lower, r"[ \t\n\x0B\f\r]+"), ""), lambda word: F.xxhash64(word))


def shingle_sets_of(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, size, set_id, elements) of each row: its distinct shingles as sorted hashes.

    A text of fewer words is one shingle. Each step reads the one before as a column, so nothing is computed twice.
    """
    rows, reach = docs.select("doc_id", _word_hashes(F.col("text")).alias("windows")), 1
    while reach < width:  # two windows that meet or overlap make a longer one
        step = min(reach, width - reach)
        rows = rows.select("doc_id", F.zip_with("windows", F.slice("windows", step + 1, F.size("windows")),
                                                lambda a, b: F.xxhash64(a, b)).alias("windows"))
        reach += step
    words = F.size("windows")
    count = F.greatest(words - width + 1, F.least(words, F.lit(1)))
    return (rows.select("doc_id", F.sort_array(F.array_distinct(F.slice("windows", 1, count))).alias("elements"))
            .select("doc_id", F.size("elements").cast("long").alias("size"), F.xxhash64("elements").alias("set_id"), "elements"))


def _share(value: Column, part: int, whole: int) -> Column:
    return F.floor(value * part / whole)


def _signatures(percent: int) -> Column:
    """Signatures of a set with ``size``, ``elements`` and ``neighbours`` (pairs a, b of successive elements).

    They are those of each band in which it can have partners that aren't smaller, its own first.
    """
    size, elements = F.col("size"), F.col("elements")
    finer = math.ceil(math.log2(4 * (100 - percent) / (100 + percent))) if percent < 100 else 0

    def of_band(band: Column) -> Column:
        top = F.call_function("shiftleft", F.lit(2).cast("long"), band) - 1
        differ = _share(size + F.least(_share(size, 100, percent), top), 100 - percent, 100 + percent)
        needed = F.when(differ > 0, differ + 1).otherwise(0).cast("int")  # equal sets need no signature
        shift = F.lit(64) - F.greatest(band + finer, F.lit(0))  # a shift by 64 is none: each element is a partition
        edges = F.filter("neighbours", lambda pair: F.call_function(
            "shiftrightunsigned", pair["a"].bitwiseXOR(pair["b"]), shift) != 0)

        def of_partitions(edges: Column) -> Column:
            firsts = F.concat(F.slice(elements, 1, 1), edges["b"])
            lasts = F.concat(edges["a"], F.slice(elements, -1, 1))
            alone = F.when(F.size(edges) + 1 < needed, _share(size, 100 - percent, 100) + 1).otherwise(0).cast("int")
            return F.concat(
                F.zip_with(F.slice(firsts, 1, needed), F.slice(lasts, 1, needed), lambda a, b: F.xxhash64(band, a, b)),
                F.transform(F.slice(elements, 1, alone), lambda element: F.xxhash64(band, element)))

        return bound(edges, of_partitions)

    def band_of(size: Column) -> Column:
        return F.length(F.bin(size)) - 1

    bands = F.sequence(band_of(size), band_of(_share(size, 100, percent)))
    return F.when(size > 0, F.flatten(F.transform(bands, of_band)))


def signed_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signatures) of every row."""
    following = F.slice("elements", 2, F.size("elements"))
    return (shingle_sets_of(docs, width)
            .withColumn("neighbours", F.arrays_zip(F.col("elements").alias("a"), following.alias("b")))
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("set_id")).alias("set_id"),
                    _signatures(percent).alias("signatures")))


def parity_sketches(sets: DataFrame, narrow: int, broad: int, least: int) -> DataFrame:
    """(set_id, size, sketch, wide) of distinct sets: parity of the number of elements hashed to each bit.

    Sets differ in no fewer elements than their sketches in bits. A sketch has ``narrow`` 64-bit words.
    ``wide`` has ``broad`` ones, or none for a set of fewer than ``least`` elements.
    """
    element, words = F.col("element"), F.when(F.col("size") >= least, broad).otherwise(narrow).cast("long")
    bit = F.when(element.between(0, broad - 1), F.lit(0)).otherwise(F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(element, 32).bitwiseAND(F.lit(63)).cast("int")))
    every = F.sequence(F.lit(0).cast("long"), words - 1)  # sets no bit, but leaves no word out
    full = (sets.select("set_id", "size", F.explode(F.concat("elements", every)).alias("element"))
            .groupBy("set_id", "size", element.bitwiseAND(words - 1).alias("word")).agg(F.bit_xor(bit).alias("bits"))
            .groupBy("set_id", "size").agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("full")))
    folded = F.array(*(reduce(Column.bitwiseXOR, (F.get("full", F.lit(i)) for i in range(first, broad, narrow)))
                       for first in range(narrow)))
    long = F.col("size") >= least
    return full.select("set_id", "size", F.when(long, folded).otherwise(F.col("full")).alias("sketch"),
                       F.when(long, F.col("full")).otherwise(F.array().cast("array<bigint>")).alias("wide"))
