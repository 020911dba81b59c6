"""Near-duplicate lines across all documents, by a segment-partition edit join.

Two lines match when at most ``EDITS`` insertions, deletions or replacements turn one into the other.
A line is split into ``EDITS + 1`` segments, and edits can't touch them all: one segment of the
shorter line stands unchanged in the longer one, at a place that its length and number narrow down.
So every line is indexed under its segments and looked up by the few substrings that could be such a
segment. Lines that share a key are candidates, and a banded edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.expressions import is_blank
from candela.llm.jaccard import similar_documents
from candela.session import stored_copy

EDITS = 2
#: Lines of fewer characters match only if equal: a few edits would make them another line.
LEAST_CHARACTERS = 24
#: Buckets of line hashes that are broadcast to thin out a scan before its exact join.
ID_BUCKETS = 1 << 20


def segment_keys(line: Column, edits: int = EDITS) -> Column:
    """(key, own) of a line: its segments, and substrings that may be segments of a shorter line."""
    size, keys = F.length(line), []
    for shorter in range(edits + 1):
        other = size - shorter
        for i in range(edits + 1):
            # The last segments take one character more each where the length doesn't divide evenly.
            base, rest = F.floor(other / (edits + 1)).cast("int"), other % (edits + 1)
            longer = F.greatest(F.lit(i) - (edits + 1 - rest), F.lit(0))
            begin = base * i + longer + 1
            length = base + F.when(F.lit(i) >= edits + 1 - rest, 1).otherwise(0)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                part = line.substr(begin + shift, length)
                keys.append(F.struct(F.xxhash64(F.lit(i), other, part).alias("key"),
                                     F.lit(shorter == 0 and shift == 0).alias("own")))
    return F.array(*keys)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, place, line, line_id) of all lines that aren't blank, from place 0."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")))
            .withColumnsRenamed({"pos": "place", "col": "line"})
            .where(~is_blank(F.col("line")))
            .withColumn("line_id", F.xxhash64("line")))


def matching_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(a, b) for different lines within ``edits`` edits, as hashes of their text."""
    around = Window.partitionBy("key")
    distinct = _lines(docs).where(F.length("line") >= LEAST_CHARACTERS).groupBy("line").agg(F.lit(1))
    shared = stored_copy(distinct.select(F.xxhash64("line").alias("line_id"), F.explode(segment_keys(F.col("line"), edits)))
                         .select("line_id", "col.*")
                         .withColumns({"low": F.min("line_id").over(around), "high": F.max("line_id").over(around),
                                       "owned": F.max("own").over(around)})
                         .where("low < high and owned").select("key", "line_id", "own"), "line-segments")

    bucket = F.pmod("line_id", F.lit(ID_BUCKETS)).cast("int")
    buckets = shared.select(bucket.alias("bucket")).distinct()  # at most ID_BUCKETS integers
    texts = (_lines(docs).join(F.broadcast(buckets), bucket == F.col("bucket"), "left_semi")
             .groupBy("line_id").agg(F.min("line").alias("line")))
    rows = shared.join(texts, "line_id")
    close = F.levenshtein("x.line", "y.line", edits) >= 0
    return (rows.where("own").alias("x").join(
        rows.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.line_id") != F.col("y.line_id")) & close)
        .select(F.least("x.line_id", "y.line_id").alias("a"), F.greatest("x.line_id", "y.line_id").alias("b"))
        .distinct())


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """The lines of each document that match an earlier line of any document.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each distinct row doc_id,
    text_id (hash of the text), n_lines (that aren't blank) and repeated: for each line with a match
    further up, its place in the text, and the document and place of the first line of its class.
    Lines come in the order of doc_id and place. Classes join what is linked through other lines.
    Blank lines never match. A null or empty text has no lines. Rows with the same doc_id and text
    count as one.
    """
    classes = connected_components(matching_lines(docs, edits)).withColumnRenamed("node", "line_id")
    placed = (_lines(docs).select("doc_id", "text_id", "place", "line_id").join(classes, "line_id", "left")
              .select("doc_id", "text_id", "place", F.coalesce("component", "line_id").alias("class")))
    first = (placed.groupBy("class").agg(F.min(F.struct("doc_id", "place", "text_id")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    later = (placed.join(first, "class")
             .where(~F.struct("doc_id", "place", "text_id").eqNullSafe(F.col("first")))
             .groupBy("doc_id", "text_id").agg(F.array_sort(F.collect_set(F.struct(
                 "place", F.col("first.doc_id").alias("first_doc_id"),
                 F.col("first.place").alias("first_place")))).alias("repeated")))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: ~is_blank(line))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(lines).alias("n_lines")).distinct()
    return (rows.alias("d").join(later.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
                                 & (F.col("d.text_id") == F.col("r.text_id")), "left")
            .select("d.doc_id", "d.text_id", "n_lines", F.coalesce("repeated", F.array()).alias("repeated")))


def _near_copies(docs: DataFrame) -> DataFrame:
    """(text_id) of the texts that are as good as the text of another row."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    groups = similar_documents(texts, width=5, percent=80).groupBy("doc_id", "component_id").agg(F.count("*").alias("n"))
    return (groups.where("n > 1 or doc_id <> component_id")
            .select(F.explode(F.array("doc_id", "component_id")).alias("text_id")).distinct())


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, spare_copies: bool = True) -> DataFrame:
    """``docs`` with the repeated lines taken out of the texts, all rows and other columns unchanged.

    With ``spare_copies``, a text that is a near copy of another one (five-word shingles, similarity
    0.8 or more) is left whole, for a document-level join to judge. Where such a join has gone
    before, there is none to spare.
    """
    found = repeated_lines(docs, edits).where(F.size("repeated") > 0)
    if spare_copies:
        found = found.join(_near_copies(docs), "text_id", "left_anti")
    found = found.select(
        F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), F.col("repeated.place").alias("_places"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_places", i))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc_id"))
                      & (F.xxhash64(docs["text"]) == F.col("_text_id")), "left")
            .select(*(text.alias("text") if name == "text" else docs[name] for name in docs.columns)))
