"""Quality rules: does a text read more like trusted documents than like the raw corpus?

Two bags of hashed word n-grams are counted: one over all documents, and one over a bounded sample
of trusted ones. The mean log-likelihood ratio of a document's n-grams under the two multinomials is
its score, whatever its length, and one threshold decides for every document. Plain counts of words,
symbols, repeated lines and repeated passages go before that. All of it is column expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import WHITE_SPACE, bound, drop_characters, is_blank, lower_ascii, words_of

#: Hash buckets of n-grams, times the cube root of the corpus's bytes. So the table grows with the
#: corpus, but stays small enough to send to every task: 3 million numbers for 100 TB.
BUCKETS_PER_ROOT = 64
#: n-grams of the raw corpus that count as trusted beforehand: little evidence moves a ratio little.
PRIOR = 10_000
#: Mean log-likelihood ratio under which a document is dropped.
LEAST_RATIO = -0.15
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _buckets(words: Column, buckets: int) -> Column:
    """Bucket of each word and of each pair of neighbours."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    return bound(words, lambda w: F.concat(
        F.transform(w, lambda x: bucket(x)),
        F.zip_with(F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))),
                   F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda x, y: bucket(x, y))))


def learn_ratios(docs: DataFrame, trusted: DataFrame, documents: int = 20_000) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted text against all text.

    ``docs`` has doc_id and text, ``trusted`` has doc_id. About ``documents`` of the trusted ids are
    drawn by their hash; all documents count for the raw corpus. The number of buckets grows with the
    text. Without text every ratio is 0.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = int(BUCKETS_PER_ROOT * math.cbrt(size)) + 1
    trusted = trusted.where("doc_id is not null").select("doc_id").distinct()
    share = min(1.0, documents / max(1, trusted.count()))
    space = 1 << 30
    sample = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(space)) < int(share * space))
    counts = (docs.select("doc_id", "text").join(
        F.broadcast(sample.withColumn("trusted", F.lit(1))), "doc_id", "left")
        .select("trusted", F.explode(_buckets(words_of(lower_ascii(F.col("text"))), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).collect())
    raw, target = [1] * buckets, [0] * buckets
    for bucket, n_raw, n_target in counts:  # at most one row a bucket
        raw[bucket] += n_raw
        target[bucket] += n_target
    total, trusted_total = sum(raw), sum(target) + PRIOR
    return [math.log((t + PRIOR * r / total) / trusted_total / (r / total)) for t, r in zip(target, raw, strict=True)]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(
            *(F.get(w, i + k) for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bound(placed, lambda p: F.array_sort(F.transform(F.filter(
            F.transform(p, lambda x, k: F.struct(
                x["i"].alias("i"), (x["h"].eqNullSafe(F.get(p, k - 1)["h"])
                                    | x["h"].eqNullSafe(F.get(p, k + 1)["h"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(repeated, start, lambda done, i: F.struct(
            (i + WINDOW).alias("end"), (done["n"] + i + WINDOW - F.greatest(i, done["end"])).alias("n")),
            lambda done: done["n"])

    found = bound(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                  .otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def judge_quality(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Counts, score and verdict for each document's whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier one), n_repeat_words,
    base_failed (fewer than 10 words, or over 20 % repeated), ratio (mean log-likelihood ratio) and
    kept (not failed, and the ratio is not under ``LEAST_RATIO``). A null or empty text has no words
    and fails. Repeated rows are judged alike.
    """
    weights = F.from_json(F.lit(json.dumps([round(x, 6) for x in ratios])), "array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: ~is_blank(line))
    words = words_of(text)
    total = bound(_buckets(words_of(lower_ascii(text)), len(ratios)), lambda found: F.aggregate(
        found, F.lit(0.0), lambda sum_, bucket: sum_ + F.get(weights, bucket)) / F.greatest(F.size(found), F.lit(1)))
    counted = docs.select(
        "doc_id", F.size(words).cast("long").alias("n_words"),
        F.length(drop_characters(text, WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(drop_characters(text, SYMBOLS))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(words, _repeated_words).cast("long").alias("n_repeat_words"), total.alias("ratio"))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "ratio"))
