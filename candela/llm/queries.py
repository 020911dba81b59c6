"""Corpus queries: one function of (spark, data_dir) for each operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.credentials import find_credentials
from candela.llm.decontaminate import benchmark_hits
from candela.llm.jaccard import similar_documents
from candela.llm.language import is_held_out, learn_languages, predict_languages
from candela.llm.lines import repeated_lines
from candela.llm.packing import pack_documents
from candela.llm.personal import SURE, find_personal_data, learn_spans
from candela.llm.quality import judge_quality, learn_ratios


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(True))
    automata = learn_languages(docs.where(~held_out))
    return (predict_languages(docs, automata)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"))


def credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts and digests of the self-evident kinds."""
    found = find_credentials(_table(spark, data_dir, "documents"))
    base = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(_of_kinds(*base)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with counts and digests of the kinds that their form tells."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_spans(docs))
    return found.select(
        "doc_id", *(F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in SURE),
        F.sha2(_listed(_of_kinds(*SURE)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, similarity 0.8 or more."""
    return similar_documents(_table(spark, data_dir, "documents"), width=5, percent=80)


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    hits = benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), width=10)
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "items", "spans")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 2,048 tokens. ``tokenizer_dir``: by default TOKENIZER_DIR."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, data_dir, "documents"), file, size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document; trusted text is what labels call good and clean."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return judge_quality(docs, learn_ratios(docs, trusted))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its lines that match an earlier line of any document."""
    return repeated_lines(_table(spark, data_dir, "documents"))
