"""Fixity audit of web archive replicas with Merkle trees.

The records of an archive file are hashed, and the hashes of fixed offset ranges are hashed together
in order. Ranges of ranges follow, up to one root for each file. Two replicas agree if their roots
do. Where they don't, only the mismatching branches are followed down, to the records that differ.

A range is a fixed span of offsets, so it holds a bounded number of records however large a file is,
and no file is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.session import new_work_dir

#: Bits of the offsets in a leaf range (64 KB), and bits by which a range grows at each level.
LEAF_BITS, LEVEL_BITS = 16, 5


def web_records(pages: DataFrame, records_per_file: int = 500) -> DataFrame:
    """Pages as WARC response records: archive, offset, record_id and record (bytes).

    ``pages`` has page_id, url and html. Pages are dealt to files by the hash of their id, in the order
    of their id, url and content, which fixes every offset. A null url or html is empty; a null id sorts first.
    """
    from pyspark.sql import Window

    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    files = max(1, -(-pages.count() // records_per_file))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "record").rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select(
        F.format_string("pages-%06d.warc", F.pmod(F.xxhash64("page_id", "url"), F.lit(files))).alias("archive"),
        "page_id", "url", F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
        .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0).cast("long")))
        .select("archive", "offset", F.col("page_id").alias("record_id"), "record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, record_id, digest): the leaves. A null record hashes as missing bytes."""
    return records.select("archive", "offset", "record_id",
                          F.unhex(F.sha2(F.coalesce("record", F.lit(b"")), 256)).alias("digest"))


def _level(nodes: DataFrame, bits: int, at: Column, value: Column) -> DataFrame:
    """Nodes of the ranges of ``2 ** bits`` offsets, from the ordered digests that lie in them."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at.alias("at"), value.alias("v")))),
                                      lambda x: F.concat_ws(":", x["at"].cast("string"), F.hex(x["v"]))), ",")
    return (nodes.groupBy("archive", F.shiftrightunsigned(at, bits).alias("range"))
            .agg(F.unhex(F.sha2(joined, 256)).alias("digest")))


def merkle_levels(leaves: DataFrame, top_bits: int) -> list[DataFrame]:
    """The tree's levels, from leaf ranges to one root for each archive."""
    levels, bits = [_level(leaves, LEAF_BITS, F.col("offset"), F.col("digest"))], LEAF_BITS
    while bits < top_bits:
        bits += LEVEL_BITS
        levels.append(_level(levels[-1], LEVEL_BITS, F.col("range"), F.col("digest")))
    return levels


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives.

    Both have archive, offset, record_id and record; other columns are ignored. Returns archive,
    offset, record_id and problem: ``changed``, ``missing`` (from the replica) or ``extra`` (only
    there). Equal replicas, and empty ones, give no rows. Rows with a null archive or offset have no
    place in a file and are left out. Exact repeats of a row count once.
    """
    spark = original.sparkSession
    folder = new_work_dir(spark, "fixity")
    sides = []
    for name, records in (("original", original), ("replica", replica)):
        leaves = record_hashes(records.where("archive is not null and offset is not null")).distinct()
        leaves.write.parquet(f"{folder}/{name}")
        sides.append(spark.read.schema(leaves.schema).parquet(f"{folder}/{name}"))
    last = max(side.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for side in sides)
    trees = [merkle_levels(side, int(last).bit_length()) for side in sides]

    suspects = None
    for left, right in zip(*(reversed(tree) for tree in trees), strict=True):
        if suspects is not None:  # only below branches that mismatch
            above = F.shiftrightunsigned("range", LEVEL_BITS)
            left, right = (side.withColumn("above", above).join(
                suspects.withColumnRenamed("range", "above"), ["archive", "above"], "left_semi").drop("above")
                for side in (left, right))
        suspects = (left.join(right.withColumnRenamed("digest", "other"), ["archive", "range"], "full")
                    .where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "range").checkpoint())
    left, right = (side.withColumn("range", F.shiftrightunsigned("offset", LEAF_BITS)).join(
        suspects, ["archive", "range"], "left_semi").drop("range") for side in sides)
    problem = (F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "extra")
               .otherwise("changed"))
    return (left.join(right.select("archive", "offset", F.col("record_id").alias("other_id"),
                                   F.col("digest").alias("other")), ["archive", "offset"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("other")))
            .select("archive", "offset", F.coalesce("record_id", "other_id").alias("record_id"),
                    problem.alias("problem")))
