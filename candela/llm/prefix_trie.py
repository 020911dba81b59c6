"""The trie of shared conversation beginnings, from vertical bitmaps.

Conversations that begin alike can share the work on their beginning. A node of the trie is a distinct
sequence of first turns; its members are the conversations that start with it.

Conversations are dealt into shards. A shard indexes (position, turn) to the set of conversations with
that turn there, as the bits of one integer. From the root, whose set is the whole shard, a node's
children are the intersections of its set with the next position's sets; counting bits gives its
numbers. Shards that hold the same node add up their numbers, so however many conversations begin
alike, at most one row a shard meets.

What a node's subtree holds needs no walk through the merged trie. Each node is told by its smallest
member and its depth, so a first pass notes for each conversation from which depth on it is the
smallest. With that the numbers of a subtree are sums over the members, which shards can count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import ship_package, stored_copy

#: At most so many conversations' bits make up one set, and at most so many turns, or one
#: conversation, make up a shard.
SHARD, SHARD_TURNS = 4096, 50_000

ROOT = hashlib.md5(b"").digest()


def _bits(members: int) -> Iterator[int]:
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


class Shard:
    """The index of one shard. ``turns`` has each conversation's (digest, bytes) by position."""

    def __init__(self, turns: list[list[tuple[bytes, int]]]):
        self.turns = turns
        self.all = (1 << len(turns)) - 1
        self.postings: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns), default=0))]
        self.ends: dict[int, int] = {}
        for i, own in enumerate(turns):
            bit = 1 << i
            self.ends[len(own)] = self.ends.get(len(own), 0) | bit
            for position, (turn, _) in enumerate(own):
                posting = self.postings[position]
                posting[turn] = posting.get(turn, 0) | bit

    def nodes(self) -> Iterator[tuple[bytes, bytes | None, int, int, int]]:
        """(key, parent's key, depth, members, members that end here), depth first, parents first."""
        stack: list[tuple[bytes, bytes | None, int, int]] = [(ROOT, None, 0, self.all)] if self.turns else []
        while stack:
            key, parent, depth, members = stack.pop()
            ending = members & self.ends.get(depth, 0)
            yield key, parent, depth, members, ending
            rest = members ^ ending
            while rest:
                turn = self.turns[(rest & -rest).bit_length() - 1][depth][0]
                child = rest & self.postings[depth][turn]
                rest ^= child
                stack.append((hashlib.md5(key + turn).digest(), key, depth + 1, child))


_FIRST = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                    ("leaf", pa.bool_())])


def _shards(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, Shard]]:
    for batch in batches:
        lengths, start, turns = pc.list_value_length(batch.column("turns")).to_pylist(), 0, 0
        for end, length in enumerate([*lengths, 0], 1):
            turns += length
            if end > len(lengths) or end - start == size or turns + (lengths[end:end + 1] or [0])[0] > SHARD_TURNS:
                part = batch.slice(start, end - start)
                if part.num_rows:
                    yield part, Shard([[(t["digest"], t["size"]) for t in own] for own in part.column("turns").to_pylist()])
                start, turns = end, 0


def _distinct_nodes(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every node of a shard, with its smallest member and whether none of its members goes on."""
    for part, shard in _shards(batches, size):
        ids = part.column("conv_id").to_pylist()
        rows: list[tuple] = []
        for key, parent, depth, members, ending in shard.nodes():
            rows.append((key, parent, depth, min(ids[i] for i in _bits(members)), members == ending))
            if len(rows) == 10_000:
                yield _batch(rows, _FIRST)
                rows = []
        yield _batch(rows, _FIRST)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_COUNTED = pa.schema([("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                      *((name, pa.int64()) for name in _SUMS), ("ends", pa.string())])


def _counted_nodes(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every node of a shard with its share of the node's numbers, and the members that end there.

    A member ``leads`` from the depth on from which it is the smallest of its node. A node has a child
    for each member that leads the next depth's node, and a leaf for each that leads one. A turn is
    saved for each member that doesn't lead the node it ends in.
    """
    for part, shard in _shards(batches, size):
        ids, leads, leaf, above = (part.column(c).to_pylist() for c in ("conv_id", "leads", "leaf", "above"))
        leading: dict[int, int] = {}  # depth to the members that lead from it on
        for i, depth in enumerate(leads):
            leading[depth] = leading.get(depth, 0) | 1 << i
        led = [leading.get(0, 0)]
        for depth in range(1, len(shard.postings) + 2):
            led.append(led[-1] | leading.get(depth, 0))
        leaves = sum(1 << i for i, is_leaf in enumerate(leaf) if is_leaf)
        nodes = list(shard.nodes())
        saved = {}
        for key, parent, depth, members, _ in reversed(nodes):  # children before their parents
            if depth:
                text = shard.turns[(members & -members).bit_length() - 1][depth - 1][1]
                saved[key] = saved.get(key, 0) + text * (members & ~led[depth]).bit_count()
                saved[parent] = saved.get(parent, 0) + saved[key]
        rows: list[tuple] = []
        for key, _, depth, members, ending in nodes:
            first = (members & -members).bit_length() - 1  # a shard is in the order of its ids
            rows.append((key, depth, ids[first], above[first] if leads[first] == depth else ids[first],
                         members.bit_count(), (members & ~ending & led[depth + 1]).bit_count(),
                         (members & leaves).bit_count(), saved.get(key, 0), ",".join(str(ids[i]) for i in _bits(ending))))
            if len(rows) == 10_000:
                yield _batch(rows, _COUNTED)
                rows = []
        yield _batch(rows, _COUNTED)


_MERGED = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                     *((name, pa.int64()) for name in _SUMS), ("ends_sha256", pa.string())])


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each node, which follow each other in the order of their smallest member.

    The lists of ends go into the digest one by one, so none is ever put together.
    """
    last, sums, digest, some = None, [], None, False
    for batch in batches:
        done: list[tuple] = []
        for key, depth, conv, parent, *counts, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                if last is not None:
                    done.append((*head, *sums, digest.hexdigest()))
                last, head, sums, digest, some = key, (conv, depth, parent if depth else None), [0] * len(_SUMS), hashlib.sha256(), False
            sums = [a + b for a, b in zip(sums, counts)]
            if ends:
                digest.update(f"{',' if some else ''}{ends}".encode())
                some = True
        yield _batch(done, _MERGED)
    if last is not None:
        yield _batch([(*head, *sums, digest.hexdigest())], _MERGED)


def prefix_trie(conversations: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each node of the trie.

    ``conversations`` has conv_id, unique and not null, and turns, an array of (role, text) in order;
    other columns are ignored. Null roles and texts are empty, and null turns are none. Returns

    - ``conv_id`` and ``depth``: the smallest member and the number of turns, which name the node;
      ``parent_conv_id``: the smallest member of the node above, null for the root;
    - ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in the subtree;
    - ``saved_tokens``: bytes of text that the subtree's nodes hold once instead of once a member;
    - ``ends_sha256``: digest of the members without further turns, ascending and joined by commas.

    An empty table has no root and gives no rows. ``shard`` bounds the conversations of a shard and
    changes no result.
    """
    ship_package(conversations.sparkSession)
    turn = lambda t: F.struct(
        F.unhex(F.md5(F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\0"), F.coalesce(t["text"], F.lit(""))).cast("binary"))).alias("digest"),
        F.octet_length(F.coalesce(t["text"], F.lit(""))).cast("long").alias("size"))
    kept = stored_copy(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.transform("turns", turn), F.array().cast("array<struct<digest: binary, size: long>>")).alias("turns")), "trie-turns")

    found = kept.mapInArrow(lambda batches: _distinct_nodes(batches, shard), "key binary, parent binary, depth long, conv_id long, leaf boolean")
    nodes = stored_copy(found.groupBy("key").agg(
        F.any_value("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("leaf").alias("leaf")), "trie-nodes")
    leaders = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("leads"), F.max("leaf").alias("leaf"), F.min_by("parent", "depth").alias("parent"))
    leaders = leaders.join(nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")), "parent", "left")

    known = kept.join(leaders.drop("parent"), "conv_id", "left").select(
        "conv_id", "turns", F.coalesce("leads", F.size("turns") + 1).cast("long").alias("leads"),
        F.coalesce("leaf", F.lit(False)).alias("leaf"), "above")
    counted = known.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(
        lambda batches: _counted_nodes(batches, shard), "key binary, depth long, conv_id long, parent_conv_id long, "
                        + "".join(f"{name} long, " for name in _SUMS) + "ends string")
    return counted.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _merge, "conv_id long, depth long, parent_conv_id long, "
                + "".join(f"{name} long, " for name in _SUMS) + "ends_sha256 string")
