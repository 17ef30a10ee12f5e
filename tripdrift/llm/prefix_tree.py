"""The tree of shared conversation beginnings, from adaptive radix trees built in parallel.

Conversations that start alike can share the work on their common beginning.
Every turn gets an id of fixed width (a digest of its role and text, most
significant byte first), so a conversation is a string of bytes.  Each task puts
the strings it holds into radix trees: runs without a fork are kept as one
compressed path, and a node's table of children grows from a short list to one
place for each byte value.  A path only counts as a node of the result where a
turn ends.  The nodes of all trees are then merged by their path's hash.

No conversation has to fit in a task.  Turns are sorted across tasks, every task
says how far its last conversation has come, and the next one goes on from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.tables import read_table

ID_BYTES = 16
ROOT = (1).to_bytes(ID_BYTES, "big")
TREE_TURNS = 50_000  # turns in one radix tree of a task
PIECE_TURNS = 500  # longer conversations are inserted in pieces
SHORT_LIST = 48  # children of a node before it gets a place for every byte value
DIGEST_BYTES = 1 << 20  # ids of a node's conversations joined to one text

_PRIME = (1 << 127) - 1
_BASE = 0x5DEECE66D1CE4E5B9BF58476D1CE4E5F


class Node:
    """A fork or an end in a radix tree, with the bytes that lead to it from the fork above."""

    __slots__ = ("path", "bytes", "children", "members", "smallest", "sample")

    def __init__(self, path: bytes, members: int, smallest: int, sample: int):
        self.path, self.members, self.smallest, self.sample = path, members, smallest, sample
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        at = self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        if self.bytes is not None and (at := self.bytes.find(byte)) >= 0:
            self.children[at] = node
        elif self.bytes is not None and len(self.bytes) < SHORT_LIST:
            self.bytes.append(byte)
            self.children.append(node)
        else:
            if self.bytes is not None:
                table: list[Node | None] = [None] * 256
                for known, child in zip(self.bytes, self.children):
                    table[known] = child
                self.bytes, self.children = None, table
            self.children[byte] = node


class RadixTree:
    """Strings of bytes with how many of them, and the smallest owner, pass through every node."""

    def __init__(self):
        self.root = Node(b"", 0, 0, 0)

    def insert(self, key: bytes, owner: int, sample: int) -> None:
        """Add a string; ``sample`` tells later where one string of a node came from."""
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                node.put(key[at], Node(key[at:], 1, owner, sample))
                return
            if not key.startswith(child.path, at):
                shared = next((n for n, (a, b) in enumerate(zip(child.path, key[at:])) if a != b), len(key) - at)
                fork = Node(child.path[:shared], child.members, child.smallest, child.sample)
                child.path = child.path[shared:]
                fork.put(child.path[0], child)
                node.put(fork.path[0], fork)
                child = fork
            child.members += 1
            child.smallest = min(child.smallest, owner)
            node, at = child, at + len(child.path)

    def aligned(self, width: int) -> Iterator[tuple[int, Node]]:
        """Every whole multiple of ``width`` bytes reached, with the node whose strings pass there."""
        waiting = [(self.root, 0)]
        while waiting:
            node, above = waiting.pop()
            end = above + len(node.path)
            for n in range(above // width + 1, end // width + 1):
                yield n, node
            waiting += [(child, end) for child in node.children if child is not None]


class Progress(NamedTuple):
    """How far a conversation has come: turns, words and a hash of all turns so far."""

    turns: int = 0
    words: int = 0
    path: int = 0

    def add(self, turn_id: bytes, words: int) -> Progress:
        return Progress(self.turns + 1, self.words + words, (self.path * _BASE + int.from_bytes(turn_id, "big")) % _PRIME)

    def then(self, later: Progress) -> Progress:
        """The state after ``later``, which was counted from nothing."""
        return Progress(self.turns + later.turns, self.words + later.words,
                        (self.path * pow(_BASE, later.turns, _PRIME) + later.path) % _PRIME)


class Seams(NamedTuple):
    """Conversations that sorted turns split over tasks; ``starts`` has what each task's first one has behind it."""

    starts: dict[int, tuple[int, Progress]]
    unfinished: set[tuple[int, int]]  # task and conversation that goes on in a later task


def in_order(turns: DataFrame, *order: str) -> tuple[DataFrame, Seams]:
    """Sort turns (``conv_id``, ``id``, ``words``) by conversation and ``order``; a long conversation spreads over tasks."""
    rows = (turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
            .select("conv_id", "id", "words", F.spark_partition_id().alias("part")).checkpoint())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = part = None
        done = Progress()
        for batch in batches:
            for conv_id, turn_id, words, part in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != last:
                    first, last, done = conv_id if last is None else first, conv_id, Progress()
                done = done.add(turn_id, words)
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(part=part, first=first, last=last, turns=done.turns, words=done.words,
                                                   path=done.path.to_bytes(ID_BYTES, "big"))])

    parts = rows.mapInArrow(measure, "part long, first long, last long, turns long, words long, path binary")
    starts, unfinished, before = {}, set(), None
    for part, first, last, turns_, words, path in sorted(map(tuple, parts.collect())):  # one row for each task
        done = Progress(turns_, words, int.from_bytes(path, "big"))
        if before and before[1] == first:
            starts[part] = first, before[2]
            unfinished.add(before[:2])
            done = before[2].then(done) if first == last else done
        before = part, last, done
    return rows, Seams(starts, unfinished)


class Step(NamedTuple):
    """One turn of a conversation in its place: ``depth`` from 1, and the words up to the turn before."""

    conv_id: int
    depth: int
    id: bytes
    words: int
    words_before: int
    parent: bytes
    node: bytes
    last: bool


def steps(batches: Iterator[pa.RecordBatch], seams: Seams) -> Iterator[Step]:
    """All turns of a task, each with its place in its conversation and the hashes of the ways to it."""
    waiting, done = None, Progress()
    for batch in batches:
        for conv_id, turn_id, words, part in zip(*(column.to_pylist() for column in batch.columns)):
            if waiting is None or waiting.conv_id != conv_id:
                if waiting:
                    yield waiting._replace(last=True)
                start = seams.starts.get(part) if waiting is None else None
                done = start[1] if start else Progress()
            elif waiting:
                yield waiting
            before, done = done, done.add(turn_id, words)
            waiting = Step(conv_id, done.turns, turn_id, words, before.words, before.path.to_bytes(ID_BYTES, "big"),
                           done.path.to_bytes(ID_BYTES, "big"), False)
    if waiting:
        yield waiting._replace(last=(part, waiting.conv_id) not in seams.unfinished)


def _batches(rows: Iterator[tuple], names: list[str], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*held)], names)


def _tree_nodes(taken: Iterator[Step]) -> Iterator[tuple]:
    """Nodes of the radix trees over a task's turns: node, parent, depth, words before, words, smallest owner, members."""
    tree, held, key = RadixTree(), [], b""

    def grown() -> Iterator[tuple]:
        for place, node in tree.aligned(ID_BYTES):
            if place > 1:
                step = held[node.sample + place - 2]
                yield step.node, step.parent, step.depth, step.words_before, step.words, node.smallest, node.members

    begin = 0
    for step in taken:
        if held and (held[-1].conv_id != step.conv_id or len(held) - begin >= PIECE_TURNS):
            tree.insert(key, held[-1].conv_id, begin)
            begin = len(held)
            if begin >= TREE_TURNS:
                yield from grown()
                tree, held, begin = RadixTree(), [], 0
        if begin == len(held):
            key = step.parent  # a piece hangs below the node that its conversation has come to
        held.append(step)
        key += step.id
    if held:
        tree.insert(key, held[-1].conv_id, begin)
        yield from grown()


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined to texts of a megabyte in many tasks; what reads a node's texts
    in order holds one of them at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            node, first, size, ids = None, 0, 0, []
            for batch in batches:
                for found, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                    if found != node or size > DIGEST_BYTES:
                        if ids:
                            yield node, first, ",".join(ids)
                        node, first, size, ids = found, conv_id, 0, []
                    ids.append(str(conv_id))
                    size += len(ids[-1]) + 1
            if ids:
                yield node, first, ",".join(ids)
        yield from _batches(texts(), ["node", "first", "ids"], 64)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            node, state = None, hashlib.sha256()
            for batch in batches:
                for found, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                    if found == node:
                        state.update(b",")
                    else:
                        if node is not None:
                            yield node, state.hexdigest()
                        node, state = found, hashlib.sha256()
                    state.update(ids.encode())
            if node is not None:
                yield node, state.hexdigest()
        yield from _batches(digests(), ["node", "ends_sha256"])

    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(join, "node binary, first long, ids string"))
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations, one row each.

    ``turns`` has ``conv_id``, ``position``, ``id`` (16 bytes) and ``words``;
    position 0 with the id ``ROOT`` stands for the start that all conversations
    share, so that one without turns counts too.  Returned are ``conv_id``, the
    smallest conversation with this beginning; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the beginnings
    below it (itself included) that none continues; ``saved_tokens``, the words
    that need not be read again at or below it when all copies share them; and
    ``ends_sha256``, a digest of the conversations that end here.  Without
    conversations there are no rows.
    """
    ordered, seams = in_order(turns, "position")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_tree_nodes(steps(batches, seams)),
                            ["node", "parent", "depth", "words_before", "words", "conv_id", "members"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((s.conv_id, s.node, s.words_before, s.words, s.last) for s in steps(batches, seams)),
                            ["conv_id", "node", "words_before", "words", "last"])

    nodes = (ordered.mapInArrow(grow, "node binary, parent binary, depth long, words_before long, words long, "
                                            "conv_id long, members long")
             .groupBy("node", "parent", "depth", "words_before", "words")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs")).checkpoint())
    ways = ordered.mapInArrow(follow, "conv_id long, node binary, words_before long, words long, last boolean")
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).checkpoint()

    # A conversation owns the nodes where it is the smallest: the last ones on its way.
    # Up to there, its words repeat another conversation's.
    own = nodes.groupBy("conv_id").agg(F.min("words_before").alias("own_from"),
                                       F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    ends = ways.where("last")
    shares = ends.join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("own_from", F.col("words_before") + F.col("words")).alias("repeated"),
        F.coalesce("leaf", F.lit(0)).alias("leaf")).checkpoint()
    below = ways.join(shares, "conv_id").groupBy("node").agg(
        F.sum(F.greatest(F.lit(0), F.col("repeated") - F.col("words_before"))).alias("saved_tokens"),
        F.sum("leaf").alias("n_leaves"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(below, "node").join(_digests(ends), "node", "left").select(
        "conv_id", (F.col("depth") - 1).alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def branched_turns(conversations: DataFrame) -> DataFrame:
    """Turns of all conversations as branches of the first one in each block of twenty ids.

    A conversation takes over the first turns of its block's first one, up to
    three by a checksum of its id, in place of as many of its own.  Turns follow
    ``turn``, null first, and equal ones their content; a null role or text is
    empty; rows without ``conv_id`` are left out; repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("id"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"), F.monotonically_increasing_id().alias("row"))
    ordered, seams = in_order(turns, "turn", "id", "row")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((s.conv_id, s.depth, s.id, s.words) for s in steps(batches, seams)),
                            ["conv_id", "position", "id", "words"])

    placed = ordered.mapInArrow(place, "conv_id long, position long, id binary, words long")
    taken = F.crc32(F.col("conv_id").cast("string")) % 4
    own = placed.where(F.col("position") > taken)
    conv_ids = turns.select("conv_id").distinct()
    opening = placed.where("conv_id % 20 = 0 AND position <= 3").withColumnRenamed("conv_id", "base")
    borrowed = conv_ids.withColumn("base", F.expr("conv_id - conv_id % 20")).join(opening, "base").where(F.col("position") <= taken)
    roots = conv_ids.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(ROOT).alias("id"), F.lit(0).cast("long").alias("words"))
    return own.unionByName(borrowed.drop("base")).unionByName(roots)


def conversation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of shared beginnings of the ``conversations`` table, branched within blocks of twenty."""
    return prefix_tree(branched_turns(read_table(spark, tables_dir, "conversations")))
