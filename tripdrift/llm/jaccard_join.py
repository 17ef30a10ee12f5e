"""N-gram Jaccard join: documents whose sets of five-word shingles are three quarters alike.

Equal sets are joined first.  MinHash bands then gather sets that may be alike
into blocks; large ones, which frequent sentences chain together, are split by
the rarest shingles of their sets.  A T-occurrence search runs in each: the shortest inverted
lists of a set's shingles are merged, and sets that occur in them
often enough are looked up in the remaining long lists by binary search
(DivideSkip).  Sets that reach the required overlap are linked.

Two sets that are exactly 0.75 alike meet in no band, and so in no block, with
a chance of 4e-12; for more similar ones it is smaller still.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.graphs import connected_components, sent_if_small, stars
from tripdrift.llm.textblocks import mix, shingle_sets, text_blocks
from tripdrift.tables import read_table

BANDS, ROWS = 48, 3
PART_SHINGLES = 1_500_000  # shingles that one task searches at once
SPLIT_SHINGLES = 100_000  # larger blocks are split by rare shingles first
CHUNK_SHINGLES = 100_000  # of a block that is split, counted at once
ANCHORS = 16
LONG_LIST_COST = 0.01  # what looking up costs against merging

_odd = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_band = mix(np.arange(1001, 1001 + BANDS, dtype=np.uint64))


def set_id(shingles: np.ndarray) -> int:
    """Identity of a set of shingle hashes."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key for each set and band: a hash of the smallest values under three orders of the set's shingles."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = np.concatenate(sets)
    lows = np.array([np.minimum.reduceat(shingles * a, starts) for a in _odd]).reshape(BANDS, ROWS, len(sets))
    keys = mix(lows[:, 0] ^ _band[:, None]) + mix(lows[:, 1]) * np.uint64(3) + mix(lows[:, 2]) * np.uint64(5)
    return mix(keys).view(np.int64).T


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and band ``keys`` of every whole text; null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sets = list(shingle_sets(block))
                held = [s for s in sets if len(s)]
                keys = iter(band_keys(held) if held else ())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(block.first, len(block)), pa.array(map(len, sets), pa.int64()),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "keys"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_id long, keys array<long>")


def shingle_table(documents: DataFrame) -> DataFrame:
    """``set_id`` and the sorted ``shingles`` (64-bit integers) of every text with words."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                sets = [s for s in shingle_sets(block) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["set_id", "shingles"])

    return documents.select(F.col("text").cast("string")).mapInArrow(collect, "set_id long, shingles binary")


def grouped(keyed: DataFrame) -> DataFrame:
    """``set_id`` and ``block`` of every set that shares a ``key`` with another one; sets tied through others share a block."""
    leaders = keyed.groupBy("key").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last")).where("lead < last")
    # A set's leads, one for each key at most, belong together; so only leads need to be connected.
    led = keyed.join(leaders, "key").groupBy("set_id").agg(F.collect_set("lead").alias("leads")).select(
        "set_id", F.array_min("leads").alias("lead"), "leads").checkpoint()
    ties = led.select(F.col("lead").alias("a"), F.explode("leads").alias("b")).where("a <> b").distinct()
    return led.join(connected_components(ties), F.col("lead") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "lead").alias("block")).checkpoint()


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """All 64-bit integers of a column that holds many of them in each value."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def count_shingles(table: pa.Table) -> pa.Table:
    """How many sets of one chunk hold each shingle, dealt by shingle into as many parts as the block has chunks."""
    parts = table["chunks"][0].as_py()
    shingles, n = np.unique(numbers(table["shingles"]), return_counts=True)
    part = shingles % parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(1, parts))
    return pa.table({c: pa.array([table[c][0].as_py()] * parts) for c in ("block", "chunk")} | {
        "part": pa.array(np.arange(parts)),
        "shingles": pa.array([x.tobytes() for x in np.split(shingles[order], cuts)], pa.binary()),
        "n": pa.array([x.tobytes() for x in np.split(n[order], cuts)], pa.binary())})


def add_counts(table: pa.Table) -> pa.Table:
    """The shingles of one part that two sets of the block or more hold, for each chunk that has them, with all chunks' counts."""
    held = [np.frombuffer(x.as_py(), np.int64) for x in table["shingles"]]
    _, same = np.unique(np.concatenate(held), return_inverse=True)
    n = np.bincount(same, numbers(table["n"])).astype(np.int64)[same]
    counts = np.split(n, np.cumsum([len(x) for x in held])[:-1])
    return table.select(["block", "chunk"]).append_column(
        "shingles", pa.array([x[m > 1].tobytes() for x, m in zip(held, counts)], pa.binary())).append_column(
        "n", pa.array([m[m > 1].tobytes() for m in counts], pa.binary()))


def rare_keys(sets: pa.Table, common: pa.Table) -> pa.Table:
    """Keys for the rarest ``common`` shingles of the sets of one chunk.

    Sets that these keys connect within the chunk are tied to the first of them
    by a key of its own, and it alone has the rest, so near copies give few rows.
    """
    ranked = numbers(common["shingles"])
    ranked = ranked[np.lexsort((ranked, numbers(common["n"])))]
    places = np.argsort(ranked)
    shingles = ranked[places]
    owners, rare = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for owner, held in enumerate(np.frombuffer(x.as_py(), np.int64) for x in sets["shingles"]):
        at = np.searchsorted(shingles, held)
        at = places[at[shingles.take(at, mode="clip") == held]] if len(shingles) else at[:0]
        first = max(0, len(at) - math.ceil(len(held) * 3 / 4) + 1)
        rare.append(np.sort(at)[:first])
        owners.append(np.full(len(rare[-1]), owner))
    nodes, leads = stars(np.concatenate(owners), np.concatenate(rare) + len(sets))
    ids = sets["set_id"].to_numpy()
    tied = nodes < len(sets)
    block = mix(np.array([sets["block"][0].as_py()], np.int64).view(np.uint64))
    own = mix(ids[leads[tied]].view(np.uint64) ^ _band[0])
    shared = mix(ranked[nodes[~tied] - len(sets)].view(np.uint64) ^ block)
    return pa.table({"set_id": pa.array(np.concatenate([ids[nodes[tied]], ids[leads[~tied]]])),
                     "key": pa.array(np.concatenate([own, shared]).view(np.int64))})


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``key`` that connect sets of a block through their rarest shingles, of which sets that are 0.75 alike share one.

    Such sets share three quarters of each one's shingles.  So if the shingles
    are put in one order, they share one among the first quarter of each, and
    one more.  Shingles of a single set come first in this order and give no key.
    Blocks are worked on in ``chunks``, and a shingle is counted once for each.
    """
    dealt = sets.select("block", F.pmod(F.xxhash64("set_id"), "chunks").alias("chunk"), "chunks", "set_id", "shingles")
    chunks = dealt.groupBy("block", "chunk")
    counts = chunks.applyInArrow(count_shingles, "block long, chunk long, part long, shingles binary, n binary")
    common = counts.groupBy("block", "part").applyInArrow(add_counts, "block long, chunk long, shingles binary, n binary")
    return chunks.cogroup(common.groupBy("block", "chunk")).applyInArrow(rare_keys, "set_id long, key long")


def split_blocks(sets: DataFrame) -> DataFrame:
    """The sets with large blocks split; sets of those that are like no other one are left out."""
    sizes = sets.groupBy("block").agg(F.sum(F.length("shingles") / 8).alias("held"))
    large = sizes.where(F.col("held") > SPLIT_SHINGLES).select(
        "block", F.ceil(F.col("held") / CHUNK_SHINGLES).alias("chunks")).checkpoint()
    if large.isEmpty():
        return sets
    chained = sets.join(large, "block")
    split = chained.drop("block", "chunks").join(grouped(rare_shingles(chained)), "set_id")
    return sets.join(large, "block", "left_anti").unionByName(split).checkpoint()


class InvertedLists:
    """The sets that hold each shingle, for shingles of two sets or more."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate(sets)
        order = np.lexsort((owners, shingles))
        shingles, self.owners = shingles[order], owners[order]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        lengths = np.diff(np.append(starts, len(shingles)))
        shared = lengths > 1
        self.keys, self.starts, self.ends = shingles[starts[shared]], starts[shared], (starts + lengths)[shared]

    def lists_of(self, shingles: np.ndarray) -> list[np.ndarray]:
        """Lists of the given shingles, shortest first."""
        if not len(self.keys):
            return []
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        at = at[self.keys[at] == shingles]
        at = at[np.argsort(self.ends[at] - self.starts[at], kind="stable")]
        return [self.owners[a:b] for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def similar(index: InvertedLists, query: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sets among the ``wanted`` ones (a mask) that are at least 0.75 alike to the query, by DivideSkip."""
    lists = index.lists_of(query)
    least = math.ceil(0.75 * len(query))  # shared with any set so alike, whatever its size
    if len(lists) < least:
        return np.zeros(0, np.int64)
    n_long = min(least - 1, int(least / (LONG_LIST_COST * math.log2(len(lists[-1])) + 1)))
    short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
    merged = np.concatenate(short)
    found, overlap = np.unique(merged[wanted[merged]], return_counts=True)
    often = overlap >= least - n_long
    found, overlap = found[often], overlap[often]
    for owners in long:
        at = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
        overlap = overlap + (owners[at] == found)
    return found[100 * overlap >= 75 * (len(query) + index.sizes[found] - overlap)]


def link_sets(sets: list[np.ndarray], queries: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect everything which searches for the marked sets would connect.

    If all sets are marked, those in the largest component are not searched
    for: any link between components has an end outside of it, so none is
    missed.  Otherwise that end may be unmarked, and every marked set is
    searched for.
    """
    all_marked = bool(queries.all())
    index, component, links = InvertedLists(sets), np.arange(len(sets)), []
    members = np.ones(len(sets), np.int64)
    waiting = list(np.flatnonzero(queries))
    largest, put_off = 0, []
    while waiting or put_off:
        if not waiting:  # those left out because of a component that others have outgrown
            waiting = [q for q in put_off if component[q] != largest]
            put_off = []
            if not waiting:
                break
        q = waiting.pop()
        if all_marked and component[q] == largest and members[largest] > 1:
            put_off.append(q)
            continue
        for r in similar(index, sets[q], component != component[q]).tolist():
            a, b = component[q], component[r]
            if a != b:
                links.append((q, r))
                component[component == b] = a
                members[a] += members[b]
                members[b] = 0
        largest = int(members.argmax())
    return links


def search(table: pa.Table) -> pa.Table:
    """Links within the sets of one group."""
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    links = link_sets(sets, table["query"].to_numpy())
    ids = table["set_id"].to_numpy()
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                     "b": pa.array([ids[b] for _, b in links], pa.int64())})


def search_blocks(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` within blocks; ``sets`` has ``block``, ``set_id`` and ``shingles``, each set once.

    A block too large for one task is searched in parts.  A few anchors, added
    to all of them, tie the parts' main components together; what then lies
    outside the block's largest component is searched for in every part.
    """
    held = F.length("shingles") / 8
    parts = sets.groupBy("block").agg(F.ceil(F.sum(held) / PART_SHINGLES).alias("parts"))
    dealt = sets.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn("query", F.lit(True))
    large = dealt.where("parts > 1")
    anchors = large.groupBy("block", F.pmod("set_id", F.lit(ANCHORS)).alias("n")).agg(F.min("set_id").alias("set_id"))
    copies = (large.join(anchors, ["block", "set_id"], "left_semi").withColumn("home", F.col("part"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .where("part <> home").drop("home"))
    links = dealt.unionByName(copies).groupBy("block", "part").applyInArrow(search, "a long, b long").checkpoint()
    if large.isEmpty():
        return links

    known = connected_components(links)
    within = large.join(known, F.col("set_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set_id")).drop("node", "query")
    main = within.groupBy("block", "component").count().groupBy("block").agg(
        F.max(F.struct("count", "component")).alias("main")).select("block", F.col("main.component").alias("main"))
    outside = within.join(main, "block").where("component <> main")
    chunks = outside.groupBy("block").agg(F.ceil(F.sum(held) / PART_SHINGLES).alias("chunks"))
    columns = ["block", "part", "chunk", "set_id", "shingles", "query"]
    searched = within.join(chunks, "block").withColumn(
        "chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).withColumn("query", F.lit(False))
    queries = (outside.join(chunks, "block").withColumn("home", F.col("part"))
               .withColumn("chunk", F.pmod(F.xxhash64("set_id", F.lit(1)), "chunks"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
               .withColumn("query", F.lit(True)))
    more = searched.select(columns).unionByName(queries.select(columns)).groupBy("block", "part", "chunk").applyInArrow(
        search, "a long, b long")
    return links.unionByName(more.where("a <> b"))


def jaccard_components(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every document.

    Words are runs without white space, A-Z in lower case.  A text of fewer
    than five words is one shingle; null texts and texts without words have
    none and are linked with nothing.  Rows with the same id each give a row,
    a null id is never the smallest, and other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    signed = signatures(documents).checkpoint()
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    bands = signed.where("set_id IS NOT NULL").select("set_id", F.explode("keys").alias("key"))
    blocks = grouped(bands)

    read = sets.join(blocks, "set_id").select(F.col("first_id").alias("_id")).distinct()
    texts = documents.join(sent_if_small(read), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    links = search_blocks(split_blocks(shingle_table(texts).join(blocks, "set_id").dropDuplicates(["set_id"]).checkpoint()))
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    joined = sets.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "component").select("set_id", "component_id")
    return signed.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near duplicates among all documents."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))
