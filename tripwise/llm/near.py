"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Each distinct shingle set draws minwise tokens: for many hash functions, its
smallest hash.  Similar sets mostly draw the same token.  A tree sends every
set down a path of a few chosen tokens; sets that meet in a node are compared
in full if the node is small, and a crowded node branches on further tokens
until its parts are small.  Independent trees repeat this until hardly a
similar pair can have missed all of them: with 3 tokens at first and 20 trees,
a pair at similarity 0.8 escapes with a chance below one in a million.

Branching tells sets apart poorly if they share a template and are not quite
similar.  So the sets of crowded nodes also meet by rare shingles, those that
few of them hold: similar sets that share any share one among the rarest fifth
of each.  Only sets that the other shingles alone can link go on to branch.

Links are found in two batches of trees; the second only looks at nodes where
different components still meet.  Equal sets are one node of the link graph
from the start, so large groups of copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import smallest_reachable
from tripwise.llm.hashing import RangeHash, byte_values, lower, mix, ranges, text_slices, words
from tripwise.session import stored

SHINGLE_WORDS = 5
#: Percentage of the union that two sets must share.
SIMILAR_PERCENT = 80
TREES, FIRST_TOKENS = 20, 3
#: Trees of the first batch.
FIRST_TREES = 4
#: Most sets that are compared with each other in one node.
NODE_SETS = 1500
#: Branches that a crowded node opens for each set.
BRANCHES = 2
#: Counters, a power of two, that tell rare shingles from frequent ones.
COUNTERS = 1 << 20
_COLUMNS_AT_ONCE = 4096
_TOKEN_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, TREES * FIRST_TOKENS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as sorted hashes end to end, and their offsets.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    data = lower(data)
    starts, ends, first = words(data, offsets)
    span_hash = RangeHash(RangeHash(byte_values(data))(starts, ends))
    n_words = np.diff(first)
    count = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begin = ranges(first[:-1], count)
    text = np.repeat(np.arange(len(count)), count)
    shingles = span_hash(begin, begin + np.minimum(size, n_words)[text])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    fresh = np.ones(len(text), dtype=bool)
    fresh[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.append(0, np.cumsum(np.bincount(text[fresh], minlength=len(count))))


def _per_set(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A reduction over each set; 0 for empty ones."""
    full = np.diff(bounds) > 0
    out = np.zeros(len(full), dtype=np.uint64)
    if full.any():
        out[full] = ufunc.reduceat(values, bounds[:-1][full])
    return out


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _per_set(np.add, mix(shingles), bounds).view(np.int64)


def _sketch(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                shingles, bounds = shingle_sets(data, offsets, size)
                drawn = np.stack([_per_set(np.minimum, shingles * seed, bounds) for seed in _TOKEN_SEEDS], axis=1)
                tokens = pa.FixedSizeListArray.from_arrays(pa.array((drawn >> np.uint64(32)).astype(np.uint32).view(np.int32).reshape(-1)), len(_TOKEN_SEEDS))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(_set_keys(shingles, bounds)), pa.array(np.diff(bounds)), tokens.cast(pa.list_(pa.int32()))], names=["doc_id", "set_key", "n_shingles", "tokens"])

    return scan


def _full_sets(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                shingles, bounds = shingle_sets(data, offsets, size)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(bounds * 8), pa.py_buffer(shingles)])
                found = pa.RecordBatch.from_arrays([rows.column("set_key"), packed.cast(pa.binary())], names=["set_key", "shingles"])
                yield found.filter(pa.array(_set_keys(shingles, bounds) == np.asarray(rows.column("set_key"))))

    return scan


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _holders(sets: DataFrame) -> np.ndarray:
    """For each bucket of shingles, how often the sets hold one: no shingle has more holders than that."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("shingles"):
                np.add.at(held, _buckets(np.frombuffer(packed.as_buffer(), dtype=np.uint64)), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "held"])

    found = sets.select("shingles").mapInArrow(count, "bucket long, held long").groupBy("bucket").agg(F.sum("held").alias("held")).filter("held > 1").toArrow()
    holders = np.ones(COUNTERS, dtype=np.uint32)
    holders[found["bucket"].to_numpy()] = found["held"].to_numpy()
    return holders


def _profile(holders: np.ndarray, percent: int, most: int):
    """Each set's rare shingles by which it can meet a similar one, and the largest set that the others can link it to.

    Of two similar sets, sorted alike, the first common shingle lies so far in
    front that the rest of either can still hold all that they must share.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, size, reach = [], [], []
            for packed in batch.column("shingles"):
                shingles = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                held = holders[_buckets(shingles)]
                front = np.lexsort((shingles, held))[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
                rare.append(shingles[front[(held[front] > 1) & (held[front] <= most)]].view(np.int64))
                size.append(len(shingles))
                reach.append(int((held > most).sum()) * (100 + percent) // percent - len(shingles))
            yield pa.RecordBatch.from_arrays([batch.column("set_key"), pa.array(rare, pa.list_(pa.int64())), pa.array(size, pa.int64()), pa.array(reach, pa.int64())], names=["set_key", "rare", "n_shingles", "reach"])

    return scan


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets, the first one that it reaches over links between them."""
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    row, column = row[uses[column] > 1], column[uses[column] > 1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    if len(column):
        column = np.unique(column, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for at in range(0, int(column[-1]) + 1, _COLUMNS_AT_ONCE):
            part = slice(*np.searchsorted(column, (at, at + _COLUMNS_AT_ONCE)))
            holds = np.zeros((len(sets), min(_COLUMNS_AT_ONCE, int(column[-1]) + 1 - at)), dtype=np.float32)
            holds[row[part], column[part] - at] = 1
            common += holds @ holds.T
    both = common.astype(np.int64)
    link = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        nearer = np.where(link, label[None, :], len(sets)).min(axis=1)
        if (nearer == label).all():
            return label
        label = nearer


def _compare(percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                # in order of their keys, so that sets which meet in several trees get the same link
                members = members.values.take(pa.array(np.argsort(members.values.field(0).to_numpy())))
                keys = members.field(0).to_numpy()
                label = linked([np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in members.field(1)], percent)
                tied = label != np.arange(len(label))
                a.append(keys[tied])
                b.append(keys[label[tied]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return scan


def _meeting(members: DataFrame) -> DataFrame:
    """The members of nodes in which different components meet, with the node's size and, as its hub, its smallest component."""
    nodes = members.groupBy("node").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return members.join(nodes.select("node", "size", F.col("low").alias("hub")), "node")


def compared_at_once(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes in which the sets around a hub are all compared once, and the hubs for which this is less work.

    Sets that share a template meet again in tree after tree.  The nodes of
    one hub are replaced by a single one, or by one for each two blocks of its
    sets if they are many, provided that fewer rows move than before.  Each
    pair that met still meets, and no set lies in more nodes than there are trees.
    """
    around = found.groupBy("hub", "set_key").agg(F.count("*").alias("uses")).groupBy("hub").agg(F.count("*").alias("sets"), F.sum("uses").alias("uses"))
    # blocks by hash differ in size, so two of them are planned to fill nine tenths of a node
    blocks = F.when(F.col("sets") <= NODE_SETS, 1).otherwise(F.ceil(F.col("sets") * 2 / (0.9 * NODE_SETS))).cast("long")
    hubs = stored(around.withColumn("blocks", blocks).filter(F.col("sets") * F.greatest(F.col("blocks") - 1, F.lit(1)) < F.col("uses")).select("hub", "blocks"), "hubs")
    members = found.select("hub", "set_key").distinct().join(hubs, "hub").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: (F.col("blocks") == 1) | (other != F.col("block")))
    pairs = members.withColumn("other", F.explode(others))
    return pairs.select(F.xxhash64("hub", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "set_key"), hubs


def _within_reach(members: DataFrame) -> DataFrame:
    """The members of crowded nodes that frequent shingles alone can link to another one."""
    bounds = members.groupBy("node").agg(F.min("n_shingles").alias("least"), F.max("reach").alias("most"))
    return members.join(bounds, "node").filter("least <= reach AND n_shingles <= most").drop("least", "most")


def rare_nodes(profiles: DataFrame, known: DataFrame) -> DataFrame:
    """``node`` and ``set_key`` where sets of different components meet by a rare shingle; of nodes with the same members, one."""
    members = profiles.join(known, "set_key", "left").select(F.explode("rare").alias("node"), "set_key", F.coalesce("component", "set_key").alias("component"))
    members = stored(members, "rare-shingles")
    nodes = members.groupBy("node").agg(F.count("*").alias("size"), F.bit_xor("set_key").alias("mark"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return members.join(nodes.groupBy("size", "mark").agg(F.min("node").alias("node")), "node").select("node", "set_key")


def first_nodes(sketches: DataFrame) -> DataFrame:
    """Where the sets meet after the first tokens of each tree: ``tree``, ``node``, ``set_key``, ``component``, ``size`` and ``hub``.

    The tokens themselves stay behind; only crowded nodes need them again.
    """
    path = lambda tree: F.xxhash64(F.lit(tree), *(F.col("tokens")[tree * FIRST_TOKENS + k] for k in range(FIRST_TOKENS)))
    paths = sketches.select("set_key", F.col("set_key").alias("component"), F.posexplode(F.array(*map(path, range(TREES)))).alias("tree", "node"))
    return stored(_meeting(paths), "tree-nodes")


def small_nodes(found: DataFrame, profiles: DataFrame) -> DataFrame:
    """``node`` and ``set_key`` with nodes of about ``NODE_SETS`` at most: crowded nodes branch until their parts are small.

    Sets that keep meeting around one hub are compared at once instead.
    Sets leave a crowded node if only rare shingles could link them there.
    Each node draws its own further tokens, so that trees fail independently.
    If sets agree in all their tokens, they are dealt into parts that share
    the node's first set, to which such sets are certainly similar.
    """
    at_once, hubs = compared_at_once(found)
    found = found.join(hubs, "hub", "left_anti")
    uncrowded = lambda nodes: nodes.filter(F.col("size") <= NODE_SETS).select("node", "set_key")
    small, crowded, depth = at_once.union(uncrowded(found)), found.filter(F.col("size") > NODE_SETS), 0
    if not crowded.isEmpty():
        reaching = _within_reach(crowded.drop("size", "hub").join(profiles.drop("rare"), "set_key"))
        found = stored(_meeting(reaching), "tree-nodes")
        small, crowded = small.union(uncrowded(found)), found.filter(F.col("size") > NODE_SETS)
    while not crowded.isEmpty():
        if depth == len(_TOKEN_SEEDS):
            first = crowded.groupBy("node").agg(F.min("set_key").alias("first"))
            parts = crowded.join(first, "node").withColumn("parts", F.ceil(F.col("size") * 2 / NODE_SETS))
            part = F.when(F.col("set_key") == F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("set_key"), F.col("parts"))))
            dealt = parts.withColumn("part", F.explode(part)).withColumn("node", F.xxhash64("node", "part"))
            return small.union(dealt.select("node", "set_key"))
        choice = lambda branch: F.xxhash64("node", F.lit(branch), F.element_at("tokens", (F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(len(_TOKEN_SEEDS))) + 1).cast("int")))
        deeper = crowded.drop("size", "hub").withColumn("node", F.explode(F.array(*map(choice, range(BRANCHES if depth < 8 else 1)))))
        found = stored(_meeting(_within_reach(deeper)), "tree-nodes")
        small, crowded, depth = small.union(uncrowded(found)), found.filter(F.col("size") > NODE_SETS), depth + 1
    return small


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included)
    and ``kept`` (whether that is its own).  Two sets are linked if their
    intersection is at least ``similar_percent`` of their union; every link
    is confirmed on full sets.  Letters A-Z count as lower case.  Null texts
    and those without words are linked with nothing, as are sets that only
    documents without an id hold.  Rows that repeat an id and a text share a
    result.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInArrow(_sketch(shingle_words), "doc_id long, set_key long, n_shingles long, tokens array<int>"), "shingle-sketches")
    distinct = stored(sketches.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min_by("tokens", "doc_id").alias("tokens")), "shingle-sets")

    nodes = first_nodes(distinct)
    wanted = distinct.join(nodes.select("set_key").distinct(), "set_key").select("set_key", F.col("first_id").alias("doc_id"))
    sets = texts.join(wanted, "doc_id").mapInArrow(_full_sets(shingle_words), "set_key long, shingles binary")
    if not sketches.groupBy("doc_id").count().filter("count > 1").isEmpty():
        sets = sets.dropDuplicates(["set_key"])  # rows that repeat an id bring their set along each time
    sets = stored(sets, "full-sets")

    crowded = nodes.filter(F.col("size") > NODE_SETS).select("set_key").distinct()
    profiles = None
    if not crowded.isEmpty():
        held = sets.join(crowded, "set_key").dropDuplicates(["set_key"])
        profiles = stored(held.mapInArrow(_profile(_holders(held), similar_percent, NODE_SETS), "set_key long, rare array<long>, n_shingles long, reach long").join(distinct.select("set_key", "tokens"), "set_key"), "set-profiles")

    def links(nodes: DataFrame) -> DataFrame:
        members = nodes.select("node", "set_key").join(sets, "set_key")
        together = members.groupBy("node").agg(F.collect_list(F.struct("set_key", "shingles")).alias("members"))
        return stored(together.mapInArrow(_compare(similar_percent), "a long, b long"), "set-links")

    first = links(small_nodes(nodes.filter(F.col("tree") < FIRST_TREES), profiles))
    known = smallest_reachable(first).withColumnRenamed("node", "set_key")
    later = nodes.filter(F.col("tree") >= FIRST_TREES).drop("component", "size", "hub").join(known, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    meeting = small_nodes(stored(_meeting(later), "tree-nodes"), profiles)
    second = links(meeting if profiles is None else meeting.union(rare_nodes(profiles, known)))
    groups = smallest_reachable(known.select(F.col("set_key").alias("a"), F.col("component").alias("b")).union(second)).withColumnRenamed("node", "set_key")

    member = distinct.select("set_key", "first_id").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = sketches.select("doc_id", "set_key", "n_shingles").join(member.join(smallest, "component").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies, judged on pairs of words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=2)
