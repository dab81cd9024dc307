"""Place documents on shards by descending a weighted tree of regions, racks and shards.

At every level each child draws an exponential waiting time from a hash of the
document and its own name, scaled by its weight, and the shortest wait wins.
A draw depends on nothing but that child, so when weights change, documents
move only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.session import stored

SHARDS = 40
#: Racks of each planned region, and shards of each rack.
RACKS, RACK_SHARDS = 2, 5
#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 1024

#: region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, added: int = 0) -> Tree:
    """Shards of equal weight in regions of ten; those beyond the last full ten are regions of their own.

    So is each shard ``added`` later, however many there are: it takes
    documents only into itself.  Another number of planned ``shards`` may
    group them anew, which moves documents between them.
    """
    region = RACKS * RACK_SHARDS
    full = shards - shards % region
    tree = {f"region{r}": {f"rack{k}": {r * region + k * RACK_SHARDS + s: 1.0 for s in range(RACK_SHARDS)} for k in range(RACKS)} for r in range(full // region)}
    return tree | {f"single{s}": {"rack0": {s: 1.0}} for s in range(full, shards + added)}


def _children(tree: Tree) -> Column:
    """The tree as a literal map from a node's name to its children's names and weights."""
    nodes: dict[str, dict[str, float]] = {"": {}}
    for region, racks in tree.items():
        nodes[""][region] = sum(sum(rack.values()) for rack in racks.values())
        nodes[region] = {f"{region}/{rack}": sum(shards.values()) for rack, shards in racks.items()}
        for rack, shards in racks.items():
            nodes[f"{region}/{rack}"] = {str(shard): weight for shard, weight in shards.items()}
    child = lambda name, weight: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
    return F.create_map(*(x for name, below in nodes.items() for x in (F.lit(name), F.array(*(child(*c) for c in below.items() if c[1] > 0)))))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key falls on."""
    children, node = _children(tree), F.lit("")
    for _ in ("region", "rack", "shard"):

        def wait(child: Column) -> Column:
            share = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / F.lit(float(1 << 53))
            return F.struct((-F.log(share) / child["weight"]).alias("wait"), child["name"].alias("name"))

        node = F.array_min(F.transform(F.element_at(children, node), wait))["name"]
    return node.cast("int")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Shard and slot of each document.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes and 16
    more), ``text_crc32``, ``shard``, ``slot`` (without gaps from 0 in each
    shard) and ``grown_shard``, the shard under a second tree, if given.
    Only the id decides, so null ids share a shard and repeated rows get
    slots of their own; null texts count as empty; other columns are ignored.
    """
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    placed = stored(
        docs.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
        .withColumn("shard", shard_of(F.col("doc_id"), tree))
        .withColumn("grown_shard", shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS))),
        "placed-documents",
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).withColumn("base", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("within", within).join(parts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within") - 1).alias("slot"), "grown_shard")


def sharded_documents(spark, sf_dir: str) -> DataFrame:
    """All documents on 40 shards, and where they would lie with one shard more."""
    placed = place_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), even_tree(SHARDS), even_tree(SHARDS, added=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
