"""Placement of rows on shards by a hierarchical weighted hash tree.

A topology has regions, regions have racks, and racks have weighted shards.  A
row descends the tree: at each level every child makes a draw from the row's
key, scaled by the weight below that child, and the best draw wins.  Draws of
different children are independent, so when a weight changes, rows move only
into or out of the subtree that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsentinel.llm.numbering import number_rows
from docsentinel.sources.tables import read_table


@dataclass(frozen=True)
class Topology:
    """``regions[i][j]`` maps the shards of rack j in region i to their weights."""

    regions: tuple[tuple[dict[int, float], ...], ...]

    def __post_init__(self):
        shards = [s for racks in self.regions for rack in racks for s in rack]
        weights = [w for racks in self.regions for rack in racks for w in rack.values()]
        if not shards or len(set(shards)) != len(shards):
            raise ValueError("a topology needs shards, each named once")
        if min(weights) <= 0:
            raise ValueError("shard weights must be positive")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> Topology:
        """Equal weights, shards numbered from 0 in tree order."""
        return cls(tuple(tuple({(r * racks + k) * shards + s: 1.0 for s in range(shards)}
                               for k in range(racks)) for r in range(regions)))

    def with_region(self, *racks: dict[int, float]) -> Topology:
        """Grow by a region.  No existing weight changes, so rows move only into it."""
        return Topology((*self.regions, racks))


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                     for i, w in weights.items()])


def _draw(key: Column, level: str, parent: Column, children: Column) -> Column:
    """The child with the smallest exponential draw at the rate of its weight."""

    def scored(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), parent, child["id"]), 11)
        uniform = (bits.cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(children, scored))["id"]


def shard_of(key: Column, topology: Topology) -> Column:
    """Shard of ``key``; equal keys, null included, always share a shard."""
    racks = {r: {k: sum(rack.values()) for k, rack in enumerate(region)}
             for r, region in enumerate(topology.regions)}
    region = _draw(key, "region", F.lit(0), _children({r: sum(w.values()) for r, w in racks.items()}))

    def under_region(r: Column) -> Column:
        rack_table = F.create_map(*[x for i, w in racks.items() for x in (F.lit(i), _children(w))])
        return F.struct(r.alias("region"), _draw(key, "rack", r, rack_table[r]).alias("rack"))

    def under_rack(place: Column) -> Column:
        address = place["region"] * 1_000_000 + place["rack"]
        shard_table = F.create_map(*[
            x for i, region_racks in enumerate(topology.regions) for k, rack in enumerate(region_racks)
            for x in (F.lit(i * 1_000_000 + k), _children(rack))])
        return _draw(key, "shard", address, shard_table[address])

    # Each level is bound by a one-element transform, so it is drawn once per row.
    places = F.transform(F.transform(F.array(region), under_region), under_rack)
    return places[0]


def assign_shards(df: DataFrame, topology: Topology, grown: Topology | None = None,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row on a shard and give it a slot there.

    Returns the key, ``size`` (UTF-8 bytes of the text plus a 16-byte header),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2, ... within the shard) and,
    with a ``grown`` topology, ``grown_shard``.  A null text counts as empty.
    Rows that repeat a key go to one shard and get slots of their own.  Other
    columns are not read.  An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = df.select(
        F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), shard_of(F.col(key), topology).alias("shard"),
        (shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return number_rows(placed, "shard", [key], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on 40 equal shards (5 regions of 2 racks), and where each goes
    once a 41st shard joins in a region of its own."""
    tree = Topology.regular(regions=5, racks=2, shards=4)
    placed = assign_shards(read_table(spark, folder, "documents"), tree, tree.with_region({40: 1.0}))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")
