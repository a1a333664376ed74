"""Shard placement: balance, movement on growth, slots and odd rows."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from docsentinel.llm.sharding import Topology, assign_shards, shard_of


def placements(spark, topology, n=6000):
    rows = spark.range(n).select("id", shard_of(F.col("id"), topology).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_rows_follow_the_weights(spark):
    tree = Topology((({0: 1.0, 1: 3.0},), ({2: 2.0}, {3: 2.0})))
    sizes = Counter(placements(spark, tree, 16000).values())
    for shard, weight in enumerate((1, 3, 2, 2)):
        assert sizes[shard] == pytest.approx(2000 * weight, rel=0.1)


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = Topology.regular(3, 2, 2)
    before, after = placements(spark, tree), placements(spark, tree.with_region({12: 1.0}))
    moved = {after[k] for k in before if after[k] != before[k]}
    assert moved == {12}
    assert sum(v == 12 for v in after.values()) == pytest.approx(6000 / 13, rel=0.25)


def test_a_heavier_shard_moves_rows_only_into_its_own_subtree(spark):
    light = Topology((({0: 1.0, 1: 1.0}, {2: 1.0}), ({3: 1.0}, {4: 1.0})))
    heavy = Topology((({0: 1.0, 1: 1.0}, {2: 1.0}), ({3: 1.0}, {4: 3.0})))
    before, after = placements(spark, light), placements(spark, heavy)
    changed = [(before[k], after[k]) for k in before if before[k] != after[k]]
    assert changed and all(new in (3, 4) for _, new in changed)
    assert all(new == 4 for old, new in changed if old in (3, 4))


def test_slots_are_gapless_and_odd_rows_are_defined(spark):
    rows = [(i % 50, "é" * (i % 7), "x") for i in range(400)] + [(None, None, "x"), (7, None, "x"), (7, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    out = assign_shards(df, Topology.regular(2, 1, 3)).collect()
    assert len(out) == len(rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((i, len((t or "").encode()) + 16, crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(df, Topology.regular(1, 1, 2)).count() == 0


def test_topology_rejects_repeated_shards_and_weights_of_zero():
    with pytest.raises(ValueError):
        Topology((({0: 1.0}, {0: 1.0}),))
    with pytest.raises(ValueError):
        Topology((({0: 0.0},),))
