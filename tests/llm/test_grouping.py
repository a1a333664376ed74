"""Components and bucket groups against plain union-find."""

import random

import pytest

from docsentinel.llm import grouping
from docsentinel.llm.grouping import connected_components, group_similar, shared_buckets
from tests.llm.test_near_copies import components


@pytest.mark.parametrize("seed", range(2))
def test_components_of_chains_stars_and_random_links(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(30)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)] + [(7, 7)]
    rng.shuffle(links)
    want = {n: g for n, g in components({x for link in links for x in link}, links).items()}
    got = {r.item: r.group for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: g for n, g in want.items() if any(n in link and link[0] != link[1] for link in links)}


def test_all_tiles_of_a_large_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TILE_ITEMS", 20)
    rng = random.Random(3)
    numbers = {i: rng.randrange(3000) for i in range(300)}

    def close(held):
        values = [h.as_py() for h in held]
        assert len(values) <= 80
        return [(i, j) for i in range(len(values)) for j in range(i) if abs(values[i] - values[j]) <= 3]

    entries = [(0, i) for i in numbers] + [(1, 5), (1, 999), (2, 7)]
    shared = shared_buckets(spark.createDataFrame(entries, "bucket long, item long"))
    contents = spark.createDataFrame([*numbers.items(), (999, numbers[5])], "item long, content int")
    got = {r.item: r.group for r in group_similar(shared, contents, close).collect()}
    values = {**numbers, 999: numbers[5]}
    links = [(a, b) for a in values for b in values if a < b and abs(values[a] - values[b]) <= 3 and (b != 999 or a == 5)]
    want = components(values, links)
    assert got == {n: g for n, g in want.items() if any(n in link for link in links)}
