"""Connected groups, against a walk over the links."""

import random

import pytest

from docsentinel.operators.components import connected_groups


def walked(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start] if start not in roots else []
        while todo:
            if (at := todo.pop()) not in roots:
                roots[at] = start
                todo += near[at]
    return roots


def random_links():
    random.seed(3)
    return [(f"n{random.randrange(90)}", f"n{random.randrange(90)}") for _ in range(60)]


@pytest.mark.parametrize("links", [
    [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)],
    [("hub", f"leaf{i}") for i in range(50)] + [("a", "leaf7"), ("a", "a"), ("b", None), (None, None)],
    random_links() * 2,
    [],
], ids=["chain", "star", "random", "none"])
def test_groups_equal_a_walk_over_the_links(spark, links):
    found = connected_groups(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.root for r in found} == walked(links)
