"""Connected components against following every link, in one task and by contraction."""

import random

import pytest

from roadmart.llm.components import components


@pytest.mark.parametrize("one_task", [0, 20, 200_000])
def test_smallest_connected_id(spark, one_task):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    groups = {i: {i} for link in links for i in link}
    for a, b in links:
        joined = groups[a] | groups[b]
        for i in joined:
            groups[i] = joined
    wanted = {i: min(g) for i, g in groups.items() if len(g) > 1}
    found = components(spark.createDataFrame(links, "a long, b long"), one_task)
    assert {r.id: r.component for r in found.collect()} == wanted
    assert components(spark.createDataFrame([], "a string, b string"), one_task).count() == 0
