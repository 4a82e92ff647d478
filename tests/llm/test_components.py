"""Connected components against a plain search."""

from __future__ import annotations

import random

import numpy as np

from lapsewise.llm import components


def _smallest(links):
    lowest = {i: i for link in links for i in link}
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def _links():
    """Invented links: scattered ones, a chain and a star."""
    draw = random.Random(2)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(300)]
    return links + [(i + 1, i) for i in range(2000, 2300)] + [(5000, i) for i in range(3000, 3200)]


def test_stars():
    links = [link for link in _links() if link[0] != link[1]]
    ids, lowest = components.stars(*np.array(links).T)
    assert dict(zip(ids.tolist(), lowest.tolist())) == {i: low for i, low in _smallest(links).items() if i != low}


def test_components_of_links_in_many_tasks(spark, monkeypatch):
    links = _links()
    frame = spark.createDataFrame(links + links[:40] + [(None, 1), (2, None)], "a long, b long").repartition(7)
    found = components.connected_components(frame).collect()
    expected = _smallest([link for link in links if link[0] != link[1]])
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert components.connected_components(frame.limit(0)).collect() == []
