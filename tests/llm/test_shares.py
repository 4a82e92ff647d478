"""Shares of shards and sources, without a session."""

from __future__ import annotations

from collections import Counter

from lapsewise.llm.shard_table import lookup_table
from lapsewise.llm.source_mix import source_targets


def test_shards_share_the_slots_and_few_move():
    names = [f"s{i}" for i in range(20)]
    before, after = lookup_table(names, 10007), lookup_table(names[:-1], 10007)
    assert set(Counter(before).values()) == {500, 501}
    assert sum(a != b for a, b in zip(before, after) if b < 19 and a < 19) < 0.1 * 10007


def test_targets_stop_at_twice_the_size():
    got = source_targets({"b": 100, "a": 10, None: 100, "c": 0})
    assert got["a"] == 20 and got["c"] == 0 and abs(sum(got.values()) - 315) < 1e-9
    assert all(got[s] <= 2 * n for s, n in {"b": 100, "a": 10, None: 100, "c": 0}.items())
