"""Balance, order and groups of shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

from strataflow.llm import sharding
from tests.llm.conftest import ODD_TEXTS, prose


def test_schedule_gives_the_largest_first_to_the_least_loaded():
    placed = sharding.schedule([(1, 7), (2, 5), (3, 4), (4, 4), (5, 1)], 2)
    assert placed == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rows = ODD_TEXTS + [(k, prose(k % 2500, 20 + k % 60)) for k in range(20, 4020)]
    loads, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    got = sharding.shard_documents(documents(rows), 4).collect()
    texts = dict(rows)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert len(got) == len(rows) and set(loads) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())


def test_one_group_and_no_rows(documents):
    got = sharding.shard_documents(documents([(k, "same") for k in range(50)]), 4).collect()
    assert len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == list(range(50))
    assert sharding.shard_documents(documents([]), 4).collect() == []
