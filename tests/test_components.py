"""Connected components of links."""

import random

from souk.operators import components as module
from tests.plans import plan_text


def test_all_passes_together_read_few_rows(spark, monkeypatch):
    rows, stored = [], module.stored

    def counted(frame, name):
        kept = stored(frame, name)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(module, "stored", counted)
    ids = list(range(3000))
    random.Random(5).shuffle(ids)
    chain = list(zip(ids[:2000], ids[1:2000], strict=False))
    star = [(ids[2000], i) for i in ids[2001:]] + [(9000, 9000)]
    found = module.components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    expected = {i: min(group) for group in (ids[:2000], ids[2000:], [9000]) for i in group}
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)
    assert sum(rows) < 6 * len(expected)


def test_few_links_are_followed_without_a_shuffle(spark, monkeypatch):
    plans, stored = {}, module.stored

    def planned(frame, name):
        plans[name] = plan_text(frame)
        return stored(frame, name)

    monkeypatch.setattr(module, "stored", planned)
    found = module.components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long"))
    assert {r.component for r in found.collect()} == {0}
    assert "component-moves" in plans and "hashpartitioning" not in plans["component-moves"]
