"""Intermediate tables: which stay and which go."""

from __future__ import annotations

import os

from fieldsheet.session import checkpoint_root, last_table, materialize


def test_only_the_last_table_stays(spark):
    kept = materialize(spark.range(3), "before")
    here = lambda: {n.rsplit("-", 1)[0] for n in os.listdir(checkpoint_root(spark))}

    def build():
        first = materialize(spark.range(10), "first-step")
        inner = last_table(lambda: materialize(first.where("id > 5"), "inner-step"), "inner-last")
        return first.join(inner, "id")

    assert sorted(r[0] for r in last_table(build, "last-step").collect()) == [6, 7, 8, 9]
    assert {"last-step", "before"} <= here() and not {"first-step", "inner-step"} & here()
    assert kept.count() == 3
