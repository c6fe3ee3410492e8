"""The current table of samples: latest versions, ties, and batches in any order or twice."""

from __future__ import annotations

from itertools import permutations

from fieldsheet.streaming.samples import latest_versions

SCHEMA = "sample_id bigint, species string, loaded_at int"


def test_any_order_of_batches_gives_the_same_current_table(spark):
    batches = [
        [(1, "Auklin", 1), (2, "Auklin", 5), (2, "Auklin", 5)],
        [(1, None, 2), (3, None, 4), (3, "", 4)],
        [(2, "Zed", 3), (3, "NA", 4)],
    ]
    for order in permutations(batches):
        current = spark.createDataFrame([], SCHEMA)
        for batch in [*order, order[0]]:
            current = latest_versions(current.unionByName(spark.createDataFrame(batch, SCHEMA)))
        assert sorted(map(tuple, current.collect())) == [(1, None, 2), (2, "Auklin", 5), (3, "NA", 4)]
