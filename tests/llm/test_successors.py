"""Each row's successor against a plain sort."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dutyroll.llm.successors import deal_in_ranges, next_value


@pytest.mark.parametrize("keys", [
    [], [5], [None], [None, None, 3], [7, 7, 7], [None, *range(40)],
    [random.Random(2).choice([None, *range(-300, 300)]) for _ in range(900)],
])
def test_successors_match_a_sort(spark, keys):
    rows = [(key, i) for i, key in enumerate(keys)]
    dealt = deal_in_ranges(spark.createDataFrame(rows, "key long, number long"), "key", F.col("number"))
    found = dealt.withColumn("next", next_value("number", "key")).where(~F.col("extra")).collect()
    order = [i for _, i in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
    assert {r.number: r.next for r in found} == dict(zip(order, order[1:] + order[:1])) and len(found) == len(rows)
