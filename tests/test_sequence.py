"""Ordered scans that cut through large groups, on made-up rows."""

import random

from pyspark.sql import functions as F

from shipwake.operators.sequence import with_rank


def test_rank_of_a_group_that_spans_ranges(spark):
    r = random.Random(1)
    rows = [(r.choice("aaaaaaab"), r.randrange(10**6), i) for i in range(5000)] + [("c", 1, -1)]
    r.shuffle(rows)
    ranked = with_rank(spark.createDataFrame(rows, "k string, v int, i int").repartition(8), "k", [-F.col("v"), F.col("i")])
    got = {r.i: (r._rank, r._size) for r in ranked.collect()}
    want = {}
    for key in "abc":
        own = sorted((-v, i) for k, v, i in rows if k == key)
        want |= {i: (n, len(own)) for n, (_, i) in enumerate(own)}
    assert got == want
    assert with_rank(spark.createDataFrame([], "k string, v int"), "k", [F.col("v")]).count() == 0
