import random
from collections import defaultdict

from pyspark.sql import functions as F

from vaultline.operators.runs import with_running


def test_running_values_equal_a_plain_loop(spark):
    rng = random.Random(1)
    # One key holds more than half of the rows, so it spans several partitions.
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i, rng.choice([None, 1, 5, 2**40]),
             rng.choice([None, None, "x", "y", "z"])) for i in range(2000)]
    frame = spark.createDataFrame(rows, "k string, i long, v long, t string").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = with_running(frame, ["k"], [F.col("i").desc()], totals={"before": "v"},
                           latest={"last_t": "t"}, partitions=9).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    count, total, last = defaultdict(int), defaultdict(int), {}
    want = {}
    for k, i, v, t in reversed(rows):
        last[k] = t or last.get(k)
        want[i] = (count[k], total[k], last[k])
        count[k] += 1
        total[k] += v or 0
    assert {r["i"]: (r["position"], r["before"], r["last_t"]) for r in got} == want


def test_running_values_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "k string, i long")
    assert with_running(empty, ["k"], [F.col("i")]).count() == 0
