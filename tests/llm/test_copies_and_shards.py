import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm.exact_copies import find_copies, pack, summed, unpack
from vaultline.llm.median_shards import split_by_medians


def test_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [rng.integers(0, 2**64, 500, np.uint64) for _ in range(3)]
    parts[1][:200] = parts[0][:200]
    both = defaultdict(int)
    for part in parts:
        for row in pack(*summed(np.sort(part), np.ones(len(part), np.int64)), 6).itertuples():
            for f, n in zip(*unpack(row, 6)):
                both[int(f)] += int(n)
    assert both == Counter(int(x) for part in parts for x in part)


def test_copies_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["Same", "same", "SAME ", "É", "é", "", None, "x" * 50_000, "X" * 50_000, "\n"]
    rows = [(i, rng.choice(texts), "a", True) for i in range(300)] + [(900, "alone", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, folded string, kept boolean")
    got = {r["doc_id"]: r for r in find_copies(docs.repartition(5)).collect()}
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[(t or "").encode().lower()].append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids),
                                     hashlib.sha256(text).hexdigest())


def test_copies_of_an_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(5)
    # A third of the rows are equal in every dimension and in their text.
    rows = [(i, 40, 7, 0.5, 0.5) if i % 3 == 0 else
            (i, rng.randint(1, 90), rng.randint(0, 99), rng.random(), rng.choice([0.1, 0.9, None]))
            for i in range(1500)]
    total = sum(r[1] for r in rows)
    for shards in (1, 5, 8):
        got = split_by_medians(spark.createDataFrame(
            rows, "doc_id long, size long, text_crc32 long, a double, b double"),
            ["a", "b"], total / shards).collect()
        assert sorted(r["doc_id"] for r in got) == list(range(1500))
        sizes, slots = Counter(), defaultdict(list)
        for r in got:
            sizes[r["shard"]] += r["size"]
            slots[r["shard"]].append(r["slot"])
        assert set(sizes) == set(range(shards))
        assert max(abs(s - total / shards) for s in sizes.values()) < 200
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_an_empty_table(spark):
    empty = spark.range(0).select(F.col("id").alias("doc_id"), F.col("id").alias("size"),
                                  F.col("id").alias("text_crc32"), F.rand().alias("a"))
    assert split_by_medians(empty, ["a"], 10).count() == 0
