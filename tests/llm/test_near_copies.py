import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vaultline.llm.near_copies import components, fingerprint, link_prints, near_copies
from vaultline.session import new_run_dir


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_counts_bits_of_whole_shingles():
    text = "The cat\tSAT on  the mat the cat sat on É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text, 4) % 2**64 == want
    assert fingerprint("one two", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("max_bits", [3, 4])
def test_links_join_what_all_pairs_join(spark, max_bits):
    rng = random.Random(6)
    prints = {0}
    for _ in range(12):  # dense groups, chains and lone fingerprints
        centre = rng.getrandbits(64)
        for _ in range(25):
            if rng.random() < 0.4:
                centre ^= 1 << rng.randrange(64)
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = sorted(prints)
    rows = [(int(np.array(p, np.uint64).view(np.int64)), i) for i, p in enumerate(prints)]
    links = link_prints(spark.createDataFrame(rows, "fingerprint long, id long"), max_bits)
    got = {r["id"]: r["component"] for r in
           components(links, new_run_dir(spark, "test")).collect()}
    want = brute_components(range(len(prints)), lambda a, b: (
        prints[a] ^ prints[b]).bit_count() <= max_bits)
    assert {i: got.get(i, i) for i in want} == want


def test_long_chain_is_one_component(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components(links, new_run_dir(spark, "test")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: 0 for i in range(1, 61)}


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(150_000))
    rows = [(5, None, 1), (3, "", 1), (9, "  ", 1), (7, long_text, 1), (2, long_text + " end", 1),
            (None, "no id", 1), (8, "once", None), (8, "once", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in near_copies(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (7, 2), (2, 2), (None, None), (8, 8), (8, 8)],
                         key=str)
    assert near_copies(docs.limit(0)).count() == 0
