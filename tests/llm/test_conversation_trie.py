import hashlib
import random
from collections import defaultdict

from vaultline.llm.conversation_trie import conversation_trie, listed

TURNS = "conv_id long, turn long, role string, text string, node string, weight long"


def brute_force(sequences):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    rows = set()
    for node in members:
        below = [v for v in members if v[:len(node)] == node]
        rows.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None,
            len(members[node]), sum(len(v) == len(node) + 1 for v in below),
            sum(all(w[:len(v)] != v or w == v for w in below) for v in below),
            sum((len(members[v]) - 1) * len(v[-1][1].encode()) for v in below if v),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return rows


def test_trie_equals_brute_force(spark):
    rng = random.Random(2)
    sequences, rows = {}, []
    for conv in range(90):  # made-up turns; a third of the conversations are identical
        texts = ["hi", "yes", "ü" * 30] if conv % 3 == 0 else rng.choices(
            ["hi", "yes", "no", None, "", "ü" * 30], k=rng.randint(0, 6))
        turns = [(rng.choice(["user", None]) if conv % 3 else "user", t) for t in texts]
        rows += [(conv, None if i == 0 else i, r, t, "x", 1) for i, (r, t) in enumerate(turns)]
        sequences[conv] = tuple((r or "", t or "") for r, t in turns)
    rng.shuffle(rows)
    everyone = spark.range(90).withColumnRenamed("id", "conv_id")
    got = conversation_trie(spark.createDataFrame(rows, TURNS), everyone).collect()
    assert len(got) == len(brute_force(sequences))
    assert {tuple(r) for r in got} == brute_force(sequences)


def test_one_very_long_conversation(spark):
    rows = [(7, i, "user", "a", None, None) for i in range(3000)]
    got = {r["depth"]: r for r in conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert len(got) == 3001 and all(r["conv_id"] == 7 and r["n_leaves"] == 1 for r in got.values())
    assert got[3000]["n_children"] == 0 and got[0]["parent_conv_id"] is None


def test_trie_of_no_conversations_and_of_empty_ones(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_trie(empty).count() == 0
    root = conversation_trie(empty, spark.range(3).toDF("conv_id")).collect()
    assert [tuple(r) for r in root] == list(brute_force({0: (), 1: (), 2: ()}))


def test_long_id_lists_are_joined_in_pieces():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"node": ["a"] * 5 + ["b"], "conv_id": [1, 2, 3, 4, 5, 9]})
    assert [b.to_pylist()[0]["ids"] for b in listed(iter([batch]), most=2)] == ["1,2", "3,4", "5", "9"]
