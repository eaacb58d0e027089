import hashlib
import random

import pytest

from vaultline.llm.merkle_manifest import fold, manifest, manifest_digests

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, received string, leaf int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Top of the tree over ``nodes`` and the siblings of each, by recursion from the definition."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    top, above = tree([sha("".join(r)) for r in runs])
    return top, [[s for j, s in enumerate(runs[i // 3]) if j != i % 3] + above[i // 3]
                 for i in range(len(nodes))]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_recursion(spark, height):
    rng = random.Random(height)
    # Most documents share a source; the texts are made up, one of them very long.
    sources = ["big"] * 50 + [None] * 3 + ["é"] * 9 + ["one"] + ["", "z"] * 2
    rows = []
    for i, source in enumerate(sources):
        text = rng.choice([None, "", "a\nb", "ü" * 40_000, "line"])
        rows.append((2**60 + i * 7, source, rng.choice([None, "en"]), rng.choice([None, 3]), text,
                     "changed" if i % 4 == 0 else text, 1))
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = {r["doc_id"]: r for r in manifest(docs, "received", height).collect()}
    digests = {r["doc_id"]: r["proof_sha256"] for r in manifest_digests(
        manifest(docs, "received", height)).collect()}
    subtrees = {s: tree([leaf_of(r[:5]) for r in rows if r[1] == s]) for s in set(sources)}
    ordered = sorted(subtrees, key=lambda s: (s is not None, (s or "").encode()))
    root, above = tree([subtrees[s][0] for s in ordered])
    assert len(got) == len(rows)
    for s, outer in zip(ordered, above):
        for row, inner in zip([r for r in rows if r[1] == s], subtrees[s][1]):
            g = got[row[0]]
            assert (g["leaf"], g["subroot"], g["root"]) == (leaf_of(row[:5]), subtrees[s][0], root)
            assert digests[row[0]] == sha("".join(inner + outer))
            assert g["folded_root"] == fold(leaf_of([*row[:4], row[5]]), g["proof"])
            assert g["verified"] == (row[4] == row[5])


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, None, "x", None, 0)] * 2 + [(None, "a", None, None, None, None, 0)]
    got = manifest(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(r["doc_id"] or 0 for r in got) == [0, 1, 1] and all(r["verified"] for r in got)


def test_manifest_of_an_empty_table(spark):
    assert manifest(spark.createDataFrame([], COLUMNS)).count() == 0


def test_manifest_of_one_document(spark):
    row = manifest(spark.createDataFrame([(1, None, None, None, "x", None, 0)], COLUMNS)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == "" and row["verified"]
