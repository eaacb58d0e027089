import random

import pytest

from vaultline.llm.repeated_passages import ANCHOR, remove_repeats, side_strings
from vaultline.llm.suffix_order import sort_suffixes


def test_suffix_order():
    rng = random.Random(7)
    for _ in range(600):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(40))]
        assert sort_suffixes(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(rows, length):
    """Per row: number of runs removed, and the bytes kept."""
    raw = [(i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, b in raw:
        for s in range(len(b) - length + 1) if i is not None else ():
            least[b[s:s + length]] = min(i, least.get(b[s:s + length], i))
    out = []
    for i, b in raw:
        gone = [False] * len(b)
        for s in range(len(b) - length + 1) if i is not None else ():
            if least[b[s:s + length]] < i:
                gone[s:s + length] = [True] * length
        out.append((i, len(b), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                    bytes(x for x, g in zip(b, gone) if not g)))
    return out


@pytest.mark.parametrize("sorted_bytes, common", [(2000, 10_000), (500_000, 10_000), (2000, 1), (2000, 10)])
def test_removal_equals_brute_force(spark, sorted_bytes, common):
    rng = random.Random(8)
    words = ["the", "of", "élan", "aaaa", "naïve", "x", "\x00", "question", "\n"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 30))) for _ in range(12)]
    passages += ["a" * 70, "ab" * 40, "=" * 49, "=" * 50]
    rows = []
    for i in rng.sample(range(500), 150):
        parts = [rng.choice(passages)[rng.randint(0, 3):] if rng.random() < 0.5 else
                 " ".join(rng.choices(words, k=9)) + str(rng.random()) for _ in range(rng.randint(0, 5))]
        rows.append((i, "".join(parts)))
    rows += [(901, rows[0][1]), (902, rows[0][1]), (903, None), (904, ""), (None, rows[1][1]),
             (905, "long " * 20_000), (906, "long " * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = remove_repeats(docs.repartition(5), sorted_bytes=sorted_bytes, common=common).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    want = sorted(brute_force(rows, 50), key=key)
    for g, w in zip(sorted((tuple(r) for r in got), key=key), want, strict=True):
        assert (*g[:4], bytes(g[4])) == w


def test_widespread_passage_in_different_surroundings(spark):
    """Its edges give one anchor as many contexts as there are documents."""
    rng = random.Random(9)
    passage = "a notice that every third page of the archive repeats word for word, without any change"
    rows = [(i, f"{rng.random()} {passage} {rng.random()}" if i % 3 else str(rng.random()) * 5)
            for i in range(3000)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5),
                         common=1000).collect()
    want = brute_force(rows, 50)
    for g, w in zip(sorted(tuple(r) for r in got), want, strict=True):
        assert (*g[:4], bytes(g[4])) == w


def test_strings_that_no_other_context_can_share_are_left_out(spark):
    """All contexts go on alike after the anchor; only two are alike before it."""
    lefts = [b"abcd", b"abcd", b"efgh", b"ijkl"]
    rows = [(1, i, i, left + ANCHOR + b"wxyz", 4) for i, left in enumerate(lefts)]
    got = side_strings(spark.createDataFrame(
        rows, "anchor long, name long, owner long, context binary, before int"), 5).collect()
    found = sorted((r["owner"], r["at"], bytes(r["string"])) for r in got)
    assert found == sorted((i, at, (left + ANCHOR + b"wxyz")[at:at + 5]) for i, left in enumerate(lefts)
                           for at in range(5) if at > 2 or i < 2)


def test_passage_shorter_than_the_length(spark):
    """Texts share anchors, but no string that is long enough."""
    rows = [(i, str(i) * 40 + "forty bytes that all of these texts hold" + str(i + 1) * 40) for i in range(1, 9)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(i, 0) for i, _ in rows]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
