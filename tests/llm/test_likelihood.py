import math
import os
from collections import Counter

import numpy as np

from vaultline.llm.context_trees import DEPTH, log_gamma
from vaultline.llm.text_likelihood import context_keys, document_likelihood, score_texts


def recursive_tree(counts, depth, node):
    """Counts and mixed probability of a node by the textbook recursion."""
    context, bits = node
    here = {k: n for k, n in counts.items() if k[0][:depth] == context and
            format(k[1], "08b").startswith(bits)}
    ones = sum(n for k, n in here.items() if format(k[1], "08b")[len(bits)] == "1")
    zeros = sum(here.values()) - ones
    own = (math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1)
           - math.log(math.pi))
    if depth == DEPTH:
        return zeros, ones, own, own, 0.0
    below = sum(recursive_tree(counts, depth + 1, (c, bits))[3]
                for c in {k[0][:depth + 1] for k in here})
    return zeros, ones, own, np.logaddexp(own, below) - math.log(2), below


def test_scores_equal_the_recursion(spark):
    texts = {1: "The cat sat", 2: "the hat", 3: "a cat hat", 4: None, 5: "", 6: "Étage the"}
    rows = [(i, t, i <= 3, "x") for i, t in texts.items()] + [(2, texts[2], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trains boolean, score string")
    got = score_texts(docs, batch_bytes=10).collect()
    split = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in texts.items()}
    learned = Counter(w for i in (1, 2, 3) for w in split[i])
    total, kinds = sum(learned.values()), len(learned)

    def keys(words):
        spelled = b" ".join(words)
        return [((spelled[:i][::-1] + bytes(DEPTH))[:DEPTH], b) for i, b in enumerate(spelled)]

    counts = Counter()
    for i in (1, 2, 3):
        counts.update(keys(split[i]))

    def cost(words):
        out = 0.0
        for context, byte in keys(words):
            bits = format(byte, "08b")
            for j in range(8):
                chance = None
                for d in range(DEPTH, -1, -1):
                    zeros, ones, own, mixed, _ = recursive_tree(counts, d, (context[:d], bits[:j]))
                    estimate = ((ones if bits[j] == "1" else zeros) + .5) / (zeros + ones + 1)
                    share = math.exp(own - math.log(2) - mixed)
                    chance = estimate if d == DEPTH else share * estimate + (1 - share) * chance
                out += math.log10(chance)
        return out

    assert len(got) == len(rows)
    for r in got:
        words = split[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(w in learned for w in words)
        assert math.isclose(r["base_score"], sum(
            math.log10((learned[w] + 1) / (total + kinds + 1)) for w in words))
        assert math.isclose(r["score"], cost(words), rel_tol=1e-6)


def test_slices_keep_contexts():
    texts = [b"one two \n", b"\n", b"a longer text \n"]
    whole, parts = (list(context_keys(texts, size)) for size in (1000, 4))
    assert len(whole) == 1 < len(parts)
    for i in range(2):
        assert np.array_equal(whole[0][i], np.concatenate([p[i] for p in parts]))


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7.5, 8, 123.5, 1e7])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], atol=1e-9)


def test_unseen_documents(spark):
    """What came before a word helps to predict it, so the model beats word frequencies."""
    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = document_likelihood(spark, raw).toPandas()
    held = got[got["held_out"]]
    assert len(got) == 10_000 and held["score"].sum() > held["base_score"].sum()


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, trains boolean")).count() == 0
