import random

import pytest
import sentencepiece

from vaultline.llm.texts import tokenizer_path
from vaultline.llm.token_counts import count_tokens

MODEL = tokenizer_path("piece_bpe_32k.model")


def test_counts_equal_the_library_on_odd_texts(spark):
    rng = random.Random(1)
    letters = "ab  \n\tthe\x00é日本𝒳🎉<s></s>▁ﬁ\x1c　aaaa"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", " ", " " * 999, "a" * 5000, "日" * 3000, "ab" * 9000,
              "the same words again and again " * 2000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], None)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"),
                       MODEL).collect()
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(got) == len(rows)
    assert all(r["n_tokens"] == len(want.encode(r["text"] or "")) for r in got)


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_empty_table(spark, columns):
    assert count_tokens(spark.createDataFrame([], columns), MODEL).collect() == []
