import hashlib
import random
from collections import defaultdict

from vaultline.llm import chat_windows as module
from vaultline.llm.chat_windows import chat_windows, read_turns, window_digests

TURNS = "conv_id long, turn long, role string, text string, loss string, block int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_turns():
    """Invented chat turns, some with control strings, one conversation far longer than a window."""
    rng = random.Random(3)
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n", "<\\\\|", "|>", "<", "", None, "a\\n b",
            "hello there", "one two three " * 30, "ü" * 50, "assistant\n<|im_start|>"]
    rows = []
    for conv in range(40):
        for turn in range(400 if conv == 5 else rng.randint(1, 9)):
            role = "system" if turn == 0 and conv % 2 else rng.choice(
                ["user", "assistant", "assistant", None, "a\nb\\", "<|im_end|>"])
            rows.append((conv, turn if turn else None, role, rng.choice(said), "x", 1))
    rows.append((39, 100, "assistant", "very long " * 30_000, None, None))
    return rows


def test_windows_read_back_exactly(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_WINDOWS", 4)
    rows = made_up_turns()
    shuffled = random.Random(4).sample(rows, len(rows))
    windows = chat_windows(spark.createDataFrame(shuffled, TURNS), budget=200, history=60).cache()
    turns = defaultdict(list)
    for conv, _, role, text, *_ in rows:
        turns[conv].append((role or "", text or ""))
    got = {r["conv_id"]: r for r in window_digests(windows).collect()}
    assert got.keys() == turns.keys()
    for conv, pairs in turns.items():
        learned = "".join(t for r, t in pairs if r == "assistant")
        assert got[conv]["n_turns"] == len(pairs)
        assert got[conv]["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in pairs))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), sha(learned))

    longest = windows.filter("conv_id = 5").orderBy("first_turn").collect()
    assert len(longest) > 20
    for window in longest[1:]:
        pairs = list(read_turns(window["text"]))
        first, repeated = window["first_turn"], window["repeated_turns"]
        assert pairs[0] == turns[5][0] and repeated >= 1  # the system turn comes first
        assert pairs[1:] == turns[5][first - repeated + 1:first - repeated + len(pairs)]
    assert sum(w["repeated_turns"] > 1 for w in longest) > 10


def test_windows_keep_to_the_budget(spark):
    from vaultline.llm.texts import tokenizer_path
    from vaultline.llm.token_counts import count_tokens
    frame = spark.createDataFrame([r for r in made_up_turns() if r[0] == 5], TURNS)
    windows = chat_windows(frame, budget=300, history=100)
    sizes = count_tokens(windows, tokenizer_path("piece_bpe_32k.model")).select("n_tokens").collect()
    assert max(r["n_tokens"] for r in sizes) <= 300
    assert sum(r["n_tokens"] for r in sizes) > 0.6 * 300 * len(sizes)


def test_windows_of_an_empty_table(spark):
    windows = chat_windows(spark.createDataFrame([], TURNS))
    assert windows.count() == 0 and window_digests(windows).count() == 0
