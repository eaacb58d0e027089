"""Conversations as training text: windows within a token budget, with a loss mask.

Every turn is rendered with the template below and its tokens are counted.
Running sums of these counts choose where a long conversation is cut, always
between turns. Every window repeats the system turn and a limited history, so
that it can be read alone; the loss mask covers each assistant text once, in the
window where it is new, never where it is repeated.

Template of a turn: ``<|im_start|>role, line end, text<|im_end|>, line end``. A
control string inside a role or text gets a backslash (``<\\|``), and so does one
that has backslashes already, so the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.texts import tokenizer_path
from vaultline.llm.token_counts import count_tokens
from vaultline.operators.runs import with_running
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*)\n([\s\S]*?)<\|im_end\|>\n")
LOSS = "array<struct<start: int, length: int>>"
BLOCK_WINDOWS = 32  # windows that one group of a conversation holds, about
WINDOWS = pa.schema([
    ("conv_id", pa.int64()), ("first_turn", pa.int64()), ("repeated_turns", pa.int32()),
    ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))])


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def choose_windows(turns: list[dict], budget: int, history: int) -> Iterator[tuple[list[dict], list[dict]]]:
    """(repeated turns, new turns) of each window of a block.

    ``turns`` are in order: the system turn and earlier history, if any, are
    marked ``old``. A turn above the budget gets a window of its own.
    """
    system = [t for t in turns if t["old"] and t["system"]]
    line = [t for t in turns if not (t["old"] and t["system"])]
    before, ends = [t["before"] for t in line], [t["before"] + t["n_tokens"] for t in line]
    i = sum(t["old"] for t in line)
    while i < len(line):
        kept = [t for t in system if t["position"] < line[i]["position"]]
        room = budget - sum(t["n_tokens"] for t in kept)
        # As much history as fits beside the first new turn.
        allowed = max(0, min(history, room - line[i]["n_tokens"]))
        past = i
        while past and before[i] - before[past - 1] <= allowed and not line[past - 1]["system"]:
            past -= 1
        stop = max(i + 1, bisect_right(ends, before[past] + room))
        yield kept + line[past:i], line[i:stop]
        system += [t for t in line[i:stop] if t["system"]]
        i = stop


def render(repeated: list[dict], new: list[dict]) -> tuple[str, list[dict]]:
    """The window's text and the spans, in code points, that the loss covers."""
    parts, spans, at = [], [], 0
    for t in repeated + new:
        parts.append(t["rendered"])
        if t["target"] and not any(t is r for r in repeated):
            start = at + len(t["rendered"]) - len(END) - t["text_chars"]
            spans.append({"start": start, "length": t["text_chars"]})
        at += len(t["rendered"])
    return "".join(parts), spans


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 500):  # few rows at a time as Python objects
            yield from batch.slice(part, 500).to_pylist()


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Format (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Returns conv_id, first_turn (position of the first new turn), repeated_turns
    (how many turns at the start are context only), text and loss (spans in code
    points). Other input columns are ignored. At most ``history`` tokens of
    earlier turns are repeated, beside the first system turn.

    Turns are ordered by ``turn``, null first, then role and text. Null roles
    and texts count as empty, and repeated rows as turns of their own. A turn
    longer than the budget is kept whole in a window of its own. Rows without
    conv_id form one conversation. An empty table gives no windows.
    """
    folder = new_run_dir(turns.sparkSession, "chat_windows")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    safe_role = escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    rendered = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.length(escaped(text)).alias("text_chars"),
        F.concat(F.lit(START), safe_role, F.lit("\n"), escaped(text), F.lit(END)).alias("rendered"))
    counted = count_tokens(rendered, tokenizer_path("piece_bpe_32k.model", tokenizer_dir), "rendered")
    placed = with_running(
        write_table(counted, f"{folder}/turns"), ["conv_id"],
        [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], totals={"before": "n_tokens"})
    placed = write_table(placed.select(
        "conv_id", "position", "before", "n_tokens", "text_chars", "rendered",
        (F.col("role") == "assistant").alias("target"), (F.col("role") == "system").alias("is_system")),
        f"{folder}/placed")

    # A conversation is cut into blocks by its running sum, so that a long one is shared out.
    size = BLOCK_WINDOWS * budget
    block = F.floor(F.col("before") / size).cast("long")
    firsts = (placed.filter("is_system").groupBy("conv_id").agg(F.min("position").alias("position"))
              .withColumn("system", F.lit(True)))
    marked = (placed.join(firsts, ["conv_id", "position"], "left")
              .withColumn("system", F.coalesce("system", F.lit(False))).drop("is_system"))
    new = marked.withColumn("block", block).withColumn("old", F.lit(False))
    past = marked.filter(~F.col("system") & (F.col("before") >= (block + 1) * size - history)).select(
        "*", (block + 1).alias("block"), F.lit(True).alias("old"))
    lasts = placed.groupBy("conv_id").agg(F.max(block).alias("last_block")).filter("last_block > 0")
    systems = marked.filter("system").join(lasts, "conv_id").select(
        *marked.columns, F.explode(F.sequence(block + 1, F.greatest("last_block", block + 1)))
        .alias("block"), F.lit(True).alias("old"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = []
        for (conv, _), group in groupby(rows_of(batches), key=lambda r: (r["conv_id"], r["block"])):
            for repeated, fresh in choose_windows(list(group), budget, history):
                text, spans = render(repeated, fresh)
                made.append({"conv_id": conv, "first_turn": fresh[0]["position"],
                             "repeated_turns": len(repeated), "text": text, "loss": spans})
                if len(made) == 500:
                    yield pa.RecordBatch.from_pylist(made, WINDOWS)
                    made = []
        yield pa.RecordBatch.from_pylist(made, WINDOWS)

    return (new.unionByName(past).unionByName(systems).repartition("conv_id", "block")
            .sortWithinPartitions("conv_id", "block", "position")
            .mapInArrow(cut, f"conv_id long, first_turn long, repeated_turns int, text string, loss {LOSS}"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that a window's text was made from."""
    for role, said in TURN.findall(text):
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        yield role, unescaped(said)


def window_digests(windows: DataFrame) -> DataFrame:
    """Read the windows back: per conversation the digests of its turns and of all text under the mask.

    The windows of a conversation pass through one task in order, one at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, group in groupby(rows_of(batches), key=lambda r: r["conv_id"]):
            said, learned, n_turns, n_learned, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for window in group:
                text = window["text"]
                n_chars += len(text)
                for role, words in list(read_turns(text))[window["repeated_turns"]:]:
                    said.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    words = unescaped(text[span["start"]:span["start"] + span["length"]])
                    learned.update(words.encode())
                    n_learned += len(words)
            found.append((conv, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), n_chars))
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
