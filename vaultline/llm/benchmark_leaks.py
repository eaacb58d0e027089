"""Benchmark questions that leaked into documents, also with numbers or names exchanged.

Texts become templates: numbers, names and units give way to typed placeholders.
Windows of template words are joined by hash with those of the benchmark; a
second form leaves names as lower-case words, for copies in other letter case. A
document that holds enough of an item's windows is then checked slot by slot,
each found through the windows around it:
where the question was only re-parameterised, each value of the item maps to one
value in the document throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.texts import documents, text_or_empty
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

UNITS = ("mm cm km kg mg ml lb oz ft mph kmh percent euro euros dollar dollars pound pounds "
         "metre metres meter meters mile miles gram grams litre litres liter liters second seconds "
         "minute minutes hour hours day days week weeks month months year years")
NUMBER, NAME, UNIT = "numberslot", "nameslot", "unitslot"
# A capitalised word that no sentence end precedes.
NAMES = r"\p{Lu}(?<=[\p{L}\p{N},;:][\s\p{Z}]{1,9}\p{Lu})\p{Ll}+"
# A run without white space, from its first letter or digit to its last.
WORDS = r"[\p{L}\p{N}](?:[^\s\p{Z}]*[\p{L}\p{N}])?"


def words_of(text: Column) -> Column:
    """Lower-case words without marks at their edges."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), 0)


def marked_words(text: Column) -> Column:
    """``words_of``, with the name placeholder put before every name."""
    return words_of(F.regexp_replace(text, NAMES, f"{NAME}$0"))


def typed(word: Column) -> Column:
    """A number's or unit's placeholder, else the word."""
    return F.when(word.substr(1, 1).between("0", "9"), NUMBER).when(
        word.isin(UNITS.split()), UNIT).otherwise(word)


def template_of(marked: Column, names: bool = True) -> Column:
    """Marked words with placeholders, one for one; without ``names``, letter case has no effect."""
    def slot(word: Column) -> Column:
        name = F.lit(NAME) if names else typed(F.substring(word, len(NAME) + 1, 2**31 - 1))
        return F.when(word.startswith(NAME), name).otherwise(typed(word))
    return F.transform(marked, slot)


def windows(texts: DataFrame, key: str, size: int) -> DataFrame:
    """(key, position, id, window): the hashes of every run of ``size`` template words.

    ``id`` is the hash with names as placeholders. ``window`` is that and, in a
    second row where it differs, the hash with names as lower-case words.
    """
    words = texts.select(key, marked_words(text_or_empty()).alias("marked")).select(
        key, template_of(F.col("marked")).alias("words"),
        template_of(F.col("marked"), names=False).alias("named"))
    # No filter on the word count: pushed below, it would build every template twice.
    starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - (size - 1)))
    return (words.select(key, F.posexplode(F.transform(starts, lambda i: F.array_distinct(F.array(
        F.xxhash64(F.slice("words", i, size)), F.xxhash64(F.slice("named", i, size))))))
                         .alias("position", "forms"))
            .select(key, "position", F.col("forms")[0].alias("id"), F.explode("forms").alias("window")))


def slots(texts: DataFrame, key: str) -> DataFrame:
    """(key, position, value) of every word that its template replaces."""
    pairs = texts.select(key, F.posexplode(F.arrays_zip(
        words_of(text_or_empty()).alias("value"), template_of(marked_words(text_or_empty())).alias("typed")))
        .alias("position", "pair"))
    return pairs.filter(F.col("pair.typed").isin(NUMBER, NAME, UNIT)).select(
        key, "position", F.col("pair.value").alias("value"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5,
               share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose question it holds.

    Takes (doc_id, text) and (item_id, text), ignoring other columns. A pair is
    returned when at least ``share`` of the item's distinct template windows
    occur in the document, in either form, and its slots are consistent: doc_id, item_id,
    share, and exact (no slot value was exchanged). Null texts count as empty;
    items of fewer than ``window`` words have no window and are never found.
    Rows that repeat an id count as one text; rows without an id are left out.
    """
    folder = new_run_dir(docs.sparkSession, "benchmark_leaks")
    docs, benchmark = docs.filter("doc_id IS NOT NULL"), benchmark.filter("item_id IS NOT NULL")
    # Written, so that the planner knows its size and chooses the join by it.
    items = write_table(windows(benchmark, "item_id", window)
                        .withColumnRenamed("position", "item_position"), f"{folder}/items")
    known = items.select("window").distinct()
    hits = write_table(windows(docs, "doc_id", window).drop("id").join(known, "window", "left_semi"),
                       f"{folder}/hits")
    sizes = items.groupBy("item_id").agg(F.countDistinct("id").alias("n"))
    pairs = (hits.select("doc_id", "window").distinct()
             .join(items.select("item_id", "id", "window").distinct(), "window")
             .groupBy("doc_id", "item_id").agg(F.countDistinct("id").alias("found")).join(sizes, "item_id")
             .filter(F.col("found") >= share * F.col("n"))
             .select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("share")))
    pairs = write_table(pairs, f"{folder}/pairs")
    # Where the item lies in the document: the offset that most of its windows agree on. Words
    # added or left out shift the rest, so every window keeps its own offset, the nearest to that.
    matched = write_table(
        hits.join(items, "window").join(pairs, ["doc_id", "item_id"], "left_semi").select(
            "doc_id", "item_id", "item_position",
            (F.col("position") - F.col("item_position")).alias("offset")).distinct(), f"{folder}/matched")
    placed = (matched.groupBy("doc_id", "item_id", "offset").agg(F.count(F.lit(1)).alias("agree"))
              .groupBy("doc_id", "item_id").agg(F.max_by("offset", F.struct("agree", "offset"))
                                                .alias("main")))
    aligned = (matched.join(placed, ["doc_id", "item_id"])
               .groupBy("doc_id", "item_id", "item_position")
               .agg(F.min_by("offset", F.struct(F.abs(F.col("offset") - F.col("main")), "offset"))
                    .alias("offset"))
               .select("doc_id", "item_id", "offset", F.explode(F.sequence(
                   "item_position", F.col("item_position") + (window - 1))).alias("item_position"))
               .distinct())
    held = (docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", F.posexplode(words_of(text_or_empty())).alias("position", "value")))
    asked = slots(benchmark, "item_id").select("item_id", F.col("position").alias("item_position"),
                                               F.col("value").alias("asked"))
    filled = (aligned.join(asked, ["item_id", "item_position"])
              .withColumn("position", F.col("item_position") + F.col("offset"))
              .join(held, ["doc_id", "position"])
              .groupBy("doc_id", "item_id").agg(
                  F.countDistinct("asked").alias("values"),
                  F.countDistinct("asked", "value").alias("uses"),
                  F.bool_and(F.col("asked") == F.col("value")).alias("same")))
    return (pairs.join(filled, ["doc_id", "item_id"], "left")
            .filter(F.coalesce(F.col("uses") == F.col("values"), F.lit(True)))
            .select("doc_id", "item_id", "share", F.coalesce("same", F.lit(True)).alias("exact")))


def leaked_benchmark_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Documents that hold questions of the benchmark table."""
    return find_leaks(documents(spark, raw_dir), spark.read.parquet(f"{raw_dir}/benchmark.parquet"))
