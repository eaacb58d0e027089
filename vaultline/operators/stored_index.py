"""A stored keyword index, and top-k search that reads only what can matter.

The index holds posting lists in blocks: the postings of one term in up to 256
neighbouring chunks, with the highest term count and the shortest chunk among
them. These two bound the score that any posting of the block can add, whatever
the role's statistics are. Blocks are partitioned and sorted by term.

A search first takes a score that k chunks are known to reach. Terms that cannot
lift a chunk to it even together (mostly common words) propose no candidates;
they are looked up only for candidates that other terms propose. Blocks that
cannot reach it are skipped. No chunk of the true top k is ever lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.operators.bm25 import B, K1, query_terms
from vaultline.operators.ranking import rank_within
from vaultline.session import new_run_dir
from vaultline.sources.store import write_table

BLOCK_CHUNKS = 256
BUCKETS = 32


def term_bucket() -> Column:
    return F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int")


def store_index(postings: DataFrame, lengths: DataFrame, path: str) -> None:
    """Write posting blocks and the totals per set of roles under ``path``."""
    n = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lengths.repartitionByRange(n, "chunk_id").sortWithinPartitions("chunk_id")
    # Ids rise with the order, so a stretch of them is a stretch of neighbouring chunks.
    blocks_of = write_table(ordered.select("chunk_id", F.floor(
        F.monotonically_increasing_id() / BLOCK_CHUNKS).alias("block")), f"{path}/chunks")
    write_table(lengths.groupBy("allowed_roles").agg(
        F.count(F.lit(1)).alias("n_chunks"), F.sum("chunk_tokens").alias("n_tokens")), f"{path}/totals")
    blocks = (postings.join(blocks_of, "chunk_id")
              .groupBy("term", "block", "doc_type", "allowed_roles")
              .agg(F.count(F.lit(1)).alias("n"), F.max("tf").alias("max_tf"),
                   F.min("chunk_tokens").alias("min_tokens"), F.min("chunk_id").alias("first_id"),
                   F.max("chunk_id").alias("last_id"),
                   F.collect_list(F.struct("chunk_id", "tf", "chunk_tokens")).alias("postings"))
              .withColumn("bucket", term_bucket()))
    write_table(blocks.repartitionByRange(n, "bucket", "term", "block")
                .sortWithinPartitions("bucket", "term", "block"), f"{path}/blocks", ["bucket"])


def impact(tf: Column, tokens: Column, avg_tokens: Column) -> Column:
    """What a posting adds to the score, before the term's weight; grows with tf, falls with length."""
    return tf * (K1 + 1) / (tf + K1 * (1 - B + B * tokens / avg_tokens))


def search(spark: SparkSession, path: str, queries: DataFrame, role: str, k: int,
           doc_type: str | None = None, relative_path: str | None = None, decimals: int = 10,
           text_col: str = "question") -> DataFrame:
    """Top ``k`` chunks per query by BM25 among those the role may see and the filters keep.

    Statistics cover every chunk that the role may see, so a filter never
    changes a score. Scores are compared after rounding to ``decimals``, ties
    by chunk_id. Returns the query, rank, chunk_id, relative_path and score.
    """
    folder = new_run_dir(spark, "search")
    visible = F.array_contains("allowed_roles", role)
    totals = spark.read.parquet(f"{path}/totals").filter(visible)
    n_chunks = totals.agg(F.sum("n_chunks")).scalar()
    avg_tokens = totals.agg(F.sum("n_tokens") / F.sum("n_chunks")).scalar()

    asked = write_table(query_terms(queries, text_col).withColumn("bucket", term_bucket()),
                        f"{folder}/asked")
    # At most one number per bucket: the scan then opens only these buckets.
    buckets = [r["bucket"] for r in asked.select("bucket").distinct().collect()]
    blocks = spark.read.parquet(f"{path}/blocks").filter(F.col("bucket").isin(buckets) & visible)
    passes = F.lit(True) if doc_type is None else F.col("doc_type").eqNullSafe(F.lit(doc_type))
    if relative_path is not None:  # chunk ids are the path, '#' and a number; '$' follows '#'
        passes &= (F.col("last_id") >= relative_path + "#") & (F.col("first_id") < relative_path + "$")
    bound = impact(F.col("max_tf"), F.col("min_tokens"), avg_tokens)

    def opened(some_blocks: DataFrame) -> DataFrame:
        """The single postings of blocks, with what they add."""
        rows = some_blocks.withColumn("p", F.explode("postings")).withColumn("chunk_id", F.col("p.chunk_id"))
        if relative_path is not None:
            rows = rows.filter(path_of("chunk_id") == relative_path)
        return rows.withColumn("impact", impact(F.col("p.tf"), F.col("p.chunk_tokens"), avg_tokens))

    seen = F.sum("n")
    terms = (blocks.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term")
             .agg(F.log(1 + (n_chunks - seen + 0.5) / (seen + 0.5)).alias("weight"),
                  F.max(F.when(passes, bound)).alias("best"),
                  F.sum(F.when(passes, F.col("n")).otherwise(0)).alias("passing"))
             .filter("best IS NOT NULL"))
    weighted = write_table(asked.join(terms, "term").select(
        text_col, "term", "weight", (F.col("weight") * F.col("best")).alias("most"), "passing"),
        f"{folder}/weighted")

    # The k-th best posting of one strong term is a score that k chunks reach.
    seeds = rank_within(weighted.filter(F.col("passing") >= k), [text_col],
                        [F.col("most").desc(), F.col("term")], "_r", 1)
    reached = rank_within(
        opened(blocks.filter(passes).join(seeds.select("term").distinct(), "term", "left_semi"))
        .select("term", "impact"), ["term"], [F.col("impact").desc()], "_r", k).filter(F.col("_r") == k)
    floor = seeds.join(reached, "term").select(
        text_col, (F.col("weight") * F.col("impact") * (1 - 1e-9) - 10.0**-decimals).alias("floor"))

    by_strength = Window.partitionBy(text_col).orderBy("most", "term")
    everything = Window.partitionBy(text_col)
    plan = weighted.join(floor, text_col, "left").select(
        text_col, "term", "weight", F.coalesce("floor", F.lit(0.0)).alias("floor"),
        (F.sum("most").over(everything) - F.col("most")).alias("others"),
        F.sum("most").over(by_strength).alias("so_far"), "most")
    plan = write_table(plan.withColumn("proposes", F.col("so_far") >= F.col("floor")).withColumn(
        "rest", F.coalesce(F.sum(F.when(~F.col("proposes"), F.col("most"))).over(everything), F.lit(0.0))),
        f"{folder}/plan")

    strong = plan.filter("proposes")
    found = opened(blocks.filter(passes).join(strong, "term").filter(
        F.col("weight") * bound + F.col("others") >= F.col("floor")))
    candidates = write_table(
        found.groupBy(text_col, "chunk_id").agg(
            F.sum(F.col("weight") * F.col("impact")).alias("score"), F.first("floor").alias("floor"),
            F.first("rest").alias("rest"))
        .filter(F.col("score") + F.col("rest") >= F.col("floor")).select(text_col, "chunk_id", "score"),
        f"{folder}/candidates")
    weak = plan.filter("NOT proposes").select(text_col, "term", "weight")
    looked_up = opened(blocks.filter(passes).join(weak.select("term").distinct(), "term", "left_semi"))
    added = (candidates.select(text_col, "chunk_id").join(weak, text_col)
             .join(looked_up.select("term", "chunk_id", "impact"), ["term", "chunk_id"])
             .select(text_col, "chunk_id", (F.col("weight") * F.col("impact")).alias("score")))
    scored = (candidates.unionByName(added).groupBy(text_col, "chunk_id")
              .agg(F.round(F.sum("score"), decimals).alias("score")).filter("score > 0"))
    return rank_within(scored, [text_col], [F.col("score").desc(), F.col("chunk_id")], "rank", k).select(
        text_col, F.col("rank").cast("int").alias("rank"), "chunk_id",
        path_of("chunk_id").alias("relative_path"), "score")


def path_of(chunk_id: str) -> Column:
    return F.regexp_replace(chunk_id, "#[0-9]+$", "")
