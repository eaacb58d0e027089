"""The assistant's reply log: parsing, renderable blocks, result tables, charts, threads.

Failures are values, never aborts: an unparsable response becomes an error
row, an invalid chart spec a flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.replies import (accept_repeated_keys, block_type, carried, get_long, is_json_string,
                                         kept_blocks, parsed)
from vaultline.operators.ranking import rank_within_spread
from vaultline.operators.versions import distinct_by_key
from vaultline.sources.raw import read_table

PAGES = ["chat", "document_upload", "customer_360", "cost_dashboard", "eval_dashboard"]


def parse_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: parse flag, carried ids, kept blocks."""
    r = distinct_by_key(replies, ["reply_id"])
    req = F.try_parse_json(F.col("request_json"))
    return r.select(
        "reply_id", "session_thread", "user_role", "sent_at",
        parsed("response_json").alias("v"),
        get_long(req, "$.thread_id").alias("old_thread"),
        get_long(req, "$.parent_message_id").alias("old_parent"),
    ).withColumn("parse_ok", F.col("v").isNotNull()) \
     .withColumn("blocks", kept_blocks(F.col("v")))


def reply_summary(p: DataFrame) -> DataFrame:
    def count_of(kind):
        return F.size(F.filter("blocks", lambda b: block_type(b) == kind)).cast("int")
    return p.select(
        "reply_id", "session_thread", "parse_ok",
        carried(F.col("v"), "thread_id", F.col("old_thread")).alias("thread_id"),
        carried(F.col("v"), "assistant_message_id", F.col("old_parent"))
         .alias("assistant_message_id"),
        count_of("text").alias("text_blocks"), count_of("table").alias("table_blocks"),
        count_of("chart").alias("chart_blocks"),
        (F.col("parse_ok") & (F.size("blocks") == 0)).alias("placeholder"))


def exploded_blocks(p: DataFrame) -> DataFrame:
    """One row per kept block with its position among the kept blocks."""
    return p.select("reply_id", F.posexplode("blocks").alias("block_index", "b"))


def blocks_view(p: DataFrame) -> DataFrame:
    kept = exploded_blocks(p).select(
        "reply_id", F.col("block_index").cast("int").alias("block_index"),
        block_type(F.col("b")).alias("block_type"),
        F.when(block_type(F.col("b")) == "text", F.try_variant_get("b", "$.text", "string"))
         .alias("text"),
        F.when(block_type(F.col("b")) == "table",
               F.try_variant_get("b", "$.table.title", "string")).alias("table_title"),
        F.when(block_type(F.col("b")) == "chart",
               F.try_variant_get("b", "$.chart.chart_spec", "string")).alias("chart_spec"))
    empty = p.filter(F.size("blocks") == 0).select(
        "reply_id", F.lit(0).alias("block_index"),
        F.when(F.col("parse_ok"), "placeholder").otherwise("error").alias("block_type"),
        F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("table_title"),
        F.lit(None).cast("string").alias("chart_spec"))
    return kept.unionByName(empty)


def table_cells(p: DataFrame) -> DataFrame:
    """Cells of kept table blocks, named by the block's column metadata."""
    tables = exploded_blocks(p).filter(block_type(F.col("b")) == "table").select(
        "reply_id", F.col("block_index").cast("int").alias("block_index"),
        F.transform(F.try_variant_get(
            "b", "$.table.result_set.resultSetMetaData.rowType", "array<variant>"),
            lambda t: F.try_variant_get(t, "$.name", "string")).alias("names"),
        F.try_variant_get("b", "$.table.result_set.data", "array<array<variant>>")
         .alias("rows"))
    rows = tables.filter((F.size("names") > 0) & (F.size("rows") > 0)).select(
        "reply_id", "block_index", "names", F.posexplode("rows").alias("row_index", "row"))
    cells = rows.select("reply_id", "block_index", "names", "row_index",
                        F.posexplode("row").alias("column_index", "cell"))
    return (cells.filter(F.col("column_index") < F.size("names"))
            .select("reply_id", "block_index", F.col("row_index").cast("int").alias("row_index"),
                    F.col("column_index").cast("int").alias("column_index"),
                    F.element_at("names", F.col("column_index") + 1).alias("column_name"),
                    F.when(~F.is_variant_null("cell"),
                           F.try_variant_get("cell", "$", "string")).alias("cell_value")))


def chart_checks(p: DataFrame) -> DataFrame:
    charts = exploded_blocks(p).filter(block_type(F.col("b")) == "chart").select(
        "reply_id", F.col("block_index").cast("int").alias("block_index"),
        F.try_variant_get("b", "$.chart.chart_spec", "variant").alias("spec"))
    spec_text = F.try_variant_get("spec", "$", "string")
    has_spec = F.coalesce(is_json_string(F.col("spec")) & (F.length(spec_text) > 0), F.lit(False))
    spec = F.when(has_spec, parsed(spec_text))
    mark = F.try_variant_get(spec, "$.mark", "variant")
    return charts.select(
        "reply_id", "block_index", has_spec.alias("has_spec"),
        spec.isNotNull().alias("spec_valid"),
        F.when(F.coalesce(is_json_string(mark), F.lit(False)),
               F.try_variant_get(mark, "$", "string")).alias("mark"))


def thread_chain(p: DataFrame) -> DataFrame:
    """Each reply linked to the previous reply of its session by send time.

    Turn numbers come from a rank spread over range partitions (a session with
    a huge share of replies is not one task); the previous reply is then an
    equi-join on (session, turn - 1), whose keys are unique.
    """
    asst = F.try_variant_get("v", "$.metadata.assistant_message_id", "bigint")
    turns = rank_within_spread(
        p.select("reply_id", "session_thread", "sent_at", F.col("old_parent").alias("sent_parent"),
                 asst.alias("asst")),
        ["session_thread"], [F.col("sent_at").asc(), F.col("reply_id").asc()], "turn_no")
    prev = turns.select(F.col("session_thread").alias("_s"), (F.col("turn_no") + 1).alias("_t"),
                        F.col("reply_id").alias("prev_reply_id"),
                        F.col("asst").alias("prev_assistant_id"))
    out = turns.join(prev, (turns["session_thread"] == prev["_s"])
                     & (turns["turn_no"] == prev["_t"]), "left")
    ok = F.when(F.col("turn_no") == 1, F.col("sent_parent").isNull()).otherwise(
        F.coalesce(F.col("sent_parent") == F.col("prev_assistant_id"), F.lit(False)))
    return out.select("reply_id", "session_thread", F.col("turn_no").cast("int").alias("turn_no"),
                      "prev_reply_id", "sent_parent", "prev_assistant_id", ok.alias("link_ok"))


def role_pages_access(replies: DataFrame, role_pages: DataFrame) -> DataFrame:
    """Every logged role against every page; unknown roles and pairs are denied."""
    roles = replies.select("user_role").distinct().select(
        "user_role", F.regexp_replace("user_role", r'^"+|"+$', "").alias("role_name"))
    grid = roles.select("user_role", "role_name",
                        F.explode(F.array(*[F.lit(p) for p in PAGES])).alias("page_key"))
    grants = role_pages.select("role_name", "page_key", "allowed")
    return (grid.join(grants, ["role_name", "page_key"], "left")
            .select("user_role", "role_name", "page_key",
                    F.coalesce("allowed", F.lit(False)).alias("allowed")))


# ---------------------------------------------------------------- queries (spark, raw_dir)

def _parsed(spark, raw_dir):
    accept_repeated_keys(spark)
    return parse_replies(read_table(spark, raw_dir, "agent_replies"))


def parse_agent_replies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reply_summary(_parsed(spark, raw_dir))


def response_blocks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return blocks_view(_parsed(spark, raw_dir))


def response_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    return table_cells(_parsed(spark, raw_dir))


def chart_spec_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return chart_checks(_parsed(spark, raw_dir))


def thread_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    return thread_chain(_parsed(spark, raw_dir))


def page_access(spark: SparkSession, raw_dir: str) -> DataFrame:
    return role_pages_access(read_table(spark, raw_dir, "agent_replies"),
                             read_table(spark, raw_dir, "role_pages"))

