"""Document pipeline over the stage: listing, versions, parsing, fields, redaction, chunks.

A path may be uploaded several times; the newest version (greatest
last_modified, then greatest upload_id) replaces all earlier ones in every
output. Unmasked identity fields exist only in the fields table; redacted text
is written before anything reads it for chunking or search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.extraction import IDENTITY_FIELDS, any_field, extract_fields
from vaultline.functions.html import page_title, visible_text
from vaultline.functions.redaction import pattern_matches, redact_document
from vaultline.functions.text import clean_upper, is_blank, register_text_sentences
from vaultline.operators.versions import newest_per_key
from vaultline.session import new_run_dir
from vaultline.sources.raw import read_table
from vaultline.sources.store import write_table
from vaultline.streaming.published import PublishedTables

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
# Roles that may read each document type; types not listed are restricted.
ALL_ROLES = ["COMPLIANCE_INVESTIGATOR_ROLE", "PLATFORM_ADMIN_ROLE", "SUPPORT_AGENT_ROLE"]
RESTRICTED_ROLES = ["COMPLIANCE_INVESTIGATOR_ROLE", "PLATFORM_ADMIN_ROLE"]
# First path segment and the document type it means.
DOC_TYPES = {"kyc": "KYC_FORM", "policy": "POLICY", "statements": "STATEMENT"}
FIELD_NAMES = [name for name, _ in IDENTITY_FIELDS]


# ---------------------------------------------------------------- expressions

def doc_type(path="relative_path") -> Column:
    first = F.substring_index(F.col(path) if isinstance(path, str) else path, "/", 1)
    expr = None
    for folder, kind in DOC_TYPES.items():
        expr = (F.when(first == folder, kind) if expr is None
                else expr.when(first == folder, kind))
    return expr


def parse_mode(path="relative_path") -> Column:
    """OCR for image-only scans (name contains 'scanned' in any case), else LAYOUT."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(F.lower(p).contains("scanned"), "OCR").otherwise("LAYOUT")


def allowed_roles(kind: Column) -> Column:
    return F.when(kind == "POLICY", F.array(*[F.lit(r) for r in ALL_ROLES])) \
            .otherwise(F.array(*[F.lit(r) for r in RESTRICTED_ROLES]))


# ---------------------------------------------------------------- DataFrame forms

def newest_versions(uploads: DataFrame) -> DataFrame:
    order = [F.col("last_modified").desc(), F.col("upload_id").desc()]
    return newest_per_key(uploads, ["relative_path"], order)


def listing(uploads: DataFrame) -> DataFrame:
    """One row per path: newest last_modified and size, and distinct upload count.

    One aggregation: the struct maximum orders by (last_modified, upload_id).
    """
    newest = F.max(F.struct("last_modified", "upload_id", "size_bytes"))
    return (uploads.groupBy("relative_path")
            .agg(newest.alias("_n"), F.countDistinct("upload_id").alias("versions"))
            .select("relative_path", F.col("_n.last_modified").alias("last_modified"),
                    F.col("_n.size_bytes").alias("size_bytes"), "versions"))


def redacted_texts(newest: DataFrame) -> DataFrame:
    return (newest.filter(F.col("content_text").isNotNull())
            .select("relative_path", redact_document("content_text").alias("redacted_text")))


def identity_fields(newest: DataFrame) -> DataFrame:
    return (newest.filter(F.col("relative_path").startswith("kyc/")
                          & F.col("content_text").isNotNull())
            .select("relative_path", *extract_fields("content_text")))


def chunk(texts: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
          text_col: str = "redacted_text") -> DataFrame:
    """Overlapping character windows: chunk k starts at (size - overlap) * k.

    Chunks exist for every start below max(length - overlap, 1); each holds up
    to ``size`` characters. Generated with ``sequence`` + ``posexplode``, so
    a long document becomes many rows inside one task, never a UDF.
    """
    step = size - overlap
    n = F.ceil(F.greatest(F.length(text_col) - overlap, F.lit(1)) / F.lit(step)).cast("int")
    kind = doc_type("relative_path")
    return (texts.filter(F.length(text_col) > 0)
            .select("relative_path", text_col, kind.alias("doc_type"),
                    F.posexplode(F.sequence(F.lit(0), n - 1)).alias("chunk_index", "_k"))
            .select(F.concat(F.col("relative_path"), F.lit("#"),
                             F.col("chunk_index").cast("string")).alias("chunk_id"),
                    "relative_path", F.col("chunk_index").cast("int").alias("chunk_index"),
                    "doc_type", allowed_roles(F.col("doc_type")).alias("allowed_roles"),
                    F.substring(F.col(text_col), F.col("chunk_index") * step + 1, size)
                     .alias("chunk_text")))


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """Newest entry per file path; among rows tied on time a non-null status wins."""
    order = [F.col("processed_at").desc(), F.col("status").asc_nulls_last()]
    entries = ledger.groupBy("file_path").agg(
        F.count_distinct(F.struct("status", "processed_at")).alias("entries"))
    return (newest_per_key(ledger, ["file_path"], order)
            .select("file_path", clean_upper("status").alias("status"), "processed_at")
            .join(entries, "file_path"))


def status_report(newest: DataFrame, ledger: DataFrame, limit: int = 25) -> DataFrame:
    top = newest.select("relative_path", "last_modified").orderBy(
        F.col("last_modified").desc(), F.col("relative_path").asc()).limit(limit)
    shown = ledger.join(top.select(F.col("relative_path").alias("file_path")), "file_path", "left_semi")
    entry = ledger_entries(shown).withColumnRenamed("file_path", "relative_path")
    return (top.join(entry, "relative_path", "left")
            .select("relative_path", "last_modified",
                    F.coalesce("status", F.lit("Not yet processed")).alias("status"),
                    F.col("entries").isNotNull().alias("in_ledger"), "processed_at"))


def sentence_history(uploads: DataFrame) -> DataFrame:
    """For every sentence of a policy, each unbroken run of versions that contain it.

    A run starts with the version that brought the sentence and ends where the
    next version lacks it; the newest version has no end.
    """
    spark = uploads.sparkSession
    register_text_sentences(spark)
    # Of versions with the same time, the latest upload counts.
    versions = newest_per_key(uploads.filter(F.col("relative_path").startswith("policy/")),
                              ["relative_path", "last_modified"], [F.col("upload_id").desc()])
    in_order = Window.partitionBy("relative_path").orderBy("last_modified")
    versions = versions.select("relative_path", "last_modified", "content_text",
                               F.row_number().over(in_order).alias("version"),
                               F.lead("last_modified").over(in_order).alias("replaced_at"))
    texts = versions.withColumn("redacted_text", redact_document("content_text"))
    held = spark.sql("""SELECT DISTINCT relative_path, sentence, version, last_modified, replaced_at
                        FROM {texts}, LATERAL text_sentences(redacted_text)""", texts=texts)
    # Consecutive versions keep the same distance to the sentence's own count.
    own = Window.partitionBy("relative_path", "sentence").orderBy("version")
    runs = held.withColumn("run", F.col("version") - F.row_number().over(own))
    return runs.groupBy("relative_path", "sentence", "run").agg(
        F.min("last_modified").alias("valid_from"),
        F.max_by("replaced_at", "version").alias("valid_to")).drop("run")


def pii_report(redacted: DataFrame, chunks: DataFrame) -> DataFrame:
    """Remaining pattern matches per table and category; a correct build has none."""
    def part(df, table, col, categories):
        sums = df.agg(*[F.coalesce(F.sum(pattern_matches(col, c)), F.lit(0)).alias(c)
                        for c in categories])
        return sums.unpivot([], categories, "category", "matches").select(
            F.lit(table).alias("table_name"), "category",
            F.col("matches").cast("bigint").alias("matches"))
    out = part(redacted, "doc_text_redacted", "redacted_text",
               ["EMAIL", "PHONE_NUMBER", "SSN", "NAME", "ADDRESS"]).unionByName(
        part(chunks, "doc_chunks", "chunk_text", ["EMAIL", "PHONE_NUMBER", "SSN"]))
    return out.withColumn("passed", F.col("matches") == 0)


# ---------------------------------------------------------------- queries (spark, raw_dir)

def _newest(spark, raw_dir):
    return newest_versions(read_table(spark, raw_dir, "doc_uploads"))


def list_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return listing(read_table(spark, raw_dir, "doc_uploads").select(
        "relative_path", "last_modified", "upload_id", "size_bytes"))


def latest_doc_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _newest(spark, raw_dir).select("relative_path", "upload_id", "last_modified",
                                          "size_bytes", "content_text", "uploaded_by")


def parse_modes(spark: SparkSession, raw_dir: str) -> DataFrame:
    paths = read_table(spark, raw_dir, "doc_uploads").select("relative_path").distinct()
    return paths.select("relative_path", doc_type().alias("doc_type"),
                        parse_mode().alias("parse_mode"))


def extract_doc_fields(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the raw identity fields table, the only home of unmasked identity data."""
    fields = identity_fields(_newest(spark, raw_dir))
    return write_table(fields, f"{new_run_dir(spark, 'extract_doc_fields')}/doc_fields")


def redact_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    texts = redacted_texts(_newest(spark, raw_dir))
    return write_table(texts, f"{new_run_dir(spark, 'redact_documents')}/doc_text_redacted")


def chunk_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write redacted text, then the chunk table read back from it."""
    run = new_run_dir(spark, "chunk_documents")
    texts = write_table(redacted_texts(_newest(spark, raw_dir)), f"{run}/doc_text_redacted")
    return write_table(chunk(texts), f"{run}/doc_chunks")


def pii_leak_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = new_run_dir(spark, "pii_leak_check")
    texts = write_table(redacted_texts(_newest(spark, raw_dir)), f"{run}/doc_text_redacted")
    chunks = write_table(chunk(texts), f"{run}/doc_chunks")
    return pii_report(texts, chunks)


def document_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per path: show extracted fields, else redacted text, else nothing."""
    has_fields = F.col("relative_path").startswith("kyc/") & F.col("content_text").isNotNull()
    found = F.coalesce(*extract_fields("content_text")).isNotNull()
    source = (F.when(has_fields & found, "fields")
               .when(~is_blank(redact_document("content_text")), "text").otherwise("none"))
    return _newest(spark, raw_dir).select("relative_path", source.alias("context_source"),
                                          has_fields.alias("has_fields"))


def fields_missing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Identity forms with no extractable field: no text at all, or no labels found."""
    kyc = _newest(spark, raw_dir).filter(F.col("relative_path").startswith("kyc/"))
    found = kyc.select("relative_path", "content_text", *extract_fields("content_text"))
    return (found.filter(~any_field(FIELD_NAMES))
            .select("relative_path", parse_mode().alias("parse_mode"),
                    F.when(is_blank("content_text"), "no_text").otherwise("no_labels")
                     .alias("reason")))


def policy_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the history table: which sentences each policy contained at any date."""
    history = sentence_history(read_table(spark, raw_dir, "doc_uploads"))
    return write_table(history, f"{new_run_dir(spark, 'policy_history')}/policy_history")


def html_to_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    pages = read_table(spark, raw_dir, "pages")
    return pages.select("page_id", "url", page_title("html").alias("title"),
                        visible_text("html").alias("text"))


def ledger_compact(spark: SparkSession, raw_dir: str, root: str | None = None,
                   load: int = 0) -> DataFrame:
    """Merge log rows into the processing ledger: one row per file path, newest entry.

    ``root`` holds the existing ledger, by default a new one. The distinct log
    rows are kept beside it, so rows that are delivered again count once. The
    new ledger replaces the old one in a single step.
    """
    store = PublishedTables(spark, root or new_run_dir(spark, "ledger_compact"))
    if not store.published(load):
        folder, rows = store.new_folder(load), read_table(spark, raw_dir, "doc_ledger")
        seen = store.table("ledger_log")
        log = write_table((rows if seen is None else rows.unionByName(seen)).distinct(),
                          f"{folder}/ledger_log")
        store.publish(load, [("ledger_log", f"{folder}/ledger_log", 0, 0, 0, 0), store.write(
            folder, "processed_docs", ledger_entries(log), "file_path")])
    return store.table("processed_docs")


def document_status(spark: SparkSession, raw_dir: str, limit: int = 25) -> DataFrame:
    newest = read_table(spark, raw_dir, "doc_uploads").select(
        "relative_path", "last_modified", "upload_id")
    return status_report(newest_versions(newest), read_table(spark, raw_dir, "doc_ledger"),
                         limit)
