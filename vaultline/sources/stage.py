"""The document stage: landing arrivals and listing files.

Re-uploading a path must not overwrite an earlier arrival in place: a file
stream skips a path it has already seen, even with new content. Each arrival
is therefore appended as new files (Spark names every part file uniquely);
the newest version per path is chosen downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.schemas import RAW_SCHEMAS


def land_document(arrivals: DataFrame, stage_dir: str) -> None:
    """Append upload rows (the ``doc_uploads`` schema) to the stage as new files."""
    cols = [f.name for f in RAW_SCHEMAS["doc_uploads"].fields]
    arrivals.select(*cols).write.mode("append").parquet(stage_dir)


def list_stage_files(spark: SparkSession, stage_dir: str, pattern: str = "*") -> DataFrame:
    """Directory listing of raw files: path, modification time and length.

    Reads through the ``binaryFile`` source without its ``content`` column, so
    file bodies are never read; the listing is redone on every call.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(stage_dir)
            .select("path", "modificationTime", "length"))
