"""Sources and sinks: declared raw schemas, raw reads, the run store."""

from vaultline.sources.raw import SchemaMismatch, read_table, table_path, verify_schema
from vaultline.sources.schemas import CORPUS_SCHEMAS, LANDED_TABLES, RAW_SCHEMAS
from vaultline.sources.store import write_table

__all__ = ["SchemaMismatch", "read_table", "table_path", "verify_schema", "CORPUS_SCHEMAS",
           "LANDED_TABLES", "RAW_SCHEMAS", "write_table"]
