"""Declared schemas of the landed raw tables.

Raw files are read with these schemas, never with an inferred one, so a
changed upstream file fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

S, L, D, B, I, TS = StringType(), LongType(), DoubleType(), BooleanType(), IntegerType(), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "bank_customers": _schema(
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("city", S), ("state", S), ("region", S), ("risk_tier", S), ("kyc_status", S),
        ("created_at", TS), ("updated_at", TS)),
    "card_transactions": _schema(
        ("txn_id", L), ("customer_id", S), ("amount", D), ("merchant", S), ("channel", S),
        ("txn_timestamp", TS), ("is_flagged", B), ("ingested_at", TS)),
    "txn_disputes": _schema(
        ("dispute_id", L), ("txn_id", L), ("customer_id", S), ("reason_code", S),
        ("dispute_status", S), ("dispute_opened_at", TS), ("dispute_closed_at", TS),
        ("status_changed_at", TS)),
    "fraud_alerts": _schema(
        ("alert_id", L), ("customer_id", S), ("txn_id", L), ("alert_type", S),
        ("model_score", D), ("created_at", TS), ("is_reviewed", B)),
    "support_tickets": _schema(
        ("ticket_id", L), ("customer_id", S), ("created_at", TS), ("channel", S),
        ("message_text", S), ("agent_category", S), ("csat_score", I)),
    "doc_uploads": _schema(
        ("upload_id", L), ("relative_path", S), ("last_modified", TS), ("size_bytes", L),
        ("content_text", S), ("uploaded_by", S)),
    "doc_ledger": _schema(("file_path", S), ("status", S), ("processed_at", TS)),
    "metering_intervals": _schema(
        ("entry_id", L), ("warehouse_name", S), ("service_type", S), ("start_time", TS),
        ("end_time", TS), ("credits_used", D), ("arrived_at", TS)),
    "agent_replies": _schema(
        ("reply_id", L), ("session_thread", L), ("user_role", S), ("sent_at", TS),
        ("received_at", TS), ("request_json", S), ("response_json", S)),
    "agent_evals": _schema(
        ("eval_id", L), ("run_version", S), ("question_id", L), ("question", S),
        ("expected_tool", S), ("selected_tool", S), ("answer_correctness", D),
        ("logical_consistency", D), ("tool_execution", D), ("evaluated_at", TS)),
    "role_pages": _schema(("role_name", S), ("page_key", S), ("allowed", B)),
    "verified_queries": _schema(("vq_id", L), ("question", S), ("metric", S), ("dimension", S)),
}

# Shared corpus tables the document and retrieval jobs also read.
CORPUS_SCHEMAS: dict[str, StructType] = {
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType(), True)),
                          ("label", I)),
}

LANDED_TABLES = list(RAW_SCHEMAS)

# First column of each fact feed: the entity key counted by the row audit.
ENTITY_KEYS = {
    "bank_customers": "customer_id",
    "card_transactions": "txn_id",
    "txn_disputes": "dispute_id",
    "fraud_alerts": "alert_id",
    "support_tickets": "ticket_id",
}


_SIMPLE_TYPES = {"long": L, "bigint": L, "string": S, "double": D, "boolean": B, "int": I,
                 "date": None, "timestamp_ntz": TS}


def schema_of(spec: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, built without a Spark session.

    Types: long/bigint, int, double, boolean, string, date, timestamp_ntz and
    array<...> of those.
    """
    from pyspark.sql.types import DateType

    def to_type(t: str):
        t = t.strip()
        if t.startswith("array<") and t.endswith(">"):
            return ArrayType(to_type(t[6:-1]), True)
        return DateType() if t == "date" else _SIMPLE_TYPES[t]

    fields = []
    for col in spec.split(","):
        name, dtype = col.strip().split(None, 1)
        fields.append(StructField(name, to_type(dtype), True))
    return StructType(fields)
