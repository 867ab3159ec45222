"""Schemas and allowed field values for raw history records and the history table."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The values that the history service documents for status, plans_state and statement_type.
OPEN_STATUSES = ("QUEUED", "RUNNING")
ENDED_STATUSES = ("CANCELED", "FAILED", "FINISHED")
STATUSES = OPEN_STATUSES + ENDED_STATUSES
PLANS_STATES = (
    "EXISTS",
    "EMPTY",
    "UNKNOWN",
    "IGNORED_SMALL_DURATION",
    "IGNORED_LARGE_PLANS_SIZE",
    "IGNORED_SPARK_PLAN_TYPE",
)
STATEMENT_TYPES = (
    "OTHER",
    "ALTER",
    "ANALYZE",
    "COPY",
    "CREATE",
    "DELETE",
    "DESCRIBE",
    "DROP",
    "EXPLAIN",
    "GRANT",
    "INSERT",
    "MERGE",
    "OPTIMIZE",
    "REFRESH",
    "REPLACE",
    "REVOKE",
    "SELECT",
    "SET",
    "SHOW",
    "TRUNCATE",
    "UPDATE",
    "USE",
)

STRING_MAP_TYPE = MapType(StringType(), StringType())

_COLUMNS = (
    ("query_id", StringType(), "Identifies the query; loads match stored rows on it."),
    (
        "status",
        StringType(),
        "QUEUED or RUNNING while open; CANCELED, FAILED or FINISHED once ended.",
    ),
    ("query_text", StringType(), "The statement as it was submitted."),
    ("query_start_time", TimestampType(), "When the warehouse received the query."),
    (
        "execution_end_time",
        TimestampType(),
        "When execution stopped; null while the query is open.",
    ),
    (
        "query_end_time",
        TimestampType(),
        "When the query was over, delivery of results included.",
    ),
    ("user_id", LongType(), "The account that submitted the query."),
    ("user_name", StringType(), "Login of the account that submitted the query."),
    ("spark_ui_url", StringType(), "Link to the execution plan, if one was kept."),
    ("warehouse_id", StringType(), "The warehouse on which the query ran."),
    (
        "error_message",
        StringType(),
        "Why the query failed, or a notice while it is open.",
    ),
    ("rows_produced", LongType(), "Size of the result in rows."),
    (
        "metrics",
        STRING_MAP_TYPE,
        "Execution measurements by name, as text; null if the load left them out.",
    ),
    (
        "is_final",
        BooleanType(),
        "True once the service expects no further change to the record.",
    ),
    (
        "channel_used",
        STRING_MAP_TYPE,
        "Name and version of the release channel that the warehouse was on.",
    ),
    ("duration", LongType(), "Milliseconds from start to end, waiting included."),
    ("executed_as_user_id", LongType(), "The account whose permissions applied."),
    (
        "executed_as_user_name",
        StringType(),
        "Login of the account whose permissions applied.",
    ),
    (
        "plans_state",
        StringType(),
        f"Whether a plan was kept, or why not: {', '.join(PLANS_STATES)}.",
    ),
    (
        "statement_type",
        StringType(),
        f"The kind of statement: {', '.join(STATEMENT_TYPES)}.",
    ),
)

HISTORY_SCHEMA = StructType(
    [
        StructField(name, dtype, metadata={"comment": doc})
        for name, dtype, doc in _COLUMNS
    ]
)
HISTORY_COLUMNS = tuple(HISTORY_SCHEMA.names)

# The service sends timestamps as epoch milliseconds, in fields named after the column with an "_ms" suffix.
TIME_COLUMNS = tuple(name for name, dtype, _ in _COLUMNS if dtype == TimestampType())
RECORD_SCHEMA = StructType(
    [
        (
            StructField(f"{name}_ms", LongType())
            if name in TIME_COLUMNS
            else StructField(name, dtype)
        )
        for name, dtype, _ in _COLUMNS
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
MAP_FIELDS = tuple(name for name, dtype, _ in _COLUMNS if dtype == STRING_MAP_TYPE)
