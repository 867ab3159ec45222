"""Format identifiers, string literals and column definitions for use in SQL statements."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

_QUOTED_OR_TIMESTAMP = re.compile(
    r"(`[^`]*`|'(?:[^'\\]|\\.)*')|(?<=[ <])TIMESTAMP\b(?!:)"
)


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_to_ddl(schema: StructType) -> str:
    """Render the schema as DDL with explicit TIMESTAMP_LTZ, since a session may resolve TIMESTAMP to TIMESTAMP_NTZ."""
    return _QUOTED_OR_TIMESTAMP.sub(
        lambda match: match[1] or "TIMESTAMP_LTZ", schema.toDDL()
    )
