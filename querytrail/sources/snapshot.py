"""A snapshot of a workspace: a folder with one Parquet file or folder, ``<name>.parquet``, per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from querytrail.schema import HISTORY_SCHEMA
from querytrail.sources.published import PUBLISHED_SCHEMA

LINES_SCHEMA = (
    "line_id long, file_name string, landed_at timestamp_ltz, line_text string"
)
PAGES_SCHEMA = "page_id long, fetched_at timestamp_ltz, http_status int, page_token string, body string"
USERS_SCHEMA = (
    "user_id long, user_name string, team string, is_service boolean, is_active boolean"
)
WAREHOUSES_SCHEMA = (
    "warehouse_id string, warehouse_name string, environment string, cluster_size string, "
    "units_per_hour double, auto_stop_mins int"
)
REQUESTS_SCHEMA = (
    "request_id long, catalog_name string, schema_name string, table_name string, incremental_load boolean, "
    "backfill_period string, start_time timestamp_ltz, end_time timestamp_ltz, user_ids array<long>, "
    "warehouse_ids array<string>, only_current_user boolean, caller_id long"
)
CATALOG_SCHEMA = "table_id long, table_name string, column_names array<string>"
JOB_STATEMENTS_SCHEMA = "statement_id long, query_start_time timestamp_ltz, status string, duration long, query_text string"


@dataclass(frozen=True)
class Snapshot:
    """Reads snapshot tables with their fixed schemas. Only the tables a job reads need to exist."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @property
    def history(self) -> DataFrame:
        """The history table written by previous loads."""
        return self._read("query_history", HISTORY_SCHEMA)

    @property
    def history_with_extra_columns(self) -> DataFrame:
        """The history table with its merged schema, including any columns added by previous loads."""
        return self.spark.read.parquet(self.path("query_history"), mergeSchema=True)

    @property
    def records(self) -> DataFrame:
        """Every query state published by the service."""
        return self._read("history_records", PUBLISHED_SCHEMA)

    @property
    def lines(self) -> DataFrame:
        """Raw lines from export files."""
        return self._read("landed_lines", LINES_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Recorded responses from the listing API."""
        return self._read("response_pages", PAGES_SCHEMA)

    @property
    def users(self) -> DataFrame:
        return self._read("workspace_users", USERS_SCHEMA)

    @property
    def warehouses(self) -> DataFrame:
        return self._read("warehouses", WAREHOUSES_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """User-submitted load settings, not yet validated."""
        return self._read("load_requests", REQUESTS_SCHEMA)

    @property
    def catalog(self) -> DataFrame:
        """The columns of tables referenced by statements. For duplicate table names, the highest ID is current."""
        return self._read("table_columns", CATALOG_SCHEMA)

    @property
    def job_statements(self) -> DataFrame:
        """Statement executions from transformation jobs."""
        return self._read("job_statements", JOB_STATEMENTS_SCHEMA)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
