"""Table storage: plain partitioned Parquet tables in the session catalog."""

from querytrail.tables.batch_log import BatchLog
from querytrail.tables.history_table import HistoryTable
from querytrail.tables.target import Target
from querytrail.tables.time_table import TimeTable

__all__ = ["BatchLog", "HistoryTable", "Target", "TimeTable"]
