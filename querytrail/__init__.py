"""Spark jobs that ingest SQL warehouse query history into a table, maintain it and report on it."""

from querytrail.loading.loader import HistoryLoader
from querytrail.loading.settings import LoadSettings
from querytrail.sources.published import PublishedLog
from querytrail.sources.service import LiveService
from querytrail.sources.service_client import ServiceClient
from querytrail.tables import BatchLog, HistoryTable, Target

__all__ = [
    "BatchLog",
    "HistoryLoader",
    "HistoryTable",
    "LiveService",
    "LoadSettings",
    "PublishedLog",
    "ServiceClient",
    "Target",
]
