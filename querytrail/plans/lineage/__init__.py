"""Usage and lineage reports for the tables and columns referenced in SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.reports import lineage
from querytrail.reports.clustering_keys import advise_clustering_keys
from querytrail.reports.column_lineage import trace_columns
from querytrail.sources.snapshot import Snapshot


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reads, writes, user counts and most recent access per table."""
    return lineage.table_usage(Snapshot(spark, data_dir).history)


def lineage_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive downstream dependents of each table."""
    return lineage.downstream_tables(Snapshot(spark, data_dir).history)


def lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the lineage graph: tables that must be migrated or retired together."""
    return lineage.table_groups(Snapshot(spark, data_dir).history)


def table_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table by how much downstream data depends on it."""
    return lineage.table_importance(Snapshot(spark, data_dir).history)


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target column to its source columns."""
    return trace_columns(Snapshot(spark, data_dir).history)


def catalog_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace query and job column lineage, resolving wildcard, positional and unqualified columns via the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return trace_columns(_all_runs(snapshot), snapshot.catalog)


def clustering_key_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend four clustering keys per table from the filters and joins of the most time-consuming queries and jobs."""
    snapshot = Snapshot(spark, data_dir)
    return advise_clustering_keys(_all_runs(snapshot), snapshot.catalog)


def _all_runs(snapshot: Snapshot) -> DataFrame:
    return snapshot.history.unionByName(
        snapshot.job_statements, allowMissingColumns=True
    )
