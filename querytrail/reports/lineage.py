"""Reports on table reads and writes, and on table-level lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    struct,
    transform,
    when,
)

from querytrail.functions.fields import has_status
from querytrail.functions.sql_text import table_names
from querytrail.operators.graph import (
    connected_components,
    page_rank,
    shortest_path_lengths,
)
from querytrail.operators.lookup import join_lookup

FLOW_TYPES = ("CREATE", "INSERT", "MERGE", "REPLACE")
WRITING_TYPES = (*FLOW_TYPES, "COPY", "DELETE", "TRUNCATE", "UPDATE")


def table_usage(history: DataFrame) -> DataFrame:
    """Return read and write counts, distinct readers and last access times per table for finished queries.

    The first table referenced by a write statement is its target. All other references count as reads.
    """
    is_write_statement = col("statement_type").isin(*WRITING_TYPES).eqNullSafe(True)
    table_references = transform(
        table_names("query_text"),
        lambda name, position: struct(
            name.alias("table_name"),
            (is_write_statement & (position == 0)).alias("written"),
        ),
    )
    is_written = col("written")
    start_time = col("query_start_time")
    return (
        history.filter(has_status("FINISHED"))
        .select("user_id", start_time, inline(array_distinct(table_references)))
        .groupBy("table_name")
        .agg(
            count_if(~is_written).alias("read_queries"),
            count_if(is_written).alias("write_queries"),
            count_distinct(when(~is_written, col("user_id"))).alias("readers"),
            F.max(when(~is_written, start_time)).alias("last_read"),
            F.max(when(is_written, start_time)).alias("last_write"),
        )
    )


def table_lineage_edges(history: DataFrame) -> DataFrame:
    """Return the distinct edges from source table ``src`` to target table ``dst`` for finished statements."""
    return (
        history.filter(has_status("FINISHED") & col("statement_type").isin(*FLOW_TYPES))
        .select(explode(array(table_names("query_text"))).alias("names"))
        .select(explode("names").alias("src"), get("names", 0).alias("dst"))
        .filter(col("src") != col("dst"))
        .distinct()
    )


def downstream_tables(history: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream tables, with the minimum number of hops."""
    return shortest_path_lengths(table_lineage_edges(history)).toDF(
        "source_table", "downstream_table", "hops"
    )


def table_groups(history: DataFrame) -> DataFrame:
    """Return the connected components of the lineage graph, each named after the table whose name sorts first."""
    components = connected_components(table_lineage_edges(history)).toDF(
        "table_name", "group_name"
    )
    component_sizes = components.groupBy("group_name").agg(
        count("*").alias("group_size")
    )
    return join_lookup(components, component_sizes, ["group_name"], "inner")


def table_importance(
    history: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the reversed lineage graph, so tables that feed important tables score higher."""
    reversed_edges = table_lineage_edges(history).select(
        col("dst").alias("src"), col("src").alias("dst")
    )
    return page_rank(reversed_edges, iterations, damping).toDF("table_name", "score")
