"""Test how statements are partitioned across clause-parsing tasks. The statements are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from querytrail.operators import clauses
from querytrail.reports.clustering_keys import advise_clustering_keys
from querytrail.reports.column_lineage import trace_columns
from querytrail.sources.snapshot import CATALOG_SCHEMA
from tests.builders import make_df, history, stored, values


@pytest.mark.parametrize("count", [200, 600])
def test_partition_sizes_stay_bounded_as_input_grows(spark, monkeypatch, count):
    shapes = [(f"select a from c.s.t{i:03} where b = ?",) for i in range(count)]
    monkeypatch.setattr(
        clauses, "MAX_TASK_CHARACTERS", 50 * len(shapes[0][0]), raising=False
    )
    items_df = clauses.clause_items(
        clauses.with_targets(make_df(spark, "shape string", shapes))
    )
    rows = values(items_df, "clause", "text", spark_partition_id())
    tables, partition_ids = zip(
        *[
            (text, partition_id)
            for clause, text, partition_id in rows
            if clause == "from"
        ]
    )
    assert (
        list(tables) == [f"c.s.t{i:03}" for i in range(count)]
        and len(rows) == 3 * count
    )
    assert max(map(partition_ids.count, set(partition_ids))) <= 75


@pytest.mark.parametrize("report", [trace_columns, advise_clustering_keys])
def test_partition_sizes_stay_bounded_after_clause_parsing(
    spark, monkeypatch, setting, report
):
    # Simulate a large input, where neither the core count nor the minimum partition size determines partitioning.
    setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    setting("spark.sql.shuffle.partitions", "2")
    rows_per_partition = []
    original_outputs_of = clauses.outputs_of

    def outputs_of_spy(items_df, column_lists):
        outputs_df = original_outputs_of(items_df, column_lists)
        partition_ids = [
            partition_id
            for partition_id, _ in values(outputs_df, spark_partition_id(), "name")
        ]
        rows_per_partition.extend(map(partition_ids.count, set(partition_ids)))
        return outputs_df

    table_names = [f"c.s.t{i:03}" for i in range(200)]
    runs = [
        stored(
            "q",
            "04-01",
            query_text=f"INSERT INTO {name} SELECT a FROM {name} WHERE a > 0",
        )
        for name in table_names
    ]
    catalog_df = make_df(
        spark,
        CATALOG_SCHEMA,
        [(table_id, name, ["a"]) for table_id, name in enumerate(table_names)],
    )
    monkeypatch.setattr(clauses, "outputs_of", outputs_of_spy)
    monkeypatch.setattr(clauses, "MAX_TASK_CHARACTERS", 10 * len(runs[0]["query_text"]))
    original_conf = spark.conf.getAll
    rows = values(report(history(spark, *runs), catalog_df))
    assert [row[:2] for row in rows] == [(name, "a") for name in table_names]
    assert max(rows_per_partition) <= 70
    assert spark.conf.getAll == original_conf
