"""Clustering key recommendations based on the filter and join columns of each table's most time-consuming statements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    substring_index,
    transform,
    when,
)

from querytrail.folders import Folder
from querytrail.functions.fields import (
    has_status,
    all_not_null,
    sum_or_zero,
    valid_duration,
)
from querytrail.operators import clauses
from querytrail.operators.catalog import get_current_columns
from querytrail.operators.clauses import (
    strip_qualifier,
    is_complete,
    extract_references,
    written_name,
)
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import materialize, create_scratch_folder

_BRANCH = ["statement", "scope", "branch"]


def advise_clustering_keys(
    runs: DataFrame, catalog: DataFrame, keys_per_table: int = 4
) -> DataFrame:
    """Return each table's top columns by ``key_rank``, with the count and duration of finished statements using them.

    A statement uses a column if a WHERE or ON predicate references it. References resolve against their own query's
    relations first, then enclosing scopes. Unknown or ambiguous references and subquery outputs are ignored.
    Statements are skipped if they are truncated or reference a table that has no columns in ``catalog``.
    """
    folder = create_scratch_folder(runs.sparkSession, "keys")
    normalized_statements = materialize(
        runs.filter(has_status("FINISHED") & all_not_null("query_text"))
        .groupBy(clauses.normalize_statement("query_text").alias("shape"))
        .agg(
            count("*").alias("statements"),
            sum_or_zero(valid_duration()).alias("total_duration"),
        ),
        folder,
    )
    normalized_sql = col("shape")
    with_predicates = normalized_statements.filter(
        normalized_sql.rlike(r"\b(?:where|on)\b") & is_complete(normalized_sql)
    )
    statements = materialize(clauses.with_targets(with_predicates), folder)
    with clauses.limit_task_size(statements):
        return materialize(
            _rank_clustering_keys(statements, catalog, keys_per_table, folder), folder
        )


def _rank_clustering_keys(
    statements: DataFrame, catalog: DataFrame, keys_per_table: int, folder: Folder
) -> DataFrame:
    """Rank the columns referenced in the predicates of the distinct ``statements``."""
    items = materialize(clauses.clause_items(statements), folder)
    clause = col("clause")
    nested_items = materialize(_nested_items(items), folder)
    source_items = items.filter(clause != "with").union(
        nested_items.filter(clause == "with")
    )
    relations = materialize(clauses.extract_relations(source_items), folder)
    table_columns = get_current_columns(catalog)

    referenced_relations = relations.select("statement", "relation").union(
        statements.select("statement", "target_table")
    )
    unknown_tables = join_lookup(
        referenced_relations.filter(~_is_subquery()),
        table_columns,
        ["relation"],
        "left_anti",
    )
    main_query = items.filter(
        (col("scope") == clauses.OUTERMOST_SCOPE)
        & clause.isin("select", "where", "on", "set")
    )
    predicates = items.filter(clause.isin("where", "on")).join(
        main_query, "statement", "left_semi"
    )
    predicates = predicates.join(unknown_tables, "statement", "left_anti")
    references = predicates.withColumn(
        "mention", explode(extract_references(col("text")))
    )

    visible_columns = _get_visible_columns(
        items, nested_items, relations, table_columns, folder
    )
    used_columns = _resolve_references(
        references.select(*_BRANCH, "mention"), visible_columns, nested_items, folder
    )
    totals = used_columns.join(statements, "statement").groupBy(
        "table_name", "column_name"
    )
    totals = totals.agg(
        *[F.sum(name).alias(name) for name in ("statements", "total_duration")]
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("total_duration"), desc("statements"), "column_name"
    )
    ranked = totals.withColumn("key_rank", row_number().over(rank_window)).filter(
        col("key_rank") <= keys_per_table
    )
    return ranked.select(
        "table_name", "column_name", "key_rank", "statements", "total_duration"
    )


def _is_subquery() -> Column:
    return col("relation").startswith("#")


def _in_subquery() -> Column:
    return col("scope") != clauses.OUTERMOST_SCOPE


def _nested_items(items: DataFrame) -> DataFrame:
    """Return the clause items that contain a subquery or are lateral views. Several steps need only this subset."""
    return items.filter(col("text").contains("#") | (col("clause") == "lateral"))


def _get_visible_columns(
    items: DataFrame,
    nested_items: DataFrame,
    relations: DataFrame,
    table_columns: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Return the ``columns`` in scope for each branch, with their ``qualifiers`` and, for tables, ``table_name``.

    Subquery stars are expanded one nesting level per iteration, adding a row for each relation they cover.
    """
    cte_columns = clauses.get_cte_column_lists(nested_items)
    outputs = clauses.outputs_of(
        items.filter("clause = 'select' AND branch = 1"), cte_columns
    ).filter(_in_subquery())
    outputs = materialize(
        outputs.join(cte_columns, ["statement", "scope"], "left_anti"), folder
    )
    subquery_id = concat(lit("#"), "scope")
    subquery_columns = (
        outputs.groupBy("statement", "scope")
        .agg(collect_list("name").alias("column_list"))
        .unionByName(cte_columns)
    )
    subquery_columns = subquery_columns.withColumns(
        {"relation": subquery_id, "columns": transform("column_list", written_name)}
    ).drop("scope")
    star_matches_relation = (col("expression") == "*") | strip_qualifier(
        col("expression"), "qualifiers"
    ).isNotNull()
    star_sources = (
        outputs.filter("name = '*'")
        .join(relations, _BRANCH)
        .filter(star_matches_relation & (col("relation") != subquery_id))
    )
    star_sources = star_sources.select(
        "statement", col("relation").alias("source"), subquery_id.alias("relation")
    )
    star_sources = materialize(star_sources, folder)

    reachable = frontier = relations.withColumn(
        "table_name", when(~_is_subquery(), col("relation"))
    )
    while not (subqueries := frontier.filter(_is_subquery())).isEmpty():
        expanded = subqueries.join(star_sources, ["statement", "relation"]).drop(
            "relation"
        )
        frontier = materialize(expanded.withColumnRenamed("source", "relation"), folder)
        reachable = reachable.unionByName(frontier)
    lateral_views = clauses.extract_lateral_views(nested_items).withColumn(
        "columns", transform("columns", written_name)
    )
    column_sources = [
        lateral_views.withColumn("table_name", lit(None)),
        join_lookup(reachable, table_columns, ["relation"], "inner"),
        reachable.filter(_is_subquery()).join(
            subquery_columns, ["statement", "relation"]
        ),
    ]
    aligned_sources = [
        df.select(*_BRANCH, "qualifiers", "table_name", "columns")
        for df in column_sources
    ]
    return materialize(reduce(DataFrame.union, aligned_sources), folder)


def _resolve_references(
    references: DataFrame,
    visible_columns: DataFrame,
    nested_items: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Resolve each statement's references to distinct table columns, searching one enclosing scope per iteration.

    A subquery in a FROM or WITH clause cannot reference sibling relations, only those in scopes further out.
    """
    reference = col("mention")
    column_path = strip_qualifier(reference, "qualifiers")
    column_name = written_name(
        substring_index(coalesce(column_path, reference), ".", 1)
    )
    child_scopes = regexp_extract_all("text", lit("#([0-9]++)")).try_cast("array<int>")
    is_parent_visible = ~col("clause").isin("from", "join", "using", "with")
    parent_scope = struct("scope", "branch", is_parent_visible.alias("sees")).alias(
        "around"
    )
    parents = nested_items.select(
        "statement", parent_scope, explode(child_scopes).alias("scope")
    ).filter("scope < around.scope")
    parents = materialize(parents, folder)

    reference_keys = [*_BRANCH, "mention"]
    matches_by_level = []
    pending = materialize(
        references.filter(~reference.startswith("#"))
        .withColumn("sees", lit(True))
        .distinct(),
        folder,
    )
    while not matches_by_level or not pending.isEmpty():
        candidates = (
            pending.filter("sees")
            .join(visible_columns, _BRANCH)
            .withColumn("column_name", column_name)
        )
        unique_match = when(
            count("*") == 1, first(struct("table_name", "column_name"))
        ).alias("sole")
        matches = (
            candidates.filter(array_contains("columns", col("column_name")))
            .groupBy(*reference_keys)
            .agg(unique_match)
        )
        matches_by_level.append(materialize(matches, folder))
        matched = matches_by_level[-1].withColumn("sees", lit(True))
        unmatched = pending.filter(_in_subquery()).join(
            matched, [*reference_keys, "sees"], "left_anti"
        )
        unmatched = unmatched.join(parents, ["statement", "scope"]).select(
            "statement", "around.*", "mention"
        )
        pending = materialize(unmatched.distinct(), folder)
    return (
        reduce(DataFrame.union, matches_by_level)
        .select("statement", "sole.*")
        .filter(all_not_null("table_name"))
        .distinct()
    )
