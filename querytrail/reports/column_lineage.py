"""Column-level lineage derived from SQL text alone.

Aliases, CTEs and nested subqueries are resolved to source tables by joining each statement's clause items.
A catalog supplies the target columns of an INSERT without a column list, and the table of an unqualified column.
A table missing from the catalog is assumed to have any column, and such an INSERT into it maps columns by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

from querytrail.folders import Folder
from querytrail.functions.fields import has_status, all_not_null
from querytrail.operators import clauses
from querytrail.operators.catalog import (
    normalize_column_names,
    get_current_columns,
    resolve_target_columns,
    expand_stars,
)
from querytrail.operators.clauses import (
    OUTERMOST_SCOPE,
    strip_qualifier,
    is_complete,
    is_column_or_star,
    extract_references,
    written_name,
)
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import materialize, create_scratch_folder

_DERIVATIONS = ["star", "copied", "computed", "unresolved"]
_STAR, _COPIED, _COMPUTED, _UNRESOLVED = range(4)

_BRANCH = ["statement", "scope", "branch"]
_NO_TABLES = "SELECT '' AS relation, array('') AS columns WHERE false"

# Match "catalog.schema.table [as] alias" and "alias.column" anywhere in a normalized statement.
_ALIASED_TABLE = (
    r"\b(?:from|join|using|into|update) (\w++\.\w++\.\w++) (?:as )?(?=(\w++))"
)
_QUALIFIED_COLUMN = r"(?<![\w.])\w++\.\w++(?![.(])"


def trace_columns(history: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one lineage edge per target and source column pair, with its query count and latest write time.

    ``derivation`` is ``computed`` if any statement transforms the source in an expression, otherwise ``copied``, or
    ``star`` if the edge comes only from a ``*`` in a MERGE or over a table missing from ``catalog``. Such a table
    yields a ``*`` to ``*`` edge, plus one for each of its columns referenced by any statement. Constant columns have
    no edge. Untraceable columns have a null source and are marked ``unresolved``. Truncated statements are skipped.
    """
    spark = history.sparkSession
    folder = create_scratch_folder(spark, "columns")
    table_columns = (
        spark.sql(_NO_TABLES)
        if catalog is None
        else materialize(normalize_column_names(get_current_columns(catalog)), folder)
    )
    normalized_statements = materialize(
        history.filter(has_status("FINISHED") & isnotnull("query_text"))
        .groupBy(clauses.normalize_statement("query_text").alias("shape"))
        .agg(
            count("*").alias("queries"), F.max("query_start_time").alias("last_written")
        ),
        folder,
    )
    statements = clauses.with_targets(normalized_statements).filter(
        all_not_null("target_table") & is_complete(col("shape"))
    )
    statements = materialize(statements, folder)
    with clauses.limit_task_size(statements):
        return materialize(
            _trace_lineage(
                statements,
                table_columns,
                extract_qualified_columns(normalized_statements),
                folder,
            ),
            folder,
        )


def _trace_lineage(
    statements: DataFrame,
    table_columns: DataFrame,
    referenced_columns: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Build lineage edges for the distinct write ``statements``, aggregated by target and source column."""
    items = expand_stars(
        materialize(clauses.clause_items(statements), folder), table_columns, folder
    )
    column_lists = clauses.get_cte_column_lists(items).union(
        resolve_target_columns(statements, items, table_columns)
    )
    outputs = materialize(clauses.outputs_of(items, column_lists), folder)
    references = _resolve_lateral_views(
        _extract_output_references(outputs),
        clauses.extract_lateral_views(items),
        folder,
    )
    edges = _resolve_to_source_tables(
        materialize(
            _build_scope_edges(references, clauses.extract_relations(items)), folder
        ),
        folder,
    )
    edges = _resolve_against_catalog(edges, table_columns, referenced_columns)

    target_outputs = outputs.filter(
        (col("scope") == OUTERMOST_SCOPE) & (col("name") != "*")
    ).select("statement", "name")
    unresolved = target_outputs.join(
        edges, target_outputs.columns, "left_anti"
    ).withColumn("derivation", lit(_UNRESOLVED))
    targets = join_lookup(
        statements,
        table_columns.withColumnRenamed("relation", "target_table"),
        ["target_table"],
    )
    # MERGE ignores source columns missing from the target schema, whereas CREATE defines new target columns.
    targets = targets.withColumn(
        "columns", when(col("shape").contains("merge into "), col("columns"))
    )
    output_aliases = dict(
        target_table="target_table",
        name="target_column",
        relation="source_table",
        column="source_column",
    )
    return (
        edges.filter(all_not_null("relation"))
        .unionByName(unresolved, allowMissingColumns=True)
        .groupBy("statement", "name", "relation", "column")
        .agg(F.max("derivation").alias("derivation"))
        .join(targets, "statement")
        .filter(_may_exist("name"))
        .groupBy(
            *[written_name(name).alias(alias) for name, alias in output_aliases.items()]
        )
        .agg(
            lit(_DERIVATIONS)[F.max("derivation")].alias("derivation"),
            F.sum("queries").alias("queries"),
            F.max("last_written").alias("last_written"),
        )
    )


def extract_qualified_columns(normalized_statements: DataFrame) -> DataFrame:
    """Extract the distinct columns qualified with a table alias from normalized statements."""
    table_aliases = arrays_zip(
        regexp_extract_all("shape", lit(_ALIASED_TABLE), 1).alias("table_name"),
        regexp_extract_all("shape", lit(_ALIASED_TABLE), 2).alias("alias"),
    )
    qualified_columns = array_distinct(
        regexp_extract_all("shape", lit(_QUALIFIED_COLUMN), 0)
    )
    alias_columns = F.filter(
        "qualified", lambda name: substring_index(name, ".", 1) == col("alias")
    )
    return (
        normalized_statements.withColumn("qualified", qualified_columns)
        .select(inline(table_aliases), "qualified")
        .select("table_name", explode(alias_columns).alias("name"))
        .select("table_name", substring_index("name", ".", -1).alias("column_name"))
        .distinct()
    )


def _may_exist(name_col: str) -> Column:
    """Check whether the value of ``name_col`` is ``*`` or in ``columns``. An unknown (null) schema matches any name."""
    return (
        isnull("columns")
        | (col(name_col) == "*")
        | array_contains("columns", col(name_col))
    )


def _resolve_against_catalog(
    edges: DataFrame, table_columns: DataFrame, referenced_columns: DataFrame
) -> DataFrame:
    """Drop edges whose source column is not in its table's schema, and expand ``*`` to ``*`` edges."""
    valid_edges = join_lookup(edges, table_columns, ["relation"]).filter(
        _may_exist("column")
    )
    is_star = (col("name") == "*") & (col("column") == "*")
    catalog_edges = valid_edges.filter(is_star).withColumn("known", explode("columns"))
    inferred_edges = valid_edges.filter(is_star & isnull("columns")).join(
        referenced_columns.toDF("relation", "known"), "relation"
    )
    expanded_edges = catalog_edges.unionByName(inferred_edges).withColumns(
        {"name": col("known"), "column": col("known")}
    )
    return (
        valid_edges.filter(~is_star | isnull("columns"))
        .select(edges.columns)
        .union(expanded_edges.select(edges.columns))
    )


def _extract_output_references(outputs: DataFrame) -> DataFrame:
    """Return one ``mention`` per reference in each output expression (null for constants), with a ``derivation`` rank."""
    expression = col("expression")
    derivation = (
        when(~is_column_or_star(expression), _COMPUTED)
        .when(expression.endswith("*"), _STAR)
        .otherwise(_COPIED)
    )
    reference = explode_outer(extract_references(expression)).alias("mention")
    return outputs.select(*_BRANCH, "name", derivation.alias("derivation"), reference)


def _resolve_lateral_views(
    references: DataFrame, lateral_views: DataFrame, folder: Folder
) -> DataFrame:
    """Replace references to lateral view columns with the generator's inputs. A generator can only use earlier views."""
    reference = col("mention")
    column_name = substring_index(
        coalesce(strip_qualifier(reference, "qualifiers"), reference), ".", 1
    )
    join_conditions = [col(name) == col(f"view_{name}") for name in _BRANCH]
    join_conditions += [
        array_contains("columns", column_name),
        col("item") < col("before"),
    ]
    lateral_views = lateral_views.withColumnsRenamed(
        {name: f"view_{name}" for name in _BRANCH}
    )
    references = references.withColumn("before", lit(OUTERMOST_SCOPE).cast("long"))
    while not (
        view_references := references.join(lateral_views, join_conditions)
    ).isEmpty():
        generator_inputs = explode_outer(extract_references(col("expression")))
        replacements = view_references.select(
            *_BRANCH, "name", lit(_COMPUTED), generator_inputs, "item"
        )
        references = materialize(
            references.join(lateral_views, join_conditions, "left_anti")
            .union(replacements)
            .distinct(),
            folder,
        )
    return references


def _build_scope_edges(references: DataFrame, relations: DataFrame) -> DataFrame:
    """Build per-scope edges from an output ``name`` to its source ``column`` and ``relation`` (null for constants).

    A dotted name that does not start with one of the statement's qualifiers is treated as a struct field.
    """
    reference, path = col("mention"), col("path")
    statement_qualifiers = relations.groupBy("statement").agg(
        flatten(collect_set("qualifiers")).alias("all_qualifiers")
    )
    is_unqualified = strip_qualifier(reference, "all_qualifiers").isNull() & ~(
        col("is_target") & (reference == "*")
    )
    relation_edges = (
        references.filter(~reference.startswith("#"))
        .join(relations, _BRANCH)
        .join(statement_qualifiers, "statement")
        .withColumn(
            "path",
            coalesce(
                strip_qualifier(reference, "qualifiers"),
                when(is_unqualified, reference),
            ),
        )
        .filter(all_not_null("path"))
        .withColumn("column", substring_index(path, ".", 1))
        .withColumn(
            "derivation",
            when(path.contains("."), _COMPUTED).otherwise(col("derivation")),
        )
    )
    constant_or_subquery_edges = references.filter(
        reference.isNull() | reference.startswith("#")
    )
    constant_or_subquery_edges = constant_or_subquery_edges.withColumns(
        {"relation": reference, "column": lit("*")}
    )
    edge_columns = ["statement", "scope", "name", "relation", "column", "derivation"]
    return relation_edges.select(*edge_columns).union(
        constant_or_subquery_edges.select(*edge_columns)
    )


def _resolve_to_source_tables(edges: DataFrame, folder: Folder) -> DataFrame:
    """Resolve the outermost edges to source tables, traversing one subquery level per iteration."""

    def outer_col(name: str) -> Column:
        return col(f"outer.{name}")

    def inner_col(name: str) -> Column:
        return col(f"inner.{name}")

    is_subquery = col("relation").startswith("#").eqNullSafe(True)
    join_conditions = [
        outer_col("statement") == inner_col("statement"),
        outer_col("relation") == concat(lit("#"), inner_col("scope")),
        inner_col("scope") < outer_col("scope"),
        (outer_col("column") == inner_col("name"))
        | (outer_col("column") == "*")
        | (inner_col("name") == "*"),
    ]
    current_edges = edges.filter(col("scope") == OUTERMOST_SCOPE)
    while not current_edges.filter(is_subquery).isEmpty():
        next_edges = current_edges.alias("outer").join(
            edges.alias("inner"), join_conditions
        )
        next_edges = next_edges.select(
            outer_col("statement"),
            inner_col("scope"),
            when(outer_col("name") == "*", inner_col("name"))
            .otherwise(outer_col("name"))
            .alias("name"),
            inner_col("relation"),
            when(inner_col("name") == "*", outer_col("column"))
            .otherwise(inner_col("column"))
            .alias("column"),
            greatest(outer_col("derivation"), inner_col("derivation")).alias(
                "derivation"
            ),
        )
        current_edges = materialize(
            current_edges.filter(~is_subquery).unionByName(next_edges).distinct(),
            folder,
        )
    return current_edges
