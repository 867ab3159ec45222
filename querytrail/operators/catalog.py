"""Catalog-based column resolution for SQL statements: star expansion and INSERT target columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from querytrail.folders import Folder
from querytrail.functions.fields import all_not_null
from querytrail.operators import clauses
from querytrail.operators.lookup import join_lookup
from querytrail.scratch import materialize

_BRANCH_KEYS = ["statement", "scope", "branch"]
_ITEM_KEYS = [*_BRANCH_KEYS, "item"]

# Matches a star in a select list, optionally qualified.
_STAR = r"(?U)\A(?:(?:distinct|all) )?((?:\w++\.)*+\*)\z"
# Match an INSERT without BY NAME, capturing its PARTITION spec, and a static partition column in that spec.
_POSITIONAL_INSERT = r"(?U)\binsert (?:into|overwrite)(?: table(?= ))?+ [\w.]++(?: partition ?\(([^)]*+)\))?+(?! by name\b)"
_STATIC_PARTITION = r"(?U)\b(\w++) ?="


def get_current_columns(catalog: DataFrame) -> DataFrame:
    """Return each table as ``relation`` with the lowercase ``columns`` of its latest schema, skipping empty schemas."""
    column_names = transform(
        array_compact(max_by("column_names", "table_id")), lower
    ).alias("columns")
    return (
        catalog.groupBy(lower("table_name").alias("relation"))
        .agg(column_names)
        .filter(size("columns") > 0)
    )


def normalize_column_names(tables: DataFrame) -> DataFrame:
    """Normalize each table's ``columns`` to match statement shapes, where every identifier is a single token."""
    backtick = lit("`")
    normalized = transform(
        "columns",
        lambda name: clauses.normalize_statement(concat(backtick, name, backtick)),
    )
    return tables.withColumn("columns", normalized)


def expand_stars(items: DataFrame, tables: DataFrame, folder: Folder) -> DataFrame:
    """Expand each select-list star into one item per column, one subquery level at a time, innermost first.

    The new items get fractional indexes, so they sort before the item that follows the star. A star is left
    unexpanded if it depends on a table missing from ``tables``.
    """
    items = items.withColumn("item", col("item").cast("double"))
    pending = materialize(_resolve_star_sources(items, tables), folder)
    qualifier = get(F.filter("qualifiers", lambda name: name.rlike(r"(?U)\A\w")), 0)
    qualified_names = transform(
        coalesce("columns", "selected"), lambda name: concat_ws(".", qualifier, name)
    )
    item_texts = flatten(
        sort_array(collect_list(struct("position", qualified_names.alias("names"))))[
            "names"
        ]
    )
    while not pending.isEmpty():
        subqueries = (
            _collect_select_lists(items)
            .withColumn("relation", concat(lit("#"), "scope"))
            .drop("scope")
        )
        stars = (
            pending.join(subqueries, ["statement", "relation"], "left")
            .groupBy(*_ITEM_KEYS)
            .agg(item_texts.alias("texts"))
        )
        resolved = materialize(stars.filter(all_not_null("texts")), folder)
        if resolved.isEmpty():
            break
        expanded = resolved.select("*", posexplode("texts").alias("part", "text"))
        expanded = expanded.withColumns(
            {"item": col("item") + col("part") / size("texts"), "clause": lit("select")}
        )
        items = materialize(
            items.join(resolved, _ITEM_KEYS, "left_anti").unionByName(
                expanded.select(items.columns)
            ),
            folder,
        )
        pending = materialize(pending.join(resolved, _ITEM_KEYS, "left_anti"), folder)
    return items


def resolve_target_columns(
    statements: DataFrame, items: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return the ordered target ``column_list`` of each statement's outermost ``scope``, empty if matched by name.

    An INSERT without an explicit column list writes all of the table's columns except static partition columns.
    If the number of values differs, the schema must have changed since, so the values' own names are used instead.
    """
    static_partitions = regexp_extract_all(
        regexp_extract("shape", _POSITIONAL_INSERT, 1), lit(_STATIC_PARTITION)
    )
    insert_columns = array_except("columns", static_partitions)
    is_positional = col("shape").rlike(_POSITIONAL_INSERT) & (size("column_list") == 0)
    inferred_columns = when(
        is_positional & (size(insert_columns) == size("selected")), insert_columns
    )
    return (
        join_lookup(
            statements,
            tables.withColumnRenamed("relation", "target_table"),
            ["target_table"],
        )
        .withColumn("scope", lit(clauses.OUTERMOST_SCOPE))
        .join(_collect_select_lists(items), ["statement", "scope"], "left")
        .select(
            "statement",
            "scope",
            coalesce(inferred_columns, "column_list").alias("column_list"),
        )
    )


def _resolve_star_sources(items: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per star and source relation or lateral view, with its ``columns`` if already known."""
    stars = items.filter("clause = 'select'").select(
        *_ITEM_KEYS, regexp_extract("text", _STAR, 1).alias("star")
    )
    views = clauses.extract_lateral_views(items).withColumnRenamed("item", "position")
    sources = join_lookup(
        clauses.extract_relations(items), tables, ["relation"]
    ).unionByName(views, allowMissingColumns=True)
    matches_source = (
        coalesce(clauses.strip_qualifier(col("star"), "qualifiers"), "star") == "*"
    )
    return stars.filter("star != ''").join(sources, _BRANCH_KEYS).filter(matches_source)


def _collect_select_lists(items: DataFrame) -> DataFrame:
    """Return each scope's ordered output names as ``selected``, unless its first select list still has a star."""
    outputs = clauses.outputs_of(
        items.filter("clause = 'select' AND branch = 1"),
        clauses.get_cte_column_lists(items),
    )
    output_names = sort_array(collect_list(struct("place", "name")))["name"].alias(
        "selected"
    )
    return (
        outputs.groupBy("statement", "scope")
        .agg(output_names)
        .filter(~array_contains("selected", "*"))
    )
