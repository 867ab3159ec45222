"""Parse SQL statements into one row per clause item, for reports to join on.

Query runs are first deduplicated by statement shape. Window functions over the tokens then find subqueries and clauses.
Supports queries, INSERT, CREATE ... AS, MERGE, UPDATE and DELETE, including joins, unions, lateral views and CTEs.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from querytrail.functions.fields import all_not_null
from querytrail.functions.sql_text import normalized_shape
from querytrail.session import by_default

OUTERMOST_SCOPE = 2**31 - 1

# Every token becomes a row that is sorted once per window, so a task needs a few hundred bytes per character.
MAX_TASK_CHARACTERS = 2_000_000
_MIN_TASK_CHARACTERS = 100_000
# Bytes of compressed items that use about as much memory as tokenizing one character.
_ITEM_BYTES_PER_CHARACTER = 4

# SQL keywords that start a clause, and keywords that can appear in an expression but are not column names.
_CLAUSE_KEYWORDS = (
    "except from group having insert intersect into join lateral limit matched on order overwrite qualify "
    "select set union update using values where window with"
).split()
_EXPRESSION_KEYWORDS = (
    "all and as asc between both by case current current_date current_timestamp desc distinct else end false following "
    "for from ilike in interval is leading like not null nulls or order over partition placing preceding range rlike "
    "row rows then trailing true unbounded when where"
).split()
# Keywords that can follow a table name and must not be parsed as its alias.
_KEYWORDS_AFTER_TABLE = (
    "anti by cluster cross distribute for full inner left minus natural offset partition pivot right semi sort "
    "tablesample timestamp unpivot version"
).split()

# Group 1 captures a backticked identifier, group 2 or 3 a literal's quote, and group 4 an unclosed opening delimiter.
_QUOTED_OR_COMMENT = (
    r"""(?s)(?=[`'"/-])(?:(`[^`]*+`)|(')(?:[^'\\]++|\\.|'')*+'|(")(?:[^"\\]++|\\.|"")*+"|"""
    r"""--[^\r\n]*+|/\*.*?\*/|([`'"]|/(?=\*)).*)"""
)
_ESCAPED_NAME = "_backticked_"
# Matches a dotted name, optionally ending in a star, or any other non-whitespace character.
_TOKEN = r"(?U)(?:\w++\.)*+(?:\w++|\*)|\S"
# Matches the start of a write statement, capturing its target table and column list.
_TARGET = (
    r"(?U)\A(?:with .*?\) ?)?(?:insert (?:into|overwrite)(?: table)?|merge into|update|"
    r"(?:create|replace|create or replace) (?:table|view|materialized view)(?: if not exists)?) ([\w.]++)"
    r"(?: partition ?\([^)]*+\))?(?: ?\((?! ?select )([\w, ]++)\))?"
)
# Rewrites before tokenizing: drop tokens that would end a clause early, and wrap a parenthesized query in a SELECT.
_AMBIGUOUS_TOKENS = r"\bwhen (?:not )?(?=matched\b)|(?<= distinct) from\b|;"
_PARENTHESIZED_QUERY = r"\A((?:create|replace) (?>[^(]*? as\b)|insert \w++(?: table)? [\w.]++) ?(?=\( ?(?:select|with) )"
# Patterns for clause items, whose tokens are space-separated: "table [as] alias", "name as #scope",
# "expression [as] name", "column = expression", and a bare column or star.
_RELATION = r"(?U)\A(#[0-9]++|[\w.]++)(?! \()(?: (?:as )?(\w++))?"
_CTE_DEFINITION = r"(?U)\A(?:recursive )?(\w++)(?: \(([^)]*+)\))? as #([0-9]++)"
_ALIASED_EXPRESSION = (
    r"(?U)\A(.*[\w)\]?])(?<! as)(?: as)? (?!(?:end|null|true|false)\z)(\w++)\z"
)
_ASSIGNMENT = r"(?U)\A(?:\w++\.)*+(\w++) = (.*)"
_PLAIN_COLUMN = r"(?U)\A(?:\w++\.)*+(?:\w++|\*)\z"
_LATERAL_VIEW = (
    r"(?U)\Aview (?:outer )?(.*\)) (?:(?!as )(\w++) )?(?:as )?(\w++(?: , \w++)*+)"
)
# Matches a subquery or name in an expression, except functions, types, date parts, interval units and literal prefixes.
_REFERENCE = r"(?U)#[0-9]++|(?<![\w.#]| as | \? |extract \( )[\w.]++(?! [(?]|\*)"
_LAMBDA_PARAMETER = r"(?U)(?<![\w.])\w++(?=(?:(?: , \w++){0,2}+ \))? - >)"
# Signs that a shape is truncated even though its brackets are balanced.
_TRUNCATED_STATEMENT = "|".join(
    [
        r"""[`'"]""",
        r"[-+*/<>=,.!]\z(?<!(?:select |distinct |set |insert |, |\.)\*)",
        r" (?:and|or|not|is|in|like|between|on|using|where|group|order|by|having|union|all|select)\z",
        r" (?:join|left|right|full|inner|outer|lateral|view|when|then|matched|update|set|insert|values)\z",
        r" between [^ ]++\z",
        r"\A(?:merge|update) (?>.* set )(?:.*, )?[\w.]++\z",
        r"\Amerge (?!(?>.* when (?:not )?matched\b).* then (?:delete|update set .|insert \*|insert ?\(.*\) ?values))",
    ]
)


def normalize_statement(text: Column | str) -> Column:
    """Lowercase a statement, strip its comments and replace literals, single- or double-quoted, with ``?``.

    A backticked identifier is encoded as a single token, which ``written_name`` decodes. An unclosed quote is preserved.
    """

    def encode_identifiers(segments: Column) -> Column:
        def encode_segment(segment: Column, index: Column) -> Column:
            is_simple_identifier = segment.rlike(
                r"(?U)\A[^\W\d][\w.]*+\z"
            ) & ~segment.isin(_CLAUSE_KEYWORDS + _EXPRESSION_KEYWORDS)
            name = when(is_simple_identifier, segment).otherwise(
                concat(lit(_ESCAPED_NAME), F.hex(segment))
            )
            return (
                when(index % 2 == 0, segment)
                .when(index + 1 < size(segments), name)
                .otherwise("`")
            )

        return array_join(transform(segments, encode_segment), "")

    stripped = lower(regexp_replace(text, _QUOTED_OR_COMMENT, "$1$2$2$3$3$4 "))
    encoded = transform(array(split(stripped, "`")), encode_identifiers)[0]
    return regexp_replace(
        normalized_shape(replace(encoded, lit('""'), lit("?"))), r" \. ?|\. ", "."
    )


def is_complete(shape: Column) -> Column:
    """Check that a statement shape shows no sign of truncation. This is a heuristic, not full syntax validation."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(shape, lit(pattern))

    is_balanced = (count_matches(r"[(\[]") == count_matches(r"[)\]]")) & (
        count_matches(r"\bcase\b") <= count_matches(r"\bend\b")
    )
    return is_balanced & ~shape.rlike(_TRUNCATED_STATEMENT)


def written_name(name: Column | str) -> Column:
    """Decode an optionally qualified name from a shape back to the text between its backticks."""

    def decode_part(part: Column) -> Column:
        hex_digits = regexp_extract(part, rf"\A{_ESCAPED_NAME}([0-9a-f]++)\z", 1)
        return when(hex_digits != "", unhex(hex_digits).cast("string")).otherwise(part)

    return array_join(transform(split(name, r"\."), decode_part), ".")


def with_targets(shapes: DataFrame) -> DataFrame:
    """Add a ``statement`` key to each distinct ``shape``, plus the ``target_table`` and ``column_list`` it writes."""
    return shapes.withColumns(
        {
            "statement": xxhash64("shape"),
            "target_table": nullif(regexp_extract("shape", _TARGET, 1), lit("")),
            "column_list": _parse_name_list(regexp_extract("shape", _TARGET, 2)),
        }
    )


def limit_task_size(statements: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that bounds the size of item-processing tasks by scaling their number with ``statements``.

    Items are over ten times larger in memory than in a file or shuffle, and one task may sort them several times.
    """
    spark = statements.sparkSession
    task_bytes = _ITEM_BYTES_PER_CHARACTER * MAX_TASK_CHARACTERS
    num_partitions = max(
        _estimate_num_partitions(statements),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(2 * task_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return by_default(spark, settings)


def clause_items(statements: DataFrame) -> DataFrame:
    """Return the ``text`` of each comma-separated item in each ``clause``. ``branch`` numbers the SELECTs of a union."""
    token, nesting = col("token"), col("nesting")
    scope_window = Window.partitionBy("statement", "scope").orderBy("position")
    is_clause_start = (nesting == 0) & token.isin(_CLAUSE_KEYWORDS)
    in_row_list = col("clause").isin("insert", "values") & (nesting == 1)
    is_list_comma = (
        (token == ",") & (nesting == 0) & ~col("clause").eqNullSafe("lateral")
    )
    is_separator = (
        is_clause_start | is_list_comma | (token.isin("(", ",", ")") & in_row_list)
    )
    sorted_tokens = sort_array(collect_list(struct("position", token)))["token"]
    return (
        _tokenize_with_scopes(statements)
        .withColumn(
            "clause", last(when(is_clause_start, token), True).over(scope_window)
        )
        .withColumn(
            "branch", count_if(is_clause_start & (token == "select")).over(scope_window)
        )
        .withColumn("item", count_if(is_separator).over(scope_window))
        .filter(~is_separator)
        .groupBy("statement", "scope", "branch", "item", "clause")
        .agg(array_join(sorted_tokens, " ").alias("text"))
    )


def extract_relations(items: DataFrame) -> DataFrame:
    """Return each table or ``#scope`` that a branch reads, with its ``position`` and column qualifiers.

    A CTE is visible from its definition to the end of the enclosing scope, and later definitions shadow earlier ones.
    An alias hides the table's own name.
    """
    name = regexp_extract("text", _RELATION, 1)
    definitions = collect_list(struct("subquery", col("scope").alias("until"))).alias(
        "definitions"
    )
    ctes = _get_ctes(items).groupBy("statement", "relation").agg(definitions)
    visible_ctes = F.filter(
        "definitions", lambda cte: col("scope").between(cte.subquery, cte.until)
    )
    alias = regexp_extract("text", _RELATION, 2)
    table_names = array(name, substring_index(name, ".", -1))
    qualifiers = when(alias.isin("", *_KEYWORDS_AFTER_TABLE), table_names).otherwise(
        array(alias)
    )
    return (
        items.filter(
            col("clause").isin("from", "join", "using", "into", "update") & (name != "")
        )
        .withColumns(
            {
                "relation": name,
                "qualifiers": qualifiers,
                "is_target": col("clause").isin("into", "update"),
            }
        )
        .join(ctes, ["statement", "relation"], "left")
        .withColumn(
            "relation",
            coalesce(concat(lit("#"), array_max(visible_ctes.subquery)), "relation"),
        )
        .select(
            "statement",
            "scope",
            "branch",
            col("item").alias("position"),
            "relation",
            "qualifiers",
            "is_target",
        )
    )


def extract_lateral_views(items: DataFrame) -> DataFrame:
    """Return each lateral view's generator ``expression``, output ``columns`` and column qualifiers."""
    expression, alias, columns = (
        regexp_extract("text", _LATERAL_VIEW, group) for group in (1, 2, 3)
    )
    views = items.filter((col("clause") == "lateral") & (expression != ""))
    parsed_fields = {
        "expression": expression,
        "qualifiers": array(alias),
        "columns": _parse_name_list(columns),
    }
    return views.withColumns(parsed_fields).drop("clause", "text")


def get_cte_column_lists(items: DataFrame) -> DataFrame:
    """Return the ``scope`` and ``column_list`` of each CTE that declares column aliases."""
    aliased_ctes = _get_ctes(items).filter(size("column_list") > 0)
    return aliased_ctes.select(
        "statement", col("subquery").alias("scope"), "column_list"
    )


def outputs_of(items: DataFrame, column_lists: DataFrame) -> DataFrame:
    """Return the ordinal (``place``), ``name`` and ``expression`` of every column a branch selects, sets or inserts."""
    clause = col("clause")
    is_star = col("text") == "*"
    text = regexp_replace("text", r"\A(?:distinct|all) ", "")

    def extract_group(pattern: str, group: int) -> Column:
        return nullif(regexp_extract(text, pattern, group), lit(""))

    column_name = when(text.rlike(_PLAIN_COLUMN), substring_index(text, ".", -1))
    name = coalesce(
        extract_group(_ALIASED_EXPRESSION, 2), column_name, concat(lit("_c"), "place")
    )
    clause_window = Window.partitionBy("statement", "scope", "branch", clause).orderBy(
        "item"
    )
    # A union takes its column names from its first branch, and a MERGE's values take theirs from its column list.
    ordinal_window = Window.partitionBy(
        "statement", "scope", clause == "select", clause == "set", "place"
    ).orderBy("item")
    inherited_name = first(nullif("name", lit("*")), True).over(ordinal_window)
    is_positional = (clause != "set") & (col("name") != "*")
    declared_name = get("column_list", col("place").cast("int"))
    return (
        items.filter(clause.isin("select", "set", "insert", "values"))
        .join(column_lists, ["statement", "scope"], "left")
        .withColumn(
            "place", count_if((clause == "select") | ~is_star).over(clause_window) - 1
        )
        .withColumn(
            "name",
            when((clause == "set") & ~is_star, extract_group(_ASSIGNMENT, 1)).otherwise(
                name
            ),
        )
        .withColumn(
            "expression",
            coalesce(
                when(clause == "set", extract_group(_ASSIGNMENT, 2)),
                extract_group(_ALIASED_EXPRESSION, 1),
                text,
            ),
        )
        .withColumn(
            "given_name", when(is_positional, coalesce(declared_name, inherited_name))
        )
        .filter((clause != "insert") | is_star)
        .select(
            "statement",
            "scope",
            "branch",
            "place",
            coalesce("given_name", "name").alias("name"),
            "expression",
        )
        .filter(all_not_null("name"))
    )


def is_column_or_star(expression: Column) -> Column:
    """Check whether an expression is a bare column or star, optionally qualified."""
    return expression.rlike(_PLAIN_COLUMN)


def extract_references(expression: Column) -> Column:
    """Return the distinct column and ``#scope`` subquery references in an expression, excluding lambda parameters."""
    matches = regexp_extract_all(expression, lit(_REFERENCE), 0)
    candidates = when(is_column_or_star(expression), array(expression)).otherwise(
        matches
    )

    def filter_references(lambda_params: Column) -> Column:
        names = array_except(candidates, lit(_EXPRESSION_KEYWORDS))
        return F.filter(
            names,
            lambda name: ~array_contains(lambda_params, substring_index(name, ".", 1)),
        )

    return transform(
        array(regexp_extract_all(expression, lit(_LAMBDA_PARAMETER), 0)),
        filter_references,
    )[0]


def strip_qualifier(reference: Column, qualifiers: Column | str) -> Column:
    """Strip the first matching qualifier, leaving the column and any nested fields. Return null if none matches."""
    matched_qualifier = get(
        F.filter(qualifiers, lambda name: reference.startswith(concat(name, lit(".")))),
        0,
    )
    return substr(reference, length(matched_qualifier) + 2)


def _parse_name_list(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"(?U)(\w+)[^,]*"))


def _get_ctes(items: DataFrame) -> DataFrame:
    name, columns, subquery = (
        regexp_extract("text", _CTE_DEFINITION, group) for group in (1, 2, 3)
    )
    parsed_fields = {
        "relation": name,
        "column_list": _parse_name_list(columns),
        "subquery": subquery.try_cast("int"),
    }
    return items.filter((col("clause") == "with") & (name != "")).withColumns(
        parsed_fields
    )


def _estimate_num_partitions(statements: DataFrame) -> int:
    """Estimate the partition count from the total text length, using at least one per core if there is enough work.

    Adaptive query execution would size partitions by the compressed text, which is a thousandth the size of its tokens.
    """
    total_chars = statements.agg(F.sum(length("shape"))).first()[0] or 1
    parallelism = min(
        statements.sparkSession.sparkContext.defaultParallelism,
        total_chars / _MIN_TASK_CHARACTERS,
    )
    return math.ceil(max(total_chars / MAX_TASK_CHARACTERS, parallelism))


def _tokenize_with_scopes(statements: DataFrame) -> DataFrame:
    """Return one row per token, with its ``scope`` (subquery) and its parenthesis ``nesting`` within that scope.

    A scope's ID is the position of its closing parenthesis, and it appears in its parent as the token ``#<id>``.
    Any scope it reads from therefore has a smaller ID.
    """
    token = col("token")
    statement_window = Window.partitionBy("statement").orderBy("position")
    is_open_paren = token == "("
    is_close_paren = token == ")"
    opens_scope = is_open_paren & col("holds_query")
    closes_scope = is_close_paren & col("holds_query")

    def compute_depth(opening: Column, closing: Column) -> Column:
        return (
            count_if(opening).over(statement_window)
            - count_if(closing).over(statement_window)
            + closing.cast("int")
        )

    def forward_fill(opening: Column, value: Column, level_col: str) -> Column:
        return last(when(opening, value), True).over(
            Window.partitionBy("statement", level_col).orderBy("position")
        )

    text = regexp_replace(
        regexp_replace("shape", _AMBIGUOUS_TOKENS, ""),
        _PARENTHESIZED_QUERY,
        "$1 select * from ",
    )
    closing_position = F.max("position").over(
        Window.partitionBy("statement", "bracket")
    )
    return (
        statements.repartition(_estimate_num_partitions(statements), "statement")
        .select(
            "statement",
            posexplode(regexp_extract_all(text, lit(_TOKEN), 0)).alias(
                "position", "token"
            ),
        )
        .withColumns(
            {
                "depth": compute_depth(is_open_paren, is_close_paren),
                "next": lead(token).over(statement_window),
            }
        )
        .withColumn(
            "holds_query",
            forward_fill(
                is_open_paren, col("next").isin("select", "with"), "depth"
            ).eqNullSafe(True),
        )
        .withColumn("level", compute_depth(opens_scope, closes_scope))
        .withColumn(
            "bracket", forward_fill(opens_scope, struct("position", "depth"), "level")
        )
        .withColumn(
            "scope",
            when(isnull("bracket"), OUTERMOST_SCOPE).otherwise(closing_position),
        )
        .filter(~closes_scope)
        .select(
            "statement",
            "position",
            when(opens_scope, lag("scope").over(statement_window))
            .otherwise(col("scope"))
            .alias("scope"),
            when(opens_scope, concat(lit("#"), "scope"))
            .otherwise(token)
            .alias("token"),
            (col("depth") - coalesce("bracket.depth", lit(0))).alias("nesting"),
        )
    )
