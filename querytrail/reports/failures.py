"""Reports on the causes of query failures and on successful retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from querytrail.clock import HOUR
from querytrail.functions.fields import has_status, all_not_null
from querytrail.functions.json_text import is_blank
from querytrail.functions.sql_text import fingerprint, normalize_whitespace
from querytrail.operators.lookup import join_lookup
from querytrail.operators.ordered import with_next_event
from querytrail.scratch import materialize

WILDCARD = "<*>"

_CLASS_TAG = r"\A\s*+\[([A-Z0-9_]++)\]"
_STACK_FRAME = r"\R[ \t]++(?:at [^\r\n]*+|\.\.\. [0-9]++ more)"
_VARIABLE_PATTERN = "|".join(
    [
        r"(?<!\w)(?:'[^'\n]*+')++(?!\w)",  # single-quoted text, excluding apostrophes within words
        r'"[^"\n]*+"',  # double-quoted text
        r"`[^`\n]*+`(?:\.`[^`\n]*+`)*+",  # a backtick-quoted identifier
        r"(?<![\w/])(?:[a-z0-9]++:/)?/[\w/.=%-]++",  # a path or URL
        r"(?<![\w-])[\w-]++(?:[.@][\w-]++)++",  # a qualified name, hostname or email address
        r"(?<![\w\[-])(?=[A-Za-z_-]*+[0-9])[\w-]++",  # a token containing a digit, unless it is a [CLASS] tag
    ]
)


def error_class(message: Column) -> Column:
    """Extract the leading ``[CLASS]`` tag. Return NO_MESSAGE for blank messages and UNCLASSIFIED for untagged ones."""
    tag = regexp_extract(message, _CLASS_TAG, 1)
    return (
        when(is_blank(message), "NO_MESSAGE")
        .when(tag == "", "UNCLASSIFIED")
        .otherwise(tag)
    )


def error_classes(history: DataFrame) -> DataFrame:
    """Aggregate failed queries by error class and statement type, with each group's share of all failures."""
    failures = history.filter(has_status("FAILED"))
    return (
        failures.groupBy(
            error_class(col("error_message")).alias("error_class"), "statement_type"
        )
        .agg(
            count("*").alias("failures"),
            count_distinct("user_id").alias("users"),
            F.min("query_start_time").alias("first_start"),
            F.max("query_start_time").alias("last_start"),
        )
        .withColumn(
            "failure_share", col("failures") / failures.agg(count("*")).scalar()
        )
    )


def recoveries(history: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Match each failed query to the same user's next successful run of the same text within ``max_gap``, if any."""
    join_keys = ["user_id", "text"]
    runs = history.filter(
        all_not_null("query_id", "user_id", "query_text", "query_start_time")
    )
    runs = runs.withColumn("text", fingerprint("query_text"))
    failures = runs.filter(has_status("FAILED")).select(
        *join_keys, "query_start_time", "query_id"
    )
    successes = runs.filter(has_status("FINISHED")).select(
        *join_keys, "query_start_time", "query_id"
    )
    return with_next_event(
        failures, successes, join_keys, "query_start_time", max_gap, strictly_later=True
    ).select(
        "query_id",
        "user_id",
        "query_start_time",
        col("next_event.query_id").alias("recovery_query_id"),
        col("next_event.query_start_time").alias("recovered_at"),
    )


def error_templates(history: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return each failed query with its error message template, in which ``<*>`` replaces the variable parts.

    Stack frames are removed, and quoted text, paths, qualified names and tokens containing digits are always masked.
    The remaining variables are inferred from token frequencies, following Nagappan and Vouk, "Abstracting Log Lines to
    Log Event Types" (2010). Frequencies are counted per position across distinct messages with the same token count
    and first token. A token is variable if its message's median frequency is at least ``min_variants`` times its own.
    """
    message = col("error_message")
    stripped_message = regexp_replace(coalesce(message, lit("")), _STACK_FRAME, "")
    masked_message = normalize_whitespace(
        regexp_replace(stripped_message, _VARIABLE_PATTERN, WILDCARD)
    )
    failures = materialize(
        history.filter(has_status("FAILED"))
        .select(
            "query_id",
            "query_start_time",
            error_class(message).alias("error_class"),
            masked_message.alias("masked"),
        )
        .withColumn("message_id", fingerprint("masked"))
    )
    messages = failures.groupBy("message_id", "masked").agg(
        count("*").alias("failures")
    )
    templates = materialize(_learn_templates(messages, min_variants))
    failure_counts = templates.groupBy("template").agg(
        F.sum("failures").alias("template_failures")
    )
    return join_lookup(
        failures, join_lookup(templates, failure_counts, ["template"]), ["message_id"]
    ).select(
        "query_id",
        "query_start_time",
        "error_class",
        xxhash64("template").alias("template_id"),
        "template",
        "template_failures",
    )


def _learn_templates(messages: DataFrame, min_variants: int) -> DataFrame:
    token_keys = ["family", "position", "word"]
    tokens = messages.withColumn("words", split("masked", " ")).select(
        "message_id",
        "failures",
        xxhash64(size("words"), col("words")[0]).alias("family"),
        posexplode("words").alias("position", "word"),
    )
    token_frequencies = (
        join_lookup(
            tokens,
            tokens.groupBy(*token_keys).agg(count("*").alias("messages")),
            token_keys,
        )
        .groupBy("message_id", "failures")
        .agg(
            sort_array(collect_list(struct("position", "word", "messages"))).alias(
                "words"
            )
        )
        .withColumn(
            "typical",
            explode(array(sort_array("words.messages")[shiftright(size("words"), 1)])),
        )
    )

    def mask_rare_token(token: Column) -> Column:
        return when(
            token["messages"] * min_variants > col("typical"), token["word"]
        ).otherwise(WILDCARD)

    template = array_join(transform("words", mask_rare_token), " ")
    return token_frequencies.select(
        "message_id", "failures", template.alias("template")
    )
