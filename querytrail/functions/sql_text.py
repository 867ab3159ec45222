"""Column expressions that fingerprint and normalize SQL statements and extract their table names.

Every repeated group in these patterns is possessive. Java matches those iteratively rather than recursively,
so a statement with a list of a hundred thousand values cannot overflow the stack. Each pattern begins with a
single-character check, which avoids evaluating alternations and lookbehinds at nearly every position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    unhex,
    when,
)

_REST_OF_LITERAL = r"(?<=('))[^']*+'(?:'[^']*+')*+"  # '' is an escaped quote; group 1 is the opening quote
_REST_OF_LINE_COMMENT = r"(?<=-)-[^\n]*+"
_REST_OF_BLOCK_COMMENT = r"(?<=/)\*.*?\*/"
_LITERAL_OR_LINE_COMMENT = rf"['-](?:{_REST_OF_LITERAL}|{_REST_OF_LINE_COMMENT})"
_LITERAL_OR_COMMENT = (
    rf"(?s)['/-](?:{_REST_OF_LITERAL}|{_REST_OF_LINE_COMMENT}|{_REST_OF_BLOCK_COMMENT})"
)
_BEFORE_UNCLOSED_COMMENT = rf"\A(?:[^'/-]++|{_LITERAL_OR_COMMENT}|(?!/\*).)*+"
_NUMBER = r"[0-9](?<![a-z0-9_].)[0-9]*+(?:\.[0-9]++)?"
_QUOTED_OR_DIGITS = r"['0-9](?:(?<=')[^']*+'|(?<!')[0-9]*+)"
_IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"
_PLACEHOLDER_LIST = r"\?(?: ?, ?\?)++"
_TABLE_AFTER_KEYWORD = (
    r"\s(?<=\w\s)"  # the first whitespace character after a word,
    r"(?=\s*+(\w++\.\w++\.\w++))"  # followed by a fully qualified table name
    r"(?i)(?<=(?<!\w)(?:from|join|using|into|update|table)\s)"  # and preceded by a keyword
)


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of ``text``, used to avoid shuffling full statements."""
    return unhex(sha2(text, 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""

    def to_lowercase(value: Column) -> Column:
        translated = translate(value, string.ascii_uppercase, string.ascii_lowercase)
        return when(octet_length(value) == length(value), lower(value)).otherwise(
            translated
        )

    return transform(array(text), to_lowercase)[0]


def mask_literals_and_strip_comments(text: Column | str) -> Column:
    """Replace string literals with ``?`` and strip comments in one pass, so that neither is matched inside the other.

    If one block comment is unclosed, all later ones are too. Skipping those keeps the running time linear.
    """
    text = col(text) if isinstance(text, str) else text

    def mask_with_unclosed_comment(prefix: Column) -> Column:
        masked_suffix = regexp_replace(
            substr(text, length(prefix) + 1), _LITERAL_OR_LINE_COMMENT, "$1$1"
        )
        return concat(
            regexp_replace(prefix, _LITERAL_OR_COMMENT, "$1$1"), masked_suffix
        )

    two_pass_result = transform(
        array(regexp_extract(text, _BEFORE_UNCLOSED_COMMENT, 0)),
        mask_with_unclosed_comment,
    )[0]
    may_be_unclosed = text.contains("/*") & substring_index(text, "*/", -1).contains(
        "/*"
    )
    stripped = when(may_be_unclosed, two_pass_result).otherwise(
        regexp_replace(text, _LITERAL_OR_COMMENT, "$1$1")
    )
    return replace(stripped, lit("''"), lit("?"))


def normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def normalized_shape(text: Column | str) -> Column:
    """Normalize a statement: mask literals, strip comments, lowercase it and collapse whitespace and value lists."""
    masked = regexp_replace(
        ascii_lower(mask_literals_and_strip_comments(text)), _NUMBER, "?"
    )
    return regexp_replace(normalize_whitespace(masked), _PLACEHOLDER_LIST, "?")


def masked_shape(text: Column | str) -> Column:
    """Replace quoted strings and digit sequences with ``?``. Case and whitespace are kept to distinguish clients."""
    return regexp_replace(text, _QUOTED_OR_DIGITS, "?")


def table_names(text: Column | str) -> Column:
    """Extract the ``catalog.schema.table`` names after keywords such as FROM or INTO, lowercased and in order."""
    names = regexp_extract_all(replace(text, lit("`")), lit(_TABLE_AFTER_KEYWORD), 1)
    return transform(names, lambda name: lower(name))
