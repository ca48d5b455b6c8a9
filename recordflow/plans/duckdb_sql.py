"""SQL fragments for DuckDB that state what the queries compute.

The queries' reference SQL (the ``*_SQL`` constants beside each plan) runs on
DuckDB over the same tables, registered as views under their table names, and
the tests compare it with the Spark result. It is written independently of the
Spark plans: UTF-8 repair works on the hex form of the bytes, words come from
``regexp_extract_all``, and UTF-16 length adds one per character beyond U+FFFF.
"""

from __future__ import annotations

# Well-formed UTF-8 sequences, as hex digit pairs (Unicode Table 3-7).
_UTF8_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9ABCEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
# Maximal subparts of an ill-formed sequence: the longest cut-off prefix of a
# valid sequence, else a single byte. Each becomes one U+FFFD (EF BF BD).
_UTF8_SUBPART = (
    "F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F48[0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
    "|E0[AB][0-9A-F]|E[1-9ABCEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|[0-9A-F]{2}"
)

WS = "[ \\t\\n\\x0B\\f\\r]"
NON_WS = "[^ \\t\\n\\x0B\\f\\r]"


def decoded(col: str) -> str:
    """Bytes to text with every maximal invalid subsequence replaced by U+FFFD."""
    marked = (
        f"regexp_replace(hex({col}), '((?:{_UTF8_VALID})+)|({_UTF8_SUBPART})', '\\1<\\2>', 'g')"
    )
    fixed = f"replace(regexp_replace({marked}, '<[0-9A-F]+>', 'EFBFBD', 'g'), '<>', '')"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE decode(unhex({fixed})) END"


def is_valid(col: str) -> str:
    """True when the bytes are well-formed UTF-8."""
    return f"regexp_full_match(hex({col}), '(?:{_UTF8_VALID})*')"


def words(text: str) -> str:
    """The list of words of a text, as Java's split on white-space runs gives them."""
    lead = f"({text} = '' OR (regexp_matches({text}, '^{WS}') AND regexp_matches({text}, '{NON_WS}')))"
    return (
        f"list_concat(CASE WHEN {lead} THEN [''] ELSE []::VARCHAR[] END, "
        f"regexp_extract_all({text}, '{NON_WS}+'))"
    )


def utf16_length(text: str) -> str:
    return (
        f"CAST(length({text}) + length(regexp_replace({text}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) "
        "AS INTEGER)"
    )


def null_text(text: str) -> str:
    return f"coalesce({text}, 'null')"
