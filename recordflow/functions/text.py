"""Column expressions for text carried in topic records.

Topic keys and values arrive as bytes. Every job decodes them the same way a
Java consumer does (UTF-8, each maximal invalid byte subsequence replaced by
U+FFFD) and measures strings the way Java does (UTF-16 code units). All of it is
built from Spark's own functions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that Java's regex class \s matches:
# space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
NON_WHITESPACE = "[^ \\t\\n\\x0B\\f\\r]"


def decode_utf8(col: Column) -> Column:
    """Bytes to text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def encode_utf8(col: Column) -> Column:
    """Text to its UTF-8 bytes."""
    return col.cast("binary")


def is_valid_utf8(col: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(col.cast("string"))


def reencode_utf8(col: Column) -> Column:
    """Decode and encode again: valid bytes pass unchanged, invalid ones are repaired."""
    return encode_utf8(decode_utf8(col))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length() counts it.

    Characters beyond U+FFFF take two units, so this differs from Spark's
    length(), which counts code points. Such a character takes 4 bytes in
    UTF-8, 3 more than it counts as a code point; a string whose byte count
    exceeds its code-point count by less than 3 has none, and for it (nearly
    every word) the cheap code-point count is the answer.
    """
    chars = F.length(col)
    return F.when(F.octet_length(col) - chars < 3, chars).otherwise(
        F.shiftright(F.octet_length(F.encode(col, "UTF-16BE")), 1)
    ).cast("int")


def split_words(col: Column) -> Column:
    """Words of a text the way Java's ``text.split("\\\\s+")`` returns them.

    Words are maximal runs of non-white-space characters. Java keeps one empty
    first word when the text is empty, or starts with white space and holds some
    other character; white space alone gives no words at all.
    """
    words = F.regexp_extract_all(col, F.lit(NON_WHITESPACE + "+"), F.lit(0))
    leading_empty = (col == F.lit("")) | (
        col.rlike("^" + ASCII_WHITESPACE) & col.rlike(NON_WHITESPACE)
    )
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def text_or_null(col: Column) -> Column:
    """Text as Java's string concatenation shows it: null prints as ``null``."""
    return F.coalesce(col, F.lit("null"))
