"""Parse delimited and fixed-width lines into fields, and serialize fields into delimited lines."""

import re
import string
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PADDING_CHARS = " \t"

# Case-sensitive tokens that feed producers write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers match a field of any length without backtracking.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def strip_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(PADDING_CHARS)) == ""


def ascii_lower(name: Column) -> Column:
    """Lowercase ASCII letters only, independent of locale."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def replace_null_tokens(column: str) -> Column:
    """Replace any value in ``NULL_TOKENS`` with null."""
    return F.expr(f"IF({column} IN {NULL_TOKENS}, NULL, {column})")


def split_fixed_width(line: Column, widths: Sequence[int]) -> list[Column]:
    """Split a line into fields of the given character widths and trim their padding.

    Indexing into a UTF-8 string takes a linear scan, so the line is split in half recursively
    instead of being scanned from the start for every field.
    """
    if len(widths) == 1:
        return [F.btrim(line, F.lit(PADDING_CHARS))]
    left = widths[: len(widths) // 2]
    right = widths[len(widths) // 2 :]
    head = F.substring(line, 1, sum(left))
    tail = F.substring(line, sum(left) + 1, sum(right))
    return split_fixed_width(head, left) + split_fixed_width(tail, right)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on separators outside quotes. The fields keep their quotes."""
    escaped_sep = re.escape(separator)
    field = f'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{escaped_sep}]*+)'
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(
        F.split(line, escaped_sep)
    )


def quote_field(value: Column) -> Column:
    """Wrap a value in quotes, escaping embedded quotes by doubling them."""
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def unquote(field: Column) -> Column:
    """Unquote a field from :func:`split_fields`. Text after the closing quote is kept unchanged."""
    content, suffix = (
        F.regexp_extract(field, f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def split_values(line: Column, separator: str) -> Column:
    """Split a line into unquoted values. Lines without quotes skip the per-field processing."""
    unquoted = F.transform(split_fields(line, separator), unquote)
    return F.when(line.contains('"'), unquoted).otherwise(
        F.split(line, re.escape(separator))
    )


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Return true if the line ends inside a quoted field."""
    escaped_sep = re.escape(separator)
    closed_field = (
        f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{escaped_sep}]*+{escaped_sep}'
    )
    return line.contains('"') & line.rlike(
        f'^(?:{closed_field})*+"{_QUOTED_CONTENT_PATTERN}\\z'
    )


def is_well_quoted(record: Column, separator: str) -> Column:
    """Return true if every field is either fully quoted or contains no quotes."""
    escaped_sep = re.escape(separator)
    field = f'(?:"{_QUOTED_CONTENT_PATTERN}"|[^"{escaped_sep}]*+)'
    return record.rlike(f"^{field}(?:{escaped_sep}{field})*+\\z")


def parse_header(header: Column, separator: str) -> Column:
    """Parse a header line into column names, ignoring any leading byte-order mark."""
    text = F.regexp_replace(strip_carriage_return(header), f"^{BYTE_ORDER_MARK}", "")
    return F.transform(split_fields(text, separator), unquote)


def find_header_indices(header_names: Column, columns: Iterable[str]) -> Column:
    """Return the zero-based header index of each of ``columns``, or -1 if it is missing."""
    return F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )


def join_fields(columns: Iterable[str], separator: str) -> Column:
    """Serialize columns as one delimited line: untrimmed, nulls as empty fields, quoted only where needed."""

    def needs_quotes(text: Column) -> Column:
        return reduce(
            or_, (text.contains(char) for char in (separator, '"', "\r", "\n"))
        )

    unescaped = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    escaped = [
        F.when(needs_quotes(text), quote_field(text)).otherwise(text)
        for text in unescaped
    ]
    any_needs_quotes = needs_quotes(F.concat(*unescaped))
    return F.when(any_needs_quotes, F.concat_ws(separator, *escaped)).otherwise(
        F.concat_ws(separator, *unescaped)
    )
