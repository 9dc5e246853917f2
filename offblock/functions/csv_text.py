"""Column expressions for parsing a CSV line into fields.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote, or
to the end of the line. Within it, a doubled quote is an escaped quote, and text after the closing
quote is appended to the field. Other quotes and backslashes are literal, and nothing is trimmed.

Spark's CSV reader cannot distinguish blank fields from missing ones and handles stray quotes
differently, both of which affect whether a line is valid here. The regex quantifiers are
possessive, so parsing is linear in the line length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

_COMMA_AND_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'
_COMMA_AND_QUOTED_RUNS = r',"[^"]*+"?(?:"[^"]*+"?)*+'
# A doubled quote is matched as the boundary between two adjacent quoted sections.
_LEADING_QUOTED_RUN = r'\G"([^"]*+)(?:"(?=("?)))?'


def raw_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes. An empty line has no fields."""
    with_leading_comma = when(line == "", line).otherwise(concat(lit(","), line))
    return regexp_extract_all(with_leading_comma, lit(_COMMA_AND_FIELD), 1)


def raw_fields_at(line: Column, positions: Iterable[int]) -> Column:
    """Split a line faster than ``raw_fields``, matching its length and values at ``positions``.

    Quotes mostly occur in unused name and remark fields. Collapsing each quoted section to one
    quote allows a plain split; only lines with a quote in a requested field need a full parse.
    """
    split_fields = split(regexp_replace(line, _COMMA_AND_QUOTED_RUNS, ',"'), ",")
    selected_text = concat_ws(
        "", *(get(split_fields, i) for i in sorted({0, *positions}))
    )
    return when(selected_text.contains('"') | (line == ""), raw_fields(line)).otherwise(
        split_fields
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = regexp_replace(field, _LEADING_QUOTED_RUN, "$1$2")
    return when(field.startswith('"'), unescaped).otherwise(field)
