"""Strict parsing of CSV lines.

``from_csv`` silently repairs stray and unclosed quotes and needs the field count in advance, so it can neither
detect malformed lines nor parse lines from files with different headers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking and stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, or return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.transform(quoted_fields, _unquote),
    )
