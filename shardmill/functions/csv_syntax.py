"""Split CSV text into fields, and format values as CSV fields.

A field that starts with a double quote extends to its closing quote or the end of the text, and a
doubled quote inside it is an escaped quote. Text between a closing quote and the next delimiter is
dropped. Other quotes and backslashes are literal characters. The delimiter is a column, so files
with different dialects can share one scan.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rlike,
    rpad,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# In these patterns "@" is a placeholder for the delimiter. Possessive quantifiers keep matching linear
# in the length of the text and avoid a JVM stack overflow on long fields.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_NEXT_FIELD = f'@("{_INSIDE_QUOTES}|[^@]*+)[^@]*+'
_CLOSED_FIELD = f'(?:"{_INSIDE_QUOTES}"|(?!"))[^@]*+'
_ENDS_INSIDE_QUOTES = rf'^(?:{_CLOSED_FIELD}@)*+"{_INSIDE_QUOTES}\z'


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("@"), concat(lit("\\"), delimiter))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field. ``_NEXT_FIELD`` captures the opening quote but not the closing one."""
    unescaped = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split a record into an array of field values. Most records have no quotes and need only a plain split."""
    fields = regexp_extract_all(
        concat(delimiter, text), _build_pattern(_NEXT_FIELD, delimiter)
    )
    plain_fields = split(text, _build_pattern("@", delimiter))
    return when(text.contains('"'), transform(fields, _unquote)).otherwise(plain_fields)


def ends_inside_quotes(
    line: Column, delimiter: Column, *, starts_inside: bool
) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = rlike(text, _build_pattern(_ENDS_INSIDE_QUOTES, delimiter))
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def parse_header(header: Column, delimiter: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names, removing any byte order mark."""
    fields = split_fields(regexp_replace(header, f"^{BYTE_ORDER_MARK}", ""), delimiter)
    return transform(fields, lambda field: lower(trim(field)))


def as_field(text: Column) -> Column:
    """Format a value as a comma-delimited CSV field, quoting it if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike('[",\r\n]'), quoted), text, lit(""))


def format_plain_decimal(number: Column) -> Column:
    """Format a positive double as a decimal string that round-trips exactly, without scientific notation."""
    text = number.cast("string")
    digits = replace(substring_index(text, "E", 1), lit("."))
    point_pos = substring_index(text, "E", -1).try_cast("int") + 1
    small_text = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    large_text = format_string(
        "%s.%s0", rpad(digits, point_pos, lit("0")), substr(digits, point_pos + 1)
    )
    return (
        when(~text.contains("E"), text)
        .when(point_pos <= 0, small_text)
        .otherwise(large_text)
    )
