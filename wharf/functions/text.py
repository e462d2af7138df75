"""Column expressions that split delimited text and convert fields strictly.

Everything here is a plain Spark Column expression, so it runs inside the
JVM under whole-stage code generation; no Python runs per row.

CSV dialect: comma separated; a field holding a comma, a quote or an edge
space is wrapped in double quotes, and a quote inside it is doubled; an
empty unquoted field is NULL, a quoted empty field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field as written, after its leading comma: stretches without commas
# or quotes, quoted stretches, and a quote that is never closed, which counts as
# an ordinary character. The line gets a comma in front, so every match is
# non-empty and an empty first field is kept. Nothing between commas is dropped,
# and possessive repeats keep long fields linear and off the stack.
_FIELD = ',((?:[^,"]++|"[^"]*+"|")*+)'

# ``\z`` is the very end; ``$`` would let a line break follow.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?\z"


def raw_fields(line: Column) -> Column:
    """The fields of a CSV line as written, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """One written CSV field as its value: NULL when empty and unquoted,
    outer quotes removed and doubled quotes undone when quoted."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(field)


def csv_values(line: Column) -> Column:
    """The written fields of a CSV line; read values with :func:`field`."""
    return raw_fields(line)


def field(values: Column, position: int) -> Column:
    """Unquoted value at a 1-based field position, NULL when the line is shorter."""
    return unquote(F.try_element_at(values, F.lit(position)))


def integer_or_null(text: Column) -> Column:
    """bigint from integer text; NULL when the text is not an integer or overflows."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def double_or_null(text: Column) -> Column:
    """double from decimal text (optionally with an exponent); NULL otherwise."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def decimal_or_null(text: Column, precision: int, scale: int) -> Column:
    """Fixed-point number, rounded half away from zero to ``scale`` places;
    NULL when the text is not a plain number or does not fit."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(f"decimal({precision},{scale})"))


def date_or_null(text: Column) -> Column:
    """date from 'YYYY-MM-DD' text; NULL when malformed or not a real day."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def timestamp_or_null(text: Column) -> Column:
    """timestamp_ntz from 'YYYY-MM-DD HH:MM:SS[.f{1,9}]' text.

    Fractions beyond microseconds are truncated. Hour 24 with zero minutes,
    seconds and fraction is midnight at the start of the next day; any other
    out-of-range part gives NULL.
    """
    day = F.substring(text, 1, 10)
    clock = F.substring(text, 12, 8)
    fraction = F.substring(text, 21, 9)
    micros = F.rpad(F.substring(fraction, 1, 6), 6, "0")
    normal = F.concat(day, F.lit(" "), clock, F.lit("."), micros)
    hour24 = (clock == "24:00:00") & ~fraction.rlike("[1-9]")
    next_midnight = F.date_add(day.try_cast("date"), 1).cast("timestamp_ntz")
    return (
        F.when(~text.rlike(_TIMESTAMP), F.lit(None).cast("timestamp_ntz"))
        .when(hour24, next_midnight)
        .otherwise(normal.try_cast("timestamp_ntz"))
    )


def bounded_or_null(text: Column, max_chars: int) -> Column:
    """The text when it has at most ``max_chars`` characters, else NULL."""
    return F.when(F.length(text) <= max_chars, text)
