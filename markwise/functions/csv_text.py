"""Functions for parsing CSV text stored in a column.

Mark sheets vary in column count, and a rejected line must be reported with its line number and raw
text. Spark's CSV reader supports neither, so uploads are parsed with string functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

# Uploads above this size are repartitioned across tasks in blocks of lines.
LARGE_FILE_BYTES = 500_000
LINES_PER_BLOCK = 500

_BYTE_ORDER_MARK = "\ufeff"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD = r'(?s)\A"(.*)"\z'
_NUMBER = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_WHOLE_NUMBER = r"\A *(-?[0-9]+)(\.0+)? *\z"
_DECIMAL_TYPE = "decimal(37,18)"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def lines(text: Column) -> Column:
    """Split text into lines, removing the BOM and line endings. Null or empty text yields one empty line."""
    return F.split(strip_byte_order_mark(F.coalesce(text, F.lit(""))), r"\r?\n", -1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(_QUOTED_FIELD), unquoted).otherwise(field)


def fields(line: Column) -> Column:
    """Split a line into its comma-separated fields, unquoted but otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",", -1)
    )


def explode_numbered_lines(
    file_lines: Column, first: Column | int = 1, split: Column | bool = True
) -> Column:
    """Explode lines into rows of `lineno` (starting at `first`), `line` and `fields` (null unless `split`).

    Splitting inside the generator prevents downstream filters from re-evaluating the split in every predicate.
    """

    def to_line_struct(line: Column, index: Column) -> Column:
        line_fields = F.when(F.lit(split), fields(line))
        return F.struct(
            (index + first).alias("lineno"),
            line.alias("line"),
            line_fields.alias("fields"),
        )

    return F.inline(F.transform(file_lines, to_line_struct))


def is_large(text: str) -> Column:
    """Check whether an upload is too large to parse in a single task."""
    return F.coalesce(F.octet_length(text), F.lit(0)) > LARGE_FILE_BYTES


def repartition_and_split(lines_df: DataFrame) -> DataFrame:
    """Repartition the `explode_numbered_lines` output of large files, then parse `fields` in parallel."""
    repartitioned_df = lines_df.repartition(
        "fileid", F.floor(F.col("lineno") / LINES_PER_BLOCK)
    )
    file_cols = lines_df.drop("lineno", "line", "fields").columns
    return repartitioned_df.select(
        *file_cols, explode_numbered_lines(F.array("line"), first=F.col("lineno"))
    )


def field_at(line_fields: Column | str, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(line_fields, index), F.lit(""))


def is_number(field: Column) -> Column:
    """Check whether a field is ASCII digits with an optional minus sign and decimals, ignoring surrounding spaces."""
    return field.rlike(_NUMBER)


def number(field: Column) -> Column:
    """Parse the field as a double, or return null if it fails `is_number`."""
    return F.when(is_number(field), field.try_cast("double"))


def whole_number(field: Column) -> Column:
    """Parse the field as a 32-bit integer: '3.0' becomes 3, while '3.5' becomes null."""
    return F.regexp_extract(field, _WHOLE_NUMBER, 1).try_cast("int")


def cast_field(field: Column, schema_field: StructField) -> Column:
    """Convert the field to a string, double or integer column with the type and name of `schema_field`."""
    if isinstance(schema_field.dataType, DoubleType):
        field = number(field)
    elif isinstance(schema_field.dataType, IntegerType):
        field = whole_number(field)
    return field.alias(schema_field.name)


def exact_sum(numbers: Column) -> Column:
    """Sum an array of numeric strings using decimal arithmetic, so that 0.1 + 0.2 equals 0.3.

    Falls back to doubles on decimal overflow.
    """
    decimal_sum = F.aggregate(
        numbers,
        F.lit(0).cast(_DECIMAL_TYPE),
        lambda acc, x: (acc + x.try_cast(_DECIMAL_TYPE)).try_cast(_DECIMAL_TYPE),
    )
    double_sum = F.aggregate(
        numbers, F.lit(0.0), lambda acc, x: acc + x.try_cast("double")
    )
    return F.coalesce(decimal_sum.cast("double"), double_sum)


def format_plain_decimal(value: Column) -> Column:
    """Format a double without scientific notation, so that `number` can parse it."""
    text = value.cast("string")
    fixed_point = F.format_string("%.18f", value)
    return F.when(
        text.contains("E"), F.regexp_replace(fixed_point, r"(?<=[0-9])0+\z", "")
    ).otherwise(text)
