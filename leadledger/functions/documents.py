"""Parsers for CSV and JSON documents stored in string columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from leadledger.functions.columns import evaluate_once
from leadledger.functions.text import or_empty

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+(?:""[^"]*+)*+")?[^,]*+),'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_lines(content: Column | str) -> Column:
    """Split CSV text on LF or CRLF line endings, dropping empty lines."""
    return array_remove(split(or_empty(content), r"\r?\n"), "")


def csv_cells(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Unlike from_csv, this needs no fixed column order."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def unquoted(cell: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape its doubled quotes."""
    inner = cell.substr(lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


def with_json_object(
    df: DataFrame, output_col: str, json_expr: str, schema_ddl: str
) -> DataFrame:
    """Parse JSON into a struct column, which is null unless the input is exactly one valid object.

    `json_expr` is a SQL expression. A value of the wrong type becomes null, and the other elements
    of an array keep their positions.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is
    wrapped in an array and followed by a sentinel, which is the second element only if the input is
    exactly one well-formed value. The sentinel is a hash of the input, so the input cannot spoof it.
    """
    for parse_col in _build_parse_columns(output_col, json_expr, schema_ddl):
        df = df.withColumn(output_col, parse_col)
    return df


@cache
def _build_parse_columns(
    output_col: str, json_expr: str, schema_ddl: str
) -> tuple[Column, Column]:
    text = expr(json_expr)
    schema = StructType.fromDDL(schema_ddl)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"list":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}'))

    def parse(*field_ddls: str) -> Column:
        element_type = f"struct<{', '.join([*field_ddls, '_seal string'])}>"
        return from_json(
            wrapped,
            f"list array<{element_type}>, _corrupt_record string",
            _STRICT_JSON_OPTIONS,
        )

    def is_well_formed(parsed: Column) -> Column:
        return get(parsed["list"], 1)["_seal"] == sentinel

    typed = col(output_col)
    fast_path = when(is_well_formed(typed), get(typed["list"], 0).dropFields("_seal"))
    # One bad element makes the typed parser discard a whole array, so fall back to per-field parsing.
    fallback = when(is_well_formed(parse()), _parse_json_by_field(text, schema))
    document = when(typed["_corrupt_record"].isNull(), fast_path).otherwise(fallback)
    return evaluate_once(parse(schema_ddl)), evaluate_once(document)


def _parse_json_by_field(text: Column, schema: StructType) -> Column:
    """Parse each field of a JSON object, and each element of its struct arrays, independently."""

    def parse_field(field: StructField) -> Column:
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            elements = from_json(
                text, f"{field.name} array<string>", _STRICT_JSON_OPTIONS
            )[field.name]
            return transform(
                elements, lambda x: _parse_json_by_field(x, data_type.elementType)
            )
        return from_json(text, StructType([field]), _STRICT_JSON_OPTIONS)[field.name]

    return struct(*[parse_field(field).alias(field.name) for field in schema])
