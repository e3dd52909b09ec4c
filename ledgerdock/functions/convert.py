"""Strict type conversions that return null instead of altering a value.

Spark's casts trim whitespace, round numbers and truncate timestamps to dates, none of which is
acceptable in an import.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerdock.errors import SchemaError
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import matches_whole, quote

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}


def type_name(data_type: DataType) -> str:
    """Return a type's DDL string. Unlike `simpleString`, this quotes nested field names."""
    match data_type:
        case StructType():
            fields = [
                f"{quote(field.name)}: {type_name(field.dataType)}"
                for field in data_type
            ]
            return f"STRUCT<{', '.join(fields)}>"
        case ArrayType():
            return f"ARRAY<{type_name(data_type.elementType)}>"
        case MapType():
            return (
                f"MAP<{type_name(data_type.keyType)}, {type_name(data_type.valueType)}>"
            )
    return data_type.simpleString().upper()


def parse_text(text: str, target: DataType, formats: Formats) -> str:
    """Parse the whole, untrimmed string as `target`; null if it cannot be parsed exactly."""
    match target:
        case StringType():
            return text
        case BooleanType():
            is_boolean = matches_whole(text, "(?i:true|false)")
            normalized = (
                f"if(octet_length({text}) IN (4, 5) AND {is_boolean}, {text}, NULL)"
            )
        case DecimalType():
            normalized = formats.plain_number(text, target.scale)
        case NumericType():
            normalized = formats.plain_number(text)
        case DateType():
            normalized = formats.iso_date(text)
        case TimestampNTZType() | TimestampType():
            normalized = formats.iso_timestamp(text)
        case _:
            raise SchemaError(f"text cannot be read as {type_name(target)}")
    return f"try_cast({normalized} AS {type_name(target)})"


def convert(value: str, source: DataType, target: DataType, formats: Formats) -> str:
    """Convert a value of any type to `target`; null if the conversion fails or is lossy."""
    if is_lossless_cast(source, target):
        return f"CAST({value} AS {type_name(target)})"
    if isinstance(source, StringType):
        return parse_text(value, target, formats)
    converted = f"try_cast({value} AS {type_name(target)})"
    return (
        f"if(try_cast({converted} AS {type_name(source)}) = {value}, {converted}, NULL)"
    )


def is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Check whether `target` can represent every `source` value, so no validation is needed."""
    if isinstance(source, NullType) or type_name(source) == type_name(target):
        return True
    if isinstance(source, IntegralType):
        if isinstance(target, IntegralType):
            return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
        source = DecimalType(_INTEGER_DIGITS[source], 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_part_fits = (
            target.precision - target.scale >= source.precision - source.scale
        )
        return integer_part_fits and target.scale >= source.scale
    return (source, target) == (FloatType(), DoubleType())


def rejection_reason(text: str, target: DataType, formats: Formats) -> str:
    """Classify a `parse_text` failure as bad_format, out_of_range or would_round; else null."""
    would_round = "false"
    match target:
        case IntegralType():
            well_formed = f"{formats.plain_number(text)} NOT LIKE '%.%'"
        case DecimalType():
            number = formats.plain_number(text)
            well_formed = f"{number} IS NOT NULL"
            integer_part = f"substring_index({number}, '.', 1)"
            would_round = f"try_cast({integer_part} AS {type_name(target)}) IS NOT NULL"
        case _:
            # 1111-11-11 11:11:11 is a valid timestamp, so masking with 1s tests only the format.
            masked = f"regexp_replace({text}, '[0-9]', '1')"
            well_formed = f"{parse_text(masked, target, formats)} IS NOT NULL"
    return f"""
        CASE WHEN {text} != '' AND {parse_text(text, target, formats)} IS NULL THEN
          CASE
            WHEN {would_round} THEN 'would_round'
            WHEN {well_formed} THEN 'out_of_range'
            ELSE 'bad_format'
          END
        END"""
