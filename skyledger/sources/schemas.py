"""Schema definitions and validation for the booking database exports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StructType,
)

_FLIGHT_SCHEMA = {
    "flight_id": "bigint",
    "flight_no": "string",
    "scheduled_departure": "timestamp",
    "scheduled_arrival": "timestamp",
    "departure_airport": "string",
    "arrival_airport": "string",
    "status": "string",
    "aircraft_code": "string",
    "actual_departure": "timestamp",
    "actual_arrival": "timestamp",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "aircrafts": {"aircraft_code": "string", "model": "string", "range_km": "int"},
    "airports": {
        "airport_code": "string",
        "airport_name": "string",
        "city": "string",
        "longitude": "double",
        "latitude": "double",
    },
    "bookings": {
        "book_ref": "string",
        "book_date": "timestamp",
        "total_amount": "decimal(12,2)",
    },
    "flight_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        **_FLIGHT_SCHEMA,
    },
    "flights": _FLIGHT_SCHEMA,
    "flights_v": {
        **_FLIGHT_SCHEMA,
        "departure_airport_name": "string",
        "departure_city": "string",
        "arrival_airport_name": "string",
        "arrival_city": "string",
        "scheduled_duration": "string",
        "actual_duration": "string",
    },
    "routes": {
        "flight_no": "string",
        "departure_airport": "string",
        "departure_city": "string",
        "arrival_airport": "string",
        "arrival_city": "string",
        "aircraft_code": "string",
        "duration": "string",
        "days_of_week": "array<int>",
    },
    "seats": {
        "aircraft_code": "string",
        "seat_no": "string",
        "fare_conditions": "string",
    },
    "ticket_flights": {
        "ticket_no": "string",
        "flight_id": "bigint",
        "fare_conditions": "string",
        "amount": "decimal(10,2)",
    },
    "tickets": {
        "ticket_no": "string",
        "book_ref": "string",
        "passenger_id": "string",
        "passenger_name": "string",
        "contact_data": "string",
    },
}

FLIGHT_COLUMNS = tuple(_FLIGHT_SCHEMA)

# Number of decimal digits in each integer type's maximum value.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


class SchemaError(ValueError):
    """Raised when a source column is missing or can't be cast losslessly to the expected type."""


def declared_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string for a reader."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )


def require_columns(rows: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Return ``rows`` if it has all ``columns``; otherwise raise ``SchemaError`` listing the missing ones."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing)}")
    return rows


def check_schema(rows: DataFrame, table: str) -> DataFrame:
    """Validate ``rows`` and cast it to the table's declared schema using ``widen_to_schema``."""
    return widen_to_schema(rows, table, StructType.fromDDL(declared_schema(table)))


def widen_to_schema(rows: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Upcast the columns of ``rows`` to the types in ``schema``, preserving column order and extra columns.

    Raises ``SchemaError`` listing the columns that are missing or can't be widened losslessly.
    Only data types are checked, not values.
    """
    actual_types = {field.name: field.dataType for field in rows.schema}
    casts = {}
    errors = []
    for name in mismatched_columns(rows, schema):
        expected_type = schema[name].dataType
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif _can_widen(actual_types[name], expected_type):
            casts[name] = F.col(name).cast(expected_type)
        else:
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table} doesn't fit: {'; '.join(errors)}")
    return rows.withColumns(casts) if casts else rows


def mismatched_columns(rows: DataFrame, schema: StructType) -> list[str]:
    """Return the sorted names of ``schema`` columns that are missing from ``rows`` or have a different type."""
    actual_types = dict(rows.dtypes)
    return sorted(
        field.name
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    )


def _can_widen(source: DataType, target: DataType) -> bool:
    """Return whether ``target`` can represent every value of ``source``."""
    source_digits, target_digits = (
        _INTEGER_DIGITS.get(data_type.simpleString(), 0)
        for data_type in (source, target)
    )
    match source, target:
        case NullType(), _:
            return True
        case ArrayType(), ArrayType():
            return _can_widen(source.elementType, target.elementType)
        case DecimalType(), DecimalType():
            return (
                source.scale <= target.scale
                and source.precision - source.scale <= target.precision - target.scale
            )
        case DecimalType(), _:
            return source.scale == 0 and source.precision < target_digits
        case _, DecimalType():
            return 0 < source_digits <= target.precision - target.scale
        case _, DoubleType():
            return source.simpleString() in ("tinyint", "smallint", "int", "float")
    return 0 < source_digits <= target_digits
