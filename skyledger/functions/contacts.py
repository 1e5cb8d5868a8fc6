"""Parse and normalize passenger names and JSON contact data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
MISSING = "missing"
MALFORMED = "malformed"

# Match a flat JSON object that contains only strings with no escape sequences.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_SIMPLE_FIELD_PATTERN = f"{_SIMPLE_STRING_PATTERN}: ?{_SIMPLE_STRING_PATTERN}"
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_SIMPLE_FIELD_PATTERN}(?:, ?{_SIMPLE_FIELD_PATTERN})*+\}}\z"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variants preserve the JSON type, which distinguishes the string "123" from the number 123.
_CONTACT_WITH_SENTINEL_SCHEMA = (
    "array<struct<phone: variant, email: variant, seal: string>>"
)


def with_parsed_contact(rows: DataFrame, column: str) -> DataFrame:
    """Parse the contact JSON in ``column`` and add ``state``, ``phone`` and ``email`` columns.

    ``state`` is 'missing' for null or blank text, 'ok' for a well-formed JSON object and 'malformed' for
    anything else. ``phone`` keeps only digits and ``email`` is trimmed and lowercased. Each is null
    if the field is absent, is not a string, or is empty after normalization.
    """
    text = F.col(column)
    # Fast path: nearly all contacts are simple objects, and a regex is several times faster than JSON parsing.
    simple = _contact_struct(
        F.lit(OK),
        _extract_simple_field(text, "phone"),
        _extract_simple_field(text, "email"),
    )
    # Inlining a single-element array parses the text once, however often the output columns are referenced.
    fields = F.inline(
        F.when(text.rlike(_SIMPLE_OBJECT_PATTERN), F.array(simple)).otherwise(
            _parse_contact(text)
        )
    )
    return rows.select("*", fields).withColumns(
        {
            "phone": _null_if_empty(F.regexp_replace("phone", "[^0-9]+", "")),
            "email": _null_if_empty(F.lower(F.trim("email"))),
        }
    )


def normalize_name(column: str) -> Column:
    """Trim and uppercase a name and collapse repeated spaces; return null if the result is empty."""
    return _null_if_empty(F.upper(F.regexp_replace(F.trim(column), " {2,}", " ")))


def _extract_simple_field(text: Column, name: str) -> Column:
    return F.regexp_extract(text, f'"{name}": ?"([^"]*)"', 1)


def _parse_contact(text: Column) -> Column:
    """Parse arbitrary text into a single-element array containing the contact struct."""
    # Spark's parser stops after the first value and ignores trailing content. Wrap the text in an array
    # followed by a sentinel, which is reached only if the text is exactly one JSON value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))

    def to_contact(values: Column) -> Column:
        contact = F.get(values, 0)
        is_valid = (
            (F.size(values) == 2)
            & contact.isNotNull()
            & (F.get(values, 1)["seal"] == sentinel)
        )
        state = (
            F.when(is_valid, OK).when(F.trim(text) != "", MALFORMED).otherwise(MISSING)
        )
        return _contact_struct(
            state,
            *[
                F.when(is_valid, _json_string(contact[name]))
                for name in ("phone", "email")
            ],
        )

    return F.transform(
        F.array(
            F.from_json(wrapped, _CONTACT_WITH_SENTINEL_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
        to_contact,
    )


def _contact_struct(state: Column, phone: Column, email: Column) -> Column:
    return F.struct(state.alias("state"), phone.alias("phone"), email.alias("email"))


def _json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
