"""Strict parsing of JSON objects and base64 payloads. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from vetlake.functions.binding import let, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Spark reformats some numbers, such as 2.50 and 0.0005, when it reads them as strings. To preserve them, each one is
# quoted and wrapped in sentinels before parsing. The sentinel is a Unicode noncharacter, reserved for internal use.
_NUMBER_SENTINEL = chr(0xFDD0)
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_REFORMATTED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_MARKED_NUMBER_PATTERN = (
    rf'("?){_NUMBER_SENTINEL}({_NUMBER_PATTERN}){_NUMBER_SENTINEL}\1'
)


def decode_payload(payload: Column) -> Column:
    """Decode ``payload`` to a string, or return null unless it is standard padded base64 of valid UTF-8."""
    is_base64 = (F.octet_length(payload) % 4 == 0) & payload.rlike(
        r"\A[A-Za-z0-9+/]*+={0,2}\z"
    )
    return F.when(is_base64, F.try_validate_utf8(F.unbase64(payload).cast("string")))


def encode_payload(text: Column) -> Column:
    """Encode UTF-8 text as standard padded base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct, or return null unless it is exactly one JSON object matching ``fields_ddl``.

    Unknown keys are ignored and missing keys are null. A string field receives any non-string value as JSON text,
    with number literals preserved.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of an array whose second element holds a checksum of the text. The parser only
    finds the checksum in that position if there is no trailing content.
    """
    schema = f"items array<struct<{fields_ddl}, _seal: string>>, corrupt string"

    def parse(body: Column) -> Column:
        checksum = F.xxhash64(body).cast("string")
        marked_json = F.regexp_replace(
            body,
            _NEXT_REFORMATTED_NUMBER_PATTERN,
            f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
        )
        wrapped_json = F.concat(
            F.lit('{"items":['),
            marked_json,
            F.lit(',{"_seal":"'),
            checksum,
            F.lit('"}]}'),
        )

        def unwrap(parsed: Column) -> Column:
            items = parsed["items"]
            is_valid = parsed["corrupt"].isNull() & (
                F.get(items, 1)["_seal"] == checksum
            )
            return F.when(
                is_valid,
                _restore_number_literals(
                    F.get(items, 0), StructType.fromDDL(f"struct<{fields_ddl}>")
                ),
            )

        return let(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap)

    return let(text, parse)


def _restore_number_literals(value: Column, data_type: DataType) -> Column:
    """Recursively replace sentinel-wrapped numbers in the strings of ``value`` with their original literals."""
    if isinstance(data_type, StructType):
        fields = {
            field.name: _restore_number_literals(value[field.name], field.dataType)
            for field in data_type
        }
        return F.when(value.isNotNull(), record(**fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _restore_number_literals(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return F.when(
            value.contains(_NUMBER_SENTINEL),
            F.regexp_replace(value, _MARKED_NUMBER_PATTERN, "$2"),
        ).otherwise(value)
    return value


def is_absent(value: Column) -> Column:
    """Return whether a ``variant`` field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_number(value: Column) -> Column:
    """Cast a ``variant`` field to double if it is a JSON number. Numeric strings and booleans return null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    number_literal = F.regexp_extract(
        value.try_cast("string"), rf"\A{_MARKED_NUMBER_PATTERN}\z", 2
    )
    return F.when(is_number, value.try_cast("double")).otherwise(
        number_literal.try_cast("double")
    )


def object_members(text: Column) -> Column:
    """Return the top-level ``(key, value)`` pairs in order, or null unless ``text`` is exactly one JSON object.

    Strings are decoded and JSON null becomes null. Other values keep their raw text, which a JSON parser
    would normalise: a lab result of ``4.50`` is more precise than ``4.5``.
    """

    def build_member(parsed: Column, raw_member: Column) -> Column:
        raw_value = F.regexp_extract(
            raw_member, rf"(?s)\A\s*+{_STRING_PATTERN}\s*+:\s*+(.*\S)\s*[,}}]\z", 1
        )
        is_string_or_null = raw_value.startswith('"') | parsed["value"].isNull()
        return record(
            key=parsed["key"],
            value=F.when(is_string_or_null, parsed["value"]).otherwise(raw_value),
        )

    parsed_members = F.map_entries(
        F.from_json(text, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    members = F.filter(
        F.zip_with(parsed_members, _extract_raw_members(text), build_member),
        lambda m: m["key"].isNotNull(),
    )
    return F.when(parse_object(text, "_any: string").isNotNull(), members)


def _extract_raw_members(text: Column) -> Column:
    """Return the raw text of each top-level member of a valid JSON object, including its trailing comma or brace."""
    segment_pattern = rf'(?:{_STRING_PATTERN}|[^"{{}}\[\],]++)*+[{{}}\[\],]'
    segments = F.regexp_extract_all(text, F.lit(segment_pattern), 0)

    def consume_segment(state: Column, segment: Column) -> Column:
        delimiter = F.right(segment, F.lit(1))
        ends_member = (state["depth"] == 1) & delimiter.isin(",", "}")
        member_text = F.concat(state["pending"], segment)
        return record(
            depth=state["depth"]
            + F.when(delimiter.isin("{", "["), 1)
            .when(delimiter == ",", 0)
            .otherwise(-1),
            pending=F.when(ends_member | (state["depth"] == 0), "").otherwise(
                member_text
            ),
            members=F.when(
                ends_member, F.array_append(state["members"], member_text)
            ).otherwise(state["members"]),
        )

    initial_state = record(
        depth=F.lit(0), pending=F.lit(""), members=F.array().cast("array<string>")
    )
    return F.aggregate(segments, initial_state, consume_segment)["members"]
