"""JSON parsing with stricter validation than plain ``from_json``.

``from_json`` coerces any value into a string field, accepts quoted numbers as decimals, ignores
trailing content and cannot distinguish a missing field from a null one. Affected fields are
parsed as variants, which preserve their JSON type, and validated afterwards.

These functions take and return SQL strings. A record has hundreds of expression nodes, and
building them individually from Python would take longer than processing a small micro-batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from shelfwatch.functions.times import parse_wire_time_sql

# Randomized so that a producer cannot spoof the end-of-input sentinel in its payload.
_SENTINEL = f"seal_{uuid4().hex}"


@dataclass(frozen=True)
class Source:
    """A value's location: a SQL expression for the JSON string and a field path within it."""

    text: str
    path: tuple[str, ...] = ()

    def __truediv__(self, name: str) -> "Source":
        return Source(self.text, (*self.path, name))

    def read_as(self, sql_type: str) -> str:
        """Build SQL that re-parses the JSON string to extract only this value."""
        for name in reversed(self.path):
            sql_type = f"struct<{name}:{sql_type}>"
        return ".".join([f"from_json({self.text}, '{sql_type}')", *self.path])


@dataclass(frozen=True)
class FieldType:
    """A field's type and conversion rules. In the SQL templates, ``$`` is the value placeholder.

    ``from_variant`` converts a variant to ``sql_type``, and ``refine`` converts that to the final
    value; both yield null for invalid input. In ``from_variant``, ``@`` is the field re-parsed from
    the source JSON as ``sql_type``. ``lenient`` marks types where ``from_json`` is too permissive.
    """

    sql_type: str
    from_variant: str
    refine: str = "$"
    lenient: bool = False


_STRING = "if(schema_of_variant($) = 'STRING', string($), null)"

TEXT = FieldType("string", _STRING, lenient=True)
DOUBLE = FieldType("double", "try_cast(to_json($) as double)")
BIGINT = FieldType("bigint", "if(schema_of_variant($) = 'BIGINT', bigint($), null)")
INT = FieldType("int", "if(schema_of_variant($) = 'BIGINT', try_cast($ as int), null)")


def decimal_type(sql_type: str) -> FieldType:
    """Return a field type for JSON numbers that fit ``sql_type`` after half-up rounding.

    Variants store numbers with an exponent or very many digits as doubles, losing precision.
    These rare values are re-parsed from the source JSON, unless no decimal type could hold them.
    """
    in_range = "abs(try_cast($ as double)) between 1e-39 and 1e39"
    inexact = f"schema_of_variant($) = 'DOUBLE' and {in_range}"
    return FieldType(
        sql_type, f"if({inexact}, @, try_cast(to_json($) as {sql_type}))", lenient=True
    )


def enum_type(*allowed: str) -> FieldType:
    """Return a field type for strings that exactly match one of the allowed values."""
    when_clauses = " ".join(f"when '{value}' then '{value}'" for value in allowed)
    return FieldType("string", _STRING, f"case $ {when_clauses} end")


def wire_time(twelve_hour: bool) -> FieldType:
    """Return a field type for valid wire-format timestamps."""
    return FieldType("string", _STRING, parse_wire_time_sql("$", twelve_hour))


@dataclass(frozen=True)
class Field:
    """Maps a JSON field to a column. ``default`` is a SQL literal for missing (not null) fields."""

    wire_name: str
    name: str
    kind: FieldType
    default: str | None = None

    @property
    def raw_type(self) -> str:
        return "variant" if self.kind.lenient or self.default else self.kind.sql_type

    def read(self, raw: str, source: Source) -> str:
        conversion = self.kind.from_variant if self.raw_type == "variant" else "$"
        value = self.kind.refine.replace("$", conversion).replace("$", raw)
        value = value.replace("@", source.read_as(self.kind.sql_type))
        return f"if({raw} is null, {self.default}, {value})" if self.default else value

    def is_mistyped(self, raw: str, value: str) -> str:
        invalid = f"{value} is null and {raw} is not null"
        return (
            f"{invalid} and not is_variant_null({raw})"
            if self.raw_type == "variant"
            else invalid
        )

    def write(self, value: str) -> str:
        return value


@dataclass(frozen=True)
class NestedField:
    """A JSON field that contains a nested record."""

    wire_name: str
    name: str
    fields: Sequence[Field]

    @property
    def raw_type(self) -> str:
        return raw_type(self.fields)

    def read(self, raw: str, source: Source) -> str:
        return f"if({raw} is null, null, {read_record(raw, self.fields, source)})"

    def is_mistyped(self, raw: str, value: str) -> str:
        return is_mistyped(raw, value, self.fields)

    def write(self, value: str) -> str:
        return f"if({value} is null, null, {to_wire_struct(self.fields, f'{value}.')})"


RecordSchema = Sequence[Field | NestedField]


def raw_type(schema: RecordSchema) -> str:
    """Return the struct type used to parse a record before its fields are validated."""
    members = ",".join(f"{field.wire_name}:{field.raw_type}" for field in schema)
    return f"struct<{members}>"


def parse_document(text: str, schema: RecordSchema, in_array: bool = False) -> str:
    """Build SQL that parses a JSON string as a single record or an array of records.

    The input is wrapped in a two-element array, followed by a sentinel. Any trailing content causes
    a syntax error, changes the array length, or excludes the sentinel from the array. Inspect the
    result with ``is_malformed`` and ``extract_value``.
    """
    value_type = raw_type([*schema, Field(_SENTINEL, _SENTINEL, INT)])
    sentinel_json = f'{{"{_SENTINEL}":1}}'
    if in_array:
        value_type = f"array<{value_type}>"
        sentinel_json = f"[{sentinel_json}]"
    return f"""from_json(
        concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}'),
        '{_SENTINEL} array<{value_type}>, corrupt string',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'corrupt'))"""


def is_malformed(parsed: str, in_array: bool = False) -> str:
    """Build a predicate for input that is neither JSON null nor one value of the expected shape."""
    second_element = f"get({parsed}.{_SENTINEL}, 1)"
    sentinel_record = f"get({second_element}, 0)" if in_array else second_element
    return f"({parsed}.corrupt is not null or {sentinel_record}.{_SENTINEL} is null)"


def extract_value(parsed: str) -> str:
    """Build SQL that extracts the raw value from a parsed document. JSON ``null`` yields null."""
    return f"get({parsed}.{_SENTINEL}, 0)"


def read_record(raw: str, schema: RecordSchema, source: Source = Source("null")) -> str:
    """Build SQL that converts a raw record to a typed struct, setting mistyped fields to null.

    ``source`` is only required if the schema has a decimal field.
    """
    members = (
        f"'{field.name}', "
        + field.read(f"{raw}.{field.wire_name}", source / field.wire_name)
        for field in schema
    )
    return f"named_struct({', '.join(members)})"


def is_mistyped(raw: str, typed: str, schema: RecordSchema) -> str:
    """Build a predicate that is true if any field failed conversion in ``read_record``."""
    conditions = (
        f.is_mistyped(f"{raw}.{f.wire_name}", f"{typed}.{f.name}") for f in schema
    )
    return f"({' or '.join(conditions)})"


def to_wire_struct(schema: RecordSchema, prefix: str = "") -> str:
    """Build SQL for a struct of the columns under ``prefix``, using their JSON names and order."""
    members = (
        f"'{field.wire_name}', {field.write(prefix + field.name)}" for field in schema
    )
    return f"named_struct({', '.join(members)})"
