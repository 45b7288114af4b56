"""Column expressions for strict CSV validation and parsing.

Spark's CSV reader repairs malformed quoting and accepts values such as `1,250` or `1e3` for money.
An audit must reject these, so lines are validated against these patterns before they are split. All
unbounded quantifiers are possessive, so matching takes linear time and constant stack space
regardless of field length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FieldType:
    """A CSV field type, with an optional regex that its trimmed values must match."""

    name: str
    spark_type: str
    pattern: str | None = None

    def fits(self, value: Column) -> Column:
        """Return true if the trimmed, non-blank value is valid for this type."""
        if self.pattern is None:
            return F.lit(True)
        # A cheap check of the length or first character short-circuits the regex for most values.
        matches = value.rlike(rf"\A(?:{self.pattern})\z")
        if self == BOOLEAN:
            return (F.octet_length(value) <= 3) & matches
        if self == DATE:
            return (
                (F.octet_length(value) == 10)
                & matches
                & value.try_cast("date").isNotNull()
            )
        return F.ascii(value).between(ord("-"), ord("9")) & matches


STRING = FieldType("string", "string")
INT = FieldType("int", "int", r"-?\d{1,9}")
MONEY = FieldType("money", "decimal(18,2)", r"-?\d{1,16}(?:\.\d{1,2})?")
RATE = FieldType("rate", "decimal(6,4)", r"-?\d{1,2}(?:\.\d{1,4})?")
DATE = FieldType("date", "date", r"(?!0000)\d{4}-\d{2}-\d{2}")
BOOLEAN = FieldType("boolean", "boolean", r"(?i:yes|no)")


def _escape_delimiter(delimiter: str) -> str:
    return rf"\x{{{ord(delimiter):x}}}"


def _any_field_pattern(delimiter: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|[^"{_escape_delimiter(delimiter)}]*+)'


def has_valid_quoting(line: Column, delimiter: str) -> Column:
    """Return true if quotes only enclose whole fields and embedded quotes are doubled."""
    field = _any_field_pattern(delimiter)
    return ~line.contains('"') | line.rlike(
        rf"\A{field}(?:{_escape_delimiter(delimiter)}{field})*+\z"
    )


def matches_field_patterns(
    line: Column, patterns: list[str | None], delimiter: str
) -> Column:
    """Return true if the line has valid quoting and one field per pattern.

    A field must be blank or match its pattern, with or without padding and quotes. A pattern of
    None accepts any text.
    """

    def build_field_regex(pattern: str | None) -> str:
        if pattern is None:
            return _any_field_pattern(delimiter)
        padded = f" *+(?:{pattern})? *+"
        return f'(?:"{padded}"|{padded})'

    return line.rlike(
        rf"\A{_escape_delimiter(delimiter).join(map(build_field_regex, patterns))}\z"
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a validly quoted line into an array of fields, leaving embedded quotes escaped."""
    content_pattern = rf'(?<=")(?:[^"]++|"")*+|[^"{_escape_delimiter(delimiter)}]*+'
    field_pattern = F.lit(f'"?+({content_pattern})"?{_escape_delimiter(delimiter)}')
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(delimiter)), field_pattern, 1
    )
    unquoted_fields = F.split(
        line, delimiter if delimiter.isalnum() else "\\" + delimiter
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(unquoted_fields)


def unescape_quotes(field: str) -> Column:
    """Unescape the doubled quotes in a field, given as a SQL expression."""
    return F.expr(f"""replace({field}, '""', '"')""")


def parse_yes_no(text: str) -> Column:
    """Parse a SQL expression as a case-insensitive yes/no boolean; other values become null."""
    is_valid = rf"trim({text}) rlike r'\A{BOOLEAN.pattern}\z'"
    return F.expr(f"case when {is_valid} then try_cast({text} as boolean) end")
