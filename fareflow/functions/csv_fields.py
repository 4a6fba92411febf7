"""Column expressions that parse CSV fields into typed values.

Spark's typed CSV reader accepts `NaN` and `1d` as numbers, and can fail a whole job on one truncated
timestamp, so lines are read as text and parsed here instead. Ingestion and the CSV quarantine share
these expressions, so the quarantine reports exactly the fields that ingestion sets to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fareflow.functions import as_column
from fareflow.schema import DOUBLE, INT, STRING, TIMESTAMP_NTZ, struct

# Quotes inside a quoted field are escaped by doubling. Backslashes are literal.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Spark fails the job if a line has more fields than this. Corrupt lines can exceed the default limit.
_MAX_FIELDS = 1_000_000

_TYPE_PATTERNS = {
    INT: r"[+-]?[0-9]+",
    DOUBLE: r"[+-]?([0-9]{1,200}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?",
    TIMESTAMP_NTZ: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Fast-path formats cover nearly all fields and are guaranteed to cast, so February 29 is excluded.
_NON_LEAP_MONTH_DAY_PATTERN = (
    "(?!02-29|02-30|(?:02|04|06|09|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_FAST_PATH_PATTERNS = {
    INT: "[0-9]{1,9}+",
    DOUBLE: r"-?[0-9]{1,9}+\.?[0-9]{0,9}+",
    TIMESTAMP_NTZ: f"[12][0-9]{{3}}-{_NON_LEAP_MONTH_DAY_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    STRING: '[^",]++',
}

# Matches a comma and the following field. A field is only treated as quoted if it starts with a quote.
_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,]*+)'


def parse_field(field: Column | str, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or malformed."""
    return _null_if_malformed(as_column(field), data_type).try_cast(
        data_type.simpleString()
    )


def extract_castable_fields(line: Column | str, schema: StructType) -> Column:
    """Return one string per `schema` column, empty or null unless it matches the format of the column's type.

    Nearly all lines match the fast-path regex and are simply split. The rest are parsed field by field.
    """

    def null_malformed_fields(fields: Column) -> Column:
        return F.array(
            *(
                _null_if_malformed(fields[field.name], field.dataType)
                for field in schema
            )
        )

    string_schema = struct(**dict.fromkeys(schema.names, STRING)).simpleString()
    parsed = F.from_csv(
        line, string_schema, CSV_DIALECT | {"maxColumns": str(_MAX_FIELDS)}
    )
    split = F.split(F.replace(as_column(line), F.lit('"')), ",")
    return F.when(matches_fast_path(line, schema), split).otherwise(
        F.transform(F.array(parsed), null_malformed_fields)[0]
    )


def is_malformed_field(field: Column, data_type: DataType) -> Column:
    """Return true if a field is non-empty but cannot be parsed as `data_type`."""
    return (field != "") & parse_field(field, data_type).isNull()


def matches_fast_path(line: Column | str, schema: StructType) -> Column:
    """Return true if a regex match alone proves the line conforms to `schema`. Other lines may still be valid."""
    patterns = (_FAST_PATH_PATTERNS[field.dataType] for field in schema)
    line_pattern = ",".join(
        f'(?:{pattern}|"(?:{pattern})?+")?+' for pattern in patterns
    )
    return as_column(line).rlike(rf"\A{line_pattern}\z")


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, keeping trailing empty fields and stripping enclosing quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), as_column(line)), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    )


def _null_if_malformed(text: Column, data_type: DataType) -> Column:
    return F.when(
        (
            text != ""
            if data_type == STRING
            else text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
        ),
        text,
    )
