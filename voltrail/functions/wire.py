"""Serialization and deserialization of published record keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    format_string,
    from_json,
    json_array_length,
    left,
    length,
    lit,
    lpad,
    octet_length,
    replace,
    substring,
    substring_index,
    unhex,
    when,
)

_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_JSON_NUMBER = r"\A[ \t\r\n]*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\r\n]*\z"
_WINDOW_BYTES = 8
_SERIES_SEPARATOR = ":"


def utf8_text(data: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    text = data.cast("string")
    # format_string goes through the JVM decoder, which replaces invalid bytes. This check is almost free, whereas
    # try_validate_utf8 accounts for a quarter of message decoding time.
    return when(format_string("%s", text) == text, text)


def parse_json(data: Column, data_type: str) -> Column:
    """Parse UTF-8 JSON bytes as ``data_type``. Return null if anything but whitespace follows the value."""
    return from_json(
        when(_holds_at_most_one_value(data.cast("string")), utf8_text(data)),
        data_type,
        _STRICT_JSON,
    )


def _holds_at_most_one_value(text: Column) -> Column:
    """Check that no content follows the first JSON value, since Spark's parser would ignore it.

    Nearly all payloads pass the fast delimiter check and need no second parse.
    """

    def ends_at_first_delimiter(opening: str, closing: str) -> Column:
        prefix_length = octet_length(substring_index(text, closing, 1))
        return text.startswith(opening) & (prefix_length >= octet_length(text) - 1)

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    # Check both suffixes: text that closes the wrapping array itself would give the same length with either one.
    is_single_value = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    return (
        ends_at_first_delimiter("[", "]")
        | ends_at_first_delimiter("{", "}")
        | is_single_value
    )


def json_number(number: Column) -> Column:
    """Serialize a number to JSON bytes. JSON has no infinity, so an overflowed sum is written as ``1E999``."""
    return replace(number.cast("string"), lit("Infinity"), lit("1E999")).cast("binary")


def parse_json_number(data: Column) -> Column:
    """Parse JSON bytes as a double, or return null if they are not a single JSON number."""
    text = utf8_text(data)
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def series_name(vehicle_id: Column | str, metric_code: Column | str) -> Column:
    """Build the ``vehicle:code`` series name for a vehicle and metric."""
    return concat(vehicle_id, lit(_SERIES_SEPARATOR), metric_code)


def split_series_name(name: Column) -> tuple[Column, Column]:
    """Split a series name into vehicle ID and metric code. Both are null if the name has no colon.

    The split is on the last colon, because IDs may contain colons but codes do not.
    """
    code = when(
        name.contains(_SERIES_SEPARATOR), substring_index(name, _SERIES_SEPARATOR, -1)
    )
    return left(name, length(name) - length(code) - 1), code


def window_key(name: Column, start_ms: Column) -> Column:
    """Encode a windowed key as the UTF-8 name followed by the window start as 8 big-endian bytes."""
    return concat(
        name.cast("binary"), unhex(lpad(F.hex(start_ms), 2 * _WINDOW_BYTES, "0"))
    )


def split_window_key(key: Column) -> tuple[Column, Column]:
    """Decode a windowed key into its name and signed window start. Each is null if it cannot be decoded."""
    name_length = octet_length(key) - _WINDOW_BYTES
    name = utf8_text(substring(key, 1, name_length))
    start_ms = conv(F.hex(substring(key, -_WINDOW_BYTES, _WINDOW_BYTES)), 16, -10).cast(
        "long"
    )
    return when(name_length >= 0, name), when(name_length >= 0, start_ms)
