"""Recover complete readings from payloads that were truncated in transit.

Distinguishing truncation from other corruption requires partial JSON parsing, which Spark does not support. Recovery
therefore runs in a pandas UDF, but only on the few messages that Spark failed to parse.
"""

import codecs
import json
import re
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, pandas_udf

from voltrail.functions.readings import parse_readings

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_STRING_OR_BRACKET = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]')

# Candidate suffixes that complete the last token, then its member or element, before the closing brackets.
_TOKEN_ENDINGS = ("", "0", '0000"', 'n"')
_MEMBER_ENDINGS = ("", ":0", "null", '"":0')


def repair_truncated_payloads(messages: DataFrame) -> DataFrame:
    """Return the unparseable messages, with ``repaired`` marking payloads trimmed to their complete elements.

    A payload is repaired if it is a valid prefix of a JSON array of objects and nulls, and contains at least one
    complete object. Other payloads are left unchanged.
    """
    recover_udf = pandas_udf(_recover_payloads, "binary")
    malformed = messages.where(parse_readings(col("msg_value")).isNull())
    output_columns = {
        "msg_value": coalesce("salvaged", "msg_value"),
        "repaired": col("salvaged").isNotNull(),
    }
    return (
        malformed.withColumn("salvaged", recover_udf("msg_value"))
        .withColumns(output_columns)
        .drop("salvaged")
    )


def complete_elements(payload: bytes | None) -> bytes | None:
    """Return the complete elements of a truncated payload as a JSON array.

    Return None if the payload has no complete object or is corrupt in some other way.
    """
    text = _decode_partial_utf8(payload or b"")
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    end, separator, has_object = 0, "[", False
    while text.startswith(separator, start := _WHITESPACE.match(text, end).end()):
        try:
            element, element_end = decoder.raw_decode(
                text, _WHITESPACE.match(text, start + 1).end()
            )
        except (ValueError, RecursionError):
            break
        if not isinstance(element, dict | None):
            return None
        end = element_end
        separator = ","
        has_object = has_object or element is not None
    return (
        f"{text[:end]}]".encode()
        if has_object and _is_valid_json_prefix(f"[null{text[end:]}", decoder)
        else None
    )


def _recover_payloads(payloads: pd.Series) -> pd.Series:
    return payloads.map(complete_elements)


def _decode_partial_utf8(payload: bytes) -> str:
    """Decode UTF-8, replacing a truncated final character with U+FFFD. Return an empty string for invalid input."""
    try:
        text, n_consumed = codecs.utf_8_decode(payload, "strict", False)
    except UnicodeDecodeError:
        return ""
    replacement = payload[n_consumed:].decode(errors="replace")
    return text + replacement if len(replacement) <= 1 else ""


def _is_valid_json_prefix(prefix: str, decoder: json.JSONDecoder) -> bool:
    closing_brackets = []
    for token in _STRING_OR_BRACKET.findall(prefix):
        if token in ("[", "{"):
            closing_brackets.append("]" if token == "[" else "}")
        elif token in ("]", "}") and closing_brackets:
            closing_brackets.pop()
    literal_endings = [
        word[n:]
        for word in ("true", "false", "null")
        for n in range(1, 5)
        if prefix.endswith(word[:n])
    ]
    for endings in (
        product([*_TOKEN_ENDINGS, *literal_endings], _MEMBER_ENDINGS)
        if closing_brackets
        else ()
    ):
        try:
            elements = decoder.decode(
                "".join([prefix, *endings, *reversed(closing_brackets)])
            )
        except (ValueError, RecursionError):
            continue
        if isinstance(elements[-1], dict | None):
            return True
    return False


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")
