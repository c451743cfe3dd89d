"""Column expressions for tokenization and string length."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftright,
)

_WORD = "[a-z0-9_]+"

# Also matches the empty string at the start of a line that is empty or has separators before its first word.
_TOKEN = rf"{_WORD}|\A(?=\z|[^a-z0-9_]++[a-z0-9_])"


def words(text: Column | str) -> Column:
    """Lowercase the text and extract all sequences of ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def tokens(text: Column | str) -> Column:
    """Split text into words, with a leading empty token if it is empty or separators precede its first word.

    This matches Java's ``String.split``, which consumers of the word-count feed expect.
    """
    return regexp_extract_all(lower(text), lit(_TOKEN), 0)


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)
