"""Feature extraction from raw text. Null input returns null unless documented otherwise."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    split,
    substring,
    translate,
    when,
)

# Patterns for a run of letters, a title and a parenthesized second name. The lookbehind and the possessive
# quantifiers keep matching linear in the length of the text.
LETTERS_PATTERN = "[A-Za-z]+"
TITLE_PATTERN = r"(?<![A-Za-z])([A-Za-z]++)\."
SECOND_NAME_PATTERN = r"\(([A-Za-z ]++)\)"


def extract_first_letters(text: Column) -> Column:
    """Extract the first run of ASCII letters in upper case, or null if there is none. 'Rb/7. 41' gives 'RB'."""
    return translate(
        regexp_substr(text, lit(LETTERS_PATTERN)), ascii_lowercase, ascii_uppercase
    )


def first_char(text: Column) -> Column:
    """Return the first code point, even if it is a space, or '' for an empty string."""
    return substring(text, 1, 1)


def token_count(text: Column) -> Column:
    """Return the number of space-delimited tokens, including empty ones, as a string; '0' for null."""
    return coalesce(array_size(split(text, " ")), lit(0)).cast("string")


def extract_title(name: Column) -> Column:
    """Extract the first run of ASCII letters directly followed by a period, or '' if there is none."""
    return regexp_extract(name, TITLE_PATTERN, 1)


def extract_parenthesized(name: Column) -> Column:
    """Extract the first parenthesized text containing only ASCII letters and spaces, or null if there is none."""
    return nullif(regexp_extract(name, SECOND_NAME_PATTERN, 1), lit(""))


def presence_flag(value: Column) -> Column:
    """Return '0' for null and '1' otherwise."""
    return when(value.isNull(), "0").otherwise("1")
