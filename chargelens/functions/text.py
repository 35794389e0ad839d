"""Column helpers for cleaning, normalizing and formatting strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substr,
    transform,
    trim,
    upper,
    when,
)

# Words are delimited by ASCII whitespace or ASCII punctuation other than ' ` and =.
_WORD = r"(?s).*?[\s\p{Punct}&&[^'`=]]|.+"
# Matches one comma-delimited code, excluding leading and trailing spaces.
_CODE = "[^, ](?:[^,]*[^, ])?"
# A five-digit ZIP code that may be missing up to two leading zeros, with an optional +4 suffix.
_ZIP = r"^ *([0-9]{3,5})(?:-?[0-9]{4})? *\z"


def all_matches(text: Column | str, pattern: str) -> Column:
    """Extract all regex matches. Unlike `split`, this compiles the pattern once, not per row."""
    return regexp_extract_all(text, lit(pattern), 0)


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def join_list(items: Column) -> Column:
    """Join the array items with commas, preserving order. Return null for an empty array."""
    return blank_to_null(array_join(items, ","))


def split_codes(text: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty uppercase codes."""
    return array_distinct(all_matches(upper(text), _CODE))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name. Return null if the result is empty."""
    return lower(blank_to_null(trim(name)))


def city_key() -> Column:
    return normalize_name("city")


def network_key() -> Column:
    return normalize_name("ev_network")


def zip5(zip_code: Column | str) -> Column:
    """Extract the five-digit ZIP code and restore leading zeros. Return null if invalid."""
    return lpad(blank_to_null(regexp_extract(zip_code, _ZIP, 1)), 5, "0")


def title_case(lowercase_text: Column | str) -> Column:
    """Capitalise each word of lower-case text: `upper-o'bren` becomes `Upper-O'bren`.

    `initcap` would break words at spaces only.
    """
    words = transform(
        all_matches(lowercase_text, _WORD),
        lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2))),
    )
    return array_join(words, "")


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    return blank_to_null(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        )
    )


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
