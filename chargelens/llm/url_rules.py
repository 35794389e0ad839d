"""Filter URLs against large allowlists and blocklists using only built-in DataFrame functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
whichever of its literal tokens occurs in the fewest addresses (host and path pairs). Addresses are
joined to this index on their tokens, and only the candidate rules' regexes are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from chargelens.llm.tables import stored, row_struct
from chargelens.operators.joins import broadcast_if_small

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Catch-all token added to every address: the join key for rules with no literal token.
_WILDCARD_ADDRESS = ""


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), lowercasing A-Z; empty if absent."""
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if null or missing `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each row's `url`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts
    with the rule's path. `*` matches any characters within the host or within the path, and a null
    or empty component matches everything. The longest rule takes precedence; ties prefer block over
    allow, then the last rule in alphabetical order. Rules with any other verdict are ignored.
    If no rule matches, as for a null URL, `rule` is null and the verdict is `default`.
    """
    classified = _apply_rules(pages.select("page_id", "url"), rules, default)
    return classified.select("row.page_id", "host", "path", "rule", "verdict")


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with all input columns."""
    return (
        _apply_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _apply_rules(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    url = col("url")
    parsed = pages.select(
        row_struct(), url_host(url).alias("host"), url_path(url).alias("path")
    )
    addresses = stored(parsed.select("host", "path").distinct(), "addresses")
    tokens = _tokens(col("host"), col("path"), "[^A-Za-z0-9]+")
    address_tokens = addresses.withColumn(
        "token", explode(array_append(tokens, _WILDCARD_ADDRESS))
    )

    index = broadcast_if_small(stored(rule_index(rules, address_tokens), "rule_index"))
    matches = address_tokens.join(index, "token").filter(
        regexp_like(concat("host", "path"), "pattern")
    )
    # "block" sorts after "allow", so it takes precedence among rules of equal length.
    best_rule = F.max(struct(length("rule").alias("length"), "verdict", "rule")).alias(
        "best"
    )
    best_matches = stored(matches.groupBy("host", "path").agg(best_rule), "decided")
    return parsed.join(
        broadcast_if_small(best_matches), ["host", "path"], "left"
    ).select(
        "row",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def rule_index(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Index each rule's text, `verdict` and `pattern` by its rarest `token` among the addresses.

    Ties are broken by choosing the token that occurs in the fewest rules.
    """
    host = _lower_ascii(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    # Skip tokens next to a wildcard or at the end of the path prefix: they may be partial tokens.
    tokens = _tokens(host, concat(path, lit("*")), "[^A-Za-z0-9*]+")
    literal_tokens = F.filter(tokens, lambda token: ~token.contains("*"))
    rule_tokens = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("rule"),
        "verdict",
        _rule_pattern(host, path).alias("pattern"),
        explode_outer(literal_tokens).alias("token"),
    )
    rule_tokens = stored(
        rule_tokens.fillna({"token": _WILDCARD_ADDRESS}), "rule_tokens"
    )

    matched_tokens = address_tokens.join(
        broadcast_if_small(rule_tokens.select("token")), "token", "semi"
    )
    occurrences = matched_tokens.select(
        "token", lit(True).alias("by_address")
    ).unionByName(rule_tokens.select("token", lit(False).alias("by_address")))
    token_frequencies = occurrences.groupBy("token").agg(
        struct(count_if("by_address"), count("*"), "token").alias("rarity")
    )
    return (
        rule_tokens.join(
            broadcast_if_small(stored(token_frequencies, "token_rarity")), "token"
        )
        .groupBy("rule", "verdict", "pattern")
        .agg(min_by("token", "rarity").alias("token"))
    )


def _tokens(host: Column, path: Column, separator_pattern: str) -> Column:
    """Return the distinct host and path tokens, prefixed with `.` and `/` respectively."""

    def split_with_prefix(component: Column, prefix: str) -> Column:
        tokens = array_remove(split(component, separator_pattern), "")
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_union(split_with_prefix(host, "."), split_with_prefix(path, "/"))


def _rule_pattern(host: Column, path: Column) -> Column:
    """Convert a rule to a regex over the concatenated host and path."""

    def glob_to_regex(component: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(component, r"[\\.\[\]{}()+?^$|]", r"\\$0")
        return replace(escaped, lit("*"), lit(wildcard_regex))

    host_glob = when(host == "", "*").otherwise(host)
    return concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        glob_to_regex(host_glob, "[^/]*"),
        lit(r"(?=/|\z)"),
        glob_to_regex(path, ".*"),
    )
