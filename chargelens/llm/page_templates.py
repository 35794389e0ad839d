"""Extract the main text of web pages by inferring the template shared by each host's pages.

This follows Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). A page's
tokens are its elements, identified by path, and its text blocks. Tokens that occur equally often
on every page of a host form an equivalence class. A class is valid if it is frequent, includes
markup and is consistently ordered. Nested valid classes form the template. Its variable parts are
the slots, from which `page_slots` selects the article.

An occurrence vector is represented as the XOR of its entries' hashes. This allows partial
aggregation, so a host's pages are never collected in one task, however many there are. Neither is
its template: pages with the same markup tokens share a layout, and each layout is joined on token
to only the classes it contains.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnull,
    min_by,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from chargelens.llm.html_outline import Outline
from chargelens.llm.page_slots import Template, main_text
from chargelens.llm.tables import with_merge_join_hint, stored, make_text_udf
from chargelens.llm.url_rules import url_host
from chargelens.operators.joins import broadcast_if_small, is_small

# A token is frequent if it is on at least this many distinct pages of a host, regardless of host size.
MIN_PAGES = 3
# An element's per-page count is considered fixed only if it is constant over at least this many pages.
_FIXED_PAGES = 5
_MIN_ORDERED_SHARE = 0.9

_TOKEN_ARROW_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "inside": pa.int64(),
        "is_markup": pa.bool_(),
        "occurrences": pa.int64(),
        "chars": pa.int64(),
    }
)
_TOKENS_SCHEMA = "array<struct<token long, inside long, is_markup boolean, occurrences long, chars long>>"


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Return one row per valid equivalence class of each `host`'s distinct pages (`url`, `html`).

    A class is identified by its occurrence `vector`. Each row also has the class's `members`, the
    number of pages containing them (`n_pages`) and the enclosing token (`inside`).
    """
    return _valid_classes(_build_outlines(pages))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Blocks, which also end at `<br>`, are joined with newlines. Templates are inferred from `pages`
    unless provided. If a page's host has no template or its URL is null, only its own markup is
    used. Null pages and pages without an article yield an empty string. Duplicate rows are kept.
    """
    pages = pages.select("page_id", "url", "html")
    outlines = _build_outlines(pages)
    if templates is None:
        templates = stored(_valid_classes(outlines), "templates")
    layouts = stored(outlines.select("source", "layout").distinct(), "layouts")
    classes = stored(_layout_classes(outlines, templates), "layout_classes")

    # Both join orders give the same rows. Choose the one that shuffles pages at most once.
    pages = pages.withColumn("source", _page_dedup_key())
    if is_small(layouts) or is_small(classes):
        pages = pages.join(broadcast_if_small(layouts), "source", "left")
        pages = pages.join(broadcast_if_small(classes), "layout", "left")
    else:
        pages = pages.join(
            with_merge_join_hint(layouts.join(classes, "layout")), "source", "left"
        )
    extract_udf = make_text_udf(lambda: _extract_main_text_batch, "string")
    text = extract_udf(col("html").cast("binary"), col("layout"), col("classes"))
    return pages.select("page_id", "url", text.alias("text"))


def _page_dedup_key() -> Column:
    """Return a hash key shared by identical pages on the same host."""
    return xxhash64(url_host(col("url")), col("html").cast("binary"), isnull("html"))


def _markup_tokens() -> Column:
    return sort_array(F.filter("tokens", lambda entry: entry.is_markup).token)


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Compute the `source` key, `tokens` and per-host `layout` of each page that has a `host`."""
    tokens = make_text_udf(lambda: _tokenize_pages, _TOKENS_SCHEMA)(
        col("html").cast("binary")
    )
    outlines = (
        pages.select("url", "html", url_host(col("url")).alias("host"))
        .filter("host != '' AND html IS NOT NULL")
        .select("host", _page_dedup_key().alias("source"), tokens.alias("tokens"))
    )
    return stored(
        outlines.withColumn("layout", xxhash64("host", _markup_tokens())), "outlines"
    )


def _valid_classes(outlines: DataFrame) -> DataFrame:
    distinct_outlines = outlines.select("host", "tokens").distinct()
    distinct_outlines = stored(
        distinct_outlines.withColumn("page", xxhash64("tokens")), "distinct_outlines"
    )
    classes = stored(_frequent_classes(distinct_outlines), "classes")
    return classes.join(
        _filter_ordered_classes(classes, distinct_outlines),
        ["host", "vector"],
        "left_semi",
    )


def _frequent_classes(outlines: DataFrame) -> DataFrame:
    occurrences = outlines.select(
        "host", "page", posexplode("tokens").alias("position", "each")
    )
    has_constant_count = F.min("occurrences") == F.max("occurrences")
    token_stats = (
        occurrences.select("host", "page", "position", "each.*")
        .groupBy("host", "token", "inside", "is_markup")
        .agg(
            bit_xor(xxhash64("page", "occurrences")).alias("vector"),
            count("*").alias("n_pages"),
            avg("position").alias("position"),
            avg("chars").alias("mean_chars"),
            (F.max("occurrences") > 1).alias("repeats"),
            (has_constant_count & (count("*") >= _FIXED_PAGES)).alias("is_fixed"),
        )
        .filter(col("n_pages") >= MIN_PAGES)
    )
    # All tokens of a class occur together on a page, so the collected list is bounded by page size.
    classes = token_stats.groupBy("host", "vector", "n_pages").agg(
        collect_list(struct("token", "mean_chars", "repeats", "is_fixed")).alias(
            "members"
        ),
        min_by("inside", "position").alias("inside"),
        bool_or("is_markup").alias("has_markup"),
    )
    return classes.filter("has_markup").drop("has_markup")


def _class_members(classes: DataFrame) -> DataFrame:
    members = classes.select(
        "host", "vector", "n_pages", explode("members.token").alias("token")
    )
    return broadcast(members) if is_small(classes) else with_merge_join_hint(members)


def _filter_ordered_classes(classes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the classes whose tokens appear in the same order on nearly all of their pages."""
    token_positions = outlines.select(
        "host", "page", posexplode("tokens.token").alias("position", "token")
    )
    ordered_tokens = sort_array(collect_list(struct("position", "token"))).token
    return (
        token_positions.join(_class_members(classes), ["host", "token"])
        .groupBy("host", "vector", "n_pages", "page")
        .agg(xxhash64(ordered_tokens).alias("order"))
        .groupBy("host", "vector", "n_pages", "order")
        .count()
        .filter(col("count") >= col("n_pages") * _MIN_ORDERED_SHARE)
    )


def _layout_classes(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect the `classes` that match each `layout`'s markup tokens.

    Every valid class includes markup, so none is missed. A page used to infer a class contains
    either all of its tokens or none, so row size is bounded by page size.
    """
    markup = outlines.select(
        "host", "layout", _markup_tokens().alias("markup")
    ).distinct()
    return (
        markup.select("host", "layout", explode("markup").alias("token"))
        .join(_class_members(templates), ["host", "token"])
        .select("host", "layout", "vector")
        .distinct()
        .join(broadcast_if_small(templates), ["host", "vector"])
        .groupBy("layout")
        .agg(collect_list(struct("members", "n_pages", "inside")).alias("classes"))
    )


def _make_outline_parser() -> Callable[[bytes | None], Outline]:
    parse_outline = partial(Outline, known_traits={})
    return lambda page: parse_outline((page or b"").decode(errors="replace"))


def _tokenize_pages(pages: pa.Array) -> pa.Array:
    """Return each page's distinct tokens, with every element listed before its contents."""

    def collect_tokens(page: Outline) -> list[tuple]:
        token_stats: dict[int, list] = {}

        def add_token(
            token: int, parent_token: int | None, is_markup: bool, chars: int
        ) -> None:
            entry = token_stats.setdefault(
                token, [token, parent_token, is_markup, 0, 0]
            )
            entry[3:] = entry[3] + 1, entry[4] + chars

        for element in page.elements:
            add_token(
                element.role,
                element.parent and element.parent.role,
                True,
                element.chars,
            )
            if element.container is element and element.parent:
                add_token(element.place, element.role, True, element.chars)
        for block in page.blocks:
            add_token(block.token, block.element.role, False, 0)
        return list(map(tuple, token_stats.values()))

    outlines = map(_make_outline_parser(), pages.to_pylist())
    return pa.array(list(map(collect_tokens, outlines)), pa.list_(_TOKEN_ARROW_TYPE))


def _extract_main_text_batch(
    pages: pa.Array, layouts: pa.Array, classes: pa.Array
) -> pa.Array:
    parse_outline = _make_outline_parser()
    templates = {}
    texts = []
    for row, (page, layout) in enumerate(zip(pages.to_pylist(), layouts.to_pylist())):
        if layout not in templates:
            templates[layout] = Template(classes[row].as_py() or [])
        texts.append(main_text(parse_outline(page), templates[layout]))
    return pa.array(texts, pa.string())
