"""Filter pages by URL, using site-level rules and a blocklist of individual URLs.

The blocklist can be as large as the crawl. A Bloom filter of its canonical URLs lets nearly all
unlisted pages skip the shuffle. Only possible matches are joined with the blocklist, which removes
the false positives. Everything is implemented with DataFrame expressions.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_url_decode,
    upper,
    when,
)

from tripmill.functions import prevent_inlining, quoted
from tripmill.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from tripmill.llm.columns import unused_column_name
from tripmill.operators.joins import lookup_join
from tripmill.sources.scratch import stash

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters, which identify the traffic source and don't affect the page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"

# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the text between the first "://" and the path, ASCII-lowercased. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, "www.", default port, fragment, tracking parameters, unnecessary
    percent-encoding, dot segments and redundant slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    segments = aggregate(
        split(_normalize_percent_encoding(url_path(url)), "/"),
        array().cast("array<string>"),
        lambda acc, segment: when(segment.isin("", "."), acc)
        .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
        .otherwise(concat(acc, array(segment))),
    )
    parameters = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    normalized = concat(host, lit("/"), array_join(segments, "/"), lit("?"), query)
    return when(url_host(url) != "", rtrim(normalized, lit("?")))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and a `listed` blocklist flag to every page.

    Both inputs need a `url` column. The longest matching rule applies, with ties broken by the
    longer host, then in favour of blocking. If no rule matches, a page is blocked if it is on the
    blocklist. URLs that are null or have no host never match the blocklist. Duplicate pages are
    preserved, duplicate blocklist entries are ignored, and existing columns with the output names
    are overwritten. `max_blocks` limits the Bloom filter size and does not affect the result.
    """
    key_col = unused_column_name(pages, "canonical")
    match_col = unused_column_name(pages, "hit")
    url = col("url").cast("string")
    blocked_urls = stash(
        blocklist.select(canonical_url(url).alias(key_col)).distinct()
    ).dropna()
    might_match = BlockedBloomFilter.of(
        blocked_urls, key_col, max_blocks
    ).might_contain(col(key_col))

    keyed_pages = pages.withColumn(key_col, prevent_inlining(canonical_url(url)))
    joined = lookup_join(
        keyed_pages.filter(might_match),
        blocked_urls.withColumn(match_col, lit(True)),
        [key_col],
    )
    flagged = (
        keyed_pages.filter(~might_match)
        .withColumn(match_col, lit(False))
        .unionByName(joined)
    )

    rule = _longest_matching_rule(rules)
    is_listed = col(match_col).eqNullSafe(True)
    verdict = coalesce(rule["verdict"], when(is_listed, "block").otherwise("allow"))
    flagged = flagged.withColumns({"host": url_host(url), "path": url_path(url)})
    classified = flagged.withColumns(
        {"rule": rule["name"], "verdict": verdict, "listed": is_listed}
    )
    return classified.drop(key_col, match_col)


def drop_blocked(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return the pages that `classify_urls` allows, with their columns unchanged."""
    packed = pages.select("url", struct(*map(quoted, pages.columns)).alias("page"))
    return (
        classify_urls(packed, blocklist, rules)
        .filter("verdict = 'allow'")
        .select("page.*")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = left(part, lit(3))
        rest = substr(part, lit(4))
        return (
            when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(try_url_decode(escape), rest),
            )
            .when(part.rlike(r"^%\p{XDigit}{2}"), concat(upper(escape), rest))
            .otherwise(part)
        )

    return array_join(transform(split(text, "(?=%)"), normalize_escape), "")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for verdict, host, path in sorted(rules, key=precedence, reverse=True):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {verdict!r}")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = struct(
            lit(host + path).alias("name"), lit(verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(path), rule_struct
        )
    return matched_rule
