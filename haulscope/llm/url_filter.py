"""Allow or block pages by URL rules, and propagate blocks to every alias of a blocked address.

A blocked site is often reachable at other URLs: through a link shortener, a mirror that declares
its canonical address, or a page that only redirects. Redirects and canonical links are edges
between addresses, and all addresses in a connected component are treated as the same resource.

A URL's *host* runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
and its *path* from there to ``?`` or ``#``. Its *address* concatenates host, path and query.
"""

from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from haulscope.llm.columns import lower_ascii
from haulscope.operators.graph import connected_components
from haulscope.operators.skew import Lookup
from haulscope.session import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_PATTERN = r"^\s*(allow|block)\s+([^/\s]+)(\S*)\s*$"

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\b[^<>]*?\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse rules such as ``block example.com/ads/`` into ``action``, ``host`` and ``path``.

    Lines are read from the ``value`` column. Blank lines and lines starting with ``#`` are skipped.
    A malformed line fails the job.
    """
    line = col("value")
    validated_line = when(line.rlike(_RULE_PATTERN), line).otherwise(
        raise_error(concat(lit("Not a URL rule: "), line))
    )
    groups = enumerate(("action", "host", "path"), start=1)
    return lines.filter(~line.rlike(r"^\s*(#|$)")).select(
        *(
            regexp_extract(validated_line, _RULE_PATTERN, group).alias(name)
            for group, name in groups
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match applies, and ``allow`` wins ties. A page with no matching rule is blocked if a
    rule blocks any of its aliases, crawled or not, and ``blocked_alias`` holds the first in sort
    order. An explicit ``allow`` therefore overrides any block propagated through an alias.

    Edges come from every canonical link and refresh tag in ``html``, and from the crawler's
    ``redirects``, which has ``url`` and ``location`` columns. Relative targets are resolved.

    Every row of ``pages`` produces one output row, including duplicates and rows without an id. A
    URL that is null or lacks ``://`` has an empty host and path and no alias, and is allowed. Null
    HTML has no links. Other columns are ignored.
    """
    # Materialize the row ids before grouping by them, so that task retries cannot change them.
    indexed_pages = materialize(
        pages.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            "url",
            _extract_alias_targets(col("html")).alias("targets"),
        )
    )
    links = indexed_pages.select("url", explode("targets").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    target = _resolve_url(make_valid_utf8("url"), make_valid_utf8("location"))
    leaves = connected_components(
        links.select(
            _normalize_url(col("url")).alias("source"),
            _normalize_url(target).alias("target"),
        )
    )
    roots = leaves.select(col("component").alias("node"), "component").distinct()
    aliases = leaves.union(roots).withColumnRenamed("node", "address")

    matcher = _RuleMatcher(rules)
    blocked_components = (
        matcher.apply(aliases, concat(lit("://"), "address"), ["address"])
        .filter(~col("allows"))
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    blocked_addresses = (
        Lookup(blocked_components, ["component"])
        .attach(aliases, "inner")
        .drop("component")
    )
    with_address = indexed_pages.drop("targets").withColumn(
        "address", _normalize_url(col("url"))
    )
    with_blocked_alias = (
        Lookup(blocked_addresses, ["address"])
        .attach(with_address, "left", ["row"])
        .drop("address")
    )

    is_allowed = coalesce("allows", col("blocked_alias").isNull())
    return matcher.apply(with_blocked_alias, col("url"), ["row"]).select(
        "page_id",
        "url",
        _extract_host(col("url")).alias("host"),
        _extract_url_part(col("url"), 2).alias("path"),
        "rule",
        when(is_allowed, "allow").otherwise("block").alias("verdict"),
        "blocked_alias",
    )


class _RuleMatcher:
    """Matches rules using only equi-joins, so a host may have any number of rules and pages."""

    def __init__(self, rules: DataFrame):
        rules = rules.filter(col("action").isin("allow", "block") & (col("host") != ""))
        unique_rules = rules.groupBy(
            lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        ).agg(F.max(col("action") == "allow").alias("allows"))
        prefix_lengths = unique_rules.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        )
        self._rules = Lookup(unique_rules, ["domain", "prefix"])
        self._prefix_lengths = Lookup(prefix_lengths, ["domain"])
        self._most_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    def apply(
        self, df: DataFrame, url: Column, key_columns: Sequence[str]
    ) -> DataFrame:
        """Add the longest matching ``rule`` and its ``allows`` flag. Row keys must be unique."""
        label_count = explode(sequence(lit(1), lit(self._most_labels)))
        domains = df.select(
            "*", _extract_host(url).alias("host"), label_count.alias("labels")
        ).withColumn("domain", expr("substring_index(host, '.', -labels)"))
        prefixes = (
            self._prefix_lengths.attach(domains, "left", key_columns)
            .withColumn("length", explode_outer("lengths"))
            .withColumn("prefix", left(_extract_url_part(url, 2), "length"))
        )
        rule_name = concat("domain", "prefix")
        rule_match = when(
            col("allows").isNotNull(),
            struct(length(rule_name), "allows", rule_name.alias("rule")),
        )
        return (
            self._rules.attach(prefixes, "left", key_columns)
            .groupBy(df.columns)
            .agg(F.max(rule_match).alias("best"))
            .select(*df.columns, "best.rule", "best.allows")
        )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return lower_ascii(_extract_url_part(url, 1))


def _normalize_url(url: Column) -> Column:
    return when(
        _extract_host(url) != "",
        concat(
            _extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
        ),
    )


def _extract_alias_targets(html: Column) -> Column:
    markup = regexp_replace(html, _INERT_MARKUP, "")

    def extract_targets(tag_pattern: str, target_pattern: str) -> Column:
        tags = regexp_extract_all(markup, lit(tag_pattern), 0)
        return transform(tags, lambda tag: regexp_extract(tag, target_pattern, 1))

    canonical = extract_targets(_CANONICAL_TAG, _CANONICAL_TARGET)
    return array_remove(
        array_union(canonical, extract_targets(_REFRESH_TAG, _REFRESH_TARGET)), ""
    )


def _resolve_url(url: Column, location: Column) -> Column:
    def resolve(base: str | None, reference: str | None) -> str | None:
        try:
            return (
                urljoin(base, reference.replace("&amp;", "&"))
                if base and reference
                else None
            )
        except ValueError:
            return None

    @arrow_udf("string")
    def resolve_udf(bases: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            map(resolve, bases.to_pylist(), references.to_pylist()), pa.string()
        )

    return resolve_udf(url, location)
