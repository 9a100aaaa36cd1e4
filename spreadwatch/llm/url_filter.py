"""URL filtering with host and path allowlists and blocklists.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
match wins. Ties go to the longer host, and block takes precedence over allow.

Rules are compiled into a sorted digest array that executors memory-map. Each URL takes two lookups:
the first finds the rule path lengths for its host suffixes, and the second checks only the path
prefixes of those lengths. The cost per URL does not grow with the rule count, and pages are not
shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spreadwatch.llm.digests import DigestArray
from spreadwatch.llm.tasks import staged

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Per-entry overhead for the digest, offsets and verdict, excluding the key.
_ENTRY_BYTES = 40


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_lookup_bytes: int = 4 << 30,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A null path is treated as
    empty. Malformed rules and rules without a valid verdict are ignored. A URL that is null or
    lacks ``://`` gets an empty host and path. If no rule matches, ``rule`` is null and the verdict
    is ``default``.

    Duplicate rows are preserved, other columns pass through, and empty input produces empty output.

    If the lookup table exceeds ``max_lookup_bytes``, fall back to joins with the same result.
    """
    entries_df = staged(_build_lookup_entries(rules))
    lookup_bytes, max_host_labels = entries_df.agg(
        F.sum(octet_length("key") + _ENTRY_BYTES),
        F.max(size(split(left("key", "host_length"), r"\."))),
    ).first()
    url = coalesce("url", lit(""))
    parsed_df = pages.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": _lowercase_host(regexp_extract(url, _URL_PATTERN, 1)),
            "path": regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    suffixes = (
        substring_index("host", ".", -count - 1)
        for count in range(max_host_labels or 1)
    )
    host_suffixes = array_distinct(array(*suffixes))
    if lookup_bytes and lookup_bytes <= max_lookup_bytes:
        digests = DigestArray.ship(entries_df, lookup_bytes)
        host_matches_df = digests.with_entries(parsed_df, "rule", host_suffixes)
        rule_matches_df = digests.with_entries(
            host_matches_df, "rule", flatten(transform("rule", _candidate_rule_keys))
        )
        resolved_df = rule_matches_df.withColumn(
            "rule", array_max(transform("rule", _rule_priority))
        )
    else:
        best_matches_df = _match_rules_by_join(
            parsed_df.select("host", "path").distinct(), host_suffixes, entries_df
        )
        resolved_df = parsed_df.join(
            staged(best_matches_df), ["host", "path"], "left"
        ).select(parsed_df["*"], "rule")
    verdict = coalesce("rule.verdict", lit(default))
    return resolved_df.withColumns({"rule": col("rule.key"), "verdict": verdict})


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_lookup_entries(rules: DataFrame) -> DataFrame:
    """Build one entry per rule with its verdict, and one per host with its rules' path lengths."""
    normalized_df = (
        rules.select(_lowercase_host(col("host")), coalesce("path", lit("")), "verdict")
        .toDF("host", "path", "verdict")
        .filter("host != '' AND verdict IN ('allow', 'block')")
    )
    is_well_formed = ~col("host").contains("/") & col("path").rlike("^(/|$)")
    stack_expr = "stack(2, host, length(path), NULL, host || path, NULL, verdict) AS (key, size, verdict)"
    return (
        normalized_df.filter(is_well_formed)
        .selectExpr(stack_expr, "length(host) AS host_length")
        .groupBy("key", "host_length")
        .agg(
            F.max("verdict").alias("verdict"), collect_set("size").alias("path_lengths")
        )
    )


def _candidate_rule_keys(host: Column) -> Column:
    """Build candidate rule keys from a host entry and the prefixes of the row's path."""
    return transform(
        host["path_lengths"], lambda n: concat(host["key"], left("path", n))
    )


def _rule_priority(entry: Column) -> Column:
    """Return a sort key that is highest for the winning rule, or null for a host-only entry."""
    fields = (entry[name].alias(name) for name in ("host_length", "verdict", "key"))
    return when(entry["verdict"].isNotNull(), struct(length(entry["key"]), *fields))


def _match_rules_by_join(
    urls_df: DataFrame, host_suffixes: Column, entries_df: DataFrame
) -> DataFrame:
    """Run the host and path lookups as joins. Adaptive query execution handles skewed hosts."""
    lookup_df = entries_df.select("key", struct("*").alias("entry"))
    for join_keys in (host_suffixes, _candidate_rule_keys(col("entry"))):
        urls_df = urls_df.select("host", "path", explode(join_keys).alias("key")).join(
            lookup_df, "key"
        )
    return urls_df.groupBy("host", "path").agg(
        F.max(_rule_priority(col("entry"))).alias("rule")
    )
