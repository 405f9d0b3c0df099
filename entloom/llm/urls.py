"""URL filtering with allow and block rules on hosts and paths, matched by hashed URL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the matching ``rule`` and a ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if the URL's path starts with
    the rule's path. The longest rule takes precedence; ties go to a block rule, then to the longer host. If no
    rule matches, the verdict is ``default``.

    Each URL is expanded into combinations of host suffix and path prefix, up to the maximum depth of the rules.
    These are joined to the rules on the first ``prefix_bytes`` of their SHA-256, and matches are confirmed on the
    full digest. Spark broadcasts the rules only if they are small enough, and otherwise splits skewed join keys.

    Hosts are compared with A-Z lowercased. A null URL, or one without ``://``, has an empty host and path.
    Rules without a host or verdict are ignored, and a null rule path is treated as empty. Rows are deduplicated
    by id, host and path, with a null id treated like any other value. Other columns are ignored.
    """
    rules = rules.where((col("host") != "") & col("verdict").isNotNull()).select(
        _lowercase_host(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = concat("host", "path")
    precedence = struct(
        F.length(rule),
        col("verdict") == "block",
        F.length("host"),
        rule.alias("rule"),
        col("verdict"),
    )
    hashed_rules = _with_hash_prefix(
        rules.select(rule.alias("expression"), precedence.alias("listed")), prefix_bytes
    )

    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", _lowercase_host(host).alias("host"), path.alias("path")
    )
    suffixes, prefixes = _host_suffixes_and_path_prefixes(rules)
    expanded = parsed.withColumn("suffix", explode(suffixes)).withColumn(
        "prefix", explode(prefixes)
    )
    hashed_urls = _with_hash_prefix(
        expanded.select(
            *parsed.columns, concat("suffix", "prefix").alias("expression")
        ),
        prefix_bytes,
    )

    candidates = hashed_urls.join(
        hashed_rules.withColumnRenamed("digest", "listed_digest"), "hash_prefix", "left"
    )
    confirmed_match = when(col("digest") == col("listed_digest"), col("listed"))
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(confirmed_match).alias("best")
    )
    return best_matches.select(
        *parsed.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    digests = df.withColumn("digest", unhex(sha2("expression", 256))).drop("expression")
    return digests.withColumn("hash_prefix", substring("digest", 1, prefix_bytes))


def _host_suffixes_and_path_prefixes(rules: DataFrame) -> tuple[Column, Column]:
    """Return array columns of the ``host`` suffixes and ``path`` prefixes that could match a rule.

    Paths are truncated after each slash, and at the length of each rule path that does not end in a slash.
    """
    max_dots, max_slashes, partial_path_lengths = rules.agg(
        F.max(regexp_count("host", lit(r"\."))),
        F.max(regexp_count("path", lit("/"))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()
    suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_dots or 0) + 2)
    ]
    segment_ends = [
        F.length(substring_index("path", "/", depth)) + 1
        for depth in range(1, (max_slashes or 1) + 1)
    ]
    prefixes = [
        left("path", length)
        for length in (*segment_ends, *map(lit, sorted(partial_path_lengths)))
    ]
    return array_distinct(array(*suffixes)), array_distinct(array(*prefixes))
