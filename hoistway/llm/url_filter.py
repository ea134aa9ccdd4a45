"""Allow and block rules for URLs, matched by equi-joins on hashed lookup expressions.

Each URL is expanded into combinations of its host suffixes and path prefixes. These are joined to the rules
on the first four bytes of their SHA-256 digest; the full digest then confirms a match. This avoids scanning
a list of patterns, so the cost per URL does not grow with the number of rules.
"""

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from hoistway.llm.frames import BROADCAST_BYTES, salt

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4
_RULE_OVERHEAD_BYTES = 160


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    schema = pa.schema([(name, pa.string()) for name in ("verdict", "host", "path")])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule``, ``verdict`` and ``url`` for each page.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches that host and its subdomains if its path is a
    prefix of the URL's. The longest rule takes precedence; ties go to the longer host, then to block rules.
    Unmatched URLs get ``default``. ASCII letters in hosts are lowercased, and nothing else is canonicalised.

    A null URL, or one without ``://``, has an empty host and path. Each input row produces one output row, even
    for duplicates or null ids, and other columns are ignored. Rules without a host or a verdict are ignored, and a
    rule without a path matches every path. Rule sets up to ``broadcast_bytes`` are broadcast; larger ones use a
    salted join.
    """
    rules = rules.select(
        "verdict",
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rules = rules.filter(col("verdict").isNotNull() & (col("host") != ""))
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    rule_stats = rules.agg(
        collect_set(F.size(split("host", r"\."))).alias("labels"),
        collect_set(F.length("path")).alias("lengths"),
        collect_set(when(~col("path").endswith("/"), F.length("path"))).alias(
            "open_lengths"
        ),
        F.sum(
            octet_length(concat("host", "path", "verdict")) + _RULE_OVERHEAD_BYTES
        ).alias("size"),
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"), "url")
    url_digests = _generate_lookup_digests(
        parsed_urls, rule_stats.labels, rule_stats.lengths, rule_stats.open_lengths
    )

    rule_name = concat("host", "path")
    precedence = struct(
        F.length(rule_name),
        F.length("host"),
        col("verdict") == BLOCK,
        rule_name.alias("rule"),
        "verdict",
    )
    hashed_rules = rules.select(
        _digest("host", "path").alias("rule_digest"), precedence.alias("match")
    )
    hashed_rules = hashed_rules.withColumn(
        "prefix", substring("rule_digest", 1, _PREFIX_BYTES)
    )
    if (rule_stats.size or 0) <= broadcast_bytes:
        candidates = url_digests.join(broadcast(hashed_rules), "prefix")
    else:
        salted = url_digests.withColumn("salt", salt("page_id", "path"))
        candidates = salted.join(
            hashed_rules.join(salted.select("prefix", "salt").distinct(), "prefix"),
            ["prefix", "salt"],
        )

    page_key = struct("page_id", "host", "path").alias("page")
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy(page_key)
        .agg(F.max("match").alias("match"))
    )
    classified = parsed_urls.select("*", page_key).join(best_matches, "page", "left")
    verdict = coalesce("match.verdict", lit(default))
    return classified.select(
        "page_id", "host", "path", "match.rule", verdict.alias("verdict"), "url"
    )


def _generate_lookup_digests(
    parsed_urls: DataFrame,
    label_counts: list[int],
    path_lengths: list[int],
    unterminated_lengths: list[int],
) -> DataFrame:
    """Hash each combination of host suffix and path prefix whose label count and length could match a rule."""

    def to_sorted_array(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    host, path = col("host"), col("path")
    suffix_sizes = F.filter(
        to_sorted_array(label_counts), lambda size: size <= F.size("labels")
    )
    suffixes = transform(
        suffix_sizes, lambda size: array_join(F.slice("labels", -size, size), ".")
    )
    prefix_lengths = F.filter(
        to_sorted_array(path_lengths),
        lambda length: (length <= F.length(path))
        & ((substr(path, length, lit(1)) == "/") | length.isin(unterminated_lengths)),
    )
    digests = (
        parsed_urls.withColumn("labels", split(host, r"\."))
        .select("page_id", host, path, explode(suffixes).alias("suffix"))
        .withColumn("cut", explode(prefix_lengths))
        .select(
            "page_id", host, path, _digest("suffix", left(path, "cut")).alias("digest")
        )
    )
    return digests.withColumn("prefix", substring("digest", 1, _PREFIX_BYTES))


def _digest(host: str | Column, path: str | Column) -> Column:
    # Hosts cannot contain "?", so using it as the separator keeps the concatenation unambiguous.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _lower_ascii(text: str | Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
