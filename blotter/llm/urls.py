"""URL matching against allow and block rules, using hashed host and path expressions.

Each URL is expanded into every host suffix and path prefix that a rule could match, which turns
matching into an equi-join. The join key is a four-byte prefix of each expression's SHA-256, so it
stays small for lists of many millions of rules. Matches are then verified against the full digest.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    explode_outer,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from blotter.operators.skew import salted_join
from blotter.storage.scratch import materialize_with_aggregate

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the applied `rule`, `verdict` and `url` for each page.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has columns `verdict`, `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. Precedence goes to the longest rule, then the
    longest host, then `BLOCK`. If no rule matches, `rule` is null and the verdict is `default`. A
    null path matches all paths. Rules with no host or an invalid verdict are ignored.

    Null IDs and duplicate rows are allowed; each input row produces one output row. Other columns
    are ignored.
    """
    # Only path lengths used by a rule, and host depths up to the deepest rule, can match.
    rule_stats = struct(collect_set("path_length"), F.max("n_labels"))
    hashed_rules, (path_lengths, max_labels) = materialize_with_aggregate(
        _hash_rules(rules, prefix_bytes), "url-rules", rule_stats
    )
    url = coalesce("url", lit(""))
    url_parts = {
        "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    expressions = (
        pages.groupBy("page_id", "url")
        .count()
        .withColumns(url_parts)
        .withColumn(
            "suffix", explode_outer(_host_suffixes(col("host"), max_labels or 1))
        )
        .withColumn(
            "beginning", explode_outer(_path_prefixes(col("path"), path_lengths))
        )
        .withColumn("digest", _digest(col("suffix"), col("beginning")))
        .select("page_id", "url", "count", "digest", _short_hash(prefix_bytes))
    )
    candidates = hashed_rules.select(
        "short_hash", col("digest").alias("listed"), "precedence"
    )
    match_precedence = when(col("digest") == col("listed"), col("precedence"))
    return (
        salted_join(expressions, candidates, ["short_hash"], "left")
        .groupBy("page_id", "url", "count")
        .agg(F.max(match_precedence).alias("winner"))
        .transform(_repeat_rows)
        .select(
            "page_id",
            *(value.alias(name) for name, value in url_parts.items()),
            "winner.rule",
            coalesce("winner.verdict", lit(default)).alias("verdict"),
            "url",
        )
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        length(rule).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
    return valid_rules.select(
        _digest(host, path).alias("digest"),
        precedence.alias("precedence"),
        length(path).alias("path_length"),
        _n_labels(host).alias("n_labels"),
    ).select("*", _short_hash(prefix_bytes))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _n_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _host_suffixes(host: Column, max_labels: int) -> Column:
    depths = sequence(lit(1), least(_n_labels(host), lit(max_labels)))
    return transform(
        depths, lambda n: call_function("substring_index", host, lit("."), -n)
    )


def _path_prefixes(path: Column, lengths: list[int]) -> Column:
    valid_lengths = F.filter(
        lit(sorted(lengths)).cast("array<int>"), lambda n: n <= length(path)
    )
    return transform(valid_lengths, lambda n: left(path, n))


def _digest(host: Column, path: Column) -> Column:
    # "?" never appears in a URL's host or path, so it is an unambiguous delimiter.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _short_hash(n_bytes: int) -> Column:
    hex_digits = F.hex(substring("digest", 1, n_bytes))
    return conv(hex_digits, 16, -10).cast("long").alias("short_hash")


def _repeat_rows(counted: DataFrame, at_once: int = 10_000) -> DataFrame:
    """Repeat each row `count` times, exploding in two stages to avoid building huge arrays."""
    remaining = explode(sequence("count", lit(1), lit(-at_once)))
    copies = explode(sequence(lit(1), least("remaining", lit(at_once))))
    return counted.withColumn("remaining", remaining).withColumn("copy", copies)
