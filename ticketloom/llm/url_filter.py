"""Allow or block URLs using host suffix and path prefix rules. No Python code runs on executors.

As in the Safe Browsing protocol, each address is expanded into lookup expressions that combine a host suffix with a
path prefix. These are first joined to the rules' digest prefixes, which stay small enough to broadcast even when the
rules do not. Only the matches are then verified against the full digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

from ticketloom.functions.arrays import typed_literal, let
from ticketloom.functions.text import digest
from ticketloom.llm.words import text_or_empty, ascii_lower
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize_and_clean_up, materialize

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `apply_url_rules` from a short list of (verdict, host, path) tuples."""
    entries = [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    rules_array = typed_literal(
        entries, "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(rules_array))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    canonical_first: bool = False,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule`, `canonical_rule` and `verdict` columns for each `url`.

    `rules` has `verdict`, `host` and `path` columns and may be of any size. A rule matches its host and all subdomains
    if its path is a prefix of the URL's. The longest rule takes precedence, then the longer host, then `block` over
    `allow`. `canonical_rule` is the best match for the URL as a browser would fetch it: with user info, port, extra
    dots and dot segments removed, and percent-encoding decoded. It sets the verdict when no rule matches the raw URL,
    or takes precedence if `canonical_first` is true. URLs that match neither way get `default`.

    A URL that is null or lacks `://` has an empty host and path, and a URL without a host is blocked. The number of
    lookup expressions per URL is bounded by the rules' distinct label counts and path lengths, regardless of URL
    length. Duplicate rows are preserved but evaluated only once. Rules without a host or verdict are ignored, and a
    rule without a path matches every path. Input columns named like the five output columns are replaced; no other
    names can collide. Empty input returns an empty result.
    """
    if default not in (ALLOW, BLOCK) or prefix_bytes < 1:
        raise ValueError(
            f"default must be {ALLOW} or {BLOCK}, and prefix_bytes positive."
        )
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, group_index)
        for group_index in (1, 2)
    )
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path}).drop(
        "rule", "canonical_rule", "verdict"
    )
    addresses = parsed_df.groupBy("host", "path").count()
    best_rules_df = materialize_and_clean_up(
        pages.sparkSession,
        lambda: _find_best_rules(addresses, _compile_rules(rules), prefix_bytes),
    )

    keyed_df = parsed_df.select(
        struct("*").alias("page"), _hash_address("host", "path").alias("address")
    )
    verdict_cols = (
        ["canonical.verdict", "written.verdict"]
        if canonical_first
        else ["written.verdict", "canonical.verdict"]
    )
    verdict = coalesce(
        *verdict_cols, when(col("page.host") == "", BLOCK).otherwise(default)
    )
    return join_lookup(keyed_df, best_rules_df, ["address"], frequency="count").select(
        "page.*",
        "written.rule",
        col("canonical.rule").alias("canonical_rule"),
        verdict.alias("verdict"),
    )


def _hash_address(host: Column | str, path: Column | str) -> Column:
    """Hash a host and path into a join key. Addresses never contain `?`, so it is an unambiguous separator."""
    return digest(concat(host, lit("?"), path))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Materialize one row per rule with its `digest`, host label count, path length and `precedence` (highest wins)."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    verdict = col("verdict")
    invalid_verdict_error = raise_error(
        concat(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}, not "), verdict)
    )
    precedence = struct(
        F.length(concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
        concat(host, path).alias("rule"),
    )
    length_cols = size(split(host, r"\.")).alias("labels"), F.length(path).alias(
        "characters"
    )
    grouped_rules = rules.filter((host != "") & verdict.isNotNull()).groupBy(
        _hash_address(host, path).alias("digest"), *length_cols
    )
    return materialize(grouped_rules.agg(F.max(precedence).alias("precedence")))


def _find_best_rules(
    addresses: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """For each matched `address`, return the highest rule precedence for its raw (`written`) and `canonical` forms."""
    prefix = substr("digest", lit(1), lit(prefix_bytes)).alias("prefix")
    label_counts, path_lengths = rules.agg(
        collect_set("labels"), collect_set("characters")
    ).first()
    expressions_df = _build_lookup_digests(
        addresses, label_counts, path_lengths
    ).select("*", prefix)
    candidates_df = materialize(
        join_lookup(
            expressions_df, rules.select(prefix).distinct(), ["prefix"], "inner"
        ).drop("prefix")
    )
    matches_df = join_lookup(
        candidates_df, rules.select("digest", "precedence"), ["digest"], "inner"
    )
    best_rule_aggs = [
        F.max(when(col(form), col("precedence"))).alias(form)
        for form in ("written", "canonical")
    ]
    return matches_df.groupBy("address", "count").agg(*best_rule_aggs)


def _build_lookup_digests(
    addresses: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Compute a `digest` for every combination of host suffix (by `label_counts`) and path prefix (by `path_lengths`)."""
    raw = struct("host", "path")
    canonical = struct(
        _canonicalize_host(col("host")).alias("host"),
        _canonicalize_path(col("path")).alias("path"),
    )
    forms_df = addresses.select(
        _hash_address("host", "path").alias("address"),
        "count",
        raw.alias("written"),
        canonical.alias("canonical"),
    ).withColumn("form", explode_outer(array_distinct(array("written", "canonical"))))

    suffixes = transform(
        typed_literal(label_counts, "array<int>"),
        lambda num_labels: _host_suffix(col("form.host"), num_labels),
    )
    prefixes = transform(
        typed_literal(path_lengths, "array<int>"),
        lambda length: left("form.path", length),
    )
    exploded_df = forms_df.withColumn("suffix", explode(array_distinct(suffixes)))
    exploded_df = exploded_df.withColumn("start", explode(array_distinct(prefixes)))
    form_flags = [
        (col("form") == col(form)).alias(form) for form in ("written", "canonical")
    ]
    return exploded_df.select(
        "address",
        "count",
        *form_flags,
        _hash_address("suffix", "start").alias("digest"),
    )


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -num_labels)


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _canonicalize_host(host: Column) -> Column:
    hostname = _percent_decode(
        regexp_replace(substring_index(host, "@", -1), r":\d*\z", "")
    )
    return btrim(regexp_replace(ascii_lower(hostname), r"\.{2,}", "."), lit("."))


def _canonicalize_path(path: Column) -> Column:
    def apply_segment(current_path: Column, segment: Column) -> Column:
        parent_path = left(
            current_path,
            F.length(current_path)
            - F.length(substring_index(current_path, "/", -1))
            - 1,
        )
        child_path = concat(current_path, lit("/"), segment)
        return (
            when(segment == "..", parent_path)
            .when(segment.isin("", "."), current_path)
            .otherwise(child_path)
        )

    def remove_dot_segments(decoded_path: Column) -> Column:
        trailing_slash = when(decoded_path.rlike(r"(^|/)\.{0,2}\z"), "/").otherwise("")
        return concat(
            aggregate(split(decoded_path, "/"), lit(""), apply_segment), trailing_slash
        )

    return when(
        path.rlike(r"^\z|%|//|/\."), let(_percent_decode(path), remove_dot_segments)
    ).otherwise(path)
