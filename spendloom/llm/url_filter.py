"""URL filtering with arbitrarily large allowlists and blocklists of host and path rules.

To avoid comparing every URL with every rule, each URL is expanded into the few lookup expressions
that a rule could equal: a host suffix plus a path prefix. These are equi-joined to the rules on a
prefix of their SHA-256 digests, and matches are then verified against the full digest.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.plans.lookup import attach

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(host, path, verdict)`` tuples."""
    return spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id, url, host, path`` with the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule wins, with ties broken
    in favour of a block, then the longer host. Unmatched URLs get a null rule and the ``default``
    verdict. A null rule path matches all paths; rules without a host or a valid verdict are
    ignored. Duplicate rows and null ids are classified normally, and other columns are not read.
    """
    classified = _apply_rules(
        pages.select("page_id", "url"), rules, default, prefix_bytes
    )
    return classified.select("row.*", "host", "path", "rule", "verdict")


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows whose ``url`` is allowed by ``classify_urls``, preserving all columns."""
    return (
        _apply_rules(pages, rules, default)
        .filter(F.col("verdict") == "allow")
        .select("row.*")
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, prefix_bytes: int = 4
) -> DataFrame:
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", F.substring(_url_digest("host", "path"), 1, 16))

    rules = rules.filter(
        (F.length("host") > 0) & F.col("verdict").isin(*VERDICTS)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    prefix = F.substring("digest", 1, prefix_bytes).alias("prefix")
    rules_by_prefix = (
        _rank_rules(rules)
        .groupBy(prefix)
        .agg(F.collect_set(F.struct("*")).alias("listed"))
    )
    best_matches = (
        attach(
            _build_lookup_digests(parsed_urls, rules).select("*", prefix),
            rules_by_prefix,
            ["prefix"],
        )
        .select("address", "digest", F.explode("listed").alias("entry"))
        .filter(F.col("entry.digest") == F.col("digest"))
        .groupBy("address")
        .agg(F.max("entry.ranked").alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
    return attach(parsed_urls, best_matches, ["address"]).fillna({"verdict": default})


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_digest(host: Column | str, path: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's ``digest`` and a ``ranked`` struct that sorts by precedence."""
    rule = F.concat("host", "path")
    precedence = F.length(rule), F.col("verdict") == "block", F.length("host")
    ranked = F.struct(*precedence, rule.alias("rule"), "verdict")
    return rules.select(
        _url_digest("host", "path").alias("digest"), ranked.alias("ranked")
    )


def _build_lookup_digests(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the digests of each address's lookup expressions, for the shapes found in ``rules``.

    A shape is a (host label count, path length) pair, so the longest rule bounds the fan-out.
    """
    label_count = F.size(F.split("host", r"\."))
    shape = F.struct(label_count.alias("labels"), F.length("path").alias("chars"))
    shapes = sorted(rules.agg(F.collect_set(shape)).first()[0])
    label_counts, path_lengths = (
        F.lit([shape[field] for shape in shapes]).cast("array<int>").alias(field)
        for field in ("labels", "chars")
    )
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    return (
        parsed_urls.withColumn("host_labels", label_count)
        .select(
            "*",
            F.inline(F.arrays_zip(label_counts, path_lengths)).alias("labels", "chars"),
        )
        .filter("labels <= host_labels AND chars <= length(path)")
        .select(
            "address", _url_digest(host_suffix, F.left("path", "chars")).alias("digest")
        )
    )
