"""Match URLs against host and path allowlists and blocklists without joining the pages to the rules."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorline.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    check_membership,
    build_cascade,
)
from tremorline.llm.columns import lower_ascii, unpack_row, pack_row

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the ``verdict``.

    ``rules`` have a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the
    one with the longer host, then block. An unmatched URL gets a null rule and the ``default`` verdict.

    Each URL is expanded into its candidate rule keys. Those keys form the universe of a Bloom filter
    cascade, which then tests them for membership in ``rules`` with no false positives. This scans
    ``pages`` twice, so it must be deterministic.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    A null URL, or one without ``://``, has an empty host and path. A rule with a null path matches every
    path; one without a host or a valid verdict is ignored. Duplicate pages are preserved, duplicate
    rules count once, and either input may be empty. URL length is unlimited. Other columns are
    preserved unless their names collide with the added columns.
    """
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rule_keys = valid_rules.select(
        _key(
            lower_ascii(F.col("host")), F.coalesce("path", F.lit("")), F.col("verdict")
        )
    )
    # Only keys with these shapes can match a rule. The number of shapes is bounded by the host and path lengths.
    shape_columns = [
        _count_host_labels("key.host").alias("labels"),
        F.length("key.path").alias("length"),
        "key.verdict",
    ]
    shapes = [
        row.asDict() for row in rule_keys.select(*shape_columns).distinct().collect()
    ]

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    keyed = parsed.withColumn("host", lower_ascii(F.col("host"))).withColumn(
        "keys", _candidate_rule_keys(shapes)
    )
    universe = keyed.select(F.explode("keys").alias("key"))
    cascade = build_cascade(
        rule_keys, universe, pages.count() * len(shapes), max_cascade_bytes
    )

    matches = F.zip_with(
        "keys",
        check_membership(pages.sparkSession, cascade, F.col("keys")),
        _rank_matching_rule,
    )
    with_verdict = keyed.withColumn("best", F.array_max(matches)["key"]).withColumns(
        {
            "rule": F.concat("best.host", "best.path"),
            "verdict": F.coalesce("best.verdict", F.lit(default)),
        }
    )
    return unpack_row(with_verdict, "host", "path", "rule", "verdict")


def _key(host: Column, path: Column, verdict: Column) -> Column:
    return F.struct(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    ).alias("key")


def _count_host_labels(host: str) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _candidate_rule_keys(shapes: list[dict]) -> Column:
    def is_applicable(shape: Column) -> Column:
        return (shape["labels"] <= _count_host_labels("host")) & (
            shape["length"] <= F.length("path")
        )

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return _key(host_suffix, F.left("path", shape["length"]), shape["verdict"])

    shapes_array = F.from_json(
        F.lit(json.dumps(shapes)),
        "array<struct<labels: int, length: int, verdict: string>>",
    )
    return F.transform(F.filter(shapes_array, is_applicable), build_key)


def _rank_matching_rule(key: Column, is_listed: Column) -> Column:
    host_length = F.length(key["host"])
    return F.when(
        is_listed,
        F.struct(host_length + F.length(key["path"]), host_length, key.alias("key")),
    )
