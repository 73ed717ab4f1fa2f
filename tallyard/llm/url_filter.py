"""Classify URLs using explicit rules, falling back to learned path templates.

Each host's paths form a tree. Variable segments, such as numbers, become wildcards, and sibling
branches with indistinguishable label distributions are merged level by level from the root. Each
URL then has a template such as ``/tag/*/{n}``, blocked if its labelled URLs are mostly unwanted.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import join_lookup
from tallyard.workspace import Scratch, materialize_as_parquet

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# (pattern, wildcard) pairs for variable parts of a path segment: hashes and UUIDs, then numbers.
WILDCARDS = ((r"[0-9a-fA-F]{8}[0-9a-fA-F-]{8,}", "{id}"), (r"[0-9]+", "{n}"))

# Words in URLs that suggest gambling, pornography, drug offers or advertising.
SUSPECT_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)


class Rule(NamedTuple):
    """A rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateOptions:
    max_depth: int = 6
    """Maximum path depth. Deeper segments are collapsed into ``**``."""

    min_support: int = 5
    """Minimum number of labelled URLs for a branch to be split from its siblings."""

    min_z: float = 3.0
    """Z-score above which a branch's unwanted rate differs significantly from its siblings'."""

    n_bands: int = 4
    """Number of unwanted-rate buckets. Significant branches in the same bucket are merged."""

    prior_weight: float = 2.0
    """Pseudo-count used to smooth a template's purity towards the corpus average."""

    min_purity: float = 0.7
    """A template is blocked if its smoothed unwanted rate is at least this threshold."""


def has_suspect_word(url: str = "url", words: Sequence[str] = SUSPECT_WORDS) -> Column:
    """Return a weak label: whether the URL contains any of ``words``, delimited by non-letters."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.lit(list(words)))


def classify_urls(
    urls: DataFrame,
    rules: Sequence[Rule] = (),
    options: TemplateOptions = TemplateOptions(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    Templates are learned from the boolean column ``unwanted``, which is null for unlabelled rows.
    The verdict, "allow" or "block", comes from the longest matching rule, or from the template if
    none matches. Ties between rules are broken by longer host, then in favour of "block".

    The host follows the first ``://``, with A-Z lowercased, and the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Templates without labelled URLs are
    allowed. Duplicate rows are preserved and each is counted. Input columns pass through, unless
    replaced by one of the six output columns. ``urls`` is scanned more than once.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)
    parsed = urls.select(
        F.struct("*").alias("row"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("shape", _normalize_path_segments(options.max_depth))

    templates = _learn_templates(
        parsed.select("host", "shape", "row.unwanted"), options
    )
    matched = join_lookup(parsed, templates, ["host", "shape"]).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    is_blocked = (F.col("n_labelled") > 0) & (F.col("purity") >= options.min_purity)
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(is_blocked, "block"), F.lit("allow")
        ),
        "template": F.col("template"),
        "purity": F.col("purity"),
    }
    input_cols = {
        name: F.col("row")[name]
        for name in urls.columns
        if name.lower() not in added_cols
    }
    return matched.select(
        [column.alias(name) for name, column in (input_cols | added_cols).items()]
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-precedence matching rule, or null."""

    def precedence(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    matches = map(match_rule, sorted(rules, key=precedence, reverse=True))
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def _normalize_path_segments(max_depth: int) -> Column:
    """Split ``path`` into segments, replacing variable parts with wildcards."""
    path = F.col("path")
    for pattern, wildcard in WILDCARDS:
        path = F.regexp_replace(path, pattern, wildcard)
    segments = F.array_remove(F.split(path, "/"), "")
    truncated = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _label_count_aggs(prefix: str = "n") -> list[Column]:
    return [
        F.sum(f"n_{kind}").alias(f"{prefix}_{kind}")
        for kind in ("labelled", "unwanted")
    ]


def _learn_templates(examples: DataFrame, options: TemplateOptions) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each ``host`` and ``shape``.

    Only counts are aggregated, so a host's URLs or path tree are never collected in one place.
    """
    label_counts = examples.groupBy("host", "shape").agg(
        F.count("unwanted").alias("n_labelled"),
        F.count_if("unwanted").alias("n_unwanted"),
    )
    with Scratch(examples.sparkSession) as scratch:
        shapes = scratch.store(label_counts.withColumn("template", F.lit("")))
        global_rate = F.try_divide(F.sum("n_unwanted"), F.sum("n_labelled"))
        depth, prior = shapes.agg(F.max(F.size("shape")), global_rate).first()
        for level in range(depth or 0):
            segments = shapes.withColumn("segment", F.get("shape", level))
            names = _merge_branches(
                segments.filter("segment IS NOT NULL"), options, scratch
            )
            named_segments = join_lookup(
                segments, names, ["host", "template", "segment"], "left"
            )
            extended = named_segments.withColumn(
                "template", F.concat_ws("/", "template", "name")
            )
            shapes = scratch.store(extended.select(shapes.columns))

        totals = scratch.store(
            shapes.groupBy("host", "template").agg(*_label_count_aggs())
        )
        smoothed = F.col("n_unwanted") + options.prior_weight * (prior or 0.0)
        purity = F.try_divide(
            smoothed, F.col("n_labelled") + options.prior_weight
        ).alias("purity")
        with_totals = join_lookup(
            shapes.select("host", "shape", "template"), totals, ["host", "template"]
        )
        template = F.coalesce(F.nullif("template", F.lit("")), F.lit("/")).alias(
            "template"
        )
        return materialize_as_parquet(
            with_totals.select("host", "shape", template, "n_labelled", purity)
        )


def _merge_branches(
    segments: DataFrame, options: TemplateOptions, scratch: Scratch
) -> DataFrame:
    """Merge sibling branches and return the merged ``name`` for each ``segment`` under a template.

    Siblings with no significant difference become ``*``, significant ones in the same rate bucket
    become ``{first..last}``, and an unmerged segment keeps its own name.
    """
    parent_keys = ["host", "template"]
    branches = segments.groupBy(*parent_keys, "segment").agg(*_label_count_aggs())
    parents = scratch.store(
        segments.groupBy(*parent_keys).agg(*_label_count_aggs("all"))
    )
    n = F.col("n_labelled").cast("double")
    total = F.col("all_labelled")
    branch_rate = F.try_divide("n_unwanted", n)
    parent_rate = F.try_divide("all_unwanted", total)
    # Two-proportion z-test between a branch and its siblings, rearranged to avoid division.
    variance = parent_rate * (1 - parent_rate) * (total - n)
    is_significant = (
        n * total * (branch_rate - parent_rate) ** 2 > options.min_z**2 * variance
    )
    rate_bucket = F.least(
        F.floor(branch_rate * options.n_bands), F.lit(options.n_bands - 1)
    )
    bucket = (
        F.when((n >= options.min_support) & is_significant, rate_bucket)
        .otherwise(-1)
        .alias("kind")
    )
    bucketed = scratch.store(
        join_lookup(branches, parents, parent_keys).select(
            *parent_keys, "segment", bucket
        )
    )

    first, last = F.min("segment"), F.max("segment")
    merged_name = F.when(F.col("kind") < 0, "*").otherwise(
        F.format_string("{%s..%s}", first, last)
    )
    name = F.when(first == last, first).otherwise(merged_name).alias("name")
    names = scratch.store(bucketed.groupBy(*parent_keys, "kind").agg(name))
    return join_lookup(bucketed, names, [*parent_keys, "kind"]).drop("kind")
