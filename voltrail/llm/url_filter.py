"""URL filtering with explicit allow/block rules and a trained classifier as the fallback.

The model uses only the URL string. Feature extraction, training and scoring use built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from voltrail.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from voltrail.llm.frames import restore_row, pack_row
from voltrail.operators.lookup import join_lookup
from voltrail.storage import materialize_as_parquet

# Captures the host, path and query string.
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Smooth each suffix's block rate with this pseudo-count of allowed URLs, to limit target leakage for rare suffixes.
_SUFFIX_PRIOR = 20


def _digit_ratio(column: str) -> str:
    return f"regexp_count({column}, '[0-9]') / greatest(length({column}), 1)"


def _entropy(column: str) -> str:
    frequency = f"1 - length(replace({column}, letter)) / greatest(length({column}), 1)"
    frequencies = (
        f"transform(array_distinct(split({column}, '')), letter -> {frequency})"
    )
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "url_digit_ratio": _digit_ratio("url"),
    "host_digit_ratio": _digit_ratio("host"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "n_parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
}
SUFFIX_FEATURES = ("suffix_urls", "suffix_block_rate")


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, with the labelled URL count and block rate for each top-level domain."""

    trees: BoostedTrees
    suffix_statistics: DataFrame


def train_url_model(
    labelled_urls: DataFrame, n_trees: int = 12, depth: int = 3
) -> UrlModel:
    """Train a classifier on ``url`` and the ``blocked`` label. Unlabelled rows are dropped; duplicates are kept."""
    examples = _with_url_parts(
        labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL")
    )
    suffix_statistics = materialize_as_parquet(
        examples.groupBy("suffix").agg(
            count("*").alias("suffix_urls"),
            (count_if("blocked") / (count("*") + _SUFFIX_PRIOR)).alias(
                "suffix_block_rate"
            ),
        )
    )
    feature_names = [*LEXICAL_FEATURES, *SUFFIX_FEATURES]
    trees = fit_boosted_trees(
        _with_features(examples, suffix_statistics),
        feature_names,
        "blocked",
        n_trees,
        depth,
    )
    return UrlModel(trees, suffix_statistics)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

    The host follows the first ``://``, ends at ``/``, ``?`` or ``#``, and is lower-cased (ASCII only); the path ends at
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule takes precedence,
    with ties going to the first listed. If no rule matches, URLs scoring above ``threshold`` are blocked. A model
    trained without labels scores 0.5.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    prediction = when(col("block_score") > threshold, "block").otherwise("allow")
    decision = coalesce(
        *rule_matches,
        struct(lit(None).cast("string").alias("name"), prediction.alias("verdict")),
    )

    features = _with_features(
        _with_url_parts(pages.select(pack_row(), "url")), model.suffix_statistics
    )
    return restore_row(
        model.trees.with_probability(features, "block_score").withColumn(
            "decision", decision
        ),
        host=host,
        path=path,
        rule=col("decision.name"),
        verdict=col("decision.verdict"),
        block_score=col("block_score"),
    )


def extract_host(url: Column) -> Column:
    """Extract the host from a URL, as defined in :func:`classify_urls`."""
    return translate(
        regexp_extract(coalesce(url, lit("")), _URL_PARTS, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    path, query = (regexp_extract(url, _URL_PARTS, group) for group in (2, 3))
    parsed = df.withColumns(
        {"url": url, "host": extract_host(url), "path": path, "query": query}
    )
    return parsed.withColumn("suffix", xxhash64(substring_index("host", ".", -1)))


def _with_features(df: DataFrame, suffix_statistics: DataFrame) -> DataFrame:
    lexical_features = df.withColumns(
        {name: expr(expression) for name, expression in LEXICAL_FEATURES.items()}
    )
    return join_lookup(lexical_features, suffix_statistics, "suffix")
