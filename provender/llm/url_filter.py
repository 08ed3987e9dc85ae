"""Allow or block URLs using a curated list and association rules mined from labelled URLs.

Uses only Spark's built-in functions and FP-growth, so no Python code runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.text import ascii_lower, empty_if_null
from provender.toolkit.combine import (
    LARGE_LOOKUP_SALTS,
    salted_join,
    broadcast_or_salted_join,
)
from provender.toolkit.workspace import stage_to_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Numeric and overly long tokens identify a single page and don't generalise to other URLs.
_MAX_TOKEN_LENGTH = 40


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for promoting an itemset of at most ``max_tokens`` tokens to a rule.

    The unwanted URLs containing the itemset must number at least ``min_urls``, and make up at least
    ``min_support`` of all labelled URLs and ``min_confidence`` of the URLs containing it. FP-growth
    enumerates every subset of a frequent basket, so each URL is split into baskets of at most
    ``basket_tokens`` tokens. That setting affects performance only, not the resulting rules.
    """

    min_support: float = 0.001
    min_urls: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_tokens: int = 10

    def __post_init__(self):
        if not 0 < self.min_support <= 1:
            raise ValueError("The minimum support must be above 0 and at most 1")
        if not 1 <= self.max_tokens <= self.basket_tokens:
            raise ValueError(
                "A rule has at least one token, and must fit into a basket"
            )


def parse_url_parts(url_column: str) -> dict[str, Column]:
    """Extract the lowercased ``host``, ``path`` and ``query``; all are empty without ``://``."""
    host, path, query = (
        F.regexp_extract(empty_if_null(url_column), _URL_PARTS_PATTERN, n)
        for n in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def tokenize_url(url_column: str) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed by URL part, e.g. ``host:casino``."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.filter(
            F.split(ascii_lower(part), r"[^\p{L}\p{N}]+"),
            lambda word: (F.length(word) <= _MAX_TOKEN_LENGTH) & word.rlike(r"\p{L}"),
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(
            *(tokenize_part(*part) for part in parse_url_parts(url_column).items())
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    config: RuleMiningConfig = RuleMiningConfig(),
    url_column: str = "url",
    label_column: str = "unwanted",
) -> DataFrame:
    """Mine the minimal token itemsets that predict unwanted URLs, scored on all labelled rows.

    Each rule has its sorted ``items``, the rarest item as ``anchor``, its ``support`` and its
    ``confidence``. Rows with a null label are ignored, a null URL has no tokens, and duplicate rows
    are each counted. The result is empty if there are too few unwanted URLs. In multi-token rules,
    tokens that occur in exactly the same rows are represented by the first in code point order.
    """
    examples = stage_to_parquet(
        labelled_urls.filter(F.isnotnull(label_column)).select(
            F.monotonically_increasing_id().alias("example"),
            tokenize_url(url_column).alias("tokens"),
            F.col(label_column).cast("boolean").alias("unwanted"),
        ),
        "labelled-urls",
    )
    example_count = examples.count()
    min_count = max(config.min_urls, math.ceil(config.min_support * example_count), 1)
    unwanted_count = F.count_if("unwanted")
    rules = stage_to_parquet(
        _matches(examples, _mine_frequent_itemsets(examples, min_count, config))
        .groupBy("items", "anchor")
        .agg(
            (unwanted_count / example_count).alias("support"),
            (unwanted_count / F.count("*")).alias("confidence"),
        )
        .filter(F.col("support") >= min_count / max(1, example_count))
        .filter(F.col("confidence") >= config.min_confidence),
        "confident-rules",
    )
    subset_pairs = _matches(rules.select(F.col("items").alias("tokens")), rules)
    redundant_rules = subset_pairs.filter("size(items) < size(tokens)").select(
        F.col("tokens").alias("items")
    )
    return stage_to_parquet(
        rules.join(redundant_rules, "items", "left_anti"), "url-rules"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    access_list: Mapping[str, str] | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching access list ``rule`` and ``verdict``.

    ``access_list`` maps entries such as ``example.org/ads/`` to ``allow`` or ``block``. An entry
    matches its host and all subdomains, by path prefix. The longest match takes precedence, with
    ties broken by code point order. If no entry matches, a URL is blocked when it contains all
    tokens of a mined rule; the most confident is returned as ``mined_rule`` with its
    ``confidence``. A null URL or one without ``://`` has an empty host and path and is allowed.
    Every row gets a verdict, including duplicates and rows with null ids. Other columns are ignored.
    """
    urls = pages.select(
        F.col(id_column).alias("id"), empty_if_null(url_column).alias("url")
    )
    blocked_urls = (
        _matches(urls.withColumn("tokens", tokenize_url("url")), rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "items")).alias("mined"))
    )
    mined_verdict = F.when(F.isnull("mined"), ALLOW).otherwise(BLOCK)
    return (
        salted_join(
            urls, blocked_urls, ["url"], spread_by=["id"], salts=LARGE_LOOKUP_SALTS
        )
        .withColumns(parse_url_parts("url"))
        .withColumn(
            "listed",
            _longest_matching_entry(access_list or {}, F.col("host"), F.col("path")),
        )
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "listed.rule",
            F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
            F.col("mined.items").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _mine_frequent_itemsets(
    examples: DataFrame, min_count: int, config: RuleMiningConfig
) -> DataFrame:
    """Mine candidates that include every minimal rule with at least ``min_count`` unwanted URLs."""
    occurrences = examples.select(
        "example", "unwanted", F.explode("tokens").alias("token")
    )
    frequent_tokens = _find_frequent_tokens(
        occurrences, min_count, config.min_confidence
    )
    url_tokens = (
        broadcast_or_salted_join(
            occurrences.filter("unwanted"),
            frequent_tokens,
            ["token"],
            ["example"],
            "inner",
        )
        .groupBy("example", "alone")
        .agg(F.sort_array(F.collect_list(F.struct("urls", "token"))).alias("tokens"))
    )
    baskets = stage_to_parquet(_build_covering_baskets(url_tokens, config), "baskets")
    # FP-growth rounds its minimum support up to a whole number of baskets.
    min_support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return stage_to_parquet(
        itemsets.filter(F.size("items") <= config.max_tokens).select(
            F.sort_array("items.token").alias("items"),
            F.array_min("items")["token"].alias("anchor"),
        ),
        "combinations",
    )


def _find_frequent_tokens(
    occurrences: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Return the tokens eligible for rules, each with the number of ``urls`` containing it.

    A token that is a rule by itself (``alone``) cannot be part of a longer minimal rule. Nor can
    two tokens that occur in the same rows, so these are deduplicated by a checksum of the row ids.
    """
    unwanted_count = F.count_if("unwanted")
    return (
        occurrences.groupBy("token")
        .agg(
            F.count("*").alias("urls"),
            unwanted_count.alias("unwanted_urls"),
            F.bit_xor(F.xxhash64("example")).alias("checksum"),
            F.when(
                unwanted_count / F.count("*") >= min_confidence, F.col("token")
            ).alias("alone"),
        )
        .filter(F.col("unwanted_urls") >= min_count)
        .groupBy("urls", "checksum", "alone")
        .agg(F.min("token").alias("token"))
    )


def _build_covering_baskets(
    url_tokens: DataFrame, config: RuleMiningConfig
) -> DataFrame:
    """Build size-limited baskets of ``items`` so any ``max_tokens`` tokens of a URL share a basket.

    Token lists too long for one basket are split into chunks, and each combination of
    ``max_tokens`` chunks forms a basket. This can overcount an itemset but never undercounts it.
    """
    chunk_size = config.basket_tokens // config.max_tokens
    fits_in_basket = F.size("tokens") <= config.basket_tokens
    baskets = url_tokens.filter(~fits_in_basket).selectExpr(
        "tokens", "-1 AS part", "slice(tokens, 1, 0) AS items"
    )
    last_chunk = ((F.size("tokens") - 1) / chunk_size).cast("int")
    for remaining_chunks in reversed(range(config.max_tokens)):
        next_chunks = F.sequence(F.col("part") + 1, last_chunk - remaining_chunks)
        baskets = baskets.withColumn("part", F.explode(next_chunks)).withColumn(
            "items",
            F.concat(
                "items", F.slice("tokens", F.col("part") * chunk_size + 1, chunk_size)
            ),
        )
    return baskets.select("items").union(
        url_tokens.filter(fits_in_basket).select("tokens")
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose items are a subset of its ``tokens``.

    The join key is each rule's rarest token (an inverted index), so common tokens match few rules.
    """
    postings = df.withColumn("anchor", F.explode_outer("tokens"))
    is_subset = F.size(F.array_except("items", "tokens")) == 0
    return broadcast_or_salted_join(
        postings, rules, ["anchor"], df.columns, "inner"
    ).filter(is_subset)


def _longest_matching_entry(
    access_list: Mapping[str, str], host: Column, path: Column
) -> Column:
    candidates = []
    for entry, verdict in sorted(
        access_list.items(), key=lambda item: (-len(item[0]), item[0])
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"{entry} is listed as '{verdict}', not as '{ALLOW}' or '{BLOCK}'"
            )
        domain, slash, path_prefix = entry.partition("/")
        in_domain = F.concat(F.lit("."), host).endswith(f".{domain.lower()}")
        entry_struct = F.struct(
            F.lit(entry).alias("rule"), F.lit(verdict).alias("verdict")
        )
        candidates.append(
            F.when(in_domain & path.startswith(slash + path_prefix), entry_struct)
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
