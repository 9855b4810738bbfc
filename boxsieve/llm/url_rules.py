"""URL filtering with static host and path rules, and association rules mined from labelled URLs.

A *static* rule allows or blocks a path prefix on a host and its subdomains. A *mined* rule is a set
of URL tokens, such as ``{host:casino, path:bonus}``, that blocks every URL containing all of them.
Static rules take precedence. Only built-in DataFrame functions and Spark's FP-growth are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxsieve.frames import union_all
from boxsieve.skew import lookup_join
from boxsieve.storage import ScratchDir, materialize

MIN_SUPPORT = 0.001
MIN_COUNT = 5
MIN_CONFIDENCE = 0.8
#: Larger baskets are mined level-wise. This affects performance only, not the resulting rules.
MAX_SHORT_BASKET_SIZE = 12

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class MinedRules:
    """Rules over equivalence classes of tokens that occur in exactly the same labelled URLs.

    Tokens in a class are interchangeable, so one rule covers every combination of class members.
    """

    #: ``tokens`` (sorted, one per class), ``anchor`` (the rarest), ``support`` and ``confidence``.
    rules: DataFrame
    #: Maps each member (``twin``) of a class used in a rule to its representative ``token``.
    twins: DataFrame


def create_static_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Build ``(host, path, verdict)`` from a small dict like ``{"example.org/ads/": "block"}``."""
    rule_map = F.map_from_arrays(F.lit(list(verdicts)), F.lit(list(verdicts.values())))
    entries = spark.range(1).select(F.explode(rule_map.cast("map<string, string>")))
    return entries.select(
        F.substring_index("key", "/", 1).alias("host"),
        F.regexp_extract("key", "/.*", 0).alias("path"),
        F.col("value").alias("verdict"),
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_count: int = MIN_COUNT,
) -> MinedRules:
    """Mine the token sets that predict a bad URL, using all rows of ``(url, is_bad)``.

    A rule's *support* is the fraction of all labelled URLs that match it and are bad; there must
    also be at least ``min_count`` of them. Its *confidence* is the fraction of matching URLs that
    are bad. Supersets of other rules are dropped. Rows with a null label are ignored, and duplicate
    rows are counted separately.

    The search is exhaustive, even though one long, frequently repeated URL has exponentially many
    frequent subsets. A token that meets the confidence threshold alone becomes a rule and is
    excluded from larger ones. Equivalent tokens are collapsed into one. A URL's remaining tokens
    form its *basket*. FP-growth mines the short baskets, and :func:`_grow_itemsets` the long ones.
    """
    with ScratchDir(labelled_urls.sparkSession) as scratch:
        urls = labelled_urls.select(
            _tokens().alias("own"),
            F.lit(1).alias("n"),
            F.col("is_bad").cast("int").alias("n_bad"),
        )
        urls = scratch.write(
            urls.dropna().withColumn("row", F.monotonically_increasing_id())
        )
        n_urls = urls.count()
        min_bad_count = max(min_count, math.ceil(min_support * n_urls), 1)
        is_confident = F.col("confidence") >= min_confidence
        url_tokens = urls.select("row", "n", "n_bad", F.explode("own").alias("token"))
        frequent_tokens = scratch.write(
            _find_frequent_tokens(url_tokens, min_bad_count)
        )

        low_confidence_tokens = lookup_join(
            url_tokens,
            frequent_tokens.filter(~is_confident).select("token"),
            ["token"],
            ["row"],
        )
        basket_tokens = F.sort_array(F.collect_list("token")).alias("own")
        baskets = scratch.write(
            low_confidence_tokens.groupBy("row", "n", "n_bad").agg(basket_tokens)
        )
        distinct_baskets = scratch.write(
            _aggregate_label_counts(baskets, "own").drop("confidence")
        )
        is_bad = F.col("n_bad") > 0
        is_short = F.size("own") <= MAX_SHORT_BASKET_SIZE

        itemsets = _mine_frequent_itemsets(
            baskets.filter(is_bad & is_short), min_bad_count
        ).filter("size(tokens) > 1")
        itemset_tokens = itemsets.withColumn("token", F.explode("tokens"))
        rarest_token = F.min_by("token", F.struct("n", "token")).alias("anchor")
        candidates = (
            lookup_join(itemset_tokens, frequent_tokens, ["token"], ["tokens"])
            .groupBy("tokens")
            .agg(rarest_token)
        )
        fp_itemsets = _aggregate_label_counts(
            _match_rules(distinct_baskets, scratch.write(candidates), "own"),
            "tokens",
            "anchor",
        )

        singletons = frequent_tokens.selectExpr(
            "array(token) AS tokens", "token AS anchor", "n", "n_bad", "confidence"
        )
        levelwise_itemsets = _grow_itemsets(
            singletons, distinct_baskets, min_bad_count, is_confident, scratch
        )
        rules = (
            union_all([singletons, fp_itemsets, *levelwise_itemsets])
            .filter(is_confident)
            .dropDuplicates(["tokens"])
        )
        rules = scratch.write(
            rules.withColumn("support", F.col("n_bad") / max(n_urls, 1))
        )
        subset_pairs = _match_rules(
            rules.select(F.col("tokens").alias("own")), rules, "own"
        )
        redundant_rules = subset_pairs.filter("own != tokens").select(
            F.col("own").alias("tokens")
        )
        rules = materialize(
            rules.join(redundant_rules, "tokens", "left_anti").drop("n", "n_bad")
        )
        used_tokens = frequent_tokens.join(
            rules.select(F.explode("tokens").alias("token")).distinct(), "token"
        )
        return MinedRules(
            rules,
            materialize(used_tokens.selectExpr("explode(twins) AS twin", "token")),
        )


def classify_urls(
    pages: DataFrame, static_rules: DataFrame, mined_rules: MinedRules
) -> DataFrame:
    """Return a verdict, ``allow`` or ``block``, for each distinct ``(page_id, url)``.

    ``host`` follows the first ``://``, with A-Z lower-cased, and ``path`` runs from the end of the
    host to any ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rule`` is the longest matching static rule; ties go to the longer host, then to a blocking
    rule. If no static rule matches, a URL is blocked when it has a ``mined_rule``: the matching
    mined rule with the highest confidence, expressed in the URL's own tokens. Null ids are kept,
    and other columns are ignored.
    """
    urls = pages.select("page_id", "url")
    static_rules = static_rules.select("host", "path", "verdict").dropna()
    max_host_labels = (
        static_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    )
    host_suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(max_host_labels)),
        lambda n: F.call_function("substring_index", F.col("own_host"), F.lit("."), -n),
    )
    url_suffixes = urls.withColumn("own_host", _extract_host()).withColumn(
        "host", F.explode(host_suffixes)
    )
    host_matches = lookup_join(url_suffixes, static_rules, ["host"], urls.columns)
    rule = F.concat("host", "path")
    static_matches = host_matches.filter(
        _extract_url_part(2).startswith(F.col("path"))
    ).withColumn(
        "listed",
        F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule")),
    )

    all_matches = urls
    for matches, column in (static_matches, "listed"), (
        _with_mined_rules(urls, mined_rules),
        "mined",
    ):
        all_matches = all_matches.unionByName(
            matches.select(*urls.columns, column), allowMissingColumns=True
        )
    best_matches = all_matches.groupBy(*urls.columns).agg(
        *(F.max(c).alias(c) for c in ("listed", "mined"))
    )
    return best_matches.select(
        "page_id",
        _extract_host().alias("host"),
        _extract_url_part(2).alias("path"),
        "listed.rule",
        F.expr(
            "coalesce(listed.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict"
        ),
        F.col("mined.rule").alias("mined_rule"),
        "mined.confidence",
        "url",
    )


def _with_mined_rules(urls: DataFrame, mined_rules: MinedRules) -> DataFrame:
    """Map each URL's tokens to their equivalence classes and join it to every matching rule."""
    url_tokens = urls.withColumn("twin", F.explode(_tokens()))
    url_classes = lookup_join(
        url_tokens, mined_rules.twins, ["twin"], urls.columns
    ).groupBy(*urls.columns)
    url_classes = url_classes.agg(
        F.collect_set(F.struct("token", "twin")).alias("held")
    )
    url_classes = url_classes.withColumn("own", F.array_distinct("held.token"))
    matches = _match_rules(url_classes, mined_rules.rules, "page_id")
    original_tokens_sql = "transform(tokens, token -> array_min(filter(held, each -> each.token = token).twin))"
    rule = F.array_join(F.array_sort(F.expr(original_tokens_sql)), " ").alias("rule")
    return matches.withColumn("mined", F.struct("confidence", "support", rule))


def _extract_url_part(group_index: int) -> Column:
    """Extract the raw host (1), the path (2) or the query (3) from ``url``."""
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group_index)


def _extract_host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _tokens() -> Column:
    """Tokenize ``url`` into distinct runs of letters, each prefixed with its URL part."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


def _aggregate_label_counts(
    urls: DataFrame, *keys: str, **extra_aggs: Column
) -> DataFrame:
    aggs = {"n": F.sum("n"), "n_bad": F.sum("n_bad"), **extra_aggs}
    counts = urls.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
    return counts.withColumn("confidence", F.col("n_bad") / F.col("n"))


def _find_frequent_tokens(url_tokens: DataFrame, min_bad_count: int) -> DataFrame:
    """Count the tokens in at least ``min_bad_count`` bad URLs, with one row per equivalence class.

    ``token`` is the class representative and ``twins`` lists its members. Equivalent tokens are
    identified by their counts and a 128-bit checksum of their row ids.
    """
    checksum = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "row", "row")) for seed in range(2))
    )
    tokens = _aggregate_label_counts(url_tokens, "token", checksum=checksum).filter(
        F.col("n_bad") >= min_bad_count
    )
    grouped = tokens.groupBy("checksum", "n", "n_bad", "confidence")
    token_classes = grouped.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("twins")
    )
    return token_classes.drop("checksum")


def _mine_frequent_itemsets(baskets: DataFrame, min_bad_count: int) -> DataFrame:
    """Run FP-growth to find the itemsets that occur in at least ``min_bad_count`` baskets."""
    n_baskets = baskets.count()
    if n_baskets < min_bad_count:
        return baskets.select(F.col("own").alias("tokens")).limit(0)
    model = FPGrowth(itemsCol="own", minSupport=(min_bad_count - 0.5) / n_baskets).fit(
        baskets
    )
    return model.freqItemsets.select(F.array_sort("items").alias("tokens"))


def _grow_itemsets(
    itemsets: DataFrame,
    baskets: DataFrame,
    min_bad_count: int,
    is_confident: Column,
    scratch: ScratchDir,
) -> Iterator[DataFrame]:
    """Extend ``itemsets`` level-wise within the long bad baskets, and count them over all baskets.

    FP-growth prunes by support alone. Here an itemset also stops growing once it meets the
    confidence threshold, or if one of its tokens excludes no good URL, as that token would be
    redundant in any superset. Support is computed on the bad baskets first, so only frequent
    itemsets are matched against the good ones.
    """
    bad_baskets = baskets.filter("n_bad > 0")
    bad_baskets = bad_baskets.selectExpr(
        "own", "n_bad", f"size(own) > {MAX_SHORT_BASKET_SIZE} AS is_long"
    )
    while not (
        bad_baskets.filter("is_long").isEmpty()
        or itemsets.filter(~is_confident).isEmpty()
    ):
        parents = itemsets.filter(~is_confident).selectExpr(
            "tokens", "anchor", "n - n_bad AS n_good"
        )
        new_token = F.explode(F.array_except("own", "tokens"))
        extensions = (
            _match_rules(bad_baskets, parents, "own")
            .withColumn("token", new_token)
            .groupBy(*parents.columns, "token")
            .agg(
                F.expr(
                    f"sum(n_bad) >= {min_bad_count} AND bool_or(is_long) AS is_wanted"
                )
            )
            .filter("is_wanted")
            .withColumn(
                "tokens", F.array_sort(F.array_append("tokens", F.col("token")))
            )
        )
        candidates = extensions.groupBy("tokens").agg(
            F.count("*").alias("n_parents"),
            F.min("n_good").alias("n_good_before"),
            F.min_by("anchor", F.struct("n_good", "anchor")).alias("anchor"),
        )
        candidates = scratch.write(
            candidates.filter("n_parents = size(tokens)").drop("n_parents")
        )
        candidate_counts = _aggregate_label_counts(
            _match_rules(baskets, candidates, "own"), *candidates.columns
        )
        itemsets = scratch.write(
            candidate_counts.filter("n - n_bad < n_good_before").drop("n_good_before")
        )
        yield itemsets


def _match_rules(df: DataFrame, rules: DataFrame, salt_column: str) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``own`` tokens.

    The rules form an inverted index keyed by their rarest token, so a row is only compared with
    rules indexed under one of its tokens. A cheap check of each rule's first and last token rejects
    most of those before the full subset test.
    """
    probes = df.withColumn("anchor", F.explode_outer("own"))
    candidates = lookup_join(probes, rules, ["anchor"], [salt_column])
    prefilter_sql = (
        "array_contains(own, tokens[0]) AND array_contains(own, element_at(tokens, -1))"
    )
    return candidates.filter(f"{prefilter_sql} AND size(array_except(tokens, own)) = 0")
