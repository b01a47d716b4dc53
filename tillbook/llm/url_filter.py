"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

Pattern growth finds the itemsets of URL tokens that frequently occur with a verdict. Each rule is stored in an
inverted index under its rarest token, so a URL is only compared with rules that are likely to match.
Everything uses DataFrame functions. Rules are tables that are broadcast only when small;
otherwise, joins on a frequent host or token are salted.
"""

import math
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillbook.functions.columns import union_all
from tillbook.llm.documents import pack_row, unpack_with_outputs
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.probing import get_shuffle_partitions
from tillbook.plans.staging import Stage, stage, stage_and_observe, temporary_stages

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_url_part(url: Column, part_name: str) -> Column:
    """Extract the `host` (after the first `://`, with A-Z lowercased), `path` or `query`; empty if missing."""
    part = coalesce(
        regexp_extract(url, _URL_PATTERN, _URL_PARTS.index(part_name) + 1), lit("")
    )
    return (
        translate(part, ascii_uppercase, ascii_lowercase)
        if part_name == "host"
        else part
    )


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase words, each prefixed with its part, as in `host:shop`. Numbers are excluded."""

    def tokenize_part(part_name: str) -> Column:
        words = regexp_extract_all(
            lower(extract_url_part(url, part_name)), lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(concat(*map(tokenize_part, _URL_PARTS)))


def create_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (host, path, verdict) rules. Read long lists from a file instead."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast("array<struct<host:string,path:string,verdict:string>>")
        )
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine rules (tokens, verdict, support, confidence, index_token) from all rows of `labelled_urls` (url, verdict).

    A rule must be correct for at least `min_count` URLs, `min_support` of all URLs and `min_confidence` of those
    containing its tokens. It is pruned if a proper subset of its tokens predicts the verdict at least as confidently.

    All tokens of a URL are considered. Tokens that occur in exactly the same URLs, according to a 128-bit hash, are
    mined as one item, and an itemset is only extended while it can still yield a rule. Duplicate rows count once,
    and rows with a null or a verdict other than `allow` or `block` are ignored. Empty input yields no rules.
    """
    valid_urls = labelled_urls.select(col("url").cast("string"), "verdict").filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    with temporary_stages(labelled_urls.sparkSession) as stage_fn:
        examples = stage_fn(
            valid_urls.dropna()
            .distinct()
            .withColumn("tokens", tokenize_url(col("url")))
        )
        total = max(examples.count(), 1)
        min_support_count = max(min_count, math.ceil(min_support * total), 1)
        tokens = examples.select("url", "verdict", explode("tokens").alias("token"))
        digest = struct(
            *(bit_xor(xxhash64(lit(seed), "url", "verdict")) for seed in range(2))
        ).alias("digest")
        frequent_tokens = stage_fn(
            tokens.groupBy("token")
            .agg(count("*").alias("urls"), digest)
            .filter(col("urls") >= min_support_count)
        )
        group_aggs = F.min("token").alias("token"), collect_list("token").alias("alike")
        token_groups = stage_fn(
            frequent_tokens.groupBy("urls", "digest").agg(*group_aggs)
        )

        itemsets_by_size = _mine_candidate_itemsets(
            stage_fn(_build_baskets(tokens, token_groups)),
            min_support_count,
            min_confidence,
            stage_fn,
        )
        confidence = col("confidence")
        support = (col("right") / total).alias("support")
        rules = union_all(itemsets_by_size).filter(
            (confidence >= min_confidence) & (confidence > col("rival"))
        )
        expanded_rules = _expand_equivalent_tokens(
            rules.select("tokens", "verdict", support, "confidence"),
            token_groups,
            len(itemsets_by_size),
        )
        return stage(_add_index_token(expanded_rules, frequent_tokens))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` for each row's `url`.

    A listed rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match takes precedence and is reported in `rule`. Otherwise, the mined rule with
    the highest confidence applies, falling back to `default`. Ties resolve to `block`.

    A URL that is null or has no `://` gets an empty host and path and the default verdict. Listed rules with
    a null field or an empty host are ignored. Every row is returned, and identical URLs get identical results.
    """
    packed_rows = pages.select(
        coalesce(col("url").cast("string"), lit("")).alias("url"), pack_row()
    )
    urls = stage(packed_rows.select("url").distinct())
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    precedence = struct(
        length("rule"), "confidence", "verdict", "support", "rule", "mined_rule"
    )
    best_matches = stage(matches.groupBy("url").agg(F.max(precedence).alias("best")))
    best = col("best")
    outputs = {
        "host": extract_url_part(col("url"), "host"),
        "path": extract_url_part(col("url"), "path"),
        "rule": best.rule,
        "verdict": coalesce(best.verdict, lit(default)),
        "mined_rule": best.mined_rule,
        "confidence": best.confidence,
    }
    # Both sides are plain scans, so adaptive query execution can split partitions skewed by a frequent URL.
    return unpack_with_outputs(packed_rows.join(best_matches, "url", "left"), outputs)


def _build_baskets(tokens: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Return each distinct basket of representative `tokens`, rarest first, with its `urls` and `blocked` counts."""
    with_counts = skew_safe_join(
        tokens, token_groups.select("token", "urls"), "token", spread="url"
    )
    rarest_first = sort_array(collect_list(struct("urls", "token"))).token.alias(
        "tokens"
    )
    count_aggs = count("*").alias("urls"), count_if(col("verdict") == BLOCK).alias(
        "blocked"
    )
    return (
        with_counts.groupBy("url", "verdict")
        .agg(rarest_first)
        .groupBy("tokens")
        .agg(*count_aggs)
    )


def _mine_candidate_itemsets(
    baskets: DataFrame, min_support_count: int, min_confidence: float, stage_fn: Stage
) -> list[DataFrame]:
    """Return the frequent itemsets that may form a rule, by size. `rival` is the best confidence of a proper subset."""
    with_verdicts = baskets.withColumn("verdict", explode(lit([ALLOW, BLOCK])))
    singletons = with_verdicts.withColumn("token", explode("tokens")).withColumn(
        "tokens", array("token")
    )
    itemsets = _count_frequent_itemsets(singletons, min_support_count).withColumn(
        "rival", lit(0.0)
    )
    itemsets_by_size = []
    can_improve = (col("ceiling") >= min_confidence) & (
        col("ceiling") > greatest("confidence", "rival")
    )
    remaining_tokens = F.slice(
        "tokens",
        array_position("tokens", element_at("rule.tokens", -1)) + 1,
        size("tokens"),
    )
    # Baskets are expensive to process for their size, so repartition explicitly to prevent size-based coalescing.
    repartitioned = baskets.repartition(get_shuffle_partitions(baskets), "tokens")
    while True:
        itemsets, extendable_count = stage_and_observe(
            itemsets, count_if(can_improve), stage_fn
        )
        itemsets_by_size.append(itemsets)
        if not extendable_count:
            return itemsets_by_size
        extendable = itemsets.filter(can_improve)
        index = extendable.select(
            "tokens", "verdict", col("tokens")[0].alias("index_token")
        )
        matches = _match_rules(repartitioned, index, "tokens").withColumn(
            "token", explode(remaining_tokens)
        )
        extended_tokens = array_append("rule.tokens", col("token")).alias("tokens")
        candidates = matches.select(extended_tokens, "rule.verdict", "urls", "blocked")
        itemsets = _prune_redundant_itemsets(
            _count_frequent_itemsets(candidates, min_support_count), extendable
        )


def _count_frequent_itemsets(
    occurrences: DataFrame, min_support_count: int
) -> DataFrame:
    """Aggregate by (tokens, verdict) and keep the itemsets that are correct for at least `min_support_count` URLs.

    `ceiling` is the highest confidence of any single basket, an upper bound for any extension of the itemset.
    """
    url_count = col("urls")
    correct_count = when(col("verdict") == BLOCK, col("blocked")).otherwise(
        url_count - col("blocked")
    )
    itemset_stats = occurrences.groupBy("tokens", "verdict").agg(
        F.sum(correct_count).alias("right"),
        F.sum(url_count - correct_count).alias("wrong"),
        (F.sum(correct_count) / F.sum(url_count)).alias("confidence"),
        F.max(correct_count / url_count).alias("ceiling"),
    )
    return itemset_stats.filter(col("right") >= min_support_count)


def _prune_redundant_itemsets(
    candidates: DataFrame, extendable: DataFrame
) -> DataFrame:
    """Keep candidates whose leave-one-out subsets are all in `extendable` with more false positives, and add `rival`.

    A token that eliminates no false positives adds no confidence to this itemset or to any superset.
    """
    subsets = extendable.select(
        col("tokens").alias("part"),
        "verdict",
        col("wrong").alias("part_wrong"),
        greatest("confidence", "rival").alias("rival"),
    )
    leave_one_out = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    matches = (
        candidates.withColumn("part", leave_one_out)
        .join(subsets, ["part", "verdict"])
        .filter("wrong < part_wrong")
    )
    with_subset_stats = matches.groupBy(candidates.columns).agg(
        F.max("rival").alias("rival"), count("*").alias("parts")
    )
    return with_subset_stats.filter("parts = size(tokens)").drop("parts")


def _expand_equivalent_tokens(
    rules: DataFrame, token_groups: DataFrame, max_itemset_size: int
) -> DataFrame:
    """Expand each rule into one row per combination of its equivalent (`alike`) tokens."""
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        token_groups, "token"
    )
    expanded = rule_tokens.groupBy(rules.columns).agg(
        collect_list("alike").alias("choices")
    )
    choice_cols = [f"choice_{i}" for i in range(max_itemset_size)]
    for i, col_name in enumerate(choice_cols):
        expanded = expanded.withColumn(col_name, explode_outer(get("choices", i)))
    return expanded.withColumn(
        "tokens", sort_array(array_compact(array(*choice_cols)))
    ).select(rules.columns)


def _add_index_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    with_counts = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    return with_counts.groupBy(rules.columns).agg(
        min_by("token", struct("urls", "token")).alias("index_token")
    )


def _match_rules(df: DataFrame, rules: DataFrame, salt_col: str) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`."""
    index = rules.select(col("index_token").alias("token"), struct("*").alias("rule"))
    candidates = skew_safe_join(
        df.withColumn("token", explode("tokens")), index, "token", spread=salt_col
    )
    return candidates.filter(size(array_except("rule.tokens", "tokens")) == 0).drop(
        "token"
    )


def _drop_subsumed_rules(rules: DataFrame) -> DataFrame:
    subsumed = _match_rules(rules, rules, "tokens").filter(
        "rule.verdict = verdict AND rule.confidence >= confidence AND size(rule.tokens) < size(tokens)"
    )
    return rules.join(
        subsumed.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    return _match_rules(
        urls.withColumn("tokens", tokenize_url(col("url"))), mined_rules, "url"
    ).select(
        "url",
        array_join("rule.tokens", " & ").alias("mined_rule"),
        "rule.verdict",
        "rule.confidence",
        "rule.support",
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Match URLs to rules by path prefix and by host or parent domain, up to the largest label count of any rule host."""
    domain = translate("host", ascii_uppercase, ascii_lowercase).alias("domain")
    rules = (
        listed_rules.select(domain, col("path").alias("prefix"), "verdict")
        .dropna()
        .filter("domain != ''")
    )
    max_depth = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_depth)))
    domains = (
        urls.withColumn("host", extract_url_part(col("url"), "host"))
        .withColumn("depth", explode(depths))
        .select("url", expr("substring_index(host, '.', -depth)").alias("domain"))
    )
    has_path_prefix = extract_url_part(col("url"), "path").startswith(col("prefix"))
    matches = skew_safe_join(domains, rules, "domain", spread="url").filter(
        has_path_prefix
    )
    return matches.select("url", concat("domain", "prefix").alias("rule"), "verdict")


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))
