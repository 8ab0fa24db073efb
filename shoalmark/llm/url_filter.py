"""Allow or block web pages by URL, applying curated rules first and then association rules mined from labels."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    every,
    explode,
    explode_outer,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shoalmark.operators.joins import prepare_for_skew_join
from shoalmark.sources import Saver, materialize, working_tables

VERDICTS = ("allow", "block")
RULE_KEY = ["antecedent", "verdict"]
RULE_SCHEMA = (
    "antecedent array<string>, verdict string, confidence double, support double"
)
ITEM_SCHEMA = "token string, item string, pages long"
# Maximum items per basket passed to FP-growth, which may enumerate all 2^n subsets of n items.
FP_GROWTH_ITEMS = 12


@dataclass(frozen=True)
class DomainRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Minimum rule ``confidence``, ``support`` (fraction of labelled pages) and support count (``least_pages``).

    All tokens of a labelled URL are considered, and antecedent length is unlimited.
    """

    support: float = 0.005
    least_pages: int = 10
    confidence: float = 0.8


@dataclass(frozen=True)
class MinedRules:
    """Association ``rules`` (antecedent, verdict, confidence, support) over URL ``items`` (token, item, pages).

    Tokens that occur on exactly the same pages, such as those of a URL template, are merged into one item and
    are interchangeable. A rule matches a URL that contains at least one token of each antecedent item.
    """

    rules: DataFrame
    items: DataFrame


def parse_urls(pages: DataFrame, domain_rules: Sequence[DomainRule] = ()) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path`` and ``tokens``, with the curated ``rule`` and ``verdict``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path excludes the query and fragment.
    Both are empty if the URL is null or has no ``://``. The longest matching rule takes precedence, with ties going
    to the longer host and then to a block verdict. Rule and verdict are null if no rule matches.
    """
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.filter(col("page_id").isNotNull()).select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )
    tokens = array_distinct(
        concat(*(_tokenize_url_part(part) for part in ("host", "path", "query")))
    )
    classified = parsed.select(
        "page_id",
        "host",
        "path",
        tokens.alias("tokens"),
        _most_specific_rule(domain_rules).alias("fit"),
    )
    return classified.select(
        "page_id", "host", "path", "tokens", "fit.rule", "fit.verdict"
    )


def mine_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> MinedRules:
    """Mine association rules from rows of ``page_id``, ``tokens`` and ``verdict``.

    A rule is pruned if its confidence does not exceed the verdict's base rate, or that of the rule with one item
    removed. Rows are deduplicated and those without a verdict are ignored. If none remain, the result is empty.

    FP-growth runs on every row, excluding *overflow* items: the least frequent items of oversized baskets.
    A separate pruned search finds the rules that contain an overflow item, so no rules are missed.
    """
    spark = labelled.sparkSession
    with working_tables(spark) as save:
        examples = save(_deduplicate_examples(labelled))
        total, block_rate = examples.agg(count("*"), _block_rate()).first()
        min_count = math.ceil(max(config.support * total, config.least_pages))
        if total < min_count:
            return MinedRules(
                spark.createDataFrame([], RULE_SCHEMA),
                spark.createDataFrame([], ITEM_SCHEMA),
            )

        items = materialize(_build_frequent_items(examples, min_count, save))
        overflow = save(_find_overflow_items(examples, items))
        flagged_item = struct(
            col("overflows").isNull().alias("fits"), col("item").alias("name")
        )
        baskets = save(
            _build_baskets(
                examples,
                items.join(overflow, "item", "left").withColumn("item", flagged_item),
            )
        )
        candidates = _rules_by_fp_growth(baskets, min_count, total, config.confidence)
        if not overflow.isEmpty():
            candidates = candidates.unionByName(
                _mine_overflow_rules(baskets, min_count, total, config.confidence, save)
            )
        candidates = save(candidates)

        base_rate = when(col("verdict") == "block", block_rate).otherwise(
            1 - block_rate
        )
        non_redundant = candidates.join(
            _find_redundant_rules(candidates), RULE_KEY, "left_anti"
        )
        return MinedRules(
            materialize(non_redundant.filter(col("confidence") > base_rate + 1e-12)),
            items,
        )


def validate_rules(
    model: MinedRules,
    held_out: DataFrame,
    confidence: float = MiningConfig.confidence,
    min_pages: int = 3,
) -> MinedRules:
    """Keep the rules that also meet the ``confidence`` threshold on held-out labelled pages.

    With many candidates, some reach high confidence by chance, but rarely do so again on unseen data. A rule must
    classify at least ``min_pages`` held-out pages correctly, since a single match is weak evidence.
    """
    baskets = (
        _build_baskets(_deduplicate_examples(held_out), model.items)
        .groupBy("items", "label")
        .count()
    )
    num_correct = F.sum(when(col("label") == col("verdict"), col("count")))
    is_valid = (num_correct >= min_pages) & (num_correct / F.sum("count") >= confidence)
    evaluated = (
        _match_rules(baskets, model)
        .groupBy(*model.rules.columns)
        .agg(is_valid.alias("holds"))
    )
    return replace(model, rules=materialize(evaluated.filter("holds").drop("holds")))


def classify_urls(
    urls: DataFrame, model: MinedRules, default: str = "allow"
) -> DataFrame:
    """Fill in the ``verdict`` of each ``parse_urls`` row, and add the best ``mined_rule`` and its ``confidence``.

    Curated verdicts take precedence. Otherwise the highest-confidence mined rule applies, with ties going to higher
    support and then to a block verdict. Unmatched URLs get ``default``. Duplicate rows are kept, with the same verdict.
    """
    best_rule = F.max(struct("confidence", "support", "verdict", "antecedent"))
    baskets = materialize(
        urls.select("page_id", explode("tokens").alias("token"))
        .join(model.items, "token")
        .groupBy("page_id")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    # Pages with the same URL template have the same items, so match each distinct basket only once.
    best_matches = (
        _match_rules(baskets.select("items").distinct(), model)
        .groupBy("items")
        .agg(best_rule.alias("best"))
    )
    return urls.join(
        baskets.join(prepare_for_skew_join(best_matches), "items"), "page_id", "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", "best.verdict", lit(default)).alias("verdict"),
        array_join("best.antecedent", " & ").alias("mined_rule"),
        "best.confidence",
    )


def _match_rules(baskets: DataFrame, model: MinedRules) -> DataFrame:
    """Join each basket to the rules whose antecedent is a subset of its ``items``.

    The inverted index uses each rule's least frequent item as the join key. The rest are checked after the join.
    """
    rule_index = (
        model.rules.withColumn("token", explode("antecedent"))
        .join(model.items, "token")
        .groupBy(*model.rules.columns)
        .agg(F.min(struct("pages", "item"))["item"].alias("item"))
    )
    candidates = baskets.withColumn("item", explode("items")).join(
        prepare_for_skew_join(rule_index), "item"
    )
    return candidates.filter(size(array_except("antecedent", "items")) == 0)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate rows with a valid verdict, keying each by its page id and a hash of its tokens and verdict."""
    valid_rows = labelled.filter(col("verdict").isin(*VERDICTS))
    deduped = valid_rows.select(
        "page_id", array_distinct("tokens").alias("tokens"), "verdict"
    ).distinct()
    return deduped.select(
        struct("page_id", xxhash64("tokens", "verdict")).alias("example"),
        "tokens",
        "verdict",
    )


def _block_rate() -> Column:
    return avg((col("verdict") == "block").cast("int"))


def _tokenize_url_part(part: str) -> Column:
    words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
    return transform(words, lambda word: concat(lit(f"{part}:"), word))


def _most_specific_rule(domain_rules: Sequence[DomainRule]) -> Column:
    matches = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        domain_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    ):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matches.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(*reversed(matches))


def _build_frequent_items(examples: DataFrame, least: int, save: Saver) -> DataFrame:
    """Merge frequent tokens that occur in the same examples into one ``item``, named after the first in sort order.

    A rule containing two such tokens is redundant. Example sets are compared by size and a 128-bit
    fingerprint to avoid collecting a whole set in a single task.
    """
    fingerprint_parts = (bit_xor(xxhash64(lit(salt), "example")) for salt in range(2))
    tokens = save(
        examples.select("example", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("pages"), array(*fingerprint_parts).alias("fingerprint"))
        .filter(col("pages") >= least)
    )
    item_names = tokens.groupBy("pages", "fingerprint").agg(
        F.min("token").alias("item")
    )
    return tokens.join(
        prepare_for_skew_join(item_names), ["pages", "fingerprint"]
    ).select("token", "item", "pages")


def _build_baskets(examples: DataFrame, items: DataFrame) -> DataFrame:
    """Return each example's ``label`` and its sorted, possibly empty ``items`` array."""
    return (
        examples.select(
            "example",
            col("verdict").alias("label"),
            explode_outer("tokens").alias("token"),
        )
        .join(items, "token", "left")
        .groupBy("example", "label")
        .agg(sort_array(collect_set("item")).alias("items"))
        .drop("example")
    )


def _find_overflow_items(examples: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items that fall outside the ``FP_GROWTH_ITEMS`` most frequent in at least one basket."""
    items_by_frequency = items.withColumn(
        "item", struct(-col("pages"), col("item").alias("name"))
    )
    baskets = _build_baskets(
        examples.filter(size("tokens") > FP_GROWTH_ITEMS), items_by_frequency
    )
    overflow_items = F.slice("items.name", FP_GROWTH_ITEMS + 1, size("items"))
    return baskets.select(
        explode(overflow_items).alias("item"), lit(True).alias("overflows")
    ).distinct()


def _rules_by_fp_growth(
    baskets: DataFrame, least: int, total: int, confidence: float
) -> DataFrame:
    """Mine all rules without overflow items that meet the minimum support count (``least``) and ``confidence``."""
    fp_growth = FPGrowth(
        minSupport=least / total * (1 - 1e-12), minConfidence=confidence
    )
    non_overflow_items = F.filter("items", lambda item: item["fits"])["name"]
    return (
        fp_growth.fit(
            baskets.select(
                array_append(non_overflow_items, col("label")).alias("items")
            )
        )
        .associationRules.filter(col("consequent")[0].isin(*VERDICTS))
        .withColumns(
            {"antecedent": sort_array("antecedent"), "verdict": col("consequent")[0]}
        )
        .select(*RULE_KEY, "confidence", "support")
    )


def _mine_overflow_rules(
    baskets: DataFrame, least: int, total: int, confidence: float, save: Saver
) -> DataFrame:
    """Mine rules containing an overflow item with a level-wise search that prunes some redundant rules.

    An item raises a rule's confidence only by excluding a misclassified page. If it excludes none, the same holds
    for every longer rule, so those need not be counted. Each ``frontier`` row represents a group of identical
    baskets (counted in ``pages``), an antecedent prefix (``stem``) and the ``items`` that can extend that prefix.
    Overflow items sort first, so baskets without any are dropped after single items have been counted.
    """
    frontier = save(
        baskets.groupBy("items", "label")
        .agg(count("*").alias("pages"))
        .withColumns(
            {"basket": monotonically_increasing_id(), "stem": F.slice("items", 1, 0)}
        )
        .withColumn("verdict", explode(lit(list(VERDICTS))))
    )
    group_cols = ["basket", "label", "pages", "verdict"]
    levels = [_count_rule_outcomes(frontier.withColumnRenamed("stem", "antecedent"))]
    while True:
        extended = frontier.select(*group_cols, "stem", explode("items").alias("item"))
        extended = extended.withColumn("antecedent", array_append("stem", col("item")))
        levels.append(
            save(
                _keep_error_reducing_rules(
                    _count_rule_outcomes(extended).filter(col("right") >= least),
                    levels[-1],
                )
            )
        )
        expandable = save(
            extended.join(levels[-1].filter("wrong > 0"), RULE_KEY, "left_semi")
            .groupBy(*group_cols, "stem")
            .agg(sort_array(collect_list("item")).alias("items"))
            .filter(
                (size("items") > 1)
                & (_has_overflow_item("stem") | _has_overflow_item("items"))
            )
        )
        if expandable.isEmpty():
            break
        frontier = expandable.select(
            "*", posexplode("items").alias("place", "item")
        ).select(
            *group_cols,
            array_append("stem", col("item")).alias("stem"),
            F.slice("items", col("place") + 2, size("items")).alias("items"),
        )
        frontier = frontier.filter(_has_overflow_item("stem"))

    correct = col("right")
    rules = reduce(DataFrame.unionByName, levels[1:]).select(
        *RULE_KEY,
        (correct / (correct + col("wrong"))).alias("confidence"),
        (correct / total).alias("support"),
    )
    confident_rules = rules.filter(
        _has_overflow_item("antecedent") & (col("confidence") >= confidence)
    )
    return confident_rules.withColumn("antecedent", sort_array("antecedent.name"))


def _has_overflow_item(items_col: str) -> Column:
    return array_contains(f"{items_col}.fits", False)


def _count_rule_outcomes(matches: DataFrame) -> DataFrame:
    """Count the pages each rule classifies correctly (``right``) and incorrectly (``wrong``)."""
    num_correct = F.sum(when(col("label") == col("verdict"), col("pages")).otherwise(0))
    return matches.groupBy(*RULE_KEY).agg(
        num_correct.alias("right"), (F.sum("pages") - num_correct).alias("wrong")
    )


def _keep_error_reducing_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Keep the rules for which removing any one item yields a rule in ``parent_rules`` with more errors.

    A parent rule that has no counts because it was left to FP-growth is assumed to pass this check.
    """
    subsets = rules.withColumn("item", explode("antecedent")).withColumn(
        "shorter", array_remove("antecedent", col("item"))
    )
    parents = parent_rules.select(
        col("antecedent").alias("shorter"), "verdict", col("wrong").alias("was_wrong")
    )
    reduces_errors = coalesce(
        col("wrong") < col("was_wrong"), ~_has_overflow_item("shorter")
    )
    grouped = subsets.join(parents, ["shorter", "verdict"], "left").groupBy(
        *rules.columns
    )
    return (
        grouped.agg(every(reduces_errors).alias("gains")).filter("gains").drop("gains")
    )


def _find_redundant_rules(rules: DataFrame) -> DataFrame:
    """Return the rules with an antecedent item that does not improve their confidence."""
    subsets = rules.withColumn("token", explode("antecedent")).withColumn(
        "shorter", array_remove("antecedent", col("token"))
    )
    parents = rules.select(
        col("antecedent").alias("shorter"),
        "verdict",
        col("confidence").alias("reached"),
    )
    return subsets.join(parents, ["shorter", "verdict"]).filter("reached >= confidence")
