"""Curated and mined rules for web addresses, which are made up for the test."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import expr, lit

from shoalmark.llm import url_filter
from shoalmark.llm.queries import SITE_RULES, url_verdicts
from shoalmark.llm.url_filter import (
    ITEM_SCHEMA,
    RULE_SCHEMA,
    MinedRules,
    validate_rules,
    classify_urls,
    mine_rules,
    parse_urls,
)
from tests.support import (
    get_data_folder,
    group_by_key,
    collect_by_key,
    query,
    collect_records,
    table,
)


def pages(spark, urls):
    df = table(spark, "page_id long, url string", urls)
    return df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS tokens")


def expand_rules(mined):
    """Expand each mined rule into token-level rules, one per combination of its items' tokens."""
    tokens_by_item = {
        item: [row["token"] for row in rows]
        for item, rows in group_by_key(collect_records(mined.items), "item").items()
    }
    return sorted(
        (sorted(tokens), *rule_fields)
        for antecedent, *rule_fields in mined.rules.collect()
        for tokens in product(*map(tokens_by_item.get, antecedent))
    )


def brute_force_mine_rules(examples):
    subset_counts = Counter()
    verdict_counts = Counter()
    for _, tokens, verdict in examples:
        subsets = [
            subset
            for size in range(len(tokens) + 1)
            for subset in combinations(sorted(tokens), size)
        ]
        subset_counts.update(subsets)
        verdict_counts.update((subset, verdict) for subset in subsets)
    confidences = {
        (subset, verdict): count / subset_counts[subset]
        for (subset, verdict), count in verdict_counts.items()
        if count >= 10
    }
    return sorted(
        (
            list(subset),
            verdict,
            confidence,
            verdict_counts[subset, verdict] / len(examples),
        )
        for (subset, verdict), confidence in confidences.items()
        if subset and confidence >= 0.8
        if all(
            confidence > confidences[shorter, verdict]
            for shorter in [(), *combinations(subset, len(subset) - 1)]
        )
    )


def test_longest_curated_rule_takes_precedence(spark):
    expected = {
        "http://Www.EXAMPLE.org/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/#/es/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "x://É.COM/de/\n://a.org/": ("É.com", "/de/\n://a.org/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    parsed_by_id = collect_by_key(
        parse_urls(pages(spark, [*enumerate(expected), (None, "")]), SITE_RULES),
        "page_id",
    )
    actual = [
        tuple(row[name] for name in ("host", "path", "rule", "verdict"))
        for _, row in sorted(parsed_by_id.items())
    ]
    assert actual == list(expected.values())


def test_blocks_token_combination_but_not_individual_tokens(spark):
    long_path = "/".join(f"part{n}" for n in range(5000))
    paths = [
        "free/chips",
        "free/recipes",
        "free/recipes",
        "potato/chips",
        "potato/chips",
        long_path,
    ]
    train_df = parse_urls(
        pages(spark, [(n, f"http://s{n}.example/{paths[n % 6]}") for n in range(180)])
    )
    mined = mine_rules(
        train_df.withColumn(
            "verdict", expr("if(page_id % 6 IN (0, 5), 'block', 'allow')")
        )
    )
    verdict_by_rule = {
        " & ".join(tokens): verdict for tokens, verdict, *_ in expand_rules(mined)
    }
    assert {
        name: verdict for name, verdict in verdict_by_rule.items() if "part" not in name
    } == {
        "path:chips & path:free": "block",
        "path:potato": "allow",
        "path:recipes": "allow",
    }

    unseen_urls = [
        "http://n.example/chips-for-FREE",
        "http://n.example/free",
        "http://n.org/free/chips",
        None,
    ]
    classified_df = classify_urls(
        parse_urls(
            pages(spark, [*enumerate(unseen_urls), (0, unseen_urls[0])]), SITE_RULES
        ),
        mined,
    )
    verdicts = sorted(
        (row["page_id"], row["verdict"]) for row in collect_records(classified_df)
    )
    assert verdicts == [
        (0, "block"),
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
        (3, "allow"),
    ]


@pytest.mark.parametrize(
    "further", [0, 1], ids=["ten_shared_parameters", "ten_to_39_parameters"]
)
def test_mines_combination_among_many_frequent_tokens(spark, further):
    paths = [
        "free/chips",
        "free/recipes",
        "free/recipes",
        "potato/chips",
        "potato/chips",
        "casino",
    ]
    query_strings = [
        "&".join(f"p{i}" for i in range(10 + further * (n // 6))) for n in range(180)
    ]
    train_df = parse_urls(
        pages(
            spark,
            [
                (n, f"http://s{n}.example/{paths[n % 6]}?{query_strings[n]}")
                for n in range(180)
            ],
        )
    )
    mined = mine_rules(
        train_df.withColumn(
            "verdict", expr("if(page_id % 6 IN (0, 5), 'block', 'allow')")
        )
    )
    assert {
        " & ".join(tokens): verdict for tokens, verdict, *_ in expand_rules(mined)
    } == {
        "path:casino": "block",
        "path:chips & path:free": "block",
        "path:potato": "allow",
        "path:recipes": "allow",
    }
    unseen_df = parse_urls(
        pages(spark, [(0, f"http://n.example/free/chips?{query_strings[-1]}")])
    )
    assert collect_by_key(
        classify_urls(unseen_df, mined), "page_id", value="verdict"
    ) == {0: "block"}


@pytest.mark.parametrize(
    "width, room",
    [(11, 12), (14, 12), (9, 4)],
    ids=["short_baskets", "long_baskets", "half_fit"],
)
def test_mined_rules_match_brute_force(spark, monkeypatch, width, room):
    monkeypatch.setattr(url_filter, "FP_GROWTH_ITEMS", room)
    rng = random.Random(0)
    examples = [(0, [], "allow")]
    for n in range(1, 200):
        tokens = [f"t{i}" for i in range(width) if n == 1 or rng.random() < 0.5]
        tokens += [f"twin_{token}" for token in ("t0", "t1") if token in tokens]
        is_blocked = {"t0", "t1", "t2"} <= set(tokens) or rng.random() < 0.2
        examples.append((n, tokens, "block" if is_blocked else "allow"))
    expected = brute_force_mine_rules(examples)
    assert (["t1", "t2", "twin_t0"], "block") in [rule[:2] for rule in expected]
    labelled_df = table(
        spark,
        "page_id long, tokens array<string>, verdict string",
        [*examples, *examples[:20]],
    )
    assert expand_rules(mine_rules(labelled_df)) == expected


def test_single_long_url_excludes_only_its_rarest_item_from_fp_growth(
    spark, monkeypatch
):
    examples = [(0, [f"t{i}" for i in range(13)], "allow")]
    for i in range(13):
        examples += [
            (100 * i + n + 1, [f"t{i}"], "allow" if i % 2 else "block")
            for n in range(20 + i)
        ]
    fp_growth_antecedents = []
    original_fp_growth = url_filter._rules_by_fp_growth

    def spy_on_fp_growth(*args):
        rules_df = original_fp_growth(*args)
        fp_growth_antecedents.extend(
            row["antecedent"] for row in collect_records(rules_df)
        )
        return rules_df

    monkeypatch.setattr(url_filter, "_rules_by_fp_growth", spy_on_fp_growth)
    mined = mine_rules(
        table(spark, "page_id long, tokens array<string>, verdict string", examples)
    )
    assert sorted(fp_growth_antecedents) == sorted([f"t{i}"] for i in range(1, 13))
    assert (
        expand_rules(mined) == brute_force_mine_rules(examples)
        and mined.rules.count() == 13
    )


def test_three_groups_of_cooccurring_tokens_yield_one_rule(spark):
    def make_tokens(n):
        return [
            f"{template}{i}"
            for bit, template in enumerate("abc")
            if n >> bit & 1
            for i in range(40)
        ]

    examples = [
        (n, make_tokens(n), "block" if n % 8 == 7 else "allow") for n in range(400)
    ]
    mined = mine_rules(
        table(spark, "page_id long, tokens array<string>, verdict string", examples)
    )
    assert list(map(tuple, mined.rules.collect())) == [
        (["a0", "b0", "c0"], "block", 1, 1 / 8)
    ]


def test_applies_highest_confidence_matching_rule_with_tie_breakers(spark, as_if_large):
    rng = random.Random(1)
    item_by_token = {f"path:t{n}": f"path:t{n % 6}" for n in range(9)}
    rules = [
        (list(antecedent), verdict, rng.choice([0.8, 0.9]), rng.choice([0.1, 0.2]))
        for size in (2, 3)
        for antecedent in combinations(sorted(set(item_by_token.values())), size)
        for verdict in rng.sample(["allow", "block"], rng.randint(0, 2))
    ]
    item_rows = [
        (token, item, int(item[-1]) // 2) for token, item in item_by_token.items()
    ]
    mined = MinedRules(
        table(spark, RULE_SCHEMA, rules), table(spark, ITEM_SCHEMA, item_rows)
    )
    paths = [rng.sample(range(12), rng.randint(0, 7)) for _ in range(200)]
    urls_df = parse_urls(
        pages(
            spark,
            enumerate("http://a/" + "/".join(f"t{n}" for n in path) for path in paths),
        )
    )
    for page_id, row in collect_by_key(
        classify_urls(urls_df, mined), "page_id"
    ).items():
        page_items = {item_by_token.get(f"path:t{n}") for n in paths[page_id]}
        matching_rules = [
            (rule_confidence, support, verdict, rule_items)
            for rule_items, verdict, rule_confidence, support in rules
            if page_items >= set(rule_items)
        ]
        confidence, _, verdict, antecedent = max(
            matching_rules, default=(None, None, "allow", [])
        )
        assert (row["verdict"], row["confidence"]) == (verdict, confidence)
        assert (row["mined_rule"] or "") == " & ".join(antecedent)


def test_validation_drops_rules_not_confirmed_by_holdout_set(spark):
    rules_df = table(
        spark,
        RULE_SCHEMA,
        [([token], "block", 1.0, 0.1) for token in ("true", "lucky", "unseen")],
    )
    mined = MinedRules(
        rules_df,
        table(
            spark,
            ITEM_SCHEMA,
            [(token, token, 10) for token in ("true", "lucky", "unseen")],
        ),
    )
    rows = [
        (n, ["true", *["lucky"] * (n < 4)], "block" if n else "allow") for n in range(5)
    ]
    holdout_df = table(
        spark,
        "page_id long, tokens array<string>, verdict string",
        [*rows, rows[0], (9, ["true"], None)],
    )
    assert [
        row.antecedent for row in validate_rules(mined, holdout_df).rules.collect()
    ] == [["true"]]
    assert validate_rules(mined, holdout_df.filter("page_id IN (1, 2)")).rules.isEmpty()


def test_mined_blocks_generalize_to_other_sites_but_curated_blocks_do_not(
    spark, tmp_path
):
    sites = ["blog.a.com/de"] * 200 + ["shop.a.org/en"] * 400 + ["casino.b.net/en"] * 80
    urls = [
        (n, f"http://{site}/{n}")
        for n, site in enumerate([*sites, "blog.c.edu/de", "casino.c.edu/it"])
    ]
    pages(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    labels_df = table(
        spark,
        "doc_id long, quality int, toxic int",
        [(n, 0, 1) for n in range(600, 680)],
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    unlabelled_df = url_verdicts(spark, str(tmp_path)).filter("page_id >= 680")
    assert collect_by_key(unlabelled_df, "host", value="verdict") == {
        "blog.c.edu": "allow",
        "casino.c.edu": "block",
    }


@pytest.mark.parametrize(
    "labels", [[], [(1, None, None), (None, 0, 1)]], ids=["no_labels", "null_labels"]
)
def test_only_curated_rules_block_without_valid_labels(spark, tmp_path, labels):
    urls = [*((n, "http://a.net/1") for n in range(40)), (40, "http://a.com/de/1")]
    pages(spark, urls).write.parquet(str(tmp_path / "pages.parquet"))
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert [
        row.page_id
        for row in url_verdicts(spark, str(tmp_path))
        .filter("verdict != 'allow'")
        .collect()
    ] == [40]


def test_infrequent_tokens_yield_no_rules(spark):
    train_df = parse_urls(pages(spark, [(n, f"http://s{n}") for n in range(20)]))
    assert (
        collect_records(mine_rules(train_df.withColumn("verdict", lit("block"))).rules)
        == []
    )


def test_empty_table(spark):
    urls_df = parse_urls(pages(spark, []), SITE_RULES)
    assert collect_records(classify_urls(urls_df, mine_rules(urls_df))) == []


def test_every_page_gets_a_verdict(spark):
    folder = get_data_folder("sf0.01")
    verdicts = collect_by_key(
        url_verdicts(spark, str(folder)), "page_id", value="verdict"
    )
    assert set(verdicts) == {
        row["page_id"] for row in query(folder, "SELECT page_id FROM pages")
    }
    assert set(verdicts.values()) == {"allow", "block"}
