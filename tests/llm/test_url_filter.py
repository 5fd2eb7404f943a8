"""Rules and character models for web addresses, on made-up addresses."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from storelens.llm import url_filter
from storelens.llm.url_filter import Rule, judge_addresses

RULES = (Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("allow", "www.shop.com", "/en/"))


def test_the_longest_rule_decides(spark):
    urls = {
        "https://WWW.Shop.com/en/1?x#y": ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        "http://a.shop.com/en/": ("a.shop.com", "/en/", "shop.com/en/", "block"),
        "http://a.shop.com/EN/": ("a.shop.com", "/EN/", "com/", "allow"),
        "//shop.com/en/": ("", "", None, "allow"),
        "x://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"),
        "x://shop.com?/en/": ("shop.com", "", None, "allow"),
        "x://É.COM\n/a://b": ("É.com\n", "/a://b", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, 0) for i, url in enumerate(urls)], "page_id long, url string, odds int")
    out = judge_addresses(pages, RULES[:1] + RULES[2:] + RULES[1:2]).drop("odds").collect()
    expected = [(i, *parts) for i, parts in enumerate(urls.values())]
    rows = sorted(map(tuple, out))
    assert [r[:4] for r in rows] == [e[:4] for e in expected]
    assert [r[4] for r, e in zip(rows, expected, strict=True) if e[3]] == [e[4] for e in expected if e[3]]
    assert judge_addresses(pages.limit(0), RULES).count() == 0


def test_nothing_is_learnt_from_one_kind(spark):
    pages = spark.createDataFrame([(1, "x://a.com/1"), (2, "x://b.org/1")], "page_id long, url string")
    assert {r.verdict for r in judge_addresses(pages, RULES).collect()} == {"allow"}


def test_addresses_like_blocked_ones_are_blocked(spark):
    draw = random.Random(3)
    name = lambda words: "-".join(draw.choice(words) for _ in range(2)) + str(draw.randint(1, 999))
    good, bad = ("garden", "school", "museum", "recipes", "history"), ("casino", "pills", "jackpot", "cheap", "bets")
    rows = []
    for i in range(4000):
        spam = i % 4 == 0
        # Only half of the hosts are under a rule.
        end = ("ok" if not spam else "no") if i % 2 == 0 or i % 3 == 0 else "org"
        rows.append((i, f"https://{name(bad if spam else good)}.{end}/{draw.randint(1, 99)}", spam))
    rules = [Rule("allow", "ok", "/"), Rule("block", "no", "/")]
    # Addresses without a rule, half of them like the blocked ones.
    rows += [(5000 + i, f"https://{name(bad if i % 2 else good)}.org/{i}", bool(i % 2)) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    truth = {r[0]: r[2] for r in rows}
    judged = [r for r in judge_addresses(pages, rules).collect() if r.rule is None]
    missed = sum(r.verdict == "allow" for r in judged if truth[r.page_id])
    wrong = sum(r.verdict == "block" for r in judged if not truth[r.page_id])
    assert missed <= 0.1 * sum(truth[r.page_id] for r in judged) and wrong <= 0.03 * len(judged)


def test_every_address_under_a_rule_is_learnt(spark):
    known = spark.range(50_000).select(F.concat("id", F.lit(".com")).alias("host"), F.lit("ab").alias("address"), (F.col("id") % 5 == 0).alias("blocked"))
    counts, _ = url_filter.fit(known)
    before, _, _ = url_filter.places(["ab"])
    # Without context, every character and end of an address is counted.
    assert counts.value[:, before[0, 0]].tolist() == [40_000 * 3, 10_000 * 3]


def test_chances_of_one_context_add_up():
    # After the same characters, the chances of all 128 next ones are a distribution.
    before, whole, _ = url_filter.places(["abab", "abba"])
    counts = np.bincount(np.concatenate([before, whole]).ravel(), minlength=url_filter.SLOTS)
    chances = []
    for code in range(128):
        b, w, text = url_filter.places(["ab" + chr(code)])
        chance = 1 / 128
        for length in range(url_filter.ORDER + 1):
            chance = (counts[w[length, 2]] + url_filter.SMOOTHING * chance) / (counts[b[length, 2]] + url_filter.SMOOTHING)
        chances.append(chance)
    assert abs(sum(chances) - 1) < 1e-6


def test_shared_counts_take_few_bytes(spark):
    known = spark.range(1000).select(F.concat("id", F.lit(".com")).alias("host"), F.lit("ab").alias("address"), (F.col("id") % 5 == 0).alias("blocked"))
    counts, _ = url_filter.fit(known)
    assert counts.value.nbytes <= 2 * 2 * url_filter.SLOTS
