"""Operators on texts against plain versions of their rules, on small rows
that are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import line_dedup, near_duplicates, pieces, pseudonyms, quality_rules, weak_quality
from storelens.llm.html_text import main_text, minimum_cut

SCHEMA = "doc_id long, text string, ledger int"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts() -> list:
    block = prose(1, 9)
    return [None, "", " \n\t ", "one", prose(2), f"{block}\n{block}\nx", "a b " * 40, "  wide blank", "né\x0b# $5\n\n&", (prose(3, 30) + "\n") * 3, prose(4, 20_000)]


def brute_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_ledger_measures_match_a_plain_count(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(odd_texts)], SCHEMA)
    found = quality_rules.with_ledger(docs, ledger="found")
    assert found.columns == ["doc_id", "text", "ledger", "found"]
    for row in found.collect():
        m = row.found
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == brute_measures(row.text)


def test_ablation_counts_what_one_rule_alone_rejects(spark):
    # Bits 0 and 2, bit 2, none.
    ledgers = spark.createDataFrame([((5,),), ((4,),), ((0,),)], "ledger struct<failed:long>")
    rows = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledgers).collect()}
    assert rows["few_words"] == (1, 0) and rows["many_symbols"] == (2, 1) and rows["stuttering"] == (0, 0)


def test_repeated_passages_go_from_the_later_document(spark):
    shared, other = [prose(s, 20) for s in (10, 11, 12)], [prose(s, 20) for s in range(20, 26)]
    rows = [
        (1, "\n".join([other[0], *shared]), 0),
        (2, "\n".join([other[1], shared[2], shared[0], shared[1], other[2]]), 0),
        (3, "\n".join([other[3], shared[0]]), 0),
        (4, "\n".join(shared), 0),
        (5, None, 0),
        (5, "", 0),
        (None, "\n".join(shared), 0),
    ]
    out = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = {(r.doc_id, r.text) for r in out}
    # A single short line is no passage, wherever it repeats.
    expected = {(1, rows[0][1]), (2, "\n".join([other[1], shared[2], other[2]])), (3, rows[2][1]), (4, ""), (5, None), (5, ""), (None, rows[6][1])}
    assert texts == expected
    assert line_dedup.delete_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_repeated_passage_goes_wherever_it_stands(spark):
    passage, twice = prose(40, 60), "\n\n".join(prose(s, 30) for s in (43, 44))
    # A short line in both documents, before the passage in one and after it in the other.
    rows = [(1, f"Comments\n{passage}", 0), (2, f"{passage}\nComments", 0)]
    # A passage that occurs twice in one document, next to a line that is unique in both.
    rows += [(3, f"Reply\n{twice}", 0), (4, f"{twice}\nmine\nReply\nyours\n{twice}\nend", 0)]
    out = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {1: rows[0][1], 2: "Comments", 3: rows[2][1], 4: "mine\nReply\nyours\nend"}


def brute_repeats(rows: list[tuple]) -> dict:
    """Every block of 25 words or more that any earlier text has too, deleted."""
    out = {}
    for doc_id, text, _ in rows:
        lines, gone = text.split("\n"), set()
        for other in (t.split("\n") for i, t, _ in rows if i < doc_id):
            for i in range(len(lines)):
                for j in range(len(other)):
                    n = 0
                    while i + n < len(lines) and j + n < len(other) and lines[i + n] == other[j + n]:
                        n += 1
                    if sum(len(line.split()) for line in lines[i : i + n]) >= line_dedup.MIN_WORDS:
                        gone |= set(range(i, i + n))
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_repeated_passages_match_a_comparison_of_all_texts(spark):
    draw = random.Random(8)
    lines = [prose(s, draw.choice((1, 3, 9, 14, 30))) for s in range(60, 90)]
    rows = []
    for i in range(120):
        text = []
        while len(text) < draw.randint(1, 25):
            at = draw.randrange(len(lines))
            text += lines[at : at + draw.randint(1, 6)]
        rows.append((i, "\n".join(text), 0))
    out = line_dedup.delete_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == brute_repeats(rows)


def test_patience_diff_aligns_lines_in_order():
    ids = lambda text: np.array([ord(c) for c in text], np.uint64)
    assert line_dedup.common_blocks(ids("xabcydeez"), ids("abcqdeerx")) == [(1, 0, 3), (5, 4, 3)]
    assert line_dedup.common_blocks(ids("aa"), ids("aa")) == line_dedup.common_blocks(ids(""), ids("a")) == []


def test_passages_in_reverse_order_take_time_in_proportion():
    n = 50_000
    lines, at = np.arange(2, n + 2, dtype=np.uint64), np.arange(n)
    start = time.perf_counter()
    found = line_dedup.repeated_ranges(lines, np.full(n, 30), at, at + 1, 2 * (n - at))
    assert found == [(0, n)] and time.perf_counter() - start < 20


def test_near_duplicates_form_classes(spark):
    words = prose(30, 300).split()
    near = words[:150] + ["changed"] + words[151:]
    half = words[:150] + prose(31, 150).split()
    rows = [(7, " ".join(words), 0), (3, " ".join(near), 0), (9, " ".join(words), 0), (1, " ".join(half), 0), (20, None, 0), (21, "", 0), (22, "a b", 0), (23, "a  b", 0), (7, " ".join(words), 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert found == {7: 3, 3: 3, 9: 3, 1: 1, 20: 20, 21: 21, 22: 22, 23: 22}
    assert sorted(r.doc_id for r in near_duplicates.keep_first(docs).collect()) == [1, 3, 20, 21, 22]


def test_near_duplicates_equal_a_comparison_of_all_texts(spark, monkeypatch):
    """Families that drift apart edit by edit, in buckets of several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    draw = np.random.default_rng(11)
    texts = []
    for family in range(4):
        words = [f"w{n}" for n in draw.integers(0, 10**6, 120)]
        for _ in range(25):
            texts.append(" ".join(words))
            words = words.copy()
            for at in draw.integers(0, 120, draw.integers(0, 4)):
                words[at] = f"w{draw.integers(0, 10**6)}"
    order = draw.permutation(len(texts)).tolist()
    windows = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (texts[n].split() for n in order)]
    classes = list(range(len(order)))
    for a in range(len(order)):
        for b in range(a):
            both = len(windows[a] & windows[b])
            if both >= 0.8 * (len(windows[a]) + len(windows[b]) - both) and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    docs = spark.createDataFrame([(n, texts[o]) for n, o in enumerate(order)], "doc_id long, text string")
    assert dict(near_duplicates.near_duplicate_classes(docs).collect()) == dict(enumerate(classes))


def test_near_duplicates_are_found_among_many_similar_texts(spark):
    draw, base = random.Random(6), prose(50, 1500).split()

    def changed(words: list, n: int) -> list:
        at = set(draw.sample(range(0, 1500, 5), n))
        return [f"{w}{draw.random()}" if i in at else w for i, w in enumerate(words)]

    # Texts about 0.74 alike, and pairs among them that are 0.83 alike.
    texts = [changed(base, 22) for _ in range(600)]
    for _ in range(40):
        first = changed(base, 8)
        texts += [changed(first, 14), changed(first, 14)]
    docs = spark.createDataFrame([(i, " ".join(t), 0) for i, t in enumerate(texts)], SCHEMA)
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert all(found[i] == found[i + 1] for i in range(600, 680, 2))


def test_pieces_match_the_library_and_round_trip(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*odd_texts, "日本語 🙂 x=1;\n    return", "  two  blanks "]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], SCHEMA)
    out = pieces.decode(pieces.encode(docs, path, into="ids"), path, "ids").collect()
    model = pieces.load_model(path).model
    for row in out:
        assert row.ids == (None if row.text is None else model.encode(row.text))
        assert row.decoded == row.text


def test_pseudonyms_keep_format_and_links(spark):
    text = "on 2023-02-28 or 28/02/2023 from 10.1.2.3 card 4111 1111 1111 1111 to jo@ex.org, not 2023-02-30 or 300.1.1.1"
    rows = [(1, text, 0), (2, "again 2023-02-28.", 0), (3, None, 0), (4, "", 0)]
    out = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    new = out[1].text
    assert out[1].replaced == ["date", "date", "address", "card", "email"] and out[3].text is None and out[4].text == ""
    day, card = re.search(r"\d{4}-\d\d-\d\d", new)[0], re.search(r"card (\d{4}(?: \d{4}){3})", new)[1]
    assert "/".join(reversed(day.split("-"))) in new and day in out[2].text and day != "2023-02-28"
    assert new.endswith("not 2023-02-30 or 300.1.1.1") and "jo@" not in new and "10.1.2.3" not in new
    digits = [int(d) for d in card.replace(" ", "")]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_cards_next_to_other_numbers_are_replaced(spark):
    # A made-up card number that passes the check.
    card = "4111 1111 1111 1111"
    texts = [f"{card} 123", f"{card} 12/27", f"12 {card}", f"1234 {card}", f"{card} {card}", f"{card} 2023-02-28", card]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA), "key").collect()
    out = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    new = out.pop()
    assert new != card and out[:5] == [t.replace(card, new) for t in texts[:5]]
    assert out[5].startswith(new) and "2023-02-28" not in out[5]


def test_a_card_is_replaced_wherever_it_stands(spark):
    # A made-up card number between up to 3,000 other numbers.
    card = "4111 1111 1111 1111"
    texts = [" ".join(["7"] * before + [card] + ["5"] * after) for before, after in ((393, 0), (397, 5), (3000, 3000), (0, 1), (1, 0))]
    texts += ["1 " * 50_000, f"{card} 12ab", f"{card}\n{card}"]
    rows = pseudonyms.pseudonymise(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA), "key").collect()
    out = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    new = out[-1].split("\n")[0]
    assert new != card and [t.replace(card, new) for t in texts] == out


def test_different_addresses_stay_different(spark):
    rows = [(i, f"jo@d{i}.org", 0) for i in range(2000)] + [(i, f"x{i - 2000}@d1.org", 0) for i in range(2000, 3000)]
    out = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, SCHEMA), "key").collect()]
    assert len(set(out)) == 3000 and not set(out) & {r[1] for r in rows}


def test_accounts_hosts_and_secrets_are_replaced(spark):
    # Made-up secrets and the usual example numbers.
    found = {
        "pay DE89 3704 0044 0532 0130 00 now": "account",
        "GB82WEST12345698765432": "account",
        "from 2001:0db8:85a3:0000:0000:8a2e:0370:7334": "host",
        "at fe80::1ff:fe23:4567:890a, up": "host",
        "api_key=Zx81kLmNoP": "secret",
        'password: "hunter2hunter2"': "secret",
        "ghp_" + "a1B2" * 9: "secret",
        'SECRET_TOKEN = "abcdefghij"': "secret",
    }
    left = ["DE88 3704 0044 0532 0130 00", "std::vector a::b 12:30:45", "The password: international", "the token economy = something", "2001: a film", "key=value12345"]
    texts = [*found, *left]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA), "key").collect()}
    for i, (text, kind) in enumerate(found.items()):
        assert rows[i].replaced == [kind] and rows[i].text != text
    assert [rows[len(found) + i].text for i in range(len(left))] == left
    account = re.search(r"DE[\d ]+\d", rows[0].text)[0].replace(" ", "")
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1


def test_digit_permutation_is_one_to_one(spark):
    rows = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert rows.select(pseudonyms.permute_digits(F.col("d"), "key", "x").alias("p")).distinct().count() == 1000


def test_minimum_cut_matches_trying_all_labellings():
    draw = random.Random(5)
    for _ in range(200):
        n = draw.randint(1, 7)
        ends = [(draw.randint(0, 6), draw.randint(0, 6)) for _ in range(n)]
        edges = {(i, j): draw.randint(1, 4) for i in range(n) for j in range(i + 1, n) if draw.random() < 0.5}

        def cost(sides, ends=ends, edges=edges):
            return sum(b if s else a for s, (a, b) in zip(sides, ends, strict=True)) + sum(c for (i, j), c in edges.items() if sides[i] != sides[j])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut(ends, edges)) == best


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; more</h1><p>First<br>part <b>bold</b><p>Second&nbsp;one
    <div class="comments"><p>Nice!</p></div></article><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "Head & more\n\nFirst part bold\n\nSecond one"
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_names_of_frames_do_not_hide_the_article():
    text = "\n\n".join(["Head", "some words of the article here " * 5 + "end", "more of them follow in it " * 5 + "end"])
    article = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*text.split("\n\n"))
    pages = [
        f'<div class="content with-sidebar">{article}</div>',
        f'<div class="no-sidebar"><article>{article}</article></div>',
        f'<article class="post comments-open">{article}</article>',
        f"<form action=x><nav>Home</nav><article>{article}</article><input></form>",
        f'<div class="widget">{article}</div>',
        f'<div class="sidebar"><article>A teaser</article></div><main>{article}</main>',
        f'<article>{article}<div class="comments"><article>Nice one</article></div></article>',
    ]
    assert [main_text(page) for page in pages] == [text] * len(pages)
    assert main_text(f'<article><div class="entry-header"><h2>Top</h2></div>{article}</article>') == f"Top\n\n{text}"


def test_long_broken_pages_take_time_in_proportion():
    parts = ("<a ", '<a "', "<!", "<p>short one</p>", "<p>short</p><p>" + "word " * 40 + "</p>", "<div>", "<div></x>")
    start = time.perf_counter()
    for part in parts:
        main_text(part * 20_000)
    # Quadratic steps would take minutes.
    assert time.perf_counter() - start < 60


@pytest.mark.parametrize("n", [2_000, 200_000])
def test_known_labeller_accuracies_are_recovered(n):
    draw = np.random.default_rng(n)
    accuracies, speaks = np.array([0.95, 0.9, 0.8, 0.7, 0.85]), [0.9, 0.7, 0.8, 0.6, 0.7]
    bad = draw.random((n, 1)) < 0.3
    votes = np.where(draw.random((n, 5)) < speaks, bad == (draw.random((n, 5)) < accuracies), 2).tolist()
    found = weak_quality.fit_labellers(Counter(tuple(None if v == 2 else v for v in row) for row in votes))
    assert np.abs(found.accuracies() - accuracies).max() < 0.05 and abs(found.shares[0] - 0.7) < 0.05


def test_specialists_are_trusted_at_every_size():
    # Two labellers that each notice one kind of bad document, and reviews of some.
    shares = {(None, None, None): 500, (None, None, 0): 300, (1, None, None): 40, (1, None, 1): 30, (None, 1, None): 30, (None, 1, 1): 20, (None, None, 1): 15}
    few, many = (weak_quality.fit_labellers({p: n * times for p, n in shares.items()}, {2: 0.99}) for times in (1, 1000))
    assert np.allclose(few.accuracies(), many.accuracies()) and few.accuracies().min() > 0.9
    good = few.chances(weak_quality.outcomes(shares))[:, 0]
    assert [g > 0.5 for g in good] == [True, True, False, False, False, False, False]


def test_documents_without_votes_are_judged(spark):
    rows = [(i, prose(i, 50) if i % 4 else " ".join(w + "***" for w in prose(i, 50).split()), 0) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    reviews = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    wrong = [r.doc_id for r in weak_quality.classify(docs, reviews).collect() if r.kept != bool(r.doc_id % 4)]
    assert len(wrong) <= 4
