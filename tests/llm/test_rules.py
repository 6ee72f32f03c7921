"""URL rules, line rules and the toxicity chain."""

import random
import textwrap
from collections import Counter

from tillroll.llm import line_rules, toxicity, url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def verdict(url):
    """Every rule tried in turn."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = next((rest[:i] for i, c in enumerate(rest) if c in "/?#"), rest)
    path = rest[len(host) :]
    path = next((path[:i] for i, c in enumerate(path) if c in "?#"), path)
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=(None, "", "allow"))
    return host, path, best[0] and best[0] + best[1], best[2]


def test_the_longest_rule_decides(spark):
    urls = [None, "", "example.com/en/", "http://", "https://com/", "HTTP://A.Example.COM/en/x?y=/z", "http://xexample.com/en/",
            "http://www.example.com/en/#a", "http://a.www.example.com/en/a/b/c", "http://a.net/es", "http://a.net/es/?q",
            "http://a.com", "http://a.com?x=://b.net/es/", "http://É.com/en", "http://b.example.com/en//", "http://b.example.com/en//"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judged(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [verdict(u) for u in urls]
    assert {r.verdict for r in url_rules.judged(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_rules.judged(pages.limit(0), rules).count() == 0


def test_line_rules_and_counts(docs, no_docs, texts):
    for r in line_rules.line_cleaned(docs).collect():
        words = (texts[r.doc_id] or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(again))
    assert line_rules.line_cleaned(no_docs).count() == 0
    prose = "\n".join(f"Line {i} tells something new about place {i * 7} and time {i * 11}." for i in range(9))
    menu = " | ".join(f"Item{i}" for i in range(80))
    assert line_rules.judge(f"{prose}\nAll rights reserved.")[6:8] == (True, 1)
    assert line_rules.judge(f"{prose}\n{menu}")[6:8] == (False, 1)
    assert line_rules.judge("a a a a " * 40)[5:7] == (True, False)


def test_wrapped_text_and_other_scripts_stay_whole():
    prose = " ".join(" ".join(f"word{15 * i + k}" for k in range(15)) + "." for i in range(20))
    wrapped = textwrap.fill(prose, 60)
    assert line_rules.judge(wrapped)[6:] == (True, 0, 0.0, wrapped)
    for end in "।۔":
        text = "\n".join(f"क{i} ख{i} ग{i} घ{i} च{i} छ{i} ज{i}{end}" for i in range(12))
        assert line_rules.judge(text)[6:8] == (True, 0)
    junk = "Click here for more news and offers from all our many partners today"
    assert line_rules.judge(f"{junk}\n" + prose.replace(". ", ".\n"))[6:8] == (True, 1)


def test_kept_documents_lose_failing_lines_only(spark):
    prose = "\n".join(f"Line {i} tells something new about place {i * 7} and time {i * 11}." for i in range(9))
    rows = [(1, f"{prose}\nAll rights reserved.", 0), (2, "short", 5), (3, None, 0)]
    kept = line_rules.kept_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), length_col="n_chars")
    assert [tuple(r) for r in kept.collect()] == [(1, prose, len(prose))]


def test_the_chain_learns_categories_it_has_not_seen(spark, no_docs):
    # Made-up words stand for insults: "grobbel" is rude, with "zonk" it is a threat.
    draw, rows = random.Random(3), []
    for i in range(900):
        rude, threat = i % 4 == 0, i % 8 == 0
        words = [draw.choice("abcdefgh") + str(draw.randint(0, 40)) for _ in range(40)] + ["grobbel"] * rude + ["zonk"] * (threat or i % 4 == 1)
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(rude), int(threat)))
    table = spark.createDataFrame(rows, "doc_id long, text string, rude int, threat int")
    labels = table.where("doc_id < 600").select("doc_id", "rude", "threat")
    chain = toxicity.trained(table.select("doc_id", "text"), labels, ["rude", "threat"])
    found = toxicity.scored(table.where("doc_id >= 600"), chain).join(table, "doc_id").collect()
    assert sum((r.p_rude > 0.5) == r.rude for r in found) > 0.98 * len(found)
    assert sum((r.p_threat > 0.5) == r.threat for r in found) > 0.95 * len(found)
    untrained = toxicity.trained(no_docs, labels, ["rude"])
    assert untrained.probabilities(None) == [0.5]
    assert toxicity.without_toxic(table, chain, 0.5).columns == table.columns
