"""URL verdicts and licence lookup; hosts, pages and texts are made up for the test."""

from __future__ import annotations

import re

from aerolake.llm import licenses as L
from aerolake.llm import url_filter as U
from aerolake.llm.jobs import URL_RULES


def page(*hosts: str) -> str:
    return "<a href='/x'>" + "".join(f'<A class="k" HREF="https://{h}/p?q">t</a>' for h in hosts)


def plain_scores(links: dict, seeds: set) -> dict:
    score, now = dict.fromkeys(seeds, 1.0), dict.fromkeys(seeds, 1.0)
    while sum(now.values()) > 0.01 * len(seeds):
        new: dict = {}
        for h, s in now.items():
            total = sum(links.get(h, {}).values())
            for t, w in links.get(h, {}).items():
                new[t] = new.get(t, 0) + 0.85 * s * w / total
        now = new
        for h, s in now.items():
            score[h] = score.get(h, 0) + s
    return score


def test_distrust_goes_as_far_with_many_trusted_hosts(spark):
    chain = [("http://far.org/", page("mid.org")), ("http://mid.org/", page("near.org")), ("http://near.org/", page("bad.net")), ("http://bad.net/es/", None)]
    for trusted in (0, 600):
        rows = [*chain, *((f"http://h{i}.com/", None) for i in range(trusted))]
        pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
        assert {r.verdict for r in U.judge_urls(pages, URL_RULES).where("page_id < 4").collect()} == {"block"}


def test_rules_and_link_scores(spark):
    rows = [
        (1, "http://good.com/a", page("fine.org", "mixed.org")), (2, "http://spam.net/es/1", page("spam.net")), (3, "http://feeds.org/x", page("spam.net", "spam.net")),
        (4, "http://mixed.org/", page("spam.net", "fine.org")), (5, "http://fine.org", page("good.com")), (6, "http://far.org/?://b", page("feeds.org")), (7, None, None),
        (8, "no host", ""), (9, "HTTPS://WWW.Example.COM/en/1#t", page()), (10, "http://m.example.com/en/2?x", page()), (11, "http://example.com/de/", page()),
        (12, "http://lone.org/É", None), (2, "http://spam.net/es/1", page("spam.net")),
    ]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, rule string")
    got = {r.page_id: r for r in U.judge_urls(pages, URL_RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in got.items() if r.rule} == {
        1: ("com/", "allow"), 2: ("net/es/", "block"), 9: ("www.example.com/en/", "allow"), 10: ("example.com/en/", "block"), 11: ("com/", "allow")}
    assert (got[9].host, got[9].path) == ("www.example.com", "/en/1") and (got[7].host, got[7].path, got[5].path) == ("", "", "")

    links: dict = {}
    for _, url, html in rows:
        source = re.sub(r"^.*?://([^/?#]*).*", r"\1", url or "", flags=re.S).lower()
        for target in set(re.findall(r'HREF="https://([^/]*)', html or "")) - {source}:
            links.setdefault(source, {}).setdefault(target, 0)
            links[source][target] += 1
    back: dict = {}
    for a, targets in links.items():
        for b, w in targets.items():
            back.setdefault(b, {})[a] = w
    trust, distrust = plain_scores(links, {"good.com", "www.example.com", "example.com"}), plain_scores(back, {"spam.net", "m.example.com"})
    for r in got.values():
        total = trust.get(r.host, 0) + distrust.get(r.host, 0)
        assert (r.distrust is None) == (total == 0)
        if total:
            assert abs(r.distrust - distrust.get(r.host, 0) / total) < 0.02  # each side stops at a hundredth
        if r.rule is None:
            assert r.verdict == ("block" if total and distrust.get(r.host, 0) / total >= 0.5 else "allow")
    assert got[3].verdict == "block" and got[12].verdict == "allow"
    assert U.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_licences_up_to_spelling(spark):
    mit = L.entire_texts()["MIT"][0].strip()
    changed = "The MIT Licence (MIT)\n\nCopyright (c) 2024 Jo Example\n\n" + mit.replace("sublicense", "sublicence").replace('"', "'").upper()
    rows = [(1, mit), (2, changed), (3, mit[:-40]), (4, "Some words.\nreleased under the MIT licence\nMore."), (5, "the license"), (6, None), (7, ""),
            (8, "Licensed under CC BY-NC 4.0."), (8, "Licensed under CC BY-NC 4.0."), (9, "Released under the MIT License. Not really")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, license int")
    got = {r.doc_id: (r.license, r.line_licenses) for r in L.find_licenses(docs, L.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", []), 2: ("MIT", []), 4: (None, ["MIT"]), 8: ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])}


def test_every_entire_text_is_found(spark):
    """Copies differ in case, line breaks, marks and the copyright line; a text with a word more is not the licence."""
    texts = {name: own[0] for name, own in L.entire_texts().items()}
    rows, want = [], {}
    for i, (name, text) in enumerate(texts.items()):
        filled = text.replace("[yyyy] [name of copyright owner]", "2021 Jo Example").replace("<year>, <owner>", "2020, Jo Example")
        changed = "\n".join(re.sub(r"[\"',;]", " ", line).upper() + "  " for line in filled.split("\n"))
        rows += [(3 * i, text), (3 * i + 1, changed), (3 * i + 2, text + " indeed")]
        want |= {3 * i: name, 3 * i + 1: name}
    rows += [(1000, texts["Apache-2.0"].split("APPENDIX")[0]), (1001, texts["GPL-3.0"].split("END OF TERMS")[0]), (1002, "long text " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.license for r in L.find_licenses(docs, L.known_licenses(spark)).collect() if r.license}
    assert len(texts) >= 12 and got == want | {1000: "Apache-2.0", 1001: "GPL-3.0"}
    assert L.find_licenses(docs.limit(0), L.known_licenses(spark)).count() == 0
