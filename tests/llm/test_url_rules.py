"""URL rules against a rule-by-rule version with regular expressions."""

from __future__ import annotations

import random
import re

from memberflow.llm.url_rules import UrlRule, judge_urls

RULES = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow")]
GLOBS = [UrlRule(f"shop{i}*.example.?om", f"/*/{i}?x", "block" if i % 2 else "allow") for i in range(40)]


def plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    glob = lambda text, free: "".join({"*": free + "*", "?": free}.get(c, re.escape(c)) for c in text)
    fits = [r for r in rules
            if re.fullmatch(r"(.*\.)?" + glob(r.host, "[^/]"), host, re.S) and re.match(glob(r.path, "."), path, re.S)]
    best = min(fits, key=lambda r: (-len(r.name), r.verdict != "block", r.name), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def compare(spark, urls, rules):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(df, rules).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], rules), urls[r.page_id]


def test_rules_for_hosts_and_paths(spark):
    compare(spark, [
        None, "", "no scheme/net/", "http://net", "http://net/", "http://net?x", "HTTP://A.NET/x", "http://xnet/",
        "http://example.net/en/1", "http://a.example.net/en", "http://b.example.com/de/x#y", "http://com/x.net/",
        "http://W.org/fr/?q=http://a.net/", "http://org/en/", "://", "x://://net/", "http://é.net/é/\n", "http://.net/",
        "http://net.org/fr/" + "long/" * 5000], RULES)


def test_many_globs_over_several_words(spark):
    rnd = random.Random(5)
    urls = [f"http://{rnd.choice(['', 'a.', 'b/'])}shop{rnd.randint(0, 41)}{rnd.choice(['', 'xy', '.z'])}.example."
            f"{rnd.choice(['com', 'tom', 'm'])}/{rnd.choice(['', 'p/', 'p/q/'])}{rnd.randint(0, 41)}ax" for _ in range(3000)]
    compare(spark, urls, GLOBS + RULES)


def test_no_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "http://a.net/", "z")], "page_id long, url string, host string")
    assert judge_urls(df, RULES).first().host == "a.net"
    assert judge_urls(df.limit(0), RULES).count() == 0
    assert judge_urls(df, []).first().verdict == "allow"
