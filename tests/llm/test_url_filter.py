import random
import re

from sitelens.llm import url_filter

SCHEMA = "page_id long, url string, verdict string, gram int"


def plain_parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (found[1].lower(), found[2]) if found else ("", "")


def plain_rule(host, path):
    fits = [r for r in url_filter.RULES for domain, _, rest in [r.partition("/")]
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest)]
    return max(fits, key=len, default=None)


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme/en/", "http://A.Example.NET/en/x?y=1", "https://example.net/en", "x://net/",
            "http://internet/", "http://b.org/fr/1#a", "http://b.org/Fr/1", "http://example.com/de/", "a://b://c/d",
            "http://host?q=://x/de/", "http://sub.example.com/de/9", "http://net", "http://q.net/\nline/"]
    rows = [(i, u, "x", 1) for i, u in enumerate(urls + urls)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path = plain_parts(r.url)
        assert (r.host, r.path, r.rule) == (host, path, plain_rule(host, path)), r.url
        assert r.verdict == url_filter.RULES.get(r.rule, "allow")


def test_models_reject_hosts_like_the_examples(spark):
    # made-up hosts
    draw = random.Random(3)

    def word(letters, n):
        return "".join(draw.choice(letters) for _ in range(n))

    good = [f"http://{word('aeilnrst', 9)}.example.com/{word('aeilnrst', 8)}" for _ in range(1500)]
    bad = [f"http://casino-{word('kqwxz', 6)}.example.com/{word('kqwxz', 8)}" for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    blocked = [verdicts[i] == "block" for i in range(1800)]
    assert sum(blocked[:1500]) < 30 and sum(blocked[1500:]) > 290


def test_models_learn_from_given_examples(spark):
    # made-up hosts without any common word; no host of an example is judged
    draw = random.Random(5)

    def url(syllables):
        host, path = ("".join(draw.choice(syllables) for _ in range(n)) for n in (5, 3))
        return f"http://{host}.example.com/{path}"

    good, bad = ([url(s) for _ in range(900)] for s in (["na", "ri", "to", "sel"], ["xan", "ax4u", "win", "zz"]))
    labelled = [(u, False) for u in good[:600]] + [(u, True) for u in bad[:600]] + [(None, True), (good[700], None)]
    examples = spark.createDataFrame(labelled, "url string, rejected boolean")
    pages = spark.createDataFrame([(u, "x") for u in good[600:] + bad[600:] + [None]], "url string, rejected string")
    verdicts = [(r.url, r.verdict) for r in url_filter.judge_urls(pages, examples=examples).collect()]
    assert len(verdicts) == 601 and (None, "allow") in verdicts
    right = sum((v == "block") == (u in bad[600:]) for u, v in verdicts)
    assert right > 590


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_python_in_the_plan(spark, sf001):
    plan = url_filter.judged_pages(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
