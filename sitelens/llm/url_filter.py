"""Accept or reject URLs by rules, then by two character language models.

One model is counted from accepted URLs, one from rejected ones.  Each gives
the probability of a character after up to three others; longer contexts count
as far as they were seen, shorter ones fill in.  A URL's score is the mean
difference of the two log-probabilities a character, so long URLs are judged
like short ones, and the limit is set on URLs that were not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words in a host name that mark its URLs as examples to reject, where no examples are given.
REJECTED_HOST_WORDS = ("casino", "bets", "pills", "ads-", "adult", "spam")
CONTEXT = 3
SMOOTHING = 4.0  # how many observations the shorter context weighs
HELD_OUT = 5  # one URL in so many sets the limit instead of being counted
STEPS = 100  # score steps a unit in which the limit is searched
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first :// up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host/path) that holds for a host, its subdomains and longer paths; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row a character of each url: it and the CONTEXT characters before it.

    Letters are lower-cased, digits count as 0 and rare characters as *, so
    the number of different grams is bounded.
    """
    plain = F.regexp_replace(F.regexp_replace(F.translate("url", UPPER, LOWER), r"\d", "0"),
                             r"[^a-z0./:?&=_%#-]", "*")
    padded = F.concat(F.lit("^" * CONTEXT), plain, F.lit("$"))
    return (urls.withColumn("padded", padded)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("padded") - CONTEXT)))
            .withColumn("gram", F.substring("padded", F.col("at"), F.lit(CONTEXT + 1)))
            .drop("padded", "at"))


def _log_probability(count: str) -> Column:
    """Smoothed log-probability of a gram's last character, from gram counts."""
    def seen(start: int, length: int) -> Column:
        return F.sum(count).over(Window.partitionBy(F.substring("gram", start, length)))

    chance = F.lit(1 / 45)  # about one for each character that _grams keeps
    for context in range(CONTEXT + 1):
        start = CONTEXT + 1 - context
        with_last, without = seen(start, context + 1), seen(start, context)
        chance = (with_last + SMOOTHING * chance) / (without + SMOOTHING)
    return F.log(chance)


def gram_weights(grams: DataFrame) -> DataFrame:
    """Per gram: log-probability if accepted minus that if rejected."""
    counts = grams.groupBy("gram").agg(
        F.count(F.when(F.col("counted") & ~F.col("rejected"), 1)).alias("good"),
        F.count(F.when(F.col("counted") & F.col("rejected"), 1)).alias("bad"))
    return counts.select("gram", (_log_probability("good") - _log_probability("bad")).alias("weight"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Score of each url of (url, rejected): above 0 is more like accepted ones.

    rejected is true for examples to reject, false for examples to accept and
    null for all other urls.
    """
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    grams = _grams(urls.withColumn("counted", F.col("rejected").isNotNull() & ~held_out))
    # _grams keeps 45 characters, so there are at most 45 ** (CONTEXT + 1) weights, about 4 million
    weights = F.broadcast(gram_weights(grams))
    return (grams.join(weights, "gram").groupBy("url", "rejected", "counted")
            .agg(F.avg("weight").alias("score")))


def score_limit(scores: DataFrame) -> float:
    """The score below which held-out URLs are best rejected: the mean error of
    both kinds is smallest.  Without examples of both kinds nothing is rejected."""
    steps = (scores.filter("not counted and rejected is not null").groupBy(F.floor(F.col("score") * STEPS).alias("step"))
             .agg(F.count(F.when(F.col("rejected"), 1)).alias("bad"),
                  F.count(F.when(~F.col("rejected"), 1)).alias("good")).orderBy("step").collect())
    good, bad = sum(r["good"] for r in steps), sum(r["bad"] for r in steps)
    best, limit, good_below, bad_below = 0.0, float("-inf"), 0, 0
    for row in steps if good and bad else ():
        good_below, bad_below = good_below + row["good"], bad_below + row["bad"]
        if bad_below / bad - good_below / good > best:
            best, limit = bad_below / bad - good_below / good, (row["step"] + 1) / STEPS
    return limit


def examples_by_host(pages: DataFrame, rejected_host_words: tuple[str, ...] = REJECTED_HOST_WORDS) -> DataFrame:
    """All urls of ``pages`` as examples (url, rejected), told apart by words in their hosts."""
    spam = F.lit(False)
    for word in rejected_host_words:
        spam = spam | url_host(F.col("url")).contains(word)
    return pages.select("url").filter("url != ''").distinct().withColumn("rejected", spam)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, examples: DataFrame | None = None) -> DataFrame:
    """``pages`` (url, ...) with ``host``, ``path``, ``rule`` and ``verdict``.

    A url that a rule fits gets the rule's verdict.  The models judge the
    others; a null or empty url is allowed.  They learn from ``examples`` (url,
    rejected), such as verdicts of reviewers, or else from ``examples_by_host``.
    An example without url or verdict is ignored; one with both verdicts counts
    as rejected.  Columns of these names are
    replaced, repeated rows stay, an empty table gives an empty table.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host = url_host(F.col("url"))
    if examples is None:
        urls = examples_by_host(pages)
    else:
        unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("rejected"))
        urls = (unlabelled.unionByName(examples.select("url", "rejected")).filter("url != ''")
                .groupBy("url").agg(F.max("rejected").alias("rejected")))
    scores = score_urls(urls)
    limit = score_limit(scores)
    judged = scores.select(F.col("url").alias("scored_url"), (F.col("score") < limit).alias("below"))
    with_host = pages.withColumn("host", host).withColumn("path", url_path(F.col("url")))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("below"), "block").otherwise("allow")
    for name, said in rules.items():
        verdict = F.when(F.col("rule") == name, said).otherwise(verdict)
    return (with_host.withColumn("rule", rule)
            .join(judged, F.col("url") == F.col("scored_url"), "left")
            .withColumn("verdict", verdict).select(*pages.columns, "host", "path", "rule", "verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's host, path, fitting rule and verdict."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
