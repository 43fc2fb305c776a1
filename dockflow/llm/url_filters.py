"""URL filtering by host reputation, learnt from outcomes of labelled pages.

Most hosts have few labelled pages.  Their share of good ones is shrunk towards that
of their registered domain, the domain's towards its public suffix, and the suffix's
towards the whole.  How strongly is read from how much they really differ.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import stored

#: Public suffixes of two labels under which names are registered; others have one label.
SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
            "com.mx", "com.tr", "com.tw", "gov.uk", "net.au", "org.au", "org.uk")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Bounds of how alike pages of one host (domain, suffix) are beyond the average: the
#: correlation of their outcomes.  They weigh its parent as 1 to 999 pages of its own.
_LEAST_ALIKE, _MOST_ALIKE = 0.001, 0.5


class Rule(NamedTuple):
    """A stated verdict for a host, all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


#: Rules of the registered query.
RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; '' if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _registered(host: Column) -> tuple[Column, Column]:
    """(registered domain, public suffix) of a host; a number or a single label is its own domain and suffix."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.(?=:\d*$|$)", "")
    labels = F.split(name, r"\.")
    last = F.when(F.array_join(F.slice(labels, -2, 2), ".").isin(*SUFFIXES), 2).otherwise(1)
    whole = name.rlike(r"^[\d.]*$|[\[\]:]") | (F.size(labels) <= last)

    def ending(n: Column) -> Column:
        return F.when(whole, name).otherwise(F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    return ending(last + 1), ending(last)


def _prior_pages(children: DataFrame, parent: str) -> float:
    """How many pages of its own a child's parent should weigh.

    Compares the spread of the children's shares around their parent's with what
    chance alone would give (the moment estimator of a beta-binomial's correlation).
    """
    n, good = F.sum("n"), F.sum("good")
    share = good / n
    by_parent = children.where("n > 0").groupBy(parent).agg(
        n.alias("n"), (F.count("*") - 1).alias("free"), (share * (1 - share)).alias("chance"),
        (F.sum(F.col("good") ** 2 / F.col("n")) - good ** 2 / n).alias("spread"),
        (n - F.sum(F.col("n") ** 2) / n).alias("reach"))
    excess, possible = by_parent.agg(F.sum(F.expr("spread - free * chance")),
                                     F.sum(F.expr("chance * (reach - free)"))).first()
    alike = excess / possible if possible else _LEAST_ALIKE
    return 1 / min(max(alike, _LEAST_ALIKE), _MOST_ALIKE) - 1


def _shrunk(weight: float) -> Column:
    """The share of good pages after adding ``weight`` pages of the prior share."""
    return (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)


def host_reputation(outcomes: DataFrame, deviations: float = 2.0) -> DataFrame:
    """The likely share of good pages of every host in ``outcomes`` (host, good).

    ``good`` is true or false for a labelled page and null for others, whose hosts
    get what their domain or suffix suggests.  Returns host, n (labelled pages), good
    (good ones), share (posterior mean) and best (the mean and ``deviations``
    standard deviations of the posterior, at most 1).  Rows without host are ignored.
    """
    domain, suffix = _registered(F.col("host"))
    hosts = stored(outcomes.where("host IS NOT NULL").groupBy("host")
                   .agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
                   .withColumns({"domain": domain, "suffix": suffix}), "hosts")
    totals = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = stored(hosts.groupBy("domain", "suffix").agg(*totals), "domains")
    suffixes = domains.groupBy("suffix").agg(*totals).withColumn("all", F.lit(0))
    n, good = domains.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()

    suffixes = suffixes.withColumn("prior", F.lit((good + 1) / (n + 2)))
    suffixes = suffixes.select("suffix", _shrunk(_prior_pages(suffixes, "all")).alias("prior"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", _shrunk(_prior_pages(domains, "suffix")).alias("prior"))
    weight = _prior_pages(hosts, "domain")
    share = F.col("share")
    deviation = F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
    return (hosts.join(domains, "domain").withColumn("share", _shrunk(weight))
            .select("host", "n", "good", "share", F.least(F.lit(1.0), share + deviations * deviation).alias("best")))


def _first_rule(rules: tuple[Rule, ...], value) -> Column:
    """``value`` of the longest rule that fits the columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit(f".{rule.host}"))
        found = F.when(fits & F.startswith(F.col("path"), F.lit(rule.path)), value(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = (), least_good: float = 0.5) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has page_id and url, ``outcomes`` page_id and good (boolean).  The
    longest of ``rules`` that fits decides; of equally long ones, that with the
    longer host.  Without one, a page is blocked if even the best likely share of
    good pages of its host is below ``least_good``, so that hosts are not blocked
    for lack of evidence.

    Returns one row per row of ``pages``: page_id, host, path, rule (host and path of
    the deciding rule, or null) and verdict.  A null url or one without ``://`` has an
    empty host and path.  Rows that repeat a page_id are judged by their own urls.
    Outcomes of one page must agree to count, and null ones do not count.  Without
    outcomes only rules block.  An empty table gives no rows.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = (outcomes.where("good IS NOT NULL").groupBy("page_id").agg(F.min("good").alias("good"), F.max("good").alias("most"))
             .where("good = most").drop("most"))
    labelled = parts.select("page_id", "host").join(known, "page_id", "left").select("host", "good")
    blocked = stored(host_reputation(labelled).where(F.col("best") < least_good).select("host"), "blocked-hosts")
    return (parts.join(blocked.withColumn("bad", F.lit(True)), "host", "left")
            .select("page_id", "host", "path", _first_rule(rules, lambda r: r.host + r.path).alias("rule"),
                    F.coalesce(_first_rule(rules, lambda r: r.verdict),
                               F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table.

    A page's path ends in the doc_id of the document taken from it.  A page is good
    if that document is labelled as of quality and not as toxic.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality IS NOT NULL")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d+)(?:\.\w+)?/?$", 1).try_cast("bigint")
    outcomes = (pages.select("page_id", number.alias("doc_id"))
                .join(labels.select("doc_id", good.alias("good")), "doc_id").select("page_id", "good"))
    return judge_urls(pages, outcomes, RULES)
