"""Judge URLs by rules, and by their host's reputation where no rule fits.

A host's share of good pages is estimated from labelled pages. Hosts with few
labels lean on their registered domain, domains on their suffix, and suffixes
on all labels, each through a beta-binomial prior whose strength is estimated
from how much members of the level agree. A host is blocked if even the upper
bound of its estimate is low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import ascii_lower


@dataclass(frozen=True)
class Rule:
    """``text`` is a host, with all its subdomains, and the beginning of a path, such as ``org/en``."""

    verdict: str
    text: str


RULES = (
    Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"), Rule("block", "com/de/"),
)
_LEVELS = ("suffix", "domain", "host")
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _AFTER_SCHEME, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _fitting(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as (text, verdict), or null."""
    fits = F.lit(None).cast("struct<text: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        name, slash, rest = rule.text.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits = F.when(here, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _strength() -> Column:
    """Pseudo-observations of a level's prior, from its members' good, n and prior mean.

    Two labels of one member disagree less often than two drawn from the
    prior mean alone, by the factor 1 - r; a beta prior with 1/r - 1
    observations has that intraclass correlation r. Held between 0.5 and
    about 1000, and at 9 where there is nothing to estimate from.
    """
    told = F.col("n") > 1
    apart = F.sum(F.when(told, F.col("good") * (F.col("n") - F.col("good")) / (F.col("n") - 1)))
    expected = F.sum(F.when(told, F.col("n") * F.col("prior") * (1 - F.col("prior"))))
    r = F.coalesce(1 - F.try_divide(apart, expected), F.lit(0.1))
    return 1 / F.least(F.greatest(r, F.lit(0.001)), F.lit(1 / 1.5)) - 1


def host_reputation(labelled: DataFrame) -> tuple[float, list[DataFrame]]:
    """The share of good pages overall, then the estimates for labelled suffixes, domains and hosts.

    ``labelled`` has host and good (boolean). Labels are summed by host
    first, so a host with a third of all pages costs no more than another.
    Each DataFrame has its level's columns, ``mean`` and ``upper``, the mean's
    upper bound: 1.64 standard deviations of the beta posterior above it.
    """
    hosts = _with_levels(labelled.where(F.col("good").isNotNull()).groupBy("host").agg(
        F.sum(F.col("good").cast("double")).alias("good"), F.count("*").cast("double").alias("n")
    )).checkpoint()
    good, n = hosts.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0.0))).first()
    # One good and one bad label stand for what is known before any label.
    overall = (good + 1) / (n + 2)
    levels: list[DataFrame] = []
    for depth in range(1, len(_LEVELS) + 1):
        keys = _LEVELS[:depth]
        members = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if levels:
            members = members.join(levels[-1].select(*keys[:-1], F.col("mean").alias("prior")), list(keys[:-1]))
        else:
            members = members.withColumn("prior", F.lit(overall))
        weight = F.lit(members.agg(_strength()).first()[0])
        mean = (F.col("prior") * weight + F.col("good")) / (weight + F.col("n"))
        spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (weight + F.col("n") + 1))
        levels.append(
            members.withColumn("mean", mean).select(*keys, "mean", (F.col("mean") + 1.64 * spread).alias("upper")).checkpoint()
        )
    return overall, levels


def _with_levels(rows: DataFrame) -> DataFrame:
    return rows.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn(
        "domain", F.substring_index("host", ".", -2)
    )


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, least_good: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and good_share of every page.

    ``pages`` has page_id and url; other columns are ignored. Pages that a
    rule judges are the labels from which hosts get their reputation. Where
    no rule fits, the verdict is ``block`` if the upper bound of the host's
    good share is under ``least_good``. A url that is null or has no ``://``
    has an empty host and is judged as an unseen host.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("fits", _fitting(rules, F.col("host"), F.col("path")))
    overall, levels = host_reputation(urls.select("host", (F.col("fits.verdict") == "allow").alias("good")))
    # Each distinct host asks once, for the deepest level that has labels.
    hosts = _with_levels(urls.select("host").distinct())
    for depth, level in enumerate(levels, 1):
        keys = list(_LEVELS[:depth])
        hosts = hosts.join(level.select(*keys, F.struct("mean", "upper").alias(f"by_{keys[-1]}")), keys, "left")
    unseen = F.struct(F.lit(overall).alias("mean"), F.lit(1.0).alias("upper"))
    reputation = hosts.select("host", F.coalesce("by_host", "by_domain", "by_suffix", unseen).alias("is"))
    by_host = F.when(F.col("is.upper") < least_good, "block").otherwise("allow")
    return urls.join(reputation, "host").select(
        "page_id", "host", "path", F.col("fits.text").alias("rule"),
        F.coalesce("fits.verdict", by_host).alias("verdict"), F.col("is.mean").alias("good_share"),
    )
