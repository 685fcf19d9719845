"""URL filter: explicit rules first, then the reputation of the host.

A host's share of bad pages is estimated from labelled pages by empirical
Bayes: each host is shrunk towards its registered domain, each domain towards
its suffix and each suffix towards the overall share, through beta-binomial
priors whose strength is fitted to the spread found at that level.  A host
without labelled pages takes over what is known of the places above it.  A host
is blocked when even the lower bound of its estimated share exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import let, lower_ascii
from listinglens.session import stage


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and a path prefix, like ``example.org/en/``; it covers all subdomains."""

    verdict: str
    place: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host) :]


RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)

#: Bounds of a fitted prior's strength, in pages.
WEAKEST, STRONGEST = 2.0, 1000.0


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty for NULL or where ``://`` is missing."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty where ``host_of`` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``; NULL where none does."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.place), rule.place))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<place:string,verdict:string>")


def prior_strength(groups: DataFrame) -> Column:
    """Beta-binomial strength by the method of moments over the rows (``n``, ``bad``) of ``groups``."""
    share = F.sum("bad") / F.sum("n")
    # The between-group variance is what the spread of shares exceeds binomial noise by.
    spread = F.sum(F.col("bad") * F.col("bad") / F.col("n")) - F.sum("bad") * share
    noise = share * (1 - share)
    freedom = F.count(F.lit(1)) - 1
    scale = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    between = F.try_divide(spread - freedom * noise, scale)
    strength = F.when(between > 0, noise / between - 1).otherwise(F.lit(STRONGEST))
    return F.coalesce(F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), strength)), F.lit(STRONGEST))


def suffix_of(host: Column) -> Column:
    """The last label of a host."""
    return F.regexp_extract(host, r"([^.]*)$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain of a host: its last two labels."""
    return F.regexp_extract(host, r"([^.]*\.?[^.]*)$", 1)


def host_reputation(outcomes: DataFrame, z: float = 3.0) -> DataFrame:
    """Estimated shares of bad pages: ``level``, ``place``, ``n``, ``bad``, ``bad_share`` and its lower bound ``bad_share_low``.

    Rows of the level ``host`` describe the labelled hosts.  Those of the levels
    ``domain``, ``suffix`` and ``overall`` (one row, with an empty ``place``) hold
    what is expected of a host there that has no labelled pages.

    ``outcomes`` has ``host`` and a boolean ``is_bad``; rows with NULL in either
    are left out.  ``z`` is the distance of the bound in standard deviations.
    Only three rows of a few numbers reach the driver.
    """
    counted = (
        outcomes.where(F.col("host").isNotNull() & F.col("is_bad").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col("is_bad").cast("double")).alias("bad"))
    )
    hosts = stage(counted.withColumns({"suffix": suffix_of(F.col("host")), "domain": domain_of(F.col("host"))}), "host-labels")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)

    overall = suffixes.agg(prior_strength(suffixes).alias("strength"), (F.sum("bad") / F.sum("n")).alias("share"), *sums).first()
    by_domain = domains.agg(prior_strength(domains).alias("strength")).first()["strength"]
    by_host = hosts.agg(prior_strength(hosts).alias("strength")).first()["strength"]

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + prior * strength) / (F.col("n") + strength)

    def level(name: str, rows: DataFrame, place: Column, own_pages: Column) -> DataFrame:
        """``rows`` with the bound for a host that has ``own_pages`` labelled pages."""
        deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (own_pages + by_host + 1))
        low = F.greatest(F.lit(0.0), F.col("bad_share") - z * deviation)
        return rows.select(F.lit(name).alias("level"), place.alias("place"), "n", "bad", "bad_share", F.when(F.col("bad_share").isNotNull(), low).alias("bad_share_low"))

    every = outcomes.sparkSession.range(1).select(*[F.lit(overall[c]).cast("double").alias(c) for c in ("n", "bad")], F.lit(overall["share"]).cast("double").alias("bad_share"))
    by_suffix = suffixes.withColumn("bad_share", shrunk(F.lit(overall["share"] or 0.0), overall["strength"]))
    of_suffix = by_suffix.select("suffix", F.col("bad_share").alias("prior"))
    of_domains = domains.join(of_suffix, "suffix").withColumn("bad_share", shrunk(F.col("prior"), by_domain))
    of_hosts = hosts.join(of_domains.select("domain", F.col("bad_share").alias("prior")), "domain").withColumn("bad_share", shrunk(F.col("prior"), by_host))
    return (
        level("host", of_hosts, F.col("host"), F.col("n"))
        .union(level("domain", of_domains, F.col("domain"), F.lit(0)))
        .union(level("suffix", by_suffix, F.col("suffix"), F.lit(0)))
        .union(level("overall", every, F.lit(""), F.lit(0)))
    )


def expected_of(hosts: DataFrame, reputation: DataFrame) -> DataFrame:
    """``hosts`` (``host``) with ``bad_share`` and ``bad_share_low`` of the narrowest place in ``reputation`` that holds each."""
    places = {"host": F.col("host"), "domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}
    for level, place in places.items():
        known = reputation.where(F.col("level") == level).select(F.col("place").alias(f"{level}_place"), F.struct("bad_share", "bad_share_low").alias(f"by_{level}"))
        hosts = hosts.join(known, place == F.col(f"{level}_place"), "left")
    overall = reputation.where("level = 'overall'").select(F.struct("bad_share", "bad_share_low").alias("by_overall"))
    found = hosts.join(F.broadcast(overall), F.lit(True), "left").withColumn("found", F.coalesce("by_host", "by_domain", "by_suffix", "by_overall"))
    return found.select("host", "found.bad_share", "found.bad_share_low")


def judge_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = RULES,
    limit: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """``pages`` with a struct column ``judged``: ``host``, ``path``, ``rule``, ``verdict``, ``bad_share``, ``bad_share_low``.

    A page that no rule covers is blocked where its host's ``bad_share_low``
    exceeds ``limit``.  A host without labelled pages has the estimate of its
    registered domain, else of its suffix, else of all pages; without any labels
    every such page is allowed.  Repeated rows get equal verdicts, and an existing
    column ``judged`` is replaced.
    """
    parts = F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    located = pages.withColumn("judged", let(parts, lambda p: p.withField("rule", matching_rule(p["host"], p["path"], rules))))
    expected = expected_of(located.select("judged.host").distinct(), reputation)
    known = expected.select(F.struct("host", "bad_share", "bad_share_low").alias("_reputation"))
    joined = located.join(known, F.col("judged.host") == F.col("_reputation.host"), "left")
    by_host = F.when(F.col("_reputation.bad_share_low") > limit, F.lit("block")).otherwise(F.lit("allow"))
    verdict = F.struct(
        "judged.host",
        "judged.path",
        F.col("judged.rule.place").alias("rule"),
        F.coalesce("judged.rule.verdict", by_host).alias("verdict"),
        "_reputation.bad_share",
        "_reputation.bad_share_low",
    )
    return joined.withColumn("judged", verdict).drop("_reputation")
