"""Filter web addresses by rules and, where none fits, by the reputation of their host.

A host's reputation is the share of its pages that turned out bad. Few pages say
little, so each host's count is shrunk towards its registered domain, the domain's
towards its suffix, and the suffix's towards the share of all pages. How strongly is
estimated from the data, as usual in empirical Bayes: the more the members of a level
differ by more than chance, the less they are shrunk. A host is blocked if its share
of bad pages lies above a limit with near certainty, not merely on average.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.session import stored

#: Suffixes of two parts under which anyone can register a domain.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "co.za", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr")
#: A host is blocked if more than this share of its pages is bad ...
LIMIT = 0.5
#: ... by this many standard deviations of what is known about the share.
DEVIATIONS = 1.645
_ADDRESS = r"^[0-9]+(\.[0-9]+){3}(:[0-9]*)?$"
#: Bounds of the number of pages that a level above counts for.
WEAKEST, STRONGEST = 1.0, 1000.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column, two_part_suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> Column:
    """The part of a host that its owner registered: one label more than the suffix. An IPv4 address stands for itself."""
    two = F.substring_index(host, ".", -2)
    domain = F.when(two.isin(*two_part_suffixes), F.substring_index(host, ".", -3)).otherwise(two)
    return F.when(host.rlike(_ADDRESS), host).otherwise(domain)


def suffix_of(domain: Column) -> Column:
    """What follows the first label of a registered domain; empty for an IPv4 address or a single label."""
    return F.when(domain.rlike(_ADDRESS), "").otherwise(F.regexp_extract(domain, r"(?s)^[^.]*\.(.*)$", 1))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest fitting rule ``(verdict, host, path)``, null if none fits.

    A rule fits its host and all subdomains, where the path begins with the rule's. Of equally long ones, the first counts.
    """
    fit = None
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fit = F.when(fits, found) if fit is None else fit.when(fits, found)
    return F.lit(None).cast("struct<rule:string,verdict:string>") if fit is None else fit


def _shrunk(members: DataFrame) -> DataFrame:
    """``members`` (pages, bad, above) with the beta distribution of each one's share: ``weight``, ``share``.

    ``above`` is the share of the level above and counts for as many pages as the members'
    counts tell, by the method of moments: beyond the binomial spread around ``above``
    lies what the members' shares differ by.
    """
    n, p = F.col("pages"), F.col("above")
    chance, spread, pairs = members.agg(F.sum(n * p * (1 - p)), F.sum((F.col("bad") - n * p) ** 2), F.sum(n * (n - 1) * p * (1 - p))).first()
    # Shares that spread by variance p (1 - p) / (strength + 1) add (n - 1) / (strength + 1) times the chance to a member's spread.
    strength = pairs / (spread - chance) - 1 if spread and spread > chance else STRONGEST
    strength = min(STRONGEST, max(WEAKEST, strength))
    return members.withColumn("weight", n + strength).withColumn("share", (strength * p + F.col("bad")) / F.col("weight"))


def host_reputation(outcomes: DataFrame, two_part_suffixes: Sequence[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """``(host, pages, bad, share, deviation)`` for every host of ``outcomes`` (host, bad).

    ``bad`` is 1 or 0 for a page whose outcome is known, else null. ``share`` is the
    expected share of bad pages of the host, ``deviation`` the standard deviation of what
    is known about it. Rows without a host are left out. If no outcome is known, the share is 0.5.
    """
    counts = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    hosts = stored(
        outcomes.where("host IS NOT NULL").groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host"), two_part_suffixes)), "hosts")
    domains = stored(hosts.groupBy("domain").agg(*counts).withColumn("suffix", suffix_of(F.col("domain"))), "domains")
    suffixes = domains.groupBy("suffix").agg(*counts)

    bad, pages = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    level = _shrunk(suffixes.withColumn("above", F.lit((bad + 0.5) / (pages + 1)))).select("suffix", F.col("share").alias("above"))
    level = _shrunk(domains.join(level, "suffix")).select("domain", F.col("share").alias("above"))
    share = F.col("share")
    return _shrunk(hosts.join(level, "domain")).select("host", "pages", "bad", "share", F.sqrt(share * (1 - share) / (F.col("weight") + 1)).alias("deviation"))


def judged_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], limit: float = LIMIT, deviations: float = DEVIATIONS,
    two_part_suffixes: Sequence[str] = TWO_PART_SUFFIXES, id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for each page.

    The longest fitting rule ``(verdict, host, path)`` decides, where ``verdict`` is ``allow`` or
    ``block``. The pages that rules decide are also the known outcomes from which the
    hosts' reputation is learned: it judges the pages that no rule fits. Null urls and
    urls without ``://`` have an empty host and path and are judged like any other host.
    Repeated rows are judged alike, and count as often as they occur.
    """
    host, path = F.col("host"), F.col("path")
    judged = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")).withColumn("fit", fitting_rule(host, path, rules))
    known = judged.select("host", (F.col("fit.verdict") == "block").cast("int").alias("bad"))
    blocked = host_reputation(known, two_part_suffixes).where(F.col("share") - deviations * F.col("deviation") > limit)
    return judged.join(blocked.select("host", F.lit("block").alias("by_host")), "host", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "by_host", F.lit("allow")).alias("verdict"))
