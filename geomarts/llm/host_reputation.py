"""Allow or block urls by rules and, where none fits, by the reputation of their host.

Reputation is the share of good pages, judged from labelled outcomes by empirical
Bayes. Outcomes are counted per host, registered domain and suffix. Each level is
the prior of the one below: a host with few labels leans on its domain, a domain on
its suffix. How much it leans follows from how far the shares of one level differ,
a beta-binomial fit by moments. A host is blocked when even the upper bound of its
posterior is below the share that is asked for.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

#: Endings of two labels under which domains are registered, besides all single labels.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.kr", "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.tr"]
#: Largest host table, in rows, that is sent to every task instead of joined.
BROADCAST_HOSTS = 200_000
#: Least and greatest number of outcomes that a prior counts as.
STRENGTH = (2.0, 1000.0)


def address(url: Column) -> tuple[Column, Column]:
    """Host and path of a url: what follows `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; then up to `?`, `#` or the end."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, such as `example.org/news/`; null if none does.

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def registered(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; an address in numbers is its own domain."""
    labels = F.split(host, r"\.")
    count = F.size(labels)
    taken = F.when(F.concat_ws(".", F.slice(labels, F.greatest(count - 1, F.lit(1)), 2)).isin(TWO_LABEL_SUFFIXES), 2).otherwise(1)
    last = lambda n: F.concat_ws(".", F.slice(labels, F.greatest(count - n + 1, F.lit(1)), n))
    numeric = F.regexp_like(host, F.lit(r"^[0-9.:\[\]]+$"))
    return F.when(numeric, host).otherwise(last(taken + 1)), F.when(numeric, F.lit("")).otherwise(last(taken))


def _strength(children: DataFrame, share: str) -> float:
    """Outcomes that a parent's share counts as, from how its children (n, good) differ from it beyond chance."""
    p = F.col("good") / F.col("n")
    chance = F.col(share) * (1 - F.col(share))
    row = (
        children.where((F.col("n") > 0) & (chance > 0))
        .agg(F.sum(F.col("n") * (p - F.col(share)) ** 2 / chance).alias("spread"), F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"))
        .first()
    )
    if not row["k"] or row["n"] <= row["k"]:
        return STRENGTH[1]
    excess = (row["spread"] - row["k"]) / (row["n"] - row["k"])
    return min(max(1 / excess - 1, STRENGTH[0]), STRENGTH[1]) if excess > 0 else STRENGTH[1]


def reputations(outcomes: DataFrame, width: float = 1.64) -> DataFrame:
    """host, n, good, mean, low and high of the share of good pages; outcomes: host and good (1, 0 or null if not labelled).

    width: standard deviations from the mean to either bound.
    """
    domain, suffix = registered(F.col("host"))
    hosts = (
        outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", domain).withColumn("suffix", suffix).checkpoint()
    )
    add = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5

    def shrink(children: DataFrame, parent: str) -> DataFrame:
        weight = _strength(children, parent)
        return children.withColumn("weight", F.lit(weight)).withColumn("share", (F.col(parent) * weight + F.col("good")) / (weight + F.col("n")))

    suffixes = shrink(add(hosts, "suffix").withColumn("prior", F.lit(overall)), "prior").select("suffix", F.col("share").alias("prior"))
    domains = shrink(add(hosts, "domain", "suffix").join(suffixes, "suffix"), "prior").select("domain", "suffix", F.col("share").alias("prior"))
    judged = shrink(hosts.join(domains, ["domain", "suffix"]), "prior")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + F.col("n") + 1))
    return judged.select(
        "host", "n", "good", F.col("share").alias("mean"),
        F.greatest(F.col("share") - width * deviation, F.lit(0.0)).alias("low"), F.least(F.col("share") + width * deviation, F.lit(1.0)).alias("high"),
    )


def judge_urls(pages: DataFrame, key: str, url: str, outcomes: DataFrame | None, good: str, rules: dict[str, str], least_good: float = 0.5) -> DataFrame:
    """host, path, rule, verdict (allow or block) and reputation bounds of every page, by its key.

    outcomes: key and a column `good` of 1 and 0; other values don't count, and
    repeated keys count once, as good if any is. Without outcomes, the pages that a
    rule decides are the labelled ones, each row once: a host whose pages are mostly
    blocked by rules loses its other pages too. rules: verdicts by rule. Null urls
    and those without `://` have an empty host and path and share a reputation.
    Other columns are not carried.
    """
    host, path = address(F.col(url))
    named = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path")).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == name, F.lit(what)) for name, what in rules.items()), F.lit(None).cast("string"))
    if outcomes is None:
        labelled = named.select("host", (ruled == "allow").cast("long").alias("good"))
    else:
        known_good = outcomes.where(F.col(good).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(F.max(F.col(good).cast("long")).alias("good"))
        labelled = named.join(known_good, "key", "left").select("host", "good")
    known = reputations(labelled).checkpoint()
    known = F.broadcast(known) if known.count() <= BROADCAST_HOSTS else known
    verdict = F.coalesce(ruled, F.when(F.col("high") < least_good, F.lit("block")).otherwise("allow"))
    return named.join(known, "host", "left").select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "mean", "low", "high")
