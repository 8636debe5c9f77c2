"""Judge urls by rules for hosts and paths, and by the reputation of their hosts.

A host's rate of bad pages is estimated by empirical Bayes.  Few labelled
pages say little about a host, so its rate is drawn towards that of its
registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all pages.  Each level is a beta-binomial model whose prior
has the parent's rate as its mean, and a strength estimated from how far the
groups of that level differ.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common suffixes of two parts, below which domains are registered.
TWO_PART_SUFFIXES = (
    "co.uk org.uk ac.uk gov.uk me.uk com.au net.au org.au edu.au gov.au co.nz org.nz co.jp ne.jp or.jp ac.jp go.jp co.kr "
    "or.kr co.in org.in co.za org.za co.il org.il co.id com.br org.br gov.br com.ar com.mx com.co com.pe org.pe gob.pe "
    "edu.pe com.ve com.ec com.uy com.tr com.cn org.cn gov.cn com.hk com.tw com.sg com.my com.ph com.vn com.ua com.pl").split()
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark, number sign or the end; else empty."""
    part = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(part, UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _strength(groups: DataFrame) -> Column:
    """Prior observations of a level, by the method of moments over its groups (n, bad, mean)."""
    spread = F.col("mean") * (1 - F.col("mean"))
    off = F.sum(F.pow(F.col("bad") / F.col("n") - F.col("mean"), 2) * F.col("n"))
    alike = (off - F.sum(spread)) / F.nullif(F.sum(spread * (F.col("n") - 1)), F.lit(0.0))
    return 1 / F.greatest(F.least(F.coalesce(alike, F.lit(0.0)), F.lit(0.5)), F.lit(0.001)) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Beta posterior of the rate of bad pages, per group of hosts.

    ``outcomes`` has host and bad (boolean), a row per labelled page; rows with
    a null in either are left out.  Returns level (host, domain, suffix or
    all), name, and the posterior's two parameters ``bad`` and ``good``.
    """
    labels = F.split("host", r"\.")
    parts = F.when(F.substring_index("host", ".", -2).isin(TWO_PART_SUFFIXES), 3).otherwise(2)
    pages = (outcomes.where("host is not null and bad is not null")
             .groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
             .withColumn("domain", F.array_join(F.slice(labels, -F.least(F.size(labels), parts), 3), "."))
             .withColumn("suffix", F.element_at(labels, -1)).withColumn("all", F.lit("")))
    # One page of each kind stands for what is known without any.
    top = pages.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    above = top.select(F.lit("").alias("name"), (F.col("bad") + 1.0).alias("bad"),
                       (F.col("n") - F.col("bad") + 1.0).alias("good"))
    result = above.select(F.lit("all").alias("level"), "*")
    for level, parent in (("suffix", "all"), ("domain", "suffix"), ("host", "domain")):
        means = above.select(F.col("name").alias(parent), (F.col("bad") / (F.col("bad") + F.col("good"))).alias("mean"))
        groups = (pages.groupBy(level, parent).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                  .join(means, parent))
        # One row: the strength of this level's prior.
        strength = F.broadcast(groups.agg(_strength(groups).alias("strength")))
        above = groups.join(strength).select(
            F.col(level).alias("name"), (F.col("bad") + F.col("strength") * F.col("mean")).alias("bad"),
            (F.col("n") - F.col("bad") + F.col("strength") * (1 - F.col("mean"))).alias("good"))
        result = result.unionByName(above.select(F.lit(level).alias("level"), "*"))
    return result


def judge_urls(urls: DataFrame, rules: DataFrame, outcomes: DataFrame, worst_rate: float = 0.5,
               deviations: float = 1.645) -> DataFrame:
    """Each distinct url of ``urls`` with host, path, rule, verdict and bad_rate.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host
    and all subdomains when the url's path starts with the rule's; of several
    the longest wins, and ``rule`` names it.  Where none fits, ``rule`` is null
    and a url is blocked when its host's rate of bad pages is above
    ``worst_rate`` with some certainty: the posterior mean less ``deviations``
    standard deviations.  A host without labelled pages has the posterior of
    its domain, suffix or of all pages.  A null url, or one without ``://``, has an
    empty host and path.
    """
    pages = urls.select("url").distinct().withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, 1 << 20), "."))
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.explode(names).alias("name"))
    fitting = parents.join(rules.select(F.col("host").alias("name"), F.col("path").alias("start"),
                                        F.col("verdict").alias("ruling")), "name")
    fitting = fitting.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("name") + F.length("start")).alias("size"),
        F.concat("name", "start").alias("rule"), "start", "ruling")).alias("rules"))

    known = host_reputation(outcomes)
    depth = F.when(F.col("level") == "host", 3).when(F.col("level") == "domain", 2).when(F.col("level") == "suffix", 1)
    own = (F.col("level") != "host") | (F.col("name") == F.col("host"))
    rates = (hosts.select("host", F.explode(F.array_union(names, F.array(F.lit("")))).alias("name"))
             .join(known, "name").where(own)
             .groupBy("host").agg(F.max_by(F.struct("bad", "good"), F.coalesce(depth, F.lit(0))).alias("posterior")))
    bad, good = F.col("posterior.bad"), F.col("posterior.good")
    mean = bad / (bad + good)
    bound = mean - deviations * F.sqrt(mean * (1 - mean) / (bad + good + 1))
    best = F.array_max(F.filter("rules", lambda r: F.startswith("path", r["start"])))
    return (pages.join(fitting, "host", "left").join(rates, "host", "left").withColumn("best", best)
            .select("url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.ruling", F.when(bound > worst_rate, "block").otherwise("allow")).alias("verdict"),
                    mean.alias("bad_rate")))
