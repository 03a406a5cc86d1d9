"""Host reputation from labelled pages, shrunk towards the registered domain and the suffix.

Rules label the pages they fit. What they say of a host's pages is one beta-binomial sample; its
prior comes from the host's registered domain, whose prior comes from the suffix, whose prior is
the whole table. A page that no rule fits is blocked when even the lower posterior bound of its
host's share of blocked pages is above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path prefix, verdict); a rule holds for the host and all of its subdomains.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Share of blocked pages above which a host is blocked, and standard deviations kept as a margin.
LIMIT = 0.5
MARGIN = 1.645

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty without ``://``."""
    has_host = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.expr("substring(url, instr(url, '://') + 3)")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.when(has_host, host).otherwise(""), F.when(has_host, path).otherwise("")


def matching_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as (``rule``, ``verdict``), or null."""
    fits = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for host, path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits, F.lit(None))


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of these groups is worth, by the method of moments.

    The spread of the groups' shares beyond binomial chance gives the correlation within a group.
    """
    total = groups.agg(F.sum("blocked").alias("b"), F.sum("pages").alias("n"), F.count_if(F.col("pages") > 0).alias("k")).first()
    if not total["n"] or total["b"] in (0, total["n"]) or total["n"] == total["k"]:
        return 1.0
    share = total["b"] / total["n"]
    gap = F.col("blocked") / F.col("pages") - share
    spread = groups.where("pages > 0").agg(F.sum(F.col("pages") * gap * gap)).first()[0]
    within = (spread / (share * (1 - share)) - total["k"]) / (total["n"] - total["k"])
    within = min(max(within, 0.001), 0.999)
    return 1 / within - 1


def host_reputation(labelled: DataFrame, margin: float = MARGIN) -> DataFrame:
    """The lower posterior bound of each host's share of blocked pages.

    ``labelled`` has ``host`` and ``blocked`` (1, 0, or null for pages without a label). Returns
    ``host, pages, share, bound``, with ``pages`` labelled ones. The registered domain is taken to
    be the last two labels of a host, and the suffix the last.
    """
    counts = [F.sum("blocked").alias("blocked"), F.sum("pages").alias("pages")]
    hosts = (
        labelled.groupBy("host")
        .agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"), F.count("blocked").alias("pages"))
        .withColumn("domain", F.substring_index("host", ".", -2))
    )
    domains = hosts.groupBy("domain").agg(*counts).withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = domains.groupBy("suffix").agg(*counts)
    everything = suffixes.agg(*counts).first()
    overall = ((everything["blocked"] or 0) + 0.5) / ((everything["pages"] or 0) + 1)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("blocked") + strength * prior) / (F.col("pages") + strength)

    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), _strength(suffixes)).alias("suffix_share"))
    domain_share = shrunk(F.col("suffix_share"), _strength(domains)).alias("domain_share")
    domains = domains.join(suffixes, "suffix").select("domain", domain_share)
    strength = _strength(hosts)
    share = F.col("share")
    return (
        hosts.join(domains, "domain")
        .withColumn("share", shrunk(F.col("domain_share"), strength))
        .withColumn("bound", share - margin * F.sqrt(share * (1 - share) / (F.col("pages") + strength + 1)))
        .select("host", "pages", "share", "bound")
    )


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, limit: float = LIMIT, margin: float = MARGIN
) -> DataFrame:
    """A verdict for the url of every row: ``page_id, host, path, rule, verdict, bound``.

    The longest fitting rule decides; else ``block`` if the host's posterior bound is over
    ``limit``, else ``allow``. Null urls and urls without ``://`` have an empty host, which is judged
    like any other. Repeated rows are judged once each.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("match", matching_rule(rules))
    blocked = (F.col("match.verdict") == "block").cast("int").alias("blocked")
    reputation = host_reputation(parsed.select("host", blocked), margin)
    by_host = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return parsed.join(reputation, "host").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "bound"
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
