"""Judges web pages by address rules and, where none fits, by the company their host keeps.

Links between pages give a graph of hosts. Trust starts at hosts with pages that the rules allow and
follows links; distrust starts at hosts with blocked pages and runs against them, as who links to bad hosts
is suspect. Hosts that are only linked to take part as well, known by the addresses that links give.
Both are personalised PageRank, computed in Spark over host edges, and each host is judged
by the balance of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.llm.tables import settle

#: Host with all its subdomains, beginning of the path, verdict. The longest rule that fits wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: An absolute link in a page's HTML, with the host and the path it leads to.
LINK = r"""(?i)\bhref\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s<>]{1,255})([^?#"'\s<>]*+)"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-case host and path of a column of addresses; both empty without ``://``."""
    rest = F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")
    absolute = F.coalesce(F.instr(F.col(url), "://") > 0, F.lit(False))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return (F.when(absolute, host).otherwise(""),
            F.when(absolute, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise(""))


def rule_for(rules, host: Column, path: Column) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null."""
    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)

    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for h, p, v in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


def propagate(hosts: DataFrame, links: DataFrame, damping: float = 0.85, steps: int = 30,
              tolerance: float = 1e-6) -> DataFrame:
    """``host, trust, distrust``: pages' worth of each that reaches a host.

    ``hosts`` has a row per host with its number of ``pages`` and how many are ``allowed`` and ``blocked``;
    ``links`` has ``source, target, pages``, the number of pages that link. A host also links to itself
    with all its pages, so no trust is lost at hosts without links. Stops after ``steps`` rounds, or
    when a round moves less than ``tolerance`` of all there is.
    """
    every = links.where("source <> target").join(hosts.select(F.col("host").alias("target")), "target", "left_semi") \
        .select("source", "target", "pages").union(hosts.select("host", "host", "pages"))
    arcs = every.select(F.col("source").alias("host"), F.col("target").alias("to"), F.lit("trust").alias("kind"), "pages") \
        .union(every.select("target", "source", F.lit("distrust"), "pages"))
    totals = arcs.groupBy("host", "kind").agg(F.sum("pages").alias("total"))
    arcs = settle(arcs.join(totals, ["host", "kind"])
                  .select("host", "to", "kind", (F.col("pages") / F.col("total")).alias("share")))
    seeds = settle(hosts.select("host", F.expr("stack(2, 'trust', allowed, 'distrust', blocked) as (kind, seed)"))
                   .withColumn("seed", F.col("seed").cast("double")))
    state = seeds.withColumn("mass", F.col("seed"))
    together = 5
    for _ in range(0, steps, together):
        before = state
        for _ in range(together):
            passed = state.join(arcs, ["host", "kind"]) \
                .groupBy("to", "kind").agg(F.sum(F.col("mass") * F.col("share")).alias("passed"))
            state = seeds.join(passed.withColumnRenamed("to", "host"), ["host", "kind"], "left") \
                .select("host", "kind", "seed", ((1 - damping) * F.col("seed")
                                                 + damping * F.coalesce("passed", F.lit(0.0))).alias("mass"))
        state = settle(state)
        moved = state.join(before.select("host", "kind", F.col("mass").alias("old")), ["host", "kind"]) \
            .agg(F.sum(F.abs(F.col("mass") - F.col("old"))), F.sum("mass")).first()
        if (moved[0] or 0) <= tolerance * (moved[1] or 0):
            break
    return state.groupBy("host").agg(F.sum(F.when(F.col("kind") == "trust", F.col("mass"))).alias("trust"),
                                     F.sum(F.when(F.col("kind") == "distrust", F.col("mass"))).alias("distrust"))


def _linked_hosts(rows: DataFrame, rules) -> DataFrame:
    """``host, pages, allowed, blocked`` of all link targets, counted over the distinct addresses linked to."""
    def found(group: int) -> Column:
        return F.regexp_extract_all("html", F.lit(LINK), F.lit(group))

    addresses = F.array_distinct(F.zip_with(found(1), found(2), lambda host, path: F.struct(
        F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))))
    verdict = rule_for(rules, F.col("host"), F.col("path"))["verdict"]
    return rows.select(F.inline(addresses)).distinct().withColumn("verdict", verdict) \
        .groupBy("host").agg(*_counts(F.col("verdict")))


def _counts(verdict: Column) -> list[Column]:
    return [F.count("*").alias("pages"), F.count_if(verdict == "allow").alias("allowed"),
            F.count_if(verdict == "block").alias("blocked")]


def judge(pages: DataFrame, rules=RULES, limit: float = 0.5, id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html") -> DataFrame:
    """``id, host, path, rule, verdict, trust, distrust`` for each page.

    The longest rule that fits decides. Else a page is blocked if its host's distrust exceeds its trust by
    ``limit`` for each of the host's pages. The rules also judge links to hosts without pages here, which so
    pass on trust and distrust. Addresses that are null or have no ``://`` have an empty host,
    which no rule fits and no link reaches; such pages are allowed.
    """
    host, path = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")) \
        .select("id", "html", host.alias("host"), path.alias("path")) \
        .withColumn("found", rule_for(rules, F.col("host"), F.col("path")))
    own = rows.where("host <> ''").groupBy("host").agg(*_counts(F.col("found.verdict")))
    others = _linked_hosts(rows.where("host <> ''"), rules).join(own.select("host"), "host", "left_anti")
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)),
                                           lambda h: F.translate(h, UPPER, LOWER)))
    links = rows.where("host <> ''").select(F.col("host").alias("source"), F.explode(targets).alias("target")) \
        .groupBy("source", "target").agg(F.count("*").alias("pages"))
    hosts = settle(own.union(others))
    judged = propagate(hosts, links).join(hosts.select("host", "pages"), "host") \
        .select("host", "trust", "distrust",
                (F.col("distrust") - F.col("trust") >= limit * F.col("pages")).alias("bad"))
    return rows.drop("html").join(judged, "host", "left") \
        .select(F.col("id").alias(id_col), "host", "path", "found.rule",
                F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
                "trust", "distrust")
