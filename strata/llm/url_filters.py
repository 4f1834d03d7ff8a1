"""URL filters: fixed rules first, then path templates judged by the purity of their labelled urls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower
from strata.catalog import read_table
from strata.sources.sinks import materialize

# Verdicts for a host with all its subdomains and a path prefix.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

VARIABLE = 8  # distinct segments from which a position may count as variable
MAX_BLOCKED = 0.5
UNKNOWN = 0.5  # blocked share of a template without labels: nothing speaks against it
PRIOR_WEIGHT = 10.0  # labelled urls that UNKNOWN counts for


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty for a NULL url or one without ``://``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract(url_col, pattern, 1), F.lit(""))

    return pages.withColumns({"host": ascii_lower(part("://([^/?#]*)")), "path": part("://[^/?#]*([^?#]*)")})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits host and path, or NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, _, path = rule.partition("/")
        found.append(F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                            & F.col("path").startswith(f"/{path}"), F.lit(rule)))
    return F.coalesce(*found)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every url: id, host, path, rule, template, purity, verdict.

    The rules decide the urls they fit, which also serve as labels. For the
    rest, each host gets a tree of path templates: a position with many
    distinct segments becomes ``*``, except where a rule spells it out; labelled
    sibling templates whose blocked shares do not differ by more than chance are
    merged; and a template is rejected when its smoothed share of blocked labels
    exceeds one half. A template without labels takes nothing from its
    neighbours: a rule for one path says nothing about the others.
    Every url gets a verdict, NULL and malformed ones included; repeated rows
    get equal ones and an empty table gives an empty result.
    """
    seen = with_host_and_path(pages.select(F.col(id_col), F.col(url_col).alias("__url")), "__url").drop("__url")
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    # Leading segments that the rule itself names.
    named = F.coalesce(*[F.when(F.col("rule") == r, F.lit(len([s for s in r.split("/")[1:] if s]))) for r in rules], F.lit(0))
    rows = materialize(seen.withColumn("rule", matching_rule(rules)).withColumn("label", verdicts)
                       .withColumn("parts", parts).withColumn("named", named), "urls")

    # Positions whose segments vary, per host. Counting (host, position, segment)
    # first spreads a very large host over all tasks.
    segments = rows.select("host", F.posexplode("parts").alias("at", "segment"))
    distinct = segments.groupBy("host", "at", "segment").agg(F.count(F.lit(1)).alias("n"))
    varies = distinct.groupBy("host", "at").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("n"))
    variable = materialize(varies.filter((F.col("kinds") >= VARIABLE) & (F.col("kinds") * 5 >= F.col("n")))
                           .groupBy("host").agg(F.sort_array(F.collect_set("at")).alias("variable")), "variable-segments")
    spelled = F.transform("parts", lambda s, i: F.when(
        (i >= F.col("named")) & F.coalesce(F.array_contains("variable", i), F.lit(False)), F.lit("*")).otherwise(s))
    template = F.concat(F.lit("/"), F.concat_ws("/", spelled))
    placed = materialize(rows.join(variable, "host", "left").withColumn("template", template)
                         .drop("parts", "variable", "named"), "url-templates")

    def smoothed(blocked: str, labelled: str) -> Column:
        return (F.col(blocked) + PRIOR_WEIGHT * UNKNOWN) / (F.col(labelled) + PRIOR_WEIGHT)

    def siblings(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("host", "parent").agg(F.sum("labelled").alias(f"{name}_labelled"), F.sum("blocked").alias(f"{name}_blocked"))

    branches = materialize(placed.filter("label IS NOT NULL").groupBy("host", "template").agg(
        F.count("label").alias("labelled"), F.count(F.when(F.col("label") == "block", 1)).alias("blocked"))
        .withColumn("parent", F.regexp_replace("template", "/[^/]*$", "")), "labelled-templates")
    own, shared = smoothed("blocked", "labelled"), smoothed("all_blocked", "all_labelled")
    chance = 2 * F.sqrt(shared * (1 - shared) / (F.col("labelled") + 1))
    compared = branches.join(siblings(branches, "all"), ["host", "parent"]).withColumn("alike", F.abs(own - shared) <= chance)
    merged = compared.join(siblings(compared.filter("alike"), "alike"), ["host", "parent"], "left")
    purity = materialize(merged.select("host", "template", F.when(F.col("alike"), smoothed("alike_blocked", "alike_labelled"))
                                       .otherwise(own).alias("purity")), "template-purity")
    judged = placed.join(purity, ["host", "template"], "left").withColumn("purity", F.coalesce("purity", F.lit(UNKNOWN)))
    by_template = F.when(F.col("purity") > MAX_BLOCKED, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(id_col, "host", "path", "rule", F.coalesce("label", by_template).alias("verdict"), "template", "purity")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page's url."""
    return judge_urls(read_table(spark, tables_dir, "pages"), RULES)
