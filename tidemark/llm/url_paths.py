"""URL filter: explicit rules, then path templates learned from labelled pages.

The paths of a host form a tree of segments. Most of its branches are variable
parts (ids, titles, dates) that say nothing, so the tree is generalised from
the top down, as far as its pages are labelled. A segment becomes the wildcard
``*`` when it holds a digit or has few labelled pages. The others, however many,
are put in order of their share of bad pages. Each joins the branch before it
unless a two-proportion test tells it apart from all pages of that branch; the
more siblings there are, the clearer the difference must be. A branch is written
``a|b``; if there is only one, it is ``*`` too. What remains are directories
really better or worse than others. A template is rejected when the purity of its
labelled pages, smoothed towards its host's and that towards all pages', is low.

Pages are first counted by their digit-free template, so everything after works
on a small table, and a host with most pages is as cheap as any.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import new_folder, read_table, write_version

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and a path prefix, written
    ``host/path``."""

    place: str
    verdict: str

    @property
    def host(self) -> str:
        return self.place.partition("/")[0]

    @property
    def path(self) -> str:
        return self.place[len(self.host):]


RULES = (Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
         Rule("com/fr/", "allow"), Rule("com/de/", "block"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct ``place, verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<place:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):  # the longest is tested first
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _first_template(path: Column) -> Column:
    """The segments of a path, those with a digit as ``*``."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def telling_levels(labelled: DataFrame, min_labelled: int) -> list[int]:
    """The levels of ``labelled (host, first)`` at which a host has two or more
    segments with enough labelled pages; at no other can branches differ."""
    segments = labelled.select("host", F.posexplode("first").alias("level", "segment"))
    enough = segments.groupBy("host", "level", "segment").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_labelled)
    several = enough.groupBy("host", "level").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return sorted(r.level for r in several.select("level").distinct().collect())


def branches_of(siblings: DataFrame, z: float) -> DataFrame:
    """``host, template, segment, kept`` for ``siblings (host, template, segment,
    n, bad)``: the name of the branch that each segment belongs to.

    Siblings with the same share of bad pages count as one, so what is compared
    in one row stays small. A name shows at most ten segments.
    """
    parent = ["host", "template"]
    rated = siblings.withColumn("share", F.col("bad") / F.col("n"))
    shares = rated.groupBy(*parent, "share").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("size"))
    shares = shares.groupBy(*parent).agg(F.sort_array(F.collect_list(F.struct("share", "n", "bad"))).alias("shares"),
                                         F.sum("size").alias("size"))
    limit = z * z + 2 * F.log("size")  # as many comparisons as siblings

    def add(branch: Column, new: Column) -> Column:
        n, bad = branch["n"] + new["n"], branch["bad"] + new["bad"]
        gap = new["share"] - branch["bad"] / branch["n"]
        apart = gap * gap > limit * (bad / n) * (1 - bad / n) * (1 / branch["n"] + 1 / new["n"])
        return F.when(apart, F.struct(new["n"].alias("n"), new["bad"].alias("bad"),
                                      F.concat(branch["starts"], F.array(new["share"])).alias("starts"))).otherwise(
            F.struct(n.alias("n"), bad.alias("bad"), branch["starts"].alias("starts")))

    first = F.get("shares", F.lit(0))
    starts = F.aggregate(F.slice("shares", F.lit(2), F.size("shares")), F.struct(
        first["n"].alias("n"), first["bad"].alias("bad"), F.array(first["share"]).alias("starts")), add)["starts"]
    placed = rated.join(shares.select(*parent, starts.alias("starts")), parent).select(
        *parent, "segment", F.size("starts").alias("branches"),
        F.size(F.filter("starts", lambda start: start <= F.col("share"))).alias("branch"))
    names = placed.filter("branches > 1").groupBy(*parent, "branch").agg(F.sort_array(F.collect_list("segment")).alias("all"))
    shown = F.array_join(F.slice("all", 1, 10), "|")
    names = names.select(*parent, "branch", F.when(F.size("all") > 10, F.concat(shown, F.lit("|..."))).otherwise(shown).alias("kept"))
    return placed.join(names, [*parent, "branch"], "left").select(*parent, "segment", F.coalesce("kept", F.lit("*")).alias("kept"))


def generalised(templates: DataFrame, levels: list[int], depth: int, min_labelled: int, z: float, folder: str) -> DataFrame:
    """``templates (host, first, n, bad)`` with ``template``: ``first`` after
    wildcards and merged branches, level by level. Templates end after ``depth``
    segments or the last that is no wildcard."""
    def padded(tree: DataFrame, level: int) -> DataFrame:
        missing = F.least(F.size("first"), F.lit(level)) - F.size("template")
        return tree.withColumn("template", F.concat("template", F.array_repeat(F.lit("*"), missing)))

    tree = templates.withColumn("template", F.array().cast("array<string>"))
    for level in levels:
        tree = padded(tree, level).withColumn("segment", F.get("first", F.lit(level)))
        siblings = tree.filter(F.col("segment") != "*").groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")).filter(F.col("n") >= min_labelled)
        tree = (tree.join(branches_of(siblings, z), ["host", "template", "segment"], "left")
                    .withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                                .otherwise(F.concat("template", F.array(F.coalesce("kept", F.lit("*"))))))
                    .drop("segment", "kept"))
        tree = templates.sparkSession.read.parquet(write_version(tree, f"{folder}/levels"))
    telling = F.array_max(F.transform("template", lambda s, i: F.when(s != "*", i + 1).otherwise(0)))
    return padded(tree, depth).withColumn("template", F.slice(
        "template", F.lit(1), F.greatest(F.lit(depth), F.coalesce(telling, F.lit(0)))))


def judged_pages(pages: DataFrame, labels: DataFrame, folder: str, rules: tuple[Rule, ...] = RULES, depth: int = 4,
                 min_labelled: int = 5, z: float = 2.6, weight: float = 10.0, min_purity: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` for every row of
    ``pages (page_id, url)``.

    ``labels (page_id, bad)`` marks some pages good or bad (NULL: no label). The
    longest rule that fits decides; else the page's template is blocked when its
    purity is under ``min_purity``. Purity is the share of good pages, each
    level counting as ``weight`` pages towards the next; without any label it is
    1. A NULL URL has empty host and path. Other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    rated = labels.filter(F.col("bad").isNotNull()).groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad"))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path")).join(rated, "page_id", "left")
                   .withColumn("first", _first_template(F.col("path"))))
    parsed = spark.read.parquet(write_version(parsed, f"{folder}/parsed"))
    levels = telling_levels(parsed.filter(F.col("bad").isNotNull()), min_labelled)
    parsed = parsed.withColumn("first", F.slice("first", 1, max([depth, *(level + 1 for level in levels)])))
    counted = parsed.groupBy("host", "first").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    counted = spark.read.parquet(write_version(counted, f"{folder}/counted"))
    tree = generalised(counted, levels, depth, min_labelled, z, folder)
    tree = spark.read.parquet(write_version(tree, f"{folder}/templates"))

    def smoothed(n: str, bad: str, towards: Column) -> Column:
        return (F.col(n) - F.col(bad) + weight * towards) / (F.col(n) + weight)

    total = tree.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (total.n - total.bad) / total.n if total.n else 1.0
    hosts = tree.groupBy("host").agg(F.sum("n").alias("hn"), F.sum("bad").alias("hb"))
    hosts = hosts.select("host", smoothed("hn", "hb", F.lit(overall)).alias("host_purity"))
    purity = (tree.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).join(hosts, "host")
                  .select("host", "template", smoothed("n", "bad", F.col("host_purity")).alias("purity")))
    verdicts = tree.select("host", "first", "template").join(purity, ["host", "template"])
    verdicts = spark.read.parquet(write_version(verdicts, f"{folder}/verdicts"))
    learned = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return (parsed.join(verdicts, ["host", "first"])
                  .withColumn("matched", matched_rule(F.col("host"), F.col("path"), rules))
                  .select("page_id", "host", "path", F.col("matched.place").alias("rule"),
                          F.coalesce("matched.verdict", learned).alias("verdict"),
                          F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, bad`` from labels of documents: the last number of a page's
    path is the id of the document it shows. Toxic and poor ones are bad."""
    shown = F.regexp_extract(split_url(F.col("url"))[1], r"/([0-9]{1,18})[^0-9/]*/?$", 1)
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return (pages.select("page_id", F.when(shown != "", shown).cast("bigint").alias("doc_id"))
                 .join(labels.select("doc_id", F.coalesce(bad, F.lit(False)).alias("bad")), "doc_id")
                 .select("page_id", "bad"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every stored page by its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judged_pages(pages, page_labels(pages, read_table(spark, folder, "labels")), new_folder(spark, "urls"))
