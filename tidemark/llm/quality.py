"""Quality rules: word statistics of each text, and robust outliers among them.

Two base rules come first: a text needs enough words, and not too many of them
in repeated passages. The other texts are judged by how far their vector of
transformed statistics lies from the bulk of their own language and source, or
of more texts where these are too few to tell.

Bulk is described by the minimum covariance determinant (MCD): the mean and
covariance of the ``coverage`` share of vectors whose covariance has the least
determinant. It is searched as usual, from more than one start, by
concentration steps: measure all Mahalanobis distances, keep the nearest
share, estimate again. Unlike a plain mean and covariance, the result is not
moved by the junk it is meant to find.

All work is DataFrame expressions. Texts are read once and never shuffled; the
steps run on the small table of statistics and aggregate per group with partial
sums, so one source holding most rows is no burden. Group estimates are written
tables, which Spark broadcasts when they are small and joins by shuffle if not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import new_folder, read_table, write_version

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Least standard deviation of each transformed statistic: what differs by less is alike.
FLOORS = {"length": 0.3, "word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "repeats": 0.2, "lines": 0.2}
VECTOR = tuple(FLOORS)
STARTS = ("round", "square")


def word_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and, of each whole text, as bigint:

    * ``n_words``: runs of anything but ASCII white space; ``word_chars``: their characters
    * ``n_symbols``: characters of ``#*$%&|<>``; ``n_capitals``: upper-case letters
    * ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line
    * ``n_repeat_words``: words in a three-word window that occurs twice or more

    A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(*keep, text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD))
    counted = split.select(
        *keep, F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"), lines.alias("_lines"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"))
    # windows as (hash, place), sorted so that equal ones are neighbours
    firsts = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0)))
    windows = F.sort_array(F.transform(firsts, lambda h, i: F.struct(
        F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)).alias("h"), i.alias("i"))))
    counted = counted.select(*keep, *COUNTS[:3], "n_capitals", "_lines", windows.alias("_windows"))
    twins = F.filter(F.zip_with("_windows", F.slice("_windows", F.lit(2), F.greatest(F.size("_windows"), F.lit(1))),
                                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
                     lambda pair: pair.isNotNull())
    covered = F.aggregate(
        F.sort_array(F.flatten(twins)), F.struct(F.lit(-3).alias("at"), F.lit(0).alias("n")),
        lambda done, i: F.struct(i.alias("at"), (done["n"] + F.least(F.lit(3), i - done["at"])).alias("n")))["n"]
    return counted.select(
        *keep, *COUNTS[:3], (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"), "n_capitals", F.size("_lines").cast("bigint").alias("n_lines"))


def _vector() -> list[Column]:
    """The transformed statistics: logarithms of sizes, arcsine roots of shares,
    which makes their spread even."""
    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    values = (F.log1p("n_words"), F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
              share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
              share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"))
    return [v.alias(name) for v, name in zip(values, VECTOR)]


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group and start: mean ``m_i`` and the lower triangle ``l_i_j`` of the
    covariance's Cholesky factor, with ``log_det``."""
    p = range(len(VECTOR))
    table = rows.groupBy("group", "start").agg(
        *[F.avg(VECTOR[i]).alias(f"m_{i}") for i in p],
        *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"l_{i}_{j}") for i in p for j in p if j <= i])
    means = [f"m_{i}" for i in p]
    cells = {(i, j): F.col(f"l_{i}_{j}") + (FLOORS[VECTOR[i]] ** 2 if i == j else 0) for i in p for j in p if j <= i}
    table = table.select("group", "start", *means, *[c.alias(f"l_{i}_{j}") for (i, j), c in cells.items()])
    for k in p:  # one column of the factor at a time
        pivot = F.sqrt(F.greatest(F.col(f"l_{k}_{k}"), F.lit(1e-12)))

        def cell(i: int, j: int) -> Column:
            old = F.col(f"l_{i}_{j}")
            if j < k:
                return old
            if j == k:
                return pivot if i == k else old / pivot
            return old - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") / (pivot * pivot)

        table = table.select("group", "start", *means, *[cell(i, j).alias(f"l_{i}_{j}") for i, j in cells])
    return table.withColumn("log_det", sum(F.log(f"l_{i}_{i}") for i in p))


def _distance(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the squared Mahalanobis distance ``d2`` of rows that carry
    their group's estimate, by forward substitution."""
    for i, name in enumerate(VECTOR):
        left = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", left / F.col(f"l_{i}_{i}"))
    return rows.select(*keep, sum(F.col(f"z_{i}") ** 2 for i in range(len(VECTOR))).alias("d2"))


def chi_square_quantile(p: float, dimensions: int) -> float:
    """Wilson and Hilferty's approximation."""
    from statistics import NormalDist

    c = 2 / (9 * dimensions)
    return dimensions * (1 - c + NormalDist().inv_cdf(p) * math.sqrt(c)) ** 3


def robust_estimates(vectors: DataFrame, folder: str, coverage: float = 0.75, most_steps: int = 50) -> DataFrame:
    """The MCD estimate of each ``group`` of ``vectors``, a written table.

    The two starts keep the rows nearest to the medians, by a round and by a
    square distance. Each step keeps the rows nearest to the last estimate, until
    no determinant falls any more. ``scale`` makes the median squared distance that of the
    normal distribution.
    """
    spark = vectors.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_version(df, f"{folder}/estimates"))

    def nearest(rows: DataFrame) -> DataFrame:
        bounds = written(rows.groupBy("group", "start").agg(F.percentile_approx("d2", coverage).alias("bound")))
        return rows.join(bounds, ["group", "start"]).filter(F.col("d2") <= F.col("bound"))

    middle = written(vectors.groupBy("group").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{name}") for name in VECTOR]))
    far = [((F.col(n) - F.col(f"q_{n}")[1]) / (F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0] + FLOORS[n])) ** 2 for n in VECTOR]
    started = vectors.join(middle, "group").select("group", *VECTOR, F.inline(F.array(
        F.struct(F.lit(STARTS[0]).alias("start"), sum(far).alias("d2")),
        F.struct(F.lit(STARTS[1]).alias("start"), F.greatest(*far).alias("d2")))))
    estimate = written(_estimate(nearest(started)))
    for _ in range(most_steps):
        closer = written(_estimate(nearest(_distance(vectors.join(estimate, "group"), ["group", "start", *VECTOR]))))
        fallen = closer.join(estimate.select("group", "start", F.col("log_det").alias("before")), ["group", "start"]).filter(
            F.col("log_det") < F.col("before") - 1e-3)
        estimate = closer
        if fallen.isEmpty():
            break
    best = estimate.groupBy("group").agg(F.min_by("start", F.struct("log_det", "start")).alias("start"))
    estimate = written(estimate.join(best, ["group", "start"]))
    scale = (_distance(vectors.join(estimate, "group"), ["group"]).groupBy("group")
             .agg((F.percentile_approx("d2", 0.5) / chi_square_quantile(0.5, len(VECTOR))).alias("scale")))
    return written(estimate.join(scale, "group"))


def compared_groups(sizes: DataFrame, min_group: int) -> DataFrame:
    """``_lang, _source, group, member_of`` for ``sizes (_lang, _source, _size)``:
    the group whose bulk the texts are compared with, and all groups whose bulk
    they help to describe.

    The first of these with ``min_group`` texts is compared with: the source in
    its language, the language's small sources, the language, all texts. The
    last is taken at any size.
    """
    def named(*parts: str) -> Column:
        return F.to_json(F.array(*[F.col(p) for p in parts]))

    small = F.when(F.col("_size") < min_group, F.col("_size")).otherwise(0)
    languages = sizes.groupBy("_lang").agg(F.sum("_size").alias("_all"), F.sum(small).alias("_small"))
    source, rest, language = named("_lang", "_source"), F.concat(F.lit("small "), named("_lang")), named("_lang")
    placed = sizes.join(languages, "_lang").select(
        "_lang", "_source", language.alias("_language"),
        F.when(F.col("_size") >= min_group, source).when(F.col("_small") >= min_group, rest)
         .when(F.col("_all") >= min_group, language).otherwise("all").alias("group"))
    needed = placed.filter((F.col("group") == F.col("_language")) | (F.col("group") == "all")).select(
        F.col("group").alias("_needed")).distinct()
    wider = placed.select("_lang", "_source", F.explode(F.array("_language", F.lit("all"))).alias("_needed")).join(
        needed, "_needed").groupBy("_lang", "_source").agg(F.collect_list("_needed").alias("_wider"))
    return placed.join(wider, ["_lang", "_source"], "left").select(
        "_lang", "_source", "group", F.array_union(F.array("group"), F.coalesce("_wider", F.array())).alias("member_of"))


def judged(docs: DataFrame, folder: str, min_words: int = 50, max_repeat_percent: int = 50, min_group: int = 100,
           tail: float = 1e-6, id_col: str = "doc_id", text_col: str = "text",
           group_cols: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``<id_col>``, the five counts of :func:`word_statistics`, ``base_failed``,
    ``distance`` and ``kept`` for every row of ``docs``.

    A text fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them repeated. Of the others, those are not kept
    whose squared distance a normal vector would pass with probability ``tail``.
    Distances are from the bulk of the text's language and source (NULL is a
    value of its own), or of a wider group where these have fewer than
    ``min_group`` such texts (:func:`compared_groups`). A NULL text counts as
    empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    lang, source = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in group_cols)
    named = docs.select(F.col(id_col).alias("_id"), lang.alias("_lang"), source.alias("_source"),
                        F.col(text_col).alias("_text_in"))
    stats = word_statistics(named, ["_id", "_lang", "_source"], "_text_in")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = spark.read.parquet(write_version(stats.withColumn("base_failed", failed), f"{folder}/statistics"))

    sizes = stats.filter(~F.col("base_failed")).groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_size"))
    sizes = spark.read.parquet(write_version(sizes, f"{folder}/sizes"))
    groups = spark.read.parquet(write_version(compared_groups(sizes, min_group), f"{folder}/groups"))
    vectors = stats.join(groups, ["_lang", "_source"], "left").select("*", *_vector())
    members = vectors.filter(~F.col("base_failed")).select(F.explode("member_of").alias("group"), *VECTOR)
    estimates = robust_estimates(members, folder)

    kept_columns = ["_id", *COUNTS, "base_failed", "scale"]
    distance = F.when(~F.col("base_failed"), F.col("d2") / F.greatest(F.col("scale"), F.lit(1.0)))
    far = F.coalesce(distance > chi_square_quantile(1 - tail, len(VECTOR)), F.lit(False))
    return (_distance(vectors.join(estimates, "group", "left"), kept_columns)
            .select(F.col("_id").alias(id_col), *COUNTS, "base_failed", distance.alias("distance"),
                    (~F.col("base_failed") & ~far).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the verdict of the quality rules for every stored
    document."""
    return judged(read_table(spark, folder, "documents"), new_folder(spark, "quality"))
