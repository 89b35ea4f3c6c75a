"""Quality rules: counts of a text, fixed limits, and outliers among texts of the same language and source.

Outliers are judged against robust estimates.  The minimum-covariance-determinant method looks for
the share of a group's texts whose statistics scatter least: starting at medians, it repeatedly
takes the mean and covariance of the texts nearest to the last estimate.  Unusual texts therefore
do not widen the region they are measured against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.expressions import let, words
from tablefit.sinks.store import TableStore

SYMBOLS = r"[#*$%&|<>]"
#: Statistics of a text's vector, with the least spread that a group is credited with.  Where no text
#: repeats itself, that of repeats lets a short one have a single phrase twice.
SPREADS = {"word_size": 0.15, "symbols": 0.3, "repeats": 0.75}
#: Squared distance that one in a thousand normal vectors exceeds (chi-square, 3 degrees of freedom).
CUTOFF = 16.27
NEAR_SHARE = 0.75
STEPS = 3


def repeated_window_words(own: Column, size: int = 8) -> Column:
    """Words inside windows of ``size`` words that the array holds twice or more, the first included."""
    hashes = F.when(F.size(own) > size, F.transform(
        F.sequence(F.lit(1), F.size(own) - size + 1), lambda i: F.xxhash64(F.slice(own, i, size)))).otherwise(
        F.expr("cast(array() as array<bigint>)"))

    def covered(h: Column) -> Column:
        ranked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda r, k, j: F.coalesce(F.get(r, j)["h"] == r[k]["h"], F.lit(False))
        places = let(ranked, lambda r: F.array_sort(F.transform(F.filter(
            F.sequence(F.lit(0), F.size(r) - 1), lambda k: same(r, k, k - 1) | same(r, k, k + 1)), lambda k: r[k]["i"])))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(p, k + 1) - x, F.lit(size)))),
            F.lit(0), lambda n, x: n + x))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_counts(text: Column) -> Column:
    """Struct of counts: words, their characters, symbols, repeated lines, words in repeated windows."""
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"),
        F.aggregate(own, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count(full, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(own).cast("long").alias("n_repeat_words")))


def _distance(center: str, spread: str) -> Column:
    """Squared Mahalanobis distance of x0, x1, x2, by the closed inverse of a 3 x 3 covariance."""
    d = [F.col(f"x{i}") - F.col(f"{center}{i}") for i in range(3)]
    s = {(i, j): F.col(f"{spread}{min(i, j)}{max(i, j)}") for i in range(3) for j in range(3)}
    minor = {(i, j): s[(i + 1) % 3, (j + 1) % 3] * s[(i + 2) % 3, (j + 2) % 3]
             - s[(i + 1) % 3, (j + 2) % 3] * s[(i + 2) % 3, (j + 1) % 3] for i in range(3) for j in range(3)}
    whole = sum((s[0, j] * minor[0, j] for j in range(3)), F.lit(0.0))
    return sum((d[i] * d[j] * minor[i, j] for i in range(3) for j in range(3)), F.lit(0.0)) / whole


def robust_distances(stats: DataFrame, groups: list[str], spreads: list[float], store: TableStore) -> DataFrame:
    """``stats`` with ``distance``: the squared robust Mahalanobis distance of x0, x1, x2 in each group.

    Every estimate is one aggregate per group with partial sums, so a group of any size is spread
    over all tasks; estimates are joined back by group.
    """
    same = lambda other: [stats[g].eqNullSafe(other[f"_{g}"]) for g in groups]
    keys = [F.col(g).alias(f"_{g}") for g in groups]
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    middle = stats.groupBy(*keys).agg(*[F.percentile_approx(f"x{i}", 0.5).alias(f"c{i}") for i in range(3)])
    estimate = middle.select("*", *[F.lit(spreads[i] ** 2 if i == j else 0.0).alias(f"s{i}{j}") for i, j in pairs])
    estimate = store.write(estimate, "estimate-0")
    for step in range(1, STEPS + 1):
        near = stats.join(estimate, same(estimate), "left").withColumn("distance", _distance("c", "s"))
        limit = near.groupBy(*[f"_{g}" for g in groups]).agg(F.percentile_approx("distance", NEAR_SHARE).alias("limit"))
        limit = store.write(limit.select(*[F.col(f"_{g}").alias(f"l_{g}") for g in groups], "limit"), f"limit-{step}")
        chosen = near.join(limit, [F.col(f"_{g}").eqNullSafe(F.col(f"l_{g}")) for g in groups]).where("distance <= limit")
        # Cutting off the far quarter shrinks a normal covariance in three dimensions by about 1.9.
        estimate = chosen.groupBy(*[f"_{g}" for g in groups]).agg(
            *[F.avg(f"x{i}").alias(f"c{i}") for i in range(3)],
            *[(1.9 * F.covar_pop(f"x{i}", f"x{j}") + (spreads[i] ** 2 if i == j else 0.0)).alias(f"s{i}{j}")
              for i, j in pairs])
        estimate = store.write(estimate, f"estimate-{step}")
    return stats.join(estimate, same(estimate), "left").withColumn("distance", _distance("c", "s")).select(
        *stats.columns, "distance")


def judge_quality(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """``id_col``, the counts of ``text_counts``, ``base_failed``, ``distance`` and ``kept`` of every row.

    A text fails the base rules with fewer than 20 words or with over 30 % of them in repeated
    windows.  Others are kept unless their squared distance from their language and source exceeds
    ``cutoff``.  Rows with a null language or source are a group of their own; null texts have no
    words.  The vector holds the logarithms of word size, symbols per 100 letters and percent of repeated words.
    """
    store = TableStore(spark)
    counted = store.write(docs.select(F.col(id_col).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                                      text_counts(F.col(text)).alias("n")).select("id", "lang", "source", "n.*"), "counts")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    share = lambda part, whole: F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    stats = counted.withColumns({
        "base_failed": failed, "x0": F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))),
        "x1": share("n_symbols", "word_chars"), "x2": share("n_repeat_words", "n_words")})
    passed = robust_distances(stats.where(~F.col("base_failed")), ["lang", "source"], list(SPREADS.values()), store)
    out = passed.unionByName(stats.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    judged = judge_quality(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.withColumn("kept", F.coalesce("kept", F.lit(False)))
