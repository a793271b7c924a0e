"""Quality rules: statistics of each text, then outliers of its language and source.

The scatter of clean documents is estimated by minimum covariance determinant:
from several starts, each step keeps the half of a group's documents that lie
nearest and estimates centre and covariance from them again, until the
determinant stops falling.  The start that ends with the smallest one counts, so
junk hides only where it is the larger half.  The documents near that half give
the final estimate.  Documents far off by Mahalanobis distance are
rejected.  Groups too small for an estimate are judged by that of their language,
or of all documents.  Everything is DataFrame expressions; a group is only ever aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.blocks import stored

MIN_WORDS = 50
KEEP_SHARE = 0.5
#: Makes the covariance of the nearest half that of all, if the five features are normal.
CONSISTENCY = 1.9122
#: Squared distance that one in forty exceeds, and the same factor for the rest.
NEAR, NEAR_CONSISTENCY = 12.8325, 1.0555
#: A fall of the determinant's logarithm that is worth another step.
LEAST_FALL = 0.01
MIN_GROUP = 50
#: Least standard deviation of each feature: closer documents count as alike.
FLOORS = {"log_words": 0.5, "word_length": 0.3, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.1}
#: Squared distance that one in a million documents exceeds if the five features are normal.
LIMIT = 35.9
WORD_GAP = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word and repetition counts of each whole text; null texts count as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words
    in three-word windows that the text has twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    h = F.col("_hashes")
    windows = F.when(F.size(h) >= 3, F.transform(
        F.slice(h, 1, F.size(h) - 2), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    out = out.withColumns({
        "n_words": F.size(h).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(text, WORD_GAP, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "_lines": lines, "_windows": windows})
    w = F.col("_windows")
    out = out.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_sorted": F.when(F.size(F.array_distinct(w)) < F.size(w), F.sort_array(
            F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))})
    s = F.col("_sorted")

    def twice(x: Column, i: Column) -> Column:
        """Where a window starts that equals a neighbour in sorted order, else null."""
        before, after = F.get(s, i - 1)["hash"], F.get(s, i + 1)["hash"]
        return F.when((F.coalesce(before == x["hash"], F.lit(False))) | F.coalesce(after == x["hash"], F.lit(False)), x["at"])

    out = out.withColumn("_starts", F.sort_array(F.array_compact(F.transform(s, twice))))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(a["end"], at)).alias("n"), (at + 3).alias("end")))
    return (out.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long"))
            .drop("_hashes", "_lines", "_windows", "_sorted", "_starts"))


def features() -> dict[str, Column]:
    """The statistics, transformed so that clean documents scatter about evenly."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"log_words": F.log(n), "word_length": F.col("word_chars") / n, "symbols": F.sqrt(F.col("n_symbols") / n),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / n), "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def _factors(fit: DataFrame, names: list[str]) -> DataFrame:
    """Centres with the Cholesky factors of their covariance ``cov_*`` and its ``log_det``."""
    for i, a in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"cov_{names[j]}_{a}")
            for k in range(j):
                rest = rest - F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}")
            fit = fit.withColumn(f"factor_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j
                                 else rest / F.col(f"factor_{j}_{j}"))
    fit = fit.withColumn("log_det", sum((2 * F.log(f"factor_{i}_{i}") for i in range(1, len(names))), 2 * F.log("factor_0_0")))
    return stored(fit.drop(*[x for x in fit.columns if x.startswith("cov_")]), "scatter")


def _measured(rows: DataFrame, fit: DataFrame, names: list[str], how: str = "left") -> DataFrame:
    """``rows`` with the squared Mahalanobis ``distance`` from their group's centres, null without one."""
    rows = rows.join(fit, "stratum", how)
    for i, a in enumerate(names):
        gap = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            gap = gap - F.col(f"factor_{i}_{k}") * F.col(f"solved_{k}")
        rows = rows.withColumn(f"solved_{i}", gap / F.col(f"factor_{i}_{i}"))
    return rows.withColumn("distance", sum((F.col(f"solved_{i}") ** 2 for i in range(1, len(names))), F.col("solved_0") ** 2))


def _scatter(rows: DataFrame, names: list[str], factor: float = CONSISTENCY) -> DataFrame:
    """Centre and covariance of each group and start, no feature narrower than its floor."""
    pairs = [(a, b) for j, b in enumerate(names) for a in names[: j + 1]]
    return rows.groupBy("stratum", "start").agg(
        F.first("log_det").alias("log_det_before"), *[F.avg(a).alias(f"mean_{a}") for a in names],
        *[F.greatest(factor * F.var_pop(a), F.lit(FLOORS[a] ** 2)).alias(f"cov_{a}_{b}") if a == b
          else (factor * F.covar_pop(a, b)).alias(f"cov_{a}_{b}") for a, b in pairs])


def _starts(sound: DataFrame, names: list[str]) -> DataFrame:
    """Four first guesses for each group, feature by feature: around the median, in the narrowest
    half, and around the lower and the upper quartile, where clean documents are if junk lies on one side."""
    points = sound.groupBy("stratum").agg(*[
        F.percentile_approx(a, [i / 20 for i in range(21)]).alias(a) for a in names])

    def guesses(a: str) -> list[tuple[Column, Column]]:
        q = F.col(a)
        half = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(10)), lambda i: F.struct(
            (F.get(q, i + 10) - F.get(q, i)).alias("width"), F.get(q, i + 5).alias("centre"))))
        return [(q[10], (q[15] - q[5]) / 1.349), (half["centre"], half["width"] / 1.349),
                (q[5], (q[10] - q[5]) / 0.6745), (q[15], (q[15] - q[10]) / 0.6745)]

    told = {a: guesses(a) for a in names}
    starts = F.array(*[F.struct(
        F.lit(k).alias("start"), *[told[a][k][0].alias(f"mean_{a}") for a in names],
        *[(F.greatest(told[b][k][1], F.lit(FLOORS[b])) ** 2 if a == b else F.lit(0.0)).alias(f"cov_{a}_{b}")
          for j, b in enumerate(names) for a in names[: j + 1]]) for k in range(4)])
    return points.select("stratum", F.inline(starts))


def _clean_scatter(sound: DataFrame, names: list[str]) -> DataFrame:
    """Each group's centre and scatter, from all documents near the half with the smallest determinant
    that any start leads to."""
    moving, ended, first = _factors(_starts(sound, names), names), [], True
    while first or not moving.isEmpty():
        near = _measured(sound, moving, names, "inner").select("stratum", "start", *names, "distance", "log_det")
        edge = near.groupBy("stratum", "start").agg(F.percentile_approx("distance", KEEP_SHARE, 1000).alias("edge"))
        fit = _factors(_scatter(near.join(edge, ["stratum", "start"]).where("distance <= edge"), names), names)
        # A first guess is no scatter of documents: its determinant says nothing yet.
        falls = F.lit(first) | (F.col("log_det_before") - F.col("log_det") > LEAST_FALL)
        ended.append(fit.where(~falls))
        moving, first = fit.where(falls).drop("log_det_before"), False
    fits = reduce(DataFrame.unionAll, ended)
    best = F.min_by(F.struct(*[x for x in fits.columns if x.startswith(("mean_", "factor_"))]), F.struct("log_det", "start"))
    half = stored(fits.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.*"), "scatter")
    near = _measured(sound, half, names, "inner").where(F.col("distance") <= NEAR)
    fit = _scatter(near.withColumns({"start": F.lit(0), "log_det": F.lit(0.0)}), names, NEAR_CONSISTENCY)
    return _factors(fit, names).drop("start", "log_det", "log_det_before")


def _strata(rows: DataFrame) -> DataFrame:
    """The ``stratum`` that judges each ``own`` one: the first of itself, its ``wider`` one and all
    documents with :data:`MIN_GROUP` sound documents, or null."""
    own = rows.groupBy("own", "wider", "widest").agg(F.count_if(~F.col("base_failed")).alias("n"))
    wider = own.groupBy("wider").agg(F.sum("n").alias("n_wider"))
    widest = own.groupBy("widest").agg(F.sum("n").alias("n_widest"))
    return stored(own.join(wider, "wider").join(widest, "widest").select("own", F.when(
        F.col("n") >= MIN_GROUP, F.col("own")).when(F.col("n_wider") >= MIN_GROUP, F.col("wider")).when(
        F.col("n_widest") >= MIN_GROUP, F.col("widest")).alias("stratum")), "strata")


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``, ``source``) with its statistics, ``base_failed``,
    ``distance`` and ``kept``.

    ``base_failed`` marks texts under :data:`MIN_WORDS` words and those of which more than half the
    words repeat.  The others are judged within their language and source (null is a group of its
    own); where fewer than :data:`MIN_GROUP` of them are there, by all of their language, then by all
    documents.  Only if those are fewer too, nothing can be compared and they are kept.  Rows with
    equal ids are judged one by one.
    """
    names = list(FLOORS)
    rows = text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "own": F.xxhash64("lang", F.col("lang").isNull(), "source", F.col("source").isNull()),
        "wider": F.xxhash64("lang", F.col("lang").isNull()), "widest": F.lit(0).cast("long"), **features()})
    rows = stored(rows, "text-statistics")
    strata = _strata(rows)
    sound = (rows.where(~F.col("base_failed")).select(F.explode(F.array("own", "wider", "widest")).alias("stratum"), *names)
             .join(strata.select("stratum").distinct(), "stratum", "left_semi"))
    sound = stored(sound, "features")
    rows = rows.join(strata, "own")
    fit = _clean_scatter(sound, names)
    return (_measured(rows, fit, names)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "distance", *names))
