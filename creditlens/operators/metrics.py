"""Evaluation tables for score series: AUC, ROC, F1 sweep, reports, histograms.

Scores arrive in long form: one row per (series..., score, label). Each
metric first reduces the rows to counts per distinct score (or per bin,
or per threshold bucket) with a partially aggregated group-by, so ties and
hot values collapse before any shuffle; ordered running sums then use the
bucketed helper in :mod:`creditlens.operators.ordering`, never a window
over a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import missing_as_null
from creditlens.operators.ordering import positions, quantile_buckets, running_totals


def _scored(df: DataFrame, group_cols: Sequence[str], score_col: str,
            label_col: str) -> DataFrame:
    return (df.select(*group_cols, missing_as_null(F.col(score_col).cast("double")).alias("__s"),
                      F.col(label_col).cast("int").alias("__y"))
            .where(F.col("__s").isNotNull() & F.col("__y").isNotNull()))


def label_counts(df: DataFrame, group_cols: Sequence[str], score_col: str,
                 label_col: str) -> DataFrame:
    """(group..., __s, POS, NEG): positives and negatives per distinct score."""
    return _scored(df, group_cols, score_col, label_col).groupBy(*group_cols, "__s").agg(
        F.count_if(F.col("__y") == 1).alias("POS"),
        F.count_if(F.col("__y") != 1).alias("NEG"))


def _auc_from_counts(cum: DataFrame, group_cols: Sequence[str], out: str) -> DataFrame:
    # Twice the Mann-Whitney statistic, summed exactly in DECIMAL(38, 0):
    # each positive beats the negatives below it and ties half of those level.
    twice_u = F.col("POS").cast("decimal(38,0)") * (
        F.col("NEG_before").cast("decimal(38,0)") * 2 + F.col("NEG").cast("decimal(38,0)"))
    agg = cum.groupBy(*group_cols).agg(
        F.sum("POS").alias("__p"), F.sum("NEG").alias("__n"), F.sum(twice_u).alias("__u2"))
    auc = F.when((F.col("__p") > 0) & (F.col("__n") > 0),
                 F.col("__u2").cast("double")
                 / (F.lit(2.0) * F.col("__p").cast("double") * F.col("__n").cast("double")))
    return agg.select(*group_cols, auc.alias(out))


def roc_auc(df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "SCORE",
            label_col: str = "TARGET", out: str = "AUC") -> DataFrame:
    """Exact ROC AUC per group; ties count half; NULL when a class is absent.

    AUC = sum over distinct scores of pos x (neg below + neg level / 2) / (P N).
    """
    counts = label_counts(df, group_cols, score_col, label_col)
    cum = running_totals(counts, list(group_cols), "__s", ["NEG"])
    return _auc_from_counts(cum, group_cols, out)


def approx_roc_auc(df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "SCORE",
                   label_col: str = "TARGET", n_bins: int = 1000,
                   out: str = "AUC_APPROX") -> DataFrame:
    """ROC AUC from quantile bins, within 1.5 / ``n_bins`` of the exact value.

    Scores are cut into ``n_bins`` bins of about equal mass, and a score that
    fills a bin alone gets one to itself. Pairs in different bins are ordered
    exactly, pairs inside a bin count half. Only a bin with several scores can
    misorder pairs. It holds about 1 / ``n_bins`` of the rows, so at most twice
    that share of the larger class, and half of its pairs at most are wrong.
    """
    keys = list(group_cols)
    if not keys:
        one = df.withColumn("__one_group", F.lit(0))
        return approx_roc_auc(one, ["__one_group"], score_col, label_col, n_bins,
                              out).drop("__one_group")
    scored = _scored(df, keys, score_col, label_col)
    bins = quantile_buckets(scored, keys, "__s", n_bins, "__bin", edges_apart=True).groupBy(*keys, "__bin").agg(
        F.count_if(F.col("__y") == 1).alias("POS"), F.count_if(F.col("__y") != 1).alias("NEG"))
    w = Window.partitionBy(*keys).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    return _auc_from_counts(bins.withColumn("NEG_before", F.coalesce(F.sum("NEG").over(w), F.lit(0))), keys, out)


def roc_curve(df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "SCORE",
              label_col: str = "TARGET") -> DataFrame:
    """ROC points per group: (group..., POINT, THRESHOLD, FPR, TPR).

    Distinct scores s_1 > ... > s_m give cumulative (fp_k, tp_k) of rows
    scoring at least s_k. The first and last points are kept, an inner one
    only where its step differs from the next step (collinear points with
    equal steps are dropped), and (0, 0) at threshold +infinity comes first.
    The next step of a bucket's last score is the first one of the next bucket,
    which comes with the bucket's totals.
    """
    keys = list(group_cols)
    if not keys:
        one = df.withColumn("__one_group", F.lit(0))
        return roc_curve(one, ["__one_group"], score_col, label_col).drop("__one_group")
    # Buckets count from the highest scores down, as the points do.
    counts = quantile_buckets(label_counts(df, keys, score_col, label_col), keys, "__s").withColumn(
        "__bucket", -F.col("__bucket"))
    step = F.struct("POS", "NEG")
    buckets = counts.groupBy(*keys, "__bucket").agg(
        F.sum("POS").alias("__pos"), F.sum("NEG").alias("__neg"), F.max_by(step, F.col("__s")).alias("__first"))
    across = Window.partitionBy(*keys).orderBy("__bucket")
    before, group = across.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*keys)
    borders = buckets.select(
        *keys, "__bucket", F.lead("__first").over(across).alias("__follows"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_above") for c in ("__pos", "__neg")],
        F.sum("__pos").over(group).alias("__P"), F.sum("__neg").over(group).alias("__N"))
    inside = Window.partitionBy(*keys, "__bucket").orderBy(F.desc("__s"))
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    points = counts.join(F.broadcast(borders), [*keys, "__bucket"]).select(
        *keys, "__bucket", "__s", "__P", "__N", step.alias("__step"),
        F.coalesce(F.lead(step).over(inside), "__follows").alias("__next"),
        (F.col("__pos_above") + F.sum("POS").over(upto)).alias("__tp"),
        (F.col("__neg_above") + F.sum("NEG").over(upto)).alias("__fp"))
    first = (F.col("__tp") == F.col("__step.POS")) & (F.col("__fp") == F.col("__step.NEG"))
    kept = points.where(first | F.col("__next").isNull() | (F.col("__next") != F.col("__step")))
    numbered = positions(kept, keys, F.col("__bucket"), [F.desc("__s")], "POINT")

    def rate(num: str, den: str) -> Column:
        return F.when(F.col(den) > 0, F.col(num) / F.col(den).cast("double"))

    body = numbered.select(
        *keys, F.col("POINT").cast("int"), F.col("__s").alias("THRESHOLD"),
        rate("__fp", "__N").alias("FPR"), rate("__tp", "__P").alias("TPR"))
    totals = buckets.groupBy(*keys).agg(F.sum("__pos").alias("__P"), F.sum("__neg").alias("__N"))
    origin = totals.select(*keys, F.lit(0).alias("POINT"),
                           F.lit(float("inf")).alias("THRESHOLD"),
                           F.when(F.col("__N") > 0, F.lit(0.0)).alias("FPR"),
                           F.when(F.col("__P") > 0, F.lit(0.0)).alias("TPR"))
    return origin.unionByName(body)


def sweep_thresholds(n: int = 50, low: float = 0.1, high: float = 0.9) -> list[float]:
    """``n`` evenly spaced thresholds from ``low`` to ``high`` (both exact).

    Computed as i * ((high - low) / (n - 1)) + low in double arithmetic.
    """
    step = (high - low) / (n - 1)
    return [i * step + low for i in range(n)]


def _above_count(score: Column, thresholds: Sequence[float]) -> Column:
    """How many thresholds lie strictly below the score (0 for NULL)."""
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    return F.coalesce(F.size(F.filter(arr, lambda t: t < score)), F.lit(0))


def f1_sweep(df: DataFrame, score_col: str = "SCORE", label_col: str = "TARGET",
             thresholds: Sequence[float] | None = None) -> DataFrame:
    """F1 at each threshold (predicted positive when score > threshold).

    One scan: each row is counted in the bucket of how many thresholds lie
    below its score; the per-threshold confusion counts are running sums over
    those (at most len(thresholds) + 1) buckets. All thresholds get a row;
    F1 = 2TP / (2TP + FP + FN), or 0 when that denominator is 0.
    """
    ts = list(thresholds) if thresholds is not None else sweep_thresholds()
    spark = df.sparkSession
    scored = df.select(missing_as_null(F.col(score_col).cast("double")).alias("__s"),
                       F.col(label_col).cast("int").alias("__y")).where(F.col("__y").isNotNull())
    buckets = scored.groupBy(_above_count(F.col("__s"), ts).alias("__j")).agg(
        F.count_if(F.col("__y") == 1).alias("__pos"), F.count_if(F.col("__y") != 1).alias("__neg"))
    grid = spark.range(len(ts) + 1).select(F.col("id").cast("int").alias("__j"))
    full = grid.join(buckets, "__j", "left").fillna(0, ["__pos", "__neg"])
    # Bounded table of len(thresholds) + 1 rows: one window over it is cheap.
    w_from = Window.orderBy(F.desc("__j")).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = full.select("__j", F.sum("__pos").over(w_from).alias("__tp"),
                      F.sum("__neg").over(w_from).alias("__fp"),
                      F.sum("__pos").over(w_all).alias("__P"))
    tarr = F.array(*[F.lit(float(t)) for t in ts])
    rows = cum.where(F.col("__j") >= 1).select(
        (F.col("__j") - 1).cast("int").alias("T_INDEX"),
        F.element_at(tarr, F.col("__j")).alias("THRESHOLD"),
        F.col("__tp").cast("long").alias("TP"), F.col("__fp").cast("long").alias("FP"),
        (F.col("__P") - F.col("__tp")).cast("long").alias("FN"))
    den = 2 * F.col("TP") + F.col("FP") + F.col("FN")
    return rows.withColumn("F1", F.when(den > 0, 2 * F.col("TP") / den.cast("double"))
                           .otherwise(F.lit(0.0)))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the largest F1, the lowest threshold winning ties."""
    return (sweep.orderBy(F.desc("F1"), F.asc("T_INDEX")).limit(1)
            .select("T_INDEX", F.col("THRESHOLD").alias("BEST_THRESHOLD"),
                    F.col("F1").alias("BEST_F1")))


def apply_threshold(score: Column, threshold: float | Column) -> Column:
    """1 where the score is strictly above the threshold, else 0 (never NULL)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(missing_as_null(score.cast("double")) > t, F.lit(1)).otherwise(F.lit(0)) \
        .cast("int")


def classification_report(df: DataFrame, label_col: str = "TARGET",
                          pred_col: str = "PREDICTED",
                          names: tuple[str, str] = ("No Default", "Default")) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted.

    One aggregate counts the four confusion cells; the five report rows are
    derived from that single row. Any 0/0 gives 0.
    """
    y, p = F.col(label_col).cast("int"), F.col(pred_col).cast("int")
    cells = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                   F.count_if((y != 1) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p != 1)).alias("fn"),
                   F.count_if((y != 1) & (p != 1)).alias("tn"))

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b.cast("double")).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    f0, f1v = f1(p0, r0), f1(p1, r1)

    def row(label: str, pr: Column, rc: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(label).alias("LABEL"), pr.cast("double").alias("PRECISION"),
            rc.cast("double").alias("RECALL"), f.cast("double").alias("F1"),
            s.cast("long").alias("SUPPORT"))

    report = F.array(
        row(names[0], p0, r0, f0, s0),
        row(names[1], p1, r1, f1v, s1),
        row("accuracy", F.lit(None), F.lit(None), div(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1v) / 2, n),
        row("weighted avg", div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n),
            div(f0 * s0 + f1v * s1, n), n),
    )
    return cells.select(F.inline(report))


def score_histogram(long: DataFrame, series_col: str = "SERIES", score_col: str = "SCORE",
                    bins: int = 60) -> DataFrame:
    """Equal-width bin counts per series between its own min and max.

    Edges e_j = j (hi - lo) / bins + lo and e_bins = hi; a constant series
    spans v +/- 0.5. Bin j holds e_j <= x < e_j+1; the last bin also holds
    hi. Every bin gets a row, empty ones with 0.
    """
    x = missing_as_null(F.col(score_col).cast("double"))
    vals = long.select(F.col(series_col).alias("SERIES"), x.alias("__x")) \
        .where(F.col("__x").isNotNull())
    mm = vals.groupBy("SERIES").agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    mm = mm.select(
        "SERIES",
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn"))
        .alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx"))
        .alias("__hi"))
    mm = mm.withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))

    def edge(j: Column) -> Column:
        return F.when(j >= bins, F.col("__hi")).otherwise(j * F.col("__w") + F.col("__lo"))

    guess = F.least(F.greatest(
        F.floor((F.col("__x") - F.col("__lo")) / F.col("__w")).cast("int"), F.lit(0)),
        F.lit(bins - 1))
    placed = vals.join(F.broadcast(mm), "SERIES").withColumn("__g", guess)
    fixed = (F.when(F.col("__x") < edge(F.col("__g")), F.col("__g") - 1)
             .when((F.col("__g") < bins - 1) & (F.col("__x") >= edge(F.col("__g") + 1)),
                   F.col("__g") + 1)
             .otherwise(F.col("__g")))
    counts = placed.groupBy("SERIES", fixed.alias("BIN")).agg(
        F.count(F.lit(1)).alias("ROW_COUNT"))
    grid = mm.select("SERIES", "__lo", "__hi", "__w",
                     F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("BIN"))
    return (grid.join(counts, ["SERIES", "BIN"], "left")
            .select("SERIES", F.col("BIN").cast("int"), edge(F.col("BIN")).alias("BIN_LOW"),
                    edge(F.col("BIN") + 1).alias("BIN_HIGH"),
                    F.coalesce(F.col("ROW_COUNT"), F.lit(0)).cast("long").alias("ROW_COUNT")))


def score_stats(long: DataFrame, series_col: str = "SERIES",
                score_col: str = "SCORE") -> DataFrame:
    """Minimum, maximum and mean of each score series."""
    x = missing_as_null(F.col(score_col).cast("double"))
    return long.groupBy(F.col(series_col).alias("SERIES")).agg(
        F.min(x).alias("MIN_SCORE"), F.max(x).alias("MAX_SCORE"), F.avg(x).alias("MEAN_SCORE"))


def fold_auc_summary(df: DataFrame, fold_col: str = "FOLD", score_col: str = "SCORE",
                     label_col: str = "TARGET") -> DataFrame:
    """AUC per fold, their mean and population std, and the pooled AUC.

    Rows are counted once per fold and score; all folds together are one more
    group of these counts.
    """
    counts = label_counts(df.where(F.col(fold_col).isNotNull()), [fold_col], score_col, label_col)
    groups = F.array(F.struct(F.lit(False).alias("pooled"), F.col(fold_col).cast("int").alias("fold")),
                     F.struct(F.lit(True).alias("pooled"), F.lit(0).alias("fold")))
    grouped = (counts.select(F.explode(groups).alias("g"), "__s", "POS", "NEG")
               .groupBy("g.pooled", "g.fold", "__s").agg(F.sum("POS").alias("POS"), F.sum("NEG").alias("NEG")))
    keys = ["pooled", "fold"]
    aucs = _auc_from_counts(running_totals(grouped, keys, "__s", ["NEG"]), keys, "auc")
    of_fold = F.when(~F.col("pooled"), F.col("auc"))
    # One row per fold: the list is as short as the number of folds.
    return aucs.agg(
        F.collect_list(F.when(~F.col("pooled"), F.struct("fold", "auc"))).alias("folds"),
        F.avg(of_fold).alias("MEAN_AUC"), F.stddev_pop(of_fold).alias("STD_AUC"),
        F.max(F.when(F.col("pooled"), F.col("auc"))).alias("POOLED_AUC"),
    ).select(F.explode("folds").alias("f"), "MEAN_AUC", "STD_AUC", "POOLED_AUC").select(
        F.col("f.fold").alias("FOLD"), F.col("f.auc").alias("FOLD_AUC"), "MEAN_AUC", "STD_AUC", "POOLED_AUC")
