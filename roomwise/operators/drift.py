"""How far the readings of today have moved from those the occupancy model was trained on."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwise import schemas as S

CUTS = 400
SIDES = ("training", "live")


def feature_values(training_rows: DataFrame, live_rows: DataFrame) -> DataFrame:
    """(side, features...) of both samples under the scorer's names; infinite values become null."""
    def side(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        finite = [F.when(F.abs(c) < float("inf"), F.col(c).cast("double")).alias(f) for c, f in zip(columns, S.FUSED_FEATURES, strict=True)]
        return rows.select(F.lit(name).alias("side"), *finite)

    return side(training_rows, SIDES[0], S.TRAINING_FEATURES).unionByName(side(live_rows, SIDES[1], S.FUSED_FEATURES))


def input_drift(values: DataFrame, cuts: int = CUTS) -> DataFrame:
    """Per feature: sizes and means of both samples, the share of live values outside the trained range, and the drift.

    ``drift`` is the greatest difference between the two samples' cumulative shares. It is taken at
    ``cuts`` quantiles of either sample: between two neighbouring ones lies less than 1 / ``cuts`` of each
    sample, which bounds the error. So two passes with sums that merge replace sorting every feature.
    """
    features = S.FUSED_FEATURES
    steps = [k / cuts for k in range(cuts + 1)]
    summary = values.groupBy("side").agg(
        *[F.percentile_approx(f, steps, 100 * cuts).alias(f"{f}_cuts") for f in features], *[F.min(f).alias(f"{f}_min") for f in features],
        *[F.max(f).alias(f"{f}_max") for f in features], *[F.count(f).alias(f"{f}_n") for f in features], *[F.avg(f).alias(f"{f}_mean") for f in features]).collect()
    of = {r.side: r.asDict() for r in summary}
    known = lambda side, f, what: of.get(side, {}).get(f"{f}_{what}")

    # A bucket starts at its cut; the smallest number above a cut starts the next, so shares count values up to it.
    splits = {f: sorted({float("-inf"), float("inf"), *(_next(c) for side in SIDES for c in known(side, f, "cuts") or [])}) for f in features}
    splits = {f: s if len(s) > 2 else [float("-inf"), 0.0, float("inf")] for f, s in splits.items()}
    placed = Bucketizer(splitsArray=[splits[f] for f in features], inputCols=features, outputCols=[f"{f}_bucket" for f in features], handleInvalid="keep").transform(values)
    low, high = ({f: known("training", f, what) for f in features} for what in ("min", "max"))
    rows = placed.select("side", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.when(F.col(f).isNotNull(), F.col(f"{f}_bucket")).alias("bucket"),
                 ((F.col(f) < F.lit(low[f])) | (F.col(f) > F.lit(high[f]))).alias("outside")) for f in features])))
    counts = rows.where("bucket is not null").groupBy("feature", "bucket").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in SIDES], F.count_if((F.col("side") == "live") & F.col("outside")).alias("outside"))

    total = Window.partitionBy("feature")
    upto = total.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    shares = [F.try_divide(F.sum(side).over(upto), F.sum(side).over(total)) for side in SIDES]
    found = counts.select("feature", "outside", F.abs(shares[0] - shares[1]).alias("apart")).groupBy("feature").agg(F.sum("outside").alias("n_outside"), F.max("apart").alias("drift"))
    sizes = values.sparkSession.createDataFrame(
        [(f, *(known(side, f, "n") or 0 for side in SIDES), *(known(side, f, "mean") for side in SIDES)) for f in features],
        "feature string, training_rows long, live_rows long, training_mean double, live_mean double")
    outside = F.when((F.col("training_rows") > 0) & (F.col("live_rows") > 0), F.col("n_outside") / F.col("live_rows"))
    return sizes.join(found, "feature", "left").select("feature", "training_rows", "live_rows", "training_mean", "live_mean", outside.alias("outside_share"), "drift")


def _next(x: float) -> float:
    """The smallest number above x."""
    return math.nextafter(x, math.inf)


# DuckDB statement over views ``training_values`` and ``live_values`` (feature, v), with the exact drift.
INPUT_DRIFT_SQL = """
WITH v AS (SELECT feature, v, 1 AS t, 0 AS l FROM training_values UNION ALL SELECT feature, v, 0, 1 FROM live_values),
n AS (SELECT feature, v, sum(t) AS t, sum(l) AS l FROM v GROUP BY feature, v),
c AS (SELECT feature, sum(t) OVER w / sum(t) OVER p AS ft, sum(l) OVER w / sum(l) OVER p AS fl FROM n
      WINDOW w AS (PARTITION BY feature ORDER BY v), p AS (PARTITION BY feature))
SELECT feature, max(abs(ft - fl)) AS drift FROM c GROUP BY feature
"""
