"""The occupancy model: training-row checks, a repeatable split, features, a random forest,
class-1 metrics and scoring of fused readings. Everything runs in the JVM (MLlib)."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.sources.batch_log import exists
from roomwise.operators.fusion import FUSE_ROOM_MINUTES_SQL

log = logging.getLogger(__name__)

SEED = 42
HELD_OUT_SHARE = 0.1
NUM_TREES = 100
MAX_DEPTH = 8  # depth 12 scored the same held-out F1 at three times the fitting time
FEATURES_COL = "features"


def _no_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _any_nan(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in cols])


def validate_training_rows(training: DataFrame) -> DataFrame:
    """Training rows with ``reason``: missing_feature, nan_feature, bad_label, or null when valid."""
    reason = (
        F.when(_no_null(S.TRAINING_FEATURES), "missing_feature")
        .when(_any_nan(S.TRAINING_FEATURES), "nan_feature")
        .when(F.col("Occupancy").isNull() | ~F.col("Occupancy").isin(0, 1), "bad_label")
    )
    return training.select(*[F.col(f.name).cast(f.dataType) for f in S.TRAINING_FILE.fields]).withColumn("reason", reason)


def valid_training_rows(training: DataFrame) -> DataFrame:
    return validate_training_rows(training).where(F.col("reason").isNull()).drop("reason")


def holdout_split(rows: DataFrame, seed: int = SEED, share: float = HELD_OUT_SHARE) -> DataFrame:
    """Add ``held_out`` by hashing the seed with the row's values.

    The assignment depends only on the row and the seed, never on partitioning, so reruns
    and other cluster sizes give the same split. Exact duplicate rows hash alike and land
    on the same side, which keeps copies out of both sides at once.
    """
    key = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("∅")) for c in
                                               [f.name for f in S.TRAINING_FILE.fields]])
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 1000
    return rows.withColumn("held_out", bucket < int(round(share * 1000)))


def assemble(df: DataFrame, columns: list[str], out: str = FEATURES_COL) -> DataFrame:
    """The feature vector from named columns in the scorer's order (never by position)."""
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="keep").transform(df)


def assemble_features(training_rows: DataFrame, scorable: DataFrame) -> DataFrame:
    """Feature arrays of valid training rows and accepted fused readings in one table."""
    t = training_rows.select(F.lit("training").alias("source"),
                             F.array(*[F.col(c) for c in S.TRAINING_FEATURES]).alias("features"),
                             F.col("Occupancy").cast("int").alias("label"))
    f = scorable.select(F.lit("fused").alias("source"),
                        F.array(*[F.col(c) for c in S.FUSED_FEATURES]).alias("features"),
                        F.lit(None).cast("int").alias("label"))
    return t.unionByName(f)


def train_classifier(train_rows: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                     seed: int = SEED) -> RandomForestClassificationModel:
    """Fit the random forest on training rows (features by name, label Occupancy)."""
    data = assemble(train_rows, S.TRAINING_FEATURES).select(FEATURES_COL, F.col("Occupancy").cast("double").alias("label"))
    # Each row's place in every tree is kept between levels; the trees are the same without.
    rf = RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, cacheNodeIds=True,
                                featuresCol=FEATURES_COL, labelCol="label")
    return rf.fit(data)


def predict(model: RandomForestClassificationModel, df: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Add ``predicted`` (0 or 1) for rows whose named feature columns form the vector."""
    scored = model.transform(assemble(df, feature_columns))
    return scored.withColumn("predicted", F.col("prediction").cast("int")).drop(
        FEATURES_COL, "rawPrediction", "probability", "prediction")


def classification_metrics(pairs: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """TP, FP, FN and class-1 precision, recall and F1 in one pass; 0 when a denominator is 0."""
    g = pairs.agg(
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 0)).alias("fn"),
    )

    return g.select("tp", "fp", "fn", *_ratios())


def _ratios() -> list[Column]:
    """Precision, recall and F1 of class 1 from tp, fp and fn columns; 0 for a zero denominator."""
    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
            ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def light_rule_metrics(training: DataFrame, threshold: float = 300.0) -> DataFrame:
    """Metrics of a stand-in classifier (occupied when Light > threshold) on valid rows."""
    rows = valid_training_rows(training).select(
        F.col("Occupancy").alias("label"), (F.col("Light") > threshold).cast("int").alias("predicted"))
    return classification_metrics(rows)


def train_and_evaluate(training: DataFrame) -> tuple[RandomForestClassificationModel, DataFrame]:
    """Split, fit on the training side, score the held-out side; one summary row."""
    split = holdout_split(valid_training_rows(training))
    model = train_classifier(split.where(~F.col("held_out")))
    label, pred = F.col("Occupancy"), F.col("predicted")
    sizes = split.agg(F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_test"))
    g = predict(model, split.where("held_out"), S.TRAINING_FEATURES).agg(
        F.count_if((label == 1) & (pred == 1)).alias("tp"), F.count_if((label == 0) & (pred == 1)).alias("fp"), F.count_if((label == 1) & (pred == 0)).alias("fn"))
    summary = sizes.crossJoin(g).select("n_train", "n_test", *_ratios())
    return model, summary


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    """Load a saved model; scoring refuses to start without one."""
    if not exists(SparkSession.active(), path):
        raise FileNotFoundError(f"no saved occupancy model at {path}")
    return RandomForestClassificationModel.load(path)


def scorable_split(fused: DataFrame) -> DataFrame:
    """Fused rows with ``reason``: missing_room, missing_feature, nan_feature, or null when scorable."""
    reason = (
        F.when(F.col("room_id").isNull() | (F.col("room_id") == ""), "missing_room")
        .when(_no_null(S.FUSED_FEATURES), "missing_feature")
        .when(_any_nan(S.FUSED_FEATURES), "nan_feature")
    )
    return fused.withColumn("reason", reason)


def score_readings(model: RandomForestClassificationModel, readings: DataFrame) -> DataFrame:
    """Add ``is_occupied`` (class 1) to scorable fused readings; every input column is kept."""
    scored = predict(model, readings, S.FUSED_FEATURES)
    return scored.withColumn("is_occupied", F.col("predicted") == 1).drop("predicted")


# DuckDB statements over the same tables stating what the checks above return.
VALIDATE_TRAINING_ROWS_SQL = """
SELECT *, CASE
  WHEN Temperature IS NULL OR Humidity IS NULL OR Light IS NULL OR CO2 IS NULL OR HumidityRatio IS NULL
    THEN 'missing_feature'
  WHEN isnan(Temperature) OR isnan(Humidity) OR isnan(Light) OR isnan(CO2) OR isnan(HumidityRatio)
    THEN 'nan_feature'
  WHEN Occupancy IS NULL OR Occupancy NOT IN (0, 1) THEN 'bad_label'
END AS reason
FROM occupancy_training
"""

LIGHT_RULE_METRICS_SQL = """
WITH v AS (
  SELECT Occupancy AS label, CASE WHEN Light > 300 THEN 1 ELSE 0 END AS predicted
  FROM occupancy_training
  WHERE Temperature IS NOT NULL AND Humidity IS NOT NULL AND Light IS NOT NULL AND CO2 IS NOT NULL
    AND HumidityRatio IS NOT NULL AND NOT (isnan(Temperature) OR isnan(Humidity) OR isnan(Light)
    OR isnan(CO2) OR isnan(HumidityRatio)) AND Occupancy IN (0, 1)),
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn FROM v)
SELECT tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

# DuckDB statements of the scorability check and the feature table, built on the fusion
# statement over ``sensor_messages``.

SCORABLE_SPLIT_SQL = f"""
WITH f AS ({FUSE_ROOM_MINUTES_SQL})
SELECT *, CASE
  WHEN room_id IS NULL OR room_id = '' THEN 'missing_room'
  WHEN temperature_in_celsius IS NULL OR humidity IS NULL OR light_level IS NULL OR co2 IS NULL
       OR humidity_ratio IS NULL THEN 'missing_feature'
  WHEN isnan(temperature_in_celsius) OR isnan(humidity) OR isnan(light_level) OR isnan(co2)
       OR isnan(humidity_ratio) THEN 'nan_feature'
END AS reason
FROM f
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH t AS ({VALIDATE_TRAINING_ROWS_SQL}), s AS ({SCORABLE_SPLIT_SQL})
SELECT 'training' AS source, [Temperature, Humidity, Light, CO2, HumidityRatio] AS features,
       CAST(Occupancy AS INTEGER) AS label
FROM t WHERE reason IS NULL
UNION ALL
SELECT 'fused', [temperature_in_celsius, humidity, light_level, co2, humidity_ratio], CAST(NULL AS INTEGER)
FROM s WHERE reason IS NULL
"""
