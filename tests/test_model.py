from roomwise.operators import model
from roomwise.sources.tables import read_table


def test_metrics_examples(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    m = model.classification_metrics(spark.createDataFrame(rows, "label int, predicted int")).first()
    assert (m.tp, m.fp, m.fn) == (2, 1, 2)
    assert abs(m.precision - 2 / 3) < 1e-12 and m.recall == 0.5 and abs(m.f1 - 4 / 7) < 1e-12
    none = model.classification_metrics(spark.createDataFrame([(1, 0), (0, 0)], "label int, predicted int")).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)


def test_validate_training_reasons(spark):
    rows = [("d", 1.0, 1.0, 1.0, 1.0, 1.0, 1), ("d", None, 1.0, 1.0, 1.0, 1.0, 1),
            ("d", float("nan"), 1.0, 1.0, 1.0, 1.0, 0), ("d", 1.0, 1.0, 1.0, 1.0, 1.0, 2)]
    df = spark.createDataFrame(rows, "date string, Temperature double, Humidity double, Light double, CO2 double, "
                                     "HumidityRatio double, Occupancy int")
    assert [r.reason for r in model.validate_training_rows(df).collect()] == [
        None, "missing_feature", "nan_feature", "bad_label"]


def test_holdout_is_repeatable_and_partition_independent(spark, sf001):
    rows = model.valid_training_rows(read_table(spark, sf001, "occupancy_training"))
    a = model.holdout_split(rows).where("held_out").select("date", "Temperature", "CO2").collect()
    b = model.holdout_split(rows.repartition(7)).where("held_out").select("date", "Temperature", "CO2").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = rows.count()
    assert abs(len(a) - 0.1 * n) <= 3 * (0.09 * n) ** 0.5 + 1


def test_forest_quality_and_save_load(spark, sf001, tmp_path):
    fitted, summary = model.train_and_evaluate(read_table(spark, sf001, "occupancy_training"))
    s = summary.first()
    assert s.n_test >= 100 and s.f1 >= 0.9
    path = str(tmp_path / "m")
    model.save_model(fitted, path)
    again = model.load_model(path)
    rows = model.valid_training_rows(read_table(spark, sf001, "occupancy_training")).limit(300)
    p1 = [r.predicted for r in model.predict(fitted, rows, model.S.TRAINING_FEATURES).collect()]
    p2 = [r.predicted for r in model.predict(again, rows, model.S.TRAINING_FEATURES).collect()]
    assert p1 == p2


def test_scorable_reasons(spark):
    cols = "timestamp timestamp, room_id string, co2 double, humidity double, humidity_ratio double, " \
           "light_level double, temperature_in_fahrenheit double, temperature_in_celsius double"
    rows = [(None, "", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), (None, "k", None, 1.0, 1.0, 1.0, 1.0, 1.0),
            (None, "k", 1.0, float("nan"), 1.0, 1.0, 1.0, 1.0), (None, "k", 1.0, 1.0, 1.0, 1.0, None, 1.0)]
    out = model.scorable_split(spark.createDataFrame(rows, cols)).select("reason").collect()
    assert [r.reason for r in out] == ["missing_room", "missing_feature", "nan_feature", None]


def test_forest_keeps_rows_places_between_levels(spark, sf0001):
    rows = model.valid_training_rows(read_table(spark, sf0001, "occupancy_training"))
    assert model.train_classifier(rows, num_trees=2, max_depth=2).getCacheNodeIds()
