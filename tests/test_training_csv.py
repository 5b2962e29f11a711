from roomwise.operators.model import validate_training_rows
from roomwise.sources.training import read_training_csv


def test_training_csv_with_header(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text(
        "date,Temperature,Humidity,Light,CO2,HumidityRatio,Occupancy\n"
        "2015-02-04 17:51:00,23.18,27.272,426,721.25,0.00479298817650529,1\n"
        "2015-02-04 17:52:00,,27.2,429.5,714,0.004783,1\n"
        "2015-02-04 17:53:00,23.15,27.245,NaN,713.5,0.004779,0\n"
        "2015-02-04 17:54:00,23.15,27.2,426,708.25,0.004772,x\n")
    rows = validate_training_rows(read_training_csv(spark, str(path))).collect()
    assert [r.reason for r in rows] == [None, "missing_feature", "nan_feature", "bad_label"]
    assert rows[0].Light == 426.0 and rows[0].Occupancy == 1
