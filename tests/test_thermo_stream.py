import os

from roomwise.session import scratch_dir
from roomwise.sources.thermo_files import read_thermo_stream


def test_csv_drop_stream_reads_csv_once(spark):
    work = scratch_dir(spark, "t-thermo")
    landing = os.path.join(work, "drops", "site-a")
    os.makedirs(landing)
    with open(os.path.join(landing, "2024-01-01T10:00:00.csv"), "w") as f:
        f.write(',timestamp,room_id,temperature\n0,2024-01-01T10:00:00,kitchen,68.0\n1,2024-01-01T10:00:00,bedroom,"32"\n')
    with open(os.path.join(landing, "notes.txt"), "w") as f:
        f.write("not data\n")
    with open(os.path.join(landing, "2024-01-01T10:01:00.csv.part"), "w") as f:
        f.write(",timestamp,room_id,temperature\n0,2024-01-01T10:01:00,kitchen,1\n")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for _ in range(2):  # the second run finds nothing new
        q = (read_thermo_stream(spark, os.path.join(work, "drops")).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
        q.awaitTermination()
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.row_index)
    assert [(r.room_id, r.temperature_in_celsius) for r in rows] == [("kitchen", 20.0), ("bedroom", 0.0)]


def test_empty_fields_are_not_missing_fields(spark):
    """Made-up lines: an empty room, quoted or not, is an empty text; only a line that ends before it has none."""
    import datetime as dt

    from roomwise.operators.thermo import ingest_thermo_drop, thermo_drop_audit

    lines = ["0,2024-01-01T10:00:00,,68", '1,2024-01-01T10:00:00,"",68', "2,2024-01-01T10:00:00", '3,"a,b"', "4,2024-01-01T10:00:00,", "5,2024-01-01T10:00:00,k,68,extra", "\t"]
    expected = {0: "", 1: "", 2: None, 3: None, 4: "", 5: "k"}
    content = "\n".join([",timestamp,room_id,temperature", *lines]).encode()
    files = spark.createDataFrame([("x.csv", dt.datetime(2024, 1, 1), len(content), content)], "path string, modification_time timestamp, length long, content binary")
    assert {r.row_index: r.room_id for r in ingest_thermo_drop(files).collect()} == expected
    assert thermo_drop_audit(files).first().data_lines == 6

    work = scratch_dir(spark, "t-thermo")
    os.makedirs(f"{work}/drops")
    with open(f"{work}/drops/x.csv", "wb") as f:
        f.write(b"\n".join(content.split(b"\n")[:-1]))
    q = read_thermo_stream(spark, f"{work}/drops").writeStream.format("parquet").option("path", f"{work}/out").option("checkpointLocation", f"{work}/ck")
    q.trigger(availableNow=True).start().awaitTermination()
    assert {r.row_index: r.room_id for r in spark.read.parquet(f"{work}/out").collect()} == expected
