import datetime as dt
import json

from roomwise.operators import thermo

T = dt.datetime(2024, 1, 1, 10, 0, 5)


def _poll(pid, room, at, status, meas):
    body = None if status is None else (json.dumps({"room_id": room, "measurements": meas}) if meas is not None
                                        else "<html>busy</html>")
    return (pid, room, at, status, body)


def _m(minute, level=1.0):
    return {"timestamp": f"2024-01-01T10:{minute:02d}:00", "light_level": level}


def test_thermo_files(spark):
    # made-up thermostat files, including empty, partial and corrupted ones
    base = b",timestamp,room_id,temperature\n"
    files = [
        ("s3a://b/drops/s/2024-01-01T10:00:00.csv", T, base + b'0,2024-01-01T10:00:00,k,68.0\n1,2024-01-01T10:00:00,b,"68.0"\n\n'),
        ("s3a://b/drops/s/2024-01-01T10:00:00 (1).csv", T + dt.timedelta(1), base + b'0,2024-01-01T10:00:00,k,68.0\n1,2024-01-01T10:00:00,b,"68.0"\n\n'),
        ("s3a://b/drops/s/2024-01-01T10:01:00.csv", T, base + b"0,2024-01-01T10:01:00,k,err\nx,2024-01-01T10:01:00,b,NaN\n2,2024-01-01T10:01:00,c,\n"),
        ("s3a://b/drops/s/2024-01-01T10:02:00.csv", T, b""),
        ("s3a://b/drops/s/2024-01-01T10:03:00.csv.part", T, base),
        ("s3a://b/drops/README.txt", T, b"notes"),
    ]
    df = spark.createDataFrame([(p, t, len(c), c) for p, t, c in files],
                               "path string, modification_time timestamp, length bigint, content binary")
    rows = thermo.ingest_thermo_drop(df).orderBy("path", "line_number").collect()
    assert len(rows) == 7
    first = [r for r in rows if r.path.endswith("10:00:00.csv")]
    assert [(r.line_number, r.row_index, r.room_id, r.temperature_in_celsius) for r in first] == [
        (2, 0, "k", 20.0), (3, 1, "b", 20.0)]
    odd = {r.room_id: r for r in rows if r.path.endswith("10:01:00.csv")}
    assert odd["k"].temperature_in_fahrenheit is None and odd["b"].row_index is None
    assert odd["c"].room_id == "c" and odd["c"].temperature_in_fahrenheit is None
    audit = {r.path.rsplit("/", 1)[1]: (r.kind, r.data_lines) for r in thermo.thermo_drop_audit(df).collect()}
    assert audit == {"2024-01-01T10:00:00.csv": ("csv", 2), "2024-01-01T10:00:00 (1).csv": ("copy", 2),
                     "2024-01-01T10:01:00.csv": ("csv", 3), "2024-01-01T10:02:00.csv": ("empty", 0),
                     "2024-01-01T10:03:00.csv.part": ("ignored", 0), "README.txt": ("ignored", 0)}
