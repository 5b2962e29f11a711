import datetime as dt

import pytest

from roomwise.plans.cli import main
from roomwise.sources import store as minute_store
from roomwise.sources.store import SCHEMA


def test_thermo_reads_each_file_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(",timestamp,room_id,temperature\n0,2024-01-01T10:00:00,kitchen,68.0\n")
    command = ["thermo", "--landing", str(landing), "--work", str(tmp_path), "--once"]
    main(command)
    (landing / "b.csv").write_text(",timestamp,room_id,temperature\n0,2024-01-01T10:01:00,kitchen,50.0\n")
    main(command)
    rows = spark.read.parquet(str(tmp_path / "thermo_readings")).collect()
    assert sorted((r.room_id, r.temperature_in_celsius) for r in rows) == [("kitchen", 10.0), ("kitchen", 20.0)]


def test_state_reads_the_written_store(spark, tmp_path):
    registry = [(f"s-{r}", "s") for r in "abcd"] + [("t-a", "t")]
    spark.createDataFrame(registry, "room_id string, site_id string").write.parquet(str(tmp_path / "room_registry.parquet"))
    minute = dt.datetime(2024, 1, 2, 10, 0)
    rows = [("s", minute, f"s-{r}", *[1.0] * (len(SCHEMA.split(",")) - 4), True) for r in "abcd"]
    minute_store.write_batch(spark, str(tmp_path / "store"), spark.createDataFrame(rows, SCHEMA), 0)
    for since, expected in (("2024-01-02", "ready"), ("2024-01-03", "no_data")):
        main(["state", "--store", str(tmp_path / "store"), "--tables", str(tmp_path), "--out", str(tmp_path / "state"), "--since", since])
        found = {r.site_id: r.status for r in spark.read.parquet(str(tmp_path / "state")).collect()}
        assert found == {"s": expected, "t": "no_data"}


def test_relay_store_and_dashboard_commands(spark, sf0001, tmp_path):
    work = str(tmp_path)
    (tmp_path / "drops").mkdir()
    (tmp_path / "drops" / "made-up.csv").write_text(",timestamp,room_id,temperature\n0,2024-01-01T10:00:00,kitchen,68.0\n")
    main(["relay", "--files", f"{work}/drops", "--work", f"{work}/relay", "--topic-dir", f"{work}/topics", "--once"])
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/topics").first().topic == "temperature"

    main(["train", "--data", sf0001, "--save", "--model-dir", f"{work}/model"])
    store = ["--tables", sf0001, "--model-dir", f"{work}/model", "--store", f"{work}/store", "--batch-id"]
    main(["rebuild", *store, "0", "--rejects", f"{work}/rejects"])
    main(["store", *store, "1"])
    main(["repair", *store, "2"])
    main(["compact", "--store", f"{work}/store"])
    with pytest.raises(SystemExit, match="above 0"):
        main(["store", *store, "0"])
    main(["dashboard", "--store", f"{work}/store", "--tables", sf0001, "--out", f"{work}/dashboard"])
    main(["accounts", "update", "--tables", sf0001, "--out", f"{work}/accounts"])
