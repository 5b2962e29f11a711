"""Command-line entry points with typed arguments.

    python -m roomwise.plans.cli fuse    --tables <dir> --out <dir> [--backfill]
    python -m roomwise.plans.cli train   (--data <dir> | --csv <file>) [--save] [--model-dir <dir>]
    python -m roomwise.plans.cli store   --tables <dir> --model-dir <dir> --store <dir> --batch-id N
    python -m roomwise.plans.cli rebuild --tables <dir> --model-dir <dir> --store <dir> --batch-id N --rejects <dir>
    python -m roomwise.plans.cli repair  --tables <dir> --model-dir <dir> --store <dir> --batch-id N
    python -m roomwise.plans.cli compact --store <dir> [--feed-log <dir>]
    python -m roomwise.plans.cli dashboard --store <dir> --tables <dir> --out <dir>
    python -m roomwise.plans.cli relay   (--polls <dir> | --files <dir>) --work <dir> (--broker <servers> | --topic-dir <dir>) [--once]
    python -m roomwise.plans.cli live    --landing <dir> --tables <dir> --model-dir <dir> --work <dir> [--once]
    python -m roomwise.plans.cli silences --landing <dir> --tables <dir> --work <dir> [--once]
    python -m roomwise.plans.cli poll    --endpoint <url> --rooms a,b,c --work <dir>
    python -m roomwise.plans.cli thermo  --landing <dir> --work <dir> [--once]
    python -m roomwise.plans.cli feeds   --tables <dir> --out <dir>
    python -m roomwise.plans.cli state   --store <dir> --tables <dir> --out <dir> [--since yyyy-mm-dd]
    python -m roomwise.plans.cli accounts {update,import,verify,social} --tables <dir> --out <dir>
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators import export, fusion, model, quality, readings, store
from roomwise.operators.decode import decode_messages
from roomwise.plans import upkeep
from roomwise.session import build_session
from roomwise.sources import store as minute_store
from roomwise.sources.batch_log import compacted_upto
from roomwise.sources.light_devices import POLL_SCHEMA
from roomwise.sources.tables import read_table, room_registry, sensor_messages
from roomwise.sources.thermo_files import read_thermo_stream
from roomwise.sources.topics import broker_sink, landing_sink, read_landed_stream
from roomwise.sources.training import read_training_csv
from roomwise.streaming import pipeline, publish, silence_alerts

log = logging.getLogger("roomwise")


def fuse_job(args) -> None:
    """Fused readings and quarantined messages from the landed topics; with ``--backfill`` the
    recent window (light from device polls, temperature from file drops) is appended too."""
    from roomwise.plans.jobs import backfill_recent_window

    spark = build_session("roomwise-fuse")
    m = sensor_messages(spark, args.tables)
    fused = (fusion.fuse_decoded(pipeline.read_decoded(spark, args.decoded)) if args.decoded
             else fusion.fuse_room_minutes(m))
    fused.withColumn("date", F.to_date("timestamp")).write.mode("overwrite").partitionBy(
        "date").parquet(f"{args.out}/fused_readings")
    if args.backfill:
        backfill_recent_window(spark, args.tables).withColumn("date", F.to_date("timestamp")).write.mode(
            "append").partitionBy("date").parquet(f"{args.out}/fused_readings")
    quality.quarantine_bad_messages(m, room_registry(spark, args.tables), keep_bytes=True).write.mode("overwrite").parquet(
        f"{args.out}/quarantine")


def train_job(args) -> None:
    """Validate, split, fit, log held-out scores and optionally save the model."""
    spark = build_session("roomwise-train")
    rows = read_training_csv(spark, args.csv) if args.csv else read_table(spark, args.data, "occupancy_training")
    fitted, summary = model.train_and_evaluate(rows)
    s = summary.first()
    log.info("held-out scores: n_train=%d n_test=%d precision=%.4f recall=%.4f f1=%.4f",
             s.n_train, s.n_test, s.precision, s.recall, s.f1)
    if args.save:
        if not args.model_dir:
            raise SystemExit("--save needs --model-dir")
        model.save_model(fitted, args.model_dir)


def _new_batch(spark, args) -> None:
    """Refuse a batch number that a compaction covers: readers would never see the batch."""
    if args.batch_id <= (last := compacted_upto(spark, args.store)):
        raise SystemExit(f"--batch-id must be above {last}, up to which the store is compacted")


def _score(args):
    fitted = model.load_model(args.model_dir)
    return lambda rows: model.score_readings(fitted, rows)


def rebuild_job(args) -> None:
    """Write the whole store anew from the topics, device polls and thermostat files, as one batch."""
    spark = build_session("roomwise-rebuild")
    _new_batch(spark, args)
    upkeep.rebuild_store(spark, args.tables, _score(args), args.store, args.rejects, args.batch_id)


def repair_job(args) -> None:
    """Upsert store entries that are missing or outdated because messages came late."""
    spark = build_session("roomwise-repair")
    _new_batch(spark, args)
    registry = room_registry(spark, args.tables)
    found = readings.counting(readings.message_readings(decode_messages(sensor_messages(spark, args.tables))), registry)
    log.info("%d entries repaired", upkeep.repair_store(spark, readings.late_repairs(found, registry), _score(args), args.store, args.batch_id))


def dashboard_job(args) -> None:
    """Write what dashboards show from the store as one version."""
    spark = build_session("roomwise-dashboard")
    log.info("version %d", upkeep.publish_dashboard(spark, args.store, room_registry(spark, args.tables), args.out))


def relay_job(args) -> None:
    """Forward device polls or thermostat files that land in a folder to their topic; restarts resume."""
    spark = build_session("roomwise-relay")
    send = broker_sink(args.broker) if args.broker else landing_sink(args.topic_dir)
    landed = spark.readStream.option("recursiveFileLookup", "true")
    if args.polls:
        rows, relay = landed.schema(POLL_SCHEMA).parquet(args.polls), publish.relay_polls
    else:
        landed = landed.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
        rows = landed.option("pathGlobFilter", "*.csv").load(args.files).withColumnRenamed("modificationTime", "modification_time")
        relay = publish.relay_files
    relay(rows, f"{args.work}/sent", send, f"{args.work}/checkpoint", available_now=args.once).awaitTermination()


def store_job(args) -> None:
    """Upsert the scored readings of the landed topics as one store batch."""
    spark = build_session("roomwise-store")
    _new_batch(spark, args)
    fitted = model.load_model(args.model_dir)
    rows = store.store_rows(sensor_messages(spark, args.tables), room_registry(spark, args.tables))
    minute_store.write_batch(spark, args.store, model.score_readings(fitted, rows).select(*S.STORE_COLUMNS),
                             args.batch_id)


def compact_job(args) -> None:
    """Compact the minute store (and the live job's feed log when given)."""
    spark = build_session("roomwise-compact")
    log.info("store compacted up to batch %d", minute_store.compact(spark, args.store))
    if args.feed_log:
        log.info("feed log compacted up to batch %d", pipeline.compact_feed_log(spark, args.feed_log))


def live_job(args) -> None:
    """The standing query from landed messages to the store, resumed from its checkpoint."""
    spark = build_session("roomwise-live")
    fitted = model.load_model(args.model_dir)
    w = args.work.rstrip("/")
    q = pipeline.score_and_store(read_landed_stream(spark, args.landing, args.glob), room_registry(spark, args.tables),
                                 fitted,
                                 f"{w}/feed_log", f"{w}/store", f"{w}/rejects", f"{w}/checkpoint",
                                 available_now=args.once)
    q.awaitTermination()


def silences_job(args) -> None:
    """Raise and close alerts for silent feeds while messages land; ``<work>/alerts`` holds them."""
    spark = build_session("roomwise-silences")
    w = args.work.rstrip("/")
    silence_alerts.watch(read_landed_stream(spark, args.landing, args.glob), room_registry(spark, args.tables), f"{w}/runs", f"{w}/alerts",
                         f"{w}/checkpoint", available_now=args.once).awaitTermination()


def poll_job(args) -> None:
    """Poll light devices every minute; land raw answers and forward fresh readings."""
    from roomwise.sources.light_devices import LightDeviceSource

    spark = build_session("roomwise-poll")
    spark.dataSource.register(LightDeviceSource)
    polls = (spark.readStream.format("light_devices").option("endpoint", args.endpoint).option("rooms", args.rooms)
             .option("retries", str(args.retries)).option("retry_seconds", str(args.retry_seconds)).load())
    w = args.work.rstrip("/")
    pipeline.poll_devices(polls, f"{w}/light_polls", f"{w}/light_topic", f"{w}/checkpoint").awaitTermination()


def thermo_job(args) -> None:
    """Append the readings of new thermostat files; each file is read once across restarts."""
    w = args.work.rstrip("/")
    readings = read_thermo_stream(build_session("roomwise-thermo"), args.landing)
    writer = (readings.writeStream.format("parquet").option("path", f"{w}/thermo_readings")
              .option("checkpointLocation", f"{w}/thermo_checkpoint"))
    (writer.trigger(availableNow=True) if args.once else writer).start().awaitTermination()


def feeds_job(args) -> None:
    """Write the fused readings back in the four device formats, for replays."""
    spark = build_session("roomwise-feeds")
    export.write_device_feeds(export.export_device_feeds(fusion.fuse_room_minutes(sensor_messages(spark, args.tables))), args.out)


def state_job(args) -> None:
    """Each site's newest state from the written store; ``--since`` limits the days that are read."""
    spark = build_session("roomwise-state")
    rows = minute_store.read_store(spark, args.store, first_date=args.since)
    store.latest_state(rows, room_registry(spark, args.tables)).write.mode("overwrite").parquet(args.out)


def accounts_job(args) -> None:
    """Write a new version of the account table: imported sign-ups, applied verifications or
    accounts created from social identities. No password or token is ever read or written."""
    from roomwise.operators import accounts as A
    from roomwise.session import scratch_dir

    spark = build_session("roomwise-accounts")
    acc = read_table(spark, args.tables, "accounts")
    if args.action == "update":
        log.info("version %d", upkeep.update_accounts(spark, args.tables, args.out))
        return
    if args.action == "import":
        out = A.import_accounts(acc, read_table(spark, args.tables, "signups"))
    elif args.action == "verify":
        out = A.verified_accounts(acc, read_table(spark, args.tables, "verify_clicks"))
    else:
        scratch_dir(spark, "usernames")
        created = A.social_accounts(read_table(spark, args.tables, "social_logins"), acc,
                                    checkpoint=lambda df: df.checkpoint())
        out = acc.select(*A.ACCOUNT_COLUMNS).unionByName(created)
    out.write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO)
    p = argparse.ArgumentParser(prog="roomwise")
    sub = p.add_subparsers(dest="cmd", required=True)
    f = sub.add_parser("fuse")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--backfill", action="store_true")
    f.add_argument("--decoded", help="decoded table written by the ingest stream; fuse it instead of parsing again")
    f.set_defaults(fn=fuse_job)
    t = sub.add_parser("train")
    source = t.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the tables")
    source.add_argument("--csv", help="labelled CSV file with a header")
    t.add_argument("--save", action="store_true")
    t.add_argument("--model-dir")
    t.set_defaults(fn=train_job)
    s = sub.add_parser("store")
    s.add_argument("--tables", required=True)
    s.add_argument("--model-dir", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--batch-id", type=int, required=True)
    s.set_defaults(fn=store_job)
    for name, job in (("rebuild", rebuild_job), ("repair", repair_job)):
        r = sub.add_parser(name)
        for option in ("--tables", "--model-dir", "--store", *(["--rejects"] if name == "rebuild" else [])):
            r.add_argument(option, required=True)
        r.add_argument("--batch-id", type=int, required=True)
        r.set_defaults(fn=job)
    d = sub.add_parser("dashboard")
    for option in ("--store", "--tables", "--out"):
        d.add_argument(option, required=True)
    d.set_defaults(fn=dashboard_job)
    rl = sub.add_parser("relay")
    landed = rl.add_mutually_exclusive_group(required=True)
    landed.add_argument("--polls", help="folder of landed poll answers (Parquet)")
    landed.add_argument("--files", help="folder of dropped thermostat files")
    target = rl.add_mutually_exclusive_group(required=True)
    target.add_argument("--broker", help="bootstrap servers of the message broker")
    target.add_argument("--topic-dir", help="folder that takes the messages as landed records")
    rl.add_argument("--work", required=True)
    rl.add_argument("--once", action="store_true")
    rl.set_defaults(fn=relay_job)
    c = sub.add_parser("compact")
    c.add_argument("--store", required=True)
    c.add_argument("--feed-log")
    c.set_defaults(fn=compact_job)
    lv = sub.add_parser("live")
    lv.add_argument("--landing", required=True)
    lv.add_argument("--tables", required=True)
    lv.add_argument("--model-dir", required=True)
    lv.add_argument("--work", required=True)
    lv.add_argument("--once", action="store_true")
    lv.add_argument("--glob", default="*.parquet", help="names of landed record files in the landing folder")
    lv.set_defaults(fn=live_job)
    si = sub.add_parser("silences")
    for option in ("--landing", "--tables", "--work"):
        si.add_argument(option, required=True)
    si.add_argument("--once", action="store_true")
    si.add_argument("--glob", default="*.parquet", help="names of landed record files in the landing folder")
    si.set_defaults(fn=silences_job)
    pl = sub.add_parser("poll")
    pl.add_argument("--endpoint", required=True)
    pl.add_argument("--rooms", required=True)
    pl.add_argument("--work", required=True)
    pl.add_argument("--retries", type=int, default=12)
    pl.add_argument("--retry-seconds", type=float, default=1.0)
    pl.set_defaults(fn=poll_job)
    th = sub.add_parser("thermo")
    th.add_argument("--landing", required=True)
    th.add_argument("--work", required=True)
    th.add_argument("--once", action="store_true")
    th.set_defaults(fn=thermo_job)
    fd = sub.add_parser("feeds")
    fd.add_argument("--tables", required=True)
    fd.add_argument("--out", required=True)
    fd.set_defaults(fn=feeds_job)
    st = sub.add_parser("state")
    st.add_argument("--store", required=True)
    st.add_argument("--tables", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--since", help="first day to read, yyyy-mm-dd")
    st.set_defaults(fn=state_job)
    ac = sub.add_parser("accounts")
    ac.add_argument("action", choices=["update", "import", "verify", "social"])
    ac.add_argument("--tables", required=True)
    ac.add_argument("--out", required=True)
    ac.set_defaults(fn=accounts_job)
    args = p.parse_args(argv)
    args.fn(args)


if __name__ == "__main__":
    main()
