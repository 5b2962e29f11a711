"""Jobs over the service's tables under one base location (``<base>/<table>.parquet``).

Every function takes ``(spark, base)`` and returns a DataFrame over the whole tables;
nothing is collected to the driver except scalar answers and the fitted model.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise import schemas as S
from roomwise.operators import accounts as A
from roomwise.operators import analytics, devices, drift, export, fusion, model, quality, readings, store, thermo, usage
from roomwise.operators.decode import decode_feed, decode_messages
from roomwise.plans import upkeep
from roomwise.session import scratch_dir, use_utc
from roomwise.sources import store as minute_store
from roomwise.sources.batch_log import Writer, generations
from roomwise.sources.tables import read_table, room_registry, sensor_messages
from roomwise.sources.versioned import read_version


def _messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return sensor_messages(spark, base)


# --- decoding and fusion ---------------------------------------------------------------

def decode_co2_feed(spark: SparkSession, base: str) -> DataFrame:
    return decode_feed(_messages(spark, base), "co2")


def decode_humidity_feed(spark: SparkSession, base: str) -> DataFrame:
    return decode_feed(_messages(spark, base), "humidity")


def decode_light_feed(spark: SparkSession, base: str) -> DataFrame:
    return decode_feed(_messages(spark, base), "light")


def decode_temperature_feed(spark: SparkSession, base: str) -> DataFrame:
    return decode_feed(_messages(spark, base), "temperature")


def fuse_air(spark: SparkSession, base: str) -> DataFrame:
    return fusion.fuse_air(_messages(spark, base))


def fuse_air_light(spark: SparkSession, base: str) -> DataFrame:
    return fusion.fuse_air_light(_messages(spark, base))


def fuse_room_minutes(spark: SparkSession, base: str) -> DataFrame:
    return fusion.fuse_room_minutes(_messages(spark, base))


def dedupe_last_write(spark: SparkSession, base: str) -> DataFrame:
    return fusion.dedupe_last_write(_messages(spark, base))


def partial_room_minutes(spark: SparkSession, base: str) -> DataFrame:
    return fusion.partial_room_minutes(_messages(spark, base))


def late_drop_impact(spark: SparkSession, base: str) -> DataFrame:
    return fusion.late_drop_impact(_messages(spark, base))


def backfill_recent_window(spark: SparkSession, base: str) -> DataFrame:
    """CO2 and humidity from the topics, light from device polls, temperature from file drops."""
    m = _messages(spark, base)
    light = devices.fresh_light_readings(read_table(spark, base, "light_polls")).select(*S.KEY, "light_level")
    temp = thermo.ingest_thermo_drop(read_table(spark, base, "thermo_files")).where(
        F.col("timestamp").isNotNull() & F.col("room_id").isNotNull()).select(
        *S.KEY, "temperature_in_fahrenheit", "temperature_in_celsius")
    return fusion.fuse_feeds(fusion.feed_readings(m, "co2"), fusion.feed_readings(m, "humidity"), light, temp)


def encode_fused_messages(spark: SparkSession, base: str) -> DataFrame:
    return export.encode_fused_messages(fuse_room_minutes(spark, base))


def export_device_feeds(spark: SparkSession, base: str) -> DataFrame:
    return export.export_device_feeds(fuse_room_minutes(spark, base))


# --- quality -----------------------------------------------------------------------------

def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_bad_messages(_messages(spark, base), room_registry(spark, base))


def known_room_split(spark: SparkSession, base: str) -> DataFrame:
    return quality.known_room_split(_messages(spark, base), room_registry(spark, base))


def unregistered_rooms(spark: SparkSession, base: str) -> DataFrame:
    return quality.unregistered_rooms(_messages(spark, base), room_registry(spark, base))


def feed_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_coverage(_messages(spark, base), room_registry(spark, base))


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_freshness(_messages(spark, base), room_registry(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_deliveries(_messages(spark, base))


def late_message_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_message_report(_messages(spark, base))


def message_lateness_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return quality.message_lateness_quantiles(_messages(spark, base))


def active_rooms_approx(spark: SparkSession, base: str) -> DataFrame:
    return quality.active_rooms_approx(_messages(spark, base))


# --- devices and file drops ------------------------------------------------------------

def fresh_light_readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return devices.fresh_light_readings(read_table(spark, base, "light_polls"))


def recover_light_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Light readings that neither a fresh poll nor a message brought, from the history in later device answers."""
    polls = read_table(spark, base, "light_polls")
    sent = decode_feed(_messages(spark, base), "light").where("timestamp is not null and room_id is not null").select("room_id", "timestamp")
    return devices.missed_light_readings(polls, devices.fresh_light_readings(polls).select("room_id", "timestamp").union(sent))


def device_poll_outcomes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return devices.device_poll_outcomes(read_table(spark, base, "light_polls"))


def poll_latency_by_room(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return devices.poll_latency_by_room(read_table(spark, base, "light_polls"))


def recent_light_window(spark: SparkSession, base: str) -> DataFrame:
    return devices.recent_light_window(_messages(spark, base))


def ingest_thermo_drop(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return thermo.ingest_thermo_drop(read_table(spark, base, "thermo_files"))


def thermo_drop_audit(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return thermo.thermo_drop_audit(read_table(spark, base, "thermo_files"))


# --- analytics over resolved readings ----------------------------------------------------

def hourly_climate(spark: SparkSession, base: str) -> DataFrame:
    return analytics.hourly_climate(dedupe_last_write(spark, base))


def co2_daily_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.co2_daily_quantiles(dedupe_last_write(spark, base))


# --- the occupancy model -----------------------------------------------------------------

def _training(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "occupancy_training")


def validate_training_rows(spark: SparkSession, base: str) -> DataFrame:
    return model.validate_training_rows(_training(spark, base))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return model.holdout_split(model.valid_training_rows(_training(spark, base)))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return model.light_rule_metrics(_training(spark, base))


def scorable_split(spark: SparkSession, base: str) -> DataFrame:
    return model.scorable_split(fuse_room_minutes(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    scorable = scorable_split(spark, base).where(F.col("reason").isNull())
    return model.assemble_features(model.valid_training_rows(_training(spark, base)), scorable)


_MODELS: dict[tuple, tuple] = {}
_MODEL_LOCK = threading.Lock()


def trained_model(spark: SparkSession, base: str):
    """Train on ``base``'s training file, save the model, and return (path, model, summary).

    A session trains once for each state of the file. The model is saved under the shared
    checkpoint location and loaded from there, so scoring always uses the saved artefact.
    """
    training = _training(spark, base)
    state = training.agg(F.count("*"), F.bit_xor(F.xxhash64(*training.columns)), F.sum(F.hash(*training.columns))).first()
    key = (spark.sparkContext.applicationId, base, *state)
    with _MODEL_LOCK:
        if key not in _MODELS:
            fitted, summary = model.train_and_evaluate(training)
            path = scratch_dir(spark, "occupancy-model")
            model.save_model(fitted, path)
            _MODELS[key] = (path, summary.schema, summary.collect())
        path, schema, rows = _MODELS[key]
    return path, model.load_model(path), spark.createDataFrame(rows, schema)


def train_occupancy_model(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the two sides and the held-out class-1 scores of the saved forest."""
    return trained_model(spark, base)[2]


def score_fused_readings(spark: SparkSession, base: str) -> DataFrame:
    _, fitted, _ = trained_model(spark, base)
    accepted = scorable_split(spark, base).where(F.col("reason").isNull()).drop("reason")
    return model.score_readings(fitted, accepted)


# --- the minute store and its views -----------------------------------------------------

def _store_rows(spark: SparkSession, base: str) -> DataFrame:
    """Unscored store rows: enough for every view that does not show occupancy."""
    return store.store_rows(_messages(spark, base), room_registry(spark, base))


def _scorer(spark: SparkSession, base: str):
    _, fitted, _ = trained_model(spark, base)
    return lambda rows: model.score_readings(fitted, rows)


def _scored_store(spark: SparkSession, base: str) -> DataFrame:
    return _scorer(spark, base)(_store_rows(spark, base)).select(*S.STORE_COLUMNS)


def upsert_minute_store(spark: SparkSession, base: str) -> DataFrame:
    """The store's rows: registered rooms, last usable delivery per feed, scored by the saved model."""
    return _scored_store(spark, base)


def minute_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return store.minute_snapshots(_scored_store(spark, base))


def snapshot_count(spark: SparkSession, base: str) -> DataFrame:
    return store.snapshot_count(_store_rows(spark, base), room_registry(spark, base))


def snapshot_completeness(spark: SparkSession, base: str) -> DataFrame:
    return store.snapshot_completeness(_store_rows(spark, base))


def latest_state(spark: SparkSession, base: str) -> DataFrame:
    return store.latest_state(_store_rows(spark, base), room_registry(spark, base), enrich=_scorer(spark, base))


def latest_complete_state(spark: SparkSession, base: str) -> DataFrame:
    return store.latest_complete_state(_store_rows(spark, base), enrich=_scorer(spark, base))


def history_page(spark: SparkSession, base: str) -> DataFrame:
    return store.history_page(_store_rows(spark, base), enrich=_scorer(spark, base))


def history_page_summary(spark: SparkSession, base: str) -> DataFrame:
    return store.history_page_summary(_store_rows(spark, base), room_registry(spark, base))


def history_page_rows(spark: SparkSession, base: str) -> DataFrame:
    return store.flatten_snapshots(history_page(spark, base))


def room_status_board(spark: SparkSession, base: str) -> DataFrame:
    return store.room_status_board(latest_complete_state(spark, base))


def occupancy_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return store.occupancy_share_by_hour(_scored_store(spark, base))


def occupancy_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each room's runs of occupied minutes, for usage reports."""
    return store.occupancy_sessions(_scored_store(spark, base))


def site_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return store.site_daily_summary(_scored_store(spark, base))


def _message_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the topics that count towards the store."""
    return readings.counting(readings.message_readings(decode_messages(_messages(spark, base))), room_registry(spark, base))


def append_unseen_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Seen = snapshots from the first half of the delivery span; incoming = from all messages."""
    span = _messages(spark, base).agg(F.min(F.unix_micros("timestamp")).alias("a"), F.max(F.unix_micros("timestamp")).alias("b"))
    cutoff = F.timestamp_micros(span.select((F.col("a") + F.floor((F.col("b") - F.col("a")) / 2)).cast("long")).scalar())
    return readings.first_seen_minutes(_message_readings(spark, base), room_registry(spark, base), cutoff)


def _store_in_two_batches(spark: SparkSession, base: str) -> Writer:
    """A store written as two upserts: the first half of the deliveries, then all."""
    m, reg, scored = _messages(spark, base), room_registry(spark, base), _scorer(spark, base)
    writer = minute_store.writer(spark, scratch_dir(spark, "minute-store"))
    half = m.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).scalar()
    for batch_id, part in enumerate([m.where(F.unix_micros("timestamp") <= half), m]):
        writer.write_batch(minute_store.stored(scored(store.store_rows(part, reg))), batch_id)
    return writer


def compact_minute_store(spark: SparkSession, base: str) -> DataFrame:
    """Write the scored store in two upsert batches, compact it and read it back."""
    writer = _store_in_two_batches(spark, base)
    writer.compact(upto=1)
    return minute_store.read_store(spark, writer.root)


def store_generation_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows, files and bytes of each batch in each generation of a store that was compacted up to its first batch."""
    writer = _store_in_two_batches(spark, base)
    writer.compact(upto=0)
    return generations(spark, writer.root)


def vacuum_minute_store(spark: SparkSession, base: str) -> DataFrame:
    """Per day: entries left after a compacted store's replaced files were deleted, and what that freed."""
    writer = _store_in_two_batches(spark, base)
    writer.compact(upto=1)
    return upkeep.remove_replaced_files(spark, writer, grace_seconds=0)


def rebuild_minute_store(spark: SparkSession, base: str) -> DataFrame:
    """The scored store from the four topics, the light-device polls and the thermostat files still in landing."""
    work = scratch_dir(spark, "rebuilt")
    upkeep.rebuild_store(spark, base, _scorer(spark, base), f"{work}/store", f"{work}/rejects")
    return minute_store.read_store(spark, f"{work}/store")


def fill_missing_readings(spark: SparkSession, base: str) -> DataFrame:
    """Room-minutes that some feeds missed, completed with the room's values of up to 15 minutes before, and scored."""
    found = upkeep.all_readings(spark, base).where(F.col("reason").isNull()).drop("reason")
    entries = _scorer(spark, base)(readings.filled_entries(found, room_registry(spark, base)))
    return entries.select(*S.STORE_COLUMNS, "filled")


def repair_late_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Store entries missing or outdated because messages came late; a store without those messages is repaired."""
    reg, score = room_registry(spark, base), _scorer(spark, base)
    found = upkeep.saved(spark, _message_readings(spark, base), "readings")
    repairs = upkeep.saved(spark, readings.late_repairs(found, reg), "late")
    root = scratch_dir(spark, "live-store")
    minute_store.write_batch(spark, root, score(readings.complete_entries(found.where(readings.punctual()), reg)), 0)
    upkeep.repair_store(spark, repairs, score, root, 1)
    return repairs


def refresh_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Per site: status, newest minutes and counts, refreshed from a written store together with its latest state and history page."""
    root, out = scratch_dir(spark, "minute-store"), scratch_dir(spark, "dashboard")
    minute_store.write_batch(spark, root, _scored_store(spark, base), 0)
    return read_version(spark, out, "summary", upkeep.publish_dashboard(spark, root, room_registry(spark, base), out))


def room_usage_report(spark: SparkSession, base: str) -> DataFrame:
    """Each room's use per local day of its site."""
    return usage.room_usage(_scored_store(spark, base), read_table(spark, base, "sites"))


def model_input_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each model feature has moved between the training file and the live readings."""
    training = model.valid_training_rows(_training(spark, base))
    live = model.scorable_split(dedupe_last_write(spark, base)).where(F.col("reason").isNull())
    return drift.input_drift(upkeep.saved(spark, drift.feature_values(training, live), "features"))


def rescore_minute_store(spark: SparkSession, base: str) -> DataFrame:
    """Per room, what changes in the stored history with a model fitted on all valid training rows.

    The new model is saved beside the old one, and the entries that change are upserted as a new batch.
    """
    root = scratch_dir(spark, "minute-store")
    minute_store.write_batch(spark, root, _scored_store(spark, base), 0)
    path = scratch_dir(spark, "occupancy-model")
    model.save_model(model.train_classifier(model.valid_training_rows(_training(spark, base))), path)
    rows = minute_store.read_store(spark, root).withColumnRenamed("is_occupied", "before")
    both = upkeep.saved(spark, model.score_readings(model.load_model(path), rows), "rescored")
    minute_store.write_batch(spark, root, both.where("before <> is_occupied"), 1)
    return both.groupBy("site_id", "room_id").agg(
        F.count("*").alias("entries"), F.count_if("before").alias("occupied_before"), F.count_if("is_occupied").alias("occupied_after"),
        F.count_if(~F.col("before") & F.col("is_occupied")).alias("now_occupied"), F.count_if(F.col("before") & ~F.col("is_occupied")).alias("now_vacant"))


# --- accounts ----------------------------------------------------------------------------

def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, name)


def validate_signups(spark: SparkSession, base: str) -> DataFrame:
    return A.validate_signups(_t(spark, base, "signups"), _t(spark, base, "accounts"))


def import_accounts(spark: SparkSession, base: str) -> DataFrame:
    return A.import_accounts(_t(spark, base, "accounts"), _t(spark, base, "signups"))


def update_account_table(spark: SparkSession, base: str) -> DataFrame:
    """The account table after registrations, social identities and email verifications, written as one version."""
    out = scratch_dir(spark, "accounts")
    return read_version(spark, out, "accounts", upkeep.update_accounts(spark, base, out))


def apply_verifications(spark: SparkSession, base: str) -> DataFrame:
    return A.apply_verifications(_t(spark, base, "accounts"), _t(spark, base, "verify_clicks"))


def login_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return A.login_outcomes(_t(spark, base, "login_attempts"), _t(spark, base, "accounts"))


def reconcile_social_logins(spark: SparkSession, base: str) -> DataFrame:
    return A.reconcile_social_logins(_t(spark, base, "social_logins"), _t(spark, base, "accounts"))


def assign_usernames(spark: SparkSession, base: str) -> DataFrame:
    ids = _t(spark, base, "social_logins")
    acc = _t(spark, base, "accounts")
    new = A.reconcile_social_logins(ids, acc).where(F.col("outcome") == "new").select("identity_id")
    scratch_dir(spark, "usernames")  # makes sure a reliable checkpoint folder is configured
    return A.assign_usernames(ids.join(new, "identity_id", "left_semi"), acc, checkpoint=lambda df: df.checkpoint())


def match_reset_requests(spark: SparkSession, base: str) -> DataFrame:
    return A.match_reset_requests(_t(spark, base, "reset_requests"), _t(spark, base, "accounts"))


def active_sessions(spark: SparkSession, base: str) -> DataFrame:
    return A.active_sessions(_t(spark, base, "session_events"))


def account_activity(spark: SparkSession, base: str) -> DataFrame:
    return A.account_activity(*[_t(spark, base, name) for name in ("accounts", "login_attempts", "social_logins", "session_events", "reset_requests")])


def account_listing(spark: SparkSession, base: str) -> DataFrame:
    return A.account_listing(_t(spark, base, "accounts"))


def email_case_clashes(spark: SparkSession, base: str) -> DataFrame:
    return A.email_case_clashes(_t(spark, base, "accounts"))


def failed_logins_per_email(spark: SparkSession, base: str) -> DataFrame:
    return A.failed_logins_per_email(_t(spark, base, "login_attempts"))


def distinct_login_emails_approx(spark: SparkSession, base: str) -> DataFrame:
    return A.distinct_login_emails_approx(_t(spark, base, "login_attempts"))
