"""Live polling of light devices as a Structured Streaming source.

Each micro-batch polls for the newest minute. Minutes missed before it, during a stop or a slow
batch, are not polled for: an answer holds the device's last readings, from which
``roomwise.operators.devices.missed_light_readings`` makes up for them. Rooms are split into
groups, one input partition each, so polling runs on executors in parallel; each room is asked
up to ``retries`` times, ``retry_seconds`` apart, until its answer's last reading belongs to the
minute being polled. Every answer (or timeout) becomes one
raw poll row, the same shape as the ``light_polls`` table, so fresh readings are chosen
downstream by ``roomwise.operators.devices.fresh_light_readings`` and raw answers are
landed before anything is derived from them.

The HTTP call is a small function ``fetch(room_id) -> (status_code, body)``; deployments
use ``http_fetcher(endpoint)`` and tests pass their own.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

POLL_SCHEMA = "poll_id LONG, room_id STRING, polled_at TIMESTAMP, status_code INT, body STRING"

Fetch = Callable[[str], tuple]


def http_fetcher(endpoint: str, timeout: float = 5.0) -> Fetch:
    """GET ``{endpoint}/{room_id}``; a timeout or connection failure gives (None, None)."""
    def fetch(room_id: str):
        try:
            with urllib.request.urlopen(f"{endpoint.rstrip('/')}/{room_id}", timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return fetch


def _is_fresh(status, body, minute: dt.datetime) -> bool:
    """The answer's last reading is the reading of ``minute`` (a UTC minute)."""
    if status != 200 or not body:
        return False
    try:
        items = json.loads(body).get("measurements") or []
        last = dt.datetime.fromisoformat(items[-1]["timestamp"].rstrip("Z").replace(" ", "T"))
        return last == minute.replace(tzinfo=None)
    except (ValueError, TypeError, KeyError, IndexError, AttributeError):
        return False


class _Minutes(InputPartition):
    """Rooms to poll for one minute; ``first`` is the place of the first one in the list of all rooms."""

    def __init__(self, minute: int, first: int, rooms: list[str]):
        self.minute, self.first, self.rooms = minute, first, rooms


class LightDeviceReader(DataSourceStreamReader):
    def __init__(self, rooms: list[str], fetch: Fetch, retries: int, retry_seconds: float, group_size: int,
                 clock: Callable[[], float], start_minute: int | None):
        self.rooms, self.fetch, self.retries, self.retry_seconds = rooms, fetch, retries, retry_seconds
        self.group_size, self.clock = group_size, clock
        self.start_minute = start_minute

    def _now_minute(self) -> int:
        return int(self.clock() // 60)

    def initialOffset(self) -> dict:
        first = self.start_minute if self.start_minute is not None else self._now_minute()
        return {"minute": first - 1}

    def latestOffset(self) -> dict:
        return {"minute": self._now_minute()}

    def partitions(self, start: dict, end: dict):
        if end["minute"] <= start["minute"]:
            return []
        return [_Minutes(end["minute"], i, self.rooms[i:i + self.group_size]) for i in range(0, len(self.rooms), self.group_size)]

    def commit(self, end: dict) -> None:
        pass

    def read(self, partition: _Minutes) -> Iterator[tuple]:
        """Poll the rooms side by side, so that a dead device does not hold up the others."""
        places = range(partition.first, partition.first + len(partition.rooms))
        with ThreadPoolExecutor(max(1, len(partition.rooms))) as pool:
            for answers in pool.map(lambda place, room: self._poll(partition.minute, place, room), places, partition.rooms):
                yield from answers

    def _poll(self, number: int, place: int, room: str) -> list[tuple]:
        minute, answers = dt.datetime.fromtimestamp(number * 60, dt.timezone.utc), []
        for attempt in range(self.retries):
            polled_at = max(minute, dt.datetime.fromtimestamp(self.clock(), dt.timezone.utc))
            status, body = self.fetch(room)
            # Unique per minute, room and attempt, and the same when a batch is replayed.
            answers.append(((number << 34) | (place << 8) | attempt, room, polled_at, status, body))
            if _is_fresh(status, body, minute):
                break
            if attempt + 1 < self.retries:
                time.sleep(self.retry_seconds)
        return answers


class LightDeviceSource(DataSource):
    """``spark.readStream.format("light_devices")`` with options ``rooms`` (comma list), ``endpoint``,
    ``retries`` (12), ``retry_seconds`` (1), ``group_size`` (50) and ``start_minute`` (epoch minutes).

    Subclasses may override ``fetcher()`` and ``clock()`` (used by tests).
    """

    @classmethod
    def name(cls) -> str:
        return "light_devices"

    def schema(self) -> str:
        return POLL_SCHEMA

    def fetcher(self) -> Fetch:
        return http_fetcher(self.options["endpoint"])

    def clock(self) -> Callable[[], float]:
        return time.time

    def streamReader(self, schema) -> LightDeviceReader:
        o = self.options
        rooms = [r for r in o.get("rooms", "").split(",") if r]
        start = o.get("start_minute")
        return LightDeviceReader(rooms, self.fetcher(), int(o.get("retries", 12)), float(o.get("retry_seconds", 1)),
                                 int(o.get("group_size", 50)), self.clock(), int(start) if start else None)
