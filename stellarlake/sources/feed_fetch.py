"""Backfill of the approach feed: one request per run date, each covering 8 dates.

Windows are a DataFrame of run dates; ``repartition(n)`` caps how many requests run at once,
and ``mapInPandas`` calls the fetch function on executors. The fetch function is injected, so
tests and replays can serve stored responses and the network client stays outside the job.
Responses are stamped with their source and fetch time and landed as raw documents; the API key
never enters a stored row.
"""

import datetime as dt
import json
from typing import Callable, Iterator
from urllib.parse import urlencode
from urllib.request import urlopen

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.constants import APPROACHES, FEED_SOURCE, FEED_WINDOW_DAYS
from stellarlake.operators import landing_views
from stellarlake.operators.approaches import feed_files, scan_feed_snapshots
from stellarlake.schemas import LANDING_SCHEMA
from stellarlake.sources import raw_store

Fetch = Callable[[str, str], str]


def run_windows(spark: SparkSession, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """One row per run date: the window it requests, start to start + 7 days inclusive."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(first_run), F.lit(last_run))).alias("run_date")).select(
        "run_date", F.col("run_date").alias("start_date"),
        F.date_add("run_date", FEED_WINDOW_DAYS).alias("end_date"))


def http_fetcher(base_url: str, api_key: str, timeout: float = 30.0) -> Fetch:
    """A fetch function for the public feed endpoint; raises on HTTP errors."""
    def fetch(start: str, end: str) -> str:
        query = urlencode({"start_date": start, "end_date": end, "api_key": api_key})
        with urlopen(f"{base_url}?{query}", timeout=timeout) as response:
            return response.read().decode("utf-8")
    return fetch


def _responses(fetch: Fetch, fetched: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches):
        for windows in batches:
            payloads = []
            for start in windows["start_date"]:
                end = start + dt.timedelta(days=FEED_WINDOW_DAYS)
                doc = json.loads(fetch(start.isoformat(), end.isoformat()))
                payloads.append(json.dumps(doc | {"_ingestion_ts": fetched, "_source": FEED_SOURCE}))
            yield pd.DataFrame({"file_path": windows["file_path"], "payload": payloads})
    return run


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of the fewest windows, taken in order, that cover the sorted dates of a row."""
    for batch in batches:
        for missing in batch.column("missing"):
            days = missing.values.cast(pa.int32()).to_numpy()
            starts, at = [], 0
            while at < len(days):
                starts.append(days[at])
                at = np.searchsorted(days, days[at] + FEED_WINDOW_DAYS, "right")
            yield pa.RecordBatch.from_pydict({"start_date": pa.array(starts, pa.int32()).cast(pa.date32())})


def gap_windows(landing: DataFrame) -> DataFrame:
    """Windows to request for the dates that no well-formed document lists.

    Only dates between the earliest and the latest listed one can be missing. Each window starts at
    the earliest missing date that those before it leave; the task that places them sees one value a
    calendar day.
    """
    key = F.explode(F.map_keys("doc.near_earth_objects")).alias("key")
    day = F.when(F.col("key").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("key", "yyyy-MM-dd"))
    listed = feed_files(landing).where("NOT malformed").select(key).select(day.alias("day")).where("day IS NOT NULL").distinct()
    missing = listed.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.collect_set("day").alias("listed")) \
        .where("first IS NOT NULL").select(F.array_except(F.sequence("first", "last"), "listed").alias("missing"))
    return missing.mapInArrow(_windows, "start_date date").withColumn("end_date", F.date_add("start_date", FEED_WINDOW_DAYS))


def fill_gaps(spark: SparkSession, landing: DataFrame, fetch: Fetch, run_time: dt.datetime, store: str,
              concurrency: int = 4) -> DataFrame:
    """Fetch the dates that neither ``landing`` nor the raw store at ``store`` lists, and land the responses there.

    Returns one row per request: its dates, the landed file and how many ``entries`` it holds. Running
    again requests nothing, unless the service left a date out.
    """
    known = landing.select(*LANDING_SCHEMA.names)
    earlier = raw_store.read_if_any(spark, store)
    if earlier is not None:
        known = known.unionByName(earlier.where(F.col("feed") == APPROACHES).select(*LANDING_SCHEMA.names))
    windows = gap_windows(known).checkpoint()
    landed = backfill(spark, windows, fetch, run_time, store, concurrency)
    return request_files(windows, run_time).join(scan_feed_snapshots(landed).select("file_path", "entries"), "file_path") \
        .select("start_date", "end_date", "entries", "file_path")


def request_files(windows: DataFrame, run_time: dt.datetime, shard: str = "c000") -> DataFrame:
    """Windows with the path at which the response to each lands."""
    path = F.concat(F.lit(f"neo/{shard}/"), F.date_format("start_date", "yyyy/MM/dd"),
                    F.lit(f"/neo_raw_{run_time.astimezone(dt.timezone.utc):%Y%m%d_%H%M%S}.json"))
    return windows.select("start_date", "end_date", path.alias("file_path"))


def backfill(spark: SparkSession, windows: DataFrame, fetch: Fetch, run_time: dt.datetime, store: str,
             concurrency: int = 4, shard: str = "c000") -> DataFrame:
    """Fetch windows, land each response in the raw store at ``store`` and return the stored rows.

    ``run_time`` (UTC, with zone) names the files, whose folders carry the start dates. Running again
    with the same time requests only windows that are not stored yet.
    """
    stamp = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    files = request_files(windows, run_time, shard).drop("end_date")
    responses = raw_store.not_stored(spark, files, store).repartition(concurrency) \
        .mapInPandas(_responses(fetch, stamp.isoformat()), "file_path string, payload string") \
        .withColumn("landed_at", F.lit(run_time))
    raw_store.append_raw_documents(
        spark, landing_views.stamped_documents(responses, APPROACHES, FEED_SOURCE), store)
    return raw_store.read_raw_documents(spark, store).join(files, "file_path", "left_semi")
