"""Landing granules: fetching listed URLs, and listing files already in a folder.

Fetching is spread over tasks with mapInPandas: each task downloads its URLs
with a bearer token, retries failures with exponential back-off, writes each
payload under its last path segment in the target folder (an idempotent
write: a rerun overwrites the same name) and reports one status row per URL.
The transport is a parameter so tests and other protocols can supply one.
"""

from __future__ import annotations

import itertools
import logging
import os
import re
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.functions import times as TM
from carbonlens.operators.broadcast import stored
from carbonlens.session import shared_dir
from carbonlens.sources.granules import manifest
from carbonlens.sources.tables import Archive, table_path

log = logging.getLogger(__name__)

# (url, token) -> (HTTP status, payload bytes)
Transport = Callable[[str, str | None], tuple[int | None, bytes]]

STATUS_COLUMNS = ["url", "path", "status", "attempts", "bytes", "error"]
FETCH_SCHEMA = "url string, path string, status int, attempts int, bytes long, error string"


def http_transport(url: str, token: str | None) -> tuple[int, bytes]:
    req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"} if token else {})
    try:
        with urllib.request.urlopen(req, timeout=120) as r:
            return r.status, r.read()
    except urllib.error.HTTPError as e:  # an answer, if not the file: its status is reported
        return e.code, b""


def _fetch_one(url: str, out_dir: str, token: str | None, transport: Transport, retries: int, wait_s: float):
    name = url.rstrip("/").rsplit("/", 1)[-1]
    path = os.path.join(out_dir, name)
    err, status = None, None
    for attempt in range(1, retries + 1):
        try:
            status, payload = transport(url, token)
            if status == 200:
                tmp = f"{path}.part-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(payload)
                os.replace(tmp, path)
                return (url, path, status, attempt, len(payload), None)
            err = f"HTTP {status}"
        except Exception as e:  # network errors are retried, then reported
            status, err = None, repr(e)
        if attempt < retries:
            time.sleep(wait_s * (2 ** (attempt - 1)))
    return (url, None, status, retries, 0, err)


def _addresses(urls: DataFrame) -> DataFrame:
    return urls.select(F.trim("url").alias("url")).where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()


def fetch(
    urls: DataFrame,
    out_dir: str,
    token: str | None = None,
    transport: Transport = http_transport,
    retries: int = 3,
    wait_s: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Download every non-blank URL of `urls` (column url) into `out_dir`; one status row per URL.

    `out_dir` must be a folder every executor can write to (a shared mount).
    """
    u = _addresses(urls)
    if partitions:
        u = u.repartition(partitions, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(out_dir, exist_ok=True)
        for b in batches:
            rows = [_fetch_one(x, out_dir, token, transport, retries, wait_s) for x in b["url"]]
            yield pd.DataFrame(rows, columns=STATUS_COLUMNS)

    return u.mapInPandas(run, FETCH_SCHEMA)


def replayed(answers: list[dict]) -> Transport:
    """A transport that gives recorded answers (attempt, status, body) to one address, by number of the request."""
    by_attempt = {a["attempt"]: a for a in answers}
    requests = itertools.count(1)

    def transport(url: str, token: str | None) -> tuple[int | None, bytes]:
        answer = by_attempt.get(next(requests))
        if answer is None or answer["status"] is None:
            raise ConnectionError("no connection")
        return answer["status"], answer["body"] or b""

    return transport


def fetch_recorded(urls: DataFrame, replies: DataFrame, out_dir: str, retries: int = 3) -> DataFrame:
    """As `fetch`, but with the archive's recorded replies (url, attempt, status, body) instead of a network."""
    asked = replies.where(F.col("attempt").between(1, retries)).dropDuplicates(["url", "attempt"])
    answers = asked.groupBy("url").agg(F.collect_list(F.struct("attempt", "status", "body")).alias("answers"))
    u = _addresses(urls).join(answers, "url", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(out_dir, exist_ok=True)
        for b in batches:
            known = [[] if a is None else a for a in b["answers"]]
            rows = [_fetch_one(x, out_dir, None, replayed(a), retries, 0.0) for x, a in zip(b["url"], known)]
            yield pd.DataFrame(rows, columns=STATUS_COLUMNS)

    return u.mapInPandas(run, FETCH_SCHEMA)


def fetch_granules(spark: SparkSession, data_dir: str, retries: int = 3) -> DataFrame:
    """Download every listed granule from the archive's recorded replies; one status row per address."""
    urls = manifest(Archive(spark, data_dir).listing_pages)
    replies = spark.read.parquet(table_path(data_dir, "replies"))
    folder = f"{shared_dir(spark)}/landed-{uuid.uuid4().hex}"
    report = stored(fetch_recorded(urls, replies, re.sub(r"^file:/+", "/", folder), retries), "fetched")
    failed = {r["status"]: r["count"] for r in report.where("path is null").groupBy("status").count().collect()}
    if failed:
        log.warning("addresses not fetched, by status: %s", failed)
    return report


def list_granule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Granule files (*.nc4) in a folder with size and observation year, without reading their content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.nc4")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    name = F.substring_index("path", "/", -1)
    return files.select(name.alias("source_file"), "path", F.col("length").alias("size_bytes"), "modificationTime").withColumn(
        "year", TM.obs_year(F.col("source_file"))
    )
