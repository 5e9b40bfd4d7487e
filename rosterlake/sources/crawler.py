"""Rate-limited crawler: crawl sites concurrently, one request at a time per site, and stop on a site once blocked.

Requests are sent in batches of a fixed size per site. Each batch is appended to the crawl log before the next begins,
so losing an executor repeats at most its share of one batch, regardless of the length of a site's queue.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.functions.web import BLOCKED_STATUSES, is_blocked, extract_host
from rosterlake.model import PAGE_FETCHES
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.ordering import number_rows
from rosterlake.operators.sizing import core_count
from rosterlake.scratch import materialize
from rosterlake.sources import http_client
from rosterlake.sources.store import Store

cloudpickle.register_pickle_by_value(http_client)

MIN_REQUEST_DELAY = timedelta(seconds=5)
MAX_REQUEST_DELAY = timedelta(seconds=15)

# Tasks spend most of their time waiting, so each can crawl this many sites concurrently.
_MAX_CONCURRENT_SITES = 32

Fetcher = Callable[[dict, datetime], http_client.FetchResponse]


def schedule_requests(pages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign `request_no` within each `site` by `order_by`, and a `pause_seconds` delay with deterministic jitter."""
    max_jitter_ms = (MAX_REQUEST_DELAY - MIN_REQUEST_DELAY) // timedelta(milliseconds=1)
    requests = pages.withColumns(
        {
            "site": extract_host("url"),
            "pause_seconds": MIN_REQUEST_DELAY.total_seconds()
            + F.pmod(F.xxhash64("url"), max_jitter_ms + 1) / 1000,
        }
    )
    return number_rows(requests, ["site"], order_by, "request_no")


def crawl(
    requests: DataFrame,
    output: Store,
    fetch: Fetcher,
    start_time: datetime,
    wave_size: int = 360,
) -> DataFrame:
    """Send the scheduled requests from `start_time` on, append the responses to the crawl log, and return them.

    `wave_size` is the batch size per site. At ten seconds per request, the default batch takes an hour.
    """
    output.create(PAGE_FETCHES)
    first_id = (
        output.read(PAGE_FETCHES)
        .selectExpr("coalesce(max(fetch_id), 0) + 1")
        .first()[0]
    )
    queue = materialize(
        requests.withColumn("fetch_id", first_id + F.monotonically_increasing_id())
    )
    active_sites = (
        queue.select("site").distinct().withColumn("last_at", F.lit(start_time))
    )
    offset = 0
    while True:
        next_requests = queue.where(
            F.col("request_no").between(offset + 1, offset + wave_size)
        )
        request_batch = lookup_join(next_requests, active_sites, "site", "inner")
        if request_batch.isEmpty():
            return output.read(PAGE_FETCHES).where(F.col("fetch_id") >= first_id)
        responses = materialize(_fetch_batch(request_batch, fetch))
        output.append(PAGE_FETCHES, responses)
        active_sites = (
            responses.groupBy("site")
            .agg(
                F.max("fetched_at").alias("last_at"),
                F.count_if(is_blocked()).alias("refusals"),
            )
            .where("refusals = 0")
            .drop("refusals")
        )
        offset += wave_size


def _fetch_batch(request_batch: DataFrame, fetch: Fetcher) -> DataFrame:
    schema = StructType.fromDDL(f"{PAGE_FETCHES.schema}, site string")
    arrow_schema = to_arrow_schema(schema)

    def crawl_site(requests: list[dict]) -> pa.RecordBatch:
        log_rows = []
        last_fetched_at = requests[0]["last_at"]
        for request in requests:
            response = fetch(
                request,
                last_fetched_at.astimezone(UTC)
                + timedelta(seconds=request["pause_seconds"]),
            )
            log_rows.append(request | response._asdict())
            last_fetched_at = response.fetched_at
            if response.status in BLOCKED_STATUSES:
                break
        return pa.RecordBatch.from_pylist(log_rows, arrow_schema)

    def crawl_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests_by_site = defaultdict(list)
        for batch in batches:
            for request in batch.to_pylist():
                requests_by_site[request["site"]].append(request)
        with ThreadPoolExecutor(_MAX_CONCURRENT_SITES) as pool:
            yield from pool.map(crawl_site, requests_by_site.values())

    # A batch is small but slow to process, so set the partition count explicitly; AQE would coalesce it to one.
    partitioned = request_batch.repartition(
        core_count(request_batch), "site"
    ).sortWithinPartitions("request_no")
    return partitioned.mapInArrow(crawl_partition, schema)
