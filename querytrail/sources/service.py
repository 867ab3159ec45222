"""A source that fetches from the live history service on the executors."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from querytrail.folders import Folder
from querytrail.operators.records import log_out_of_range_timestamps
from querytrail.scratch import materialize, create_scratch_folder
from querytrail.sources import service_client
from querytrail.sources.json_records import accepted, rejected
from querytrail.sources.pages import get_latest_fetched, parse_page_records
from querytrail.sources.request import PAGE_SIZE, FetchRequest
from querytrail.tables import BatchLog

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(service_client)

IDS_PER_LISTING = 100


@dataclass(frozen=True)
class LiveService:
    """Splits a request into paginated listings and fetches ``connections`` of them in parallel.

    Pagination within a listing is sequential, so the time range is split into small slices up front. Adjacent
    slices go to different connections to reduce skew from busy periods. No page is requested twice. Set
    ``connections`` to fit the service's rate limit. Records that fail schema validation go to ``quarantine``.
    The service always returns the current state, so a request's ``as_of`` has no effect.
    """

    spark: SparkSession
    client: service_client.ServiceClient
    quarantine: BatchLog
    connections: int = 8
    listings_per_connection: int = 16

    def current_user_id(self) -> int | None:
        return self.client.current_user_id()

    def fetch(self, request: FetchRequest, folder: Folder | None = None) -> DataFrame:
        """Fetch the requested records, materializing responses in ``folder`` so later steps never call the service."""
        folder = folder or create_scratch_folder(self.spark, "fetch")
        request = request.with_stored_ids(folder)
        parsed = materialize(
            parse_page_records(self._download(request, folder)), folder
        )
        self.quarantine.put(rejected(parsed))
        log_out_of_range_timestamps(accepted(parsed))
        return request.raw_fields(request.matching(get_latest_fetched(parsed)))

    def _download(self, request: FetchRequest, folder: Folder) -> DataFrame:
        fetch_partition = partial(
            service_client.fetch_listings,
            client=self.client,
            filters={f"{field}s": ids for field, ids in request.listed_ids().items()},
            options={
                "max_results": PAGE_SIZE,
                "include_metrics": str(request.include_metrics).lower(),
            },
        )
        partition_id = (col("listing") % self.connections).cast("int")
        partitioned_listings = self._listings(request).repartitionById(
            self.connections, partition_id
        )
        pages = materialize(
            partitioned_listings.mapInArrow(
                fetch_partition, from_arrow_schema(service_client.FETCHED_PAGE_SCHEMA)
            ),
            folder,
        )
        log.info("Fetched %s to %s", request.start, request.end)
        return pages.withColumns(
            {"page_id": struct("listing", "page_no"), "http_status": lit(200)}
        )

    def _listings(self, request: FetchRequest) -> DataFrame:
        """Build numbered listings that cover the request without overlap.

        Each listing has a time slice and one hash bucket per DataFrame filter, encoded in its number in mixed radix.
        """
        id_filters = request.tabled_ids()
        bucket_counts = {
            field: max(1, math.ceil(ids.count() / IDS_PER_LISTING))
            for field, ids in id_filters.items()
        }
        num_combinations = math.prod(bucket_counts.values())
        range_ms = max(request.last_ms - request.first_ms + 1, 0)
        slice_ms = max(
            1,
            min(
                range_ms,
                math.ceil(
                    range_ms
                    * num_combinations
                    / (self.connections * self.listings_per_connection)
                ),
            ),
        )

        slice_start = (
            lit(request.first_ms).cast("long")
            + floor(col("listing") / num_combinations) * slice_ms
        )
        slice_bounds = {
            "first_ms": slice_start,
            "last_ms": least(slice_start + slice_ms - 1, lit(request.last_ms)),
        }
        listings = (
            self.spark.range(math.ceil(range_ms / slice_ms) * num_combinations)
            .toDF("listing")
            .withColumns(slice_bounds)
        )
        radix = 1
        for field, num_buckets in bucket_counts.items():
            bucketed_ids = id_filters[field].groupBy(
                pmod(xxhash64(field), lit(num_buckets)).alias("group")
            )
            listings = listings.withColumn(
                "group", floor(col("listing") / radix) % num_buckets
            )
            listings = listings.join(
                bucketed_ids.agg(collect_list(field).alias(f"{field}s")), "group"
            ).drop("group")
            radix *= num_buckets
        return listings
