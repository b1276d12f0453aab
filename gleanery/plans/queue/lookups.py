"""Key-based lookups of stored data for requested cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.keyed_store import KeyedStore
from gleanery.session import materialize
from gleanery.sources.calls import parse_requests
from gleanery.sources.tables import SCRAPE_CALLS
from gleanery.workspace import Workspace


def keyed_city_access(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a keyed store of the queue, venues and run log, and return all data for each requested city.

    A request identifies its city by URL, path or queue key. Unmatched keys are saved and counted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests = parse_requests(
        workspace.read(SCRAPE_CALLS).select("request_json").distinct()
    )
    keys = requests.select(F.explode(F.array("url", "full_path")).alias("lookup_key"))
    keys = materialize(keys.filter("lookup_key != ''").distinct())

    store = KeyedStore(workspace)
    store.prepare()
    matched_cities = store.queue_rows(keys)
    workspace.save(
        "unknown_city_keys",
        keys.join(matched_cities, "lookup_key", "left_anti"),
        report={"keys": F.count("*")},
    )
    return store.everything_about(matched_cities)
