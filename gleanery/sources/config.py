"""The city configuration: named cities with their URLs, regions, and priority and test lists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.errors import JobError
from gleanery.functions import json_values
from gleanery.sources.tables import CITY_CONFIG
from gleanery.workspace import Workspace

CONFIG_FILE = "cities.json"


@dataclass(frozen=True)
class CityConfig:
    """DataFrame views of the configuration. ``document`` is a single row with the raw and parsed JSON."""

    document: DataFrame

    def cities(self) -> DataFrame:
        """Return ``city`` and ``url`` for every configured city."""
        cities_df = self.document.select(
            F.explode(json_values.members("config", "$.cities")).alias("city", "url")
        )
        return cities_df.withColumn("url", json_values.string("url"))

    def regions(self) -> DataFrame:
        """Return ``region`` and ``city`` for each city in a region. An empty region gets one row with a null city."""
        regions_df = self.document.select(
            F.explode(json_values.members("config", "$.regions")).alias(
                "region", "names"
            )
        )
        return regions_df.select(
            "region", F.explode_outer(json_values.strings("names")).alias("city")
        )

    def listed(self, **extra_lists: Column) -> DataFrame:
        """Return ``mode``, ``city`` and its first position (``place``) for the test, priority, all and extra lists."""
        city_lists = {
            "test": json_values.strings("config", "$.test_cities"),
            "priority": json_values.strings("config", "$.priority_cities"),
            # VARIANT sorts object keys, so read them from the raw JSON to preserve their order.
            "all": F.json_object_keys(F.get_json_object("config_json", "$.cities")),
            **extra_lists,
        }
        cities_by_mode = F.create_map(
            *(col for mode, names in city_lists.items() for col in (F.lit(mode), names))
        )
        return (
            self.document.select(F.explode(cities_by_mode).alias("mode", "names"))
            .select("mode", F.posexplode("names").alias("place", "city"))
            .filter("city is not null")
            .groupBy("mode", "city")
            .agg(F.min("place").alias("place"))
        )


def read_config(workspace: Workspace) -> CityConfig:
    """Load the configuration, raising ``JobError`` if it is missing or invalid."""
    config_files = workspace.read(CITY_CONFIG).filter(F.col("file_name") == CONFIG_FILE)
    document = json_values.with_parsed_json(config_files, "config_json", "config")
    checks = document.select(
        F.isnotnull("config"), F.isnotnull(json_values.members("config", "$.cities"))
    ).first()
    if checks is None:
        raise JobError(f"the configuration {CONFIG_FILE} is missing")
    is_json, has_cities = checks
    if not is_json:
        raise JobError(f"the configuration {CONFIG_FILE} is not valid JSON")
    if not has_cities:
        raise JobError(f"the configuration {CONFIG_FILE} has no object 'cities'")
    return CityConfig(document)
