"""Data quality checks for flat venue records. Records are first deduplicated by ``record_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns, record
from gleanery.functions.numbers import success_rate
from gleanery.functions.text import null_if_empty, strip
from gleanery.functions.venues import has_coordinates, are_valid_coordinates
from gleanery.operators import rules, venue_table
from gleanery.operators.ordering import deduplicate_by_id
from gleanery.sinks.routing import write_routed
from gleanery.sources.tables import SCRAPED_VENUES
from gleanery.workspace import Workspace

COORDINATE_DECIMAL_PLACES = 6


def check_restaurant_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the venue table constraints that each scraped record violates.

    A record is also flagged as a 'duplicate' if its venue appeared earlier in the same run. Valid and quarantined
    records are written separately, and violation counts are reported per rule.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    constraints = venue_table.constraints()
    checked_df = rules.apply_rules(
        deduplicate_by_id(workspace.read(SCRAPED_VENUES), "record_id"), constraints
    )
    checked_df = rules.check_unique(
        checked_df, ["run_id", "venue_id"], "record_id", among=constraints["venue_id"]
    )
    violation_counts = rules.counts_per_rule([*constraints, rules.DUPLICATE])
    return write_routed(
        workspace, "checked_records", checked_df, report=violation_counts
    ).select("record_id", "venue_id", "violations", "valid")


def nest_venue_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert valid flat records to a nested schema, and quarantine invalid records with their violations.

    Also write a report with each run's found, successful and failed record counts and its success rate.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rating = F.col("rating")
    review_count = F.col("review_count")
    validation_rules = {
        "name": F.col("name") != "",
        "rating": rules.allow_null(rating, rating.between(0, 5)),
        "review_count": rules.allow_null(review_count, review_count >= 0),
        "coordinates": ~has_coordinates()
        | are_valid_coordinates(F.col("latitude"), F.col("longitude")),
    }
    records_df = deduplicate_by_id(
        workspace.read(SCRAPED_VENUES), "record_id"
    ).withColumn("name", strip("name"))
    address = {
        "full_address": "address",
        "city": "city_name",
        "state": "state_name",
        "country": "country_code",
    }
    coordinates = {
        name: F.round(name, COORDINATE_DECIMAL_PLACES)
        for name in ("latitude", "longitude")
    }
    nested_df = rules.apply_rules(records_df, validation_rules).select(
        "record_id",
        "venue_id",
        "name",
        "rating",
        "review_count",
        *alias_columns(
            address=record(
                **{field: null_if_empty(column) for field, column in address.items()}
            ),
            coordinates=F.when(has_coordinates(), record(**coordinates)),
            contact=record(
                phone=null_if_empty("phone"), website=null_if_empty("website")
            ),
            features=F.coalesce("features", F.array()),
        ),
        "run_id",
        "violations",
        "valid",
    )
    written_df = write_routed(workspace, "nested_venues", nested_df)

    total_count = F.count("*")
    valid_count = F.count_if("valid")
    metrics = alias_columns(
        found=total_count,
        successful=valid_count,
        failed=total_count - valid_count,
        success_rate=success_rate(valid_count, total_count),
    )
    workspace.save(
        "reports/nested_venues_per_run",
        written_df.groupBy("run_id").agg(*metrics),
        "json",
    )
    return rules.accepted(written_df).drop("run_id")
