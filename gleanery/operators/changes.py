"""Change detection between snapshots of the same city or venue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import (
    matching_labels,
    alias_columns,
    fill_null,
    record,
)
from gleanery.functions.paths import city_path
from gleanery.functions.text import null_if_empty
from gleanery.keys import PAGE_ORDER, RECORD_ORDER, RUN
from gleanery.operators.joins import skew_safe_join
from gleanery.operators.ordering import (
    running_max,
    last_per_key,
    total,
    add_running_aggregates,
)
from gleanery.operators.venue_details import menu_price
from gleanery.session import materialize

_COMPARED_FIELDS = ("name", "type", "price_range")


def diff_snapshots(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each city's latest run with the stored venues and return those that are new, gone or changed."""
    compared_fields = record(
        name="name", type="type", price_range=null_if_empty("price_range")
    )
    records = records.filter("venue_id != ''").select(
        "city_path", "run_id", "venue_id", *RECORD_ORDER, compared_fields.alias("new")
    )
    latest_runs = materialize(
        records.groupBy("city_path").agg(
            F.max_by("run_id", F.struct(*RECORD_ORDER)).alias("run_id")
        )
    )
    latest_run_records = skew_safe_join(
        records, latest_runs, ["city_path", "run_id"], "left_semi"
    )
    new_snapshot = last_per_key(
        latest_run_records, ["city_path", "venue_id"], RECORD_ORDER
    )
    stored = stored.select(
        city_path("city_path").alias("city_path"),
        "venue_id",
        compared_fields.alias("old"),
    )
    old_snapshot = skew_safe_join(
        stored, latest_runs.select("city_path"), ["city_path"], "left_semi"
    )

    in_both = F.isnotnull("old") & F.isnotnull("new")
    change_flags = {
        name: in_both & ~F.equal_null(f"old.{name}", f"new.{name}")
        for name in _COMPARED_FIELDS
    }
    return (
        new_snapshot.join(old_snapshot, ["city_path", "venue_id"], "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            "city_path",
            "venue_id",
            *alias_columns(
                change=F.when(in_both, "changed")
                .when(F.isnull("old"), "new")
                .otherwise("gone"),
                changed_fields=matching_labels(change_flags),
                old_price="old.price_range",
                new_price="new.price_range",
            ),
        )
    )


def detect_presence_events(records: DataFrame) -> DataFrame:
    """Detect additions, closures, reopenings and price changes between each city's consecutive runs.

    Each venue observation is keyed by both its own run number and the next, and the two sides are full outer
    joined. This avoids a cross join of venues with runs in which they neither appear nor disappear.
    """
    records = records.filter("venue_id != ''")
    run_starts = records.groupBy("city_path", "run_id").agg(
        F.min("scraped_at").alias("started_at")
    )
    runs = add_running_aggregates(
        run_starts, ["city_path"], ["started_at", "run_id"], run_no=total(F.lit(1))
    )
    runs = materialize(runs.drop("started_at"))

    observations = records.groupBy("city_path", "run_id", "venue_id").agg(
        F.max_by(
            record(price=null_if_empty("price_range")), F.struct(*RECORD_ORDER)
        ).alias("sighting")
    )
    observations = materialize(
        skew_safe_join(observations, runs, ["city_path", "run_id"], "inner").drop(
            "run_id"
        )
    )
    venue_keys = ["city_path", "venue_id"]
    current = observations.withColumnRenamed("sighting", "now")
    previous = observations.selectExpr(
        *venue_keys, "run_no + 1 as run_no", "sighting as before"
    )
    changed = current.join(previous, [*venue_keys, "run_no"], "full").filter(
        "run_no > 0 and (now is null or before is null or now.price != before.price)"
    )

    first_runs = observations.groupBy(*venue_keys).agg(
        F.min("run_no").alias("first_run_no")
    )
    event = (
        F.when(F.isnull("now"), "closed")
        .when(F.isnotnull("before"), "price_changed")
        .when(F.expr("run_no = first_run_no"), "added")
        .otherwise("reopened")
    )
    return skew_safe_join(
        skew_safe_join(changed, runs, ["city_path", "run_no"], "inner"),
        first_runs,
        venue_keys,
    ).select(
        "city_path",
        "run_id",
        "venue_id",
        *alias_columns(event=event, old_price="before.price", new_price="now.price"),
    )


def add_venue_churn(
    records: DataFrame, runs: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add each run's distinct ``venues`` count and how many ``appeared`` or ``vanished`` since the city's previous run."""
    observations = materialize(
        records.filter("venue_id != ''").select(*RUN, "venue_id").distinct()
    )
    venue_counts = observations.groupBy(*RUN).agg(F.count("*").alias("venues"))
    runs_with_counts = runs.join(venue_counts, list(RUN), "left").fillna(0, ["venues"])
    previous_run = running_max(
        record(place=F.struct(*order_by), run_id="run_id", venues="venues")
    )
    runs = materialize(
        add_running_aggregates(
            materialize(runs_with_counts), ["city_path"], order_by, before=previous_run
        )
    )

    next_runs = runs.select(
        "city_path", *alias_columns(run_id="before.run_id", next_run_id="run_id")
    )
    previous_venues = skew_safe_join(observations, next_runs, RUN, "inner").selectExpr(
        "next_run_id as run_id", "city_path", "venue_id"
    )
    retained_counts = (
        observations.join(previous_venues, previous_venues.columns, "left_semi")
        .groupBy(*RUN)
        .agg(F.count("*").alias("stayed"))
    )
    num_retained = F.when(F.isnotnull("before"), fill_null("stayed", 0))
    return runs.join(retained_counts, list(RUN), "left").withColumns(
        {
            "appeared": F.col("venues") - num_retained,
            "vanished": F.col("before.venues") - num_retained,
        }
    )


def detect_menu_events(menus: DataFrame) -> DataFrame:
    """Detect dishes added, removed or repriced between consecutive fetches of pages with a ``menu`` column."""
    pages = materialize(menus.withColumn("menu", _extract_named_dishes(F.col("menu"))))
    pages_with_previous = add_running_aggregates(
        pages, ["url"], PAGE_ORDER, previous=running_max(F.struct(*PAGE_ORDER, "menu"))
    )

    def find_dish(menu_column: str) -> Column:
        return F.get(
            menu_column,
            F.array_position(f"{menu_column}.dish", F.col("dish")).cast("int") - 1,
        )

    return (
        pages_with_previous.filter("previous is not null")
        .withColumn("dish", F.explode(F.array_union("previous.menu.dish", "menu.dish")))
        .withColumns({"old": find_dish("previous.menu"), "new": find_dish("menu")})
        .filter(~F.equal_null("old", "new"))
        .select(
            "page_id",
            "dish",
            "url",
            *alias_columns(
                change=F.when(F.isnull("old"), "added")
                .when(F.isnull("new"), "removed")
                .otherwise("repriced"),
                old_price="old.price",
                new_price="new.price",
            ),
        )
    )


def _extract_named_dishes(menu: Column) -> Column:
    dishes = F.transform(
        menu,
        lambda item: record(dish=item["dish"], price=menu_price(item["price_text"])),
    )
    return F.filter(dishes, lambda item: item["dish"] != "")
