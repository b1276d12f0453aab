"""Streaming jobs that write venue tables. Late-arriving rows are never dropped for lateness."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.expressions import alias_columns
from gleanery.keys import CARD_ORDER, RECORD_ORDER
from gleanery.operators import cards, profiles, rules, venue_table
from gleanery.operators.joins import KeyedBatch
from gleanery.operators.ordering import last_per_key
from gleanery.session import materialize, ensure_parallelism, run_concurrently
from gleanery.sources.responses import failure_sample, unwrap_responses
from gleanery.sources.tables import (
    LISTING_RESPONSES,
    RESTAURANTS,
    SCRAPED_VENUES,
    VENUE_PROFILES,
    Table,
)
from gleanery.streaming.keyed_state import deduplicate_stream
from gleanery.streaming.lateness import ArrivingKeys
from gleanery.streaming.runner import TableStreamSource
from gleanery.workspace import Workspace

INGESTED_CARDS = Table(
    "ingested_cards",
    "venue_id string, card struct<scraped_at: timestamp, response_id: bigint, card_no: int>",
    key="venue_id",
)
FIRST_SIGHTINGS = Table(
    "first_sightings",
    "venue_id string, record_id bigint, name string, city_path string, scraped_at timestamp",
    key="venue_id",
)
STATUS_HISTORY = Table(
    "venue_status_history",
    "profile_id bigint, venue_id string, scraped_at timestamp, operational_status string, batch string",
    key="profile_id",
    looked_up_by="venue_id",
)
VENUE_STATUS = Table(
    "venue_status",
    """venue_id string, operational_status string, last_seen timestamp, sightings bigint, closures bigint,
    reopenings bigint""",
    key="venue_id",
)


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest listing responses into the venue table: unwrap, extract, validate and upsert each batch.

    The sort key of each venue's latest card is stored, so a late response never overwrites a newer
    one. A batch reads and rewrites only its venues' buckets. Ten minutes is a good polling interval.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def ingest_batch(batch_df: DataFrame, tag: str) -> None:
        context_cols = ["response_id", "city_path", "page_number", "scraped_at"]
        extracted_cols = alias_columns(
            body_start=failure_sample(),
            cards=cards.extract_flat_cards(
                "markup", cards.LONG_CLASS_LAYOUT, need_id=True
            ),
        )
        responses_df = unwrap_responses(ensure_parallelism(batch_df)).withColumnRenamed(
            "fetched_at", "scraped_at"
        )
        pages_df = materialize(
            responses_df.select(*context_cols, "outcome", *extracted_cols)
        )
        validated_df = venue_table.validate_cards(
            cards.explode_cards(pages_df, context_cols)
        )
        invalid_df = rules.filter_invalid(validated_df).dropDuplicates(
            ["response_id", "card_no"]
        )
        run_concurrently(
            spark,
            lambda: workspace.quarantine(
                "responses",
                pages_df.filter("cards is null").drop("cards").distinct(),
                tag=tag,
            ),
            lambda: workspace.quarantine("cards", invalid_df, tag=tag),
            lambda: upsert_venues(rules.accepted(validated_df), tag),
        )

    def upsert_venues(valid_df: DataFrame, tag: str) -> None:
        latest_cards = KeyedBatch(
            last_per_key(valid_df, ["venue_id"], CARD_ORDER), "venue_id"
        )
        sort_key = F.struct(*CARD_ORDER)
        updates_df = (
            latest_cards.rows.join(
                workspace.read(INGESTED_CARDS, for_batch=latest_cards),
                "venue_id",
                "left",
            )
            .filter(F.isnull("card") | (sort_key > F.col("card")))
            .withColumn("card", sort_key)
        )
        existing_df = workspace.read(RESTAURANTS, for_batch=latest_cards)
        changed_df = venue_table.upsert(
            existing_df, updates_df, datetime.now(timezone.utc), changes_only=True
        )
        # Write venues first: cards already marked as ingested are filtered out when the batch is replayed.
        workspace.upsert(RESTAURANTS, changed_df, tag=tag)
        workspace.upsert(INGESTED_CARDS, updates_df, tag=tag)

    source = TableStreamSource(
        workspace, "ingest", LISTING_RESPONSES, poll_minutes, files_per_batch
    )
    source.run(source.rows(), ingest_batch, [RESTAURANTS, INGESTED_CARDS])
    return (
        workspace.read(RESTAURANTS)
        .join(workspace.read(INGESTED_CARDS), "venue_id", "left")
        .select(
            "venue_id",
            "name",
            "type",
            "rating",
            "price_range",
            "city_path",
            "scraped_at",
            "card.response_id",
        )
    )


def stream_dedup_venues(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate venues across batches, emitting each once no matter how far apart its duplicates arrive.

    The state store tracks the venues already seen, so a batch never reads earlier output.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def append_batch(new_venues_df: DataFrame, tag: str) -> None:
        # Materialize even if the write is skipped on replay, because a batch must execute to commit its state.
        workspace.append(FIRST_SIGHTINGS, materialize(new_venues_df), tag=tag)

    source = TableStreamSource(
        workspace, "first_sightings", SCRAPED_VENUES, poll_minutes, files_per_batch
    )
    records_df = source.rows().filter("venue_id != ''").select(FIRST_SIGHTINGS.columns)
    source.run(
        deduplicate_stream(records_df, "venue_id", RECORD_ORDER),
        append_batch,
        [FIRST_SIGHTINGS],
    )
    return workspace.read(FIRST_SIGHTINGS)


def stream_venue_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    poll_minutes: float | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each venue's operational status from incoming profiles, counting closures and reopenings.

    In-order profiles need only their venue's stored status. A late profile can fall between any two
    others, so a compact status history is stored and read only for venues with late profiles.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def update_statuses(batch_df: DataFrame, tag: str) -> None:
        incoming_df = workspace.append(
            STATUS_HISTORY, batch_df.withColumn("batch", F.lit(tag)), tag=tag
        )
        venue_keys = ArrivingKeys(incoming_df, "scraped_at", workspace, VENUE_STATUS)
        prior_df = venue_keys.in_order.selectExpr(
            "venue_id", "operational_status", "last_seen as scraped_at"
        ).dropna()
        if venue_keys.any_late:
            history_df = venue_keys.of_late(STATUS_HISTORY, with_since=True).filter(
                F.col("batch") != tag
            )
            prior_df = prior_df.unionByName(
                profiles.sightings_from_before(history_df), allowMissingColumns=True
            )
        workspace.upsert(
            VENUE_STATUS,
            profiles.updated_statuses(venue_keys.rows, prior_df, incoming_df),
            tag=tag,
        )

    source = TableStreamSource(
        workspace, "venue_status", VENUE_PROFILES, poll_minutes, files_per_batch
    )
    source.run(
        profiles.status_sightings(source.rows()),
        update_statuses,
        [STATUS_HISTORY, VENUE_STATUS],
    )
    return workspace.read(VENUE_STATUS)
