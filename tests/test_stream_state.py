"""Tests for per-batch cost as streaming state grows, batch replay, and the log-tailing source."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gleanery.session import CHECKPOINT_SETTING
from gleanery.sources import files, tables
from gleanery.streaming import growing_text, runner
from gleanery.streaming.growing_text import LogTailStreamReader
from gleanery.streaming.keyed_state import pre_aggregate_batches
from gleanery.streaming.logs import (
    stream_failure_alerts,
    stream_queue_state,
    stream_run_metrics,
)
from gleanery.streaming.venues import (
    stream_dedup_venues,
    stream_ingest_responses,
    stream_venue_status,
)
from tests.support.frames import column
from tests.support.tables import at, append_to_table, load

# Synthetic response body containing one venue card.
SINGLE_CARD_BODY = (
    """{"data": "<div class=venue-list-item data-id=77 data-type=vegan></div>"}"""
)


def failure(day, city="a"):
    return f'{{"timestamp": "2025-03-0{day}T00:00:00.000Z", "full_path": "{city}", "success": false}}\n'


@pytest.mark.parametrize(
    ("job", "table", "late_row", "most_buckets"),
    [
        (
            stream_ingest_responses,
            tables.LISTING_RESPONSES,
            {"http_status": 200, "body": SINGLE_CARD_BODY},
            2,
        ),
        (stream_queue_state, tables.SCRAPING_LOGS, {"id": "new", "status": "error"}, 1),
        (stream_run_metrics, tables.SCRAPING_LOGS, {"started_at": at(9.5)}, 2),
        (stream_dedup_venues, tables.SCRAPED_VENUES, {"venue_id": "new"}, 0),
        (
            stream_venue_status,
            tables.VENUE_PROFILES,
            {"metadata": {"operational_status": "closed"}},
            2,
        ),
        (stream_failure_alerts, tables.RUN_LOG_LINES, {"line_no": 10**9}, 3),
    ],
    ids=["ingest", "queue", "metrics", "dedup", "status", "alerts"],
)
def test_single_row_batch_opens_only_affected_buckets(
    spark,
    sample_dir,
    tmp_path,
    out_dir,
    monkeypatch,
    job,
    table,
    late_row,
    most_buckets,
):
    for input_table in (tables.RESTAURANTS, tables.CITY_QUEUE, table):
        append_to_table(tmp_path, input_table, load(sample_dir, input_table))
    for _ in range(2):
        append_to_table(tmp_path, table, [load(sample_dir, table)[0] | late_row])
    paths_by_batch = [[]]
    original_read = files.read
    original_read_trees = files.read_trees
    monkeypatch.setattr(
        files,
        "read",
        lambda *args: paths_by_batch[-1].extend(args[1]) or original_read(*args),
    )
    monkeypatch.setattr(
        files,
        "read_trees",
        lambda *args: paths_by_batch[-1].extend(args[1]) or original_read_trees(*args),
    )
    monkeypatch.setattr(runner, "BATCHES_PER_CLEAN_UP", 1)
    monkeypatch.setattr(runner, "clean_up", lambda *_: paths_by_batch.append([]))
    job(spark, tmp_path, out_dir, files_per_batch=1)

    prior_state_reads = {
        (Path(path).parts[-3], Path(path).name)
        for path in paths_by_batch[2]
        if not path.endswith("-2")
    }
    assert len(prior_state_reads) <= most_buckets and all(
        name.startswith("bucket=") for _, name in prior_state_reads
    )
    assert len(list(Path(out_dir).glob("*/*-2/bucket=*"))) <= most_buckets and any(
        Path(out_dir).glob("*/*-2")
    )


def test_batch_replay_after_write_is_idempotent(spark, tmp_path, out_dir, monkeypatch):
    def make_error_row(day, message):
        return {
            "id": message,
            "city_path": "a",
            "status": "error",
            "started_at": at(day),
            "error_message": message,
        }

    def interrupt(*_):
        raise InterruptedError("stopped by the test")

    append_to_table(
        tmp_path, tables.CITY_QUEUE, [{"id": "1", "full_path": "a", "retry_count": 0}]
    )
    with monkeypatch.context() as patches, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patches.setattr(runner, "BATCHES_PER_CLEAN_UP", 1)
        patches.setattr(runner, "clean_up", interrupt)
        stream_queue_state(
            spark,
            append_to_table(
                tmp_path, tables.SCRAPING_LOGS, [make_error_row(5, "the newest")]
            ),
            out_dir,
        )

    for day in (1, 2, 3, 4):
        append_to_table(
            tmp_path, tables.SCRAPING_LOGS, [make_error_row(day, f"late {day}")]
        )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    queue_df = stream_queue_state(spark, tmp_path, out_dir, files_per_batch=1)
    assert queue_df.select("retry_count", "error_message").collect() == [
        (5, "the newest")
    ]
    # Version 1 is from the earlier run. This run retains two of its four versions and none of its RDD checkpoints.
    assert sorted(
        folder.name[:6] for folder in Path(out_dir, "city_queue").iterdir()
    ) == ["000001", "000004", "000005"]
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


def test_hot_key_is_pre_aggregated_to_one_row_per_task(spark):
    df = spark.range(9_000, numPartitions=3).select(
        F.lit("hot").alias("key"), F.col("id").cast("string")
    )
    aggregated_df = pre_aggregate_batches(
        df.withColumn("one", F.lit(1)), "key", ["id"], ["one"]
    )
    assert aggregated_df.collect() == [
        ("hot", "999", 3_000),
        ("hot", "5999", 3_000),
        ("hot", "8999", 3_000),
    ]


def test_partially_written_line_raises_alert_once_complete(spark, tmp_path, out_dir):
    log_path = tmp_path / "run_log.jsonl"
    log_path.write_text(failure(1) + failure(2) + failure(3)[:30])
    assert stream_failure_alerts(spark, tmp_path, out_dir).isEmpty()
    with log_path.open("a") as log_file:
        log_file.write(failure(3)[30:] + failure(4, "b"))
    assert column(stream_failure_alerts(spark, tmp_path, out_dir), "line_no") == [3]


@pytest.mark.parametrize("split_bytes", [1, 7, 10**6])
def test_complete_lines_are_read_exactly_once_across_writes_and_splits(
    tmp_path, split_bytes
):
    content = (
        "\ufefffirst\r\n\né🌱\rlone\n".encode() + b"x" * 40 + b"\n\xff\nunfinished"
    )
    log_path = tmp_path / "log"
    reader, rows = (
        LogTailStreamReader({"path": str(log_path), "split_bytes": split_bytes}),
        [],
    )
    offset = reader.latestOffset()
    for bytes_written in [*range(0, len(content), 5), len(content)]:
        log_path.write_bytes(content[:bytes_written])
        start, offset = offset, reader.latestOffset()
        for partition in reader.partitions(start, offset):
            rows += (
                row for batch in reader.read(partition) for row in batch.to_pylist()
            )
    assert [row["line"] for row in rows] == [
        b"first",
        b"",
        "é🌱".encode(),
        b"lone",
        b"x" * 40,
        b"\xff",
    ]
    assert [row["byte_offset"] for row in rows] == [0, 10, 11, 18, 23, 64]


def test_poll_reads_only_new_bytes_and_rejects_truncated_log(tmp_path, monkeypatch):
    monkeypatch.setattr(growing_text, "_TAIL_BYTES", 4)
    log_path = tmp_path / "log"
    log_path.write_bytes(b"old\n" + b"x" * 20)
    reader = LogTailStreamReader({"path": f"file:{log_path}", "split_bytes": 100})
    assert (offset := reader.latestOffset())["bytes"] == 4
    # Overwrite already scanned bytes with line feeds, which would advance the offset if they were rescanned.
    log_path.write_bytes(b"old\n" + b"\n" * 20 + b"more")
    assert reader.latestOffset() == offset
    log_path.write_bytes(b"new\n")
    with pytest.raises(OSError, match="cut short"):
        reader.partitions(offset, reader.latestOffset())
