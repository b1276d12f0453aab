"""Judging each capture of a URL by a block list as it stood at fetch time. Only built-in functions are used.

A list entry has a ``pattern``, an ``action``, an ``effective_at``, and a ``category`` and an ``expires_at`` that
may be null. The pattern is a host, which covers its subdomains, and perhaps a path, which covers all below
it and is compared as written. Scheme, user, port, query, fragment and the case of the host never matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.expressions import is_true, alias_columns, fill_null, record
from gleanery.operators.joins import skew_safe_join, broadcast_if_small
from gleanery.operators.ordering import (
    running_max,
    last_per_key,
    least,
    add_running_aggregates,
)
from gleanery.session import materialize, materialize_and_measure

# Of entries for one pattern and instant, the action that comes last here wins.
ACTIONS = ("remove", "allow", "block")

_HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """The dated entries as ``rule, action, category, valid_from, valid_to``, disjoint for each rule.

    An entry holds from its date up to, but not at, its expiry or the rule's next entry; null means no end.
    ``remove`` only ends the entry before it. Entries without a host, a date or a known action are ignored,
    and of tied ones with the same action, that which expires last counts.
    """
    strength = F.array_position(F.array(*map(F.lit, ACTIONS)), entries["action"])
    dated = entries.select(
        *alias_columns(
            rule=_extract_host_and_path(entries["pattern"]),
            valid_from=entries["effective_at"].cast("timestamp"),
        ),
        *alias_columns(
            strength=strength, expires_at=entries["expires_at"].cast("timestamp")
        ),
        "action",
        "category",
    ).filter("rule IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
    precedence = ["strength", F.col("expires_at").isNull(), "expires_at", "category"]
    changes = materialize(last_per_key(dated, ["rule", "valid_from"], precedence))
    return (
        add_running_aggregates(
            changes, ["rule"], [F.desc("valid_from")], next_change=least("valid_from")
        )
        .filter("action != 'remove'")
        .select(
            "rule",
            "action",
            "category",
            "valid_from",
            F.least("next_change", "expires_at").alias("valid_to"),
        )
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row with a ``url`` and a ``fetched_at``, and whether it was ``blocked`` then.

    Of the rules in force, that with the longest host and then the longest path decides; its ``rule,
    action, category, valid_from, valid_to`` are added, replacing columns of those names. A row without a
    host or a time matches no rule and isn't blocked. Repeated rows get the same verdict.
    """
    moment = F.col("fetched_at").cast("timestamp")
    rows = captures.select(
        *alias_columns(
            address=_extract_host_and_path(F.col("url")),
            moment=moment,
            row=F.struct("*"),
        )
    )
    intervals, measured = materialize_and_measure(
        build_validity_intervals(entries),
        rules=F.count("*"),
        labels=fill_null(F.max(F.size(_split_host_labels(F.col("rule")))), 1),
        segments=fill_null(F.max(F.size(_segments(F.col("rule")))), 0),
    )

    looks = rows.select("address", "moment").dropna().distinct()
    covering = _covering_rules(
        F.col("address"), measured["labels"], measured["segments"]
    )
    probes = looks.select("*", F.posexplode(covering).alias("specificity", "rule"))
    listed = probes.join(
        broadcast_if_small(intervals.select("rule"), measured["rules"]),
        "rule",
        "left_semi",
    )
    verdicts = last_per_key(
        _join_as_of(materialize(listed), intervals),
        ["address", "moment"],
        ["specificity"],
    )

    judged = F.col("row").withField(
        "blocked", is_true(F.col("entry.action") == "block")
    )
    for name in intervals.columns:
        judged = judged.withField(name, F.col("entry")[name])
    return (
        skew_safe_join(rows, verdicts, ["address", "moment"])
        .select(judged.alias("row"))
        .select("row.*")
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """The probes that fall into an interval of their rule, with that ``entry``.

    Both are sorted into one timeline, in even ranges, so a host may have any share of the captures and a
    long history without either being paired with all of the other.
    """
    interval = record(valid_from="valid_from", entry=F.struct(*intervals.columns))
    starts = intervals.select(
        "rule", *alias_columns(moment="valid_from", interval=interval)
    )
    timeline = starts.unionByName(probes, allowMissingColumns=True)
    # An interval has no address, so it sorts before the captures of its first instant.
    latest = add_running_aggregates(
        timeline, ["rule"], ["moment", "address"], latest=running_max("interval")
    )
    has_ended = is_true(F.col("moment") >= F.col("entry.valid_to"))
    return (
        latest.select("address", "moment", "specificity", "latest.entry")
        .dropna()
        .filter(~has_ended)
    )


def _extract_host_and_path(url: Column) -> Column:
    """Host and path, without empty segments. Null without a host."""
    host = F.btrim(
        F.lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit(".")
    )
    path = F.array_remove(
        F.split(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), "/"), ""
    )
    return F.when(host != "", F.concat_ws("/", host, path))


def _split_host_labels(address: Column) -> Column:
    return F.split(F.substring_index(address, "/", 1), r"\.")


def _segments(address: Column) -> Column:
    return F.regexp_extract_all(address, F.lit("/([^/]+)"))


def _covering_rules(address: Column, labels: int, segments: int) -> Column:
    """The rules that would cover an address, least specific first, but none deeper than any on the list."""
    host = F.substring_index(address, "/", 1)
    path = _segments(address)
    widths = F.sequence(
        F.lit(1), F.least(F.size(_split_host_labels(address)), F.lit(labels))
    )
    depths = F.sequence(F.lit(0), F.least(F.size(path), F.lit(segments)))

    def on_domain(width: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -width)
        return F.transform(
            depths, lambda depth: F.concat_ws("/", domain, F.slice(path, 1, depth))
        )

    return F.flatten(F.transform(widths, on_domain))
