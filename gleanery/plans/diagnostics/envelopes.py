"""Schema profiling for the listing endpoint's JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import json_values
from gleanery.functions.expressions import let, alias_columns, record
from gleanery.session import ensure_parallelism
from gleanery.sources.tables import LISTING_RESPONSES
from gleanery.workspace import Workspace

_SCALAR_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"


def response_json_shape(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_depth: int = 4,
) -> DataFrame:
    """Count the JSON paths and types in listing responses to detect schema drift.

    Only the first element of each array is inspected. A body that isn't valid JSON has the type 'invalid'.
    """
    responses = ensure_parallelism(
        Workspace(spark, data_dir, out_dir)
        .read(LISTING_RESPONSES)
        .select("response_id", "body")
    )
    nodes = json_values.with_parsed_json(responses, "body", "value").select(
        "response_id",
        F.inline(_describe_json_paths(F.lit("$"), F.col("value"), max_depth)),
    )
    return nodes.groupBy("json_path", "json_type").agg(
        *alias_columns(
            responses=F.count_distinct("response_id"), max_length=F.max("length")
        )
    )


def _describe_json_paths(path: Column, value: Column, depth: int) -> Column:
    """Return ``array<struct<json_path, json_type, length>>`` for a value and up to ``depth`` nested levels."""

    def describe_node(node: Column) -> Column:
        members = node["members"]
        elements = node["elements"]
        json_type = (
            F.when(F.isnull(value), "invalid")
            .when(F.isnotnull(members), "object")
            .when(F.isnotnull(elements), "array")
            .otherwise(
                F.coalesce(
                    F.try_element_at(F.expr(_SCALAR_TYPES), F.schema_of_variant(value)),
                    F.lit("number"),
                )
            )
        )
        length = F.coalesce(
            F.array_size(members),
            F.array_size(elements),
            F.length(json_values.string(value)),
        )
        node_info = F.array(record(json_path=path, json_type=json_type, length=length))
        if depth == 0:
            return node_info
        children = F.coalesce(
            F.transform(
                members,
                lambda entry: record(
                    path=F.concat_ws(".", path, entry["key"]), value=entry["value"]
                ),
            ),
            F.transform(
                F.slice(elements, 1, 1),
                lambda element: record(
                    path=F.concat(path, F.lit("[0]")), value=element
                ),
            ),
            F.array(),
        )
        descendant_info = F.transform(
            children,
            lambda child: _describe_json_paths(
                child["path"], child["value"], depth - 1
            ),
        )
        return F.concat(node_info, F.flatten(descendant_info))

    members = F.map_entries(json_values.members(value))
    return let(
        record(members=members, elements=json_values.elements(value)), describe_node
    )
