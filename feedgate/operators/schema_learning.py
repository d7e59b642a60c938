"""Infer each table's schema from the change feed, so that tables can be onboarded without hand-written files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from feedgate.config.model import FIELDS_SCHEMA
from feedgate.functions.convert import DECLARED_TYPES, convert
from feedgate.functions.evaluation import case_when
from feedgate.functions.json_text import named_struct
from feedgate.functions.text import null_if_blank
from feedgate.operators.envelope import FIELD_KEY_COLUMNS, complete, field_names
from feedgate.operators.skew import PartialAggregate, with_group_aggregates
from feedgate.session import as_struct
from feedgate.storage import materialize

# Type inferred from a cell's tag, by exact match or by suffix. Unknown or missing tags default to STRING.
TYPE_BY_TAG = {
    "null:INT64": "BIGINT",
    "null:INT32": "INT",
    "null:FLOAT64": "DOUBLE",
    "null:BYTES": "BYTES",
}
TYPE_BY_TAG_ENDING = {
    "Decimal:BYTES": "DECIMAL",
    "Timestamp:INT64": "TIMESTAMP",
    "Timestamp:STRING": "TIMESTAMP",
}
DEFAULT_TYPE = "STRING"

_TYPES = list(
    dict.fromkeys([*TYPE_BY_TAG.values(), *TYPE_BY_TAG_ENDING.values(), DEFAULT_TYPE])
)


def _type_from_tag(tag: Column) -> Column:
    exact_matches = (
        (tag == known_tag, type_name) for known_tag, type_name in TYPE_BY_TAG.items()
    )
    suffix_matches = (
        (tag.endswith(suffix), type_name)
        for suffix, type_name in TYPE_BY_TAG_ENDING.items()
    )
    return case_when(*exact_matches, *suffix_matches).otherwise(DEFAULT_TYPE)


def _explode_field_occurrences(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per distinct field, plus one for its key field with ``is_cell`` false."""
    names = map_keys("after")
    null_string = lit(None).cast("string")
    cells = arrays_zip(names, map_values("after"), "tags")
    cells = cells.cast("array<struct<field_name string, value string, tag string>>")
    first_occurrences = F.filter(
        cells,
        lambda cell, index: array_position(names, cell["field_name"]) == index + 1,
    )
    deduplicated = when(
        size(field_names("after")) < size("after"), first_occurrences
    ).otherwise(cells)
    key_entry = named_struct(
        {"field_name": col("key_fields"), "value": null_string, "tag": null_string}
    )
    exploded = complete(changes).select(
        "table_name", posexplode(array_prepend(deduplicated, key_entry))
    )
    return exploded.select("table_name", "col.*", (col("pos") > 0).alias("is_cell"))


def _field_statistics(changes: DataFrame) -> DataFrame:
    """Compute each field's counts and its candidate types ranked by frequency (``ballot``).

    Conversion failures are counted for every type so that a single pass is enough.
    """
    value = col("value")
    occurrences = _explode_field_occurrences(changes).withColumn(
        "value", null_if_blank(value)
    )
    occurrences = occurrences.withColumn(
        "vote", when(value.isNotNull(), _type_from_tag(col("tag")))
    )

    def aggregate_type_stats(type_name: str) -> Column:
        unconvertible_count = count(value) - count(
            convert(value, DECLARED_TYPES[type_name].simpleString())
        )
        return named_struct(
            {
                "votes": count_if(col("vote") == type_name),
                "type": lit(type_name),
                "bad": unconvertible_count,
            }
        )

    return occurrences.groupBy(*FIELD_KEY_COLUMNS).agg(
        bool_or("is_cell").alias("is_sent"),
        count_if(~col("is_cell")).alias("key_count"),
        count(value).alias("filled_count"),
        sort_array(array(*map(aggregate_type_stats, _TYPES)), asc=False).alias(
            "ballot"
        ),
    )


def propose_schemas(changes: DataFrame) -> DataFrame:
    """Infer one schema row per table and field from the complete ``changes``, which must be decoded with tags.

    ``field_type`` is the most frequent type among the tags of non-blank values, or STRING on a tie.
    The primary key is the observed field most often declared as the key, with ties broken by ascending name.
    Any other field is nullable if some change lacks its value; ``missing_count`` counts those changes.
    ``unconvertible_count`` is the number of values that would be quarantined under the proposed type.
    """
    key_count, (top_candidate, second_candidate) = col("key_count"), (
        col("ballot")[index] for index in (0, 1)
    )
    key_candidate = when(
        col("is_sent") & (key_count > 0),
        struct((-key_count).alias("fewer"), "field_name"),
    )
    field_stats = materialize(_field_statistics(changes), "field-statistics")
    field_stats = with_group_aggregates(
        field_stats,
        ["table_name"],
        "field_name",
        changes=PartialAggregate.sum(key_count),
        key=PartialAggregate.min(key_candidate),
    )
    is_key = col("key.field_name").eqNullSafe(col("field_name"))
    missing_count = col("changes") - col("filled_count")
    has_dominant_type = top_candidate["votes"] > second_candidate["votes"]
    return field_stats.filter("is_sent").select(
        *FIELD_KEY_COLUMNS,
        when(has_dominant_type, top_candidate["type"])
        .otherwise(DEFAULT_TYPE)
        .alias("field_type"),
        is_key.alias("is_primary_key"),
        (~is_key & (missing_count > 0)).alias("is_nullable"),
        missing_count.alias("missing_count"),
        when(has_dominant_type, top_candidate["bad"])
        .otherwise(0)
        .alias("unconvertible_count"),
    )


def as_declared_fields(proposals: DataFrame) -> DataFrame:
    """Convert schema proposals to a declared fields table, with each table's key first and the rest sorted by name."""
    sorted_proposals = proposals.orderBy(
        "table_name", desc("is_primary_key"), "field_name"
    )
    return sorted_proposals.withColumn("field_id", monotonically_increasing_id()).to(
        as_struct(FIELDS_SCHEMA)
    )
