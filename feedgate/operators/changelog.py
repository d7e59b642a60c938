"""Change history of source rows: latest state, version history and detection of missing changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    explode,
    map_entries,
    map_filter,
    map_keys,
    max_by,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from feedgate.functions.text import fingerprint
from feedgate.operators.envelope import (
    CHANGE_ORDER,
    ROW_KEY_COLUMNS,
    field_values,
    get_keyed_changes,
)
from feedgate.operators.skew import (
    PartialAggregate,
    with_group_aggregates,
    with_running_aggregates,
)
from feedgate.operators.verdicts import filter_rule_checked
from feedgate.storage import materialize


def latest_state(changes: DataFrame) -> DataFrame:
    """Return the non-null fields of each row's latest change, excluding deleted rows and ignoring rule results."""
    latest_change = max_by(
        struct(*CHANGE_ORDER, "opcode", "after"), struct(*CHANGE_ORDER)
    )
    rows = (
        get_keyed_changes(changes)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(latest_change.alias("last"))
        .select(*ROW_KEY_COLUMNS, "last.*")
    )
    fields = field_values(
        rows.filter(col("opcode") != "D"), *ROW_KEY_COLUMNS, *CHANGE_ORDER
    )
    return fields.filter(col("field_value").isNotNull()).select(
        *ROW_KEY_COLUMNS, "field_name", "field_value", "msg_id", "changed_at"
    )


def _deduplicate_changes(changes: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Deduplicate changes by message text, keeping the lowest ``msg_id``. Only a hash of the text is shuffled."""
    first_change = min_by(
        struct(*ROW_KEY_COLUMNS, *CHANGE_ORDER, "opcode", *extra_columns), "msg_id"
    )
    return (
        changes.groupBy(fingerprint(col("msg_value")))
        .agg(first_change.alias("first"))
        .select("first.*")
    )


def build_version_history(verdicts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per accepted insert or update.

    Each version holds its ``field_values`` and is valid until the row's next change, whose opcode
    is ``ended_by``. Deletes close a version without opening a new one.
    """
    opens_version = col("opcode") != "D"
    sequenced = with_running_aggregates(
        _deduplicate_changes(get_keyed_changes(verdicts.filter("success")), "after"),
        ROW_KEY_COLUMNS,
        CHANGE_ORDER,
        earlier={"versions_before": PartialAggregate.sum(opens_version.cast("bigint"))},
        later={"next": PartialAggregate.min(struct(*CHANGE_ORDER, "opcode"))},
    )
    return sequenced.filter(opens_version).select(
        "msg_id",
        *ROW_KEY_COLUMNS,
        (col("versions_before") + 1).alias("version_no"),
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        col("next.opcode").alias("ended_by"),
        col("after").alias("field_values"),
    )


def changed_fields(changes: DataFrame) -> DataFrame:
    """Return one row per update and field whose before and after values differ. Missing fields count as null."""
    updates = changes.filter(
        col("metadata_ok")
        & col("structure_ok")
        & (col("opcode") == "U")
        & (size("before") > 0)
    )
    before = col("before")
    after = col("after")
    field = col("field_name")
    all_fields = array_union(map_keys(before), map_keys(after))
    changed_fields = F.filter(
        all_fields, lambda name: ~before[name].eqNullSafe(after[name])
    )
    return updates.withColumn("field_name", explode(changed_fields)).select(
        "msg_id",
        field,
        "table_name",
        before[field].alias("old_value"),
        after[field].alias("new_value"),
    )


def _image_digest(image: str) -> Column:
    """Hash the non-null entries of a row image, independent of field order."""
    non_null_fields = map_filter(image, lambda _, value: value.isNotNull())
    return unhex(sha2(to_json(sort_array(map_entries(non_null_fields))), 256))


def find_sequence_anomalies(changes: DataFrame) -> DataFrame:
    """Find changes inconsistent with their row's previous change, which suggests a lost or out-of-order change.

    The ``problem`` is ``double_insert``, ``after_delete``, or ``before_mismatch`` for an update whose
    before image does not match the previous change's after image.
    """
    opcode = col("opcode")
    previous = col("previous")
    before_digest = when(
        (opcode == "U") & (size("before") > 0), _image_digest("before")
    )
    sequenced = with_running_aggregates(
        _deduplicate_changes(
            get_keyed_changes(changes),
            before_digest.alias("claimed"),
            _image_digest("after").alias("left_behind"),
        ),
        ROW_KEY_COLUMNS,
        CHANGE_ORDER,
        earlier={
            "previous": PartialAggregate.max(
                struct(*CHANGE_ORDER, "opcode", "left_behind")
            )
        },
    )
    was_deleted = previous["opcode"] == "D"
    anomaly_type = (
        when((opcode == "I") & ~was_deleted, "double_insert")
        .when((opcode != "I") & was_deleted, "after_delete")
        .when(col("claimed") != previous["left_behind"], "before_mismatch")
    )
    classified = sequenced.select(
        "msg_id",
        *ROW_KEY_COLUMNS,
        anomaly_type.alias("problem"),
        previous["msg_id"].alias("previous_msg_id"),
    )
    return classified.filter(col("problem").isNotNull())


def find_stale_rows(verdicts: DataFrame) -> DataFrame:
    """Find source rows whose latest change failed a rule, leaving their clean copy stale or missing."""
    projected = get_keyed_changes(filter_rule_checked(verdicts)).select(
        *ROW_KEY_COLUMNS, *CHANGE_ORDER, "success", "error_fields"
    )
    sort_key = struct(*CHANGE_ORDER)
    last_valid = col("last_valid")
    changes = with_group_aggregates(
        materialize(projected, "changes"),
        ROW_KEY_COLUMNS,
        "msg_id",
        last_valid=PartialAggregate.max(when(col("success"), sort_key)),
    )
    trailing_rejects = changes.filter(
        ~col("success") & (last_valid.isNull() | (sort_key > last_valid))
    )
    return trailing_rejects.groupBy(*ROW_KEY_COLUMNS).agg(
        F.max(sort_key)["msg_id"].alias("last_msg_id"),
        max_by("error_fields", sort_key).alias("error_fields"),
        F.max(last_valid["msg_id"]).alias("last_valid_msg_id"),
        count("*").alias("rejects_since"),
        F.min("changed_at").alias("stale_since"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the landed messages of each topic partition."""
    partition_columns = ["topic", "partition_no"]
    order_columns = ["offset_no", "msg_id"]
    offsets = messages.select(*partition_columns, *order_columns, "received_at")
    sequenced = with_running_aggregates(
        offsets,
        partition_columns,
        order_columns,
        earlier={"below": PartialAggregate.max(struct(*order_columns, "received_at"))},
    )
    offset = col("offset_no")
    previous_offset = col("below.offset_no")
    return sequenced.filter(offset - previous_offset > 1).select(
        *partition_columns,
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_count"),
        col("below.received_at").alias("before_received_at"),
        col("received_at").alias("after_received_at"),
    )
