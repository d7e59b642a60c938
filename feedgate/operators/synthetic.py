"""Synthetic test data: table generation, fault injection and CDC changelogs.

All random values are derived from a seed and the row key, so no shuffle is needed and the same seed
produces the same data on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    floor,
    get,
    least,
    lit,
    make_date,
    md5,
    regexp_replace,
    sequence,
    size,
    struct,
    timestamp_add,
    translate,
    when,
)

from feedgate.config.model import ConfigError
from feedgate.functions.draws import RandomDraw
from feedgate.functions.json_text import named_struct
from feedgate.functions.text import quoted_name
from feedgate.functions.times import timestamp_literal

# Defaults for synthetic person records: name parts, ID card area codes and mobile prefixes.
SURNAMES = ("林", "何", "高", "罗", "郑", "梁", "谢", "宋")
GIVEN_NAMES = ("安", "晨", "禾", "嘉", "岚", "宁", "平", "清", "若", "远")
AREA_CODES = ("700", "701", "702", "703")
MOBILE_PREFIXES = tuple(
    str(prefix) for start in (130, 150, 180) for prefix in range(start, start + 10)
)


@dataclass(frozen=True)
class ColumnSpec:
    """Specification of a generated column. ``kind`` is a ``GENERATORS`` key and determines which fields apply."""

    name: str
    kind: str
    sql_type: str = "string"
    values: Sequence[object] = ()
    lowest: float = 0
    highest: float = 100
    days_back: int = 365
    value: object = None
    surnames: Sequence[str] = SURNAMES
    given_names: Sequence[str] = GIVEN_NAMES


def _birthdate(draw: RandomDraw) -> Column:
    parts = (
        (draw / "year").integer(1970, 2019),
        (draw / "month").integer(1, 12),
        (draw / "day").integer(1, 28),
    )
    return make_date(*(part.cast("int") for part in parts))


def _idcard(spec: ColumnSpec, draw: RandomDraw, now: Column) -> Column:
    birthdate_digits = translate(_birthdate(draw).cast("string"), "-", "")
    return concat(
        (draw / "area").choice(spec.values or AREA_CODES),
        birthdate_digits,
        draw.digits(4),
    )


def _uuid(spec: ColumnSpec, draw: RandomDraw, now: Column) -> Column:
    digest = md5(concat_ws(":", draw.bits().cast("string"), col("id").cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )


GENERATORS: dict[str, Callable[[ColumnSpec, RandomDraw, Column], Column]] = {
    "sequence": lambda spec, draw, now: col("id"),
    "idcard": _idcard,
    "name": lambda spec, draw, now: concat(
        draw.choice(spec.surnames), (draw / "given").choice(spec.given_names)
    ),
    "phone": lambda spec, draw, now: concat(
        (draw / "prefix").choice(spec.values or MOBILE_PREFIXES), draw.digits(8)
    ),
    "uuid": _uuid,
    "random_select": lambda spec, draw, now: draw.choice(spec.values),
    "random_int": lambda spec, draw, now: draw.integer(
        int(spec.lowest), int(spec.highest)
    ),
    "random_double": lambda spec, draw, now: draw.fraction()
    * (spec.highest - spec.lowest)
    + spec.lowest,
    "birthdate": lambda spec, draw, now: _birthdate(draw),
    "current_timestamp": lambda spec, draw, now: now,
    "recent_timestamp": lambda spec, draw, now: timestamp_add(
        "SECOND", -floor(draw.fraction() * spec.days_back * 86_400), now
    ),
    "constant": lambda spec, draw, now: lit(spec.value),
    "empty": lambda spec, draw, now: lit(""),
}


def generate_table(
    spark: SparkSession,
    num_rows: int,
    specs: Sequence[ColumnSpec],
    seed: int,
    now: datetime,
) -> DataFrame:
    """Generate a table with ``num_rows`` rows and one column per spec."""
    if unknown_kinds := {spec.kind for spec in specs} - GENERATORS.keys():
        raise ConfigError(
            f"unknown kinds of column: {', '.join(sorted(unknown_kinds))}"
        )
    draw = RandomDraw(seed, col("id"))
    columns = (
        GENERATORS[s.kind](s, draw / s.name, timestamp_literal(now))
        .cast(s.sql_type)
        .alias(s.name)
        for s in specs
    )
    return spark.range(1, num_rows + 1).select(*columns)


@dataclass(frozen=True)
class Fault:
    """Invalid values for one field, and the probability of injecting one into a sampled row."""

    field: str
    bad_values: Sequence[object]
    probability: float = 0.1


def inject_faults(
    df: DataFrame, key: str, faults: Sequence[Fault], seed: int, fraction: float = 0.1
) -> DataFrame:
    """Inject invalid values into a sampled ``fraction`` of rows to test whether a rule set catches them.

    Adds ``picked``, which flags sampled rows, and ``faults``, which lists the replaced fields.
    """
    draw = RandomDraw(seed, col(quoted_name(key)))
    is_sampled = draw.chance(fraction)
    should_inject = {
        fault.field: is_sampled & (draw / fault.field).chance(fault.probability)
        for fault in faults
    }

    def apply_fault(fault: Fault) -> Column:
        bad_value = (
            (draw / fault.field / "value")
            .choice(fault.bad_values)
            .cast(df.schema[fault.field].dataType)
        )
        return when(should_inject[fault.field], bad_value).otherwise(
            col(quoted_name(fault.field))
        )

    audit_cols = {
        "picked": is_sampled,
        "faults": concat_ws(
            ",", *(when(flag, field) for field, flag in should_inject.items())
        ),
    }
    return df.withColumns(
        {fault.field: apply_fault(fault) for fault in faults} | audit_cols
    )


@dataclass(frozen=True)
class OperationMix:
    """Relative weights of inserts, updates and deletes in a changelog."""

    inserts: float = 50
    updates: float = 45
    deletes: float = 5


def derive_changelog(
    df: DataFrame,
    key: str,
    new_values: Mapping[str, Sequence[object]],
    seed: int,
    mix: OperationMix = OperationMix(),
    extra_change_prob: float = 0.3,
) -> DataFrame:
    """Expand each row, unique by ``key``, into an insert, zero or more updates and an optional final delete.

    An update sets one field of ``new_values`` to a different value from its list, and changes each other
    listed field with probability ``extra_change_prob``. The result has ``seq_no``, ``opcode`` and the row
    images as the structs ``before`` (updates only) and ``after``.
    """
    if (
        key in new_values
        or any(len(set(options)) < 2 for options in new_values.values())
        or not new_values
    ):
        raise ConfigError(
            "updates need fields other than the key, each with at least two values"
        )
    draw = RandomDraw(seed, col("row")[key])
    initial_row = col("row")
    updates_per_row = mix.updates / mix.inserts
    trials = max(1, math.ceil(4 * updates_per_row))
    steps = F.filter(
        sequence(lit(1), lit(trials)),
        lambda step: (draw / step).chance(updates_per_row / trials),
    )

    def append_update(versions: Column, step: Column) -> Column:
        previous = element_at(versions, -1)
        target_field = (draw / step / "field").choice(list(new_values))
        values = {name: previous[name] for name in df.columns}
        for name, options in new_values.items():
            candidates = array(
                *(lit(option).cast(df.schema[name].dataType) for option in options)
            )
            new_value = (draw / step / name / "value").choice(
                array_except(candidates, array(previous[name]))
            )
            should_change = (target_field == name) | (
                draw / step / name / "too"
            ).chance(extra_change_prob)
            values[name] = when(should_change, new_value).otherwise(previous[name])
        return array_append(versions, named_struct(values))

    versions = col("versions")
    index = col("place")
    is_deleted = (draw / "delete").chance(mix.deletes / mix.inserts)
    opcode = when(index == 0, "I").when(index < size(versions), "U").otherwise("D")
    return (
        df.select(struct("*").alias("row"))
        .select(
            aggregate(steps, array(initial_row), append_update).alias("versions"),
            is_deleted.alias("deleted"),
        )
        .withColumn(
            "place",
            explode(sequence(lit(0), size(versions) - 1 + col("deleted").cast("int"))),
        )
        .select(
            (index + 1).alias("seq_no"),
            opcode.alias("opcode"),
            when(opcode == "U", get(versions, index - 1)).alias("before"),
            get(versions, least(index, size(versions) - 1)).alias("after"),
        )
    )


def with_change_times(
    changelog: DataFrame, start: datetime, timestamp_col: str | None = None
) -> DataFrame:
    """Add ``changed_at`` to a changelog: ``start`` truncated to seconds, advancing one second per change to a row.

    If ``timestamp_col`` is given, each update also writes its time there, and later images carry it forward.
    """
    seq_no = col("seq_no")
    is_update = col("opcode") == "U"

    def get_change_time(change_no: Column) -> Column:
        return timestamp_add(
            "SECOND", change_no - 1, timestamp_literal(start.replace(microsecond=0))
        )

    def with_timestamp(image: str, change_no: Column) -> Column:
        timestamp = when(change_no > 1, get_change_time(change_no)).otherwise(
            col(image)[timestamp_col]
        )
        return col(image).withField(quoted_name(timestamp_col), timestamp)

    timestamped_df = changelog.withColumn("changed_at", get_change_time(seq_no))
    if timestamp_col is None:
        return timestamped_df
    last_update = when(is_update, seq_no).otherwise(seq_no - 1)
    return timestamped_df.withColumns(
        {
            "before": with_timestamp("before", seq_no - 1),
            "after": with_timestamp("after", last_update),
        }
    )
