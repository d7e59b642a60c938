"""Infer field rules from the feed's values, for deployments with too many tables to configure by hand."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    desc,
    exists,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_like,
    regexp_replace,
    repeat,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from feedgate.config.model import RULES_SCHEMA
from feedgate.functions.numbers import to_finite_number
from feedgate.functions.patterns import full_match_pattern
from feedgate.functions.text import matches, concat_text, trim_text
from feedgate.operators.envelope import FIELD_KEY_COLUMNS, complete, field_values
from feedgate.operators.skew import (
    PartialAggregate,
    LookupTable,
    top_n_per_group,
    with_running_aggregates,
)
from feedgate.session import as_struct
from feedgate.storage import materialize

# Matches codes such as telephone, meter or license plate numbers: any number of ASCII letters, digits and
# separators. The first character may be a letter in any script. Decimals and free text do not match.
CODE_PATTERN = r"[\p{L}0-9][A-Za-z0-9_/#-]*+"

# Regex character classes, keyed by the placeholder that represents each one in a format mask.
# Each placeholder is a member of its own class.
CHARACTER_CLASSES = {"9": "0-9", "A": "A-Z", "a": "a-z", "字": r"\p{L}"}


def _non_blank_values(changes: DataFrame) -> DataFrame:
    """Return each non-blank field value of the well-formed changes, trimmed, as ``text``."""
    values = field_values(complete(changes), "table_name").select(
        *FIELD_KEY_COLUMNS, trim_text(col("field_value")).alias("text")
    )
    return values.filter(col("text") != "")


def _meets_percent_threshold(
    count: Column | str, percent: int, total: Column | str
) -> Column:
    """Return whether ``count`` is at least ``percent`` percent of ``total``, using exact integer arithmetic."""
    count, total = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (count, total)
    )
    return count * 100 >= total * percent


def _find_frequent_items(
    values: DataFrame,
    item_col: str,
    min_values: int,
    min_percent: int,
    cover_percent: int,
) -> DataFrame:
    """Return items that each make up at least ``min_percent`` of their field and together reach ``cover_percent``.

    Rows of ``values`` are weighted by ``value_count``. Null items count toward the total but are never returned.
    """
    with_totals = values.groupingSets(
        [[*FIELD_KEY_COLUMNS, item_col], list(FIELD_KEY_COLUMNS)],
        *FIELD_KEY_COLUMNS,
        item_col,
    )
    counts = with_totals.agg(F.sum("value_count").alias("value_count"))
    # At most 100 // min_percent items can meet the threshold. Keep two extra rows for the field total and the null item.
    top_items = top_n_per_group(
        counts,
        FIELD_KEY_COLUMNS,
        [desc("value_count"), asc(item_col)],
        2 + 100 // min_percent,
    )
    is_frequent = col(item_col).isNotNull() & _meets_percent_threshold(
        "value_count", min_percent, "field_count"
    )
    return (
        top_items.withColumn(
            "field_count",
            F.max("value_count").over(Window.partitionBy(*FIELD_KEY_COLUMNS)),
        )
        .filter(is_frequent & (col("field_count") >= min_values))
        .withColumn(
            "outside_count",
            col("field_count")
            - F.sum("value_count").over(Window.partitionBy(*FIELD_KEY_COLUMNS)),
        )
        .filter(
            _meets_percent_threshold(
                col("field_count") - col("outside_count"), cover_percent, "field_count"
            )
        )
    )


def propose_enums(
    changes: DataFrame,
    min_values: int = 40,
    min_percent: int = 5,
    cover_percent: int = 90,
) -> DataFrame:
    """Return one row per ``allowed_value`` for each field whose frequent values cover at least ``cover_percent``."""
    values = _non_blank_values(changes).select(
        *FIELD_KEY_COLUMNS,
        col("text").alias("allowed_value"),
        lit(1).alias("value_count"),
    )
    frequent_values = _find_frequent_items(
        values, "allowed_value", min_values, min_percent, cover_percent
    )
    return frequent_values.select(
        *FIELD_KEY_COLUMNS,
        "allowed_value",
        "value_count",
        "field_count",
        "outside_count",
    )


def propose_ranges(
    changes: DataFrame,
    min_numbers: int = 20,
    number_percent: int = 90,
    reach: float = 3.0,
) -> DataFrame:
    """Propose bounds for each numeric field, ``reach`` interquartile ranges beyond its exact quartiles.

    Quartiles are used instead of the minimum and maximum so that a few outliers do not shift the bounds.
    """
    number, frequency = col("number"), col("uses")
    counts = _non_blank_values(changes).groupBy(
        *FIELD_KEY_COLUMNS, to_finite_number(col("text")).alias("number")
    )
    counts = materialize(counts.agg(F.count("*").alias("uses")), "number-counts")
    field_totals = counts.groupBy(*FIELD_KEY_COLUMNS).agg(
        F.sum(when(number.isNotNull(), frequency)).alias("number_count"),
        F.sum(frequency).alias("value_count"),
    )
    is_mostly_numeric = _meets_percent_threshold(
        "number_count", number_percent, "value_count"
    )
    numeric_fields = field_totals.filter(
        (col("number_count") >= min_numbers) & is_mostly_numeric
    )
    numeric_counts = LookupTable.measured(numeric_fields, FIELD_KEY_COLUMNS).attach(
        counts.filter(number.isNotNull()), "number", "inner"
    )
    ranked = with_running_aggregates(
        numeric_counts,
        FIELD_KEY_COLUMNS,
        ["number"],
        earlier={"smaller": PartialAggregate.sum(frequency)},
    )
    q1, q3 = (
        F.min(
            when(
                _meets_percent_threshold(col("smaller") + frequency, q, "number_count"),
                number,
            )
        )
        for q in (25, 75)
    )
    bounds = ranked.groupBy(*FIELD_KEY_COLUMNS).agg(
        (q1 - reach * (q3 - q1)).alias("min_value"),
        (q3 + reach * (q3 - q1)).alias("max_value"),
    )
    outlier_count = when(
        number.between(col("min_value"), col("max_value")), 0
    ).otherwise(frequency)
    return (
        LookupTable.measured(bounds, FIELD_KEY_COLUMNS)
        .attach(numeric_counts, "number", "inner")
        .groupBy(*FIELD_KEY_COLUMNS, "number_count", "min_value", "max_value")
        .agg(F.sum(outlier_count).alias("outside_count"))
    )


def _to_format_mask(code: Column) -> Column:
    """Replace each digit and letter in ``code`` with its placeholder from ``CHARACTER_CLASSES``."""
    characters = string.digits + string.ascii_uppercase + string.ascii_lowercase
    ascii_mask = translate(code, characters, "9" * 10 + "A" * 26 + "a" * 26)
    return regexp_replace(ascii_mask, r"[^\x00-\x7f]", "字")


def _infer_position_patterns(mask_counts: DataFrame, rare_percent: int) -> DataFrame:
    """Infer a single-character pattern for each position of each layout.

    A letter before the first digit stays a literal if nearly all values have it at that position.
    Otherwise the position accepts the character classes that reach ``rare_percent`` there. Digits are
    never kept as literals, because counters eventually lose their leading zeros.
    """
    mask_char = col("kind")
    letter = col("letter")
    position_keys = [*FIELD_KEY_COLUMNS, "layout", "place"]
    characters = arrays_zip(
        split("shape", "").alias("kind"), split("prefix", "").alias("letter")
    )
    char_counts = (
        mask_counts.select(
            *FIELD_KEY_COLUMNS,
            "layout",
            "value_count",
            posexplode(characters).alias("place", "character"),
        )
        .groupBy(
            *position_keys,
            "character.kind",
            coalesce("character.letter", lit("")).alias("letter"),
        )
        .agg(F.sum("value_count").alias("letter_count"))
        .withColumn(
            "kind_count",
            F.sum("letter_count").over(Window.partitionBy(*position_keys, mask_char)),
        )
        .withColumn(
            "layout_count",
            F.sum("letter_count").over(Window.partitionBy(*position_keys)),
        )
    )
    literal_letter = when(
        (letter != "")
        & _meets_percent_threshold("letter_count", 100 - rare_percent, "layout_count"),
        letter,
    )
    char_range = create_map(
        *(lit(text) for pair in CHARACTER_CLASSES.items() for text in pair)
    )[mask_char]
    separator = when(char_range.isNull(), mask_char)
    char_class = concat_text(
        "[", array_join(sort_array(collect_set(char_range)), ""), "]"
    )
    frequent_chars = char_counts.filter(
        _meets_percent_threshold("kind_count", rare_percent, "layout_count")
    )
    return frequent_chars.groupBy(*position_keys).agg(
        coalesce(F.min(literal_letter), F.min(separator), char_class).alias("pattern")
    )


def _join_with_quantifiers(patterns: Column) -> Column:
    """Concatenate single-character patterns in order, collapsing runs of the same character class to ``[..]{n}``."""
    positions = sequence(lit(0), size(patterns))
    run_boundaries = F.filter(
        positions, lambda pos: ~get(patterns, pos).eqNullSafe(get(patterns, pos - 1))
    )

    def encode_run(start: Column, index: Column) -> Column:
        pattern = get(patterns, start)
        length = get(run_boundaries, index + 1) - start
        quantified = concat_text(pattern, "{", length.cast("string"), "}")
        return when((length > 1) & pattern.startswith("["), quantified).otherwise(
            repeat(pattern, length)
        )

    return array_join(transform(run_boundaries, encode_run), "")


def propose_patterns(
    changes: DataFrame,
    min_values: int = 40,
    min_percent: int = 5,
    cover_percent: int = 85,
) -> DataFrame:
    """Propose a ``regex_pattern`` for each field whose values are nearly all codes in a few layouts.

    A layout is a code's length (unbounded) plus its separator positions. A layout that always holds the same word
    is treated as categorical and skipped. Values are aggregated in one pass to counts per format mask and leading
    letters, and all later steps use those counts. ``matched_count`` is the number of values the pattern matches.
    """
    code = col("code")
    mask_counts = (
        _non_blank_values(changes)
        .select(
            *FIELD_KEY_COLUMNS,
            when(matches(col("text"), CODE_PATTERN), col("text")).alias("code"),
        )
        .groupBy(
            *FIELD_KEY_COLUMNS,
            _to_format_mask(code).alias("shape"),
            regexp_extract(code, "^[^0-9]*", 0).alias("prefix"),
        )
        .agg(F.count("*").alias("value_count"))
        .withColumn("layout", md5(regexp_replace("shape", r"[\p{L}9]", "x")))
    )
    mask_counts = materialize(mask_counts, "shapes")
    frequent_layouts = _find_frequent_items(
        mask_counts, "layout", min_values, min_percent, cover_percent
    ).select(*FIELD_KEY_COLUMNS, "layout")
    candidate_masks = LookupTable.measured(
        frequent_layouts, [*FIELD_KEY_COLUMNS, "layout"]
    ).attach(mask_counts, "shape", "inner")
    ordered_patterns = sort_array(collect_list(struct("place", "pattern")))["pattern"]
    patterns = (
        _infer_position_patterns(candidate_masks, min_percent)
        .groupBy(*FIELD_KEY_COLUMNS, "layout")
        .agg(ordered_patterns.alias("places"))
        .filter(exists("places", lambda pattern: pattern.startswith("[")))
        .groupBy(*FIELD_KEY_COLUMNS)
        .agg(
            array_join(
                sort_array(collect_list(_join_with_quantifiers(col("places")))), "|"
            ).alias("regex_pattern")
        )
    )
    representative_value = concat("prefix", substr("shape", F.length("prefix") + 1))
    is_match = regexp_like(
        representative_value, full_match_pattern(col("regex_pattern"))
    )
    masks_with_patterns = LookupTable.measured(patterns, FIELD_KEY_COLUMNS).attach(
        mask_counts, "shape", "inner"
    )
    coverage = masks_with_patterns.groupBy(*FIELD_KEY_COLUMNS, "regex_pattern").agg(
        F.sum("value_count").alias("value_count"),
        F.sum(when(is_match, col("value_count")).otherwise(0)).alias("matched_count"),
    )
    return coverage.filter(
        _meets_percent_threshold("matched_count", cover_percent, "value_count")
    )


def as_disabled_rules(proposals: DataFrame, rule_type: str) -> DataFrame:
    """Convert proposals to a rule table in which every rule is disabled until manually enabled."""
    if rule_type == "enum":
        proposals = proposals.groupBy(*FIELD_KEY_COLUMNS).agg(
            sort_array(collect_list("allowed_value")).alias("allowed_values")
        )
    rule_columns = {
        "rule_id": monotonically_increasing_id(),
        "rule_type": lit(rule_type),
        "enabled": lit(False),
        "description": lit("learned from the feed"),
    }
    return (
        proposals.orderBy(*FIELD_KEY_COLUMNS)
        .withColumns(rule_columns)
        .to(as_struct(RULES_SCHEMA))
    )
