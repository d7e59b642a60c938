"""Helpers for comparing results as multisets of rows."""

from collections import Counter

from pyspark.sql import DataFrame


def _normalize_value(value):
    return "NaN" if value != value else value


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows):
    if isinstance(rows, DataFrame):
        rows = collect_rows(rows)
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual

    def preview(rows):
        return "".join(f"\n  {ascii(row)[:600]}" for row in sorted(rows, key=ascii)[:5])

    if extra or missing:
        raise AssertionError(
            f"{extra.total()} extra:{preview(extra)}\n{missing.total()} missing:{preview(missing)}"
        )


def format_schema(df):
    return ", ".join(map(" ".join, df.dtypes))


def load_expected_schemas(path):
    """Load the schemas that downstream consumers rely on, from a file of ``job name: columns`` lines."""
    return dict(line.split(": ") for line in path.read_text().splitlines())
