"""Built-in custom check that validates the checksum of 18-character identity numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, upper, when

from feedgate.functions.text import matches

# ISO 7064 MOD 11-2: the weight of each of the 17 digits, and the check character for each remainder.
WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
CHECK_CHARACTERS = "10X98765432"


def identity_number_problem(number: Column) -> Column:
    """Return ``shape`` if the format is not 17 digits plus a digit or X, ``check`` for a bad checksum, else null."""
    weighted_sum = sum(
        substring(number, pos, 1).try_cast("int") * weight
        for pos, weight in enumerate(WEIGHTS, 1)
    )
    expected = substring(lit(CHECK_CHARACTERS), weighted_sum % 11 + 1, 1)
    return when(~matches(number, "[0-9]{17}[0-9Xx]"), "shape").when(
        upper(substring(number, 18, 1)) != expected, "check"
    )
