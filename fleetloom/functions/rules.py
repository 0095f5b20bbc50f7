"""Derive rejection reasons from named validation rules.

Rules map a rejection reason to its failure condition. A null condition does not count as a failure,
so rules that must also reject missing values should use `is_false_or_null`.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

REASON_COLUMN = "corruption_reason"
REASON_SEPARATOR = " | "


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def all_failure_reasons(rules: Mapping[str, Column]) -> Column:
    """Concatenate the reasons for all failed rules in order, or return null if none failed."""
    reasons = F.concat_ws(
        REASON_SEPARATOR, *(F.when(failed, reason) for reason, failed in rules.items())
    )
    return F.nullif(reasons, F.lit(""))


def first_failure_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the first failed rule, or null if none failed."""
    return F.coalesce(*(F.when(failed, reason) for reason, failed in rules.items()))
