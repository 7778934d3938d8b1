"""Ordered labelling rules, used both to label rows and to trace which rule produced each label."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.text import lookup_value


class Rule(NamedTuple):
    """A match condition and the label it assigns. A match takes precedence over later rules even with a null label."""

    matches: Column
    label: Column | str


def build_lookup_rule(
    key: Column, labels: dict[str, str], only_if: Column | None = None
) -> Rule:
    """Build a rule that matches rows whose ``key`` is in ``labels``, optionally restricted by ``only_if``."""
    has_label = key.isin(*labels)
    return Rule(
        has_label if only_if is None else only_if & has_label, lookup_value(key, labels)
    )


def build_coalesce_rule(*cases: Column) -> Rule:
    """Build a rule that assigns the first non-null label in ``cases``, and does not match if all are null."""
    label = F.coalesce(*cases)
    return Rule(label.isNotNull(), label)


def first_matching_label(rules: Sequence[Rule], fallback: Column | str) -> Column:
    """Return the label of the first matching rule, or ``fallback`` if none matches."""
    case_expr = F.when(*rules[0])
    for rule in rules[1:]:
        case_expr = case_expr.when(*rule)
    return case_expr.otherwise(fallback)


def matching_rule_numbers(rules: Sequence[Rule]) -> Column:
    """Return the 1-based numbers of all matching rules, or ``[0]`` (the fallback) if none matches."""
    numbers = F.array_compact(
        F.array(*(F.when(rule.matches, number) for number, rule in enumerate(rules, 1)))
    )
    return F.when(F.size(numbers) > 0, numbers).otherwise(F.array(F.lit(0)))
