"""Split conversions by how many campaigns claim them. A *claim* is a distinct (origin, id, cleaned name) tuple.

Nearly all conversions have one claim and need no further grouping. Separating them first lets jobs run
expensive operations on only the small remainder.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import TOUCH_COLUMNS
from touchloom.sources.scratch import materialize

CONVERSION_KEY = ("row_uuid", "origin")

# A conversion's campaign names are collected into one row only if it has at most this many touches.
MAX_COLLECTED_TOUCHES = 64


class Claims(NamedTuple):
    """Three disjoint DataFrames that together contain every claim exactly once."""

    sole: DataFrame
    """Claims that are the only one on their conversion, or that have a null id."""

    contested: DataFrame
    """Claims on conversions with multiple claims and at most ``MAX_COLLECTED_TOUCHES`` touches."""

    hot: DataFrame
    """Claims on hot keys over the touch limit, such as placeholder ids. A hot key may have any number of claims."""

    def shared(self) -> DataFrame:
        """Return all claims that may share their conversion with another claim."""
        return union_by_name([self.contested, self.hot])


def split_claims(touches: DataFrame) -> Claims:
    """Deduplicate touches and split them into sole, contested and hot claims.

    Hot keys are detected first by counting 8-byte hashes, and are never grouped by id. A hash collision can
    only cause a regular conversion to be treated as hot, which does not affect results.
    """
    hashed = touches.selectExpr(
        *TOUCH_COLUMNS, "if(row_uuid IS NULL, NULL, xxhash64(row_uuid, origin)) AS hash"
    )
    counts = hashed.groupBy("hash").count()
    hot_hashes = materialize(
        counts.filter(f"hash IS NOT NULL AND count > {MAX_COLLECTED_TOUCHES}").select(
            "hash"
        )
    )
    if hot_hashes.isEmpty():
        regular_touches = hashed
        hot_claims = hashed.limit(0)
    else:
        regular_touches = skew_join(hashed, hot_hashes, ["hash"], "left_anti")
        hot_claims = materialize(
            skew_join(hashed, hot_hashes, ["hash"], "left_semi").distinct()
        )

    null_id_key = F.expr("if(row_uuid IS NULL, cleaned_campaign, NULL)")
    grouped = regular_touches.groupBy(*CONVERSION_KEY, null_id_key).agg(
        F.collect_set("cleaned_campaign").alias("names")
    )
    claim_exprs = ("origin", "row_uuid", "explode(names) AS cleaned_campaign")
    return Claims(
        sole=grouped.filter("size(names) = 1").selectExpr(*claim_exprs),
        contested=grouped.filter("size(names) > 1").selectExpr(*claim_exprs),
        hot=hot_claims.drop("hash"),
    )
