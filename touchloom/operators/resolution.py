"""Resolve the attributes of each rider, driver and order from all campaigns that claim it.

Attributes are resolved per conversion, not per name: a conversion with several names pairs each name with every
merged combination of one managed, one underscore and one caret parse result of those names. The strategy depends
on the conversion: a sole claim uses a lookup by name, a contested conversion is collected into arrays and exploded,
and a hot conversion is distributed across tasks with salted joins.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import ATTRIBUTES, coalesce_attributes
from touchloom.operators import decoding
from touchloom.operators.claims import CONVERSION_KEY, Claims, split_claims
from touchloom.operators.joins import salted_join, skew_join, union_by_name
from touchloom.operators.touches import TOUCH_COLUMNS
from touchloom.sources.scratch import materialize

# Number of names per salt value when salting the joins of a hot conversion.
NAMES_PER_SALT = 16


def resolve_attributes(
    touches: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return distinct rows of origin, id, name and the ten attributes. Touches without an id are not decoded."""
    claims = split_claims(touches)
    parse_results = parse_and_validate_names(touches, managed_campaigns, vocabulary)
    return union_by_name(
        [
            resolve_own_attributes(claims.sole, parse_results),
            resolve_pooled_attributes(claims, parse_results),
        ]
    )


def parse_and_validate_names(
    df: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Parse each distinct name, nullify invalid objectives and materialize the result for reuse."""
    parse_results = decoding.parse_distinct_names(df, managed_campaigns)
    return materialize(decoding.nullify_invalid_objectives(parse_results, vocabulary))


def resolve_own_attributes(claims: DataFrame, parse_results: DataFrame) -> DataFrame:
    """Enrich each claim that has an id with the attributes parsed from its own campaign name."""
    attributes = (
        decoding.coalesce_parse_results(parse_results)
        .distinct()
        .selectExpr("*", "true AS has_id")
    )
    flagged_claims = claims.selectExpr("*", "row_uuid IS NOT NULL AS has_id")
    decoded = skew_join(
        flagged_claims, attributes, ["cleaned_campaign", "has_id"], "left"
    )
    return decoding.with_default_objective(decoded.drop("has_id"))


def resolve_pooled_attributes(
    claims: Claims, parse_results: DataFrame, *, count_names: bool = False
) -> DataFrame:
    """Pair each contested or hot claim with every attribute set derived from its conversion's combined names.

    With ``count_names``, return each set once with the name count in ``names``, instead of once per name.
    """
    pooled = _pool_with_arrays(
        skew_join(claims.contested, parse_results, ["cleaned_campaign"], "left"),
        count_names,
    )
    if claims.hot.isEmpty():
        return pooled
    hot_candidates = skew_join(claims.hot, parse_results, ["cleaned_campaign"], "left")
    return union_by_name([pooled, _pool_with_salted_joins(hot_candidates, count_names)])


def _pool_with_arrays(candidates: DataFrame, count_names: bool) -> DataFrame:
    """Collect each conversion's names and parse results into small arrays, then explode them one at a time."""
    names = F.collect_set("cleaned_campaign")
    pools = candidates.groupBy(*CONVERSION_KEY).agg(
        (F.size(names).cast("long") if count_names else names).alias("names"),
        *(
            F.expr(f"collect_set(if({name}.applies, {name}, NULL)) AS {name}")
            for name in decoding.CONVENTIONS
        ),
    )
    for convention in decoding.CONVENTIONS:
        pools = pools.withColumn(convention, F.explode_outer(convention))
    merged = decoding.coalesce_parse_results(pools).distinct()
    names_expr = "names" if count_names else "explode(names) AS cleaned_campaign"
    return merged.selectExpr("origin", "row_uuid", names_expr, *ATTRIBUTES)


def _pool_with_salted_joins(candidates: DataFrame, count_names: bool) -> DataFrame:
    """Compute the same result as ``_pool_with_arrays`` using salted joins, so no task holds a whole conversion.

    Merged results are deduplicated after each join, so the cost scales with the output size.
    """
    conversion_stats = candidates.groupBy(*CONVERSION_KEY).agg(
        F.ceil(F.count("*") / NAMES_PER_SALT).alias("salts"),
        *(
            F.expr(f"count_if({name}.applies) > 0 AS any_{name}")
            for name in decoding.CONVENTIONS
        ),
    )
    candidates = materialize(skew_join(candidates, conversion_stats, CONVERSION_KEY))
    key_columns = (*CONVERSION_KEY, "salts")

    def get_candidates(convention: str) -> DataFrame:
        # If the convention applies to none of the names, the only candidate is an empty parse result.
        relevant = candidates.filter(f"{convention}.applies OR NOT any_{convention}")
        return relevant.select(*key_columns, F.col(convention).alias("reading"))

    def merge_candidates(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
        fallback = fallback.withColumnRenamed("reading", "fallback")
        pairs = salted_join(preferred.distinct(), fallback.distinct(), CONVERSION_KEY)
        return pairs.select(
            *key_columns,
            F.struct(*coalesce_attributes("reading", "fallback")).alias("reading"),
        )

    merged = reduce(merge_candidates, map(get_candidates, decoding.CONVENTIONS)).select(
        *key_columns, "reading.*"
    )
    merged = decoding.with_default_objective(merged).distinct()
    names = candidates.select(*TOUCH_COLUMNS, "salts").distinct()
    if count_names:
        name_counts = names.groupBy(*CONVERSION_KEY).agg(F.count("*").alias("names"))
        return skew_join(merged, name_counts, CONVERSION_KEY).drop("salts")
    return salted_join(names, merged, CONVERSION_KEY).drop("salts")
