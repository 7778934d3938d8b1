"""Data quality audits for inconsistencies between campaign names, managed campaigns and ads.

Most audits first aggregate touches to one count per campaign name, so later steps run at campaign grain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import (
    ATTRIBUTES,
    UNKNOWN_OBJECTIVE,
    extract_managed_id_text,
)
from touchloom.functions.text import (
    normalise_text,
    weighted_mode,
    concat_matching_names,
)
from touchloom.operators import decoding, resolution
from touchloom.operators.ad_metadata import ROLLUP_FIELDS, filter_named_ads
from touchloom.operators.campaign_tables import with_ad_metadata
from touchloom.operators.claims import split_claims
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import ORDER, drop_empty_campaign_names, count_touches
from touchloom.sources.scratch import materialize

# Maps each decoded attribute that also appears in ad metadata to its rollup column.
_AD_COLUMN_BY_ATTRIBUTE = {
    "publisher": "dma_publisher_name",
    "country": "dma_country_id",
    "city": "dma_city_id",
    "product": "dma_product",
    "objective": "dma_objective",
    "billing_type": "dma_billing",
}


def audit_objectives(
    touches: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each campaign name's parsed objective under each naming convention, along with the resolved objective."""
    objective_columns = {
        f"{name}_objective": F.col(f"{name}.objective")
        for name in decoding.CONVENTIONS_WITH_OBJECTIVE
    }
    parse_results = decoding.with_parse_results(
        count_touches(touches), managed_campaigns.distinct()
    ).withColumns(objective_columns)
    resolved = decoding.coalesce_parse_results(
        decoding.nullify_invalid_objectives(parse_results, vocabulary)
    )
    return resolved.select(
        "cleaned_campaign", *objective_columns, "objective", "touches"
    ).distinct()


def compute_convention_coverage(
    touches: DataFrame, managed_campaigns: DataFrame
) -> DataFrame:
    """Count touches and names by origin and combination of naming conventions, with the touch share per origin."""
    return (
        decoding.with_convention_flags(
            count_touches(touches, "origin"), managed_campaigns
        )
        .groupBy("origin", "is_managed", "is_underscore", "is_caret")
        .agg(F.sum("touches").alias("touches"), F.count("*").alias("names"))
        .withColumn(
            "share",
            F.col("touches") / F.sum("touches").over(Window.partitionBy("origin")),
        )
    )


def summarize_undecoded_patterns(
    touches: DataFrame, managed_campaigns: DataFrame
) -> DataFrame:
    """Group unparseable names by pattern, replacing each run of letters with ``a`` and of digits with ``9``."""
    letters_masked = F.regexp_replace("cleaned_campaign", r"[A-Za-z\P{ASCII}]+", "a")
    return (
        decoding.filter_undecoded(
            count_touches(drop_empty_campaign_names(touches)), managed_campaigns
        )
        .groupBy(F.regexp_replace(letters_masked, "[0-9]+", "9").alias("shape"))
        .agg(
            F.sum("touches").alias("touches"),
            F.count("*").alias("names"),
            weighted_mode("cleaned_campaign", "touches").alias("example"),
        )
    )


def audit_managed_ids(touches: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Find managed ids that are missing from ``managed_campaigns``, unused, or defined in multiple versions."""
    referenced_ids = count_touches(touches).select(
        extract_managed_id_text(F.col("cleaned_campaign")).alias("managed_id"),
        "touches",
    )
    defined_ids = managed_campaigns.distinct().selectExpr(
        "CAST(id AS string) AS managed_id", "1 AS version"
    )
    status = (
        F.when(F.col("versions") == 0, "unknown")
        .when(F.col("touches") == 0, "unused")
        .when(F.col("versions") > 1, "ambiguous")
    )
    return (
        union_by_name([referenced_ids, defined_ids])
        .groupBy("managed_id")
        .agg(
            F.zeroifnull(F.sum("touches")).alias("touches"),
            F.count("version").alias("versions"),
        )
        .select("managed_id", status.alias("status"), "touches", "versions")
        .dropna()
    )


def audit_conversion_fanout(
    touches: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Count the published rows and mixed rows for each conversion with multiple campaign names.

    Every name is paired with every pooled attribute set, so the rows can be counted without building the cross join:
    each set contributes one row per name. A row is mixed if its name does not resolve to that set on its own.
    """
    claims = split_claims(touches)
    claims = claims._replace(contested=materialize(claims.contested))
    parse_results = resolution.parse_and_validate_names(
        claims.shared(), managed_campaigns, vocabulary
    )
    pooled_attributes = resolution.resolve_pooled_attributes(
        claims, parse_results, count_names=True
    )
    own_attributes = resolution.resolve_own_attributes(
        claims.shared(), parse_results
    ).withColumn("own", F.lit(1))
    return (
        union_by_name([pooled_attributes, own_attributes])
        .groupBy("origin", "row_uuid", *ATTRIBUTES)
        .agg(F.max("names").alias("pooled"), F.count("own").alias("own"))
        .groupBy("origin", "row_uuid")
        .agg(
            F.max("pooled").alias("names"),
            F.sum("pooled").alias("resolved_rows"),
            F.sum("own").alias("own_rows"),
            F.sum(F.col("pooled") - F.col("own")).alias("mixed_rows"),
        )
        .filter("names > 1")
    )


def find_unmatched_campaigns(touches: DataFrame, ads: DataFrame) -> DataFrame:
    """Find campaign names with no signups or no ads, along with their signup, order and ad counts."""
    is_order = F.col("origin") == ORDER
    name_occurrences = union_by_name(
        [
            drop_empty_campaign_names(touches).selectExpr(
                "cleaned_campaign AS campaign_name", "origin"
            ),
            filter_named_ads(ads).select("campaign_name"),
        ]
    )
    count_conditions = {
        "signup_touches": ~is_order,
        "order_touches": is_order,
        "ad_rows": F.isnull("origin"),
    }
    has_signups, has_orders, has_ads = (
        F.col(column) > 0 for column in count_conditions
    )
    status = (
        F.when(has_signups, "signups_without_ads")
        .when(~has_ads, "orders_without_ads")
        .when(has_orders, "ads_with_orders_only")
        .otherwise("ads_without_touches")
    )
    return (
        name_occurrences.groupBy("campaign_name")
        .agg(
            *(
                F.count_if(condition).alias(column)
                for column, condition in count_conditions.items()
            )
        )
        .filter(~(has_signups & has_ads))
        .select("campaign_name", status.alias("status"), *count_conditions)
    )


def find_metadata_mismatches(
    name_attributes: DataFrame, rollup: DataFrame
) -> DataFrame:
    """Find attributes present in both a campaign's name and its ads whose values differ, ignoring case and padding."""
    comparisons = (
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(attribute).alias("parsed_value"),
            F.col(ad_column).alias("ad_value"),
        )
        for attribute, ad_column in _AD_COLUMN_BY_ATTRIBUTE.items()
    )
    parsed_value = normalise_text("parsed_value")
    ad_value = normalise_text("ad_value")
    return (
        with_ad_metadata(name_attributes, rollup, "inner")
        .withColumn("objective", F.nullif("objective", F.lit(UNKNOWN_OBJECTIVE)))
        .select(
            F.col("cleaned_campaign").alias("campaign_name"),
            F.inline(F.array(*comparisons)),
        )
        .filter((parsed_value != "") & (ad_value != "") & (parsed_value != ad_value))
        .distinct()
    )


def find_ad_conflicts(ads: DataFrame) -> DataFrame:
    """Find campaigns with conflicting ads, listing the affected fields and flagging rollups that match no single ad."""
    metadata_columns = ["campaign_name", *ROLLUP_FIELDS]
    variants = filter_named_ads(ads).select(*metadata_columns).distinct()
    conflicting_fields = concat_matching_names(
        {field: F.min(field) != F.max(field) for field in ROLLUP_FIELDS}
    )
    conflicts = (
        variants.groupBy("campaign_name")
        .agg(
            conflicting_fields.alias("conflicting_fields"),
            F.count("*").alias("variants"),
            *(
                agg_func(field).alias(field)
                for field, (_, agg_func) in ROLLUP_FIELDS.items()
            ),
        )
        .filter("conflicting_fields != ''")
    )
    source_variants = variants.withColumn("is_real", F.lit(True))
    return skew_join(
        conflicts, source_variants, metadata_columns, "left", nulls_match=True
    ).selectExpr(
        "campaign_name",
        "conflicting_fields",
        "variants",
        "is_real IS NULL AS rollup_is_mixed",
    )
