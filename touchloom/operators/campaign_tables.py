"""Build the published campaign tables, which combine decoded attributes with ad metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import ATTRIBUTES
from touchloom.operators.ad_metadata import AD_ORIGIN, ROLLUP_COLUMNS
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import (
    ID_COLUMNS,
    SIGNUP_ORIGINS,
    drop_empty_campaign_names,
    filter_by_origin,
)

_ID_ATTRIBUTES = ("country", "city")
_PARSED_COLUMN_EXPRS = tuple(
    f"{field} AS parsed_{field}{'_id' if field in _ID_ATTRIBUTES else ''}"
    for field in ("cleaned_campaign", *ATTRIBUTES)
)


def with_ad_metadata(df: DataFrame, rollup: DataFrame, how: str = "left") -> DataFrame:
    """Join the ad rollup on an exact match between its campaign name and ``cleaned_campaign``."""
    metadata = rollup.selectExpr("dma_campaign AS cleaned_campaign", *ROLLUP_COLUMNS)
    return skew_join(df, metadata, ["cleaned_campaign"], how)


def conversion_campaigns(
    resolved: DataFrame, rollup: DataFrame, origin: str
) -> DataFrame:
    """Return the resolved rows for ``origin``, with its id column name and any matching ad metadata."""
    return with_ad_metadata(
        drop_empty_campaign_names(filter_by_origin(resolved, origin)), rollup
    ).selectExpr(
        f"row_uuid AS {ID_COLUMNS[origin]}",
        "cleaned_campaign AS campaign_name",
        *_PARSED_COLUMN_EXPRS,
        *ROLLUP_COLUMNS,
    )


def get_signup_campaigns(resolved: DataFrame) -> DataFrame:
    """Return the distinct campaign names and attributes of resolved signups per origin, excluding orders."""
    return (
        drop_empty_campaign_names(filter_by_origin(resolved, *SIGNUP_ORIGINS))
        .drop("row_uuid")
        .distinct()
    )


def campaign_dictionary(
    campaigns: DataFrame, rollup: DataFrame, run_timestamp: Column
) -> DataFrame:
    """Join signup campaigns to their ad metadata and append ad-only campaigns without decoding them.

    This is a full outer join written as two joins, because Spark cannot split skewed keys in a full outer join.
    Both joins read the same rows and columns of each input, so they reuse its scan and shuffle.
    """
    entries_per_name = campaigns.groupBy("cleaned_campaign").agg(
        F.count("*").alias("entries")
    )
    unmatched_ads = with_ad_metadata(entries_per_name, rollup, "right").filter(
        "entries IS NULL"
    )
    ads_only = unmatched_ads.select(F.lit(AD_ORIGIN).alias("origin"), *ROLLUP_COLUMNS)
    entries = union_by_name([with_ad_metadata(campaigns, rollup), ads_only])
    return entries.select(*dictionary_columns(), run_timestamp, "origin")


def dictionary_columns() -> list[Column]:
    """Return the campaign dictionary's name, parsed attribute and ad metadata columns."""
    name = F.ifnull("cleaned_campaign", "dma_campaign").alias("campaign_name")
    return [name, *map(F.expr, _PARSED_COLUMN_EXPRS), *map(F.col, ROLLUP_COLUMNS)]


def union_published_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union campaign tables, adding ``table_name`` and renaming their id columns to ``row_uuid``."""
    id_renames = dict.fromkeys(ID_COLUMNS.values(), "row_uuid")
    return union_by_name(
        df.withColumnsRenamed(id_renames).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
