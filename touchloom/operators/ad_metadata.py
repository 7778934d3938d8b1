"""What the ads say about campaigns: the valid objectives, and one row of metadata per campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The origin of rows that come from ads rather than from a conversion.
AD_ORIGIN = "dma"

# For each field of an ad: its name in the rollup, and which value wins when a campaign's ads disagree.
ROLLUP_FIELDS = {
    "country_id": ("dma_country_id", F.min),
    "city_id": ("dma_city_id", F.min),
    "product_name": ("dma_product", F.max),
    "billing_type": ("dma_billing", F.max),
    "os_targeted": ("dma_os_targeted", F.max),
    "objective_name": ("dma_objective", F.max),
    "publisher_name": ("dma_publisher_name", F.max),
}
ROLLUP_COLUMNS = ("dma_campaign", *(column for column, _ in ROLLUP_FIELDS.values()))


def filter_named_ads(ads: DataFrame) -> DataFrame:
    """The ads that belong to a campaign: the name is neither null nor empty."""
    return ads.filter(F.col("campaign_name") != "")


def objective_vocabulary(ads: DataFrame) -> DataFrame:
    """The distinct upper-cased objectives of all ads, named or not, as ``spend_type``."""
    return (
        ads.dropna(subset="objective_name")
        .select(F.upper("objective_name").alias("spend_type"))
        .distinct()
    )


def build_campaign_rollup(ads: DataFrame) -> DataFrame:
    """One row per campaign name. Each field is chosen on its own, as text, so a row can mix several ads."""
    new_names = {field: column for field, (column, _) in ROLLUP_FIELDS.items()}
    return combine_rollups(
        filter_named_ads(ads).withColumnsRenamed(
            {"campaign_name": "dma_campaign", **new_names}
        )
    )


def combine_rollups(rollups: DataFrame) -> DataFrame:
    """Reduce the stacked rollups of several sets of ads, which may overlap, to the rollup of them all."""
    return (
        rollups.groupBy("dma_campaign")
        .agg(
            *(winner(column).alias(column) for column, winner in ROLLUP_FIELDS.values())
        )
        .select(F.lit(AD_ORIGIN).alias("origin"), "*")
    )
