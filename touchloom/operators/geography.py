"""Map ads and accounts to regions by city, falling back to country.

The cities table is small enough for Spark to broadcast automatically based on its size statistics. Duplicate
city entries produce duplicate rows in the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions.channel_keys import MISSING_REGION
from touchloom.functions.text import try_parse_int
from touchloom.operators.joins import skew_join
from touchloom.operators.touches import ID_COLUMNS


def build_country_regions(cities: DataFrame) -> DataFrame:
    """Return each country's fallback ``mega_region``: the maximum across its cities, in code point order."""
    return cities.groupBy("country_id").agg(F.max("mega_region").alias("mega_region"))


def build_city_regions(cities: DataFrame) -> DataFrame:
    """Build a lookup from ``signup_city_id`` to ``city_region`` and ``country_region``."""
    country_regions = build_country_regions(cities).withColumnRenamed(
        "mega_region", "country_region"
    )
    return cities.join(country_regions, "country_id", "left").selectExpr(
        "city_id AS signup_city_id", "mega_region AS city_region", "country_region"
    )


def with_ad_region(ads: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``mega_region`` from the ad's target city, falling back to the ad's target country, then to null."""
    city_regions = cities.selectExpr(
        "city_id AS target_city", "mega_region AS city_region"
    )
    country_regions = build_country_regions(cities).toDF(
        "target_country", "country_region"
    )
    target_columns = {
        "target_city": try_parse_int(F.col("city_id")),
        "target_country": try_parse_int(F.col("country_id")),
    }
    ads_with_city_region = skew_join(
        ads.withColumns(target_columns), city_regions, ["target_city"], "left"
    )
    return (
        skew_join(ads_with_city_region, country_regions, ["target_country"], "left")
        .withColumn("mega_region", F.ifnull("city_region", "country_region"))
        .drop(*target_columns, "city_region", "country_region")
    )


def as_accounts(users: DataFrame, origin: str) -> DataFrame:
    """Project the riders or drivers table to a common schema: ``origin``, ``entity_id``, ``signup_city_id``."""
    user_id = F.col(ID_COLUMNS[origin])
    return users.filter(user_id.isNotNull()).select(
        F.lit(origin).alias("origin"), user_id.alias("entity_id"), "signup_city_id"
    )


def resolve_account_regions(accounts: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the distinct signup regions of each account, using ``MISSING_REGION`` for unknown regions."""
    region = F.coalesce("city_region", "country_region", F.lit(MISSING_REGION))
    accounts_with_regions = accounts.join(
        build_city_regions(cities), "signup_city_id", "left"
    )
    return accounts_with_regions.select(
        "origin", "entity_id", region.alias("mega_region")
    ).distinct()
