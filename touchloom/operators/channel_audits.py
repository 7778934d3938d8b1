"""Data quality audits for records that the channel job cannot classify, cannot map to a region, or excludes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.rules import Rule, matching_rule_numbers
from touchloom.functions.taxonomy import UNCLASSIFIED_GROUP
from touchloom.functions.text import try_parse_int, concat_matching_names
from touchloom.operators.channels import LABEL_COLUMNS
from touchloom.operators.geography import build_city_regions, with_ad_region
from touchloom.operators.joins import union_by_name
from touchloom.operators.touches import select_signups


def find_unmapped_labels(
    labelled_signups: DataFrame, labelled_ads: DataFrame
) -> DataFrame:
    """Count distinct signups or ads for normalised labels that are blank or unclassified at any level."""
    is_unmapped = {
        level: F.ifnull(level, F.lit("")) == "" for level in ("subchannel", "channel")
    }
    is_unmapped["channel_group"] = F.col("channel_group") == UNCLASSIFIED_GROUP
    unmapped_levels = concat_matching_names(is_unmapped)
    sources = [
        labelled_signups.withColumnRenamed("audience", "label_source"),
        labelled_ads.withColumn("label_source", F.lit("ad")),
    ]
    # Drop rows by exploding a null. With a filter, predicate pushdown would inline each rule many times.
    return (
        union_by_name(sources)
        .withColumn(
            "gaps", F.explode(F.when(unmapped_levels != "", F.array(unmapped_levels)))
        )
        .distinct()
        .groupBy("label_source", *LABEL_COLUMNS, "gaps")
        .agg(F.count("*").alias("row_count"))
    )


def reconcile_accounts(
    attribution: DataFrame, accounts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count users by whether they have an account and a signup, and by how their region is resolved.

    The two tables are unioned and aggregated per user, which takes one shuffle and avoids a large join.
    """
    from_accounts = accounts.join(
        build_city_regions(cities), "signup_city_id", "left"
    ).withColumn("account", F.lit(1))
    from_signups = (
        select_signups(attribution)
        .selectExpr("origin", "entity_id", "1 AS signup")
        .dropna()
    )
    status = (
        F.when(F.count("account") == 0, "no_user")
        .when(F.count("signup") == 0, "no_signup")
        .when(F.count("city_region") > 0, "city_region")
        .when(F.count("country_region") > 0, "country_region")
        .otherwise("no_region")
    )
    return (
        union_by_name([from_accounts, from_signups])
        .groupBy(F.col("origin").alias("audience"), "entity_id")
        .agg(status.alias("status"))
        .groupBy("audience", "status")
        .agg(F.count("*").alias("id_count"))
        .withColumn(
            "share",
            F.col("id_count") / F.sum("id_count").over(Window.partitionBy("audience")),
        )
    )


def find_unresolved_geo_targets(ads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the targeted city and country id pairs that resolve to no region, with a failure reason for each id.

    An id is ``missing`` if null or blank, ``unreadable`` if it is not an integer, and ``unmapped`` if the city
    table has no region for it.
    """

    def classify_failure(column: str) -> Column:
        return (
            F.when(F.ifnull(F.trim(column), F.lit("")) == "", "missing")
            .when(try_parse_int(F.col(column)).isNull(), "unreadable")
            .otherwise("unmapped")
        )

    targets = ads.groupBy("city_id", "country_id").agg(F.count("*").alias("ad_rows"))
    return (
        with_ad_region(targets, cities)
        .groupBy(*targets.columns)
        .agg(F.count("mega_region").alias("regions"))
        .filter("regions = 0")
        .withColumns(
            {
                "city_problem": classify_failure("city_id"),
                "country_problem": classify_failure("country_id"),
            }
        )
        .drop("regions")
    )


def find_ambiguous_keys(dictionary: DataFrame) -> DataFrame:
    """Return duplicate keys in the channel dictionary and the columns in which their rows differ.

    Joining facts to the dictionary on ``key_set`` duplicates the fact rows that have one of these keys.
    """
    labels = [column for column in LABEL_COLUMNS if column != "key_set"]
    has_conflict = {
        label: F.min(F.struct(label)) != F.max(F.struct(label)) for label in labels
    }
    return (
        dictionary.groupBy("key_set")
        .agg(
            F.count("*").alias("entries"),
            concat_matching_names(has_conflict).alias("differing_columns"),
        )
        .filter("entries > 1")
    )


def compute_rule_coverage(df: DataFrame, rule_sets: dict[str, list[Rule]]) -> DataFrame:
    """Count the rows matched by each rule in each rule set, and the rows for which it is the first match.

    Rows are aggregated once by match pattern, so only the small aggregate is exploded per rule.
    """
    pattern_counts = df.groupBy(
        *(matching_rule_numbers(rules).alias(name) for name, rules in rule_sets.items())
    ).count()
    all_rule_numbers = (
        F.lit(list(range(len(rules) + 1))).alias(name)
        for name, rules in rule_sets.items()
    )
    zero_counts = df.sparkSession.range(1).select(
        *all_rule_numbers, F.lit(0).alias("count")
    )
    return (
        pattern_counts.unionByName(zero_counts)
        .unpivot("count", list(rule_sets), "rule_set", "numbers")
        .select(
            "rule_set",
            "count",
            F.posexplode("numbers").alias("earlier_matches", "rule_number"),
        )
        .groupBy("rule_set", "rule_number")
        .agg(
            F.sum("count").alias("matched_rows"),
            F.expr("sum(if(earlier_matches = 0, count, 0)) AS decided_rows"),
        )
    )
