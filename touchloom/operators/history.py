"""Build the full version history of the campaign dictionary in one pass instead of replaying daily refreshes.

Each record has a half-open validity interval [``since``, ``until``), in days since the Unix epoch. A name is valid
from its first signup, an objective from its first ad, and a campaign's ad metadata until a later ad changes it.
The joins mirror those of the dictionary itself, and a joined row is valid for the intersection of its input intervals.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import coalesce_attributes
from touchloom.functions.dates import utc_date
from touchloom.functions.text import null_string
from touchloom.operators import decoding
from touchloom.operators.ad_metadata import AD_ORIGIN, ROLLUP_FIELDS, filter_named_ads
from touchloom.operators.campaign_tables import dictionary_columns
from touchloom.operators.claims import CONVERSION_KEY
from touchloom.operators.joins import salted_join, skew_join, union_by_name
from touchloom.operators.resolution import NAMES_PER_SALT
from touchloom.operators.touches import TOUCH_COLUMNS, drop_empty_campaign_names
from touchloom.sources.scratch import materialize

_ALWAYS, _NEVER = -(2**30), 2**30
_POOL_KEY = ("origin", "pool")


def build_dictionary_history(
    signup_touches: DataFrame, ads: DataFrame, managed_campaigns: DataFrame
) -> DataFrame:
    """Return every historical dictionary row, once per contiguous validity interval.

    The dictionary as of a given day is built from all rows loaded up to that UTC day. ``valid_from`` is inclusive;
    ``valid_to`` is exclusive, or null if the row is still current.
    """
    claims = materialize(
        drop_empty_campaign_names(signup_touches)
        .groupBy(*TOUCH_COLUMNS)
        .agg(F.min(_load_day()).alias("since"))
    )
    campaigns = materialize(
        _merge_intervals(
            _merge_pool_parse_results(
                claims, _build_parse_history(claims, managed_campaigns, ads)
            )
        )
    )
    rollups = materialize(_build_rollup_history(ads))

    join_keys = ["cleaned_campaign"]
    metadata = union_by_name([rollups, _get_leading_gaps(rollups, claims, join_keys)])
    with_signups = _intersect_intervals(
        skew_join(campaigns, _alias_interval_as_other(metadata), join_keys)
    )
    ads_only = _intersect_intervals(
        skew_join(
            rollups,
            _alias_interval_as_other(_get_leading_gaps(claims, rollups, join_keys)),
            join_keys,
        )
    )
    # Intervals on both sides of each join are already maximal, so their intersections need no further merging.
    versions = union_by_name(
        [with_signups, ads_only.drop(*join_keys).withColumn("origin", F.lit(AD_ORIGIN))]
    )
    return versions.select(
        *dictionary_columns(),
        "origin",
        F.date_from_unix_date("since").alias("valid_from"),
        F.date_from_unix_date(F.nullif("until", F.lit(_NEVER))).alias("valid_to"),
    )


def _build_rollup_history(ads: DataFrame) -> DataFrame:
    """Return one row per version of each campaign's ad metadata. Window partitions have one row per day.

    A running minimum or maximum is monotonic, so each version has a single contiguous validity interval.
    """
    ads_by_day = filter_named_ads(ads).groupBy(
        F.col("campaign_name").alias("dma_campaign"), _load_day().alias("since")
    )
    daily_rollups = ads_by_day.agg(
        *(
            agg_func(field).alias(column)
            for field, (column, agg_func) in ROLLUP_FIELDS.items()
        )
    )
    running_window = Window.partitionBy("dma_campaign").orderBy("since")
    metadata = F.struct(*(column for column, _ in ROLLUP_FIELDS.values()))
    return (
        daily_rollups.withColumns(
            {
                column: agg_func(column).over(running_window)
                for column, agg_func in ROLLUP_FIELDS.values()
            }
        )
        .withColumn(
            "unchanged", metadata.eqNullSafe(F.lag(metadata).over(running_window))
        )
        .filter("NOT unchanged")
        .drop("unchanged")
        .withColumns(
            {
                "until": F.lead("since", default=_NEVER).over(running_window),
                "cleaned_campaign": F.col("dma_campaign"),
            }
        )
    )


def _build_parse_history(
    claims: DataFrame, managed_campaigns: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return each name's parse result per applicable ``convention``. The objective is null until an ad uses it."""
    parse_results = decoding.parse_distinct_names(claims, managed_campaigns).unpivot(
        "cleaned_campaign", list(decoding.CONVENTIONS), "convention", "reading"
    )
    applicable_results = parse_results.filter("reading.applies").withColumn(
        "spend_type", F.upper("reading.objective")
    )
    objectives = ads.groupBy(F.upper("objective_name").alias("spend_type")).agg(
        F.min(_load_day()).alias("first_ad")
    )
    valid_from = F.ifnull("first_ad", F.lit(_NEVER))
    initial_version = F.struct(
        F.col("reading").withField("objective", null_string()).alias("reading"),
        *_interval_columns(_ALWAYS, valid_from),
    )
    versions = F.inline(
        F.array(
            initial_version, F.struct("reading", *_interval_columns(valid_from, _NEVER))
        )
    )
    with_first_ad = skew_join(
        applicable_results, materialize(objectives), ["spend_type"], "left"
    )
    return with_first_ad.select("cleaned_campaign", "convention", versions).filter(
        "since < until"
    )


def _merge_pool_parse_results(claims: DataFrame, parse_results: DataFrame) -> DataFrame:
    """Pair each name with every merged combination of its pool's parse results, intersecting their intervals."""
    members = materialize(_build_name_pools(claims))
    candidates = skew_join(
        members.filter("pool.decodable"),
        _alias_interval_as_other(parse_results),
        ["cleaned_campaign"],
    )
    candidates = materialize(_intersect_intervals(candidates).drop("cleaned_campaign"))
    key_columns = [*_POOL_KEY, "salts"]

    def get_candidates(convention: str) -> DataFrame:
        # Use a null parse result until the convention applies to at least one name in the pool.
        convention_results = candidates.filter(F.col("convention") == convention).drop(
            "convention"
        )
        return union_by_name(
            [
                convention_results,
                _get_leading_gaps(convention_results, members, key_columns),
            ]
        )

    def merge_candidates(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
        fallback = _alias_interval_as_other(
            _keep_earliest_start(fallback)
        ).withColumnRenamed("reading", "fallback")
        pairs = _intersect_intervals(
            salted_join(_keep_earliest_start(preferred), fallback, _POOL_KEY)
        )
        return pairs.withColumn(
            "reading", F.struct(*coalesce_attributes("reading", "fallback"))
        ).drop("fallback")

    merged = reduce(merge_candidates, map(get_candidates, decoding.CONVENTIONS)).select(
        *key_columns, "since", "until", "reading.*"
    )
    attributes = _alias_interval_as_other(
        _keep_earliest_start(decoding.with_default_objective(merged))
    )
    return _intersect_intervals(salted_join(members, attributes, _POOL_KEY)).drop(
        "pool", "salts"
    )


def _build_name_pools(claims: DataFrame) -> DataFrame:
    """Group names into pools that share parse results. Users with the same single campaign name share one ``pool``."""
    multi_claim_conversions = (
        claims.groupBy(*CONVERSION_KEY).count().filter("count > 1")
    )
    pool = F.struct(
        F.isnotnull("row_uuid").alias("decodable"),
        F.isnotnull("count").alias("personal"),
        F.expr("if(count IS NULL, cleaned_campaign, row_uuid)").alias("owner"),
    )
    num_salts = F.ceil(F.ifnull("count", F.lit(1)) / NAMES_PER_SALT)
    pooled = skew_join(
        claims, multi_claim_conversions, CONVERSION_KEY, "left"
    ).withColumns({"pool": pool, "salts": num_salts})
    return _keep_earliest_start(
        pooled.select(
            *_POOL_KEY,
            "salts",
            "cleaned_campaign",
            *_interval_columns(F.col("since"), _NEVER),
        )
    )


def _get_leading_gaps(
    records: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the interval before the first record for each key in ``keys_df`` or ``records``."""
    starts = union_by_name(
        [records.select(*key_columns, "since"), keys_df.select(*key_columns)]
    )
    earliest_starts = starts.groupBy(*key_columns).agg(F.min("since").alias("first"))
    return earliest_starts.select(
        *key_columns, *_interval_columns(_ALWAYS, F.ifnull("first", F.lit(_NEVER)))
    )


def _keep_earliest_start(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``since``, keeping the earliest."""
    return df.groupBy(df.drop("since").columns).agg(F.min("since").alias("since"))


def _merge_intervals(df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals of equal records. Window partitions have at most one row per day."""
    value_columns = df.drop("since", "until").columns
    window = Window.partitionBy(*value_columns).orderBy("since", "until")
    after_gap = F.col("since") > F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _keep_earliest_start(df)
        .withColumn("after_gap", after_gap)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*value_columns, "run")
        .agg(*_interval_columns(F.min("since"), F.max("until")))
        .drop("run")
    )


def _alias_interval_as_other(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"since": "other_since", "until": "other_until"})


def _intersect_intervals(pairs: DataFrame) -> DataFrame:
    intersection = {
        "since": F.greatest("since", "other_since"),
        "until": F.least("until", "other_until"),
    }
    return (
        pairs.withColumns(intersection)
        .drop("other_since", "other_until")
        .filter("since < until")
    )


def _interval_columns(since: Column | int, until: Column | int) -> list[Column]:
    return [F.lit(since).alias("since"), F.lit(until).alias("until")]


def _load_day() -> Column:
    return F.unix_date(utc_date("loaded_ts"))
