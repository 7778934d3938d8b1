"""Decode campaign names using a single naming convention, or all three with objective validation.

Every function takes a DataFrame with a ``cleaned_campaign`` column. Functions that add columns are stateless,
so they also work on streams; the others deduplicate names first and decode each name once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.functions import campaign_names as conventions
from touchloom.operators.joins import skew_join
from touchloom.operators.touches import TOUCH_COLUMNS

# The columns that hold each convention's parse result, in order of precedence.
CONVENTIONS = ("managed", "underscore", "caret")
CONVENTIONS_WITH_OBJECTIVE = ("managed", "underscore")


def decode_managed(df: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Return rows whose name starts with a managed id, once per matching campaign record, with its attributes."""
    return _flatten_parse_result(
        _with_managed_parse_result(df, managed_campaigns, "inner"), "managed"
    )


def decode_underscore(df: DataFrame) -> DataFrame:
    """Return rows whose name follows the underscore convention, with the parsed attributes."""
    name = F.col("cleaned_campaign")
    matched = df.filter(conventions.is_underscore_name(name))
    return _flatten_parse_result(
        matched.withColumn("underscore", conventions.parse_underscore_name(name)),
        "underscore",
    )


def decode_caret(df: DataFrame) -> DataFrame:
    """Return rows whose name follows the caret convention, with the parsed attributes."""
    name = F.col("cleaned_campaign")
    matched = df.filter(conventions.is_caret_name(name))
    return _flatten_parse_result(
        matched.withColumn("caret", conventions.parse_caret_name(name)), "caret"
    )


def with_parse_results(df: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Add the ``CONVENTIONS`` columns. Each row appears once per matching managed record, or once if unmatched."""
    name = F.col("cleaned_campaign")
    return _with_managed_parse_result(df, managed_campaigns, "left").withColumns(
        {
            "underscore": conventions.parse_underscore_name(name),
            "caret": conventions.parse_caret_name(name),
        }
    )


def parse_distinct_names(df: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Parse each distinct name. A name has multiple rows only if its managed campaign records conflict."""
    return with_parse_results(
        df.select("cleaned_campaign").distinct(), managed_campaigns.distinct()
    )


def nullify_invalid_objectives(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Set objectives not in ``vocabulary`` (case-insensitive) to null, leaving valid ones unchanged."""
    valid_objectives = vocabulary.select("spend_type", F.lit(True).alias("is_valid"))
    for convention in CONVENTIONS_WITH_OBJECTIVE:
        parse_result = F.col(convention)
        objective = parse_result["objective"]
        df = (
            skew_join(
                df.withColumn("spend_type", F.upper(objective)),
                valid_objectives,
                ["spend_type"],
                "left",
            )
            .withColumn(
                convention,
                parse_result.withField(
                    "objective", F.when(F.col("is_valid"), objective)
                ),
            )
            .drop("spend_type", "is_valid")
        )
    return df


def coalesce_parse_results(df: DataFrame) -> DataFrame:
    """Coalesce the three parse results into ten attribute columns, in order of convention precedence."""
    merged = df.select("*", *conventions.coalesce_attributes(*CONVENTIONS))
    return with_default_objective(merged.drop(*CONVENTIONS))


def with_default_objective(decoded: DataFrame) -> DataFrame:
    """Default the objective to unknown where no convention provides a valid one."""
    return decoded.withColumn(
        "objective", F.ifnull("objective", F.lit(conventions.UNKNOWN_OBJECTIVE))
    )


def decode(
    df: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add the ten attributes decoded from each row's own campaign name."""
    return coalesce_parse_results(
        nullify_invalid_objectives(
            with_parse_results(df, managed_campaigns), vocabulary
        )
    )


def decode_name_attributes(
    df: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the distinct combinations of campaign name and decoded attributes."""
    return coalesce_parse_results(
        nullify_invalid_objectives(
            parse_distinct_names(df, managed_campaigns), vocabulary
        )
    ).distinct()


def resolve_by_name(
    touches: DataFrame, managed_campaigns: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return distinct touches, each with attributes decoded only from its own campaign name.

    Names are decoded once each and joined back, so only three narrow columns per touch are shuffled.
    """
    attributes = decode_name_attributes(touches, managed_campaigns, vocabulary)
    return skew_join(
        touches.select(*TOUCH_COLUMNS).distinct(),
        attributes,
        ["cleaned_campaign"],
        "left",
    )


def find_names_with_objectives(
    df: DataFrame, managed_campaigns: DataFrame, objectives: DataFrame
) -> DataFrame:
    """Return names whose objective under any convention is in ``objectives``, a subset of the vocabulary."""
    parsed_objectives = F.array(
        *(
            F.upper(f"{convention}.objective")
            for convention in CONVENTIONS_WITH_OBJECTIVE
        )
    )
    candidates = parse_distinct_names(df, managed_campaigns).withColumn(
        "spend_type", F.explode(parsed_objectives)
    )
    return skew_join(candidates, objectives, ["spend_type"], "left_semi").select(
        "cleaned_campaign"
    )


def with_convention_flags(df: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Add ``is_managed``, ``is_underscore`` and ``is_caret`` without duplicating rows."""
    name = F.col("cleaned_campaign")
    managed_ids = managed_campaigns.select(
        "id", F.lit(True).alias("is_managed")
    ).distinct()
    return _join_on_managed_id(df, managed_ids, "left").withColumns(
        {
            "is_managed": F.col("is_managed").isNotNull(),
            "is_underscore": conventions.is_underscore_name(name),
            "is_caret": conventions.is_caret_name(name),
        }
    )


def filter_undecoded(df: DataFrame, managed_campaigns: DataFrame) -> DataFrame:
    """Return rows whose campaign name matches no convention."""
    flagged = with_convention_flags(df, managed_campaigns)
    return flagged.filter("NOT (is_managed OR is_underscore OR is_caret)").select(
        *df.columns
    )


def _with_managed_parse_result(
    df: DataFrame, managed_campaigns: DataFrame, how: str
) -> DataFrame:
    managed_attributes = managed_campaigns.select(
        "id", conventions.build_managed_attributes().alias("managed")
    )
    return _join_on_managed_id(df, managed_attributes, how)


def _join_on_managed_id(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join on the managed id in the campaign name, avoiding null-key skew.

    Most names have no id. An inner join drops them before the shuffle; a left join salts their key by name.
    """
    join_key = conventions.managed_id(F.col("cleaned_campaign"))
    if how == "left":
        # Parsed ids are never negative, so these negative salted keys match nothing.
        join_key = F.coalesce(
            join_key, -1 - F.shiftrightunsigned(F.xxhash64("cleaned_campaign"), 1)
        )
    return skew_join(
        df.withColumn("id", join_key), lookup.filter("id >= 0"), ["id"], how
    ).drop("id")


def _flatten_parse_result(df: DataFrame, convention: str) -> DataFrame:
    return df.select("*", f"{convention}.*").drop(convention, "applies")
