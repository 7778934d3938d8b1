"""Infer unknown naming conventions from undecoded campaign names, using their ad metadata as ground truth.

A name is split on its most frequent delimiter. Its *layout* keeps the delimiters and the punctuation around each
field, and masks a field as ``#`` if it contains a digit and ``*`` otherwise: ``spring, "Oslo" v2`` has the layout
``*, "*" #``. Each field of a layout is then evaluated as a source of each attribute, using three methods:

copy        the field equals the value, ignoring case
managed_id  the field's number is the id of a managed campaign, which supplies the value
lookup      the field maps to the value, such as a city name to a city id

Lookups are learned and evaluated on the same names, so they are scored with leave-one-out validation.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.functions.campaign_names import build_managed_attributes
from touchloom.functions.text import (
    extract_integer,
    normalise_text,
    try_parse_int,
    weighted_mode,
)
from touchloom.operators.ad_metadata import filter_named_ads
from touchloom.operators.decoding import filter_undecoded
from touchloom.operators.joins import skew_join, union_by_name
from touchloom.operators.touches import drop_empty_campaign_names, count_touches
from touchloom.sources.scratch import materialize

# Candidate delimiters; frequency ties are broken in this order. The last is a URL-encoded '>'.
DELIMITERS = ("_", "|", ">", ";", "/", ":", "~", "+", " ", "-", ".", "%3E")

# Attributes that can be validated against ads, mapped to their column in ``ads``.
TEXT_ATTRIBUTES = {
    "publisher": "publisher_name",
    "product": "product_name",
    "objective": "objective_name",
    "billing_type": "billing_type",
}
ID_ATTRIBUTES = {"country": "country_id", "city": "city_id"}

# In order of preference: earlier methods generalise to values not yet seen in any ad.
DECODING_METHODS = ("copy", "managed_id", "lookup")

# Matches a field from its first letter or digit to its last, excluding surrounding punctuation.
_TOKEN_PATTERN = r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{M}\p{N}])?"

_DECODER_KEY = ("layout", "field", "attribute")


class NamingEvidence(NamedTuple):
    """Inputs for inferring and applying decoders for undecoded campaign names."""

    names: DataFrame
    """Each name with its touch count, delimiter, layout, tokens and most frequent ad values (``answers``)."""

    votes: DataFrame
    """Name counts per layout, field, attribute, token and ground-truth value."""

    listings: DataFrame
    """The value of each attribute for each managed id."""


def build_naming_evidence(
    touches: DataFrame, ads: DataFrame, managed_campaigns: DataFrame
) -> NamingEvidence:
    """Tokenise the undecoded names in touches and ads, and pair the tokens with ground-truth ad values."""
    undecoded_ads = filter_undecoded(
        filter_named_ads(ads).withColumnRenamed("campaign_name", "cleaned_campaign"),
        managed_campaigns,
    )
    names = (
        filter_undecoded(
            count_touches(drop_empty_campaign_names(touches)), managed_campaigns
        )
        .join(_build_ground_truth(undecoded_ads), "cleaned_campaign", "full")
        .fillna(0, "touches")
    )
    names = materialize(_with_layout(names))
    labelled_tokens = _explode_tokens(names).selectExpr(
        "*", "explode(answers) AS (attribute, answer)"
    )
    votes = materialize(
        labelled_tokens.groupBy(*_DECODER_KEY, "token", "answer").agg(
            F.count("*").alias("votes")
        )
    )
    return NamingEvidence(names, votes, _get_managed_attributes(managed_campaigns))


def propose_decoders(
    evidence: NamingEvidence,
    min_names: int = 5,
    min_coverage: float = 0.2,
    min_agreement: float = 0.7,
    min_gain: float = 0.2,
) -> DataFrame:
    """Select the best field and decoding method per layout and attribute, with supporting metrics.

    A proposal must be testable on at least ``min_names`` names and ``min_coverage`` of the names with ground truth.
    Its accuracy must reach ``min_agreement`` and, after Laplace smoothing, exceed the majority-class baseline by
    at least ``min_gain``.
    """
    method_scores = [
        _score_predictions(_decode_by_copy(evidence.votes), "copy"),
        _score_predictions(
            _decode_by_managed_id(evidence.votes, evidence.listings), "managed_id"
        ),
        _score_lookup_leave_one_out(evidence.votes),
    ]
    totals = (F.sum("votes").alias("tested_names"), F.sum("hits").alias("hits"))
    scores = union_by_name(method_scores).groupBy(*_DECODER_KEY, "method").agg(*totals)
    rank_window = Window.partitionBy("layout", "attribute").orderBy(
        F.array_position(F.lit(list(DECODING_METHODS)), F.col("method")),
        F.desc("hits"),
        "field",
    )
    best_decoders = (
        skew_join(
            scores, _compute_majority_baselines(evidence.names), ["layout", "attribute"]
        )
        .withColumn("agreement", F.expr("hits / tested_names"))
        .filter(
            F.col("tested_names")
            >= F.greatest(F.lit(min_names), F.col("answered_names") * min_coverage)
        )
        .filter(F.col("agreement") >= min_agreement)
        .filter(F.expr("(hits + 1) / (tested_names + 2) - baseline") >= min_gain)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
    )
    layouts = evidence.names.groupBy("layout").agg(
        F.min("delimiter").alias("delimiter"),
        F.count("*").alias("names"),
        F.sum("touches").alias("touches"),
        weighted_mode("cleaned_campaign", "touches").alias("example"),
    )
    metrics = ("tested_names", "agreement", "baseline", "names", "touches", "example")
    return best_decoders.join(layouts, "layout").select(
        "layout", "delimiter", "attribute", "field", "method", *metrics
    )


def apply_decoders(proposals: DataFrame, evidence: NamingEvidence) -> DataFrame:
    """Apply the proposed decoders to undecoded names, returning one ``value`` per name and attribute."""
    tokens = skew_join(
        _explode_tokens(evidence.names),
        proposals.select(*_DECODER_KEY, "method"),
        ["layout", "field"],
    )
    lookup = evidence.votes.groupBy(*_DECODER_KEY, "token").agg(
        weighted_mode("answer", "votes").alias("value")
    )
    predictions = [
        _decode_by_copy(tokens.filter("method = 'copy'")),
        _decode_by_managed_id(
            tokens.filter("method = 'managed_id'"), evidence.listings
        ),
        skew_join(tokens.filter("method = 'lookup'"), lookup, [*_DECODER_KEY, "token"]),
    ]
    return union_by_name(predictions).selectExpr(
        "cleaned_campaign AS campaign_name", "layout", "attribute", "value", "method"
    )


def _build_ground_truth(ads: DataFrame) -> DataFrame:
    """Build a map per campaign name from each attribute to its most frequent value in that campaign's ads."""
    exprs = {
        attribute: normalise_text(column)
        for attribute, column in TEXT_ATTRIBUTES.items()
    }
    exprs |= {
        attribute: try_parse_int(F.col(column)).cast("string")
        for attribute, column in ID_ATTRIBUTES.items()
    }
    return (
        _unpivot_attributes(ads, "cleaned_campaign", exprs)
        .groupBy("cleaned_campaign", "attribute", "value")
        .count()
        .groupBy("cleaned_campaign", "attribute")
        .agg(weighted_mode("value", "count").alias("value"))
        .groupBy("cleaned_campaign")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("attribute", "value"))).alias(
                "answers"
            )
        )
    )


def _get_managed_attributes(managed_campaigns: DataFrame) -> DataFrame:
    exprs = {
        attribute: normalise_text(f"listed.{attribute}")
        for attribute in (*TEXT_ATTRIBUTES, *ID_ATTRIBUTES)
    }
    attributes = managed_campaigns.select(
        "id", build_managed_attributes().alias("listed")
    )
    return (
        _unpivot_attributes(attributes, "id", exprs)
        .groupBy("id", "attribute")
        .agg(F.min("value").alias("value"))
    )


def _unpivot_attributes(df: DataFrame, key: str, exprs: dict[str, Column]) -> DataFrame:
    columns = [expr.alias(attribute) for attribute, expr in exprs.items()]
    return (
        df.select(key, *columns)
        .unpivot(key, None, "attribute", "value")
        .filter("value != ''")
    )


def _with_layout(names: DataFrame) -> DataFrame:
    """Add the ``delimiter``, the ``layout``, and the lower-cased fields as ``tokens``."""
    name = F.trim("cleaned_campaign")
    candidates = (
        F.struct(
            F.regexp_count(name, F.lit(re.escape(delimiter))),
            F.lit(-rank),
            F.lit(delimiter).alias("text"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    )

    def mask_field(field: Column) -> Column:
        return F.regexp_replace(
            field,
            F.lit(_TOKEN_PATTERN),
            F.when(field.rlike("[0-9]"), "#").otherwise("*"),
        )

    return (
        names.withColumn("delimiter", F.greatest(*candidates)["text"])
        .withColumn(
            "fields", F.split(name, F.concat(F.lit(r"\Q"), "delimiter", F.lit(r"\E")))
        )
        .withColumn(
            "layout",
            F.call_function(
                "array_join", F.transform("fields", mask_field), F.col("delimiter")
            ),
        )
        .withColumn(
            "tokens",
            F.transform(
                "fields",
                lambda field: F.lower(F.regexp_extract(field, _TOKEN_PATTERN, 0)),
            ),
        )
        .drop("fields")
    )


def _explode_tokens(names: DataFrame) -> DataFrame:
    """Return one row per non-empty ``token`` in each name, with its 1-based ``field`` position."""
    tokens = names.selectExpr("*", "posexplode(tokens) AS (place, token)")
    return tokens.filter("token != ''").withColumn("field", F.col("place") + 1)


def _decode_by_copy(df: DataFrame) -> DataFrame:
    parsed_id = try_parse_int(F.col("token")).cast("string")
    return df.withColumn(
        "value",
        F.coalesce(F.when(F.col("attribute").isin(*ID_ATTRIBUTES), parsed_id), "token"),
    )


def _decode_by_managed_id(df: DataFrame, managed_attributes: DataFrame) -> DataFrame:
    tokens_with_id = df.withColumn(
        "id", extract_integer(F.col("token"), "([0-9]+)", "bigint")
    )
    return skew_join(tokens_with_id, managed_attributes, ["id", "attribute"])


def _score_predictions(predictions: DataFrame, method: str) -> DataFrame:
    return predictions.selectExpr(
        *_DECODER_KEY,
        f"'{method}' AS method",
        "votes",
        "if(value = answer, votes, 0) AS hits",
    )


def _score_lookup_leave_one_out(votes: DataFrame) -> DataFrame:
    """Count a name as correct if a majority of the other names with its token share its value. Skip unique tokens."""
    return (
        votes.groupBy(*_DECODER_KEY, "token")
        .agg(F.sum("votes").alias("votes"), F.max("votes").alias("most"))
        .filter("votes > 1")
        .selectExpr(
            *_DECODER_KEY,
            "'lookup' AS method",
            "votes",
            "if(most - 1 > votes - most, most, 0) AS hits",
        )
    )


def _compute_majority_baselines(names: DataFrame) -> DataFrame:
    return (
        names.selectExpr("layout", "explode(answers) AS (attribute, answer)")
        .groupBy("layout", "attribute", "answer")
        .count()
        .groupBy("layout", "attribute")
        .agg(
            F.sum("count").alias("answered_names"),
            F.expr("max(count) / sum(count)").alias("baseline"),
        )
    )
