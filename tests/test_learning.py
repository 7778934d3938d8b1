"""The models beat their baselines on held-out rows, and discovery recovers synthetic naming conventions."""

import logging
import math
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support import as_multiset, order, rows, run_sql, make_signup, write_tables
from touchloom.operators import naive_bayes
from touchloom.plans import learning
from touchloom.plans.channels_sql import FINAL_CHANNEL_GROUP

JUNE = datetime(2024, 6, 1, tzinfo=UTC)
MODELS = [
    (learning.predict_campaign_objective, learning.campaign_objective_accuracy),
    (learning.predict_channel_group, learning.channel_group_accuracy),
]


def make_ad(name, objective, **overrides):
    return {"campaign_name": name, "objective_name": objective} | overrides


@pytest.mark.parametrize(("predict", "report"), MODELS)
def test_held_out_accuracy_beats_baseline_and_is_reported(
    spark, sample_folder, caplog, predict, report
):
    with caplog.at_level(logging.INFO, "touchloom"):
        predictions = [
            row[-4:] for row in rows(predict(spark, sample_folder)).elements()
        ]
    train_label_counts = Counter(
        label for split, label, *_ in predictions if split == "train"
    )
    test_pairs = [
        (label, prediction)
        for split, label, prediction, _ in predictions
        if split == "test"
    ]
    majority_label = train_label_counts.most_common(1)[0][0]
    accuracy = sum(label == prediction for label, prediction in test_pairs) / len(
        test_pairs
    )
    baseline = sum(label == majority_label for label, _ in test_pairs) / len(test_pairs)

    assert accuracy >= baseline + 0.2
    assert all(
        prediction in train_label_counts and 0 < confidence <= 1
        for *_, prediction, confidence in predictions
    )
    assert rows(report(spark, sample_folder)) == as_multiset(
        (
            train_label_counts.total(),
            len(test_pairs),
            accuracy,
            majority_label,
            baseline,
        )
    )
    assert "test_accuracy" in caplog.text and "baseline_accuracy" in caplog.text


def test_naive_bayes_probabilities_match_reference_formula(spark):
    train_rows = [
        (["a", "b"], "x", 3),
        (["b"], "y", 4),
        (["a", "c"], "y", 1),
        ([], "z", 2),
    ]
    test_features = [["a"], ["a", "b", "unseen"], ["c"], []]

    def sum_weights(label, feature=None):
        return sum(
            weight
            for row_features, row_label, weight in train_rows
            if row_label == label and feature in (None, *row_features)
        )

    def reference_prediction(features):
        priors = {label: sum_weights(label) / 10 for label in "xyz"}
        scores = {
            label: prior
            * math.prod(
                (sum_weights(label, feature) + 2 * prior) / prior
                for feature in features
            )
            for label, prior in priors.items()
        }
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=1e-5
        )

    model = naive_bayes.fit(
        spark.createDataFrame(
            train_rows, "features array<string>, label string, weight int"
        ),
        2,
    )
    test_df = spark.createDataFrame(
        list(enumerate(test_features)), "id int, features array<string>"
    )
    predictions = sorted(rows(naive_bayes.predict(test_df, model, ["id"])))
    assert [row[1:] for row in predictions] == [
        reference_prediction(features) for features in test_features
    ]


def test_objective_model_assigns_labels_and_splits_without_leakage(spark, tmp_path):
    ads = [
        *(make_ad("win back", objective) for objective in ("b", " a ", "", "", None)),
        make_ad("early unlabelled ad", None),
        make_ad("early unlabelled ad", "a", loaded_ts=JUNE),
        make_ad("secret", "only in test", loaded_ts=JUNE),
        make_ad("123", " "),
        make_ad("", "a"),
    ]
    folder = write_tables(
        tmp_path,
        ads=ads,
        attribution=[make_signup("p", "x||tracked"), make_signup("p", "x||")],
    )
    assert rows(learning.predict_campaign_objective(spark, folder)) == as_multiset(
        ("win back", "train", "A", "A", 1.0),
        ("early unlabelled ad", "train", "A", "A", 1.0),
        ("secret", "test", "ONLY IN TEST", "A", 1.0),
        ("123", "unlabelled", None, "A", 1.0),
        ("tracked", "unlabelled", None, "A", 1.0),
    )


def test_every_lca_row_gets_one_channel_group_prediction(spark, awkward_folder):
    query = f"""
    SELECT event_uuid, sub_channel, channel, nullif({FINAL_CHANNEL_GROUP}, 'Others') AS label,
           if(label ISNULL, 'unlabelled', if(loaded_ts < TIMESTAMPTZ '2024-06-01 00:00:00+00', 'train', 'test'))
    FROM attribution WHERE attribution_type = 'lca'
    """
    predictions = learning.predict_channel_group(spark, awkward_folder).dropna(
        subset=["predicted_group", "confidence"]
    )
    expected = as_multiset(*run_sql(awkward_folder, query).fetchall())
    assert (
        rows(predictions, "event_uuid", "sub_channel", "channel", "label", "split")
        == expected
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    attribution = [order("e", "c", channel_group="Organic", loaded_ts=JUNE)]
    folder = write_tables(
        tmp_path, ads=[make_ad("c", "a", loaded_ts=JUNE)], attribution=attribution
    )
    assert rows(learning.predict_campaign_objective(spark, folder)) == as_multiset(
        ("c", "test", "A", None, None)
    )
    assert rows(learning.predict_channel_group(spark, folder)) == as_multiset(
        ("e", None, None, "test", "Organic", None, None)
    )


@pytest.fixture(scope="module")
def planted_folder(tmp_path_factory):
    """Write inputs mixing two synthetic conventions, ``Town;product;serial`` and ``old [id]``, with noise names."""
    rng = random.Random(2)
    city_ids = {"Oslo": "1", "Lima": " 02 ", "Köln": "3.0"}
    products = ["rider", "driver", "meals"]
    ads = [
        {"campaign_name": name} for name in (None, "", " ", ";;", "\\E(", "known_1_2")
    ]
    for serial in range(60):
        city = rng.choice(list(city_ids))
        product = rng.choice(products)
        noise = {
            "billing_type": rng.choice("abcd"),
            "objective_name": "always the same",
        }
        ads += [
            {
                "campaign_name": f"{city};{product.upper()};v{serial}",
                "city_id": city_ids[city],
                "product_name": product,
            },
            {"campaign_name": f"old [{serial}]", "publisher_name": f"Site {serial % 7}"}
            | noise,
            {"campaign_name": f"free text {serial} here"} | noise,
        ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        ads=ads,
        attribution=[
            make_signup("p", name) for name in ("Lima;Parcel;v99", "old [99]", "x||")
        ],
        managed_campaigns=[
            {"id": serial, "sub_channel": f"site {serial % 7}"} for serial in range(100)
        ],
    )


def test_discovers_exactly_the_synthetic_conventions(spark, planted_folder):
    proposals = learning.discover_naming_conventions(spark, planted_folder)
    assert rows(
        proposals,
        "layout",
        "delimiter",
        "field",
        "attribute",
        "method",
        "agreement",
        "names",
    ) == as_multiset(
        ("*;*;#", ";", 1, "city", "lookup", 1.0, 61),
        ("*;*;#", ";", 2, "product", "copy", 1.0, 61),
        ("* [#]", " ", 2, "publisher", "managed_id", 1.0, 61),
    )


def test_discovered_conventions_decode_held_out_names_without_ads(
    spark, planted_folder
):
    decoded = learning.decode_discovered_campaigns(spark, planted_folder).filter(
        "campaign_name LIKE '%99%'"
    )
    assert rows(decoded, "campaign_name", "attribute", "value") == as_multiset(
        ("Lima;Parcel;v99", "city", "2"),
        ("Lima;Parcel;v99", "product", "parcel"),
        ("old [99]", "publisher", "site 1"),
    )


def test_discovers_no_conventions_in_empty_tables(spark, empty_folder):
    assert learning.discover_naming_conventions(spark, empty_folder).isEmpty()


def test_scores_are_aggregated_only_after_shuffle_by_sample_key(spark, capsys):
    model = spark.createDataFrame(
        [("", "A", 0), ("", "B", 0), ("x", "B", 10**6)], ["feature", "label", "score"]
    )
    samples = spark.createDataFrame([(1, ["x"]), (2, ["y"])], ["number", "features"])
    predictions = naive_bayes.predict(samples, model, ["number"])
    predictions.explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.rpartition(
        "hashpartitioning(number"
    )
    assert "Join" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert rows(predictions) == as_multiset(
        (1, "B", 1 / (1 + math.exp(-1))), (2, "A", 0.5)
    )
