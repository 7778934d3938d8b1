"""Exact nearest-neighbour text search within a small edit distance, without an all-pairs comparison.

If two texts are within ``k`` edits, then of any ``k + 1`` disjoint segments of one, at least one appears
intact in the other, shifted by at most ``k`` (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Known texts
are indexed in one bucket per segment, and query texts probe the buckets of their candidate segments.

Campaign names come from templates, so thousands can share a segment. An oversized bucket is therefore split
by the same principle before joining, using the positions where its known texts differ. No candidate is
lost, and the number of comparisons grows linearly rather than quadratically with bucket size.

Bucket rows omit the text itself: each member has its text's ``id``, ``is_known``, the length (``size``) of the known
texts being matched, its ``bucket``, and the span of positions outside which the bucket's known texts are identical.
Texts are joined back in to split an oversized bucket, and once for each distinct candidate pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize, scratch_scope

# A bucket is oversized if joining it requires more than this many comparisons per member.
MAX_PAIRS_PER_MEMBER = 8

# Up to this many total comparisons, joining the oversized buckets directly is cheaper than splitting them again.
BRUTE_FORCE_PAIR_LIMIT = 300_000


def find_nearest_matches(
    query_texts: DataFrame,
    known_texts: DataFrame,
    max_distance: int,
    pairs_per_member: int = MAX_PAIRS_PER_MEMBER,
    cheap_pairs: int = BRUTE_FORCE_PAIR_LIMIT,
) -> DataFrame:
    """Return the ``label`` and ``distance`` of the nearest known text for each query ``text`` with a match in range.

    Both inputs must contain distinct, non-empty texts, and every known text must have a label. Distances are
    measured in code points, and ties resolve to the smallest label. The last two arguments only affect performance.
    """
    with scratch_scope(query_texts.sparkSession) as persist_result:
        texts = materialize(
            union_by_name([known_texts, query_texts]).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        texts = texts.withColumn("is_known", F.isnotnull("label"))
        unmatched, known_texts = texts.filter("NOT is_known"), texts.filter("is_known")
        exact_matches = unmatched.select("id", "text").join(
            known_texts.select("text", "label"), "text"
        )
        matches = [materialize(exact_matches.withColumn("distance", F.lit(0)))]
        # Search smaller distances first: they have far fewer candidates, and matched texts skip the later rounds.
        for distance in range(1, max_distance + 1):
            unmatched = unmatched.join(matches[-1], "id", "left_anti")
            pairs = _generate_candidate_pairs(
                union_by_name([known_texts, unmatched]),
                distance,
                pairs_per_member,
                cheap_pairs,
            )
            matches.append(
                materialize(_get_min_labels_within_distance(distance, pairs, texts))
            )
        return persist_result(
            union_by_name(matches).select("text", "label", "distance")
        )


def _generate_candidate_pairs(
    texts: DataFrame, max_distance: int, pairs_per_member: int, cheap_pairs: int
) -> DataFrame:
    """Return candidate (``id``, ``known_id``) pairs that include each query's best match within ``max_distance``."""
    members = _assign_buckets(_with_even_segments(texts, max_distance))
    pairs = []
    while True:
        oversized_buckets = materialize(
            _find_oversized_buckets(members, pairs_per_member)
        )
        if (oversized_buckets.agg(F.sum("pairs")).first()[0] or 0) <= cheap_pairs:
            return union_by_name([*pairs, _pairs(members)]).distinct()
        pairs.append(
            _pairs(skew_join(members, oversized_buckets, ["bucket"], "left_anti"))
        )
        regrouped = (
            skew_join(members, oversized_buckets, ["bucket"])
            .selectExpr("id", "size", "contents AS bucket")
            .distinct()
        )
        members_with_text = materialize(skew_join(regrouped, texts, ["id"]))
        pairs.append(_pair_with_min_label(members_with_text))
        spans = oversized_buckets.groupBy(F.col("contents").alias("bucket")).agg(
            *_span_intersection_columns()
        )
        segments = _select_discriminative_segments(
            skew_join(members_with_text.filter("is_known"), spans, ["bucket"]),
            max_distance,
        )
        members = _assign_buckets(
            skew_join(members_with_text, materialize(segments), ["bucket"])
        )


def _get_min_labels_within_distance(
    distance: int, pairs: DataFrame, texts: DataFrame
) -> DataFrame:
    known_texts = texts.filter("is_known").selectExpr(
        "id AS known_id", "text AS known_text", "label"
    )
    query_texts = texts.filter("NOT is_known").select("id", "text")
    matches = skew_join(
        skew_join(pairs, known_texts, ["known_id"]), query_texts, ["id"]
    ).filter(_bounded_edit_distance(distance) >= 0)
    return matches.groupBy("id", "text").agg(
        F.min("label").alias("label"), F.lit(distance).alias("distance")
    )


def _with_even_segments(texts: DataFrame, max_distance: int) -> DataFrame:
    """Group texts by the length of the known texts they could match, and split that length into even segments.

    Because the segments cover the whole text, it suffices to look for one that is preceded by no more edits than
    segments, and likewise followed by no more edits than segments.
    """
    max_length_diff = f"if(is_known, 0, {max_distance})"
    sizes_expr = f"sequence(greatest(length(text) - {max_length_diff}, 1), length(text) + {max_length_diff})"
    members = texts.selectExpr("*", f"explode({sizes_expr}) AS size")
    return members.selectExpr(
        "*", f"explode(sequence(0, {max_distance})) AS segment"
    ).selectExpr(
        "*",
        "size AS bucket",
        "0 AS span_start",
        "size AS span_stop",
        f"int(size * segment DIV {max_distance + 1}) AS start",
        f"int(size * (segment + 1) DIV {max_distance + 1}) AS stop",
        f"{max_distance} AS edits",
        "segment AS edits_before",
        f"{max_distance} - segment AS edits_after",
    )


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Hash each member's segment to a bucket: unshifted for known texts, and at every valid shift for query texts."""
    shift_after_expr = "abs(length(text) - size - shift)"
    bucket_expr = "xxhash64(bucket, segment, substr(text, start + shift + 1, stop - start)) AS bucket"
    return materialize(
        members.selectExpr(
            "*",
            "explode(if(is_known, array(0), sequence(-edits_before, edits_before))) AS shift",
        )
        .filter(f"{shift_after_expr} <= least(edits_after, edits - abs(shift))")
        .filter("start + shift >= 0 AND stop + shift <= length(text)")
        .selectExpr("id", "is_known", "size", bucket_expr, "span_start", "span_stop")
    )


def _find_oversized_buckets(members: DataFrame, pairs_per_member: int) -> DataFrame:
    """Return oversized buckets with their pair counts. Buckets with the same known texts share a ``contents`` hash."""
    return (
        members.groupBy("bucket")
        .agg(
            F.expr("double(count_if(is_known)) * count_if(NOT is_known) AS pairs"),
            F.expr("bit_xor(if(is_known, xxhash64(id), 0)) AS contents"),
            F.count("*").alias("members"),
            *_span_intersection_columns(),
        )
        .filter(F.col("pairs") > F.col("members") * pairs_per_member)
    )


def _span_intersection_columns() -> list[Column]:
    return [
        F.max("span_start").alias("span_start"),
        F.min("span_stop").alias("span_stop"),
    ]


def _select_discriminative_segments(
    known_members: DataFrame, max_distance: int
) -> DataFrame:
    """Split the positions where each bucket's known texts differ into disjoint segments.

    Positions are weighted by how many texts deviate there. The weights are bounded so that none exceeds a
    segment's share, giving either ``max_distance + 1`` segments or one segment per differing position.
    Each child bucket therefore agrees on more positions than its parent, which guarantees termination.
    """
    num_segments = max_distance + 1
    bucket_window = Window.partitionBy("bucket")
    weight = F.greatest(
        F.ceil(F.col("deviating") * F.count("*").over(bucket_window)),
        F.lit(num_segments),
    )
    symbols_expr = "posexplode(split(substr(text, span_start + 1, span_stop - span_start), '')) AS (place, symbol)"
    return (
        known_members.selectExpr("bucket", "span_start", symbols_expr)
        .groupBy("bucket", F.expr("span_start + place AS position"), "symbol")
        .count()
        .groupBy("bucket", "position")
        .agg(F.expr("1 - max(count) / sum(count)").alias("deviating"))
        .filter("deviating > 0")
        .withColumn("weight", weight)
        .withColumn(
            "before",
            F.sum("weight").over(bucket_window.orderBy("position")) - F.col("weight"),
        )
        .withColumn("total", F.sum("weight").over(bucket_window))
        .groupBy(
            "bucket", F.expr(f"before * {num_segments} DIV total").alias("segment")
        )
        .agg(F.min("position").alias("start"), (F.max("position") + 1).alias("stop"))
        .withColumns(
            dict.fromkeys(("edits", "edits_before", "edits_after"), F.lit(max_distance))
        )
        .withColumns(
            {
                "span_start": F.min("start").over(bucket_window),
                "span_stop": F.max("stop").over(bucket_window),
            }
        )
    )


def _pairs(members: DataFrame) -> DataFrame:
    known_members = members.filter("is_known").selectExpr("bucket", "id AS known_id")
    return (
        _get_query_members(members)
        .join(known_members.hint("merge"), "bucket")
        .drop("bucket")
    )


def _pair_with_min_label(members: DataFrame) -> DataFrame:
    """Pair each query with the known text that has the smallest label in its bucket.

    This covers the case that splitting misses: edits at every position where the bucket's known texts differ.
    All of them are then reachable with the same edits, so only the smallest label can be the best match.
    """
    min_label_ids = (
        members.filter("is_known")
        .groupBy("bucket")
        .agg(F.min_by("id", "label").alias("known_id"))
    )
    return skew_join(_get_query_members(members), min_label_ids, ["bucket"]).drop(
        "bucket"
    )


def _bounded_edit_distance(max_distance: int) -> Column:
    """Return the Levenshtein distance between ``text`` and ``known_text``, or -1 if it exceeds ``max_distance``.

    Spark's implementation is quadratic in the length it scans, so the common prefix is stripped first, in chunks of
    one eighth of ``text``.
    """
    chunk_size = "int(length(text) DIV 8)"
    when_clauses = (
        f"WHEN NOT startswith(known_text, left(text, {i + 1} * {chunk_size})) THEN {i}"
        for i in range(8)
    )
    start = F.expr(f"CASE {' '.join(when_clauses)} ELSE 8 END * {chunk_size} + 1")
    return F.levenshtein(
        F.substr("text", start), F.substr("known_text", start), max_distance
    )


def _get_query_members(members: DataFrame) -> DataFrame:
    return members.filter("NOT is_known").select("bucket", "id")
