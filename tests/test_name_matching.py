"""Suggestions and clusters match a brute-force reference. The names are synthetic and contain deliberate typos."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from tests.support import as_multiset, order, rows, run_sql, write_tables
from touchloom.operators.components import with_connected_components
from touchloom.operators.nearest_text import find_nearest_matches
from touchloom.operators.single_edits import BLOCK_SIZES, find_single_edit_pairs
from touchloom.plans import matching
from touchloom.plans.campaigns_sql import TOUCHES_SQL


def bounded_edit_distance(left, right, limit):
    """Return the edit distance, capped at ``limit + 1``, by trying every edit at the first mismatch."""
    if left == right:
        return 0
    if limit == 0 or abs(len(left) - len(right)) > limit:
        return limit + 1
    pos = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return 1 + min(
        bounded_edit_distance(left[pos + i :], right[pos + j :], limit - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def find_nearest_label(text, labelled_texts, limit):
    distance, label = min(
        (
            (bounded_edit_distance(text, candidate, limit), label)
            for candidate, label in labelled_texts
        ),
        default=(9, None),
    )
    return (label, distance) if distance <= limit else (None, None)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def normalise_name(name):
    return name.strip(" ").lower()


def add_typos(rng, text, num_edits, alphabet="abé春😀"):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def read_names(folder):
    touches = run_sql(
        folder, f"SELECT origin, row_uuid, cleaned_campaign FROM ({TOUCHES_SQL})"
    ).fetchall()
    return touches, [
        name
        for (name,) in run_sql(folder, "SELECT campaign_name FROM ads").fetchall()
        if name
    ]


@pytest.fixture(scope="module")
def misspelt_folder(tmp_path_factory):
    rng = random.Random(5)
    base_names = [
        "".join(rng.choices("abé春😀", k=size))
        for size in (1, 2, 3, 7, 8, 9, 15, 16, 17, 40, 3000)
    ]
    ad_names = [
        add_typos(rng, base_name, rng.randrange(3)) for base_name in base_names * 4
    ] + ["", " ", None, " AB"]
    touch_names = [
        add_typos(rng, base_name, rng.randrange(5)) for base_name in base_names * 25
    ] + ["  ", "Ab ", "ab\t"]
    return write_tables(
        tmp_path_factory.mktemp("misspelt"),
        ads=[{"campaign_name": name} for name in ad_names],
        attribution=[order(f"e{rng.randrange(700)}", name) for name in touch_names * 2],
    )


@pytest.fixture(params=["sample", "awkward", "misspelt", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_suggestions(spark, folder):
    touches, ad_names = read_names(folder)
    candidates = {
        (normalise_name(name), name) for name in ad_names if normalise_name(name)
    }
    touch_counts = Counter(name for *_, name in touches if name)
    expected = [
        (
            name,
            touch_counts[name],
            *find_nearest_label(
                normalise_name(name), candidates if normalise_name(name) else (), 2
            ),
        )
        for name in touch_counts.keys() - ad_names
    ]
    assert rows(matching.suggest_ad_campaigns(spark, folder)) == as_multiset(*expected)


def test_spelling_clusters(spark, folder):
    touches, ad_names = read_names(folder)
    name_counts = Counter(
        name
        for name in [*(touch[2] for touch in touches), *ad_names]
        if normalise_name(name)
    )
    edges = (
        pair
        for pair in combinations(name_counts, 2)
        if bounded_edit_distance(*map(normalise_name, pair), 1) <= 1
    )
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for name, cluster in reference_components(name_counts, edges).items()
    ]
    assert rows(matching.campaign_spelling_clusters(spark, folder)) == as_multiset(
        *expected
    )


def test_long_texts_are_connected_by_single_edits_at_block_boundaries(spark):
    base_text = "".join(random.Random(3).choices("abcdefgé", k=2 * BLOCK_SIZES[0]))
    positions = [
        0,
        *(size + offset for size in BLOCK_SIZES for offset in (-1, 0)),
        len(base_text) - 1,
        len(base_text),
    ]
    edits = [("x", 0), ("x", 1), ("", 1)]
    similar_texts = {
        base_text,
        *(
            base_text[:pos] + inserted + base_text[pos + num_deleted :]
            for pos, (inserted, num_deleted) in product(positions, edits)
        ),
    }
    dissimilar_texts = {
        f"y{base_text[:size]}z{base_text[size:]}y" for size in BLOCK_SIZES
    }
    texts = dict(enumerate([*similar_texts, *dissimilar_texts]))
    edges = rows(
        find_single_edit_pairs(
            spark.createDataFrame(list(texts.items()), "id int, text string")
        )
    )
    clusters = {
        frozenset(cluster) for cluster in reference_components(texts, edges).values()
    }
    assert clusters == {
        frozenset(range(len(similar_texts))),
        *(frozenset([text_id]) for text_id in range(len(similar_texts), len(texts))),
    }


def test_overlap_clusters(spark, folder):
    names_by_conversion = defaultdict(set)
    for origin, row_uuid, name in read_names(folder)[0]:
        if row_uuid is not None and name:
            names_by_conversion[origin, row_uuid].add(name)
    edges = (
        pair
        for names in names_by_conversion.values()
        for pair in combinations(names, 2)
    )
    expected = [
        (
            name,
            min(cluster),
            len(cluster),
            sum(
                not names.isdisjoint(cluster) for names in names_by_conversion.values()
            ),
        )
        for name, cluster in reference_components(
            set().union(*names_by_conversion.values()), edges
        ).items()
    ]
    assert rows(matching.campaign_overlap_clusters(spark, folder)) == as_multiset(
        *expected
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_oversized_buckets_are_split_without_losing_candidates(spark, limit):
    rng = random.Random(limit)
    text_groups = [
        [f"spring sale {number:03d} north" for number in range(0, 1000, 3)],
        [f"one open position {char} here" for char in "abcdefghijkl"],
        [
            f"{prefix} far apart {suffix}"
            for prefix, suffix in product("abcde", repeat=2)
        ],
        [
            "".join(letters)
            for size in (1, 2, 3)
            for letters in product("abc", repeat=size)
        ],
        [add_typos(rng, "a" * 12, 2) for _ in range(60)],
    ]
    candidates = {text: f"{rng.random()}" for group in text_groups for text in group}
    sampled_texts = (rng.choice(group) for group in text_groups * 120)
    queries = {
        add_typos(rng, text, rng.randrange(4), "0xyz") for text in sampled_texts
    } - {""}
    queries |= {
        f"{prefix} far apart {suffix}"
        for prefix, suffix in product(["", "x", "yz"], repeat=2)
    }
    matches = find_nearest_matches(
        spark.createDataFrame([(text,) for text in queries], "text string"),
        spark.createDataFrame(list(candidates.items()), "text string, label string"),
        limit,
        pairs_per_member=1,
        cheap_pairs=0,
    )
    expected = [
        (text, *find_nearest_label(text, candidates.items(), limit)) for text in queries
    ]
    assert rows(matches) == as_multiset(*(match for match in expected if match[1]))


def test_connected_components_of_long_chains_and_large_stars(spark):
    nodes = random.Random(1).sample(range(10_000), 3000)
    chain = list(zip(nodes[:400], nodes[1:401]))
    star = [(nodes[500], leaf) for leaf in nodes[501:2900]]
    edges = [*chain, *star, *star[:9], (nodes[-1], nodes[-1])]
    labelled_nodes = with_connected_components(
        spark.createDataFrame([(node,) for node in nodes], "id int"),
        "id",
        spark.createDataFrame(edges, "a int, b int"),
    )
    nodes_by_component = defaultdict(set)
    for node, component in rows(labelled_nodes, "id", "component"):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, reference_components(nodes, edges).values())
    )
