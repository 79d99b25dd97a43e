"""Check co-occurrence, components, flow rank, similarity and communities against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cartlens.analytics import lookalikes, markets
from cartlens.analytics.baskets import similar_merchants
from cartlens.analytics.flows import merchant_flow_rank
from cartlens.analytics.lookalikes import similar_shoppers
from cartlens.analytics.markets import merchant_communities
from cartlens.analytics.suspects import shopper_rings
from cartlens.operators.cooccurrence import (
    top_k_similar_members,
    co_occurrence_links,
    co_occurring_pairs,
)
from cartlens.operators.graphs import connected_components
from cartlens.operators.itemsets import find_frequent_itemsets
from cartlens.plans import affinities
from cartlens.plans.catalog import equivalent_sql
from cartlens.sources.data_folder import table
from tests.support import (
    make_log_row,
    assert_matches_sql,
    connect_duckdb,
    make_df,
    make_log_df,
    collect_sorted_rows,
)


def components_by_node(edges):
    """Map each node to the set of nodes in its connected component."""
    component = {}
    for a, b in edges:
        merged = component.get(a, frozenset([a])) | component.get(b, frozenset([b]))
        component.update(dict.fromkeys(merged, merged))
    return component


@pytest.mark.parametrize("members", [25, 400])
def test_co_occurrence_matches_brute_force(spark, members):
    rng = random.Random(members)
    groups = [
        sorted(rng.sample(range(members), rng.choice([1, 2, 3, 3, 12])))
        for _ in range(200)
    ]
    memberships = [(g, member) for g, group in enumerate(groups) for member in group]
    degree = Counter(member for _, member in memberships)
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    expected = sorted(
        (a, b, n, degree[a], degree[b]) for (a, b), n in pair_counts.items() if n > 1
    )
    df = make_df(spark, "group long, member long", memberships)
    assert collect_sorted_rows(co_occurring_pairs(df)) == expected
    edges = collect_sorted_rows(co_occurrence_links(df))
    assert components_by_node(edges) == components_by_node(
        pair[:2] for pair in expected
    )


def test_co_occurrence_avoids_pair_explosion_for_large_group(spark):
    large_df = spark.range(300_000).selectExpr("0L AS group", "id AS member")
    small_df = make_df(
        spark, "group long, member long", [(1, 5), (1, 6), (1, -1), (2, 5), (2, 6)]
    )
    assert collect_sorted_rows(co_occurring_pairs(large_df.union(small_df))) == [
        (5, 6, 3, 3, 3)
    ]


def test_identical_large_groups_produce_linear_edge_count(spark):
    identical_groups = spark.range(200_000).selectExpr(
        "id % 2 AS group", "id DIV 2 AS member"
    )
    assert co_occurrence_links(identical_groups).count() == 99_999


def test_top_k_similar_members_match_brute_force_with_large_groups(spark):
    rng = random.Random(8)
    groups = [
        rng.sample(range(120), size) for size in [100, 90, 80, 30] + [2, 3, 5] * 25
    ]
    member_groups = {
        m: {g for g, group in enumerate(groups) if m in group} for m in range(120)
    }
    expected = []
    for a, a_groups in member_groups.items():
        neighbors = [
            (
                b,
                len(a_groups & member_groups[b]),
                len(a_groups & member_groups[b]) / len(a_groups | member_groups[b]),
            )
            for b in member_groups
            if len(a_groups & member_groups[b]) > 1 and b != a
        ]
        neighbors.sort(key=lambda pair: (-pair[2], pair[0]))
        expected += [(a, *pair, rank) for rank, pair in enumerate(neighbors[:3], 1)]
    df = make_df(
        spark,
        "group long, member long",
        [(g, m) for m in member_groups for g in member_groups[m]],
    )
    assert collect_sorted_rows(top_k_similar_members(df, k=3, wide_above=10)) == sorted(
        expected
    )


def test_similar_merchants_avoids_pair_explosion_for_high_degree_buyers(spark):
    log = spark.range(300_000).selectExpr(
        "id % 3 user_id", "id DIV 3 seller_id", "2 action_type"
    )
    actual = similar_merchants(log).selectExpr(
        "count(*)", "max(other_seller_id)", "min(jaccard)"
    )
    assert collect_sorted_rows(actual) == [(1_000_000, 10, 1.0)]


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(6)
    groups = [sorted(rng.sample(range(-3, 7), rng.randint(1, 8))) for _ in range(60)]
    subsets = (
        s for g in groups for n in range(1, 9) for s in itertools.combinations(g, n)
    )
    expected = sorted(
        (list(s), count) for s, count in Counter(subsets).items() if count >= 4
    )
    memberships = [(g, member) for g, group in enumerate(groups) for member in group]
    large_group = spark.range(100, 200_000).selectExpr("0L", "id")
    df = make_df(spark, "group long, member long", memberships).union(large_group)
    assert collect_sorted_rows(find_frequent_itemsets(df, 4)) == expected


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(-5, n) for n in range(1000, 1200)]
    edges += [(2**63 - 1, 5000), (5000, 2**63 - 1), (6000, 6001)]
    expected = [
        (node, min(nodes), len(nodes))
        for node, nodes in components_by_node(edges).items()
    ]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a long, b long", edges))
    ) == sorted(expected)


def test_bundling_high_degree_buyers_preserves_flow_scores(spark, awkward_dir):
    scores = merchant_flow_rank(table(spark, awkward_dir, "user_log"), bundle_above=1)
    assert_matches_sql(scores, equivalent_sql()["merchant_flow_rank"], awkward_dir)


def test_flow_scores_without_dangling_nodes(spark):
    seller_by_day = {"0601": 1, "0602": 2, "0603": 1, "0604": 3, "0605": 1}
    log = make_log_df(
        spark,
        *(
            make_log_row(seller=seller, day=day)
            for day, seller in seller_by_day.items()
        ),
    )
    scores = dict(merchant_flow_rank(log, iterations=1).collect())
    assert scores == pytest.approx(
        {1: 0.05 + 0.85 * 2 / 3, 2: 0.05 + 0.85 / 6, 3: 0.05 + 0.85 / 6}
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_shoppers_match_brute_force_across_set_sizes(spark, threshold):
    rng = random.Random(3)
    pools = [rng.sample(range(400), size) for size in (7, 10, 14, 24, 40, 70, 150)]
    item_sets = [
        set(rng.sample(p, rng.randint(len(p) // 3, len(p))))
        for p in pools
        for _ in range(25)
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(enumerate(item_sets), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= threshold
    ]
    log = make_log_df(
        spark,
        *(
            make_log_row(user, item)
            for user, items in enumerate(item_sets)
            for item in items
        ),
    )
    assert collect_sorted_rows(similar_shoppers(log, threshold)) == expected


def test_shoppers_sharing_only_popular_items_are_not_compared(spark):
    # Pairing all buyers of the three shared items would mean over a billion comparisons.
    log = spark.range(250_000).selectExpr(
        "id DIV 5 AS user_id",
        "IF(id % 5 < 3, id % 5, id) AS item_id",
        "2 AS action_type",
    )
    assert similar_shoppers(log).isEmpty()


def test_detects_large_ring_of_identical_accounts_without_pair_explosion(spark):
    log = spark.range(500_000).selectExpr(
        "id DIV 5 user_id", "id % 5 item_id", "2 action_type"
    )
    rings = shopper_rings(log).groupBy("ring_id", "ring_size").count()
    assert collect_sorted_rows(rings) == [(0, 100_000, 100_000)]


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs in each pass of the similarity search."""
    counts = []
    original_similar = lookalikes._ItemSets.similar

    def spy_similar(item_sets, candidates):
        counts.append(candidates.count())
        return original_similar(item_sets, candidates)

    monkeypatch.setattr(lookalikes._ItemSets, "similar", spy_similar)
    return counts


def test_large_ring_of_near_duplicate_accounts_needs_few_comparisons(
    spark, comparisons
):
    log = spark.range(300_000).selectExpr(
        "id DIV 6 AS user_id",
        "IF(id % 6 < 5, id % 6, id) AS item_id",
        "2 AS action_type",
    )
    assert collect_sorted_rows(shopper_rings(log).groupBy("ring_id").count()) == [
        (0, 50_000)
    ]
    assert sum(comparisons) < 10 * 50_000


def test_small_catalog_of_popular_items_needs_few_comparisons(spark, comparisons):
    rng = random.Random(5)
    item_sets = [sorted(rng.sample(range(200), 5)) for _ in range(10_000)]
    subset_counts = Counter(
        subset for items in item_sets for subset in itertools.combinations(items, 4)
    )
    log = make_log_df(
        spark,
        *(
            make_log_row(user, item)
            for user, items in enumerate(item_sets)
            for item in items
        ),
    )
    assert similar_shoppers(log).count() == sum(
        n * (n - 1) // 2 for n in subset_counts.values()
    )
    assert sum(comparisons) < 10_000


def test_pivot_based_rings_match_brute_force(spark, comparisons):
    rng = random.Random(7)
    pools = [range(start, start + 9) for start in (0, 5, 30)] * 100 + [range(60)] * 150
    item_sets = [
        {*rng.sample(pool, rng.randint(5, 8)), 100 + user}
        for user, pool in enumerate(pools)
    ]
    pairs = itertools.combinations(enumerate(item_sets), 2)
    rings = components_by_node(
        (a, b) for (a, x), (b, y) in pairs if 2 * len(x & y) >= len(x | y)
    )
    log = make_log_df(
        spark,
        *(
            make_log_row(user, item)
            for user, items in enumerate(item_sets)
            for item in items
        ),
    )
    assert collect_sorted_rows(shopper_rings(log)) == sorted(
        (u, min(r), len(r)) for u, r in rings.items()
    )
    assert len(comparisons) > 1


def test_recovers_small_communities_despite_noise_and_high_degree_buyer(spark):
    rng = random.Random(9)
    communities = [range(start, start + 6) for start in range(0, 6000, 6)]
    baskets = [rng.sample(community, 3) for community in communities * 20]
    baskets = [
        basket + rng.sample(range(6000), rng.random() < 0.07) for basket in baskets
    ]
    baskets.append(range(6000))
    log = make_log_df(
        spark,
        *(
            make_log_row(u, seller=s)
            for u, basket in enumerate(baskets)
            for s in basket
        ),
    )
    actual = (
        merchant_communities(log)
        .toPandas()
        .groupby("community_id")
        .seller_id.agg(frozenset)
    )
    assert len(set(actual) & set(map(frozenset, communities))) >= 950


def test_detects_large_small_and_singleton_communities(spark):
    rng = random.Random(4)
    communities = [range(0, 8), range(10, 18), range(20, 28)]
    baskets = [rng.sample(community, 3) for community in communities for _ in range(60)]
    baskets += [(0, 10), (11, 21), (22, 2), (50, 51), (51, 52), (60,), (None, 3)]
    log = make_log_df(
        spark,
        *(
            make_log_row(u, seller=s)
            for u, basket in enumerate(baskets)
            for s in basket
        ),
    )
    actual = collect_sorted_rows(merchant_communities(log))
    expected = [*communities, [50, 51, 52], [60]]
    assert [row[:3] for row in actual] == [
        (seller, min(c), len(c)) for c in expected for seller in c
    ]
    assert all(0.9 < row[4] <= 1 for row in actual[:-1]) and actual[0][4] < 1
    assert actual[-2:] == [(52, 50, 3, 1, 1.0), (60, 60, 1, 1, None)]


def test_preserves_niche_community_whose_buyers_span_larger_communities(spark):
    communities = [range(start, start + 5) for start in range(0, 300, 5)]
    niche = range(900, 903)
    baskets = [
        basket
        for community in communities * 4
        for basket in itertools.combinations(community, 4)
    ]
    baskets += [
        [*niche, *(s for community in communities[n::20] for s in community[:4])]
        for n in range(20)
    ]
    log = make_log_df(
        spark,
        *(
            make_log_row(u, seller=s)
            for u, basket in enumerate(baskets)
            for s in basket
        ),
    )
    actual = collect_sorted_rows(merchant_communities(log))
    assert actual[-3:] == [
        (seller, 900, 3, 20, pytest.approx(2 / 14)) for seller in niche
    ]
    assert [row[:3] for row in actual[:-3]] == [
        (s, c[0], 5) for c in communities for s in c
    ]


@pytest.mark.parametrize("wide_above", [1, 10, 256])
def test_edge_weights_and_best_communities_match_brute_force(
    spark, monkeypatch, wide_above
):
    rng = random.Random(10)
    baskets = [rng.sample(range(80), size) for size in [80, 60, 30] + [2, 3, 7] * 8]
    purchases = [
        (user, seller) for user, basket in enumerate(baskets) for seller in basket
    ]
    graph = markets._CommunityGraph(
        make_df(spark, "user_id long, seller_id long", purchases), wide_above
    )
    recorded_weights, original_ties = [], graph._ties

    def spy_ties(memberships):
        weights = original_ties(memberships)
        recorded_weights.append(
            {(row.unit, row.market): row.tie for row in weights.collect()}
        )
        return weights

    def find_best_moves(weights):
        candidates = sorted(
            (
                round(weight - degree[node] * volume[community] / len(purchases), 9),
                community,
                node,
            )
            for (node, community), weight in weights.items()
            if (node, community) not in assignments
        )
        return {node: community for _, community, node in candidates}

    monkeypatch.setattr(graph, "_ties", spy_ties)
    for step in graph._move, graph._move, lambda: graph.merge(0.15):
        community_of = dict(graph._placed.select("seller_id", "home").collect())
        node_of = (
            {seller: seller for seller in community_of}
            if step == graph._move
            else community_of
        )
        assignments = {
            (node_of[seller], community_of[seller]) for seller in community_of
        }
        degree, volume = (
            Counter(mapping[seller] for _, seller in purchases)
            for mapping in (node_of, community_of)
        )
        expected = Counter()
        for basket in baskets:
            for a, b in itertools.permutations(basket, 2):
                expected[node_of[a], community_of[b]] += 1 / (len(basket) - 1)
        step()
        actual = dict.fromkeys(assignments, 0) | recorded_weights.pop()
        assert actual == pytest.approx({key: expected[key] for key in actual})
        assert find_best_moves(actual) == find_best_moves(expected)


def test_high_degree_buyers_yield_one_community_without_pair_explosion(spark):
    log = spark.range(150_000).selectExpr(
        "id % 3 user_id", "id DIV 3 seller_id", "2 action_type"
    )
    actual = merchant_communities(log).groupBy("community_id", "inside_share").count()
    assert collect_sorted_rows(actual) == [(0, 1.0, 50_000)]


def test_communities_have_high_modularity_on_sample_data(spark, sample_dir):
    communities = (
        affinities.merchant_communities(spark, sample_dir)
        .toPandas()
        .set_index("seller_id")
    )
    purchases = (
        connect_duckdb(sample_dir).sql("FROM user_log WHERE action_type = 2").df()
    )
    incidence = (
        pd.crosstab(purchases.user_id, purchases.seller_id).clip(upper=1).astype(float)
    )
    adjacency = (incidence.T @ incidence).to_numpy()
    np.fill_diagonal(adjacency, 0)
    membership = pd.get_dummies(communities.community_id[incidence.columns]).to_numpy(
        float
    )
    mixing_matrix = membership.T @ adjacency @ membership / adjacency.sum()
    assert len(communities) == len(incidence.columns)
    assert np.trace(mixing_matrix) - (mixing_matrix.sum(axis=1) ** 2).sum() > 0.22


def test_no_purchases_yield_no_communities(spark, empty_dir):
    assert affinities.merchant_communities(spark, empty_dir).isEmpty()
