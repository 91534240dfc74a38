"""Connected components on made-up graphs: chains in several orders, a star and singletons."""

import random

import pytest

from millrace.operators.graph import components_of_links, connected_components


def test_long_chain_star_and_singletons(spark):
    # Made-up ids: ids 1..300 form one chain (i shares a value with i + 1), ids 1000..1050 share one
    # value (a star), ids 2000..2004 share nothing.
    links = [(i, f"c{i}") for i in range(1, 301)] + [(i + 1, f"c{i}") for i in range(1, 300)]
    links += [(i, "star") for i in range(1000, 1051)] + [(i, None) for i in range(2000, 2005)]
    nodes = spark.createDataFrame([(n,) for n in {n for n, _ in links}], "id bigint")
    edges = spark.createDataFrame(links, "id bigint, v string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges, "id", "v").collect()}
    assert all(got[i] == 1 for i in range(1, 301))
    assert all(got[i] == 1000 for i in range(1000, 1051))
    assert all(got[i] == i for i in range(2000, 2005))


@pytest.mark.parametrize("order", ["small ids at both ends", "shuffled"])
def test_long_chains_in_any_order_of_ids(spark, order):
    ids = [*range(1, 801, 2), *range(800, 0, -2)]
    if order == "shuffled":
        random.Random(4).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (5, None), (900, 900)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components_of_links(links, "a", "b").collect()}
    assert got == dict.fromkeys(ids, 1)


def test_no_links_at_all(spark):
    assert components_of_links(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_node_with_a_large_share_of_all_links(spark):
    links = [(5000, i) for i in range(1500)] + [(i, i + 1) for i in range(9000, 9200)]
    got = {r["node"]: r["component"] for r in components_of_links(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == dict.fromkeys([*range(1500), 5000], 0) | dict.fromkeys(range(9000, 9201), 9000)
