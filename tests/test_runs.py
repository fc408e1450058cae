"""The repeated office import ends when nothing new is released, and never loses an office on the way."""

import os

from concordat.operators.components import connected_components


def test_connected_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 120)} | {4: 4, 5: 4}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
