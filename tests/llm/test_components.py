import random

from vitrina.llm.components import connected_components


def test_a_long_chain_stays_cheap_to_plan(spark):
    """Size estimates that grow from turn to turn would stop this chain, which takes about twenty turns."""
    nodes = [*range(1500)]
    random.Random(1).shuffle(nodes)
    found = connected_components(spark.createDataFrame([*zip(nodes, nodes[1:]), (-5, -5), (-7, None)], "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in nodes} | {(-5, -5)}
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**9
