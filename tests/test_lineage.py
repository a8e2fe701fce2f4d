"""Lineage walks on hand-built graphs with cycles, unknown and unreachable nodes."""

from supplyscope.plans import lineage


def graph(spark):
    # Made-up lineage for the test: a -> b -> c -> b (cycle), c -> d, x -> a (x unregistered),
    # e registered but isolated, p a presentation node fed by d.
    nodes = spark.createDataFrame(
        [("a", "Bronze", "raw"), ("b", "Silver", "ont"), ("c", "Gold", "an"), ("d", "Gold", "an"),
         ("e", "Gold", "an"), ("p", "Presentation", None), ("b", "Gold", "an")],
        "node_id string, layer string, schema_name string")
    edges = spark.createDataFrame(
        [(1, "a", "b", 2), (2, "b", "c", 3), (3, "c", "b", 1), (4, "c", "d", 1), (5, "x", "a", 1),
         (6, "d", "p", 4), (7, "a", "b", 2)],
        "edge_id long, src_node string, tgt_node string, weight int")
    return nodes, edges


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_impact_closure_handles_cycles(spark):
    nodes, edges = graph(spark)
    got = rows(lineage.impact_closure_of(nodes, edges, "b"), "node_id")
    assert {k: v["hops"] for k, v in got.items()} == {"c": 1, "b": 2, "d": 2, "p": 3}
    assert got["b"]["layer"] == "Gold"          # smallest layer name of the repeated node
    assert lineage.impact_closure_of(nodes, edges, "zzz").count() == 0
    from_x = rows(lineage.impact_closure_of(nodes, edges, "x"), "node_id")
    assert {k: v["hops"] for k, v in from_x.items()} == {"a": 1, "b": 2, "c": 3, "d": 4, "p": 5}


def test_depth_orphans_and_flows(spark):
    nodes, edges = graph(spark)
    depth = {k: v["depth"] for k, v in rows(lineage.lineage_depth_of(nodes, edges), "node_id").items()}
    assert depth == {"a": 0, "b": 1, "c": 2, "d": 3, "p": 4, "e": None, "x": None}
    orph = rows(lineage.orphans_of(nodes, edges), "node_id")
    assert set(orph) == {"e"} and orph["e"]["has_inputs"] is False
    flows = {(r["source_layer"], r["target_layer"]): (r["edges"], r["weight"])
             for r in lineage.layer_flows_of(nodes, edges).collect()}
    assert flows[("Bronze", "Gold")] == (2, 4)      # a -> b twice; b's layer is Gold
    assert ("Gold", "Presentation") in flows
    summary = rows(lineage.lineage_summary_of(nodes, edges), "scope")
    assert summary["all"]["edge_rows"] == 7 and summary["all"]["links"] == 6
    up = rows(lineage.upstream_of(nodes, edges, "b"), "src_node")
    assert up == {"a": {"src_node": "a", "layer": "Bronze", "weight": 4},
                  "c": {"src_node": "c", "layer": "Gold", "weight": 1}}


def test_long_chain_walk_cuts_lineage(spark):
    # Made-up chain n0 -> n1 -> ... -> n19 with a loop back to n5: deeper than
    # the checkpoint interval of the walk.
    edges = spark.createDataFrame(
        [(i, f"n{i}", f"n{i + 1}", 1) for i in range(19)] + [(99, "n19", "n5", 1)],
        "edge_id long, src_node string, tgt_node string, weight int")
    nodes = spark.createDataFrame([(f"n{i}", "Gold", None) for i in range(20)],
                                  "node_id string, layer string, schema_name string")
    got = {r["node_id"]: r["hops"] for r in lineage.impact_closure_of(nodes, edges, "n0").collect()}
    assert got == {f"n{i}": i for i in range(1, 20)}
