"""The core jobs plan as equi-joins with JVM-side expressions and pruned scans."""

from nearrepeat.operators.cliques import forward_adjacency, grow_level, normalize_edges, seed_level
from nearrepeat.operators.proximity import near_pairs
from nearrepeat.session import read_table

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

def test_near_pairs_is_an_equi_join_with_pruned_scan(spark, data_dir):
    inc = read_table(spark, f"{data_dir}/sf0.001", "incidents")
    plan = _plan(near_pairs(inc, 86400, 1.0))
    assert not any(f in plan for f in FORBIDDEN), plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "address" not in plan.split("ReadSchema")[1].split("\n")[0]

def test_clique_level_is_an_equi_join(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "id_a bigint, id_b bigint")
    adj = forward_adjacency(normalize_edges(edges))
    plan = _plan(grow_level(seed_level(adj), adj))
    assert not any(f in plan for f in FORBIDDEN), plan
