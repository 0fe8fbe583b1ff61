"""Connected components of claims linked through shared policies.

Claims and policies form a bipartite graph, one edge per link row. Most claims
name a single policy, so each claim first moves to one of its policies, and only
claims with several leave links between policies. These links are then followed
in rounds: every policy joins a neighbour, policies that joined the same one
become one, and links inside such a group vanish. Neighbours are chosen by a
hash that changes every round, which at least halves the linked policies on
average, also along chains; the rounds together thus handle little more than the
first one. At the end the groups are looked up backwards, from the last round to
the first, and each claim once. Claims are never paired with each other.

What a round finds is written into the shared folder, so lineage stays short and
a lost executor costs at most one step. Joins read written tables on their large
side, so Spark can split a fleet policy with many claims over several tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.plans.workspace import run_folder
from tablegate.sources.files import fs_path


def component_labels(edges: DataFrame, node: str, via: str) -> DataFrame:
    """(node, component) with component = smallest ``node`` reachable via ``via``."""
    return _components(edges, node, via).select(node, "component")


def _components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Per node: its component and the component's numbers of nodes and of vias; edges with a NULL end are left out.

    The result reads tables in a run folder under the shared checkpoint folder;
    tables of this run that it doesn't need are removed.
    """
    root = run_folder(edges.sparkSession, "components")
    e = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).where("n IS NOT NULL AND v IS NOT NULL")
    e = _written(e, root + "edges")
    homes = e.groupBy("n").agg(F.max("v").alias("home"), (F.min("v") < F.max("v")).alias("several"))
    homes = _written(homes, root + "homes")
    links = e.join(homes.where("several"), "n").where("home != v").select(F.col("home").alias("a"), F.col("v").alias("b"))
    groups = _groups(links.distinct(), root)

    # Every via is the home of a node or has a link.
    vias = homes.groupBy("home").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("nodes"))
    vias = vias.join(groups.withColumnRenamed("a", "home"), "home", "full")
    vias = _written(vias.select("home", F.coalesce("group", "home").alias("group"), "first", "nodes"), root + "vias")
    sizes = vias.groupBy("group").agg(
        F.min("first").alias("component"), F.sum("nodes").alias("nodes"), F.count(F.lit(1)).alias("vias")
    )
    sizes = _written(sizes, root + "sizes")
    for done in ("edges", "rounds"):
        _remove(edges.sparkSession, root + done)
    found = vias.select("home", "group").join(sizes, "group")
    return homes.join(found, "home").select(F.col("n").alias(node), "component", "nodes", "vias")


def _groups(links: DataFrame, root: str) -> DataFrame:
    """(a, group) of both ends of all ``links`` (a, b): equal groups where links lead from one to the other."""
    rounds = []
    for i in count():
        path = f"{root}rounds/{i:05d}/"
        links = _written(links, path + "links")
        if links.isEmpty():
            break
        ways = links.union(links.select("b", "a"))
        near = _written(ways.groupBy("a").agg(F.min_by("b", _order("b", i)).alias("b")), path + "near")
        # The neighbour's own choice may come earlier still: so all ends around a hub meet at once.
        further = near.join(near.toDF("b", "c"), "b")
        earlier = F.when(_order("b", i) < _order("c", i), F.col("b")).otherwise(F.col("c"))
        joined = _written(further.select("a", earlier.alias("group")), path + "joined")
        rounds.append(joined)
        ends = links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").where("x != y")
        links = ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    groups = links.toDF("a", "group")
    for joined in reversed(rounds):
        later = groups.toDF("group", "last")
        groups = joined.join(later, "group", "left").select("a", F.coalesce("last", "group").alias("group"))
    return groups


def _order(end: str, i: int) -> Column:
    """Where an end stands in the shuffled order of round ``i``."""
    return F.xxhash64(F.lit(i), end)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark, path: str) -> None:
    """Delete tables this run wrote and no longer reads."""
    fs, p = fs_path(spark, path)
    fs.delete(p, True)


def claim_components(links: DataFrame, claim: str = "bk_claim", policy: str = "bk_policy") -> DataFrame:
    """Per claim: its component and the component's claim and policy counts."""
    return _components(links, claim, policy).toDF(claim, "component", "component_claims", "component_policies")
