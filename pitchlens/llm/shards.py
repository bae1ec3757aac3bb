"""Place documents in shards by walking a weighted hash tree: region, then rack, then shard.

At every node each child draws a number from the document's id and the child's
path, scaled by the child's weight (the weight of all shards below it), and the
best draw wins. A child's draw doesn't depend on its siblings, so a changed
weight moves documents only into or out of the subtree that it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.tables import count_before, join_decisions, without, working_table

#: A tree maps region to rack to shard number to weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int = 8, racks: int = 2, per_rack: int = 2) -> Tree:
    """``shards`` shards of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grow(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    Existing regions keep their weights, so documents move only into the new
    shard. Adding it to an existing region would also move documents between
    that region's shards and the other regions.
    """
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _descend(node: dict, key: Column, path: str) -> Column:
    """The shard below ``node`` that ``key`` falls to: a draw among the children, then the same below the winner."""
    draws, below = [], []
    for number, (name, child) in enumerate(node.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 1) / F.lit(2.0**53)
        draws.append(F.struct((F.log(uniform) / _weight(child)).alias("draw"), F.lit(number).alias("child")))
        below.append(_descend(child, key, f"{path}/{name}") if isinstance(child, dict) else F.lit(int(name)))
    if len(below) == 1:
        return below[0]
    best = F.greatest(*draws)["child"]
    chosen = F.when(best == 0, below[0])
    for number in range(1, len(below)):
        chosen = chosen.when(best == number, below[number])
    return chosen


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of a key. Null keys all go to one shard."""
    live = {r: {k: {s: w for s, w in shards.items() if w > 0} for k, shards in racks.items()}
            for r, racks in tree.items()}
    live = {r: {k: shards for k, shards in racks.items() if shards} for r, racks in live.items()}
    live = {r: racks for r, racks in live.items() if racks}
    if not live:
        raise ValueError("a tree needs a shard of positive weight")
    return _descend(live, key, "").cast("int")


def assign_shards(documents: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there, gapless from 0.

    Needs ``doc_id``; all columns are kept, ``shard`` and ``slot`` replace
    columns of those names. The shard depends on the id and the tree alone, so
    repeated ids share one. Slots follow the hash of the id.
    """
    tree = tree or even_tree()
    rows = working_table(documents.select(
        F.monotonically_increasing_id().alias("place"), F.struct(*without(documents, {"shard", "slot"})).alias("row"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col("doc_id")).alias("key"), F.lit(1).alias("one")), "shards")
    slots = count_before(rows.drop("row"), "shard", "key", "one", "slot").select("place", "shard", "slot")
    return join_decisions(rows.select("place", "row"), slots, "shard-slots").select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write the documents under ``folder``, one subfolder a shard; several tasks write a large shard."""
    assigned.write.partitionBy("shard").parquet(folder)
