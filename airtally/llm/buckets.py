"""LSH bucketing of distinct shingle sets (*nodes*), with candidate comparisons partitioned into tiles.

Nodes whose MinHash signatures match in a band share a *bucket*. A node's *home* is the smallest
node it shares a bucket with. Nodes with the same home are compared there once, so a cluster of near-duplicates
is not compared again in each of its many buckets. Any other pair is assigned to its first matching band.

The functions here produce *members*: rows of (band, bucket, node, team, load). Two members of a bucket are
compared unless they have the same ``team``. ``load`` is the fraction of a block's capacity that a node uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from airtally.llm.frames import broadcast_if_small
from airtally.llm.minhash import MINHASH_DTYPE, SimilarityConfig
from airtally.llm.tiles import HOME_BAND, PIVOT_BAND, TILE_KEYS
from airtally.session import get_shuffle_partitions
from airtally.workspace import CheckpointFn

# Node IDs are never negative, so this sentinel cannot collide with a node's own team.
_SHARED_TEAM = -1
# Quantise loads to multiples of a power of two, so floating-point sums are exact in any order.
_LOAD_STEPS = 2**16


@dataclass(frozen=True)
class BlockSize:
    """Approximate capacity of one side of a tile. Bounds task memory without affecting results."""

    nodes: int = 256
    shingles: int = 1_000_000


def build_band_members(
    nodes: DataFrame,
    config: SimilarityConfig,
    block: BlockSize,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the members of multi-node buckets. ``team`` is a node's home, ``company`` the total size of its buckets."""
    band_bytes = config.band_width * MINHASH_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(config.bands - 1)))
    banded = nodes.select("node", "signature", band.alias("band")).selectExpr(
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "node",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    shared_buckets = checkpoint(buckets.filter("nodes > 1"))

    node_window = Window.partitionBy("node")
    block_fraction = greatest(
        lit(1 / block.nodes), least(col("size") / block.shingles, lit(1.0))
    )
    load = ceil(block_fraction * _LOAD_STEPS) / _LOAD_STEPS
    return checkpoint(
        banded.join(broadcast_if_small(shared_buckets), "bucket")
        .join(nodes.select("node", load.alias("load")), "node")
        .withColumns(
            {
                "team": F.min("leader").over(node_window),
                "company": F.sum("nodes").over(node_window),
            }
        )
        .select("band", "bucket", "node", "team", "load", "company")
    )


def assign_home_buckets(members: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return (home, node, load, pivot). Only multi-block homes get a pivot: the node with the highest ``company``."""
    home_nodes = checkpoint(
        members.selectExpr("team AS home", "node", "load", "company").distinct()
    )
    pivots = home_nodes.groupBy("home").agg(
        expr("if(sum(load) > 1, max(struct(company, node)).node, NULL) AS pivot")
    )
    return checkpoint(
        home_nodes.drop("company").join(
            checkpoint(pivots.filter("pivot IS NOT NULL")), "home", "left"
        )
    )


def build_home_members(homes: DataFrame) -> DataFrame:
    """Build first-pass members: all pairs are compared in small homes, and only pairs with the pivot in large ones."""
    return homes.selectExpr(
        f"if(pivot IS NULL, {HOME_BAND}, {PIVOT_BAND}) AS band",
        "home AS bucket",
        "node",
        f"if(pivot != node, {_SHARED_TEAM}, node) AS team",
        "load",
    )


def build_members_with_cores(cores: DataFrame, homes: DataFrame) -> DataFrame:
    """Build members so that all pairs within each home are compared, except pairs of two core nodes."""
    marked = homes.join(
        cores.selectExpr("node", f"{_SHARED_TEAM} AS team"), "node", "left"
    )
    return marked.selectExpr(
        f"{HOME_BAND} AS band",
        "home AS bucket",
        "node",
        "coalesce(team, node) AS team",
        "load",
    )


def assign_tiles(members: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Hash-partition each bucket's members into blocks, and replicate each member to every tile of its block.

    In a large bucket, the team with the highest load gets dedicated blocks, which are not paired with each other.
    """
    layouts = checkpoint(
        members.groupBy("band", "bucket", "team")
        .agg(F.sum("load").alias("load"))
        .groupBy("band", "bucket")
        .agg(
            expr("count(*) AS teams"),
            expr("sum(load) AS total"),
            expr("max(struct(load, team)) AS main"),
        )
        .filter("teams > 1")
        .selectExpr(
            "band",
            "bucket",
            "if(total > 1, main.team, NULL) AS main_team",
            "int(if(total > 1, ceil(main.load), 0)) AS main_blocks",
            "int(ceil(total - main.load)) AS other_blocks",
        )
    )
    block_expr = "if(inside, other_blocks + pmod(hash(node), main_blocks), pmod(hash(node), other_blocks)) AS block"
    partner_expr = (
        "explode(sequence(0, other_blocks + if(inside, 0, main_blocks) - 1)) AS partner"
    )
    return (
        members.join(layouts, ["band", "bucket"])
        .selectExpr("*", "team <=> main_team AS inside")
        .selectExpr("band", "bucket", "node", "team", block_expr, partner_expr)
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def by_tile(rows: DataFrame) -> DataFrame:
    """Partition each bucket's tiles round-robin. Tiles are small but compute-heavy, so AQE must not coalesce them."""
    num_partitions = get_shuffle_partitions(rows)
    partition_id = expr(
        f"int(pmod(hash(band, bucket) + high_block * (high_block + 1L) div 2 + low_block, {num_partitions}))"
    )
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *TILE_KEYS, "block", "node"
    )
