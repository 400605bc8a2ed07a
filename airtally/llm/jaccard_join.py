"""Jaccard similarity self-join on word shingles, for clustering and dropping near-duplicate documents.

1. Documents with identical shingle sets are collapsed into one *node*, regardless of the number of duplicates.
2. Nodes are grouped into LSH ``buckets``, which are split into tiles of bounded size.
3. Within each tile, candidate pairs are pruned using MinHash signatures.
4. Shingles are recomputed only for the remaining nodes, for exact verification in the same tiles.
5. Nodes in a large group are first compared with a pivot node. Jaccard distance is a metric, so nodes within
   half the maximum distance of the pivot (the *core*) are pairwise similar and need no further comparison.

No stage materializes pairs. Non-core nodes of a large group are still compared with all others, across many tasks.

Texts are compared in full, and the threshold is inclusive. Every row is treated as a document, including duplicate
rows and rows with null or non-unique ids. Other columns are ignored regardless of name. Empty input gives empty output.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from airtally.llm import buckets, minhash
from airtally.llm.batches import map_text_batches, limit_arrow_batch_size
from airtally.llm.buckets import BlockSize
from airtally.llm.frames import (
    broadcast_if_small,
    estimate_file_count,
    repartitioning_writer,
)
from airtally.llm.minhash import SimilarityConfig
from airtally.llm.tiles import PIVOT_BAND, VERIFIED_SCHEMA, TileComparer
from airtally.operators.components import connected_components
from airtally.workspace import CheckpointFn, scratch_tables, written

SIGNATURES_PER_FILE = 25_000


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

    A link is an edge between two similar rows, including duplicate texts and rows. A class is a connected
    component, identified by its smallest id. Null, empty and blank texts are treated as duplicates of each other.
    """
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables(
        docs.sparkSession, "similarity"
    ) as checkpoint:
        join = _SimilarityJoin(
            docs, config, block, checkpoint, core_threshold=(1 + config.threshold) / 2
        )
        return join.keep(
            join.rows.join(broadcast_if_small(join.classes()), "digest", "left").select(
                "identity.doc_id",
                coalesce("first.doc_id", "identity.doc_id").alias("class_id"),
                coalesce("class_size", lit(1)).alias("class_size"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each cluster, unchanged."""
    with limit_arrow_batch_size(docs.sparkSession), scratch_tables(
        docs.sparkSession, "similarity"
    ) as checkpoint:
        # Link counts are not needed here, so skip comparing nodes already connected through the pivot.
        join = _SimilarityJoin(
            docs, config, block, checkpoint, core_threshold=config.threshold
        )
        duplicate_keys = join.keep(
            join.rows.join(broadcast_if_small(join.classes()), "digest")
            .groupBy("identity", expr("identity = first AS stays"))
            .count()
            .filter("NOT stays OR count > 1")
        )
    keyed_docs = docs.select(
        _document_key().alias("identity"), struct("*").alias("row")
    )
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs.select("row.*")
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "identity", "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["identity"])).select(
        "row.*"
    )


def _document_key() -> Column:
    """Build a key that distinguishes documents sharing an id. The smallest key is the cluster representative."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


class _SimilarityJoin:
    """A single run of the similarity join. ``rows`` holds each document's key and the digest of its shingle set."""

    def __init__(
        self,
        docs: DataFrame,
        config: SimilarityConfig,
        block: BlockSize,
        checkpoint: CheckpointFn,
        core_threshold: float,
    ):
        self._docs = docs
        self._similarity = config
        self._block = block
        self._comparer = TileComparer(config, core_threshold)
        self.rows = checkpoint(
            docs.select(
                _document_key().alias("identity"),
                inline(array(_compute_sketch(config))),
            )
        )
        num_files = estimate_file_count(self.rows)
        num_wide_files = estimate_file_count(self.rows, SIGNATURES_PER_FILE)
        self.keep = repartitioning_writer(written, num_files)
        self._write = repartitioning_writer(checkpoint, num_files)
        # Wide rows (one per node) are already evenly distributed, so coalesce to avoid another shuffle.
        self._write_wide = lambda df: checkpoint(df.coalesce(num_wide_files))

    def classes(self) -> DataFrame:
        """Return (digest, n_links, first, class_size) for nodes with duplicates or links. ``first`` is a document key."""
        nodes = self._write_wide(
            self.rows.groupBy("digest", "size", "signature")
            .agg(F.min("identity").alias("identity"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        links = self._links(nodes)
        components = connected_components(
            links.filter("node != parent").select("node", "parent"), self._write
        )
        clustered_nodes = self._write(
            nodes.select("node", "digest", "identity", "copies")
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .filter("copies > 1 OR links > 0")
            .join(components, "node", "left")
            .selectExpr(
                "*",
                "coalesce(parent, node) AS root",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        cluster_stats = clustered_nodes.groupBy("root").agg(
            F.min("identity").alias("first"), F.sum("copies").alias("class_size")
        )
        return self._write(
            clustered_nodes.join(self._write(cluster_stats), "root").select(
                "digest", "n_links", "first", "class_size"
            )
        )

    def _links(self, nodes: DataFrame) -> DataFrame:
        """Return (node, parent, links) edges connecting each cluster. Summing ``links`` by node gives its link count."""
        members = buckets.build_band_members(
            nodes, self._similarity, self._block, self._write
        )
        home_buckets = buckets.assign_home_buckets(members, self._write)
        large_buckets = home_buckets.filter("pivot IS NOT NULL")
        bucketed_nodes = self._write_wide(_filter_by_nodes(nodes, home_buckets))
        candidates = self._pruned(
            members.drop("company").unionByName(
                buckets.build_home_members(home_buckets)
            ),
            bucketed_nodes,
        )
        shingle_sets = self._shingles_of(
            bucketed_nodes.join(
                candidates.select("node").union(large_buckets.select("node")),
                "node",
                "left_semi",
            )
        )
        verified = self._verified(candidates, shingle_sets)
        if large_buckets.isEmpty():
            return verified

        cores = self._write(
            verified.filter(col("band") == PIVOT_BAND)
            .select("bucket", "node", "copies")
            .distinct()
        )
        core_stats = self._write(
            cores.groupBy("bucket").agg(
                F.min("node").alias("parent"), F.sum("copies").alias("total")
            )
        )
        core_links = cores.join(core_stats, "bucket").selectExpr(
            "node", "parent", "total - copies AS links"
        )
        non_core_links = self._verified(
            self._pruned(
                buckets.build_members_with_cores(cores, large_buckets), bucketed_nodes
            ),
            _filter_by_nodes(shingle_sets, large_buckets),
        )
        return core_links.union(
            verified.filter(col("band") != PIVOT_BAND)
            .union(non_core_links)
            .select(core_links.columns)
        )

    def _pruned(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        tiled = buckets.assign_tiles(members, self._write).join(
            nodes.select("node", "signature"), "node"
        )
        return self._write(
            buckets.by_tile(tiled).mapInArrow(self._comparer.keep_hopeful, tiled.schema)
        )

    def _verified(self, candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        return self._write(
            buckets.by_tile(candidates.join(shingle_sets, "node")).mapInArrow(
                self._comparer.verify, VERIFIED_SCHEMA
            )
        )

    def _shingles_of(self, nodes: DataFrame) -> DataFrame:
        """Return (node, copies, shingles) for the given nodes by rescanning the source texts."""
        node_keys = self._write(nodes.select("node", "identity", "copies"))
        texts = self._docs.select(_document_key().alias("identity"), "text").join(
            broadcast_if_small(node_keys), "identity"
        )
        shingles = _compute_shingles(self._similarity).alias("shingles")
        return self._write_wide(
            texts.dropDuplicates(["node"]).select("node", "copies", shingles)
        )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")


def _compute_sketch(config: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.compute_shingle_sets(texts, config.shingle_words)
        signatures = [
            signature.tobytes()
            for signature in minhash.compute_signatures(shingle_sets, config.values)
        ]
        columns = [
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(map(len, shingle_sets)),
            signatures,
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["digest", "size", "signature"]
        )

    return map_text_batches(
        sketch_batch, "digest binary, size bigint, signature binary"
    )


def _compute_shingles(config: SimilarityConfig) -> Column:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashes.tobytes()
                for hashes in minhash.compute_shingle_sets(texts, config.shingle_words)
            ]
        )

    return map_text_batches(shingle_batch, "binary")
