"""Near-duplicate detection using MinHash LSH and star-graph candidate generation.

Identical shingle sets are first collapsed into one node. Nodes that share a band fall into the same
bucket, which generates candidate edges from a centre to its other members instead of all pairs:

1. Each node is compared with the best-connected centre across its buckets. This usually resolves
   a cluster of duplicates, regardless of its size.
2. A bucket is resolved once all its members are in one component. Unresolved buckets are split by
   their members' rarest shingles, one of which any two similar sets must share (prefix filtering).
3. These much smaller buckets are processed iteratively until all are resolved: select new centres,
   compare them with the other members, then remove them from the bucket.

Using stars loses no connectivity within a bucket, and every edge is verified on the full sets. Many
stars are needed only when many texts fall just below the threshold and have no rare shingles.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.llm.arrays import to_list_array, sizes_to_offsets
from scopeline.llm.blocks import map_texts
from scopeline.llm.components import connected_components
from scopeline.llm.corpus import (
    filter_kept_documents,
    row_key,
    materialize_for_join,
    materialize_compact,
    text_hash,
)
from scopeline.llm.minhash import MinHash
from scopeline.operators.joins import lookup_join
from scopeline.operators.selection import top_n_per_group
from scopeline.operators.sizes import count_stored_rows
from scopeline.scratch import materialize

_DEFAULT_MINHASH = MinHash()
# Per-iteration growth factor and upper limit for the number of star centres in an unresolved bucket.
_STAR_GROWTH, _MOST_STARS = 8, 512


def _skew_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join on a possibly skewed key. Materializing ``lookup`` allows splitting even keys too small to salt."""
    return lookup_join(df, materialize_compact(lookup), [key])


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Sequence:
        sets = minhash.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        fingerprints = [
            hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
            for shingles in sets
        ]
        buckets = minhash.buckets([shingles for shingles in sets if len(shingles)])
        return (
            sizes,
            fingerprints,
            to_list_array(
                buckets.ravel(), sizes_to_offsets((sizes > 0) * minhash.bands)
            ),
        )

    return map_texts(
        docs,
        sketch_batch,
        "size long, fingerprint binary, buckets array<long>",
        [row_key(text_hash())],
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct shingle set, with its minimum document id and a representative document."""
    first_values = (
        F.first(name).alias(name) for name in ("row_key", "size", "buckets")
    )
    sets = (
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("row_key.doc_id").alias("first_id"), *first_values)
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple nodes. ``pull`` sums the sizes of those buckets per node."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    total_size = F.sum("crowd").over(Window.partitionBy("node"))
    return _skew_join(members, bucket_sizes, "bucket").select(
        "bucket", "node", "size", total_size.alias("pull")
    )


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute shingle sets only for nodes that share a bucket, so the other sets are never materialized."""

    def shingle_batch(texts: pa.Array) -> Sequence:
        sets = minhash.shingle_sets(texts)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_offsets([len(shingles) for shingles in sets]),
            )
        ]

    candidates = materialize_for_join(
        nodes.select("node", "row_key").join(members.select("node").distinct(), "node")
    )
    texts = (
        docs.select(row_key(text_hash()), "text")
        .join(candidates, "row_key")
        .dropDuplicates(["node"])
    )
    return map_texts(texts, shingle_batch, "shingles array<long>", ["node"])


def _reaches(
    threshold_pct: int, overlap: Column, size: Column, other_size: Column
) -> Column:
    return 100 * overlap.cast("long") >= threshold_pct * (
        size.cast("long") + other_size - overlap
    )


def _confirmed(edges: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the (``node``, ``centre``) edges whose exact Jaccard similarity meets the threshold."""
    edges = materialize_for_join(edges)
    centre_sets = sets.toDF("centre", "others").join(
        materialize_for_join(edges.select("centre").distinct()), "centre"
    )
    pairs = _skew_join(sets.join(edges, "node"), centre_sets, "centre")
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_similar = _reaches(threshold_pct, overlap, F.size("shingles"), F.size("others"))
    return (
        materialize_compact(pairs.select("node", "centre", is_similar.alias("similar")))
        .filter("similar")
        .drop("similar")
    )


def _best_candidate_edges(members: DataFrame) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "node")).alias("best")
    )
    edges = (
        _skew_join(members, centres, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("centre"))
    )
    return edges.filter("node != centre")


def _with_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each member's ``component`` label and that component's node count as ``weight``."""
    weighted_labels = _skew_join(
        labels,
        labels.groupBy("component").agg(F.count("*").alias("weight")),
        "component",
    )
    joined = members.drop("component", "weight").join(weighted_labels, "node", "left")
    return joined.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "weight": F.coalesce("weight", F.lit(1)),
        }
    )


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span components, adding the bucket's minimum set size as ``smallest``."""
    bucket_stats = members.groupBy("bucket").agg(
        _spans_components(), F.min("size").alias("smallest")
    )
    return _skew_join(
        members.drop("smallest"), bucket_stats.filter("mixed").drop("mixed"), "bucket"
    )


def _rebucket_by_shingle(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each node to one bucket per shingle that it shares with another component.

    ``shared`` is the shingle's rank among the node's cross-component shingles, most frequent first.
    In the bucket of two sets' rarest common shingle, it is an upper bound on their overlap, so most
    rows can be pruned immediately.
    """
    nodes = members.groupBy("node", "size", "pull", "component", "weight").agg(
        F.min("smallest").alias("smallest")
    )
    nodes = materialize_for_join(nodes)
    shingles = sets.join(nodes, "node").select(
        "node", "component", F.explode("shingles").alias("bucket")
    )
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(_spans_components(), F.count("*").alias("uses"))
        .filter("mixed")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("uses"), "bucket")
    )
    with_frequency = _skew_join(
        shingles.drop("component"), shared_shingles.drop("mixed"), "bucket"
    )
    return with_frequency.select("bucket", "node", frequency_rank.alias("shared")).join(
        nodes, "node"
    )


def _star_edges(
    members: DataFrame, centres: DataFrame, threshold_pct: int
) -> DataFrame:
    centre_lookup = centres.select(
        "bucket", F.struct("node", "component", "size", "shared").alias("hub")
    )
    can_match = _reaches(
        threshold_pct, F.least("shared", "hub.shared"), F.col("size"), F.col("hub.size")
    )
    pairs = lookup_join(members, centre_lookup, ["bucket"]).filter(
        (F.col("component") != F.col("hub.component")) & can_match
    )
    return pairs.select("node", F.col("hub.node").alias("centre")).distinct()


def _find_components(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the connected component label of every node with a verified edge."""
    labels = connected_components(
        _confirmed(_best_candidate_edges(members), sets, threshold_pct)
    )
    members = _rebucket_by_shingle(
        materialize_compact(
            _filter_mixed_buckets(
                materialize_compact(_with_component_labels(members, labels))
            )
        ),
        sets,
    )
    can_match = _reaches(
        threshold_pct, F.col("shared"), F.col("size"), F.col("smallest")
    )
    n_centres = 1
    while count_stored_rows(
        members := materialize_compact(
            _filter_mixed_buckets(materialize_compact(members.filter(can_match)))
        )
    ):
        n_centres = min(n_centres * _STAR_GROWTH, _MOST_STARS)
        # Process small components first: once they are removed, a single large component needs no comparisons.
        centres = materialize_compact(
            top_n_per_group(
                members, ["bucket"], ["weight", F.desc("pull"), "node"], n_centres
            )
        )
        edges = _confirmed(
            _star_edges(members, centres, threshold_pct), sets, threshold_pct
        )
        members = members.join(centres, ["bucket", "node"], "left_anti")
        if not edges.isEmpty():
            labels = connected_components(
                labels.filter("node != component").union(edges)
            )
            members = _with_component_labels(members, labels)
    return labels


def near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 75, minhash: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are connected when their
    shingle sets have a Jaccard similarity of at least ``threshold_pct``; for a lower threshold,
    use a ``minhash`` with fewer rows per band. ``component_id`` is the minimum document id in the
    connected component, and that document is kept. Documents without words never match. Rows with
    a null id are included in matching, but are kept only if every id in their component is null.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    nodes = materialize(_build_nodes(sketches))
    members = materialize_compact(_bucket_members(nodes))
    labels = _find_components(
        members,
        materialize_compact(_candidate_shingle_sets(docs, nodes, members, minhash)),
        threshold_pct,
    )

    labelled_nodes = nodes.select("node", "fingerprint", "first_id").join(
        labels, "node", "left"
    )
    labelled_nodes = materialize_compact(
        labelled_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = _skew_join(labelled_nodes, min_ids, "component").select(
        "fingerprint", "component_id"
    )
    rows = sketches.select(
        "row_key.*", F.col("size").alias("n_shingles"), "fingerprint"
    )
    empty_docs = rows.filter("n_shingles = 0").withColumn(
        "component_id", F.col("doc_id")
    )
    grouped = lookup_join(
        rows.filter("n_shingles > 0"), component_lookup, ["fingerprint"]
    ).unionByName(empty_docs)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept"), "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, minhash: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Remove near duplicates, keeping the row with the minimum id in each group."""
    return filter_kept_documents(
        docs, near_duplicate_groups(docs, threshold_pct, minhash)
    )
