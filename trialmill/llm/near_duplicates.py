"""Cluster near-duplicate documents by the weighted Jaccard similarity of TF-IDF word shingles.

1. Count the exact document frequency of every shingle. A shingle unique to one document cannot match, so a
   document whose shared shingles make up less than the threshold fraction of its weight is pruned.
2. Sketch the remaining documents with ``icws``. Documents that agree on a band of samples share an LSH bucket.
3. Compare each document with the most central document in its buckets (the pivot), which becomes its leader if
   they match. This resolves most of a duplicate cluster, however large, with one comparison per document.
4. Where a bucket still holds several groups, compare the documents outside the pivot's group with every document
   in the bucket, so no candidate pair is missed. Large comparisons are tiled across many tasks, and each task
   emits only the edges that merge two groups.
5. Compute the clusters as the connected components of the resulting graph.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    row_sums,
    run_offsets,
    concat_ranges,
    unpack,
)
from trialmill.llm.documents import filter_kept_documents, select_texts
from trialmill.llm.exchange import with_corpus_counts
from trialmill.llm.icws import ICWSSampler
from trialmill.llm.tasks import Columns, map_groups, store
from trialmill.llm.words import split_normalized_words
from trialmill.operators.graph import connected_components
from trialmill.operators.skew import salted_join

# ``bag`` is a fingerprint of a text's shingles. The columns after it are populated for one row per bag per block.
_PROFILES_SCHEMA = (
    "doc_id bigint, text_hash bigint, bag binary, "
    "size bigint, total double, centrality double, shingles binary, weights binary, buckets array<bigint>"
)
_TOLERANCE = 1e-9

# Tile sizing: the minimum shingle count charged per text, the target number of tiles per group (for parallelism,
# exceeded once tiles are full), and the minimum texts per tile when splitting towards that target.
_MIN_TEXT_SIZE = 256
_WANTED_TILES = 32
_MIN_TILE_TEXTS = 64

# Verify the top candidates first, since one edge to a group lets us skip all of its other members.
_INITIAL_PROBES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    At similarity s, they share an LSH bucket with probability 1 - (1 - s ** rows) ** bands: 99.9% at 0.8 by default.
    Each task compares two tiles of at most roughly ``tile_shingles`` shingles each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 6
    tile_shingles: int = 1 << 19


def scaled_idf(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Return the inverse document frequency, scaled to between 1 and 2.

    Without scaling, the shingles of a heavily duplicated text would have negligible weight compared with each
    copy's own edits, so the largest duplicate clusters would be the most likely to fragment.
    """
    return 1 + np.log((1 + n_docs) / (1 + doc_freqs)) / math.log(1 + n_docs)


def cluster_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_hash`` for every input row.

    Exactly one row per cluster is kept: the one with the lowest id (nulls last), with ties broken by the lowest
    text hash. Its id is the ``class_id``. Texts are tokenized with ``split_normalized_words``. A text shorter than
    a shingle forms one shingle, and long texts are not truncated. Texts without words match only when equal, with
    null treated as empty. Repeated rows are duplicates, empty input returns no rows, and other columns are ignored.
    """
    profiles = with_corpus_counts(
        select_texts(docs),
        partial(_build_profiles, similarity, docs.count()),
        _PROFILES_SCHEMA,
    )
    profiles = store(
        profiles.withColumn("serial", F.monotonically_increasing_id()), "profiles"
    )
    components = connected_components(
        _find_similarity_edges(profiles.filter(F.col("size") > 0), similarity)
    ).toDF("bag", "component")
    sort_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", "text_hash", "serial"
    )
    members = profiles.select("bag", sort_key.alias("row"))
    representative = F.coalesce("first", "row")
    return members.join(
        store(_summarize_duplicate_clusters(members, components), "classes"),
        "bag",
        "left",
    ).select(
        "row.doc_id",
        representative["doc_id"].alias("class_id"),
        F.coalesce("rows", F.lit(1)).alias("class_size"),
        (representative == F.col("row")).alias("kept"),
        "row.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per cluster found by ``cluster_duplicates``."""
    return filter_kept_documents(docs, cluster_duplicates(docs, similarity))


def _summarize_duplicate_clusters(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the cluster's representative (``first``) and size (``rows``) for each ``bag`` in a multi-row cluster.

    Exact duplicates are aggregated before any join to avoid skew. Joining first could send them all to one task,
    whose output adaptive query execution cannot split again.
    """
    bags = members.groupBy("bag").agg(
        F.min("row").alias("first"), F.count("*").alias("rows")
    )
    duplicates = store(
        bags.join(components, "bag", "left").filter(
            "rows > 1 OR component IS NOT NULL"
        ),
        "shared-bags",
    )
    near_duplicates = duplicates.dropna(subset="component")
    clusters = near_duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    bag_clusters = salted_join(
        near_duplicates.select("bag", "component"), clusters, ["component"], ["bag"]
    )
    return (
        duplicates.filter(F.isnull("component"))
        .unionByName(bag_clusters)
        .drop("component")
    )


def _build_profiles(similarity: SimilarityConfig, n_docs: int, block: pa.RecordBatch):
    """Return each text's distinct shingles and a callback that builds candidate profiles from their frequencies."""
    shingles, offsets = split_normalized_words(block["text"]).shingles(
        similarity.shingle_words
    )
    bags = []
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        shingles[start:end].sort()
        bags.append(
            xxhash.xxh3_128_digest(
                shingles[start:end] if end > start else block["text"][i].as_py()
            )
        )
    runs = run_offsets(shingles, offsets_to_row_indices(offsets))
    shingles, term_freqs, offsets = (
        shingles[runs[:-1]],
        np.diff(runs),
        np.searchsorted(runs, offsets),
    )

    def build_columns(doc_freqs: np.ndarray) -> Columns:
        weights = (term_freqs * scaled_idf(doc_freqs, n_docs)).astype(np.float32)
        is_shared = doc_freqs > 1
        totals = row_sums(weights, offsets)
        is_candidate = np.zeros(len(bags), bool)
        is_candidate[list({bag: i for i, bag in enumerate(bags)}.values())] = True
        is_candidate &= (
            row_sums(weights * is_shared, offsets)
            >= (similarity.threshold - _TOLERANCE) * totals
        )
        # Proportional to cosine similarity with the corpus centroid, so the source of many copies scores highest.
        centrality = row_sums(doc_freqs, offsets) / np.sqrt(
            np.maximum(np.diff(offsets), 1)
        )
        keep_mask = is_shared & np.repeat(is_candidate, np.diff(offsets))
        profile = (shingles[keep_mask], weights[keep_mask])
        profile_offsets = lengths_to_offsets(keep_mask)[offsets]
        columns = (
            np.diff(profile_offsets),
            totals,
            centrality,
            *(pack(values, profile_offsets) for values in profile),
        )
        return (
            block["doc_id"],
            block["text_hash"],
            bags,
            *columns,
            _buckets(similarity, *profile, profile_offsets),
        )

    return shingles, build_columns


def _buckets(
    similarity: SimilarityConfig,
    shingles: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
) -> list:
    """Return each text's LSH band hashes. Omitting unshared shingles can only raise the collision probability."""
    sampler = ICWSSampler(similarity.bands * similarity.rows)
    band_ids = np.arange(similarity.bands, dtype=np.uint64)

    def hash_bands(start: int, end: int) -> np.ndarray:
        samples = sampler.sample(shingles[start:end], weights[start:end]).reshape(
            similarity.rows, similarity.bands
        )
        return hash_columns([*samples, band_ids]).view(np.int64)

    return [
        hash_bands(start, end) if end > start else None
        for start, end in pairwise(offsets.tolist())
    ]


def _find_similarity_edges(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to connect all similar bags that share an LSH bucket."""
    bags = store(
        profiles.select("bag", "size", "centrality", "buckets").distinct(), "bags"
    )
    rank = F.struct("centrality", "bag", "size").alias("rank")
    entries = bags.select("bag", "size", rank, F.explode("buckets").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.max("rank").alias("pivot"), F.count("*").alias("bags")
    )
    pivots = store(pivots.filter(F.col("bags") > 1).drop("bags"), "pivots")
    best_pivots = (
        entries.join(pivots, "bucket")
        .groupBy("bag", "size")
        .agg(F.max("pivot").alias("pivot"))
    )
    best_pivots = store(
        best_pivots.filter(F.col("bag") != F.col("pivot.bag")), "choices"
    )
    candidates = best_pivots.select("pivot.bag", "bag", "bag", "size", F.lit(False))
    probes = (
        best_pivots.select("pivot")
        .distinct()
        .select("pivot.bag", "pivot.bag", "pivot.bag", "pivot.size", F.lit(True))
    )
    leader_edges = store(
        _compare_candidates(candidates.union(probes), profiles, similarity), "leaders"
    )

    assigned = entries.join(
        leader_edges.toDF("leader", "bag"), "bag", "left"
    ).withColumn("leader", F.coalesce("leader", "bag"))
    bucket_summary = assigned.groupBy("bucket").agg(
        F.max_by("leader", "rank").alias("group"),
        (F.min("leader") != F.max("leader")).alias("divided"),
    )
    # Merge buckets whose pivots have the same leader to avoid comparing a pair once per band.
    unresolved = assigned.join(
        store(bucket_summary.filter("divided").drop("divided"), "divided"), "bucket"
    )
    unresolved = unresolved.select(
        "group",
        "bag",
        "leader",
        "size",
        (F.col("leader") != F.col("group")).alias("probes"),
    )
    return leader_edges.union(
        _compare_candidates(store(unresolved.distinct(), "rest"), profiles, similarity)
    )


def _compare_candidates(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each group's probes with all of its bags. ``members`` rows are (group, bag, leader, size, probe flag)."""
    members = members.toDF("group", "bag", "leader", "size", "probes")
    texts_per_tile = F.greatest(F.count("*") / _WANTED_TILES, F.lit(_MIN_TILE_TEXTS))

    def count_tiles(condition: Column) -> Column:
        size = F.sum(F.when(condition, F.greatest("size", F.lit(_MIN_TEXT_SIZE))))
        return F.ceil(
            F.greatest(
                size / similarity.tile_shingles, F.count_if(condition) / texts_per_tile
            )
        )

    grids = members.groupBy("group").agg(
        count_tiles(F.col("probes")).alias("rows"),
        count_tiles(F.lit(True)).alias("columns"),
    )
    members = members.join(
        store(grids.filter(F.col("columns") > 1), "grids"), "group", "left"
    ).fillna(1)
    # Replicate each bag to every cell in its grid column, and each probe to every cell in its grid row as well.
    row, column = (
        F.pmod(F.xxhash64("bag", F.lit(axis)), F.col(axis))
        for axis in ("rows", "columns")
    )
    column_cells = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: i * F.col("columns") + column
    )
    row_cells = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    vectors = profiles.select("bag", "total", "shingles", "weights").dropDuplicates(
        ["bag"]
    )
    replicated = members.join(vectors, "bag").withColumn(
        "cell",
        F.explode(
            F.when(F.col("probes"), F.array_union(column_cells, row_cells)).otherwise(
                column_cells
            )
        ),
    )
    roles = {
        "probes": F.col("probes") & (F.floor(F.col("cell") / F.col("columns")) == row),
        "answers": F.col("cell") % F.col("columns") == column,
    }
    find_edges = partial(_find_tile_edges, similarity.threshold - _TOLERANCE)
    return map_groups(
        replicated.withColumns(roles).drop("rows", "columns"),
        ["group", "cell"],
        find_edges,
        "a binary, b binary",
    )


def _find_tile_edges(threshold: float, tile: pa.RecordBatch) -> Columns:
    """Return edges between the leaders of similar bags, skipping pairs that are already connected."""
    shingles, offsets = unpack(tile["shingles"], np.uint64)
    features = pa.array(shingles).dictionary_encode().indices.to_numpy()
    weights = unpack(tile["weights"], np.float32)[0]
    totals = tile["total"].to_numpy()
    shared_totals = row_sums(weights, offsets)
    sizes = np.diff(offsets)
    groups = tile["leader"].dictionary_encode().indices.to_numpy().copy()
    probes, targets = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("probes", "answers")
    )
    probe_weights, edges = np.zeros(len(features), np.float32), []

    def compute_jaccard(
        overlap: np.ndarray, probe: int, others: np.ndarray
    ) -> np.ndarray:
        return overlap / (totals[probe] + totals[others] - overlap)

    def compute_overlaps(probe: int, others: np.ndarray) -> np.ndarray:
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        other_indices = concat_ranges(offsets[others], sizes[others])
        probe_weights[features[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[features[other_indices]], weights[other_indices]
        )
        probe_weights[features[probe_slice]] = 0
        return row_sums(min_weights, lengths_to_offsets(sizes[others]))

    for probe, overlap_bounds in zip(
        probes, _overlap_upper_bounds(features, weights, offsets, probes, targets)
    ):
        overlap_bounds = np.minimum(
            overlap_bounds, np.minimum(shared_totals[probe], shared_totals[targets])
        )
        jaccard_bounds = np.where(
            groups[targets] == groups[probe],
            0,
            compute_jaccard(overlap_bounds, probe, targets),
        )
        candidates = np.flatnonzero(jaccard_bounds >= threshold)
        for others in np.split(
            targets[candidates[np.argsort(-jaccard_bounds[candidates])]],
            [_INITIAL_PROBES],
        ):
            if len(others := others[groups[others] != groups[probe]]):
                matches = others[
                    compute_jaccard(compute_overlaps(probe, others), probe, others)
                    >= threshold
                ]
                matched_groups, first_indices = np.unique(
                    groups[matches], return_index=True
                )
                edges += [(probe, other) for other in matches[first_indices]]
                groups[np.isin(groups, matched_groups)] = groups[probe]
    return [
        tile["leader"].take(endpoints)
        for endpoints in np.array(edges, np.int64).reshape(-1, 2).T
    ]


def _overlap_upper_bounds(
    features: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the weighted overlap of each probe with each target, using one matrix product.

    Feature weights are summed into bins. Two texts' overlap in a bin is at most the geometric mean of their sums.
    """
    n_texts = len(offsets) - 1
    n_bins = 4 * len(features) // n_texts
    bin_sums = np.bincount(
        offsets_to_row_indices(offsets) * n_bins + features % n_bins,
        weights,
        n_texts * n_bins,
    )
    sqrt_sums = np.sqrt(bin_sums).reshape(n_texts, n_bins)
    return sqrt_sums[probes] @ sqrt_sums[targets].T
