"""Near-duplicate detection with MinHash LSH, signature filtering and exact Jaccard verification.

Documents with identical shingle sets are reduced to one representative. Representatives that match
on a band share a bucket. Candidate pairs are never materialized as rows: each bucket is processed
in *tiles* of bounded size, comparing signatures and then shingle sets, and each tile returns only a
spanning forest of its matches.

Most buckets fit in one tile. An oversized bucket takes two passes. The first processes each of its
blocks together with the bucket's pivot (its smallest id), which connects a large cluster of near
duplicates in linear time. The second compares the still unconnected components block by block, so
no edge between components is missed.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, coalesce, col, count, struct

from starmart.llm.batches import map_groups, map_texts, run_starts
from starmart.llm.documents import select_id_and_text
from starmart.llm.shingles import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    cluster_by_jaccard,
    is_candidate_pair,
    shingle_sets,
    minhash_signatures,
)
from starmart.llm.stars import find_connected_components
from starmart.operators.joins import join_on, prepare_lookup
from starmart.runtime.scratch import Workspace, materialize

# When sizing blocks, a document counts as one extra row per this many shingles.
SHINGLES_PER_ROW = 2048


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's id with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each text is represented by its set of lower-cased word shingles, as 64-bit hashes; a text
    shorter than the shingle width is a single shingle. Documents are connected if the Jaccard
    similarity of their sets meets the threshold. Each component is identified by its smallest id,
    and that document is kept.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    Duplicate rows are preserved, texts that share an id are treated as one node, and rows with a
    null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    with Workspace(docs.sparkSession) as workspace:
        sketch = map_texts(
            col("text"),
            partial(_compute_sketches, similarity=similarity),
            "size long, digest binary, signature binary",
        )
        sketches = workspace.materialize(
            texts.select("id", sketch.alias("s")).select("id", "s.*")
        )
        representatives = workspace.materialize(
            sketches.filter("size > 0")
            .groupBy("digest", "size", "signature")
            .agg(F.min("id").alias("id"))
        )
        components = _ComponentFinder(
            workspace, representatives, similarity, block_rows
        ).components(texts)

        digest_components = _with_component(
            representatives.select("id", "digest"), components
        ).drop("id")
        labeled = join_on(
            sketches.drop("signature"), digest_components, "digest", "digest"
        )
        component = coalesce("component", "id")
        return materialize(
            labeled.select(
                col("id").alias(id_column),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == col("id")).alias("kept"),
            )
        )


class _ComponentFinder:
    """Finds connected components among documents with distinct shingle sets."""

    def __init__(
        self,
        workspace: Workspace,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        block_rows: int,
    ):
        self.store = workspace.materialize
        self.sketches = sketches
        self.similarity = similarity
        self.block_rows = block_rows

    def components(self, texts: DataFrame) -> DataFrame:
        members = self.store(self._shared_buckets())
        oversized_buckets = members.filter("blocks > 1")
        candidates = self.store(self._screen(_blocks_with_pivot(members)))
        sets = self.store(
            self._sets(
                texts, candidates.select("id").union(oversized_buckets.select("id"))
            )
        )
        components = find_connected_components(self._confirm(candidates, sets))
        if oversized_buckets.isEmpty():
            return components

        matchable = oversized_buckets.join(
            self._loners(oversized_buckets, sets), "id", "left_anti"
        )
        tiles = self._block_pairs(self.store(_with_component(matchable, components)))
        new_edges = self.store(self._confirm(self._screen(tiles), sets))
        return (
            components
            if new_edges.isEmpty()
            else find_connected_components(components.union(new_edges))
        )

    def _shared_buckets(self) -> DataFrame:
        """Return members of non-singleton buckets, with each bucket's ``pivot`` and ``blocks``."""
        band_bytes = self.similarity.band_rows * SIGNATURE_TYPE.itemsize
        banded = self.sketches.selectExpr(
            "*", f"explode(sequence(0, {self.similarity.bands - 1})) AS band"
        ).selectExpr(
            f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
            "band",
            "id",
            f"1 + size DIV {SHINGLES_PER_ROW} AS weight",
        )
        buckets = banded.groupBy("bucket").agg(
            count("*").alias("members"),
            F.min("id").alias("pivot"),
            self._blocks_for(F.sum("weight")).alias("blocks"),
        )
        shared_buckets = buckets.filter("members > 1").drop("members")
        return join_on(banded, shared_buckets, "bucket", "bucket", "inner")

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.block_rows)

    def _sets(self, texts: DataFrame, ids: DataFrame) -> DataFrame:
        """Compute shingle sets for the given ids. Sets of other documents are never stored."""
        selected_texts = join_on(
            texts, prepare_lookup(ids.distinct()), "id", "id", "left_semi"
        )
        pack = partial(_pack_shingle_sets, width=self.similarity.shingle_words)
        shingles = map_texts(col("text"), pack, "shingles binary")["shingles"]
        return selected_texts.select("id", shingles.alias("shingles")).distinct()

    def _loners(self, oversized_buckets: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ids in oversized buckets with too many unique shingles to match another member.

        This pruning is exact, and it clears out buckets skewed by shared boilerplate.
        """
        unpack = arrow_udf(_unpack_shingle_sets, "array<long>")
        doc_shingles = (
            sets.join(oversized_buckets.select("id").distinct(), "id", "left_semi")
            .select("id", unpack("shingles").alias("shingles"))
            .selectExpr("id", "size(shingles) AS size", "shingles")
            .selectExpr("id", "size", "explode(shingles) AS shingle")
        )
        doc_frequencies = doc_shingles.groupBy("shingle").agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1").groupBy("id", "size").count()
        )
        threshold = self.similarity.ratio
        below_threshold = (
            f"(size - count) * {threshold.denominator} < size * {threshold.numerator}L"
        )
        return unique_counts.filter(below_threshold).select("id")

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in a bucket, except within its highest-weight component.

        Members of other components fill the first blocks, and only those are paired with every
        block.
        """
        component_weights = members.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight")
        )
        buckets = component_weights.groupBy("bucket").agg(
            F.max(struct("weight", "component"))["component"].alias("heaviest"),
            self._blocks_for(F.max("weight")).alias("settled"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("open"),
        )
        return (
            join_on(members, buckets.filter("open > 0"), "bucket", "bucket", "inner")
            .selectExpr(
                "*",
                """if(component = heaviest, open + pmod(xxhash64(id), settled),
                      pmod(xxhash64(id), open)) AS block""",
                "explode(sequence(0, open + if(component = heaviest, 0, settled) - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
                "band",
                "id",
                "component",
                "int(sign(block - other)) AS side",
            )
        )

    def _screen(self, tiles: DataFrame) -> DataFrame:
        with_signatures = tiles.join(self.sketches.select("id", "signature"), "id")
        filter_rows = partial(_filter_candidate_rows, similarity=self.similarity)
        return map_groups(
            with_signatures, "tile", filter_rows, "tile long, id long, component long"
        )

    def _confirm(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        find_edges = partial(_find_spanning_edges, similarity=self.similarity)
        return map_groups(
            candidates.join(sets, "id"), "tile", find_edges, "node long, component long"
        )


def _blocks_with_pivot(members: DataFrame) -> DataFrame:
    """Build one tile per block of a bucket, replicating the bucket's pivot to each."""
    blocks = "if(id = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(bucket, id), blocks)))"
    return members.selectExpr("*", f"explode({blocks}) AS block").selectExpr(
        "xxhash64(bucket, block) AS tile", "band", "id", "id AS component", "0 AS side"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_on(df, components, "id", "node")
    return joined.withColumn("component", coalesce("component", "id"))


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> dict[str, list]:
    sets = shingle_sets(texts, similarity.shingle_words)
    return {
        "size": [len(shingles) for shingles in sets],
        "digest": [hashlib.sha256(shingles).digest()[:20] for shingles in sets],
        "signature": [row.tobytes() for row in minhash_signatures(sets, similarity)],
    }


def _pack_shingle_sets(texts: pa.Array, width: int) -> dict[str, list]:
    return {"shingles": [shingles.tobytes() for shingles in shingle_sets(texts, width)]}


def _unpack_shingle_sets(sets: pa.Array) -> pa.Array:
    unpacked = [np.frombuffer(shingles, np.int64) for shingles in sets.to_pylist()]
    return pa.array(unpacked, pa.list_(pa.int64()))


def _filter_candidate_rows(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Keep rows whose signature is similar to that of another component's row in the same tile.

    In a two-block tile, pairs on the same side are skipped because another tile covers them.
    """
    tile, band, component, side = (
        tiles[name].to_numpy() for name in ("tile", "band", "component", "side")
    )
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), SIGNATURE_TYPE)
    signatures = signatures.reshape(len(tile), -1)
    match_params = similarity.band_rows, similarity.least_agreement

    has_match = np.zeros(len(tile), bool)
    rows, offset = np.arange(len(tile)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(tile)]
        rows = rows[tile[rows] == tile[rows + offset]]
        a, b = rows, rows + offset
        needs_check = (
            (component[a] != component[b])
            & (side[a] == -side[b])
            & ~(has_match[a] & has_match[b])
        )
        a, b = a[needs_check], b[needs_check]
        is_similar = is_candidate_pair(
            signatures[a], signatures[b], band[a], *match_params
        )
        has_match[a[is_similar]] = has_match[b[is_similar]] = True
    return tiles.select(["tile", "id", "component"]).filter(has_match)


def _find_spanning_edges(
    tiles: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Link each row's component to the smallest component id reachable by matches in its tile."""
    component = tiles["component"].to_numpy()
    threshold = similarity.ratio
    sets = [
        np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in tiles["shingles"]
    ]
    root = np.empty_like(component)
    for rows in np.split(
        np.arange(len(tiles)), run_starts(tiles["tile"].to_numpy())[1:]
    ):
        rows = rows[np.argsort(component[rows])]
        root[rows] = component[
            rows[cluster_by_jaccard([sets[row] for row in rows], threshold)]
        ]
    return pa.record_batch({"node": component, "component": root}).filter(
        component != root
    )
