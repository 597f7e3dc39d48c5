"""Exact and recall-calibrated approximate nearest neighbour search over a two-level k-means index.

K-means partitions the vectors into regions, and each region into small cells. Each vector is assigned to its nearest
centroid, so its distance from a query is at least the query's distance to the Voronoi boundary between that centroid
and the query's nearest centroid. The region and cell boundaries therefore give a lower bound on the distance to any
member of a cell.

Each vector has a search `radius`, computed from a few nearby cells, that contains at least `k` neighbours. A cell whose
lower bound exceeds the radius can be pruned, and one whose bound is close to it rarely contains a true neighbour. A
query therefore probes only the cells whose bounds are within a fraction of its radius, the radius factor (`reach`). A
factor of 1 gives an exact search. Running an exact search on a sample shows the factor required to find each true
neighbour, which determines the smallest factor that meets the target recall.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.functions.arithmetic import constant_array
from holdfast.functions.draws import uniform
from holdfast.operators.distances import (
    as_matrix,
    matrix_to_list_array,
    top_k_indices_per_query,
    nearest_rows,
    approx_squared_distances,
    iter_row_slices,
)
from holdfast.operators.joins import explode_salts, left_join, salt_from_id
from holdfast.operators.neighbours import MAX_BLOCK_ELEMENTS, top_k_matches
from holdfast.operators.ranking import top_k_per_group
from holdfast.session import get_shuffle_partitions
from holdfast.sources.sinks import write_parquet
from holdfast.sources.storage import (
    materialize,
    read_json_document,
    write_json_document,
)

log = logging.getLogger(__name__)

EXACT_RADIUS_FACTOR = 1 + 1e-9

_KMEANS_ITERATIONS = 10
_SAMPLES_PER_CENTROID = 64
_MIN_SAMPLES_PER_CENTROID = 16
_RADIUS_CELLS = 8
# A radius that covers every member. It is finite so that boundary distance / radius does not collapse to 0.
_UNBOUNDED_DISTANCE = 1e100
_RANDOM_ORDER = [("draw", "ascending"), ("id", "ascending")]


@dataclass(frozen=True)
class CellIndex:
    """Region centroids (`regions`) and a DataFrame with one row per cell: `region`, `piece`, `centre` and `members`.

    A region with more than `block_rows` vectors is salted into `pieces`, each clustered into its own cells.
    """

    regions: np.ndarray
    pieces: Sequence[int]
    cells: DataFrame
    k: int
    block_rows: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int,
        cell_rows: int = 256,
        block_numbers: int = MAX_BLOCK_ELEMENTS,
    ) -> Self:
        """Build a k-NN index from a non-empty DataFrame with `id` and `vector`. All input columns are preserved.

        Only centroid fitting uses a sample, which is deterministic by id and has about 64 vectors per centroid. The
        sample for the region centroids is capped at one block.
        """
        count, dimensions = df.agg(F.count("*"), F.max(array_size("vector"))).first()
        block_rows = max(1, block_numbers // dimensions)
        random_df = df.withColumn("draw", uniform(["id"], 0, "centres"))
        regions = _fit_region_centroids(
            random_df,
            count,
            math.ceil(math.sqrt(count / cell_rows)),
            MAX_BLOCK_ELEMENTS // dimensions,
        )
        region = arrow_udf(
            lambda batch: pa.array(
                _assign_nearest_centroids(as_matrix(batch), regions)
            ),
            "long",
        )("vector")
        assigned_df = materialize(random_df.withColumn("region", region))
        pieces = [
            max(1, num_splits)
            for num_splits in _count_splits_per_region(
                assigned_df, len(regions), block_rows
            )
        ]
        columns = df.columns

        def cluster_piece(piece: pa.Table) -> pa.Table:
            return _build_cells(piece.sort_by(_RANDOM_ORDER), columns, k, cell_rows)

        members_type = f"array<struct<{df.schema.toNullable().toDDL()}, radius double>>"
        grouped = assigned_df.withColumn(
            "piece", salt_from_id(["id"], _lookup_by_region(pieces))
        ).groupBy("region", "piece")
        cells = grouped.applyInArrow(
            cluster_piece,
            f"region long, piece int, centre array<double>, members {members_type}",
        )
        return cls(regions, pieces, materialize(cells), k, block_rows)

    def save(self, folder: str) -> Self:
        """Write the index to `folder`, overwriting any existing one, and return it reloaded from storage."""
        spark = self.cells.sparkSession
        write_json_document(spark, f"{folder}/regions.json", None)
        write_parquet(self.cells, f"{folder}/cells")
        metadata = {
            "regions": self.regions.tolist(),
            "pieces": self.pieces,
            "k": self.k,
            "block_rows": self.block_rows,
        }
        write_json_document(spark, f"{folder}/regions.json", metadata)
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved index."""
        if (metadata := read_json_document(spark, f"{folder}/regions.json")) is None:
            raise ValueError(f"The index in {folder} was not stored to its end")
        return cls(
            regions=np.array(metadata.pop("regions")),
            cells=spark.read.parquet(f"{folder}/cells"),
            **metadata,
        )

    def members(self) -> DataFrame:
        """Return the indexed rows, each with a `radius` containing at least `k` members, including the row itself."""
        return self.cells.select(inline("members"))

    def nearest(
        self, queries: DataFrame, min_recall: float = 1.0, audited_rows: int = 1_000
    ) -> DataFrame:
        """Return each query's `k` nearest members as `query_id` (the query's `id`), `rank`, `neighbor_id`, `distance`.

        Queries do not have to be in the index: an initial search of nearby cells determines each query's radius.
        Queries are deduplicated by `vector` before searching. With a `min_recall` of 1 the result is exact, with ties
        broken by lowest id.
        """
        queries = materialize(_with_vector_fingerprint(queries))
        distinct_df = materialize(
            queries.dropDuplicates(["fingerprint"]).selectExpr(
                "fingerprint AS id", "vector"
            )
        )
        initial_matches = self.search(
            distinct_df.withColumn("radius", lit(_UNBOUNDED_DISTANCE)), reach=0.0
        )
        radii_df = initial_matches.where(col("rank") == self.k).selectExpr(
            "query_id AS id", "distance AS radius"
        )
        bounded_df = materialize(
            distinct_df.join(radii_df, "id", "left").fillna(math.inf, ["radius"])
        )
        neighbors_df = _collect_neighbors(
            self.search_to_recall(bounded_df, min_recall, audited_rows=audited_rows)
        )
        neighbors_df = materialize(
            neighbors_df.withColumnRenamed("query_id", "fingerprint")
        )
        joined_df = left_join(
            queries.drop("vector"), neighbors_df, ["fingerprint"], ["id"]
        )
        return joined_df.select(col("id").alias("query_id"), inline("nearest"))

    def search_to_recall(
        self,
        queries: DataFrame,
        min_recall: float,
        max_ratio: float = 1.05,
        audited_rows: int = 1_000,
    ) -> DataFrame:
        """Search about `audited_rows` queries exactly, then the rest with the radius factor calibrated on them."""
        if min_recall >= 1 or (count := queries.count()) <= audited_rows:
            return self.search(queries)
        is_audited = uniform(["id"], 0, "audit") * count < audited_rows
        exact_df = materialize(self.search(queries.where(is_audited)))
        calibration_df = exact_df.where("distance > 0").select(
            "query_id", "distance", "needs", "radius"
        )
        reach = calibrate_radius_factor(
            calibration_df.toArrow().to_pandas(), min_recall, max_ratio
        )
        log.info("Searching %d vectors at a reach of %.3f", count, reach)
        return exact_df.unionByName(self.search(queries.where(~is_audited), reach))

    def search(
        self, queries: DataFrame, reach: float = EXACT_RADIUS_FACTOR
    ) -> DataFrame:
        """Return the `k` nearest members at radius factor `reach` for each query (`id`, `vector`, `radius`).

        The `needs` column is the smallest radius factor that finds each match. A query is shuffled once to each piece
        of every region it probes, and cells are selected within the task. Regions that no query probes are filtered
        out before the shuffle.
        """
        regions, k = self.regions, self.k

        def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for block in iter_row_slices(len(batch), len(regions)):
                    yield _select_probe_regions(batch[block], regions, reach)

        def search_tile(tile_queries: pa.Table, cells: pa.Table) -> pa.Table:
            return _search_tile(tile_queries, cells, k, reach)

        probes = arrow_udf(route_queries, "array<struct<region: long, wall: double>>")(
            struct("vector", "radius")
        )
        routed_df = materialize(
            queries.select("id", "vector", "radius", probes.alias("visits"))
        )
        probes_df = routed_df.select("id", "vector", "radius", inline("visits"))
        num_splits = _lookup_by_region(
            _count_splits_per_region(probes_df, len(regions), self.block_rows)
        )
        salted_dfs = (
            probes_df.withColumns(
                {
                    "piece": explode_salts(_lookup_by_region(self.pieces)),
                    "row": salt_from_id(["id"], num_splits),
                }
            ),
            self.cells.where(num_splits > 0).withColumn(
                "row", explode_salts(num_splits)
            ),
        )
        # A tile costs queries x members, so fix the partition count to stop AQE coalescing tiles by byte size.
        tile_key = ("region", "piece", "row")
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        left, right = (
            df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
            for df in salted_dfs
        )
        query_id_type, member_id_type = (
            df.schema["id"].dataType.simpleString() for df in (queries, self.members())
        )
        schema = f"query_id {query_id_type}, neighbor_id {member_id_type}, distance double, needs double, radius double"
        return top_k_matches(left.cogroup(right).applyInArrow(search_tile, schema), k)


def find_approximate_neighbors(
    df: DataFrame,
    k: int,
    min_recall: float = 0.95,
    max_ratio: float = 1.05,
    audited_rows: int = 1_000,
    cell_rows: int = 256,
    block_numbers: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each `id` and `vector`, excluding self-matches.

    Returns `query_id`, `rank`, `neighbor_id` and the exact `distance`. A sample of about `audited_rows` vectors is
    searched exactly. The rest use the smallest radius factor at which, on that sample and with a margin of three
    standard errors, recall is at least `min_recall` and the total distance is at most `max_ratio` times the exact
    total. Clustered data needs few cell probes, while uniform high-dimensional data needs a large fraction of the
    cells. Duplicate vectors are searched only once.
    """
    df, corpus_df = _with_vector_fingerprint(df), limit_duplicate_vectors(df, k + 1)
    distinct_df = corpus_df.where("rank = 1").selectExpr(
        "id AS query_id", "fingerprint"
    )
    if distinct_df.isEmpty():
        return corpus_df.selectExpr(
            "id AS query_id", "rank", "id AS neighbor_id", "0D AS distance"
        )

    index = CellIndex.build(
        corpus_df.drop("fingerprint"), k + 1, cell_rows, block_numbers
    )
    matches_df = index.search_to_recall(
        index.members().where("rank = 1"), min_recall, max_ratio, audited_rows
    )
    neighbors_df = materialize(
        _collect_neighbors(matches_df).join(distinct_df, "query_id")
    )
    non_self_neighbors = F.slice(
        F.filter("nearest", lambda neighbor: neighbor.neighbor_id != col("id")), 1, k
    )
    return (
        left_join(df.drop("vector"), neighbors_df, ["fingerprint"], ["id"])
        .select(col("id").alias("query_id"), posexplode(non_self_neighbors))
        .select(
            "query_id",
            (col("pos") + 1).alias("rank"),
            "col.neighbor_id",
            "col.distance",
        )
    )


def limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the `k` lowest ids per distinct vector, with their `rank`. No other duplicate can be in a top-`k` result."""
    return materialize(
        top_k_per_group(_with_vector_fingerprint(df), ["fingerprint"], ["id"], k)
    )


def calibrate_radius_factor(
    exact_pdf: pd.DataFrame, min_recall: float, max_ratio: float
) -> float:
    """Return the smallest radius factor that satisfies `min_recall` and `max_ratio` on exact search results.

    A missed neighbour is always replaced by one within the radius, which gives an upper bound on the total distance.
    """

    def meets_targets(reach: float) -> bool:
        is_found = exact_pdf.needs <= reach
        excess = (
            exact_pdf.distance.where(is_found, exact_pdf.radius)
            - max_ratio * exact_pdf.distance
        )
        shortfalls = (
            pd.DataFrame({"recall": min_recall - is_found, "ratio": excess})
            .groupby(exact_pdf.query_id)
            .sum()
        )
        return bool((shortfalls.mean() + 3 * shortfalls.sem() <= 0).all())

    return next(
        filter(
            meets_targets, exact_pdf.needs.quantile(np.linspace(min_recall, 1, 100))
        ),
        EXACT_RADIUS_FACTOR,
    )


def _with_vector_fingerprint(df: DataFrame) -> DataFrame:
    fingerprint = concat_ws(":", xxhash64("vector"), xxhash64(lit(1), "vector"))
    return df.select("id", "vector", fingerprint.alias("fingerprint"))


def _collect_neighbors(matches_df: DataFrame) -> DataFrame:
    neighbors = sort_array(collect_list(struct("rank", "neighbor_id", "distance")))
    return matches_df.groupBy("query_id").agg(neighbors.alias("nearest"))


def _lookup_by_region(values: Sequence[int]) -> Column:
    return get(constant_array(values), col("region").cast("int"))


def _count_splits_per_region(
    rows: DataFrame, regions: int, block_rows: int
) -> list[int]:
    row_counts = dict(rows.groupBy("region").count().collect())
    return [
        math.ceil(row_counts.get(region, 0) / block_rows) for region in range(regions)
    ]


def _fit_region_centroids(
    df: DataFrame, count: int, regions: int, max_samples: int
) -> np.ndarray:
    sample_size = min(_SAMPLES_PER_CENTROID * regions, max_samples)
    sample = (
        df.where(col("draw") * count < sample_size)
        .select("draw", "id", "vector")
        .toArrow()
    )
    vectors = as_matrix(sample.sort_by(_RANDOM_ORDER)["vector"])
    return _k_means(
        vectors, min(regions, math.ceil(sample_size / _MIN_SAMPLES_PER_CENTROID))
    )


def _assign_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    blocks = iter_row_slices(len(vectors), len(centroids))
    return np.concatenate(
        [
            approx_squared_distances(vectors[block], centroids).argmin(axis=1)
            for block in blocks
        ]
    )


def _k_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first `count` vectors. Empty clusters are dropped."""
    centroids = vectors[:count]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_nearest_centroids(vectors, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, vectors)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _nearest_centroids_mask(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of each vector's `_RADIUS_CELLS` nearest centroids, including ties."""
    sq_dists = approx_squared_distances(vectors, centroids)
    kth = min(_RADIUS_CELLS, len(centroids)) - 1
    return sq_dists <= np.partition(sq_dists, kth)[:, kth, None] * (1 + 1e-9)


def _boundary_distances(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each query's distance to the hyperplane bisecting its nearest centroid and each other centroid."""
    sq_dists = approx_squared_distances(queries, centroids)
    nearest_idx, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
    gaps = np.sqrt(approx_squared_distances(centroids[nearest_idx], centroids))[inverse]
    return np.divide(
        sq_dists - sq_dists.min(axis=1, keepdims=True),
        2 * gaps,
        out=np.zeros_like(gaps),
        where=gaps > 0,
    )


def _required_radius_fraction(
    region_bounds: np.ndarray, cell_bounds: np.ndarray | float, radii: np.ndarray
) -> np.ndarray:
    """Return the root mean square of two lower bounds (itself a lower bound) as a fraction of each query's radius."""
    return (
        np.hypot(region_bounds, cell_bounds)
        / math.sqrt(2)
        / np.maximum(radii, 1e-150)[:, None]
    )


def _select_probe_regions(
    queries: pa.StructArray, regions: np.ndarray, reach: float
) -> pa.ListArray:
    bounds = _boundary_distances(as_matrix(queries.field("vector")), regions)
    query_idx, region_idx = np.nonzero(
        _required_radius_fraction(bounds, 0.0, queries.field("radius").to_numpy())
        <= reach
    )
    probes = pa.StructArray.from_arrays(
        [region_idx, bounds[query_idx, region_idx]], ["region", "wall"]
    )
    return pa.ListArray.from_arrays(
        query_idx.searchsorted(np.arange(len(queries) + 1)), probes
    )


def _probe_cells(
    queries: np.ndarray,
    radii: np.ndarray,
    probe_mask: np.ndarray,
    members: np.ndarray,
    offsets: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, member indices and squared distances for each query's `k` nearest in every probed cell."""
    results = []
    for cell, probing_idx in enumerate(map(np.flatnonzero, probe_mask.T)):
        start, end = offsets[cell : cell + 2]
        query_idx, member_idx, sq_dists = nearest_rows(
            queries[probing_idx], members[start:end], k, radii[probing_idx]
        )
        results.append((probing_idx[query_idx], start + member_idx, sq_dists))
    return tuple(map(np.concatenate, zip(*results)))


def _build_cells(
    piece: pa.Table, columns: Sequence[str], k: int, cell_rows: int
) -> pa.Table:
    """Cluster a randomly ordered piece into cells. A radius is infinite if nearby cells have fewer than `k` members."""
    vectors = as_matrix(piece["vector"])
    num_cells = math.ceil(len(piece) / cell_rows)
    centroids = _k_means(vectors[: _SAMPLES_PER_CENTROID * num_cells], num_cells)
    non_empty, labels, sizes = np.unique(
        _assign_nearest_centroids(vectors, centroids),
        return_inverse=True,
        return_counts=True,
    )
    order = np.lexsort((pc.rank(piece["id"]), labels))
    centroids = centroids[non_empty]
    vectors = vectors[order]
    offsets = np.append(0, sizes.cumsum())
    radii = np.full(len(piece), np.inf)
    for block in iter_row_slices(len(piece), len(centroids) * k):
        probe_mask = _nearest_centroids_mask(vectors[block], centroids)
        query_idx, member_idx, sq_dists = _probe_cells(
            vectors[block], radii[block], probe_mask, vectors, offsets, k
        )
        kth_idx = np.setdiff1d(
            *(
                top_k_indices_per_query(query_idx, sq_dists, member_idx, n)
                for n in (k, k - 1)
            )
        )
        radii[block][query_idx[kth_idx]] = np.sqrt(sq_dists[kth_idx])
    members = (
        piece.select(columns)
        .take(order)
        .append_column("radius", [radii])
        .to_struct_array()
        .combine_chunks()
    )
    cells = (
        piece.select(["region", "piece"])
        .slice(0, len(centroids))
        .append_column("centre", [matrix_to_list_array(centroids)])
    )
    return cells.append_column("members", [pa.ListArray.from_arrays(offsets, members)])


def _search_tile(
    tile_queries: pa.Table, cells: pa.Table, k: int, reach: float
) -> pa.Table:
    member_lists = cells["members"].combine_chunks()
    members = member_lists.flatten()
    radii = tile_queries["radius"].to_numpy()
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]
    if len(tile_queries) and len(cells):
        queries, vectors, centroids = map(
            as_matrix,
            (tile_queries["vector"], members.field("vector"), cells["centre"]),
        )
        offsets = np.append(0, np.cumsum(member_lists.value_lengths()))
        id_ranks = pc.rank(members.field("id")).to_numpy()
        for block in iter_row_slices(len(queries), len(centroids) * k):
            region_bounds = tile_queries["wall"].to_numpy()[block, None]
            cell_factors = _required_radius_fraction(
                region_bounds,
                _boundary_distances(queries[block], centroids),
                radii[block],
            )
            # Always probe the cells used to compute the query's radius, so that it finds enough neighbours.
            cell_factors[
                (region_bounds < 1e-9 * radii[block, None])
                & _nearest_centroids_mask(queries[block], centroids)
            ] = 0
            query_idx, member_idx, sq_dists = _probe_cells(
                queries[block], radii[block], cell_factors <= reach, vectors, offsets, k
            )
            top_k = top_k_indices_per_query(
                query_idx, sq_dists, id_ranks[member_idx], k
            )
            match_factors = cell_factors[
                query_idx[top_k], offsets.searchsorted(member_idx[top_k], "right") - 1
            ]
            results.append(
                (
                    query_idx[top_k] + block.start,
                    member_idx[top_k],
                    np.sqrt(sq_dists[top_k]),
                    match_factors,
                )
            )
    query_idx, member_idx, distances, match_factors = map(np.concatenate, zip(*results))
    ids = {
        "query_id": tile_queries["id"].take(query_idx),
        "neighbor_id": members.field("id").take(member_idx),
    }
    return pa.table(
        ids
        | {"distance": distances, "needs": match_factors, "radius": radii[query_idx]}
    )
