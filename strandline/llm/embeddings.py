"""Near-duplicate detection for embeddings, using random-hyperplane LSH and multi-pass sorted-neighbourhood search.

Each pass sorts all vectors by a signature of random hyperplane signs, so similar vectors tend to be adjacent, and
compares each with a bounded window of its successors (Charikar 2002). The edges from all passes are unioned.
A window cannot cover a large group, so edges are then counted exactly within each connected component. Exact
duplicates are collapsed first, so they take one position in a window and are compared once.

A run is an LSH bucket: the vectors that share a signature prefix in a pass. In dense regions runs exceed the window,
because hyperplanes through the origin rarely split them. An oversized run is re-sorted using new hyperplanes through
its centroid, still with a bounded window. The number of these sweeps doubles until few new edges are found.

The passes use int8-quantized vectors. Each vector's angular quantization error is known, so a pair is a definite
match, a definite non-match, or close enough to the threshold to need verification on the original vectors.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import pack_binary, unpack_binary
from strandline.llm.components import LINKS, connected_components, build_star_edges
from strandline.llm.groups import deal_tiles, draw, join_groups
from strandline.operators.ordering import with_row_number
from strandline.runtime import Materializer, materialize, working_tables

KEY_BITS = 62
WINDOWS_PER_BLOCK = 16
VECTORS_PER_BLOCK = 2048
# Approximate sample size for a run's centroid. Any point is valid; a central one just splits the run more evenly.
VECTORS_PER_CENTRE = 64
_ANGLE_MARGIN = 1e-6
_KEYS = "id long, key long, pass long, length int"


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by `vector` dimension and yield the rows with their unit vectors."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            yield rows, _normalize_vectors(rows["vector"])


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _dequantize(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode int8 codes of equal dimension to a matrix with L2-normalized rows."""
    matrix = unpack_binary(codes, np.int8).reshape(len(codes), -1).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_keys(points: np.ndarray, *seeds: int) -> np.ndarray:
    """Return an integer LSH key per point, with one sign bit for each of KEY_BITS random hyperplanes."""
    planes = np.random.default_rng(seeds).standard_normal((points.shape[1], KEY_BITS))
    return (points @ planes > 0) @ (1 << np.arange(KEY_BITS))


def _compute_centroids(samples: pa.Array) -> pa.Array:
    """Return the centroid of each list of codes as packed float32 values."""
    return pa.array(
        [
            _dequantize(codes.values).mean(axis=0, dtype=np.float32).tobytes()
            for codes in samples
        ],
        pa.binary(),
    )


def _quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantize each vector to an int8 `code`, with an upper bound on the angular error in `blur`."""
    for rows, unit_vectors in _group_by_dimension(batches):
        codes = np.rint(
            unit_vectors
            / np.abs(unit_vectors).max(axis=1, keepdims=True)
            * np.iinfo(np.int8).max
        )
        errors = (
            _cosines_to_angles(
                (codes * unit_vectors).sum(axis=1) / np.linalg.norm(codes, axis=1)
            )
            + _ANGLE_MARGIN
        )
        packed = pack_binary(
            codes.astype(np.int8).ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        yield pa.record_batch(
            {"id": rows["id"], "code": packed, "blur": errors.astype(np.float32)}
        )


@dataclass(frozen=True)
class SimilaritySearch:
    """Cosine similarity threshold and LSH search parameters.

    `recall` is the minimum probability that a matching pair shares a run in some pass. Runs larger than `window` are
    swept with `crowd_window` until doubling the sweeps yields at most `slack` merges per component in those runs.
    """

    threshold: float = 0.9
    window: int = 256
    recall: float = 0.999
    seed: int = 0
    crowd_window: int = 512
    slack: float = 0.1

    def n_signs(self, n_vectors: int) -> int:
        """Return the number of prefix bits that define a run. Uniform data fills half a window, so few runs overflow."""
        return max(math.ceil(math.log2(2 * max(n_vectors, 1) / self.window)), 1)

    def n_passes(self, n_vectors: int) -> int:
        """Return the number of passes needed for a pair at the threshold to share a run with probability `recall`."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.n_signs(
            n_vectors
        )
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )

    def sort_keys(
        self, batches: Iterator[pa.RecordBatch], n_passes: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector's LSH key for every pass."""
        for rows, unit_vectors in _group_by_dimension(batches):
            for pass_id in range(n_passes):
                constant_cols = {
                    "pass": np.full(len(unit_vectors), pass_id),
                    "length": np.full(
                        len(unit_vectors), unit_vectors.shape[1], np.int32
                    ),
                }
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "key": _compute_lsh_keys(unit_vectors, self.seed, pass_id),
                        **constant_cols,
                    }
                )

    def centred_keys(
        self, batches: Iterator[pa.RecordBatch], sweeps: range
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector's LSH keys relative to the `centre` of its `run`. Each sweep of a run is a new pass."""
        for batch in batches:
            pass_dim_keys = batch["pass"].to_numpy() << 32 | batch["length"].to_numpy()
            for pass_dim_key in np.unique(pass_dim_keys):
                rows = batch.filter(pass_dim_keys == pass_dim_key)
                residuals = _dequantize(rows["code"]) - unpack_binary(
                    rows["centre"], np.float32
                ).reshape(len(rows), -1)
                for sweep in sweeps:
                    keys = _compute_lsh_keys(
                        residuals, self.seed, pass_dim_key >> 32, sweep
                    )
                    pass_ids = rows["run"].to_numpy() ^ sweep
                    yield pa.record_batch(
                        {
                            "id": rows["id"],
                            "key": keys,
                            "pass": pass_ids,
                            "length": rows["length"],
                        }
                    )

    def _close_neighbours(
        self, unit_vectors: np.ndarray, components: np.ndarray, max_angle: float
    ) -> Iterator[tuple]:
        """Yield row indices and angles of pairs in different `components` that are within a window and `max_angle`."""
        for start in range(0, len(unit_vectors), self.window):
            current = slice(start, start + self.window)
            lookahead = slice(start, start + 2 * self.window)
            cosines = unit_vectors[current] @ unit_vectors[lookahead].T
            left, right = np.divmod(
                np.flatnonzero(cosines >= math.cos(min(max_angle, math.pi))),
                cosines.shape[1],
            )
            mask = (
                (left < right)
                & (right <= left + self.window)
                & (components[current][left] != components[lookahead][right])
            )
            yield start + left[mask], start + right[mask], _cosines_to_angles(
                cosines[left[mask], right[mask]]
            )

    def link_neighbours(self, block: pa.Table) -> pa.Table:
        """Return edges connecting the definite matches in one block of a pass, plus candidate pairs to verify.

        If a `root` column is present, rows with the same root are treated as already connected.
        """
        block = block.sort_by("rank")
        max_angle = math.acos(self.threshold)
        ids = block["id"].to_numpy()
        errors = block["blur"].to_numpy().astype(np.float64)
        known_components = (
            block["root"].to_numpy() if "root" in block.column_names else ids
        )
        candidates = self._close_neighbours(
            _dequantize(block["code"]), known_components, max_angle + 2 * errors.max()
        )
        left, right, angles = map(np.concatenate, zip(*candidates))
        pair_errors = errors[left] + errors[right]
        is_match = angles + pair_errors <= max_angle
        leaves, roots = (
            column.to_numpy()
            for column in build_star_edges(left[is_match], right[is_match]).columns
        )
        components = np.arange(len(ids))
        components[leaves] = roots
        is_borderline = (angles - pair_errors <= max_angle) & (
            components[left] != components[right]
        )
        edges = np.sort(
            ids[
                np.hstack(
                    [[leaves, roots], [left[is_borderline], right[is_borderline]]]
                )
            ],
            axis=0,
        )
        return pa.table(
            {
                "id": edges[1],
                "component": edges[0],
                "is_sure": np.arange(edges.shape[1]) < len(leaves),
            }
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate edges whose `vector` and `partner` meet the cosine similarity threshold."""
        for rows, unit_vectors in _group_by_dimension(batches):
            cosines = (unit_vectors * _normalize_vectors(rows["partner"])).sum(axis=1)
            yield rows.select(["id", "component"]).filter(cosines >= self.threshold)

    def count_links(self, tile: pa.Table) -> pa.Table:
        """Count each vector's edges within a tile, weighting each neighbour by its duplicate count."""
        unit_vectors = _normalize_vectors(tile["vector"])
        block_ids = tile["block"].to_numpy()
        is_probe = tile["probe"].to_numpy()
        is_left = (block_ids == tile["left"][0].as_py()) & is_probe
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(block_ids == tile["right"][0].as_py())
        adjacency = (unit_vectors[left] @ unit_vectors[right].T >= self.threshold) & (
            left[:, None] != right
        )
        duplicate_counts = tile["copies"].to_numpy()
        n_edges = np.zeros(len(block_ids), np.int64)
        n_edges[right] = np.einsum("ij,i->j", adjacency, duplicate_counts[left])
        n_edges[left] = np.einsum("ij,j->i", adjacency, duplicate_counts[right])
        return pa.table({"id": tile["id"], "n_links": n_edges})


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero `vector` per `id`, with a 128-bit `digest` for exact deduplication."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    vectors = valid_rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )
    return vectors.withColumn(
        "digest", F.struct(*[F.xxhash64(F.lit(seed), "vector") for seed in range(2)])
    )


def _find_neighbour_edges(
    vectors: DataFrame,
    codes: DataFrame,
    keys: DataFrame,
    search: SimilaritySearch,
    materializer: Materializer,
) -> DataFrame:
    ranked = with_row_number(keys, "rank", ["pass", "length"], ["key", "id"])
    # Consecutive blocks overlap by one window, so no pairs are lost at block boundaries.
    block_size = WINDOWS_PER_BLOCK * search.window
    block_ids = F.sequence(
        F.expr(f"greatest(rank - {search.window}, 0) div {block_size}"),
        F.expr(f"rank div {block_size}"),
    )
    block_rows = ranked.select(
        "id", "pass", "length", "rank", F.explode(block_ids).alias("block")
    ).join(codes, "id")
    blocks = block_rows.groupBy("pass", "length", "block")
    edges = materializer(
        blocks.applyInArrow(
            lambda block: search.link_neighbours(block), f"{LINKS}, is_sure boolean"
        )
    )
    # A vector has at most two windows of neighbours in each pass, so neither join has a hot key.
    neighbours = vectors.select(
        F.col("id").alias("component"), F.col("vector").alias("partner")
    )
    unverified = (
        edges.filter("NOT is_sure")
        .distinct()
        .join(vectors, "id")
        .join(neighbours, "component")
    )
    return (
        edges.filter("is_sure")
        .drop("is_sure")
        .unionByName(unverified.mapInArrow(search.verify, LINKS))
    )


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `root`, the smallest ID known to be connected to each `id`."""
    return df.join(components, "id", "left").select(
        *df.columns, F.coalesce("component", "id").alias("root")
    )


def _find_oversized_runs(
    runs: DataFrame,
    codes: DataFrame,
    components: DataFrame,
    window: int,
    materializer: Materializer,
) -> DataFrame | None:
    """Return members of runs that exceed the window and span multiple components, with `size` and `centre`, or None."""
    large_runs = materializer(
        runs.groupBy("run")
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > window + 1)
    )
    if large_runs.isEmpty():
        return None
    members = materializer(
        _with_root(
            join_groups(
                runs, large_runs.withColumn("size", F.col("n_rows")), "run", "id"
            ),
            components,
        )
    )
    unmerged_runs = (
        members.groupBy("run")
        .agg((F.min("root") < F.max("root")).alias("is_divided"))
        .filter("is_divided")
    )
    sampled_members = members.filter(
        draw("centre", "id") * F.col("size") < VECTORS_PER_CENTRE
    ).join(unmerged_runs, "run", "semi")
    samples = (
        sampled_members.join(codes, "id")
        .groupBy("run", "size")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
    )
    centroid = F.arrow_udf(_compute_centroids, "binary")("codes").alias("centre")
    centroids = materializer(
        samples.select("run", F.col("size").alias("n_rows"), centroid)
    )
    if centroids.isEmpty():
        return None
    return materializer(
        join_groups(
            members.drop("root").join(codes.drop("blur"), "id"), centroids, "run", "id"
        )
    )


def _sweep_oversized_runs(
    vectors: DataFrame,
    codes: DataFrame,
    oversized_runs: DataFrame,
    components: DataFrame,
    search: SimilaritySearch,
    materializer: Materializer,
) -> DataFrame:
    """Update `components` with the edges found within oversized runs.

    Each sweep finds about the same fraction of the remaining edges. So if the second half of the sweeps adds 10% to
    the edges found, about 1% remain, however small that fraction is.
    """
    wide_search = replace(search, window=search.crowd_window)
    n_merged = components.count()
    member_ids = materializer(oversized_runs.select("id").distinct())
    for step in itertools.count():
        keys = materializer(
            oversized_runs.mapInArrow(
                partial(search.centred_keys, sweeps=range(1 << step, 2 << step)), _KEYS
            )
        )
        edges = _find_neighbour_edges(
            vectors, _with_root(codes, components), keys, wide_search, materializer
        )
        components = connected_components(components.unionByName(edges), materializer)
        n_new = components.count() - n_merged
        n_merged += n_new
        # Runs that fit in the wider window have already been compared exhaustively.
        oversized_runs = oversized_runs.filter(F.col("size") > wide_search.window + 1)
        component_ids = (
            components.join(member_ids, "id", "semi").select("component").distinct()
        )
        if (
            not n_new
            or oversized_runs.isEmpty()
            or n_new <= search.slack * component_ids.count()
        ):
            return components


def _find_components(
    vectors: DataFrame, search: SimilaritySearch, materializer: Materializer
) -> DataFrame:
    n_vectors = vectors.count()
    keys = materializer(
        vectors.mapInArrow(
            partial(search.sort_keys, n_passes=search.n_passes(n_vectors)), _KEYS
        )
    )
    codes = materializer(
        vectors.mapInArrow(_quantize, "id long, code binary, blur float")
    )
    components = connected_components(
        _find_neighbour_edges(vectors, codes, keys, search, materializer), materializer
    )
    key_prefix = F.shiftright("key", KEY_BITS - search.n_signs(n_vectors))
    runs = keys.select(
        "id", "pass", "length", F.xxhash64("pass", "length", key_prefix).alias("run")
    )
    oversized_runs = _find_oversized_runs(
        runs, codes, components, search.window, materializer
    )
    return (
        components
        if oversized_runs is None
        else _sweep_oversized_runs(
            vectors, codes, oversized_runs, components, search, materializer
        )
    )


def _dot_product(one: Column | str, other: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(one, other, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _count_edges(
    members: DataFrame, search: SimilaritySearch, materializer: Materializer
) -> DataFrame:
    """Count all edges between distinct vectors within each group.

    Vectors within half the threshold angle of their group's centroid form a clique, so their edges are counted
    without comparisons. The remaining vectors are compared with their whole group, in tiles.
    """
    elements = members.select("group", F.posexplode("vector"))
    sums = elements.groupBy("group", "pos").agg(
        F.sum(F.col("col").cast("double")).alias("sum"), F.count("*").alias("n")
    )
    centroids = sums.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre"),
        F.max("n").alias("n_rows"),
    )
    cosine = F.try_divide(
        _dot_product("vector", "centre"),
        F.sqrt(_dot_product("vector", "vector") * _dot_product("centre", "centre")),
    )
    is_core = (
        F.acos(F.least(cosine, F.lit(1.0))) + _ANGLE_MARGIN
        <= math.acos(search.threshold) / 2
    )
    is_probe = ~F.coalesce(
        cosine.isNotNull() & ~F.isnan(cosine) & is_core, F.lit(False)
    )
    members = materializer(
        join_groups(members, materializer(centroids), "group", "id").select(
            *members.columns, is_probe.alias("probe")
        )
    )

    core = members.filter(~F.col("probe")).select("id", "group", "copies")
    core_sizes = core.groupBy("group").agg(
        F.count("*").alias("n_rows"), F.sum("copies").alias("n_core")
    )
    core_counts = join_groups(core, materializer(core_sizes), "group", "id").selectExpr(
        "id", "n_core - copies AS n_links"
    )
    tile_rows = deal_tiles(
        members.withColumn("load", F.lit(1 / VECTORS_PER_BLOCK)), materializer
    )
    tiles = tile_rows.groupBy("group", "left", "right")
    tile_counts = tiles.applyInArrow(
        lambda tile: search.count_links(tile), "id long, n_links long"
    )
    return (
        core_counts.unionByName(tile_counts)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _group_linked_digests(
    vectors: DataFrame, search: SimilaritySearch, materializer: Materializer
) -> DataFrame:
    """Return the vector count `n_rows`, `group` and per-vector `n_links` for each `digest` with at least one edge."""
    agg_exprs = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
    ]
    deduplicated = materializer(vectors.groupBy("digest").agg(*agg_exprs))
    components = _find_components(
        deduplicated.select("id", "vector"), search, materializer
    )
    roots = components.select(F.col("component").alias("id"), "component").distinct()
    members = materializer(
        deduplicated.drop("digest")
        .join(components.unionByName(roots), "id")
        .withColumnRenamed("component", "group")
    )
    with_counts = deduplicated.join(
        members.select("id", "group").join(
            _count_edges(members, search, materializer), "id"
        ),
        "id",
        "left",
    )
    return with_counts.select(
        "digest",
        F.col("copies").alias("n_rows"),
        F.coalesce("group", "id").alias("group"),
        (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
    ).filter("n_links > 0")


def group_similar_vectors(
    embeddings: DataFrame, search: SimilaritySearch = SimilaritySearch()
) -> DataFrame:
    """Group vectors into connected components, linking pairs whose float64 cosine similarity meets the threshold.

    Expects `vec_id` and `embedding`. Returns one row per input row: `vec_id`, `n_links` (number of direct
    neighbours), `component_id` (the smallest ID in its component) and `kept` (whether that ID is its own).

    A vector has no edges if it is null, empty or zero, contains a null or non-finite value, or has a null ID.
    Vectors of different dimensions never match. Rows with the same ID count as one, using the maximum vector.
    Other columns are ignored, and empty input returns no rows.
    """
    with working_tables(embeddings.sparkSession) as materializer:
        vectors = materializer(
            _select_valid_vectors(embeddings.select("vec_id", "embedding"))
        )
        digest_groups = materializer(
            _group_linked_digests(vectors, search, materializer)
        )
        matched = materialize(
            join_groups(
                vectors.select("id", "digest"), digest_groups, "digest", "id"
            ).drop("digest")
        )
    component = F.coalesce("group", "id")
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("id"))
        .join(matched, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )
