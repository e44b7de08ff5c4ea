"""Find near-duplicate embeddings with p-stable LSH, verified by exact cosine similarity.

Vectors in the same bucket are compared in one matrix product, and a pair is counted only in the
first hash table where it collides. Tasks return a link count and a root per vector, never pairs.
Two optimisations keep buckets with millions of vectors tractable without losing links:

- A route's hot buckets are split into blocks, and each pair of blocks is a separate task.
- Vectors within half the threshold angle of a centroid form a *clique*. By the triangle inequality
  they are all linked, so their links are counted without pairwise comparison.

A billion vectors need hundreds of hash tables. A vector is shuffled only once per route (a group of
tables), and the receiving task hashes it into every table in that route. Routes are searched in
checkpointed passes, which bounds both shuffle size and recomputation after an executor is lost.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations_with_replacement, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.batches import map_arrow_kernel, group_consecutive_rows
from fillscope.llm.components import connected_components, local_connected_components
from fillscope.llm.stable_hashing import StableHashing
from fillscope.plans.lookup import LookupTable
from fillscope.plans.scratch import checkpoint

# Only the largest duplicate groups become cliques. The rest use the normal blockwise comparison.
MAX_CLIQUES = 1_024
# Maximum number of vectors sampled to choose the hash key length.
VECTOR_SAMPLE_SIZE = 512
NO_CLIQUE = 0
ROUNDING_MARGIN = 1e-9
# Most similar pairs collide in the first few tables, so earlier tables are rechecked in chunks.
TABLES_PER_RECHECK = 16
# Number of similar pairs a task buffers before reducing them to link counts and roots.
PAIRS_PER_BATCH = 500_000
TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block", "scope", "route")

Pairs = tuple[np.ndarray, np.ndarray]


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    block_rows: int = 384,
    seed: int = 0,
    routes_per_pass: int = 16,
    task_values: int = 2**21,
) -> DataFrame:
    """Link vectors with the same label and a cosine similarity of at least ``min_cosine``.

    For every input row (``vec_id``, ``embedding``, ``label``), returns ``vec_id``, ``n_links`` to
    other vectors, ``component_id`` (the smallest reachable id) and ``kept`` (true for that id).
    Pairs below the threshold are never linked. Pairs at the threshold are found with probability
    ``recall``, and more similar pairs with higher probability. The other parameters only tune the
    execution plan: a task holds two blocks of about ``task_values`` vector elements and multiplies
    ``block_rows`` vectors from each at a time.

    A row has no links if its id or label is null, or its vector is null, empty, zero or has a null
    or non-finite element. Vectors are never truncated, and only those of equal dimension are
    compared. Rows with the same id are deduplicated to the smallest valid vector and all receive
    its result. Empty input returns no rows, and other columns are ignored.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must be in (0, 1] and the recall in (0, 1)")
    block_size_expr = (
        f"greatest({block_rows}, {task_values} DIV greatest(size(embedding), 16))"
    )
    label_stats = vectors.groupBy("label").agg(
        *aliased_columns(count="count(*)", rows=f"ceil(avg({block_size_expr}))")
    )
    largest_group = label_stats.dropna().orderBy(F.desc("count"), "label").first()
    label, count, task_rows = largest_group or (None, 0, block_rows)
    cosines = _sample_cosines(vectors.where(vectors.label == F.lit(label)), count)
    lsh = StableHashing.planned(count, min_cosine, recall, cosines, seed, task_rows)
    passes = _chunk_ranges(lsh.routes, routes_per_pass)
    points = _with_cliques(
        _with_hash_keys(_filter_valid_vectors(vectors), lsh, passes[0]),
        min_cosine,
        block_rows,
    )

    def process_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in group_consecutive_rows(batches, TILE_KEY_COLUMNS):
            if tile.num_rows > 1:
                yield from _find_tile_links(tile, lsh, min_cosine, block_rows)

    def search_routes(routes: range) -> DataFrame:
        hashed_points = _with_hash_keys(points, lsh, routes) if routes.start else points
        tiles = (
            _assign_tiles(hashed_points, routes, block_size_expr)
            .repartition(*TILE_KEY_COLUMNS)
            .sortWithinPartitions(*TILE_KEY_COLUMNS)
        )
        return checkpoint(
            tiles.mapInArrow(process_tiles, "vec_id bigint, links bigint, root bigint")
        )

    links = reduce(
        DataFrame.union,
        map(search_routes, passes),
        checkpoint(_build_clique_links(points)),
    )
    link_counts = links.groupBy("vec_id").agg(*aliased_columns(links="sum(links)"))
    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    output_cols = aliased_columns(
        n_links="coalesce(links, 0)",
        component_id="coalesce(component, vec_id)",
        kept="component IS NULL",
    )
    matches = link_counts.join(components, "vec_id", "left")
    return (
        vectors.select("vec_id")
        .join(matches, "vec_id", "left")
        .select("vec_id", *output_cols)
    )


def _chunk_ranges(count: int, size: int) -> list[range]:
    return [range(start, min(start + size, count)) for start in range(0, count, size)]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one valid vector per id. Only vectors with the same ``scope`` are comparable."""
    return (
        vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .where(
            "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
        )
        .select(
            "vec_id",
            "embedding",
            *aliased_columns(scope="concat(size(embedding), ':', label)"),
        )
        .groupBy(*aliased_columns(vec_id="bigint(vec_id)"))
        .agg(*aliased_columns(point="min(struct(embedding, scope))"))
        .select("vec_id", "point.*")
    )


def _sample_cosines(vectors: DataFrame, count: int) -> np.ndarray:
    """Return pairwise cosine similarities for a hash-based sample of a label's ``count`` vectors."""
    sample_key = F.expr(f"shiftrightunsigned(xxhash64(vec_id), 11) / {2**53}")
    candidates = _filter_valid_vectors(
        vectors.where(sample_key * count < 2 * VECTOR_SAMPLE_SIZE)
    )
    sample = (
        candidates.orderBy(sample_key)
        .limit(VECTOR_SAMPLE_SIZE)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.zeros(0)
    dims = sample.value_lengths().to_numpy()
    unit_vectors = _l2_normalize(sample.filter(dims == np.bincount(dims).argmax()))
    return (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]


def _with_hash_keys(points: DataFrame, lsh: StableHashing, routes: range) -> DataFrame:
    """Add ``keys`` for the given routes and ``first_key`` for the first table, then checkpoint."""

    def compute_hash_keys(embeddings: pa.Array) -> list[pa.Array]:
        dims = embeddings.value_lengths().to_numpy()
        keys = np.zeros((len(dims), len(routes)), np.int64)
        first_keys = np.zeros(len(dims), np.int64)
        for dim in np.unique(dims):
            mask = dims == dim
            unit_vectors = _l2_normalize(embeddings.filter(mask))
            keys[mask] = lsh.route_keys(unit_vectors, routes)
            first_keys[mask] = lsh.keys(unit_vectors, range(1))[:, 0]
        offsets = np.arange(0, keys.size + 1, len(routes), dtype=np.int32)
        return [pa.ListArray.from_arrays(offsets, keys.ravel()), pa.array(first_keys)]

    kernel_schema = "keys array<bigint>, first_key bigint"
    return checkpoint(
        map_arrow_kernel(
            points,
            "embedding",
            lambda: compute_hash_keys,
            kernel_schema,
            points.columns,
        )
    )


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-dimension vectors as unit-norm rows. Pre-scaling avoids overflow and underflow."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cliques(points: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Add ``clique``, the 1-based index of the first centroid within half the threshold angle."""
    centroids = _compute_hot_bucket_centroids(points, block_rows)
    if not centroids:
        return points.withColumn("clique", F.lit(NO_CLIQUE).cast("bigint"))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN

    def assign_cliques(rows: pa.Array) -> list[pa.Array]:
        scopes = np.asarray(rows.field("scope"))
        embeddings = rows.field("embedding")
        cliques = np.full(len(rows), NO_CLIQUE)
        for scope in centroids.keys() & set(scopes):
            mask = scopes == scope
            is_similar = (
                _l2_normalize(embeddings.filter(mask)) @ centroids[scope].T
                >= half_angle_cosine
            )
            cliques[mask] = np.where(
                is_similar.any(axis=1), is_similar.argmax(axis=1) + 1, NO_CLIQUE
            )
        return [pa.array(cliques)]

    input_expr = "struct(scope, embedding)"
    return checkpoint(
        map_arrow_kernel(
            points, input_expr, lambda: assign_cliques, "clique bigint", points.columns
        )
    )


def _compute_hot_bucket_centroids(
    points: DataFrame, block_rows: int
) -> dict[str, np.ndarray]:
    """Return unit centroids of the first hash table's hot buckets by scope, largest bucket first."""
    members = points.select("scope", "embedding", *aliased_columns(key="first_key"))
    sort_cols = [F.desc("count"), "scope", "key"]
    hot_buckets = members.groupBy("scope", "key").count().where(f"count > {block_rows}")
    hot_buckets = checkpoint(hot_buckets.orderBy(*sort_cols).limit(MAX_CLIQUES))
    if hot_buckets.isEmpty():
        return {}
    scale_expr = "greatest(array_max(embedding), -array_min(embedding))"
    bucket_means = (
        members.join(F.broadcast(hot_buckets), ["scope", "key"])
        .withColumn("scale", F.expr(scale_expr))
        .selectExpr(
            *hot_buckets.columns, "scale", "posexplode(embedding) AS (axis, value)"
        )
        .groupBy(*hot_buckets.columns, "axis")
        .agg(*aliased_columns(mean="round(avg(value / scale), 6)"))
        .groupBy(*hot_buckets.columns)
        .agg(
            *aliased_columns(centre="sort_array(collect_list(struct(axis, mean))).mean")
        )
        .where("exists(centre, x -> x != 0)")
    )
    centroids_by_scope = {}
    for row in bucket_means.orderBy(*sort_cols).take(MAX_CLIQUES):
        centroids_by_scope.setdefault(row.scope, []).append(row.centre)
    return {
        scope: _l2_normalize(pa.array(centroids))
        for scope, centroids in centroids_by_scope.items()
    }


def _build_clique_links(points: DataFrame) -> DataFrame:
    """Return link counts and roots within cliques. At most ``MAX_CLIQUES`` rows are broadcast."""
    members = points.where(f"clique != {NO_CLIQUE}").select("scope", "clique", "vec_id")
    agg_cols = aliased_columns(links="count(*) - 1", root="min(vec_id)")
    cliques = members.groupBy("scope", "clique").agg(*agg_cols)
    return members.join(F.broadcast(cliques), ["scope", "clique"]).select(
        "vec_id", "links", "root"
    )


def _assign_tiles(points: DataFrame, routes: range, block_size_expr: str) -> DataFrame:
    """Replicate each vector per route and per block of its bucket that it must be compared with.

    A normal bucket has a single block, 0. A clique larger than a block gets its own *lane*, a group
    of blocks that are not compared with each other. The upper 32 bits of a block id hold its lane.
    """
    bucketed_points = (
        points.selectExpr("* EXCEPT (keys)", "posexplode(keys) AS (route, key)")
        .withColumn("route", F.col("route") + routes.start)
        .withColumn("bucket", F.xxhash64("scope", "route", "key"))
    )
    hot_buckets = (
        bucketed_points.groupBy("bucket", "clique")
        .agg(*aliased_columns(filled=f"count(*) / min({block_size_expr})"))
        .groupBy(
            "bucket", *aliased_columns(lane=f"IF(filled > 1, clique, {NO_CLIQUE})")
        )
        .agg(*aliased_columns(count="ceil(sum(filled))"))
        .groupBy("bucket")
        .agg(
            *aliased_columns(
                size="sum(count)",
                blocks="map_from_entries(collect_list((lane, count)))",
            )
        )
        .where("size > 1")
    )
    lane_expr = f"IF(map_contains_key(blocks, clique), clique, {NO_CLIQUE})"
    block_id_expr = (
        "coalesce(shiftleft(lane, 32) + pmod(xxhash64(vec_id), blocks[lane]), 0)"
    )
    partner_blocks_expr = f"""coalesce(flatten(transform(
        filter(map_keys(blocks), other -> other != lane OR other = {NO_CLIQUE}),
        other -> sequence(shiftleft(other, 32), shiftleft(other, 32) + blocks[other] - 1)
    )), array(0L))"""
    return (
        LookupTable(hot_buckets, "bucket")
        .attach(bucketed_points)
        .withColumn("lane", F.expr(lane_expr))
        .select(
            "*",
            *aliased_columns(
                block=block_id_expr, partner=f"explode({partner_blocks_expr})"
            ),
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .select(*TILE_KEY_COLUMNS, "block", "vec_id", "clique", "embedding")
    )


def _find_tile_links(
    tile: pa.RecordBatch, lsh: StableHashing, min_cosine: float, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the new link count and local root of each vector with links first seen in this tile."""
    ids, cliques, blocks = (
        tile[name].to_numpy() for name in ("vec_id", "clique", "block")
    )
    low_block, high_block, route = (
        tile[name][0].as_py() for name in ("low_block", "high_block", "route")
    )
    unit_vectors = _l2_normalize(tile["embedding"])
    tables = lsh.tables_of(route)

    def iter_similar_pairs(keys: np.ndarray) -> Iterator[Pairs]:
        for bucket in _iter_buckets(keys, cliques):
            if low_block == high_block:
                chunk_pairs = combinations_with_replacement(
                    _pieces(bucket, block_rows), 2
                )
            else:
                indices_by_block = (
                    bucket[blocks[bucket] == block] for block in (low_block, high_block)
                )
                chunk_pairs = product(
                    *(_pieces(indices, block_rows) for indices in indices_by_block)
                )
            for rows, columns in chunk_pairs:
                yield from _find_similar_pairs(
                    unit_vectors, cliques, rows, columns, min_cosine
                )

    link_counts = np.zeros(len(ids), np.int64)
    nodes = ids[:0]
    roots = ids[:0]
    for table, keys in zip(tables, lsh.keys(unit_vectors, tables).T.copy()):
        for pairs in _batch_pairs(iter_similar_pairs(keys)):
            left, right = _drop_seen_pairs(unit_vectors, *pairs, lsh, table)
            link_counts += np.bincount(np.r_[left, right], minlength=len(ids))
            nodes, roots = local_connected_components(
                np.r_[nodes, ids[left]], np.r_[roots, ids[right]]
            )
    if nodes.size:
        counts_by_id = link_counts[np.argsort(ids)]
        yield pa.record_batch(
            {"vec_id": nodes, "links": counts_by_id[counts_by_id > 0], "root": roots}
        )


def _iter_buckets(keys: np.ndarray, cliques: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices, sorted by clique, of each bucket with more than one row."""
    sorted_indices = np.lexsort((cliques, keys))
    boundaries = (
        np.flatnonzero(keys[sorted_indices[1:]] != keys[sorted_indices[:-1]]) + 1
    )
    for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
        if end - start > 1:
            yield sorted_indices[start:end]


def _pieces(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    cliques: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    min_cosine: float,
) -> Iterator[Pairs]:
    """Yield similar pairs within or between bucket chunks, excluding those counted by a clique."""
    boundary_cliques = {
        cliques[chunk[end]] for chunk in (rows, columns) for end in (0, -1)
    }
    if len(boundary_cliques) == 1 and NO_CLIQUE not in boundary_cliques:
        return
    is_same_chunk = rows is columns
    vectors = unit_vectors[rows]
    is_similar = (
        vectors @ (vectors if is_same_chunk else unit_vectors[columns]).T >= min_cosine
    )
    if is_same_chunk:
        np.fill_diagonal(is_similar, False)
    if is_similar.any():
        left, right = (
            chunk[indices]
            for chunk, indices in zip((rows, columns), is_similar.nonzero())
        )
        is_new = (left < right) | (not is_same_chunk)
        is_new &= (cliques[left] != cliques[right]) | (cliques[left] == NO_CLIQUE)
        yield left[is_new], right[is_new]


def _batch_pairs(pair_chunks: Iterable[Pairs]) -> Iterator[Pairs]:
    """Combine chunks of pairs into batches of about ``PAIRS_PER_BATCH``."""
    buffer, count = [], 0
    for pairs in pair_chunks:
        buffer.append(pairs)
        count += len(pairs[0])
        if count >= PAIRS_PER_BATCH:
            yield tuple(np.hstack(buffer))
            buffer, count = [], 0
    if buffer:
        yield tuple(np.hstack(buffer))


def _drop_seen_pairs(
    unit_vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lsh: StableHashing,
    table: int,
) -> Pairs:
    """Drop pairs that collide in an earlier table. Only vectors in remaining pairs are hashed."""
    key_by_row = np.zeros(len(unit_vectors), np.int64)
    for earlier_tables in _chunk_ranges(table, TABLES_PER_RECHECK):
        if not left.size:
            break
        paired_rows = np.flatnonzero(np.bincount(np.r_[left, right]))
        for keys in lsh.keys(unit_vectors[paired_rows], earlier_tables).T:
            key_by_row[paired_rows] = keys
            keys_differ = key_by_row[left] != key_by_row[right]
            left = left[keys_differ]
            right = right[keys_differ]
    return left, right
