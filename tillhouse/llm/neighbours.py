"""Approximate nearest neighbour search by cosine similarity, with one robust-pruned graph per shard.

Vectors are hash-partitioned by id into bounded shards, so clusters and duplicate vectors do not
cause skew. Queries are replicated to every shard in bounded blocks. Beam search candidates are
rescored in double precision, and only each shard's top k are shuffled for the final merge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.graph_index import beam_search, build_graph, insertion_order
from tillhouse.llm.rows import quoted_col, project
from tillhouse.runtime.folders import literal, write_parquet
from tillhouse.runtime.workspace import materialize, new_folder

_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A persisted index. `nodes` has one row per distinct vector in each shard, with its `ids` and `edges`."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    shard_rows: int = 8192,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index with about `shard_rows` rows per shard, and write it to `path` or a working folder.

    Ids are integers. Rows are skipped if the id is null, or the vector is null, empty, all zeros
    or has a null or non-finite component. A separate graph is built for each vector dimension.
    Duplicate rows count once, empty input gives an empty index, and other columns are ignored.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard_nodes(shard, degree, beam_width, alpha)

    vector_type = valid_vectors.schema["vector"].dataType.simpleString()
    schema = f"shard int, length int, vector {vector_type}, node int, ids array<long>, edges array<int>"
    # Use one task per shard. Hash partitioning on shard id would give some tasks several shards and others none.
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartitionById(num_shards, "shard")
    nodes = sharded.groupBy("shard", "length").applyInArrow(build, schema)
    return VectorIndex(
        write_parquet(nodes, path or new_folder(vectors.sparkSession, "vector_index")),
        num_shards,
    )


def open_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load the index that `build_index` wrote to `path`, in this session or an earlier one."""
    nodes = spark.read.parquet(literal(path))
    return VectorIndex(nodes, 1 + (nodes.select(F.max("shard")).first()[0] or 0))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 96,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    A query never matches its own id and is compared only with vectors of the same dimension. If there
    are at most `k` of those, all are returned. Ties go to the smaller id, and an id with multiple
    vectors, on either side, uses its best score. Queries follow the same input rules as
    `build_index`, and empty input gives empty output.
    """
    valid_queries = materialize(
        _select_valid_vectors(queries, id_col, vector_col), "queries"
    )
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, max(beam_width, k + 1))

    cogroup_keys = ("shard", "block")
    node_groups = index.nodes.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).groupBy(*cogroup_keys)
    query_groups = (
        valid_queries.withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(index.shards))
        .groupBy(*cogroup_keys)
    )
    candidates = node_groups.cogroup(query_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = quoted_col(vector_col)
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_rows = df.where(quoted_col(id_col).isNotNull() & is_valid)
    return project(
        valid_rows,
        id=quoted_col(id_col).cast("long"),
        length=F.size(vector),
        vector=vector,
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _build_shard_nodes(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    unique_vectors, first_indices, inverse = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_index=True, return_inverse=True
    )
    members = np.unique(np.column_stack([inverse, shard["id"]]), axis=0)
    ids = pa.ListArray.from_arrays(
        members[:, 0].searchsorted(np.arange(len(unique_vectors) + 1)), members[:, 1]
    )
    points = _l2_normalize(_rescale(unique_vectors))
    order = insertion_order(points)
    edges = build_graph(points[order], degree, beam_width, alpha)
    return (
        shard.select(["shard", "length", "vector"])
        .take(first_indices[order])
        .append_column("node", pa.array(np.arange(len(order), dtype=np.int32)))
        .append_column("ids", ids.take(order))
        .append_column(
            "edges",
            pa.array(
                [np.unique(row[row < len(order)]) for row in edges],
                pa.list_(pa.int32()),
            ),
        )
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Return the shard's top `k` per query. An id's vectors share one shard or block, so id pairs are deduplicated here."""
    results = []
    for dim in np.intersect1d(shard["length"], query_block["length"]).tolist():
        graph, queries = (
            table.filter(pc.equal(table["length"], dim))
            for table in (shard, query_block)
        )
        results += _search_graph(graph.sort_by("node"), queries, k, beam_width)
    if not results:
        return _RESULT_SCHEMA.empty_table()
    return pa.Table.from_pandas(
        _top_k_per_query(pd.concat(results), k), _RESULT_SCHEMA, preserve_index=False
    )


def _search_graph(
    graph: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> Iterator[pd.DataFrame]:
    vectors = _rescale(_to_matrix(graph["vector"]))
    queries = _rescale(_to_matrix(query_block["vector"]))
    points = _l2_normalize(vectors)
    edges = _pad_edges(graph["edges"])
    query_ids = query_block["id"].to_numpy()
    # Ids that share a vector tie on score, so only the first `k` other than the query's own id are needed.
    members = (
        graph.select(["node", "ids"])
        .to_pandas()
        .explode("ids")
        .astype("int64")
        .groupby("node")
        .head(k + 1)
    )
    members = members.rename(columns={"ids": "vec_id"})
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        beams = beam_search(
            points,
            edges,
            _l2_normalize(queries[start : start + _QUERY_BATCH_SIZE]),
            beam_width,
        )
        query_indices = start + (beams < len(points)).nonzero()[0]
        nodes = beams[beams < len(points)]
        scored = {
            "query_id": query_ids[query_indices],
            "node": nodes,
            "score": _cosine_similarity(queries[query_indices], vectors[nodes]),
        }
        yield _top_k_per_query(pd.DataFrame(scored).merge(members), k)


def _top_k_per_query(candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = candidates[candidates.query_id != candidates.vec_id].sort_values(
        ["score", "vec_id"], ascending=[False, True]
    )
    return ordered.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _pad_edges(edges: pa.ChunkedArray) -> np.ndarray:
    adjacency_lists = edges.combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    padded = np.full(
        (len(adjacency_lists), degrees.max()), len(adjacency_lists), np.int32
    )
    padded[np.arange(degrees.max()) < degrees[:, None]] = adjacency_lists.flatten()
    return padded


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
