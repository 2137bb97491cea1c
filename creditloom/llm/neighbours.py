"""Approximate nearest neighbours by cosine, through a forest of random-projection trees.

The forest is grown on a bounded sample, and every row is put into one leaf of each tree. A query
takes leaves from a priority queue that the trees share, and the rows of those are ranked exactly.

The leaves of the first tree are grouped into regions. A row is shuffled to its one region, however
many trees there are, and a query to the regions that hold rows of its leaves. There they meet in
blocks of bounded size.

How many leaves a query needs depends on the data. So it is measured: a few queries are answered by
brute force, and all queries visit as many leaves as those needed to reach the wanted recall.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    dense_rank,
    exists,
    explode,
    explode_outer,
    forall,
    get,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.functions.draws import uniform
from creditloom.llm.forest import Forest
from creditloom.llm.reranking import (
    MATCH_SCHEMA,
    Vectors,
    best_matches,
    leaf_tiles,
    tiles,
)
from creditloom.runtime import checkpointed, parts_for

log = logging.getLogger(__name__)

MAX_REGIONS = 64
MIN_REGION_ROWS = 1024
MAX_NUMBERS_PER_BLOCK = 2**22

_MATCH_COLUMNS = from_arrow_schema(MATCH_SCHEMA)
_BLOCK_PAIR = ["region", "rows_block", "queries_block"]


@dataclass(frozen=True)
class ForestSearch:
    """The index and its search.

    The trees are grown on at most ``sample_size`` rows, which also bounds their size: a tree has
    about as many leaves as a leaf has rows, but at most one per 8 sampled rows. ``recall`` is
    calibrated on at most ``trial_queries``. A task meets about ``block_size`` rows and queries at
    once, or fewer if their vectors and leaves would exceed ``MAX_NUMBERS_PER_BLOCK``; the result
    does not depend on it.
    """

    trees: int = 8
    sample_size: int = 2**15
    recall: float = 0.96
    trial_queries: int = 256
    block_size: int = 2**15
    seed: int = 42


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: ForestSearch = ForestSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank`` from 1, the id and ``score``.

    The score is the cosine in double precision, and ties go to the smaller id. A query never finds
    the row with its own id, and gets fewer than ``k`` only if there are no more. Ids are integers.

    A row or query takes no part if its id is null, or if its vector is null, zero, has a null or
    non-finite component, or has another length than most rows' vectors. An id that is repeated
    counts once, with its smallest vector. Other columns are ignored, and empty tables give no rows.
    """
    columns = col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    rows = rows.select(*columns)
    queries = queries.select(*columns)
    length = _usable(rows).agg(mode(F.size("vector"), deterministic=True)).first()[0]
    # Of equal vectors, only those with the k + 1 smallest ids can ever be among the k nearest.
    copy = row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = _one_per_id(rows, length).withColumn("copy", copy)
    rows = checkpointed(rows.where(col("copy") <= k + 1).drop("copy"))
    queries = checkpointed(_one_per_id(queries, length))
    if queries.isEmpty():
        matches = queries.selectExpr("id AS query_id", "double(0) AS distance", "id")
    else:
        matches = _search(rows, queries, k, search)
    return _ranked(matches, k).select(
        "query_id",
        "rank",
        col("id").alias(id_col),
        (0 - col("distance")).alias("score"),
    )


def _usable(table: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return table.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _one_per_id(table: DataFrame, length: int | None) -> DataFrame:
    """The usable vectors of this length. They are shuffled only if some id is repeated."""
    fitting = _usable(table).where(F.size("vector") == lit(length))
    if table.groupBy("id").count().where("count > 1").isEmpty():
        return fitting
    return fitting.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample(table: DataFrame, size: int, seed: int) -> Vectors:
    """The rows with the lowest draws. Only those that stand a chance are sorted."""
    draw = uniform(col("id"), "sample", seed)
    drawn = (
        table.select("id")
        .where(draw < (2 * size + 100) / table.count())
        .sort(draw)
        .limit(size)
    )
    return Vectors.of(table.join(broadcast(drawn), "id").toArrow().sort_by("id"))


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return matches.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _search(
    rows: DataFrame, queries: DataFrame, k: int, search: ForestSearch
) -> DataFrame:
    sample = _sample(rows, search.sample_size, search.seed).units
    leaves = min(math.sqrt(rows.count()), len(sample) / 8)
    forest = Forest.grow(
        sample, search.trees, max(round(math.log2(leaves)), 0), search.seed
    )
    rows, census = _in_regions(
        _with_leaves(rows, forest.leaves), forest, search.block_size
    )
    row_counts = census.sum(axis=1)
    reaches = census > 0
    wanted = _leaves_needed(rows, queries, forest, k, search)

    def visited(query: np.ndarray) -> list[int]:
        """Visits go on until they are sure of k other rows; each tree may offer the same ones."""
        taken, offered = [], 0
        for leaf in forest.visits(query):
            if len(taken) >= wanted and offered > k * search.trees:
                break
            taken.append(leaf)
            offered += row_counts[leaf]
        return taken

    @arrow_udf("array<int>")
    def regions_of(visits: pa.Array) -> pa.Array:
        reached = (reaches[leaves.values.to_numpy()].any(axis=0) for leaves in visits)
        return pa.array(list(map(np.flatnonzero, reached)), pa.list_(pa.int32()))

    def block_size(leaves_each: int) -> int:
        fitting = math.ceil(MAX_NUMBERS_PER_BLOCK / (sample.shape[1] + leaves_each))
        return min(search.block_size, fitting)

    queries = _with_leaves(queries, lambda units: map(visited, units))
    queries = queries.withColumn("region", explode_outer(regions_of("leaves")))
    grid = checkpointed(
        _block_counts(rows, "rows", block_size(search.trees)).join(
            _block_counts(queries, "queries", block_size(wanted)), "region"
        )
    )
    return _rerank(rows, queries, grid, k)


def _with_leaves(table: DataFrame, find: Callable[[np.ndarray], Iterable]) -> DataFrame:
    @arrow_udf("array<int>")
    def leaves(batch: pa.Array) -> pa.Array:
        units = Vectors.of(pa.RecordBatch.from_struct_array(batch)).units
        return pa.array(list(find(units)), pa.list_(pa.int32()))

    return checkpointed(table.withColumn("leaves", leaves(struct("id", "vector"))))


def _in_regions(
    rows: DataFrame, forest: Forest, block_size: int
) -> tuple[DataFrame, np.ndarray]:
    """The rows with their ``region``, and their number by leaf and region."""
    trees, width = forest.offsets.shape
    parts = parts_for(rows.sparkSession, rows.count(), MIN_REGION_ROWS, block_size)
    regions = min(parts, width, MAX_REGIONS)
    rows = rows.withColumn("region", (get("leaves", 0) * regions / width).cast("int"))
    placed = rows.select(explode("leaves").alias("leaf"), "region")
    leaf, region, count = placed.groupBy("leaf", "region").count().toArrow().columns
    census = np.zeros((trees * width, regions), np.int64)
    census[leaf.to_numpy(), region.to_numpy()] = count.to_numpy()
    return rows, census


def _block_counts(table: DataFrame, side: str, block_size: int) -> DataFrame:
    return table.groupBy("region").agg(ceil(F.count("*") / block_size).alias(side))


def _rerank(rows: DataFrame, queries: DataFrame, grid: DataFrame, k: int) -> DataFrame:
    """The best matches of every pair of blocks; ``grid`` has each region's numbers of blocks."""

    def blocks(table: DataFrame, side: str, other: str) -> GroupedData:
        """One side cut into blocks, with a copy for each block of the other."""
        number = pmod(xxhash64("id"), side).alias(f"{side}_block")
        partners = explode(sequence(lit(0), col(other) - 1)).alias(f"{other}_block")
        sized = table.join(broadcast(grid), "region")
        return sized.select(*table.columns, number, partners).groupBy(_BLOCK_PAIR)

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return MATCH_SCHEMA.empty_table()
        shared = leaf_tiles(
            asked["leaves"].combine_chunks(), held["leaves"].combine_chunks()
        )
        return pa.table(best_matches(Vectors.of(asked), Vectors.of(held), shared, k))

    paired = blocks(queries, "queries", "rows").cogroup(blocks(rows, "rows", "queries"))
    return paired.applyInArrow(rank, _MATCH_COLUMNS)


def _leaves_needed(
    rows: DataFrame, queries: DataFrame, forest: Forest, k: int, search: ForestSearch
) -> int:
    """After how many leaves the trial queries have met the wanted share of their neighbours."""
    trial = _sample(queries, search.trial_queries, search.seed)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in map(Vectors.of, batches):
            everything = tiles(np.arange(len(trial.ids)), np.arange(len(held.ids)))
            yield best_matches(trial, held, everything, k)

    truth = _ranked(
        rows.select("id", "vector").mapInArrow(brute_force, _MATCH_COLUMNS), k
    )
    homes = (
        rows.join(broadcast(truth), "id")
        .groupBy("query_id")
        .agg(collect_list("leaves"))
    )
    units = dict(zip(trial.ids, trial.units))
    needed = []
    for query_id, neighbours in homes.collect():
        unmet = [set(leaves) for leaves in neighbours]
        for visits, leaf in enumerate(forest.visits(units[query_id]), 1):
            needed += [visits for leaves in unmet if leaf in leaves]
            if not (unmet := [leaves for leaves in unmet if leaf not in leaves]):
                break
    wanted = int(np.quantile(needed or [1], search.recall, method="inverted_cdf"))
    met = sum(visits <= wanted for visits in needed)
    log.info(
        "%d leaves hold %d of the trial queries' %d neighbours.",
        wanted,
        met,
        len(needed),
    )
    return wanted
