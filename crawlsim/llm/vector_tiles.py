"""A stated set of query vectors searched against a whole table, tile by tile.

Vectors are turned into whole numbers, so that scores are exact and ties are
real. Rows and queries are dealt into tiles and blocks of bounded size. Each
pair of a tile and a query block is one task, which builds its own index over
the tile and returns only the best rows per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crawlsim.session import ship_package

#: Components per tile: 128 MB as 64-bit numbers, whatever the vectors' length.
TILE_CELLS = 16_000_000
#: Tiles are not made smaller than this to have work for every core: an index over
#: few rows costs almost as much to search as one over many. Queries are split instead.
LEAST_TILE_ROWS = 16_384
QUERY_ROWS, LEAST_QUERY_ROWS = 4096, 64
#: Whole numbers of up to so many bits are exact as doubles, which multiply faster.
EXACT_BITS = 53


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Replaces every component x by ``floor(scale * x)``. Rows whose vector is
    null, empty, or holds a null, NaN or infinite component are left out."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.coalesce((F.size(vector) > 0) & finite, F.lit(False)))
            .withColumn(vector_col, F.transform(vector, lambda x: F.floor(x * scale))))


def one_per_id(queries: DataFrame) -> DataFrame:
    """The smallest row of every ``query_id``."""
    rest = [c for c in queries.columns if c != "query_id"]
    return queries.groupBy("query_id").agg(F.min(F.struct(*rest)).alias("row")).select("query_id", "row.*")


def tile_count(rows: DataFrame) -> int:
    """How many tiles bound the memory of a task and give every core some work."""
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("cells")).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-size["cells"] // TILE_CELLS), min(2 * cores, size["n"] // LEAST_TILE_ROWS))


def block_count(queries: DataFrame, tiles: int) -> int:
    """How many blocks bound the queries of a task and give every core some work."""
    n, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-n // QUERY_ROWS), min(-(-2 * cores // tiles), n // LEAST_QUERY_ROWS))


def search_tiles(queries: DataFrame, blocks: int, rows: DataFrame, tile: Column, tiles: int,
                 search: Callable[[pa.Table, pa.Table], pa.Table], schema: pa.Schema) -> DataFrame:
    """``search(queries, rows)`` for every tile and every one of ``blocks`` blocks
    of queries.

    Both tables have a ``vector``; only vectors of one length meet. ``tile``
    numbers the rows from 0 to ``tiles`` - 1; queries have a ``query_id``.
    """
    ship_package(rows.sparkSession)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["length", "tile", "block"]
    left = (queries.withColumn("length", F.size("vector")).withColumn("tile", each(tiles))
            .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")))
    right = (rows.withColumn("length", F.size("vector")).withColumn("tile", tile.cast("int"))
             .withColumn("block", each(blocks)))
    # New names for the columns of one side: both may come from one table.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])

    def found(some: pa.Table, theirs: pa.Table) -> pa.Table:
        return search(some, theirs) if some.num_rows and theirs.num_rows else schema.empty_table()

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(found, from_arrow_schema(schema))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """The vectors of a table, all of one length, as rows of 64-bit integers."""
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(column).chunks])
    return values.astype(np.int64).reshape(table.num_rows, -1)


def fast_and_exact(*factors: np.ndarray) -> list[np.ndarray]:
    """Both matrices as doubles if all their inner products are exact that way."""
    most = [int(np.abs(f).max(initial=0)) for f in factors]
    exact = factors[0].shape[-1] * max(1, most[0]) * max(1, most[1]) < 1 << EXACT_BITS
    return [f.astype(np.float64) for f in factors] if exact else list(factors)
