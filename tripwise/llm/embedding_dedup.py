"""Near-duplicate embeddings by lattice hashing.

Several tables each project the unit vectors to eight random directions and decode
the result to the closest point of the E8 lattice, the densest packing in eight
dimensions, whose cells are rounder than a grid's. A vector enters its own cell and
the cells of the neighbouring lattice points next closest to it, so close vectors on
either side of a border still meet. Vectors that share a cell are compared by cosine
in double precision, and only links that join separate parts of a cell are kept.

Links exist only within connected components, so each vector's links are then
counted exactly inside its component. Equal vectors are one entry throughout. Large
cells and components are compared in square blocks spread over tasks. Tables that grow with the
vectors are joined by sorting: their files are so small for their rows that Spark would
take them for small tables and send them through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tripwise.llm.graph import connected_components, local_forest
from tripwise.llm.storage import Workspace, read
from tripwise.llm.words import mix

MIN_COSINE = 0.9
#: With these, a pair at cosine 0.9 meets with a chance of 97%, one at 0.95 of over 99.9%.
#: A larger scale makes smaller cells, for larger corpora; it then takes more tables.
TABLES = 8
PROBES = 3
SCALE = 0.8
#: Vectors per side of a block of comparisons.
BLOCK = 2048


@lru_cache
def _shortest() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: the steps to neighbouring points."""
    pairs = np.zeros((112, 8))
    for i, (a, b) in enumerate(combinations(range(8), 2)):
        for j, signs in enumerate(((1, 1), (1, -1), (-1, 1), (-1, -1))):
            pairs[4 * i + j, [a, b]] = signs
    halves = 0.5 - (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate((pairs, halves[(halves < 0).sum(axis=1) % 2 == 0]))


def _closest_even(x: np.ndarray) -> np.ndarray:
    """The closest points with whole coordinates of even sum."""
    point = np.rint(x)
    error = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    point[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return point


def closest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point closest to each row: whole or half coordinates of even sum."""
    whole, half = _closest_even(x), _closest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: range, probes: int, scale: float) -> np.ndarray:
    """The cells that each vector enters, as 64-bit hashes: one row per vector."""
    random = np.random.default_rng(unit.shape[1])
    primes = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    drawn = [(random.normal(scale=scale, size=(unit.shape[1], 8)), random.random(8)) for _ in range(tables.stop)]
    cells = []
    for table in tables:
        directions, shift = drawn[table]
        at = unit @ directions + shift
        home = closest_lattice_points(at)
        # to the squared distance, a step v adds v.v - 2 v.(at - home), and v.v is 2 for all of them
        steps = np.argsort(-((at - home) @ _shortest().T), axis=1, kind="stable")[:, :probes]
        entered = np.concatenate((home[:, None], home[:, None] + _shortest()[steps]), axis=1)
        doubled = np.rint(2 * entered).astype(np.int64).view(np.uint64)
        cells.append(mix((doubled * primes).sum(axis=2, dtype=np.uint64) + np.uint64(table << 32 | unit.shape[1])))
    return np.concatenate(cells, axis=1).view(np.int64)


def _unit_vectors(column: pa.Array) -> np.ndarray:
    """The rows of a column of equally long vectors, scaled to length one in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _with_cells(entries: DataFrame, tables: range, probes: int, scale: float) -> DataFrame:
    """``entries`` once for each cell that its vector enters."""
    schema = StructType([*entries.schema.fields, StructField("cells", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(width).tolist():
                rows = batch.filter(pa.array(width == size))
                cells = lattice_cells(_unit_vectors(rows.column("embedding")), tables, probes, scale)
                bounds = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], schema.names)

    return entries.mapInArrow(run, schema).withColumn("cell", F.explode("cells")).drop("cells")


def _compare(rows: DataFrame, key: str, schema: str,
             found: Callable[[dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray, bool], list[np.ndarray]]) -> DataFrame:
    """Compare all vectors (``node, copies, embedding``) that share ``key``, in blocks.

    ``found`` turns two blocks' columns and the matrix of their cosines into columns of
    ``schema``, and is told whether both are the same block. A group of several blocks is
    dealt out as all pairs of its blocks, each a unit of work of its own, so that a large
    group is spread over tasks. Tasks get their units sorted and hold one at a time.
    """
    # at most one row for every BLOCK vectors, so this can be sent to all tasks
    large = rows.groupBy(key).count().where(F.col("count") > BLOCK).select(
        key, F.ceil(F.col("count") / BLOCK).cast("int").alias("_blocks"))
    dealt = (rows.join(F.broadcast(large), key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64("node"), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(F.col(key).alias("_key"), F.least("_own", "_other").alias("_i"),
                     F.greatest("_own", "_other").alias("_j"), "_own", "node", "copies", "embedding"))
    names = StructType.fromDDL(schema).names

    def compared(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        i, j, own, node, copies = (table[c].to_numpy() for c in ("_i", "_j", "_own", "node", "copies"))
        vectors = table["embedding"].combine_chunks()
        width = vectors.value_lengths().to_numpy()
        unit = {w: _unit_vectors(vectors.filter(pa.array(width == w))) for w in np.unique(width).tolist()}
        place = np.zeros(len(width), dtype=np.int64)
        for w in unit:
            place[width == w] = np.arange(len(unit[w]))
        several = np.diff(bounds) > 1
        for a, b in zip(bounds[:-1][several].tolist(), bounds[1:][several].tolist()):
            same = i[a] == j[a]
            cut = b if same else a + int(np.searchsorted(own[a:b], j[a]))
            left, right = slice(a, cut), slice(a if same else cut, b)
            if a == cut or cut == b and not same:
                continue
            all_units = unit[int(width[a])]
            x = all_units[place[left]]
            cosine = x @ (x if same else all_units[place[right]]).T
            columns = found({"node": node[left], "copies": copies[left]},
                            {"node": node[right], "copies": copies[right]}, cosine, same)
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([*(table.to_batches() if table else []), batch])
            new = np.any([np.diff(table[c].to_numpy()) != 0 for c in ("_key", "_i", "_j")], axis=0)
            bounds = np.concatenate(([0], np.flatnonzero(new) + 1))
            if bounds[-1]:
                yield from compared(table.slice(0, bounds[-1]), bounds)
            table = table.slice(bounds[-1])  # the last unit may go on in the next batch
        if table is not None and len(table):
            yield from compared(table, np.array([0, len(table)]))

    units = dealt.repartition("_key", "_i", "_j").sortWithinPartitions("_key", "_i", "_j", "_own")
    return units.mapInArrow(run, schema)


def near_duplicate_vectors(vectors: DataFrame, work: Workspace, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                           probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Vectors link at a cosine of at least ``min_cosine``; ``n_links`` counts the other
    rows a row links with, ``component_id`` is the smallest ``vec_id`` reachable and
    ``kept`` marks the row that bears it. Vectors that are null, empty, zero or hold a
    null or non-finite component link with nothing and are kept. Vectors of different
    lengths never link. Repeated rows are rows of their own; null ids are never the
    smallest, and such rows are only kept where their component has no id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.select(
        "vec_id", "embedding", F.monotonically_increasing_id().alias("row"),
        F.when(usable, F.concat(F.hex(F.xxhash64("embedding")), F.hex(F.xxhash64(F.lit(1), "embedding")))).alias("key"))
    entries = work.save(keyed.where("key is not null").groupBy("key").agg(
        F.min("row").alias("node"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding")), "entries")

    def links(left: dict, right: dict, cosine: np.ndarray, same: bool) -> list[np.ndarray]:
        a, b = np.nonzero(cosine >= min_cosine)
        a, b = (a[a < b], b[a < b]) if same else (a, b)
        a, b = left["node"][a], right["node"][b]
        keep = local_forest(a, b)
        return [a[keep], b[keep]]

    # one table of cells at a time, as each sends every vector to several cells
    found = []
    for table in range(tables):
        cells = _with_cells(entries.select("node", "copies", "embedding"), range(table, table + 1), probes, scale)
        found.append(work.save(_compare(cells, "cell", "a long, b long", links), f"links-{table}", frees_shuffles=True))
    parts = work.save(connected_components(reduce(DataFrame.union, found), work), "parts")

    def counts(left: dict, right: dict, cosine: np.ndarray, same: bool) -> list[np.ndarray]:
        near = cosine >= min_cosine
        if same:
            np.fill_diagonal(near, False)
            return [left["node"], near @ left["copies"]]
        return [np.concatenate((left["node"], right["node"])),
                np.concatenate((near @ right["copies"], left["copies"] @ near))]

    members = entries.join(parts.hint("merge"), "node").select("node", "embedding", "copies", "component")
    linked = _compare(members, "component", "node long, linked long", counts).groupBy("node").agg(
        F.sum("linked").alias("linked"))
    placed = entries.drop("embedding").join(parts.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = work.save(placed.join(linked.hint("merge"), "node", "left").join(least.hint("merge"), "component").select(
        "key", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "classes")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return keyed.select("vec_id", "key").join(result.hint("merge"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read(spark, root, "embeddings").select("vec_id", "embedding"),
                                  Workspace(spark, "embeddings"))
