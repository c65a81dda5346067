"""Mix sources to target weights by Pareto order sampling.

Every source is given a target number of words. Its documents are first taken
in as many certain whole copies as the target allows; what remains is a sample
of documents without replacement. Pareto order sampling draws it: each document
gets a random number ``u`` and the rank ``u / (1 - u)`` divided by its inclusion
odds, and documents are taken in rank order until the source's words are spent.
The sample's size in words is fixed, while documents with higher odds are likelier
to be in it. ``u`` is a hash of the document, so reruns agree. Only further copies of a
row also hash their place in the table.

No source passes through one task: the cut in the rank order is found by summing
words per slice of the ranks, then ranking only the slice in which the cut falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace, numbered, read

WORD = r"[^\x20\x09-\x0D]+"
#: The weights of the sources in code-point order, repeated as needed.
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: The rank order is cut into so many slices, and the slice that holds the cut into as many again.
SLICES = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. The sources share ``share`` times all
    words by weight; none gets more than ``most_copies`` times its own words, and
    what it cannot take goes to the others by weight. That is one common level of
    words per weight up to which every source is filled: the highest level that
    follows from assuming the first, the first two, ... sources to be full, in
    order of words per weight. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    filling = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    full_before = F.sum("_room").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_room")
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full_before) / weight_left
    return (totals
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
            .withColumn("_room", F.col("source_size") * most_copies)
            .withColumn("_fill", F.col("_room") / F.col("_weight"))
            .withColumn("_level", level)
            .select("source", "source_size",
                    F.least("_room", F.max("_level").over(everything) * F.col("_weight")).alias("target")))


def _slice_with_cut(rows: DataFrame, slices: int) -> DataFrame:
    """Of each source, the slice of its ranks in which its open words run out, and the words before it."""
    sums = rows.groupBy("_source", "_open", F.floor(F.col("_rank") * slices).alias("_slice")).agg(
        F.sum("size").alias("_words"), F.first("_before").alias("_base"))
    running = F.sum("_words").over(Window.partitionBy("_source").orderBy("_slice")) + F.col("_base")
    return (sums.withColumn("_upto", running)
            .where((F.col("_upto") - F.col("_words") < F.col("_open")) & (F.col("_upto") >= F.col("_open")))
            .select("_source", "_slice", (F.col("_upto") - F.col("_words")).alias("_before")))


def _within(rows: DataFrame, cut: DataFrame, slices: int) -> DataFrame:
    return (rows.drop("_before").withColumn("_slice", F.floor(F.col("_rank") * slices))
            .join(cut, ["_source", "_slice"]).drop("_slice"))


def mix_sources(docs: DataFrame, work: Workspace, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_copies: float = MOST_COPIES, preference: Column | None = None) -> DataFrame:
    """How often the mix takes each document: every column of ``docs`` with ``size, source_size,
    target, copies`` and ``taken`` (words, repeats counted) in a struct column ``mix``, which
    replaces a column of that name.

    ``docs`` is a stored table with ``doc_id, text, source``: it is scanned more than once,
    and rows are told apart by their place in it. ``preference`` (positive, 1 if
    unset) multiplies a document's inclusion odds within its source.

    A null or blank text has size 0 and is only in the certain copies; null sources
    form one source; repeated rows are drawn as rows of their own. The words taken
    of a source miss its target by at most half of the document at the cut.
    """
    prefer = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference, F.lit(1.0)), F.lit(1e-9))
    docs_placed = numbered(docs, "_row").withColumn("_hash", F.xxhash64("doc_id", "source", "text"))
    hashes = work.save(docs_placed.select("_row", "_hash"), "hashes")
    first = hashes.groupBy("_hash").agg(F.min("_row").alias("_row"))
    again = work.save(hashes.join(first, "_row", "left_anti").select("_row", F.col("_row").alias("_again")), "copies")
    # 52 random bits; never 0 or 1
    random = (F.shiftrightunsigned(F.xxhash64("_hash", "_again"), 12) + 0.5) / float(1 << 52)
    measured = docs_placed.join(again, "_row", "left").select(
        F.struct(*docs.columns).alias("_doc"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (random / (1 - random) / prefer).alias("_odds"))
    sizes = work.save(measured.select(F.col("_doc.source").alias("source"), "_source", "size", "_odds"), "sizes")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = rate - F.floor(rate)
    plan = work.save(source_targets(sizes, weights, share, most_copies).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target",
        F.floor(rate).alias("_whole"), (part * F.col("source_size")).alias("_open"),
        F.when(part > 0, (1 - part) / part).alias("_scale")), "targets")

    # ranks r are kept as r / (1 + r): the same order, between 0 and 1
    rank = F.col("_odds") * F.col("_scale") / (1 + F.col("_odds") * F.col("_scale"))
    drawn = (sizes.where("size > 0").join(plan.where("_open > 0"), "_source")
             .select("_source", "size", "_open", rank.alias("_rank"), F.lit(0).cast("long").alias("_before")))
    coarse = _within(drawn, _slice_with_cut(drawn, SLICES), SLICES)
    fine = _within(coarse, _slice_with_cut(coarse, SLICES * SLICES), SLICES * SLICES)
    middle = (F.sum("size").over(Window.partitionBy("_source").orderBy("_rank")) + F.col("_before")
              - F.col("size") / 2)
    below = F.floor(F.col("_rank") * SLICES * SLICES) / (SLICES * SLICES)
    cuts = work.save(fine.withColumn("_taken", middle <= F.col("_open")).groupBy("_source").agg(
        F.coalesce(F.max(F.when(F.col("_taken"), F.col("_rank"))), F.min(below)).alias("_cut")), "cuts")

    plan = work.save(plan.join(cuts, "_source", "left"), "plan")  # one row per source
    copies = F.col("_whole") + F.when((F.col("size") > 0) & (rank <= F.col("_cut")), 1).otherwise(0)
    return (measured.join(plan, "_source").withColumn("copies", copies)
            .select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c != "mix"], F.struct("size", "source_size", "target", "copies",
                                       (F.col("copies") * F.col("size")).alias("taken")).alias("mix")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Size, source total, target and words taken of every document in the mix."""
    docs = read(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, Workspace(spark, "mix"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")
