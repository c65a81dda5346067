"""From raw documents to a training mix.

The stages run in order. Each works on all documents that the one before it kept, and
its result is stored before the next one starts, so a run that loses executors repeats
no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.decontamination import without_contaminated
from tripwise.llm.line_dedup import remove_repeated_lines
from tripwise.llm.quality_classifier import score_quality
from tripwise.llm.simhash_dedup import one_per_group
from tripwise.llm.source_mixing import mix_sources
from tripwise.llm.storage import Workspace, read


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, read(spark, root, "labels")).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without later copies of repeated runs of lines."""
    return (remove_repeated_lines(docs, Workspace(spark, "lines"))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs, Workspace(spark, "simhash"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not repeat benchmark items."""
    return without_contaminated(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, as often as it takes them; ``copy`` counts from 1."""
    mixed = mix_sources(docs, Workspace(spark, "mix")).where("mix.copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix.copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the documents under ``root``."""
    work = Workspace(spark, "corpus")
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, root), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
