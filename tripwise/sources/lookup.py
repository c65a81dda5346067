"""The zone lookup: location id to borough and zone name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.schema import ZONE_LOOKUP_SCHEMA


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published CSV form of the lookup by header names.

    No schema inference and no trimming: text keeps its case and spaces, empty
    fields read as null, and ``LocationID`` is typed as int. Columns outside the
    four known ones are ignored; a known column missing from the file reads as null.
    """
    raw = (spark.read.option("header", True)
           .option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", True)
           .option("escape", '"')
           .option("mode", "FAILFAST")
           .csv(path))
    present = set(raw.columns)
    return raw.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ZONE_LOOKUP_SCHEMA.fields
    ])

