"""Reading the landed input tables of a run from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripwise.schema import (FARE_RATES_SCHEMA, GREEN_SCHEMA, INDEX_PAGES_SCHEMA, LANDED_FILES_SCHEMA,
                             WEATHER_RESPONSES_SCHEMA, YELLOW_SCHEMA, ZONE_LOOKUP_SCHEMA)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Inputs:
    """Lazy handles on the raw inputs of one run.

    A table is opened (its files listed) on first use only, with its declared
    schema, so a job pays only for the tables it reads and no footer is read to
    infer a schema. Feeds declare location ids as long, so ids stored as int32
    or int64 come back as long either way.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._open: dict[str, DataFrame] = {}

    def _table(self, name: str, schema) -> DataFrame:
        """``<root>/<name>.parquet`` (a file or folder), else a folder ``<root>/<name>``."""
        if name not in self._open:
            reader = self._spark.read.schema(schema)
            try:
                self._open[name] = reader.parquet(table_path(self._root, name))
            except AnalysisException as e:
                if e.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._open[name] = reader.parquet(f"{self._root.rstrip('/')}/{name}")
        return self._open[name]

    @property
    def yellow(self) -> DataFrame:
        return self._table("yellow_feed", YELLOW_SCHEMA)

    @property
    def green(self) -> DataFrame:
        return self._table("green_feed", GREEN_SCHEMA)

    @property
    def zone_lookup(self) -> DataFrame:
        return self._table("zone_lookup", ZONE_LOOKUP_SCHEMA)

    @property
    def fare_rates(self) -> DataFrame:
        return self._table("fare_rates", FARE_RATES_SCHEMA)

    @property
    def weather_payloads(self) -> DataFrame:
        return self._table("weather_payloads", WEATHER_RESPONSES_SCHEMA)

    @property
    def index_pages(self) -> DataFrame:
        return self._table("index_pages", INDEX_PAGES_SCHEMA)

    @property
    def landed_files(self) -> DataFrame:
        return self._table("landed_files", LANDED_FILES_SCHEMA)


def load_inputs(spark: SparkSession, root: str) -> Inputs:
    """Handles on every input table under ``root``; nothing is listed or read until used."""
    return Inputs(spark, root)
