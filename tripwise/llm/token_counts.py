"""Count tokens once per distinct text, remembering the counts in a cache table.

Tokenising is the dearest step per byte in preparing a corpus, and corpora repeat
texts within and between versions. A count is stored under the digest of the text's
content and the digest of the tokenizer file, so another tokenizer or a changed file
never meets old counts. A run joins its texts with the cache, encodes each distinct
text that is missing once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace, read
from tripwise.llm.words import pieces

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
CACHE_SCHEMA = "tokenizer string, content string, n_tokens long"


def _counter(name: str, model: bytes):
    """A function from texts to their token counts, as the file's library gives them."""
    if name.endswith(".model"):
        import sentencepiece

        pieces_of = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in pieces_of.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def stored_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The cache table at ``cache``; without rows if nothing is stored there yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """``docs`` without ``text`` but with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` names a ``tokenizers`` file (``.json``) or a ``sentencepiece``
    model (``.model``). No begin, end or other special tokens are added; strings in a
    text that spell special tokens count as the library treats them by default.

    Content is normalised only in that a null text is an empty one: tokenizers tell
    apart texts that differ in case, blanks or accents, and a count must be exact.
    Rows with equal texts share one encoding, and repeated rows stay repeated. When
    runs append the same text at the same time, both rows hold the same count, and
    reading takes one of them.
    """
    spark = docs.sparkSession
    name = os.path.basename(tokenizer_path)
    with open(tokenizer_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    shared_model = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or _counter(name, shared_model.value)
            for rows, _, _ in pieces(batch):
                counts = np.array(count(rows.column("text").to_pylist()), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("content"), pa.array(counts)], ["content", "n_tokens"])

    texts = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("content", F.sha2("text", 256))
    known = stored_counts(spark, cache).where(F.col("tokenizer") == version)
    missing = texts.select("content", "text").dropDuplicates(["content"]).join(known, "content", "left_anti")
    (missing.mapInArrow(encode, "content string, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache))
    known = stored_counts(spark, cache).where(F.col("tokenizer") == version).groupBy("content").agg(
        F.max("n_tokens").alias("n_tokens"))
    return (texts.withColumn("n_bytes", F.octet_length("text").cast("long")).drop("text")
            .join(known, "content").drop("content"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, tokens and whether they exceed the limit, of every document.

    The cache is a new one, so the result and its cost depend on the documents alone.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = count_tokens(read(spark, root, "documents").select("doc_id", "text"), path,
                           Workspace(spark, "tokens").path("counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
