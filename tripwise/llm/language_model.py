"""Score texts with a Katz backoff language model.

All words and all pairs of neighbouring words of the training texts are counted. A pair's
chance is its Good-Turing discounted share of what follows the first word. What the
discounts free goes to the words never seen after that word, in proportion to their
chances alone; a weight per first word makes each distribution sum to exactly one.

Every word stands for itself, however rare. Words that never occur in training share one
chance, that of a word not counted yet.

Texts are stored in blocks of about a million tokens. A block asks for the count of each
of its distinct pairs once, in arrays sent to the part of the pairs that counts them, and
gets an array of totals back. So a pair crosses the network once per block and not once per
text, its total takes about a byte, and nothing is broadcast. Sums over all pairs of a word
are put together from the blocks, each of which adds its share of a pair's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tripwise.llm.storage import Workspace, read
from tripwise.llm.words import BLANK_SEPARATED, Texts, mix, pieces

#: Tokens of a block; one longer text is a block of its own.
BLOCK_TOKENS = 1 << 20
#: Tokens of all texts for each part of the pairs.
PART_TOKENS = 1 << 21
#: Blocks in a file: a scan decodes a file's rows together.
BLOCKS_PER_FILE = 16
#: Blocks meet the figures of their words in so many turns, each of which frees its shuffle files before the next.
TURNS = 4
#: Counts above this are not discounted.
TRUSTED_COUNT = 5
#: Added to each word's count, as in additive smoothing.
ADDED = 0.1
#: Words are negative hashes. The end of a text is 0, so it comes last among a block's words.
END = 0
_WORD = np.int64(-1 << 63)
#: The golden ratio, as a 64-bit fraction.
_FACTOR = np.int64(0x9E3779B97F4A7C15 - (1 << 64))


def _tokens(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, lower-cased, with an end after each text; each text's number of tokens."""
    texts = Texts(buffer, offsets, BLANK_SEPARATED, lower=True)
    return np.insert(texts.hashes().view(np.int64) | _WORD, texts.first[1:], END), texts.counts + 1


def _row(values: pa.Array) -> pa.Array:
    """``values`` as the only row of an array column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _in_blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """``texts`` (``_doc, _learns, text``) in blocks: distinct ``_words`` with how often each is learnt
    from, and ``_tokens`` as places among them."""
    arrays = StructType.fromDDL("_learns array<boolean>, _lengths array<int>, _words array<long>, _learnt array<int>, "
                                "_tokens array<int>")
    schema = StructType([StructField("_docs", ArrayType(texts.schema["_doc"].dataType)), *arrays])

    def block(held: list[tuple]) -> pa.RecordBatch:
        docs, learns, lengths, tokens = zip(*held)
        learns, lengths = np.concatenate(learns), np.concatenate(lengths)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        learnt = np.bincount(places, np.repeat(learns, lengths), len(words)).astype(np.int32)
        columns = [learns, lengths.astype(np.int32), words, learnt, places.astype(np.int32)]
        return pa.RecordBatch.from_arrays([_row(pa.concat_arrays(docs)), *(_row(pa.array(x)) for x in columns)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, buffer, offsets in pieces(batch):
                tokens, lengths = _tokens(buffer, offsets)
                held.append((rows.column("_doc"), rows.column("_learns").to_numpy(zero_copy_only=False), lengths, tokens))
                size += len(tokens)
                if size >= block_tokens:
                    yield block(held)
                    held, size = [], 0
        if held:
            yield block(held)

    return texts.mapInArrow(run, schema).withColumn("_block", F.monotonically_increasing_id())


class _Block:
    """A stored block's arrays and its distinct pairs of neighbouring words.

    ``previous`` is the word before each of ``tokens``, both places in ``words``. ``codes`` has a hash of each pair,
    ordered by the ``part`` that counts it, and ``n`` how often the block's training texts have it. ``pair`` is the
    pair that each token ends.
    """

    def __init__(self, arrays: dict[str, pa.Array], parts: int):
        self.words, self.tokens, self.lengths, learns = (
            arrays[name].to_numpy(zero_copy_only=False) for name in ("_words", "_tokens", "_lengths", "_learns"))
        self.previous = np.concatenate(([len(self.words) - 1], self.tokens[:-1])).astype(np.int64)  # texts follow an end
        places, pair = np.unique(self.previous * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.after = np.divmod(places, len(self.words))
        codes = mix((self.words[self.before] * _FACTOR + self.words[self.after]).view(np.uint64))
        part = (codes % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.before, self.after, self.part, self.pair = self.before[order], self.after[order], part[order], place[pair]
        self.codes = codes[order].view(np.int64)
        self.n = np.bincount(self.pair, np.repeat(learns, self.lengths), len(order)).astype(np.int32)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _pair_totals(blocks: DataFrame, parts: int) -> DataFrame:
    """How often all training texts have each pair of a block: ``_totals`` by ``_block`` and ``_part``.

    A row without a block has ``_totals`` of 1 to ``TRUSTED_COUNT + 1``: how many pairs of a part occur so often.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                b = _Block({name: batch.column(name)[i].values for name in batch.schema.names if name != "_block"}, parts)
                rows = _starts(b.part)
                listed = lambda values: pa.ListArray.from_arrays(pa.array(np.append(rows, len(b.part)).astype(np.int32)), pa.array(values))
                block = np.full(len(rows), batch.column("_block")[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(b.part[rows]), pa.array(block), listed(b.codes), listed(b.n)],
                                                 ["_part", "_block", "_codes", "_n"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        codes, n = (np.concatenate([x.flatten().to_numpy() for x in rows[name].chunks]) for name in ("_codes", "_n"))
        order = np.argsort(codes)
        first = _starts(codes[order])
        sums = np.add.reduceat(n[order].astype(np.int64), first)
        totals = np.empty_like(codes)
        totals[order] = np.repeat(sums, np.diff(np.append(first, len(codes))))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(rows["_codes"]).to_numpy()))).astype(np.int32)
        names = ["_block", "_part", "_totals"]
        yield pa.RecordBatch.from_arrays([rows["_block"].combine_chunks(), rows["_part"].combine_chunks(),
                                          pa.ListArray.from_arrays(pa.array(ends), pa.array(totals))], names)
        times = np.bincount(np.minimum(sums, TRUSTED_COUNT + 2), minlength=TRUSTED_COUNT + 3)[1:-1]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), _row(pa.array(times))], names)

    asked = blocks.select("_block", "_words", "_tokens", "_lengths", "_learns").mapInArrow(
        ask, "_part int, _block long, _codes array<long>, _n array<int>")
    return asked.repartitionById(parts, "_part").mapInArrow(answer, "_block long, _part int, _totals array<long>")


def discounts(seen: dict[int, int], trusted: int = TRUSTED_COUNT) -> list[float]:
    """Good-Turing: what share of a count of 1, 2, ... ``trusted`` to keep, where ``seen[r]`` pairs occur ``r`` times.

    Where there are too few pairs for a sound estimate, a count keeps its own less a half.
    """
    number = [seen.get(r, 0) for r in range(trusted + 2)]
    common = (trusted + 1) * number[trusted + 1] / number[1] if number[1] else 1.0
    kept = []
    for r in range(1, trusted + 1):
        estimate = (r + 1) * number[r + 1] / number[r] / r if number[r] else 0.0
        share = (estimate - common) / (1 - common) if common < 1 else 0.0
        kept.append(share if 0 < share < 1 else (r - 0.5) / r)
    return kept


def backoff_weights(follows: DataFrame, unseen: float) -> DataFrame:
    """For each ``word`` that something follows, its backoff ``weight`` and the ``scale`` that turns the discounted
    counts of its pairs into chances.

    ``follows`` has the ``word``, its count ``n``, the discounted counts of its pairs (``mass``) and the chances alone
    of what was seen to follow it (``seen``). Half a count is set aside for what was never seen, so that some chance is
    left even where no count is discounted. ``unseen`` is the chance of a word that never occurs, which nothing is
    followed by.
    """
    total = F.col("n") + 0.5
    return follows.select("word", ((1 - F.col("mass") / total) / F.greatest(1 - F.col("seen"), F.lit(unseen))).alias("weight"),
                          (1 / total).alias("scale"))


def _with_facts(blocks: DataFrame, facts: DataFrame, totals: DataFrame, parts: int, work, schema: StructType | str) -> DataFrame:
    """``work`` on each block, with the columns of ``facts`` for its words and the totals of its pairs."""

    def run(block: pa.Table, facts: pa.Table) -> pa.Table:
        answered = pc.is_valid(block["_part"])
        answers, block = block.filter(answered), block.filter(pc.invert(answered)).drop_columns(["_part", "_totals"])
        lists = answers["_totals"].take(pa.array(np.argsort(answers["_part"].to_numpy())))
        totals = np.concatenate([x.flatten().to_numpy() for x in lists.chunks])
        order = np.argsort(facts["word"].to_numpy())
        arrays = {name: block[name][0].values for name in block.schema.names if name != "_block"}
        return work(_Block(arrays, parts), totals, lambda name: facts[name].to_numpy()[order], arrays.get("_docs"))

    both = blocks.drop("_learnt").unionByName(totals.where("_block is not null"), allowMissingColumns=True)
    return both.groupBy("_block").cogroup(facts.groupBy("_of")).applyInArrow(run, schema)


def score_texts(docs: DataFrame, trains: DataFrame | Column, work: Workspace, block_tokens: int = BLOCK_TOKENS,
                part_tokens: int = PART_TOKENS) -> DataFrame:
    """Scores of ``docs`` (``text`` and other columns) under a model of the texts in ``trains``: a table, or a condition
    that says which of ``docs`` to learn from.

    Returns the other columns with ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 of the words' chances alone, with additive smoothing)
    and ``score`` (log10 of the model's chance of the text); these replace columns of their names.
    Words are runs of anything but blanks, lower-cased (A-Z); the end of a text is a token. Null
    texts count as empty. Without training texts every token is unknown and equally likely.
    Repeated rows are scored each. The sizes of blocks and parts do not change the scores.
    """
    added = ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    doc = F.struct(F.lit(True).alias("_scored"), *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    learns = F.coalesce(trains, F.lit(False)) if isinstance(trains, Column) else F.lit(False)
    texts = docs.select(doc.alias("_doc"), learns.alias("_learns"), "text")
    if isinstance(trains, DataFrame):
        texts = texts.unionByName(trains.select(
            F.lit(None).cast(texts.schema["_doc"].dataType).alias("_doc"), F.lit(True).alias("_learns"), "text"))
    save = lambda table, name, **options: work.save(table, name, frees_shuffles=True, **options)
    blocks = save(_in_blocks(texts, block_tokens), "blocks", rows_per_file=BLOCKS_PER_FILE)
    parts = int(blocks.agg(F.sum(F.size("_tokens").cast("long"))).first()[0] or 0) // part_tokens + 1
    totals = save(_pair_totals(blocks, parts), "pairs")
    times = totals.where("_block is null").select(F.posexplode("_totals")).groupBy("pos").agg(F.sum("col")).collect()
    kept = discounts({r + 1: pairs for r, pairs in times})
    share = np.array([0.0, *kept, 1.0])

    counts = save(blocks.select(F.explode(F.arrays_zip("_words", "_learnt")).alias("w"))
                  .groupBy(F.col("w._words").alias("word")).agg(F.sum("w._learnt").alias("n")), "words")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    everything = total + ADDED * (distinct + 1)
    asked = blocks.select(F.col("_block").alias("_of"), F.explode("_words").alias("word"))
    facts = save(asked.join(counts, "word"), "facts")

    def in_turns(name: str, blocks: DataFrame, facts: DataFrame, work, schema: StructType | str) -> DataFrame:
        now = lambda table, block, turn: table.where(F.pmod(F.xxhash64(block), F.lit(TURNS)) == turn)
        done = [save(_with_facts(now(blocks, "_block", i), now(facts, "_of", i), now(totals, "_block", i), parts, work, schema),
                     f"{name}-{i}") for i in range(TURNS)]
        return reduce(DataFrame.unionByName, done)

    def followed(b: _Block, totals: np.ndarray, fact, _docs) -> pa.Table:
        # all blocks' shares of a pair add up to one
        part = b.n / np.maximum(totals, 1)
        seen = part * ((fact("n") + ADDED) / everything)[b.after]
        sums = lambda values: np.bincount(b.before, values, len(b.words))
        known = sums(b.n) > 0
        return pa.table({"word": b.words[known], "mass": sums(b.n * share[np.minimum(totals, len(share) - 1)])[known],
                         "seen": sums(seen)[known]})

    follows = in_turns("sums", blocks.drop("_docs"), facts, followed, "word long, mass double, seen double")
    follows = save(follows.groupBy("word").agg(F.sum("mass").alias("mass"), F.sum("seen").alias("seen")), "follows")
    weights = save(counts.join(backoff_weights(follows.join(counts, "word"), ADDED / everything), "word", "left")
                   .fillna(1.0, ["weight", "scale"]), "weights")
    facts = save(facts.drop("n").join(weights, "word"), "weighted")
    for name in ("words", "facts", "follows", *(f"sums-{i}" for i in range(TURNS))):
        work.drop(name)

    def scored(b: _Block, totals: np.ndarray, fact, docs: pa.Array) -> pa.Table:
        n, known = totals[b.pair], fact("n") > 0
        alone = (np.log10(fact("n") + ADDED) - np.log10(everything))[b.tokens]
        backing_off = np.log10(fact("weight"))[b.previous] + alone
        seen = np.log10(np.where(n > 0, n * share[np.minimum(n, len(share) - 1)], 1.0)) + np.log10(fact("scale"))[b.previous]
        first = np.cumsum(b.lengths) - b.lengths
        sums = lambda values: np.add.reduceat(values, first)
        return pa.Table.from_arrays([docs, *map(pa.array, (
            b.lengths.astype(np.int64), sums(known[b.tokens].astype(np.int64)), np.full(len(first), total), sums(alone),
            sums(np.where(n > 0, seen, backing_off))))], schema.names)

    schema = StructType([StructField("_doc", blocks.schema["_docs"].dataType.elementType), *StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    scores = in_turns("scores", blocks, facts, scored, schema)
    for name in ("blocks", "pairs", "weights", "weighted"):
        work.drop(name)
    return scores.where("_doc._scored").select("_doc.*", *added[1:]).drop("_scored")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under a model of nine tenths of them; the others are held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    docs = docs.withColumn("held_out", checksum % 10 == 0)
    return score_texts(docs, ~F.col("held_out"), Workspace(spark, "scores"))
