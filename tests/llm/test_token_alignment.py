"""Token alignment against a brute-force version, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tripwise.llm import token_alignment as module
from tripwise.llm.token_alignment import BYTE_LEVEL, PIECES, PairIndex, align_documents, aligned_documents, hash_slice
from tripwise.llm.storage import Workspace

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


def encode(text):
    """Ids and end bytes of whole texts' tokens; None where the bytes are not the text's."""
    a_model = tokenizers.Tokenizer.from_file(PATHS[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a = a_model.encode(" " + text, add_special_tokens=False)
    # characters whose code is a byte's when the byte prints, and the others in order from 256
    unprintable = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
    byte = {chr(256 + i): b for i, b in enumerate(unprintable)}
    a_bytes = [bytes(byte.get(c, ord(c) & 255) for c in token) for token in a.tokens]
    b = b_model.encode(text)
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(b, map(b_model.id_to_piece, b))]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return None
    return [list(zip(ids, np.cumsum([*map(len, parts)]).tolist())) for ids, parts in ((a.ids, a_bytes), (b, b_bytes))]


def brute_force(texts):
    groups = []
    for text in texts:
        tokens, found = encode(text or ""), []
        if tokens:
            start = 0
            for end in sorted({e for _, e in tokens[0]} & {e for _, e in tokens[1]}):
                found.append([[i for i, e in side if start < e <= end] for side in tokens])
                start = end
        groups.append(found)
    links = [[(i, j) for a, b in found for i in a for j in b] for found in groups]
    count = Counter(pair for row in links for pair in set(row))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    for found, row in zip(groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        yield (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(row),
               sum(count[p] == best[p[0]] for p in row), sum(count[p] for p in row),
               hashlib.sha256(text.encode()).hexdigest() if found else "")


def made_up_texts():
    rng = random.Random(4)
    words = ["the", "tokenisation", "Größe", "naïve", "日本語テキスト", "x=1;", "don't", "  two", "\n\n", "\t", "1234567", "<unk>",
             "<|endoftext|>", "</s>", "<0x41>", "🙂", "é", " ", "▁", "ﬁ", "!!!", "\x00", "."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return texts + [None, "", " ", "   ", " lead", "trail  ", "a\n b", "a \n  b", "a  b", "x" * 3000, "é" * 900,
                    "word " * 2000] + texts[:3] + [None]


@pytest.mark.parametrize("links, slice_pairs, block", [(1 << 18, 1 << 13, 256), (50, 64, 3)])
def test_equals_brute_force(spark, monkeypatch, links, slice_pairs, block):
    monkeypatch.setattr(module, "LINKS", links)
    monkeypatch.setattr(module, "BLOCK_SLICES", block)
    texts = made_up_texts() if links > 50 else made_up_texts()[:75]
    table = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, N_a int")
    found = align_documents(table.repartition(4), *PATHS, Workspace(spark, "test"))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    rows = sorted(map(tuple, found.collect()))
    for row, expected in zip(rows, brute_force(texts), strict=True):
        assert row[1:] == expected, texts[row[0]]


def test_pairs_do_not_depend_on_links_at_once(monkeypatch):
    texts = [text or "" for text in made_up_texts()]
    both = module.Tokenizers(*module.read_models(*PATHS))
    usual = both.align(texts)
    monkeypatch.setattr(module, "LINKS", 50)
    assert both.align(texts) == usual
    pairs, links, n_links = usual[0].to_pylist(), usual[1].to_pylist(), usual[5].to_pylist()
    assert [*map(sum, links)] == n_links and all(row == sorted(set(row)) for row in pairs)


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 31, 30_000))
    parts = [keys[module._slice_of(keys, 5) == i] for i in range(5)]
    for first, chosen in ((0, range(5)), (2, range(2, 4))):
        index = PairIndex(first, 5, *zip(*(hash_slice(parts[i]) for i in chosen)))
        own = np.concatenate([parts[i] for i in chosen])
        assert sorted(index.find(own)) == list(range(len(own)))
        strangers = np.setdiff1d(np.arange(1 << 31, (1 << 31) + 10_000), own)
        assert (index.find(strangers) == -1).all()
        assert (index.find(np.setdiff1d(keys, own)) == -1).all()


def test_empty_tables_and_tables_without_tokens(spark, tmp_path):
    table = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert align_documents(table.limit(0), *PATHS, Workspace(spark, "test")).count() == 0
    table.write.parquet(f"{tmp_path}/documents.parquet")
    report = aligned_documents(spark, str(tmp_path))
    assert sorted(map(tuple, report.collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]
    assert report.columns[-1] == "groups_sha256"


def test_tasks_get_small_batches(spark, capsys):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    def largest_batch():
        long_rows = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000))
        return long_rows.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]

    class Watched(Workspace):
        largest = []

        def save(self, table, name, **options):
            self.largest.append(largest_batch())
            return super().save(table, name, **options)

    usual = largest_batch()
    table = spark.createDataFrame([(1, "some words"), (2, "more words")], "doc_id long, text string")
    found = align_documents(table, *PATHS, Watched(spark, "test"))
    assert max(Watched.largest) < 5 << 20 < usual == largest_batch()
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out  # no work is left for a time when batches are large again
