"""Operators on texts against brute-force versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripwise.llm.decontamination import WORD_BYTES, benchmark_hits, without_contaminated
from tripwise.llm.language_model import backoff_weights, discounts, document_scores, score_texts
from tripwise.llm.line_dedup import remove_repeated_lines
from tripwise.llm.quality_classifier import _text_features, fit_quality_model, score_quality
from tripwise.llm.simhash_dedup import near_duplicates, one_per_group
from tripwise.llm.source_mixing import mix_sources
from tripwise.llm.storage import Workspace
from tripwise.llm.substring_dedup import remove_repeats
from tripwise.llm.token_counts import count_tokens, stored_counts
from tripwise.llm.words import Texts

SCHEMA = "doc_id long, text string, lang string, source string, seed string, mix string"


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(pattern, text)


def made_up_rows():
    """Copies, near copies, shared passages, repeated and null ids, null, blank, short and long texts."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "été", "straße", "a.b", "Ünter", "x"] + [f"w{i}" for i in range(60)]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, texts = line(30), []
    for i in range(12):
        texts.append("\n".join(line(rng.randint(1, 25)) for _ in range(rng.randint(1, 6))))
    texts += [texts[0], texts[1] + " more", texts[2].replace("the", "a", 1), passage, "start " + passage + " end",
              "x\n\n" + passage + "\n" + texts[3], "same " * 300, None, "", " \n\t ", "One", line(4000), line(4000) + passage]
    ids = [*range(40, 40 + len(texts) - 3), 40, None, None]
    rng.shuffle(ids)
    rows = [(i, t, "en" if k % 3 else None, ["a", "b", None][k % 3], "seed", "mix") for k, (i, t) in enumerate(zip(ids, texts))]
    return rows + rows[:2]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(made_up_rows(), SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def work(spark):
    return Workspace(spark, "test")


def in_order(rows):
    """Rows in corpus order: by id, null ids last, then by place in the table."""
    return sorted(enumerate(rows.collect()), key=lambda x: (x[1].doc_id is None, x[1].doc_id or 0, x[0]))


def as_text(rows):
    return sorted(str(tuple(r)) for r in rows)


def test_repeated_words_are_removed_as_by_comparing_all_windows(rows, work):
    seen, expected = set(), []
    for _, r in in_order(rows):
        w = words(r.text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            if tuple(w[i : i + 20]) in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(tuple(w[i : i + 20]))
        expected.append((r.doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    found = remove_repeats(rows, work).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert as_text(found) == as_text(expected)
    assert sum(r.n_removed for r in found) > 300


def test_repeated_lines_are_deleted_as_by_comparing_all_runs(rows, work):
    seen, expected = set(), []
    for _, r in in_order(rows):
        raw = (r.text or "").split("\n")
        full = [i for i, line in enumerate(raw) if words(line)]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(raw[i] for i in full[a : b + 1])
                if sum(len(words(x)) for x in run) >= 20:
                    if run in seen:
                        gone.update(full[a : b + 1])
                    seen.add(run)
        expected.append((r.doc_id, None if r.text is None else "\n".join(x for i, x in enumerate(raw) if i not in gone),
                         len(full), len(gone)))
    found = remove_repeated_lines(rows, work)
    assert set(rows.columns) < set(found.columns)
    assert as_text(found.select("doc_id", "text", "n_lines", "n_deleted").collect()) == as_text(expected)
    assert sum(x[3] for x in expected) > 5


def fingerprint(text):
    w = words(text, lower=True)
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_those_of_all_pairs(rows, work):
    docs = rows.collect()
    prints = np.array([fingerprint(r.text) for r in docs], dtype=np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    group = np.arange(len(docs))
    while (group != (new := np.array([group[n].min() for n in near]))).any():
        group = new
    least = {g: min((d.doc_id for d, h in zip(docs, group) if h == g and d.doc_id is not None), default=None) for g in group}
    found = near_duplicates(rows.select("doc_id", "text"), work).select("doc_id", "fingerprint", "component_id").collect()
    assert as_text(found) == as_text(
        [(d.doc_id, int(p.astype(np.int64)), least[g]) for d, p, g in zip(docs, prints, group)])
    assert one_per_group(rows, Workspace(rows.sparkSession, "test")).count() == len(set(group.tolist()))


def test_benchmark_windows_are_those_of_a_plain_search(spark, rows, work):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = {r.doc_id: r.text for r in rows.where("text is not null").collect()}
    some = [t for t in texts.values() if len(words(t)) > 30]
    items = [(1, " ".join(some[0].split()[2:20])), (2, " ".join(some[1].split()[:13])), (3, "w1 W2"), (4, None), (5, "..."),
             (2, "w5"), (None, "w7 w8"), (6, " ".join(some[0].split()[2:20]))]
    windows = {}
    for item, text in items:
        w = words(text, pattern, lower=True)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    expected = []
    for r in rows.collect():
        w, hit, ids = words(r.text, pattern, lower=True), set(), set()
        for i in range(len(w)):
            for size in {len(k) for k in windows}:
                if found := windows.get(tuple(w[i : i + size])) if i + size <= len(w) else None:
                    hit.update(range(i, i + size))
                    ids |= found
        expected.append((r.doc_id, len(w), len(hit), sorted(ids - {None}), bool(hit) and 20 * len(hit) >= len(w)))
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 15):
        found = benchmark_hits(rows.select("doc_id", "text"), table, block_words=block_words).drop("rest").collect()
        assert as_text(found) == as_text(expected)
    assert without_contaminated(rows, table).count() == sum(not x[-1] for x in expected)
    assert benchmark_hits(rows, table.limit(0)).where("n_hit > 0").count() == 0


def test_tokens_are_counted_once_per_text(rows, tmp_path):
    import tokenizers

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")
    encode = tokenizers.Tokenizer.from_file(path).encode
    expected = [(r.doc_id, len((r.text or "").encode()), len(encode(r.text or "", add_special_tokens=False).ids))
                for r in rows.collect()]
    for _ in range(2):  # the second run finds all counts in the cache
        assert as_text(count_tokens(rows.select("doc_id", "text"), path, cache).collect()) == as_text(expected)
        assert stored_counts(rows.sparkSession, cache).count() == len({r.text or "" for r in rows.collect()})


def test_mix_meets_its_targets(spark, work, tmp_path):
    sources = {"a": 400, "b": 300, "c": 900, None: 50}
    made = [(i, "w " * (1 + (i * 7) % 30), s) for s, n in sources.items() for i in range(n)] + [(1, None, "a"), (2, " ", "d")]
    spark.createDataFrame(made, "doc_id long, text string, source string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    mixed = mix_sources(docs, work).select("doc_id", "source", "mix.*")
    sizes = {s: sum(len(t.split()) for _, t, x in made if x == s and t) for s in ["a", "b", "c", "d", None]}
    weights = dict(zip(sizes, (5, 2, 1, 5, 2)))
    targets, open_words = {}, 1.5 * sum(sizes.values())
    while True:  # fill up the sources that their share would overflow, and share anew
        left = {s: w for s, w in weights.items() if s not in targets}
        over = [s for s, w in left.items() if open_words * w / sum(left.values()) >= 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2 * sizes[s]
        open_words = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {s: open_words * w / sum(left.values()) for s, w in left.items()}
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert r.target == pytest.approx(targets[r.source])
        assert abs(r.taken - r.target) <= 15
    assert mixed.where("taken > 2 * size").count() == 0
    again = mix_sources(docs, Workspace(spark, "test")).select("doc_id", "source", "mix.*")
    assert as_text(mixed.collect()) == as_text(again.collect())


def test_backoff_chances_sum_to_one(spark):
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.7, (30, 30))
    counts[3], counts[4], counts[5] = 0, 9, 1  # followed by nothing, and by everything
    counts = np.hstack([counts, np.zeros((30, 1), dtype=int)])  # the last entry never occurs
    chance = (counts.sum(axis=0) + 0.1) / (counts.sum() + 3.1)
    kept = discounts(Counter(counts.ravel().tolist()))
    assert all(0 < x < 1 for x in kept)
    discounted = counts * np.array([0, *kept, 1])[np.minimum(counts, 6)]
    follows = spark.createDataFrame([(i, int(n.sum()), float(discounted[i].sum()), float(chance[n > 0].sum()))
                                     for i, n in enumerate(counts) if n.any()], "word long, n long, mass double, seen double")
    found = np.tile(chance, (30, 1))
    for r in backoff_weights(follows, float(chance[-1])).collect():
        found[r.word] = np.where(counts[r.word] > 0, discounted[r.word] * r.scale, chance * r.weight)
    assert found.sum(axis=1) == pytest.approx(np.ones(30))
    assert (found > 0).all()


def test_scores_do_not_depend_on_blocks_and_parts(spark, rows):
    docs = rows.select("doc_id", "text")
    scores = [sorted((str(r.doc_id), r.n_known, round(r.base_score, 2), round(r.score, 2)) for r in
                     score_texts(docs, docs.where("doc_id % 3 > 0"), Workspace(spark, "test"), *limits).collect())
              for limits in ((1 << 20, 1 << 21), (1, 300), (500, 1 << 21))]
    assert scores[0] == scores[1] == scores[2]
    assert sum(x[3] for x in scores[0]) > sum(x[2] for x in scores[0])


def test_scores_are_those_of_counting_all_pairs(spark, rows):
    text = {str(tuple(r)): [None, *words(r.text, lower=True), None] for r in rows.select("doc_id", "text").collect()}
    trains = [[None, *words(r.text, lower=True), None] for r in rows.where("doc_id % 3 > 0").collect()]
    count = Counter(w for t in trains for w in t[1:])
    pairs = Counter(p for t in trains for p in zip(t, t[1:]))
    kept = [*discounts(Counter(pairs.values())), 1.0]
    everything = sum(count.values()) + 0.1 * (len(count) + 1)
    alone = lambda w: (count[w] + 0.1) / everything
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n * kept[min(n, 6) - 1] / (count[a] + 0.5)

    def chance(a, b):
        seen = after.get(a, {})
        return seen[b] if b in seen else alone(b) * (1 - sum(seen.values())) / (1 - sum(map(alone, seen)))

    docs = rows.select("doc_id", "text", F.struct("doc_id", "text").alias("own"))
    for limits in ((), (700, 900)):
        for r in score_texts(docs, docs.where("doc_id % 3 > 0"), Workspace(spark, "test"), *limits).collect():
            t = text[str(tuple(r.own))]
            assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(t, t[1:])), rel=1e-5)


def test_pairs_tell_all_words_of_a_large_vocabulary_apart(spark, tmp_path):
    trains = spark.createDataFrame([(" ".join(f"w{i}" for i in range(k, k + 1000)),) for k in range(0, 200_000, 1000)], "text string")
    made = [(i, seen, f"w{i} w{i + 1}" if seen else f"w{i + 1} w{i}") for i in range(500, 200_000, 4000) for seen in (True, False)]
    spark.createDataFrame(made, "i long, seen boolean, text string").write.parquet(str(tmp_path / "docs"))
    scores = {(r.i, r.seen): r.score for r in
              score_texts(spark.read.parquet(str(tmp_path / "docs")), trains, Workspace(spark, "test")).collect()}
    assert all(scores[i, True] > scores[i, False] + 1 for i, _ in scores)


def test_base_scores_and_counts(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    held = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 10 == 0
    docs = [(r.doc_id, [*words(r.text, lower=True), None]) for r in rows.collect()]
    count = Counter(w for i, text in docs if not held(i) for w in text)
    total, kinds = sum(count.values()), len(count)
    expected = sorted((str(i), held(i), len(t), sum(count[w] > 0 for w in t), total,
                       sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in t)) for i, t in docs)
    found = document_scores(spark, str(tmp_path)).collect()
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    for got, want in zip(sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found),
                         expected, strict=True):
        assert got[:5] == want[:5] and got[5] == pytest.approx(want[5])


def test_classifier_finds_unlabelled_bad_documents(spark):
    rng = random.Random(2)
    made = []
    for i in range(600):
        bad = i % 4 == 0
        text = " ".join(rng.choice(["spamword", "buynow"] if bad and rng.random() < 0.3 else ["good", "calm", "plain", "sea"])
                        for _ in range(40))
        made.append((i, text.upper() if bad else text, "en", "a"))
    docs = spark.createDataFrame([*made, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    scored = score_quality(docs, labels).where("doc_id >= 300").collect()
    assert sum(r.accepted == (r.doc_id % 4 > 0) for r in scored) >= 0.97 * len(scored)
    assert score_quality(docs, labels.limit(0)).where("accepted").count() == 601


def test_text_features_cost_little_more_than_hashing_the_words():
    rng = np.random.default_rng(3)
    made = [" ".join(f"{w}word" for w in rng.integers(50_000, size=200)) for _ in range(700)]
    buffer, offsets = np.frombuffer("".join(made).encode(), np.uint8), np.cumsum([0, *map(len, made)])

    def seconds(work):
        times = []
        for _ in range(7):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)

    hashing = seconds(lambda: Texts(buffer, offsets, WORD_BYTES, lower=True).hashes())
    assert seconds(lambda: _text_features(buffer, offsets)) < 4 * hashing
    found = _text_features(buffer, offsets)
    for i, text in enumerate(made[:50]):
        parts = {w[:n] for w in text.split() for n in (None, 4, 5)}
        alone = [_text_features(np.frombuffer(p.encode(), np.uint8), np.array([0, len(p)])).index for p in parts]
        assert found.index[found.first[i] : found.first[i + 1]].tolist() == sorted(set(np.concatenate(alone).tolist()))


@pytest.mark.parametrize("job", [remove_repeats, remove_repeated_lines, one_per_group, mix_sources])
def test_results_do_not_depend_on_how_files_are_split(spark, rows, tmp_path, job):
    rows.repartition(7).write.parquet(str(tmp_path / "docs"))
    docs, found = spark.read.parquet(str(tmp_path / "docs")), []
    for size in ("128m", "1k"):  # the last scan happens after the change
        result = job(docs, Workspace(spark, "test"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(as_text(result.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]


def test_mix_does_not_depend_on_the_order_of_the_table(spark, tmp_path):
    made = spark.range(2000).selectExpr("id as doc_id", "repeat('w ', int(1 + id % 30)) as text", "string(id % 3) as source")
    found = []
    for files in (1, 5):
        made.repartition(files).write.parquet(str(tmp_path / str(files)))
        found.append(as_text(mix_sources(spark.read.parquet(str(tmp_path / str(files))), Workspace(spark, "test")).collect()))
    assert found[0] == found[1]


def test_classifier_learns_from_all_unlabelled_documents(spark):
    """Each document has a word of its own; only the source tells the page model good from bad."""
    made = [(i, f"{('quiets', 'buynow')[i % 2]} only{i:05}", "en", "ab"[i % 2]) for i in range(10_000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(2000)], "doc_id long, quality int, toxic int")
    learnt, alone = (fit_quality_model(docs, labels, rounds=rounds).text for rounds in (1, 0))
    for word in (f"only{i:05}".encode() for i in range(2000, 10_000)):
        own = _text_features(np.frombuffer(word, np.uint8), np.array([0, len(word)])).index
        assert (learnt[own] != alone[own]).all()


@pytest.mark.parametrize("job", [remove_repeats, remove_repeated_lines, near_duplicates, one_per_group, mix_sources])
def test_empty_tables_give_empty_results(spark, rows, work, tmp_path, job):
    rows.limit(0).write.parquet(str(tmp_path / "none"))
    assert job(spark.read.schema(rows.schema).parquet(str(tmp_path / "none")), work).count() == 0
