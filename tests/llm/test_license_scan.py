"""Licence notices against a brute-force version, on small rows made up for the tests."""

import random
import re

import pytest

from tripwise.llm.license_scan import NAMED, NOTICES, document_licenses, find_licenses, word_rarity

SCHEMA = "doc_id long, text string, N_words string"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def places(text):
    found = words(text)
    return sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(found))
                  if found[i : i + len(phrase.split())] == phrase.split())


def made_up_texts():
    """Whole, cut and scattered notices among their own common words, and odd texts."""
    rng = random.Random(2)
    vocabulary = ["license", "public", "general", "gnu", "the", "mit", "cc", "by", "apache", "MIT", "CC-BY", "é", "x1"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [t.notice.title() for t in NAMED + NOTICES] + [" ".join(t.phrases).upper() for t in NOTICES]
    return texts + ["GNU General Public", "License", None, "", " .,; ", "Apache  License;apache-license", "cc", "by",
                    "word " * 3000 + "MIT License", "apache license " * 500, "cc bye", "mit licenseé"]


@pytest.fixture(scope="module")
def rows(spark):
    texts = made_up_texts()
    return spark.createDataFrame([(i, t, "kept no longer") for i, t in enumerate(texts + texts[:3])], SCHEMA)


def test_named_licenses_equal_brute_force(rows):
    labels = set(PHRASES.values())
    for row, given in zip(sorted(find_licenses(rows).collect()), rows.orderBy("doc_id").collect()):
        assert row.n_words == len(words(given.text))
        assert sorted((p.first_word, p.label) for p in row.places if p.label in labels) == places(given.text)
        assert all(0 < p.coverage <= 1 for p in row.places)


def test_whole_notices_are_found_with_full_coverage(spark):
    notices = [(i, "Before. " + t.notice + ", after", None) for i, t in enumerate(NAMED + NOTICES)]
    for row in find_licenses(spark.createDataFrame(notices, SCHEMA)).collect():
        assert {p.label: round(p.coverage, 9) for p in row.places}[(NAMED + NOTICES)[row.doc_id].label] == 1


def test_a_grant_without_its_second_phrase_is_no_grant(spark):
    text = "permission is hereby granted free of charge to any person who asks"
    assert find_licenses(spark.createDataFrame([(1, text, None)], SCHEMA)).first().places == []


def test_rarity_counts_documents(spark):
    table = spark.createDataFrame([(1, "mit mit the", None), (2, "the", None), (3, None, None)], SCHEMA)
    rarity = word_rarity(table, NAMED)
    assert rarity["apache"] > rarity["mit"] > rarity["the"] > 0


def test_document_report(spark, rows, tmp_path):
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    given = {r.doc_id: r.text for r in rows.collect()}
    report = document_licenses(spark, str(tmp_path)).collect()
    assert len(report) == len(given)
    for row in report:
        found = places(given[row.doc_id])
        assert (row.n_base, row.base_labels) == (len(found), ",".join(sorted({label for _, label in found})))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert set(row.labels.split(",")) >= set(row.base_labels.split(",")) - {""}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_empty_table(rows):
    assert find_licenses(rows.limit(0)).count() == 0
