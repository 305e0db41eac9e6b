import random
import re

import pytest

from order_insights.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEMPLATES = [("one", "alpha beta gamma delta epsilon"), ("two", "beta gamma"), ("two", "zeta eta theta iota kappa lamda my ny xi"), ("three", "alpha omega")]


def _plain(text, templates, threshold, size):
    """Every block compared with every template."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, base, labels, best = [], set(), set(), 0.0
    for phrase, label in license_scan.PHRASES.items():
        wanted = phrase.split()
        found = [k for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
        starts += found
        base |= {label} if found else set()
    for k in range(0, max(1, len(words) - size // 2), size // 2):
        for label, template in templates:
            wanted = set(template.split())
            share = len(wanted & set(words[k : k + size])) / len(wanted)
            if share >= threshold:
                labels.add(label)
                best = max(best, share)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(base | labels), 1.0 if starts else best


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_blocks_found_equal_all_comparisons(spark, threshold):
    r = random.Random(5)
    vocabulary = sorted({w for _, t in TEMPLATES for w in t.split()}) + ["and", "the", "mit", "license", "apache"]
    weights = [r.choice([1, 3, 20]) for _ in vocabulary]
    texts = [" ".join(r.choices(vocabulary, weights, k=r.randint(0, 90))) for _ in range(300)]
    rows = [(k % 250, t, "x") for k, t in enumerate(texts)] + [(None, None, "x"), (1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, words string")
    found = license_scan.scan(spark, docs, TEMPLATES, threshold, block_words=20).collect()
    wanted = [(i, *_plain(t, TEMPLATES, threshold, 20)) for i, t, _ in rows]
    assert sorted((tuple(x) for x in found), key=str) == sorted(wanted, key=str)


def test_statements(spark):
    texts = [
        "Intro.\nReleased under the MIT License. The mit-license; MIT LICENSE!",
        "GNU General\nPublic License, version 3",
        "This work is licensed under CC BY-NC 4.0.",
        "summit license or mit licensed",
        "Redistribution and use in source and binary forms, with or\n * without modification, are permitted provided that the conditions are met:",
        "é" * 9 + " mit license",
    ]
    found = license_scan.scan(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [["mit"], ["gpl"], ["cc"], [], ["bsd"], ["mit"]]
    assert [(r.n_base, r.first_word, r.last_word) for r in found] == [(3, 4, 9), (1, 1, 1), (0, None, None), (0, None, None), (0, None, None), (1, 1, 1)]
    assert found[2].base_labels == [] and found[2].score == 1 and 0.9 <= found[4].score < 1 and found[3].score == 0


def test_no_texts_and_long_templates(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert license_scan.scan(spark, none).count() == 0
    with pytest.raises(ValueError):
        license_scan.scan(spark, none, [("long", "word " * 40)])
