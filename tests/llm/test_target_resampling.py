"""Importance resampling against a direct count of every text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tripwire.llm import target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    found = WORD.findall(lower)
    runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    return found, [zlib.crc32(r.encode()) % 500 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_a_direct_count(spark, longest):
    rng = random.Random(longest)
    vocabulary = ["".join(rng.choices("abcdeéÉÀxYZ019", k=rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", "_", " \n\n ", "'", "\x7f"]) for _ in range(n))
    line = prose(12)
    texts = [None, "", "\n \n", "İ", prose(30_000)] + [prose(rng.randint(1, 60)) + line * rng.randint(0, 3) for _ in range(60)]
    target = [prose(40), line, None, ""]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[9])]
    frame = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, rank int, weight int")
    got = target_resampling.resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                                     longest=longest, buckets=500).collect()
    s = Counter(b for _, t in rows for b in features(t, longest)[1])
    t = Counter(b for x in target for b in features(x, longest)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    expected = []
    for doc_id, text in rows:
        found, own = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n_s + 500) / ((s[b] + 1) * (n_t + 500)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append([doc_id, len(found), len(own), weight, score, None])
    long_enough = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[4], -1 if e[0] is None else e[0]))
    for i, e in enumerate(long_enough[:10 * len(long_enough) // 100]):
        e[5] = i + 1
    order = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(map(list, got), key=order) == sorted(expected, key=order)
    assert sum(r["rank"] is not None for r in got) > 3


def test_empty_tables_give_no_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in target_resampling.resample(some, none).collect()] == [None]
