import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from feedsync.llm.resampling import resample, run_crcs


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text, longest):
    found = words(text)
    return [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def brute_force(rows, target, percent, least, longest, buckets, seed):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    count = lambda texts: Counter(bucket(run) for text in texts for run in runs(text, longest))
    s, t = count(text for _, text in rows), count(target)
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    out = []
    for doc_id, text in rows:
        found = runs(text, longest)
        weight = sum(math.floor(1000 * math.log(ratio(bucket(run)))) for run in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([doc_id, len(found), weight, score, None])
    able = [row for row, (_, text) in zip(out, rows, strict=True) if len(words(text)) >= least]
    able.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_match_brute_force(docs, spark, longest):
    rng = random.Random(longest)
    text = lambda n: "".join(rng.choice(("a", "Bc", "Ünd", "7", "zz", "É")) + rng.choice((" ", ", ", "\n", "--")) for _ in range(n))
    rows = [(i, text(rng.randrange(40))) for i in range(300)] + [(None, text(30)), (400, None), (401, ""), (402, " - "), (7, text(9))]
    rows += [(500, "w" * 100_000 + " tail"), (501, "a " * 20_000)]
    target = [text(20) for _ in range(10)] + [None, ""]
    got = resample(docs(rows), spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, longest, 50, 9)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(rows, target, 30, 5, longest, 50, 9)


def test_crcs_of_runs():
    found = [b"one", b"x" * 70_000, b"", b"\xff\x00", b"two"]
    expected = [zlib.crc32(b" ".join(found[i : i + n])) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    assert run_crcs(found, 3).tolist() == expected
    assert run_crcs([], 3).tolist() == []


def test_drawn_documents_resemble_the_target(docs, spark):
    rows = [(i, ("red green blue " if i % 10 == 0 else "up down left ") * 10) for i in range(500)]
    drawn = resample(docs(rows), spark.createDataFrame([("blue red green " * 1000,)], "text string")).filter("rank is not null").collect()
    assert len(drawn) == 50 and all(r.doc_id % 10 == 0 for r in drawn)


def test_empty_tables(docs, spark):
    nothing = spark.createDataFrame([], "text string")
    assert resample(docs([]), nothing).collect() == []
    assert resample(docs([(1, "a")]), nothing).first().n_features == 1
