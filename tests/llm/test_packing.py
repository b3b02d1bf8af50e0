import math
import os
import random
import zlib
from bisect import bisect_left, insort

import numpy as np
from tokenizers import Tokenizer

from feedsync.llm import packing
from feedsync.llm.packing import byte_level_encoder, pack, plan_places

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_places(histogram, capacity):
    """Every piece has one place and no sequence overlaps; returns the number of sequences."""
    seen, content = {n: [] for n in histogram}, {}
    for length, first, count, sequence, offset in plan_places(histogram, capacity):
        seen[length] += range(first, first + count)
        for k in range(count):
            content.setdefault(sequence + k, []).append((offset, length))
    assert {n: sorted(ranks) for n, ranks in seen.items()} == {n: [*range(count)] for n, count in histogram.items()}
    for places in content.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(content)


def test_plans_are_valid_and_near_the_lower_bound():
    rng = random.Random(5)
    for capacity, most in ((64, 50), (64, 3000), (2048, 20_000)):
        histogram = {}
        for _ in range(most):
            n = min(capacity, int(rng.lognormvariate(math.log(capacity / 5), 1)) + 1)
            histogram[n] = histogram.get(n, 0) + 1
        least = -(-sum(n * count for n, count in histogram.items()) // capacity)
        assert check_places(histogram, capacity) <= least * 1.02 + 2
    assert check_places({33: 10}, 64) == 10
    assert check_places({}, 64) == 0


def best_fit_decreasing(histogram, capacity):
    """Number of sequences when every piece, longest first, goes to the fullest one that holds it."""
    rooms = []
    for length in sorted(histogram, reverse=True):
        for _ in range(histogram[length]):
            at = bisect_left(rooms, length)
            insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return len(rooms)


def test_as_few_sequences_as_best_fit_decreasing_or_nearly():
    rng = random.Random(8)
    for middle in (100, 300, 700, 1100):
        histogram = {}
        for _ in range(10_000):
            n = min(2048, int(rng.lognormvariate(math.log(middle), 0.9)) + 1)
            histogram[n] = histogram.get(n, 0) + 1
        assert check_places(histogram, 2048) <= best_fit_decreasing(histogram, 2048) * 1.001 + 1


def test_a_length_of_many_pieces_is_ranked_in_more_parts(docs, monkeypatch):
    monkeypatch.setattr(packing, "PARTS", 2)
    monkeypatch.setattr(packing, "PART_PIECES", 10)
    packed = pack(docs([(i, "same words" if i % 9 else "other") for i in range(300)]), TOKENIZER, capacity=16).collect()
    assert len(packed) == len({(r.sequence_id, r.offset) for r in packed}) == 300


def test_packed_pieces_rebuild_the_documents(docs):
    rng = random.Random(6)
    texts = ["", None, "one", "a  b\n\n c <|endoftext|> d", "é漢🙂" * 50, "x" * 5000]
    texts += [" ".join(rng.choices(("lorem", "ipsum", "dolor", "1234", "!?"), k=rng.randrange(400))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)]
    library = Tokenizer.from_file(TOKENIZER)
    got = {}
    for r in pack(docs(rows), TOKENIZER, capacity=128).collect():
        got.setdefault(r.doc_id, []).append(r)
    sequences = {}
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for n, r in enumerate(sorted(got[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at)
            assert r.length == 128 or n == 0
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128


def test_encoder_gives_the_library_s_ids():
    library, encode = Tokenizer.from_file(TOKENIZER), byte_level_encoder(TOKENIZER)
    for text in ("", " \t\n  x", "don't stop", "\x00\x01", "ünï 漢字 🙂🙂", "a" * 3000, " " * 3000 + "b", "<|endoftext|>a"):
        assert encode(text) == library.encode(text, add_special_tokens=False).ids


def test_a_million_spaces_are_encoded():
    text = "a" + " " * 1_100_000 + "b\n"
    assert byte_level_encoder(TOKENIZER)(text) == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_empty_table(docs):
    assert pack(docs([]), TOKENIZER).collect() == []
