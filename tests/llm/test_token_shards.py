import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedsync.llm.token_shards import materialise, permuted, read_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 1000, 4097])
def test_every_number_has_its_own_place(total):
    orders = [permuted(np.arange(total), total, key).tolist() for key in (1, 2)]
    for order in orders:
        assert sorted(order) == [*range(total)]
    assert total < 64 or orders[0] != orders[1]


def test_shards_hold_all_tokens_and_reading_resumes(docs, tmp_path):
    rows = [(i, f"text number {i} " * (i % 40)) for i in range(300)] + [(300, None), (301, "é" * 5000)]
    folder = str(tmp_path / "tokens")
    manifest = sorted(materialise(docs(rows), folder, TOKENIZER, length=64, shard_bytes=9000).collect())
    read = [tokens.tolist() for tokens in read_sequences(folder, 64)]
    assert [r.slot for r in manifest] == [*range(len(read))]
    assert len({r.shard for r in manifest}) > 3
    assert {i for r in manifest for i in r.doc_ids} == {i for i, _ in rows}
    for slot in (0, 1, len(read) // 2, len(read) - 1):
        assert next(read_sequences(folder, 64, slot)).tolist() == read[slot]
    library = Tokenizer.from_file(TOKENIZER)
    expected = [t for _, text in rows for t in library.encode(text or "", add_special_tokens=False).ids]
    assert sorted(t for s in read for t in s if t != 50256) == sorted(expected)
    assert not [f for f in os.listdir(folder) if f.endswith(".part")]


def test_empty_table(docs, tmp_path):
    assert materialise(docs([]), str(tmp_path / "none"), TOKENIZER).collect() == []
