import os
import random

from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from feedsync.llm.token_counts import SPACE, piece_counter, token_counts, unigram_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenizer(pieces):
    """The same unigram model, run by the tokenizers library."""
    spare = [(f"<0x{b:02X}>", -1e6) for b in range(256)]
    out = Tokenizer(models.Unigram([("<unk>", -1e6), *spare, *pieces], unk_id=0, byte_fallback=True))
    out.normalizer = normalizers.Sequence([normalizers.Prepend(SPACE), normalizers.Replace(" ", SPACE)])
    return out


def test_counts_match_the_tokenizer(docs):
    rng = random.Random(3)
    words = ["the", "unbelievable", "naïve", "straße", "日本語", "🙂", "x" * 300, "...", "é", "a-b_c", "12345", "▁"]
    rows = [(i, " ".join(rng.choices(words, k=i))) for i in range(60)]
    rows += [(100, "".join(rng.choices("abcdefgh éß漢", k=50_000))), (101, None), (102, ""), (103, " \n ")]
    rows += [(104, "a b\n\nc\td"), (105, "  x  "), (106, "def f():\r\n        return 1\n\n" * 50), (107, " " * 5000 + "};\r\n"), (108, "x▁ y▁▁  ▁z\x0b\x0c")]
    rows += [(200 + i, "".join(rng.choices(["a", "the", ".", " ", "  ", "\n", "\t", "▁", "\u3000", "é"], k=300))) for i in range(50)]
    pieces = unigram_pieces(VOCABULARY)
    model = tokenizer([p for p in pieces])
    got = {r.doc_id: r.n_tokens for r in token_counts(docs(rows), VOCABULARY).collect()}
    for i, text in rows:
        assert got[i] == len(model.encode(text or "", add_special_tokens=False)), (i, text and text[:50])
    assert got[104] == 7


def test_no_piece_crosses_the_places_where_texts_are_cut():
    for piece, _ in unigram_pieces(VOCABULARY):
        assert SPACE not in piece.lstrip(SPACE)
        assert len(piece) == 1 or not set(piece) & set(" \t\n\v\f")


def test_ties_go_to_the_longest_last_piece():
    pieces = [("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("b", -1.5), (SPACE, -1.0)]
    model, count = tokenizer(pieces), piece_counter(pieces)
    model.normalizer = normalizers.Sequence([])
    for n in range(1, 40):
        word = "a" * n + "b" * (n % 3)
        model.pre_tokenizer = pre_tokenizers.Split("never", "isolated")
        assert count(word) == len(model.encode(word, add_special_tokens=False))
