"""Token counts under a unigram tokenizer, without making the tokens.

A word's best segmentation is the one with the highest sum of piece scores.  An Aho-Corasick automaton lists
the vocabulary pieces that end at each character; dynamic programming carries the best score and its number of
pieces.  On a tie the longest last piece wins, as in the tokenizer itself.  No piece has a space after another character, or a line feed or tab beside one, so a text falls
into words with the spaces before them; each is counted once and remembered.

The vocabulary comes from a public piece file.  Its pieces are ordered by frequency; their log-probabilities follow
Zipf's law.  Characters outside it count as the bytes that stand for them.

Defined results: null and empty texts have no tokens; any other text starts with one more space, as in the tokenizer.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedsync.llm.text import WordCache, documents
from feedsync.session import prepare_session

SPACE = "▁"
#: A word with the spaces before it, spaces without a word, or one line break or tab.  Pieces may hold a carriage return.
CHUNK = re.compile(rb" *[^ \t\n\v\f]+| +|[\t\n\v\f]")
#: What a character outside the vocabulary costs below the rarest piece.
UNKNOWN_PENALTY = 10.0


def unigram_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a vocabulary file with their log-probabilities."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return [(piece, -math.log(rank) - total) for rank, piece in enumerate(pieces, 1)]


def piece_counter(pieces: list[tuple[str, float]]):
    """``word -> number of tokens`` of its best segmentation."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        scores, counts = [0.0], [0]
        matches = automaton.iter(word)
        last, piece = next(matches, (len(word), None))
        for end in range(1, len(word) + 1):
            best, pieces, single = -math.inf, 0, False
            while last == end - 1:  # all pieces that end here, longest first
                length, score = piece
                single |= length == 1
                score += scores[end - length]
                if score > best:
                    best, pieces = score, counts[end - length] + 1
                last, piece = next(matches, (len(word), None))
            if not single and scores[-1] + unknown > best:
                best, pieces = scores[-1] + unknown, counts[-1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1]

    return count


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and n_tokens.  ``vocabulary`` is the path of a piece file."""
    prepare_session(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_word = piece_counter(unigram_pieces(vocabulary))
        cache = WordCache(lambda chunk: of_word(chunk.decode().replace(" ", SPACE)))
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                content = text.as_py() or b""
                words.append(len(content.split()))
                spaced = b" " + content.replace(SPACE.encode(), b" ") if content else b""
                tokens.append(sum(map(cache.__getitem__, CHUNK.findall(spaced))))
            columns = [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    texts = docs.selectExpr("doc_id", "cast(text as binary) text")
    return texts.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return token_counts(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
