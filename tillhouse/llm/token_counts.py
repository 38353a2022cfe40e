"""Count the tokens in a unigram segmentation without materializing it."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.segments import SEGMENT_BATCH_BYTES, SegmentCache
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.text import segment_sums

# The symbol that represents a space in SentencePiece vocabularies.
_SPACE_MARK = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram pieces and their scores. The best segmentation maximizes the total score.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte; otherwise consecutive
    ones count as a single token. Texts are first normalized using ``normalizer``, a serialized SentencePiece model.
    If it is not set, a space is prepended to every non-empty text.
    """

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool = True
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the text pieces, scores and normalizer from a SentencePiece model file.

        BPE models store ranks as scores. They can be loaded, but the resulting counts differ from true BPE counts.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        pieces = tuple(
            (model.id_to_piece(i), model.get_score(i))
            for i in ids
            if not any(check(i) for check in special_checks)
        )
        return cls(pieces, any(map(model.is_byte, ids)), model.serialized_model_proto())


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of each full text; 0 if it is null or empty.

    Aho-Corasick finds the pieces that end at each character, and the Viterbi recurrence tracks the best score and
    its token count instead of backpointers. Ties are broken by the longest final piece, and scores are summed in
    double precision, both matching the Unigram model of the ``tokenizers`` library. Rows are counted independently,
    regardless of duplicates or other columns. An existing ``n_tokens`` column is replaced. Empty input produces
    empty output.
    """
    if not any(piece for piece, _ in vocabulary.pieces):
        raise ValueError("The vocabulary has no pieces")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _build_token_counter(broadcast_vocab.value)(texts),
        "bigint",
        SEGMENT_BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", count_udf("text"))


@lru_cache(maxsize=1)
def _build_token_counter(
    vocabulary: UnigramVocabulary,
) -> Callable[[pa.Array], pa.Array]:
    lattice = _Lattice(vocabulary)
    cache = SegmentCache(lattice.cut_points, lattice.count, pa.int64())
    model_proto = vocabulary.normalizer
    normalize = (
        SentencePieceProcessor(model_proto=model_proto).normalize
        if model_proto
        else " {}".format
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        normalized = [
            text and normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        counts, offsets = cache.apply(pa.array(normalized, pa.string()))
        return pa.array(segment_sums(counts.to_numpy(), offsets))

    return count_tokens


class _Lattice:
    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(_SPACE_MARK, " "): score
            for piece, score in vocabulary.pieces
            if piece
        }
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()

        # It is safe to split between two characters if no piece contains the byte pair at their boundary. Without
        # byte fallback, consecutive unknown characters merge, so the second character must also be in the vocabulary.
        known_ascii = [
            ord(character) for character in self.characters if character.isascii()
        ]
        can_start_segment = (
            np.arange(256) & 0xC0 != 0x80
            if self.byte_fallback
            else np.isin(np.arange(256), known_ascii)
        )
        self.may_cut = np.tile(can_start_segment, 256)
        for piece in scores:
            self.may_cut[_byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = False

    def cut_points(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self.may_cut[_byte_pairs(data)]
        return is_boundary

    def count(self, text: str) -> int:
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            unknown_matches = [
                (
                    end_index,
                    (
                        1,
                        self.unknown_score,
                        len(character.encode()) if self.byte_fallback else 0,
                    ),
                )
                for end_index, character in enumerate(text)
                if character not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Viterbi state per position: (best score, last piece length, token count, ends in a merged run of unknowns).
        best = [(0.0, 0, 0, False)] + [(-np.inf, 0, 0, False)] * len(text)
        for end_index, (length, score, n_tokens) in matches:
            prev_score, _, prev_count, in_unknown_run = best[end_index + 1 - length]
            candidate = (
                prev_score + score,
                length,
                prev_count + (n_tokens or not in_unknown_run),
                not n_tokens,
            )
            if candidate > best[end_index + 1]:
                best[end_index + 1] = candidate
        return best[-1][2]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
