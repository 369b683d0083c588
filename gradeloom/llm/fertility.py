"""Text quality metrics: repetition statistics and tokenizer fertility under public vocabularies."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor

from gradeloom.llm.corpus import to_code_points, lengths_to_offsets
from gradeloom.llm.word_index import (
    dictionary_encode_words,
    to_id_list_array,
    split_on_whitespace,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Unicode scripts that have their own fertility bands. Texts matching none of them are classified as "Other".
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Tamil Thai Georgian Hangul Hiragana Katakana Han"
).split()

# Pre-tokenization regex used with byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The BPE encoder cannot handle arbitrarily long words, so longer ones are split into chunks of this many characters.
_MAX_WORD_LENGTH = 512
_WORD_BATCH_SIZE = 2**14


def compute_word_stats(text: bytes) -> dict[str, int]:
    """Compute tokenizer-independent counts for a UTF-8 text. Words are split on ASCII whitespace."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a 5-gram that occurs more than once."""
    first_seen: dict[tuple[bytes, ...], int] = {}
    ngrams = zip(*(words[offset:] for offset in range(REPEAT_WINDOW)))
    first_positions = list(map(first_seen.setdefault, ngrams, range(len(words))))
    if len(first_seen) == len(first_positions):
        return 0
    is_repeated = np.bincount(first_positions)[first_positions] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


class FertilityScorer:
    """Computes fertility metrics using a SentencePiece model with byte fallback and a byte-level BPE rank file."""

    def __init__(self, piece_model: bytes, byte_pair_ranks: bytes) -> None:
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self._is_byte = np.array(
            self._pieces.is_byte(list(range(self._pieces.get_piece_size())))
        )
        lines = map(bytes.split, byte_pair_ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_pairs = tiktoken.Encoding(
            "gauge", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._script_of = np.zeros(2**16, np.uint8)
        characters = "".join(map(chr, range(len(self._script_of))))
        for script_id, script in enumerate(SCRIPTS, 1):
            for match in regex.finditer(rf"\p{{Script={script}}}+", characters):
                self._script_of[match.start() : match.end()] = script_id

    def measure(self, texts: pa.Array) -> Iterator[dict[str, float | str]]:
        """Yield each text's dominant script and token metrics, or an empty dict if it has no tokens.

        Each distinct word is tokenized once per batch, as if preceded by a space.
        """
        n_words, encoded = dictionary_encode_words(split_on_whitespace(texts))
        pieces, n_byte_pairs = self._tokenize(encoded.dictionary)
        word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        for text, word_ids in zip(
            texts,
            np.split(encoded.indices.to_numpy(), lengths_to_offsets(n_words)[1:-1]),
        ):
            piece_ids = pieces.take(word_ids).flatten().to_numpy()
            if not len(piece_ids):
                yield {}
                continue
            unique_ids, counts = np.unique(piece_ids, return_counts=True)
            frequencies = counts / len(piece_ids)
            n_chars = word_lengths[word_ids].sum()
            yield {
                "script": self._main_script(text.as_py()),
                "n_pieces": len(piece_ids),
                "chars_per_piece": n_chars / len(piece_ids),
                "chars_per_byte_pair": n_chars / n_byte_pairs[word_ids].sum(),
                "byte_fallback_share": frequencies[self._is_byte[unique_ids]].sum(),
                "piece_entropy": (frequencies * np.log2(1 / frequencies)).sum(),
            }

    def _tokenize(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's SentencePiece ids and byte-level BPE token count."""
        pieces, n_byte_pairs = [to_id_list_array([])], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = (
                words[start : start + _WORD_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            pieces.append(to_id_list_array(self._pieces.encode(batch, num_threads=1)))
            n_byte_pairs += map(self._count_byte_pairs, batch)
        return pa.concat_arrays(pieces), np.array(n_byte_pairs)

    def _count_byte_pairs(self, word: str) -> int:
        if len(word) <= _MAX_WORD_LENGTH:
            return len(self._byte_pairs.encode_ordinary(f" {word}"))
        return sum(
            self._count_byte_pairs(word[start : start + _MAX_WORD_LENGTH])
            for start in range(0, len(word), _MAX_WORD_LENGTH)
        )

    def _main_script(self, text: str) -> str:
        script_counts = np.bincount(
            self._script_of.take(to_code_points(text), mode="clip")
        )[1:]
        return SCRIPTS[script_counts.argmax()] if len(script_counts) else "Other"
