"""Reproducible SentencePiece segmentation sampling and lossless decoding.

Encoding and decoding are both row-wise, so they need no shuffle and tolerate executor loss.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when, xxhash64

from trailsift.llm.arrays import lengths_to_offsets, range_indices
from trailsift.llm.piece_lattice import PieceTrie, sample_pieces
from trailsift.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    limit_arrow_batches,
    rebatch_by_size,
    text_bytes,
)

_SPACE_MARKER = "▁"

# Penalise byte fallback pieces so they are sampled only where no path of regular pieces exists.
_BYTE_LOG_WEIGHT = -1e4


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and log probability of each piece id. Control pieces map to empty bytes."""

    spellings: TextBuffer
    log_probabilities: np.ndarray
    is_byte: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a SentencePiece model with byte fallback. Tasks receive its arrays, not the path.

        Unigram model scores are log probabilities. BPE model scores are only merge ranks, so
        they are converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        is_byte = np.array([model.is_byte(i) for i in ids])
        if is_byte.sum() != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )

        def id_to_bytes(i: int) -> bytes:
            if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                return b""
            piece = model.id_to_piece(i).replace(_SPACE_MARKER, " ")
            return bytes.fromhex(piece[3:5]) if is_byte[i] else piece.encode()

        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        piece_bytes = TextBuffer.of(pa.array(map(id_to_bytes, ids)))
        return cls(
            piece_bytes,
            scores,
            is_byte,
            id_to_bytes(model.encode("a")[0]).startswith(b" "),
        )

    def trie(self) -> PieceTrie:
        """Build the piece trie, preferring a regular piece over an identical byte piece."""
        piece_bytes = self.spellings.to_arrow().to_numpy(zero_copy_only=False)
        bytes_first = np.argsort(~self.is_byte, kind="stable").tolist()
        return PieceTrie({piece_bytes[i]: i for i in bytes_first if piece_bytes[i]})

    def log_weights(self, alpha: float) -> np.ndarray:
        return np.where(self.is_byte, _BYTE_LOG_WEIGHT, alpha * self.log_probabilities)

    def prepare(self, texts: TextBuffer) -> TextBuffer:
        """Prepend a space to each non-empty text if the model uses a leading space."""
        needs_space = (np.diff(texts.offsets) > 0) & self.leading_space
        data = np.insert(texts.data, texts.offsets[:-1][needs_space], ord(" "))
        return TextBuffer(data, texts.offsets + lengths_to_offsets(needs_space))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBuffer:
        """Decode the id sequences delimited by ``offsets`` and strip the model's leading space."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.is_byte):
            raise ValueError("a piece id is null or not in the vocabulary")
        lengths = np.diff(self.spellings.offsets)[ids]
        data = self.spellings.data[range_indices(self.spellings.offsets[ids], lengths)]
        bounds = lengths_to_offsets(lengths)[offsets]
        has_space = (np.diff(bounds) > 0) & self.leading_space
        has_space[has_space] = data[bounds[:-1][has_space]] == ord(" ")
        return TextBuffer(
            np.delete(data, bounds[:-1][has_space]),
            bounds - lengths_to_offsets(has_space),
        )


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.2,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled in proportion to its probability ** ``alpha``.

    Sampling depends only on the row's ``key``, its text and ``seed``, so duplicate rows and reruns
    give the same result. Change the seed to sample a new epoch. Texts are not normalised. Every
    batch is round-trip checked, and the job fails if the ids do not decode to the original text.

    Null text yields null, empty text yields no ids, and long text is not truncated. A null key is
    treated like any other. An existing ``piece_ids`` column is replaced; others pass through.
    """
    log_weights = vocabulary.log_weights(alpha)

    @arrow_udf("array<int>")
    def encode(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = None
        batches = (pa.record_batch(list(pair), ["key", "text"]) for pair in columns)
        for batch in rebatch_by_size(batches, SLICE_BYTES):
            trie = trie or vocabulary.trie()
            texts = TextBuffer.of(batch["text"])
            keys = batch["key"].to_numpy()
            ids, offsets = sample_pieces(
                trie, log_weights, vocabulary.prepare(texts), keys
            )
            if not all(map(np.array_equal, vocabulary.decode(ids, offsets), texts)):
                raise RuntimeError("sampled pieces do not decode to their text")
            yield pa.ListArray.from_arrays(offsets, ids)

    limit_arrow_batches(docs.sparkSession)
    ids = encode(xxhash64(*key, lit(seed)), text_bytes())
    return docs.withColumn("piece_ids", when(col("text").isNotNull(), ids))


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing one.

    Null input yields null, control ids are skipped, and an out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in columns:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for _, chunk in TextBuffer(ids, offsets).slices():
                yield vocabulary.decode(*chunk).to_arrow()

    limit_arrow_batches(encoded.sparkSession)
    text = decode("piece_ids").cast("string")
    return encoded.withColumn("text", when(col("piece_ids").isNotNull(), text))
