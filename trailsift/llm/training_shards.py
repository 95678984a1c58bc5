"""Write and read token ids in training order, as fixed-stride binary shards.

Documents are concatenated in ``doc_id`` order, each followed by an end token, and the stream is
split into fixed-length sequences. A seeded permutation assigns each sequence a slot (its index in
the training order), and each shard holds a contiguous range of slots. A trainer reads the shards
sequentially, and can resume from any slot by computing its offset.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from trailsift.llm.blocks import (
    BLOCK_SCHEMA,
    Arrays,
    make_block_row,
    map_blocks,
    store_blocks,
    total_size,
)
from trailsift.llm.byte_pairs import WORD_PATTERN, BytePairVocabulary, encode_texts
from trailsift.llm.feistel import FeistelPermutation
from trailsift.llm.texts import TextBuffer, rebatch_by_size, text_bytes
from trailsift.stores import files
from trailsift.stores.scratch import materialize, release

MANIFEST_FILENAME = "manifest.json"

_BLOCK_BYTES = 12 << 20
_MIN_SHARDS_PER_PASS = 8
_SEQUENCE_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, tokens binary"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        folder if urlsplit(folder).scheme else Path(folder).absolute()
    )


def _write_atomically(folder: str, name: str, content: bytes | np.ndarray) -> None:
    """Write to a hidden temporary file, then rename it. Task retries are idempotent."""
    file_system, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{name}")


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to locate any slot. Written last, so it also serves as the commit marker."""

    token_count: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    seed: int

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{path}/{MANIFEST_FILENAME}") as file:
            return cls(**json.loads(file.read()))

    @property
    def sequence_count(self) -> int:
        return -(-self.token_count // self.sequence_length)

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return FeistelPermutation(self.sequence_count, self.seed)

    def slots(self, shard: int, start_slot: int = 0) -> np.ndarray:
        first = shard * self.sequences_per_shard
        end = min(first + self.sequences_per_shard, self.sequence_count)
        return np.arange(max(first, start_slot), end)


def _tokenize(docs: DataFrame, vocabulary: BytePairVocabulary, dtype: str) -> DataFrame:
    """Tokenize documents into blocks, each tagged with its range partition and offset within it."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding(WORD_PATTERN)
        end_id = vocabulary.end_id
        start = 0
        for rows in rebatch_by_size(batches, _BLOCK_BYTES):
            ids, offsets = encode_texts(encoding, TextBuffer.of(rows["text"]))
            tokens = np.insert(ids.astype(dtype), offsets[1:], end_id)
            arrays = {"tokens": tokens, "start": np.array([start])}
            yield pa.record_batch(
                make_block_row(TaskContext.get().partitionId(), len(tokens), arrays)
            )
            start += len(tokens)

    sort_keys = ["doc_id", xxhash64("text")]
    partitioned = docs.select("doc_id", text_bytes()).repartitionByRange(*sort_keys)
    blocks = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        encode, BLOCK_SCHEMA
    )
    return store_blocks(blocks, "tokens")


def _split_into_fragments(
    blocks: DataFrame,
    partition_offsets: dict[int, int],
    manifest: Manifest,
    shards: range,
) -> DataFrame:
    """Split blocks at sequence boundaries and return the fragments in ``shards``, with offsets."""
    length = manifest.sequence_length
    per_shard = manifest.sequences_per_shard

    def split_block(partition_id: int, arrays: Arrays) -> dict:
        tokens = arrays["tokens"]
        start = partition_offsets[partition_id] + arrays["start"][0]
        sequence_ids = np.arange(
            start // length, (start + len(tokens) - 1) // length + 1
        )
        fragment_starts = np.maximum(sequence_ids * length, start)
        offsets = np.append(fragment_starts - start, len(tokens)) * tokens.itemsize
        shard, slot_in_shard = np.divmod(
            manifest.permutation.forward(sequence_ids), per_shard
        )
        in_range = (shard >= shards.start) & (shard < shards.stop)
        return {
            "shard": shard[in_range],
            "at": (slot_in_shard * length + fragment_starts % length)[in_range],
            "tokens": TextBuffer(tokens.view(np.uint8), offsets)
            .to_arrow()
            .filter(in_range),
        }

    return map_blocks([blocks], split_block, "shard long, at long, tokens binary")


def _write_shards(fragments: DataFrame, folder: str, manifest: Manifest) -> int:
    """Write each shard from a single task and return the total number of tokens written."""

    def write_shard(group: pa.Table) -> pa.Table:
        shard, n_written = group["shard"][0].as_py(), 0
        size = len(manifest.slots(shard)) * manifest.sequence_length
        content = np.full(size, manifest.end_id, manifest.dtype)
        for offset, fragment in zip(group["at"].to_pylist(), group["tokens"]):
            tokens = np.frombuffer(fragment.as_buffer(), manifest.dtype)
            content[offset : offset + len(tokens)] = tokens
            n_written += len(tokens)
        _write_atomically(folder, shard_name(shard), content)
        return pa.table({"size": [n_written]})

    sizes = materialize(
        fragments.groupBy("shard").applyInArrow(write_shard, "size long"), "written"
    )
    return total_size(sizes)


def write_training_shards(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    folder: str,
    sequence_length: int = 2_048,
    sequences_per_shard: int = 4_096,
    seed: int = 0,
    passes: int = 3,
) -> Manifest:
    """Tokenize ``docs`` and write them to ``folder`` as training shards.

    ``folder`` must be accessible to every executor and must not contain a manifest. A path
    without a scheme resolves against Spark's default file system. Slots are written in up to
    ``passes`` ranges, so only a fraction of the tokens is shuffled at a time. The last sequence
    is padded with end tokens, and no token is dropped.

    A null or empty text produces only an end token, and long texts span multiple sequences. Null
    ids sort first, rows with the same id are ordered by a hash of their text, and duplicate rows
    are all written. Empty input produces a manifest with no shards. Other columns are ignored.
    """
    folder = files.get_qualified_uri(docs.sparkSession, folder)
    file_system, path = _resolve_filesystem(folder)
    if file_system.get_file_info(f"{path}/{MANIFEST_FILENAME}").is_file:
        raise FileExistsError(f"{folder} holds training shards already")
    file_system.create_dir(path)

    dtype = "<u2" if vocabulary.end_id < 2**16 else "<u4"
    blocks = _tokenize(docs, vocabulary, dtype)
    # Collects only one row per shuffle partition.
    sizes = dict(sorted(blocks.groupBy("block").sum("size").collect()))
    partition_offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    manifest = Manifest(
        sum(sizes.values()),
        sequence_length,
        sequences_per_shard,
        dtype,
        vocabulary.end_id,
        seed,
    )
    step = max(-(-manifest.shard_count // passes), _MIN_SHARDS_PER_PASS)
    n_written = 0
    for start in range(0, manifest.shard_count, step):
        fragments = _split_into_fragments(
            blocks, partition_offsets, manifest, range(start, start + step)
        )
        n_written += _write_shards(fragments, folder, manifest)
    if n_written != manifest.token_count:
        raise RuntimeError(
            f"{n_written} of {manifest.token_count} tokens reached {folder}"
        )
    _write_atomically(
        folder, MANIFEST_FILENAME, json.dumps(asdict(manifest), indent=2).encode()
    )
    release(blocks)
    return manifest


def read_sequences(spark: SparkSession, folder: str, start_slot: int = 0) -> DataFrame:
    """Read the sequences from ``start_slot`` onward, without scanning earlier slots.

    ``sequence_id`` is the sequence's index in the token stream, ``tokens`` holds the raw bytes,
    and ``n_tokens`` is the number of tokens excluding padding.
    """
    folder = files.get_qualified_uri(spark, folder)
    manifest = Manifest.read(folder)
    length = manifest.sequence_length
    per_shard = manifest.sequences_per_shard

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            if not len(slots := manifest.slots(shard, start_slot)):
                continue
            offsets = slots % per_shard * manifest.stride
            with file_system.open_input_file(f"{path}/{shard_name(shard)}") as file:
                if file.size() != offsets[-1] + manifest.stride:
                    raise OSError(f"{shard_name(shard)} in {folder} has the wrong size")
                content = file.read_at(len(slots) * manifest.stride, offsets[0])
            sequence_ids = manifest.permutation.inverse(slots)
            bounds = np.arange(len(slots) + 1) * manifest.stride
            columns = {
                "slot": slots,
                "sequence_id": sequence_ids,
                "shard": slots // per_shard,
                "byte_offset": offsets,
                "n_tokens": np.minimum(
                    manifest.token_count - sequence_ids * length, length
                ),
                "tokens": TextBuffer(
                    np.frombuffer(content, np.uint8), bounds
                ).to_arrow(),
            }
            yield pa.record_batch(columns)

    shards = spark.range(start_slot // per_shard, manifest.shard_count)
    return shards.mapInArrow(read_shards, _SEQUENCE_SCHEMA)
