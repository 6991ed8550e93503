"""Read and write token ids as flat binary files that a training job can memory-map.

A corpus is a directory of shards. Each shard covers a contiguous range of documents in three files:

- `NAME.tokens`: the concatenated token ids of its documents, as unsigned 16- or 32-bit integers;
- `NAME.offsets`: unsigned 64-bit token offsets of each document's start, plus the end offset;
- `NAME.doc_ids`: signed 64-bit document ids. Documents with a null id sort first and have no entry.

All files are little-endian and headerless. The Parquet table `manifest` lists the shards in order,
each with its `base`, the number of preceding tokens. Files missing from the manifest are orphans
from retried tasks and can be ignored.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from castnet.llm.arrays import Batches, list_array, chunk_by_size
from castnet.llm.documents import DOC_ID, TEXT_BYTES

# Maximum number of word encodings cached per Python worker, at about 130 bytes each.
CACHED_WORDS = 1_000_000
CHUNK_BYTES = 8 << 20
DELIMITED_BYTES = 2048
TOKENS_PER_READ = 1 << 20

_SHARD_SCHEMA = "shard int, name string, dtype string, n_docs bigint, n_tokens bigint"
_DELIMITER = b" ~ "
_PROBE_TEXT = "It's  a\ttest, 12 of\nthem."


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and write texts in `doc_id` order, each followed by `end_id`; return the manifest.

    `folder` must be an absolute path or URI accessible to all executors, and must not already
    contain a corpus. Rows with duplicate ids are all written, ordered by text hash.

    `by_word` encodes each distinct word once, which is several times faster. It only produces the
    same ids if the tokenizer discards whitespace, so it raises `ValueError` for other tokenizers.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = "<u2" if max(*tokenizer.get_vocab().values(), end_id) < 1 << 16 else "<u4"
    encoded_text, *encoded_words = _encode(
        tokenizer, dtype, [_PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
    )
    if by_word and encoded_text != b"".join(encoded_words):
        raise ValueError(
            "This tokenizer encodes white space, so it cannot work word by word"
        )

    broadcast_state = spark.sparkContext.broadcast((tokenizer, {} if by_word else None))
    texts_df = docs.selectExpr(
        DOC_ID, "xxhash64(string(text)) AS tie", f"{TEXT_BYTES} AS text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_shard = partial(_write_shard, folder, broadcast_state, dtype, end_id)
    # Collects at most one row per partition, and only from task attempts that Spark accepted.
    shards = sorted(sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [(*shard, base) for shard, base in zip(shards, base_offsets)]
    manifest = spark.createDataFrame(manifest_rows, f"{_SHARD_SCHEMA}, base bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a corpus as `(doc_id, start, n_tokens, ids)`, where `start` is the global token offset.

    `ids` is an array, or a binary column of little-endian uint32 values if `packed` is set.
    """
    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )
    ids_type = "binary" if packed else "array<bigint>"
    return manifest.repartitionById(max(1, manifest.count()), "shard").mapInArrow(
        partial(_read_shards, folder, packed),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _encode(tokenizer: Tokenizer, dtype: str, texts: Sequence[bytes]) -> list[bytes]:
    # Encode one text at a time so the tokenizer uses only the single core allocated to the task.
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    encodings = (encode([text.decode(errors="replace")])[0] for text in texts)
    return [np.array(encoding.ids, dtype).tobytes() for encoding in encodings]


def _encode_words(
    tokenizer: Tokenizer, dtype: str, words: Sequence[bytes]
) -> list[bytes]:
    """Like `_encode`, but encode the words as a single delimited text, which is much cheaper."""
    delimited_text = b"".join(word + _DELIMITER for word in words)
    delimiter, encoded = _encode(tokenizer, dtype, [_DELIMITER, delimited_text])
    if len(delimiter) == np.dtype(dtype).itemsize:
        is_delimiter = np.frombuffer(encoded, dtype) == np.frombuffer(delimiter, dtype)
        ends = (np.flatnonzero(is_delimiter) * len(delimiter)).tolist()
        if len(ends) == len(words):
            return [
                encoded[prev_end + len(delimiter) : end]
                for prev_end, end in zip([-len(delimiter), *ends], ends)
            ]
    # The delimiter token does not identify the word boundaries, so encode each word separately.
    return _encode(tokenizer, dtype, words)


def _encode_by_word(
    tokenizer: Tokenizer, dtype: str, texts: Sequence[bytes], known: dict[bytes, bytes]
) -> list[bytes]:
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    dict_encoded = word_lists.values.view(pa.binary()).dictionary_encode()
    words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    for uncached in chunk_by_size(
        [word for word in words if word not in known], DELIMITED_BYTES
    ):
        known.update(zip(uncached, _encode_words(tokenizer, dtype, uncached)))
    ids = pa.array([known[word] for word in words], pa.binary()).take(
        dict_encoded.indices
    )
    # Frequent words tend to be cached first, so evict the newest entries.
    while len(known) > CACHED_WORDS:
        known.popitem()
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids), b""
    ).to_pylist()


def _write_shard(
    folder: str, shared: Broadcast, dtype: str, end_id: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Python workers reuse broadcast values across tasks, so the word cache persists too.
    tokenizer, word_cache = shared.value
    encode = (
        _encode if word_cache is None else partial(_encode_by_word, known=word_cache)
    )
    end_token = np.array([end_id], dtype).tobytes()
    shard = TaskContext.get().partitionId()
    name = f"{shard:06d}-{uuid.uuid4().hex}"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            for texts in chunk_by_size(batch["text"].to_pylist(), CHUNK_BYTES):
                encoded = [ids + end_token for ids in encode(tokenizer, dtype, texts)]
                end_offsets = n_tokens + np.cumsum(
                    [len(ids) // len(end_token) for ids in encoded]
                )
                tokens_file.write(b"".join(encoded))
                offsets_file.write(end_offsets.astype("<u8"))
                n_docs, n_tokens = n_docs + len(texts), int(end_offsets[-1])
    columns = [pa.array([shard], pa.int32()), [name], [dtype], [n_docs], [n_tokens]]
    yield pa.record_batch(
        columns, names=["shard", "name", "dtype", "n_docs", "n_tokens"]
    )


def _read_shards(folder: str, packed: bool, batches: Batches) -> Batches:
    filesystem, path = fs.FileSystem.from_uri(folder)
    # Object stores cannot be memory-mapped, so use range reads instead.
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with (
            open_file(f"{path}/{shard['name']}.tokens") as tokens_file,
            open_file(f"{path}/{shard['name']}.offsets") as offsets_file,
            open_file(f"{path}/{shard['name']}.doc_ids") as doc_ids_file,
        ):
            offsets = np.frombuffer(offsets_file.read(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    pa.nulls(shard["n_docs"] - len(non_null_ids), pa.int64()),
                    non_null_ids,
                ]
            )
            batch_starts = np.flatnonzero(
                np.diff(offsets[:-1] // TOKENS_PER_READ, prepend=-1)
            )
            for start, end in zip(batch_starts, [*batch_starts[1:], shard["n_docs"]]):
                batch_offsets = offsets[start : end + 1]
                token_ids = _read_ids(
                    tokens_file, np.dtype(shard["dtype"]), batch_offsets, packed
                )
                columns = [
                    doc_ids[start:end],
                    shard["base"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )


def _read_ids(
    tokens: pa.NativeFile, dtype: np.dtype, offsets: np.ndarray, packed: bool
) -> pa.Array:
    tokens.seek(offsets[0] * dtype.itemsize)
    offsets = offsets - offsets[0]
    ids = np.frombuffer(tokens.read_buffer(offsets[-1] * dtype.itemsize), dtype)
    if packed:
        return pa.array(
            [part.tobytes() for part in np.split(ids.astype("<u4"), offsets[1:-1])]
        )
    return list_array(offsets, ids.astype(np.int64))
