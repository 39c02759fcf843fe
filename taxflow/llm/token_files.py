"""Token ids in binary files that give access to single short documents.

Layout of a folder: `dictionary` holds one row with a zstandard dictionary trained on serialised id
arrays and its hash; `blocks` holds rows of some thousand documents in ascending id order. Each
document is a zstandard frame of its own, compressed with the shared dictionary, so one document is
read by slicing its frame out of the block's payload at the offset its index names. Blocks name the
hash of the dictionary they need. Spark writes and commits the files, so any store it reaches will
do and a lost executor leaves nothing half written.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxflow.llm.common import dictionary_hash, held_by_worker, read_table, sample_rows, shared_dictionary, slices, tokenizer_file
from taxflow.session import scratch_path

END_ID = 0
DICTIONARY_BYTES = 112 * 1024
#: Documents whose ids the dictionary is trained on. It changes file sizes, never contents.
DICTIONARY_DOCUMENTS = 400
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 20, 4096
#: Distinct pieces of text after which a worker forgets those it last used before as many others. Most of
#: the work is encoding pieces a worker doesn't know; remembering twice this many takes about 160 MB.
PIECES_REMEMBERED = 400_000
#: Pieces given to the tokenizer at a time; what it returns takes far more memory than the ids.
ENCODED_AT_ONCE = 128
#: Characters of text cut and looked up together: the more, the fewer pieces are new.
GROUP_CHARS = 2_000_000

BLOCK_SCHEMA = ("part int, block int, tokens_before long, n_tokens long, doc_ids array<long>, "
                "lengths array<long>, offsets array<long>, id_bytes int, dictionary_hash string, payload binary")
#: No token of a byte-level vocabulary joins a visible character and white space after it.
_BREAK = re.compile(r"(?<=[\w!-~])(?=[ \n])")
#: White space that the vocabulary may join, so that a break before each space or line feed would part it.
_SPACES = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
_JOINED_SPACES = f"{_SPACES}{{3}}|{_SPACES}{{2}}$"
#: Pieces that give the same tokens among others as alone; special tokens begin with <.
_PLAIN_PIECE = re.compile(r"[ \n][^\s<]+")
#: Marks a break; no UTF-8 text holds this byte.
_MARK = b"\xff"


class Encoder:
    """Token ids of texts as little-endian bytes.

    Texts are cut before white space into pieces whose tokens don't depend on their neighbours. Arrow
    finds the distinct ones, and the tokenizer encodes those that the worker doesn't remember.
    """

    def __init__(self, tokenizer_json: str, pieces_remembered: int = PIECES_REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already.
        self._most_pieces = pieces_remembered
        self._library = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        splits, added = rules.get("pre_tokenizer") or {}, rules["added_tokens"]
        self._by_piece = (rules.get("normalizer") is None and splits.get("type") == "ByteLevel"
                          and splits.get("use_regex", True) and not splits.get("add_prefix_space")
                          and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in added))
        self._uneven = "|".join([_JOINED_SPACES, *(re.escape(t["content"]) for t in added)])
        self.id_type = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self._library.get_vocab()
        self._starts_piece = np.zeros(1 + max(vocabulary.values()), bool)
        self._starts_piece[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True  # A space, a line feed.
        self._pieces: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.id_type).tobytes() for start in range(0, len(texts), ENCODED_AT_ONCE)
                for e in self._library.encode_batch_fast(texts[start:start + ENCODED_AT_ONCE], add_special_tokens=False)]

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of pieces; plain ones are encoded many at a time, then cut apart."""
        plain, others = [], []
        for piece in pieces:
            (plain if _PLAIN_PIECE.fullmatch(piece.decode()) else others).append(piece)
        for start in range(0, len(plain), ENCODED_AT_ONCE):
            some = plain[start:start + ENCODED_AT_ONCE]
            ids = np.frombuffer(self._ids([b"".join(some).decode()])[0], self.id_type)
            cuts = [*(np.flatnonzero(self._starts_piece[ids]) * ids.itemsize).tolist(), ids.nbytes]
            if len(cuts) != len(some) + 1:
                raise ValueError("the vocabulary doesn't keep words apart")
            data = ids.tobytes()
            self._pieces.update(zip(some, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        self._pieces.update(zip(others, self._ids([piece.decode() for piece in others])))

    def _cut(self, texts: list[str]) -> pa.ListArray:
        """The pieces of each text."""
        whole = pa.array(texts, pa.large_string())
        marked = whole.cast(pa.large_binary())
        for space in (b" ", b"\n"):
            marked = pc.replace_substring(marked, space, _MARK + space)
        uneven = pc.match_substring_regex(whole, self._uneven)
        if pc.any(uneven).as_py():
            careful = [_MARK.join(piece.encode() for piece in _BREAK.split(text)) for text in whole.filter(uneven).to_pylist()]
            marked = pc.replace_with_mask(marked, uneven, pa.array(careful, pa.large_binary()))
        return pc.split_pattern(marked, _MARK)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_piece or not texts:
            return self._ids(texts)
        cut = self._cut(texts)
        places = cut.flatten().dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._pieces) > self._most_pieces:
            self._pieces, self._older = {}, self._pieces
        missing = [piece for piece in distinct if piece not in self._pieces]
        self._pieces.update((piece, self._older[piece]) for piece in missing if piece in self._older)
        self._learn([piece for piece in missing if piece not in self._older])
        ids = pa.array([self._pieces[piece] for piece in distinct], pa.large_binary()).take(places.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


def _write_block(rows: list[tuple], part: int, block: int, before: int, id_bytes: int, digest: str) -> dict:
    ids, lengths, frames = zip(*rows)
    return {"part": part, "block": block, "tokens_before": before, "n_tokens": sum(lengths), "doc_ids": list(ids),
            "lengths": list(lengths), "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "id_bytes": id_bytes,
            "dictionary_hash": digest, "payload": b"".join(frames)}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                      pieces_remembered: int = PIECES_REMEMBERED) -> None:
    """Encode every text, end it with `end_id` and write the ids in ascending order of doc_id.

    Null ids come first; rows that share an id are ordered by a hash of their text, so equal rows
    may swap places but never change the files' contents. A null text is empty and leaves only the
    end id. An existing folder is never overwritten. Only doc_id and text are read. Fewer
    `pieces_remembered` save memory and cost time; the files are the same.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    end = np.array([end_id], encoder.id_type).tobytes()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    samples = [ids for row in sample_rows(docs, DICTIONARY_DOCUMENTS, "doc_id").toLocalIterator()
               for ids in encoder.encode([row.text or ""])]
    dictionary = shared_dictionary(samples, DICTIONARY_BYTES)
    digest = dictionary_hash(dictionary)
    # An Arrow table reaches Spark without Python workers of another kind, which executors would keep beside the encoding ones.
    spark.createDataFrame(pa.table({"dictionary_hash": [digest], "dictionary": [dictionary]})).coalesce(1).write.parquet(
        f"{path}/dictionary")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = held_by_worker(Encoder, tokenizer_json, pieces_remembered)
        compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        width = encoder.id_type.itemsize
        part, block, before, rows, size = TaskContext.get().partitionId(), 0, 0, [], 0
        for batch in batches:
            doc_ids = iter(None if pd.isna(i) else int(i) for i in batch["doc_id"])
            for texts in slices(batch["text"], GROUP_CHARS):
                for ids in encoder.encode(texts):
                    frame = compress(ids + end)
                    rows.append((next(doc_ids), len(ids) // width + 1, frame))
                    size += len(frame)
                    if size >= BLOCK_BYTES or len(rows) >= BLOCK_DOCUMENTS:
                        made = _write_block(rows, part, block, before, width, digest)
                        yield pd.DataFrame([made])
                        block, before, rows, size = block + 1, before + made["n_tokens"], [], 0
        if rows:
            yield pd.DataFrame([_write_block(rows, part, block, before, width, digest)])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(write, BLOCK_SCHEMA).write.parquet(
        f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if dictionary_hash(bytes(row.dictionary)) != row.dictionary_hash:
        raise ValueError(f"the dictionary under {path} does not match its hash")
    return row.dictionary_hash, bytes(row.dictionary)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None, checksums: bool = False) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids (bytes), id_bytes.

    With `doc_ids`, only blocks holding one of them are read and only their frames are decompressed.
    With `checksums`, the CRC-32 of the ids as 32-bit integers, ids_crc32, stands in for ids and id_bytes.
    """
    digest, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part: the ids in all parts before it.
    before = W.orderBy("in_part").rowsBetween(W.unboundedPreceding, -1)
    starts = blocks.groupBy(F.col("part").alias("in_part")).agg(F.sum("n_tokens").alias("tokens")).select(
        "in_part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    columns = ["part_start", "tokens_before", "doc_ids", "lengths", "offsets", "id_bytes", "dictionary_hash", "payload"]
    blocks = blocks.join(starts, F.col("part") == F.col("in_part")).select(*columns)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for b in batch.itertuples(index=False):
                if b.dictionary_hash != digest:
                    raise ValueError(f"a block needs dictionary {b.dictionary_hash}, the folder has {digest}")
                starts = b.part_start + b.tokens_before + np.cumsum(b.lengths) - b.lengths
                payload, rows = memoryview(b.payload), []
                for i, doc_id in enumerate(b.doc_ids):
                    doc_id = None if pd.isna(doc_id) else int(doc_id)
                    if wanted is None or doc_id in wanted:
                        ids = decompress(payload[b.offsets[i]:b.offsets[i + 1]])
                        if len(ids) != b.lengths[i] * b.id_bytes:
                            raise ValueError(f"document {doc_id} has {len(ids)} bytes of ids, its index says "
                                             f"{b.lengths[i] * b.id_bytes}")
                        held = (zlib.crc32(np.frombuffer(ids, f"<u{b.id_bytes}").astype("<u4")),) if checksums else (ids, b.id_bytes)
                        rows.append((doc_id, starts[i], b.lengths[i], *held))
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    held = "ids_crc32 long" if checksums else "ids binary, id_bytes int"
    names = ["doc_id", "start", "n_tokens", *(["ids_crc32"] if checksums else ["ids", "id_bytes"])]
    return blocks.mapInPandas(read, f"doc_id long, start long, n_tokens long, {held}")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token files in the shared scratch folder and summarise what they hold."""
    return token_file_summary(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def token_file_summary(docs: DataFrame, tokenizer_path: str, pieces_remembered: int = PIECES_REMEMBERED) -> DataFrame:
    """Write token files and read them back: doc_id, start, n_tokens and the CRC-32 of the ids as 32-bit integers."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, tokenizer_path, pieces_remembered=pieces_remembered)
    return read_token_files(spark, path, checksums=True)
