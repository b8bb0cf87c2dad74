"""Token ids in files of Simple-8b blocks.

Texts are encoded in ascending doc_id order and their ids written end to end,
with an end id after each document.  Each row of a file is a *chunk*: the ids
of some documents in blocks of ``BLOCK`` ids.  A block is a run of 64-bit words;
the top four bits of a word, its selector, say how many ids the other sixty bits
hold and how wide each is.  The last selector is the escape for an id that is
wider than any other selector allows.  The chunk keeps where each block
begins, so all blocks decode at once with a few array operations per selector.

Chunks are Parquet rows, so a lost task leaves no half-written file behind and
any store that Spark can write to will do.

Null and empty texts are encoded as the end id alone.  A null doc_id comes
first; rows of one doc_id are ordered by a hash of their text.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroflux.llm.batches import bounded, forget
from aeroflux.llm.words import text_bytes
from aeroflux.session import work_folder

END_ID = 1
BLOCK = 1024
# Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BITS_OF = np.frexp(np.arange(1 << 16))[1].astype(np.uint8)
REMEMBERED = 900_000
LONGEST_REMEMBERED = 64
# Bytes with A-Z as a-z and line ends as spaces.
FOLDED = np.frombuffer(bytes(range(256)).lower().replace(b"\n", b" "), np.uint8)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words of ``ids`` and the first word of each block."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + int(COUNTS[0])), np.uint64)
    padded[:, :BLOCK].flat[:len(ids)] = ids
    if (padded >> np.uint64(60)).any():
        raise ValueError("an id needs more than 60 bits")
    if len(ids) and ids.max() < len(BITS_OF):
        bits = BITS_OF[padded]
    else:
        bits = np.zeros(padded.shape, np.uint8)
        for width in np.unique(WIDTHS):  # only widths of selectors matter
            bits[padded >= np.uint64(1) << np.uint64(width)] = width + 1
    best = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    widest, reach = bits, 1  # the widest of the next ``reach`` ids
    for selector in range(len(COUNTS) - 2, -1, -1):
        step = int(COUNTS[selector]) - reach
        while step:
            by = min(step, reach)
            widest = np.maximum(widest[:, :-by], widest[:, by:])
            reach, step = reach + by, step - by
        best[widest[:, :BLOCK] <= WIDTHS[selector]] = selector
    chosen, at, row = [], np.zeros(blocks, np.int64), np.arange(blocks)
    size = np.minimum(BLOCK, len(ids) - row * BLOCK)
    best = best.ravel()
    while len(row):
        selectors = best[row * BLOCK + at]
        chosen.append((row * BLOCK + at, selectors))
        at = at + COUNTS[selectors]
        more = at < size[row]
        row, at = row[more], at[more]
    if not chosen:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    places, selectors = (np.concatenate(c) for c in zip(*chosen))
    order = np.argsort(places)
    places, selectors = places[order], selectors[order]
    words = selectors.astype(np.uint64) << np.uint64(60)
    flat, starts = padded.ravel(), places + places // BLOCK * int(COUNTS[0])
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selectors == selector)
        for k in range(count) if len(own) else ():
            words[own] |= flat[starts[own] + k] << np.uint64(k * width)
    return words, np.searchsorted(places, np.arange(blocks) * BLOCK).astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that ``pack`` made ``words`` and ``offsets`` of."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.r_[0, np.cumsum(COUNTS[selectors])]
    blocks = np.diff(np.r_[offsets.astype(np.int64), len(words)])
    places = before[:-1] + np.repeat(np.arange(len(offsets)) * BLOCK - before[offsets.astype(np.int64)], blocks)
    out = np.zeros(len(offsets) * BLOCK + int(COUNTS[0]), np.uint64)
    ends = np.repeat(np.arange(1, len(offsets) + 1) * BLOCK, blocks)
    for selector, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(width)) - 1)
        for k in range(count) if len(own) else ():
            inside = own[places[own] + k < ends[own]]
            out[places[inside] + k] = words[inside] >> np.uint64(k * width) & mask
    return out[:total]


class WordEncoder:
    """Ids of whole texts by a ``tokenizers`` file that ignores case and white space and
    splits letters from punctuation.

    Nothing in such a text reaches across a space or line end, so each stretch
    between them is encoded once and remembered, up to a bounded number.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share the cores already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many each text has."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        folded = FOLDED[data]
        # A special token must not arise from capitals.
        for row in np.unique(np.searchsorted(offsets, _places(data, b"<|"), side="right")) - 1:
            own = slice(offsets[row], offsets[row + 1])
            folded[own] = data[own]
        begins = folded == ord(" ")
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.r_[starts, len(data)]), pa.py_buffer(folded)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        self.learn([w for w in distinct if w not in self.known])
        coded = [self.known[w] for w in distinct]
        for word in filter(lambda w: len(w) > LONGEST_REMEMBERED, distinct):
            del self.known[word]
        forget(self.known, REMEMBERED)

        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        pool, firsts, word = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.r_[0, np.cumsum(sizes[word])]
        ids = pool[np.repeat(firsts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.searchsorted(starts, offsets)])

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``.  Punctuation after letters is encoded apart, since
        many words differ in nothing else."""
        ended = {}
        for word in words:
            stem = word.rstrip(string.punctuation)
            if len(stem) < len(word) and stem.removeprefix(" ").lower().isalpha():  # some capitals become a letter and a mark
                ended[word] = stem, word[len(stem):]
        new = {part for parts in ended.values() for part in parts}
        new.update(filterfalse(ended.__contains__, words))
        new = list(filterfalse(self.known.__contains__, new))
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((w, array("I", c.ids).tobytes()) for w, c in zip(new, coded))
        self.known.update((w, self.known[stem] + self.known[end]) for w, (stem, end) in ended.items())


def _places(data: np.ndarray, pair: bytes) -> np.ndarray:
    """Where the two bytes of ``pair`` follow each other."""
    return np.flatnonzero((data[:-1] == pair[0]) & (data[1:] == pair[1]))


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, made once in each Python process, so tasks share what it knows."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` in ascending doc_id order and write token files to ``path``."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, shard = word_encoder(tokenizer_file), 0, TaskContext.get().partitionId()
        for batch in bounded(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            words, offsets = pack(np.insert(ids, np.cumsum(counts), end_id))
            counts += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([offsets.tobytes()]), pa.array([words.tobytes()])],
                ["shard", "before", "doc_ids", "counts", "offsets", "words"])
            before += int(counts.sum())

    (texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(write, "shard int, before long, doc_ids array<long>, counts array<long>, offsets binary, words binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files: ``doc_id``, the number of ids before it
    (``start``), its ``n_tokens`` and the CRC-32 of its ids as 32-bit integers."""
    chunks = spark.read.parquet(path)
    # One row per file, so small enough for every task.
    sizes = chunks.groupBy("shard").agg(F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["counts"])
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["offsets"], np.uint32),
                             int(ends[-1])).astype("<u4")
                begins = ends - row["counts"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["before"] + row["first"], pa.int64()),
                     pa.array(row["counts"], pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return chunks.join(F.broadcast(starts), "shard").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and return what the files hold of each.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file)
    return read_token_files(spark, path)
