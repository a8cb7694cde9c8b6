"""Tokenised corpora as flat binary files that training jobs can memory-map.

A folder holds, for every partition ``p`` of the corpus in key order:

* ``p.ids``: token ids of all its documents, unsigned, little-endian, 16 bits wide where
  the vocabulary allows it, else 32;
* ``p.offsets``: where each document starts in the whole corpus and, last, where
  the partition ends, unsigned 64-bit, little-endian;
* ``p.keys``: the documents' keys, signed 64-bit; a null key is the smallest number.

Partitions are encoded independently.  Their token counts, summed up in order,
give the offset at which each one starts.
"""

from __future__ import annotations

import itertools
import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.columns import shuffles_removed
from lakeward.sinks.fs import qualified

NULL_KEY = np.iinfo("i8").min
# Pieces that a worker remembers before it starts to forget older ones.
CACHED_PIECES = 500_000
# Bytes of text that are encoded at a time; a longer text is on its own.
TEXT_BYTES = 1 << 23
# Marks that may follow a word without being part of it.
TAIL_MARKS = ".,;:!?%&()"


class PieceEncoder:
    """Token ids of texts, remembering those of pieces seen before.

    Byte-level vocabularies split a text before every single blank that stands
    between two other characters, and encode what lies between on its own.
    Cutting there gives the ids of the whole text, and most pieces recur.  Texts
    with any other blank are encoded as a whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark runs a task per core; threads inside each would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        ids = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self.width = 2 if ids < 1 << 16 else 4
        self.kind = "H" if self.width == 2 else "I"
        splits, model = json.loads(tokenizer_json)["pre_tokenizer"] or {}, self.tokenizer.model
        self.by_words = splits.get("type") == "ByteLevel" and splits.get("use_regex") and self.tokenizer.normalizer is None
        self.word_ids = lambda word: array(self.kind, [token.id for token in model.tokenize("\u0120" + word)]).tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {"": b""}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as numbers of ``width`` bytes.

        Special tokens in a text get ids of their own, as the tokenizer gives them.
        """
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.kind, e.ids).tobytes() for e in found]

    def _after_blank(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a blank before it."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        missing = [piece for piece in pieces if piece not in known]
        known.update((piece, older[piece]) for piece in missing if piece in older)
        new = [piece for piece in missing if piece not in older]
        if self.by_words:
            new = [*itertools.filterfalse(self._learn_word, new)]
        known.update(zip(new, self._encoded([" " + piece for piece in new])))
        return [*map(known.__getitem__, pieces)]

    def _learn_word(self, piece: str) -> bool:
        """Remember a piece that is one plain word with marks after it, if it is one.

        The usual rules of byte-level vocabularies split such a piece right behind its letters,
        so the model can take the word as it is (with its mark for a blank), and the few
        different tails are encoded once.
        """
        word = piece.rstrip(TAIL_MARKS)
        if not (word.isascii() and word.isalpha()):
            return False
        tail = piece[len(word):]
        if tail not in self.tails:
            self.tails[tail] = self._encoded([tail])[0]
        self.known[piece] = self.word_ids(word) + self.tails[tail]
        return True

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each followed by ``end_id``, and their number for each text."""
        texts = texts.fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds, pieces = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        distinct, codes = pieces.dictionary.to_pylist(), pieces.indices.to_numpy().astype("i8")
        odd = np.array([not piece or piece[0].isspace() or piece[-1].isspace() for piece in distinct])
        first, sizes = bounds[:-1], np.diff(bounds)
        whole = np.logical_or.reduceat(odd[codes], first)
        heads = [text if entire else distinct[code] for text, entire, code in zip(texts.to_pylist(), whole, codes[first])]
        kind = np.dtype("<u2" if self.width == 2 and end_id < 1 << 16 else "<u4")
        parts = self._after_blank(distinct) + self._encoded(heads)
        table = np.frombuffer(b"".join(parts), f"<u{self.width}").astype(kind)
        lengths = np.array([*map(len, parts), self.width]) // self.width
        table, begins = np.append(table, kind.type(end_id)), np.cumsum(lengths) - lengths

        # What each text consists of: its head, its other pieces unless the head is all of it, the end.
        codes[first] = len(distinct) + np.arange(len(texts))
        kept = ~np.repeat(whole, sizes)
        kept[first] = True
        ends = np.cumsum(np.where(whole, 1, sizes))
        codes = np.insert(codes[kept], ends, len(parts))
        counts = lengths[codes]
        places = np.arange(counts.sum()) + np.repeat(begins[codes] - np.cumsum(counts) + counts, counts)
        return table[places], np.add.reduceat(counts, np.append(0, ends + np.arange(1, len(texts) + 1))[:-1])


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> PieceEncoder:
    """The encoder that all tasks of a Python worker share, with the pieces it knows."""
    return PieceEncoder(tokenizer_json)


def _widened(ids: bytes | memoryview) -> bytes:
    """16-bit ids as 32-bit ones."""
    return np.frombuffer(ids, dtype="<u2").astype("<u4").tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` in ascending key order into ``folder``; returns its list of files.

    ``folder`` is a new folder in shared storage and ``tokenizer_json`` the
    contents of a tokenizer file.  Each document ends with ``end_id``; null
    texts are empty.  Null keys come first, and rows with equal keys follow in the
    order of their texts.  The list has one row per partition: ``part``, ``file``, ``width`` (bytes
    of an id), ``base`` (tokens before it), ``n_tokens`` and ``n_docs``.  Every attempt at a
    task writes files of its own and the list names those of the attempt that
    counted, so lost executors and repeated tasks do no harm.
    """
    spark, folder = docs.sparkSession, qualified(docs.sparkSession, folder)
    listed = "part long, file string, width long, n_tokens long, n_docs long, base long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part, name = task.partitionId(), f"{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        encoder, lengths = encoder_of(tokenizer_json), []
        with store.open_output_stream(f"{path}/{name}.ids") as ids, store.open_output_stream(f"{path}/{name}.keys") as keys:
            for batch in batches:
                texts = batch.column(1)
                sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
                for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1):
                    if len(rows):
                        found, counts = encoder.encode(texts.slice(rows[0], len(rows)), end_id)
                        ids.write(found.tobytes())
                        lengths += counts.tolist()
                keys.write(batch.column(0).fill_null(NULL_KEY).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
        width = 2 if encoder.width == 2 and end_id < 1 << 16 else 4
        with store.open_output_stream(f"{path}/{name}.lengths") as out:
            out.write(np.array(lengths, dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "file": name, "width": width, "n_tokens": sum(lengths), "n_docs": len(lengths)}])

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{path}/{row['file']}.lengths") as lengths:
                    ends = np.cumsum(np.frombuffer(lengths.read(), dtype="<u8"), dtype="<u8")
                with store.open_output_stream(f"{path}/{row['file']}.offsets") as out:
                    out.write((np.append(np.uint64(0), ends) + np.uint64(row["base"])).astype("<u8").tobytes())
            yield batch

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(partitions, "key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    with shuffles_removed(spark):
        written = sorted(ordered.mapInArrow(write, listed.removesuffix(", base long")).collect())
    bases = [0, *accumulate(row.n_tokens for row in written)]
    files = spark.createDataFrame([(*row, base) for row, base in zip(written, bases)], listed)
    spread = files.repartition(max(1, len(written)), "part")
    return spark.createDataFrame(spread.mapInArrow(offsets, listed).collect(), listed)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of a token folder: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as 32-bit numbers, whatever their width in the files.

    Local files are memory-mapped, so a document costs only the pages it lies
    in; other stores are read file by file.
    """
    folder = qualified(files.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def contents(name: str) -> pa.Buffer:
            if isinstance(store, fs.LocalFileSystem) and store.get_file_info(name).size:
                return pa.memory_map(name).read_buffer()
            with store.open_input_file(name) as source:
                return source.read_buffer()

        for batch in batches:
            for name, width in zip(batch.column("file").to_pylist(), batch.column("width").to_pylist()):
                ids, keys, starts = (contents(f"{path}/{name}.{kind}") for kind in ("ids", "keys", "offsets"))
                starts = np.frombuffer(starts, dtype="<u8")
                places = ((starts - starts[0]) * np.uint64(width)).astype("i8")
                data = memoryview(ids)
                sums = [zlib.crc32(data[a:b] if width == 4 else _widened(data[a:b])) for a, b in zip(places[:-1], places[1:])]
                keys = np.frombuffer(keys, dtype="<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_KEY), pa.array(starts[:-1].astype("i8")),
                     pa.array(np.diff(places) // width), pa.array(sums, "int64")],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count()), "part").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
