"""Token-id files: a corpus as compressed id blocks in document order.

A file holds blocks one after the other. A block is whole documents worth
``BLOCK_IDS`` ids or a little more, coded on
its own by ``id_coder`` and guarded by a checksum, so a damaged block spoils
no other. Layout, little-endian:

    magic ``TIDS`` | documents u32 | ids u64 | vocabulary u32 | index bytes u32 | coded bytes u32 | crc32 u32
    index (zlib): i64 document ids, u8 flags (1: the id is not NULL), u64 ids per document
    coded ids
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from adyield.llm.frames import byte_slices, create_file, new_folder, open_file, texts_of, written
from adyield.llm.id_coder import decode_ids, encode_ids

HEAD = struct.Struct("<4sIQIIII")
BLOCK_IDS = 1 << 21
# A run of blanks or line ends always begins a token, so texts can be cut there,
CUTS = re.compile(r"[ \n]+[^ \n]*|[^ \n]+")
# unless other white space stands next to it, which may join the run.
OTHER_BLANKS = re.compile(r"[^\S \n]")
CUT = "\x01"
CACHED_WORDS = 1_000_000
JOINED_WORDS = 1000


class IdEncoder:
    """A byte-level tokenizer that encodes each distinct word once."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        # Texts that hold the string of a special token go through whole.
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.size = self.tokenizer.get_vocab_size()
        # The vocabulary writes each byte of a token as one character.
        self.widths = np.array([len(self.tokenizer.id_to_token(i)) for i in range(self.size)])
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], uncut: set[str]) -> None:
        """Encode new words; those that begin with a blank and end without one go through in long runs."""
        joined = [w for w in words if w and w[0] in " \n" and w[-1] not in " \n" and w not in uncut]
        runs = [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        for run, ids in zip(runs, self._ids(["".join(r) for r in runs])):
            ends = np.cumsum([len(w.encode()) for w in run])
            cuts = (4 * np.searchsorted(np.cumsum(self.widths[ids]), ends) + 4).tolist()
            packed = ids.tobytes()
            self.known.update(zip(run, (packed[a:b] for a, b in zip([0, *cuts], cuts))))
        alone = list(set(words).difference(joined))
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        marked = []
        for text in texts:
            if CUT in text or OTHER_BLANKS.search(text) or self.special.search(text):
                marked.append([text])
            elif "  " in text or "\n\n" in text or " \n" in text or "\n " in text:
                marked.append(CUTS.findall(text))
            else:
                marked.append(None)
        plain = pa.array([t if m is None else "" for t, m in zip(texts, marked)], pa.large_string())
        for blank in " \n":
            plain = pc.replace_substring(plain, blank, CUT + blank)
        cut = pc.split_pattern(plain, CUT)
        if any(m is not None for m in marked):
            cut = pa.array([c if m is None else m for c, m in zip(cut.to_pylist(), marked)], pa.large_list(pa.large_string()))
        found = cut.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:  # frequent words are among those of any slice
            self.known = {w: self.known[w] for w in words if w in self.known}
        uncut = {m[0] for m in marked if m is not None and len(m) == 1}
        self._learn([w for w in words if w not in self.known], uncut)
        packed = [self.known[w] for w in words]
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        flat, starts = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(lengths) - lengths
        order = found.indices.to_numpy()
        taken = lengths[order]
        ends = np.cumsum(taken)
        ids = flat[np.repeat(starts[order] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends))[cut.offsets.to_numpy()]
        return ids, np.diff(bounds)


@functools.lru_cache(maxsize=2)
def encoder_for(definition: bytes) -> IdEncoder:
    """One encoder per worker process and tokenizer."""
    return IdEncoder(definition)


def pack_block(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, vocabulary: int) -> bytes:
    """One block of whole documents."""
    index = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + bytes(d is not None for d in doc_ids)
    index = zlib.compress(index + np.array(lengths, "<u8").tobytes())
    coded = encode_ids(ids, vocabulary)
    head = HEAD.pack(b"TIDS", len(doc_ids), len(ids), vocabulary, len(index), len(coded), zlib.crc32(index + coded))
    return head + index + coded


def read_blocks(stream):
    """Yield (document ids, ids per document, all ids) of each block; raise ValueError for a damaged one."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size:
            raise ValueError("the file ends inside a block's head")
        magic, docs, count, vocabulary, index_size, coded_size, crc = HEAD.unpack(head)
        body = stream.read(index_size + coded_size) if magic == b"TIDS" else b""
        if len(body) != index_size + coded_size or magic != b"TIDS" or zlib.crc32(body) != crc:
            raise ValueError("a block is damaged: its magic, length or checksum is wrong")
        index = zlib.decompress(body[:index_size])
        doc_ids = np.frombuffer(index, "<i8", docs).tolist()
        doc_ids = [d if flag else None for d, flag in zip(doc_ids, index[8 * docs : 9 * docs])]
        yield doc_ids, np.frombuffer(index, "<u8", docs, 9 * docs).astype(np.int64), decode_ids(body[index_size:], count, vocabulary)


def write_token_files(docs: DataFrame, definition: bytes, end_id: int, files: int) -> DataFrame:
    """Encode every whole ``text``, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns one row per file: ``part`` (files in order), ``path``, ``n_docs``
    and ``n_ids``. NULL document ids come first; rows that share an id are
    ordered by text; a NULL or empty text is written as the end id alone. An
    empty table gives no files.
    """
    spark = docs.sparkSession
    folder, shipped = new_folder(spark, "token-ids"), spark.sparkContext.broadcast(definition)

    def write(batches):
        encoder, part, path = encoder_for(shipped.value), TaskContext.get().partitionId(), None
        # A repeated attempt writes a file of its own; only the rows of finished attempts are kept.
        doc_ids, lengths, coded, held, total, n_docs = [], [], [], 0, 0, 0

        def flush():
            out.write(pack_block(doc_ids, np.concatenate(lengths), np.concatenate(coded), encoder.size))

        for batch in batches:
            for rows in byte_slices(batch, "text"):
                if path is None:
                    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tids"
                    out = create_file(path)
                ids, counts = encoder.encode(texts_of(rows))
                doc_ids += rows.column("doc_id").to_pylist()
                coded.append(np.insert(ids, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                held += len(coded[-1])
                if held >= BLOCK_IDS:
                    flush()
                    total, n_docs = total + held, n_docs + len(doc_ids)
                    doc_ids, lengths, coded, held = [], [], [], 0
        if path is not None:
            if doc_ids:
                flush()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "path": [path],
                "n_docs": [n_docs + len(doc_ids)], "n_ids": [total + held],
            })

    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(write, "part int, path string, n_docs long, n_ids long"), "token-id-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read files listed by ``write_token_files``: ``doc_id``, ``start`` (ids before the document) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    # One row per file, so the running sum is over a short list.
    placed = files.withColumn(
        "start", F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_file(path) as stream:
                    for doc_ids, lengths, ids in read_blocks(stream):
                        ends = np.cumsum(lengths)
                        begins, packed = ends - lengths, ids.astype("<u4").tobytes()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids, pa.int64()),
                            "start": pa.array(start + begins),
                            "ids": pa.array([packed[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                        })
                        start += len(ids)

    spread = placed.select("path", "start").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
