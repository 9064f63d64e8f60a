"""Tokenised corpora as shard files that can be searched without unpacking.

Documents are put in order of their ids by a range shuffle; each task encodes
its range and writes shards of a bounded number of tokens. A shard is one
file: the document ids and lengths, then a wavelet matrix of the token ids
(:mod:`povista.llm.wavelet`). The manifest names the shards whose write was
finished, so files of failed or repeated tasks are never read.

Defined results: a null text is an empty document, which still has its end id;
rows with a null id come first; rows that repeat an id stand in order of text.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from povista.llm.tables import one_task_each, pass_in_small_batches, shared_folder, written
from povista.llm.wavelet import WaveletMatrix
from povista.llm.words import text_slices

SHARD_TOKENS = 1 << 21
#: Distinct parts of words after which a worker starts a new memory of their ids, about 200 bytes each.
REMEMBERED = 200_000
#: Text encoded at a time; a longer text is encoded alone.
ENCODED_BYTES = 10 << 20
#: Distinct words that are taken apart at a time.
WORDS_AT_A_TIME = 1 << 14


#: Words of ASCII marks and Latin-1 letters. Those with an apostrophe are left out, as are those with ``<``, which may begin a special token.
_LATIN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
#: Parts of such words in lower case, which stand on a line each: letters, digits one by one, runs of marks, and the ends of lines.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|\n|[^\na-z0-9ß-öø-ÿ]+")
#: A part that needs no normalising or splitting before the tokenizer's model.
_SINGLE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
_MARKS = "!\"#$%&()*+,-./:;=?@[]^_{|}~"


def marks_apart(word: str) -> list[str]:
    """A word in any script and the marks at its end, if their ids, one after another, are those of the whole."""
    core = word.rstrip(_MARKS)
    # The last letter may turn into a letter and an accent, which would belong to the marks.
    apart = "<" not in word and len(core) < len(word) and core[-1:].lower()[-1:].isalpha()
    return [core, word[len(core):]] if apart else [word]


class Remembered(dict):
    """Values worked out when they are first asked for, unless the memory ``before`` this one has them."""

    def __init__(self, make, before: dict | None = None):
        self.make, self.before = make, before or {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def renewed(self) -> "Remembered":
        """An empty memory that still knows what this one holds, but not what came before it."""
        self.before = {}
        return Remembered(self.make, self)


class WordEncoder:
    """Ids of whole texts from a ``tokenizers`` file, each distinct word of a slice looked up once.

    Words are encoded apart if the tokenizer drops white space before it splits
    words, and in parts if it splits them as ``_PARTS`` does; both are checked
    against the library when the encoder is made.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.parts = Remembered(self._part_ids)
        trial = "A word, another\n\tWORD's end.  2 x. 7, ab12## c-d_e *** 19.5 (Überall), qxzvkw"
        whole, words = self._ids(trial), trial.split()
        self.by_word = whole == b"".join(map(self._ids, words))
        self.by_part = whole == b"".join(self._ids_by_part(pa.array(words)).to_pylist())

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _part_ids(self, part: str) -> bytes:
        spelled = part
        if not (part.isascii() and part.isalpha() and part.islower()):
            if not _SINGLE.fullmatch(part):
                return self._ids(part)
            spelled = part.translate(self.spelling)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def _ids_by_part(self, words: pa.Array) -> pa.Array:
        """The ids of each word, those of Latin letters taken apart all at once."""
        latin = pc.match_substring_regex(words, _LATIN)
        lines = "".join([f"{w}\n" for w in words.filter(latin).to_numpy(zero_copy_only=False)])
        parts = _PARTS.findall(lines.lower())
        ids = pa.array([b"" if p == "\n" else self.parts[p] for p in parts], pa.large_binary())
        # The ids of a word's parts lie one after another, so only the ends of words are kept.
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[[0] + [i for i, p in enumerate(parts, 1) if p == "\n"]]
        joined = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
        others = words.filter(pc.invert(latin)).to_pylist()
        others = pa.array([b"".join([self.parts[p] for p in marks_apart(w)]) for w in others], pa.large_binary())
        order = np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([joined, others]).take(pa.array(np.argsort(order)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            return [self._ids(t) for t in texts.to_pylist()]
        if len(self.parts) > REMEMBERED:
            self.parts = self.parts.renewed()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        look_up = self._ids_by_part if self.by_part else lambda some: pa.array(map(self._ids, some.to_pylist()), pa.large_binary(), size=len(some))
        known = [words.dictionary.slice(i, WORDS_AT_A_TIME) for i in range(0, len(words.dictionary), WORDS_AT_A_TIME)]
        ids = pa.concat_arrays([pa.array([], pa.large_binary()), *map(look_up, known)]).take(words.indices)
        # The ids of all words lie one after another; each text's are cut out.
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_shard(path: str, ids: list, lengths: list[int], tokens: np.ndarray) -> None:
    """Write documents (ids, numbers of tokens, all their tokens) as one file."""
    head = pa.record_batch([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64())], ["id", "tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, head.schema) as out:
        out.write_batch(head)
    head = zlib.compress(sink.getvalue().to_pybytes(), 1)
    files, name = fs.FileSystem.from_uri(path)
    with files.open_output_stream(name) as out:
        out.write(struct.pack("<Q", len(head)) + head)
        out.write(WaveletMatrix.build(tokens).to_bytes())


def read_shard(path: str) -> tuple[pa.RecordBatch, WaveletMatrix]:
    """Documents (id, tokens) of a shard and its searchable token ids."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_stream(name) as source:
        data = source.read()
    size = struct.unpack_from("<Q", data)[0]
    head = pa.ipc.open_stream(zlib.decompress(data[8:8 + size])).read_all().combine_chunks()
    return head.to_batches()[0] if len(head) else pa.RecordBatch.from_pylist([], head.schema), WaveletMatrix.from_bytes(data[8 + size:])


def _write(folder: str, tokenizer: str, end_id: int, shard_tokens: int):
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer).encode, TaskContext.get().partitionId()
        ids, parts, lengths, held, number = [], [], [], 0, 0
        # What earlier tasks of this worker have left unused.
        pa.default_memory_pool().release_unused()

        def shard() -> pa.RecordBatch:
            nonlocal ids, parts, lengths, held, number
            # Arrow keeps what it has freed; the shard needs that memory, and so do later tasks.
            pa.default_memory_pool().release_unused()
            path = f"{folder}/{task:06d}-{number:06d}-{uuid.uuid4().hex[:8]}.wvmx"
            write_shard(path, ids, lengths, np.frombuffer(b"".join(parts), np.uint32))
            row = pa.RecordBatch.from_pydict({"task": [task], "number": [number], "path": [path], "documents": [len(ids)], "tokens": [held]})
            ids, parts, lengths, held, number = [], [], [], 0, number + 1
            return row

        for b in batches:
            for first, last, *_ in text_slices(b.column("text"), ENCODED_BYTES):
                some = b.slice(first, last - first)
                for own, tokens in zip(some.column("id").to_pylist(), encode(some.column("text"))):
                    ids.append(own)
                    parts.append(tokens + end)
                    lengths.append(len(tokens) // 4 + 1)
                    held += lengths[-1]
                    if held >= shard_tokens:
                        yield shard()
        if ids:
            yield shard()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write all documents as shards and return the manifest (path, documents, tokens, start).

    ``start`` is the number of tokens in all shards before this one. The
    tokenizer file must be readable by every worker.
    """
    pass_in_small_batches(docs.sparkSession)
    folder = shared_folder(docs.sparkSession, "tokens")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = written(ordered.mapInArrow(_write(folder, tokenizer, end_id, shard_tokens),
                                        "task long, number long, path string, documents long, tokens long"), "manifest")
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, key: str = "doc_id", with_tokens: bool = False) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, and its ``tokens`` if asked for, from the shards."""
    schema = f"`{key}` long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                docs, matrix = read_shard(path)
                ids, sizes = matrix.decode().astype("<u4"), docs.column("tokens").to_numpy()
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                data = memoryview(ids.tobytes())
                sums = [zlib.crc32(data[4 * i:4 * j]) for i, j in zip(cuts[:-1], cuts[1:])]
                columns = [docs.column("id"), pa.array(cuts[:-1] + start), pa.array(sizes), pa.array(sums, pa.int64())]
                if with_tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "ids_crc32", "tokens"][:len(columns)])

    return one_task_each(manifest.select("path", "start")).mapInArrow(run, schema)
