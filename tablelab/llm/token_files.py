"""Token-id shard files with constant-time access by document.

``write_tokens`` orders documents by id, encodes them with a tokenizers file and writes raw ids, one
after the other, to one payload file per shard (two bytes an id while the vocabulary allows, else four,
little-endian). Beside the payload lie three small tables: ``places`` (where each document's ids are),
``shards`` (file and first position of each shard) and ``index`` (see ``key_index``). ``read_tokens``
finds documents by key through the index and reads only their bytes.

Every attempt of a task writes a file of its own name and only the rows of the attempt that succeeded
name their file, so lost executors and repeated tasks do no harm.

Defined results: a null text counts as empty, so its document holds the end id alone; rows that share an
id lie one after the other and are told apart by ``copy`` (0, 1, ...); a null id comes first.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.llm import key_index
from tablelab.llm.common import whole

TOKENIZER_FILE = "word_bpe_49k.json"
KEY = ["id", "copy"]
#: Characters encoded at a time, words remembered, and words handed to the tokenizer as one string.
BLOCK_CHARS, MEMO, JOINED = 2_000_000, 1_200_000, 64
#: Marks that may end a word; none of them is part of a contraction.
MARKS = ".,;:!?*#$%&|"
#: Letters before this one stay single letters when the tokenizer normalises them.
SIMPLE = "\u0130"


@lru_cache(2)
def _tokenizer(path: str):
    """The tokenizer, which of its ids end a word, and a memo of encoded words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    ends = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    return tokenizer, ends, {"": b""}


def _folded(text: str) -> str:
    """The text in lower case where the tokenizer surely does the same, so that fewer words differ.

    Letters beyond Latin-1 are left to the tokenizer, and so are its special tokens, which it knows in
    lower case only.
    """
    if not text.isascii():
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
    return text if "<|" in text else text.lower()


def _stem(word: str) -> str:
    """The word without the marks at its end, which the tokenizer always splits off after a letter or digit."""
    stem = word.rstrip(MARKS)
    return stem if stem and stem[-1].isalnum() and stem[-1] < SIMPLE else word


def encode_block(texts: list[str], path: str, kind: str) -> list[bytes]:
    """The ids of each text. The tokenizer never joins across a blank, so it sees each distinct word once."""
    tokenizer, ends, memo = _tokenizer(path)
    words = [_folded(t).replace("\n", " ").split(" ") for t in texts]
    if len(memo) > MEMO:
        memo.clear()
        memo[""] = b""
    new = {w: _stem(w) for w in set().union(*words) if w not in memo}
    parts = {p for w, stem in new.items() for p in (stem, w[len(stem):]) if p not in memo}
    # Words of letters alone are encoded many at a time, and told apart by the ids that end a word.
    plain = [p for p in parts if p.isalpha() and max(p) < SIMPLE]
    groups = [plain[i:i + JOINED] for i in range(0, len(plain), JOINED)]
    groups += [[p] for p in parts.difference(plain)]
    for group, coded in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
        ids = np.array(coded.ids, kind)
        if len(group) == 1:
            memo[group[0]] = ids.tobytes()
        else:
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, ((np.flatnonzero(ends[ids]) + 1) * ids.itemsize).tolist(), strict=True):
                memo[word], start = raw[start:end], end
    for word, stem in new.items():
        if word not in memo:
            memo[word] = memo[stem] + memo[word[len(stem):]]
    return [b"".join(map(memo.__getitem__, row)) for row in words]


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shards: int,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as token files with their tables under ``folder``."""
    spark = docs.sparkSession
    size = _tokenizer(tokenizer_path)[0].get_vocab_size(with_added_tokens=True)
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    end, width = np.array([end_id], kind).tobytes(), int(kind[-1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, last, copy = TaskContext.get().partitionId(), 0, object(), 0
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        store, path = open_folder(folder)
        store.create_dir(f"{path}/payload", recursive=True)
        with store.open_output_stream(f"{path}/payload/{name}") as out:
            for batch in batches:
                counts = []
                for block in _blocks(batch["text"]):
                    coded = encode_block(block, tokenizer_path, kind)
                    counts += [len(ids) // width + 1 for ids in coded]
                    out.write(b"".join([ids + end for ids in coded]))
                copies = []
                for key in batch["id"].to_pylist():
                    copy = copy + 1 if key == last else 0
                    last = key
                    copies.append(copy)
                ends = start + np.cumsum(counts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(copies, pa.int32()), pa.array([shard] * len(copies), pa.int32()),
                     pa.array(ends - counts, pa.int64()), pa.array(counts, pa.int64()), pa.array([name] * len(copies))],
                    ["id", "copy", "shard", "start", "n_tokens", "file"])
                start = int(ends[-1]) if len(ends) else start

    rows = (docs.select(F.col(id_col).cast("long").alias("id"), whole(text_col).alias("text"))
            .repartitionByRange(shards, "id").sortWithinPartitions("id", "text"))
    rows.mapInArrow(write, "id long, copy int, shard int, start long, n_tokens long, file string").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    sizes = places.groupBy("shard", "file").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", "file", "tokens", "rows", F.lit(width).alias("width"),
                 F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base")).write.parquet(f"{folder}/shards")
    key_index.build_index(places, KEY, places.count()).write.parquet(f"{folder}/index")


def keys(spark: SparkSession, folder: str) -> DataFrame:
    """The keys of all stored documents."""
    return spark.read.parquet(f"{folder}/places").select(*KEY)


def read_tokens(wanted: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents whose keys (``id``, ``copy``) are in ``wanted``.

    Returns id, copy, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (binary,
    little-endian unsigned 32-bit). Keys that were never stored give no row.
    """
    spark = wanted.sparkSession
    index, files = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/shards")
    buckets = max(1, (files.agg(F.sum("rows")).first()[0] or 0) // key_index.BUCKET_KEYS)
    found = key_index.look_up(wanted, KEY, index, buckets).join(files.select("shard", "file", "width", "base"), "shard")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, source = None, None
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows, ids = batch.slice(part, 500), []
                for file, width, start, n in zip(*[rows[c].to_pylist() for c in ("file", "width", "start", "n_tokens")]):
                    if file != name:
                        name, source = file, store.open_input_file(f"{path}/payload/{file}")
                    ids.append(np.frombuffer(source.read_at(n * width, start * width), f"<u{width}").astype("<u4").tobytes())
                starts = np.add(rows["start"].to_numpy(), rows["base"].to_numpy())
                yield pa.RecordBatch.from_arrays([rows["id"], rows["copy"], pa.array(starts), rows["n_tokens"],
                                                  pa.array(ids, pa.binary())], ["id", "copy", "start", "n_tokens", "ids"])

    near = found.repartition("shard").sortWithinPartitions("shard", "start")
    return near.mapInArrow(read, "id long, copy int, start long, n_tokens long, ids binary")
