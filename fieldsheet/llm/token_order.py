"""Token sequences written in training order.

Texts become token ids, packed into sequences of one fixed length. A keyed permutation
then gives every sequence its place in the whole training run. The permutation is computed
from a sequence's number alone, so no list of places is ever sorted in one task or held in
memory, and a run that stops can find where to go on.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsheet.llm.batches import small_batches
from fieldsheet.session import full_uri, last_table, materialize, scratch_path
from fieldsheet.sources import read_table

#: How the public rank files split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts in which no two white-space characters meet; it needs no lookahead.
PLAIN_PIECES = PIECES.replace(r"|\s+(?!\S)", "")
WHITE_RUN = re.compile(r"\s\s")
#: Code points encoded at a time, a bound on the memory that one long text takes.
BLOCK = 1 << 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=1)
def _encoders(ranks: bytes) -> tuple:
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tuple(
        tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (PIECES, PLAIN_PIECES)
    )


def _blocks(text: str) -> Iterator[str]:
    """Cut a long text before spaces that follow a letter, where no token crosses."""
    at = 0
    while len(text) - at > BLOCK:
        cut = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])").search(text, at + BLOCK)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, ranks: bytes) -> list[int]:
    """Token ids of a whole text."""
    full, plain = _encoders(ranks)
    return [i for part in _blocks(text) for i in (full if WHITE_RUN.search(part) else plain).encode_ordinary(part)]


def pack_sequences(docs: DataFrame, text: str, ranks: bytes, length: int, end_token: int) -> DataFrame:
    """Return ``part``, ``k`` and ``tokens``: sequences of exactly ``length`` 16-bit ids, each deflated.

    The texts that a task reads follow each other, each closed by ``end_token``, and are
    cut every ``length`` ids. End tokens fill the last sequence of a task. NULL and empty
    texts add nothing.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, k, held = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")
        for batch in batches:
            ids = [np.array([*encode(t, ranks), end_token], "<u2") for t in batch["text"] if t]
            held = np.concatenate([held, *ids])
            full = len(held) // length
            rows = [zlib.compress(row.tobytes(), 1) for row in held[: full * length].reshape(full, length)]
            yield pd.DataFrame({"part": part, "k": np.arange(k, k + full), "tokens": rows})
            k, held = k + full, held[full * length :].copy()
        if len(held):
            row = np.full(length, end_token, "<u2")
            row[: len(held)] = held
            yield pd.DataFrame({"part": [part], "k": [k], "tokens": [zlib.compress(row.tobytes(), 1)]})

    return docs.select(F.col(text).alias("text")).mapInPandas(pack, "part int, k long, tokens binary")


def permute(index: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """Place of each number below ``total`` in a permutation of 0 to ``total - 1`` that ``key`` picks.

    A Feistel network permutes the next larger power of four. Numbers that land at
    ``total`` or above go through it again until they come back into range.
    """
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.Generator(np.random.PCG64(key)).integers(0, 1 << 63, rounds, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        return (left << np.uint64(half)) | right

    out = once(np.asarray(index).astype(np.uint64))
    while (astray := out >= total).any():
        out[astray] = once(out[astray])
    return out.astype(np.int64)


def training_order(sequences: DataFrame, key: int, per_shard: int) -> DataFrame:
    """Return ``slot``, ``shard``, ``position`` and ``tokens``, in order of ``slot``.

    Slots run from 0 without a gap. Shard s holds the slots from ``s * per_shard`` on, and
    ``position`` counts within it, so a record lies at ``position`` times its length in bytes.
    ``sequences`` is read more than once and should be a written table.
    """
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    placed = sequences.join(F.broadcast(offsets), "part").select(slot(F.col("first") + F.col("k")).alias("slot"), "tokens")
    shard = F.floor(F.col("slot") / per_shard)
    placed = placed.select("slot", shard.alias("shard"), (F.col("slot") % per_shard).alias("position"), "tokens")
    return placed.repartitionByRange("shard").sortWithinPartitions("slot")


def _store(directory: str) -> tuple:
    """File system of a path or URI, and the path within it."""
    from pyarrow import fs

    if directory.startswith("file:"):
        return fs.LocalFileSystem(), unquote(re.sub("^file:/+", "/", directory))
    return fs.FileSystem.from_uri(directory) if "://" in directory else (fs.LocalFileSystem(), directory)


def write_shards(ordered: DataFrame, directory: str) -> DataFrame:
    """Write each shard as one file of equally long records; return ``shard``, ``path`` and ``records``.

    ``directory`` is a path or URI that every executor can write. A file gets its name when
    it is complete, so a task that is lost and run again leaves whole shards only.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(directory)
        store.create_dir(root, recursive=True)
        shard, out, count, partial = None, None, 0, ""

        def close() -> pd.DataFrame:
            out.close()
            path = f"{root}/shard-{shard:08d}.bin"
            store.move(partial, path)
            return pd.DataFrame({"shard": [shard], "path": [path], "records": [count]})

        for batch in batches:
            for now, rows in batch.groupby("shard", sort=True):
                if now != shard:
                    if out:
                        yield close()
                    shard, count, partial = int(now), 0, f"{root}/.writing-{uuid.uuid4().hex}"
                    out = store.open_output_stream(partial)
                for row in rows["tokens"]:
                    out.write(row)
                count += len(rows)
        if out:
            yield close()

    return ordered.select("shard", "tokens").mapInPandas(write, "shard long, path string, records long")


def read_shards(shards: DataFrame, directory: str, length: int, per_shard: int) -> DataFrame:
    """Return ``slot``, ``shard``, ``position``, ``tokens`` and ``path`` of every record in the files of ``shards``.

    ``shards`` is what :func:`write_shards` returned for ``directory``, as a written table.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = _store(directory)
        for batch in batches:
            for shard, path, records in zip(batch["shard"], batch["path"], batch["records"]):
                with store.open_input_stream(path) as file:
                    for at in range(0, records, 1024):
                        data = file.read(2 * length * min(1024, records - at))
                        position = np.arange(at, min(at + 1024, records))
                        if len(data) != 2 * length * len(position):
                            raise OSError(f"{path} is shorter than its {records} records")
                        tokens = [data[i : i + 2 * length] for i in range(0, len(data), 2 * length)]
                        yield pd.DataFrame({"slot": shard * per_shard + position, "shard": shard, "position": position, "tokens": tokens, "path": path})

    spread = shards.repartition(max(1, shards.count()))  # the list is small, the files are not
    return spread.mapInPandas(read, "slot long, shard long, position long, tokens binary, path string")


def tokenize_in_training_order(
    docs: DataFrame, text: str, rank_file: str | None = None, length: int = 2048, key: int = 20240601, per_shard: int = 8192
) -> DataFrame:
    """Pack the texts of ``docs`` into token sequences and place them in training order.

    ``rank_file`` is a byte-pair rank file of fewer than 65,536 ids; by default the
    multilingual one in the directory that TOKENIZER_DIR names. The first free id ends a text.
    """
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass rank_file, or set TOKENIZER_DIR to the directory of the rank files")
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = f.read()
    end_token = max(int(line.split()[1]) for line in ranks.splitlines() if line) + 1
    sequences = materialize(pack_sequences(docs, text, ranks, length, end_token), "sequences")

    @F.pandas_udf("binary")
    def inflate(tokens: pd.Series) -> pd.Series:
        return tokens.map(zlib.decompress)

    # sequences are stored and moved deflated, which takes a third less disk
    return training_order(sequences, key, per_shard).withColumn("tokens", inflate("tokens"))


def write_token_shards(docs: DataFrame, text: str, length: int = 2048, per_shard: int = 8192) -> DataFrame:
    """Write the texts of ``docs`` as shard files in training order and return the records read from them.

    The files lie in a new directory under the checkpoint directory and stay there; ``path`` names them.
    """
    spark = docs.sparkSession
    directory = full_uri(spark, scratch_path(spark, "token-shards"))
    with small_batches(spark):
        ordered = lambda: tokenize_in_training_order(docs, text, length=length, per_shard=per_shard)
        shards = last_table(lambda: write_shards(ordered(), directory), "shard-list")
    return read_shards(shards, directory, length, per_shard)


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in shard files of token sequences in training order."""
    return write_token_shards(read_table(spark, tables_dir, "documents"), "text")


def write_training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write documents to shard files of token sequences in training order."""
    return write_token_shards(docs, "text")
