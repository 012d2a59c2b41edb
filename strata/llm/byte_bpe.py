"""Byte-level byte-pair encoding from a file of ranks, and decoding back to the exact bytes.

The tokenizers library works on characters, so every byte is shown to it as a visible
character. Texts are encoded in Arrow batches. Decoding reads each id's bytes from a
table; a character split over several tokens is whole again once the bytes are joined.

Null and empty texts have no ids. Strings that look like special tokens are plain text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tokens import PieceEncoder, cut_before_words, tokenizer_path
from strata.llm.words import slices
from strata.session import table_path

#: Cuts text into pieces that are merged separately: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"


def byte_characters() -> list[str]:
    """The visible character for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one file of ranks."""

    def __init__(self, path: str):
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = read_ranks(path)
        shown = byte_characters()
        name = {token: "".join(shown[b] for b in token) for token in ranks}
        # Any two neighbours whose joined bytes are a token may merge, lowest rank first.
        merges = [(name[token[:i]], name[token[i:]]) for token in sorted(ranks, key=ranks.get)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        tokenizer = Tokenizer(models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.tokenizer = tokenizer
        self.encode = PieceEncoder(cut_before_words, lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts)])
        self.table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.table[rank] = token

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token begins in the text's bytes; one more entry for the end."""
        return np.cumsum([0, *(len(self.table[i]) for i in ids.tolist())])


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per file and process; building it takes about a second."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``ids``, 32-bit little-endian token ids in one binary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for part in slices(batch):
                rows = bpe.encode(part.column("text"))
                packed = [rows.row(i).astype("<u4").tobytes() for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                decoded = [bpe.decode(np.frombuffer(ids.as_py() or b"", dtype="<u4")) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the bytes decoded from these."""
    path = tokenizer_path(RANKS)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return decode_texts(encode_texts(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
