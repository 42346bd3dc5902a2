"""Packing tokenised documents into training sequences by vector best-fit.

A sequence has three budgets: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first into the sequence
whose leftover budgets suit them best, and only where every budget holds.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 0
# How a byte-level BPE tokenizer splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BESIDE_SPACE = re.compile(r"\s | \s")
KEPT_CHUNKS = 300_000
# Enough for the pieces of the longest text that a row can hold, 2 GB.
PIECE_BITS = 21


class _Chunks(dict):
    """Token ids, as bytes, of a space followed by a run without spaces; emptied when it has grown large."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KEPT_CHUNKS:
            self.clear()
        ids = self[chunk] = array("I", self.encoding.encode_ordinary(" " + chunk)).tobytes()
        return ids


class Tokenizer:
    """Reads a byte-level BPE tokenizer file and gives the ids that the file defines.

    The strings of its special tokens become those tokens where they stand in
    a text, as they do by default when the file is used directly.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["model"]["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        # Printable bytes stand for themselves in the file, the others for the code points from 256 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.chunks = _Chunks(self.encoding)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text as unsigned 32-bit numbers."""
        if any(x in text for x in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        if not text or BESIDE_SPACE.search(text) or text[0].isspace() or text[-1] == " ":
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        # Every space stands between two other characters, so the text can be cut before each one.
        first, *rest = text.split(" ")
        return np.frombuffer(np.array(self.encoding.encode_ordinary(first), np.uint32).tobytes()
                             + b"".join(map(self.chunks.__getitem__, rest)), np.uint32)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(text: str | Column, tokenizer: str | None = None, max_tokens: int = SEQUENCE_TOKENS) -> Column:
    """Token ids of a text and an end id, cut into pieces: an array of structs of piece, start, length and ids.

    Only a document of more than ``max_tokens`` ids is cut; then all pieces
    are full but perhaps the first.  ``ids`` holds little-endian unsigned
    32-bit numbers.  A null text is an empty one, which has only the end id.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def cut(column: pa.Array) -> pa.Array:
        encode = load_tokenizer(path).encode
        counts, numbers, starts, lengths, ids = [], [], [], [], []
        for value in column:
            found = np.append(encode(value.as_py() or ""), np.uint32(END_ID)).astype("<u4")
            bounds = [0, *range((len(found) - 1) % max_tokens + 1, len(found) + 1, max_tokens)]
            counts.append(len(bounds) - 1)
            for number, (start, end) in enumerate(zip(bounds, bounds[1:])):
                numbers.append(number)
                starts.append(start)
                lengths.append(end - start)
                ids.append(found[start:end].tobytes())
        pieces = pa.StructArray.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(ids, pa.binary())], ["piece", "start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pieces)

    return cut(F.col(text) if isinstance(text, str) else text)


def best_fit(lengths: np.ndarray, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
             max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed longest first.

    Among the sequences with room in all three budgets, ``norm`` picks the one
    whose leftover, as shares of the budgets, has the smallest weighted sum of
    squares; ``dot`` the one whose room has the largest weighted product with
    the piece's needs.  Ties go to the oldest sequence.
    """
    limits = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    lengths = np.asarray(lengths, np.int64)
    if len(lengths) and (lengths.max() > max_tokens or lengths.max() ** 2 > limits[2]):
        raise ValueError("a piece exceeds the budget of a sequence")
    weight = np.asarray(weights)[:, None]
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2]) / limits[:, None]
    room = np.zeros((3, len(lengths)))
    names = np.zeros(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    shortest = needs.min(1) if len(lengths) else None
    opened = live = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = needs[:, item]
        rest = room[:, :live] - need[:, None]
        fits = (rest > -1e-12).all(0)
        if fits.any():
            score = (weight * rest**2).sum(0) if rule == "norm" else -(weight * room[:, :live] * need[:, None]).sum(0)
            at = int(np.where(fits, score, np.inf).argmin())
        else:
            at, live = live, live + 1
            room[:, at], names[at] = 1.0, opened
            opened += 1
        sequence[item] = names[at]
        offset[item] = round((1.0 - room[0, at]) * max_tokens)
        room[:, at] -= need
        if (room[:, at] < shortest - 1e-12).any():  # nothing fits any more: close it
            live -= 1
            room[:, at:live], names[at:live] = room[:, at + 1:live + 1], names[at + 1:live + 1]
    return sequence, offset


def _pack_groups(pieces: DataFrame, order: list[str], name_sequences, budgets: dict) -> DataFrame:
    """Pack the rows of each pack_group by themselves; equally long ones are placed in the given order."""
    def pack_group(table: pa.Table) -> pa.Table:
        # Sort row numbers, not rows, which may carry their token ids.
        rows = pc.sort_indices(table.select(order), sort_keys=[(x, "ascending") for x in order]).to_numpy()
        sequence, offset = np.empty((2, len(table)), np.int64)
        found, offset[rows] = best_fit(table["length"].to_numpy()[rows], **budgets)
        sequence[rows] = name_sequences(table, rows, found)
        return (table.drop_columns("pack_group").append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    schema = pieces.drop("pack_group").schema.add("sequence_id", "long").add("offset", "long")
    return pieces.groupBy("pack_group").applyInArrow(pack_group, schema)


def pack(pieces: DataFrame, groups: int, **budgets) -> DataFrame:
    """Add sequence_id and offset to rows that have a length, replacing columns of these names.

    The rows are dealt into ``groups`` by a hash of doc_id and piece, and each
    group is packed by itself; choose their number so that a group has some
    thousands of rows.  Budgets are those of ``best_fit``.
    """
    def number(table: pa.Table, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
        return found + (table["pack_group"][0].as_py() << 32 if len(table) else 0)

    pieces = pieces.drop("sequence_id", "offset", "pack_group")
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return _pack_groups(dealt, ["doc_id", "piece", "length"], number, budgets)


def pack_in_order(pieces: DataFrame, full_groups: int, rows_per_group: int = 16_384, max_tokens: int = SEQUENCE_TOKENS,
                  **budgets) -> DataFrame:
    """Like ``pack``, but sequences follow the order of the documents, given by their number in ``place``.

    The documents are packed in consecutive ranges of ``rows_per_group``
    places, so a sequence only joins documents that are near each other.  Its
    sequence_id comes from the place of its middle piece: sorted by it, the
    sequences run through the documents in order.  The ids leave gaps.  A
    document may have one piece shorter than ``max_tokens``, as
    ``token_pieces`` cuts it; its full pieces each make a sequence wherever
    they are handled, and are spread over ``full_groups``.
    """
    def number(table: pa.Table, rows: np.ndarray, found: np.ndarray) -> np.ndarray:
        own = (table["place"].to_numpy()[rows] << PIECE_BITS) + table["piece"].to_numpy()[rows]
        by_sequence = np.argsort(found, kind="stable")
        ends = np.cumsum(np.bincount(found)) if len(found) else np.zeros(0, np.int64)
        starts = np.r_[0, ends[:-1]] if len(ends) else ends
        return own[by_sequence[(starts + ends - 1) // 2]][found]

    full = -1 - F.pmod(F.xxhash64("place", "piece"), F.lit(full_groups))
    pieces = pieces.drop("sequence_id", "offset", "pack_group").withColumn("pack_group", F.when(
        F.col("length") == max_tokens, full).otherwise(F.floor(F.col("place") / rows_per_group)))
    return _pack_groups(pieces, ["place", "piece"], number, {"max_tokens": max_tokens} | budgets).drop("place")


def with_file_places(documents: DataFrame) -> DataFrame:
    """Add place: the number of each row, from 0, in a table read from files that Spark wrote in order."""
    rows = documents.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    part = F.regexp_extract("of_file", r"part-(\d+)", 1).try_cast("long")
    files = rows.groupBy(F.col("file").alias("of_file")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy(part, "of_file")) - F.col("rows")
    return (rows.join(F.broadcast(files.select("of_file", before.alias("before"))), F.col("file") == F.col("of_file"))
            .withColumn("place", F.col("before") + F.col("row")).select(*documents.columns, "place"))


def group_count(documents: DataFrame, rows_per_group: int = 16_384, max_tokens: int = SEQUENCE_TOKENS) -> int:
    """Groups for ``pack``: no group gets many more than ``rows_per_group`` pieces, as no text has more ids than bytes."""
    row = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, -(-(row[0] + (row[1] or 0) // max_tokens) // rows_per_group))
