"""Byte-pair encoding and decoding of whole texts with a tokenizer file.

The tokenizer must split at white space and drop it (no token spans a space);
then the encoding of a text is that of its words in order, and words met before
are looked up instead of encoded again.

Texts longer than ``PIECE_CHARS`` are cut in pieces at fixed positions, which may
lie inside a word.  Pieces are encoded in parallel and joined as a tree: around
each cut a growing window is encoded again until its first and last words give
exactly the tokens that the two sides hold.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.packed import BYTE_CODES, block_texts, run_hashes, word_starts
from tidemark.llm.shingles import LOWER_CODES
from tidemark.session import ship_package

PIECE_CHARS = 32_768
WINDOW_CHARS = 64
# Words remembered per Python worker; beyond it the memory starts afresh.
REMEMBERED_WORDS = 300_000

# A letter and the sign after it never share a token, so words end there too.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True

_SPACES = b" \t\n\r\x0b\x0c"
_BREAK = re.compile(r"[ \t\n\r]")
_LAST_BREAK = re.compile(r"[ \t\n\r](?=[^ \t\n\r]*$)")

_ENCODERS: dict[str, Encoder] = {}


class Encoder:
    """Encodes texts word by word, remembering the tokens of each word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit integers

    @staticmethod
    def load(path: str) -> Encoder:
        if path not in _ENCODERS:
            _ENCODERS[path] = Encoder(path)
        return _ENCODERS[path]

    def look_up(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word; only words not met before are encoded."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        fresh = [word for word in words if word not in self.known]
        made = self.tokenizer.encode_batch_fast([x.decode() for x in fresh], add_special_tokens=False)
        self.known.update((word, array("i", x.ids).tobytes()) for word, x in zip(fresh, made))
        return [self.known[word] for word in words]

    def encode_all(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text, as the tokenizer gives without special tokens."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in block_texts(column):
            made, sizes = self.encode_block(data, offsets)
            ids.append(made)
            counts.append(sizes)
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32),
                                        np.concatenate(ids))

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block in a row, and the number of ids of each text."""
        raw = data.tobytes()
        if b"<|" in raw:  # may hold a special token: its case matters and it has no inner word ends
            made = self.tokenizer.encode_batch_fast(
                [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], add_special_tokens=False)
            return (np.concatenate([np.zeros(0, np.int32), *(np.array(x.ids, np.int32) for x in made)]),
                    np.array([len(x.ids) for x in made], np.int64))
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = _LETTER[data[:-1]] & _SIGN[data[1:]]
        begins[word_starts(data, offsets)] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        # Words are remembered in lower case.  A capital before a character beyond ASCII stays, as
        # the tokenizer joins some of them before it lowers case, and not all such pairs have a capital.
        kept = np.flatnonzero(_CAPITAL[data[:-1]] & (data[1:] > 127))
        codes, plain = LOWER_CODES[data], np.frombuffer(raw.lower(), np.uint8).copy()
        codes[kept], plain[kept] = BYTE_CODES[data[kept]], data[kept]
        hashes = run_hashes(codes, starts)
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        lower = plain.tobytes()
        stops = np.append(starts[1:], len(data))
        tokens = self.look_up([lower[a:b].rstrip(_SPACES) for a, b in
                               zip(starts[first].tolist(), stops[first].tolist())])
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        flat, begin = np.frombuffer(b"".join(tokens), np.int32), np.cumsum(sizes) - sizes
        count = sizes[word]
        until = np.cumsum(count)
        ids = flat[np.arange(until[-1]) + np.repeat(begin[word] - until + count, count)]
        total = np.append(0, until)[np.searchsorted(starts, offsets)]
        return ids, np.diff(total)

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all(pa.array([text])).values.to_numpy()

    def decode_all(self, column: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for, special tokens included."""
        ids = column.flatten().to_numpy().tolist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()).tolist()
        decode = partial(self.tokenizer.decode, skip_special_tokens=False)
        if self.tokenizer.decoder is None:  # then tokens are joined by spaces
            decode = lambda part: " ".join(map(self.tokens.__getitem__, part))
        return pa.array([decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.string())

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray]) -> tuple[str, np.ndarray]:
        """The encoding of two adjacent pieces from the encodings of each."""
        width = WINDOW_CHARS
        text = left[0] + right[0]
        while width < max(len(left[0]), len(right[0])):
            tail, head = left[0][-width:], right[0][:width]
            start, end = _BREAK.search(tail), _LAST_BREAK.search(head)
            if start and end:
                tail, head = tail[start.start():], head[:end.start()]
                before, after = self.encode(tail), self.encode(head)
                kept = len(left[1]) - len(before)
                if (kept >= 0 and np.array_equal(left[1][kept:], before)
                        and np.array_equal(right[1][:len(after)], after)):
                    middle = self.encode(tail + head)
                    return text, np.concatenate([left[1][:kept], middle, right[1][len(after):]])
            width *= 2
        return text, self.encode(text)

    def join_all(self, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """Join neighbouring pieces level by level until one is left."""
        while len(pieces) > 1:
            pairs = [self.join(pieces[i], pieces[i + 1]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[2 * len(pairs):]
        return pieces[0][1]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [*batch.schema.names, name]
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=names)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Add the token ids of every whole text as an ``array<int>`` column.

    With ``decoded``, a column of that name gets the text decoded from the ids.
    A null or empty text gets an empty array.  All other columns are kept; one
    that already has the name of an added column is replaced.  Each row is
    encoded by itself, so repeated rows and repeated keys stay as they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(ids, *([decoded] if decoded else []))
    id_type = T.ArrayType(T.IntegerType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(tokenizer_file)
        for batch in _slices(batches):
            yield _with_column(batch, ids, encoder.encode_all(batch.column(text)))

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            yield _with_column(batch, decoded, Encoder.load(tokenizer_file).decode_all(batch.column(ids)))

    is_long = F.coalesce(F.char_length(text) > piece_chars, F.lit(False))
    short = docs.where(~is_long)
    added = [T.StructField(ids, id_type)] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    short = short.mapInArrow(encode_and_decode if decoded else encode,
                             T.StructType([*short.schema.fields, *added]))

    whole = docs.where(is_long).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*map(_quoted, docs.columns)).alias("doc"))
    pieces = whole.select(
        "row", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.floor((F.char_length(f"doc.{_tick(text)}") - 1) / piece_chars).cast("int")),
            lambda i: F.substring(F.col(f"doc.{_tick(text)}"), i * piece_chars + 1, F.lit(piece_chars))))
        .alias("place", text)).repartition("row", "place")
    pieces = pieces.mapInArrow(encode, T.StructType([*pieces.schema.fields, T.StructField(ids, id_type)]))

    def join(key, rows):
        import pandas as pd

        rows = rows.sort_values("place")
        parts = [(t, np.asarray(i, np.int32)) for t, i in zip(rows[text], rows[ids])]
        return pd.DataFrame({"row": [key[0]], ids: [Encoder.load(tokenizer_file).join_all(parts)]})

    joined = pieces.groupBy("row").applyInPandas(
        join, T.StructType([T.StructField("row", T.LongType()), T.StructField(ids, id_type)]))
    long = whole.join(joined, "row").select("doc.*", ids)
    return short.unionByName(decode_ids(long, tokenizer_file, ids, decoded) if decoded else long)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids",
               decoded: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer decodes from the ids, special tokens included.

    Null ids decode to an empty text; a column already called ``decoded`` is replaced.
    """
    ship_package(encoded.sparkSession)
    encoded = encoded.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield _with_column(batch, decoded, Encoder.load(tokenizer_file).decode_all(batch.column(ids)))

    return encoded.mapInArrow(decode, T.StructType(
        [*encoded.schema.fields, T.StructField(decoded, T.StringType())]))


def _tick(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quoted(name: str) -> Column:
    return F.col(_tick(name))


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of its decoded text."""
    path = tokenizer_file or tokenizer_path()
    coded = encode_texts(docs.select("doc_id", "text"), path, decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document of the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"))
