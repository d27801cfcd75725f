"""Byte-pair encoding and decoding of whole texts, with long texts encoded in parallel pieces.

A short text is encoded where it was read. A text over ``piece_chars`` characters is cut into pieces
that different tasks encode; the cuts fall where the tokenizer's word pattern always splits, so the
pieces' tokens simply follow each other. Text that the pattern does not split (a run of one kind of
character longer than a piece) is cut in halves, quarters and so on. Neighbouring parts are then
joined as a tree: a window of tokens around each seam is encoded again and grows until its first and
last token are those of the two sides. Each pair of neighbouring tokens is then one that the encoder
itself produces, which makes the joined sequence the encoding of the whole run.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespark.llm.corpus import map_texts, table, text_rows

#: The byte-level word pattern of the tokenizer file's ``ByteLevel`` step.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORDS = regex.compile(WORD_PATTERN.replace(r"[^\s", r"[^\p{White_Space}")
                       .replace(r"\s+", r"\p{White_Space}+")
                       .replace(r"\S", r"\P{White_Space}"))
#: A space or line end after a visible character: no word of the pattern spans it.
_SAFE_CUT = regex.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n])")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer file:
    printable Latin-1 characters stand for themselves, the others for those from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for the vocabulary of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = _byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                  for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("token ids must rise in the order of the merges")
        self._special = special
        self._encoding = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def encode_run(self, run: bytes) -> list[int]:
        """Encode bytes as one word, whatever the word pattern says."""
        return self._encoding._encode_single_piece(run)

    def decode(self, ids) -> str:
        return self._encoding.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of a run from the encodings of its two parts."""
        reach = 4
        while left and right:
            a, b = left[-reach:], right[:reach]
            window = self.encode_run(self._encoding.decode_bytes(a + b))
            if ((len(a) == len(left) or window[0] == a[0])
                    and (len(b) == len(right) or window[-1] == b[-1])):
                return left[:-len(a)] + window + right[len(b):]
            reach *= 2
        return left or right

    def join_all(self, parts: list[list[int]]) -> list[int]:
        """Join neighbours pairwise until one sequence is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def pieces(self, text: str, piece_chars: int) -> list[tuple[int, bytes]]:
        """Cut a text into ``(run, bytes)``: run 0 is text between safe cuts, parts that share a
        positive run number belong to one word longer than a piece."""
        found, start, runs = [], 0, 0
        while start < len(text):
            end = start + piece_chars
            cut = _SAFE_CUT.search(text, end) if end < len(text) else None
            end = cut.start() if cut else len(text)
            part, start = text[start:end], end
            if len(part) <= 2 * piece_chars:
                found.append((0, part.encode()))
                continue
            names = "|".join(map(regex.escape, self._special))
            for section in regex.split(f"({names})", part) if names else [part]:
                if section in self._special:
                    found.append((0, section.encode()))
                    continue
                held: list[str] = []
                for word in _WORDS.findall(section):
                    # Text handed on must split into the same words again, so it never ends in
                    # white space that the pattern would then read in another way.
                    if len(word) > piece_chars or len(held) >= piece_chars:
                        tail = []
                        while held and held[-1][-1].isspace():
                            tail.append(held.pop())
                        found.append((0, "".join(held).encode()))
                        for rest in reversed(tail):
                            runs += 1
                            found.append((runs, rest.encode()))
                        held = []
                    if len(word) > piece_chars:
                        raw, runs = word.encode(), runs + 1
                        found += [(runs, raw[i:i + piece_chars])
                                  for i in range(0, len(raw), piece_chars)]
                    else:
                        held.append(word)
                found.append((0, "".join(held).encode()))
        return [(run, body) for run, body in found if body]


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec for each Python worker and vocabulary."""
    return Codec(definition)


def encode_texts(docs: DataFrame, definition: str, id_column: str = "doc_id",
                 text_column: str = "text", piece_chars: int = 1 << 15) -> DataFrame:
    """Encode every whole text; returns ``doc_id`` and ``ids``, the token ids as little-endian
    unsigned 32-bit integers.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json``. Special tokens that occur
    in a text become their own ids, and none are added. A null or empty text has no ids. Each input
    row gives one row, repeated rows included.
    """
    texts = text_rows(docs, id_column, text_column)
    is_long = F.length("text") > 2 * piece_chars

    def encode(batch):
        c = codec(definition)
        return pa.record_batch([batch.column("doc_id"), pa.array(
            [c.encode(t).astype("<u4").tobytes() for t in batch.column("text").to_pylist()],
            pa.binary())], ["doc_id", "ids"])

    def cut(batches):
        c = codec(definition)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                runs, bodies = zip(*c.pieces(one.column("text")[0].as_py(), piece_chars))
                n = len(runs)
                yield pa.record_batch(
                    [pa.array(one.column("row").to_pylist() * n, pa.int64()),
                     one.column("doc_id").take(pa.array([0] * n)),
                     pa.array(range(n), pa.int32()), pa.array(runs, pa.int32()),
                     pa.array(bodies, pa.binary())], ["row", "doc_id", "part", "run", "body"])

    def encode_piece(batch):
        c = codec(definition)
        ids = [c.encode_run(body) if run else c.encode(body.decode())
               for run, body in zip(batch.column("run").to_pylist(), batch.column("body").to_pylist())]
        ids = pa.array([np.asarray(x, "<u4").tobytes() for x in ids], pa.binary())
        return pa.record_batch([*batch.columns[:4], ids], ["row", "doc_id", "part", "run", "ids"])

    def assemble(rows: pa.Table) -> pa.Table:
        c, rows = codec(definition), rows.sort_by("part")
        whole, parts, last = [], [], 0
        for run, ids in zip(rows["run"].to_pylist() + [0], rows["ids"].to_pylist() + [b""]):
            if parts and run != last:
                whole.append(np.asarray(c.join_all(parts), "<u4").tobytes())
                parts = []
            if run:
                parts.append(np.frombuffer(ids, "<u4").tolist())
            else:
                whole.append(ids)
            last = run
        return pa.table([rows["doc_id"][:1], pa.array([b"".join(whole)], pa.binary())],
                        ["doc_id", "ids"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    piece = f"row long, doc_id {id_type}, part int, run int"
    short = map_texts(texts.where(~is_long), encode, f"doc_id {id_type}, ids binary")
    pieces = (texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(cut, f"{piece}, body binary")
              .repartition("row", "part"))
    long = (map_texts(pieces, encode_piece, f"{piece}, ids binary", "body")
            .groupBy("row").applyInArrow(assemble, f"doc_id {id_type}, ids binary"))
    return short.unionAll(long)


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Decode the ``ids`` of each row, special tokens included; adds column ``text``.

    Bytes that are not valid UTF-8, which no whole text gives, become replacement characters.
    """
    names = encoded.columns

    def decode(batch):
        c = codec(definition)
        texts = [c.decode(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column("ids").to_pylist()]
        return pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_texts(encoded, decode, f"{kinds}, text string", "ids")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count of each text, with digests of its ids and of the text decoded from them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    return decode_ids(encode_texts(docs, definition), definition).select(
        "doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with the 50,000-token byte-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names."""
    return token_digests(table(spark, folder, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
