"""The distributed encoding against the tokenizers library, text by text."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from salespark.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition():
    with open(FILE, encoding="utf-8") as f:
        return f.read()


def odd_texts():
    """Made-up texts that stress the cuts: long runs without a space, white space, emoji."""
    rng = random.Random(7)
    letters = "".join(rng.choice("aeinrstthe") for _ in range(900))
    mixed = "".join(rng.choice("ab1 2\t\n'st.é中🙂") for _ in range(900))
    return ["", None, "short one", letters, letters + " end", " " * 400, "\t" * 301 + "abc" * 100,
            "a1b2c3" * 80, mixed, "🙂" * 150, "x<|endoftext|>" * 40, letters[:200] + "<|endoftext|>" + letters,
            "don't " * 90 + "\n\n\n  we'll", "\u0085 " * 120 + "word", "a" * 700, "ab\x1c cd" * 80]


def test_ids_and_round_trip_equal_the_library(spark, definition):
    texts = odd_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs, definition, piece_chars=50)
    got = sorted(((r.doc_id, bytes(r.ids), r.text) for r in bpe.decode_ids(encoded, definition).collect()),
                 key=str)
    library = Tokenizer.from_file(FILE)
    want = sorted(((i, np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(),
                    t or "") for i, t, _ in rows), key=str)
    assert got == want


def test_digests_of_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    library = Tokenizer.from_file(FILE)
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = np.array(library.encode(r.text or "", add_special_tokens=False).ids, "<u4")
        want.append((r.doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    got = [tuple(r) for r in bpe.encode_documents(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, definition).count() == 0
