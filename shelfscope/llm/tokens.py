"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k"
END_ID = 1
SEQUENCE_TOKENS = 2048
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose classes no Unicode version has changed, and how special tokens begin.
_BEYOND_COMMON = re.compile("[^\x00-ɏ‐-‧]|<\\|")


@functools.lru_cache(maxsize=2)
def encoder(folder: str):
    """A function from a text to its ids by the vocabulary in ``folder``.

    ``<name>.json`` defines the ids.  ``<name>.tiktoken`` holds the same
    vocabulary for a library that is several times faster; it gives the same
    ids and is used for texts without special tokens or rare characters.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    exact = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(VOCABULARY, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if _BEYOND_COMMON.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, folder: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity`` ids.

    Needs columns doc_id and text.  Every document ends with the id 1; a null
    or empty text is that id alone.  Returns one row per piece: doc_id, start
    (ids before it), length, doc_tokens, and its ids as little-endian unsigned
    32-bit integers.  The pieces of a document join to all of its ids.
    ``folder`` holds the vocabulary, by default where TOKENIZER_DIR points.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(folder)
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text or "") + [END_ID], dtype="<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held > 2_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "doc_tokens", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    # As text an id passes unchanged also beside nulls, where pandas would turn numbers into floats.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        cut, "doc_id string, start long, length long, doc_tokens long, ids binary").withColumn(
        "doc_id", F.col("doc_id").cast(kind))
