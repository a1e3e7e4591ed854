"""Token counts of whole texts by table lookup instead of encoding every word."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into pre-tokens, with white space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)


class Lengths(dict):
    """Tokens per pre-token: a shared table of frequent ones, and a cache that encodes the rest once."""

    def __init__(self, encoder: str, frequent: dict[str, int], cached: int):
        super().__init__(frequent)
        self.tokenizer = Tokenizer.from_str(encoder)
        self.frequent, self.cached = frequent, cached
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(self) >= self.cached + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        if len(piece) <= 64:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token count of every vocabulary entry that can stand as a whole pre-token.

    BPE gives the most frequent words of its training text entries of their
    own, so these are the frequent pre-tokens, and their number is fixed.
    """
    decoded = {tokenizer.decode([i], skip_special_tokens=False) for i in tokenizer.get_vocab().values()}
    whole = [t for t in decoded if "\ufffd" not in t and PRE_TOKEN.fullmatch(t)]
    encoded = tokenizer.encode_batch(whole, add_special_tokens=False)
    return {t: len(e.ids) for t, e in zip(whole, encoded, strict=True)}


_WORKER: dict[str, Lengths] = {}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    cached: int = 400_000,
) -> DataFrame:
    """(id, n_bytes, n_tokens) for every row, as the byte-level BPE tokenizer in ``tokenizer_file`` counts.

    The tokenizer and its table of frequent pre-token lengths go to each
    worker once; both are as large as the vocabulary, whatever the corpus.
    Pre-tokens outside the table are encoded once per worker and kept among up
    to ``cached`` others. No pre-token is shuffled. Special tokens' strings in
    a text count as those tokens, as the library does by default. A NULL text
    is empty and has 0 tokens. ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer.to_str(), frequent_lengths(tokenizer)))
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _WORKER:
            _WORKER.clear()
            _WORKER[key] = Lengths(*shared.value, cached)
        lengths = _WORKER[key]
        for batch in batches:
            counts = [lengths.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
