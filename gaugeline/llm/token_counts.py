"""Number of tokens of every text, without keeping the tokens.

A tokenizer that drops white space encodes the parts between white space each
for itself. Texts are therefore cut there, however long they are, and a part
that comes again isn't encoded again. New parts go to the tokenizer in batches
of about equal size in bytes, and only their lengths come back.

A null text counts as empty and has no tokens. Rows keep their order and
number: repeated rows and null ids get a row each. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gaugeline.llm.text import small_batches, whole_text

# Bytes of text that the tokenizer gets at once.
BATCH_BYTES = 65_536
# Bytes of known parts that a task keeps before it starts anew.
_KNOWN_BYTES = 24_000_000
_ENTRY_BYTES = 120
# A digit begins a new token, so very long parts are cut before digits too.
_LONG_PART = 4_096
_BEFORE_DIGIT = re.compile(rb"(?=[0-9])")


def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding.

    Raises ``ValueError`` unless it encodes the parts between white space, and
    digits, each for itself.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parts = ["Two", "words", "x", "7", "7", "a"]
    apart = [i for p in parts for i in tokenizer.encode(p, add_special_tokens=False).ids]
    if apart != tokenizer.encode("Two \n words\tx77a", add_special_tokens=False).ids:
        raise ValueError("this tokenizer doesn't encode the parts between white space each for itself")
    return tokenizer


def text_parts(text: bytes) -> list[bytes]:
    """Parts of a text whose numbers of tokens add up to the text's."""
    parts = text.split()
    if len(text) > _LONG_PART and max(map(len, parts), default=0) > _LONG_PART:
        parts = [x for p in parts for x in (_BEFORE_DIGIT.split(p) if len(p) > _LONG_PART else (p,)) if x]
    return parts


def balanced(parts: Iterable[bytes], size: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """The parts in batches that end once they hold ``size`` bytes."""
    batch, held = [], 0
    for part in parts:
        batch.append(part)
        held += len(part)
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class PartLengths:
    """Numbers of tokens of the parts met so far."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.lengths, self.held = tokenizer, {}, 0

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of tokens of each text."""
        if self.held > _KNOWN_BYTES:
            self.lengths, self.held = {}, 0
        cut = [text_parts(t) for t in texts]
        new = set().union(*cut).difference(self.lengths)
        for batch in balanced(new):
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in batch], add_special_tokens=False)
            self.lengths.update(zip(batch, map(len, encoded)))
            self.held += sum(map(len, batch)) + _ENTRY_BYTES * len(batch)
        return [sum(map(self.lengths.__getitem__, parts)) for parts in cut]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    ``tokenizer_file`` is a JSON definition that the driver can open. Strings of
    special tokens inside a text count as the tokenizer takes them, one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        definition = lines.read()
    load(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task for each core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = PartLengths(load(shared.value))
        for batch in small_batches(batches, 250):
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(known.count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")
