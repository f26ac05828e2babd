"""Byte-level BPE: encoding with a transducer and streaming decoding.

The merge ranks define one encoding for every text. A transducer reads a piece
byte by byte and gives, for each byte, the token that would end there if the
piece did. Read from the end, these tokens are the encoding. What it gives
depends only on the bytes so far, so new pieces are read in sorted order, and
each goes on from where it parts from the one before.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gaugeline.llm.text import small_batches, whole_text

# Where a text is cut before merging; no merge crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries kept by a task before it starts its caches anew.
_MOST_PAIRS = 300_000
_MOST_PIECES = 400_000
_ROWS = 300  # texts that are cut into pieces at once


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: base64 of the token, a space, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of a piece by the definition: merge the pair of lowest rank, leftmost first."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 40:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class _Before(dict):
    """Whether a token stays as it is after another one, given by its id; -1 is the start of a piece."""

    def __init__(self, token: bytes, follows: Callable[[int, bytes], bool]):
        self.token, self.follows = token, follows

    def __missing__(self, before: int) -> bool:
        out = self[before] = self.follows(before, self.token)
        return out


class Transducer:
    """Encodes pieces; what it knows about neighbouring tokens grows as texts need it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.packed = {i: struct.pack("<I", i) for i in self.tokens}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.before: dict[int, _Before] = {}
        self.pairs = 0
        # For all beginnings of tokens, the tokens that end them, longest first; filled in when needed.
        self.ends: dict[bytes, tuple[tuple[int, int, _Before], ...]] = dict.fromkeys(
            (t[:i] for t in ranks for i in range(1, len(t) + 1)), ())

    def _ends(self, text: bytes) -> tuple[tuple[int, int, _Before], ...]:
        out = []
        for start in range(len(text)):
            if (token := self.ranks.get(text[start:])) is not None:
                if token not in self.before:
                    self.before[token] = _Before(text[start:], self._follows)
                out.append((token, len(text) - start, self.before[token]))
        self.ends[text] = tuple(out)
        return self.ends[text]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge made this one."""
        if token not in self.parts:
            earlier = {t: r for t, r in self._inside(token) if r < self.ranks[token]}
            self.parts[token] = (*merge(token, earlier), b"")[:2]
        return self.parts[token]

    def _inside(self, token: bytes) -> Iterator[tuple[bytes, int]]:
        for i in range(len(token)):
            for j in range(i + 1, len(token) + 1):
                if (rank := self.ranks.get(token[i:j])) is not None:
                    yield token[i:j], rank

    def _follows(self, before: int, right: bytes) -> bool:
        """Whether two tokens stay as they are side by side.

        Undoes their merges from the last one on. The tokens don't stay if, at
        any time, the pieces at the border would have merged before the next
        merge on either side.
        """
        self.pairs += 1
        if before < 0:
            return True
        ranks, limit, left = self.ranks, 1 << 40, self.tokens[before]
        while True:
            rank = ranks.get(left + right)
            if rank is not None and rank < limit:
                return False
            at_left = ranks[left] if len(left) > 1 else -1
            at_right = ranks[right] if len(right) > 1 else -1
            if at_left < 0 and at_right < 0:
                return True
            # Of merges of one rank the left one comes first, and so is undone last.
            if at_left > at_right:
                limit, left = at_left, self._halves(left)[1]
            else:
                limit, right = at_right + 1, self._halves(right)[0]

    def encode(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        """Packed token ids of each piece. Neighbours that begin alike are read faster."""
        known, tokens, packed = self.ends.get, self.tokens, self.packed
        # After i bytes: the token that ends there, and the first place where a token that ends there or later can start.
        last, firsts, read = [-1], [0], b""
        for piece in pieces:
            if self.pairs > _MOST_PAIRS:
                self.pairs = 0
                for pairs in self.before.values():
                    pairs.clear()
            if (whole := self.ranks.get(piece)) is not None:
                yield packed[whole]
                continue
            same = 0
            for a, b in zip(piece, read):
                if a != b:
                    break
                same += 1
            del last[same + 1:], firsts[same + 1:]
            first, read = firsts[same], piece
            for end in range(same + 1, len(piece) + 1):
                while (ends := known(piece[first:end])) is None:
                    first += 1
                for token, size, stays_after in ends or self._ends(piece[first:end]):
                    if stays_after[last[end - size]]:
                        break
                last.append(token)
                firsts.append(first)
            out, at = [], len(piece)
            while at:
                token = last[at]
                out.append(packed[token])
                at -= len(tokens[token])
            yield b"".join(out[::-1])


class _Pieces(dict):
    """Packed ids of the pieces met so far."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def learn(self, pieces: set[str]) -> None:
        """Encode those that are new."""
        if len(self) > _MOST_PIECES:
            self.clear()
        new = sorted(pieces - self.keys())
        for piece, ids in zip(new, self.transducer.encode(map(str.encode, new))):
            self[piece] = ids


class StreamDecoder:
    """Turns ids into text block by block.

    A character's bytes can lie in several tokens. The decoder's state is the
    start of a character whose other bytes haven't come yet.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens, self.held = tokens, b""

    def feed(self, ids: list[int]) -> str:
        data = self.held + b"".join(map(self.tokens.__getitem__, ids))
        cut = len(data)
        for back in range(1, min(3, cut) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                if back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        """What an unfinished character leaves at the end."""
        out, self.held = self.held.decode("utf-8", "replace"), b""
        return out


def _ranks(path: str) -> dict[bytes, int]:
    """The vocabulary, from a file that the driver can open."""
    with open(path, encoding="ascii") as lines:
        return read_ranks(lines.read())


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` with the ids packed as little-endian unsigned 32-bit integers."""
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(rank_file))
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _Pieces(Transducer(ranks.value)), regex.compile(SPLIT_PATTERN).findall
        for batch in small_batches(batches, _ROWS):
            texts = [split(t.as_py()) for t in batch.column(1)]
            pieces.learn(set().union(*texts))
            ids = [b"".join(map(pieces.__getitem__, t)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, f"doc_id {kind}, ids binary")


def _decoder(tokens: dict[int, bytes], block: int) -> Callable[[memoryview], str]:
    def decode_one(ids: memoryview) -> str:
        stream = StreamDecoder(tokens)
        return "".join([*(stream.feed(ids[i:i + block].tolist()) for i in range(0, len(ids), block)), stream.close()])

    return decode_one


def decode(encoded: DataFrame, rank_file: str, block: int = 65_536) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_ranks(rank_file))
    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes) + ", text string"
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = _decoder({i: t for t, i in ranks.value.items()}, block)
        for batch in small_batches(batches):
            texts = [decode_one(memoryview(x.as_py()).cast("I")) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, schema)
