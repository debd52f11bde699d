"""Fast whole-text encoding with the ``tokenizers`` library.

Byte-level BPE never merges across the border between a word and the white
space after it. A text is therefore cut at those borders and each distinct
piece is encoded once per task; joining the pieces gives the ids of the whole
text. Texts with white space that the tokenizer's pattern and Python might see
differently are encoded whole, and so is every text when the tokenizer is of
another kind.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

SPACES = " \t\n\r"
PIECE = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
MARK = "\0"
# Where a text holds none of these, cutting before every blank and line break gives the same ids.
RUNS = ("  ", " \n", "\n\n\n", "\n\n ", "\t", "\r")
OTHER_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")


def mark_pieces(text: str) -> str:
    """Put a mark between the pieces of a text whose ids, joined, are those of the text."""
    if text[-1:] in (" ", "\n") or any(run in text for run in RUNS):
        return MARK.join(PIECE.findall(text))
    return text.replace(" ", MARK + " ").replace("\n", MARK + "\n")


def cuts_at_spaces(tokenizer_json: str) -> bool:
    """Whether joining the ids of pieces cut before white space gives the ids of the text."""
    spec = json.loads(tokenizer_json)
    pre = spec.get("pre_tokenizer") or {}
    return (
        spec.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec.get("added_tokens", []))
    )


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Broadcast one encoder to the tasks (``share``): each Python worker then
    loads the tokenizer once and keeps the pieces it has met from task to task.
    At most about ``max_pieces`` are kept; beyond that the rare ones are
    forgotten, which changes the time taken and nothing else.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 1_200_000, batch_chars: int = 4_000_000):
        self.tokenizer_json = tokenizer_json
        self.max_pieces = max_pieces
        self.batch_chars = batch_chars
        self.tokenizer: Tokenizer | None = None

    def share(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast(self)

    def load(self) -> "TextEncoder":
        """Make the encoder ready for use in this process."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
            self.tokenizer.encode_special_tokens = True
            self.cuts = cuts_at_spaces(self.tokenizer_json)
            # Byte-level tokens spell each byte as one character.
            self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
            for token, token_id in self.tokenizer.get_vocab().items():
                self.token_bytes[token_id] = len(token)
            # Piece k has the ids from bounds[k] to bounds[k + 1] and was met in met[k] batches of late; piece 0 is the empty one.
            self.known, self.ids, self.bounds, self.met = {"": 0}, np.zeros(0, "<u4"), np.zeros(2, np.int64), np.zeros(1, np.int64)
        return self

    def _ids(self, texts: Sequence[str], group: int = 128) -> list[np.ndarray]:
        """Ids of each text; the library's own results, many times larger, are held for one group at a time."""
        groups = (self.tokenizer.encode_batch_fast(texts[k : k + group], add_special_tokens=False) for k in range(0, len(texts), group))
        return [np.array(e.ids, "<u4") for encoded in groups for e in encoded]

    def _copied(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered pieces one after the other, and where each piece starts and the last ends."""
        start = self.bounds[number]
        count = self.bounds[number + 1] - start
        ends = np.concatenate(([0], np.cumsum(count)))
        return self.ids[np.repeat(start - ends[:-1], count) + np.arange(ends[-1])], ends

    def _forget(self) -> None:
        """Keep the pieces met in most batches, half of ``max_pieces`` at most."""
        least = max(2, np.sort(self.met)[-min(len(self.met), self.max_pieces // 2 + 1)] + 1)
        kept = self.met >= least
        kept[0] = True
        number = np.cumsum(kept) - 1
        self.known = {p: int(number[k]) for p, k in self.known.items() if k >= 0 and kept[k]}
        self.ids, self.bounds = self._copied(np.flatnonzero(kept))
        self.met = self.met[kept] // 2

    def _keep(self, pieces: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first = len(self.bounds) - 1
        self.known.update(zip(pieces, range(first, first + len(pieces))))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + ends))
        self.ids = np.concatenate((self.ids, ids))
        self.met = np.concatenate((self.met, np.zeros(len(pieces), np.int64)))

    def _learn(self, pieces: list[str], group: int = 64) -> None:
        """Encode new pieces many at a time: joined, they are a text cut at the same borders.

        Pieces with white space of other kinds get no ids (-1), as a text with one cannot be cut.
        """
        self.known.update((p, -1) for p in pieces if OTHER_SPACE.search(p))
        joined, single = [], []
        for p in pieces:
            if p not in self.known:
                (joined if p[0] in SPACES and p[-1] not in SPACES else single).append(p)
        if single:
            ids = self._ids(single)
            self._keep(single, np.concatenate(ids), np.cumsum([len(i) for i in ids]))
        if joined:
            ids = np.concatenate(self._ids(["".join(joined[k : k + group]) for k in range(0, len(joined), group)]))
            piece_ends = np.cumsum([len(p.encode("utf-8")) for p in joined])
            self._keep(joined, ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), piece_ends) + 1)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = np.array([not self.cuts or MARK in t for t in texts], bool)
        marked = pa.array([None if w else mark_pieces(t) for t, w in zip(texts, whole)], pa.large_string())
        parts = pc.split_pattern(marked.fill_null(""), MARK)
        pieces = parts.values.dictionary_encode()
        different, piece = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        if len(self.known) > self.max_pieces:
            self._forget()
        self._learn([p for p in different if p not in self.known])
        number = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))
        self.met[number[number >= 0]] += 1
        number = number[piece]
        first = parts.offsets.to_numpy()
        # Texts with a piece that has no ids are encoded whole.
        whole |= np.diff(np.concatenate(([0], np.cumsum(number < 0)))[first]) > 0
        number[number < 0] = 0
        joined, ends = self._copied(number)
        bounds = ends[first]
        for k, text in enumerate(texts):
            yield self._ids([text])[0].tobytes() if whole[k] else joined[bounds[k] : bounds[k + 1]].tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in order; a null text counts as empty."""
        self.load()
        batch: list[str] = []
        size = 0
        for text in texts:
            batch.append(text or "")
            size += len(batch[-1])
            if size >= self.batch_chars:
                yield from self._encode(batch)
                batch, size = [], 0
        yield from self._encode(batch)
