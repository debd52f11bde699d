"""Token counts by a finite transducer compiled from a byte-level BPE tokenizer.

The transducer reads one character at a time; each transition tells how many
tokens it adds. A state holds all that later characters can still change: the
kind of the open piece, characters that wait for the next one to be settled,
and the places near its end where a longer token may yet begin, each with the
token before it and its number of tokens. States and transitions are made when
a text first needs them and serve all later texts.

Texts are cut into chunks that run side by side, one vector step for all of
them. What a chunk does is a map from the state before it to the state after it
and a number of tokens. Cut before a space, nearly every chunk needs its map
for the start state only; the others are worked out for the states that reach
them. Maps are joined by a parallel prefix scan, each step doubling the stretch
that a map covers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Endings split from the word before them, after an apostrophe.
SHORT_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
START = 0


class PieceTokens:
    """BPE within one piece: states for which each further byte tells the change in the number of tokens.

    A piece's tokens follow BPE exactly if each neighbouring pair does. So the
    last token after a byte is the one that begins at an earlier cut and goes
    well with the token before that cut; there is always just one.
    """

    def __init__(self, vocab: dict[str, int], merges: Sequence[Sequence[str]]):
        self.rank = {(a, b): k for k, (a, b) in enumerate(merges)}
        self.vocab = {t for t in vocab if self.encode(t) == (t,)}
        self.open = {t[:k] for t in self.vocab for k in range(len(t))}
        self.fits = cache(lambda before, token: self.encode(before + token) == (before, token))
        self.empty = ("", ((0, None, 0),))

    def encode(self, text: str) -> tuple[str, ...]:
        """Plain BPE: merge the pair of lowest rank, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def push(self, state: tuple, spelled: str) -> tuple[tuple, int]:
        """The state after more bytes, each spelled as one character, and the change in the number of tokens."""
        added = 0
        for byte in spelled:
            text, cuts = state[0] + byte, state[1]
            for start, before, count in cuts:
                token = text[start:]
                if token in self.vocab and (before is None or self.fits(before, token)):
                    last, total = token, count + 1
                    break
            else:
                raise ValueError(f"the vocabulary cannot spell {text!r}")
            left = [(start, before, count - total) for start, before, count in cuts if text[start:] in self.open]
            left.append((len(text), last, 0))
            base = left[0][0]
            state = (text[base:], tuple((start - base, before, count) for start, before, count in left))
            added += total
        return state, added


class TokenCounter:
    """Counts tokens of whole texts. Broadcast one to the tasks: each Python worker then keeps its transducer.

    Beyond ``max_states`` states the transducer starts anew, which changes the
    time taken and nothing else.
    """

    def __init__(self, tokenizer_json: str, chunk_chars: int = 192, batch_chars: int = 1 << 21, max_states: int = 300_000):
        spec = json.loads(tokenizer_json)
        pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model.get("type", "BPE") != "BPE" or not plain or spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings cannot be compiled")
        self.tokenizer_json, self.chunk_chars, self.batch_chars, self.max_states = tokenizer_json, chunk_chars, batch_chars, max_states
        self.tokenizer: Tokenizer | None = None

    def load(self) -> "TokenCounter":
        """Make the counter ready for use in this process."""
        if self.tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
            spec = json.loads(self.tokenizer_json)
            merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
            self.pieces = PieceTokens(spec["model"]["vocab"], merges)
            added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
            self.special = re.compile("|".join(map(re.escape, added))) if added else None
            self.kind, self.spelled = cache(self._kind), cache(self._spelled)
            self._clear()
        return self

    def _split(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _spelled(self, char: str) -> str:
        return "".join(self._split(char))

    def _kind(self, char: str) -> str:
        """Letter, number, other sign or white space, as the tokenizer's own splitting has it."""
        for kind, like in (("L", "a"), ("N", "1"), ("O", "!")):
            if len(self._split(like + char)) == 1:
                return kind
        return "S"

    # -- one character at a time: a state is (kind of the open piece, characters that wait, its BPE state)

    def _step(self, state: tuple, char: str) -> tuple[tuple, int]:
        kind, waiting, piece = state
        new, empty = self.kind(char), self.pieces.empty
        if kind == "'":
            ending = waiting[1:] + char
            if ending in SHORT_ENDINGS:
                return ("", "", empty), self.pieces.push(empty, "'" + ending)[1]
            if any(e.startswith(ending) for e in SHORT_ENDINGS):
                return (kind, waiting + char, empty), 0
            # No short ending after all: the apostrophe opens a piece of signs.
            piece, added = self.pieces.push(empty, "'")
            state = ("O", "", piece)
            for c in ending:
                state, more = self._step(state, c)
                added += more
            return state, added
        if kind == "S":
            if new == "S":
                piece, added = self.pieces.push(piece, self.spelled(waiting))
                return (kind, char, piece), added
            # The last white space stands apart from the run before it; a blank joins the word it precedes.
            piece, added = self.pieces.push(empty, self.spelled(waiting))
            if waiting == " ":
                piece, more = self.pieces.push(piece, self.spelled(char))
                return (new, "", piece), added + more
            state, more = self._step(("", "", empty), char)
            return state, added + more
        if new == kind:
            piece, added = self.pieces.push(piece, self.spelled(char))
            return (kind, "", piece), added
        if new == "S":
            return ("S", char, empty), 0
        if char == "'":
            return ("'", char, empty), 0
        piece, added = self.pieces.push(empty, self.spelled(char))
        return (new, "", piece), added

    def _finish(self, state: tuple) -> int:
        """Tokens of the characters that still wait when the text ends."""
        kind, waiting, piece = state
        if kind == "S":
            return self.pieces.push(piece, self.spelled(waiting))[1]
        return sum(self.pieces.push(self.pieces.empty, c)[1] for c in waiting)

    # -- the compiled part: numbered states, and transitions in an open-addressed table

    def _clear(self) -> None:
        self.pieces.fits.cache_clear()
        self.states: list[tuple] = [("", "", self.pieces.empty)]
        self.number = {self.states[0]: START}
        self.settled = [True]  # nothing waits, so white space leads to the same state as from the start
        self._resize(1 << 16)

    def _resize(self, size: int) -> None:
        old = (self.keys, self.to, self.adds) if len(self.states) > 1 else None
        self.keys, self.to, self.adds = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.used = 0
        if old:
            full = old[0] >= 0
            self._insert(old[0][full], old[1][full], old[2][full])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands, or the free slot for it."""
        mask = len(self.keys) - 1
        at = ((keys * np.int64(0x9E3779B97F4A7C1)) >> 20) & mask
        held = self.keys[at]
        off = np.flatnonzero((held != keys) & (held >= 0))
        while len(off):
            at[off] = (at[off] + 1) & mask
            held = self.keys[at[off]]
            off = off[(held != keys[off]) & (held >= 0)]
        return at

    def _insert(self, keys: np.ndarray, to: np.ndarray, adds: np.ndarray) -> None:
        while len(keys):
            at = self._slots(keys)
            first = np.unique(at, return_index=True)[1]  # keys that share a free slot go in one by one
            self.keys[at[first]], self.to[at[first]], self.adds[at[first]] = keys[first], to[first], adds[first]
            self.used += len(first)
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, to, adds = keys[rest], to[rest], adds[rest]

    def _compile(self, keys: np.ndarray) -> None:
        to, adds = [], []
        for key in keys.tolist():
            state, added = self._step(self.states[key >> 21], chr(key & 0x1FFFFF))
            number = self.number.setdefault(state, len(self.states))
            if number == len(self.states):
                self.states.append(state)
                self.settled.append(state[0] not in ("S", "'"))
            to.append(number)
            adds.append(added)
        if 2 * (self.used + len(keys)) > len(self.keys):
            self._resize(2 * len(self.keys))
        self._insert(keys, np.array(to, np.int32), np.array(adds, np.int32))

    def _run(self, chunks: list[str], states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State after each chunk, begun in the given state, and the tokens it adds."""
        order = np.argsort([-len(c) for c in chunks], kind="stable")
        lengths = np.array([len(chunks[k]) for k in order])
        codes = np.frombuffer("".join(chunks[k] for k in order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, added = states[order].astype(np.int64), np.zeros(len(chunks), np.int64)
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, n in enumerate(active.tolist()):
            keys = state[:n] << 21 | codes[starts[:n] + step]
            at = self._slots(keys)
            new = self.keys[at] < 0
            if new.any():
                self._compile(np.unique(keys[new]))
                at = self._slots(keys)
            state[:n] = self.to[at]
            added[:n] += self.adds[at]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return state[back], added[back]

    def _chunks(self, text: str) -> Iterator[str]:
        start, size = 0, self.chunk_chars
        while len(text) - start > 2 * size:
            end = text.find(" ", start + size, start + 2 * size)
            end = end if end > 0 else start + 2 * size
            yield text[start:end]
            start = end
        yield text[start:]

    def _count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; texts hold no added tokens."""
        if len(self.states) > self.max_states:
            self._clear()
        number: dict[str, int] = {}
        cut = [[number.setdefault(c, len(number)) for c in self._chunks(t)] for t in texts]
        chunks = list(number)
        lengths = np.array([len(c) for c in cut])
        flat = np.concatenate([np.array(c, np.int64) for c in cut])
        last = np.zeros(len(flat), bool)
        last[np.cumsum(lengths) - 1] = True
        follows = np.unique(np.stack((flat[:-1], flat[1:]), axis=1)[~last[:-1]], axis=0)
        begins_blank = np.array([c[:1] == " " for c in chunks])

        # Maps: entries (chunk, state before it) with the state after it and the tokens between.
        entry = np.arange(len(chunks), dtype=np.int64) << 32
        ends, tokens = self._run(chunks, np.zeros(len(chunks), np.int64))
        todo, after = entry, ends
        while len(todo):
            low = np.searchsorted(follows[:, 0], todo >> 32)
            high = np.searchsorted(follows[:, 0], todo >> 32, side="right")
            pick = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
            asked = np.unique(follows[pick, 1] << 32 | self._before(np.repeat(after, high - low), begins_blank[follows[pick, 1]]))
            todo = asked[~np.isin(asked, entry)]
            after, more = self._run([chunks[k] for k in (todo >> 32).tolist()], todo & 0xFFFFFFFF)
            entry, ends, tokens = np.concatenate((entry, todo)), np.concatenate((ends, after)), np.concatenate((tokens, more))
        order = np.argsort(entry)
        entry, ends, tokens = entry[order], ends[order], tokens[order]

        # One node for each place in a text and each entry of the chunk there; it leads to a node of the next place.
        first = np.searchsorted(entry, flat << 32)
        width = np.searchsorted(entry, (flat + 1) << 32) - first
        node = np.cumsum(width) - width
        place = np.repeat(np.arange(len(flat)), width)
        held = np.arange(len(place)) - node[place] + first[place]
        following = np.minimum(place + 1, len(flat) - 1)
        target = flat[following] << 32 | self._before(ends[held], begins_blank[flat[following]])
        to = node[following] + np.searchsorted(entry, target) - first[following]
        total = tokens[held]
        closing = last[place]
        finish = {s: self._finish(self.states[s]) for s in np.unique(ends[held[closing]]).tolist()}
        total[closing] += np.array([finish[s] for s in ends[held[closing]].tolist()], np.int64)
        total, to = np.append(total, 0), np.append(np.where(closing, len(to), to), len(to))
        for _ in range(int(lengths.max()).bit_length()):
            total, to = total + total[to], to[to]
        return total[node[np.cumsum(lengths) - lengths]]

    def _before(self, states: np.ndarray, blank: np.ndarray) -> np.ndarray:
        """States as the next chunk sees them: before a blank, all states in which nothing waits act like the start."""
        return np.where(blank & np.array(self.settled)[states], START, states)

    def count(self, texts: Sequence[str | None]) -> Iterator[int]:
        """Tokens of each text in order, as the tokenizer itself gives them; a null text counts as empty."""
        self.load()
        held: list[list[str]] = []
        size = 0

        def counted() -> Iterator[int]:
            tokens = self._count([part for parts in held for part in parts])
            sums = np.add.reduceat(tokens, np.cumsum([0] + [len(p) for p in held[:-1]]))
            yield from (int(n) + len(parts) - 1 for n, parts in zip(sums, held))

        for text in texts:
            held.append(self.special.split(text or "") if self.special else [text or ""])
            size += len(text or "")
            if size >= self.batch_chars:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """Length of each row's text in tokens (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Texts are counted whole, with no tokens added
    at their ends; an added token's string inside a text is one token, as the
    tokenizer's default has it. A null or empty text has none. Repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_json))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array(shared.value.count(batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    out = docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
