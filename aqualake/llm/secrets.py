"""Secrets in texts: fixed patterns and a linear-chain conditional random field.

The patterns find assignments, access keys and long hex strings. The model
tags each word as beginning a secret, inside one or outside, from the word's
shape, its neighbours and the look of the whole text, and so also finds secrets
that no pattern describes: bare keys, short passwords, keys in groups,
passphrases and private-key blocks. It is fitted on a bounded sample of the
documents into which made-up secrets of each kind are written.

Most words cannot be part of a secret. For those the best tag is known from
bounds on every path through them, and Viterbi decoding runs on the few
stretches that are left; the result is that of decoding the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")
KEYWORD = re.compile(rb"(?i)pass(?:w|phrase|code)|pwd|secret|token|api_?key|credential|recovery")
#: Opening and closing lines of a private-key block.
ARMOUR = re.compile(rb"-----(?:BEGIN [A-Z ]{0,20}PRIVATE KEY|(END) )")
#: Words up to a closing quote that only signs follow.
QUOTED = re.compile(rb"""([^"']*(["']).*)\2[^\w\x80-\xff]*""", re.DOTALL)
#: A name that a secret follows tells so for this many words of its line, a block's opening line for that many words.
CUE_WORDS, BLOCK_WORDS = 10, 200

#: Character classes counted in each word, by byte.
CLASSES = {
    "digit": b"0123456789",
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "hex": b"0123456789abcdef",
    "sign": b"+/_-",
    "equals": b"=:",
    "quote": b"\"'",
    "at": b"@",
    "other": bytes(set(range(33, 127)) - set(b"+/_-=:\"'") - set(range(48, 58)) - set(range(65, 91)) - set(range(97, 123))),
}
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_MEMBER = {name: np.isin(np.arange(256), list(members)) for name, members in CLASSES.items()}
OUTSIDE, BEGIN, INSIDE = range(3)
#: Stands between two texts; always outside.
BREAK = b"\n\x00\n"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of each pattern match in code points, ordered by start, then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(*m.span(), k) for k, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def word_features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data`` and a row of features for each."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    length = ends - starts
    counts = {}
    for name, member in _MEMBER.items():
        total = np.concatenate(([0], np.cumsum(member[codes], dtype=np.int32)))
        counts[name] = total[ends] - total[starts]
    digit, upper, lower, sign = (counts[n] for n in ("digit", "upper", "lower", "sign"))
    keyword = np.zeros(len(starts), bool)
    at = [m.start() for m in KEYWORD.finditer(data)]
    keyword[np.searchsorted(starts, at, side="right") - 1] = True
    letters = upper + lower
    core = digit + letters + sign
    dense = core >= 0.8 * length
    place = np.arange(len(starts))
    latest = lambda found: np.maximum.accumulate(np.where(found, place, -BLOCK_WORDS))
    lines = np.concatenate(([0], np.cumsum(codes == 10, dtype=np.int32)))
    opens_line = np.diff(lines[starts], prepend=-1) > 0
    first, last = codes[starts], codes[ends - 1]
    quote_first, quote_last = (first == 34) | (first == 39), ((last == 34) | (last == 39)) & (length > 1)
    # A name with its equals sign or colon, in one word or two, and the words after it up to a closing quote or line end.
    named = keyword.copy()
    named[1:] |= keyword[:-1] & (length[1:] == 1)
    cue = named & ((last == 61) | (last == 58))
    since = np.append(-BLOCK_WORDS, latest(cue)[:-1])
    closed = np.append(-BLOCK_WORDS, latest(quote_last)[:-1])
    cued = (place - since <= CUE_WORDS) & (since >= latest(opens_line)) & (closed <= since)
    # Words from the opening line of a private-key block to its closing line, without ordinary words.
    armour = np.zeros((2, len(starts)), bool)
    for m in ARMOUR.finditer(data):
        armour[int(m[1] is not None), np.searchsorted(starts, m.start(), side="right") - 1] = True
    opened, ended = latest(armour[0]), latest(armour[1])
    shut = np.append(-BLOCK_WORDS, latest((last == 45) & (sign >= 5) & (ended > opened))[:-1])
    block = (place - opened < BLOCK_WORDS) & (shut < opened) & (lower < length)
    features = np.stack(
        [
            np.ones(len(starts), bool),
            length >= 8,
            length >= 14,
            length >= 20,
            length >= 32,
            digit > 0,
            (digit >= 3) & (letters >= 3) & dense,
            (digit >= 3) & (letters >= 3) & dense & (length >= 14),
            (upper >= 3) & (lower >= 3) & (digit >= 2) & dense,
            (counts["hex"] == length) & (length >= 16),
            (digit == length),
            (lower == 0) & (upper >= 4) & (digit >= 2),
            counts["equals"] > 0,
            counts["quote"] > 0,
            keyword,
            (counts["equals"] > 0) & (length == 1),
            counts["other"] >= 3,
            core < 0.6 * length,
            counts["at"] > 0,
            opens_line,
            quote_first,
            quote_last,
            cued,
            np.append(False, cue[:-1]),
            block,
            armour[0],
            (digit > 0) & (letters > 0) & dense & (length <= 8),
            (upper + digit == length) & (length >= 3),
            (upper > _MEMBER["upper"][first]) & (lower > 0),
            np.diff(length, prepend=0) == 0,
        ],
        axis=1,
    )
    return starts, ends, features


def sequence_features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features joined with those of both neighbours and with the look of the text around."""
    starts, ends, own = word_features(data)
    is_break = (ends - starts == 1) & (np.frombuffer(data, np.uint8)[starts] == 0)
    own = own & ~is_break[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    # Share of words with an equals sign or colon in the same text: high in settings files.
    part = np.cumsum(is_break)
    marked, words = np.bincount(part, own[:, 12], minlength=1), np.bincount(part, minlength=1)
    config = (marked > 0.1 * words)[part]
    features = np.concatenate((own, before, after, config[:, None]), axis=1)
    features[is_break] = False
    return starts, ends, features


@dataclass
class SecretModel:
    """Weights of a linear-chain conditional random field over outside, begin and inside."""

    emit: np.ndarray  # features x tags
    step: np.ndarray  # tag before x tag

    def tags(self, features: np.ndarray) -> np.ndarray:
        """The best tag sequence. Words without features are outside."""
        scores = features.astype(np.float32) @ self.emit.astype(np.float32)
        gain = scores[:, 1:] - scores[:, :1]
        # Upper bound of what tagging a word other than outside can add to a path.
        enter = self.step[:, 1:].max(axis=0) - self.step[0, 0]
        leave = max(0.0, float(self.step[1:, OUTSIDE].max() - self.step[0, 0]))
        bound = (gain + enter).max(axis=1) + leave
        bound[~features.any(axis=1)] = -1e6
        ahead, back = _best_run(bound), _best_run(bound[::-1])[::-1]
        open_ = np.flatnonzero(ahead + back - bound > 0)
        tags = np.zeros(len(features), np.int8)
        for stretch in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if len(stretch):
                tags[stretch] = viterbi(scores[stretch].astype(float), self.step)
        return tags


def _best_run(bound: np.ndarray) -> np.ndarray:
    """Largest sum of ``bound`` over runs that end at each place."""
    total = np.cumsum(bound, dtype=np.float64)
    lowest = np.minimum.accumulate(np.concatenate(([0.0], total[:-1])))
    return total - lowest


def viterbi(scores: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Best tags of a stretch with words outside on both sides."""
    best = scores[0] + step[OUTSIDE]
    came = []
    for row in scores[1:]:
        paths = best[:, None] + step
        came.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    tag = int((best + step[:, OUTSIDE]).argmax())
    tags = [tag]
    for choice in reversed(came):
        tag = int(choice[tag])
        tags.append(tag)
    return np.array(tags[::-1], np.int8)


_HEX, _CAPITALS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_SIGNS = "$!%&*#@^~?"
SECRET_KINDS = ("key", "signs", "password", "groups", "phrase", "block")


def made_secret(kind: str, own: Sequence[str], rng: np.random.Generator) -> tuple[list[str], list[str], list[str]]:
    """Words before a made-up secret, its own words and those that must follow it; a line break stands before its word.

    ``own`` gives the words of passphrases.
    """
    pick = lambda options: options[rng.integers(len(options))]
    draw = lambda alphabet, low, high: "".join(rng.choice(list(alphabet), rng.integers(low, high)))
    names = [["password:"], ["secret", "="], ["api_key", "="], ["Password", ":"], ["token:"], ["pwd="]]
    if kind == "key":
        return pick([[], [], ["key:"], ["token"], *names[:3]]), [draw(pick([_HEX, _CAPITALS, _LETTERS, _LETTERS + "+/_-"]), 18, 48)], []
    if kind == "signs":
        value = draw(_LETTERS, 6, 20) + pick(_SIGNS) + draw(_LETTERS + _SIGNS, 6, 20)
        return ([], [pick(["token=", "password=", "secret:", "api_key="]) + value], []) if rng.random() < 0.6 else (pick(names), [value], [])
    if kind == "password":
        return pick(names), [draw(_LETTERS[26:52], 3, 8) + draw("0123456789", 1, 4) + draw(_SIGNS + _LETTERS, 1, 4)], []
    if kind == "groups":
        alphabet, size = pick([_HEX, _CAPITALS, _LETTERS]), rng.integers(4, 7)
        return pick([[], ["recovery", "key:"], *names]), [draw(alphabet, size, size + 1) for _ in range(rng.integers(4, 9))], []
    if kind == "phrase":
        plain = [w for w in own if w.isalpha() and w.islower()] or ["river", "stone", "cloud", "paper"]
        words = [pick(plain) for _ in range(rng.integers(4, 8))]
        lead = pick([["passphrase:"], ["passphrase", "="], ["Passphrase", ":"], ["password:"]])
        if rng.random() < 0.5:
            return lead, ['"' + words[0], *words[1:-1], words[-1] + '"'], []
        return lead, words, ["\n" + pick(plain)]
    name = pick(["", "RSA ", "EC ", "OPENSSH ", "ENCRYPTED "])
    lines = [draw(_LETTERS + "+/", 64, 65) for _ in range(rng.integers(2, 14))] + [draw(_LETTERS + "+/", 4, 60) + pick(["", "=", "=="])]
    return [], f"\n-----BEGIN {name}PRIVATE KEY-----".split(" ") + ["\n" + x for x in lines] + f"\n-----END {name}PRIVATE KEY-----".split(" "), []


def practice_text(
    texts: Sequence[str], rng: np.random.Generator, kinds: Sequence[str] = SECRET_KINDS, each: int = 3
) -> tuple[bytes, list[tuple[int, int, str]]]:
    """Sampled texts with ``each`` made-up secrets and addresses written between their words; each secret's first word, end and kind."""
    words: list[str] = []
    made: list[tuple[int, int, str]] = []
    for text in texts:
        own = re.findall(r"(?:\n[\x20\t-\r]*)?[^\x20\t-\r]+", pattern_free(text))
        cuts = sorted(rng.integers(0, len(own) + 1, each))
        for part in (own[a:b] for a, b in zip([0, *cuts], cuts)):
            kind = kinds[rng.integers(len(kinds))]
            before, secret, after = made_secret(kind, own, rng)
            words += part + before
            made.append((len(words), len(words) + len(secret), kind))
            words += secret + after
        # Ordinary words with digits or beside a secret's name, which are no secrets.
        n, m = rng.integers(10, 10_000, 2)
        name = own[0].strip() if own else "a"
        plain = (f"{name}.{n}@mail{m}.example.org", f"https://example.org/{n}/page-{m}", f"+33-{n}-{m}", f"{n}.{m}", f"{n} {m} {n} {m}", str(rng.integers(10**15, 10**16)), "the secret of", "a token for the")
        words += [*plain[rng.integers(len(plain))].split(), *own[cuts[-1] :], "\x00"]
    return " ".join(words).encode("utf-8", "surrogatepass"), made


def pattern_free(text: str) -> str:
    """``text`` without pattern matches, so that none is taken for an ordinary word."""
    for start, end, _ in reversed(pattern_spans(text)):
        text = text[:start] + " " + text[end:]
    return text


def fit_model(docs: DataFrame, sample_docs: int = 400, sample_chars: int = 20_000, steps: int = 300) -> SecretModel:
    """Fit the model on at most ``sample_docs`` texts of at most ``sample_chars`` characters each.

    Only the fit uses the sample. Gradient ascent on the conditional likelihood
    of short windows: all around both ends of the made-up secrets and as many elsewhere.
    """
    share = min(1.0, 2 * sample_docs / max(1, docs.count()))
    rows = docs.where("text IS NOT NULL").sample(share, seed=5).select(F.substring("text", 1, sample_chars)).limit(sample_docs)
    texts = [r[0] for r in rows.collect()] or [""]
    rng = np.random.default_rng(5)
    texts = (texts * (200 // len(texts) + 1))[: max(200, len(texts))]
    data, made = practice_text(texts, rng)
    _, _, features = sequence_features(data)
    truth = np.zeros(len(features), int)
    for start, end, _ in made:
        truth[start:end] = INSIDE
        truth[start] = BEGIN
    keys = sorted({k for start, end, _ in made for k in (start, end - 1)})
    width = 9
    centres = np.concatenate((np.array(keys), rng.integers(0, len(features), len(keys)), np.flatnonzero(features[:, 5])[:4000]))
    places = np.clip(centres, width // 2, max(width // 2, len(features) - width // 2 - 1))[:, None] + np.arange(width) - width // 2
    places = places.clip(0, len(features) - 1)
    x, y = features[places].astype(float), truth[places]
    emit, step = np.zeros((x.shape[2], 3)), np.zeros((3, 3))
    step[OUTSIDE, INSIDE] = -20.0
    seen = np.zeros_like(emit), np.zeros_like(step)
    target = np.eye(3)[y]
    for _ in range(steps):
        scores = x @ emit
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for k in range(1, width):
            ahead[:, k] = scores[:, k] + np.logaddexp.reduce(ahead[:, k - 1, :, None] + step, axis=1)
            j = width - 1 - k
            back[:, j] = np.logaddexp.reduce(step + (scores[:, j + 1] + back[:, j + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        tag = np.exp(ahead + back - total[:, None, None])
        pair = np.exp(
            ahead[:, :-1, :, None] + step + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        )
        slope_emit = np.tensordot(x, target - tag, ((0, 1), (0, 1))) / len(x) - 1e-4 * emit
        slope_step = (target[:, :-1, :, None] * target[:, 1:, None, :] - pair).sum(axis=(0, 1)) / len(x)
        slope_step[OUTSIDE, INSIDE] = 0.0
        for weights, slope, square in zip((emit, step), (slope_emit, slope_step), seen):
            square += slope**2
            weights += 0.5 * slope / np.sqrt(square + 1e-10)
    return SecretModel(emit, step)


def find_spans(texts: Sequence[str | None], model: SecretModel, batch_bytes: int = 2_000_000) -> Iterator[list[tuple[int, int, int]]]:
    """For each text its spans (start, end, kind number), ordered by start, then kind.

    All pattern matches stay; the model adds spans that are not wholly inside them.
    """
    batch: list[str] = []
    size = 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= batch_bytes:
            yield from _find_batch(batch, model)
            batch, size = [], 0
    yield from _find_batch(batch, model)


def _find_batch(texts: list[str], model: SecretModel) -> Iterator[list[tuple[int, int, int]]]:
    if not texts:
        return
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    starts, ends, features = sequence_features(BREAK.join(encoded) + BREAK)
    tags = model.tags(features)
    first = np.cumsum([0] + [len(e) + len(BREAK) for e in encoded])
    added: dict[int, list[tuple[int, int]]] = {}
    for word in np.flatnonzero(tags):
        doc = int(np.searchsorted(first, starts[word], side="right")) - 1
        span = int(starts[word] - first[doc]), int(ends[word] - first[doc])
        spans = added.setdefault(doc, [])
        if tags[word] == INSIDE and spans:
            spans[-1] = (spans[-1][0], span[1])
        else:
            spans.append(span)
    for doc, text in enumerate(texts):
        spans = pattern_spans(text)
        for start, end in added.get(doc, []):
            data = encoded[doc]
            quoted = QUOTED.fullmatch(data, start, end)
            inner = data[start : quoted.end(1) if quoted else end].strip(b"\"'.,;:()[]{}<>")
            start = data.index(inner, start)
            low = len(data[:start].decode("utf-8", "surrogatepass"))
            high = low + len(inner.decode("utf-8", "surrogatepass"))
            if inner and not _covered(low, high, spans):
                spans.append((low, high, 3))
        yield sorted(spans, key=lambda s: (s[0], s[2]))


def _covered(low: int, high: int, spans: Sequence[tuple[int, int, int]]) -> bool:
    """Whether ``spans``, ordered by start, together hold all places from ``low`` to ``high``."""
    for start, end, _ in spans:
        if start <= low < end:
            low = end
    return low >= high


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``spans``, an array of (``kind``, ``start``, ``end``).

    Places are code points, ``end`` exclusive. A null or empty text has none.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = find_spans(batch.column("text").to_pylist(), model)
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in row] for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )


def hide_secrets(docs: DataFrame, model: SecretModel, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each span of its ``text`` replaced by ``mark``; other columns and null texts stay."""

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            clean = [None if t is None else _replace(t, s, mark) for t, s in zip(texts, find_spans(texts, model))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(hide, docs.schema)


def _replace(text: str, spans: Sequence[tuple[int, int, int]], mark: str) -> str:
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text
