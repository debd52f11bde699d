"""Hard negatives, token alignment and token counts against plain Python versions."""

import math
import random
from collections import Counter
from functools import cache

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aqualake.llm import alignment
from aqualake.llm.alignment import align_tokens, piece_model
from aqualake.llm.common import new_folder, tokenizer_text
from aqualake.llm.hard_negatives import mine_hard_negatives
from aqualake.llm.transducer import TokenCounter, count_tokens
from aqualake.session import ship_package_code

# Made up: odd white space, apostrophes, special strings, other scripts, long runs without a space.
TEXTS = [
    None, "", " ", "the stone walks", "the  stone\n\n walks ", "it's 'sly don't 'll x'v '", "<|endoftext|> a<|endoftext|>",
    "é à　中文字符 ﬀ\x85x \x00", "a" * 3000, " " * 700 + "x", "=-" * 500, "a▁b", "<s> <0x41>", "the stone walks",
]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package_code()
    return spark.createDataFrame([(k, t, "kept", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, n_bytes int")


# ---------------------------------------------------------------- hard negatives


def plain_negatives(rows, is_anchor):
    """(anchor, positive, rank, negative, positive score, negative score), straight from the definition."""
    good = [(i, lab, [math.floor(256 * x) for x in v]) for i, v, lab in rows if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, lab, v in good:
        if is_anchor(i):
            ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good if j != i)
            for p, j, _ in [r for r in ranked if r[2] == lab][:5]:
                hard = [r for r in ranked if r[2] != lab and -50 * p <= -100 * r[0] <= -95 * p]
                out += [(i, j, k + 1, r[1], -p, -r[0]) for k, r in enumerate(hard[:3])]
    return sorted(out)


VECTORS = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("size", [1.0, 3e4])  # the larger numbers don't fit side by side
def test_hard_negatives_against_all_pairs(spark, size):
    rng = random.Random(3)
    centres = [[rng.gauss(0, size) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.4 * size) for c in centres[i % 4]], (i // 3) % 3) for i in range(160)]
    rows += [(200 + i, rows[7][1], i % 2) for i in range(30)]  # ties
    rows += [(300, None, 1), (301, [1.0] * 5 + [None], 1), (302, [float("nan")] * 6, 1), (303, rows[0][1], None), (304, [0.0] * 6, 2)]
    got = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id % 5 = 0", block_rows=40, anchor_rows=7)
    want = plain_negatives(rows, lambda i: i % 5 == 0)
    assert want and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_odd_tables(spark):
    mine = lambda rows: mine_hard_negatives(spark.createDataFrame(rows, VECTORS + ", part int, vector string"), "vec_id % 2 = 0").collect()
    assert mine([]) == [] and mine([(1, None, 1, 0, "")]) == [] and mine([(2, [1.0], 1, 0, "")]) == []
    rows = [(2, [1.0], 1, 9, "x"), (3, [1.0], 1, 9, "x"), (5, [0.8], 2, 9, "x")]
    assert list(map(tuple, mine(rows + rows))) == [(2, 3, 1, 5, 65536, 52224)]  # repeated rows count once


def test_scores_beyond_64_bits_are_an_error(spark):
    with pytest.raises(ValueError, match="62 bits"):
        mine_hard_negatives(spark.createDataFrame([(2, [1e12], 1)], VECTORS), "true")


# ---------------------------------------------------------------- alignment


def covered(ids, spell):
    """(id, first byte, end) of each token, and all bytes."""
    out, at = [], b""
    for k in ids:
        out.append((k, len(at), len(at) + len(spell(k))))
        at += spell(k)
    return out, at


def plain_alignment(texts):
    first, second = Tokenizer.from_str(tokenizer_text()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    first.encode_special_tokens = True
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    bytes_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    spell_a = lambda k: bytes(bytes_of[c] for c in first.id_to_token(k))

    def spell_b(k):
        piece = second.id_to_piece(k)
        return bytes.fromhex(piece[3:5]) if second.is_byte(k) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a, all_a = covered(first.encode(" " + (text or ""), add_special_tokens=False).ids, spell_a)
        b, all_b = covered(second.encode(text or ""), spell_b)
        if not text or all_a != (" " + text).encode() or all_b != all_a:
            a = b = []
        cuts = [0, *sorted({x[2] for x in a} & {x[2] for x in b})]
        inside = lambda side, low, high: ",".join(str(k) for k, start, _ in side if low <= start < high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip(cuts, cuts[1:])]
        found.append((a, b, groups, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]))
    times = Counter(link for *_, links in found for link in links)
    top = {}
    for (_, b), n in times.items():
        top[b] = max(top.get(b, 0), n)
    return [
        (k, len(a), len(b), len(groups), len(links), sum(times[x] == top[x[1]] for x in links), sum(times[x] for x in links), ";".join(groups))
        for k, (a, b, groups, links) in enumerate(found)
    ]


def test_alignment_against_all_token_pairs(docs):
    texts = [t[:400] if t else t for t in TEXTS]
    short = docs.sparkSession.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = align_tokens(short, tokenizer_text(), piece_model(), chunk_bytes=600, step_bytes=200)
    assert sorted(map(tuple, out.collect())) == plain_alignment(texts)


def test_alignment_of_an_empty_table_and_clashing_columns(docs):
    align = lambda df: sorted(map(tuple, align_tokens(df, tokenizer_text(), piece_model()).collect()))
    assert align(docs.limit(0)) == []
    assert align(docs) == align(docs.select("doc_id", "text"))


def test_alignment_stores_a_row_per_document(spark, docs, monkeypatch):
    """Larger rows fill an executor's memory, as Parquet holds at least a hundred of them at once."""
    folders = []
    monkeypatch.setattr(alignment, "new_folder", lambda *args: folders.append(new_folder(*args)) or folders[-1])
    align_tokens(docs.coalesce(1), tokenizer_text(), piece_model())
    stored = spark.read.parquet(folders[0])
    assert stored.select("chunk").distinct().count() == 1 and stored.count() == len(TEXTS)


# ---------------------------------------------------------------- token counts


@cache
def library():
    return Tokenizer.from_str(tokenizer_text())


def library_count(text):
    return len(library().encode(text or "", add_special_tokens=False).ids)


def test_token_counts_equal_the_library(docs):
    rows = {r.doc_id: r for r in count_tokens(docs, tokenizer_text(), limit=3).collect()}
    for k, text in enumerate(TEXTS):
        n = library_count(text)
        assert (rows[k].n_tokens, rows[k].n_bytes, rows[k].over_limit) == (n, len((text or "").encode()), n > 3)
    assert count_tokens(docs.limit(0), tokenizer_text()).collect() == []


@pytest.mark.parametrize("options", [{}, {"chunk_chars": 3}, {"max_states": 50, "batch_chars": 400}])
def test_chunks_and_small_memory_change_no_count(options):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab 'srelv\n\t!1é中 ") for _ in range(rng.randrange(200))) for _ in range(300)]
    assert list(TokenCounter(tokenizer_text(), **options).count(texts)) == [library_count(t) for t in texts]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_text().replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true'))
