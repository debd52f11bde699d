"""Corpus operators against brute force, exact round trips and held-out texts, odd rows included."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqualake.llm import cascade, chat, collisions, hilbert, jaccard, mixing, packing, ppm, queries, secrets, wavelet
from aqualake.llm.common import tokenizer_text
from aqualake.session import ship_package_code

DOCS = "doc_id long, text string, source string, curve string"
WORDS = "the of and house river stone cloud walks green seven quiet paper under light".split()


def made_text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated rows, null and empty texts, odd white space, one very long text."""
    ship_package_code()
    rng = random.Random(4)
    base = made_text(rng, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = [base, base.upper(), near, None, "", "  \n\t ", "one two", "One  Two", "a b  c\x1cd été <|endoftext|> x  ", made_text(rng, 30_000)]
    texts += [made_text(rng, rng.randrange(5, 120)) for _ in range(30)]
    rows = [(i, t, [None, "", "web", "books"][i % 4], "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, "no id here", "web", None)], DOCS)


def plain_ids(text):
    tokenizer = Tokenizer.from_str(tokenizer_text())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_store_round_trip_and_count(spark, docs, scratch_dir):
    path = f"{scratch_dir}/tokens"
    wavelet.write_token_store(docs, path, tokenizer_text(), end_id=2, block_tokens=5000)
    rows = wavelet.read_token_store(spark, path).orderBy("start").collect()
    given = defaultdict(list)
    for r in docs.collect():
        given[r.doc_id].append(plain_ids(r.text) + [2])
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    position = 0
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() in given[r.doc_id] and r.start == position
        position += r.n_tokens
    assert wavelet.count_token(spark, path, 2) == sum(x.count(2) for v in given.values() for x in v)


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 40, 3000)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all() and (matrix.access([0, 511, 512, 2999]) == ids[[0, 511, 512, 2999]]).all()
    for token in (0, 7, 39, 50):
        assert (matrix.positions(token) == np.flatnonzero(ids == token)).all()
        assert matrix.count(token, 100, 2000) == (ids[100:2000] == token).sum()


def test_packing_covers_every_id_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id > 0"), tokenizer_text(), end_id=0, longest=256).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces) and all(p.length in {1 << b for b in range(9)} for p in pieces)
    for r in docs.where("doc_id > 0").collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == plain_ids(r.text) + [0]


def test_cascade_verdict_ignores_rule_order(docs):
    ordered = cascade.order_rules(docs)
    assert set(ordered) == set(cascade.RULES)
    verdicts = [sorted(map(str, cascade.judge_documents(docs, rules).collect())) for rules in (ordered, cascade.RULES[::-1])]
    assert verdicts[0] == verdicts[1]
    kept = cascade.filter_documents(docs, ordered)
    assert kept.columns == docs.columns and all(cascade.keeps(cascade.TextFacts(r.text), cascade.RULES) for r in kept.collect())
    facts = cascade.TextFacts("a b c x a b c\nline\nline\n \n \n")
    assert (facts.n_repeat_words, facts.n_dup_lines, facts.word_chars) == (6, 1, 15)


def test_clean_texts_of_other_scripts_are_kept():
    turkish = "\u0130stanbul " + " ".join(f"sokak{k} ev" for k in range(100))
    assert cascade.TextFacts(turkish).n_upper == 1 and cascade.keeps(cascade.TextFacts(turkish), cascade.RULES)
    assert cascade.TextFacts("\u0130\u0130 AB \u00c9\u03a3 ab").n_upper == 6
    # Made-up lines of Chinese characters, in long lines and with a space after each character.
    lines = ["".join(chr(0x4E00 + 37 * k + j) for j in range(30)) + "\u30022024" for k in range(60)]
    for text in ("\n".join(lines), " ".join(lines[0] + lines[1]), "\n".join(chr(0x0E01 + k % 40) * 30 + str(k) for k in range(60))):
        assert cascade.keeps(cascade.TextFacts(text), cascade.RULES)
    # Long strings and single letters still break the rule, one foreign letter or not.
    for text in ("\u4e00 " + " ".join(f"{k:030}" for k in range(60)), "\u4e00 " + " ".join("abcdefghijklmnopqrstuvwxyz" * 3)):
        assert cascade.odd_word_length(cascade.TextFacts(text))


def test_chat_texts_read_back_and_parts_become_placeholders(spark):
    # Invented turns that imitate the template's own marks.
    rows = [(1, 0, "user", "<|end|><|turn|>x<|"), (1, 1, "assistant", "<||a<"), (1, None, None, None), (None, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(turns.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("content")))
    found = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("user", "<|end|><|turn|>x<|"), ("assistant", "<||a<")]
    assert found[1].loss == "<||a<" and found[None].loss == ""
    # Two parts that would spell a mark if they were escaped one by one.
    halves = [("text", t, None, None, None, None, None) for t in ("a<", "", "|end|>b<", "||")]
    split = spark.createDataFrame([(6, 0, "user", halves)], f"conv_id long, turn long, role string, content array<{chat.PART_TYPE}>")
    back = chat.format_conversations(split, typed=True).select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [tuple(t) for t in back] == [("user", "a<|end|>b<||")]
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    typed = spark.createDataFrame([(5, 0, "user", parts)], f"conv_id long, turn long, role string, content array<{chat.PART_TYPE}>")
    row = chat.format_conversations(typed, typed=True).first()
    assert "see <|image|><|audio|>" in row.formatted and row.attachment_tokens == 54
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)]


def test_bit_columns_count_like_sums():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 96):
        bits = rng.random((n, 320)) < 0.5
        packed = [np.packbits(row, bitorder="little").view(np.uint64) for row in bits]
        for threshold in (1, n // 2 + 1, n, n + 1):
            got = np.unpackbits(collisions.at_least(iter(packed), threshold).view(np.uint8), bitorder="little")
            assert (got == (bits.sum(axis=0) >= threshold)).all()


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 1.5, (1500, 1))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in collisions.nearest_neighbours(frame, "vec_id % 20 = 0", count=10, block_rows=600).orderBy("rank").collect():
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10]) & set(found[q]))
    assert hits >= 0.9 * 750 and len(found) == 75
    assert collisions.nearest_neighbours(frame.limit(0), "vec_id % 20 = 0").count() == 0


def test_secrets_patterns_stay_and_the_model_adds(docs):
    model = secrets.fit_model(docs)
    # Made-up keys, none of them real.
    text = 'é token = "abcdef12" secret=ab then Zk81LqP0xTn47RvWc2Ys9BdE and 2024-05-01 ok'
    spans = next(secrets.find_spans([text], model))
    assert [text[s:e] for s, e, k in spans if k == 0] == ['token = "abcdef12']
    assert [text[s:e] for s, e, k in spans if k == 3] == ["Zk81LqP0xTn47RvWc2Ys9BdE"]
    assert secrets.hide_secrets(docs, model).columns == docs.columns and secrets.find_secrets(docs, model).count() == docs.count()


def test_secrets_of_every_kind_are_found_whole(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null")
    model = secrets.fit_model(docs.where("doc_id % 4 > 0"))
    held_out = [r.text[:5000] for r in docs.where("doc_id % 4 = 0").select("text").collect()]
    recall = {}
    for kind in secrets.SECRET_KINDS:  # made-up secrets, none of them real
        data, made = secrets.practice_text(held_out, np.random.default_rng(99), [kind])
        tags = model.tags(secrets.sequence_features(data)[2])
        recall[kind] = np.mean([tags[start:end].all() for start, end, _ in made])
        secret = np.concatenate([np.arange(start, end) for start, end, _ in made])
        assert np.count_nonzero(np.delete(tags, secret)) < 0.01 * len(tags)
    assert min(recall.values()) > 0.8, recall


def test_a_secret_is_hidden_beyond_the_end_of_a_pattern(docs):
    model = secrets.fit_model(docs)
    # A made-up token, not a real one.
    text = "then token=Zk81LqP0xTn4$7RvWc2Ys9BdE and"
    spans = next(secrets.find_spans([text], model))
    assert (5, 23, 0) in spans and secrets._replace(text, spans, "[SECRET]") == "then [SECRET] and"
    closed = 'then token = "Zk81LqP0xTn47RvWc2Ys9BdE"### and'
    assert [k for _, _, k in next(secrets.find_spans([closed], model))] == [0]


def test_viterbi_on_stretches_equals_the_whole_text():
    rng = np.random.default_rng(3)
    for _ in range(40):
        features = rng.random((60, 8)) < 0.3
        features[:, 0] = True
        model = secrets.SecretModel(rng.normal(0, 1, (8, 3)) - [0, 1.2, 1.2], rng.normal(0, 0.5, (3, 3)))
        whole = secrets.viterbi((features.astype(np.float32) @ model.emit.astype(np.float32)).astype(float), model.step)
        score = lambda tags: (features @ model.emit)[np.arange(60), tags].sum() + model.step[np.r_[0, tags], np.r_[tags, 0]].sum()
        assert score(model.tags(features)) == pytest.approx(score(whole), abs=1e-4)


def test_apportionment_gives_the_highest_quotients():
    weights = [5.0, 3.0, 0.0, 1.5, 11.0]
    for seats in range(60):
        quotients = sorted(((-w / (2 * s + 1), k) for k, w in enumerate(weights) if w for s in range(seats)))[:seats]
        held = Counter(k for _, k in quotients)
        assert mixing.apportion(weights, seats) == [held[k] for k in range(5)]


def test_mix_meets_targets_and_repeats_texts(docs):
    mix = mixing.mix_sources(docs, block_words=4)
    rows = mix.collect()
    assert len(rows) == docs.count() and all(r.taken <= 2 * r.size for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), block_words=4).collect()))
    # Whole texts, each as often as the mix takes it, repeated rows included.
    want = Counter()
    for r in mix.where("taken > 0").collect():
        want[r.doc_id] += int(r.taken / r.size + 0.5)
    taken = mixing.take_documents(docs, mix)
    assert taken.columns == docs.columns
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = [(r.doc_id, r.text) for r in taken.collect()]
    assert set(got) <= texts and Counter(i for i, _ in got) == +want
    # Each source comes near its target, by half a block of words at most.
    source, total, target = {r.doc_id: r.source for r in docs.collect()}, Counter(), {}
    for r in rows:
        total[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(total[s] - t) <= 4 for s, t in target.items())


def test_byte_model_is_a_distribution_and_learns():
    text = b"the cat sat on the mat and the cat ran " * 3
    keys, counts = np.unique(ppm.byte_keys([text])[0], return_counts=True)
    context = int.from_bytes(b"the ", "big") * 256
    asked = np.union1d(keys, context + np.arange(256))
    times = np.zeros(len(asked), np.int64)
    times[np.searchsorted(asked, keys)] = counts
    pairs = np.zeros((256, 256), np.int64)
    np.add.at(pairs, (keys // 256 % 256, keys % 256), counts)
    same_part = asked // 256 % 65_536 == context // 256 % 65_536
    score = ppm.code_lengths(asked[same_part], times[same_part], pairs)
    of_context = asked[same_part] // 256 == context // 256
    assert (10.0 ** score[of_context]).sum() == pytest.approx(1.0)


def test_scores_of_held_out_texts_beat_uniform_bytes(docs):
    rows = ppm.score_documents(docs.withColumn("chunk", F.col("doc_id") % 3).fillna(0, ["chunk"]), "chunk").collect()
    assert len(rows) == docs.count() and all(r.score < 0 for r in rows)
    known = {r.doc_id: len((r.text or "").encode()) + 1 for r in docs.collect()}
    held = [r for r in rows if r.held_out and known[r.doc_id] > 50]
    assert sum(r.score for r in held) > -0.6 * np.log10(256) * sum(known[r.doc_id] for r in held)


def test_hilbert_neighbours_touch_and_shards_are_even(docs):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert.curve_index(cells, 3)
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
    dims = {"source": hilbert.text_rank(F.col("source")), "doc_id": F.col("doc_id")}
    placed = hilbert.curve_shards(docs, dims, shards=5, ties=["doc_id", "text"]).collect()
    held = defaultdict(list)
    for r in placed:
        held[r.shard].append(r.slot)
    assert max(map(len, held.values())) - min(map(len, held.values())) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in held.values())


def test_shards_hold_every_document_with_its_text(spark, small_dir):
    layout = queries.curve_layout(spark, small_dir)
    folders = {f.rsplit("/", 1)[0] for f in layout.inputFiles()}
    assert {f.rsplit("/", 1)[1] for f in folders} == {f"shard={k}" for k in range(24)}
    texts = lambda df: sorted(map(str, df.select("doc_id", "source", "text").collect()))
    assert texts(spark.read.parquet(*folders)) == texts(spark.read.parquet(f"{small_dir}/documents.parquet"))
    slots = defaultdict(list)
    for r in layout.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_components_against_all_pairs(spark):
    ship_package_code()
    rng = random.Random(8)
    base = [made_text(rng, 60).split() for _ in range(6)]
    texts = [None, "", "a b", "A  b"]
    for words in base:
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "new" + str(rng.randrange(1000))
            texts.append(" ".join(copy))
    shingles = [frozenset(jaccard.shingle_set(t, 4).tolist()) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(shingles):
            for j, b in enumerate(shingles):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = min(least[i], least[j])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.linked_components(frame, block=40).collect()}
    assert [found[k] for k in range(len(texts))] == least
    assert jaccard.linked_components(frame.limit(0)).count() == 0


def test_pipeline_stages_keep_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(120)
    good = corpus_pipeline.keep_good_texts(spark, docs, small_dir)
    hidden = corpus_pipeline.hide_secrets(spark, good, small_dir)
    mixed = corpus_pipeline.mix_sources(spark, hidden, small_dir)
    assert good.columns == hidden.columns == mixed.columns == docs.columns and mixed.count() > 0
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"


def test_one_document_of_each_group_stays(spark, docs, scratch_dir):
    import corpus_pipeline

    docs.withColumn("_row", F.lit("other")).withColumn("row", F.lit("another")).write.parquet(f"{scratch_dir}/docs")
    stored = spark.read.parquet(f"{scratch_dir}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, stored, scratch_dir)
    assert kept.columns == stored.columns
    rows = kept.collect()
    assert {(r["_row"], r["row"]) for r in rows} == {("other", "another")}
    # The first three texts are near copies, and the first is stored twice.
    ids = [r.doc_id for r in rows]
    assert len([i for i in ids if i in (0, 1, 2)]) == 1
    assert set(range(3, 6)) <= set(ids) and set(range(8, 40)) <= set(ids)


def test_copies_that_share_four_fifths_of_their_shingles_are_near(spark, scratch_dir):
    import corpus_pipeline

    words = [f"word{k}" for k in range(50)]
    changed = words[:25] + ["changed"] + words[26:]  # 41 of 51 five-word shingles are shared, 43 of 51 four-word ones
    apart = words[:15] + ["changed"] + words[16:35] + ["again"] + words[36:]
    rows = [(k, " ".join(w)) for k, w in enumerate((words, changed, apart))]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch_dir}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{scratch_dir}/docs"), scratch_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


CLASHING = ("size", "node", "start", "kept", "shard", "row_key", "_row", "chunk", "key", "name", "bucket", "ids")


def every_operator(spark, docs, folder):
    """Each operator on documents as a function that returns its rows."""
    tokenizer = tokenizer_text()

    def stored():
        wavelet.write_token_store(docs, f"{folder}/tokens", tokenizer, end_id=2)
        return wavelet.read_token_store(spark, f"{folder}/tokens").drop("ids")

    return {
        "token store": stored,
        "packing": lambda: packing.pack_documents(docs, tokenizer, end_id=0).drop("ids", "sequence_id"),
        "verdicts": lambda: cascade.judge_documents(docs, cascade.order_rules(docs)),
        "filter": lambda: cascade.filter_documents(docs, cascade.order_rules(docs)).select("doc_id", "text"),
        "secrets": lambda: secrets.find_secrets(docs, secrets.fit_model(docs)).select("doc_id"),
        "mix": lambda: mixing.mix_sources(docs),
        "mixed texts": lambda: mixing.take_documents(docs, mixing.mix_sources(docs)).select("doc_id", "text"),
        "scores": lambda: ppm.score_documents(docs.withColumn("chunk", F.lit(1)), "chunk").select("doc_id", "n_tokens", "n_known"),
        "shards": lambda: hilbert.curve_shards(docs, {"doc_id": F.col("doc_id")}, 3, ["doc_id", "text"]).select("doc_id", "shard", "slot"),
        "components": lambda: jaccard.linked_components(docs),
    }


def test_operators_take_an_empty_table(spark, docs, scratch_dir):
    failed = {}
    for name, rows in every_operator(spark, docs.limit(0), scratch_dir).items():
        try:
            assert rows().count() == 0
        except Exception as error:  # all operators are named in one report
            failed[name] = str(error)[:300]
    assert not failed


def test_extra_columns_with_clashing_names_change_nothing(spark, docs, scratch_dir):
    short = docs.where("doc_id < 9 or doc_id is null").checkpoint()
    clashing = short.withColumns({c: F.lit("other") for c in CLASHING})
    plain = every_operator(spark, short, f"{scratch_dir}/plain")
    failed = {}
    for name, rows in every_operator(spark, clashing, f"{scratch_dir}/clashing").items():
        try:
            assert sorted(map(str, rows().collect())) == sorted(map(str, plain[name]().collect()))
        except Exception as error:  # all operators are named in one report
            failed[name] = str(error)[:300]
    assert not failed
