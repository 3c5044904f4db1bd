"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vitalflow.llm import exact_dedup, fingerprints, jaccard, language, mixing, packing, passages, quality, suffix_tree, token_files
from vitalflow.llm.encoder import Encoder
from vitalflow.llm.words import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = sentence(rng, 200)
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in base.split()) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One", "é" * 50, "a b c d", "A b c d", base, base, *near, *(sentence(rng, rng.randint(5, 90)) for _ in range(20)), sentence(rng, 30_000)]
    made = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return made + [made[9], (None, "no id", None, "s1", None), (3, "another text of the same id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_groups(docs, rows, empty):
    got = exact_dedup.exact_groups(docs, block_chars=16).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    want = Counter((i, max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert exact_dedup.exact_groups(empty).count() == 0


def test_similar_groups(docs, rows, empty):
    def runs(text):
        w = (text or "").encode().lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [(i, runs(t)) for i, t, *_ in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    got = jaccard.similar_groups(docs).collect()
    assert Counter(map(tuple, got)) == Counter((i, len(s), least[g]) for (i, s), g in zip(sets, group))
    assert jaccard.similar_groups(empty).count() == 0


def test_near_copies_of_a_text_that_many_partitions_hold(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(i, text) for i in range(4)] + [(4, f"{text} more"), (5, f"{text} and more"), (6, "something else altogether is said here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(7, "doc_id")
    got = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs).collect()}
    assert got == dict.fromkeys(range(6), 0) | {6: 6}


def test_mixing_meets_targets(docs, rows, empty):
    got = mixing.mix(docs, block_words=8, shard_words=500).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r.size for r in got)
    targets = {(r.source_size, r.target) for r in got}
    for size, target in targets:
        assert target <= 2 * size + 1e-6
        assert abs(sum(r.taken for r in got if r.source_size == size) - target) <= 0.05 * target + 16
    again = mixing.mix(docs.repartition(5), block_words=8, shard_words=500).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0


def test_apportionment_takes_the_highest_quotients(spark):
    weights = [53.0, 24.0, 23.0, 7.5, 0.0, 1.0]
    parties = spark.createDataFrame([(i, w, 31) for i, w in enumerate(weights)], "party int, w double, seats long")
    best = sorted(((-w / (2 * k + 1), i) for i, w in enumerate(weights) if w for k in range(31)))[:31]
    won = Counter(i for _, i in best)
    assert {r.party: r.won for r in mixing.apportion(parties, [], "w", "seats", "won").collect()} == {i: won[i] for i in range(6)}


def test_packing_holds_every_id_once(docs, rows, empty):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = packing.pack(docs, path, length=64, with_ids=True).collect()
    want = Counter((i, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, *_ in rows)
    assert sum(r.length for r in got) == sum(len(ids) * n for (_, ids), n in want.items())
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        assert any(i == r.doc_id and list(ids[r.start : r.start + r.length]) == r.ids for i, ids in want)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        total = sum(n for _, n in own)
        assert total <= 64 and total & (total - 1) == 0
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("high", [1, 2, 1000, 50_000, 2**40, 2**64 - 1])
def test_packed_words_round_trip(high):
    ids = np.random.default_rng(1).integers(0, high, 5000, dtype=np.uint64, endpoint=True)
    for some in (ids, ids[:1], ids[:0], ids[:1024]):
        assert (token_files.unpack_words(*token_files.pack_words(some)) == some).all()


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens"), with_ids=True).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple([*plain.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, *_ in rows)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    token_files.write_tokens(empty, str(tmp_path / "none"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_added_tokens_within_texts(name, keeps_space, monkeypatch):
    from tokenizers import Tokenizer

    from vitalflow.llm import encoder

    path = tokenizer(name)
    plain = Tokenizer.from_file(path)
    # Made up for the test: texts that hold the tokenizer's own end marker.
    texts = [f"End.{a}<|endoftext|>{b}Next  one" for a in ("", " ", "\n\n", " \t ") for b in ("", " ", "\n\n", "<|endoftext|>")] + ["<|endoftext|>", "\n\n<|endoftext", "a  b"]
    want = [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    with open(path, encoding="utf-8") as file:
        own = encoder.Encoder(file.read(), keeps_space)
    assert [ids.tolist() for ids in own.encode(texts, 2)] == want
    monkeypatch.setattr(encoder, "AT_ONCE", 1)  # every text is now a long one
    assert [ids.tolist() for ids in own.encode(texts, 2)] == want


def test_fingerprints_estimate_resemblance(spark):
    rng = random.Random(3)
    words = sentence(rng, 2000).split()
    a, b = " ".join(words[:1500]), " ".join(words[500:])
    x, y = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    row = spark.createDataFrame([(a, b), ("", None), ("one two", "ONE  two")], "a string, b string").select(
        fingerprints.resemblance(x, y).alias("near"), fingerprints.containment(x, y).alias("within"), fingerprints.distinct_shingles(x).alias("n")).collect()
    assert abs(row[0].near - 0.5) < 0.15 and abs(row[0].within - 0.67) < 0.2 and abs(row[0].n / 1496 - 1) < 0.3
    assert (row[1].near, row[1].n) == (1.0, 0.0) and (row[2].near, row[2].n) == (1.0, 1.0)


def test_repeated_passages(spark, docs, empty):
    rng = random.Random(8)
    passage = sentence(rng, 80, "abcdefghijklmnop")
    made = [(i, f"{sentence(rng, 100, 'qrstuvwxyz')} {passage if i in (2, 5) else ''} {sentence(rng, 90, 'qrstuvwxyz')}") for i in range(8)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = passages.repeated_passages(frame)
    assert [(r.doc_id, r.kept_doc_id) for r in found.collect()] == [(5, 2)]
    cut = dict(map(tuple, passages.without_repeats(frame, found).collect()))
    assert cut[2] == made[2][1] and 150 <= len(made[5][1]) - len(cut[5]) <= len(passage)
    assert passages.repeated_passages(docs).count() > 0 and passages.repeated_passages(empty).count() == 0


def test_short_passages_are_found_whole(spark):
    rng = random.Random(4)
    made, want = [], {}
    for i in range(0, 400, 2):
        passage = " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5))) for _ in range(51))
        for k in (i, i + 1):
            ahead = sentence(rng, 60, "qrstuvwxyz" if k == i else "ghijklmnop")
            made.append((k, f"{ahead} {passage} {sentence(rng, 60, 'qrstuvwxyz' if k == i else 'ghijklmnop')}"))
        want[i + 1] = (len(ahead.encode()) + 1, len(passage.encode()), i)
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.start, r.length, r.kept_doc_id) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize(("name", "keeps_space", "parts"), [
    ("byte_bpe_50k.json", True, {"word", " word", ",", ".", "!)", "'s", " été"}),
    ("word_bpe_49k.json", False, {"word", ",", ".", "!)", "'s", "été"}),
])
def test_words_are_encoded_once_whatever_marks_follow(name, keeps_space, parts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        encoder = Encoder(file.read(), keeps_space)
    text = "word, word. word!) word's word été, été"
    assert next(encoder.encode([text], 1)).tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert set(encoder.number) == parts


def test_tokenizers_get_new_words_in_small_parts():
    from vitalflow.llm import encoder

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        own = encoder.Encoder(file.read(), keeps_space=False)
    tokenizer, sizes, text = own.tokenizer, [], " ".join(f"w{i}" for i in range(25_000))

    class Counted:
        def encode_batch_fast(self, new, **options):
            sizes.append(len(new))
            return tokenizer.encode_batch_fast(new, **options)

    own.tokenizer = Counted()
    (ids,) = own.encode([text], 1)
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1] and max(sizes) <= 10_000


@pytest.mark.parametrize(("name", "keeps_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_of_letters_go_straight_to_the_model(name, keeps_space):
    from vitalflow.llm import encoder

    with open(tokenizer(name), encoding="utf-8") as file:
        own = encoder.Encoder(file.read(), keeps_space)
    plain, given = own.tokenizer, []

    class Noted:
        def encode_batch_fast(self, new, **options):
            given.extend(new)
            return plain.encode_batch_fast(new, **options)

    own.tokenizer = Noted()
    rng = random.Random(6)
    made = ["".join(rng.choice(encoder.LETTERS) for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    texts = [" ".join(made), encoder.LETTERS, "Straße ÉTÉ\nété x1 don't e\u0301te\u0301", ""]
    assert [ids.tolist() for ids in own.encode(texts, 1)] == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert {x.strip() for x in given} == {"", "x1", "'t", "e\u0301te\u0301"} - ({""} if not keeps_space else set())


def test_hashes_are_found_in_any_order():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(-(2**63), 2**63 - 1, 1000))
    wanted = np.concatenate([rng.permutation(values), values[:5], values[:50] + 1, [-(2**63), 2**63 - 1]])
    at, found = suffix_tree._find_hashes(values, wanted)
    assert found.tolist() == np.isin(wanted, values).tolist() and (values[at[found]] == wanted[found]).all()
    assert not suffix_tree._find_hashes(values[:0], wanted)[1].any()
    assert not len(suffix_tree._find_hashes(values, wanted[:0])[0])


def test_text_scores(docs, rows, empty):
    got = suffix_tree.score(docs, F.col("doc_id") % 4 == 1).collect()
    held = [i is not None and i % 4 == 1 for i, *_ in rows]
    words = [[*(t or "").encode().lower().split(), None] for _, t, *_ in rows]
    count = Counter(w for own, h in zip(words, held) if not h for w in own)
    total = sum(count.values())
    want = Counter((i, len(w), sum(count[x] > 0 for x in w), round(sum(np.log10((count[x] + 1) / (total + len(count) + 1)) for x in w), 4)) for (i, *_), w in zip(rows, words))
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == total for r in got)
    assert suffix_tree.score(empty, F.lit(False)).count() == 0


def test_contexts_of_whole_words(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["red box opens", "blue box closes", "old door", "door"]) for _ in range(40)) for _ in range(60)]
    follows = {}
    for text in texts:
        w = text.split()
        for i in range(len(w)):
            for k in range(1, min(i, 3) + 1):
                follows.setdefault(tuple(w[i - k : i]), Counter())[w[i]] += 1
    count = Counter(w for t in texts for w in t.split())
    plain = {w: n / (sum(count.values()) + 5) for w, n in count.items()}

    def chance(context, word):
        if not context:
            return plain[word]
        total, kept = sum(follows[context].values()), {w: n for w, n in follows[context].items() if n >= 10}
        rest = (total - sum(kept.values()) + 0.75 * len(kept)) / total
        shares = {w: (n - 0.75) / total + rest * chance(context[1:], w) for w, n in kept.items()}
        gain = sum(p * np.log(p / chance(context[1:], w)) for w, p in shares.items()) + max(0, 1 - sum(shares.values())) * np.log(rest)
        if not kept or gain < 0.01:
            return chance(context[1:], word)
        return shares.get(word, rest * chance(context[1:], word))

    names = sorted(plain)
    hashes = words(pa.array(names)).hash.view(np.int64).tolist()
    rated = spark.createDataFrame([(h, float(np.log10(plain[w])), count[w]) for h, w in zip(hashes, names)], "word long, value double, learned long")
    tree = {r.key: r.value for r in suffix_tree.fit(spark.createDataFrame([(t,) for t in texts], "text string"), rated, depth=3, least=10).collect()}
    for context in follows:
        for word in names:
            w = words(pa.array([" ".join([*context, word])]))
            keys = [int(k.view(np.int64)) for _, c in suffix_tree._before(w, len(context)) for k in (c[-1], c[-1] ^ w.hash[-1])]
            assert np.log10(plain[word]) + sum(tree.get(k, 0) for k in keys) == pytest.approx(np.log10(chance(context, word)), abs=1e-9)


def test_scores_depend_on_words_further_back(spark):
    made = [(i, "red box opens" if i % 2 else "blue box closes") for i in range(60)] + [(100, "red box opens"), (101, "red box closes")]
    got = {r.doc_id: r for r in suffix_tree.score(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > got[101].score + 1


def test_learned_models_on_held_out_rows(spark, small_dir, empty):
    from vitalflow.llm.store import documents

    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    got = [r for r in quality.quality_scores(spark, small_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in got) >= 0.8 * len(got)
    langs = {r.doc_id: r.lang for r in documents(spark, small_dir).collect()}
    got = [r for r in language.languages(spark, small_dir).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in got) >= 0.9 * len(got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "é")], "doc_id long, text string")
    model = language.learn(documents(spark, small_dir))
    assert [r.lang_pred == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    assert quality.good_documents(empty, quality.fit(np.zeros((0, 14)), np.zeros(0))).count() == 0


def test_pipeline_stages_keep_the_columns(spark, small_dir, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    frame = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, small_dir)
        assert frame.columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, frame, small_dir).filter("length < 1").count() == 0


def test_exact_copies_go_with_one_shuffle_of_texts(spark):
    rows = [(5, "one text"), (5, "one text"), (3, "one text"), (5, "another"), (None, "alone"), (None, "alone"), (None, "another"), (7, None), (2, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_exact_copies(spark, frame, "")
        # one for the texts and one for the keys of those that stay
        assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
        assert Counter(map(tuple, kept.collect())) == Counter([(5, "one text"), (5, "another"), (None, "alone"), (7, None)])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_pipeline_stages_carry_columns_of_any_name(spark, small_dir, docs, stage):
    names = ["_sha", "_right_doc_id", "_words", "_copy", "_part", "_id", "a.b", "more"]
    rows = docs.filter("doc_id != 3").select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    got = dict(corpus_pipeline.STAGES)[stage](spark, rows, small_dir)
    assert got.columns == rows.columns
    for r in got.collect():
        assert all(r[n] == (None if r.doc_id is None else f"{n}{r.doc_id}") for n in names)
