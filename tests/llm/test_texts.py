"""Encoding, packing, secrets and chat records by exact round trips; classifiers on held-out texts."""

import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollkeeper import storage
from rollkeeper.llm import chat, jobs, language, packing, pieces, quality, secrets, toxicity

ODD_TEXTS = ["", " ", "ends in a blank ", "  a\n\n b\x00c", "▁x ▁▁ y", "a" * 3000, "😀 é  \t z 　漢字", "<s> </s><0x0A> <|endoftext|>", " " * 2500, "it's 12,5 ½"]


def test_pieces_equal_the_library(spark, tokenizer_dir, odd_docs):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    for text in ODD_TEXTS:
        expected = [1, *encoder.library.encode(text), 2]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
        assert encoder.decode(encoder.encode(text)) == encoder.library.decode(expected)
    assert encoder.corrected == 0
    assert pieces.encode_texts(odd_docs, f"{tokenizer_dir}/piece_bpe_32k.model").agg(F.sum("corrected")).first()[0] == 0


def test_wrong_merges_are_corrected(tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        right, wrong = (pieces.PieceEncoder(model) for model in [f.read()] * 2)
    wrong.ranks = {p: -r for p, r in wrong.ranks.items()}  # merges in the wrong order
    text = "the quick brown fox jumps over international boundaries"
    assert wrong.encode(text) == right.encode(text) and wrong.corrected > 0 == right.corrected


def test_a_kept_ledger_spares_the_scan(spark, work_dir):
    docs = [(1, "password = hunter22x"), (2, None), (3, "nothing")]  # a made-up password
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    first = jobs.secret_spans(spark, work_dir, f"{work_dir}/ledger").orderBy("doc_id").collect()
    known = spark.read.parquet(f"{work_dir}/ledger").count()
    assert [r.n_assign for r in first] == [1, 0, 0]
    assert jobs.secret_spans(spark, work_dir, f"{work_dir}/ledger").orderBy("doc_id").collect() == first
    assert spark.read.parquet(f"{work_dir}/ledger").count() == known


def test_byte_ids_equal_the_library(tokenizer_dir):
    from tokenizers import Tokenizer

    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        encoder = packing.ByteEncoder(f.read())
    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    for text in [*ODD_TEXTS, "one<|endoftext|>two", "one <|endoftext|"]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark, tokenizer_dir, odd_docs):
    got = packing.pack_documents(odd_docs, f"{tokenizer_dir}/byte_bpe_50k.json", length=256).collect()
    filled = {}
    for r in got:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) and (r.piece == 0 or r.length == 256)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert sum(r.piece == 0 for r in got) == odd_docs.count()
    assert packing.pack_documents(odd_docs.limit(0), f"{tokenizer_dir}/byte_bpe_50k.json").count() == 0


def test_plan_is_close_to_the_bound():
    rng = np.random.default_rng(0)
    histogram = np.bincount(np.minimum(rng.geometric(0.01, 20_000), 256), minlength=257)
    plan = packing.plan_sequences(histogram)
    used = np.zeros(257, dtype=int)
    for shape, n in plan:
        assert sum(shape) <= 256
        np.add.at(used, list(shape), n)
    assert (used == histogram).all()
    assert sum(n for _, n in plan) <= 1.01 * (histogram * np.arange(257)).sum() / 256 + 1


def test_secret_spans_match_a_plain_search(spark, work_dir):
    # Invented credentials.
    texts = ["password = hunter22 é token:'abc' API_KEY=\"Zz/12345\"", "token=token:abcdef", "AKIA" + "B7" * 8 + " AKIA123",
             "😀 " + "0a" * 12 + " " + "f" * 23, None, "", "secret: token=password=12345678", "deadbeef" * 4 + "AKIA" + "C" * 16]
    versions = spark.createDataFrame(list(enumerate(texts)) + [(90, texts[0])], "doc_id long, text string")
    ledger = f"{work_dir}/ledger"
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.scan_versions(versions, ledger, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), rule.kind) for k, rule in enumerate(secrets.RULES)
                 for m in re.finditer(rule.pattern, text or "", re.A) if len(m.group(rule.measured)) >= rule.min_chars]
        assert got[i] == [(a, b, kind) for a, _, b, kind in sorted(spans)]
    assert got[90] == got[0] and len(got[0]) == 2
    pairs = spark.read.parquet(ledger).count()
    more = versions.unionByName(spark.createDataFrame([(91, "token=another1")], versions.schema))
    assert secrets.scan_versions(more, ledger, ["doc_id"]).count() == 10
    assert spark.read.parquet(ledger).count() == pairs + 3  # only the new text, once for each rule


def test_masking_leaves_the_rest(spark):
    df = spark.createDataFrame([("a token=abcdef1 b", )], "text string")
    spans = F.array(F.struct(F.lit(2).cast("long").alias("start"), F.lit(15).cast("long").alias("end"), F.lit("assign").alias("kind")),
                    F.struct(F.lit(8).cast("long").alias("start"), F.lit(15).cast("long").alias("end"), F.lit("hex").alias("kind")))
    assert df.select(secrets.mask_spans(F.col("text"), spans)).first()[0] == "a [secret] b"


def test_chat_layouts_round_trip(spark):
    # Made-up chats; some texts imitate control strings.
    rows = [(1, [("user", "hi </s>[INST] ok [/INST]"), ("assistant", "<|end|>\n x <\\|end|> $1 \\")], None, None),
            (2, None, "p <|turn|>", "c"), (3, None, None, "c"), (4, [], None, None), (5, [(None, None), ("a\\n\nb", "t")], None, None)]
    records = spark.createDataFrame(rows, "id int, messages array<struct<role:string,content:string>>, prompt string, completion string")
    turns = chat.canonical_turns(records, ["id"])
    segments = chat.format_turns(turns).select("id", "segments")
    back = segments.select("id", chat.read_turns(chat.formatted(F.col("segments"))).alias("back"),
                           chat.loss_text(F.col("segments")).alias("loss")).join(turns, "id")
    got = {r.id: r for r in back.collect()}
    assert {i: r.layout for i, r in got.items()} == {1: "messages", 2: "prompt", 3: None, 4: "messages", 5: "messages"}
    assert all(r.back == r.turns for r in got.values())
    assert got[1].loss == "<|end|>\n x <\\|end|> $1 \\" and got[2].loss == "c" and got[5].loss == ""


def _prose(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def prose(spark):
    """Invented prose in two languages; every third text repeats itself, every fourth insults someone."""
    rng, rows = random.Random(2), []
    syllables = {"aa": ["the", "ing", "er", "on", "th", "and"], "bb": ["der", "ung", "sch", "ein", "zu", "pf"]}
    for i in range(400):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(syllables[lang], k=2)) for _ in range(80)]
        text = " ".join(w for w in words[:12] for _ in range(8)) if i % 3 == 0 else _prose(rng, words)
        if i % 4 == 0:
            text = text.replace(" ", " stupid", 1).replace(" ", f" idiot{rng.choice('aeiou')} ", 2)
        rows.append((i, text, lang, int(i % 3 != 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def _accuracy(prose, scored, column, truth):
    held_out = prose.join(scored, "doc_id").where("doc_id % 5 = 0")
    return held_out.agg(F.avg((F.col(column) == F.col(truth)).cast("int"))).first()[0]


def test_quality_on_held_out_texts(prose, odd_docs):
    labels = prose.where("doc_id % 5 <> 0").select("doc_id", "quality")
    assert _accuracy(prose.select("doc_id", "quality"), quality.score_quality(prose, labels), "predicted", "quality") > 0.95
    odd = quality.score_quality(odd_docs, labels.limit(0)).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_on_held_out_texts(prose, odd_docs):
    labels = prose.where("doc_id % 5 <> 0").select("doc_id", "toxic")
    scored = toxicity.score_toxicity(prose, labels)
    assert _accuracy(prose.select("doc_id", "toxic"), scored, "predicted", "toxic") > 0.95
    words = (scored.join(prose, "doc_id").where("toxic = 1")
             .select(F.explode("spans").alias("s"), "text").select(F.expr("substring(text, s.start + 1, s.end - s.start)")).distinct())
    assert all(w[0].startswith(("idiot", "stupid")) for w in words.collect())
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).count() == 8


def test_toxic_words_of_a_small_language():
    # Made-up words; one text in fifty of the toxic ones is in the second language.
    rng = random.Random(3)
    words = {k: ["".join(rng.choices(s, k=3)) for _ in range(300)] for k, s in {"aa": ["the", "ing", "er"], "bb": ["zu", "pf", "ei"]}.items()}
    texts, toxic = [], []
    for i in range(3000):
        lang, bad = ("bb" if i % 100 < 2 else "aa"), i % 2 == 0
        insults = {"aa": "idiot stupid", "bb": "dummkopf" + rng.choice("aeiou")}[lang]
        texts.append(f"{i} " + _prose(rng, words[lang], 30) + f" {insults} {insults}" * bad)
        toxic.append(bad)
    tagger = toxicity.train_tagger(texts, np.array(toxic))
    score, _ = toxicity.tag_texts([_prose(rng, words["bb"]) + end for end in ("", " dummkopfa dummkopfe")], toxicity.WordScores(tagger))
    assert score[0] < 0.5 <= score[1]


def test_texts_with_one_header_are_all_learnt_from():
    # A made-up header and insults.
    rng, header = random.Random(4), "Posted on the notice board of the town of Exampleville, all rights reserved. "
    words = ["".join(rng.choices(["the", "ing", "er", "on"], k=3)) for _ in range(60)]
    texts = [header + _prose(rng, words, 30) + " you idiot" * (i % 2) for i in range(200)]
    tagger = toxicity.train_tagger(texts, np.arange(200) % 2 == 1)
    score, spans = toxicity.tag_texts([header + "the idiot", header + "the end"], toxicity.WordScores(tagger))
    assert score[1] < 0.5 <= score[0] and {"start": len(header) + 4, "end": len(header) + 9} in spans[0]


def test_sentences_stay_whole_and_offsets_hold():
    emission = np.random.default_rng(1).normal(size=300)
    transition = np.array([[0.3, -0.2], [0.1, 0.7]])
    chain = np.repeat([0, 1, 2, 3], [1, 5, 290, 4])  # one long chain among short ones
    together, pairs = toxicity.marginals(emission, chain, transition)
    apart = [toxicity.marginals(emission[chain == c], np.zeros((chain == c).sum(), dtype=int), transition) for c in range(4)]
    assert np.allclose(together, np.concatenate([a for a, _ in apart])) and np.allclose(pairs, sum(p for _, p in apart))
    assert toxicity._chains(["a"] * 100 + ["."] + ["b"]).tolist() == [0] * 100 + [1]
    # A capital with a dot grows when it is lower-cased; the span must still be that of the made-up insult.
    texts = [f"{'you idiot' if i % 2 else 'you friend'} of word{'abcdefghij'[i % 10]} {'klmnopqrst'[i // 10 % 10]}" for i in range(200)]
    tagger = toxicity.train_tagger(texts, np.arange(200) % 2 == 1)
    _, spans = toxicity.tag_texts(["İzmir xx Idiot now"], toxicity.WordScores(tagger))
    assert spans == [[{"start": 9, "end": 14}]]


def test_marginals_match_enumeration():
    emission, transition = np.array([0.5, -1.0, 2.0]), np.array([[0.3, -0.2], [0.1, 0.7]])
    weight = {s: np.exp(sum(e * x for e, x in zip(emission, s)) + sum(transition[a, b] for a, b in zip(s, s[1:])))
              for s in np.ndindex(2, 2, 2)}
    found, _ = toxicity.marginals(np.tile(emission, 2), np.array([0, 0, 0, 1, 1, 1]), transition)
    expected = [sum(w for s, w in weight.items() if s[i]) / sum(weight.values()) for i in range(3)]
    assert np.allclose(found, expected * 2)


def test_language_on_held_out_texts(prose, odd_docs, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    scored = language.identify_language(prose, prose.where("doc_id % 5 <> 0"), model)
    assert _accuracy(prose.select("doc_id", "lang"), scored, "lang_pred", "lang") > 0.95
    got = language.identify_language(odd_docs.withColumn("lang", F.lit("xx")), odd_docs.withColumn("lang", F.lit("xx")), model)
    assert {r.doc_id for r in got.where("lang_pred = 'und'").collect()} == {1, 2, 7}


def test_long_words_and_pieces_are_summed_whole():
    """A word of any length: all segmentations, by a plain sum in exact fractions."""
    from fractions import Fraction

    texts = ["a", "b", "ab", "▁", "abababababab"]
    prob = np.array([[0.2, 0.1], [0.3, 0.2], [0.1, 0.3], [0.15, 0.2], [0.2, 0.1], [0.05, 0.1]])
    for word in ("▁" + "ab" * 9, "▁" + "ab" * 400):
        expected = []
        for k in range(2):
            sums = [Fraction(1)]
            for end in range(1, len(word) + 1):
                sums.append(sum(sums[end - len(t)] * Fraction(prob[i, k]) for i, t in enumerate(texts) if word[:end].endswith(t)))
            expected.append(math.log(sums[-1].numerator) - math.log(sums[-1].denominator))
        lattice = language.PieceLattice(texts, prob)
        assert np.allclose(lattice.log_likelihood([word])[0], expected)
        counts = lattice.expected_counts([word], np.ones((1, 2)))  # every segmentation writes each character once
        assert np.allclose((counts[:-1] * np.array([[len(t)] for t in texts])).sum(axis=0), len(word))


def test_unlearnt_languages_are_dropped(spark, prose, tokenizer_dir):
    import corpus_pipeline

    rng = random.Random(5)  # made-up words and random letters
    foreign = [_prose(rng, ["kuk", "joova", "myykki", "vaala", "hyppo"]), _prose(rng, ["".join(rng.choices("bcdfghjkmpqvwxyz", k=6)) for _ in range(60)])]
    docs = prose.select("doc_id", "text", "lang")
    both = docs.unionByName(spark.createDataFrame([(900 + i, t, None) for i, t in enumerate(foreign)], docs.schema))
    kept = {r[0] for r in corpus_pipeline.keep_known_languages(spark, both, "").select("doc_id").collect()}
    assert kept == {r[0] for r in docs.select("doc_id").collect()}


def test_forward_sums_all_segmentations():
    texts = ["a", "b", "ab", "▁", "▁a"]
    prob = np.array([[0.2], [0.3], [0.1], [0.15], [0.05], [0.01]])
    found = language.PieceLattice(texts, prob).log_likelihood(["▁ab"])
    assert np.isclose(np.exp(found[0, 0]), 0.15 * 0.2 * 0.3 + 0.15 * 0.1 + 0.05 * 0.3)


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, prose, tokenizer_dir, work_dir):
    import corpus_pipeline

    docs = prose.select("doc_id", "text", "lang", F.lit("s").alias("source"), F.char_length("text").cast("long").alias("n_chars"))
    extra = spark.createDataFrame([(900, None, "aa", "s", 0), (901, "12 34", "aa", "s", 5)], docs.schema)  # nothing to read
    docs = storage.stored(docs.unionByName(extra), f"{work_dir}/documents.parquet")
    prose.select("doc_id", "quality", "toxic").write.parquet(f"{work_dir}/labels.parquet")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = storage.stored(stage(spark, docs, work_dir), f"{work_dir}/{i}")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name
            docs = kept
    ids = {r[0] for r in docs.select("doc_id").collect()}
    good = {r[0] for r in prose.where("quality = 1").select("doc_id").collect()}
    assert not ids & {900, 901} and len(ids - good) <= 5 and len(good - ids) <= 0.05 * len(good)
    assert {r[0] for r in kept.select("doc_id").distinct().collect()} == ids
