"""The jobs over a folder of tables, against plain Python; odd rows, long texts and empty tables."""

import hashlib
import random
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash

from rollkeeper.llm import jobs


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Invented texts, prose and page furniture, clean and insulting, in two made-up languages, and odd ones at the end."""
    rng, found = random.Random(8), {}
    syllables = [["the", "ing", "er", "on", "th", "and"], ["der", "ung", "sch", "ein", "zu", "pf"]]
    for i in range(1, 301):
        words = ["".join(rng.choices(syllables[i % 2], k=2)) for _ in range(60)]
        if i % 3 == 0:  # quality is told from the words that a text uses
            words[::3] = rng.choices(["click", "menu", "login", "cookies", "subscribe", "share"], k=20)
        text = " ".join(words)
        found[i] = text + " you idiot, stupid idiot" * (i % 4 == 0) + "."
    found[301] = found[1].replace(" ", "  ").upper()  # the same words
    found |= {302: None, 303: "", 304: " \n\t", 305: "İ é 😀 " * 4, 306: " ".join(found[i] for i in range(1, 300)) * 3,
              307: "password = hunter22 " + "0a" * 12}  # a made-up password
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, ("aa", "bb")[i % 2] if i <= 300 else None, "s", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(1, 301)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def empty_folder(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nothing"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{root}/{name}.parquet")
    return root


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, folder, texts):
    got = _by_id(jobs.near_duplicates(spark, folder))
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:  # smallest id reachable over links, step by step
        nearer = {i: min(component[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
        if nearer == component:
            break
        component = nearer
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in texts}
    assert component[301] == 1


@pytest.mark.parametrize("job, column", [(jobs.text_quality, "quality"), (jobs.toxic_spans, "toxic")])
def test_classifiers_on_held_out_and_odd_texts(spark, folder, texts, job, column):
    got = _by_id(job(spark, folder))
    truth = {r.doc_id: r[column] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in got.items() if r.held_out} == held_out and set(got) == set(texts)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert got[302].score == got[303].score == got[304].score
    tested = held_out & set(truth)
    assert sum(got[i].predicted == truth[i] for i in tested) >= 0.9 * len(tested)


def test_language(spark, folder, texts):
    got = _by_id(jobs.document_language(spark, folder))
    assert {i for i, r in got.items() if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 3 == 1}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {302, 303, 304}
    assert sum(got[i].lang_pred == ("aa", "bb")[i % 2] for i in range(1, 301)) >= 295
    assert all(0 <= r.score <= 1 for r in got.values())


def test_secret_digests(spark, folder, texts):
    r = _by_id(jobs.secret_spans(spark, folder))
    assert set(r) == set(texts) and r[302].base_sha256 == r[1].base_sha256 == _sha("")
    assert (r[307].n_assign, r[307].n_access, r[307].n_hex) == (1, 0, 1)
    assert r[307].spans == "assign:0:19,hex:20:44" and r[307].base_sha256 == _sha(r[307].spans)


def test_piece_digests(spark, folder, texts, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    got = _by_id(jobs.piece_encoding(spark, folder))
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected = (len(ids), _sha(struct.pack(f"<{len(ids)}I", *ids)), _sha(library.decode(ids)))
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == expected, i


def test_packed_pieces_hold_every_token(spark, folder, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    pieces = {}
    for r in jobs.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == set(texts)
    for i, found in pieces.items():
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        found.sort(key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        for r in found:
            part = ids[r.start:r.start + r.length]
            assert r.length == len(part) <= 1024 and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
        assert sum(r.length for r in found) == len(ids)


def test_nearest_vectors(spark, work_dir):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(400)}
    vectors |= {21: vectors[22], 40: None, 41: [0.0] * 8, 42: [float("nan")] * 8, 43: [1.0] * 7 + [None]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{work_dir}/embeddings.parquet")
    got = {}
    for r in jobs.nearest_vectors(spark, work_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = {i: np.array(v, dtype=float) for i, v in vectors.items() if i not in (40, 41, 42, 43)}
    assert set(got) == {i for i in usable if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        scores = {i: float(v @ usable[q]) for i, v in usable.items() if i != q}
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == 20
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in found)
        hits += len({i for i, _ in found} & set(sorted(scores, key=lambda i: (-scores[i], i))[:20]))
    assert hits >= 0.95 * 20 * len(got)


@pytest.mark.parametrize("job", [jobs.near_duplicates, jobs.text_quality, jobs.secret_spans, jobs.piece_encoding,
                                 jobs.document_language, jobs.toxic_spans, jobs.packed_documents])
def test_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).count() == 0


def test_pipeline_on_empty_tables(spark, empty_folder):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, empty_folder)
    assert packed.count() == 0 and "sequence_id" in packed.columns
