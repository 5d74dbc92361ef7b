"""Text operators against brute force, round trips and held-out accuracy.

All texts are made up for the test, from random words.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from personae.llm import exact_dedup, language_id, lm_scoring, mixing, pieces, quality, recurrent, sharding, simhash
from personae.llm import substring_dedup as words_dedup
from personae.llm import suffix_dedup as bytes_dedup
from personae.llm.common import slices

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, rank int"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_docs():
    """Documents with copies, shared passages, odd white space, nulls, ties and one very long text."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, texts = text(45), [None, "", "  \n", "a", "a", "x" * 700]
    texts += [text(rng.randint(1, 90)) for _ in range(40)]
    texts += [f"{text(30)} {passage}\n{text(20)}" for _ in range(12)]
    texts += [texts[8]] * 25 + [texts[9].replace(" ", "\t\n")] + [texts[50] + " end"]
    texts += [text(4000) + " " + passage, "ab " * 300]
    ids = [*range(len(texts) - 3), None, None, 3]
    return [(i, t, "en", None if n % 5 == 0 else "s" if n % 3 else "t", None, "clash", 1)
            for n, (i, t) in enumerate(zip(ids, texts, strict=True))]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats(texts, length, split, join):
    units = [split((t or "").encode()) for t in texts]
    seen = Counter(tuple(u[i:i + length]) for u in units for i in range(len(u) - length + 1))
    out = []
    for u in units:
        gone = set()
        for i in range(len(u) - length + 1):
            if seen[tuple(u[i:i + length])] > 1:
                gone.update(range(i, i + length))
        out.append((len(u), len(gone), join([x for i, x in enumerate(u) if i not in gone])))
    return out


@pytest.mark.parametrize("hot", [100_000, 5])
@pytest.mark.parametrize("remove, length, split, join", [
    (words_dedup.remove_repeated_passages, 12, bytes.split, b" ".join),
    (bytes_dedup.remove_repeated_strings, 40, list, bytes)])
def test_repeats_are_removed(docs, rows, empty, remove, length, split, join, hot):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.size, r.removed, bytes(r.kept))
                 for r in remove(docs, length, hot).collect())
    want = sorted((r[0] is None, r[0] or 0, *x) for r, x in zip(
        rows, without_repeats([r[1] for r in rows], length, split, join), strict=True))
    assert got == want
    assert sum(x[3] for x in want) > 0
    assert remove(empty, length).count() == 0


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[SPACE.sub(" ", r[1] or "")].append(r[0])
    digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys(digest, 1))
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_shards_are_even_and_stable(spark, docs, rows, empty):
    found = sharding.bounded_ring_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(map(len, slots.values())) == len(rows)
    assert sharding.bounded_ring_shards(empty, 7).count() == 0
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    before, after = ({r.doc_id: r.shard for r in sharding.bounded_ring_shards(many, n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_mix_meets_targets(spark, docs, rows, empty):
    rng = random.Random(3)
    many = spark.createDataFrame([(i, "w " * rng.randint(0, 60), "abc"[min(2, i % 7)]) for i in range(3000)],
                                 "doc_id long, text string, source string")
    found = mixing.mix_sources(many).collect()
    by_source = defaultdict(list)
    for r in found:
        by_source[r.source].append(r)
        assert 0 <= r.copies <= 2
    total = sum(r.size for r in found)
    assert sum(x[0].target for x in by_source.values()) == pytest.approx(1.5 * total)
    for x in by_source.values():
        assert x[0].target <= 2 * x[0].source_size == 2 * sum(r.size for r in x)
        assert abs(sum(r.size * r.copies for r in x) - x[0].target) <= 60
    again = mixing.mix_sources(many.repartition(9)).collect()
    assert sorted(again) == sorted(found)
    assert {r.size for r in mixing.mix_sources(docs).where("doc_id = 0 or doc_id = 1").collect()} == {0}
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.mix_sources(empty).count() == 0


def test_near_duplicates_are_all_links(docs, rows, empty):
    found = simhash.near_duplicates(docs, 3, 6).collect()
    assert len(found) == len(rows)
    values = sorted({r.value % (1 << 64) for r in found})
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if group[a] != group[b] and (a ^ b).bit_count() <= 6:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    ids = defaultdict(list)
    for r in found:
        ids[group[r.value % (1 << 64)]].append(r.doc_id)
    for r in found:
        assert r.component_id == min((i for i in ids[group[r.value % (1 << 64)]] if i is not None), default=None)
    assert simhash.near_duplicates(empty, 3, 2).count() == 0


def test_large_shards_are_divided(spark, monkeypatch):
    rng = random.Random(1)
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    values = {rng.getrandbits(64) & 0xFFFFF for _ in range(500)}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "value long"), 2).collect()
    near = {v for v in values if any(v != w and (v ^ w).bit_count() <= 2 for w in values)}
    assert {x for r in links for x in r} == near


def test_quality_rules(docs, rows, empty):
    found = {r.doc_id: r for r in quality.judged_documents(docs.where("doc_id is not null and doc_id != 3")).collect()}
    for doc_id, text, *_ in rows:
        if doc_id in found:
            words = (text or "").encode().split()
            windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
            repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} \
                if len(words) < 1000 else None
            r = found[doc_id]
            assert r.n_words == len(words) and r.word_chars == len(SPACE.sub("", text or ""))
            assert repeated is None or r.n_repeat_words == len(repeated)
            assert not (r.base_failed and r.kept)
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.judged_documents(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(5)
    sounds = {"en": "th er ing on the", "de": "sch ei ung der ch", "fr": "eau é que oi la", "es": "ción os el ar ñ"}
    text = lambda x: " ".join("".join(rng.choices(sounds[x].split(), k=3)) for _ in range(12))
    data = [(i, text(x), x) for i, x in enumerate(list(sounds) * 60)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id < 120"))
    found = language_id.predict_language(frame.where("doc_id >= 120"), *model).collect()
    assert sum(r.lang_pred == data[r.doc_id][2] for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 3!"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language_id.predict_language(odd, *model).collect()} == {"und"}
    assert language_id.predict_language(odd, *language_id.train(empty)).count() == 3


def test_model_beats_word_counts_on_held_out_text(spark, empty):
    rng = random.Random(2)
    sides = [[f"{c}{i}" for i in range(30)] for c in "ab"]
    data = [(i, " ".join(rng.choices(sides[i % 2], k=rng.randint(5, 60)))) for i in range(600)]
    data += [(900, None), (901, "never seen"), (902, data[0][1])]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_documents(frame, F.col("doc_id") >= 500).collect()}
    held = [r for r in found.values() if 500 <= r.doc_id < 600]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert (found[900].n_tokens, found[901].n_tokens, found[901].n_known) == (1, 3, 1)
    assert found[902].score == pytest.approx(found[0].score, rel=1e-4)
    assert lm_scoring.score_documents(empty, F.lit(False)).count() == 0


def test_model_tells_all_words_apart(spark):
    rng = random.Random(4)
    sides = [[f"{c}{i}" for i in range(1500)] for c in "ab"]
    data = [(i, " ".join(rng.choices(sides[i % 2], k=40))) for i in range(1500)]
    frame = spark.createDataFrame(data, "doc_id long, text string")
    vocabulary = lm_scoring.Vocabulary(lm_scoring.word_counts(frame))
    words = [w for side in sides for w in side if vocabulary.model_ids(
        [w.encode()], vocabulary.numbers([w.encode()]))[0] >= len(vocabulary.own_counts)][::40]
    assert len(words) > 40
    pairs = [(5000 + 2 * i + k, " ".join(pair[::1 - 2 * k])) for i, pair in enumerate(
        zip(words, words[1:], strict=False)) for k in (0, 1)]
    more = spark.createDataFrame(pairs, "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score_documents(frame.union(more), F.col("doc_id") >= 1400).collect()}
    assert all(abs(found[i].score - found[i + 1].score) > 1e-6 for i, _ in pairs[::2])
    held = [found[i] for i in range(1400, 1500)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_texts_split_together_have_their_own_words(rows):
    texts = [*(t for _, t, *_ in rows), "A\x0bÉb\x1cC\x85 \x00 d", "\t\nx\r\x0c y  "]
    for batch in slices([pa.record_batch([pa.array(texts)], ["text"]).slice(1)], 30):
        words, starts = lm_scoring.split_words(batch)
        found = [part.tolist() for part in np.split(np.array(words.to_pylist(), object), starts[1:])]
        assert found == [lm_scoring.tokens((t or "").encode()) for t in batch["text"].to_pylist()]


def test_probabilities_of_all_words_sum_to_one():
    counts, branches = np.array([9, 5, 3]), 2
    shape = recurrent.classes_of(counts, 2, branches)
    tree = recurrent.tree_of(np.arange(1.0, 17), branches)
    model = recurrent.new_model(shape, counts, 20)
    for before in ([], [1], [7, 2], [18]):
        start = recurrent.run_texts(shape, tree, model, [np.array(before, np.int64)])[0] if before else 0
        found = recurrent.run_texts(shape, tree, model, [np.array([*before, w]) for w in range(3 + 16)])
        assert np.exp(found - start).sum() == pytest.approx(1, abs=1e-4)


def test_pieces_equal_the_library_and_decode(spark, docs, rows, empty):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for limit in (10**6, 40):
        for r in pieces.encode_documents(docs.where("doc_id != 3"), pieces.default_model(), limit).collect():
            text = rows[r.doc_id][1] or ""
            assert r.decoded == text
            assert list(r.ids) == model.encode(text)
    assert pieces.encode_documents(empty, pieces.default_model()).count() == 0


def test_long_words_have_the_ids_of_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(6)
    texts = ["".join(rng.choices(letters, k=size)) for size in (47, 48, 49, 50, 97, 400, 3000)
             for letters in ("etaoinshr", "abcdefghijklmnopqrstuvwxyz", "=-", "aeé語😀", "ab/.-_0123456789")]
    texts += ["=" * 999, "internationalization" * 30, "a" + " " * 333 + "b", "https://example.org/" + "some/long/path/" * 40]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pieces.encode_documents(frame, pieces.default_model()).collect():
        assert r.decoded == texts[r.doc_id]
        assert list(r.ids) == model.encode(texts[r.doc_id])


def test_pipeline_stages_keep_columns(spark, docs, empty):
    for start in (docs, empty):
        stage_docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            stage_docs = stage(spark, stage_docs, "")
            assert stage_docs.columns == start.columns


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else "de") for i, t in enumerate(
        ["½ ²", "12 + 3", "٣", None, "Ωmega", "the house", "das Haus", "the", "der"])], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, *language_id.train(docs)).collect()}
    assert [found[i] == "und" for i in range(9)] == [True] * 4 + [False] * 5


def test_joins_of_exact_dedup_can_be_split(spark):
    """A text that most rows share: with low thresholds Spark splits every join on its key."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.shuffle.partitions": "20",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        texts = ["shared by most"] * 20_000 + [f"text {i % 500}" for i in range(2000)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(20)
        found = exact_dedup.exact_duplicates(docs)
        assert found.where("kept").count() == 501
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
