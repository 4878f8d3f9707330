"""Classifiers, rules and mixing on small made-up documents."""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evmart.llm import language_id, mixing, risk_controlled_rules, rule_ensemble
from evmart.llm.words import split_words
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def judged_documents(spark):
    """Plain sentences of label 1, and sentences with a symbol after each word of label 0."""
    rows = [(i, sentence(i, 60) if i % 4 else sentence(i, 60).replace(" ", "### "), int(i % 4 > 0)) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_rule_ensemble_tells_unseen_documents_apart(judged_documents, documents, no_documents):
    seen = judged_documents.where("doc_id < 300")
    ensemble = rule_ensemble.train(judged_documents.drop("quality"), seen)
    scored = rule_ensemble.score(judged_documents.where("doc_id >= 300"), ensemble)
    assert scored.where((F.col("score") >= 0.3) != (F.col("quality") == 1)).count() == 0
    odd = rule_ensemble.score(documents, ensemble)
    assert odd.where("score BETWEEN 0 AND 1").count() == documents.count() and odd.columns.count("score") == 1
    assert rule_ensemble.score(no_documents, ensemble).count() == 0
    assert rule_ensemble.train(documents, seen.limit(0)).rules == []


def test_cutoffs_spare_good_documents(spark, judged_documents):
    measured = risk_controlled_rules.measure(judged_documents)
    good = judged_documents.where("quality = 1")
    assert risk_controlled_rules.choose_cutoffs(measured, good)[0]["symbols_per_word"] == 0.05
    # 150 labels prove nothing at this level
    assert risk_controlled_rules.choose_cutoffs(measured, good.where("doc_id < 200")) == {}
    judged = risk_controlled_rules.judge(judged_documents, judged_documents)
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == set(range(0, 400, 4))


def test_sets_of_cutoffs_get_stricter():
    sets = risk_controlled_rules.cutoff_sets()
    assert len(sets) == sum(map(len, risk_controlled_rules.CUTOFFS.values()))
    for looser, stricter in zip(sets, sets[1:], strict=False):
        assert looser.keys() <= stricter.keys() and all(stricter[rule] <= cutoff for rule, cutoff in looser.items())


def test_too_many_good_documents_are_rejected_no_oftener_than_allowed():
    """Made-up trials in which the true share of rejected documents grows from set to set, beyond the allowed one."""
    random, documents, allowed, error = np.random.default_rng(4), 400, 0.02, 0.05
    shares = np.linspace(0.001, 0.05, 26)
    tails = [sum(math.comb(documents, k) * allowed**k * (1 - allowed) ** (documents - k) for k in range(n + 1)) for n in range(60)]
    wrong = 0
    for _ in range(4000):
        drawn = random.random(documents)
        rejected = [int((drawn < share).sum()) for share in shares]
        safe = risk_controlled_rules.last_safe([tails[n] for n in rejected], error)
        wrong += safe > 0 and shares[safe - 1] > allowed
    assert wrong / 4000 < error * 1.2


@pytest.mark.parametrize(("successes", "trials", "chance"), [(0, 50, 0.1), (3, 200, 0.05), (40, 5000, 0.01), (9, 20, 0.1)])
def test_binomial_tail_is_exact(spark, successes, trials, chance):
    expected = sum(math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k) for k in range(successes + 1))
    row = spark.range(1).select(F.lit(successes).cast("long").alias("k"), F.lit(trials).cast("long").alias("n"))
    found = row.select(risk_controlled_rules.binomial_tail(F.col("k"), F.col("n"), chance)).first()[0]
    assert found == pytest.approx(expected if successes < trials * chance else 1.0)


def test_repeated_windows_and_lines_are_counted(spark):
    text = "a b c d e f g h\na b c d e f g h\nx|y #\n\n \n"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in risk_controlled_rules.measure(rows).collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].n_symbols) == (18, 20, 2)
    assert (found[1].n_dup_lines, found[1].n_repeat_words) == (1, 16)
    assert all(found[i].n_words == found[i].n_repeat_words == found[i].n_dup_lines == 0 for i in (2, 3))


def test_languages_of_unseen_documents(spark, documents):
    stems = {"xx": ["ta", "ko", "mi", "ra"], "yy": ["sch", "ung", "ein", "ber"]}
    rows = []
    for i in range(120):
        lang = "xx" if i % 2 else "yy"
        words = [stems[lang][(i + k) % 4] + stems[lang][(i * k) % 4] for k in range(30)]
        rows.append((i, " ".join(words), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 80"))
    found = language_id.predict_language(table.where("doc_id >= 80"), model)
    assert found.where("lang = lang_pred AND score > 0.9").count() == 40
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_language(documents, model).collect()}
    assert odd[8] == odd[9] == odd[10] == ("und", 0.0) and odd[13][0] in stems
    nothing = language_id.train(table.limit(0))
    assert {r.lang_pred for r in language_id.predict_language(table, nothing).collect()} == {"und"}


def test_word_chances_sum_all_segmentations(tmp_path):
    """Long words and words in scripts without spaces are summed whole, over pieces of every length."""
    pieces = [" in", "for", "mation", "information", " geschwindigkeits", "begrenzung", "日本", "本語", "の"]
    file = tmp_path / "pieces.tiktoken"
    file.write_text("".join(f"{base64.b64encode(p.encode()).decode()} {i}\n" for i, p in enumerate(pieces)))
    known = language_id.load_pieces(str(file))
    assert {p.encode() for p in pieces} < set(known)
    hashes = np.unique(np.array([language_id.piece_hash(p) for p in known], np.uint64))
    logs = np.log(np.random.default_rng(5).dirichlet(np.ones(len(hashes)), 2).T)
    model = language_id.Model(["xx", "yy"], hashes, sorted({len(p) for p in known}), logs)
    chance = {p: logs[np.searchsorted(hashes, np.uint64(language_id.piece_hash(p)))] for p in known}
    words = split_words(pa.array(["a information", None, "geschwindigkeitsbegrenzung " + "日本語の" * 40, "information"]))
    found = language_id.log_chances(words, np.arange(len(words.hashes)), model)
    for i, logs_of_word in enumerate(found):
        word = b" " + words.text(i)
        ways = [np.zeros(2)]
        for end in range(1, len(word) + 1):
            steps = [ways[start] + chance[word[start:end]] for start in range(end) if word[start:end] in chance]
            ways.append(np.logaddexp.reduce(steps))
        assert logs_of_word == pytest.approx(ways[-1])
    # the same scores come back for words met before
    scored = language_id.ScoredWords(model)
    assert np.array_equal(scored.of(words), scored.of(words)) and scored.of(words) == pytest.approx(found)
    # of equal weights, the expected uses of pieces add up to the words' bytes
    lattice = language_id.cut(words, np.arange(len(found)), hashes, model.sizes)
    counts = language_id.expected_counts(lattice, logs, np.ones((len(found), 2)))
    length = {np.searchsorted(hashes, np.uint64(language_id.piece_hash(p))): len(p) for p in known}
    total = sum(counts[i] * size for i, size in length.items())
    assert total == pytest.approx([sum(len(words.text(i)) + 1 for i in range(len(found)))] * 2)


def test_letters_keep_their_signs(spark):
    texts = ["हिन्दी, ไม่!", "e\u0301-\u0301b", "\u0301 1", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [row[0].split() for row in table.select(language_id.letters_only("text")).collect()]
    assert found == [["हिन्दी", "ไม่"], ["e\u0301", "b"], [], []]


def test_mixture_keeps_every_document_and_limits_repeats(spark, documents, no_documents):
    sizes = {"big": 800, "middle": 200, None: 50}
    rows = [(f"{s}{i}", s, sentence(i, 20)) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "name string, source string, text string")
    table = table.withColumn("doc_id", F.xxhash64("name"))
    counts = {r.source: r["count"] for r in mixing.mix_sources(table, most_repeats=2.5).groupBy("source").count().collect()}
    assert counts["big"] == 800 and counts[None] == pytest.approx(125, abs=2) and 200 < counts["middle"] < 500
    sources = table.groupBy("source").agg(F.sum(mixing.count_words("text")).alias("words"))
    assert mixing.find_exponent(sources, entropy=math.log2(3)) == pytest.approx(0, abs=1e-3)
    assert mixing.find_exponent(sources, entropy=0.1) == 1.0
    assert mixing.mix_sources(documents).select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()
    assert mixing.mix_sources(no_documents).count() == 0
