"""Language identification: automaton, parsing and held-out accuracy on made-up languages."""

import random

import numpy as np
import pytest

from textbayes.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "en", "ung", "ver"], "cc": ["ça", "ión", "ñe", "or"]}


def made_up(rng, name, n):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randint(1, 4))) for _ in range(n))


def test_automaton_knows_exactly_the_substrings():
    text = [3, 4, 3, 3, 4, 5, 4, 3]
    moves = language.suffix_automaton(text, 6)
    substrings = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    for a in range(3, 6):
        for b in range(3, 6):
            for c in range(3, 6):
                state = language.ROOT
                for s in (a, b, c):
                    state = int(moves.step(np.array([state]), np.array([s]))[0])
                assert bool(state) == ((a, b, c) in substrings)


def test_phrase_counts_match_greedy_parsing():
    languages = language.learn({"x": ["kalo mitu kaka"], "y": ["verung en"]})
    rng = random.Random(11)
    long = ["".join(rng.choices("kalomituverng ", k=n)) + "x" for n in (255, 256, 257, 3000)]
    long += ["k" + "".join(rng.choices("kalomituverng ", k=language.PIECE + n)) + "x" for n in (-4, -3, -2, -1, 0)]
    texts = ["kalomitu", "KALO  mitu??ver", "ungung", "z", "kalo mitu kaka " * 200, *long]
    total, letters = language.phrases(texts, languages, language._symbol_table(languages))
    for row, known in zip(total, ("kalo mitu kaka ", "verung en ")):
        for found, text in zip(row, texts):
            left, n = "".join(c if c.isalpha() else " " for c in text.lower()).replace("  ", " ") + " ", 0
            while "  " in left:
                left = left.replace("  ", " ")
            while left:
                size = max((k for k in range(1, len(left) + 1) if left[:k] in known), default=1)
                left, n = left[size:], n + 1
            assert found == n, text
    assert letters.tolist() == [sum(map(str.isalpha, text)) for text in texts]


def test_one_phrase_can_cross_many_pieces():
    """Where the open phrase never ends with a piece, all of the text is parsed again, once."""
    known = "kalo" * (2 * language.PIECE)
    languages = language.learn({"x": [known]})
    total, _ = language.phrases(["alo" + known[:-4], "kalo", known * 2, ""], languages, language._symbol_table(languages))
    assert total.tolist() == [[1, 1, 2, 0]]


def test_empty_texts_can_be_last():
    languages = language.learn({"x": ["kalo mitu"]})
    table = language._symbol_table(languages)
    for texts in (["kalo", ""], ["", ""], ["kalo", "", "mitu", ""]):
        total, letters = language.phrases(texts, languages, table)
        assert letters.tolist() == [len(text) for text in texts]
        assert all(n == 1 for n, text in zip(total[0], texts) if text)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, name, rng.choice([5, 60, 900])), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=150))]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "12 %", "bb"), (None, "kalo", None), (0, rows[0][1], rows[0][2])]
    documents = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = language.identify(documents, documents.where(~language.held_out())).collect()
    assert len(found) == 155
    real = [r for r in found if r.doc_id is not None and r.doc_id < 1000]
    assert np.mean([r.lang == r.lang_pred for r in real]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id is not None and r.doc_id >= 1000)


@pytest.mark.parametrize("extra", ["lang_pred", "score"])
def test_nothing_learned_and_clashing_names(spark, documents, no_documents, extra):
    from pyspark.sql import functions as F

    found = language.identify(documents.withColumn(extra, F.lit("x")), no_documents)
    assert {r.lang_pred for r in found.collect()} == {"und"}
    assert language.identify(no_documents, documents).count() == 0


def test_letters_of_every_plane_are_letters():
    _, letter = language._characters()
    assert all(letter[point] == chr(point).isalpha() for point in range(0x110000))


def test_shared_banners_are_not_what_is_learned(spark):
    rng = random.Random(4)
    banner = "terms of this archive apply to every page " * 10
    rows = [(i, banner + made_up(rng, name, 400), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=90))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language.identify(documents, documents.where(~language.held_out())).where("lang = lang_pred").count()
    assert found >= 88


def test_texts_in_a_script_nobody_taught_are_left_out(spark):
    rng = random.Random(6)
    known = [(i, made_up(rng, name, 30), name) for i, name in enumerate(rng.choices(list(SYLLABLES), k=60))]
    other = [(100, "слово за слово " * 20, None), (101, "語" * 50, None), (102, "1 2 3", "aa"), (103, None, "aa"), (104, "λόγος", None)]
    documents = spark.createDataFrame(known + other, "doc_id bigint, text string, lang string")
    kept = language.in_known_language(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))


def test_large_alphabets_are_known_whole():
    hanzi = "".join(chr(0x4E00 + i) for i in range(3000))
    languages = language.learn({"x": [hanzi], "y": ["kalo mitu"]})
    total, _ = language.phrases([hanzi[1000:2000]], languages, language._symbol_table(languages))
    assert total[:, 0].tolist() == [2, 1001]
