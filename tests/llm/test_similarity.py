"""Components of near duplicates against a comparison of all pairs."""

import random
import re

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence
from textbayes.llm import similarity


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parent[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return {doc: (len(sets[i]), smallest[find(i)]) for i, (doc, _) in enumerate(rows)}


def near_copies(rng):
    """Made-up texts of 4 to 400 words, and copies with up to 6 percent of the words changed."""
    texts = ["A b c", "a  B c", "a b", "", None, "  ", "x", "X"]
    passage = sentence(rng, 50)
    for n in (4, 5, 9, 14, 25, 60, 120, 400):
        for _ in range(6):
            words = (sentence(rng, n) + (" " + passage if n >= 60 else "")).split()
            for _ in range(7):
                copy = list(words)
                for _ in range(rng.randint(0, max(1, len(words) * 6 // 100))):
                    copy[rng.randrange(len(copy))] = f"new{rng.randrange(1000)}"
                texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [similarity.BLOCK, 5])
def test_components_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity.common_shingles, "__defaults__", (similarity.RANGES, 5))
    rng = random.Random(block)
    rows = [(i, t) for i, t in enumerate(near_copies(rng))]
    rng.shuffle(rows)
    monkeypatch.setattr(similarity.find_links, "__defaults__", (similarity.PERCENT, block))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = similarity.components(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)
    assert len(found) == len(rows)


def test_one_document_of_each_component_stays(spark, no_documents):
    rows = [(3, "a b c d e", 1), (2, "a b c d e", 2), (7, None, 3), (8, None, 4), (None, "z", 5), (2, "a b c d e", 2)]
    kept = similarity.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, node int")).collect()
    assert sorted(r.node for r in kept) == [2, 3, 4, 5]
    assert similarity.one_of_each(no_documents).count() == 0


def test_different_texts_stay_if_their_ids_are_null_or_repeated(spark):
    texts = [(None, "a b c d e"), (None, "f g h i j"), (None, None), (1, "k l m n o"), (1, "p q r s t"), (2, "P q r s t"), (1, "k l m n o")]
    kept = similarity.one_of_each(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, texts[:5]))


def test_cleaning_drops_a_copy_with_a_fifth_appended(spark):
    words = [f"w{i}" for i in range(150)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words[:120])), (3, " ".join(words[:150]))]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    # Of 96, 116 and 146 runs of five words, the first two texts share 83 percent, the last two 79.
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_ranges_grow_with_the_collection(spark):
    sets = spark.createDataFrame([(similarity.RANGE_SHINGLES * 99,), (1,)], "size bigint")
    assert similarity.ranges_for(sets) == 100
    assert similarity.ranges_for(sets.limit(0)) == similarity.RANGES


def test_places_stay_small_and_all_that_can_link_meet(spark):
    rows = [(i, 7, 10 + 3 * i // 2, i, 0) for i in range(300)]
    nodes = spark.createDataFrame(rows, "node bigint, cluster bigint, size bigint, label bigint, block bigint").drop("block")
    nodes = similarity._by_size(nodes, 20, "block")
    places = {}
    for r in similarity._meetings(nodes, nodes, 85, 20).collect():
        places.setdefault(r.block, set()).add(r.node)
    assert max(map(len, places.values())) <= 2 * 21
    met = {(a, b) for place in places.values() for a in place for b in place}
    sizes = {r[0]: r[2] for r in rows}
    assert all((a, b) in met for a in sizes for b in sizes if 85 * sizes[a] <= 100 * sizes[b] <= 100 * sizes[a])


def test_common_shingles_are_counted_over_all_documents(spark):
    rows = [(f"own{i} text{i} of{i} its{i} " + ("one shared passage here" if i % 100 == 0 else ""),) for i in range(10_000)]
    found = similarity.common_shingles(spark.createDataFrame(rows, "text string"), 4, at_least=100)
    assert found.tolist() == (similarity._sets(["one shared passage here"], 4)[1] & similarity.HEAD).tolist()
