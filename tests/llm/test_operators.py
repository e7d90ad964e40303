"""Each operator against a plain computation over the same small rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cardtier.llm.components import connected_components
from cardtier.llm.language import identify_languages, learn_languages
from cardtier.llm.leaks import find_leaks, without_leaks
from cardtier.llm.mixing import mix_sources, mixing_plan, water_fill
from cardtier.llm.near_duplicates import duplicate_classes, one_per_class
from cardtier.llm.passages import shared_passages
from cardtier.llm.pieces import PieceCache, load_tokenizer
from cardtier.llm.quality import compare_all, cut_above, learn_quality, score_quality
from cardtier.llm.repetition import repetition_rules
from cardtier.llm.token_counts import count_tokens
from cardtier.llm.token_files import pack, read_ids, token_index, unpack, write_token_files
from cardtier.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity
from cardtier.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_repeated_words_are_those_of_windows_found_twice(spark, nothing):
    texts = ["a b c d e f a b c d e g", "x x x x x x x", "one two", None, "é ü\né ü\n \né ü", "a b c\td e a b c d e"]
    found = repetition_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        words = (texts[row.doc_id] or "").encode().split()
        starts = defaultdict(list)
        for i in range(len(words) - 4):
            starts[tuple(words[i:i + 5])].append(i)
        repeated = {i + k for places in starts.values() if len(places) > 1 for i in places for k in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert not row.kept
    assert {r.doc_id: r.n_dup_lines for r in found}[4] == 2
    assert repetition_rules(nothing).count() == 0


def test_targets_are_capped_and_use_the_whole_total(spark):
    sizes = spark.createDataFrame([("a", 10, 1.0), ("b", 500, 2.0), ("c", 490, 3.0), (None, 0, 1.0)],
                                  "source string, source_size long, weight double")
    targets = {r.source: r.target for r in water_fill(sizes).collect()}
    assert targets[None] == 0 and targets["a"] == 30
    assert targets["b"] == pytest.approx(970 * 2 / 5) and targets["c"] == pytest.approx(970 * 3 / 5)


def test_mix_takes_what_the_plan_says(docs, nothing):
    sized, plan = mixing_plan(docs)
    assert sum(r.target for r in plan.collect()) == pytest.approx(sum(r["size"] for r in sized.collect()))
    taken = Counter()
    for row in mix_sources(docs).collect():
        taken[row.source] += len((row.text or "").split())
    for row in plan.collect():
        assert abs(taken[row.source] - row.target) <= 200  # at most one document off
    assert mix_sources(nothing).count() == 0


def test_a_capped_source_of_many_documents_keeps_to_its_cap(spark):
    short = spark.range(12_000).selectExpr("id as doc_id", "if(id % 100 = 0, '', 'word') as text", "'a' as source")
    long = spark.range(12_000, 12_300).selectExpr("id as doc_id", "repeat('word ', 1000) as text", "if(id % 2 = 0, 'b', 'c') as source")
    docs = short.union(long)
    taken = mix_sources(docs).where("source = 'a'").groupBy("doc_id").count().groupBy("count").agg({"doc_id": "count"})
    assert [tuple(row) for row in taken.collect()] == [(3, 12_000)]


def test_extra_copies_can_end_before_the_first_document(spark):
    many = spark.range(50_000).selectExpr("id as doc_id", "'word' as text", "'a' as source")
    first = mixing_plan(many)[0].orderBy("place").first().doc_id
    docs = spark.createDataFrame([(first, "word", "a"), (-1, "word", "b")], "doc_id long, text string, source string")
    taken = mix_sources(docs, weights=(1, 4)).collect()  # 0.4 and 1.6 copies are asked for
    assert [row.doc_id for row in taken] == [-1, -1]


def test_tokens_are_those_of_the_tokenizer(spark, docs, rows, nothing):
    tokenizer = load_tokenizer(TOKENIZER)
    expected = sorted((i, (t or "")) for i, t, *_ in rows)
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for _, t in expected]
    counts = sorted((r.doc_id, r.n_tokens) for r in count_tokens(docs, TOKENIZER).collect())
    assert counts == sorted((i, len(own) - 1) for (i, _), own in zip(expected, ids))
    path = new_work_dir(spark, "test-tokens")
    write_token_files(docs, path, TOKENIZER, end_id=2)
    found = sorted(token_index(spark, path).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in found] == [
        (i, len(own), zlib.crc32(own.tobytes())) for (i, _), own in zip(expected, ids)]
    stream = np.concatenate(ids)
    assert (read_ids(spark, path, 1000, 5000) == stream[1000:5000]).all()
    assert count_tokens(nothing, TOKENIZER).count() == 0


@pytest.mark.parametrize("text", ["", " ", "a  b", "a \n b ", "it's <|endoftext|> 1²3", "漢字 and\u0085more", "\n\n x\t", "we'll  "])
def test_odd_spaces_and_letters_encode_alike(text):
    tokenizer = load_tokenizer(TOKENIZER)
    assert sum(PieceCache(tokenizer, lambda ids: ids).parts(text), []) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 300, dtype=np.uint64).astype("<u4")
    assert (unpack(pack(ids, bits), bits, 3, 300) == ids[3:]).all()


def test_leaks_are_found_with_exchanged_words(spark, docs, rows, nothing):
    words = rows[2][1].split()[10:40]
    words[7] = "exchanged"
    items = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "too short to tell")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(2, 1)}
    assert without_leaks(docs, items).count() == len(rows) - 1
    assert find_leaks(nothing, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_any_three_exchanged_words_of_fifteen_are_tolerated(spark):
    words = [f"w{i}" for i in range(15)]
    rows = []
    for i, places in enumerate(combinations(range(15), 3)):
        rows.append((i, " ".join("other" if k in places else word for k, word in enumerate(words))))
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id for r in found.collect()} == set(range(len(rows)))


def test_near_copies_share_a_class(docs, rows, nothing):
    classes = {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()}
    assert classes[200] == 0 and classes[201] == 4 and classes[206] == 206
    assert all(classes[i] == i for i in classes if i not in (200, 201))
    kept = Counter(r.doc_id for r in one_per_class(docs).collect())
    assert 200 not in kept and 201 not in kept and kept[206] == 1 and kept[202] == 1
    assert duplicate_classes(nothing).count() == 0


def test_copies_are_linked_through_any_text_of_their_band(spark):
    def words(name, n):
        return "".join(f" {name}-{k}" for k in range(n))

    family = [words("common", 100) + words(f"end{i}", 5) for i in range(300)]
    longer = [text + words(f"more{i}", 20) for i, text in enumerate(family[:60])]  # each is like one text of the family
    docs = spark.createDataFrame(list(enumerate(family + longer)), "doc_id long, text string")
    assert {r.class_id for r in duplicate_classes(docs).collect()} == {0}


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 35)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def test_shared_passages_are_maximal(docs, rows, nothing):
    found = {(r.doc_id, r.other_id): r for r in shared_passages(docs, min_words=20).collect()}
    text = {i: (t or "").split() for i, t, *_ in rows}
    assert (206, 8) in found and (8, 206) in found and (200, 0) in found
    for (doc, other), row in found.items():
        passage = " ".join(text[doc][row.first_word:row.first_word + row.n_words])
        assert row.n_words >= 20 and passage in " ".join(text[other])
    assert shared_passages(nothing).count() == 0


def test_passages_are_found_behind_neighbours_that_share_less(spark):
    passages = [[f"p{k}-{i}" for i in range(60)] for k in range(8)]
    common = [f"c{i}" for i in range(36)]  # in every text, but too short to count
    rows = []
    for i in range(64):  # texts with the same remainder share all that follows the common words
        rows.append((i, " ".join([f"a{i}"] * 5 + common + passages[i % 8][:30] + [f"z{i}"] * 5)))
    rows += [(100 + i, " ".join([f"b{i}"] * 9 + common + [f"y{i}"] * 30)) for i in range(40)]
    found = {r.doc_id for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == set(range(64))


def test_languages_are_told_apart(docs, nothing):
    found = identify_languages(docs, learn_languages(docs.where("doc_id % 3 <> 1"))).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 160)
    assert {r.lang_pred for r in found if r.doc_id in (202, 203, 204)} == {"und"}
    assert learn_languages(nothing) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


def test_quality_ranks_prose_above_noise(spark, docs, nothing):
    noisy = docs.selectExpr("doc_id", "case when doc_id % 5 = 0 then upper(replace(text, ' ', '!! ')) else text end as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 <> 0) as quality").where("doc_id < 100")
    scores = {r.doc_id: r.score for r in score_quality(noisy, learn_quality(noisy, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 != 0) for i in range(160))
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_compares_all_labelled_texts(spark):
    draw = np.random.default_rng(4)
    values, label = draw.normal(size=(6000, 2)), draw.integers(0, 2, 6000)
    rows = spark.createDataFrame([(int(k), *map(float, v)) for k, v in zip(label, values)], "label int, f0 double, f1 double")
    weights = np.array([1.5, -0.5])
    loss, slope = compare_all(rows, weights, np.zeros(2), np.ones(2))
    apart = (values[label == 1][:, None] - values[label == 0]).reshape(-1, 2)
    wrong = 1 / (1 + np.exp(apart @ weights))
    assert abs(loss + np.log(1 - wrong).mean()) < 1e-3
    assert np.allclose(slope, -(wrong @ apart) / len(apart), atol=1e-3)
    ranks = np.sort(values[:, 0])
    found = [cut_above(rows.selectExpr("f0 as rank"), n) for n in (1, 3000, 6000)]
    assert ranks[0] < found[0] < ranks[1] and ranks[2999] < found[1] < ranks[3000] and found[2] == ranks[-1]


def test_toxic_words_are_learned_and_folded(spark, docs):
    # The insult is made up for the test.
    marked = docs.selectExpr("doc_id", "case when doc_id % 5 = 0 then concat(text, ' zorblat ') else text end as text").where("doc_id < 160")
    labels = marked.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic")
    lexicon = learn_lexicon(marked, labels)
    assert list(lexicon.weights) == ["zorblat"]
    texts = ["You Z0RBLAT!", "zоrblаt", "zorblat cheese", "clean", None, ""]  # the second has Cyrillic letters
    lexicon = Lexicon(lexicon.weights, ["zorblat cheese"])
    scores = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), lexicon)
    assert [r.score >= 0.3 for r in scores.orderBy("doc_id").collect()] == [True, True, False, False, False, False]


def test_marked_entries_count_where_a_text_repeats_them():
    # Made-up words stand for insults.
    lexicon = Lexicon({"grumf+": 4.0, "zorblat": 7.0}, ["zorblat cheese"])
    found = lexicon.automaton()

    def weight(text):
        return lexicon.weight(found, fold(text))

    assert weight("a grumfy day") == 0
    assert weight("a grumfy day, a grumfish night") == 8
    assert weight("grumf " + "plain words " * 1_000 + "grumf") == 0
    assert weight("zorblat cheese, zorblat and more zorblat cheese") == 7
    assert weight("") == weight("cheese") == 0


def test_white_space_around_equal_texts_is_no_word(spark):
    short, enough = (" " + " ".join(f"w{size}x{i}" for i in range(size)) + " \n" for size in (48, 50))
    docs = spark.createDataFrame([(1, short), (2, short), (3, enough), (4, enough), (5, None), (6, " ")], "doc_id long, text string")
    assert {(r.doc_id, r.first_word, r.n_words, r.other_id) for r in shared_passages(docs).collect()} == {(3, 0, 50, 4), (4, 0, 50, 3)}
