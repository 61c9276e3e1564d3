"""The text operators on small tables with odd rows, against brute force or exact round trips.

All texts, names, numbers and addresses in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import warnings
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stay_analytics.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    packing,
    perspectives,
    pseudonyms,
    repetition,
    suffix_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, score double, tokens string"  # the last two clash with result names


def _prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(words))


BASE = _prose(1, 120)
TEXTS = [
    (1, BASE),
    (2, BASE + " and one more"),
    (3, None),
    (4, ""),
    (5, "two words"),
    (6, "Two  words"),
    (7, _prose(2, 80) + " " + BASE[:300]),
    (7, _prose(3, 60)),
    (None, BASE),
    (8, BASE),
    (8, BASE),
    (9, "x" * 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, None) for i, t in TEXTS], SCHEMA)


def test_suffix_order_matches_sorting():
    chance = random.Random(5)
    for _ in range(500):
        text = [chance.randint(0, chance.choice((1, 3))) for _ in range(chance.randint(0, 40))]
        assert suffix_dedup.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("sorted_runs", [10_000, 1])
def test_repeated_passages_match_brute_force(docs, sorted_runs):
    settings = suffix_dedup.PassageSettings(sorted_runs=sorted_runs)
    found = suffix_dedup.remove_repeated_passages(docs, settings).toPandas()
    first: dict[bytes, tuple] = {}

    def order(i: int | None) -> tuple:
        return (i is not None, i or 0)

    for i, text in TEXTS:
        data = (text or "").encode()
        for at in range(len(data) - 99):
            key = (order(i), at)
            first[data[at : at + 100]] = min(first.get(data[at : at + 100], key), key)
    want = Counter()
    for i, text in TEXTS:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if first[data[at : at + 100]] < (order(i), at):
                gone |= set(range(at, at + 100))
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        want[i, len(data), len(gone), kept] += 1
    ids = [None if pd.isna(i) else int(i) for i in found["doc_id"]]
    assert want == Counter(zip(ids, found["n_bytes"], found["n_removed"], map(bytes, found["kept"]), strict=True))


def test_near_duplicates_match_brute_force(docs):
    found = jaccard_join.near_duplicate_components(docs).toPandas()
    assert len(found) == len(TEXTS)
    component = {int(i): int(c) for i, c in zip(found["doc_id"], found["component_id"], strict=True) if not pd.isna(i)}
    assert component == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 1, 9: 9}
    assert set(found.loc[found["doc_id"].isin([3, 4]), "n_shingles"]) == {0}


@pytest.mark.parametrize("tile_chars", [6_000_000, 1000])
def test_all_links_between_different_texts_are_found(spark, tile_chars):
    texts = [(i, BASE + " and" * (i % 5)) for i in range(1, 9)] + [(20, _prose(4, 90)), (21, "two words"), (None, BASE), (22, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    found = jaccard_join.similar_pairs(table, jaccard_join.JoinSettings(tile_chars=tile_chars)).collect()
    assert sorted((r.src, r.dst) for r in found) == [(a, b) for a in range(1, 6) for b in range(a + 1, 6)]


def test_shingles_are_packed_before_they_are_compared(spark):
    texts = [(i, BASE + f" {i}") for i in range(1, 40)] + [(None, BASE), (50, None), (51, "two words")]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    firsts = jaccard_join.first_shingles(table, jaccard_join.JoinSettings(part_chars=1000)).toPandas()
    packed = firsts[firsts["part"].notna()]
    assert len(firsts) - len(packed) == len(texts) and packed["part"].nunique() > 3
    shingles = sum(len(owners) // 2 for owners in packed["owners"])
    assert 0 < sum(map(len, packed["shingles"])) + 2 * shingles <= 8 * shingles
    near = jaccard_join.near_duplicate_components(table, jaccard_join.JoinSettings(part_chars=1000)).collect()
    assert {r.doc_id: r.component_id for r in near} == {i: 1 if i and i < 40 else i for i, _ in texts}


def test_texts_that_only_quote_the_same_passage_do_not_meet(spark):
    texts = [(i, _prose(100 + i, 150) + " " + BASE) for i in range(1, 41)]
    texts.append((50, texts[0][1] + " and one more"))
    table = spark.createDataFrame(texts, "doc_id long, text string")
    settings = jaccard_join.JoinSettings(tile_chars=4000)
    tiles = jaccard_join._tiles(table, jaccard_join.first_shingles(table, settings).checkpoint(), settings)
    assert sorted(r.doc_id for r in tiles.select("doc_id").collect()) == [1, 50]
    near = jaccard_join.near_duplicate_components(table, settings).collect()
    assert {r.doc_id: r.component_id for r in near} == {i: 1 if i == 50 else i for i, _ in texts}


def test_similar_sets_of_all_sizes_are_linked():
    chance = random.Random(3)
    base = [np.array([chance.getrandbits(64) for _ in range(size)], np.uint64) for size in (4, 40, 400)]
    sets = [np.sort(chance_set[: int(len(chance_set) * share)]) for chance_set in base for share in (1, 0.9, 0.75, 0.5)]
    settings = jaccard_join.JoinSettings()
    links = jaccard_join.spanning_links(sets, settings)
    group = list(range(len(sets)))
    for a, b in links:
        assert jaccard_join.similar(sets[a], sets[b], settings.percent)
        group = [group[a] if g == group[b] else g for g in group]
    for a in range(len(sets)):
        for b in range(a):
            if jaccard_join.similar(sets[a], sets[b], settings.percent):
                assert group[a] == group[b]


def test_repetition_counts_match_brute_force(docs):
    texts = [t or "" for _, t in TEXTS] + ["a b c a b c a\na b\na b\n\n\n", "# & x"]
    found = repetition.measure([t.encode() for t in texts], repetition.RepetitionRule())
    for text, row in zip(texts, found.itertuples(), strict=True):
        words = text.split()
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    judged = repetition.repetition_quality(docs).toPandas()
    assert len(judged) == len(TEXTS) and judged.loc[judged["doc_id"] == 1, "kept"].all()
    assert not judged.loc[judged["doc_id"].isin([3, 4]), "kept"].any()


def test_languages_are_told_apart(spark):
    chance = random.Random(2)
    rows = [
        (i, " ".join("".join(chance.choices(letters, k=5)) for _ in range(30)), lang)
        for i in range(60)
        for lang, letters in (("aa", "abcde"), ("bb", "efghij"))
    ]
    table = spark.createDataFrame([*rows, (99, None, "aa"), (99, "12 34", None)], "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 40"))
    found = language_id.identify(table.where("doc_id >= 40").drop("lang"), model).toPandas()
    assert sorted(Counter(found["lang_pred"]).items()) == [("aa", 20), ("bb", 20), ("und", 2)]
    assert found["score"].between(0, 1).all()
    empty = language_id.fit(table.where("doc_id < 0"))
    assert {r.lang_pred for r in language_id.identify(table, empty).collect()} == {"und"}


def test_code_lengths_match_a_byte_by_byte_coder(spark):
    texts = ["abracadabra abc", "cab bad dab", "abba", "a"]
    settings = language_id.PpmSettings(order=3, min_count=1)
    table = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    seen: dict[str, Counter] = {}
    for text in texts:
        for i, char in enumerate(text):
            for length in range(min(3, i) + 1):
                seen.setdefault(text[i - length : i], Counter())[char] += 1

    def chance(context: str, char: str) -> float:
        """The char's share after the context, or that of an escape times its chance after a shorter one."""
        after = seen.get(context, Counter())
        if after[char]:
            return after[char] / (after.total() + len(after))
        below = chance(context[1:], char) if context else 1 / 256
        return below * len(after) / (after.total() + len(after)) if after else below

    wanted = ["abracadabra", "dad zab", "q", "bbbb aca"]
    bits = [-sum(np.log2(chance(t[max(0, i - 3) : i], c)) for i, c in enumerate(t)) for t in wanted]
    model = language_id.fit(table, settings)
    assert np.allclose(language_id.code_lengths([t.encode() for t in wanted], model)[:, 0], bits, atol=1e-3)


def test_long_ids_stay_exact_beside_a_missing_one(spark):
    ids = [2**60 + 1, None, 2**60 + 2]
    table = spark.createDataFrame([(i, BASE) for i in ids], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, BASE[:200], BASE[200:260])], "item_id long, question string, answer string")
    model = language_id.fit(table.withColumn("lang", F.lit("aa")))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for found in (
        repetition.repetition_quality(table),
        suffix_dedup.remove_repeated_passages(table),
        decontamination.benchmark_leaks(table, items),
        jaccard_join.near_duplicate_components(table),
        pseudonyms.pseudonymise(table, b"key"),
        language_id.identify(table, model),
        packing.pack_documents(table, ranks).select(F.explode("doc_ids").alias("doc_id")),
    ):
        assert {r.doc_id for r in found.collect()} == set(ids)
    linked = jaccard_join.near_duplicate_components(table).where("doc_id IS NOT NULL").collect()
    assert {r.component_id for r in linked} == {2**60 + 1}


def test_a_language_is_known_as_well_among_many(spark):
    rows = [(i, _prose(i, 60), f"l{i % 12:02}") for i in range(10, 130)]
    table = spark.createDataFrame(rows + rows[1:] * 2, "doc_id long, text string, lang string")
    settings = language_id.PpmSettings(max_counts=300)
    texts = [_prose(1, 50).encode()]
    alone = language_id.fit(table.where("lang = 'l10'"), settings)
    among = language_id.fit(table, settings)
    found = language_id.code_lengths(texts, among)[0, among.languages.index("l10")]
    assert np.isclose(found, language_id.code_lengths(texts, alone)[0, 0])


def test_all_labelled_texts_count_for_the_toxicity_threshold(spark, monkeypatch):
    counted = []
    best = toxicity._best_threshold
    monkeypatch.setattr(toxicity, "_best_threshold", lambda logits, toxic, n: counted.append(n.sum()) or best(logits, toxic, n))
    texts = [(i, _prose(i, 30) + (" vilest word" if i % 4 == 0 else "")) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    assert toxicity.fit_tables(table, labels, toxicity.ToxicitySettings(train_docs=40)) is not None
    assert counted[0] == 400
    # Two texts of equal response cannot be told apart: the threshold lies beside them.
    assert best(np.array([0.0, 1, 1, 2]), np.array([False, True, False, True]), np.ones(4)) in (0.5, 1.5)


def test_toxicity_is_learned_from_labels(spark, docs):
    texts = [_prose(i, 40) + (" vilest word" if i % 4 == 0 else "") for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.score(table, toxicity.fit_tables(table, labels)).where("doc_id >= 300").toPandas()
    assert ((found["score"] >= 0.5) == (found["doc_id"] % 4 == 0)).mean() >= 0.95
    unlabelled = toxicity.score(docs, toxicity.fit_tables(docs, labels.where("toxic > 5")), column="toxic")
    assert [r.toxic for r in unlabelled.collect()] == [0.0] * len(TEXTS)


def test_leaked_items_are_found(spark, docs):
    items = [(k, _prose(100 + k, 20) + ". " + _prose(200 + k, 6) + ".") for k in range(30)]
    leaked = [(50, _prose(9, 200) + " " + items[3][1].upper() + " " + _prose(10, 90)), (51, items[4][1].split(".")[0])]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(leaked, "doc_id long, text string"))
    bench = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    for shard in (20_000, 10):
        settings = decontamination.LeakSettings(shard_items=shard)
        found = decontamination.benchmark_leaks(table, bench, settings).collect()
        assert [(r.doc_id, r.item_id) for r in found] == [(50, 3)]
    assert decontamination.benchmark_leaks(table, bench.where("item_id < 0")).count() == 0


def test_scores_do_not_depend_on_the_number_of_shards(spark):
    items = [(k, _prose(k % 7, 12) + " " + _prose(100 + k, 3 + k) + ". " + _prose(200 + k, 6) + ".") for k in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(k, text[: 60 + 5 * k] + text[-40:]) for k, text in items], "doc_id long, text string")
    whole, parts = (
        {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_leaks(table, bench, settings).collect()}
        for settings in (decontamination.LeakSettings(), decontamination.LeakSettings(shard_items=4))
    )
    assert whole and parts == pytest.approx(whole)


def test_search_returns_every_item_above_the_threshold():
    chance = random.Random(8)
    items = [(k, " ".join(chance.choices("abcdefghijklmnop", k=8)), "q r") for k in range(200)]
    index = decontamination.ItemIndex(items, decontamination.LeakSettings(threshold=0.6, block_items=4))
    for _ in range(50):
        words = {w.encode() for w in chance.sample("abcdefghijklmnopqr", 9)}
        score = Counter()
        for word in words & index.postings.keys():
            for item, weight in zip(index.postings[word].items, index.postings[word].weights, strict=True):
                score[item] += weight
        assert {i for i, _ in index.search(words)} == {i for i, s in score.items() if s >= 0.6}


def test_rates_meet_the_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 3 else [0.2, 0.8]) for i in range(300)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>").cache()
    total = sum(n for _, n, _ in rows)
    found = mixing.solve_rates(members, [0.5 * total, 0.5 * total], mixing.MixingSettings()).toPandas()
    share = sum(np.array(r.posterior) * r.tokens * r.rate for r in found.itertuples()) / total
    assert np.allclose(share, 0.5, atol=0.002) and (found["rate"] >= 0).all()


def test_weak_posteriors_meet_targets_or_say_so(spark):
    rows = [(i, 10, [0.6, 0.4] if i % 2 else [0.4, 0.6]) for i in range(100)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        found = mixing.solve_rates(members, [580, 420], mixing.MixingSettings()).toPandas()
    totals = sum(np.array(r.posterior) * r.tokens * r.rate for r in found.itertuples())
    assert np.allclose(totals, [580, 420], rtol=0.002)
    with pytest.warns(UserWarning, match="wanted tokens"):
        found = mixing.solve_rates(members, [900, 100], mixing.MixingSettings()).toPandas()
    assert len(found) == 100 and (found["rate"] >= 0).all()


@pytest.mark.parametrize("space", [" ", "\n", " \t\u2003"])
def test_long_white_space_keeps_its_tokens(space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = packing.read_ranks(path)
    coder = packing.tiktoken.Encoding("ranks", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    run = space * (60_000 // len(space))
    for text in (run, "a" + run, run + "b", f"a.{run}!{run}b c", f"a{run} b"):
        assert packing.encode(coder, text) == coder.encode_ordinary(text)
    huge = "a" + run * 20 + "b"
    assert coder.decode(packing.encode(coder, huge)) == huge


def test_mixing_loses_no_document(spark, docs):
    labels = spark.createDataFrame([(1, "a"), (7, "b"), (9, None)], "doc_id long, domain string")
    mixed = mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}, mixing.MixingSettings(steps=3))
    assert mixed.columns == docs.columns
    assert {(r.doc_id, r.text) for r in mixed.collect()} == set(TEXTS)


def test_every_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "s"), (1, 1, "ann", "hi <|"), (1, 2, "bob", "yo"), (1, 2, "bob", "yo"), (1, 99, "ann", None), (None, 0, None, "?")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = perspectives.rotate_perspectives(table).toPandas()
    assert sorted(zip(found["speaker"], found["part"], strict=True)) == [("ann", 0), ("ann", 1), ("bob", 0), ("bob", 1), ("unknown", 0)]
    first = found[(found["speaker"] == "ann") & (found["part"] == 0)].iloc[0]
    assert [first["rendered"][s["start"] : s["end"]] for s in first["trained"]] == ["hi < |"]
    assert "<|user name=bob|>\nyo\n" in first["rendered"] and first["rendered"].startswith("<|system|>\ns\n")


def test_pseudonyms_keep_the_format_and_can_be_reversed(docs):
    text = "Card 4111 1111 1111 1111, 1234567812345678, on 2024-02-29 or 12/25/2023; +1 (017) 555-7713, 10.0.0.7, a.b1@x.example.com 4111111111111111"
    hidden, count = pseudonyms.Pseudonymiser(b"key").rewrite(text)
    assert count == 7 and "1234567812345678" in hidden and "1111" not in hidden
    card = hidden[5:24].replace(" ", "")
    assert hidden.endswith(card) and pseudonyms.check_digit(card[:-1]) == card[-1]
    assert pseudonyms.Pseudonymiser(b"key", reverse=True).rewrite(hidden) == (text, 7)
    assert sorted(pseudonyms.permute(i, 100, b"k", "t") for i in range(100)) == list(range(100))
    same = pseudonyms.pseudonymise(docs, b"key").collect()
    assert Counter((r.doc_id, r.text) for r in same) == Counter(TEXTS)


def test_values_next_to_other_digits_get_pseudonyms():
    # All numbers are made up for the test.
    values = {
        "4111111111111111 5500005555555559": 2,
        "4111 1111 1111 1111 2024": 1,
        "4111111111111111.5": 1,
        "41111111 11111111 7": 1,
        "555-123-4567 2024": 1,
        "123-45-6789 2024": 1,
        "1234567812345678 2024": 0,
    }
    names, back = pseudonyms.Pseudonymiser(b"key"), pseudonyms.Pseudonymiser(b"key", reverse=True)
    for text, count in values.items():
        hidden, found = names.rewrite(text)
        assert (found, hidden != text) == (count, count > 0)
        assert back.rewrite(hidden) == (text, count)
    alone = names.rewrite("4111111111111111")[0]
    assert names.rewrite("4111111111111111 5500005555555559")[0].startswith(alone)


def test_packed_rows_give_all_tokens_back(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    settings = packing.PackingSettings(row_tokens=64, group_tokens=500)
    packed = packing.pack_documents(docs.where("doc_id != 8 and doc_id != 7"), ranks, settings).toPandas()
    assert all(len(ids) == 64 * packing.ID_BYTES for ids in packed["input_ids"])
    table = {rank: token for token, rank in packing.read_ranks(ranks).items()}
    pieces = packing.unpack(packed)
    for i, text in TEXTS:
        if i not in (None, 7, 8):
            ids = np.concatenate([part for _, part in pieces[i]])
            assert b"".join(table[t] for t in ids[:-1].tolist()).decode() == (text or "") and ids[-1] not in table


def test_best_fit_takes_the_fullest_row():
    chance = random.Random(4)
    sizes = [chance.randint(1, 50) for _ in range(300)]
    room: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in room if r >= size]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - size)
        else:
            room.append(50 - size)
    rows = packing.best_fit_decreasing(sizes, 50)
    assert sorted(i for row in rows for i in row) == list(range(300))
    assert sorted(50 - sum(sizes[i] for i in row) for row in rows) == sorted(room)
