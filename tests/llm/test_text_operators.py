"""The text operators against brute force, round trips and planted cases, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinerlens.llm import bpe, chat, decontaminate, language_model, overlap, quality, quality_rules, secrets, toxicity
from dinerlens.llm.sharding import Tree, assign_shards, number_slots

DOCS = "doc_id long, text string, source string, label int"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdegilmnorst") for _ in range(draw.randint(2, 8))) for _ in range(words)]


def odd_rows() -> list[tuple]:
    """Made up: missing, empty, blank, short and repeated texts."""
    return [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One two"), (905, "one two"), (905, "one two"),
            (906, "é" * 300), (None, "no id here at all")]


def frame(spark, rows):
    """Documents with two more columns, one of them named like a label."""
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows], DOCS)


def sets(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    whole = [tuple(words)] if words else []
    return frozenset([tuple(words[i : i + n]) for i in range(len(words) - n + 1)] or whole)


def test_overlap_groups_equal_brute_force(spark):
    draw = random.Random(3)
    rows = odd_rows()
    for group in range(4):
        base = prose(group, 120)
        for copy in range(30):
            text = list(base)
            for _ in range(draw.randint(0, 5)):
                text[draw.randrange(len(text))] = "x" + str(draw.randrange(99))
            rows.append((group * 100 + copy, " ".join(text)))
    found = overlap.overlap_groups(frame(spark, rows), words=5, percent=80).collect()
    assert len(found) == len(rows)
    texts = {i: sets(t, 5) for i, t in rows if i is not None}
    component = {i: i for i in texts}
    links = dict.fromkeys(texts, 0)
    linked = [(a, b) for a, b in combinations(sorted(texts), 2)
              if texts[a] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])]
    for _ in range(len(texts)):
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    for i in texts:
        links[i] = len({texts[b if a == i else a] for a, b in linked if i in (a, b)} - {texts[i]})
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.n_shingles) == (None, 1)
        else:
            assert (row.component_id, row.n_shingles, row.n_links) == (
                component[row.doc_id], len(texts[row.doc_id]), links[row.doc_id])


def test_blocks_of_a_group_find_the_same_links():
    draw = np.random.default_rng(1)
    base = draw.integers(1, 2**60, 300, dtype=np.uint64)
    rows = [np.unique(np.concatenate([base[draw.random(300) > 0.08], draw.integers(1, 2**60, 9, dtype=np.uint64)]))
            for _ in range(40)]
    whole = {frozenset(p) for p in overlap.linked_rows(rows, None, 85)}
    parts = {frozenset(p) for p in overlap.linked_rows(rows[:15], rows[15:], 85)}
    true = {frozenset((a, b)) for a, b in combinations(range(40), 2)
            if 100 * len(np.intersect1d(rows[a], rows[b])) >= 85 * len(np.union1d(rows[a], rows[b]))}
    assert whole == true and true
    assert parts == {p for p in true if min(p) < 15 <= max(p)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(prose(5, 60))
    docs = frame(spark, [(1, text), (2, text), (2, text), (3, "other"), (3, "other"), (None, "x"), (4, None)])
    kept = overlap.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    items = [(i, " ".join(prose(100 + i, 20 + i)).replace("e", "é")) for i in range(12)] + [(50, "too short"), (51, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = odd_rows() + [(i, " ".join(prose(200 + i, 300))) for i in range(20)]
    for i in range(12):
        words = items[i][1].upper().split()
        words[len(words) // 2] += ","
        rows.append((500 + i, " ".join([*prose(300 + i, 40 * i), *words, *prose(400 + i, 50)])))
    found = decontaminate.find_passages(frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in found) == [
        (500 + i, i, 40 * i, 20 + i) for i in range(12)]
    assert frame(spark, rows).count() - decontaminate.drop_contaminated(frame(spark, rows), benchmark).count() == 12


def test_changed_passages_are_found_as_by_brute_force(spark, monkeypatch):
    """Every passage of similarity 0.8 or more is found, whatever the number of passes over the items."""
    items = {i: prose(700 + i, 30 + i % 9) for i in range(40)}
    items[40] = items[3][:20] + prose(800, 12)
    rows, expected = [], set()
    shingles = lambda words: Counter(zip(*(words[k:] for k in range(5)), strict=False))
    held = Counter(s for words in items.values() for s in set(shingles(words)))
    weigh = lambda bag: sum(n * np.log1p(len(items) / max(1, held[s])) for s, n in bag.items())
    for i, words in items.items():
        for place in (0, 2, len(words) // 2, len(words) - 1):
            changed = [*words[:place], "another", *words[place + 1 :]]
            doc_id = i * 100 + place
            rows.append((doc_id, " ".join([*prose(900 + i, 15), *changed, *prose(950 + i, 15)])))
            for j, other in items.items():
                text, size = rows[-1][1].split(), len(other)
                bags = [shingles(text[k : k + size]) for k in range(len(text) - size + 1)]
                if any(weigh(b & shingles(other)) >= 0.8 * weigh(b | shingles(other)) for b in bags):
                    expected.add((doc_id, j))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    assert len(expected) > 60
    for size in (4000, 15):
        monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", size)
        found = decontaminate.find_passages(frame(spark, rows), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    unnamed = frame(spark, [(None, text) for _, text in rows])
    assert decontaminate.drop_contaminated(unnamed, benchmark).count() == len(rows) - len({d for d, _ in expected})


def test_token_ids_equal_merging_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_TOKENIZER)
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(path), bpe.load_tokenizer(path)
    draw = random.Random(4)
    pieces = ["th", "e", "ing", "Σ", "é", "́", " ", "\n", "\x1c", "'s", "!!", "<|endoftext|>", "9", "日本", "😀", "</w>"]
    rows = odd_rows() + [(i, "".join(draw.choice(pieces) for _ in range(draw.randint(0, 30)))) for i in range(300)]
    for _, text in rows:
        expected = theirs.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == expected
        assert ours.decode(ours.encode(text)) == theirs.decode(expected, skip_special_tokens=False)
    encoded = bpe.encode_documents(frame(spark, rows), ours).collect()
    assert len(encoded) == len(rows) and {r.doc_id: r.token_ids for r in encoded}[901] == []


def test_conversations_read_back(spark):
    # Made up: turns with control strings, missing values, a long turn and repeated rows.
    rows = [(1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] <r>\\l ]"), (1, 2, "assistant", "[assistant]\nno</s>"),
            (1, 3, "user", "x" * 9000), (1, 4, "assistant", "yes"), (1, 4, "assistant", "yes"), (2, None, None, None),
            (2, 1, "a]b<", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns, window_tokens=20, history_tokens=10)
    held = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(held) > 1 and all("be brief" in w.text for w in held)
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        text = "".join(f"{r}\n{t}\n" for r, t in own)
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (found[conv].n_turns, found[conv].loss_chars) == (len(own), len(loss))
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_secrets_are_found_and_hidden(spark):
    # Made-up credentials.
    key, access = "0123456789abcdef" * 2 + "ab", "AKIA" + "ABCD1234EFGH5678"
    rows = odd_rows() + [(1, f'é my Token = "{key}" here'), (2, f"{access}."), (3, "password: short"), (4, "plain words only")]
    docs = frame(spark, rows)
    network = secrets.fit_network(docs, fit_rows=2000)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, network).collect()}
    assert found[1] == [("assign", 5, 14 + len(key)), ("hex", 14, 14 + len(key))]
    assert found[2] == [("access", 0, 20)]
    assert not found[3] and not found[4] and not found[900]
    clean = {r.doc_id: r.text for r in secrets.redact(docs, network).collect()}
    assert clean[1] == 'é my [secret]" here' and clean[4] == "plain words only" and not clean[900]
    windows, labels = secrets.generated_credentials(600, seed=77)
    assert ((network.score(windows) >= network.threshold) == labels).mean() > 0.9


def test_credential_scores_are_probabilities_and_keep_the_recall():
    network = secrets.CharacterNetwork()
    network.fit(*secrets.generated_credentials(4000))
    windows, labels = secrets.generated_credentials(4000, seed=77)
    scores = network.score(windows)
    assert (scores[labels == 1] >= network.threshold).mean() > 0.97
    assert abs(scores.mean() - labels.mean()) < 0.02


def test_windows_cover_long_candidates():
    starts, ends = np.array([5, 100, 300]), np.array([25, 148, 1000])
    places, owner = secrets._cover(starts, ends)
    for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
        own = places[owner == i]
        read = {c for p in own for c in range(p - secrets.BEFORE, p - secrets.BEFORE + secrets.WIDTH)}
        assert own[0] == start and read >= set(range(start, end))
    assert (np.bincount(owner) == [1, 1, 22]).all()


def test_quality_and_toxicity_learn_planted_labels(spark):
    # Made up: shouted texts are poor, and texts that call people "zorgel..." are toxic.
    rows, labels = odd_rows(), []
    for i in range(400):
        words = prose(i, 60)
        if i % 4 == 0:
            words[10], words[40] = "you", "zorgel" + words[3]
            words[11] = "zorgel" + words[5]
        text = " ".join(words)
        rows.append((i, text.upper() + "!!!" if i % 5 == 0 else text))
        labels.append((i, int(i % 5 != 0), int(i % 4 == 0)))
    docs = frame(spark, rows)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (q, t) for i, q, t in labels}
    good = quality.score_quality(docs, quality.fit_quality(docs, marks)).collect()
    assert np.mean([(r.quality_score >= 0.5) == truth[r.doc_id][0] for r in good if r.doc_id in truth]) > 0.98
    bad = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)).collect()
    assert np.mean([(r.toxicity >= 0.5) == truth[r.doc_id][1] for r in bad if r.doc_id in truth]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in bad) and len(bad) == len(rows)


def test_clauses_weigh_insults_by_context():
    machine = toxicity.clause_grammar()
    weigh = lambda symbols: machine.weigh(symbols, {symbols.index("I"): 1.0})
    assert weigh("Y.I") > weigh("..I") > weigh("R.I") > 0
    assert weigh("..I") > weigh("N.I")


def test_contractions_deny_insults_and_threats():
    # Made up: "zorgel" stands for an insult.
    lexicon = pd.DataFrame({"form": [0], "hash": toxicity._hashes("zorgel").view(np.int64), "weight": [1.0]})
    weight = lambda text: np.expm1(toxicity.Grammar(lexicon).measure(pa.array([text]))[0, 0])
    for said, denied in (("you are a zorgel", "you aren't a zorgel"), ("you are a zorgel", "you aren’t a zorgel"),
                         ("you kill time", "you don't kill time")):
        assert weight(said) > 2 * weight(denied) > 0


def test_shards_follow_weights_and_move_only_into_the_new_one(spark):
    docs = spark.range(6000).withColumnRenamed("id", "doc_id")
    tree = Tree((((1.0, 3.0), (2.0,)), ((2.0,),)))
    grown = tree.with_shard(2.0)
    rows = assign_shards(assign_shards(docs, tree), grown, "after").toPandas()
    share = rows["shard"].value_counts(normalize=True)
    assert [round(share[s], 1) for s in range(4)] == [0.1, 0.4, 0.2, 0.2] or abs(share[1] - 0.375) < 0.03
    assert set(rows.loc[rows["shard"] != rows["after"], "after"]) == {4}
    slots = number_slots(assign_shards(docs, tree), ["doc_id"], 3).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in slots.groupby("shard")["slot"])


def test_rule_measures_equal_brute_force(spark):
    run = "a b c d e f g h"
    rows = odd_rows() + [(1, f"{run} x {run} c d\nrow\n\nrow # $"), (2, "w " * 40), (3, f"{run} {run[2:]} a b"), (4, "a" * 5000)]
    for row in quality_rules.with_measures(frame(spark, rows)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        places: dict = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        held = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
        lines = [x for x in row.text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(held))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", row.text)))


def test_language_model_is_normalised_and_beats_word_counts(spark):
    # Made up: every word is followed by the same next word.
    chain = prose(9, 30)
    rows = [(i, " ".join(chain[(i + k) % 30] for k in range(40))) for i in range(300)] + odd_rows()
    docs = frame(spark, rows)
    counts = language_model.count_words(docs).persist()
    words, model = language_model.fit_model(docs, counts)
    scored = {r.doc_id: r for r in language_model.score_texts(docs, counts, words, model).collect()}
    assert all(scored[i].score > scored[i].base_score for i in range(300))
    assert scored[901].n_tokens == scored[900].n_tokens == 1
    every = np.column_stack([np.zeros((model.classes, 2), np.int64), np.arange(model.classes)])
    assert np.exp(model.log_probability(every)).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_tells_every_repeated_word_apart(spark):
    # Made up: 3,000 words in pairs, more than the most frequent 2,048, each pair 60 times.
    pairs = np.array([f"w{i}" for i in range(3000)]).reshape(-1, 2)
    draw = np.random.default_rng(3)
    docs = frame(spark, [(i, " ".join(pairs[draw.permutation(1500)].ravel())) for i in range(60)])
    counts = language_model.count_words(docs).persist()
    words, model = language_model.fit_model(docs, counts)
    assert words.own == 3001 and len(np.unique(words.find(words.hashes)[1])) == 3001
    scored = language_model.score_texts(docs, counts, words, model).collect()
    assert all(r.score > r.base_score + 0.1 * r.n_tokens for r in scored)


def test_empty_tables(spark):
    empty = frame(spark, []).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert overlap.overlap_groups(empty).count() == 0
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert quality.keep_good(empty, labels).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
    assert secrets.find_secrets(empty, secrets.fit_network(empty, 400)).count() == 0
    counts = language_model.count_words(empty)
    assert language_model.score_texts(empty, counts, *language_model.fit_model(empty, counts)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.conversation_digests(chat.format_windows(turns)).count() == 0
    assert len(quality.text_features(pa.array([], pa.string()))) == 0


def test_credential_network_learns_from_every_candidate(spark, monkeypatch):
    # Made-up addresses, each a candidate of its own.
    docs = spark.createDataFrame([(i, f"see www-made-up-site-{i:05}") for i in range(600)], "doc_id long, text string")
    seen, learn = [], secrets._learn_round

    def watched(rows, network, seed):
        seen.append([r["count"] for r in rows.groupBy("part").count().collect()])
        learn(rows, network, seed)

    monkeypatch.setattr(secrets, "_learn_round", watched)
    monkeypatch.setattr(secrets, "ROUNDS", 1)
    secrets.fit_network(docs, fit_rows=100)
    # Twelve parts of about 50 candidates and 50 generated ones, a fifth of them held back.
    assert len(seen[0]) == 12 and max(seen[0]) < 150 and sum(seen[0]) > 850
