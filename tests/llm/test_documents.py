"""Corpus operators on small made-up documents, against plain statements of their rules."""

import json
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from socialmart.llm import language, leaks, licences, near, packing, passages, quality, sharding, toxicity
from socialmart.llm.bits import id_table
from socialmart.llm.licence_texts import LICENCES
from tests.compare import shuffled_rows, without_broadcasts

SCHEMA = "doc_id long, text string, lang string, source string, bucket string, hash long"
SPACE = re.compile(r"[ \t-\r]+")


def split(text):
    return [w for w in SPACE.split(text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared passages, nulls, blanks and a very long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    own = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=45))
    own += [f"{own[i]} {passage}\n{own[i + 1]}" for i in range(8)] + own[:6] + [own[0].upper()]
    long_one = " ".join(rng.choices(words, k=60_000))
    for i in range(6):
        copy = own[20 + i % 2].split()
        copy[rng.randrange(len(copy))] = "changed"
        own.append(" ".join(copy))
    return [*own, long_one, None, "", " \n\t ", "one", "é　ü  \x0b x", f"{passage} {passage}"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as a table, with columns whose names the operators use themselves."""
    rows = [(i * 3, t, None if i % 9 == 0 else "aa", "s", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeats_are_removed_as_stated(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = split(text)
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        expected[i * 3] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    got = {r.doc_id: (r.n_words, r.n_removed, split(r.text)) for r in passages.remove_repeats(documents).collect()}
    assert got == expected
    assert any(removed for _, removed, _ in expected.values())


def test_the_automaton_alone_locates_phrases():
    rng = random.Random(1)
    own = rng.choices("abc", k=400)
    words = passages.split_words(pa.array([" ".join(own)]))
    for rule in (passages.RepeatRule(12, 5), passages.RepeatRule(8, 4)):
        codes = passages._codes(words, rule)
        starts = np.array([3, 50, 51, 200])
        found = passages._located(codes, passages._spelled(codes, starts, rule), rule)
        wanted = {tuple(own[s : s + rule.phrase]) for s in starts}
        assert np.flatnonzero(found).tolist() == [i for i in range(400) if tuple(own[i : i + rule.phrase]) in wanted]


def test_windows_are_found_by_the_automaton_alone(texts, monkeypatch):
    rule = passages.RepeatRule()
    table, words = pa.table({"text": texts}), passages.split_words(pa.array(texts))
    _, at, _ = passages._chosen(words, rule)
    sent = passages._spelled(passages._codes(words, rule), np.unique(at), rule)
    assert len(passages._candidates(table, sent, rule)[1]) == len(at)
    monkeypatch.setattr(passages, "_located", lambda codes, phrases, rule: np.zeros(len(codes), bool))
    assert not len(passages._candidates(table, sent, rule)[1])


def test_a_null_id_comes_first(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    got = passages.remove_repeats(spark.createDataFrame([(-5, f"x {passage}"), (None, passage)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_removed) for r in got} == {(None, 0), (-5, 25)}


@pytest.mark.parametrize("rule", [near.NearRule(shingle=3, percent=85), near.NearRule()])
def test_near_duplicates_link_as_all_pairs_do(documents, texts, rule):
    sets, group = {}, {}
    for i, text in enumerate(texts):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
        sets[i * 3] = {tuple(words[k : k + rule.shingle]) for k in range(max(1, len(words) - rule.shingle + 1))} if words else set()
        group[i * 3] = i * 3
    for _ in range(3):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(documents, rule).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_bands_of_single_documents_are_shuffled_once(spark):
    # Made-up texts without a common word: none of their 36 bands is shared.
    alone = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(8))) for i in range(400)], "doc_id long, text string")
    with without_broadcasts(spark):
        found, rows = shuffled_rows(spark, lambda: near.near_duplicates(alone).where("kept").count())
    assert found == 400
    assert rows < 2 * 36 * 400


def byte_tokenizer(path):
    """A tokenizer file with one merge for each pair in a short list, after the 256 bytes."""
    letters = {b: c for c, b in __import__("socialmart.llm.tokens", fromlist=["x"])._bytes_of_letters().items()}
    merges = [("a", "b"), ("c", "d"), ("ab", "cd"), (letters[32], "a")]
    vocab = {letters[b]: b for b in range(256)} | {a + b: 256 + i for i, (a, b) in enumerate(merges)}
    level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    model = {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": "", "end_of_word_suffix": "", "fuse_unk": False, "byte_fallback": False, "vocab": vocab, "merges": [" ".join(m) for m in merges]}
    path.write_text(json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None, "pre_tokenizer": level, "post_processor": None, "decoder": level, "model": model}))
    return str(path)


def test_packing_keeps_every_id_in_place(documents, texts, tmp_path):
    from tokenizers import Tokenizer

    file = byte_tokenizer(tmp_path / "bytes.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack(documents, file, packing.Capacity(tokens=256)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces[i * 3], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 256)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length])
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.05 + 1


def test_added_tokens_keep_their_id(tmp_path):
    from tokenizers import Tokenizer

    from socialmart.llm.tokens import WordEncoder

    file = tmp_path / "added.json"
    model = json.loads(open(byte_tokenizer(file)).read())
    flags = {"single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}
    model["added_tokens"] = [{"id": 260 + i, "content": t, **flags} for i, t in enumerate(["<|endoftext|>", "<|a b|>"])]
    model["model"]["vocab"]["<|endoftext|>"] = 260
    file.write_text(json.dumps(model))
    # Made-up texts with the tokens' own strings, also split between two texts.
    end = "<|endoftext|>"
    texts = [f"end {end} start", end, f"ab  {end}  cd\n\n{end}\n{end}{end}abcd", "x <|endof", "text|> y", f"a{end}b <|a b|> c", "<|endoftext", None, f" {end}", "plain ab"]
    ids, bounds = WordEncoder(str(file)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(str(file))
    assert [ids[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist().count(260) == 8


def test_packing_respects_every_capacity():
    runs = packing.best_fit({50: 7, 20: 40, 3: 100}, packing.Capacity(tokens=100, documents=4, attention=3000))
    load = defaultdict(lambda: np.zeros(3, int))
    for length, _, pieces, sequence, _ in runs:
        for s in range(sequence, sequence + pieces):
            load[s] += [length, 1, length**2]
    assert sum(v[1] for v in load.values()) == 147
    assert all((v <= [100, 4, 3000]).all() for v in load.values())


def test_leaks_need_consistent_values(spark):
    item = "The shop sold 40 apples to Anna on a rainy morning and then 40 more pears to Anna after lunch."
    changed = item.replace("40", "55").replace("Anna", "Karl")
    rows = [(1, f"before. {item} after"), (2, changed), (3, changed.replace("55 more", "56 more")), (4, None), (5, ""), (6, "nothing of the kind")]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reworded) for r in found.collect()} == {(1, 7, False), (2, 7, True)}


def test_leaks_with_names_of_another_length(spark):
    item = "Yesterday Tom carried five heavy boxes to the old harbour while Ann counted all the boats that came home before the storm reached them"
    changed = item.replace("Tom", "Tom Smith").replace("Ann", "Mary Jones")
    # The second item has eight words, and five with its name as one.
    short = "the old harbour master greeted Anna Maria Smith"
    rows = [(1, changed), (2, f"Two words. {item}"), (3, f"so {short.replace('Anna Maria Smith', 'Karl')} again"), (4, changed.replace("Mary Jones", "Tom Smith"))]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, short)], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): (r.first_word, r.reworded) for r in found.collect()}
    assert got == {(1, 7): (0, True), (2, 7): (2, False), (3, 8): (1, True), (4, 7): (0, True)}


def test_leaks_of_items_without_template_windows(spark):
    items = [(1, "What is the capital of France?"), (2, "Compute 3 + 4 * 5 - 6 / 2 + 7 * 8 - 9"), (3, "Zanzibar"), (4, " ? "), (5, None)]
    rows = [
        (1, "He asked Tom: what is the capital of France? Nobody knew."), (2, "What is the capital of Spain?"), (3, f"First, {items[1][1]}."),
        (4, items[1][1].replace("5", "6")), (5, "Ships left for Zanzibar, and Zanzibar was far"), (6, "What is the capital? The capital of France"), (None, items[0][1]),
    ]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.share, r.reworded) for r in found.collect()) == [(1, 1, 3, 1.0, False), (3, 2, 1, 1.0, False), (5, 3, 3, 1.0, False)]


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "ung", "er"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[l], k=3)) for _ in range(30)), l) for i in range(60) for l in [rng.choice(["xx", "yy"])]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 40"))
    held = table.where("doc_id >= 40").unionByName(spark.createDataFrame([(100, None, "und"), (101, "12 !", "und"), (102, "", "und")], table.schema))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(held, model).collect()}
    assert {i: p for i, (p, _) in got.items()} == {r.doc_id: r.lang for r in held.collect()}
    assert all(0 <= s <= 1 for _, s in got.values())


def test_shards_take_only_what_is_theirs(spark, documents):
    keys = spark.range(4000)
    for shards in (1, 2, 7, 16):
        moved = keys.select(sharding.jump_shard("id", shards).alias("a"), sharding.jump_shard("id", shards + 1).alias("b")).toPandas()
        assert set(moved.a) == set(range(shards))
        assert set(moved.b[moved.a != moved.b]) == {shards}
        assert abs((moved.a != moved.b).mean() - 1 / (shards + 1)) < 0.05
    slots = defaultdict(list)
    for r in sharding.shard_documents(documents, 4).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def maximal(scores, start=0):
    """The best segment (the shortest of these), then those to its left and right."""
    options = [(-sum(scores[i:j]), j - i, i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    if not options or min(options)[0] >= 0:
        return []
    total, size, i = min(options)
    return [*maximal(scores[:i], start), (start + i, start + i + size - 1, -total), *maximal(scores[i + size :], start + i + size)]


def test_toxic_passages_are_maximal_segments():
    rng = random.Random(3)
    for _ in range(300):
        texts = [[rng.choice([-7, -5, -3, 2, 5, 11]) * 1000 + rng.randrange(100) for _ in range(rng.randint(0, 14))] for _ in range(3)]
        bounds = np.cumsum([0, *map(len, texts)])
        found = toxicity.segments(np.array(sum(texts, []), np.int64), bounds, 4000)
        assert [tuple(f) for f in found.tolist()] == [(t, bounds[t] + a, bounds[t] + b, s) for t, own in enumerate(texts) for a, b, s in maximal(own) if s >= 4000]


def test_segments_of_a_rising_saw_take_one_pass():
    # Ever higher peaks with deep falls between them, and the same in falling order.
    for order in (1, -1):
        peaks = np.arange(1, 100_000)[::order]
        scores = np.column_stack([peaks, -peaks - 1]).ravel()
        assert len(toxicity.segments(scores, np.array([0, len(scores)]), 1)) == len(peaks)


def test_only_copies_of_labelled_texts_are_left_out(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)]
    # Texts with common phrases but words of their own otherwise; every tenth is a copy with a few words changed.
    texts = []
    for i in range(400):
        own = texts[i - 7].split() if i % 10 == 9 else [*rng.choices(words, k=60), *"a phrase that many of the texts hold at their end".split()]
        if i % 10 == 9:
            own[5] = own[40] = "changed"
        texts.append(" ".join(own))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity._one_of_copies(table, known).collect()}
    assert left >= {i for i in range(400) if i % 10 != 9}
    assert len(left) <= 360 + 10


def test_toxicity_learns_words(spark):
    # Made-up labels: a text is toxic if it holds the invented word "zugbar".
    rng = random.Random(4)
    rows = [(i, " ".join([*(f"w{rng.randrange(50)}" for _ in range(30)), *["zugbar"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text").where("doc_id < 1500"), table.select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table.unionByName(spark.createDataFrame([(9000, None, 0), (9001, "", 0)], table.schema)), model).collect()}
    assert all((got[i] >= 0.3) == (toxic == 1) for i, _, toxic in rows) and got[9000] < 0.3 and got[9001] < 0.3


@pytest.mark.parametrize("most", [0, 1])
def test_weights_count_texts_as_their_labels_do(spark, most):
    # Made-up ids and labels: repeated and null ids, ids with both labels, labels without a text, and ids without a label.
    rng = random.Random(8)
    ids = [*range(300), *range(0, 300, 7), None]
    labels = {(rng.randrange(400), most if rng.random() < 0.8 else 1 - most) for _ in range(250)}
    texts = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    # With every bit set, each text passes for a labelled one.
    for table in (id_table(spark.createDataFrame([(i,) for i, _ in labels], "doc_id long")), np.full(1, -1).view(np.uint64)):
        rows = toxicity._with_weights(texts.where("doc_id is not null"), spark.createDataFrame(list(labels), "doc_id long, toxic int"), table).groupBy("doc_id").agg({"other": "sum", "toxic": "sum"}).collect()
        got = {(r.doc_id, k): r[f"sum({n})"] for r in rows for k, n in enumerate(("other", "toxic")) if r[f"sum({n})"]}
        assert got == {(i, k): ids.count(i) for i, k in labels if i in ids}


def test_toxicity_is_learned_without_shuffling_the_texts(spark):
    # Made-up texts of one long random word each; one in fifty is labelled toxic.
    rng = random.Random(9)
    rows = [(i, f"{rng.getrandbits(16_000):x}", int(i % 50 == 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    with without_broadcasts(spark):
        _, size = shuffled_rows(spark, lambda: toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")), "Bytes")
    assert size < sum(len(text) for _, text, _ in rows) / 4


def test_licences_are_found_in_texts(spark):
    line = "Released under the MIT License."
    rows = [(1, f"some words\n{line}\nmore"), (2, "x " + LICENCES["ISC"].upper() + " y"), (3, "the use of the work"), (4, None), (5, "")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), LICENCES).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT/line"), (2, "ISC")}


def test_every_licence_is_found_under_its_own_name(spark):
    lines = {
        "All rights reserved.": "LicenseRef-all-rights-reserved/line",
        "Released under the MIT License.": "MIT/line",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0/line",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0/line",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0/line",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0/line",
    }
    cases = [*lines.items(), *((text, name) for name, text in LICENCES.items())]
    rows = [(i, f"Some words before.\n{text}\nAnd some after.") for i, (text, _) in enumerate(cases)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), LICENCES).collect()
    # The Apache notice holds the Apache line, which is reported too.
    assert {(r.doc_id, r.licence.removesuffix("/line")) for r in found} == {(i, name.removesuffix("/line")) for i, (_, name) in enumerate(cases)}
    assert {"LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later"} <= set(LICENCES)


def test_quality_counts_and_outliers(spark):
    rng = random.Random(6)
    def text(junk):
        return "\n".join(" ".join("".join(rng.choices("abcdef", k=rng.randint(2, 9))) + "#%" * junk for _ in range(12)) for _ in range(8))
    rows = [(i, text(i % 20 == 0), "aa", None) for i in range(300)] + [(900, None, None, None), (901, "a b c", "aa", "s")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept == (i % 20 > 0) for i in range(300))
    assert got[900].base_failed and got[901].base_failed and got[901].n_words == 3


def test_no_verdict_jumps_as_a_source_grows(spark):
    # A small source with longer words than its language has; one document more or less hardly moves any distance.
    rng = random.Random(13)
    def row(i, source, most):
        return i, " ".join("".join(rng.choices("abcdef", k=rng.randint(2, most))) for _ in range(80)), "aa", source
    large, small = [row(i, "large", 7) for i in range(600)], [row(1000 + i, "small", 11) for i in range(201)]
    schema = "doc_id long, text string, lang string, source string"
    distances = [{r.doc_id: r.distance for r in quality.judge_quality(spark.createDataFrame(large + small[:n], schema)).collect()} for n in (199, 201)]
    assert all(abs(d - distances[1][i]) < 0.2 + 0.05 * d for i, d in distances[0].items())
    assert 58 < quality.OutlierRule().limit < 63


def test_counts_equal_plain_ones(spark, documents, texts):
    got = {r.doc_id: r for r in quality.document_counts(documents).collect()}
    for i, text in enumerate(texts):
        words, lines = split(text), [l for l in (text or "").split("\n") if split(l)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k + j for k, w in enumerate(windows) if w in often for j in range(5)}
        r = got[i * 3]
        assert (r.n_words, r.word_chars, r.n_lines, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)))
        assert (r.n_repeat_words, r.n_symbols) == (len(covered), len(re.findall(r"[#*$%&|<>]", text or "")))


def test_empty_tables(documents):
    none = documents.where("false")
    for df in (passages.remove_repeats(none), near.near_duplicates(none), quality.judge_quality(none), sharding.shard_documents(none, 3), licences.find_licences(none, LICENCES)):
        assert df.count() == 0
