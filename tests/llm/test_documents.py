"""The document operators against plain Python, on rows that the tests build."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import (
    bpe_codec, compression_rules, fingerprints, language_id, quality_model, similarity_join, source_mix, token_files,
)
from rentscope.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("block", [similarity_join.BLOCK, 2])
def test_similarity_join(documents, rows, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    sets = {}
    for i, text in rows.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            links[a] += a != b and both > 0 and 100 * both >= 90 * len(sets[a] | sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similarity_join.linked_texts(documents).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()
    }
    assert {r["doc_id"]: r["n_links"] for r in found} == links and max(links.values()) > 5


@pytest.mark.parametrize("words, percent, least", [(3, 90, 9), (5, 80, 4)])
def test_small_set_inside_a_larger_one(spark, words, percent, least):
    def text(name, tokens):
        return " ".join(f"{name}{i}" for i in range(tokens + words - 1))

    # Sets of ``least`` and one more token are just similar; with one token less they are not.
    texts = [text("a", least), text("a", least + 1), text("b", least - 1), text("b", least)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in similarity_join.linked_texts(docs, words=words, percent=percent).collect()}
    assert [found[i]["n_shingles"] for i in range(4)] == [least, least + 1, least - 1, least]
    assert [found[i]["component_id"] for i in range(4)] == [0, 0, 2, 3]


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [4, 5, 9, 10, 11])
def test_small_sets_share_an_index_entry(size, percent):
    if not similarity_join.may_differ(size, percent):
        return
    for held in (2, 200):  # rare and frequent tokens
        for more_held in (1, 2, 200, 300):
            for at in range(size + 1):
                whole = np.arange(size + 1).astype(np.uint64)
                counts = np.full(size + 1, held)
                counts[at] = more_held
                order = np.lexsort((whole, counts))
                larger = order[counts[order] > 1]
                part = order[order != at]
                a = similarity_join.index_entries(size, whole[part], counts[part], percent)
                b = similarity_join.index_entries(size + 1, whole[larger], counts[larger], percent)
                assert len(np.intersect1d(a, b))


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_an_index_entry(percent):
    random = np.random.default_rng(percent)
    for _ in range(300):
        size = int(random.integers(12, 120))
        held = np.sort(random.integers(1, 200, 400))  # how many sets hold each token, the token's number breaking ties
        a = np.sort(random.choice(400, size, replace=False))
        b = np.setdiff1d(a, random.choice(a, int(random.integers(0, similarity_join.may_miss(size, percent) + 1))))
        b = np.union1d(b, random.choice(400, int(random.integers(0, 4))))
        if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
            continue
        both = np.intersect1d(a, b)
        entries = []
        for own in (a, b):
            shared = own[(held[own] > 1) | np.isin(own, both)]
            entries.append(
                similarity_join.index_entries(len(own), shared.astype(np.uint64), np.maximum(2, held[shared]), percent)
            )
        assert len(np.intersect1d(*entries))


def pairings_of(spark, monkeypatch, held, block):
    """The pairings of sets whose entries are given, with blocks of so many sets."""
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    hubs = {e: min(s for s, own in held.items() if e in own) for own in held.values() for e in own}
    near = spark.createDataFrame([(s, e, hubs[e]) for s, own in held.items() for e in own], "set long, entry long, hub long")
    lengths = spark.createDataFrame([(s, 1) for s in held], "set long, length int")
    return similarity_join.pairings(near, lengths).collect()


def test_sets_with_a_common_entry_are_compared_once(spark, monkeypatch):
    random = np.random.default_rng(5)
    held = {s: {0} if s < 25 else set(random.integers(0, 30, 3).tolist()) for s in range(90)}
    together = {}
    for r in pairings_of(spark, monkeypatch, held, 8):
        together.setdefault(r["pairing"], []).append(r)
    met = {}
    for part in together.values():
        for a in part:
            for b in part:
                if a["node"] < b["node"] and (not a["across"] or a["block"] != b["block"]):
                    met[a["node"], b["node"]] = met.get((a["node"], b["node"]), 0) + 1
    assert set(met.values()) == {1}
    assert {(a, b) for a in held for b in held if a < b and held[a] & held[b]} <= set(met)


def test_a_chain_of_sets_is_not_compared_as_a_whole(spark, monkeypatch):
    # Set i shares an entry with the next one alone, but all are connected.
    found = pairings_of(spark, monkeypatch, {i: {i, i + 1} for i in range(1, 1000)}, 10)
    assert len({r["node"] for r in found}) == 999 and len(found) <= 3 * 999  # as a whole: 999 times 100 blocks


def test_one_of_each_group_stays(documents):
    kept = similarity_join.one_of_each(documents.unionByName(documents), 5, 80)
    assert kept.columns == documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert 18 in ids and not {19, 20, 21, 22, 23, 24, 25} & set(ids)


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3), (200, 100)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 200: 100}


def test_fingerprints(documents, rows):
    found = {r["doc_id"]: r for r in fingerprints.fingerprinted(documents).collect()}
    order = sorted(rows, reverse=True)
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = rows[i] or "", rows[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[18]["fingerprint"] == found[19]["fingerprint"]
    assert found[19]["near_next"] == 1
    assert all(0 <= r["near_edited"] <= 1 for r in found.values())


def test_short_texts_resemble_their_edited_halves(spark):
    texts = [(i, " ".join(f"w{i}x{k:02}" for k in range(30))) for i in range(10, 70)]
    found = fingerprints.fingerprinted(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == 60 and all(r["near_edited"] > 0 for r in found)


def test_sketches_merge(spark):
    texts = spark.createDataFrame([(1, "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3), (2, "other words " * 40)])
    own = texts.select(fingerprints.sketch(F.col("_2")).alias("s"))
    both = own.agg(fingerprints.merged(F.col("s")).alias("all"))
    part = own.crossJoin(both).select(fingerprints.containment(F.col("s"), F.col("all"))).collect()
    assert [r[0] for r in part] == [1.0, 1.0]


def test_mix_meets_targets(documents, rows):
    sized = documents.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    found = source_mix.shares(sized, source_mix.mix_plan(sized)).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in rows.items()}
    assert {r["doc_id"]: r["size"] for r in found} == size
    by = {}
    for r in found:
        assert r["taken"] == r["repeats"] * r["size"] + r["part"] <= 3 * r["size"]
        by.setdefault(r["source"], []).append(r)
    weights, total = {"a": 1, "b": 2, None: 3}, sum(size.values())
    most = {s: 3 * sum(r["size"] for r in group) for s, group in by.items()}
    targets, free = {}, set(most)
    while free:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[k] for k in free) for s in free}
        over = {s for s in free if share[s] > most[s]}
        targets |= {s: most[s] for s in over} if over else share
        free = free - over if over else set()
    for s, group in by.items():
        assert group[0]["target"] == pytest.approx(targets[s])
        assert sum(r["taken"] for r in group) == pytest.approx(targets[s], abs=1)
    mixed = source_mix.mixed(documents)
    assert mixed.columns == documents.columns
    words = mixed.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0]
    assert words == sum(r["taken"] for r in found)


def test_codec_agrees_with_tiktoken(documents, rows):
    import tiktoken

    packed = bpe_codec.vocabulary()
    pieces = bpe_codec.codec(packed).pieces
    other = tiktoken.Encoding(
        "own", pat_str=bpe_codec.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={}
    )
    for r in bpe_codec.encoded(documents, packed).collect():
        text = rows[r["doc_id"]] or ""
        assert r["ids"] == other.encode_ordinary(text)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_files(documents, rows):
    import os

    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)) as file:
        vocabulary = file.read()
    files = token_files.write_token_files(documents, vocabulary)
    found = {r["doc_id"]: r for r in token_files.read_token_files(files).collect()}
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    for i in sorted(rows):
        ids = tokenizer.encode(rows[i] or "", add_special_tokens=False).ids + [0]
        assert (found[i]["start"], found[i]["ids"]) == (start, ids)
        start += len(ids)


def test_damaged_block_is_noticed():
    ids = np.random.default_rng(0).integers(0, 50_000, 5000).astype(np.uint32)
    data = b"".join(token_files.file_parts([1], [ids]))
    assert np.array_equal(next(token_files.read_file(data))[1], ids)
    with pytest.raises(ValueError):
        list(token_files.read_file(data[:-40] + bytes(40)))


def test_quality_rules(documents, rows):
    for r in compression_rules.text_verdicts(documents).collect():
        text = rows[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_quality_classifier(spark, documents):
    good = [(i, f"A calm line about rivers and stones number {i}. " * 3 + f"word{i} end.") for i in range(60)]
    poor = [(100 + i, f"BUY!! NOW!! {i} $$$ *** " * 20) for i in range(60)]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    model = quality_model.fitted(quality_model.text_statistics(docs), labels)
    assert {r["doc_id"] for r in quality_model.passing(docs, model).collect()} == set(range(60))
    assert quality_model.passing(documents, model).columns == documents.columns
    empty = quality_model.fitted(quality_model.text_statistics(docs.limit(0)), labels)
    assert 0 <= empty.scores(np.zeros((1, len(quality_model.STATISTICS))))[0] <= 1


def test_languages(spark):
    # Made-up languages: each writes with its own letters.
    def text(letters: str, seed: int) -> str:
        pick = np.random.default_rng(seed)
        return " ".join("".join(pick.choice(list(letters), 5)) for _ in range(30))

    rows = [(i, text("abcde" if i % 2 else "fghijé", i), "one" if i % 2 else "two") for i in range(60)]
    docs = spark.createDataFrame([*rows, (90, None, "one"), (91, "12 !?", "two"), (92, "abba", None)], "doc_id long, text string, lang string")
    network = language_id.trained(docs.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predicted(docs, network).collect()}
    assert found == {i: lang for i, _, lang in rows} | {90: "und", 91: "und", 92: "one"}
    assert language_id.Network([]).predict([b"text"]) == [("und", 0.0)]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert similarity_join.linked_texts(none).count() == 0
    assert fingerprints.fingerprinted(none).count() == 0
    assert source_mix.mixed(none).count() == 0
    assert compression_rules.text_verdicts(none).count() == 0
    assert bpe_codec.encoded(none, bpe_codec.vocabulary()).count() == 0


def test_token_checksums(spark, documents, rows):
    import os
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    plain = Tokenizer.from_file(path)
    with open(path) as file:
        files = token_files.write_token_files(documents, file.read())
    found = {r["doc_id"]: r["ids"] for r in token_files.read_token_files(files).collect()}
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows.items()}
    encoder = token_files.encoder_of(open(path).read())
    pick, letters = np.random.default_rng(4), list("ab'sré ½²  \t\n.,!?-1 漢😀")
    odd = ["".join(pick.choice(letters, pick.integers(0, 30))) for _ in range(5000)]
    assert [ids.tolist() for ids in encoder.encode(odd)] == [plain.encode(t, add_special_tokens=False).ids for t in odd]


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    """Texts of three to five words, most of which have no hash below the limit."""
    texts = [f"{a} {b} {c}" + " more words" * (a % 2) for a in range(8) for b in range(3) for c in range(2)]
    rows = spark.createDataFrame([(i // 3, t) for i, t in enumerate(texts)], "part int, text string")
    hashes = F.flatten(F.collect_list(fingerprints.shingles(F.col("text"))))
    found = rows.groupBy("part").agg(
        fingerprints.merged(fingerprints.sketch(F.col("text"))).alias("merged"), fingerprints.kept(hashes).alias("whole")
    ).collect()
    assert len(found) == 16 and all(r["merged"] == r["whole"] for r in found)


def test_numbers_like_halves_are_not_letters():
    assert not any(language_id.LETTER.search(c) for c in "½²①Ⅷ1 _") and language_id.LETTER.search("é")
