"""Each operator against a brute-force version or an exact round trip, on small texts made up for the tests."""

import collections
import os
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lotbook.llm import (archives, fingerprints, languages, mixing, near_duplicates, packing, quality, repeated_lines,
                         token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeo", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, exact and near copies, and odd ones."""
    plain = [_text(k, 120) for k in range(12)]
    near = [plain[0] + " one more word", plain[0], plain[1].upper(), "start " + plain[2]]
    odd = [None, "", " \n\t ", "one", "two words", "x" * 3000, "Ünï 漢字 😀 " * 30, "same line here\n" * 40]
    texts = plain + near + odd
    found = [(k, t, ("en", "de", None)[k % 3], ("s1", "s2", None)[k % 3], k) for k, t in enumerate(texts)]
    return found + [found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _size long")


def _shingles(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_quality_counts(docs, rows):
    for r in quality.judged(docs).collect():
        text = rows[r.doc_id][1] or ""
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    parent = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), parent[k]) for k in sets}
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_every_possible_pair_between_components_is_confirmed_at_last():
    """Two made-up families of edited copies; of their cross pairs, only those of document 40 share 75 %."""
    draw, base, texts = random.Random(2), _text(2, 400).split(), []
    for k in range(80):
        shared = 400 if k < 40 else 344 if k == 40 else 342
        words = base[:shared] + _text(502, 400 - shared).split()
        for at in draw.sample(range(350, 400), 2) if k % 40 else ():
            words[at] = f"edit{k}"
        texts.append(" ".join(words))
    found = next(near_duplicates._sketches([pa.RecordBatch.from_arrays([pa.array(range(80)), pa.array(texts)], ["doc_id", "text"])]))
    keys, sizes = found["set_key"].to_numpy(), found["n_shingles"].to_numpy()
    tokens = np.frombuffer(b"".join(found["signature"].to_pylist()), np.uint16).reshape(80, -1)
    pairs = near_duplicates.open_pairs(keys, sizes, tokens, np.arange(80) // 40, 1)
    at = {key: k for k, key in enumerate(keys)}
    met = {tuple(sorted((at[a], at[b]))) for a, b in zip(*pairs)}
    assert met >= {(k, 40) for k in range(40)} and all(a < 40 <= b for a, b in met)


def test_groups_of_half_alike_texts_are_not_paired_out(spark, monkeypatch):
    """150 made-up texts share 64 % of their shingles with each other; two of them are near copies."""
    base, paired, confirm = _text(3, 300), [], near_duplicates._links
    texts = [f"{base} {_text(600 + k, 80)}" for k in range(149)]
    texts.append(texts[70] + " more")
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 20_000)     # full sets meet piece against piece
    monkeypatch.setattr(near_duplicates, "_links", lambda docs, classes, pairs: (
        paired.append(pairs.count()), confirm(docs, classes, pairs))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: 70 if k == 149 else k for k in range(150)}
    assert sum(paired[1:]) <= 1.5 * len(texts) * near_duplicates.ROOT_TOKENS


def test_links_between_components_are_found_on_full_sets():
    sets = pa.array([[1, 2, 3, 4], [1, 2, 3, 4, 5], [6, 7, 8], [6, 7, 8, 9], [1, 2, 6, 7], [6, 7, 8, 10]])
    keys = np.array([10, 11, 12, 13, 14, 15])
    links = near_duplicates.joining_links(keys, np.array([1, 2, 3, 4, 5, 4]), sets)
    assert sorted(tuple(sorted(map(int, x))) for x in zip(*links)) in ([(10, 11), (12, 13)], [(10, 11), (12, 15)])


def test_pairs_with_a_low_estimate_are_confirmed_too():
    tokens = np.zeros((2, 128), np.uint16)
    tokens[1, :54] = 1       # 58 % equal
    pairs = near_duplicates.node_pairs(np.array([1, 2]), np.array([100, 100]), tokens)
    assert [x.tolist() for x in pairs] == [[1], [2]]


def test_members_of_large_nodes_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_ROWS", 8)
    large = spark.range(40).selectExpr("id as set_key", "7L as node", "40L as count")
    ready = large.limit(0)
    none = spark.createDataFrame([], "set_key long, component long")
    nodes = collections.defaultdict(set)
    for r in near_duplicates._still_apart(ready, large, none).collect():
        nodes[r.node].add(r.set_key)
    piece = {r.set_key: r.piece for r in near_duplicates._dealt(large).collect()}
    met = {(a, b) for x in nodes.values() for a in x for b in x}
    assert all((a, b) in met for a in range(40) for b in range(40) if piece[a] != piece[b])


def test_fingerprints_estimate_likeness(docs, rows):
    found = fingerprints.fingerprinted(docs).collect()
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: -r[0])
    for r, after in ((r, order[(k + 1) % len(order)]) for k, r in enumerate(order)):
        if r[0] != 3:       # the repeated row
            a, b = _shingles(r[1]), _shingles(after[1])
            near = next(x.near_next for x in found if x.doc_id == r[0])
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1)) < 0.15


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://b.example", None), (4, "u", "z" * 100_000)]
    folder = f"file://{tmp_path}"
    files = archives.write_archives(archives.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")), folder)
    for split in (50, 1 << 20):
        found = {r.record_id.split(":")[2]: r for r in archives.read_archives(files, folder, split).collect()}
        assert {k: r.record_type for k, r in found.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response"}
        assert found["1"].payload_bytes == len("<p>ä</p>".encode()) and found["1"].refers_to == found["2"].record_id
        assert bytes(found["4"].payload) == b"z" * 100_000 and found["4"].intact


def test_token_counts_and_packing_match_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    for r in token_counts.token_counted(docs, path, 1024).collect():
        assert r.n_tokens == len(model.encode(rows[r.doc_id][1] or "", add_special_tokens=False))
    path = os.path.join(folder, "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in packing.packed(docs, path, window=64).collect():
        pieces[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        if doc_id != 3:
            assert b"".join(v for _, v in sorted(pieces[doc_id].items())) == b"".join(x.to_bytes(4, "little") for x in ids)
    ends = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        ends.append(end)
    assert max(ends) <= 64 and sum(e < 64 for e in ends) <= 1


def test_packing_encodes_each_new_word_once_and_words_of_letters_together():
    """Made-up words, mixing letters, marks and digits, have the ids that the tokenizer gives whole texts."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    model, calls = Tokenizer.from_str(tokenizer), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return model.encode_batch_fast(texts, **options)

    draw = random.Random(5)
    bits = ["a", "the", "ing", "É", "é", "ß", "İ", "Σ", "\u0307", "\u0338", "字", "'", "'s", "'ll", "$", "=", "_", ",", ".", "7", "<", "|", "A"]
    texts = ["", None, "<|endoftext|>it's", *[" ".join("".join(draw.choices(bits, k=draw.randint(1, 6))) for _ in range(40)) for _ in range(200)],
             " ".join("".join(draw.choices("abcdeé", k=5)) for _ in range(3000))]
    known = packing.WordIds(Counted(), packing._last_ids(tokenizer))
    for _ in range(2):
        ids, totals = packing._document_ids(pa.array(texts), known)
        whole = [model.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for t in texts]
        assert totals.tolist() == [len(w) for w in whole] and ids.tolist() == [i for w in whole for i in w]
        encoded = len(calls)
    assert encoded == len(set(calls)) < len(known.sizes) - 2000
    assert packing._document_ids(pa.array([None, ""], pa.string()), known)[0].tolist() == [packing.END_ID] * 2


def test_python_workers_keep_no_words_after_packing(spark, docs):
    def held(batches):
        for _ in batches:
            kept = sum(len(v) for k, v in vars(packing).items() if isinstance(v, dict) and not k.startswith("__"))
            yield pa.RecordBatch.from_arrays([pa.array([kept])], ["kept"])

    packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), window=64).count()
    assert {r.kept for r in spark.range(0, 8, 1, 8).mapInArrow(held, "kept long").collect()} == {0}


def _worded(draw: random.Random, vocabulary: list[str]) -> str:
    """Made-up text in which the k-th word is about k times rarer than the first."""
    return " ".join(vocabulary[min(len(vocabulary) - 1, int(len(vocabulary) ** draw.random()) - 1)] for _ in range(60))


def test_rare_languages_come_back_as_themselves(spark):
    """Eleven texts in one language among 12,000 in three others, and two texts with a mistyped code."""
    draw = random.Random(3)
    shared = [f"name{k}" for k in range(40)]
    words = {c: [f"{c}{k}" if k % 9 else shared[k // 9 % 40] for k in range(3000)] for c in ("de", "en", "fr", "fi")}
    rows = [(k, _worded(draw, words[c]), c, "s", c) for k, c in
            enumerate(["de"] * 8000 + ["en"] * 3000 + ["fr"] * 1000 + ["fi"] * 11)]
    rows += [(20_000, _worded(draw, words["de"]), "dr", "s", "de"), (20_001, _worded(draw, words["fr"]), "ft", "s", "fr"),
             (20_002, _worded(draw, words["fi"]), None, "s", "fi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, truth string")
    found = languages.in_known_languages(docs).collect()
    wrong = [(r.doc_id, r.truth, r.lang) for r in found if r.lang != r.truth and r.doc_id < 20_000]
    assert len(found) >= len(rows) - 2 and wrong == []
    assert {r.lang for r in found if r.doc_id == 20_002} == {"fi"}


def test_texts_travel_once_while_their_language_is_told(docs, monkeypatch):
    given, identified = [], languages.identified
    monkeypatch.setattr(languages, "identified", lambda rows, **how: (given.append(rows), identified(rows, **how))[1])
    named = docs.selectExpr("text", "doc_id", "'en' as lang", "'a' as source", "doc_id + 1 as `next.id`")
    found = languages.in_known_languages(named)
    assert "_text" in given[0].columns and "text" not in given[0].schema["row"].dataType.names
    assert found.columns == named.columns
    kept = {r.doc_id: r for r in named.collect()}
    assert found.count() > 0 and all(r == kept[r.doc_id] for r in found.collect())


def test_mix_reaches_its_targets(docs, rows):
    plan = mixing.copies_planned(docs).collect()
    assert len(plan) == len(rows) and all(0 <= r["copies"] <= 2 for r in plan)
    by_source = collections.defaultdict(lambda: [0, 0, 0])
    for r in plan:
        assert r["size"] == len(WORD.findall(r.row.text or ""))
        by_source[r.row.source][0] += r["size"] * r["copies"]
        by_source[r.row.source][1] = r.target
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    assert all(abs(taken - target) <= 125 for taken, target, _ in by_source.values())     # one document


def _balanced_rates(sizes, target):
    """Step-by-step model: halve the interval of the multiplier until the words of the source meet the target."""
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        words = sum(n * min(2.0, math.exp(min(middle * n, 1))) for n in sizes)
        low, high = (middle, high) if words < target else (low, middle)
    return [min(2.0, math.exp(min(middle * n, 1))) for n in sizes]


def test_mix_with_very_long_documents_and_odd_sources(spark):
    """Made-up sources of 200 documents, in each of which one holds a quarter of the words or more."""
    draw, rows = random.Random(5), []
    for k in range(12):
        sizes = [draw.randint(5, 60) for _ in range(199)]
        sizes.append(sum(sizes) // 3 + k * 400)
        rows += [(1000 * k + i, "w " * n, f"s{k:02d}", n, "x") for i, n in enumerate(sizes)]
    rows += [(90_000, None, "s035", 0, None), (90_001, " ", None, 0, None)]      # sources without words
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, _source string")
    plan = mixing.copies_planned(docs).collect()
    of = collections.defaultdict(list)
    for r in plan:
        of[r.row.source].append(r)
    # Targets by the rule itself: weights by place among all sources, full sources taken out one round at a time.
    size = {s: sum(r["size"] for r in found) for s, found in of.items()}
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        target = {s: 2.0 * size[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full)
                  for s in names}
        over = {s for s in names if s not in full and target[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    for s, found in of.items():
        assert found[0].source_size == size[s] and found[0].target == pytest.approx(target[s])
        taken = sum(r["size"] * r["copies"] for r in found)
        assert abs(taken - target[s]) <= max(5, 0.001 * target[s]), (s, taken, target[s])
    again = mixing.copies_planned(docs.repartition(5)).collect()
    assert {r.row.doc_id: r["copies"] for r in again} == {r.row.doc_id: r["copies"] for r in plan}
    out = mixing.mixed(docs)
    assert out.columns == docs.columns and out.count() == sum(r["copies"] for r in plan)


def test_rates_solve_the_balance_of_their_source(spark):
    draw = random.Random(8)
    sizes = {s: [draw.randint(1, 400) for _ in range(50)] + [9000] * (s == "b") for s in "abc"}
    targets = {"a": 0.3 * sum(sizes["a"]), "b": 1.7 * sum(sizes["b"]), "c": 2.0 * sum(sizes["c"])}
    counted = [(s, n, k) for s in sizes for n, k in collections.Counter(sizes[s]).items()]
    found = mixing.multipliers(
        spark.createDataFrame(counted, "_source string, size long, n long"),
        spark.createDataFrame([(s, sum(sizes[s]), t) for s, t in targets.items()],
                              "_source string, source_size long, target double")).collect()
    assert len(found) == 3
    for r in found:
        rates = [min(2.0, math.exp(min(r.multiplier * n, 1))) for n in sizes[r["_of"]]]
        assert rates == pytest.approx(_balanced_rates(sizes[r["_of"]], targets[r["_of"]]), abs=0.01)


def test_mix_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copies_planned(docs).count() == 0 and mixing.mixed(docs).columns == docs.columns


def test_repeated_passages_go_from_later_documents(spark):
    passage = "\n".join(_text(900 + k, 12) + "." for k in range(8))
    texts = [(k, f"{_text(k, 40)}.\n{passage}\n{_text(50 + k, 40)}.", "x") for k in range(3)] + [(9, None, "y")]
    found = {r.doc_id: r for r in repeated_lines.without_repeats(
        spark.createDataFrame(texts, "doc_id long, text string, rest string")).collect()}
    assert found[0].text == texts[0][1] and found[9].text is None and found[9].rest == "y"
    for k in (1, 2):
        assert found[k].n_removed == 8 and _text(k, 40) in found[k].text and _text(50 + k, 40) in found[k].text


def test_every_shared_passage_of_fifty_words_goes(spark):
    """Passages of 51 to 60 words in one to five sentences, and one in a script without spaces."""
    rows, wanted = [], {}
    for k in range(50):
        words = _text(2000 + k, 51 + k % 10).split()
        for end in range(1, k % 5 + 1):
            words[end * len(words) // (k % 5 + 1)] += "."
        passage = " ".join(words) + ". "
        for doc_id in (k, 100 + k):
            before, after = _text(3000 + doc_id, 20 + doc_id % 7) + " ", _text(4000 + doc_id, 30)
            rows.append((doc_id, before + passage + after))
            wanted[doc_id] = rows[-1][1] if doc_id < 100 else before + after
    draw = random.Random(5)
    han = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(60)) for _ in range(5)]
    rows += [(200, han[0] + han[1] + han[2]), (201, han[3] + han[1] + han[4])]
    wanted |= {200: rows[-2][1], 201: han[3] + han[4]}
    found = repeated_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == wanted


def test_languages_are_told_apart(spark):
    words = {"en": "the of and with that house", "de": "der die und mit das haus", "fr": "le la et avec que maison"}
    draw = random.Random(1)
    rows = [(k, " ".join(draw.choices(words[x].split(), k=30)), x, "h") for k, x in enumerate(sorted(words) * 30)]
    rows[0] = (0, rows[0][1], "fr", "h")         # declared wrongly
    rows += [(900, None, None, None), (901, "le la et que avec", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in languages.identified(languages.document_evidence(docs)).collect()}
    assert found[0].language == "de" and found[901].language == "fr" and not found[900].accepted
    assert all(found[r[0]].language == r[2] for r in rows[1:90])
    assert languages.in_known_languages(docs).columns == docs.columns


def test_toxicity_on_held_out_texts(spark):
    """"vorgon" and its forms stand for insults."""
    rows = [(k, _text(k, 60) + (" vorgon" + "aeiou"[k % 5] + ". " if k % 4 == 0 else " ") + _text(k + 5000, 20),
             int(k % 4 == 0), "en") for k in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    model = toxicity.trained(frame.where("doc_id < 500"))
    found = toxicity.scored(frame.where("doc_id >= 500"), model).collect()
    assert sum(r.predicted == rows[r.doc_id][2] for r in found) >= 95
    assert 0 <= toxicity.scored(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score <= 1
