"""Token alignment against whole texts encoded at once and counted with dictionaries."""

import collections
import hashlib
import os

from lotbook.llm import token_alignment

# Made-up texts with odd characters, spaces and repeated rows.
TEXTS = ["The quick brown fox", "the  quick   fox \n\t jumps", None, "", " ", "x", "naïve 漢字 😀 text.  ", "a▁b c", "<|endoftext|> and </s>",
         "  lead", "  nbsp 　wide", "1234 12 don't we'll", "The quick brown fox", "tab\tand\nline \n x", "\x00 nul \x1c s"] + [
    f"word{k} the quick antidisestablishment number{k * k}" for k in range(30)]


def _expected(folder):
    import sentencepiece
    from tokenizers import Tokenizer

    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = token_alignment.byte_level_alphabet()
    rows = []
    for text in TEXTS:
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        x = [bytes(alphabet[c] for c in left.id_to_token(i)) for i in a]
        y = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
             for i in b]
        if not text or b"".join(x) != (" " + text).encode() or b"".join(y) != (" " + text).encode():
            rows.append(([], [], []))
            continue
        ends = [{sum(map(len, side[:k + 1])) for k in range(len(side))} for side in (x, y)]
        cuts, groups, low = sorted(ends[0] & ends[1]), [], 0
        for cut in cuts:
            groups.append(tuple([i for k, i in enumerate(ids) if low < sum(map(len, side[:k + 1])) <= cut]
                                for ids, side in ((a, x), (b, y))))
            low = cut
        rows.append((a, b, groups))
    held = collections.Counter(p for _, _, groups in rows for p in {(i, j) for g, h in groups for i in g for j in h})
    best = collections.defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    found = []
    for a, b, groups in rows:
        links = [(i, j) for g, h in groups for i in g for j in h]
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        found.append((len(a), len(b), len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                      sum(held[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return found


def test_alignment_equals_whole_texts_counted_plainly(spark, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, pairs long").repartition(5)
    expected = _expected(folder)
    for frequent, fan_in in ((500_000, 64), (10, 2)):         # the second way joins rare pairs and merges in passes
        monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
        monkeypatch.setattr(token_alignment, "FAN_IN", fan_in)
        found = token_alignment.aligned_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                               os.path.join(folder, "piece_bpe_32k.model")).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == dict(enumerate(expected))
    assert token_alignment.aligned_tokens(docs.limit(0), os.path.join(folder, "byte_bpe_50k.json"),
                                          os.path.join(folder, "piece_bpe_32k.model")).count() == 0
