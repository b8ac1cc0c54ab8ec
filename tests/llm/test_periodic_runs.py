"""Periodic runs against a search over all periods of small made-up texts."""

import hashlib
import random

from lotbook.llm.periodic_runs import periodic_runs, run_digests


def _runs(words):
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + d] for k in range(start, start + length - d)) for d in range(1, period))
            if end > start and length >= max(12, 2 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods(spark):
    draw, texts = random.Random(3), [None, "", " \n ", "one", "x " * 12, "x " * 11, "a b " * 500, "é 漢 " * 9 + "end"]
    for _ in range(300):
        words = [draw.choice("abcdef"[:draw.choice([1, 2, 6])]) for _ in range(draw.choice([3, 13, 50, 80]))]
        first, period = draw.randrange(len(words)), draw.randint(1, 12)
        words = [words[min(len(words) - 1, first + (k - first) % period)] if k > first else w for k, w in enumerate(words)]
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    rows = [(k, t, "own") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, runs string")
    found = periodic_runs(docs)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        d, longest = digests[r.doc_id], min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *longest)
        assert d.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
