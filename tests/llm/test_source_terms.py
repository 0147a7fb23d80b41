"""Distances between sources against brute force."""

import re
from collections import Counter, defaultdict

from pulsewatch.llm.source_terms import source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, least, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in [[x or "" for x in row] for row in rows]:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
    kept = {lang: [t for t in docs[lang] if docs[lang][t] >= least] for lang, _ in groups}
    shares = {}
    for of, lang in [(g, g[0]) for g in groups] + [(lang, lang) for lang in kept]:
        total = sum(counts[of][t] for t in kept[lang]) + 5 * len(kept[lang])
        shares[of] = {t: 1 + 10**9 * (counts[of][t] + 5) // total for t in kept[lang]}
    out = []
    for lang, source in groups:
        p, q = shares[lang, source], shares[lang]
        others = [(-sum(abs(p[t] - shares[lang, o][t]) for t in p), o) for k, o in groups if k == lang and o != source]
        used = [(q[t] - p[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", others), ("term", used)):
            ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))
            out += [(lang, source, part, item, -v, k + 1) for k, (v, item) in enumerate(ranked) if part == "pair" or k < top]
    return sorted(out)


def test_source_divergence(spark, docs):
    # Made-up texts: terms that share long beginnings, upper case, digits inside and other scripts.
    words = ["Straße", "straßenbahn", "straßenbahnhaltestelle", "straßenbahnhaltestellen", "ÉTÉ", "été", "日本語", "a1b", "the", "THE"]
    texts = [" ".join(words[(i * k) % 10] for k in range(i % 13)) for i in range(60)]
    rows = [("de" if i % 3 else "en", f"s{i % 4}", t) for i, t in enumerate(texts)]
    rows += [(None, "s1", "the the"), ("fr", None, None), ("fr", "s9", "!"), ("de", "alone", ""), *rows[:5]]
    rows += [(r.lang, r.source, r.text) for r in docs.collect()]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS value")
    for least, top in ((3, 50), (8, 2)):
        assert sorted(map(tuple, source_divergence(frame, least, top).collect())) == expected(rows, least, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
