"""Exact copies, near copies, repeated passages and lines against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from pulsewatch.llm.exact_copies import find_copies
from pulsewatch.llm.graph import components
from pulsewatch.llm.line_copies import line_classes, remove_repeated_lines, repeated_lines
from pulsewatch.llm.near_copies import keep_one_per_family, near_copies
from pulsewatch.llm.passages import remove_repeated_passages


def plain(value):
    return -1 if value is None else value


def split(text):
    return (text or "").encode().split()


def test_exact_copies(docs):
    rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in docs.collect()]
    groups = {}
    for name, text in rows:
        groups.setdefault(text, []).append(name)
    want = [
        (plain(name), min((x for x in groups[t] if x is not None), default=-1), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for name, t in rows
    ]
    found = find_copies(docs).collect()
    assert sorted((plain(r.doc_id), plain(r.keep_id), r.group_size, r.text_sha256) for r in found) == sorted(want)
    assert sum(r.kept for r in found) == len(groups)


def test_near_copies(docs):
    rows = [(r.doc_id, [w.lower() for w in split(r.text)]) for r in docs.collect()]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for _, w in rows]
    family = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            family = [family[a] if f == family[b] else f for f in family]
    first = {f: min((rows[i][0] for i, g in enumerate(family) if g == f and rows[i][0] is not None), default=-1) for f in family}
    want = sorted((plain(name), len(s), first[f]) for (name, _), s, f in zip(rows, sets, family))
    assert sorted((plain(r.doc_id), r.n_shingles, plain(r.component_id)) for r in near_copies(docs).collect()) == want


def test_one_document_per_family_stays(docs):
    kept = keep_one_per_family(docs)
    assert kept.columns == docs.columns
    names = Counter(r.doc_id for r in kept.collect())
    assert names[0] == 1 and not names[1] and not names[2] and names[12] == 1


def test_repeated_passages(docs):
    rows = [(r.doc_id, split(r.text)) for r in docs.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for name, w in rows:
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want.append((plain(name), len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    found = remove_repeated_passages(docs).collect()
    assert sorted((plain(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(want)


def test_repeated_lines(docs):
    unique = {(r.doc_id, r.text or "") for r in docs.collect()}
    lines = [
        (plain(name), text, k, frozenset(line.split()))
        for name, text in unique
        for k, line in enumerate(text.encode().split(b"\n"))
        if line.split()
    ]
    found = {(plain(r.doc_id), r.n_lines): set(r.repeated) for r in repeated_lines(docs).collect() if r.doc_id != 3}
    lines = sorted((x for x in lines), key=lambda x: (x[0], x[2]))
    for name, text in unique:
        mine = [x for x in lines if x[:2] == (plain(name), text)]
        if name != 3 and mine:
            like = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
            want = {k for n, _, k, s in mine if any(like(s, o) for m, _, j, o in lines if (m, j) < (n, k))}
            assert found[plain(name), len(mine)] == want


def test_line_classes(spark):
    # Made-up documents: short and long copies, a chain of near copies, and texts without words.
    chain = ["a b c d e f g h i j", "a b c d e f g h i k", "a b c d e f g h l k", "a b c d e f m h l k"]
    texts = ["All rights reserved.\nown words", "All rights reserved.", *chain, "w x y z\n" + chain[0], "w x y z v\nYes.", "Yes.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = [(i, k, set(x.split())) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if x.split()]
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    links = {(i, k): [(j, m) for j, m, o in lines if (j, m) != (i, k) and near(s, o)] for i, k, s in lines}
    rows = {r.doc_id: r for r in line_classes(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    named = {}
    for i, r in rows.items():
        mine = [k for j, k in links if j == i]
        assert r.n_lines == len(mine) and r.repeated == [k for k in mine if any(x < (i, k) for x in links[i, k])]
        for k, *earlier in zip(r.repeated, r.earlier_docs, r.earlier_lines):
            assert tuple(earlier) < (i, k) and tuple(earlier) in links[i, k]
        named |= {(i, k): c for k, c in zip(r.repeated, r.classes)}
    assert len({named[x] for x in [(3, 0), (4, 0), (5, 0), (6, 1)]}) == 1 and len(set(named.values())) == 4
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}.keys() == {0, 2, 6, 7}


def test_classes_of_a_large_family_of_lines(spark):
    # Made-up lines: variants of one line, of which many are similar to some variants only.
    chance = random.Random(5)
    base = [f"word{k}" for k in range(20)]
    lines = [" ".join(f"own{chance.randrange(40)}" if chance.random() < 0.12 else w for w in base) for _ in range(300)]
    sets = [set(x.split()) for x in lines]
    near = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    family = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        if near(sets[a], sets[b]) and family[a] != family[b]:
            family = [family[a] if f == family[b] else f for f in family]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    rows = {r.doc_id: r for r in line_classes(docs).collect()}
    assert {i for i, r in rows.items() if r.repeated} == {i for i in rows if any(near(sets[i], sets[j]) for j in range(i))}
    pairs = {(family[i], r.classes[0]) for i, r in rows.items() if r.repeated}
    assert len(pairs) == len({f for f, _ in pairs}) == len({c for _, c in pairs})
    assert {r.doc_id for r in repeated_lines(docs).collect() if r.repeated} == {i for i, r in rows.items() if r.repeated}


def test_documents_without_lines_left_go(docs):
    left = remove_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {1, 2, 9, 10, 11}.isdisjoint({r.doc_id for r in left.collect()})


def test_scraps_of_near_copies_go(spark):
    # Made-up documents: two share 11 of 12 lines, a third has one of these lines and much of its own.
    common = [" ".join(f"w{k}x{i}" for i in range(8)) for k in range(11)]
    own = lambda name, n: "\n".join(" ".join(f"{name}{k}x{i}" for i in range(8)) for k in range(n))
    texts = ["\n".join([*common, own("a", 1)]), "\n".join([*common, own("b", 1)]), "\n".join([common[0], own("c", 3)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs, least_left=25).collect()}
    assert left == {0: texts[0], 2: own("c", 3)}


def test_empty_table(docs):
    none = docs.limit(0)
    for operator in (find_copies, near_copies, remove_repeated_passages, repeated_lines, keep_one_per_family):
        assert operator(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(50)}}


def test_thresholds_that_would_miss_copies_are_refused(docs):
    for find in (near_copies, repeated_lines, line_classes):
        with pytest.raises(ValueError, match="80"):
            find(docs, percent=79)
