"""Line removal, spelling variants and the dataset manifest against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from athlete_load.llm import lines, manifest, spelling
from test_text_operators import SCHEMA, rows

LOWER = {i: i + 32 for i in range(65, 91)}


def line_rows():
    """Documents of common, rare and short lines, with odd ones; made up for the test."""
    rnd = random.Random(5)
    shared = ["All rights reserved", " all RIGHTS reserved\t", "ÀÉ notice here", "àé notice here", "short", "\x85 ten letters", "İstanbul line"]
    texts = ["\n".join(rnd.choices(shared, k=rnd.randrange(5)) + [f"own line {i} {rnd.random()}"] * rnd.randrange(3)) for i in range(60)]
    texts += [None, "", "\n\n", "one long line " * 5_000, "All rights reserved\n" * 3_000, texts[3], texts[3]]
    return [(i, t, *[None] * 9) for i, t in enumerate(texts)] + [(None, shared[0], *[None] * 9), (4, texts[4], *[None] * 9)]


@pytest.mark.parametrize("share", [lines.COMMON_SHARE, 1.0])
def test_lines(spark, share, monkeypatch):
    monkeypatch.setattr(lines, "COMMON_SHARE", share)
    table, holders = line_rows(), defaultdict(set)
    number = lambda i: -1 if i is None else i
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    for i, text, *_ in table:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(i))
    expected = Counter()
    for i, text, *_ in table:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or min(holders[key(x)]) == number(i)]
        expected[i, len(every), len(every) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, lines.remove_lines(spark.createDataFrame(table, SCHEMA).repartition(3)).collect())) == expected


def word_rows():
    """Words with slips of one letter, some of slips, doubled letters and long ones; made up for the test."""
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcé", k=rnd.randrange(7, 12))) for _ in range(60)] + ["aaaaaaaa", "aaaaaaaaa", "abcabca" * 300]
    found = Counter({w: rnd.choice([2, 3, 30, 400]) for w in words})
    found |= {"chainword": 400, "chainwort": 30, "chanwort": 2}
    for word in list(found) * 4:
        at = rnd.randrange(len(word))
        found[word[:at] + rnd.choice(["", "b", "à", word[at] * 2]) + word[at + 1:]] += rnd.choice([1, 2, 30])
    return found


def test_spelling_forms(spark):
    counts = word_rows()
    some = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: {v for v in some if v != w and one_apart(w, v)} for w in some}
    form = {w: min(near[w], key=lambda v: (-some[v], v)) for w in some if near[w]}
    form = {w: v for w, v in form.items() if some[v] >= 10 * some[w]}

    def root(word):
        return root(form[word]) if word in form else word

    table = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",), ("short",), ("two words",), ("UPPERCASE",)] * 2
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(spark.createDataFrame(table, "word string")).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), some.get(form.get(w))) for w, n in some.items()}
    assert any(root(w) != v for w, v in form.items()) and max(map(len, near.values())) > 3


def one_apart(a, b):
    """Whether one letter more, less or different makes two words equal."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_letter_runs(spark):
    table = spark.createDataFrame(rows() + [(900, "ÀBCDEFG abcdefg1HIJKLMNO x\u0301abcdef", *[None] * 9)], SCHEMA)
    found = Counter((r["doc_id"], r["word"]) for r in spelling.letter_runs(table).collect())
    assert found == Counter((i, w.translate(LOWER)) for i, t, *_ in rows() + [(900, "ÀBCDEFG abcdefg1HIJKLMNO x\u0301abcdef")]
                            for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root of a list of hashes, and each one's siblings before and after it on every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *up] for run, up in zip(runs, above) for i in range(len(run))]


@pytest.mark.parametrize("sources", [[None, "b", "ä", "B"], ["one"], [*map(str, range(40))]])
def test_manifest(spark, sources):
    rnd = random.Random(7)
    table = [(i, f"Text {i} é" if i % 5 else None, rnd.choice(sources), i % 3 or None, f"Text {i} é") for i in range(400)]
    table += [(None, "x", sources[0], 1, "x"), (7, *table[7][1:]), (7, "other", *table[7][2:])]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string, slot_0 int, received string")
    fields = ["doc_id", "text", "source", "slot_0"]
    groups = defaultdict(list)
    for row in table:
        groups[row[2]].append((row[0] is not None, row[0], leaf(*row[:4]), row[1] == row[4]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([row[2] for row in sorted(groups[s])]) for s in names}
    root, above = tree([subtrees[s][0] for s in names])
    expected = Counter()
    for name, up in zip(names, above):
        for (_, i, own, same), path in zip(sorted(groups[name]), subtrees[name][1]):
            proof = digest(*[x for pair in path + up for x in pair])
            expected[i, own, subtrees[name][0], root, proof, same] += 1
    found = manifest.audit(docs.repartition(4), "received", fields=fields).collect()
    assert Counter((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found) == expected
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA + ", n_chars long")
    assert lines.remove_lines(empty).count() == manifest.manifest(empty).count() == 0
    assert spelling.spelling_forms(spelling.letter_runs(empty)).count() == 0
