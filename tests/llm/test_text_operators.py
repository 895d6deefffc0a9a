"""Training-data operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from athlete_load.llm import (
    anchors, language, mixing, passages, personal, phrases, pieces, quality, simhash, tokens, vectors)
from athlete_load.llm.components import connected_components

SCHEMA = ("doc_id long, text string, lang string, source string, "
          "block int, id string, body string, kind string, score string, copies int, place string")


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(n=60, seed=3):
    """Documents of shared and own passages, with odd ones: nulls, empties, repeats, long and periodic texts."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(1, 7))) for _ in range(80)]
    shared = [[rnd.choice(words) for _ in range(rnd.randrange(20, 90))] for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rnd.randrange(4)):
            part = rnd.choice(shared)[rnd.randrange(10):] if rnd.random() < 0.7 else rnd.choices(words, k=30)
            parts += part
        texts.append(rnd.choice([" ", "\n", " \t"]).join(parts))
    texts += [None, "", " \n ", "x", "ab " * 400, "q" * 900, "\0 1 ▁ \U0001f600", texts[0], texts[0]]
    # Units as long as the span in which a window looks for its anchor: 69 bytes, and 28 words.
    texts += ["".join(rnd.choices("fghijklm", k=69)) * 5, " ".join([f"w{rnd.random()}" for _ in range(28)] * 3)]
    return [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, 1, "a", "b", "c", "d", 2, "e")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


OPERATORS = {
    "passages": passages.remove_passages,
    "phrases": phrases.remove_phrases,
    "quality": quality.quality_flags,
    "near_copies": simhash.simhash_groups,
    "language": lambda d: language.identify(d, language.fit_languages(d)),
    "personal": personal.personal_data,
    "redact": personal.redact,
    "pieces": lambda d: pieces.encode_pieces(d, file("piece_bpe_32k.model")),
    "mixing": mixing.mix_sources,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", [n for n in OPERATORS if n != "mixing"])
def test_null_ids_and_repeated_rows_keep_their_rows(spark, name):
    some = [(None, "a b c", *[None] * 9), (1, None, *[None] * 9), (1, "x " * 90, *[None] * 9), (1, "x " * 90, *[None] * 9)]
    found = OPERATORS[name](spark.createDataFrame(some, SCHEMA)).collect()
    assert Counter(r["doc_id"] for r in found) == {None: 1, 1: 3}


@pytest.mark.parametrize("common", [20_000, 3])
def test_passages(docs, common, monkeypatch):
    monkeypatch.setattr(anchors, "COMMON_RUNS", common)
    seen, expected = set(), {}
    for i, text, *_ in rows():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    found = passages.remove_passages(docs).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 1000


@pytest.mark.parametrize("common", [20_000, 3])
def test_phrases(docs, common, monkeypatch):
    monkeypatch.setattr(anchors, "COMMON_RUNS", common)
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows()}
    counts = Counter(tuple(w[p:p + 35]) for w in split.values() for p in range(len(w) - 34))
    expected = {}
    for i, w in split.items():
        gone = {q for p in range(len(w) - 34) if counts[tuple(w[p:p + 35])] > 1 for q in range(p, p + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for q, x in enumerate(w) if q not in gone))
    assert {r[0]: tuple(r[1:]) for r in phrases.remove_phrases(docs).collect()} == expected


@pytest.mark.parametrize("n_hashes", [1, 5, 1 << 60])
def test_edges_are_equal_by_their_words(n_hashes):
    """However many edges share a hash, the classes are those of the words."""
    rng = np.random.default_rng(5)
    names = np.tile(rng.integers(0, 2, 150), 2)
    places = rng.permutation(len(names) - 5)
    windows = [tuple(names[p:p + 6].tolist()) for p in places]
    found = phrases.equal_edges(np.array([hash(w) % n_hashes for w in windows]), places, names, 6)
    assert len(set(zip(found.tolist(), windows))) == len(set(found.tolist())) == len(set(windows)) > 20


def test_common_phrases_stay_whole(spark, monkeypatch):
    """A passage that many documents share takes a row for each of its runs, common or not."""
    shared = " ".join(f"w{i}" for i in range(300))
    blocks, n = anchors.text_blocks(spark.createDataFrame([(i, shared) for i in range(200)], "doc_id long, text string"),
                                    "doc_id", "text")
    whole = phrases.repeated_stretches(blocks, n, 35).count()
    monkeypatch.setattr(anchors, "COMMON_RUNS", 3)
    assert phrases.repeated_stretches(blocks, n, 35).count() < whole + 300


@pytest.mark.parametrize("window_hash", ["xxhash64(words[i], words[i + 1], words[i + 2])", "cast(length(words[i]) AS long)"])
def test_quality(docs, window_hash, monkeypatch):
    # The second hash is the same for many different windows.
    monkeypatch.setattr(quality, "_WINDOWS", quality._WINDOWS.replace(
        "xxhash64(words[i], words[i + 1], words[i + 2])", window_hash))
    for r in quality.quality_flags(docs).collect():
        text = rows()[r["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {k for k, n in Counter(windows).items() if n > 1}
        covered = {i + j for i, w in enumerate(windows) if w in twice for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["kept"] == (not r["base_failed"] and not r["broken_rules"])


def test_quality_rules(spark):
    """Texts made up of running words: each of the changes breaks the rules named."""
    rnd = random.Random(4)

    def text(letters, every="", n=200):
        words = ["".join(rnd.choices(letters, k=rnd.randrange(3, 9))) for _ in range(n)]
        return " ".join(w if i % 9 else every or w for i, w in enumerate(words))

    latin, russian = "abdeghiklmnoprstuvw", "абвгдежзиклмнопрсту"
    made = [(text(latin, "the"), []), (text(latin), ["stop_words"]), (text(russian), []), (text("0123456789"), ["stop_words"]),
            (text(russian, "Word"), []), (text(latin, "the") + " #" * 40, ["symbols"]),
            (text(latin, "und") + "!" * 90, ["exclamations"]), (text(["abcdefg"], "the"), ["word_length"]),
            ("\n".join(["- the"] * 30 + [text(latin, "the")]), ["repeated_lines"])]
    found = quality.quality_flags(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id int, text string"))
    assert {r["doc_id"]: r["broken_rules"] for r in found.collect()} == {i: broken for i, (_, broken) in enumerate(made)}


def test_near_copies(docs):
    from xxhash import xxh64_intdigest

    marks = {}
    for i, text, *_ in rows():
        words = (text or "").lower().encode().split()
        grams = [b" ".join(words[p:p + 3]) for p in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(g, 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    found = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.simhash_groups(docs).collect()}
    assert found == {i: (marks[i], group[i]) for i in marks}


def test_bk_forest_finds_all_close_values():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ np.uint64(1 << b | 1 << c) for b in range(8) for c in range(3)]))
    shard = np.arange(len(values)) % 3
    found = {(q, v) for a, b in simhash.BKForest(values, shard).near(values, shard, 3) for q, v in zip(a, b)}
    close = np.bitwise_count(values[:, None] ^ values) <= 3
    assert found == set(zip(*np.nonzero(close & (shard[:, None] == shard))))


def test_words_encode_like_whole_texts():
    encoder = tokens.WordEncoder(file("word_bpe_49k.json"))
    special = next(iter(encoder.tokenizer.get_added_tokens_decoder().values())).content
    texts = ["It's, IT'S; don't! (x) 3.5% co-op a_b", "a\u0301, H\u0331x e\u0301. \u201cq\u201d, \u0130x", "a'' ''s x''s 'S",
             f"one{special}two, three", f"ONE{special.upper()}, two", "", " \n\t ", "\u212a, K."]
    for text, found in zip(texts, encoder.encode([text.encode() for text in texts])):
        assert np.frombuffer(found, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_round_trip(docs, tmp_path):
    from tokenizers import Tokenizer

    tokens.write_tokens(docs, file("word_bpe_49k.json"), str(tmp_path / "tokens"))
    found = {r["doc_id"]: r for r in tokens.read_tokens(docs.sparkSession, str(tmp_path / "tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(file("word_bpe_49k.json")), 0
    for i, text, *_ in rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[i]["ids"], found[i]["start"], found[i]["ids_crc32"]) == (ids, start, crc)
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, *(2**i for i in range(40))])
    lengths = tokens.code_lengths(counts)
    assert lengths[0] == 0 and lengths.max() == tokens.MAX_BITS
    assert sum(2.0 ** -int(n) for n in lengths[1:]) == 1


def test_pieces_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    for r in pieces.encode_pieces(docs, file("piece_bpe_32k.model")).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "")
        assert r["decoded"] == (r["text"] or "").replace(pieces.SPACE, " ")


def test_long_words_and_texts_equal_the_library(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    # Small limits, so that windows and parts have many borders.
    for name, size in {"INDEX_BYTES": 200, "PART_BYTES": 300, "LONG_WORD": 40}.items():
        monkeypatch.setattr(pieces, name, size)
    rnd, model = random.Random(4), pieces.PieceModel(file("piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    letters = "etaoinshrdlu-ETé\u8a9e\U0001f600"
    for text in ["a" * 2000, "".join(rnd.choices(letters, k=3000)), "".join(rnd.choices(letters + "    \n", k=5000)),
                 " ".join("x" * rnd.randrange(90) + "ing" for _ in range(60))]:
        parts = pieces._parts(b" " + text.encode())
        assert np.concatenate([model.encode([part])[0] for part in parts]).tolist() == library.encode(text)


def test_mixing_meets_weights(spark):
    many = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 4 = 0, 'a', 'b') AS source")
    found = Counter(r["source"] for r in mixing.mix_sources(many, {"a": 1.0, "b": 1.0}).collect())
    assert abs(found["a"] - 2000) < 200 and abs(found["b"] - 2000) < 200
    again = mixing.mix_sources(many.repartition(5), {"a": 1.0, "b": 1.0})
    assert Counter(r["source"] for r in again.collect()) == found


def test_copies_equal_plain_inversion(spark):
    """Rates from under one to thousands; the uniform numbers are the operator's, the inversion is plain."""
    sizes = {"a": 300, "b": 60, None: 40, "tiny": 2}
    many = spark.createDataFrame([(i, "x" * 10, s) for s in sizes for i in range(sizes[s])], "doc_id long, text string, source string")
    weights = {"a": 1.0, "b": 5.0, None: 2.0, "tiny": 90.0}
    total, all_weight = sum(sizes.values()), sum(weights.values())
    found = Counter((r["source"], r["doc_id"]) for r in mixing.mix_sources(many, weights, scale=10.0).collect())
    hashed = {r[0]: r[1] for r in many.selectExpr("doc_id", "xxhash64(doc_id, 7)").distinct().collect()}
    for source, n in sizes.items():
        rate = 10 * weights[source] / all_weight * total / n
        for i in range(n):
            uniform, copies = ((hashed[i] % 2**64) >> 11) / 2**53, 0
            log_p = -rate
            below = math.exp(log_p)
            while below <= uniform:
                copies += 1
                log_p += math.log(rate / copies)
                below += math.exp(log_p)
            assert found[source, i] == copies, (source, i)


def test_large_rates_take_linear_time(spark):
    rates = spark.createDataFrame([("a", 200_000.0)], "of_source string, rate double")
    found = mixing.cumulative_counts(rates).first()["cumulative"]
    assert len(found) > 200_000 and abs(found[-1] - 1) < 1e-6 and abs(found[200_000] - 0.5) < 0.01


@pytest.mark.parametrize("number", ["double", "float"])
def test_vectors(spark, number):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = np.concatenate([base, base + 0.1 * rng.normal(size=base.shape), base[:10]])
    near = near.astype("f4" if number == "float" else "f8").astype("f8")
    table = [(i, v.tolist()) for i, v in enumerate(near)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [])]
    found = {r["vec_id"]: r for r in vectors.vector_groups(spark.createDataFrame(table, f"vec_id long, embedding array<{number}>")).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    assert [found[i]["n_links"] for i in range(len(near))] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i]["component_id"] == found[i + 40]["component_id"] for i in range(40) if close[i, i + 40])
    assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i in range(900, 904))


@pytest.mark.parametrize("n", [100_000, 3_000_000])
def test_close_vectors_share_a_filter_in_large_tables(n):
    rng = np.random.default_rng(5)
    one, side = rng.normal(size=(2, 300, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    two = 0.9 * one + np.sqrt(1 - 0.9**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    filters = vectors.CapFilters(64, *vectors.filter_plan(n, 0.9, 64))
    shared = [len(np.intersect1d(a, b)) for a, b in zip(filters.passed(one), filters.passed(two))]
    assert min(shared) > 0 and abs(np.mean(shared) - vectors.SHARED_FILTERS) < 4


def test_personal_data_by_format_and_context(spark):
    # Numbers and addresses are made up for the test.
    known = [(i, f"please call me at +1 555 010 {1000 + i}") for i in range(20)]
    more = [(100, "so call me at 0207555001 now"), (101, "a score of 12345678"), (102, "x@y.org_z@q.io 1.2.3.400 or 4111 1111 1111 1111")]
    found = {r["doc_id"]: r for r in personal.personal_data(spark.createDataFrame(known + more, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[100]["spans"]] == [(3, 14, 24)] and not found[100]["base"]
    assert not found[101]["spans"]
    assert [tuple(s) for s in found[102]["base"]] == [(0, 0, 7), (0, 7, 14), (2, 28, 47)]


def test_formats_equal_plain_patterns(spark):
    """Random texts of the characters that matter, and one with very many matches; all made up for the test."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    rnd = random.Random(9)
    texts = ["".join(rnd.choices(["1", "25", "300", ".", " ", "-", "+4", "@", "a", "é", "x@y.zz", "4111111111111111"],
                                 k=rnd.randrange(60))) for _ in range(2_000)]
    texts.append("né " + " ".join(f"mail{i}@host.example, 10.0.0.{i % 300}" for i in range(20_000)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in personal.personal_data(table).collect()}
    for i, text in enumerate(texts):
        assert found[i] == [(k, m.start(), m.end()) for k, (kind, pattern) in enumerate(plain.items())
                            for m in re.finditer(pattern, text) if sound(kind, m[0])], text[:200]
    cleaned = {r["doc_id"]: r["text"] for r in personal.redact(table).collect()}
    assert cleaned[2_000].startswith("né <EMAIL>, <IP> <EMAIL>, <IP>") and "mail" not in cleaned[2_000]
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal.personal_data(table).collect()}
    for i, text in enumerate(texts):
        out, at = "", 0
        for start, end, kind in sorted((s, e, k) for k, s, e in spans[i]):
            if start >= at:
                out += text[max(at, 0):start] + f"<{personal.KINDS[kind].upper()}>"
            at = max(at, end)
        assert cleaned[i] == out + text[at:]


def found_spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in personal.personal_data(rows).collect()}


def test_known_identifiers_are_found_wherever_they_stand(spark):
    # Numbers are made up for the test.
    texts = ["0207555001", "0207555001, 0207555002", "so call me at 0207555001 now", "so call me at 0207555002."]
    found = found_spans(spark, texts + [f"please call me at +1 555 010 {1000 + i}" for i in range(20)])
    assert [found[i] for i in range(4)] == [[(3, 0, 10)], [(3, 0, 10), (3, 12, 22)], [(3, 14, 24)], [(3, 14, 24)]]


def test_identifiers_in_groups_and_with_few_digits(spark):
    # Numbers are made up for the test.
    texts = ["so call me at 020 7946 0958, now", "(020) 7946 0958", "so call me at 4521.", "  so call\nme at FLOWERS now",
             "from 1990 to 2000 3 times", "flowers at noon"]
    found = found_spans(spark, texts + [f"please call me at +1 555 010 {1000 + i}" for i in range(20)])
    assert [found[i] for i in range(6)] == [[(3, 14, 27)], [], [(3, 14, 18)], [(3, 16, 23)], [], []]


def test_contexts_and_identifiers_reveal_each_other_to_the_end(spark):
    # Numbers are made up for the test. Each five identifiers reveal the next five, through five contexts.
    steps = [[f"+1 555 010 100{j}" if not step else f"70{step}000{j}" for j in range(5)] for step in range(7)]
    texts = [f"number step{step} way{j} {known}" for step in range(6) for j in range(5)
             for known in [*steps[step], steps[step + 1][j]]]
    found = found_spans(spark, texts)
    assert all(found[i] == [(3, 18, len(text))] for i, text in enumerate(texts))


def test_languages_on_held_out_documents(spark, tables_root):
    docs = spark.read.parquet(os.path.join(tables_root, "sf0.01", "documents.parquet"))
    model = language.fit_languages(docs.where(~language.held_out()))
    found = language.identify(docs.where(language.held_out()), model).collect()
    right = sum(r["lang"] == r["lang_pred"] for r in found)
    assert len(found) > 100 and right / len(found) > 0.97


def test_gradients_equal_differences():
    """Backpropagation through one direction of the network against central differences."""
    rng, h = np.random.default_rng(6), language.HIDDEN
    codes = rng.integers(0, 5, (7, 3)).astype(np.uint8)
    table, inner = (rng.normal(0, 0.5, s).astype(np.float32) for s in ((3 * h, 256), (3 * h, h)))
    pull = rng.normal(size=(7, h, 3)).astype(np.float32)  # the loss is the states' product with it
    kept = []
    language._steps(codes, table, inner, kept)
    for weights, grads in zip((table, inner), language._back(pull, kept, inner)):
        for row, column in zip(rng.integers(0, 3 * h, 40), rng.integers(0, 5, 40)):
            losses = []
            for step in (0.01, -0.01):
                weights[row, column] += step
                losses.append(float((language._steps(codes, table, inner).astype(float) * pull).sum()))
                weights[row, column] -= step
            assert abs((losses[0] - losses[1]) / 0.02 - grads[row, column]) < 2e-3 * (1 + abs(grads[row, column]))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}
