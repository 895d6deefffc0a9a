"""Personal data: fixed formats, and more of it found through its contexts.

Emails, IP addresses, payment cards and phone numbers are matched by format. These
seeds then teach patterns: the two words before an identifier. A pattern is trusted
for a kind when most of the different identifiers that follow it are of that kind;
what else follows a trusted pattern is of that kind too, and counts in the next
round. Words with few or no digits are taken last, and only where they follow a
pattern that stays trusted when they count as well. All of it runs on built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.storage import discard, stored
from athlete_load.operators.joins import join_side_table

KINDS = ("email", "ip", "card", "phone")

# Formats by kind. Possessive parts and the looks behind only save time: a run of
# characters that fails once isn't tried again from its middle.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this character has no match.
_NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = f"""
aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> total +
  element_at(IF(i % 2 = 1, array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)),
             cast(substring({_DIGITS}, length({_DIGITS}) - i + 1, 1) AS int) + 1)) % 10 = 0
"""
_VALID = {
    "email": "true",
    "ip": "forall(split(found, '[.]'), part -> part rlike '^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$')",
    "card": f"length({_DIGITS}) BETWEEN 16 AND 19 AND {_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}

# Words with five digits or more that aren't part of a match may be identifiers.
_CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9](?:[^\s0-9]*+[0-9]){4,}+\S*+"
# So may groups of digits with single spaces between them that have as many in all.
_GROUPED = (r"(?<!\S)[(]?[0-9][().0-9-]*+"
            r"(?:(?<=[0-9)])\x20[(]?[0-9][().0-9-]*+(?![^\s\p{Punct}]))++")

MIN_SUPPORT = 5         # different known identifiers that a trusted pattern has at least
MIN_CONFIDENCE = 0.8    # their share of all different identifiers in the pattern
_CONTEXT_CHARS = 60
_CONTEXT_FINDS = 12     # matches before another that fill those characters; each has five or more
_CUT_CHARS = 4_096
_AROUND = """'.,;:!?"'"""


def _sql_text(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running(values: str, combine: str) -> str:
    """SQL for the sums (or maxima) of an array of numbers from its start to each place.

    Each step adds what stands 1, 2, 4, 8 ... places before, so long arrays take few.
    """
    return f"""
    aggregate(sequence(0, 30), {values}, (x, k) -> IF(shiftleft(1, k) < size(x), zip_with(
      x, concat(array_repeat(0, shiftleft(1, k)), slice(x, 1, size(x) - shiftleft(1, k))), (a, b) -> {combine}), x))"""


def _matches(pattern: str) -> str:
    """SQL for all matches in ``body`` as structs of start, end, found and the text before."""
    pattern = _sql_text(pattern)
    # ``t`` has what was found and the texts between, ``u`` also where each match ends and what precedes the next.
    return f"""
    transform(array(struct(regexp_extract_all(body, {pattern}, 0) AS found, split(body, {pattern}, -1) AS parts)), t ->
      transform(array(struct(
        {_running("transform(t.found, (f, i) -> length(t.parts[i]) + length(f))", "a + b")} AS ends,
        transform(t.found, (f, i) -> right(t.parts[i], {_CONTEXT_CHARS}) || f) AS before)), u ->
        transform(t.found, (f, i) -> struct(
          u.ends[i] - length(f) AS start, u.ends[i] AS end, f AS found,
          right(array_join(slice(u.before, greatest(i - {_CONTEXT_FINDS}, 0) + 1, least(i, {_CONTEXT_FINDS})), '')
                || right(t.parts[i], {_CONTEXT_CHARS}), {_CONTEXT_CHARS}) AS context)))[0])[0]
    """


def with_formats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc``, with the valid matches of each kind and the candidates.

    Per kind, matches are taken from the left and don't overlap; those that fail the
    kind's check are dropped. Positions count characters, the end exclusive.
    """
    found = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    empty = "cast(array() AS array<struct<start: int, end: int, found: string, context: string>>)"
    for kind in KINDS:
        need = f"contains(body, '{_NEEDS[kind]}')" if _NEEDS[kind] else "body rlike '[0-9]{2}|[0-9][ -][0-9]'"
        check = _VALID[kind].replace("found", "m.found")
        found = found.withColumn(kind, F.expr(
            f"CASE WHEN {need} THEN filter({_matches(FORMATS[kind])}, m -> {check}) ELSE {empty} END"))
    many = f"length({_DIGITS}) >= 5".replace("found", "m.found")
    return found.withColumn("candidates", F.expr(
        f"CASE WHEN body rlike '[0-9]' THEN {_matches(_CANDIDATE)} ELSE {empty} END")).withColumn("grouped", F.expr(
            f"CASE WHEN body rlike '[0-9)] [(]?[0-9]' THEN filter({_matches(_GROUPED)}, m -> {many}) ELSE {empty} END"))


def _spans() -> Column:
    """The matches of all kinds as one array of (kind, start, end)."""
    return F.concat(*[F.expr(f"transform({kind}, m -> struct({i} AS kind, m.start AS start, m.end AS end))")
                      for i, kind in enumerate(KINDS)])


def _marked(spans: str, taken: str) -> str:
    """SQL for an array of spans as ``(m, apart)``: each span, and whether it overlaps none of ``taken``.

    All are sorted by start. A span is apart if nothing taken before it reaches into it,
    and the next one taken starts after it.
    """
    big = 2**31 - 1
    reach = _running("transform(s, x -> IF(x.m IS NULL, x.end, 0))", "greatest(a, b)")
    following = _running(f"transform(reverse(s), x -> IF(x.m IS NULL, {big} - x.start, 0))", "greatest(a, b)")
    return f"""
    transform(array(array_sort(concat(
        transform({taken}, x -> struct(x.start AS start, x.end AS end, IF(true, NULL, element_at({spans}, 1)) AS m)),
        transform({spans}, x -> struct(x.start AS start, x.end AS end, x AS m))))), s ->
      transform(array(struct({reach} AS reach, reverse({following}) AS following)), t ->
        transform(filter(transform(s, (x, i) -> struct(
            x.m AS m, t.reach[i] <= x.start AND {big} - t.following[i] >= x.end AS apart)), x -> x.m IS NOT NULL), x -> x))[0])[0]
    """


def _trusted(graph: DataFrame) -> DataFrame:
    """Patterns with their kind, and how many identifiers follow them: known ones and all.

    A word that is part of grouped digits isn't counted beside them.
    """
    whole = graph.where("NOT part")
    in_pattern = whole.groupBy("pattern").agg(F.count("*").alias("n"))
    return whole.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count("*").alias("n_known")).join(
        in_pattern, "pattern").where(
        (F.col("n_known") >= MIN_SUPPORT) & (F.col("n_known") >= MIN_CONFIDENCE * F.col("n"))).select(
        "pattern", F.col("kind").alias("trusted"), "n_known", "n")


def _other_words(texts: DataFrame, found: DataFrame, trusted: DataFrame) -> DataFrame:
    """Words after trusted patterns that are neither matches nor candidates: ``(row_key, kind, start, end)``."""
    pairs = texts.select("row_key", F.split(F.lower("body"), r"\s+").alias("words")).select("row_key", F.posexplode(
        F.expr("transform(words, (w, i) -> concat(w, ' ', get(words, i + 1), ' '))")).alias("at", "pattern"))
    places, _ = stored(join_side_table(pairs, trusted, ["pattern"], "inner").groupBy("row_key").agg(
        F.collect_set(F.struct("at", "pattern", "trusted", "n_known", "n")).alias("places")))
    spans = F.concat(_spans(), *[F.expr(f"transform({c}, m -> struct(-1 AS kind, m.start AS start, m.end AS end))")
                                 for c in ("candidates", "grouped")])
    taken, _ = stored(join_side_table(found.select("row_key", spans.alias("taken")), places, ["row_key"], "inner"))
    # Each part is a word and the white space after it; ``ends`` is where each part ends.
    parts = join_side_table(texts, taken, ["row_key"], "inner").withColumn("parts", F.split("body", r"(?<=\s)(?=\S)"))
    parts = parts.withColumn("ends", F.expr(_running("transform(parts, x -> length(x))", "a + b")))
    words = parts.withColumn("words", F.expr(f"""filter(transform(transform(places, p -> struct(
        p, regexp_replace(get(parts, p.at + 2), '\\\\s+$', '') AS word, get(ends, p.at + 1) AS first)), w -> struct(
        w.first + length(w.word) - length(trim(LEADING {_AROUND} FROM w.word)) AS start,
        w.first + length(w.word) - length(trim(LEADING {_AROUND} FROM w.word)) + length(trim(BOTH {_AROUND} FROM w.word)) AS end,
        trim(BOTH {_AROUND} FROM w.word) AS word, w.p AS p)), w -> w.word <> '')"""))
    others, _ = stored(words.select("row_key", F.explode(F.expr(_marked("words", "taken"))).alias("x")).where("x.apart").select(
        "row_key", "x.m.p.pattern", "x.m.p.trusted", "x.m.p.n_known", "x.m.p.n", "x.m.word", "x.m.start", "x.m.end"))
    sure = others.groupBy("pattern", "n_known", "n").agg(F.countDistinct("word").alias("n_words")).where(
        F.col("n_known") >= MIN_CONFIDENCE * (F.col("n") + F.col("n_words"))).select("pattern")
    return others.join(sure, "pattern").select("row_key", F.col("trusted").alias("kind"), "start", "end")


def discovered(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Identifiers that trusted contexts reveal: ``(row_key, kind, start, end)``.

    ``found`` has ``row_key`` and the columns of ``with_formats``, ``texts`` the ``body``
    of each ``row_key``. Patterns are scored by different identifiers, so copies of a
    text add nothing.
    """
    pattern = F.lower(F.regexp_extract("m.context", r"(\S+\s+\S+\s+)$", 1))
    # Punctuation around an identifier isn't part of it.
    bare, start = F.expr(f"trim(BOTH {_AROUND} FROM m.found)"), F.expr(
        f"m.end - length(trim(LEADING {_AROUND} FROM m.found))")
    place = [start.alias("start"), (start + F.length(bare)).alias("end"), bare.alias("found"),
             F.regexp_replace(pattern, r"\s+", " ").alias("pattern")]
    seeds = [found.select("row_key", F.explode(k).alias("m")).select(
        "row_key", F.lit(i).alias("kind"), F.lit(False).alias("part"), *place) for i, k in enumerate(KINDS)]
    known = seeds[0].unionAll(seeds[1]).unionAll(seeds[2]).unionAll(seeds[3])
    apart = "transform(filter({}, x -> x.apart), x -> x.m)"
    open_ = found.withColumn("taken", _spans()).withColumn("grouped", F.expr(apart.format(_marked("grouped", "taken")))).withColumn(
        "candidates", F.expr(apart.format(_marked("candidates", "taken"))))
    words = open_.select("row_key", F.explode(F.expr(_marked("candidates", "grouped"))).alias("x")).select(
        "row_key", "x.m", (~F.col("x.apart")).alias("part")).select("row_key", F.lit(None).cast("int").alias("kind"), "part", *place)
    groups = open_.select("row_key", F.explode("grouped").alias("m")).select(
        "row_key", F.lit(None).cast("int").alias("kind"), F.lit(False).alias("part"), *place)
    # Places without two words before them teach nothing, but may hold a known identifier.
    rest, _ = stored(words.unionAll(groups))
    graph, path = stored(known.where("pattern <> ''").select("pattern", "found", "kind", "part").unionAll(
        rest.where("pattern <> ''").select("pattern", "found", "kind", "part")).groupBy("pattern", "found").agg(
            F.max("kind").alias("kind"), F.min("part").alias("part")))
    n_named, before = graph.where("kind IS NOT NULL").count(), -1
    while n_named > before:  # kinds are only ever added, so this ends
        # An identifier found in a trusted pattern is known wherever it stands.
        learned = graph.where("kind IS NULL").join(_trusted(graph), "pattern").groupBy("found").agg(
            F.min("trusted").alias("learned"))
        new, new_path = stored(graph.join(learned, "found", "left").select(
            "pattern", "found", F.coalesce("kind", "learned").alias("kind"), "part"))
        discard(found.sparkSession, path)
        graph, path = new, new_path
        n_named, before = graph.where("kind IS NOT NULL").count(), n_named
    names = graph.where("kind IS NOT NULL").groupBy("found").agg(F.min("kind").alias("kind"))
    revealed = rest.drop("kind").join(names, "found").select("row_key", "kind", "start", "end")
    trusted, _ = stored(_trusted(graph))
    if not trusted.isEmpty():
        revealed = revealed.unionAll(_other_words(texts, found, trusted))
    return revealed.distinct()


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns ``doc_id``, ``base`` (matches by format) and ``spans`` (those and the
    discovered ones), both arrays of (kind, start, end) in order, where kind is a
    place in ``KINDS``. Null and empty texts have none. Repeated rows each give a row.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found, _ = stored(with_formats(keyed).select(
        F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.doc_id", "body").alias("row_key"), *KINDS, "candidates", "grouped"))
    texts = keyed.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key"), F.coalesce(
        "text", F.lit("")).alias("body"))
    more = discovered(found, texts).groupBy("row_key").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    joined = join_side_table(found, more, ["row_key"])
    return joined.select(F.col("doc_id").alias(doc_id), "row_key", F.array_sort(_spans()).alias("base"), F.array_sort(
        F.when(F.col("more").isNull(), _spans()).otherwise(F.concat(_spans(), "more"))).alias("spans"))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the first one's kind. Other
    columns, and texts without personal data, stay as they are.
    """
    columns = docs.columns
    spans = personal_data(docs, doc_id, text).where(F.size("spans") > 0).groupBy("row_key").agg(
        F.first("spans").alias("spans"))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(
        doc_id, F.coalesce(F.col(text), F.lit(""))).alias("row_key"))
    joined = join_side_table(keyed, spans, ["row_key"]).withColumn("body", F.col("doc").getField(text))
    replaced = F.expr(_replaced())
    return joined.select(*[
        F.when(F.col("spans").isNull(), F.col("doc").getField(c)).otherwise(replaced).alias(c) if c == text
        else F.col("doc").getField(c).alias(c) for c in columns])


def _replaced() -> str:
    """SQL for ``body`` with ``spans`` replaced by their tags."""
    tags = ", ".join(f"'<{k.upper()}>'" for k in KINDS)
    # ``s`` are the spans in order, ``r`` how far they and all before them reach; ``g`` is
    # one row for overlapping spans. A long text is cut from short parts of it, ``c``.
    cut = f"""substring(array_join(slice(c, low div {_CUT_CHARS} + 1, high div {_CUT_CHARS} - low div {_CUT_CHARS} + 1), ''),
                low % {_CUT_CHARS} + 1, high - low)"""
    between = cut.replace("low", "(IF(i = 0, 0, g[i - 1].end))").replace("high", "m.start")
    rest = cut.replace("low", "g[size(g) - 1].end").replace("high", "length(body)")
    return f"""
    transform(array(array_sort(transform(spans, x -> struct(x.start AS start, x.end AS end, x.kind AS kind)))), s ->
      transform(array({_running("transform(s, x -> x.end)", "greatest(a, b)")}), r ->
        transform(array(filter(transform(s, (x, i) -> struct(
            x.start AS start, x.kind AS kind, i AS i, i = 0 OR x.start >= r[i - 1] AS new)), x -> x.new)), n ->
          transform(array(transform(n, (x, i) -> struct(
              x.start AS start, r[IF(i + 1 < size(n), n[i + 1].i, size(s)) - 1] AS end, x.kind AS kind))), g ->
            transform(array(transform(sequence(0, length(body) div {_CUT_CHARS}), i ->
                substring(body, i * {_CUT_CHARS} + 1, {_CUT_CHARS}))), c ->
              array_join(transform(g, (m, i) -> {between} || element_at(array({tags}), m.kind + 1)), '')
                || {rest})[0])[0])[0])[0])[0]"""
