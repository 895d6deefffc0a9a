"""Group spelling variants of words: slips of one letter, under the form they stand for.

The nodes of two tries are numbered, one of the words and one of the words read
backwards. A word without one letter is then a pair of numbers: the node before the
letter and the node after it. Words that share such a pair differ in that letter only.
A word that has the pair without leaving a letter out lacks the letter. So exact
neighbours come from one grouping by two integers, in groups no larger than the
alphabet, and however long a word is, each of its letters costs two rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.llm.arrays import whole_groups
from athlete_load.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
STEM = 7          # nodes up to this depth are numbered by their letters, deeper ones by tasks
_BITS = 7         # enough for each letter in lower case


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``word``: a row for each run of ``least`` letters or more, with A-Z in lower case.

    Null and empty texts have no rows. Other columns stay.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    rows = docs.select(*[c for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))
    # ``lower`` is much faster, and the same where all letters are ASCII.
    return rows.withColumn("word", F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase)))


class Trie:
    """Numbers the nodes of a trie while its words pass in order.

    All words that start with the same ``STEM`` letters pass here, so that nobody else
    numbers their deeper nodes.
    """

    def __init__(self) -> None:
        self.word, self.nodes = "", [0]
        self.next = 1 << 62 | task_numbers()

    def way(self, word: str) -> list[int]:
        """The numbers from the root to the end of ``word``."""
        nodes = self.nodes[:len(commonprefix((self.word, word))) + 1]
        for letter in word[len(nodes) - 1:]:
            if len(nodes) <= STEM:
                code = ord(letter)
                nodes.append(nodes[-1] << _BITS | (code - 0x60 if code < 0x80 else code - 0xA0))
            else:
                nodes.append(self.next)
                self.next += 1
        self.word, self.nodes = word, nodes
        return nodes


def task_numbers() -> int:
    """The first of the numbers that only this task gives."""
    from pyspark import TaskContext

    return TaskContext.get().partitionId() << 40


def _number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``id``, in the order of the words, and ``ahead``, the nodes from the root to the word's end."""
    trie, first = Trie(), task_numbers()
    for batch in batches:
        ways = [trie.way(word) for word in batch["word"].to_pylist()]
        ids = first + np.arange(batch.num_rows)
        first += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), batch["word"], batch["n"], pa.array(ways, pa.list_(pa.int64()))], ["id", "word", "n", "ahead"])


WHOLE, DOUBLE, LESS = range(3)  # nothing left out; a letter like the one before it; another letter


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes around every place in each word, and around every letter."""
    trie = Trie()
    for batch in batches:
        rows: list[list[int]] = [[], [], [], [], []]
        for name, word, n, ahead in zip(*(batch[c].to_pylist() for c in ("id", "word", "n", "ahead"))):
            behind = trie.way(word[::-1])[::-1]
            out = [DOUBLE if a == b else LESS for a, b in zip(word, " " + word)]
            size = len(ahead) + len(out)
            for column, values in zip(rows, (ahead + ahead[:-1], behind + behind[1:], [name] * size, [n] * size,
                                             [WHOLE] * len(ahead) + out)):
                column += values
            if len(rows[0]) > 200_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), _PAIR)
                rows = [[], [], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], _PAIR)


_PAIR = ["prefix", "suffix", "id", "n", "out"]


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words that share a pair of nodes: how many are near, and the most frequent of those."""
    for table in whole_groups(batches, ["prefix", "suffix"]):
        prefix, suffix, ids, n, out = (table[c].to_numpy() for c in _PAIR)
        group = np.cumsum(np.r_[True, (prefix[1:] != prefix[:-1]) | (suffix[1:] != suffix[:-1])]) - 1
        some = np.flatnonzero(np.bincount(group)[group] > 1)
        some = some[np.lexsort((ids[some], -n[some], group[some]))]  # a group's best words first
        ids, n, out, group = ids[some], n[some], out[some], np.unique(group[some], return_inverse=True)[1]
        place, none = np.arange(len(ids)), len(ids)

        def best(kind: np.ndarray) -> np.ndarray:
            """Place of the first word of a kind in each row's group."""
            first = np.full(none + 1, none)
            first[group[kind][::-1]] = place[kind][::-1]
            return first[group]

        whole, less = out == WHOLE, out == LESS
        count = {name: np.bincount(group, kind, none + 1)[group].astype(np.int64)
                 for name, kind in {"whole": whole, "less": less, "short": ~whole}.items()}
        # A letter out of several equal ones in a row counts once: as the first of them.
        near = np.where(whole, count["less"], count["short"] - 1 + less * count["whole"])
        top = best(~whole)
        other = np.where(top == place, best(~whole & (top != place)), top)
        found = np.where(whole, best(less), np.minimum(other, np.where(less, best(whole), none)))
        row = np.flatnonzero(near > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[row], near[row], n[found[row]], ids[found[row]])], ["id", "near", "form_n", "form_id"])


def spelling_forms(runs: DataFrame, least_count: int = 2, ratio: int = 10, least: int = LEAST_LETTERS,
                   word: str = "word") -> DataFrame:
    """Group the words of ``runs``, one row for each time that a word stands in a text.

    Words are near if one letter more, less or different makes them equal. A word's
    ``form`` is the most frequent near word (the first in the alphabet of equals), if it
    is ``ratio`` times as frequent. Returns ``word``, ``form``, ``root``, the last form
    that following the forms leads to (the word itself, if it has none), ``n``, how often
    it stands, ``n_near`` and ``form_n``. Words of under ``least`` letters, those
    with other characters than ``LETTERS`` in lower case, and those seen less than
    ``least_count`` times take no part; nor do nulls.
    """
    known = F.col("word").rlike(f"^[a-zÀ-ÿ]{{{least},}}$")
    counted = runs.select(F.col(word).alias("word")).where(known).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)
    # Sorted by stem and word, ids are in the order of the words, and a stem is in one task.
    words, _ = stored(counted.repartitionByRange(F.substring("word", 1, STEM)).sortWithinPartitions("word").mapInArrow(
        _number, "id long, word string, n long, ahead array<long>"))
    back = F.reverse("word")
    pairs = words.repartition(F.substring(back, 1, STEM)).sortWithinPartitions(back).mapInArrow(
        _pairs, "prefix long, suffix long, id long, n long, out long")
    near, _ = stored(pairs.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix").mapInArrow(
        _neighbours, "id long, near long, form_n long, form_id long").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max(F.struct("form_n", (-F.col("form_id")).alias("minus"))).alias("best")))

    forms, _ = stored(words.join(near, "id").where(F.col("best.form_n") >= ratio * F.col("n")).select(
        "id", (-F.col("best.minus")).alias("form_id"), F.col("best.form_n").alias("form_n")))
    # Each round doubles the steps; a form is ``ratio`` times as frequent, so there are few.
    roots = forms.select("id", F.col("form_id").alias("root_id"))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        if roots.join(further, "root_id", "left_semi").isEmpty():
            break
        roots, _ = stored(roots.join(further, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id")))
    names = words.select("id", "word")
    named = forms.join(roots, "id").join(names.toDF("form_id", "form"), "form_id").join(names.toDF("root_id", "root"), "root_id")
    return words.join(near.select("id", "n_near"), "id", "left").join(
        named.select("id", "form", "root", "form_n"), "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
