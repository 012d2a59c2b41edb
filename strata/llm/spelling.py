"""Groups of spelling variants: frequent words that differ by one character, and their main form.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Cut in halves, such words agree on at least one half. So each word is sent to the tasks that
hold the words with its first half and those with its last half, and a task indexes its words
in an FM-index: the sorted suffixes of all its words, set apart by a delimiter. A search
matches a half exactly and then extends across the other half with one error, step by step
narrowing an interval of suffix ranks. The index of the reversed words extends to the right,
that of the words themselves to the left. The cost follows the words found, not all pairs.

A word's form is its most frequent near word, if that is common enough; its root is where
forms lead. Null and empty texts hold no words, repeated rows count as often as they stand,
ties go to the smaller word in code-point order, and an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import table_path

#: Latin words after A-Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT, FACTOR = 5, 3, 2
HELD_WORDS, INDEX_WORDS, QUERY_WORDS = 400_000, 50_000, 8_192


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, of the words that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(w for w in WORD.findall((text.as_py() or "").encode().lower().decode()) if len(w) >= min_length)
                if len(held) >= HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SuffixRanks:
    """FM-index of distinct sorted words, each between two delimiters."""

    def __init__(self, words: list[str]):
        joined = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        self.length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.end = np.cumsum(self.length + 1)  # place of the delimiter after each word
        self.text = np.zeros(len(joined) + len(words) + 1, dtype=np.int64)
        inside = np.ones(len(self.text), dtype=bool)
        inside[0] = inside[self.end] = False
        self.text[inside] = np.unique(joined, return_inverse=True)[1] + 1
        order = self._sorted_suffixes(inside)
        self.before = self.text[order - 1]
        self.size = len(order) + 1
        self.keys = np.sort(self.before * self.size + np.arange(len(order)))

    def _sorted_suffixes(self, inside: np.ndarray) -> np.ndarray:
        """Suffix order by doubling; delimiters rank by the word after them, which ends every comparison."""
        rank = np.where(inside, self.text + len(self.end), np.cumsum(~inside) - 1)
        step = 1
        while True:
            beyond = np.zeros(len(rank), dtype=np.int64)
            beyond[:-step] = rank[step:]
            key = np.where(rank <= len(self.end), rank, rank * (len(rank) + len(self.end) + 2) + beyond)
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = new
            if new[-1] == len(order) - 1:
                return order
            step *= 2

    def extend(self, char: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Edges of the intervals of suffixes that begin with ``char`` before those of the given intervals."""
        return np.searchsorted(self.keys, char * self.size + edge)

    def near(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked word and a word that has its last ``exact`` characters and one error before them.

        The error is a character replaced in the asked word or inserted into it.
        """
        low, high = np.zeros(len(asked), dtype=np.int64), np.full(len(asked), len(self.end) + 1)
        for k in range(int(exact.max(initial=0))):
            on = np.flatnonzero(exact > k)
            char = self.text[self.end[asked[on]] - 1 - k]
            low[on], high[on] = self.extend(char, low[on]), self.extend(char, high[on])
        who, left = np.arange(len(asked)), self.length[asked] - exact  # characters still to match
        wrong: list[tuple[np.ndarray, ...]] = []
        while len(who):
            span, which = np.unique(low * self.size + high, return_inverse=True)
            owner, char, new_low, new_high = self._every_char(span // self.size, span % self.size)
            first = np.searchsorted(owner, np.arange(len(span) + 1))
            times = np.diff(first)[which]
            state = np.repeat(np.arange(len(who)), times)
            branch = np.arange(len(state)) - np.repeat(np.cumsum(times) - times, times) + first[which][state]
            wrong.append((who[state], left[state], new_low[branch], new_high[branch]))
            due = self.text[self.end[asked[who]] - self.length[asked[who]] + left - 1]
            other = (left[state] > 0) & (char[branch] != due[state])
            wrong.append((who[state][other], left[state][other] - 1, new_low[branch][other], new_high[branch][other]))
            low, high = self.extend(due, low), self.extend(due, high)
            on = (left > 0) & (low < high)
            who, left, low, high = who[on], left[on] - 1, low[on], high[on]
        return self._finish(asked, *(np.concatenate(part) for part in zip(*wrong))) if wrong else (asked[:0], asked[:0])

    def _every_char(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval, the characters before its suffixes and the intervals that they lead to."""
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]
        alphabet = int(self.text.max()) + 1
        found = np.unique(owner * alphabet + self.before[place])
        owner, char = found // alphabet, found % alphabet
        owner, char = owner[char > 0], char[char > 0]
        return owner, char, self.extend(char, low[owner]), self.extend(char, high[owner])

    def _finish(self, asked: np.ndarray, who: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match what is left without a further error, up to the delimiter before the word."""
        pairs = []
        while len(who):
            done = left == 0
            word, stop = (self.extend(np.zeros(int(done.sum()), dtype=np.int64), edge[done]) - 1 for edge in (low, high))
            pairs.append(np.stack([asked[who[done]], word])[:, word < stop])
            who, left, low, high = who[~done], left[~done], low[~done], high[~done]
            char = self.text[self.end[asked[who]] - self.length[asked[who]] + left - 1]
            low, high = self.extend(char, low), self.extend(char, high)
            on = low < high
            who, left, low, high = who[on], left[on] - 1, low[on], high[on]
        found = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
        return found[0], found[1]


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of near words in ``counts`` (word, n) once: a, a_n, b, b_n with a < b."""
    counts = stored(counts, "frequent-words")
    length = F.length("word")
    # ``size`` is the length of the shorter word of a pair; a word may be either.
    roles = counts.withColumn("size", F.explode(F.array(length, length - 1))).where("size > 0")
    half = F.floor(F.col("size") / 2).cast("int")
    ahead = roles.select(F.reverse("word").alias("word"), "n", "size", half.alias("exact"), F.lit(True).alias("reversed"), F.left("word", half).alias("half"))
    behind = roles.select("word", "n", "size", (F.col("size") - half).alias("exact"), F.lit(False).alias("reversed"), F.right("word", F.col("size") - half).alias("half"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        for backwards in (True, False) if held else ():
            part = pa.Table.from_batches(held)
            part = part.filter(pc.equal(part["reversed"], backwards))
            if not part.num_rows:
                continue
            texts = part["word"].to_pylist()
            words = sorted(set(texts))
            place = {w: i for i, w in enumerate(words)}
            own = np.fromiter(map(place.__getitem__, texts), dtype=np.int64, count=len(texts))
            n = np.zeros(len(words), dtype=np.int64)
            n[own] = part["n"].to_numpy()
            index = SuffixRanks(words)
            exact = part["exact"].to_numpy().astype(np.int64)
            asking = np.flatnonzero(part["size"].to_numpy() == index.length[own])
            asking = asking[np.argsort(own[asking], kind="stable")]
            shown = np.array([w[::-1] for w in words] if backwards else words, dtype=object)
            for begin in range(0, len(asking), QUERY_WORDS):
                at = asking[begin:begin + QUERY_WORDS]
                x, y = index.near(own[at], exact[at])
                swap = shown[x] > shown[y]
                x, y = np.where(swap, y, x), np.where(swap, x, y)
                yield pa.RecordBatch.from_arrays([pa.array(shown[x], pa.string()), pa.array(n[x]), pa.array(shown[y], pa.string()), pa.array(n[y])], ["a", "a_n", "b", "b_n"])

    both = ahead.unionByName(behind)
    tasks = max(1, -(-4 * counts.count() // INDEX_WORDS))
    return (both.repartition(tasks, "reversed", "size", "half").select("word", "n", "size", "exact", "reversed")
            .mapInArrow(search, "a string, a_n long, b string, b_n long").distinct())


def follow(forms: DataFrame) -> DataFrame:
    """word and root for every row of ``forms`` (word, form): where following forms ends.

    Each round doubles the steps followed. Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, factor: int = FACTOR) -> DataFrame:
    """Words of ``docs`` with their form, root, n, n_near and form_n.

    A form occurs at least ``factor`` times as often as the word; ``factor`` is above 1.
    """
    counts = stored(word_counts(docs, min_length, min_count), "word-counts")
    pairs = near_words(counts)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= factor * F.col("n")
    words = stored(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = follow(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(table_path(tables_dir, "documents")))
