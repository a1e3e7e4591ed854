"""Group the words of a corpus that differ in one letter, and lead each to its usual spelling.

Near words are found through grams of variable length. A gram grows while it
is frequent, so even common beginnings and endings have short lists of words.
One changed letter affects only the grams that hold it. If a word has more
chosen grams than one letter can affect, at least one of them also stands in
the near word, and merging their lists finds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.operators.ordering import materialize

#: A run of Latin letters. Texts are matched after A-Z have become lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Grams have so many code points.
SHORTEST, LONGEST = 2, 5
#: The dictionary holds at most this many frequent grams of each length, which bounds what is broadcast.
MOST_FREQUENT = 100_000
#: A gram on fewer words than this is never frequent.
LEAST_FREQUENT = 20
_MOST_COUNTED = 500_000


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for texts in batches:
        for text in texts.column(0).cast(pa.binary()):
            counts.update(WORD.findall((text.as_py() or b"").lower().decode()))
            if len(counts) > _MOST_COUNTED:
                yield batch()
                counts.clear()
    yield batch()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every distinct run of Latin letters in the texts, A-Z in lower case. NULL texts have none."""
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _framed(word: Column) -> Column:
    """The word between marks of its start and end."""
    return F.concat(F.lit("^"), word, F.lit("$"))


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Frequent grams and how often each occurs in ``words``.

    Rarer grams are pruned. The limit rises with the number of words, so that
    the dictionary stays within ``MOST_FREQUENT`` grams of each length.
    """
    framed = words.select(_framed(F.col("word")).alias("word"))
    places = framed.select("word", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("at"))
    total = framed.agg(F.sum(F.char_length("word") - 1)).first()[0] or 0
    sizes = F.explode(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)))
    grams = places.select("word", "at", sizes.alias("size")).where("at + size - 1 <= char_length(word)")
    counts = grams.groupBy(F.substring("word", F.col("at"), F.col("size")).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return dict(counts.where(F.col("n") > max(LEAST_FREQUENT, total // MOST_FREQUENT)).collect())


def variable_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) for the grams that begin or end at each place of the framed word.

    Each grows from its place until it is not frequent, so it depends on its own letters alone.
    """
    framed = f"^{word}$"
    found = set()
    for place in range(SHORTEST, len(framed) + 1):
        start, size = place - SHORTEST, SHORTEST
        while size < LONGEST and start + size < len(framed) and framed[start : start + size] in frequent:
            size += 1
        found.add((start, framed[start : start + size]))
        size = SHORTEST
        while size < LONGEST and place > size and framed[place - size : place] in frequent:
            size += 1
        found.add((place - size, framed[place - size : place]))
    return sorted(found)


def asking_grams(grams: list[tuple[int, str]], frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The grams with the shortest lists of which one change cannot affect all.

    A change affects the grams over one letter, so at most one of two that do
    not overlap. The lists of two such grams are therefore enough.
    """
    first = best = None
    ends = sorted((at + len(gram), frequent.get(gram, 0), at, gram) for at, gram in grams)
    done = 0
    for at, gram in grams:
        while ends[done][0] <= at:
            _, n, *left = ends[done]
            first = min(first or (n, left), (n, left))
            done += 1
        if first:
            n = first[0] + frequent.get(gram, 0)
            best = min(best or (n, first[1], [at, gram]), (n, first[1], [at, gram]))
    return [tuple(x) for x in best[1:]]


def _index(dictionary):
    """Every gram of every word with its place; ``asks`` marks those whose lists are merged for the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = dictionary.value
        for batch in batches:
            columns = [[], [], [], [], []]
            for word in batch.column(0).to_pylist():
                grams = variable_grams(word, frequent)
                asking = asking_grams(grams, frequent)
                places, texts = zip(*grams)
                asks = [gram in asking for gram in grams]
                for column, values in zip(columns, ([word] * len(grams), texts, places, [len(word)] * len(grams), asks)):
                    column.extend(values)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(arrays, ["word", "gram", "at", "length", "asks"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Each pair (word, other) of ``words`` that differ by one inserted, deleted or replaced letter, once.

    ``words`` are distinct and have at least ``LONGEST`` letters, so that each
    has two grams that do not overlap. A shared gram stands at the same place
    from the start of both words or from their end. The shorter word asks for
    the longer, and of two equally long ones the smaller for the other.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))
    index = words.select("word").mapInArrow(_index(dictionary), "word string, gram string, at int, length int, asks boolean")
    lists = index.select(F.col("word").alias("other"), "gram", "at", "length")
    places = F.array(*(F.struct((F.col("at") + i).alias("at"), (F.col("length") + j).alias("length")) for i, j in ((0, 0), (0, 1), (1, 1))))
    asked = index.where("asks").select("word", "gram", F.inline(places))
    met = asked.join(lists, ["gram", "at", "length"]).where("char_length(word) < length or word < other")
    return met.where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends. Each step doubles the part followed."""
    current = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = materialize(current.join(onward, "root", "left"))
        if followed.where("further is not null").isEmpty():
            return current
        current = followed.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(
    counts: DataFrame, least_length: int = LONGEST, least_count: int = 3, ratio: float = 2
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n) that is long and frequent enough.

    A word's ``form`` is its most frequent near word (of equals the smallest),
    if that is at least ``ratio`` times as frequent, else NULL. ``root`` is the
    last word when following forms, the word itself if it has none. ``n_near``
    counts the near words. Rows that repeat a word add up; NULL is no word.
    """
    if least_length < LONGEST or ratio <= 1:
        raise ValueError(f"words need at least {LONGEST} letters, and forms a ratio above 1")
    long_enough = counts.where(F.char_length("word") >= least_length)
    words = materialize(long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    pairs = materialize(near_words(words))
    both = pairs.union(pairs.select("other", "word"))
    sized = both.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = sized.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    better = -F.col("best.rank") >= F.lit(ratio) * F.col("n")
    known = materialize(
        known.select(
            "word",
            F.when(better, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(better, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
