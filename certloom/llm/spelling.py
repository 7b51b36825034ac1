"""Group spelling variants: every word and the more frequent word it is probably meant to be.

Two words are near when one inserted, deleted or replaced letter turns one into the
other. Such words share their first or their last half, so only words with a half in
common are compared. The words of a comparison are filed in a bit-sliced index: for
every position and letter, a bit set tells which words have that letter there. A word
is looked up letter by letter. Its bit sets of words that match without an error, and
of those that match with one, advance together, 64 words at a time; an inserted or
deleted letter shifts the position in which the filed words are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certloom.llm.common import staged

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form occurs at least this many times as often.
FACTOR = 2
#: Words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
#: Words compared at once; larger groups with a common half are dealt to several tasks.
BLOCK_WORDS = 512
GROUP_WORDS = 8192

#: Words whose halves are compared by one task.
TASK_WORDS = 25_000
#: Bytes of a text that are cut into words at once.
PART_BYTES = 1 << 20

#: Latin-1 table that lower-cases A-Z and blanks all but letters and the code points from À to ÿ.
_LETTERS = bytes(c if c >= 0xC0 or (c < 0x80 and chr(c).isalpha()) else 0x20 for c in bytes(range(256)).lower())


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """The runs of Latin letters (A-Z in lower case, in Latin-1), in parts so that long texts need little memory."""
    # Code points outside Latin-1 become question marks, which separate runs like any other character.
    letters = text.encode("latin-1", "replace").translate(_LETTERS)
    start = 0
    while start < len(letters):
        end = letters.find(b" ", start + PART_BYTES)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Rows (word, n) for the letter runs of all texts, A-Z in lower case."""
    def packed(counts: Counter) -> pa.RecordBatch:
        long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_letters}
        return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                for runs in letter_runs(text.as_py() or ""):
                    counts.update(runs)
                if len(counts) >= COUNTED_WORDS:
                    yield packed(counts)
                    counts.clear()
        yield packed(counts)

    # Null texts are passed over in the function: a filter would compute a derived text twice.
    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _bit_sets(member: np.ndarray) -> np.ndarray:
    """Each row of truth values as a bit set of 64-bit words."""
    padded = np.pad(member, ((0, 0), (0, -member.shape[1] % 64)))
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def near_words(filed: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``asked``, in ``filed``) of words that differ by exactly one letter."""
    sizes = np.array([len(w) for w in filed]), np.array([len(w) for w in asked])
    width = max(s.max() for s in sizes) + 2
    texts = np.array(filed + asked, f"<U{width}").view(np.uint32).reshape(-1, width)
    alphabet, codes = np.unique(texts, return_inverse=True)
    codes = codes.reshape(texts.shape)
    known, queries = codes[: len(filed)], codes[len(filed) :]
    letters = np.arange(len(alphabet))[:, None]
    index = [_bit_sets(known[:, i] == letters) for i in range(width)]
    of_size = _bit_sets(sizes[0] == np.arange(width + 1)[:, None])

    exact = np.broadcast_to(np.bitwise_or.reduce(of_size), (len(asked), of_size.shape[1]))
    replaced = inserted = deleted = np.zeros_like(exact)
    found = np.zeros_like(exact)
    for i in range(width - 1):
        # ``inserted``: the filed word has a letter more so far, ``deleted``: one less.
        longer = inserted | exact
        ends = np.flatnonzero(sizes[1] == i)
        found[ends] = (replaced[ends] & of_size[i]) | (longer[ends] & of_size[i + 1]) | (deleted[ends] & of_size[i - 1])
        letter = queries[:, i]
        same = index[i][letter]
        replaced = (replaced & same) | (exact & ~same)
        deleted = (deleted & index[i - 1][letter]) | exact
        inserted = longer & index[i + 1][letter]
        exact = exact & same
    places, word = np.nonzero(found)
    pair, bit = np.nonzero(np.unpackbits(found[places, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return places[pair], word[pair] * 64 + bit


def _groups(words: DataFrame, min_letters: int) -> DataFrame:
    """Words by shared half: rows (cell, shorter, first, word, n, filed, asks).

    ``first`` is the first half of words that are together for their last half, and
    ``shorter`` marks words of the length that the cut was made for.

    Of two near words, the shorter one's length decides where both are cut. A word
    therefore has the halves for its own length and for one letter less. A large
    group is dealt into parts, and every pair of parts is a cell of its own.
    """
    size, halves = F.char_length("word"), []
    for less in (0, 1):
        cut = size - less
        first = F.floor(cut / 2)
        left, right = F.concat(cut, F.lit("<"), F.left("word", first)), F.concat(cut, F.lit(">"), F.right("word", cut - first))
        shorter = F.lit(less == 0).alias("shorter")
        halves += [
            F.struct(left.alias("half"), F.lit(None).cast("string").alias("first"), shorter),
            F.struct(right.alias("half"), F.left("word", first).alias("first"), shorter),
        ]
    halves = F.when(size > min_letters, F.array(*halves)).otherwise(F.array(*halves[:2]))
    rows = words.select("word", "n", F.inline(halves))
    large = rows.groupBy("half").count().where(F.col("count") > GROUP_WORDS)
    large = large.select(F.col("half").alias("large"), F.ceil(F.col("count") / GROUP_WORDS).alias("parts"))
    rows = rows.join(large, F.col("half") == F.col("large"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    cells = F.expr(
        "flatten(transform(sequence(0, parts - 1), k -> if(k = part, array(struct(k as i, k as j, true as filed, true as asks)),"
        " array(struct(part as i, k as j, true as filed, false as asks), struct(k as i, part as j, false as filed, true as asks)))))"
    )
    rows = rows.select("word", "n", "half", "first", "shorter", F.inline(cells))
    return rows.select(F.concat_ws(":", "half", "i", "j").alias("cell"), "first", "shorter", "word", "n", "filed", "asks")


def nearest_forms(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Rows (word, n_near, best) for words (word, n) with a near word.

    ``best`` is the near word (n, word) of the largest n, the smallest word among equals.
    """

    def numbered(column: pa.ChunkedArray) -> np.ndarray:
        return np.asarray(column.combine_chunks().dictionary_encode().indices.fill_null(-1))

    def compare(block: pa.Table) -> pa.RecordBatch:
        words, counts = block["word"].to_pylist(), np.asarray(block["n"])
        cells, first = numbered(block["cell"]), numbered(block["first"])
        filed, asks = np.flatnonzero(block["filed"]), np.flatnonzero(block["asks"])
        asked, near = near_words([words[i] for i in filed], [words[i] for i in asks])
        asked, near = asks[asked], filed[near]
        # Pairs that share both halves count where they are together for the first.
        shorter = np.asarray(block["shorter"])
        counted = (cells[asked] == cells[near]) & (shorter[asked] | shorter[near])
        counted &= (first[asked] != first[near]) | (first[asked] < 0)
        asked, near = asked[counted], near[counted]
        place = np.empty(len(words), np.int64)
        order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
        place[order] = np.arange(len(words))
        by_word = np.lexsort((place[near], asked))
        found, starts, totals = np.unique(asked[by_word], return_index=True, return_counts=True)
        best = near[by_word][starts]
        columns = [pa.array([words[i] for i in found], pa.string()), pa.array(totals, pa.int64()),
                   pa.array(counts[best], pa.int64()), pa.array([words[i] for i in best], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "n", "form"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cells = numbered(held["cell"])
            start = 0
            for end in (np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist():
                if end - start >= BLOCK_WORDS:
                    yield compare(held.slice(start, end - start))
                    start = end
            held = held.slice(start)
        if held is not None and held.num_rows:
            yield compare(held)

    tasks = words.count() // TASK_WORDS + 1
    cells = _groups(words, min_letters).repartition(tasks, "cell").sortWithinPartitions("cell")
    found = cells.mapInArrow(search, "word string, n_near bigint, n bigint, form string")
    best = F.min(F.struct((-F.col("n")).alias("below"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def follow_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) from rows (word, form): the last word reached by following forms.

    Every round doubles the steps taken, and a form is always more frequent than its
    word, so the rounds grow with the logarithm of the logarithm of the largest count.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return steps


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = FACTOR
) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for every word of the texts in ``docs``.

    Words are runs of Latin letters with A-Z in lower case, of at least
    ``min_letters`` letters and ``min_count`` occurrences. ``n_near`` counts the
    words one letter away. ``form`` is the most frequent of them, the first in code
    point order among equals, if it occurs at least ``factor`` times as often, and
    ``root`` is what is reached by following forms; a word without a form is its own
    root. Null texts have no words, and other columns are not read.
    """
    words = staged(word_counts(docs, min_letters).where(F.col("n") >= min_count), "words")
    near = nearest_forms(words, min_letters).withColumnRenamed("word", "_word")
    joined = words.join(near, F.col("word") == F.col("_word"), "left")
    form_n = F.when(-F.col("best.below") >= factor * F.col("n"), -F.col("best.below"))
    variants = joined.select(
        "word", F.when(form_n.isNotNull(), F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), form_n.alias("form_n"),
    )
    variants = staged(variants, "variants")
    roots = follow_forms(variants.where("form is not null")).withColumnRenamed("word", "_word")
    joined = variants.join(roots, F.col("word") == F.col("_word"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
