"""Find passages of benchmark items in documents.

A prefix-filtered containment join. The word shingles of the benchmark are
ordered by how many documents hold them. A document that contains a whole window
contains each of its shingles, so the rarest one is a sufficient prefix: only it
is looked up. Its place in the window fixes where the window would start in the
document; windows that would cross either end are passed over, and the others
are compared word by word.

Documents are never shuffled. The benchmark travels to them in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.llm.common import WORD_BYTES, read_corpus, staged

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bytes of benchmark text matched in one pass over the documents.
BLOCK_BYTES = 4 << 20

Words = list[bytes]
Shingle = tuple[bytes, ...]
#: By shingle: item number, place of the shingle in the item, first and last window it stands for.
Index = dict[Shingle, list[tuple[int, int, int, int]]]


def split_words(text: bytes | None) -> Words:
    """Words of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


def shingles(words: Words) -> list[Shingle]:
    """All shingles of three words; of fewer words, the whole."""
    k = min(SHINGLE_WORDS, len(words))
    return [tuple(words[i : i + k]) for i in range(len(words) - k + 1)] if k else []


class ShingleLookup:
    """Finds the given shingles in a document's words."""

    def __init__(self, wanted) -> None:
        self.wanted = wanted
        self.first_words = {s[0] for s in wanted}
        self.lengths = sorted({len(s) for s in wanted})

    def matches(self, words: Words) -> Iterator[tuple[int, Shingle]]:
        for i in [i for i, word in enumerate(words) if word in self.first_words]:
            for k in self.lengths:
                shingle = tuple(words[i : i + k])
                if shingle in self.wanted:
                    yield i, shingle


def document_frequencies(docs: DataFrame, items: list[Words]) -> Counter:
    """In how many of all documents each shingle of the items occurs."""
    known = sorted({s for words in items for s in shingles(words)})
    numbers = {s: n for n, s in enumerate(known)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, found = ShingleLookup(numbers), Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update({numbers[s] for _, s in lookup.matches(split_words(text.as_py()))})
        yield pa.RecordBatch.from_pydict(
            {"shingle": pa.array(found.keys(), pa.int32()), "n": pa.array(found.values(), pa.int64())}
        )

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "shingle int, n bigint")
    return Counter({known[r[0]]: r[1] for r in counts.groupBy("shingle").agg(F.sum("n")).collect()})


def rarest_shingle_index(items: list[Words], frequency: Counter) -> Index:
    """Each window of each item under its rarest shingle."""
    index: Index = defaultdict(list)
    for number, words in enumerate(items):
        parts = shingles(words)
        size = min(WINDOW_WORDS, len(words))
        per_window = size - min(SHINGLE_WORDS, size) + 1
        places: dict[int, list[int]] = defaultdict(list)
        for start in range(len(words) - size + 1 if words else 0):
            place = min(range(start, start + per_window), key=lambda p: (frequency[parts[p]], parts[p], p))
            places[place].append(start)
        for place, starts in places.items():
            index[parts[place]].append((number, place, starts[0], starts[-1]))
    return dict(index)


def find_windows(words: Words, items: list[Words], lookup: ShingleLookup) -> tuple[set[int], set[int]]:
    """Positions of words inside any window that occurs, and the numbers of its items."""
    hit: set[int] = set()
    found: set[int] = set()
    for i, shingle in lookup.matches(words):
        for number, place, first, last in lookup.wanted[shingle]:
            item = items[number]
            size = min(WINDOW_WORDS, len(item))
            for start in range(first, last + 1):
                at = i - place + start
                if 0 <= at <= len(words) - size and words[at : at + size] == item[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(number)
    return hit, found


def _search(docs: DataFrame, ids: list[str | None], items: list[Words]) -> Column:
    index = rarest_shingle_index(items, document_frequencies(docs, items))

    @F.arrow_udf("n_words bigint, hit array<int>, items array<string>")
    def search(texts: pa.Array) -> pa.Array:
        lookup, rows = ShingleLookup(index), []
        for text in texts:
            words = split_words(text.as_py())
            hit, found = find_windows(words, items, lookup)
            names = {ids[n] for n in found if ids[n] is not None}
            rows.append({"n_words": len(words), "hit": sorted(hit), "items": sorted(names)})
        kind = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return search(F.col("text").cast("binary"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``contamination``: n_words, hit (word positions) and items (ids as strings).

    A window is 10 consecutive words of an item; an item of fewer words is one
    window, an item without words has none. Null texts have no words. Items that
    share an id count once; the words of an item with a null id are hit, but it is
    not listed. An empty benchmark finds nothing. All other columns and repeated
    rows pass through; a column named ``contamination`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = benchmark.where(block_of == block).select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
        pairs = [(r[0], split_words(r[1])) for r in rows.collect()]
        found = _search(docs, [p[0] for p in pairs], [p[1] for p in pairs])
        if not block:
            docs = docs.withColumn("contamination", found)
            continue
        docs = staged(docs, "contamination").withColumn("_more", found)
        docs = docs.withColumn(
            "contamination",
            F.struct(
                F.col("_more.n_words"),
                F.array_union("contamination.hit", "_more.hit").alias("hit"),
                F.array_union("contamination.items", "_more.items").alias("items"),
            ),
        ).drop("_more")
    return docs


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items found in every document."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_corpus(spark, root, "benchmark"))
    n_hit = F.size("contamination.hit").cast("bigint")
    items = F.array_sort("contamination.items")
    return found.select(
        "doc_id",
        "contamination.n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
