"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are read as templates: numbers, names (capitalised words inside a
sentence) and units become typed placeholders.  Windows of ``WINDOW`` template
words are matched by a hash join.  A window counts only if its slots agree with
the rest of the copy: a changed value must stand for one and the same value
wherever it returns, and two values must not stand for the same one.

Names may have any number of words, so every text is read twice: word by word,
and with each run of name words as one.  Words put in or left out shift the rest
of a copy; windows at neighbouring shifts are therefore added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.stored import stored
from eddy.llm.textblocks import RangeHasher, blocks, byte_values, constants, mix, runs

WINDOW = 8  # template words that must match in a row
LITERALS = 4  # of which at least so many are words of the question itself
DRIFT = WINDOW - 1  # largest step between the shifts of one copy; two copies in a row lie further apart
FILTER_WORDS = 1 << 16  # of 64 bits each: the size of the filter that is sent to all tasks
#: Words taken as units: lengths, weights, volumes, times, speeds, money.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds "
    "ml cl l litre litres liter liters second seconds minute minutes hour hours day days week weeks month months "
    "year years mph kmh cent cents dollar dollars euro euros percent").split()

_WORDS = byte_values(lower_case=True, seed=31)
_PLACES = constants(WINDOW, 37)
_MARKS = constants(4, 41)  # stand for a number, a name and a unit; the first is unused
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n"]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), dtype=np.uint8)
    starts, ends = runs(_LETTER[data], np.array([0, len(data)]))
    return np.sort(RangeHasher(data, _WORDS)(starts, ends))


_UNITS = _unit_hashes()


def template_words(
    data: np.ndarray, offsets: np.ndarray, join_names: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block of texts: hash, type (0: a plain word), number, and each text's first word.

    Runs of letters and runs of digits are words; a dot or comma between two
    digits belongs to the number.  With ``join_names``, names in a row are one
    word.  Numbers count the words of the block before joining; one more stands
    at the end.
    """
    digit = _DIGIT[data]
    if len(data) > 2:
        digit[1:-1] |= ((data[1:-1] == 46) | (data[1:-1] == 44)) & digit[:-2] & digit[2:]
    (letters, letter_ends), (numbers, number_ends) = runs(_LETTER[data], offsets), runs(digit, offsets)
    starts, ends = np.concatenate([letters, numbers]), np.concatenate([letter_ends, number_ends])
    kinds = np.repeat([0, 1], [len(letters), len(numbers)])
    order = np.argsort(starts, kind="stable")
    starts, ends, kinds = starts[order], ends[order], kinds[order]
    hashes = RangeHasher(data, _WORDS)(starts, ends)
    firsts = np.searchsorted(starts, offsets)
    if len(starts):
        # a word opens a sentence if a sentence mark lies between it and the word before
        marks = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
        opens = np.ones(len(starts), dtype=bool)
        opens[1:] = marks[starts[1:]] > marks[ends[:-1]]
        opens[firsts[:-1][firsts[:-1] < len(starts)]] = True
        capital = (data[starts] >= 65) & (data[starts] <= 90)
        kinds[(kinds == 0) & capital & ~opens] = 2
        found = np.searchsorted(_UNITS, hashes)
        after_number = np.append(False, kinds[:-1] == 1)
        kinds[(_UNITS[np.minimum(found, len(_UNITS) - 1)] == hashes) & after_number] = 3
    numbers = np.arange(len(starts) + 1)
    if join_names and len(starts):
        # a name never opens a text, so no run reaches over two texts
        numbers = np.append(np.flatnonzero(~np.append(False, (kinds[1:] == 2) & (kinds[:-1] == 2))), len(starts))
        hashes = RangeHasher(data, _WORDS)(starts[numbers[:-1]], ends[numbers[1:] - 1])
        kinds, firsts = kinds[numbers[:-1]], np.searchsorted(numbers[:-1], firsts)
    return hashes, kinds, numbers, firsts


def _windows(column: pa.Array, reading: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Template windows of each block of texts: row, place, template hash, and all words' hashes, types and numbers.

    ``reading`` is 1 if names in a row are one word, else 0.
    """
    for first_row, end_row, data, offsets in blocks(column):
        hashes, kinds, numbers, firsts = template_words(data, offsets, reading == 1)
        count = max(len(hashes) - WINDOW + 1, 0)
        words = np.where(kinds == 0, hashes, _MARKS[kinds])
        keys, plain = np.full(count, reading, dtype=np.uint64), np.zeros(count, dtype=np.int8)
        for place, factor in enumerate(_PLACES):
            keys += words[place : place + count] * factor
            plain += kinds[place : place + count] == 0
        row = np.repeat(np.arange(first_row, end_row), np.diff(firsts))
        whole = (row[:count] == row[WINDOW - 1 :]) & (plain >= LITERALS) if count else np.zeros(0, dtype=bool)
        at = np.flatnonzero(whole)
        first = firsts[row[at] - first_row]
        span = np.stack([numbers[at], numbers[at + WINDOW] - 1]) - numbers[first]
        yield row[at], at - first, mix(keys[at]), at, *span, hashes, kinds


def _template_rows(filter_bits: np.ndarray | None):
    """Rows of ``_SCHEMA`` in both readings; with a filter, only windows that may be in the benchmark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(WINDOW)
        for batch, reading in ((batch, reading) for batch in batches for reading in (0, 1)):
            for *found, hashes, kinds in _windows(batch.column(1), reading):
                if filter_bits is not None:
                    bit = found[2] % np.uint64(FILTER_WORDS * 64)
                    hit = (filter_bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1)
                    found = [x[hit == 1] for x in found]
                row, place, keys, at, first, last = found
                span = at[:, None] + places
                slots = np.where(kinds[span] == 0, np.uint64(0), hashes[span]).view(np.int64)
                ends = np.arange(0, slots.size + 1, WINDOW, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(np.full(len(row), reading)),
                     *(pa.array(x.astype(np.int64)) for x in (place, first, last)),
                     pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.ravel()))],
                    names=["id", "reading", "place", "first", "last", "template", "slots"])

    return cut


_SCHEMA = "id long, reading long, place long, first long, last long, template long, slots array<long>"


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for every template of the benchmark, in a table of fixed size."""
    bit = F.expr(f"pmod(pmod(template, {FILTER_WORDS * 64}) + {FILTER_WORDS * 64}, {FILTER_WORDS * 64})")
    words = windows.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    table = np.zeros(FILTER_WORDS, dtype=np.int64)
    for word, bits in words.collect():  # at most FILTER_WORDS rows
        table[word] = bits
    return table.view(np.uint64)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """Documents that hold a question of the benchmark, as it stands or with other values.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  A question is found in a document if at least ``share`` of its
    template windows are there with slots that agree.  Questions shorter than a
    window, and NULL or empty texts, match nothing.  Returns ``doc_id``,
    ``item_id``, ``matched`` (the share found), ``changed`` (whether any slot
    has another value) and ``first_word``, ``last_word``: where the match lies.
    Repeated rows give one result.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(_template_rows(None), _SCHEMA)
    items = stored(items.drop("first", "last").distinct(), "decontamination")
    sizes = items.groupBy("id", "reading").agg(F.countDistinct("place").alias("windows")).withColumnRenamed("id", "item_id")
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_template_rows(_filter(items)), _SCHEMA)
    pairs = found.toDF("doc_id", "reading", "at", "first", "last", "template", "new").join(
        items.toDF("item_id", "reading", "place", "template", "old"), ["reading", "template"])
    pairs = stored(pairs.withColumn("shift", F.col("at") - F.col("place")).distinct(), "decontamination")

    # in an unbroken copy all windows are shifted alike, in an edited one the shifts are neighbours
    pair = ["doc_id", "item_id", "reading"]
    in_order = Window.partitionBy(*pair).orderBy("shift")
    step = F.col("shift") - F.lag("shift").over(in_order)
    shifts = pairs.select(*pair, "shift").distinct().withColumn("opens", F.when(step.isNull() | (step > DRIFT), F.col("shift")))
    shifts = shifts.withColumn("run", F.max("opens").over(in_order))
    several = F.count("*").over(Window.partitionBy(*pair, "run")) > 1
    alone = F.struct(F.lit(False).alias("joined"), F.col("shift").alias("from"))
    joined = F.struct(F.lit(True).alias("joined"), F.col("run").alias("from"))
    shifts = shifts.withColumn("copies", F.when(several, F.array(alone, joined)).otherwise(F.array(alone)))
    pairs = pairs.join(shifts.select(*pair, "shift", F.explode("copies").alias("copy")), [*pair, "shift"])

    copy = [*pair, "copy"]
    slots = pairs.select(*copy, F.explode(F.arrays_zip("old", "new")).alias("slot")).where("slot.old <> 0").distinct()
    torn = [slots.groupBy(*copy, f"slot.{side}").agg(F.collect_set("slot").alias("slots")).where("size(slots) > 1").select(
        *copy, F.explode("slots").alias("slot")) for side in ("old", "new")]
    # a value that stands unchanged is right, whatever was made of it elsewhere
    torn = torn[0].union(torn[1]).where("slot.old <> slot.new").groupBy(*copy).agg(F.collect_set("slot").alias("torn"))
    agreeing = pairs.join(torn, copy, "left").where("torn is null or not arrays_overlap(arrays_zip(old, new), torn)")
    changed = F.max((F.col("old") != F.col("new")).cast("int")) == 1
    copies = agreeing.groupBy(*copy).agg(
        F.countDistinct("place").alias("n"), changed.alias("changed"), F.min("first").alias("first_word"),
        F.max("last").alias("last_word"))
    copies = copies.join(sizes, ["item_id", "reading"]).withColumn("matched", F.col("n") / F.col("windows"))
    best = copies.where(F.col("matched") >= share).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("matched", (~F.col("changed")).alias("same"), "first_word", "last_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.matched", (~F.col("best.same")).alias("changed"),
                       "best.first_word", "best.last_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no question of the benchmark, with all columns."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns)
