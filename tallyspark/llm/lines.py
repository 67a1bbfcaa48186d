"""Fuzzy removal of repeated lines.

Lines are compared as lower-cased words; in scripts without spaces every
character is a word.  Equal lines are one line.  Two others
are candidates if they share a mark: two rare words in the same order.  Short
lines have enough marks that no pair within the allowed edits is missed; longer
ones have some for each of several parts of the vocabulary, of which near lines
rarely miss all.  Candidates are verified by edit similarity.  First each line
is compared with its neighbours among the lines of a mark, sorted by SimHash,
which joins most of every group of near-copies; then all candidates that are
still in different groups are, unless the counts of their words rule them out.
One occurrence of each connected group is kept.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_table
from .alignment import banded_distances
from .arrays import LOWER, WHITE, hash_spans, mix, spans, text_parts
from .components import KeyFilter, connected_components

MIN_CHARS = 9  # no line of five words, the fewest that may differ by one at 0.8, is shorter
_PART_BYTES = 256 << 10  # the arrays made of so much text fit a processor's cache
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
_NEIGHBOURS = 3
_BAG = 32  # counts of a line's words, by hash
_LEVELS = _BAG // 8  # numbers with a bit for each of the first eight words of a class
_RECENT = 1 << 16
_SHORT = 20  # lines of fewer words meet all their near lines
_PARTS = 8  # of the vocabulary, for longer lines
_RARITY_BITS = 18
_RARITY_SHIFT = np.uint64(64 - _RARITY_BITS)
_COUNT_BLOCKS = 64
_PACKED_LINES = 1 << 17
_BUCKETS = 1 << 12  # of marks, each sorted in memory
_MARK = np.dtype([("mark", "<i8"), ("key", "<i8"), ("parity", "<i8"), ("sim", "<i4"), ("words", "<i4")])


def _unspaced(lower: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin and end: Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    at = np.flatnonzero(lower[:-1] >= 0xE0)
    first, second = lower[at], lower[at + 1]
    three = (first >= 0xE3) & (first <= 0xE9)
    three |= (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    three |= (first == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    four = (first == 0xF0) & (second >= 0xA0) & (second <= 0xAF)
    return np.concatenate([at[three], at[three] + 3, at[four], at[four] + 4])


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` consecutive numbers from each ``first`` on."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _words(lower: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; in a line without letters and digits, of its other visible parts."""
    cuts_too = np.unique(np.concatenate([cuts, _unspaced(lower)]))
    inside = _WORD[lower]
    starts, ends = spans(inside, cuts_too)
    bare = np.flatnonzero(np.diff(np.searchsorted(starts, cuts)) == 0)
    signs = _ranges(cuts[bare], np.diff(cuts)[bare])
    signs = signs[~WHITE[lower[signs]]]
    if not signs.size:
        return starts, ends
    inside[signs] = True
    return spans(inside, cuts_too)


def _hashed_words(data: np.ndarray, offsets: np.ndarray):
    """The lower-cased text, where its lines end and are cut, and all words: their starts, ends and hashes."""
    lower = LOWER[data]
    ends = np.flatnonzero(data == 10) + 1
    cuts = np.unique(np.concatenate([offsets, ends]))
    word_starts, word_ends = _words(lower, cuts)
    return lower, ends, cuts, word_starts, word_ends, hash_spans(lower, word_starts, word_ends)


def _lines(data: np.ndarray, offsets: np.ndarray):
    """For each line that is not blank: row, line number, word hashes, which words are long, where they start, their number, the line's key, and its characters."""
    lower, ends, cuts, word_starts, word_ends, words = _hashed_words(data, offsets)
    bounds = np.searchsorted(word_starts, cuts)
    filled = np.flatnonzero(np.diff(bounds))
    row = np.searchsorted(offsets, cuts[filled], "right") - 1
    number = np.searchsorted(ends, cuts[filled], "right") - np.searchsorted(ends, offsets[row], "right")
    starts, last = bounds[filled], bounds[filled + 1]
    size = last - starts
    place = (np.arange(words.size) - np.repeat(starts, size)).astype(np.uint64)
    key = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), starts)) if size.size else words
    begin, end = word_starts[starts], word_ends[last - 1]
    inner = np.flatnonzero(lower & 0xC0 == 0x80)  # bytes that continue a character
    chars = end - begin - (np.searchsorted(inner, end) - np.searchsorted(inner, begin))
    return row, number, words, word_ends - word_starts > 3, starts, size, key.view(np.int64), chars


def _simhash(words: np.ndarray, is_long: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each line, the bits that most hashes of its words have set.

    Words of up to three bytes, which all lines share, count only in lines
    that have no others.
    """
    if not starts.size:
        return np.zeros(0, np.int64)
    long_words = np.add.reduceat(is_long, starts, dtype=np.int64)
    words = words[is_long | np.repeat(long_words == 0, size)]
    size = np.where(long_words == 0, size, long_words)
    starts = np.cumsum(size) - size
    # Each 64-bit sum counts several bits at once, in lanes wide enough for the longest line.
    lane = 16 if size.max() < 1 << 16 else 32
    lowest = np.uint64(sum(1 << at for at in range(0, 64, lane)))
    out = np.zeros(size.size, np.uint64)
    for bit in range(lane):
        sums = np.add.reduceat((words >> np.uint64(bit)) & lowest, starts)
        for at in range(0, 64, lane):
            ones = (sums >> np.uint64(at)) & np.uint64((1 << lane) - 1)
            out |= (2 * ones.astype(np.int64) > size).astype(np.uint64) << np.uint64(at + bit)
    return out.view(np.int64)


def _word_counts(batches):
    """How often words with the same first bits stand in the texts, in blocks of neighbouring ones."""
    counts = np.zeros(1 << _RARITY_BITS, np.int64)
    for batch in batches:
        words = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
            words.append((_hashed_words(data, offsets)[-1] >> _RARITY_SHIFT).astype(np.int64))
        counts += np.bincount(np.concatenate(words), minlength=counts.size)
    blocks = counts.reshape(_COUNT_BLOCKS, -1)
    used = np.flatnonzero(blocks.any(axis=1))
    yield pa.RecordBatch.from_pydict({"block": used.astype(np.int32), "counts": pa.array([row.tobytes() for row in blocks[used]], pa.binary())})


def _added_counts(batches):
    sums = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "counts": pa.array([row.tobytes() for row in sums.values()], pa.binary())})


def _commonness(documents: DataFrame) -> np.ndarray:
    """How common words are in all documents, by the first bits of their hashes: 0 for words that stand only once.

    Words that stand 2 to 15 times count as equally rare.  Otherwise an edit's
    own words would be rarer than those that a line shares with its near ones.
    """
    blocks = documents.select("text").mapInArrow(_word_counts, "block int, counts binary")
    counts = np.zeros((_COUNT_BLOCKS, (1 << _RARITY_BITS) // _COUNT_BLOCKS), np.int64)
    for block, own in blocks.repartition("block").mapInArrow(_added_counts, blocks.schema).collect():
        counts[block] = np.frombuffer(own, np.int64)
    return np.where(counts > 1, np.log2(np.maximum(counts, 8)) - 2, 0).astype(np.uint8).ravel()


def _rarest_first(words: np.ndarray, line: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The places of all words, line by line from the rarest on; equally rare ones by hash, then by place."""
    place_bits, line_bits = int(words.size).bit_length(), int(line[-1]).bit_length() if line.size else 0
    hash_bits = 64 - 6 - place_bits - line_bits
    order = line.astype(np.uint64) << np.uint64(6) | common
    order = order << np.uint64(hash_bits) | words >> np.uint64(64 - hash_bits)
    order = order << np.uint64(place_bits) | np.arange(words.size, dtype=np.uint64)
    order.sort()  # whole numbers sort several times as fast as places by them
    return (order & np.uint64((1 << place_bits) - 1)).astype(np.int64)


def _binary(values: np.ndarray, size: np.ndarray) -> pa.Array:
    """The bytes of ``values``, the next ``size`` of them in each row."""
    ends = np.concatenate([[0], np.cumsum(size)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), size.size, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _values(rows: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """What ``_binary`` made bytes of: all values, and where those of each row begin and end."""
    bounds = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset:rows.offset + len(rows) + 1] if len(rows) else np.zeros(1, np.int32)
    data = rows.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return flat.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def _marks(words: np.ndarray, starts: np.ndarray, size: np.ndarray, edits: np.ndarray, commonness: np.ndarray) -> pa.Array:
    """For each line that ``edits`` allows any, hashes of pairs of its rare words, in the order in which they stand.

    With k edits at most k words of a line have no partner in the other one.
    Words that stand nowhere else are among them and make no marks.  If they are
    m, the two rarest words with a partner are among the k - m + 2 rarest others.
    """
    line = np.repeat(np.arange(size.size), size)
    common = commonness[words >> _RARITY_SHIFT].astype(np.uint64)
    lone = np.bincount(line[common == 0], minlength=size.size)
    left = np.where(edits > 0, edits - lone, -1)
    rarest = _rarest_first(words, line, common)
    others = starts + lone
    owners, marks = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

    def add(owner: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
        owners.append(owner)
        marks.append(mix(mix(words[np.minimum(one, other)]) + words[np.maximum(one, other)]))

    short = (left >= 0) & (size - edits < _SHORT)
    for k in np.unique(left[short]).tolist():
        own = np.flatnonzero(short & (left == k) & (size >= edits + 2))
        for i, j in combinations(range(k + 2), 2):
            add(own, rarest[others[own] + i], rarest[others[own] + j])
    rarest = rarest[((left >= 0) & (size >= _SHORT))[line] & (common[rarest] > 0)]
    part = words[rarest] % np.uint64(_PARTS)
    for n in range(_PARTS):
        own = rarest[part == n]
        new = np.diff(line[own], prepend=-1) != 0
        first = np.flatnonzero(new[:-1] & ~new[1:])
        add(line[own[first]], own[first], own[first + 1])
    owner = np.concatenate(owners)
    return _binary(np.concatenate(marks)[np.argsort(owner.astype(np.min_scalar_type(size.size)), kind="stable")], np.bincount(owner, minlength=size.size))


def _parity(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each line, 64 bits of which every word flips one, so that an edit changes two at most."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), starts).view(np.int64) if starts.size else np.zeros(0, np.int64)


def _scan(min_chars: int, commonness: np.ndarray, least: float):
    def emit(batches):
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for first, _, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
                row, number, words, is_long, starts, size, key, chars = _lines(data, offsets)
                edits = np.where(chars >= min_chars, (1 - least) * size + 1e-9, 0).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(row + first)), "line": number.astype(np.int32), "key": key,
                    "sim": (_simhash(words, is_long, starts, size) >> 32).astype(np.int32), "parity": _parity(words, starts),
                    "words": size.astype(np.int32), "marks": _marks(words, starts, size, edits, commonness)})

    return emit


def _bags(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each line, how many of its words fall into each of ``_BAG`` classes, up to 127."""
    line = np.repeat(np.arange(size.size), size)
    counts = np.bincount(line * _BAG + (words % np.uint64(_BAG)).astype(np.int64), minlength=size.size * _BAG)
    return np.minimum(counts, 127).astype(np.int8)


def _line_texts(wanted: KeyFilter):
    def emit(batches):
        recent = ~np.arange(_RECENT)  # the last key of each slot; most copies of a line are left out here
        for batch in batches:
            for _, _, data, offsets in text_parts(batch.column("text"), _PART_BYTES):
                _, _, words, _, starts, size, key, _ = _lines(data, offsets)
                own = np.flatnonzero(wanted.may_hold(key))
                own = own[np.unique(key[own], return_index=True)[1]]
                own = own[recent[key[own] & (_RECENT - 1)] != key[own]]
                recent[key[own] & (_RECENT - 1)] = key[own]
                words, size = words[_ranges(starts[own], size[own])], size[own]
                bags = _bags(words, size)
                levels = ((1 << np.minimum(bags, 8).astype(np.int16)) - 1).astype(np.uint8).view(np.int64).reshape(-1, _LEVELS)
                yield pa.RecordBatch.from_pydict({
                    "key": key[own], "words": _binary((words >> np.uint64(33)).astype(np.int32), size),
                    "bag": _binary(bags, np.full(own.size, _BAG)).cast(pa.string()),
                    "has_more": bags.reshape(-1, _BAG).max(axis=1, initial=0) > 8,
                    **{f"level{i}": levels[:, i].copy() for i in range(_LEVELS)}})

    return emit


def _packed_marks(batches):
    """The marks of all lines with what is needed to compare these, packed by bucket; equal lines of a part stand once."""
    def packed(part: pa.Table) -> pa.RecordBatch:
        key, own = np.unique(part["key"].to_numpy(), return_index=True)
        own = np.sort(own)
        part = part.take(pa.array(own)).combine_chunks()
        marks, bounds = _values(part["marks"].combine_chunks() if part.num_rows else pa.array([], pa.binary()), np.int64)
        rows = np.empty(marks.size, _MARK)
        rows["mark"] = marks
        for name in ("key", "parity", "sim", "words"):
            rows[name] = np.repeat(part[name].to_numpy(), np.diff(bounds))
        bucket = (marks & (_BUCKETS - 1)).astype(np.uint16)
        size = np.bincount(bucket, minlength=_BUCKETS)
        used = np.flatnonzero(size)
        return pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "marks": _binary(rows[np.argsort(bucket, kind="stable")], size[used])})

    waiting, lines = [], 0
    for batch in batches:
        waiting.append(batch)
        lines += batch.num_rows
        if lines >= _PACKED_LINES:
            yield packed(pa.Table.from_batches(waiting))
            waiting, lines = [], 0
    if waiting:
        yield packed(pa.Table.from_batches(waiting))


def _sorted_marks(blocks: list[bytes], alone_too: bool) -> pa.RecordBatch:
    """Unpacked lines by mark, SimHash and key, each once; without marks of a single line unless ``alone_too``."""
    rows = np.frombuffer(b"".join(blocks), _MARK)
    if not alone_too:
        order = np.argsort(rows["mark"])
        mark = rows["mark"][order]
        shared = np.zeros(mark.size + 1, bool)
        shared[1:-1] = mark[1:] == mark[:-1]
        rows = rows[order[shared[1:] | shared[:-1]]]
    rows = rows[np.lexsort((rows["key"], rows["sim"], rows["mark"]))]
    new = np.ones(rows.size, bool)
    new[1:] = (rows["mark"][1:] != rows["mark"][:-1]) | (rows["key"][1:] != rows["key"][:-1])
    return pa.RecordBatch.from_pydict({name: rows[name][new] for name in ("mark", "key", "parity", "words")})


def _near_marks(least: float, few: int = 1 << 18, most: int = 1 << 22):
    """``_neighbours`` of packed marks that come bucket by bucket.

    Of a bucket with more than ``most`` rows only so many are held at once, and
    all of its marks count as crowded.
    """
    find = _neighbours(least)

    def parts(batches):
        blocks, size, bucket, is_cut = [], 0, None, False
        for batch in batches:
            for own, block in zip(batch.column("bucket").to_pylist(), batch.column("marks").to_pylist()):
                is_new = own != bucket
                if size >= (few if is_new and not is_cut else most) or (is_new and is_cut):
                    is_cut |= not is_new
                    yield _sorted_marks(blocks, is_cut), is_cut
                    blocks, size = [], 0
                is_cut &= not is_new
                bucket = own
                blocks.append(block)
                size += len(block) // _MARK.itemsize
        if blocks:
            yield _sorted_marks(blocks, is_cut), is_cut

    def emit(batches):
        for rows, is_cut in parts(batches):
            if is_cut:
                none = pa.ListArray.from_arrays(pa.array(np.zeros(rows.num_rows + 1, np.int32)), pa.array([], pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    **{name: rows.column(name) for name in ("key", "mark", "parity", "words")}, "crowded": np.ones(rows.num_rows, bool), "before": none})
            else:
                yield from find([rows])

    return emit


def _neighbours(least: float):
    """Of lines sorted by mark, those with possible partners shortly ``before`` them and those of ``crowded`` marks.

    A mark is crowded if it has more lines than are compared that way.
    """
    reach = _NEIGHBOURS + 1

    def found(rows: pa.Table, first: int, end: int) -> pa.RecordBatch:
        mark, key, parity, words = (rows.column(name).to_numpy() for name in ("mark", "key", "parity", "words"))
        # Lines that begin a stretch of more than _NEIGHBOURS + 1 of their mark, and all lines of such stretches.
        begins = np.zeros(mark.size, bool)
        begins[:max(0, mark.size - reach)] = mark[:-reach] == mark[reach:]
        crowded = begins.copy()
        possible = np.zeros((mark.size, _NEIGHBOURS), bool)
        others = np.zeros((mark.size, _NEIGHBOURS), np.int64)
        for k in range(1, reach + 1):
            crowded[k:] |= begins[:-k]
            if k < reach:
                edits = ((1 - least) * np.maximum(words[k:], words[:-k]) + 1e-9).astype(np.int64)
                apart = np.bitwise_count(parity[k:].view(np.uint64) ^ parity[:-k].view(np.uint64))
                possible[k:, k - 1] = (mark[k:] == mark[:-k]) & (np.abs(words[k:] - words[:-k]) + apart <= 2 * edits)
                others[k:, k - 1] = key[:-k]
        own = np.flatnonzero(possible.any(axis=1) | crowded)
        own = own[(own >= first) & (own < end)]
        ends = np.concatenate([[0], np.cumsum(possible[own].sum(axis=1))])
        before = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others[own][possible[own]]))
        return pa.RecordBatch.from_pydict({
            "key": key[own], "mark": mark[own], "parity": parity[own], "words": words[own], "crowded": crowded[own], "before": before})

    def emit(batches):
        rows, done = None, 0
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            rows = batch if rows is None else pa.concat_tables([rows, batch])
            end = rows.num_rows - reach  # later ones may have neighbours in the next batch
            if end > done:
                yield found(rows, done, end)
                rows, done = rows.slice(max(0, end - reach)), min(end, reach)
        if rows is not None:
            yield found(rows, done, rows.num_rows)

    return emit


def _lacking(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each pair of lines, how many different words one of them has and the other lacks, whichever are more."""
    size = np.array([(a.size, b.size) for a, b in pairs], np.int64).reshape(-1)
    words = np.concatenate([np.zeros(0, np.int32), *[line for pair in pairs for line in pair]]).astype(np.int64)
    line = np.repeat(np.arange(size.size), size)
    words = np.sort(line >> 1 << 32 | words << 1 | line & 1)  # by pair, word and side
    words = words[np.diff(words, prepend=-1) != 0]
    shared = np.flatnonzero(words[1:] ^ words[:-1] == 1)
    kinds = np.bincount(words >> 32 << 1 | words & 1, minlength=size.size).reshape(-1, 2)
    return kinds.max(axis=1) - np.bincount(words[shared] >> 32, minlength=len(pairs))


def _similar(least: float):
    @F.arrow_udf("boolean")
    def similar_lines(a: pa.Array, b: pa.Array) -> pa.Array:
        (a, a_bounds), (b, b_bounds) = _values(a, np.int32), _values(b, np.int32)
        allowed = ((1 - least) * np.maximum(np.diff(a_bounds), np.diff(b_bounds)) + 1e-9).astype(np.int64)
        places = zip(a_bounds.tolist(), a_bounds[1:].tolist(), b_bounds.tolist(), b_bounds[1:].tolist())
        pairs = [_trim(a[i:j], b[k:m]) for i, j, k, m in places]
        # Replacing word by word bounds the edits from above, the words that the other line lacks from below.
        out = np.array([_replacements(x, y) for x, y in pairs], np.int64) <= allowed
        left = np.flatnonzero(~out & (np.array([abs(x.size - y.size) for x, y in pairs], np.int64) <= allowed))
        left, band = left[_lacking([pairs[i] for i in left]) <= allowed[left]], 16
        while left.size:  # most pairs are settled in a narrow band
            bands = np.minimum(allowed[left], band)
            distance = banded_distances([pairs[i][0] for i in left], [pairs[i][1] for i in left], bands)
            out[left] = distance <= bands
            left, band = left[(distance > bands) & (bands < allowed[left])], band * 4
        return pa.array(out)

    return similar_lines


def _replacements(a: np.ndarray, b: np.ndarray) -> int:
    """Edits that turn one line into the other without moving any word."""
    size = min(a.size, b.size)
    return int(np.count_nonzero(a[:size] != b[:size])) + max(a.size, b.size) - size


def _trim(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both lines without their common beginning and end, which no edit needs."""
    for _ in range(2):  # once from the front, once from the back
        size = min(a.size, b.size)
        differ = a[:size] != b[:size]
        same = int(differ.argmax()) if differ.any() else size
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _edits(a: Column, b: Column, least: float) -> Column:
    """How many edits two lines of ``a`` and ``b`` words may differ by."""
    return F.floor((1 - least) * F.greatest(a, b) + 1e-9)


def _possible(a: Column, b: Column, least: float) -> Column:
    """Whether the lengths and parities of two lines allow them to be alike."""
    longer = F.abs(a["words"] - b["words"])
    return longer + F.bit_count(a["parity"].bitwiseXOR(b["parity"])) <= 2 * _edits(a["words"], b["words"], least)


def _bags_allow(a: Column, b: Column, least: float) -> Column:
    """Whether the counts of their words allow two lines to be alike.

    Of k edits each takes away at most one word and adds at most one.
    """
    apart = F.zip_with(a["bag"], b["bag"], lambda x, y: F.abs(x.cast("int") - y))
    return F.aggregate(apart, F.abs(a["words"] - b["words"]), lambda x, y: x + y) <= 2 * _edits(a["words"], b["words"], least)


def _unpacked(line: dict[str, Column]) -> dict[str, Column]:
    """A line whose counts of words, up to 127, are the characters of a string, with an array of them instead."""
    return line | {"bag": F.array(*[F.ascii(F.substring(line["bag"], i + 1, 1)) for i in range(_BAG)])}


def _levels_allow(a: Column, b: Column, least: float) -> Column:
    """Like ``_bags_allow`` with the first eight words of each class only: rules out less, but takes few steps."""
    apart = F.abs(a["words"] - b["words"])
    for i in range(_LEVELS):
        apart += F.bit_count(a[f"level{i}"].bitwiseXOR(b[f"level{i}"]))
    return apart <= 2 * _edits(a["words"], b["words"], least)


def _length_class(words: Column, least: float) -> Column:
    """Lines that are alike have the same class or neighbouring ones."""
    return F.floor(F.log(words) / max(-1.000001 * math.log(least), 1e-3)).cast("int")


def _tasks(spark: SparkSession) -> int:
    """How many parts to compare lines in: pairs hold few bytes but much work, so Spark must not merge their parts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _alike(near: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs of line keys in ``near`` (``a``, ``b``) whose words (``texts``) are similar enough."""
    spark = near.sparkSession
    near, _ = write_table(near.repartition(_tasks(spark), "a", "b").distinct(), spark, "near-lines")
    pairs = near.join(texts.selectExpr("key a", "words a_words"), "a").join(texts.selectExpr("key b", "words b_words"), "b")
    alike, _ = write_table(pairs.where(_similar(least)("a_words", "b_words")).select("a", "b"), spark, "alike-lines")
    return alike


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after ``links`` (``a``, ``b``) between their nodes or others joined some of them."""
    of = groups.select(F.col("node").alias("of"), "component")
    for side in "ab":
        links = links.join(of, F.col(side) == F.col("of"), "left").withColumn(side, F.coalesce("component", side)).select("a", "b")
    merged, _ = write_table(connected_components(links), groups.sparkSession, "merged-groups")
    above = merged.select(F.col("node").alias("component"), F.col("component").alias("above"))
    return groups.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component")).unionByName(
        merged.join(groups, "node", "left_anti"))


def repeated_lines(documents: DataFrame, least: float = 0.8, min_chars: int = MIN_CHARS) -> DataFrame:
    """For each ``doc_id`` with lines that are not blank: ``n_lines`` and the sorted numbers of the ``repeated`` ones.

    Lines end at line feeds and count from 0.  Two lines are alike if they
    are equal or, from ``min_chars`` characters on, if their edit distance in
    words is at most ``1 - least`` of the longer one.  Of each connected group the
    occurrence with the smallest (``doc_id``, line) is kept.  Rows of one id
    count as one document; rows without an id or any visible text have no row.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null")
    scan = _scan(min_chars, _commonness(documents), least)
    lines, _ = write_table(
        documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, line int, key long, sim int, parity long, words int, marks binary"),
        spark, "lines")

    packed = lines.select("key", "sim", "parity", "words", "marks").mapInArrow(_packed_marks, "bucket int, marks binary")
    listed, _ = write_table(
        packed.repartition(_tasks(spark), "bucket").sortWithinPartitions("bucket")
        .mapInArrow(_near_marks(least), "key long, mark long, parity long, words int, crowded boolean, before array<long>"),
        spark, "line-marks")

    near = listed.select("key", F.explode("before").alias("other"))
    wanted = KeyFilter(listed.select("key").unionByName(near.selectExpr("other key")), "key")
    levels = [f"level{i}" for i in range(_LEVELS)]
    texts = documents.select("text").mapInArrow(
        _line_texts(wanted), "key long, words binary, bag string, has_more boolean, " + ", ".join(f"{name} long" for name in levels))
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    texts, _ = write_table(texts.repartition(_tasks(spark), "key").withColumn("copy", first).where("copy = 1").drop("copy"), spark, "line-words")
    alike = _alike(near.selectExpr("least(key, other) a", "greatest(key, other) b"), texts, least)

    joined = connected_components(alike)
    crowded = listed.where("crowded").select("mark", "key", "parity", "words").join(texts.select("key", "bag", "has_more", *levels), "key")
    crowded, _ = write_table(crowded.join(joined, F.col("key") == F.col("node"), "left").select(
        "mark", "key", "parity", "words", "bag", "has_more", *levels, _length_class(F.col("words"), least).alias("length"),
        F.coalesce("component", "key").alias("group")), spark, "crowded-lines")
    # One side leaves out each mark's largest group, whose lines need not meet each other.
    largest = crowded.groupBy("mark", "group").count().groupBy("mark").agg(F.max_by("group", "count").alias("largest"))
    others = crowded.join(largest, "mark").where(F.col("group") != F.col("largest")).drop("largest")
    others = others.withColumn("length", F.explode(F.array(*[F.col("length") + i for i in (-1, 0, 1)])))
    a, b = ({name: F.col(f"{side}.{name}") for name in crowded.columns} for side in "ab")
    apart = (a["mark"] == b["mark"]) & (a["length"] == b["length"]) & (a["group"] != b["group"])
    apart &= _possible(a, b, least) & _levels_allow(a, b, least)
    apart &= ~(a["has_more"] | b["has_more"]) | _bags_allow(_unpacked(a), _unpacked(b), least)
    rest = others.alias("a").join(crowded.alias("b"), apart).selectExpr("least(a.key, b.key) a", "greatest(a.key, b.key) b")
    alike = _merged(joined, _alike(rest, texts, least))

    # A line's place in the corpus as one number, of which Spark finds the least without sorting.
    lines = lines.select("doc_id", "line", "key", (F.col("doc_id").cast("decimal(19,0)") * F.lit(1 << 31) + F.col("line")).alias("place"))
    kinds = lines.groupBy("key").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"))
    groups, _ = write_table(
        kinds.join(alike, F.col("key") == F.col("node"), "left").where("n > 1 or node is not null")
        .select("key", "place", F.coalesce("component", "key").alias("group")), spark, "line-groups")
    kept = groups.groupBy("group").agg(F.min("place").alias("kept"))
    repeated = lines.join(groups.select("key", "group").join(kept, "group").select("key", "kept"), "key").where("place <> kept")
    repeated = repeated.groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_set("line")).alias("repeated"))
    counted = lines.groupBy("doc_id").agg(F.size(F.collect_set("line")).cast("long").alias("n_lines"))
    return counted.join(repeated, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", "n_lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def drop_repeated_lines(documents: DataFrame, least: float = 0.8, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds.

    A document goes only if it loses lines and no other than blank ones are
    left.  ``n_chars``, if there, is counted anew.
    """
    found = repeated_lines(documents, least, min_chars).where(F.size("repeated") > 0)
    found = found.select(F.col("doc_id").alias("_of"), F.col("repeated").alias("_repeated"))
    joined = documents.join(found, F.col("doc_id") == F.col("_of"), "left")
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_repeated", i))
    text = F.when(F.col("_of").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    out = joined.withColumn("text", text).where(F.col("_of").isNull() | F.col("text").rlike(r"\S")).select(*documents.columns)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out
