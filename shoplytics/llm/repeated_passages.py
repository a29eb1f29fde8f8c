"""Passages that an earlier document holds already, cut out of every text.

A passage repeats if ``LENGTH`` bytes in a row also start in a document with a smaller id.

1. Every window of that length is named by its anchor, the string of ``ANCHOR`` bytes with the lowest hash in it. Equal
   windows have equal anchors wherever they occur. Neighbouring windows mostly share theirs and travel as one piece of text to
   the bucket of that anchor. Of pieces that are equal within a task, only that of the smallest id travels.
2. A bucket drops copies, and then pieces whose anchor, with half of what can surround it, one document alone holds. The others form shards of bounded size; each gets its
   suffix array and the common prefixes of neighbours in it, which show the windows that are equal.
3. The distinct windows of each shard are looked up in the other shards of the bucket by binary search, so every window
   learns the smallest id that holds it.
4. Windows with a smaller id elsewhere go back to their documents as spans, which are merged and cut out.

Strings that very many documents hold make poor anchors, as a single bucket would get all that surrounds them. A sample
shows which these are; they name a window only if it has no other string. This changes where a window is compared, never
the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.workspace import materialize
from shoplytics.llm.shingles import mix
from shoplytics.llm.suffixes import common_prefixes, suffix_array

LENGTH = 50
ANCHOR = 12
SLICE_BYTES = 3 << 20
# Text of the pieces of one bucket, and of the pieces that one suffix array covers.
BUCKET_BYTES, SHARD_BYTES = 24 << 20, 4 << 20
# Pieces hold about this many times the bytes of the texts, as they overlap.
OVERLAP = 3.4
# Windows that a piece holds at most.
PIECE_WINDOWS = 256
# A string is frequent if this much text holds it this often; slots are what its hash is remembered by.
SAMPLE_BYTES, FREQUENT, SLOTS = 32 << 20, 50, 1 << 22
MOST_FREQUENT = 200_000

_PIECES = "bucket int, found boolean, n int, text_bytes int, docs binary, versions binary, starts binary, windows binary, anchors binary, text binary"
_SPANS = "key long, version long, start long, end long"
# What a piece is described by, and the kind of number that each travels as.
_KINDS = {"docs": np.int64, "versions": np.int64, "starts": np.int64, "windows": np.int16, "anchors": np.uint32}
ZSTD = pa.Codec("zstd", compression_level=6)
_NO_ID = np.iinfo(np.int64).max


def cut_repeats(
    docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    Texts are compared as UTF-8 bytes. ``spans`` are the maximal runs of bytes (``start``, ``end``) that are covered by strings of
    ``length`` bytes which also start in a document with a smaller ``doc_id``; ``kept`` is the rest, as bytes, since a cut can
    fall inside a character. Strings are judged on the input, not on what is left. A null text counts as empty. Rows with the same id
    do not remove each other's passages, nor do rows without an id, which come after all others. Other columns are ignored.
    """
    docs = _with_versions(docs.select("doc_id", "text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, round(size * OVERLAP / bucket_bytes))
    slots = _frequent_slots(docs, size)
    pieces = docs.mapInArrow(_cut_pieces(length, buckets, slots), _PIECES)
    spans = pieces.groupBy("bucket").applyInArrow(_find_repeats(length, shard_bytes, slots), _SPANS)
    spans = spans.groupBy("key", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # The join moves the texts compressed.
    packed = docs.mapInArrow(_pack_texts, "doc_id long, key long, version long, n_bytes long, packed binary")
    rows = packed.join(spans, ["key", "version"], "left").select("doc_id", "n_bytes", "packed", "spans")
    return rows.mapInArrow(_cut_texts, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _with_versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``key``, the id with a number for null, and ``version``.

    The version tells the texts of rows with the same id apart and is 0 for all other rows.
    """
    docs = docs.withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)))
    repeated = docs.groupBy("key").agg(F.count("*").alias("_rows")).filter("_rows > 1")
    repeated = materialize(repeated)
    if repeated.isEmpty():
        return docs.withColumn("version", F.lit(0).cast("long"))
    return docs.join(repeated, "key", "left").withColumn("version", F.when(F.col("_rows") > 1, F.xxhash64("text")).otherwise(0)).drop("_rows")


def _frequent_slots(docs: DataFrame, size: int) -> np.ndarray:
    """The slots of strings that occur ``FREQUENT`` times or more in a sample of the texts, as a sorted list."""
    sample = docs.sample(min(1.0, SAMPLE_BYTES / max(size, 1)), seed=0)
    counted = sample.mapInArrow(_count_strings, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    frequent = counted.filter(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "slot").limit(MOST_FREQUENT)
    return np.array(sorted(row.slot for row in frequent.collect()), np.int64)


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, parts in _slices(batch.column("text"), ANCHOR):
            slots, counts = np.unique(_string_hashes(np.frombuffer(b"".join(parts), np.uint8)) % np.uint64(SLOTS), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_pydict({"slot": slots[often].astype(np.int32), "n": counts[often]})


def _slices(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Parts of the texts that together stay near ``SLICE_BYTES``: row, offset and bytes of each.

    The parts of a longer text overlap so that each of its windows is in just one of them.
    """
    rows, offsets, parts, held = [], [], [], 0
    for row, text in enumerate(texts.cast(pa.binary())):
        content = text.as_py() or b""
        for begin in range(0, len(content) - length + 1, SLICE_BYTES):
            part = content[begin : begin + SLICE_BYTES + length - 1]
            if held and held + len(part) > SLICE_BYTES + length:
                yield np.array(rows), np.array(offsets), parts
                rows, offsets, parts, held = [], [], [], 0
            rows.append(row)
            offsets.append(begin)
            parts.append(part)
            held += len(part)
    if parts:
        yield np.array(rows), np.array(offsets), parts


def _string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each ``ANCHOR`` bytes in a row, by doubling the length of hashed strings."""
    hashes, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        step = min(size, ANCHOR - size)
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        size, factor = size + step, factor * factor % 2**64
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _anchor_order(data: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """A number for each string of ``ANCHOR`` bytes; the lowest one in a window is its anchor. Frequent ones come last."""
    hashes = _string_hashes(data)
    return (hashes >> np.uint64(1)) | (frequent[hashes % np.uint64(SLOTS)] << np.uint64(63))


def _anchors(data: np.ndarray, length: int, frequent: np.ndarray) -> np.ndarray:
    """The anchor of the window at each position."""
    lowest, size, width = _anchor_order(data, frequent), 1, length - ANCHOR + 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    return np.minimum(lowest[: len(lowest) - (width - size)], lowest[width - size :]) if size < width else lowest


def _flags(slots: np.ndarray) -> np.ndarray:
    frequent = np.zeros(SLOTS, np.uint64)
    frequent[slots] = 1
    return frequent


def _cut_pieces(length: int, buckets: int, slots: np.ndarray):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _flags(slots)
        for batch in batches:
            ids = batch.column("key").to_numpy()
            versions = batch.column("version").to_numpy()
            for rows, offsets, parts in _slices(batch.column("text"), length):
                content = b"".join(parts)
                begins, windows, anchors, part = _pieces(content, parts, length, frequent)
                docs = ids[rows[part]]
                firsts = np.cumsum([0, *map(len, parts)])
                pieces = {
                    "docs": docs,
                    "versions": versions[rows[part]],
                    "starts": begins - firsts[part] + offsets[part],
                    "windows": windows,
                    # 24 bits tell the anchors of a bucket apart well enough to drop most pieces that are alone.
                    "anchors": mix(anchors) >> np.uint64(40),
                }
                copies = _copies(content, begins, begins + windows + length - 1, docs, anchors)
                bucket = (mix(anchors) % np.uint64(buckets)).astype(np.int64)
                bucket[copies] = int(anchors[0] % np.uint64(buckets)) + buckets
                yield from _packed(pieces, bucket, buckets, begins, content, length)

    return cut


def _pieces(content: bytes, parts: list[bytes], length: int, frequent: np.ndarray) -> tuple:
    """Runs of windows with the same anchor: where they begin, how many windows, the anchor, and the part they are in."""
    lowest = _anchors(np.frombuffer(content, np.uint8), length, frequent)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes)
    leads = np.append(True, lowest[1:] != lowest[:-1])
    leads[(ends - sizes)] = True
    # Windows that would reach into the next part are none: their run begins where the last one of the part ended.
    leads[(ends - length + 1)[:-1]] = True
    begins = np.flatnonzero(leads)
    windows = np.diff(np.append(begins, len(lowest)))
    part = np.searchsorted(ends, begins, "right")
    whole = begins + length <= ends[part]
    begins, windows, part = begins[whole], windows[whole], part[whole]
    times = -(-windows // PIECE_WINDOWS)
    step = (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)) * PIECE_WINDOWS
    begins, windows, part = (np.repeat(a, times) for a in (begins, windows, part))
    begins, windows = begins + step, np.minimum(windows - step, PIECE_WINDOWS)
    return begins, windows, lowest[begins], part


def _copies(content: bytes, begins: np.ndarray, ends: np.ndarray, docs: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Which pieces a document with a smaller id holds too, as a whole."""
    _, place, count = np.unique(anchors, return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[place] > 1)
    several = several[np.argsort(docs[several], kind="stable")]
    first: dict[bytes, int] = {}
    copies = np.zeros(len(begins), bool)
    spans = zip(begins[several].tolist(), ends[several].tolist(), docs[several].tolist(), strict=True)
    copies[several] = [first.setdefault(content[begin:end], doc) < doc for begin, end, doc in spans]
    return copies


def _packed(pieces: dict, bucket: np.ndarray, buckets: int, begins: np.ndarray, content: bytes, length: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that gets any of the ``pieces``; copies need no text and no anchor."""
    order = np.argsort(bucket, kind="stable")
    ends = begins + pieces["windows"] + length - 1
    filled, firsts = np.unique(bucket[order], return_index=True)
    rows = []
    for number, chosen in zip(filled.tolist(), np.split(order, firsts[1:]), strict=True):
        found = number >= buckets
        spans = [] if found else zip(begins[chosen].tolist(), ends[chosen].tolist(), strict=True)
        text = b"".join([content[b:e] for b, e in spans])
        row = {"bucket": number % buckets, "found": found, "n": len(chosen), "text_bytes": len(text)}
        row |= {name: ZSTD.compress(a[chosen].astype(_KINDS[name]).tobytes(), asbytes=True) for name, a in pieces.items()}
        rows.append(row | {"text": ZSTD.compress(text, asbytes=True)})
    schema = [("bucket", pa.int32()), ("found", pa.bool_()), ("n", pa.int32()), ("text_bytes", pa.int32())]
    schema += [(name, pa.binary()) for name in (*pieces, "text")]
    yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))


def _find_repeats(length: int, shard_bytes: int, slots: np.ndarray):
    def find(bucket: pa.Table) -> pa.Table:
        copies = bucket.filter(bucket["found"])
        docs, versions, starts, windows = (_joined(copies, name) for name in ("docs", "versions", "starts", "windows"))
        spans = [(docs, versions, starts, windows + (length - 1))]
        bucket = bucket.filter(pc.invert(bucket["found"]))
        docs, versions, starts, windows, anchors = (
            _joined(bucket, name) for name in ("docs", "versions", "starts", "windows", "anchors")
        )
        sizes = windows + (length - 1)
        if len(docs):
            content = _unpacked(bucket["text"], bucket["text_bytes"])
            ends = np.cumsum(sizes)
            copied = _copies(content, ends - sizes, ends, docs, anchors)
            spans.append((docs[copied], versions[copied], starts[copied], sizes[copied]))
            chosen = np.flatnonzero(~copied)
            chosen = chosen[_held_by_several(anchors[chosen], docs[chosen])]
            begins, frequent = ends - sizes, _flags(slots)
            blocks = [chosen[block] for block in _blocks(sizes[chosen], shard_bytes)]
            sides = [_sides(_text_of(content, begins[b], sizes[b]), sizes[b], length, frequent) for b in blocks]
            if sides:
                chosen = chosen[_may_share(anchors[chosen], docs[chosen], *map(np.concatenate, zip(*sides, strict=True)))]
            for piece, first, count in _repeated_windows(content, ends - sizes, sizes, docs, chosen, length, shard_bytes):
                spans.append((docs[piece], versions[piece], starts[piece] + first, count + length - 1))
        docs, versions, starts, sizes = (np.concatenate(column) for column in zip(*spans, strict=True))
        return pa.table({"key": docs, "version": versions, "start": starts, "end": starts + sizes})

    return find


def _joined(bucket: pa.Table, name: str) -> np.ndarray:
    kind = np.dtype(_KINDS[name])
    values = np.frombuffer(_unpacked(bucket[name], pc.multiply(bucket["n"], kind.itemsize)), kind)
    return values.astype(np.int64)


def _unpacked(packed: pa.ChunkedArray, sizes: pa.ChunkedArray) -> bytes:
    return b"".join([ZSTD.decompress(p, n, asbytes=True) for p, n in zip(packed.to_pylist(), sizes.to_pylist(), strict=True)])


def _held_by_several(anchors: np.ndarray, docs: np.ndarray) -> np.ndarray:
    _, place = np.unique(anchors, return_inverse=True)
    order = np.argsort(place, kind="stable")
    firsts = np.flatnonzero(np.append(True, place[order][1:] != place[order][:-1]))
    return (np.minimum.reduceat(docs[order], firsts) < np.maximum.reduceat(docs[order], firsts))[place]


def _blocks(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Indices of neighbouring pieces that together hold about ``most`` bytes."""
    block = np.cumsum(sizes) // most
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1) if len(sizes) else []


def _text_of(content: bytes, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join([content[b : b + n] for b, n in zip(begins.tolist(), sizes.tolist(), strict=True)]), np.uint8)


def _sides(data: np.ndarray, sizes: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each piece, hashes of its anchor with what follows and with what precedes it, and if it holds the anchor once.

    Two equal windows agree on half of what surrounds their anchor, before or after it. A piece too short on a side has a 0.
    """
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    order = np.append(_anchor_order(data, frequent), np.zeros(ANCHOR - 1, np.uint64))
    order[(ends[:, None] - np.arange(1, ANCHOR)).ravel()] = np.iinfo(np.uint64).max
    places = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, firsts), sizes))
    _, leads, counts = np.unique(np.searchsorted(firsts, places, "right"), return_index=True, return_counts=True)
    at, reach = places[leads], (length - ANCHOR + 1) // 2
    hashes = []
    for begin in (at, at - reach):
        inside = (begin >= firsts) & (begin + ANCHOR + reach <= ends)
        total = np.zeros(len(at), np.uint64)
        for k, factor in enumerate(mix(np.arange(1, ANCHOR + reach + 1, dtype=np.uint64))):
            total += (data[np.where(inside, begin + k, 0)].astype(np.uint64) + np.uint64(1)) * factor
        hashes.append(np.where(inside, total | np.uint64(1), np.uint64(0)))
    return *hashes, counts == 1


def _may_share(anchors: np.ndarray, docs: np.ndarray, after: np.ndarray, before: np.ndarray, once: np.ndarray) -> np.ndarray:
    """Which pieces can have a window in common with another document; those with a repeated anchor are all kept."""
    kept = np.isin(anchors, anchors[~once])
    for side in (after, before):
        kept |= (side > 0) & _held_by_several(side, docs)
    return kept


def _repeated_windows(
    content: bytes, begins: np.ndarray, sizes: np.ndarray, docs: np.ndarray, chosen: np.ndarray, length: int, shard_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows of the ``chosen`` pieces that a smaller id holds: the piece, the first window and how many."""
    shards = [chosen[block] for block in _blocks(sizes[chosen], shard_bytes)]
    indexed = [_index_shard(content, begins[s], sizes[s], docs[s], length) for s in shards]
    for k, (pieces, (strings, lowest, place, string, doc)) in enumerate(zip(shards, indexed, strict=True)):
        lowest = lowest.copy()
        for other in indexed[:k] + indexed[k + 1 :]:
            found = np.minimum(np.searchsorted(other[0], strings), len(other[0]) - 1)
            same = other[0][found] == strings
            lowest[same] = np.minimum(lowest[same], other[1][found[same]])
        gone = np.sort(place[lowest[string] < doc])
        if len(gone):
            leads = np.flatnonzero(np.append(True, np.diff(gone) > 1))
            firsts = np.cumsum(sizes[pieces]) - sizes[pieces]
            piece = np.searchsorted(firsts, gone[leads], "right") - 1
            yield pieces[piece], gone[leads] - firsts[piece], np.diff(np.append(leads, len(gone)))


def _index_shard(content: bytes, begins: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> tuple:
    """The distinct windows of a shard in order with the smallest id of each; and every window's place, string and id."""
    data = _text_of(content, begins, sizes)
    firsts = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    shared = common_prefixes(data, order, firsts, length)
    piece = np.repeat(np.arange(len(sizes)), sizes)
    is_window = np.arange(len(data)) - firsts[piece] <= sizes[piece] - length
    string = np.cumsum(shared[order] < length)
    real = is_window[order]
    place, string = order[real], string[real]
    leads = np.append(True, string[1:] != string[:-1])
    doc, at = docs[piece[place]], np.flatnonzero(leads)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[place[at]]
    return strings.view(f"S{length}").ravel(), np.minimum.reduceat(doc, at), place, np.cumsum(leads) - 1, doc


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        packed = pa.array([ZSTD.compress(text.as_buffer(), asbytes=True) for text in texts], pa.binary())
        columns = {name: batch.column(name).cast(pa.int64()) for name in ("doc_id", "key", "version")}
        yield pa.RecordBatch.from_pydict(columns | {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "packed": packed})


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans")
        inner = spans.flatten()
        begins, ends = (inner.field(name).to_numpy() for name in ("start", "end"))
        lengths = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
        firsts = np.cumsum(lengths) - lengths
        sizes, kept, merged = batch.column("n_bytes"), [], []
        for packed, size, first, count in zip(batch.column("packed"), sizes.to_pylist(), firsts, lengths, strict=True):
            content = ZSTD.decompress(packed.as_buffer(), size, asbytes=True)
            runs = _merged(begins[first : first + count], ends[first : first + count])
            edges = [0, *(edge for run in runs for edge in run), len(content)]
            merged.append([{"start": b, "end": e} for b, e in runs])
            kept.append(b"".join([content[b:e] for b, e in zip(edges[::2], edges[1::2], strict=True)]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = {"doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": sizes}
        yield pa.RecordBatch.from_pydict(columns | {"spans": pa.array(merged, kind), "kept": pa.array(kept, pa.binary())})


def _merged(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Spans that touch or overlap, as one."""
    if not len(begins):
        return []
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    leads = np.flatnonzero(np.append(True, begins[1:] > ends[:-1]))
    return list(zip(begins[leads].tolist(), ends[np.append(leads[1:] - 1, len(ends) - 1)].tolist(), strict=True))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document an earlier one holds already, and the hash of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
