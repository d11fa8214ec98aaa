"""Text probabilities by logistic context mixing.

Texts are coded bit by bit. For each bit, several predictors look up how often
it was set after their own hashed context; their logits are combined by weights
that a small gate selects, learned online, and the mix is refined by what really
followed such a prediction. Frequent words have codes whose bits are predicted
from the words before (see ``running_text``). A rare word is coded as such there,
and then by itself: its document's class, which stands for language and style,
gives it a share by its count there, and each counted word gives up a little for
words that are spelled. The bits of a spelling are predicted from the bytes of
the word so far. So each distinct rare word is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from flowcast.llm import running_text
from flowcast.llm.staging import staged
from flowcast.llm.words import WordIndex
from flowcast.llm.workers import frugal

#: Predictors, and the slots of each one's table; their counts are all that is sent to every task.
PREDICTORS, SLOT_BITS = 5, 20
SLOTS = 1 << SLOT_BITS
#: Classes of documents, and the groups of like documents by which a task sums up its own to find them.
CLASSES, PROFILES = 8, 32
#: Tasks that join these groups, so that few reach the driver.
JOINED = 8
#: Gates: the place in the word (4), how well the word so far is known (4), and the bit (8).
GATES = 128
INPUTS = PREDICTORS + 1
#: Steps of the mixed logit for the refinement, from -8 to 8.
REFINED = 33
#: Word bytes that are spelled together; the arrays for each take some 200 bytes.
CHUNK = 1 << 17
#: Words whose bits are counted in one task, as each such task sends a table of counts.
COUNTED = 1 << 20
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Model:
    counts: np.ndarray  # by predictor, slot and bit
    weights: np.ndarray  # by gate and input
    refined: np.ndarray  # by bit and step: the probability of a set bit


@dataclass
class Spelling:
    """The distinct steps in which some words are spelled: a byte after the beginning of a word."""

    byte: np.ndarray
    place: np.ndarray
    contexts: np.ndarray  # by predictor
    word: np.ndarray  # of each byte of the words, each followed by a space
    step: np.ndarray  # of the same


def _spelled(words: pa.StringArray, classes: np.ndarray) -> Spelling:
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    data = np.frombuffer(" ".join([*words.to_pylist(), ""]).encode(), np.uint8)
    word = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - starts[word]
    own = classes[word].astype(np.uint64) + np.uint64(1)
    # A sum of mixed bytes and places from the start of the word: the hash of the word so far.
    mixed = (data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)) * _K1
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _K2
    upto = np.cumsum(mixed)
    begun = (upto - mixed - (upto - mixed)[starts][word]) * _K1 + own
    # Steps are numbered in the order in which they first appear.
    step = pc.dictionary_encode(pa.array((begun ^ mixed) * _K2 + mixed)).indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(step), prepend=-1))
    contexts = [own + (np.minimum(place, 3).astype(np.uint64) << np.uint64(8))]
    for k in range(1, PREDICTORS - 1):
        before = np.where(place >= k, np.roll(data, k), 0).astype(np.uint64)
        contexts.append(contexts[-1] * _K2 + before + np.uint64(k))
    contexts.append(begun)
    return Spelling(data[first], place[first], np.stack([c[first] * _K1 for c in contexts]), word, step)


def _bits(steps: Spelling) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit from the highest: its number, its value, and the slots of the predictors, which also depend on the bits before."""
    for bit in range(8):
        begun = ((steps.byte.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - bit)) * _K2
        slots = ((steps.contexts ^ begun) * _K1 >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        yield bit, (steps.byte >> (7 - bit)) & 1, slots


def _inputs(counts: np.ndarray, slots: np.ndarray, bit: int, place: np.ndarray, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Logits of the predictors and a constant, and the gate. ``without`` is a bit that is taken off the counts once."""
    # Both counts of a slot are looked up as one number.
    seen = np.stack([counts[k].view(np.int64)[:, 0].take(slots[k], mode="clip") for k in range(PREDICTORS)]).view(np.float32).reshape(PREDICTORS, -1, 2)
    if without is not None:
        seen = np.maximum(seen - np.stack([without == 0, without == 1], axis=1).astype(np.float32), 0)
    x = np.empty((len(place), INPUTS), np.float32)
    x[:, :PREDICTORS] = np.log((seen[:, :, 1] + 0.2) / (seen[:, :, 0] + 0.2)).T
    x[:, PREDICTORS] = 0.3
    known = np.searchsorted([1, 8, 128], seen[PREDICTORS - 1].sum(axis=1), side="right")
    return x, (np.minimum(place, 3) * 4 + known) * 8 + bit


def _probability(logit: np.ndarray) -> np.ndarray:
    return np.clip(1 / (1 + np.exp(-np.clip(logit, -15, 15))), 1e-6, 1 - 1e-6)


def _step(logit: np.ndarray) -> np.ndarray:
    return np.rint((np.clip(logit, -8, 8) + 8) * (REFINED - 1) / 16).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        upto = np.cumsum(pc.binary_length(batch.column("word")).to_numpy(zero_copy_only=False) + 1)
        at = 0
        while at < len(upto):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + CHUNK)))
            yield batch.slice(at, end - at)
            at = end


def count_contexts(units: DataFrame) -> np.ndarray:
    """How often each bit was clear and set in each slot, over all distinct training words.

    Distinct words count once, however frequent: spelling is for words that are
    rare or new.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PREDICTORS, SLOTS * 2), np.float32)
        for batch in _chunks(batches):
            steps = _spelled(batch.column("word"), batch.column("class").to_numpy())
            times = np.bincount(steps.step).astype(np.float32)
            for _, value, slots in _bits(steps):
                for k in range(PREDICTORS):
                    np.add.at(sums[k], slots[k] * 2 + value, times)
        used = np.flatnonzero(sums)
        for at in range(0, len(used), 1 << 18):
            part = used[at : at + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(sums.ravel()[part])], names=["slot", "n"])

    tasks = -(-units.count() // COUNTED)
    sums = units.where("n > 0").select("word", "class").coalesce(max(tasks, 1)).mapInArrow(frugal(count), "slot int, n float").groupBy("slot").agg(F.sum("n").cast("float").alias("n"))
    counts = np.zeros(PREDICTORS * SLOTS * 2, np.float32)
    for batch in sums.toArrow().to_batches():  # at most as many rows as there are slots
        counts[batch.column("slot").to_numpy()] = batch.column("n").to_numpy()
    return counts.reshape(PREDICTORS, SLOTS, 2)


def learn_weights(units: DataFrame, counts: np.ndarray) -> Model:
    """The weights of the mix and its refinement, learned online in each task and joined by how sure each task is of them.

    A word's own occurrence is taken off the counts while its bits are
    predicted, so the weights suit words that weren't counted.
    """
    cells = INPUTS * INPUTS

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = np.zeros((GATES, INPUTS, INPUTS)) + np.eye(INPUTS)
        weights = np.full((GATES, INPUTS), 1 / PREDICTORS)
        hits = np.zeros((2, 8 * REFINED))
        for batch in _chunks(batches):
            steps = _spelled(batch.column("word"), batch.column("class").to_numpy())
            times = np.bincount(steps.step).astype(np.float32)
            for bit, value, slots in _bits(steps):
                x, gate = _inputs(counts, slots, bit, steps.place, value)
                order = np.argsort(gate.astype(np.uint8), kind="stable")
                ends = np.concatenate(([0], np.cumsum(np.bincount(gate, minlength=GATES))))
                for g in range(bit, GATES, 8):
                    rows = order[ends[g] : ends[g + 1]]
                    if len(rows):
                        part, n, is_set = x.take(rows, axis=0), times.take(rows), value.take(rows).astype(np.int64)
                        logit = part @ weights[g]
                        p = _probability(logit)
                        hits += np.bincount((is_set * 8 + bit) * REFINED + _step(logit), n, 16 * REFINED).reshape(2, -1)
                        shape[g] += (part * (n * p * (1 - p))[:, None]).T @ part
                        weights[g] += np.linalg.solve(shape[g], part.T @ (n * (is_set - p)))
        out = np.concatenate([shape.ravel(), np.einsum("gij,gj->gi", shape, weights).ravel(), hits.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out), dtype=np.int32)), pa.array(out)], names=["cell", "value"])

    sums = units.where("n > 0").select("word", "class").mapInArrow(frugal(learn), "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    flat = np.zeros(GATES * (cells + INPUTS) + 16 * REFINED)
    flat[sums.column("cell").to_numpy()] = sums.column("value").to_numpy()
    shape, pulled, hits = np.split(flat, [GATES * cells, GATES * (cells + INPUTS)])
    shape = shape.reshape(GATES, INPUTS, INPUTS) + 1e-9 * np.eye(INPUTS)
    weights = np.linalg.solve(shape, pulled.reshape(GATES, INPUTS)[:, :, None])[:, :, 0]
    hits = hits.reshape(2, 8, REFINED)
    prior = _probability(np.linspace(-8, 8, REFINED))
    return Model(counts, weights.astype(np.float32), ((hits[1] + 20 * prior) / (hits.sum(axis=0) + 20)))


def word_logs(words: pa.StringArray, classes: np.ndarray, model: Model) -> np.ndarray:
    """log10 of each word's probability in a document of its class."""
    steps = _spelled(words, classes)
    products = np.ones(len(steps.byte))
    for bit, value, slots in _bits(steps):
        x, gate = _inputs(model.counts, slots, bit, steps.place)
        logit = np.einsum("ij,ij->i", x, model.weights[gate])
        p = (_probability(logit) + model.refined[bit, _step(logit)]) / 2
        products *= np.where(value == 1, p, 1 - p)
    return np.bincount(steps.word, np.log10(products)[steps.step], len(words))


# Documents: their class, and their words as places in a list of the task's own.


def byte_shares(text: bytes) -> np.ndarray:
    return np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1))


def classes_of(texts: pa.Array, centres: np.ndarray) -> np.ndarray:
    shares = np.array([byte_shares(t.as_py().encode()) for t in texts])
    return np.stack([((shares - c) ** 2).sum(axis=1) for c in centres]).argmin(axis=0)


def _texts(docs: DataFrame) -> DataFrame:
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("bigint").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return docs.select(F.col("doc_id").cast("bigint"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))


def grouped(points: np.ndarray, weights: np.ndarray, most: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of at most ``most`` groups of weighted points, by k-means, and the weight of each group."""
    chosen = [0]
    distance = ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < min(most, len(points)):  # the next centre is the point farthest from the others, but for the odd few
        order = np.argsort(distance, kind="stable")
        upto = np.cumsum(weights[order])
        chosen.append(order[np.searchsorted(upto, upto[-1] * 0.98) if upto[-1] > 50 else -1])
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    centres = points[chosen]
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * (points @ centres.T)).argmin(axis=1)
        share = (nearest[:, None] == np.arange(len(centres))) * weights[:, None]
        sums = share.sum(axis=0)
        centres = np.where(sums[:, None] > 0, (share.T @ points) / np.maximum(sums, 1)[:, None], centres)
    return centres, sums


def find_classes(docs: DataFrame) -> np.ndarray:
    """Centres of the byte shares of all training documents, by k-means.

    Each task sums up its documents by weighted groups, and groups are grouped again.
    """

    def profiles(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        points, weights = np.zeros((0, 256)), np.zeros(0)
        for more, times in parts:
            points, weights = grouped(np.vstack([points, more]), np.concatenate([weights, times]), PROFILES, rounds=3)
            points, weights = points[weights > 0], weights[weights > 0]
        task = np.full(len(points), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(task, pa.int32()), pa.array(weights), pa.array([p.tobytes() for p in points], pa.binary())], names=["task", "weight", "centre"])

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return profiles((np.array([byte_shares(t.as_py().encode()) for t in b.column("text")]), np.ones(len(b))) for b in batches if len(b))

    def points_of(table: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(table.column("centre").to_pylist())).reshape(-1, 256), table.column("weight").to_numpy()

    def of_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return profiles(points_of(b) for b in batches if len(b))

    columns = "task int, weight double, centre binary"
    found = _texts(docs).where("not held_out").select("text").mapInArrow(frugal(of_texts), columns)
    # In a fixed order, so that a rerun finds the same classes.
    joined = found.repartition(JOINED, "task").sortWithinPartitions("task", "weight", "centre").mapInArrow(frugal(of_profiles), columns).toArrow()
    return grouped(*points_of(joined), CLASSES, rounds=20)[0] if len(joined) else np.zeros((1, 256))


def _planes(places: np.ndarray) -> bytes:
    """Numbers with all their low bytes first, then the next bytes, and so on: this packs well."""
    return places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


LISTED = "task bigint, place int, class int, word string, n bigint, doc_id bigint, held_out boolean, n_bytes bigint, words binary"


def listed_words(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Two kinds of rows by ``task``: its documents, with ``words`` as places, and its distinct words by class at those places.

    ``n`` counts a word in training documents. The end of a text is the word
    without letters. Texts stay where they are read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, index, sums = TaskContext.get().partitionId(), WordIndex(), np.zeros(0, np.int64)
        schema = pa.schema([("task", pa.int64()), ("place", pa.int32()), ("class", pa.int32()), ("word", pa.string()), ("n", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_bytes", pa.int64()), ("words", pa.binary())])

        def rows(length: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(length, f.type)).cast(f.type) for f in schema], schema=schema)

        for batch in batches:
            texts = batch.column("text")
            classes = classes_of(texts, centres)
            parts, names = [], []
            for k in np.unique(classes):
                part = batch.take(pa.array(np.flatnonzero(classes == k)))
                split = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
                coded = pc.dictionary_encode(pa.concat_arrays([pa.array([""]), split.flatten()]))
                names.append(pc.binary_join_element_wise(pa.scalar(chr(65 + k)), coded.dictionary, ""))
                parts.append((k, part, split, coded))
            # The words of all classes together, as each look-up goes through the whole index.
            placed = np.split(index.places(pa.concat_arrays(names))[0], np.cumsum([len(n) for n in names])[:-1])
            for (k, part, split, coded), places in zip(parts, placed):
                codes = coded.indices.to_numpy(zero_copy_only=False)[1:]
                offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
                real = codes != 0  # splitting leaves empty strings at the ends of a text
                upto = np.concatenate(([0], np.cumsum(real)))[offsets]
                words = places[codes[real]].astype("<i4")
                end = np.array([places[0]], "<i4")
                held = part.column("held_out").to_numpy(zero_copy_only=False)
                sums = np.concatenate([sums, np.zeros(len(index.words) - len(sums), np.int64)])
                learned = np.repeat(~held, np.diff(upto))
                sums += np.bincount(words[learned], minlength=len(sums))
                sums[places[0]] += int((~held).sum())
                listed = [_planes(np.concatenate([words[a:b], end])) for a, b in zip(upto[:-1], upto[1:])]
                yield rows(
                    len(part),
                    {
                        "task": pa.array(np.full(len(part), task)),
                        "class": pa.array(np.full(len(part), k)),
                        "doc_id": part.column("doc_id"),
                        "held_out": part.column("held_out"),
                        "n_bytes": pc.binary_length(part.column("text")),
                        "words": pa.array(listed, pa.binary()),
                    },
                )
        for at in range(0, len(index.words), 100_000):
            part = index.words.slice(at, 100_000)
            classes = pc.index_in(pc.utf8_slice_codeunits(part, 0, 1), value_set=pa.array([chr(65 + k) for k in range(len(centres))]))
            yield rows(
                len(part),
                {
                    "task": pa.array(np.full(len(part), task)),
                    "place": pa.array(np.arange(at, at + len(part))),
                    "class": classes,
                    "word": pc.utf8_slice_codeunits(part, 1),
                    "n": pa.array(sums[at : at + len(part)]),
                },
            )

    return _texts(docs).mapInArrow(frugal(scan), LISTED)


#: What a task needs to know of a word in its list.
ENTRY = np.dtype([("place", "<i4"), ("rank", "<i4"), ("known", "<i8"), ("log", "<f8")])
#: Entries that are sorted by task together.
SORTED = 1 << 20


def entries_by_task(at: pa.ListArray, ranks: np.ndarray, known: np.ndarray, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What is known of some words, gathered for each task that lists them. ``at`` holds a word's tasks and its places there."""
    places = at.flatten().to_numpy()
    word = np.repeat(np.arange(len(at), dtype=np.int32), pc.list_value_length(at).to_numpy())
    for a in range(0, len(places), SORTED):
        part = places[a : a + SORTED]
        order = np.argsort(part >> 32, kind="stable")
        tasks, own = part[order] >> 32, word[a : a + SORTED][order]
        entries = np.empty(len(part), ENTRY)
        entries["place"], entries["rank"], entries["known"], entries["log"] = part[order] & 0xFFFFFFFF, ranks[own], known[own], logs[own]
        starts = np.flatnonzero(np.diff(tasks, prepend=-1))
        ends = (np.append(starts, len(part)) * ENTRY.itemsize).astype(np.int32)
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(entries)])
        yield pa.RecordBatch.from_arrays([pa.array(tasks[starts]), packed], names=["task", "entries"])


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: token counts, a unigram ``base_score`` and the model's ``score``, both log10 probabilities.

    Learns from the documents for which crc32 of the id modulo 7 isn't 2; the
    others are ``held_out``. Tokens are words in lower-case A-Z, cut at ASCII
    white space, and one end. ``bits_per_byte`` is the score in bits over the
    text's bytes, null if it has none. Word counts grow with the corpus without
    a limit, the tables of contexts up to a size that every task can hold. A null text counts as empty. Rows that
    repeat an id are learned and scored each; a null id is for training; extra
    columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    centres = find_classes(docs)
    listed = staged(listed_words(docs, centres))
    entries = listed.where("place is not null")
    # A word stands at most once in each task's list, so few places are gathered for it.
    at = F.shiftleft("task", 32) + F.col("place")
    by_class = entries.select("word", "class", "n", at.alias("at")).repartition("word").groupBy("word", "class").agg(F.sum("n").alias("n"), F.collect_list("at").alias("at"))
    word = Window.partitionBy("word")
    each = by_class.select("*", F.sum("n").over(word).alias("known"), (F.row_number().over(word.orderBy("class")) == 1).alias("first"))
    # Words in order share the beginnings of their spelling.
    units = staged(each.sortWithinPartitions("class", "word"))
    totals = units.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("first") & (F.col("known") > 0)).alias("v")).first()
    per_class = {r["class"]: r["n"] for r in units.where("word = ''").select("class", "n").collect()}  # ends, one per training document
    frequent = units.where(f"first and known >= {running_text.SEEN}").orderBy(F.desc("known"), "word").limit(running_text.FREQUENT).select("word", "known").toArrow()
    seen = frequent.column("known").to_numpy()
    codes = running_text.prefix_code(np.append(seen, totals["n"] - seen.sum() + 1))
    reader = running_text.Reader(frequent.column("word").combine_chunks(), *codes, running_text.slot_bits(totals["n"]))
    mix = running_text.learn_mix(_texts(docs).where("not held_out"), reader, lambda texts: classes_of(texts, centres), totals["n"])
    rare = units.where("n > 0").join(F.broadcast(spark.createDataFrame(frequent.select(["word"]))), "word", "left_anti")
    # By class: its rare tokens, its distinct rare words, and how much of each word's count goes to spelling.
    n, once, twice = F.col("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    kept_back = {r["class"]: (r["tokens"], r["spelled"], r["off"]) for r in rare.groupBy("class").agg(
        F.sum(n).alias("tokens"), ((once + 1) / (once + 2 * twice + 2)).alias("off"), ((once + 1) / (once + 2 * twice + 2) * F.count("*") / F.sum(n)).alias("spelled")
    ).collect()}
    tokens, spelled, off = np.array([kept_back.get(k, (1, 1.0, 0.0)) for k in range(CLASSES)]).T
    class_logs = np.log10([(per_class.get(k, 0) + 1) / (sum(per_class.values()) + CLASSES) for k in range(CLASSES)])

    model = learn_weights(units, count_contexts(units))
    shared = spark.sparkContext.broadcast((model.counts, model.weights, model.refined))
    running = spark.sparkContext.broadcast((mix.logits, mix.levels, mix.weights, mix.refined))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for both in _chunks(batches):
            ranks = reader.ranks(both.column("word"))
            is_rare = ranks == len(reader.words)
            all_logs = np.zeros(len(both))
            batch = both.filter(pa.array(is_rare))
            k = batch.column("class").to_numpy()
            counted = np.maximum(batch.column("n").to_numpy() - off[k], 0) / tokens[k]
            # Added as logarithms: a long word's own probability may be too small for a number.
            with np.errstate(divide="ignore"):
                logs = np.logaddexp(np.log(counted), np.log(spelled[k]) + word_logs(batch.column("word"), k, own) * np.log(10)) / np.log(10)
            all_logs[is_rare] = logs
            yield from entries_by_task(both.column("at"), ranks, both.column("known").to_numpy(), all_logs)

    told = units.select("word", "class", "known", "n", "at").mapInArrow(frugal(score), "task bigint, entries binary")
    texts = listed.where("place is null").select("task", "class", "doc_id", "held_out", "n_bytes", "words")
    both = told.unionByName(texts, allowMissingColumns=True)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's words come first, then its documents."""
        task, entries, known, logs, ranks = None, [], None, None, None
        mixed = running_text.Mix(*running.value)
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if tasks[a] != task:
                    task, entries = tasks[a], []
                of_words = part.column("entries").drop_null()
                entries += [np.frombuffer(e.as_py(), ENTRY) for e in of_words]
                part = part.slice(len(of_words))
                if not len(part):
                    continue
                if entries:
                    told_here = np.concatenate(entries)
                    by_place = np.empty_like(told_here)
                    by_place[told_here["place"]] = told_here
                    known, logs, ranks = by_place["known"].copy(), by_place["log"].copy(), by_place["rank"].astype(np.int64)
                    base, entries = np.log10((known + 1) / (totals["n"] + totals["v"] + 1)), []
                classes, found = part.column("class").to_numpy(), []
                upto = np.cumsum(pc.binary_length(part.column("words")).to_numpy(zero_copy_only=False)) // 4
                at = 0
                while at < len(part):  # documents of about STRETCH tokens together
                    end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + running_text.STRETCH)))
                    texts = [np.frombuffer(w.as_py(), np.uint8).reshape(4, -1).T.copy().view("<i4")[:, 0] for w in part.column("words").slice(at, end - at)]
                    places, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
                    starts = np.cumsum(lengths) - lengths
                    score = logs[places] + running_text.token_logs(ranks[places], lengths, classes[at:end], reader, mixed)
                    sums = [np.add.reduceat(x, starts) for x in ((known[places] > 0).astype(np.int64), base[places], score)]
                    found += zip(lengths.tolist(), sums[0].tolist(), sums[1].tolist(), (sums[2] + class_logs[classes[at:end]]).tolist())
                    at = end
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), part.column("n_bytes"), *(pa.array(c) for c in zip(*found))], names=["doc_id", "held_out", "n_bytes", "n_tokens", "n_known", "base_score", "score"])

    summed = both.repartition("task").sortWithinPartitions("task", F.col("entries").isNull())
    result = summed.mapInArrow(frugal(add), "doc_id bigint, held_out boolean, n_bytes bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return result.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(totals["n"]).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.when(F.col("n_bytes") > 0, -F.col("score") / float(np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
