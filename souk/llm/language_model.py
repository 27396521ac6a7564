"""A gated recurrent language model over words, trained and applied on Spark.

The output softmax is factored by class.  The 1,024 most frequent words form
classes of 32 and get their probability within the class from the network.  All
other words fall into 16 classes by their last two letters; within these, a
word's share comes from its count in the whole training corpus.  Training is truncated
backpropagation through time: every task trains on its own documents, from
common parameters, and the tasks' results are averaged after each round.
Scoring carries the hidden state through a whole document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import stored
from souk.llm.texts import groups, held_out, mix, words

END = np.uint64(0x5EED0E2D)
"""Stands for the end of a text among word hashes."""
NETWORK_WORDS, CLASS_WORDS, TAIL_CLASSES = 1024, 32, 16
LISTED_WORDS = 1 << 17
"""Most frequent words whose counts every task holds; others are joined."""
HIDDEN, WINDOW, LANES = 16, 32, 128
ROUNDS = ((0, 1), (1, 4), (4, 8))
"""Eighths of the training documents that each round reads."""


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their tail classes, and starts."""
    found = words(batch.column("text").to_pylist())
    ends = found.starts[1:]
    tails = (mix(found.tails.astype(np.uint64)) % np.uint64(TAIL_CLASSES)).astype(np.int32)
    return np.insert(found.hashes, ends, END), np.insert(tails, ends, 0), found.starts + np.arange(len(found.starts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in groups(batches, size=16 << 20):
        parts = [_tokens(part)[:2] for part in groups(iter([batch]))]
        hashes, first, times = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
        tails = np.concatenate([p[1] for p in parts])[first]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(tails), pa.array(times)], ["word", "tail", "times"])


@dataclass
class Vocabulary:
    """Counts of the listed words (sorted by hash) and what all others sum to.

    ``network_ids`` are below ``NETWORK_WORDS``, or -1.  ``tail_sizes`` are the
    tokens plus distinct words plus one of each tail class.
    """

    hashes: np.ndarray
    counts: np.ndarray
    network_ids: np.ndarray
    tail_sizes: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places among the listed words, and whether a word is listed."""
        first = np.searchsorted(self.hashes >> np.uint64(44), np.arange(1 << 20, dtype=np.uint64)) if not hasattr(self, "_first") else self._first
        self._first = first
        at = np.minimum(first[hashes >> np.uint64(44)], len(self.hashes) - 1)
        later = np.flatnonzero(self.hashes[at] < hashes)
        while len(later):  # the few hashes that share their first bits with smaller ones
            at[later] += 1
            later = later[(at[later] < len(self.hashes) - 1) & (self.hashes[np.minimum(at[later], len(self.hashes) - 1)] < hashes[later])]
        at = np.minimum(at, len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


class Network:
    """Parameters by name, with the passes over windows of (steps, lanes)."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in parameters.items()}
        self.steps = 0

    @staticmethod
    def start(counts: np.ndarray, tails: np.ndarray) -> Network:
        """Small random weights, with biases that give each word its frequency."""
        random = np.random.default_rng(5)
        of = lambda *shape, scale=0.1: (random.standard_normal(shape) * scale).astype(np.float32)
        classes = NETWORK_WORDS // CLASS_WORDS
        by_class = counts.reshape(classes, CLASS_WORDS)
        return Network({
            "input": of(NETWORK_WORDS + TAIL_CLASSES, HIDDEN, scale=0.5), "gates": of(HIDDEN, 3 * HIDDEN, scale=0.4), "gate_bias": np.zeros(3 * HIDDEN, np.float32), "recurrent": of(HIDDEN, 3 * HIDDEN, scale=0.3),
            "class": of(HIDDEN, classes + TAIL_CLASSES), "class_bias": np.log(np.concatenate((by_class.sum(1), tails)) + 0.5).astype(np.float32),
            "word": of(classes, HIDDEN, CLASS_WORDS), "word_bias": np.log(by_class + 0.1).astype(np.float32),
        })

    def forward(self, ids: np.ndarray, keep: np.ndarray, state: np.ndarray):
        """States before each step, the last state, and what the way back needs.

        ``ids`` and ``keep`` are (steps, lanes).  States have their features
        first, then steps and lanes, so that each operation runs along lanes.
        """
        p, h = self.p, state
        halved = np.repeat(np.array([0.5, 1], np.float32), (2 * HIDDEN, HIDDEN))  # sigmoid(x) is (1 + tanh(x / 2)) / 2
        by_id = np.ascontiguousarray(((p["input"] @ p["gates"] + p["gate_bias"]) * halved).T)
        given = by_id.take(ids.reshape(-1), axis=1).reshape(-1, *ids.shape)
        recurrent = np.ascontiguousarray((p["recurrent"] * halved).T)
        states, new, candidate = (np.empty((HIDDEN, *ids.shape), np.float32) for _ in range(3))
        gates = np.empty((2 * HIDDEN, *ids.shape), np.float32)
        for t in range(len(ids)):
            states[:, t] = h
            past = recurrent @ h
            gate = past[: 2 * HIDDEN]
            gate += given[: 2 * HIDDEN, t]
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            gates[:, t], candidate[:, t] = gate, past[2 * HIDDEN :]
            now = gate[HIDDEN:] * past[2 * HIDDEN :]
            now += given[2 * HIDDEN :, t]
            np.tanh(now, out=now)
            new[:, t] = now
            now -= h
            now *= gate[:HIDDEN]
            now += h
            now *= keep[t]
            h = now
        return states, h, (gates[:HIDDEN], gates[HIDDEN:], new, candidate)

    def output(self, states: np.ndarray, ids: np.ndarray, gradient: dict | None = None):
        """Natural log probability of each id's class, and of network words within it.

        ``states`` is (features, ids).  With ``gradient``, adds the parameters'
        gradients of the mean loss to it and returns the states' gradient as well.
        """
        p, n, classes = self.p, len(ids), NETWORK_WORDS // CLASS_WORDS
        kind = np.where(ids < NETWORK_WORDS, ids // CLASS_WORDS, ids - NETWORK_WORDS + classes).astype(np.uint8)
        order = np.argsort(kind, kind="stable")
        kind, within, states = kind[order], ids[order] % CLASS_WORDS, states.take(order, axis=1)
        found, back = self._softmax(p["class"], p["class_bias"], states, kind, n, gradient, "class")
        edges = np.searchsorted(kind, np.arange(classes + 1))
        if gradient is not None:
            gradient["word"], gradient["word_bias"] = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
        for c in range(classes):
            rows = slice(edges[c], edges[c + 1])
            if edges[c] < edges[c + 1]:
                more, way = self._softmax(p["word"][c], p["word_bias"][c], states[:, rows], within[rows], n, gradient, "word", c)
                found[rows] += more
                if gradient is not None:
                    back[:, rows] += way
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        return found[place], None if back is None else back.take(place, axis=1)

    @staticmethod
    def _softmax(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, wanted: np.ndarray, n: int, gradient: dict | None, name: str, part=slice(None)):
        """Log probability of the wanted outcomes, and the gradient for the states."""
        logits = weights.T @ states
        logits += bias[:, None]
        logits -= logits.max(0)
        shares, at = np.exp(logits), np.arange(len(wanted))
        total = shares.sum(0)
        found = logits[wanted, at] - np.log(total)
        if gradient is None:
            return found, None
        shares /= total * n
        shares[wanted, at] -= np.float32(1 / n)
        if name not in gradient:
            gradient[name], gradient[f"{name}_bias"] = np.empty_like(weights), np.empty_like(bias)
        gradient[name][part], gradient[f"{name}_bias"][part] = states @ shares.T, shares.sum(1)
        return found, weights @ shares

    def gradients(self, ids: np.ndarray, keep: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The parameters' gradients of a window's mean loss, and the last state."""
        p, g = self.p, {}
        states, last, (update, reset, new, candidate) = self.forward(ids, keep, state)
        _, out = self.output(states.reshape(HIDDEN, -1), ids.reshape(-1), g)
        out = out.reshape(states.shape)
        # what a state's gradient is multiplied by on its way to the gates and to the state before
        to_update = (new - states) * update * (1 - update) * keep
        to_new = update * (1 - new * new) * keep
        to_reset = to_new * candidate * reset * (1 - reset)
        to_candidate, to_state = to_new * reset, (1 - update) * keep
        to_past = np.concatenate((to_update, to_reset, to_candidate)).reshape(3, *states.shape)
        past, after = np.empty_like(to_past), np.zeros_like(state)
        afters = np.empty_like(states)
        for t in range(len(ids) - 1, -1, -1):
            afters[:, t] = after
            way = to_past[:, :, t] * after
            past[:, :, t] = way
            after = after * to_state[:, t]
            after += p["recurrent"] @ way.reshape(3 * HIDDEN, -1)
            after += out[:, t]
        past = past.reshape(3 * HIDDEN, -1)
        g["recurrent"] = states.reshape(HIDDEN, -1) @ past.T
        given = np.concatenate((past[: 2 * HIDDEN], (to_new * afters).reshape(HIDDEN, -1)))
        flat = ids.reshape(-1).astype(np.int16)
        order = np.argsort(flat, kind="stable")
        seen, first = np.unique(flat[order], return_index=True)
        by_id = np.add.reduceat(given.take(order, axis=1), first, axis=1)
        g["gates"], g["gate_bias"] = p["input"][seen].T @ by_id.T, by_id.sum(1)
        g["input"] = np.zeros_like(p["input"])
        g["input"][seen] = (p["gates"] @ by_id).T
        return g, last

    def learn(self, ids: np.ndarray, keep: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One truncated window: forward, back and one Adam step; returns the last state."""
        p, (g, last) = self.p, self.gradients(ids, keep, state)
        self.steps += 1
        scale = rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, (m, v) in self.moments.items():
            m += 0.1 * (g[k] - m)
            v += 0.01 * (g[k] * g[k] - v)
            p[k] = p[k] - (scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return last


@dataclass
class LanguageModel:
    """A vocabulary, the network's parameters, and all training counts."""

    vocabulary: Vocabulary
    parameters: dict[str, np.ndarray]
    counts: DataFrame


def _network_ids(vocabulary: Vocabulary, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
    at, listed = vocabulary.look_up(hashes)
    ids = np.where(listed, vocabulary.network_ids[at], -1)
    return np.where(ids >= 0, ids, NETWORK_WORDS + tails)


def _train(vocabulary: Vocabulary, parameters: dict[str, np.ndarray], rate: float):
    """Train on a task's documents, joined into one stream that is cut into lanes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, trained = Network(dict(parameters)), 0
        for batch in groups(batches, size=4 << 20):
            ids, ends = [], []
            for part in groups(iter([batch])):
                hashes, tails, _ = _tokens(part)
                ids.append(_network_ids(vocabulary, hashes, tails))
                ends.append(hashes == END)
            stream, end = np.concatenate(ids), np.concatenate(ends)
            lanes = min(LANES, max(1, len(stream) // WINDOW))
            steps = -(-len(stream) // lanes)
            fill = np.arange(lanes * steps) % len(stream)  # the last lane goes on with the first tokens
            lane_ids, keep = stream[fill].reshape(lanes, steps).T, (~end[fill]).astype(np.float32).reshape(lanes, steps).T
            state = np.zeros((HIDDEN, lanes), np.float32)
            for t in range(0, steps, WINDOW):
                state = network.learn(lane_ids[t : t + WINDOW], keep[t : t + WINDOW], state, rate)
            trained += len(stream)
        if trained:
            flat = np.concatenate([v.reshape(-1) for v in network.p.values()]) * np.float64(trained)
            yield pa.RecordBatch.from_arrays([pa.array([trained]), pa.array([flat.tobytes()], pa.binary())], ["trained", "weights"])

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trained, total = 0, None
    for batch in batches:
        for n, weights in zip(batch.column("trained").to_pylist(), batch.column("weights"), strict=True):
            trained += n
            more = np.frombuffer(weights.as_buffer(), np.float64)
            total = more.copy() if total is None else total + more
    if trained:
        yield pa.RecordBatch.from_arrays([pa.array([trained]), pa.array([total.tobytes()], pa.binary())], ["trained", "weights"])


def train(documents: DataFrame) -> LanguageModel:
    """Fit the model to rows (doc_id, text), every document once.

    Counts cover all words of all documents.  The Spark driver receives the
    ``LISTED_WORDS`` most frequent words and at most 8 sums of parameters a round.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = stored(source.mapInArrow(_count, "word long, tail int, times long").groupBy("word").agg(F.min("tail").alias("tail"), F.sum("times").alias("times")), "word-counts")
    listed = counts.orderBy(F.desc("times"), "word").limit(LISTED_WORDS).toArrow()
    by_tail = counts.groupBy("tail").agg(F.sum("times").alias("tokens"), F.count("*").alias("words")).collect()
    hashes, times, tails = listed["word"].to_numpy().view(np.uint64), listed["times"].to_numpy().astype(np.int64), listed["tail"].to_numpy()
    if not len(hashes):
        hashes, times, tails = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int32)
    rank = np.lexsort((hashes, -times))
    ids = np.full(len(hashes), -1)
    ids[rank[:NETWORK_WORDS]] = np.arange(min(len(hashes), NETWORK_WORDS))
    tokens, distinct = np.zeros(TAIL_CLASSES, np.int64), np.zeros(TAIL_CLASSES, np.int64)
    for row in by_tail:
        tokens[row["tail"]], distinct[row["tail"]] = row["tokens"], row["words"]
    of_network = ids >= 0
    rest = tokens - np.bincount(tails[of_network], times[of_network], TAIL_CLASSES).astype(np.int64)
    sizes = rest + distinct - np.bincount(tails[of_network], minlength=TAIL_CLASSES) + 1
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], times[order], ids[order], sizes, int(tokens.sum()), int(distinct.sum()))
    frequent = np.zeros(NETWORK_WORDS)
    frequent[ids[of_network]] = times[of_network]
    parameters = Network.start(frequent, rest).p
    part = F.pmod(F.xxhash64("doc_id"), F.lit(8))
    for k, (first, last) in enumerate(ROUNDS):
        trained = source.where((part >= first) & (part < last)).mapInArrow(_train(vocabulary, parameters, 0.02 / (k + 1)), "trained long, weights binary")
        sums = trained.repartition(8).mapInArrow(_add, "trained long, weights binary").collect()
        if sums:
            flat = sum(np.frombuffer(row["weights"], np.float64) for row in sums) / sum(row["trained"] for row in sums)
            cuts = np.cumsum([v.size for v in parameters.values()])[:-1]
            parameters = {k: x.reshape(v.shape).astype(np.float32) for (k, v), x in zip(parameters.items(), np.split(flat, cuts), strict=True)}
    return LanguageModel(vocabulary, parameters, counts)


def _in_lanes(starts: np.ndarray) -> np.ndarray:
    """Places (steps, lanes) of all tokens, whole documents to a lane; -1 is none."""
    sizes = np.diff(starts)
    lanes = int(np.clip(starts[-1] // max(sizes.max(), WINDOW), 1, 1024))
    heap, rows = [(0, k) for k in range(lanes)], [[] for _ in range(lanes)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        load, k = heap[0]
        rows[k].append(np.arange(starts[i], starts[i + 1]))
        heapq.heapreplace(heap, (load + int(sizes[i]), k))
    places = np.full((lanes, max(load for load, _ in heap)), -1)
    for k, row in enumerate(rows):
        if row:
            joined = np.concatenate(row)
            places[k, : len(joined)] = joined
    return places.T


def _score(vocabulary: Vocabulary, parameters: dict[str, np.ndarray], modulus: int):
    """A row for each document, and one for each of its unlisted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, task, done = Network(parameters), TaskContext.get().partitionId() << 36, 0
        log_counts, log_sizes = np.log10(vocabulary.counts + 1), np.log10(vocabulary.tail_sizes)
        for batch in groups(batches, size=4 << 20):
            found = [_tokens(part) for part in groups(iter([batch]))]
            hashes, tails = (np.concatenate([x[k] for x in found]) for k in (0, 1))
            starts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x[2]) for x in found]))))
            at, listed = vocabulary.look_up(hashes)
            network_ids = np.where(listed, vocabulary.network_ids[at], -1)
            ids = np.where(network_ids >= 0, network_ids, NETWORK_WORDS + tails)
            chance, state = np.zeros(len(ids) + 1), None
            places = _in_lanes(starts)
            for t in range(0, len(places), WINDOW):
                window = places[t : t + WINDOW]
                lanes = window[0] >= 0 if t else np.ones(window.shape[1], bool)
                if state is None:
                    state = np.zeros((HIDDEN, window.shape[1]), np.float32)
                if not lanes.all():
                    window, state, places = window[:, lanes], state[:, lanes], places[:, lanes]
                keep = (hashes[window] != END).astype(np.float32)
                states, state, _ = network.forward(ids[window], keep, state)
                chance[window.reshape(-1)] = network.output(states.reshape(HIDDEN, -1), ids[window].reshape(-1))[0]
            known = np.where(listed, log_counts[at], 0.0)
            within = np.where(network_ids >= 0, 0.0, known - log_sizes[tails])
            sums = lambda x: np.add.reduceat(x, starts[:-1])
            sizes, rare = np.diff(starts), np.flatnonzero(~listed)
            rows = task + done + np.arange(batch.num_rows)
            done += batch.num_rows
            ids_of = batch.column("doc_id")
            base = sums(known) - sizes * np.log10(vocabulary.tokens + vocabulary.distinct + 1)
            score = sums(chance[:-1] / np.log(10) + within)
            heads = [pa.array(rows), ids_of, pa.array(held_out(ids_of.to_pylist(), modulus)), pa.array(sizes), pa.array(sums(listed.astype(np.int64))), pa.array(base), pa.array(score), pa.array(mix(rows.astype(np.uint64)).view(np.int64))]
            names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "word"]
            yield pa.RecordBatch.from_arrays(heads, names)
            if len(rare):
                of = rows[np.searchsorted(starts, rare, "right") - 1]
                yield pa.RecordBatch.from_arrays([pa.array(of), *[pa.nulls(len(rare), x.type) for x in heads[1:-1]], pa.array(hashes[rare].view(np.int64))], names)

    return run


def score(documents: DataFrame, model: LanguageModel, modulus: int = 7) -> DataFrame:
    """Log10 probability of whole texts, by the model and by word counts alone.

    Returns per row doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score.  A null text is empty: its only token is the end.
    """
    source = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kinds = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, word long"
    parts = source.mapInArrow(_score(model.vocabulary, model.parameters, modulus), kinds)
    joined = parts.join(model.counts.select("word", "times"), "word", "left")
    rare = F.col("n_tokens").isNull()
    more = F.sum(F.when(rare, F.log10(F.coalesce("times", F.lit(0)) + 1)).otherwise(0.0))
    total = joined.groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "held_out", "n_tokens")],
        (F.sum("n_known") + F.count_if(rare & F.col("times").isNotNull())).alias("n_known"),
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.sum("base_score") + more).alias("base_score"),
        (F.sum("score") + more).alias("score"),
    )
    return total.drop("row")


def score_corpus(documents: DataFrame, modulus: int = 7) -> DataFrame:
    """Train on the documents that aren't held out, and score all of them."""
    training = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus != 2, F.lit(True))
    return score(documents, train(documents.where(training)), modulus)
