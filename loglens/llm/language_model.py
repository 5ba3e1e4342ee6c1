"""Score texts with a hashed maximum-entropy language model trained on the corpus.

The chance of a token is the chance of its class after the two tokens before it, times
the chance of the token within its class. Classes are the end mark, the most frequent
words, and groups of the other words by their last letters. A softmax over the classes
takes its weights from hashed features: the last token, and the one before it (a skip
feature). Within a group, a word is chosen by a binary tree over the group's words: each
fork starts at the odds of the words' counts and is moved by hashed features of the last
token and of the last two together. Tasks train on their own texts; their changes are
merged and sent out again, turn by turn, until every text was used once.

Texts are read once into *chunks*: their tokens as numbers into the chunk's own word
list. Counts of words over the whole corpus come back to the chunks by a join.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import byte_texts, documents, slices, stored

CHUNK_BYTES = 8 << 20
FREQUENT = 23
SUFFIX_CLASSES = 24
CLASSES = 1 + FREQUENT + SUFFIX_CLASSES
FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
TREE_DEPTH = 8
TREE_BITS = 18
BLOCK_VALUES = 24_576
TURNS = 3
RATE = 0.3
TREE_RATE = 0.1
BATCH = 4096
#: The contexts (rows of ``_contexts``) that tell classes apart, and words within a class.
CLASS_CONTEXTS = (0, 1)
TREE_CONTEXTS = (0, 2)
PRIOR = 0.1
END = b""


def _chunks(docs: DataFrame, folds: int, held: int) -> DataFrame:
    """One row per chunk of texts: documents, token numbers, words and their training counts."""

    def numbering():
        words = defaultdict()
        words.default_factory = words.__len__
        words[END]  # the end mark is number 0
        return words

    def read(batches):
        chunk = TaskContext.get().partitionId() << 32
        doc_ids, held_out, lengths, ids, words, size = [], [], [], [], numbering(), 0

        def row():
            numbers = np.concatenate(ids)
            train = np.repeat(~np.array(held_out), lengths)
            counts = np.bincount(numbers[train], minlength=len(words))
            values = [[chunk], [doc_ids], [held_out], [lengths], [numbers.astype("<u4").tobytes()],
                      [list(words)], [counts.tolist()]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)], schema.fieldNames())

        for part in slices(batches, "text", CHUNK_BYTES):
            kinds = [pa.int64(), pa.list_(part.schema.field("doc_id").type), pa.list_(pa.bool_()),
                     pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            for doc_id, fold, text in zip(part.column("doc_id").to_pylist(), part.column("fold").to_pylist(),
                                          byte_texts(part.column("text")), strict=True):
                tokens = (text or b"").lower().split()
                tokens.append(END)
                ids.append(np.fromiter(map(words.__getitem__, tokens), np.int64, len(tokens)))
                doc_ids.append(doc_id)
                held_out.append(fold == held)
                lengths.append(len(tokens))
                size += len(text or b"")
                if size >= CHUNK_BYTES:
                    yield row()
                    chunk, doc_ids, held_out, lengths, ids, words, size = chunk + 1, [], [], [], [], numbering(), 0
        if doc_ids:
            yield row()

    array = T.ArrayType
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("doc_ids", array(docs.schema["doc_id"].dataType)),
        T.StructField("held_out", array(T.BooleanType())), T.StructField("lengths", array(T.IntegerType())),
        T.StructField("ids", T.BinaryType()), T.StructField("words", array(T.BinaryType())),
        T.StructField("counts", array(T.LongType()))])
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return docs.select("doc_id", fold.alias("fold"), "text").mapInArrow(read, schema)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _word_classes(words: list[bytes], hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class 0 for the end, one for each word of ``frequent`` (hashes), the others by their last two bytes."""
    endings = {e: 1 + FREQUENT + zlib.crc32(e) % SUFFIX_CLASSES for e in {w[-2:] for w in words}}
    classes = np.fromiter((endings[w[-2:]] for w in words), np.int64, len(words))
    for k, value in enumerate(frequent):
        classes[hashes == value] = k + 1
    classes[hashes == _hashes([END])] = 0
    return classes


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """Hashes of three contexts for each token of a text, from the tokens before it."""
    last = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])
    skip = np.concatenate([np.zeros(1, np.uint64), last[:-1]])
    mixed = (last * np.uint64(0x9E3779B97F4A7C15)) ^ skip
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return np.stack([last * np.uint64(0x9E3779B97F4A7C15), skip * np.uint64(0x9E3779B97F4A7C15), mixed])


def _features(contexts: np.ndarray) -> np.ndarray:
    """The feature rows of each token, one for each of ``CLASS_CONTEXTS``."""
    kinds = np.arange(len(CLASS_CONTEXTS))[:, None]
    return (contexts[CLASS_CONTEXTS, :] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) + kinds * FEATURES


class WordTree:
    """Binary trees over the words of each class; a word's leaf comes from its hash.

    ``tokens`` and ``words`` count what each leaf (class, code) holds. The trees get
    deeper with the number of words, up to ``TREE_DEPTH``; words that share a leaf
    share its chance by their counts.
    """

    def __init__(self, tokens: np.ndarray, words: np.ndarray):
        grouped = words[1 + FREQUENT:].sum() / SUFFIX_CLASSES
        self.depth = int(np.clip(np.ceil(np.log2(max(2, grouped))), 1, TREE_DEPTH))
        tokens, words = (x.reshape(CLASSES, 1 << self.depth, -1).sum(2) for x in (tokens, words))
        mass = tokens + PRIOR * (words + 1)
        self.leaf_mass = mass.ravel()
        self.odds = np.zeros((CLASSES, 1 << self.depth), np.float32)
        for level in reversed(range(self.depth)):
            left, right = mass[:, 0::2], mass[:, 1::2]
            self.odds[:, 1 << level:2 << level] = np.log(right / left)
            mass = left + right
        self.odds = self.odds.ravel()

    def leaves(self, classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return classes << self.depth | (hashes >> np.uint64(64 - self.depth)).astype(np.int64)

    def forks(self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray):
        """Weight rows, directions (1 or -1) and scores of the forks on the way to each token's leaf."""
        level = np.arange(self.depth)[:, None]
        code = leaves & (1 << self.depth) - 1
        nodes = leaves - code + (1 << level | code >> self.depth - level)
        ways = ((code >> self.depth - 1 - level & 1) * 2 - 1).astype(np.float32)
        scores, rows = self.odds.take(nodes), []
        nodes = nodes.astype(np.uint32) * np.uint32(0x9E3779B1)
        for k, context in enumerate(TREE_CONTEXTS):
            mixed = (contexts[context] >> np.uint64(32)).astype(np.uint32) ^ nodes
            mixed *= np.uint32(0x85EBCA6B)
            rows.append((mixed >> np.uint32(32 - TREE_BITS)).astype(np.int64) + (k << TREE_BITS))
            scores += weights[:, 0].take(rows[-1])
        return rows, ways, np.clip(scores, -25, 25, out=scores)

    def log_chances(self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log chance of each token's leaf within its class."""
        _, ways, scores = self.forks(weights, leaves, contexts)
        return -np.log(np.multiply.reduce(1 + np.exp(-ways * scores), 0, np.float64))

    def train(self, weights: np.ndarray, leaves: np.ndarray, contexts: np.ndarray, used: np.ndarray) -> None:
        """Gradient steps over a chunk's tokens, in place; ``used`` counts each row's tokens."""
        for start in range(0, len(leaves), BATCH // 2):
            part = slice(start, start + BATCH // 2)
            rows, ways, scores = self.forks(weights, leaves[part], contexts[:, part])
            steps = np.float32(TREE_RATE) * ways / (1 + np.exp(ways * scores))
            for at in rows:
                np.add.at(used, at.ravel(), np.float32(1))
                np.add.at(weights[:, 0], at.ravel(), (steps / np.sqrt(used.take(at))).ravel())


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Summed weights of all classes after each token's features; kept small enough for exp."""
    scores = weights.take(features[0], 0)
    for feature in features[1:]:
        scores += weights.take(feature, 0)
    return np.clip(scores, -60, 60, out=scores)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sums over the classes. Not a matrix product, whose threads would wait for each other."""
    return np.einsum("ij->i", values)


def _log_chances(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Log chance of each token's class."""
    scores = _scores(weights, features)
    own = scores[np.arange(len(classes)), classes]
    return own - np.log(_row_sums(np.exp(scores, out=scores)))


def _chunk_tokens(row: dict, frequent: np.ndarray, tree: WordTree):
    """Token numbers, classes, leaves and contexts of a chunk; no context crosses a text's start."""
    numbers = np.frombuffer(row["ids"], "<u4")
    values = _hashes(row["words"])
    classes = _word_classes(row["words"], values, frequent)
    leaves = tree.leaves(classes, values)
    values[0] = 0
    return numbers, classes[numbers], leaves[numbers], _contexts(values[numbers])


def _train(weights: np.ndarray, classes: np.ndarray, features: np.ndarray, used: np.ndarray) -> None:
    """Gradient steps over a chunk's tokens, in place; ``used`` counts each row's tokens.

    Two neighbouring weights are added as one complex number, which halves the additions.
    """
    pairs, places = weights.view(np.complex64).reshape(-1), np.arange(CLASSES // 2)
    for start in range(0, len(classes), BATCH):
        rows, own = features[:, start:start + BATCH], classes[start:start + BATCH]
        slope = _scores(weights, rows)
        np.exp(slope, out=slope)
        slope *= (-1 / _row_sums(slope))[:, None]
        slope[np.arange(len(own)), own] += 1
        for feature in rows:
            before = used.take(feature)
            np.add.at(used, feature, np.float32(1))
            weight = used.take(feature) - before * np.float32(7 / 8)  # tokens of earlier batches count an eighth
            steps = slope * (np.float32(RATE) / np.sqrt(weight))[:, None]
            np.add.at(pairs, (feature[:, None] * len(places) + places).ravel(), steps.view(np.complex64).ravel())


def _turn(chunks: DataFrame, tables: list[tuple[np.ndarray, np.ndarray]], frequent: np.ndarray,
          tree: WordTree) -> None:
    """Train on ``chunks`` in parallel and merge the changes, each row's by the tokens behind it.

    ``tables`` are the weights and used counts of the classes and of the trees.
    """

    def blocks(weights):
        size = BLOCK_VALUES // weights.shape[1]
        return [slice(b, b + size) for b in range(0, len(weights), size)]

    def work(rows):
        any_ = False
        own = [(weights.copy(), used.copy()) for weights, used in tables]
        for batch in rows:
            for row in batch.to_pylist():
                _, classes, leaves, contexts = _chunk_tokens(row, frequent, tree)
                train = np.repeat(~np.array(row["held_out"]), row["lengths"])
                _train(own[0][0], classes[train], _features(contexts[:, train]), own[0][1])
                train &= classes > FREQUENT
                tree.train(own[1][0], leaves[train], contexts[:, train], own[1][1])
                any_ = True
        if any_:
            for k, ((weights, used), (after, seen)) in enumerate(zip(tables, own, strict=True)):
                new = (seen - used).astype(np.float32)
                change = (after - weights) * new[:, None]
                parts = blocks(weights)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()),
                     pa.array([change[at].tobytes() for at in parts], pa.binary()),
                     pa.array([new[at].tobytes() for at in parts], pa.binary())],
                    ["part", "block", "change", "new"])

    def merge(key, table):
        change, new = (sum(np.frombuffer(x, np.float32) for x in table.column(c).to_pylist())
                       for c in ("change", "new"))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int32()),
                         "change": [change.tobytes()], "new": [new.tobytes()]})

    kind = "part int, block int, change binary, new binary"
    changes = chunks.select("held_out", "lengths", "ids", "words").mapInArrow(work, kind)
    for row in changes.groupBy("part", "block").applyInArrow(merge, kind).collect():
        weights, used = tables[row["part"]]
        at = blocks(weights)[row["block"]]
        new = np.frombuffer(row["new"], np.float32)
        change = np.frombuffer(row["change"], np.float32).reshape(-1, weights.shape[1])
        weights[at] += change / np.maximum(1, new)[:, None]
        used[at] += new


def score_texts(docs: DataFrame, folds: int = 10, held: int = 0) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text), as log10 probabilities of the whole text.

    Tokens are lower-case words and one end mark. Documents whose id has a crc32 that
    leaves ``held`` when divided by ``folds`` are scored but not learned from.
    ``base_score`` is that of word frequencies alone. A null text counts as empty, a null
    doc_id as learned from; repeated rows each count and each give a row.
    """
    chunks = stored(_chunks(docs, folds, held), "chunks")
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "chunk", "at", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counted = stored(entries.groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    once = counted.where("c > 0")
    top = once.where(F.length("word") > 0).orderBy(F.desc("c"), "word").limit(FREQUENT).select("word").collect()
    frequent = _hashes([bytes(row["word"]) for row in top])

    leaves = CLASSES << TREE_DEPTH

    def add_up(batches):
        tokens, words = np.zeros(leaves), np.zeros(leaves)
        for batch in batches:
            found = batch.column("word").to_pylist()
            hashes = _hashes(found)
            own = _word_classes(found, hashes, frequent) << TREE_DEPTH
            own |= (hashes >> np.uint64(64 - TREE_DEPTH)).astype(np.int64)
            tokens += np.bincount(own, batch.column("c").to_numpy(), leaves)
            words += np.bincount(own, minlength=leaves)
        there = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(there), pa.array(tokens[there]), pa.array(words[there])], ["leaf", "tokens", "words"])

    tokens, words = np.zeros(leaves), np.zeros(leaves)
    for row in once.select("word", "c").mapInArrow(add_up, "leaf long, tokens double, words double").groupBy(
            "leaf").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        tokens[row["leaf"]], words[row["leaf"]] = row["tokens"], row["words"]
    tree = WordTree(tokens, words)
    tokens, words = (x.reshape(CLASSES, -1).sum(1) for x in (tokens, words))
    total, distinct = int(tokens.sum()), int(words.sum())

    weights = np.zeros((len(CLASS_CONTEXTS) * FEATURES, CLASSES), np.float32)
    weights += np.log((tokens + 1) / (total + CLASSES)).astype(np.float32) / len(CLASS_CONTEXTS)
    forks = np.zeros((len(TREE_CONTEXTS) << TREE_BITS, 1), np.float32)
    tables = [(weights, np.zeros(len(weights), np.float32)), (forks, np.zeros(len(forks), np.float32))]
    source = F.shiftright("chunk", 32)  # chunks cut by one task train together, so fewer changes are sent
    for turn in range(TURNS):
        _turn(chunks.where(source % TURNS == turn), tables, frequent, tree)

    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                numbers, classes, leaves, contexts = _chunk_tokens(row, frequent, tree)
                features = _features(contexts)
                count = np.array(row["found"], np.float64)[numbers]
                base = np.log10((count + PRIOR) / (total + PRIOR * (distinct + 1)))
                grouped = classes > FREQUENT
                within = np.log((count + PRIOR) / np.where(
                    grouped, tree.leaf_mass[leaves], (tokens + PRIOR * (words + 1))[classes]))
                for start in range(0, len(numbers), BATCH):
                    end = start + BATCH
                    within[start:end] += _log_chances(weights, features[:, start:end], classes[start:end])
                    own = start + np.flatnonzero(grouped[start:end])
                    within[own] += tree.log_chances(forks, leaves[own], contexts[:, own])
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, within / log(10))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                     pa.array(row["held_out"]), pa.array(lengths), pa.array(sums[0]),
                     pa.array(np.full(len(lengths), total)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", *names])

    found = entries.join(counted, "word").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("at", "c"))).alias("found")).select(
        "chunk", F.col("found.c").alias("found"))
    kinds = [T.BooleanType(), *[T.LongType()] * 3, *[T.DoubleType()] * 2]
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(*x) for x in zip(names, kinds, strict=True))])
    return chunks.drop("counts").join(found, "chunk").drop("chunk").mapInArrow(score, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them is held out."""
    return score_texts(documents(spark, tables_dir))
