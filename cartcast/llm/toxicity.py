"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learnt: words, and stems with any ending, that labelled toxic texts hold far
more often than others. Trees then weigh how dense such words are, how near they stand to a
second person, and how a text uses capitals, punctuation and disguised letters; an isotonic
fit turns the trees' output into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import joined_bytes, slices
from cartcast.llm.letter_runs import any_letter, lowered_bytes, runs
from cartcast.llm.storage import stored

#: The model is fitted on at most this many labels, picked by a hash of their ids.
FIT_TEXTS = 30_000
LEXICON_SIZE = 5_000
#: An entry needs this many toxic texts, and this much higher odds (as a logarithm) among them.
LEAST_TOXIC, LEAST_WEIGHT = 3, 1.5
#: A word seen in this many texts is judged by itself, not by its stem.
KNOWN_WORD = 5
SHORTEST_STEM, LONGEST_STEM = 3, 12
#: Marks an entry that stands for a stem with any ending.
STEM = "*"
#: Words by which English, German, French and Spanish address a reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
NEAR_WORDS = 5
FEATURES = ("density", "hits", "distinct", "strongest", "addressed", "capitals", "shouted", "marks", "disguised", "length")
#: Bytes of text that are measured, or counted with all their stems, at once.
_SLICE_BYTES, _STEM_BYTES = 2 << 20, 200 << 10
#: The sample is dealt over this many tasks.
FIT_PARTITIONS = 32

# Digits and signs that stand for letters inside a word.
_DISGUISES = dict(zip(b"013457@$!", b"oieastasi", strict=True))
_PLAIN = np.array([_DISGUISES.get(b, b) for b in range(256)], np.uint8)
_IS_DISGUISE = np.isin(np.arange(256), list(_DISGUISES))
_IS_MARK = np.isin(np.arange(256), list(b"!?*#$%&@"))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; without texts of both labels only `share`, that of toxic ones, is set."""

    lexicon: dict[str, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words with disguised letters put right, the text that each stands in, and the number of disguises per text."""
    data, limits = lowered_bytes(texts)
    letters = any_letter(data)
    hidden = _IS_DISGUISE[data]
    hidden[1:] &= letters[:-1]
    hidden[:-1] &= letters[1:]
    if len(data):
        hidden[[0, -1]] = False
    words, rows = runs(np.where(hidden, _PLAIN[data], data), limits, letters | hidden)
    return words, rows, _sums(hidden, limits)


def _sums(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many flags are set in each row."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[limits])


def _stems(word: str) -> list[str]:
    """The entries that stand for this word by its first letters, longest first."""
    return [word[:size] + STEM for size in range(min(len(word) - 1, LONGEST_STEM), SHORTEST_STEM - 1, -1)]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Entries with their weights, from texts with a label: `text` and `toxic` (0 or 1), neither null.

    A weight is the logarithm of how much likelier a toxic text holds the entry. Words that
    are known well and harmless have a weight of 0, so that a toxic stem leaves them alone.
    At most LEXICON_SIZE entries of either kind reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _STEM_BYTES):
            words, rows, _ = _plain_words(batch.column(0))
            coded = words.dictionary_encode()
            size = max(len(coded.dictionary), 1)
            row, word = np.divmod(np.unique(rows * size + coded.indices.to_numpy()), size)
            names = [w.decode() for w in coded.dictionary.to_pylist()]
            toxic = batch.column(1).to_numpy()
            texts, bad = Counter(), Counter()
            limits = np.searchsorted(row, np.arange(batch.num_rows + 1))
            for i in range(batch.num_rows):
                held = [names[w] for w in word[limits[i] : limits[i + 1]]]
                entries = set(held).union(*map(_stems, held))
                texts.update(entries)
                if toxic[i]:
                    bad.update(entries)
            yield pa.RecordBatch.from_pydict({"entry": list(texts), "texts": list(texts.values()), "toxic": [bad[e] for e in texts]}, pa.schema([("entry", pa.string()), ("texts", pa.int64()), ("toxic", pa.int64())]))

    totals = labelled.agg(F.count("*"), F.sum("toxic")).first()
    n_toxic = totals[1] or 0
    n_clean = totals[0] - n_toxic
    counts = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(count, "entry string, texts long, toxic long").groupBy("entry").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("texts") - F.col("toxic") + 0.5) / (n_clean + 1))
    entries = stored(counts.where((F.col("toxic") >= LEAST_TOXIC) | (F.col("texts") >= KNOWN_WORD)).withColumn("weight", weight))
    strong = entries.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("weight") >= LEAST_WEIGHT)).orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry").limit(LEXICON_SIZE)
    lexicon = {row.entry: row.weight for row in strong.select("entry", "weight").collect()}
    stems = [entry for entry in lexicon if entry.endswith(STEM)]
    if stems:
        word_stems = F.transform(F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("entry") - 1, F.lit(LONGEST_STEM))), lambda size: F.concat(F.substring("entry", F.lit(1), size), F.lit(STEM)))
        harmless = entries.where((F.col("weight") < LEAST_WEIGHT) & (F.col("texts") >= KNOWN_WORD) & ~F.endswith("entry", F.lit(STEM)) & (F.length("entry") > SHORTEST_STEM))
        below = harmless.select("entry", "texts", F.explode(word_stems).alias("stem")).join(entries.sparkSession.createDataFrame([(s,) for s in stems], "stem string"), "stem", "left_semi")
        lexicon |= {row.entry: 0.0 for row in below.select("entry", "texts").distinct().orderBy(F.desc("texts"), "entry").limit(LEXICON_SIZE).collect()}
    return lexicon


def text_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """All columns of `texts` but `text` (without nulls), and FEATURES, each of them finite."""
    heads = {entry[:SHORTEST_STEM] for entry in lexicon}

    def weight(word: str) -> float:
        if word[:SHORTEST_STEM] not in heads:
            return 0.0
        return next((lexicon[entry] for entry in (word, *_stems(word)) if entry in lexicon), 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            at, n = batch.schema.get_field_index("text"), batch.num_rows
            column = batch.column(at)
            words, rows, disguised = _plain_words(column)
            coded = words.dictionary_encode()
            names = coded.dictionary.to_pylist()
            codes = coded.indices.to_numpy()
            weights = np.fromiter((weight(w.decode()) for w in names), float, len(names))[codes]
            hits = np.flatnonzero(weights > 0)
            addresses = np.flatnonzero(np.fromiter((w.decode() in SECOND_PERSON for w in names), bool, len(names))[codes])
            # The nearest form of address before and after each hit, in the same text.
            next_one = np.searchsorted(addresses, hits)
            close = np.zeros(len(hits), bool)
            if len(addresses):
                for nearest in (addresses[np.maximum(next_one - 1, 0)], addresses[np.minimum(next_one, len(addresses) - 1)]):
                    close |= (np.abs(nearest - hits) <= NEAR_WORDS) & (rows[nearest] == rows[hits])
            data, limits = joined_bytes(column)
            letters, capitals = _sums(any_letter(data | 32), limits), _sums(_IS_CAPITAL[data], limits)
            marks, shouts = _sums(_IS_MARK[data], limits), _sums(data == ord("!"), limits)
            n_words, n_bytes = np.maximum(np.bincount(rows, minlength=n), 1), np.maximum(np.diff(limits), 1)
            strongest = np.zeros(n)
            np.maximum.at(strongest, rows[hits], weights[hits])
            distinct = np.bincount(np.unique(rows[hits] * max(len(names), 1) + codes[hits]) // max(len(names), 1), minlength=n)
            values = (
                np.bincount(rows, weights, n) / n_words,
                np.log1p(np.bincount(rows[hits], minlength=n)),
                np.log1p(distinct),
                strongest,
                np.bincount(rows[hits], close, n) / n_words,
                capitals / np.maximum(letters, 1),
                shouts / n_bytes,
                marks / n_bytes,
                disguised / n_words,
                np.log(n_bytes),
            )
            others = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in others), *(pa.array(v.astype(float)) for v in values)], [*(batch.schema.names[i] for i in others), *FEATURES])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return texts.mapInArrow(measure, ", ".join([*kept, *(f"{name} double" for name in FEATURES)]))


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def _tree_scores(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(_vectors(features)).withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction", *FEATURES)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """A model learnt from texts whose id has a label: `labels` has the id column and `toxic` (0 or 1).

    Nulls in an id, text or label leave a row out. Of more than `fit_texts` labels, those
    with the smallest hashes of their ids are taken; the texts are looked up with these few
    rows, so `docs` is read but never shuffled. Half of them teach the lexicon, three tenths
    the trees and the rest the calibration, as words look better on the texts that taught
    them. Where a part lacks a label, every text gets the share of toxic rows, 0 without rows.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("double"), F.xxhash64(id_col).alias("hash")).dropna()
    picked = stored(known.orderBy("hash", "toxic").limit(fit_texts))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(picked), "id").drop("id")
    sample = stored(texts.repartition(FIT_PARTITIONS, "hash").withColumn("part", F.pmod(F.xxhash64("hash"), F.lit(10))))
    parts = [sample.where(c) for c in ("part < 5", "part BETWEEN 5 AND 7", "part > 7")]
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if any(part.agg(F.countDistinct("toxic")).first()[0] < 2 for part in parts):
        return ToxicityModel({}, share)
    lexicon = learn_lexicon(parts[0])
    features = stored(text_features(sample.where("part >= 5").select("text", "toxic", "part", "hash"), lexicon).repartition(4, "hash").sortWithinPartitions("hash"))
    learner = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=1)
    trees = learner.fit(_vectors(features.where("part <= 7")))
    raw = _tree_scores(trees, features.where("part > 7"))
    return ToxicityModel(lexicon, share, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each text is toxic: the id column and `score`, from 0 to 1.

    Every row of `docs` gives one row, those with null ids and repeated ones too; a null
    text counts as empty. No other column is read.
    """
    if model.trees is None:
        return docs.select(id_col, F.lit(float(model.share)).alias("score"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    raw = _tree_scores(model.trees, text_features(texts, model.lexicon))
    scored = model.calibration.transform(raw)
    return scored.select(F.col("id").alias(id_col), F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
