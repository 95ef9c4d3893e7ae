"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Counts are pre-aggregated per task, so neither the shuffle nor the
model grows with the amount of text. Scoring multiplies each batch's sparse count matrix by the broadcast model.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from readmeter.llm.columns import unique_column_name
from readmeter.llm.tasks import Batches, map_batches, find_runs, slices
from readmeter.shipping import ship_library
from readmeter.sources.scratch import materialise

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 17
BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 512
SLICE_BYTES = 2**17

# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio spreads similar n-grams across the high bits.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities for each of the sorted languages."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter, including duplicates.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, since the model must fit in every task's memory.
    """
    valid_rows = labelled.select("text", "lang").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    partial_counts = map_batches(
        valid_rows, _count_by_language, "lang string, bucket long, count long"
    )
    totals = materialise(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    labels = (
        totals.filter(col("bucket") == BUCKETS).select("lang").take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = sorted(row["lang"] for row in labels)

    table = totals.toArrow()
    counts = np.zeros((len(languages), BUCKETS + 1))
    lang_idx = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    counts[lang_idx, table["bucket"].to_numpy()] = table["count"].to_numpy()
    bucket_counts = counts[:, :BUCKETS]
    doc_counts = counts[:, BUCKETS]
    # Buckets unseen in training carry no signal. Smoothing them would favour the language with the least text.
    seen = bucket_counts.any(axis=0)
    probs = (bucket_counts + smoothing) / (
        bucket_counts.sum(axis=1, keepdims=True) + smoothing * seen.sum()
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        (np.log(probs) * seen).astype(np.float32),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output: str = "language"
) -> DataFrame:
    """Add or replace the struct ``output`` with the predicted ``lang`` of the full text and its posterior ``score``.

    A ``text`` that is null or has no letters gets ``und`` with score 0, as does every text if the model is empty.
    Ties go to the language that sorts first. Rows are scored independently; all rows and other columns are preserved.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], "text", SLICE_BYTES)
        return pa.concat_arrays(
            [_predict(broadcast_model.value, batch["text"]) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and score each text twice.
    return docs.withColumn(output, predict.asNondeterministic()("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, optionally restricted to ``languages``."""
    prediction_col = unique_column_name(docs, "_language")
    lang = col(prediction_col)["lang"]
    score = col(prediction_col)["score"]
    is_allowed = lang != UNDETERMINED if languages is None else lang.isin(languages)
    return (
        identify_language(docs, model, prediction_col)
        .filter(is_allowed & (score >= min_score))
        .drop(prediction_col)
    )


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-bucket count matrix in CSR form: row offsets, bucket indices and counts.

    Texts are lower-cased and padded with a space on each side, so even an empty text has entries.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << BUCKET_BITS
    rows = np.repeat(row_keys[:-1], [len(text) for text in padded])

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]) * _MULTIPLIER
        start_rows = rows[: len(hashes)]
        keys.append(
            (start_rows | (hashes >> (32 - BUCKET_BITS)))[start_rows == rows[shift:]]
        )
    keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(keys)
    unique_keys = keys[starts]
    return (
        np.searchsorted(unique_keys, row_keys),
        (unique_keys % BUCKETS).astype(np.intp),
        counts,
    )


def _count_by_language(batches: Batches) -> Batches:
    """Yield one partition's n-gram counts per language. An extra bucket holds the document count."""
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in slices(batches, "text", SLICE_BYTES):
        offsets, buckets, counts = ngram_counts(batch["text"])
        for lang, start, end in zip(batch["lang"].to_pylist(), offsets, offsets[1:]):
            totals[lang][buckets[start:end]] += counts[start:end]
            totals[lang][BUCKETS] += 1
    for lang, total in totals.items():
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": total[nonzero],
            }
        )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        offsets, buckets, counts = ngram_counts(texts)
        log_likelihoods = [
            np.add.reduceat(row[buckets] * counts, offsets[:-1])
            for row in model.log_probabilities
        ]
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            zero_copy_only=False
        )
        log_joint = (np.stack(log_likelihoods, axis=1) + model.log_priors)[has_letter]
        labels[has_letter] = np.array(model.languages, object)[log_joint.argmax(axis=1)]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
    )
