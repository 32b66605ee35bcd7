"""Which languages a text mixes, and in what shares.

Each language is a table of byte-trigram likelihoods, counted from labelled
texts. A text is a mixture: every word comes from one of its languages.
Expectation-maximisation finds the shares, and the number of languages is that
of the highest likelihood after a penalty for each one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import small_batches, split_words

#: Trigrams are hashed into this many counts.
TRIGRAMS = 1 << 15
ROUNDS = 8

#: Letters (and every byte of a character beyond ASCII) form words; all else separates them.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _trigrams(texts: pa.Array):
    """The words of lower-cased texts, the places of their bytes, and the trigram around each byte."""
    words = split_words(pc.utf8_lower(texts), LETTERS)
    padded = np.zeros(len(words.data) + 2, np.uint32)
    padded[1:-1] = words.data
    sizes = words.ends - words.starts
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(words.starts - firsts, sizes)
    before, after = padded[at], padded[at + 2]
    before[firsts] = 0
    after[firsts + sizes - 1] = 0
    codes = (before << 16 | padded[at + 1] << 8 | after) * np.uint32(2654435761) >> np.uint32(17)
    return words, firsts, codes


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(lang, trigram, n) over all texts with a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for lang in pc.unique(batch["lang"]).to_pylist():
                codes = _trigrams(batch["text"].filter(pc.equal(batch["lang"], lang)))[2]
                totals[lang] = totals.get(lang, 0) + np.bincount(codes, minlength=TRIGRAMS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                   "trigram": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int64())})

    known = docs.select("text", "lang").where("text is not null and lang is not null")
    return (known.mapInArrow(count, "lang string, trigram int, n long")
            .groupBy("lang", "trigram").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Trigram log-likelihoods of each language: ``table[trigram, language]``."""

    def __init__(self, counts: DataFrame):
        # One row per language and trigram, so its size doesn't depend on the corpus.
        rows = counts.toPandas()
        self.languages = sorted(rows["lang"].unique())
        table = np.full((TRIGRAMS, len(self.languages)), 0.5)
        table[rows["trigram"], np.searchsorted(self.languages, rows["lang"])] += rows["n"]
        self.table = np.log(table / table.sum(axis=0)).astype(np.float32)

    def mixtures(self, texts: pa.Array) -> list[dict[str, float]]:
        """The chosen languages of each text with their shares, largest first. No letter: none."""
        words, firsts, codes = _trigrams(texts)
        counts = np.diff(words.bounds)
        out: list[dict[str, float]] = [{} for _ in counts]
        full = np.flatnonzero(counts)
        if not len(full) or not self.languages:
            return out
        fits = np.add.reduceat(self.table[codes], firsts)
        best = fits.max(axis=1)
        fits = np.exp(fits - best[:, None])
        firsts, counts = words.bounds[full], counts[full]
        owner = np.repeat(np.arange(len(full)), counts)

        def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
            """Better shares by text, from first ones, and the texts' log-likelihoods."""
            shares = shares / shares.sum(axis=1, keepdims=True)
            for _ in range(rounds):
                parts = fits * shares[owner]
                parts /= parts.sum(axis=1, keepdims=True) + np.float32(1e-30)
                shares = np.add.reduceat(parts, firsts) / counts[:, None].astype(np.float32)
            total = np.log((fits * shares[owner]).sum(axis=1) + np.float32(1e-30))
            return shares, np.add.reduceat(total, firsts, dtype=np.float64)

        n = len(self.languages)
        everything, _ = fit(np.ones((len(full), n), np.float32), ROUNDS)
        rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
        chosen, most = everything, np.full(len(full), -np.inf)
        for k in range(1, n + 1):
            shares, likelihood = fit(np.where(rank < k, everything, 0) + np.float32(1e-30) * (rank < k), (k > 1) * ROUNDS // 2)
            score = likelihood - (k - 1) * (np.log(n) + np.log(counts))
            better = score > most
            chosen = np.where(better[:, None], shares, chosen)
            most = np.maximum(most, score)
        for i, shares in zip(full, chosen):
            order = np.argsort(-shares, kind="stable")
            out[i] = {self.languages[j]: float(shares[j]) for j in order if shares[j] > 0}
        return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages): a text's main language, its share, and all shares.

    A null text or one without a letter is ``und`` with score 0. One row per row of ``docs``.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = model.mixtures(batch["text"])
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_pylist()
            found = [x if any_letter else {} for x, any_letter in zip(found, letters)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([next(iter(x), "und") for x in found], pa.string()),
                "score": pa.array([min(1.0, next(iter(x.values()), 0.0)) for x in found], pa.float64()),
                "languages": pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {kind}, lang_pred string, score double, languages map<string,double>")


def identify_held_out(spark, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel(count_trigrams(docs.where(~held_out)))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
