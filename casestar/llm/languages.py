"""The languages of a text as a mixture, inferred by expectation maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15  # hashed three-byte sequences
SAMPLE = 3000  # about so many texts of each language are learned from
CONVERGED = 1e-5  # change of a share that ends the estimation
PENALTY = 6.0  # log-likelihood that one more language must gain, times log(length)
UNKNOWN = "und"
NOISE_SHARE = 0.1  # of a text may be letters at random, and it is still in a language
NOISE_MARGIN = 24.0  # log-likelihood by which noise must explain a text better, times log(length)
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def sequence_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three-byte sequences of a text's letters, and their counts."""
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:])[(raw[1:-1] != 32)]
    count = np.bincount(code * np.uint32(0x9E3779B1) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(count)
    return found, count[found]


class LanguageModel:
    """Probabilities of sequences in each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        self.chance = ((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).T.copy() if names else np.ones((BUCKETS, 0))

    @staticmethod
    def _fit(chance: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
        """Shares of the languages in ``chance`` and the log-likelihood."""
        share, total = np.full(chance.shape[1], 1 / chance.shape[1]), count.sum()
        if len(share) > 1:
            change = 1.0
            while change > CONVERGED:
                new = share * ((count / (chance @ share)) @ chance) / total
                share, change = new, np.abs(new - share).max()
        return share, float(count @ np.log(chance @ share))

    def infer(self, text: str | None) -> tuple[dict[str, float], bool]:
        """The languages of ``text`` with their shares, largest first, and
        whether letters drawn at random would explain it better than they do.

        From all languages, the smallest share first, each is dropped if that
        raises the likelihood less a penalty for each language. No text, or one
        without letters, has none.
        """
        if not self.names or not text or not has_letter(text):
            return {}, False
        found, count = sequence_counts(text)
        chance, chosen = self.chance[found], np.arange(len(self.names))
        share, fit = self._fit(chance, count)
        price = PENALTY * np.log(count.sum() + 1)
        for language in np.argsort(share, kind="stable"):
            fewer = chosen[chosen != language]
            if len(fewer):
                other, less = self._fit(chance[:, fewer], count)
                if fit - less <= price:
                    chosen, share, fit = fewer, other, less
        random = 27.0 ** -3  # three of 26 letters or a gap
        gain = count @ np.log((1 - NOISE_SHARE) / random * (chance[:, chosen] @ share) + NOISE_SHARE)
        # Texts in other letters than these 26 may well be in a language never seen.
        noise = gain < -NOISE_MARGIN * np.log(count.sum() + 1) and len(text.encode("utf-8", "surrogatepass")) < 1.1 * len(text)
        return {self.names[chosen[i]]: min(1.0, float(share[i])) for i in np.argsort(-share, kind="stable")}, bool(noise)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from ``text, lang``; rows with a NULL in either are ignored.

    About ``sample`` texts of each language are used, chosen by the hash of
    the text. The tables on the driver hold ``BUCKETS`` counts per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                found, n = sequence_counts(text.as_py())
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[found] += n
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(total[found], pa.int64())],
                                             names=["lang", "bucket", "n"])

    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for lang in names for x in (lang, min(1.0, sample / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    counts = np.zeros((len(names), BUCKETS))
    place = {lang: i for i, lang in enumerate(names)}
    for lang, bucket, n in chosen.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).toLocalIterator():
        counts[place[lang], bucket] = n
    return LanguageModel(names, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score``, ``lang_shares`` and ``is_noise``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; texts that are NULL or have no letter get ``und`` and 0. Encoded data
    and the like, which letters at random explain better than any mixture of the
    languages, is noise. Columns of these names are replaced.
    """
    added = ("lang_pred", "score", "lang_shares", "is_noise")

    @F.pandas_udf("struct<lang_pred:string,score:double,lang_shares:map<string,double>,is_noise:boolean>")
    def infer(texts):
        import pandas as pd

        found, noise = zip(*[model.infer(t) for t in texts]) if len(texts) else ((), ())
        return pd.DataFrame({"lang_pred": [next(iter(f), UNKNOWN) for f in found], "score": [next(iter(f.values()), 0.0) for f in found],
                             "lang_shares": found, "is_noise": noise})

    kept = [docs[c] for c in docs.columns if c not in added]
    return docs.select(*kept, infer(docs["text"].cast("string")).alias("_found")).select(*[c for c in docs.columns if c not in added], "_found.*")
