"""Mix documents so that soft domains reach target shares of all tokens.

A classifier learnt from a table of labels gives each document the probabilities of its
domains: toxic, low_quality or clean. Document rates, the expected number of copies of each
document in the mix, then minimise with rate >= 0

    |expected domain tokens - targets|**2 + EASE * sum(tokens * (rate - 1)**2)

where both terms are relative to the size of the mix and of the collection. The second one keeps
documents that hardly disturb a target. The gradient is the same mix of few numbers for every
document, so each projected gradient step moves one pull per domain, and a document's rate is
max(0, 1 - its probabilities * pulls). The classifier gives a bounded number of different
probabilities; tokens are summed by them once, and the steps run on these sums.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import quality
from logweave.llm.hashing import text_blocks, words_of
from logweave.llm.staging import staged

# Classifiers learn from at most this many labelled documents, chosen by a hash of their ids.
LABELLED = 20_000
# A word counts as evidence if toxic documents hold it this many standard errors above chance.
STANDARD_ERRORS = 4
DOMAINS = ("clean", "low_quality", "toxic")
TARGETS = {"clean": 0.98, "low_quality": 0.02, "toxic": 0.0}
EASE = 3e-3
# Each step tries the whole gradient, its half, and so on; the last one gains less than FLAT of the cost.
SCALES, FLAT = 0.5 ** np.arange(12), 1e-5
WORD_BINS, TOP_WORDS, EVIDENCE_BINS = 1 << 16, 3, 256
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _word_bins(batch: pa.RecordBatch):
    """Distinct word bins of each text."""
    for block in text_blocks(batch.column("text")):
        letters = block.data.copy()
        letters[~_LETTER[letters]] = 32
        block.data = letters
        words = words_of(block)
        bins = (words.hashes >> np.uint64(48)).astype(np.int64)
        for r in range(block.last - block.first):
            yield np.unique(bins[words.bounds[r] : words.bounds[r + 1]])


class DomainModel:
    """Probabilities of the domains from text statistics and telling words."""

    def __init__(self, sample: DataFrame):
        """`sample` has text, quality and toxic, each label 0 or 1."""
        self.quality = quality.fit(quality.described(sample.select("text", F.col("quality").cast("double"))))
        self.odds, self.levels = np.zeros(WORD_BINS), np.zeros(EVIDENCE_BINS)
        sums = quality.summed(sample.select("text", "toxic"), self._word_documents)
        if sums is not None:
            fine, toxic = sums.reshape(2, -1)
            odds = np.log((toxic[:-1] + 0.5) / (toxic[-1] + 1)) - np.log((fine[:-1] + 0.5) / (fine[-1] + 1))
            chance = ((fine + toxic) * toxic[-1] / max(fine[-1] + toxic[-1], 1))[:-1]
            self.odds = np.where(toxic[:-1] - chance > STANDARD_ERRORS * np.sqrt(chance + 1), odds, 0)
            found = quality.summed(sample.select("text", "toxic"), self._histogram)
            self.levels = quality.isotonic(found[:EVIDENCE_BINS], found[EVIDENCE_BINS:])

    @staticmethod
    def _word_documents(batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((2, WORD_BINS + 1))
        for bins, toxic in zip(_word_bins(batch), batch.column("toxic").to_pylist(), strict=True):
            out[int(toxic), bins] += 1
            out[int(toxic), -1] += 1
        return out.ravel()

    def _evidence(self, batch: pa.RecordBatch) -> np.ndarray:
        top = [np.sort(self.odds[bins])[-TOP_WORDS:].sum() for bins in _word_bins(batch)]
        return np.clip(np.array(top) / (TOP_WORDS * 8) * EVIDENCE_BINS, 0, EVIDENCE_BINS - 1).astype(np.int64)

    def _histogram(self, batch: pa.RecordBatch) -> np.ndarray:
        at, toxic = self._evidence(batch), np.array(batch.column("toxic").to_pylist(), float)
        return np.concatenate([np.bincount(at, toxic, EVIDENCE_BINS), np.bincount(at, minlength=EVIDENCE_BINS)])

    def domains(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Word counts, and a row of DOMAINS probabilities for each text."""
        statistics = quality.text_statistics(batch.column("text"))
        good, toxic = self.quality.probability(statistics), self.levels[self._evidence(batch)]
        return quality.word_counts(statistics), np.stack([good * (1 - toxic), (1 - good) * (1 - toxic), toxic], axis=1)


def _sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    known = known.select(F.col("doc_id").alias("_id"), "quality", "toxic").dropDuplicates(["_id"])
    # LABELLED rows of three numbers: their size is bounded.
    return documents.join(F.broadcast(known), documents.doc_id == known._id).select("text", "quality", "toxic")


def _rates(share: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Document rates from the documents' domain probabilities."""
    return np.maximum(0, 1 - share @ pull)


def _shares(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy().reshape(-1, len(DOMAINS))


def _outcomes(tokens: DataFrame, pulls: np.ndarray) -> np.ndarray:
    """For each row of `pulls`: expected tokens of each domain, what the rates depart from 1, and how the pulls move the tokens."""

    def total(batch):
        n, share = batch.column("n_words").to_numpy(), _shares(batch)
        out = []
        for pull in pulls:
            rate = _rates(share, pull)
            moved = share * (n * (rate > 0))[:, None]
            out.append(np.concatenate([(n * rate) @ share, [n @ (rate - 1) ** 2], (moved.T @ share).ravel()]))
        return np.concatenate(out)

    found = quality.summed(tokens, total)
    return np.zeros((len(pulls), len(DOMAINS) * (len(DOMAINS) + 1) + 1)) if found is None else found.reshape(len(pulls), -1)


def _fitted_pull(tokens: DataFrame, weight: np.ndarray) -> np.ndarray:
    """The pulls of least cost for domain shares in proportion to `weight`."""
    n, main = len(DOMAINS), int(np.argmax(weight))
    pull = np.zeros(n)
    now = _outcomes(tokens, pull[None])[0]
    goal, held = weight * now[main] / weight[main], now[:n].sum()
    if not goal.any():
        return pull
    ease = EASE * goal.sum() ** 2 / held

    def cost(rows):
        return ((rows[:, :n] - goal) ** 2).sum(axis=1) / goal.sum() ** 2 + EASE * rows[:, n] / held

    while True:
        step = np.linalg.solve(now[n + 1 :].reshape(n, n) + ease * np.eye(n), now[:n] - goal - ease * pull)
        tried = pull + SCALES[:, None] * step
        found = _outcomes(tokens, tried)
        best = int(np.argmin(cost(found)))
        if cost(found)[best] >= cost(now[None])[0] * (1 - FLAT):
            return pull
        pull, now = tried[best], found[best]


def document_rates(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """doc_id, n_words, the domain probabilities, rate and copies for every document.

    `labels` has doc_id, quality and toxic; `targets` gives each domain's share of all tokens.
    The mix holds as many tokens as its most plentiful target domain can fill without repeating; if
    nothing can belong to that domain, all rates are 1. `mix_shares` tells how well the targets are met.
    `copies` rounds the rate up or down by a hash of doc_id, the same in every run and right on
    average, but for rates from one half to one: these always give one copy, so that rounding
    drops no document that mostly belongs to the mix. Texts without words have no tokens; null
    texts count as empty.
    """
    model = DomainModel(staged(_sample(documents, labels), "labelled"))

    def judge(batches):
        for batch in batches:
            tokens, share = model.domains(batch)
            offsets = pa.array(np.arange(len(share) + 1) * len(DOMAINS), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(share.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tokens), lists], names=["doc_id", "n_words", "domains"])

    posteriors = staged(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        judge, "doc_id long, n_words long, domains array<double>"), "domains")
    tokens = staged(posteriors.groupBy("domains").agg(F.sum("n_words").alias("n_words")), "domain_tokens")
    pull = _fitted_pull(tokens, np.array([targets[d] for d in DOMAINS], float))

    def rate(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_shares(batch), pull))], names=[*batch.schema.names, "rate"])

    rated = posteriors.mapInArrow(rate, "doc_id long, n_words long, domains array<double>, rate double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return rated.select("doc_id", "n_words", *[F.col("domains")[i].alias(d) for i, d in enumerate(DOMAINS)],
                        "rate", F.greatest(F.floor(F.col("rate") + draw), (F.col("rate") >= 0.5).cast("long")).alias("copies"))


def mix_shares(rates: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Each domain with its target share and its expected share of the tokens that `document_rates` gives."""
    sums = rates.agg(*[F.sum(F.col("n_words") * F.col("rate") * F.col(d)).alias(d) for d in DOMAINS])
    total = sum(F.col(d) for d in DOMAINS)
    rows = [F.struct(F.lit(d).alias("domain"), F.lit(float(targets[d])).alias("target"), (F.col(d) / total).alias("share")) for d in DOMAINS]
    return sums.select(F.inline(F.array(*rows)))
