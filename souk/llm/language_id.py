"""Language identification with a bit-sliced Bloom filter of letter n-grams.

A table of slots holds a bitmask of languages, one table for every 64 of them.
An n-gram sets its language's bit in three slots; the AND of the three masks
returns every language that may contain it.  A text's hits per language, less the share that
the filter returns by chance, decide its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.storage import bit_table, stored
from souk.llm.texts import groups, mix

N = 4
SLOTS = 1 << 20
_SHIFTS = (0, 20, 40)
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _letters[0]


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of lower-case letters, and their starts by text.

    Everything else counts as one space between words; each text begins and
    ends with a space, so a text with any letter has an n-gram.
    """
    points = np.frombuffer("\0".join([""] + [(x or "").replace("\0", " ").lower() for x in texts] + [""]).encode("utf-32-le", "replace"), np.uint32)
    ends = np.flatnonzero(points == 0)
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends] = True
    kept = np.where(letter, points, 32)[keep].astype(np.uint64)
    starts = (np.cumsum(keep) - 1)[ends]
    total = np.zeros(len(kept), np.uint64)
    for k in range(N):
        total[: len(kept) - k] = total[: len(kept) - k] * np.uint64(0x1FFFFF + 2) + kept[k:]
    # a window belongs to the text in which it starts; the last ones would reach into the next text
    sizes = np.diff(starts)
    usable = np.where(sizes > 1, np.maximum(sizes - N + 1, 1), 0)
    at = np.repeat(starts[:-1] - (np.cumsum(usable) - usable), usable) + np.arange(usable.sum())
    return mix(total[at]), np.concatenate(([0], np.cumsum(usable)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of each language with their numbers, for about 8 MB of text at a time."""
    for batch in groups(batches, size=8 << 20):
        langs = np.array(batch.column("lang").to_pylist(), object)
        found: dict[str, list[np.ndarray]] = {}
        for part in groups(iter([batch])):
            codes, starts = _ngrams(part.column("text").to_pylist())
            by_code = np.repeat(np.array(part.column("lang").to_pylist(), object), np.diff(starts))
            for lang in set(part.column("lang").to_pylist()):
                found.setdefault(lang, []).append(codes[by_code == lang])
        for lang in sorted(set(langs)):
            codes, times = np.unique(np.concatenate(found[lang]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)), pa.array(times)], ["lang", "code", "times"])


@dataclass
class LanguageFilter:
    """Slots of language bitmasks; bit i of table k stands for ``languages[64 * k + i]``."""

    languages: list[str]
    tables: np.ndarray

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has = lambda masks, i: masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)
        chance = np.array([np.mean(has(self.tables, i)) ** len(_SHIFTS) for i in range(len(self.languages))])
        for batch in groups(batches):
            codes, starts = _ngrams(batch.column("text").to_pylist())
            masks = [~np.zeros(len(codes), np.uint64) for _ in self.tables]
            for shift in _SHIFTS:
                slots = (codes >> np.uint64(shift)) % np.uint64(SLOTS)
                for mask, table in zip(masks, self.tables, strict=True):
                    mask &= table[slots]
            sizes = np.diff(starts)
            share = np.zeros((len(sizes), len(self.languages)))
            for i in range(len(self.languages)):
                hits = np.concatenate(([0], np.cumsum(has(masks, i), dtype=np.int64)))[starts]
                share[:, i] = np.maximum(np.diff(hits) / np.maximum(sizes, 1) - chance[i], 0) / (1 - chance[i] + 1e-12)
            best = share.argmax(1) if self.languages else np.zeros(len(sizes), int)
            top = share.max(1, initial=0)
            known = (sizes > 0) & bool(self.languages)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([self.languages[b] if k else "und" for b, k in zip(best, known, strict=True)], pa.string()),
                    pa.array(np.where(known, np.minimum(top / np.maximum(share.sum(1), 1e-12), 1), 0.0)),
                    pa.array(np.where(known, np.minimum(top, 1), 0.0)),
                ],
                ["doc_id", "lang_pred", "score", "coverage"],
            )


def learn_languages(labelled: DataFrame, min_share: float = 2e-6, min_ratio: float = 0.2) -> LanguageFilter:
    """Build the filter from rows (text, lang); null texts and languages add nothing.

    An n-gram counts as a language's own if it makes up ``min_share`` of the
    language's n-grams and its share is at least ``min_ratio`` of the largest
    share that it has in any language.  Each further 64 languages add a table of 8 MB.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, code long, times long").groupBy("code", "lang").agg(F.sum("times").alias("times"))
    counts = stored(counts, "language-ngrams")
    totals = counts.groupBy("lang").agg(F.sum("times").alias("all")).orderBy("lang").collect()
    languages = [row["lang"] for row in totals]
    if not languages:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint64))
    known = F.create_map(*[F.lit(x) for i, row in enumerate(totals) for x in (row["lang"], row["all"])])
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    shares = counts.select("code", number[F.col("lang")].alias("number"), (F.col("times") / known[F.col("lang")]).alias("share"))
    per_code = shares.groupBy("code").agg(F.collect_list(F.struct("number", "share")).alias("languages"), F.max("share").alias("most"))
    own = per_code.select("code", F.explode("languages").alias("own"), "most").where(f"own.share >= {min_share} and own.share >= {min_ratio} * most")
    slots = F.array(*[F.pmod(F.shiftrightunsigned("code", s), F.lit(SLOTS)) for s in _SHIFTS])
    bits = own.select(F.explode(slots).alias("slot"), "own.number").selectExpr(f"slot + {SLOTS}L * (number div 64) as slot", "shiftleft(1L, number % 64) as mask")
    count = -(-len(languages) // 64)
    return LanguageFilter(languages, bit_table(bits, count * SLOTS).reshape(count, SLOTS))


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Per row of (doc_id, text): lang_pred, score (the winner's share of all
    corrected hits) and coverage (the share of n-grams that the winner knows).

    A null text, or one without letters, gets ``und`` with score 0.
    """
    return documents.select("doc_id", "text").mapInArrow(model.predict, "doc_id long, lang_pred string, score double, coverage double")


def in_training(doc_id, modulus: int = 4):
    """Whether a row is used for learning: crc32 of its id leaves a remainder other than 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % modulus != 2, F.lit(True))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict all of them.

    Returns doc_id, held_out, lang_pred, score and coverage.
    """
    model = learn_languages(documents.where(in_training(F.col("doc_id"))))
    found = predict_languages(documents, model)
    return found.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "coverage")
