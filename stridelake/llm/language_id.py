"""Identify a text's language with a string kernel.

The blended-spectrum kernel of two texts is the share of character n-grams of
one to three characters that both contain, each counted once. Its values
against a few landmark texts (the Nyström method) stand in for the full kernel
matrix; one ridge regression per language is solved on them, from sums over all
labelled texts. Scoring is a product of a text's n-gram presence with the landmarks' and of that with the
regression's weights, for a batch of texts at a time.

A text in none of the languages scores low for all of them. How low a known
language may score is read off a quarter of all labelled texts, which a trial
model has not seen.
Short texts score lower, so the limit depends on a text's number of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.texts import LETTER, add_columns, batches, char_classes, code_points, keep_rows

LONGEST = 3
SLOTS_LOG2 = 13
UNKNOWN = "und"
LANDMARKS = 128
RIDGE = 1e-3
# Rows drawn by hash before the exact choice of the sample, as a multiple of it.
SPARE = 4
# All texts count, but a language weighs no more than this many of them.
FULL_WEIGHT = 1000
# Kernel values are summed as whole numbers of this unit, so that no order of
# adding them changes the model.
UNIT = 1 / 4096
# One in so many different labelled texts is held out to set the limits.
HELD_OUT = 4
# Steps of the scores from which limits are read.
LEVELS = 1000
# The limit is this part of the score that all but a few held-out texts reach.
SLACK = 0.7
FEW = 0.002


class LanguageModel(NamedTuple):
    """Landmark presences (n-gram slots by landmarks), their sizes, and weights per language.

    ``limits`` has the lowest score of a known language for texts of 1, 2, 4,
    8... n-grams and more.
    """

    languages: list[str]
    landmarks: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    limits: np.ndarray = np.zeros(1)

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """Regression value of every language for each row of n-gram presences."""
        return kernel(presence, self.landmarks, self.sizes) @ self.weights

    def known(self, presence: np.ndarray) -> np.ndarray:
        """Whether each text's best score reaches the limit for its size."""
        return self.scores(presence).max(axis=1) >= self.limits[np.minimum(magnitude(presence), len(self.limits) - 1)]


def magnitude(presence: np.ndarray) -> np.ndarray:
    """Binary logarithm of each text's number of n-grams, rounded down."""
    return np.log2(np.maximum(presence.sum(axis=1), 1)).astype(np.int64)


def presences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which n-gram slots each text fills, and whether it has a letter.

    Texts are lower-cased and everything but letters counts as a space.
    """
    lowered = [f"{text.lower()}  " for text in texts]
    codes = code_points("".join(lowered))
    letter = char_classes()[codes] == LETTER
    codes = np.where(letter, codes, 32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    row = np.repeat(np.arange(len(texts), dtype=np.int64) << SLOTS_LOG2, sizes)
    filled = np.zeros(len(texts) << SLOTS_LOG2, np.float32)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS_LOG2)
        # An n-gram that runs on into the next text belongs to neither.
        filled[(row[: len(slot)] + slot)[row[: len(slot)] == row[n:]]] = 1
    has_letter = np.add.reduceat(letter, np.cumsum(sizes) - sizes, dtype=np.int64) > 0
    return filled.reshape(len(texts), -1), has_letter


def kernel(presence: np.ndarray, landmarks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Normalised number of n-grams that texts share with the landmarks."""
    own = np.maximum(presence.sum(axis=1), 1)
    return presence @ landmarks / np.sqrt(own[:, None] * sizes[None, :])


def kernel_sums(labelled: DataFrame, landmarks: np.ndarray, sizes: np.ndarray) -> dict[tuple[str, bool], np.ndarray]:
    """Sums over all texts of each ``lang`` and ``held_out``, a row per landmark.

    A row has the sums of the landmark's kernel value times that of every
    landmark, of the value itself, and the number of texts.
    """

    def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, bool], np.ndarray] = {}
        for part in parts:
            for begin, end in batches(pc.binary_length(part.column("text")).to_pylist()):
                texts, langs, held_out = (part.column(name).slice(begin, end - begin).to_pylist() for name in ("text", "lang", "held_out"))
                presence, has_letter = presences(texts)
                near = np.rint(kernel(presence, landmarks, sizes) / UNIT).astype(np.float64)
                groups: dict[tuple[str, bool], list[int]] = {}
                for i in np.flatnonzero(has_letter).tolist():
                    groups.setdefault((langs[i], held_out[i]), []).append(i)
                for group, members in groups.items():
                    x = near[members]
                    total = np.column_stack([x.T @ x, x.sum(axis=0), np.full(len(sizes), len(x))])
                    sums[group] = sums.get(group, 0) + total
        for (lang, held), total in sums.items():
            columns = [[lang] * len(total), [held] * len(total), range(len(total)), total.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.bool_(), pa.int32(), pa.list_(pa.float64())), strict=True)],
                ["lang", "held_out", "landmark", "sums"],
            )

    parts = labelled.select("text", "lang", "held_out").mapInArrow(add_up, "lang string, held_out boolean, landmark int, sums array<double>")
    zeros = f"array_repeat(0D, {len(sizes) + 2})"
    whole = parts.groupBy("lang", "held_out", "landmark").agg(
        F.expr(f"aggregate(collect_list(sums), {zeros}, (a, b) -> zip_with(a, b, (x, y) -> x + y))").alias("sums")
    )
    result: dict[tuple[str, bool], np.ndarray] = {}
    for row in whole.collect():
        result.setdefault((row.lang, row.held_out), np.zeros((len(sizes), len(sizes) + 2)))[row.landmark] = row.sums
    return result


def fit(sums: dict[str, np.ndarray], landmarks: np.ndarray, sizes: np.ndarray, used: np.ndarray) -> LanguageModel:
    """Solve kernel ridge regression on the ``used`` landmarks, from each language's sums."""
    landmarks, sizes = np.ascontiguousarray(landmarks[:, used]), sizes[used]
    languages = sorted(sums)
    left, right, count = np.zeros((len(sizes), len(sizes))), np.zeros((len(sizes), len(languages))), 0.0
    for k, lang in enumerate(languages):
        total = sums[lang][used]
        weight = min(1, FULL_WEIGHT / total[0, -1])
        left += weight * UNIT**2 * total[:, :-2][:, used]
        right[:, k] = weight * UNIT * total[:, -2]
        count += weight * total[0, -1]
    inner = kernel(landmarks.T, landmarks, sizes).astype(np.float64)
    left += RIDGE * count * inner + 1e-8 * np.eye(len(sizes))
    return LanguageModel(languages, landmarks, sizes, np.linalg.solve(left, right).astype(np.float32))


def score_limits(held_out: DataFrame, trial: LanguageModel) -> np.ndarray:
    """Lowest scores of known languages, from all texts held out of a trial model.

    A limit is set on the texts of its size and on all of at least that size,
    whichever score lower; longer texts never have a lower limit.
    """

    def judge(texts: list[str]) -> dict[str, list]:
        presence, has_letter = presences(texts)
        level = np.floor(trial.scores(presence).max(axis=1) * LEVELS).astype(int)
        return {"size": magnitude(presence), "level": level, "has_letter": has_letter}

    taught = held_out.where(F.col("lang").isin(trial.languages)).select("text")
    judged = add_columns(taught, "text", judge, "size int, level int, has_letter boolean", keep_text=False).where("has_letter")
    rows = judged.groupBy("size", "level").count().orderBy("level", "size").collect()
    if not rows:
        return np.zeros(1)
    size, level, count = np.array(rows, np.int64).T

    def lowest(chosen: np.ndarray) -> float:
        up_to = np.cumsum(count * chosen)
        return level[np.searchsorted(up_to, int(FEW * (up_to[-1] - 1)), side="right")] / LEVELS if up_to[-1] else np.inf

    return SLACK * np.maximum.accumulate([min(lowest(size >= k), lowest(size == k)) for k in range(size.max() + 1)])


def _low_hash(labelled: DataFrame, rows: int) -> Column:
    """Condition on ``_hash`` that about ``rows`` different texts of each language meet.

    It is checked where the rows are read, so a language's other texts never
    meet in one task.
    """
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("count")).where(F.col("count") > rows).collect()
    highest = F.lit((1 << 63) - 1)
    for r in counts:
        highest = F.when(F.col("lang") == r.lang, F.lit((rows << 64) // r["count"] - (1 << 63))).otherwise(highest)
    return F.col("_hash") <= highest


def train(labelled: DataFrame, rows_per_language: int = LANDMARKS) -> LanguageModel | None:
    """Fit a model on all texts that have a language and letters.

    ``labelled`` has ``text`` and ``lang``. The landmarks are drawn evenly from
    up to ``rows_per_language`` different texts of each language, those with the
    lowest hashes; weights and limits come from every text. The model is the
    same for the same rows. The driver gets the landmarks' n-gram presences,
    one kilobyte each, and sums. Returns None when nothing is labelled.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL").withColumn("_hash", F.xxhash64("text"))
    labelled = labelled.withColumn("held_out", F.expr(f"pmod(_hash, {HELD_OUT}) = 0"))
    order = Window.partitionBy("lang").orderBy("_hash")
    sample = labelled.where(_low_hash(labelled, SPARE * rows_per_language)).dropDuplicates(["lang", "_hash"])
    sample = sample.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows_per_language)

    def pack(texts: list[str]) -> dict[str, list]:
        presence, has_letter = presences(texts)
        return {"grams": [x.tobytes() for x in np.packbits(presence.astype(bool), axis=1)], "has_letter": has_letter}

    packed = add_columns(sample, "text", pack, "grams binary, has_letter boolean", keep_text=False).where("has_letter")
    rows = packed.withColumn("_rank", F.row_number().over(order)).orderBy("_rank", "lang").select("lang", "grams", "held_out").collect()
    if not rows:
        return None
    rows = rows[: max(LANDMARKS, len({r.lang for r in rows}))]
    grams = np.frombuffer(b"".join(bytes(r.grams) for r in rows), np.uint8).reshape(len(rows), -1)
    landmarks = np.ascontiguousarray(np.unpackbits(grams, axis=1).astype(np.float32).T)
    sizes, unseen = np.maximum(landmarks.sum(axis=0), 1), np.array([not r.held_out for r in rows])

    sums = kernel_sums(labelled, landmarks, sizes)
    every: dict[str, np.ndarray] = {}
    for (lang, _), total in sums.items():
        every[lang] = every.get(lang, 0) + total
    model = fit(every, landmarks, sizes, np.full(len(rows), True))
    taught = {lang: total for (lang, held_out), total in sums.items() if not held_out}
    if not taught or not unseen.any():
        return model
    return model._replace(limits=score_limits(labelled.where("held_out"), fit(taught, landmarks, sizes, unseen)))


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, from its whole text.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 for a
    text that is null or has no letter, and for every text without a model.
    ``score`` is the winning regression value, from 0 to 1. Columns of these
    names are replaced.
    """

    def predict(texts: list[str]) -> dict[str, list]:
        presence, has_letter = presences(texts)
        if model is None:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        scores = model.scores(presence)
        best = np.where(has_letter, scores.argmax(axis=1), len(model.languages))
        names = [*model.languages, UNKNOWN]
        return {"lang_pred": [names[k] for k in best], "score": np.where(has_letter, scores.max(axis=1), 0).clip(0, 1).astype(float)}

    return add_columns(documents, "text", predict, "lang_pred string, score double")


def drop_unknown(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Keep the documents whose text is in a language of the model.

    Texts without a letter go, and texts that score below the model's limit for
    their size in every language: other languages and senseless letters.
    Without a model no language is known.
    """

    def known(texts: list[str]) -> np.ndarray:
        presence, has_letter = presences(texts)
        return has_letter & model.known(presence) if model else np.zeros(len(texts), bool)

    return keep_rows(documents, "text", known)
