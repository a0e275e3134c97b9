"""Learners' skill and questions' difficulty on one scale, from who answered what correctly.

A learner of skill s answers a question of difficulty d correctly with probability 1 / (1 + exp(d - s)).
Ratings minimise the log loss of all attempts plus half the sum of their squares.

Given the difficulties, each learner's skill follows from their own attempts alone. So only the
difficulties are searched for: a pass over the learners finds all skills and adds up the gradient, and
the driver takes a quasi-Newton step. It holds one number per question of the catalogue, never learners.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.task_sums import sum_over_rows
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: No rating is further from the optimum than the length of the last gradient.
TOLERANCE = 2e-4
MEMORY = 12


def _entries(batch: pa.RecordBatch, questions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Learner's row, question's place, attempts and correct ones of every entry in a batch of learners."""
    lists = batch.column("results")
    entries = lists.flatten()
    learner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    content, tries, right = (entries.field(i).to_numpy() for i in range(3))
    return learner, np.searchsorted(questions, content), tries.astype(float), right.astype(float)


def solve_skills(learner: np.ndarray, difficulty: np.ndarray, tries: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The best skill of each of ``count`` learners, given the difficulty of each entry.

    Newton steps, halving the bracket where one would leave it. A learner's steps depend on their own
    entries alone, so equal results give equal skills.
    """
    sums = lambda values: np.bincount(learner, values, count)
    scored, high = sums(right), sums(tries)
    low, skill, moving = -high, np.zeros(count), np.ones(count, bool)
    while moving.any():
        chance = 1 / (1 + np.exp(np.clip(difficulty - skill[learner], -700, 700)))
        slope = skill + sums(tries * chance) - scored
        low, high = np.where(slope < 0, skill, low), np.where(slope > 0, skill, high)
        after = skill - slope / (1 + sums(tries * chance * (1 - chance)))
        after = np.where((after < low) | (after > high), (low + high) / 2, after)
        moved = np.where(moving, after, skill)
        moving &= np.abs(moved - skill) > 1e-10
        skill = moved
    return skill


def _loss_parts(learners: DataFrame, questions: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Loss and, for each question, gradient and curvature, over all learners at their best skills."""
    size = len(questions)

    def part(batch: pa.RecordBatch) -> np.ndarray:
        learner, place, tries, right = _entries(batch, questions)
        skill = solve_skills(learner, ratings[place], tries, right, batch.num_rows)
        gap = skill[learner] - ratings[place]
        chance = 1 / (1 + np.exp(np.clip(-gap, -700, 700)))
        loss = (tries * np.logaddexp(0, gap) - right * gap).sum() + skill @ skill / 2
        return np.concatenate([[loss], np.bincount(place, right - tries * chance, size), np.bincount(place, tries * chance * (1 - chance), size)])
    return sum_over_rows(learners, (1 + 2 * size,), part)


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """Minimum of a convex function that returns value, gradient and rough curvature (limited-memory BFGS)."""
    at = np.zeros(size)
    value, slope, curve = loss(at)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(slope) > tolerance:
        step, shares = -slope, []
        for moved, bent in reversed(past):
            shares.append(moved @ step / (moved @ bent))
            step = step - shares[-1] * bent
        step = step / curve
        for (moved, bent), share in zip(past, reversed(shares)):
            step = step + (share - bent @ step / (moved @ bent)) * moved
        length = 1.0
        while True:
            new_value, new_slope, new_curve = loss(at + length * step)
            # Close to the minimum the values differ by less than their rounding; there, the gradient decides.
            if new_value <= value + 1e-4 * length * (slope @ step) or np.linalg.norm(new_slope) < np.linalg.norm(slope) / 2 or length < 1e-9:
                break
            length /= 2
        past = [*past, (length * step, new_slope - slope)][-MEMORY:]
        at, value, slope, curve = at + length * step, new_value, new_slope, new_curve
    return at


def learner_skill_ratings_df(answers: DataFrame, out: str) -> DataFrame:
    """One row per learner and per question with an attempt: kind, id, attempts and rating.

    Attempts without learner or question are left out. Each learner's results, one entry per question,
    are stored below ``out`` for the passes over them.
    """
    attempts = answers.where("content_type_id = 0 AND answered_correctly IN (0, 1) AND user_id IS NOT NULL AND content_id IS NOT NULL")
    results = attempts.groupBy("user_id", F.col("content_id").cast("long").alias("content_id")).agg(
        F.count("*").alias("tries"), F.sum(F.col("answered_correctly").cast("long")).alias("right"))
    path = os.path.join(out, "results")
    results.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("content_id", "tries", "right"))).alias("results")).write.parquet(path)
    learners = answers.sparkSession.read.parquet(path)
    totals = learners.select(F.explode("results").alias("r")).groupBy("r.content_id").agg(F.sum("r.tries").alias("tries")).orderBy("content_id").toPandas()
    questions = totals["content_id"].to_numpy(np.int64)

    def loss(ratings: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        parts = _loss_parts(learners, questions, ratings)
        slope, curve = parts[1:].reshape(2, -1)
        return parts[0] + ratings @ ratings / 2, ratings + slope, 1 + curve
    ratings = minimise(loss, len(questions)) if len(questions) else np.zeros(0)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learner, place, tries, right = _entries(batch, questions)
            skill = solve_skills(learner, ratings[place], tries, right, batch.num_rows)
            yield pa.record_batch({"id": batch.column("user_id"), "attempts": pa.array(np.bincount(learner, tries, batch.num_rows).astype(np.int64)),
                                   "rating": pa.array(skill)})
    skills = learners.mapInArrow(rate, "id long, attempts long, rating double").select(F.lit("learner").alias("kind"), "*")
    difficulties = [("question", int(q), int(n), float(r)) for q, n, r in zip(questions, totals["tries"], ratings)]
    return skills.union(answers.sparkSession.createDataFrame(difficulties, skills.schema))


def learner_skill_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return learner_skill_ratings_df(read_table(spark, root, "quiz_answers"), out or scratch_path(spark, "skill-ratings"))
