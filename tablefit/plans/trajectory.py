"""Full-batch logistic descent on any number of features, many steps per pass over the rows.

Each step needs the gradient at the point that the step before it reaches, which would take one job
per step.  Instead, a job measures the gradients at a whole run of guessed points.  Following those
gradients from the first point, which is exact, gives better guesses; every point that this leaves
where it was is exact too.  The run then moves on past the exact points and goes on from there, so
descent advances by at least one step a job and, as points change little from step to step, usually by dozens.
The points reached are those of taking one step after the other, up to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablefit.operators.blocks import SUMS, added_up, unpacked
from tablefit.plans.descent import FitResult

#: Points that one job measures per start.
POINTS_AT_ONCE = 1024

#: A point is exact once following the gradients moves no coordinate by more, relative to the largest.
EXACT = 1e-13

#: Scores that a task holds at once.
SCORES_AT_ONCE = 1 << 21

@dataclass
class Run:
    """One start's descent: ``guess`` holds the points from step ``done`` on, the first one exact."""

    start_id: int
    dataset_id: int
    n_rows: int
    lr: float
    steps: int
    log_every: int
    squared: bool
    guess: np.ndarray
    done: int = 0
    status: str = "running"
    loss: float | None = None
    history: list = field(default_factory=list)

    def wanted(self) -> np.ndarray:
        """Which guessed points need their loss: logged steps and the end."""
        at = self.done + np.arange(len(self.guess))
        logged = (at % self.log_every == 0) if self.log_every else np.zeros(len(at), bool)
        return logged | (at == self.steps)

    def advance(self, means: np.ndarray, limit: int) -> None:
        """Take in the mean gradients and losses measured at the guessed points."""
        wanted = self.wanted()
        with np.errstate(all="ignore"):
            moves = np.cumsum(means[:, :-1], axis=0) * self.lr
            points = np.vstack([self.guess[:1], self.guess[0] - moves])
            shift = np.abs(points[1:-1] - self.guess[1:]).max(1)
            same = shift <= EXACT * np.maximum(1.0, np.abs(self.guess[1:]).max(1))
        exact = 1 + int(np.argmin(np.append(same, False)))
        for i in range(exact):
            step, ends = self.done + i, self.done + i == self.steps
            if not np.isfinite(self.guess[i]).all() or not (ends or np.isfinite(means[i]).all()):
                self.done, self.status = step, "diverged"
                return
            if wanted[i] and not ends:
                self.history.append((step, self.guess[i, :-1].tolist(), float(self.guess[i, -1]), float(means[i, -1])))
            if ends:
                self.loss = float(means[i, -1])
                self.guess, self.done = self.guess[i:i + 1], step
                self.status = "ok" if np.isfinite(self.loss) else "diverged"
                return
        self.done += exact
        ahead = points[exact:]
        missing = min(limit, self.steps - self.done + 1) - len(ahead)
        if missing > 0:  # guess that the last gradient stays as it is
            with np.errstate(all="ignore"):
                more = ahead[-1] - self.lr * means[-1, :-1] * np.arange(1, missing + 1)[:, None]
            ahead = np.vstack([ahead, more])
        self.guess = ahead[:self.steps - self.done + 1]

    def result(self) -> FitResult:
        ok = self.status == "ok"
        return FitResult(self.start_id, self.dataset_id, self.n_rows, self.status,
                         self.guess[0, :-1].tolist() if ok else None, float(self.guess[0, -1]) if ok else None, self.done,
                         self.loss if ok else None, self.history)


def _measured(points: dict[int, list[tuple[int, np.ndarray, np.ndarray, bool]]]):
    """Adds up a task's gradients and losses at the points of every start on its datasets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block in batch.to_pylist():
                X, y = unpacked(block["width"], block["features"], block["y"])
                for start, guess, wanted, squared in points.get(block["dataset_id"], []):
                    total = sums.setdefault(start, np.zeros((len(guess), guess.shape[1] + 1)))
                    step = max(1, SCORES_AT_ONCE // len(y))
                    with np.errstate(all="ignore"):
                        for a in range(0, len(guess), step):
                            own, need = guess[a:a + step], wanted[a:a + step]
                            z = own[:, :-1] @ X.T + own[:, -1:]
                            p = 1.0 / (1.0 + np.exp(-z))
                            g = (p - y) * p * (1.0 - p) if squared else p - y
                            total[a:a + step, :-2] += g @ X
                            total[a:a + step, -2] += g.sum(1)
                            z = z[need]
                            total[a:a + step, -1][need] += (np.maximum(z, 0.0) - y * z + np.log1p(np.exp(-np.abs(z)))).sum(1)
        for start, total in sums.items():
            cuts = np.arange(0, total.size + 1, total.shape[1], dtype=np.int32)
            yield pa.record_batch({"owner": pa.array(np.full(len(total), start, np.int64)),
                                   "part": pa.array(np.arange(len(total), dtype=np.int32)),
                                   "sums": pa.ListArray.from_arrays(pa.array(cuts), pa.array(total.ravel()))})
    return run


def descend_together(blocks: DataFrame, runs: list[Run], points_at_once: int = POINTS_AT_ONCE) -> list[FitResult]:
    """Take every run to its end over packed ``blocks``; all unfinished runs share each job.

    Runs start with ``guess`` holding their starting point (weights, then intercept).  One job brings
    at most ``points_at_once`` rows of sums per start to the driver, whatever the number of rows.
    """
    while live := [r for r in runs if r.status == "running"]:
        points: dict[int, list] = {}
        for r in live:
            points.setdefault(r.dataset_id, []).append((r.start_id, r.guess, r.wanted(), r.squared))
        found = {r.start_id: np.zeros((len(r.guess), r.guess.shape[1] + 1)) for r in live}
        for start, at, total in added_up(blocks.mapInArrow(_measured(points), SUMS)):
            found[start][at] = total
        for r in live:
            r.advance(found[r.start_id] / r.n_rows, points_at_once)
    return [r.result() for r in runs]
