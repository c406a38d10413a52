"""Propagate random-walk mass from one cell's papers, split evenly across their references.

Each paper emits its mass divided by its out-degree. A dangling paper (one with no references) emits
its full mass to no recipient, so a cell's mass at every step can be recovered from what it sent.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np

from chronocite.kernels.packing import find_run_starts
from chronocite.kernels.relay import History, Papers, Rule, Turn


def make_random_walk_program(damping: float) -> Rule:
    """Build a walk that starts with unit mass per paper and scales it by ``damping`` each step."""
    return Rule(_init_mass, _sum_by_target, partial(_propagate_mass, damping))


def scores(
    weights: Sequence[float], papers: Papers, history: History
) -> dict[str, np.ndarray]:
    """Compute each paper's ``score``: the sum of its mass at each step, weighted by ``weights``."""
    mass_per_edge = np.zeros(len(papers.ids))
    for step, senders, values in history:
        mass_per_edge[senders] += weights[step] * values
    return {"score": mass_per_edge * np.maximum(papers.leaving, 1)}


def _init_mass(papers: Papers) -> Turn:
    return _distribute_mass(np.ones(len(papers.ids)), np.maximum(papers.leaving, 1))


def _propagate_mass(
    damping: float, kept: Sequence[np.ndarray], targets: np.ndarray, values: np.ndarray
) -> Turn:
    (out_degrees,) = kept
    return _distribute_mass(
        damping * np.bincount(targets, values, len(out_degrees)), out_degrees
    )


def _distribute_mass(mass: np.ndarray, out_degrees: np.ndarray) -> Turn:
    active = np.flatnonzero(mass)
    return Turn(active, mass[active] / out_degrees[active], [out_degrees], mass.sum())


def _sum_by_target(
    targets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = find_run_starts(targets)
    return targets[starts], np.add.reduceat(values, starts)
