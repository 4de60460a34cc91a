"""Text quality by naive Bayes support vectors.

N-gram indicators are scaled by the log-ratio of how often the two classes
show them, and a linear support vector machine with hinge loss is fitted on the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from capsight.llm.classifier import SAMPLE, Example, LinearModel, fit_model
from capsight.llm.features import BITS


#: Scale of the constant feature, which the classes' counts can't tell.
CONSTANT = 5.0


def count_ratios(examples: list[Example], smoothing: float = 0.1) -> np.ndarray:
    """Log-ratio of each feature's share in the texts labelled 1 and 0."""
    share = []
    for label in (True, False):
        seen = [e.features for e in examples if e.label == label]
        count = np.bincount(np.concatenate(seen), minlength=1 << BITS) + smoothing
        share.append(count / count.sum())
    ratio = np.log(share[0] / share[1])
    ratio[0] = CONSTANT
    return ratio


def fit_support_vectors(examples: list[Example], cost: float = 0.01, rounds: int = 10) -> np.ndarray:
    """Weights of the unscaled indicators after dual coordinate descent."""
    ratio = count_ratios(examples)
    sign = [1.0 if e.label else -1.0 for e in examples]
    scaled = [ratio[e.features] for e in examples]
    norm = [float(x @ x) or 1.0 for x in scaled]
    weights, dual = np.zeros(1 << BITS), np.zeros(len(examples))
    rng = np.random.default_rng(5)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(examples)):
            at = examples[i].features
            slope = sign[i] * float(weights[at] @ scaled[i]) - 1
            new = min(max(dual[i] - slope / norm[i], 0.0), cost)
            if new != dual[i]:
                weights[at] += (new - dual[i]) * sign[i] * scaled[i]
                moved, dual[i] = max(moved, abs(new - dual[i])), new
        if moved < 1e-4 * cost:
            break
    return weights * ratio


def quality_model(docs: DataFrame, labels: DataFrame, training: Column,
                  sample: int = SAMPLE) -> LinearModel:
    """Fit ``labels.quality`` (1 good, 0 bad) on at most about ``sample``
    documents whose label row satisfies ``training``."""
    return fit_model(docs, labels, "quality", training, fit_support_vectors, sample=sample)
