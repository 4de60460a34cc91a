"""Toxicity by a counterfactually regularised linear classifier.

Every labelled text that names a group of people gets a twin in which the names
are swapped for others of the same kind. Besides the hinge loss, the fit
penalises the squared difference between the scores of a text and its twin, so
that naming a group does not by itself make a text look toxic.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame

from capsight.llm.classifier import SAMPLE, Example, LinearModel, fit_model
from capsight.llm.features import BITS
from capsight.llm.quality import count_ratios

#: Names of groups of people, those of one line being interchangeable.
GROUP_NAMES = (
    "women men", "woman man", "girls boys", "girl boy", "female male",
    "muslims christians jews hindus buddhists sikhs atheists",
    "muslim christian jewish hindu buddhist sikh atheist",
    "gay lesbian bisexual straight transgender", "immigrants refugees foreigners locals",
    "immigrant refugee foreigner local", "black white asian latino arab indigenous",
    "african european american mexican chinese indian turkish polish russian german french",
    "deaf blind disabled autistic", "elderly young old teenage",
    "frauen männer", "muslime christen juden", "femmes hommes", "musulmans chrétiens juifs",
    "mujeres hombres", "musulmanes cristianos judíos",
)
_NEXT = {name: line.split()[(i + 1) % len(line.split())]
         for line in GROUP_NAMES for i, name in enumerate(line.split())}
_NAME = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def swap_names(text: str) -> str | None:
    """The text with every group name replaced by the next of its kind, its
    capitals kept; None if it has no such name."""
    def other(found: re.Match) -> str:
        old = found[0]
        new = _NEXT[old.lower()]
        return new.upper() if old.isupper() else new.capitalize() if old[0].isupper() else new
    out, count = _NAME.subn(other, text)
    return out if count else None


def fit_counterfactual(examples: list[Example], cost: float = 0.01, penalty: float = 10.0,
                       rounds: int = 12) -> np.ndarray:
    """Weights that minimise half their squared norm, ``cost`` times the hinge
    losses and ``penalty`` times the squared score changes between a text and
    its twin, by dual coordinate descent over both kinds of terms. Indicators
    are scaled by how differently the two classes use them."""
    scale = count_ratios(examples)
    weights = np.zeros(1 << BITS)
    # (features, values, sign) of each text; of each twin, the features that
    # differ, with sign 0.
    terms = [(e.features, scale[e.features], 1.0 if e.label else -1.0) for e in examples]
    for e in examples:
        if e.twin is not None:
            came = np.setdiff1d(e.twin, e.features, assume_unique=True)
            gone = np.setdiff1d(e.features, e.twin, assume_unique=True)
            terms.append((np.concatenate([came, gone]),
                          np.concatenate([scale[came], -scale[gone]]), 0.0))
    norm = [float(x @ x) or 1.0 for _, x, _ in terms]
    dual = np.zeros(len(terms))
    slack = 1 / (2 * penalty)
    rng = np.random.default_rng(7)
    for _ in range(rounds):
        for i in rng.permutation(len(terms)):
            at, x, sign = terms[i]
            score = float(weights[at] @ x)
            if sign:
                new = min(max(dual[i] - (sign * score - 1) / norm[i], 0.0), cost)
                step = (new - dual[i]) * sign
            else:
                new = dual[i] - (score + dual[i] * slack) / (norm[i] + slack)
                step = new - dual[i]
            if step:
                weights[at] += step * x
                dual[i] = new
    return weights * scale


def toxicity_model(docs: DataFrame, labels: DataFrame, training: Column,
                   sample: int = SAMPLE) -> LinearModel:
    """Fit ``labels.toxic`` (1 toxic) on at most about ``sample`` documents
    whose label row satisfies ``training``."""
    return fit_model(docs, labels, "toxic", training, fit_counterfactual, swap_names, sample)
