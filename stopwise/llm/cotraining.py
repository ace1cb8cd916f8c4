"""Co-train two logistic regressions (Blum and Mitchell, 1998) on a bounded number of labels and pseudo-labels."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from stopwise.llm.sparse_logistic import (
    MIN_FEATURE_SCALE,
    Features,
    SparseLinear,
    fit_sparse_logistic,
    sigmoid,
)

_CV_FOLDS = 3
_NEWTON_STEPS = 30
_PSEUDO_LABEL_WEIGHT = 0.25


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


class CoTrainedModel(NamedTuple):
    """A calibrated model per view, the model that combines their logits, and the pseudo-label count per view."""

    views: list[SparseLinear]
    combination: LinearModel
    pseudo_labels: list[int]

    def probabilities(self, views: Sequence[Features | np.ndarray]) -> np.ndarray:
        """Return one probability column per view, followed by a column for the combined model."""
        logits = np.column_stack(
            [model.logits(view) for model, view in zip(self.views, views)]
        )
        return sigmoid(np.column_stack([logits, self.combination.logits(logits)]))


def _fit_ridge_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> LinearModel:
    """Fit a ridge logistic regression on standardised features using Newton's method with step halving."""
    if not len(targets):
        return LinearModel(np.zeros(features.shape[1]), 0.0)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), MIN_FEATURE_SCALE)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])

    def compute_loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * (params @ params) / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        current_loss = compute_loss(coefs)
        weighted_design = (
            design * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        gradient = design.T @ (sample_weights * (probs - targets)) + ridge * coefs
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(coefs)), gradient
        )
        if step @ gradient < 1e-3:
            break
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
    return LinearModel(coefs[:-1] / std, float(coefs[-1] - coefs[:-1] @ (mean / std)))


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling, with label smoothing to avoid overconfidence on small or separable samples."""
    n_positive = labels.sum()
    smoothed_labels = np.where(
        labels > 0,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    return _fit_ridge_logistic(
        logits, smoothed_labels, np.ones(len(labels)), ridge=0.01
    )


def _fit_view(
    features: Features, labels: np.ndarray, pseudo_labels: np.ndarray
) -> tuple[SparseLinear, np.ndarray]:
    """Fit a calibrated model on one view and return it with the out-of-fold logits of the labelled rows."""
    targets = np.concatenate([labels, pseudo_labels])
    sample_weights = np.where(
        np.arange(len(targets)) < len(labels), 1, _PSEUDO_LABEL_WEIGHT
    )
    folds = np.full(len(targets), -1)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(labels)) % _CV_FOLDS
    model = fit_sparse_logistic(features, targets, sample_weights)
    oof_logits = np.zeros((len(labels), 1))
    for fold in range(_CV_FOLDS):
        train_mask = folds != fold
        held_out = np.flatnonzero(folds == fold)
        oof_logits[held_out, 0] = fit_sparse_logistic(
            features, targets, sample_weights * train_mask, model
        ).logits(features)[held_out]
    calibrator = _calibrate(oof_logits, labels)
    return model.rescaled(
        float(calibrator.weights[0]), calibrator.bias
    ), calibrator.logits(oof_logits)


def co_train(
    labelled_views: Sequence[Features | np.ndarray],
    labels: np.ndarray,
    pool_samplers: Sequence[
        Callable[[list[SparseLinear]], Sequence[Features | np.ndarray]]
    ],
    confidence: float,
) -> CoTrainedModel:
    """Fit a model on each of two views of the same rows, then run one co-training round per pool sampler.

    A sampler takes the two current models and returns a pool of unlabelled rows. Each model pseudo-labels the rows
    it predicts with at least ``confidence``, and those rows are added to the other view's training set. Calibration
    and the combined model use true labels only, so an uninformative view contributes neither pseudo-labels nor weight.
    """
    views = [Features.of(view) for view in labelled_views]
    pseudo_labels = [labels[:0] for _ in labelled_views]
    fits = [
        _fit_view(view, labels, view_pseudo_labels)
        for view, view_pseudo_labels in zip(views, pseudo_labels)
    ]
    for sample_pool in pool_samplers:
        pool = sample_pool([model for model, _ in fits])
        pool_probs = [
            sigmoid(model.logits(view)) for (model, _), view in zip(fits, pool)
        ]
        for student, teacher_probs in enumerate(reversed(pool_probs)):
            if (
                is_confident := np.maximum(teacher_probs, 1 - teacher_probs)
                >= confidence
            ).any():
                views[student] = Features.stacked(
                    [views[student], Features.of(pool[student]).where(is_confident)]
                )
                pseudo_labels[student] = np.append(
                    pseudo_labels[student], teacher_probs[is_confident] > 0.5
                )
                fits[student] = _fit_view(
                    views[student], labels, pseudo_labels[student]
                )
    combination = _calibrate(
        np.column_stack([oof_logits for _, oof_logits in fits]), labels
    )
    return CoTrainedModel(
        [model for model, _ in fits],
        combination,
        [len(view_pseudo_labels) for view_pseudo_labels in pseudo_labels],
    )
