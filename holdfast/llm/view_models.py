"""Small logistic models over one view of the documents, fitted on a bounded sample and applied to Arrow batches."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import sorted_distinct

# Minimum log-likelihood ratio statistic for selecting a token. About one token in 100,000 reaches it by chance.
MIN_EVIDENCE = 20
MIN_TOKEN_ROWS = 2
_BATCH_ROWS = 1024


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, prior: float = 0.0
    ) -> "Logistic":
        """Minimize the log loss with damped Newton steps. An L2 penalty shrinks every weight towards ``prior``."""
        design = np.column_stack([features, np.ones(len(labels))])
        prior_mean, ridge = (
            np.append(np.full(features.shape[1], w), b)
            for w, b in ((prior, 0), (1, 0.1))
        )

        def loss(candidate: np.ndarray) -> float:
            margins = design @ candidate
            return (np.logaddexp(0, margins) - labels * margins).sum() + ridge @ (
                candidate - prior_mean
            ) ** 2 / 2

        coefs = prior_mean
        for _ in range(50):
            predicted = sigmoid(design @ coefs)
            gradient = design.T @ (predicted - labels) + ridge * (coefs - prior_mean)
            step = np.linalg.solve(
                (design.T * (predicted * (1 - predicted))) @ design + np.diag(ridge),
                gradient,
            )
            if step @ gradient < 1e-6:
                break
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step
        return cls(coefs[:-1], coefs[-1])

    @classmethod
    def calibrate(cls, log_odds: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Fit weights for log-odds columns on held-out labels. With fewer than two classes, average the columns."""
        uniform_weight = 1 / log_odds.shape[1]
        if len(np.unique(labels)) < 2:
            return cls(np.full(log_odds.shape[1], uniform_weight), 0.0)
        return cls.fit(log_odds, labels, prior=uniform_weight)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def _measures(rows: pa.RecordBatch, view: str, width: int = -1) -> np.ndarray:
    return (
        rows[f"{view}_measures"]
        .flatten()
        .to_numpy()
        .reshape(len(rows), width)
        .astype(np.float64)
    )


def _find_occurrences(
    lists: pa.ListArray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each occurrence of a token in ``vocabulary``."""
    token_idx = pc.index_in(lists.flatten(), pa.array(vocabulary))
    matches = pc.indices_nonzero(token_idx.is_valid()).to_numpy()
    return (
        np.searchsorted(np.cumsum(lists.value_lengths()), matches, "right"),
        token_idx.drop_null().to_numpy(),
    )


def _select_discriminative_tokens(
    lists: pa.ListArray, labels: np.ndarray, strata: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens associated with one class, strongest first, and their signs (+1 for label 1, -1 for label 0).

    A log-likelihood ratio test (Dunning 1993) compares a token's count under label 1 with that label's share of all
    tokens in the same stratum. This controls for differences in text length and language between the classes.
    """
    lengths = lists.value_lengths().to_numpy()
    stratum = np.unique(strata, return_inverse=True)[1]
    base_rate = (
        np.bincount(stratum, lengths * labels)
        / np.bincount(stratum, lengths).clip(min=1)
    )[stratum]
    tokens, total = np.unique(lists.flatten().to_numpy(), return_counts=True)
    tokens = tokens[total >= MIN_TOKEN_ROWS]
    total = total[total >= MIN_TOKEN_ROWS]
    observed, expected, doc_freq = np.zeros((3, len(tokens)))
    for start in range(0, len(lists), _BATCH_ROWS):
        row_idx, token_idx = _find_occurrences(lists.slice(start, _BATCH_ROWS), tokens)
        observed += np.bincount(token_idx, labels[start + row_idx], len(tokens))
        expected += np.bincount(token_idx, base_rate[start + row_idx], len(tokens))
        doc_freq += np.bincount(
            sorted_distinct(row_idx << 32 | token_idx) % 2**32, minlength=len(tokens)
        )
    class_counts = ((observed, expected), (total - observed, total - expected))
    llr = 2 * sum(
        n * np.log(n.clip(min=1e-9) / n_expected.clip(min=1e-9))
        for n, n_expected in class_counts
    )
    selected = np.flatnonzero((llr >= MIN_EVIDENCE) & (doc_freq >= MIN_TOKEN_ROWS))
    ranked = selected[np.argsort(-llr[selected], kind="stable")]
    return tokens[ranked], np.sign(observed - expected)[ranked]


@dataclass(frozen=True)
class ViewModel:
    """A Platt-scaled classifier on the standardized measures and discriminative tokens of one view.

    All ``tokens`` contribute to one pooled feature, and the first ``n_weighted`` also get individual weights.
    """

    view: str
    tokens: np.ndarray
    leanings: np.ndarray
    n_weighted: int
    centres: np.ndarray
    spreads: np.ndarray
    classifier: Logistic | None = None
    calibration: Logistic | None = None

    @classmethod
    def fit(
        cls,
        view: str,
        rows: pa.RecordBatch,
        labels: np.ndarray,
        holdout_rows: pa.RecordBatch,
        holdout_labels: np.ndarray,
        max_weighted_tokens: int,
    ) -> "ViewModel":
        """Train on ``rows``, which must not be empty, and calibrate on ``holdout_rows``."""
        measures = _measures(rows, view)
        # Stratify the content view by language, leaving the language signal to the metadata view.
        strata = (
            rows["language"].to_numpy() if view == "content" else np.zeros(len(rows))
        )
        tokens, signs = _select_discriminative_tokens(
            rows[f"{view}_tokens"], labels, strata
        )
        n_weighted = min(max_weighted_tokens, len(tokens))
        model = cls(
            view,
            tokens,
            signs,
            n_weighted,
            measures.mean(axis=0),
            measures.std(axis=0) + 0.05,
        )
        classifier = Logistic.fit(model._features(rows), labels)
        calibration = Logistic.calibrate(
            classifier.margins(model._features(holdout_rows))[:, None], holdout_labels
        )
        return replace(model, classifier=classifier, calibration=calibration)

    def _token_features(self, lists: pa.ListArray) -> np.ndarray:
        row_idx, token_idx = _find_occurrences(lists, self.tokens)
        pairs, counts = np.unique(row_idx << 32 | token_idx, return_counts=True)
        row_idx, token_idx = np.divmod(pairs, 2**32)
        # Scale as in L2 normalization. The pooled sum lets rare tokens share a weight with the others.
        scaled = np.sqrt(
            counts * (200 / lists.value_lengths().to_numpy().clip(min=50))[row_idx]
        )
        features = np.zeros((len(lists), self.n_weighted + 1))
        is_weighted = token_idx < self.n_weighted
        features[row_idx[is_weighted], token_idx[is_weighted]] = scaled[is_weighted]
        features[:, -1] = np.bincount(
            row_idx, scaled * self.leanings[token_idx], len(lists)
        )
        return features

    def _features(self, rows: pa.RecordBatch) -> np.ndarray:
        lists = rows[f"{self.view}_tokens"]
        token_features = np.zeros((len(rows), self.n_weighted + 1))
        for start in range(0, len(lists), _BATCH_ROWS):
            token_features[start : start + _BATCH_ROWS] = self._token_features(
                lists.slice(start, _BATCH_ROWS)
            )
        standardized = (
            _measures(rows, self.view, len(self.centres)) - self.centres
        ) / self.spreads
        return np.column_stack([standardized, token_features])

    def log_odds(self, rows: pa.RecordBatch) -> np.ndarray:
        return self.calibration.margins(
            self.classifier.margins(self._features(rows))[:, None]
        )
