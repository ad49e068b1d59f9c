"""Brute-force reference implementations of the repetition, chat and whitening reports."""

from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_runs(words, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each repeated run by trying every period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                run = words[start : start + size + period]
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += size
    return sorted(runs, key=lambda run: run[::2])


def remove_repeated_words(words, runs=None):
    runs = reference_runs(words) if runs is None else runs
    dropped = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def reference_run_report(words):
    runs, top_run = reference_runs(words), (None,) * 4
    if runs:
        start, length, period = max(runs, key=lambda run: Fraction(*run[1:]))
        top_run = (start, length, period, 1000 * length // period)
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *top_run,
        digest(serialized),
        digest(" ".join(remove_repeated_words(words, runs))),
    )


def reference_conversations(rows):
    """Map each conversation ID to its ``(role, text)`` pairs in turn order."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_chat_report(rows):
    for conv_id, turns in reference_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def assert_whitening_report(report, vectors, components=8):
    """Check the report against a covariance eigendecomposition of ``vectors``, keyed by ID."""
    ids = sorted(vectors)
    matrix = np.array([vectors[vec_id] for vec_id in ids])
    scaled_deviations = len(matrix) * matrix - matrix.sum(axis=0)
    centred = scaled_deviations / len(matrix)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, ::-1][:, :components]

    actual = report.toPandas().sort_values(["vec_id", "component"])
    columns = {
        name: actual[name].to_numpy().reshape(len(ids), components) for name in actual
    }
    assert (columns["vec_id"].T == ids).all() and (columns["n"] == len(ids)).all()
    assert (columns["component"] == np.arange(1, components + 1)).all()
    assert (columns["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    assert columns["whitened"] * signs == pytest.approx(expected, abs=1e-8)
    variance_ratios = variances[::-1][:components] / variances.sum()
    assert columns["explained"] == pytest.approx(
        np.tile(variance_ratios, (len(ids), 1)), rel=1e-10
    )
    assert (
        0 < columns["identity_error"].min() == columns["identity_error"].max() < 1e-10
    )
