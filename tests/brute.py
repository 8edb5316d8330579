"""Plain NumPy versions of the series operators, one series at a time.

Written straight from the definitions, with loops where that is clearer, to
check the distributed plans on small tables.
"""

from __future__ import annotations

import math

import numpy as np


def roll(x, s=3):
    n = len(x)
    return [x[(i + s) % n] for i in range(n)]


def diff(x, k=1, standard=False):
    out = []
    for i in range(len(x)):
        if k == 0:
            out.append(0.0)
        elif i >= k:
            out.append(x[i] - x[i - k])
        else:
            out.append(None if standard else x[i])
    return out


def chunks(x, size=2, func="mean"):
    f = {"mean": np.mean, "sum": np.sum, "min": np.min, "max": np.max, "std": np.std}[func]
    return [float(f(x[i : i + size])) for i in range(0, len(x), size)]


def zscore(x):
    a = np.asarray(x, dtype=float)
    sd = a.std()
    return [0.0] * len(x) if sd == 0 else list((a - a.mean()) / sd)


def cid_ce(x, normalize=True, standard=False):
    z = zscore(x) if normalize else list(x)
    d = [z[i] - z[i - 1] for i in range(1, len(z))]
    total = sum(v * v for v in d) + (0.0 if standard else z[0] ** 2)
    return math.sqrt(total)


def mean_change(x, standard=False):
    if standard:
        return None if len(x) == 1 else (x[-1] - x[0]) / (len(x) - 1)
    return float(np.mean(diff(x, 1)))


def msdc(x, standard=False):
    n = len(x)
    if standard:
        terms = [(x[i + 2] - 2 * x[i + 1] + x[i]) / 2 for i in range(n - 2)]
        return float(np.mean(terms)) if terms else None
    return float(np.mean([(x[i] - 2 * x[(i + 1) % n] + x[(i - 1) % n]) / 2 for i in range(n)]))


def abs_changes(x, standard=False):
    return sum(abs(x[i] - x[i - 1]) for i in range(1, len(x))) + (0.0 if standard else abs(x[0]))


def above_mean(x):
    mean = math.fsum(x) / len(x)
    flat = min(x) == max(x)
    return [not flat and v > mean for v in x]


def longest_strike(x):
    best = run = 0
    for up in above_mean(x):
        run = run + 1 if up else 0
        best = max(best, run)
    return best


def tra(x, L=1, standard=False):
    n = len(x)
    idx = range(n) if (L < 0 and not standard) else range(max(n - 2 * L, 0))
    terms = []
    for i in idx:
        a, b = (x[i + L], x[i + 2 * L]) if standard else (x[(i - L) % n], x[(i - 2 * L) % n])
        terms.append(b * b * a - a * x[i] * x[i])
    return float(np.mean(terms)) if terms else 0.0


def c3(x, L=1, standard=False):
    n = len(x)
    idx = range(n) if (L < 0 and not standard) else range(max(n - 2 * L, 0))
    terms = []
    for i in idx:
        a, b = (x[i + L], x[i + 2 * L]) if standard else (x[(i - L) % n], x[(i - 2 * L) % n])
        terms.append(x[i] * a * b)
    if terms:
        return float(np.mean(terms))
    return float("nan") if (not standard and n == 2 * L) else 0.0


def autocorrelation(x, L):
    a = np.asarray(x, dtype=float)
    n, v = len(a), a.var()
    if v == 0 or L >= n:
        return None
    mu = a.mean()
    return float(np.sum((a[: n - L] - mu) * (a[L:] - mu)) / (n - L) / v)


def agg_autocorrelation(x, max_lag=10, func="mean"):
    vals = [autocorrelation(x, L) for L in range(1, min(max_lag, len(x) - 1) + 1)]
    vals = [v for v in vals if v is not None]
    if not vals:
        return None
    return float({"mean": np.mean, "sum": np.sum, "min": np.min, "max": np.max, "std": np.std}[func](vals))


def pacf(x, max_lag=3):
    a = np.asarray(x, dtype=float)
    n, mu = len(a), a.mean()
    g = [float(np.sum((a[: n - j] - mu) * (a[j:] - mu)) / n) if j < n else 0.0 for j in range(max_lag + 1)]
    if g[0] == 0:
        return [None] * max_lag
    r = [gj / g[0] for gj in g]
    out, phi = [], {}
    for k in range(1, max_lag + 1):
        if k == 1:
            phi[(1, 1)] = r[1]
        else:
            prev = [phi.get((k - 1, j)) for j in range(1, k)]
            if any(p is None for p in prev):
                phi[(k, k)] = None
            else:
                num = r[k] - sum(prev[j - 1] * r[k - j] for j in range(1, k))
                den = 1 - sum(prev[j - 1] * r[j] for j in range(1, k))
                phi[(k, k)] = None if den == 0 else num / den
            for j in range(1, k):
                phi[(k, j)] = None if phi[(k, k)] is None else phi[(k - 1, j)] - phi[(k, k)] * phi[(k - 1, k - j)]
        out.append(phi[(k, k)] if k < n else None)
    return out


def peaks(x, s=1):
    n = len(x)
    return sum(1 for i in range(s, n - s) if all(x[i] > x[j] for j in range(i - s, i + s + 1) if j != i))


def friedrich(x, m=1, r=10):
    pairs = sorted(((x[i], i, x[i + 1] - x[i]) for i in range(len(x) - 1)))
    cnt = len(pairs)
    if cnt == 0:
        return [None] * (m + 1)
    bins = min(r, cnt)
    sizes = [cnt // bins + (1 if b < cnt % bins else 0) for b in range(bins)]
    lv, st, at = [], [], 0
    for size in sizes:
        part = pairs[at : at + size]
        at += size
        lv.append(np.mean([p[0] for p in part]))
        st.append(np.mean([p[2] for p in part]))
    if len(set(lv)) < m + 1:
        return [None] * (m + 1)
    return [float(c) for c in np.polynomial.polynomial.polyfit(lv, st, m)]


STATISTICS = {
    "cidCE": lambda x: cid_ce(x, True),
    "meanChange": mean_change,
    "meanSecondDerivativeCentral": msdc,
    "absoluteSumOfChanges": abs_changes,
    "longestStrikeAboveMean": lambda x: float(longest_strike(x)),
    "timeReversalAsymmetryStatistic": lambda x: tra(x, 1),
    "c3": lambda x: c3(x, 1),
}


def apply_default(op, x):
    """One registered operator at its defaults: a list of output values."""
    if op == "roll":
        return roll(x, 3)
    if op == "diff":
        return diff(x, 1)
    if op == "aggregateOnChunks":
        return chunks(x, 2)
    return [STATISTICS[op](x)]


def expand_full(op, x):
    """A candidate at full length: chunk means fill their rows, statistics repeat."""
    if op == "aggregateOnChunks":
        means = chunks(x, 2)
        return [means[i // 2] for i in range(len(x))]
    out = apply_default(op, x)
    return out if len(out) == len(x) else out * len(x)
