"""Per-series model fits in NumPy, run inside grouped pandas functions.

Spark reduces facts to daily series, builds the future frame and joins calendars; each function
here fits one series that Spark already brought together (one row per day, so a group is
bounded by the calendar length) and returns predictions for every row it was given.

Methods follow the published descriptions:
  * additive: piecewise-linear trend with changepoints, Fourier seasonality and holiday
    indicators, fitted as the penalised least-squares (MAP) problem of Taylor and Letham,
    "Forecasting at Scale" (2018): normal priors become ridge penalties and the Laplace
    changepoint prior an L1 penalty solved by reweighted ridge;
  * ARIMA / seasonal ARIMA by conditional sum of squares (Box and Jenkins);
  * additive Holt-Winters smoothing (Winters, 1960);
  * dynamic harmonic regression with AR(1) errors for several seasons (Hyndman and Athanasopoulos).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Z80 = 1.2815515655446004  # two-sided 80% normal quantile
Z95 = 1.959963984540054  # two-sided 95% normal quantile


class FitError(RuntimeError):
    pass


# ------------------------------------------------------------------ additive model

@dataclass
class AdditiveSpec:
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    changepoint_dates: list | None = None  # explicit dates (numpy datetime64[D]) instead of automatic ones
    seasonalities: list = field(default_factory=lambda: [(365.25, 10), (7.0, 3)])
    seasonality_prior: float = 10.0
    holiday_prior: float = 10.0
    regressor_prior: float = 10.0
    interval_z: float = Z80


def fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    if order <= 0:
        return np.zeros((len(t_days), 0))
    k = np.arange(1, order + 1)[None, :]
    x = 2.0 * np.pi * k * t_days[:, None] / period
    return np.hstack([np.sin(x), np.cos(x)])


def _ridge(X: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    A = X.T @ X + np.diag(penalty)
    b = X.T @ y
    try:
        return np.linalg.solve(A, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(A, b, rcond=None)[0]


def _huber(resid: np.ndarray, bend: float = 3.0) -> np.ndarray:
    """Weights of a loss that is quadratic up to ``bend`` standard deviations and linear beyond."""
    spread = 1.4826 * float(np.median(np.abs(resid)))
    return np.minimum(1.0, bend * spread / np.maximum(np.abs(resid), 1e-12)) if spread > 0 else np.ones_like(resid)


def additive_fit(days: np.ndarray, y: np.ndarray, spec: AdditiveSpec, holidays: np.ndarray | None = None,
                 regressors: np.ndarray | None = None):
    """Fit on rows with finite y and predict every row.

    days: integer day numbers; y: NaN for rows to predict; holidays: 0/1 matrix (rows x names);
    regressors: extra numeric columns. Returns (yhat, lower, upper).
    """
    hist = np.isfinite(y)
    n = int(hist.sum())
    if n < 2:
        raise FitError("too few points")
    d0, d1 = days[hist].min(), days[hist].max()
    span = max(float(d1 - d0), 1.0)
    t = (days - d0) / span
    scale = float(np.quantile(np.abs(y[hist]), 0.99)) or float(np.max(np.abs(y[hist]))) or 1.0
    ys = np.where(hist, y, 0.0) / scale
    cols, pens = [np.ones_like(t), t], [0.0, 1e-6]
    if spec.changepoint_dates is not None:
        cps = np.array([(c - d0) / span for c in spec.changepoint_dates], dtype=float)
        cps = cps[(cps > 0) & (cps < 1)]
    else:
        hist_t = np.sort(t[hist])
        k = min(spec.n_changepoints, max(n - 2, 0))
        if k > 0:
            idx = np.linspace(0, np.floor(spec.changepoint_range * (n - 1)), k + 1).round().astype(int)[1:]
            cps = np.unique(hist_t[idx])
            cps = cps[cps > 0]
        else:
            cps = np.array([])
    for c in cps:
        cols.append(np.maximum(t - c, 0.0))
        pens.append(0.0)
    n_trend = len(cols)
    blocks = [np.column_stack(cols)]
    for period, order in spec.seasonalities:
        f = fourier(days.astype(float), period, order)
        blocks.append(f)
        pens += [1.0 / spec.seasonality_prior ** 2] * f.shape[1]
    if holidays is not None and holidays.size:
        present = holidays[hist].sum(axis=0) > 0
        h = holidays[:, present]
        blocks.append(h)
        pens += [1.0 / spec.holiday_prior ** 2] * h.shape[1]
    if regressors is not None and regressors.size:
        mu = regressors[hist].mean(axis=0)
        sd = regressors[hist].std(axis=0)
        sd[sd == 0] = 1.0
        blocks.append((regressors - mu) / sd)
        pens += [1.0 / spec.regressor_prior ** 2] * regressors.shape[1]
    X = np.hstack(blocks)
    pen = np.array(pens)
    is_cp = np.zeros(len(pen), dtype=bool)
    is_cp[2:n_trend] = True
    Xh, yh = X[hist], ys[hist]
    weights = _huber(yh - np.median(yh))
    sigma2 = max(float(np.average((yh - np.median(yh)) ** 2, weights=weights)), 1e-8) * 0.1
    delta = np.full(int(is_cp.sum()), spec.changepoint_prior)
    # The Laplace prior on changepoint deltas is met by iteratively reweighted ridge penalties:
    # |d| is replaced by d^2 / |d_prev|, which converges to the L1-penalised solution.
    # Single days far from all others, such as a bulk order, are weighted down in the same steps.
    for _ in range(6):
        p = pen * sigma2
        p[is_cp] = sigma2 / (spec.changepoint_prior * np.maximum(np.abs(delta), 1e-4))
        root = np.sqrt(weights)
        beta = _ridge(Xh * root[:, None], yh * root, p)
        delta = beta[is_cp]
        resid = yh - Xh @ beta
        weights = _huber(resid)
        sigma2 = max(float(np.mean(weights * resid ** 2)), 1e-8)
    pred = X @ beta
    if not np.all(np.isfinite(pred)):
        raise FitError("non-finite prediction")
    ahead = np.maximum(days - d1, 0) / max(n, 1)
    half = spec.interval_z * np.sqrt(sigma2 * (1.0 + ahead))
    return pred * scale, (pred - half) * scale, (pred + half) * scale


def spring_autumn_changepoints(first_day: int, last_day: int) -> list:
    """Every Mar 15 and Sep 1 between the first and last day (day numbers since 1970-01-01)."""
    start = np.datetime64(int(first_day), "D").astype("datetime64[Y]").astype(int) + 1970
    end = np.datetime64(int(last_day), "D").astype("datetime64[Y]").astype(int) + 1970
    out = []
    for year in range(start, end + 1):
        for md in ("03-15", "09-01"):
            d = np.datetime64(f"{year}-{md}").astype("datetime64[D]").astype(int)
            if first_day < d < last_day:
                out.append(d)
    return out


# ------------------------------------------------------------------ seasonal ARIMA by conditional sum of squares

def _difference(x: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    for _ in range(d):
        x = x[1:] - x[:-1]
    for _ in range(D):
        x = x[s:] - x[:-s]
    return x


def _css_residuals(w: np.ndarray, phi, theta, Phi, Theta, s: int) -> np.ndarray:
    """Residuals of (1-phi B)(1-Phi B^s) w = (1+theta B)(1+Theta B^s) e for K parameter sets at once."""
    K = phi.shape[0]
    n = len(w)
    e = np.zeros((K, n))
    for t in range(n):
        ar = np.zeros(K)
        if t >= 1:
            ar += phi * w[t - 1]
        if s > 0 and t >= s:
            ar += Phi * w[t - s]
        if s > 0 and t >= s + 1:
            ar -= phi * Phi * w[t - s - 1]
        ma = np.zeros(K)
        if t >= 1:
            ma += theta * e[:, t - 1]
        if s > 0 and t >= s:
            ma += Theta * e[:, t - s]
        if s > 0 and t >= s + 1:
            ma += theta * Theta * e[:, t - s - 1]
        e[:, t] = w[t] - ar - ma
    return e


def _search(w: np.ndarray, s: int, seasonal: bool):
    grid = np.linspace(-0.9, 0.9, 7)
    if seasonal:
        P = np.array(np.meshgrid(grid, grid, grid, grid, indexing="ij")).reshape(4, -1)
    else:
        P = np.array(np.meshgrid(grid, grid, indexing="ij")).reshape(2, -1)
        P = np.vstack([P, np.zeros((2, P.shape[1]))])
    best, step = None, 0.3
    for _ in range(4):
        e = _css_residuals(w, P[0], P[1], P[2], P[3], s)
        sse = np.sum(e ** 2, axis=1)
        i = int(np.argmin(sse))
        best = P[:, i].copy()
        local = np.linspace(-step, step, 5)
        if seasonal:
            G = np.array(np.meshgrid(local, local, local, local, indexing="ij")).reshape(4, -1)
        else:
            G = np.array(np.meshgrid(local, local, indexing="ij")).reshape(2, -1)
            G = np.vstack([G, np.zeros((2, G.shape[1]))])
        P = np.clip(best[:, None] + G, -0.98, 0.98)
        step /= 2.5
    e = _css_residuals(w, best[0:1], best[1:2], best[2:3], best[3:4], s)[0]
    return best, e


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def sarima_forecast(y: np.ndarray, steps: int, d: int = 1, D: int = 0, s: int = 0, seasonal: bool = False,
                    z: float = Z95):
    """Fit (1,d,1)x(1,D,1)_s by conditional sum of squares; forecast steps ahead with bounds."""
    y = np.asarray(y, dtype=float)
    w = _difference(y, d, D, s)
    if len(w) < (2 * s + 3 if seasonal else 5):
        raise FitError("series too short")
    mu = float(np.mean(w))
    wc = w - mu
    (phi, theta, Phi, Theta), e = _search(wc, s if seasonal else 0, seasonal)
    sigma2 = float(np.mean(e ** 2))
    # Forecast the differenced series, then undo the differencing.
    w_ext = list(wc)
    e_ext = list(e)
    ss = s if seasonal else 0
    for _ in range(steps):
        t = len(w_ext)
        val = 0.0
        val += phi * w_ext[t - 1] if t >= 1 else 0.0
        if ss and t >= ss:
            val += Phi * w_ext[t - ss]
        if ss and t >= ss + 1:
            val -= phi * Phi * w_ext[t - ss - 1]
        val += theta * e_ext[t - 1] if t >= 1 else 0.0
        if ss and t >= ss:
            val += Theta * e_ext[t - ss]
        if ss and t >= ss + 1:
            val += theta * Theta * e_ext[t - ss - 1]
        w_ext.append(val)
        e_ext.append(0.0)
    w_future = np.array(w_ext[len(wc):]) + mu
    hist_diffs = [y]
    x = y
    for _ in range(d):
        x = x[1:] - x[:-1]
        hist_diffs.append(x)
    for _ in range(D):
        x = x[s:] - x[:-s]
        hist_diffs.append(x)
    # Integrate back: seasonal differences first (they were applied last), then regular ones.
    series_levels = [list(h) for h in hist_diffs]
    future = list(w_future)
    for level_i in range(len(hist_diffs) - 2, -1, -1):
        base = series_levels[level_i]
        lag = 1 if level_i < d else s
        out = []
        ext = list(base)
        for v in future:
            nv = v + ext[len(ext) - lag]
            ext.append(nv)
            out.append(nv)
        future = out
    yhat = np.array(future)
    # Forecast variance from the MA(infinity) weights of the full model.
    ar = np.array([1.0, -phi])
    if ss:
        sar = np.zeros(ss + 1)
        sar[0], sar[ss] = 1.0, -Phi
        ar = _poly_mul(ar, sar)
    for _ in range(d):
        ar = _poly_mul(ar, np.array([1.0, -1.0]))
    for _ in range(D):
        sd = np.zeros(s + 1)
        sd[0], sd[s] = 1.0, -1.0
        ar = _poly_mul(ar, sd)
    ma = np.array([1.0, theta])
    if ss:
        sma = np.zeros(ss + 1)
        sma[0], sma[ss] = 1.0, Theta
        ma = _poly_mul(ma, sma)
    psi = np.zeros(steps)
    for j in range(steps):
        v = ma[j] if j < len(ma) else 0.0
        for i in range(1, min(j, len(ar) - 1) + 1):
            v -= ar[i] * psi[j - i]
        psi[j] = v if j > 0 else 1.0
    var = sigma2 * np.cumsum(psi ** 2)
    half = z * np.sqrt(var)
    return yhat, yhat - half, yhat + half, (phi, theta, Phi, Theta)


# ------------------------------------------------------------------ Holt-Winters

def holt_winters_forecast(y: np.ndarray, steps: int, period: int = 365):
    """Additive trend and additive season; smoothing weights minimise one-step squared error."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    m = period if n >= 2 * period else (7 if n >= 14 else 0)
    a_grid = np.array([0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
    b_grid = np.array([0.01, 0.05, 0.1, 0.2, 0.4])
    g_grid = np.array([0.01, 0.05, 0.1, 0.3, 0.5]) if m else np.array([0.0])
    A, B, G = [g.ravel() for g in np.meshgrid(a_grid, b_grid, g_grid, indexing="ij")]
    K = len(A)
    if m:
        level0 = y[:m].mean()
        trend0 = (y[m:2 * m].mean() - y[:m].mean()) / m
        season0 = y[:m] - level0
    else:
        if n < 2:
            raise FitError("series too short")
        level0, trend0, season0 = y[0], y[1] - y[0], np.zeros(1)
    L = np.full(K, level0)
    T = np.full(K, trend0)
    S = np.tile(season0, (K, 1)) if m else np.zeros((K, 1))
    sse = np.zeros(K)
    for t in range(n):
        si = t % m if m else 0
        s_t = S[:, si]
        pred = L + T + s_t if t > 0 else L + s_t
        err = y[t] - pred
        if t > 0:
            sse += err ** 2
        newL = A * (y[t] - s_t) + (1 - A) * (L + T)
        T = B * (newL - L) + (1 - B) * T
        if m:
            S[:, si] = G * (y[t] - newL) + (1 - G) * s_t
        L = newL
    i = int(np.argmin(sse))
    h = np.arange(1, steps + 1)
    season = S[i, (n + h - 1) % m] if m else 0.0
    return L[i] + h * T[i] + season


# ------------------------------------------------------------------ dynamic harmonic regression

def harmonic_forecast(days: np.ndarray, y: np.ndarray, seasons=((7.0, 3), (365.25, 10)), z: float = Z95):
    """Trend plus Fourier terms of several seasons, AR(1) errors; predicts rows with NaN y."""
    hist = np.isfinite(y)
    if hist.sum() < 10:
        raise FitError("series too short")
    d0 = days[hist].min()
    t = (days - d0) / 365.25
    X = np.column_stack([np.ones_like(t), t] + [fourier(days.astype(float), p, k) for p, k in seasons])
    beta = _ridge(X[hist], y[hist], np.r_[0.0, 0.0, np.full(X.shape[1] - 2, 1e-3)])
    fitted = X @ beta
    r = y[hist] - fitted[hist]
    phi = float(np.clip(np.dot(r[1:], r[:-1]) / max(np.dot(r[:-1], r[:-1]), 1e-12), -0.99, 0.99)) if len(r) > 2 else 0.0
    innov = r[1:] - phi * r[:-1]
    sigma2 = float(np.mean(innov ** 2)) if len(innov) else float(np.var(r))
    last_day = days[hist].max()
    h = np.maximum(days - last_day, 0)
    pred = fitted + np.where(h > 0, (phi ** h) * r[-1], 0.0)
    var = np.where(h > 0, sigma2 * (1 - phi ** (2 * h)) / max(1 - phi ** 2, 1e-12), sigma2)
    half = z * np.sqrt(var)
    return pred, pred - half, pred + half
