"""Ridge and lasso fits of log flow from per-station moments.

The design has the 25 shared features, then for every station with training
rows its copies of rain, 4-reading rain sum and last flow (zero on other
stations' rows) and its indicator.  Every column enters standardized,
``z = (x - center) / scale`` with the population deviation, except the
indicators, which enter unscaled.  The intercept is not penalized.

The normal equations of that design are assembled from moments with formulas
that never subtract two large numbers, so columns that are constant within a
station (the sealed-ground share, month terms) are recognized as constant, as a
row-level scaler would.  They take room in proportion to the stations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from gaugecast.config import FEATURES, INDICATOR, LASSO_MAX_ITER, STATION_FEATURES
from gaugecast.operators.moments import D, Moments

F_IDX = {c: i for i, c in enumerate(FEATURES)}
T = D - 1  # index of the target in the moment vectors
STATION_IDX = [F_IDX[c] for c in STATION_FEATURES]
EPS = np.finfo(np.float64).eps
#: Largest distance of a lasso fit's objective from its minimum, relative to it.
LASSO_GAP = 1e-8


def is_constant(var: np.ndarray, mean: np.ndarray, n: float) -> np.ndarray:
    """A variance that is zero up to rounding (the usual scaler's rule)."""
    return var <= n * EPS * var + (n * mean * EPS) ** 2 + 1e-300


@dataclass
class Design:
    """Columns of the standardized design of one training set."""

    n: float
    stations: list[str]
    terms: list[tuple[str, str | None]]
    center: np.ndarray
    scale: np.ndarray
    col_mean: np.ndarray
    t_mean: float
    t_var: float


def intercept(design: Design, coef: np.ndarray) -> float:
    """Intercept for coefficients on z = (x - center) / scale."""
    return float(design.t_mean - np.sum(coef * (design.col_mean - design.center) / design.scale))


def effective(design: Design, coef: np.ndarray) -> tuple[float, np.ndarray]:
    """Raw-scale form: log prediction = const + sum(beta * x) over every term's x."""
    beta = coef / design.scale
    const = intercept(design, coef) - float(np.sum(beta * design.center))
    return const, beta


@dataclass
class ArrowSystem:
    """Normal equations of the pooled design, in room that grows linearly with the stations.

    With the intercept kept explicit and station columns left uncentred, the
    Gram matrix is an arrow: the intercept and the 25 shared columns (``shared``)
    couple with everything (``link``), while different stations' columns
    (``own``) never meet.  All is standardized and divided by the number of rows; the target is centred.  ``live`` and ``own_live`` mark columns that vary.
    """

    shared: np.ndarray  # (26, 26)
    link: np.ndarray  # (stations, 26, 4)
    own: np.ndarray  # (stations, 4, 4)
    right: np.ndarray  # (26,)
    own_right: np.ndarray  # (stations, 4)
    live: np.ndarray  # (26,)
    own_live: np.ndarray  # (stations, 4)
    target: float  # variance of the target

    def product(self, b: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The Gram matrix times coefficients (shared, own)."""
        return self.shared @ b + np.einsum("sij,sj->i", self.link, own), np.einsum("sij,i->sj", self.link, b) + np.einsum("sij,sj->si", self.own, own)

    def solve(self, right: np.ndarray, own_right: np.ndarray, used: np.ndarray, own_used: np.ndarray, ridge: np.ndarray, own_ridge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Solves for the used columns with ``ridge`` added to the diagonal; the others stay zero.

        Each station's block is eliminated in one batched solve, which leaves a
        26 x 26 system; the stations' coefficients follow by substitution.
        """
        link = self.link * own_used[:, None, :]
        own = self.own * own_used[:, :, None] * own_used[:, None, :]
        places = np.arange(4)
        own[:, places, places] += np.where(own_used, own_ridge, 1.0)
        inner = np.linalg.solve(own, np.concatenate([link.transpose(0, 2, 1), (own_right * own_used)[:, :, None]], axis=2))
        matrix = self.shared - np.einsum("sij,sjk->ik", link, inner[:, :, :-1])
        rest = right - np.einsum("sij,sj->i", link, inner[:, :, -1])
        matrix = matrix * np.outer(used, used) + np.diag(np.where(used, ridge, 1.0))
        b = np.linalg.solve(matrix, rest * used)
        return b, inner[:, :, -1] - inner[:, :, :-1] @ b


def arrow_system(per_station: dict[str, Moments]) -> tuple[Design, ArrowSystem]:
    """The pooled design over the stations' rows, and its normal equations."""
    stations = sorted(s for s, m in per_station.items() if m.n > 0)
    total = Moments.empty()
    for s in stations:
        total = total.merge(per_station[s])
    n, mu = total.n, total.mean
    nf, ns = len(FEATURES), len(stations)
    ms = [per_station[s] for s in stations]
    cnt = np.array([m.n for m in ms]).reshape(ns)
    means = np.array([m.mean for m in ms]).reshape(ns, D)
    m2 = np.array([m.m2 for m in ms]).reshape(ns, D, D)
    w = cnt * (n - cnt) / n

    var_shared = np.diag(total.m2)[:nf] / n
    sv = means[:, STATION_IDX]  # (ns, 3)
    m2_vv = m2[:, STATION_IDX][:, :, STATION_IDX]  # (ns, 3, 3)
    var_st = (np.einsum("kii->ki", m2_vv) + w[:, None] * sv**2) / n
    col_st = cnt[:, None] * sv / n
    live = np.append(True, ~is_constant(var_shared, mu[:nf], n))
    own_live = np.column_stack([~is_constant(var_st, col_st, n), w > 0])
    scale_shared = np.where(live[1:], np.sqrt(np.maximum(var_shared, 0.0)), 1.0)
    scale_st = np.column_stack([np.where(own_live[:, :3], np.sqrt(np.maximum(var_st, 0.0)), 1.0), np.ones(ns)])

    shared = np.zeros((nf + 1, nf + 1))
    shared[0, 0] = n
    shared[1:, 1:] = total.m2[:nf, :nf] / np.outer(scale_shared, scale_shared)
    right = np.append(0.0, total.m2[:nf, T] / scale_shared)

    # Station columns are u = v * 1_s / scale and the indicator, which is v = 1.
    v = np.column_stack([sv, np.ones(ns)])
    own = cnt[:, None, None] * np.einsum("ki,kj->kij", v, v)
    own[:, :3, :3] += m2_vv
    link = np.zeros((ns, nf + 1, 4))
    link[:, 0] = cnt[:, None] * v
    dev = means[:, :nf] - mu[:nf]
    link[:, 1:] = cnt[:, None, None] * np.einsum("ki,kj->kij", dev, v)
    link[:, 1:, :3] += m2[:, :nf][:, :, STATION_IDX]
    own_right = cnt[:, None] * v * (means[:, T:] - mu[T])
    own_right[:, :3] += m2[:, STATION_IDX, T]
    own = own / scale_st[:, :, None] / scale_st[:, None, :]
    link = link / np.append(1.0, scale_shared)[None, :, None] / scale_st[:, None, :]

    terms: list[tuple[str, str | None]] = [(c, None) for c in FEATURES]
    for s in stations:
        terms += [(c, s) for c in STATION_FEATURES] + [(INDICATOR, s)]
    design = Design(
        n=n, stations=stations, terms=terms,
        center=np.concatenate([mu[:nf], np.column_stack([col_st, np.zeros(ns)]).ravel()]),
        scale=np.concatenate([scale_shared, scale_st.ravel()]),
        col_mean=np.concatenate([mu[:nf], np.column_stack([col_st, cnt / n]).ravel()]),
        t_mean=float(mu[T]), t_var=float(total.m2[T, T] / n),
    )
    system = ArrowSystem(
        shared=shared * np.outer(live, live) / n, link=link * live[None, :, None] * own_live[:, None, :] / n,
        own=own * own_live[:, :, None] * own_live[:, None, :] / n, right=right * live / n,
        own_right=own_right / scale_st * own_live / n, live=live, own_live=own_live, target=design.t_var,
    )
    return design, system


def ridge_arrow(per_station: dict[str, Moments], alphas: list[float]) -> tuple[Design, dict[float, np.ndarray]]:
    """Pooled ridge for every penalty: minimizes sum (t - c - z.b)^2 + alpha * |b|^2."""
    design, system = arrow_system(per_station)
    out: dict[float, np.ndarray] = {}
    for a in alphas:
        penalty = np.append(0.0, np.full(len(FEATURES), a / design.n))
        b, own = system.solve(system.right, system.own_right, system.live, system.own_live, penalty, np.full_like(system.own_right, a / design.n))
        # The intercept follows from the coefficients.
        out[a] = np.concatenate([b[1:], own.ravel()])
    return design, out


def _soft(x: np.ndarray | float, t: float):
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


@dataclass
class LassoFit:
    """Coefficients on their way to the minimum of (1/2n) |t - c - Z b|^2 + alpha * |b|_1."""

    system: ArrowSystem
    alpha: float
    b: np.ndarray  # intercept, then the shared columns
    own: np.ndarray  # (stations, 4)

    def slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """How fast the squared error falls with each coefficient."""
        fitted, own_fitted = self.system.product(self.b, self.own)
        return self.system.right - fitted, self.system.own_right - own_fitted

    def gap(self) -> tuple[float, float]:
        """The objective, and a bound on how far it lies above the minimum."""
        s = self.system
        slope, own_slope = self.slopes()
        # With the best intercept the residuals add up to zero, as the dual problem asks.
        change = slope[0] / s.shared[0, 0]
        self.b[0] += change
        slope, own_slope = slope - change * s.shared[:, 0], own_slope - change * s.link[:, 0]
        explained = self.b @ s.right + (self.own * s.own_right).sum()
        squares = s.target - explained - self.b @ slope - (self.own * own_slope).sum()
        steepest = max(np.abs(slope[1:]).max(), np.abs(own_slope).max(initial=0.0))
        shrink = min(1.0, self.alpha / steepest) if steepest else 1.0
        objective = 0.5 * squares + self.alpha * (np.abs(self.b[1:]).sum() + np.abs(self.own).sum())
        return objective, objective - shrink * (s.target - explained) + 0.5 * shrink**2 * squares

    def sweep(self) -> None:
        """Coordinate descent over all columns, a column of all stations at once."""
        s, slope = self.system, self.slopes()[0]
        for j in np.flatnonzero(s.live):
            size = s.shared[j, j]
            new = _soft(slope[j] + size * self.b[j], self.alpha if j else 0.0) / size
            slope -= (new - self.b[j]) * s.shared[:, j]
            self.b[j] = new
        own_slope = self.slopes()[1]
        for j in range(4):
            size = np.where(s.own_live[:, j], s.own[:, j, j], 1.0)
            new = np.where(s.own_live[:, j], _soft(own_slope[:, j] + size * self.own[:, j], self.alpha) / size, 0.0)
            own_slope -= (new - self.own[:, j])[:, None] * s.own[:, :, j]
            self.own[:, j] = new

    def jump(self) -> bool:
        """Towards the solution for the columns in use with their signs, as far as the objective falls.

        Returns whether the sign of a coefficient kept it from getting there.
        """
        s = self.system
        slope, own_slope = self.slopes()
        used, own_used = (self.b != 0) & s.live, self.own != 0
        used[0] = True
        sign = np.append(0.0, np.sign(self.b[1:]))
        # A trace of a ridge gives dependent columns a direction too.
        trace, own_trace = 1e-11 * np.diag(s.shared), 1e-11 * np.einsum("sii->si", s.own)
        step, own_step = s.solve(slope - self.alpha * sign, own_slope - self.alpha * np.sign(self.own), used, own_used, trace, own_trace)
        curve, own_curve = s.product(step, own_step)
        curvature = max(float(step @ curve + (own_step * own_curve).sum()), 0.0)
        place, move = np.concatenate([self.b[1:], self.own.ravel()]), np.concatenate([step[1:], own_step.ravel()])
        fall = float(slope @ step + (own_slope * own_step).sum() - self.alpha * (np.sign(place) * move).sum())
        # On the way each coefficient that crosses zero makes the objective fall more slowly from there on.
        moving = np.flatnonzero((place * move) < 0)
        crossing = -place[moving] / move[moving]
        order = np.argsort(crossing)
        moving, crossing = moving[order], crossing[order]
        slower = 2 * self.alpha * np.abs(move[moving]).cumsum()
        before = fall - np.append(0.0, slower[:-1]) - curvature * crossing if len(crossing) else crossing
        stop = np.flatnonzero(before - 2 * self.alpha * np.abs(move[moving]) <= 0)
        first = int(stop[0]) if len(stop) else len(crossing)
        rest = fall - (slower[first - 1] if first else 0.0)
        length = rest / curvature if curvature > 0 else np.inf
        if first < len(crossing):
            length = min(length, crossing[first])
        if not np.isfinite(length) or length <= 0:
            return False
        new = place + length * move
        new[moving[np.abs(crossing - length) <= 1e-14 * length]] = 0.0
        self.b = np.append(self.b[0] + length * step[0], new[: len(FEATURES)])
        self.own = new[len(FEATURES) :].reshape(self.own.shape)
        return bool(len(crossing)) and crossing[0] <= length


def lasso_arrow(design: Design, system: ArrowSystem, alpha: float, start: np.ndarray | None = None, max_steps: int = LASSO_MAX_ITER, tol: float = LASSO_GAP) -> np.ndarray:
    """Lasso coefficients at one penalty, from those of ``start`` if given.

    Sweeps of coordinate descent choose the columns, many at once, and always
    lower the objective; a jump then solves for the chosen ones together, which
    sweeps alone would take thousands of rounds for where columns depend on each
    other.  The fit ends when the duality gap proves the objective to be within
    ``tol`` of its minimum, relatively.
    """
    nf = len(FEATURES)
    if len(design.stations) == 1:  # its own columns repeat shared ones, which cannot lower the objective
        none = np.zeros_like(system.own_live)
        system = replace(system, own=np.zeros_like(system.own), link=np.zeros_like(system.link), own_right=np.zeros_like(system.own_right), own_live=none)
    start = np.zeros(len(design.terms)) if start is None else start
    fit = LassoFit(system, alpha, np.append(0.0, start[:nf]), start[nf:].reshape(-1, 4).copy())
    for step in range(max_steps):
        fit.sweep()
        # Jumps drop columns about one by one, a sweep those of all stations: fits that need many steps get more jumps.
        for _ in range(1 + step // 10):
            settled = not fit.jump()
            if settled:
                break
        objective, gap = fit.gap()
        # Below the last term the gap is rounding error of the target's variance.
        if settled and gap <= tol * objective + 1e-14 * system.target:
            return np.concatenate([fit.b[1:], fit.own.ravel()])
    raise ArithmeticError(f"the lasso did not converge in {max_steps} steps at penalty {alpha}")
