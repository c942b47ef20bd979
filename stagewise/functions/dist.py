"""Normal, Student t and F distribution functions.

Spark SQL has no distribution functions.  The normal distribution function
and its inverse are written as plain column expressions, so they stay inside
whole-stage code generation.  The t and F tails need the regularised
incomplete beta function with fractional degrees of freedom; those are
vectorised pandas UDFs, applied only to per-study rows, never to visit rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Hart (1968) double-precision rational approximation of the normal tail, in
# the arrangement of West (2005): numerator and denominator coefficients,
# constant term first.
CDF_NUM = [220.206867912376, 221.213596169931, 112.079291497871, 33.912866078383,
           6.37396220353165, 0.700383064443688, 3.52624965998911e-02]
CDF_DEN = [440.413735824752, 793.826512519948, 637.333633378831, 296.564248779674,
           86.7807322029461, 16.064177579207, 1.75566716318264, 8.83883476483184e-02]
SQRT_2PI = 2.506628274631

# Wichura (1988), algorithm AS 241 (PPND16): coefficients of the central
# region (a, b), the intermediate tail (c, d) and the far tail (e, f),
# constant term first.
PPND_A = [3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
          1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
          3.3430575583588128105e+4, 2.5090809287301226727e+3]
PPND_B = [1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
          2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
          5.2264952788528545610e+3]
PPND_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
          3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
          2.27238449892691845833e-2, 7.74545014278341407640e-4]
PPND_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
          1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
          1.05075007164441684324e-9]
PPND_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
          2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
          2.71155556874348757815e-5, 2.01033439929228813265e-7]
PPND_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
          7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
          2.04426310338993978564e-15]


def _horner(x, coefs):
    acc = coefs[-1]
    for c in reversed(coefs[:-1]):
        acc = acc * x + c
    return acc


def _lower_tail_abs(ax, exp_term):
    """Phi(-|x|) from |x| and exp(-x^2/2); works on floats, arrays and Columns."""
    near = exp_term * _horner(ax, CDF_NUM) / _horner(ax, CDF_DEN)
    frac = ax + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = ax + k / frac
    far = exp_term / frac / SQRT_2PI
    return near, far


def normal_cdf_float(x: float) -> float:
    """Phi(x) for one float; the same arithmetic as ``normal_cdf``."""
    ax = abs(x)
    if ax > 37.0:
        tail = 0.0
    else:
        near, far = _lower_tail_abs(ax, math.exp(-ax * ax / 2.0))
        tail = near if ax < 7.07106781186547 else far
    return 1.0 - tail if x > 0 else tail


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x) as a column expression."""
    ax = F.abs(x)
    near, far = _lower_tail_abs(ax, F.exp(-ax * ax / 2.0))
    tail = F.when(ax > 37.0, F.lit(0.0)).when(ax < 7.07106781186547, near).otherwise(far)
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def normal_sf(x: Column) -> Column:
    """Upper tail 1 - Phi(x), accurate far into the tail."""
    return normal_cdf(-x)


def normal_quantile_float(p: float) -> float:
    """Phi^-1(p) for one float in (0, 1); the same arithmetic as ``normal_quantile``."""
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        return q * _horner(r, PPND_A) / _horner(r, PPND_B)
    r = math.sqrt(-math.log(min(p, 1.0 - p)))
    if r <= 5.0:
        val = _horner(r - 1.6, PPND_C) / _horner(r - 1.6, PPND_D)
    else:
        val = _horner(r - 5.0, PPND_E) / _horner(r - 5.0, PPND_F)
    return -val if q < 0 else val


def normal_quantile(p: Column) -> Column:
    """Phi^-1(p) as a column expression; null outside (0, 1)."""
    return _quantile_from(p, F.sqrt(-F.log(F.least(p, 1.0 - p))))


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``normal_quantile`` of column ``p`` as ``out``.

    The tail variable sqrt(-log(min(p, 1 - p))) enters every term of the
    tail polynomials; stored as a column first, it is computed once and the
    generated code stays small.
    """
    r = F.sqrt(-F.log(F.least(F.col(p), 1.0 - F.col(p))))
    return (df.withColumn("_quantile_r", r)
            .withColumn(out, _quantile_from(F.col(p), F.col("_quantile_r")))
            .drop("_quantile_r"))


def _quantile_from(p: Column, r: Column) -> Column:
    q = p - 0.5
    rc = 0.180625 - q * q
    central = q * _horner(rc, PPND_A) / _horner(rc, PPND_B)
    mid = _horner(r - 1.6, PPND_C) / _horner(r - 1.6, PPND_D)
    far = _horner(r - 5.0, PPND_E) / _horner(r - 5.0, PPND_F)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    inside = (p > 0.0) & (p < 1.0)
    return F.when(inside, F.when(F.abs(q) <= 0.425, central).otherwise(signed))


def upper_quantile(p: Column) -> Column:
    """Phi^-1(1 - p) computed as -Phi^-1(p), which keeps tiny p exact."""
    return -normal_quantile(p)


def signed_z(t: Column, p: Column) -> Column:
    """z = Phi^-1(1 - max(p/2, 1e-300)), negated when t < 0; null when t or p is null.

    Clamping p/2 keeps an overwhelming effect finite instead of letting the
    quantile of 1 become infinite.
    """
    z = upper_quantile(F.greatest(p / 2.0, F.lit(1e-300)))
    return F.when(t.isNotNull() & p.isNotNull(), F.when(t < 0, -z).otherwise(z))


# ---------------------------------------------------------------------------
# Regularised incomplete beta function (vectorised NumPy), for t and F tails.

_lgamma = np.vectorize(math.lgamma, otypes=[float])


def betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_iter: int = 5000, log: bool = False) -> np.ndarray:
    """I_x(a, b) for arrays, by the modified Lentz continued fraction.

    ``log`` gives its logarithm, which stays finite where the value itself is too small for a double.
    """
    a, b, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(b, float), np.asarray(x, float))
    out = np.full(a.shape, np.nan)
    ok = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = -np.inf if log else 0.0
    out[ok & (x == 1)] = 0.0 if log else 1.0
    inner = ok & (x > 0) & (x < 1)
    if not inner.any():
        return out
    a_, b_, x_ = a[inner], b[inner], x[inner]
    swap = x_ > (a_ + 1.0) / (a_ + b_ + 2.0)
    aa = np.where(swap, b_, a_)
    bb = np.where(swap, a_, b_)
    xx = np.where(swap, 1.0 - x_, x_)
    log_front = (_lgamma(aa + bb) - _lgamma(aa) - _lgamma(bb)
                 + aa * np.log(xx) + bb * np.log1p(-xx))
    tiny = 1e-300
    c = np.ones_like(xx)
    d = 1.0 - (aa + bb) * xx / (aa + 1.0)
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    active = np.ones(xx.shape, bool)
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        num = m * (bb - m) * xx / ((aa + m2 - 1.0) * (aa + m2))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = np.where(active, h * d * c, h)
        num = -(aa + m) * (aa + bb + m) * xx / ((aa + m2) * (aa + m2 + 1.0))
        d = 1.0 + num * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + num / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(active, h * delta, h)
        active &= np.abs(delta - 1.0) > 1e-15
        if not active.any():
            break
    value = np.exp(log_front) * h / aa
    if log:
        out[inner] = np.where(swap, np.log1p(-np.where(swap, value, 0.0)), log_front + np.log(h / aa))
    else:
        out[inner] = np.where(swap, 1.0 - value, value)
    return out


def t_two_sided_p_np(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| > |t|) for Student t with ``df`` (fractional allowed) degrees of freedom."""
    t = np.asarray(t, float)
    df = np.asarray(df, float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = df / (df + t * t)
    p = betainc(df / 2.0, np.full_like(df, 0.5), x)
    p[~np.isfinite(t) & ~np.isnan(t)] = 0.0
    return p


def t_quantile_np(prob: np.ndarray, df: np.ndarray) -> np.ndarray:
    """q with P(T <= q) = prob for prob in (0.5, 1), by Newton steps on the exact tail.

    The tail is convex and the normal quantile lies below q, so the steps rise to q without passing it.
    """
    prob = np.asarray(prob, float)
    df = np.asarray(df, float)
    out = np.full(prob.shape, np.nan)
    ok = (prob > 0.5) & (prob < 1.0) & (df > 0)
    if not ok.any():
        return out
    target = 2.0 * (1.0 - prob[ok])
    nu = df[ok]
    half = np.minimum(nu, 1e6) / 2.0  # the peak of the density hardly changes beyond
    peak = np.exp(_lgamma(half + 0.5) - _lgamma(half)) / np.sqrt(2.0 * math.pi * half)
    q, rising = normal_quantile_np(prob[ok]), np.ones(nu.shape, bool)
    for _ in range(200):
        density = peak * np.exp(-(nu + 1.0) / 2.0 * np.log1p(q * q / nu))
        step = (t_two_sided_p_np(q, nu) - target) / (2.0 * density)
        q = np.where(rising, q + step, q)
        rising &= step > 1e-9 * q
        if not rising.any():
            break
    out[ok] = q
    return out


def normal_cdf_np(x: np.ndarray) -> np.ndarray:
    """Phi(x) for arrays, infinities included; the same arithmetic as ``normal_cdf``."""
    ax = np.abs(np.asarray(x, float))
    with np.errstate(invalid="ignore", over="ignore", under="ignore"):
        near, far = _lower_tail_abs(ax, np.exp(-ax * ax / 2.0))
    tail = np.where(ax < 7.07106781186547, near, far)
    return np.where(x > 0, 1.0 - tail, tail)


def normal_quantile_np(p: np.ndarray) -> np.ndarray:
    """Phi^-1(p) for arrays; -inf up to 0, inf from 1 on."""
    p = np.asarray(p, float)
    q = p - 0.5
    with np.errstate(invalid="ignore", divide="ignore"):
        r = np.sqrt(-np.log(np.minimum(p, 1.0 - p)))
        rc = 0.180625 - q * q
        central = q * _horner(rc, PPND_A) / _horner(rc, PPND_B)
        mid = _horner(r - 1.6, PPND_C) / _horner(r - 1.6, PPND_D)
        far = _horner(r - 5.0, PPND_E) / _horner(r - 5.0, PPND_F)
    inside = np.where(np.abs(q) <= 0.425, central, np.copysign(np.where(r <= 5.0, mid, far), q))
    return np.where(p <= 0.0, -np.inf, np.where(p >= 1.0, np.inf, inside))


def t_as_normal_np(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """The standard normal value with the same upper-tail probability as ``t`` has under Student t.

    Works on the logarithm of the tail, so that even an overwhelming t keeps a value of its own.
    """
    t, df = np.asarray(t, float), np.asarray(df, float)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        tail = betainc(df / 2.0, np.full_like(df, 0.5), df / (df + t * t), log=True) - math.log(2.0)
        z = -normal_quantile_np(np.exp(np.maximum(tail, -600.0)))
        far = tail < -600.0
        for _ in range(6):  # Phi(-z) = density(z) / z * (1 - 1/z^2 + 3/z^4 - ...), solved for z
            square = z * z
            next_z = np.sqrt(2.0 * (np.log1p(-1.0 / square + 3.0 / square**2) - tail - np.log(z * math.sqrt(2.0 * math.pi))))
            z = np.where(far, next_z, z)
    return np.copysign(z, t)


def f_upper_tail_np(f: np.ndarray, d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
    """P(F(d1, d2) > f)."""
    f = np.asarray(f, float)
    d1 = np.asarray(d1, float)
    d2 = np.asarray(d2, float)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = d2 / (d2 + d1 * f)
    return betainc(d2 / 2.0, d1 / 2.0, x)


def _as_nullable(values: np.ndarray) -> pd.Series:
    s = pd.Series(values, dtype="float64")
    return s.where(np.isfinite(s), None)


@pandas_udf(DoubleType())
def _t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _as_nullable(t_two_sided_p_np(t.to_numpy(float, na_value=np.nan), df.to_numpy(float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _t_quantile(prob: pd.Series, df: pd.Series) -> pd.Series:
    return _as_nullable(t_quantile_np(prob.to_numpy(float, na_value=np.nan), df.to_numpy(float, na_value=np.nan)))


@pandas_udf(DoubleType())
def _f_upper_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _as_nullable(f_upper_tail_np(f.to_numpy(float, na_value=np.nan), d1.to_numpy(float, na_value=np.nan),
                                        d2.to_numpy(float, na_value=np.nan)))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value 2 P(T_df > |t|)."""
    return _t_two_sided_p(t.cast("double"), df.cast("double"))


def t_quantile(prob: Column, df: Column) -> Column:
    """Upper quantile of Student t: q with P(T_df <= q) = prob, for prob in (0.5, 1)."""
    return _t_quantile(prob.cast("double"), df.cast("double"))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) > f)."""
    return _f_upper_tail(f.cast("double"), d1.cast("double"), d2.cast("double"))
