"""Distribution functions for test statistics, evaluated on the JVM.

Spark SQL has no t or normal distribution functions, so the p-values call the
Apache Commons Math special functions that ship with Spark, through
``try_reflect``.  They are only ever applied to aggregated rows (one per test),
never to raw events.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpulse.functions.columns import ColumnOrName, col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Regularized incomplete beta function I_x(a, b); null for null inputs."""
    args = [col(x).cast("double"), col(a).cast("double"), col(b).cast("double")]
    value = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), *args).cast("double")
    return F.when(args[0].isNotNull() & args[1].isNotNull() & args[2].isNotNull(), value)


def erfc(x: ColumnOrName) -> Column:
    """Complementary error function."""
    x = col(x).cast("double")
    return F.when(x.isNotNull(), F.try_reflect(F.lit(_ERF), F.lit("erfc"), x).cast("double"))


def t_two_sided_p(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom at |t|.

    Uses ``P(|T| > |t|) = I_{df/(df+t^2)}(df/2, 1/2)``.
    """
    t, df = col(t).cast("double"), col(df).cast("double")
    p = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    # least/greatest skip nulls, so the clamp is applied only to a real value.
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided_p(z: ColumnOrName) -> Column:
    """``min(1, 2 * (1 - Phi(z)))`` written as ``erfc(z / sqrt 2)``.

    ``z`` is the continuity-corrected distance from the mean and may be
    slightly negative; the cap at 1 then applies.
    """
    z = col(z).cast("double")
    p = erfc(z / 2.0 ** 0.5)
    return F.when(p.isNotNull(), F.least(p, F.lit(1.0)))
