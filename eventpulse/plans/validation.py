"""Fold assignment and masked cross-validation of regression models.

Folds come from a distributed rank of ``hash(seed, row_id)``: position modulo
``k`` gives folds whose sizes differ by at most one, independent of file
order and partitioning.  Cross-validation fits any ``pyspark.ml`` estimator
per fold and scores with a single aggregation per fold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpulse.operators.ranking import dense_position, running_total
from eventpulse.session import cut_lineage


def distinct_rows(rows: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per id (rows repeated under one id are identical copies)."""
    return rows.dropDuplicates([id_col])


def _keyed(rows: DataFrame, seed: int, id_col: str) -> DataFrame:
    return rows.withColumn("_key", F.xxhash64(F.lit(seed), F.col(id_col)))


def kfold_assign(rows: DataFrame, k: int = 5, seed: int = 0, id_col: str = "row_id") -> DataFrame:
    """Shuffled folds ``0..k-1`` of near-equal size for the distinct ids."""
    # Stored once: the distributed rank reads its input three times.
    keyed = cut_lineage(_keyed(distinct_rows(rows, id_col).select(id_col), seed, id_col), "fold-keys")
    pos = dense_position(keyed, [], ["_key", id_col], "_pos")
    return pos.select(id_col, (F.col("_pos") % k).cast("int").alias("fold"))


def stratified_kfold_assign(rows: DataFrame, mask: str = "in_subset", k: int = 5, seed: int = 0,
                            id_col: str = "row_id") -> DataFrame:
    """Folds balanced within each mask value and overall.

    Rows are ranked within their stratum; strata are laid end to end (an
    offset of the earlier strata sizes) and dealt round-robin, so every
    stratum and the whole set have fold sizes within one of each other.
    """
    keyed = cut_lineage(_keyed(distinct_rows(rows, id_col).select(id_col, F.col(mask).cast("int").alias("_s")),
                               seed, id_col), "fold-keys")
    pos = dense_position(keyed, ["_s"], ["_key", id_col], "_pos")
    sizes = keyed.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_total(sizes, [], ["_s"], "_n", "_offset").select("_s", "_offset")
    out = pos.join(offsets, "_s", "inner")
    return out.select(id_col, ((F.col("_offset") + F.col("_pos")) % k).cast("int").alias("fold"))


def default_regressor() -> LinearRegression:
    """Least-squares linear regression with intercept (no regularization)."""
    return LinearRegression(featuresCol="_features", labelCol="label", predictionCol="_prediction",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False)


def r2_score(scored: DataFrame, label: str = "label", prediction: str = "_prediction") -> DataFrame:
    """One row: ``n`` and ``r2 = 1 - SSE / SST`` (SST about the scored rows' own mean);
    null with fewer than 2 rows or no spread."""
    sse = F.sum((F.col(label) - F.col(prediction)) ** 2)
    sst = F.var_pop(label) * F.count(F.lit(1))
    n = F.count(F.lit(1))
    return scored.agg(n.alias("n_test"), F.when((n >= 2) & (sst > 0), 1 - sse / sst).alias("r2"))


def _fold_data(rows: DataFrame, k: int, seed: int, id_col: str) -> DataFrame:
    folds = kfold_assign(rows, k, seed, id_col)
    data = (distinct_rows(rows, id_col).join(folds, id_col, "inner")
            .where(F.col("label").isNotNull()))
    return cut_lineage(data, "cv-folds")


def product_sums(data: DataFrame, width: int, masked: Column) -> DataFrame:
    """Sums of ``v_i * v_j`` over the rows of each fold and mask value, ``v`` being ``(1, features, label)``.

    One row ``(fold, masked, i, sums)`` for each ``i``.  Every task multiplies
    its rows as matrices, and the rows of these matrices are then added up
    apart, so no task gets a whole one.  Missing features count as 0.
    """
    places = F.sequence(F.lit(0), F.lit(width - 1)) if width else F.array().cast("array<int>")
    filled = F.transform(places, lambda i: F.coalesce(F.get("features", i), F.lit(0.0)))
    values = F.concat(F.array(F.lit(1.0)), filled, F.array(F.col("label").cast("double")))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, bool], np.ndarray] = {}
        for batch in batches:
            rows = batch.column("values").flatten().to_numpy().reshape(-1, width + 2)
            group = batch.column("fold").to_numpy() * 2 + batch.column("masked").to_numpy(zero_copy_only=False)
            for g in np.unique(group):
                own = rows[group == g]
                key = (int(g) // 2, bool(g % 2))
                sums[key] = sums.get(key, 0) + own.T @ own
        for (fold, flag), matrix in sums.items():
            n = len(matrix)
            yield pa.RecordBatch.from_arrays(
                [pa.array([fold] * n, pa.int32()), pa.array([flag] * n), pa.array(range(n), pa.int32()),
                 pa.array(list(matrix), pa.list_(pa.float64()))], ["fold", "masked", "i", "sums"])

    parts = data.select("fold", masked.alias("masked"), values.alias("values")).mapInArrow(
        multiply, "fold int, masked boolean, i int, sums array<double>")
    return parts.groupBy("fold", "masked", "i").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))


def least_squares_cv(rows: DataFrame, k: int = 5, seed: int = 0, mask: str | None = "in_subset",
                     mask_side: str = "test", id_col: str = "row_id") -> DataFrame:
    """k-fold cross-validation of least-squares linear regression with intercept,
    in two passes over the data whatever ``k`` is.

    Pass one adds up, per (fold, mask value), the products of all pairs of
    features and the label; each fold's training system is the total minus its
    own part, solved in minimum-norm form (pseudo-inverse), so rank-deficient
    features are handled.  Pass two scores every fold at once with the
    coefficients joined by fold (``k`` rows).  The driver gets ``2 * k`` square
    matrices as wide as the features, whatever the number of rows.
    """
    spark = rows.sparkSession
    data = _fold_data(rows, k, seed, id_col)
    dim = data.agg(F.max(F.size("features"))).first()[0] or 0
    flag = F.coalesce(F.col(mask), F.lit(False)) if mask else F.lit(True)
    parts = {(f, m): np.zeros((dim + 2, dim + 2)) for f in range(k) for m in (False, True)}
    for fold, masked, row, values in zip(*product_sums(data, dim, flag).toArrow().to_pydict().values()):
        parts[fold, masked][row] = values

    coefs = []
    for f in range(k):
        train = sum(part for (fold, masked), part in parts.items() if fold != f and (masked or mask_side != "train"))
        n = round(float(np.sum(train[:1, :1])))
        beta = np.linalg.pinv(train[:-1, :-1], hermitian=True) @ train[:-1, -1] if n else np.full(dim + 1, np.nan)
        coefs.append((f, n, beta.tolist()))
    coef_df = spark.createDataFrame(coefs, "fold int, n_train long, beta array<double>")

    # k rows of coefficients: a bounded broadcast.
    scored = data.join(F.broadcast(coef_df), "fold", "inner")
    if mask_side != "train":
        scored = scored.where(flag)
    pred = F.aggregate(F.zip_with(F.slice("beta", 2, dim), "features", lambda b, v: b * v),
                       F.col("beta")[0], lambda acc, t: acc + t)
    scored = scored.withColumn("_prediction", pred)
    scores = scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("label") - F.col("_prediction")) ** 2).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"))
    r2 = F.when((F.col("n_test") >= 2) & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst"))
    out = coef_df.join(scores, "fold", "left").select(
        F.col("fold").cast("int"), "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        r2.alias("r2"))
    return out


def cross_validate(rows: DataFrame, k: int = 5, seed: int = 0, mask: str | None = "in_subset",
                   mask_side: str = "test", estimator: Estimator | None = None,
                   id_col: str = "row_id") -> DataFrame:
    """k-fold cross-validation with an optional row mask.

    ``mask_side="test"``: fit on all training rows, score only masked test rows.
    ``mask_side="train"``: fit only on masked training rows, score all test rows.
    Without a mask both are plain k-fold.  Rows with a null label are left out
    after fold assignment.  One row per fold: ``fold, n_train, n_test, r2``.

    Without an ``estimator`` the model is least-squares linear regression,
    evaluated in two passes (``least_squares_cv``); any ``pyspark.ml``
    estimator (features in ``_features``, prediction in ``_prediction``) is
    fitted once per fold instead.
    """
    if estimator is None:
        return least_squares_cv(rows, k, seed, mask, mask_side, id_col)
    data = _fold_data(rows, k, seed, id_col).withColumn("_features", array_to_vector("features"))
    masked = F.col(mask) if mask else F.lit(True)
    results = []
    for f in range(k):
        train = data.where(F.col("fold") != f)
        test = data.where(F.col("fold") == f)
        if mask_side == "train":
            train = train.where(masked)
        else:
            test = test.where(masked)
        model = estimator.fit(train)
        score = r2_score(model.transform(test))
        n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
        row = (score.withColumn("_one", F.lit(1)).join(n_train.withColumn("_one", F.lit(1)), "_one")
               .select(F.lit(f).alias("fold"), "n_train", "n_test", "r2"))
        results.append(row)
    return reduce(DataFrame.unionByName, results)
