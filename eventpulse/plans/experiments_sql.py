"""Reference SQL (DuckDB dialect) for the experiment jobs over the stored tables.

DuckDB has no t or normal distribution function, so p-values are integrals of
the density over ``[0, |statistic|]`` by Simpson's rule (2,000 intervals),
which is exact far beyond the compared precision.
"""

EXPERIMENT_UNITS = """
WITH arms AS (
  SELECT experiment_id, start_date, end_date, control_group AS exp_group FROM experiments
  UNION ALL SELECT experiment_id, start_date, end_date, treatment_group FROM experiments)
SELECT a.experiment_id, f.exp_group, f.user_id,
       CAST(COUNT(*) FILTER (WHERE f.action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE f.action = 'view') AS BIGINT) AS views,
       COUNT(*) FILTER (WHERE f.action = 'like') / NULLIF(COUNT(*) FILTER (WHERE f.action = 'view'), 0) AS ctr
FROM feed_actions f
JOIN arms a ON f.exp_group = a.exp_group AND CAST(f.time AS DATE) BETWEEN a.start_date AND a.end_date
WHERE f.user_id IS NOT NULL AND f.time IS NOT NULL
GROUP BY a.experiment_id, f.exp_group, f.user_id
"""

_ARMED = f"""
units AS ({EXPERIMENT_UNITS}),
armed AS (
  SELECT u.*, CASE WHEN u.exp_group = e.control_group THEN 'control' ELSE 'treatment' END AS arm, e.kind
  FROM units u JOIN experiments e USING (experiment_id))"""

_SIMPSON = "(SELECT generate_series AS k FROM generate_series(0, 2000))"


def _t_pvalue(stats: str) -> str:
    """Adds p_value to rows with t and df by integrating the t density."""
    return f"""
ts AS ({stats}),
grid AS (SELECT ts.*, k, abs(t) * k / 2000.0 AS s,
                CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS wgt
         FROM ts, {_SIMPSON} WHERE t IS NOT NULL),
dens AS (SELECT *, exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
                   * pow(1 + s * s / df, -(df + 1) / 2) AS f FROM grid),
pv AS (SELECT experiment_id, 1 - 2 * (abs(ANY_VALUE(t)) / 2000.0 / 3) * SUM(wgt * f) AS p_value
       FROM dens GROUP BY experiment_id)"""


WELCH_TTEST = f"""
WITH {_ARMED},
m AS (
  SELECT experiment_id,
         COUNT(ctr) FILTER (WHERE arm = 'control') AS n_control,
         COUNT(ctr) FILTER (WHERE arm = 'treatment') AS n_treatment,
         AVG(ctr) FILTER (WHERE arm = 'control') AS mean_control,
         AVG(ctr) FILTER (WHERE arm = 'treatment') AS mean_treatment,
         VAR_SAMP(ctr) FILTER (WHERE arm = 'control') / COUNT(ctr) FILTER (WHERE arm = 'control') AS sa,
         VAR_SAMP(ctr) FILTER (WHERE arm = 'treatment') / COUNT(ctr) FILTER (WHERE arm = 'treatment') AS sb
  FROM armed GROUP BY experiment_id),
st AS (SELECT *, (mean_control - mean_treatment) / sqrt(sa + sb) AS t,
              (sa + sb) * (sa + sb) / (sa * sa / (n_control - 1) + sb * sb / (n_treatment - 1)) AS df FROM m),
{_t_pvalue("SELECT * FROM st")}
SELECT st.experiment_id, CAST(n_control AS BIGINT) AS n_control, CAST(n_treatment AS BIGINT) AS n_treatment,
       mean_control, mean_treatment, t, df, p_value
FROM st LEFT JOIN pv USING (experiment_id)
"""

SMOOTHED_CTR = f"""
WITH units AS ({EXPERIMENT_UNITS}),
g AS (SELECT experiment_id, exp_group, SUM(likes) / NULLIF(SUM(views), 0) AS g FROM units GROUP BY ALL)
SELECT experiment_id, exp_group, user_id, (likes + 5 * g) / (views + 5) AS smoothed_ctr
FROM units JOIN g USING (experiment_id, exp_group)
"""

ARM_GLOBAL_CTR = f"""
WITH {_ARMED},
a AS (SELECT experiment_id, arm, COUNT(*) AS users, SUM(likes) AS likes, SUM(views) AS views FROM armed GROUP BY ALL
      UNION ALL
      SELECT experiment_id, 'pooled', COUNT(*), SUM(likes), SUM(views) FROM armed GROUP BY experiment_id)
SELECT experiment_id, arm, CAST(users AS BIGINT) AS users, CAST(likes AS BIGINT) AS likes,
       CAST(views AS BIGINT) AS views, likes / NULLIF(views, 0) AS ctr
FROM a
"""

ARM_MEAN_USER_CTR = f"""
WITH units AS ({EXPERIMENT_UNITS})
SELECT experiment_id, exp_group, CAST(COUNT(ctr) AS BIGINT) AS users_with_views, AVG(ctr) AS mean_ctr,
       MEDIAN(ctr) AS median_ctr, SUM(likes) / NULLIF(SUM(views), 0) AS global_ctr
FROM units GROUP BY experiment_id, exp_group
"""

LINEARIZED_LIKES = f"""
WITH {_ARMED},
c AS (SELECT experiment_id, SUM(likes) / NULLIF(SUM(views), 0) AS c FROM armed WHERE arm = 'control' GROUP BY ALL)
SELECT experiment_id, exp_group, user_id, likes - c * views AS linearized
FROM armed JOIN c USING (experiment_id)
"""


def _histogram(values: str, value: str, kinds: str) -> str:
    return f"""
WITH v AS ({values}),
e AS (SELECT experiment_id, MIN({value}) AS lo, MAX({value}) AS hi FROM v WHERE {value} IS NOT NULL GROUP BY ALL),
b AS (SELECT v.experiment_id, v.exp_group,
             CASE WHEN hi = lo THEN 1 ELSE least(50, 1 + floor(50 * ({value} - lo) / (hi - lo))) END AS bin
      FROM v JOIN e USING (experiment_id) WHERE {value} IS NOT NULL),
c AS (SELECT experiment_id, exp_group, bin, COUNT(*) AS users FROM b GROUP BY ALL),
arms AS (SELECT experiment_id, control_group AS exp_group FROM experiments WHERE kind IN ({kinds})
         UNION ALL SELECT experiment_id, treatment_group FROM experiments WHERE kind IN ({kinds})),
grid AS (SELECT arms.*, e.lo, e.hi, generate_series AS bin FROM arms JOIN e USING (experiment_id),
         generate_series(1, 50))
SELECT experiment_id, exp_group, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_start,
       CAST(COALESCE(users, 0) AS BIGINT) AS users
FROM grid LEFT JOIN c USING (experiment_id, exp_group, bin)
"""


CTR_HISTOGRAM = _histogram(EXPERIMENT_UNITS, "ctr", "'aa', 'ab'")
LINEARIZED_HISTOGRAM = _histogram(
    f"SELECT * FROM ({LINEARIZED_LIKES}) WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE kind = 'ab')",
    "linearized", "'ab'")

MANN_WHITNEY = f"""
WITH {_ARMED},
v AS (SELECT experiment_id, arm, ctr FROM armed WHERE ctr IS NOT NULL),
r AS (SELECT *, RANK() OVER (PARTITION BY experiment_id ORDER BY ctr)
                + (COUNT(*) OVER (PARTITION BY experiment_id, ctr) - 1) / 2.0 AS rnk FROM v),
ties AS (SELECT experiment_id, SUM(c * c * c - c) AS tie FROM
           (SELECT experiment_id, ctr, CAST(COUNT(*) AS DOUBLE) AS c FROM v GROUP BY ALL) GROUP BY ALL),
s AS (SELECT experiment_id, CAST(COUNT(*) FILTER (WHERE arm = 'control') AS DOUBLE) AS na,
             CAST(COUNT(*) FILTER (WHERE arm = 'treatment') AS DOUBLE) AS nb,
             SUM(rnk) FILTER (WHERE arm = 'control') AS ra FROM r GROUP BY ALL),
z AS (SELECT s.*, ra - na * (na + 1) / 2 AS u,
             (abs(ra - na * (na + 1) / 2 - na * nb / 2) - 0.5)
             / sqrt(na * nb / 12 * ((na + nb + 1) - tie / ((na + nb) * (na + nb - 1)))) AS z
      FROM s JOIN ties USING (experiment_id)),
grid AS (SELECT z.experiment_id, z.z, abs(z.z) * k / 2000.0 AS x,
                CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END AS wgt
         FROM z, {_SIMPSON}),
pv AS (SELECT experiment_id,
              1 - sign(ANY_VALUE(z)) * 2 * (abs(ANY_VALUE(z)) / 2000.0 / 3)
                * SUM(wgt * exp(-x * x / 2) / sqrt(2 * pi())) AS p FROM grid GROUP BY ALL)
SELECT experiment_id, CAST(na AS BIGINT) AS n_control, CAST(nb AS BIGINT) AS n_treatment, u, z,
       least(1.0, p) AS p_value
FROM z JOIN pv USING (experiment_id)
"""
