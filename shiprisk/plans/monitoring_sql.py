"""DuckDB reference SQL for the monitoring and evaluation jobs over the prediction log."""

from __future__ import annotations

from shiprisk.plans.sqlparts import BASKETS, EVENTS

NOW = "2023-07-01 00:00:00"
SIX = ("seller_order_count_7d", "seller_order_count_30d", "seller_order_count_90d",
       "seller_late_rate_7d", "seller_late_rate_30d", "seller_late_rate_90d")
DRIFT = ("geo_distance_km", *SIX)

LOG = "lg AS (SELECT row_number() OVER () - 1 AS row_no, * FROM prediction_log)"
ROWS = LOG + """,
rows AS (SELECT *, CAST(label_promise_miss AS BIGINT) AS y, promise_miss_probability AS p FROM lg
         WHERE label_promise_miss IS NOT NULL AND promise_miss_probability IS NOT NULL
           AND NOT (NOT isfinite(promise_miss_probability) AND NOT isinf(promise_miss_probability)))"""


def _now(now: str) -> str:
    return f"TIMESTAMPTZ '{now}+00'"


def _ranking(rows: str, g: str) -> str:
    """CTEs apN / aucN / nN computing AP and ROC AUC of ``rows`` per group column ``g``."""
    return f"""
d_{g} AS (SELECT {g}, p, sum(y) AS pos, count(*) AS cnt FROM {rows} GROUP BY {g}, p),
c_{g} AS (SELECT *, sum(pos) OVER (PARTITION BY {g} ORDER BY p DESC) AS tp,
                    sum(cnt) OVER (PARTITION BY {g} ORDER BY p DESC) AS nc FROM d_{g}),
ap_{g} AS (SELECT {g}, sum(pos * tp / nc) / nullif(sum(pos), 0) AS ap FROM c_{g} GROUP BY {g}),
auc_{g} AS (SELECT a.{g}, sum(CASE WHEN b.p < a.p THEN 1.0 WHEN b.p = a.p THEN 0.5 ELSE 0.0 END) AS s
            FROM {rows} a JOIN {rows} b ON a.{g} = b.{g} AND a.y = 1 AND b.y = 0 GROUP BY a.{g}),
n_{g} AS (SELECT {g}, count(*) AS n, CAST(sum(y) AS BIGINT) AS positives, count(*) - sum(y) AS negs
          FROM {rows} GROUP BY {g}),
rk_{g} AS (SELECT n_{g}.{g}, n, positives, CASE WHEN positives > 0 THEN ap END AS ap,
             CASE WHEN positives > 0 AND negs > 0 THEN s / (positives * negs) END AS roc_auc
           FROM n_{g} LEFT JOIN ap_{g} ON n_{g}.{g} = ap_{g}.{g} LEFT JOIN auc_{g} ON n_{g}.{g} = auc_{g}.{g})"""


EDGES = " + ".join(f"CAST(p >= CAST('{i * 0.1!r}' AS DOUBLE) AS INTEGER)" for i in range(1, 10))


def _calibration(rows: str, g: str) -> str:
    return f"""
b_{g} AS (SELECT {g}, {EDGES} AS bin, count(*) AS cnt, avg(y) AS my, avg(p) AS mp,
          sum((p - y) * (p - y)) AS se FROM {rows} GROUP BY {g}, bin),
cal_{g} AS (SELECT {g}, sum(se) / sum(cnt) AS brier, sum(cnt * abs(my - mp)) / sum(cnt) AS ece
            FROM b_{g} GROUP BY {g})"""


RANKING_METRICS_SQL = f"""
WITH {ROWS}, {_ranking('rows', 'model_version')}
SELECT model_version, n, positives, ap, roc_auc FROM rk_model_version
"""

CALIBRATION_METRICS_SQL = f"""
WITH {ROWS}, {_calibration('rows', 'model_version')}
SELECT model_version, brier, ece FROM cal_model_version
"""

CAPACITY_TABLE_SQL = f"""
WITH {ROWS},
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY p DESC, event_id, request_ts, row_no) - 1 AS pos
      FROM rows),
s AS (SELECT model_version, count(*) AS n, sum(y) AS npos FROM rows GROUP BY 1),
k AS (SELECT s.*, cap, CAST(greatest(1, floor(n * cap)) AS BIGINT) AS k
      FROM s, (VALUES (CAST(0.025 AS DOUBLE)), (CAST(0.05 AS DOUBLE)), (CAST(0.075 AS DOUBLE)), (CAST(0.1 AS DOUBLE))) t(cap))
SELECT k.model_version, cap AS capacity, k.k,
  sum(CASE WHEN pos < k.k THEN y ELSE 0 END) / k.k AS precision,
  CASE WHEN npos > 0 THEN sum(CASE WHEN pos < k.k THEN y ELSE 0 END) / npos END AS recall,
  max(CASE WHEN pos = k.k - 1 THEN p END) AS kth_score
FROM k JOIN r ON k.model_version = r.model_version
GROUP BY k.model_version, cap, k.k, npos
"""

RECALL_TARGETS_SQL = f"""
WITH {ROWS}, {_ranking('rows', 'model_version')},
tot AS (SELECT model_version, sum(pos) AS npos FROM d_model_version GROUP BY 1 HAVING sum(pos) > 0),
pts AS (SELECT c.model_version, c.p AS threshold, tp / nc AS precision, tp / npos AS recall
        FROM c_model_version c JOIN tot ON c.model_version = tot.model_version
        UNION ALL SELECT model_version, 1.0, 1.0, 0.0 FROM tot),
t AS (SELECT * FROM pts, (VALUES (CAST(0.6 AS DOUBLE)), (CAST(0.7 AS DOUBLE)), (CAST(0.8 AS DOUBLE))) v(target)),
b AS (SELECT *, row_number() OVER (PARTITION BY model_version, target
                                   ORDER BY abs(recall - target), threshold, precision, recall) AS rn FROM t)
SELECT model_version, target, threshold, precision, recall FROM b WHERE rn = 1
"""

FREEZE_THRESHOLDS_SQL = """
WITH s AS (SELECT model_version, CASE WHEN (NOT isfinite(promise_miss_probability) AND NOT isinf(promise_miss_probability)) THEN NULL ELSE promise_miss_probability END AS p
           FROM prediction_log),
q AS (SELECT model_version, quantile_cont(p, 0.975) FILTER (WHERE p IS NOT NULL) AS a,
             quantile_cont(p, 0.9) FILTER (WHERE p IS NOT NULL) AS b FROM s GROUP BY 1)
SELECT model_version, coalesce(greatest(a, b), 1.0) AS p1_score_threshold, coalesce(b, 1.0) AS p2_score_threshold FROM q
"""

PROMOTION_GATE_SQL = f"""
WITH {ROWS}, {_ranking('rows', 'model_version')}, {_calibration('rows', 'model_version')},
m AS (SELECT r.model_version, ap, brier, ece FROM rk_model_version r JOIN cal_model_version c
      ON r.model_version = c.model_version),
mv AS (SELECT max(model_version) AS challenger, CASE WHEN min(model_version) <> max(model_version)
              THEN min(model_version) END AS champion FROM prediction_log),
j AS (SELECT mv.*, c.ap AS a, c.brier AS b, c.ece AS e, p.ap AS pa, p.brier AS pb, p.ece AS pe
      FROM mv LEFT JOIN m c ON c.model_version = mv.challenger LEFT JOIN m p ON p.model_version = mv.champion),
r AS (SELECT *, CASE WHEN a IS NULL THEN 'missing_ap'
                     WHEN pa IS NOT NULL AND a < pa - 0.01 THEN 'ap_drop'
                     WHEN pb IS NOT NULL AND b > pb + 0.02 THEN 'brier_rise'
                     WHEN pe IS NOT NULL AND e > 0.08 AND e > pe + 0.02 THEN 'ece_high' END AS reason FROM j)
SELECT challenger, champion, reason IS NULL AS passed, reason FROM r
"""

TRAFFIC_SPLIT_SQL = """
SELECT DISTINCT order_id, CASE WHEN CAST('0x' || substr(sha256(order_id), 1, 8) AS BIGINT) % 10 = 0
  THEN 'challenger' ELSE 'champion' END AS bucket FROM prediction_log
"""

RISK_BANDS_SQL = f"""
WITH {LOG}, b AS (SELECT row_no, event_id, risk_band,
  CASE WHEN promise_miss_probability IS NULL OR (NOT isfinite(promise_miss_probability) AND NOT isinf(promise_miss_probability)) THEN NULL
       WHEN promise_miss_probability < 0.3 THEN 'low' WHEN promise_miss_probability < 0.6 THEN 'medium'
       ELSE 'high' END AS band FROM lg)
SELECT row_no, event_id, band, coalesce(band = lower(trim(risk_band)), false) AS matches_logged FROM b
"""

LOG_COMPLETENESS_SQL = f"""
WITH {LOG}, m AS (SELECT row_no, event_id, list_filter([
  {', '.join(f"CASE WHEN {c} IS NULL OR (NOT isfinite({c}) AND NOT isinf({c})) THEN '{c}' END" for c in DRIFT)}], lambda x: x IS NOT NULL) AS mf FROM lg)
SELECT row_no, event_id, true AS log_schema_complete, mf AS missing_features, len(mf) = 0 AS features_complete FROM m
"""


def _status(now: str) -> str:
    return f"""CASE WHEN coalesce(label_released, false) THEN 'released_before'
      WHEN label_promise_miss IS NOT NULL AND {_now(now)} >= label_release_at THEN 'released_now'
      WHEN label_promise_miss IS NOT NULL THEN 'held' ELSE 'no_label' END"""


RELEASE_LABELS_SQL = f"""
SELECT status, count(*) AS rows FROM (SELECT {_status(NOW)} AS status FROM prediction_log) GROUP BY status
"""

EVALUABLE = f"""
ev AS (SELECT *, CAST(label_promise_miss AS BIGINT) AS y, promise_miss_probability AS p FROM prediction_log
       WHERE {_status(NOW)} IN ('released_before', 'released_now') AND label_promise_miss IS NOT NULL
         AND promise_miss_probability IS NOT NULL AND NOT (NOT isfinite(promise_miss_probability) AND NOT isinf(promise_miss_probability)))"""


def _group_quality(g_expr: str) -> str:
    return f"""{EVALUABLE},
gq AS (SELECT {g_expr} AS g, y, p FROM ev UNION ALL SELECT 'overall', y, p FROM ev),
{_ranking('gq', 'g')},
q AS (SELECT g, count(*) AS n, avg(y) AS pr, avg((p - y) * (p - y)) AS br FROM gq GROUP BY g),
qq AS (SELECT q.g, q.n, CASE WHEN q.n >= 2 THEN pr END AS positive_rate, CASE WHEN q.n >= 2 THEN br END AS brier,
       CASE WHEN q.n >= 2 THEN r.ap END AS ap FROM q LEFT JOIN rk_g r ON q.g = r.g)"""


RELEASE_AND_EVALUATE_LABELS_SQL = f"""
WITH {_group_quality('model_version')}
SELECT g AS model_version, n AS n_evaluable, positive_rate, brier, ap AS average_precision FROM qq
"""

BUCKET = "CASE WHEN CAST('0x' || substr(sha256(order_id), 1, 8) AS BIGINT) % 10 = 0 THEN 'challenger' ELSE 'champion' END"

DELAYED_QUALITY_SQL = f"""
WITH {_group_quality(BUCKET)},
a AS (SELECT max(CASE WHEN g = 'challenger' THEN ap END) AS ch, max(CASE WHEN g = 'champion' THEN ap END) AS cp FROM qq)
SELECT g AS "group", n, ap, brier, positive_rate,
  CASE WHEN g = 'overall' THEN coalesce(0.31 - ap > 0.03, false) END AS alarm,
  CASE WHEN g = 'overall' THEN (CASE WHEN ch IS NULL OR cp IS NULL THEN 'insufficient'
                                     WHEN ch < cp - 0.02 THEN 'fail' ELSE 'pass' END) END AS gate
FROM qq, a
"""

WINDOWED = """
wl AS (SELECT *, CASE WHEN coalesce(starts_with(lower(trim(scenario)), 'drift_'), false) THEN 'recent'
                      ELSE 'baseline' END AS w FROM prediction_log)"""

BAND_MIX_SHIFT_SQL = f"""
WITH {WINDOWED},
s AS (SELECT avg(CASE WHEN coalesce(lower(trim(risk_band)) = 'high', false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE w = 'baseline') AS b,
             avg(CASE WHEN coalesce(lower(trim(risk_band)) = 'high', false) THEN 1.0 ELSE 0.0 END) FILTER (WHERE w = 'recent') AS r FROM wl)
SELECT b AS baseline_share, r AS recent_share, abs(r - b) / greatest(b, 1e-6) AS shift FROM s
"""

DRIFT_CHECK_SQL = f"""
WITH {WINDOWED},
lo AS ({' UNION ALL '.join(f"SELECT w, '{c}' AS f, CAST({c} AS DOUBLE) AS v FROM wl" for c in DRIFT)}),
fin AS (SELECT * FROM lo WHERE v IS NOT NULL AND NOT (NOT isfinite(v) AND NOT isinf(v)) AND NOT isinf(v)),
cnt AS (SELECT f, count(*) FILTER (WHERE w = 'baseline') AS nb, count(*) FILTER (WHERE w = 'recent') AS nr
        FROM fin GROUP BY f HAVING count(*) FILTER (WHERE w = 'baseline') >= 2 AND count(*) FILTER (WHERE w = 'recent') >= 2),
cuts AS (SELECT f, list_sort(list_distinct([min(v), max(v)] || quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]))) AS c
         FROM fin WHERE w = 'baseline' AND f IN (SELECT f FROM cnt) GROUP BY f),
j AS (SELECT fin.*, cuts.c, len(cuts.c) AS m, len(list_filter(cuts.c, lambda x: x <= v)) AS k
      FROM fin JOIN cuts ON fin.f = cuts.f),
bins AS (SELECT f, w, CASE WHEN k = 0 THEN -1 WHEN v > c[m] THEN m WHEN v = c[m] THEN m - 2 ELSE k - 1 END AS bin
         FROM j WHERE m >= 3),
sh AS (SELECT bins.f, bin, count(*) FILTER (WHERE w = 'baseline') / nb AS e0, count(*) FILTER (WHERE w = 'recent') / nr AS a0
       FROM bins JOIN cnt ON bins.f = cnt.f GROUP BY bins.f, bin, nb, nr),
psi AS (SELECT f, sum((greatest(a0, 1e-6) - greatest(e0, 1e-6)) * ln(greatest(a0, 1e-6) / greatest(e0, 1e-6))) AS psi
        FROM sh GROUP BY f),
few AS (SELECT f, abs(avg(v) FILTER (WHERE w = 'recent') - avg(v) FILTER (WHERE w = 'baseline'))
          / (CASE WHEN stddev_pop(v) FILTER (WHERE w = 'baseline') = 0 THEN 1.0 ELSE stddev_pop(v) FILTER (WHERE w = 'baseline') END) AS psi
        FROM j WHERE m < 3 GROUP BY f),
band AS (SELECT 'high_band_share' AS f, shift AS psi FROM ({BAND_MIX_SHIFT_SQL.replace('WITH ', 'WITH ', 1)})),
allf AS (SELECT * FROM psi UNION ALL SELECT * FROM few UNION ALL SELECT * FROM band)
SELECT f AS feature, psi, coalesce(psi > 0.2, false) AS alarm FROM allf
"""

CANARY_VERDICT_SQL = f"""
WITH {EVALUABLE}, {_ranking('ev', 'model_version')},
mv AS (SELECT max(model_version) AS challenger, CASE WHEN min(model_version) <> max(model_version)
              THEN min(model_version) END AS champion FROM prediction_log),
lat AS (SELECT latency_ms AS v, row_number() OVER (ORDER BY latency_ms) - 1 AS i FROM prediction_log, mv
        WHERE model_version = mv.challenger AND latency_ms IS NOT NULL AND NOT (NOT isfinite(latency_ms) AND NOT isinf(latency_ms))),
p95 AS (SELECT max(v) AS p95 FROM lat WHERE i = (SELECT CAST(floor(0.95 * (count(*) - 1)) AS BIGINT) FROM lat)),
ok AS (SELECT avg(CASE WHEN http_status = 200 THEN 1.0 ELSE 0.0 END) AS ok_share FROM prediction_log, mv
       WHERE model_version = mv.challenger),
j AS (SELECT mv.challenger, p95.p95 AS p95_latency_ms, ok.ok_share, c.ap AS challenger_ap, h.ap AS champion_ap
      FROM mv, p95, ok LEFT JOIN rk_model_version c ON c.model_version = mv.challenger
      LEFT JOIN rk_model_version h ON h.model_version = mv.champion),
g AS (SELECT *, CASE WHEN challenger_ap IS NULL OR champion_ap IS NULL THEN 'insufficient'
                     WHEN challenger_ap >= champion_ap - 0.02 THEN 'pass' ELSE 'fail' END AS gate FROM j)
SELECT challenger, p95_latency_ms, ok_share, challenger_ap, champion_ap, gate,
  coalesce(p95_latency_ms < 200, false) AND coalesce(ok_share >= 0.99, false) AND gate = 'pass' AS promote FROM g
"""

SERVICE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', request_ts) AS DATE) AS day, count(*) AS requests,
  avg(CASE WHEN http_status >= 400 OR http_status = 0 OR error_class IS NOT NULL THEN 1.0 ELSE 0.0 END) AS error_rate,
  avg(CASE WHEN (NOT isfinite(latency_ms) AND NOT isinf(latency_ms)) THEN NULL ELSE latency_ms END) AS mean_latency_ms,
  avg(CASE WHEN coalesce(lower(trim(risk_band)) = 'high', false) THEN 1.0 ELSE 0.0 END) AS high_band_rate,
  count(*) FILTER (WHERE coalesce(stale_features, false)) AS stale,
  count(*) FILTER (WHERE coalesce(label_released, false)) AS released
FROM prediction_log GROUP BY 1
"""

UNIVARIATE_SCREEN_SQL = f"""
WITH r AS (SELECT CAST(label_promise_miss AS BIGINT) AS y, * FROM prediction_log WHERE label_promise_miss IS NOT NULL),
lo AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, y, CASE WHEN {c} IS NULL OR (NOT isfinite({c}) AND NOT isinf({c})) THEN 0.0 ELSE {c} END AS p FROM r" for c in DRIFT)}),
vary AS (SELECT feature FROM lo GROUP BY feature HAVING min(p) < max(p)),
rows AS (SELECT * FROM lo WHERE feature IN (SELECT feature FROM vary)),
d AS (SELECT feature, p, sum(y) AS pos, count(*) AS cnt FROM rows GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY feature ORDER BY p DESC) AS tp,
               sum(cnt) OVER (PARTITION BY feature ORDER BY p DESC) AS nc FROM d),
ap AS (SELECT feature, sum(pos * tp / nc) / nullif(sum(pos), 0) AS ap FROM c GROUP BY feature)
SELECT feature, ap, CAST(row_number() OVER (ORDER BY ap DESC, feature) AS INTEGER) AS rank
FROM ap WHERE ap IS NOT NULL ORDER BY ap DESC, feature LIMIT 20
"""

# Service counters per model over the whole prediction log.
STREAM_COUNTERS_BATCH_SQL = """
SELECT model_version, count(*) AS requests,
  count(*) FILTER (WHERE http_status >= 400 OR http_status = 0 OR error_class IS NOT NULL) AS errors,
  coalesce(sum(CASE WHEN (NOT isfinite(latency_ms) AND NOT isinf(latency_ms)) THEN NULL ELSE latency_ms END), 0.0) AS latency_sum_ms,
  count(*) FILTER (WHERE lower(trim(risk_band)) = 'high') AS high,
  count(*) FILTER (WHERE lower(trim(risk_band)) = 'medium') AS medium,
  count(*) FILTER (WHERE lower(trim(risk_band)) = 'low') AS low,
  count(*) FILTER (WHERE coalesce(stale_features, false)) AS stale
FROM prediction_log GROUP BY model_version
"""

SPLIT_ROWS = EVENTS + """,
ranked AS (SELECT order_id, handoff_ts, promise_miss, row_number() OVER (ORDER BY handoff_ts, order_id) - 1 AS position,
           count(*) OVER () AS n FROM events)"""


def _tail(f: float) -> str:
    return f"(CASE WHEN floor(n * CAST({f} AS DOUBLE)) = 0 AND n > 10 THEN 1 ELSE floor(n * CAST({f} AS DOUBLE)) END)"


SPLIT = SPLIT_ROWS + f""",
sz AS (SELECT n AS total, {_tail(0.15)} AS v, {_tail(0.15)} AS te, {_tail(0.10)} AS r FROM (SELECT max(n) AS n FROM ranked)),
split AS (SELECT order_id, handoff_ts, promise_miss, position,
  CASE WHEN position < total - v - te - r THEN 'train' WHEN position < total - te - r THEN 'valid'
       WHEN position < total - r THEN 'test' ELSE 'replay' END AS part FROM ranked, sz)"""

TEMPORAL_SPLIT_SQL = f"""
WITH {SPLIT}
SELECT order_id, handoff_ts, CAST(position AS BIGINT) AS position, part FROM split
"""

CALIBRATION_SPLIT_SQL = f"""
WITH {SPLIT},
v AS (SELECT *, row_number() OVER (ORDER BY position) - 1 AS i, count(*) OVER () AS m FROM split WHERE part = 'valid')
SELECT order_id, CASE WHEN i < m // 2 THEN 'calibrate' ELSE 'cutoffs' END AS role FROM v WHERE m >= 40
UNION ALL SELECT order_id, 'calibrate' FROM v WHERE m < 40
UNION ALL SELECT order_id, 'cutoffs' FROM v WHERE m < 40
"""

EXPANDING_FOLDS_SQL = f"""
WITH {SPLIT},
tr AS (SELECT *, count(*) OVER () AS n FROM split WHERE part = 'train'),
k3 AS (SELECT min(n) AS n, 3 AS k FROM tr),
blk AS (SELECT t.*, CAST(3 - floor((n - 1 - position) / (n // 4)) AS INTEGER) AS fold FROM tr t
        WHERE position >= n - 3 * (n // 4)),
ok AS (SELECT count(*) = 3 AND bool_and(pos > 0 AND pos < cnt) AS good
       FROM (SELECT fold, sum(promise_miss) AS pos, count(*) AS cnt FROM blk GROUP BY fold)),
kk AS (SELECT n, CASE WHEN good THEN 3 ELSE 2 END AS k FROM k3, ok),
f AS (SELECT tr.order_id, tr.position, kk.n, kk.k, s.fold FROM tr, kk, range(1, 4) s(fold) WHERE s.fold <= kk.k),
r AS (SELECT CAST(fold AS INTEGER) AS fold, order_id,
        CASE WHEN position < n - (k - fold + 1) * (n // (k + 1)) THEN 'train'
             WHEN position < n - (k - fold) * (n // (k + 1)) THEN 'valid' END AS role FROM f)
SELECT * FROM r WHERE role IS NOT NULL
"""

EARLIEST_EVENTS_SQL = f"""
WITH {SPLIT}
SELECT order_id, handoff_ts FROM split WHERE part = 'replay'
ORDER BY handoff_ts, (CAST('0x' || substr(sha256('replay-order:42:' || order_id), 1, 8) AS BIGINT) + 0.5) / 4294967296.0,
  order_id
LIMIT 2000
"""

SEGMENT_QUALITY_GATE_SQL = f"""
WITH {BASKETS}, {ROWS},
m AS (SELECT model_version, row_number() OVER (ORDER BY model_version DESC) AS age
      FROM (SELECT DISTINCT model_version FROM prediction_log WHERE model_version IS NOT NULL)),
j AS (SELECT age, y, p, s.customer_state, b.primary_category
      FROM rows r JOIN m ON r.model_version = m.model_version AND age <= 2
      LEFT JOIN purchases o ON r.order_id = o.order_id LEFT JOIN shoppers s ON o.customer_id = s.customer_id
      LEFT JOIN baskets b ON r.order_id = b.order_id),
long AS (SELECT 'customer_state' AS dimension, coalesce(nullif(lower(trim(customer_state)), ''), 'unknown') AS segment, * FROM j
         UNION ALL SELECT 'primary_category', coalesce(nullif(lower(trim(primary_category)), ''), 'unknown'), * FROM j),
d AS (SELECT dimension, segment, age, p, sum(y) AS pos, count(*) AS cnt FROM long GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(cnt) OVER w AS nc FROM d
      WINDOW w AS (PARTITION BY dimension, segment, age ORDER BY p DESC)),
ap AS (SELECT dimension, segment, age, CAST(sum(cnt) AS BIGINT) AS n, sum(pos * tp / nc) / nullif(sum(pos), 0) AS ap
       FROM c GROUP BY ALL),
g AS (SELECT dimension, segment, coalesce(max(n) FILTER (WHERE age = 2), 0) AS champion_n,
        coalesce(max(n) FILTER (WHERE age = 1), 0) AS challenger_n,
        max(ap) FILTER (WHERE age = 2) AS champion_ap, max(ap) FILTER (WHERE age = 1) AS challenger_ap
      FROM ap GROUP BY ALL)
SELECT *, champion_n >= 200 AND challenger_n >= 200 AND coalesce(challenger_ap < champion_ap - 0.05, false) AS failed FROM g
"""
