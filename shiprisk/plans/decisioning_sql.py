"""DuckDB reference SQL for the ledger jobs."""

from __future__ import annotations

APPLY_APPROVALS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY seq DESC) AS rn
                          FROM ledger_records WHERE record_type = 'decision') WHERE rn = 1),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY replied_at DESC,
        CASE WHEN approved THEN 2 WHEN NOT approved THEN 1 ELSE 0 END DESC) AS rn FROM approval_replies) WHERE rn = 1),
j AS (SELECT d.decision_id, d.recommended_action, d.requires_human_approval, r.approved
      FROM d LEFT JOIN r ON d.decision_id = r.decision_id),
s AS (SELECT *, CASE WHEN recommended_action IS NULL OR recommended_action = 'NO_ACTION'
                          OR NOT coalesce(requires_human_approval, false) THEN 'completed'
                     WHEN approved THEN 'completed' WHEN NOT approved THEN 'rejected' ELSE 'waiting' END AS status FROM j)
SELECT decision_id, recommended_action, status,
  CASE WHEN status = 'rejected' THEN 'NO_ACTION' ELSE recommended_action END AS final_action FROM s
"""

BIND_ACTIONS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY decision_id ORDER BY seq DESC) AS rn
                          FROM ledger_records WHERE record_type = 'decision') WHERE rn = 1),
a AS (SELECT * FROM ledger_records WHERE record_type = 'action')
SELECT a.seq, a.action_id,
  d.decision_id IS NOT NULL AND coalesce(a.action_type = d.recommended_action, false) AS accepted,
  CASE WHEN d.decision_id IS NOT NULL AND coalesce(a.action_type = d.recommended_action, false) THEN NULL
       WHEN d.decision_id IS NULL THEN 'unknown_decision' ELSE 'action_mismatch' END AS reason,
  coalesce(a.simulated_cost, d.upgrade_cost) AS cost
FROM a LEFT JOIN d ON a.decision_id = d.decision_id
"""

ORDER_LINEAGE_SQL = """
WITH p AS (SELECT order_id, max(seq) AS lp FROM ledger_records WHERE record_type = 'prediction' GROUP BY order_id)
SELECT l.seq, l.order_id, l.record_type, CAST(row_number() OVER (PARTITION BY l.order_id ORDER BY l.seq) AS INTEGER) AS position,
  coalesce(l.seq = p.lp, false) AS latest_prediction
FROM ledger_records l LEFT JOIN p ON l.order_id = p.order_id
WHERE l.order_id IS NOT NULL
"""


def _flag(c: str) -> str:
    return f"coalesce(lower(trim({c})) IN ('1', 'true', 'yes'), false)"


DECISION_IMPACT_REPORT_SQL = f"""
WITH a AS (SELECT *, record_type = 'action' AS act, {_flag('observed_promise_miss')} AS obs,
                  {_flag('simulated_promise_miss')} AS sim FROM ledger_records)
SELECT policy_version, count(*) AS records, count(*) FILTER (WHERE act) AS actions,
  count(*) FILTER (WHERE act AND action_type <> 'NO_ACTION') AS interventions,
  count(*) FILTER (WHERE act AND obs) AS observed_late, count(*) FILTER (WHERE act AND sim) AS still_late,
  count(*) FILTER (WHERE act AND obs AND NOT sim) AS moved_on_time,
  round_even(coalesce(sum(simulated_cost) FILTER (WHERE act), 0.0), 4) AS spend,
  round_even(coalesce(sum(simulated_net_value) FILTER (WHERE act), 0.0), 4) AS net,
  round_even(coalesce(sum(simulated_delay_days_avoided) FILTER (WHERE act), 0.0), 4) AS days_avoided
FROM a GROUP BY policy_version
"""

RECORD_OUTCOMES_SQL = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY seq DESC) AS rn FROM ledger_records
           WHERE record_type = 'action' AND action_id IS NOT NULL)
SELECT action_id, order_id, decision_id, observed_promise_miss, simulated_promise_miss, observed_days_late,
  simulated_days_late, simulated_delay_days_avoided, simulated_gross_avoided_loss, simulated_net_value,
  'simulated_outcome_only' AS note
FROM a WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ledger_records o WHERE o.record_type = 'outcome' AND o.action_id = a.action_id)
"""


def _money(c: str) -> str:
    return f"sum(CASE WHEN {c} IS NULL OR (NOT isfinite({c}) AND NOT isinf({c})) THEN 0 ELSE {c} END)"


IMPACT_BY_SEGMENT_SQL = f"""
WITH a AS (SELECT l.*, {_flag('observed_promise_miss')} AS obs, {_flag('simulated_promise_miss')} AS sim,
             (SELECT arg_min(seller_id, order_item_id) FROM basket_lines b WHERE b.order_id = l.order_id) AS seller,
             upper(trim(s.customer_state)) AS state
           FROM ledger_records l LEFT JOIN purchases p ON l.order_id = p.order_id
           LEFT JOIN shoppers s ON p.customer_id = s.customer_id WHERE record_type = 'action'),
d AS (SELECT 'action' AS dimension, action_type AS segment, * FROM a
      UNION ALL SELECT 'seller', seller, * FROM a UNION ALL SELECT 'customer_state', state, * FROM a)
SELECT dimension, CASE WHEN trim(segment) <> '' THEN segment ELSE 'UNKNOWN' END AS segment, count(*) AS actions,
  count(*) FILTER (WHERE action_type IS DISTINCT FROM 'NO_ACTION') AS interventions,
  count(*) FILTER (WHERE obs) AS observed_late, count(*) FILTER (WHERE obs AND NOT sim) AS moved_on_time,
  {_money('simulated_cost')} AS spend, {_money('simulated_gross_avoided_loss')} AS saved_loss,
  {_money('simulated_net_value')} AS net_value
FROM d GROUP BY ALL
"""
