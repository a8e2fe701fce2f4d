-- question_answers: every routed question with the one fact its intent asks for.
WITH @BASE@,
q AS (SELECT DISTINCT ON (question_id) question_id, question_text FROM questions),
routed AS (
SELECT question_id,
  CASE
    WHEN regexp_matches(question_text, '(?i)(?:top.+supplier.+revenue)|(?:highest.+revenue.+risk)|(?:supplier.+highest.+risk)|(?:top.+risk)|(?:revenue.+risk.+supplier)|(?:worst.+supplier)') THEN 'revenue_at_risk_top'
    WHEN regexp_matches(question_text, '(?i)(?:total.+revenue.+risk)|(?:how much.+risk)|(?:revenue.+at.+risk$)|(?:^revenue.+risk)') THEN 'revenue_at_risk_total'
    WHEN regexp_matches(question_text, '(?i)(?:erp.+otif)|(?:otif.+erp)|(?:current.+erp)') THEN 'erp_otif'
    WHEN regexp_matches(question_text, '(?i)(?:logistics.+otif)|(?:otif.+logistics)|(?:carrier.+otif)') THEN 'logistics_otif'
    WHEN regexp_matches(question_text, '(?i)(?:supplier.+otif)|(?:otif.+supplier)|(?:procurement.+otif)') THEN 'supplier_otif'
    WHEN regexp_matches(question_text, '(?i)(?:compare.+otif)|(?:otif.+compar)|(?:all.+otif)|(?:three.+otif)|(?:otif.+definition)|(?:different.+otif)|(?:why.+different)|(?:conflict)') THEN 'otif_compare'
    WHEN regexp_matches(question_text, '(?i)(?:fill.+rate)|(?:fulfillment.+rate)|(?:quantity.+shipped)|(?:shortfall)') THEN 'fill_rate'
    WHEN regexp_matches(question_text, '(?i)(?:lead.+time)|(?:delivery.+time)|(?:how.+long)|(?:days.+deliver)') THEN 'lead_time'
    WHEN regexp_matches(question_text, '(?i)(?:what.+is.+otif)|(?:explain.+otif)|(?:define.+otif)|(?:otif.+mean)') THEN 'otif_explain'
    ELSE 'unknown'
  END AS intent
FROM q
),
facts AS (
  SELECT 'revenue_at_risk_top' AS intent, 'top_supplier_revenue_at_risk' AS fact, CAST(revenue_at_risk AS DOUBLE) AS value
  FROM top_suppliers_risk_v WHERE rank = 1
  UNION ALL SELECT 'revenue_at_risk_total', 'revenue_at_risk', CAST(revenue_at_risk AS DOUBLE) FROM kpi_headline_v
  UNION ALL SELECT 'otif_compare', 'conflict_rate', conflict_rate FROM kpi_headline_v
  UNION ALL SELECT lower(definition) || '_otif', 'otif_rate', otif_rate FROM otif_detail_v
  UNION ALL SELECT 'fill_rate', 'fill_rate', fill_rate FROM fill_detail_v
  UNION ALL SELECT 'lead_time', 'avg_lead_time', avg_lead_time FROM lead_time_range_v
)
SELECT r.question_id, r.intent, f.fact, f.value FROM routed r LEFT JOIN facts f ON r.intent = f.intent
