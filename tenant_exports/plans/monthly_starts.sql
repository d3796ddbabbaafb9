-- Offer detail rows with a start date per tenant and month, and distinct candidates behind them.
SELECT opi.tenant, CAST(date_trunc('month', opi.start_date) AS DATE) AS month
  , count(*) AS detail_rows, count(DISTINCT pc.candidate_id) AS candidates
FROM offer_personal_info opi
LEFT JOIN offer o ON o.id = opi.offer_id AND o.tenant = opi.tenant
LEFT JOIN position_candidate pc ON pc.id = o.position_candidate_id AND pc.tenant = o.tenant
WHERE opi.start_date IS NOT NULL
GROUP BY 1, 2
